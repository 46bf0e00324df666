"""Jobs over files as other parties deliver them: yearly declarations, arrays of JSON
records, saved service responses and the solar feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcraft import schemas
from gridcraft.functions.timefmt import FEED_HOUR_FORMAT, FEED_MINUTE_FORMAT, local_date, parse_time
from gridcraft.jobs.common import start
from gridcraft.plans import production
from gridcraft.plans.emissions import DECLARATION_NUMBERS
from gridcraft.session import new_work_dir
from gridcraft.sources import odata
from gridcraft.sources.files import (
    first_invalid_field, is_text, read_delivered_csv, read_json_arrays, read_json_records, write_json_records,
)
from gridcraft.sources.lake import write_keyed


def file_declarations(spark: SparkSession, delivered: str, out_dir: str | None = None) -> DataFrame:
    """Yearly plant declarations from delivered semicolon files, filed under their year.

    One row per data line under the source column names; see ``read_delivered_csv``.
    """
    start(spark)
    out = out_dir or new_work_dir(spark, "declarations")
    columns = schemas.PLANT_DECLARATION.names
    records = read_delivered_csv(spark, delivered, columns, [c for c in columns if c in DECLARATION_NUMBERS])
    write_keyed(records.withColumn("declaration_year", F.col("aar")), out, ["declaration_year"])
    return spark.read.schema(records.schema).parquet(out).select(*columns)


def _time_text(value: Column) -> Column:
    text = value.cast("string")
    return is_text(value) & text.rlike(r"^\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}:\d{2}$") & parse_time(text, FEED_HOUR_FORMAT).isNotNull()


#: What each field of a consumption record has to be.
CONSUMPTION_RULES = {
    "UTC_HOUR_TEXT_FULL": _time_text,
    "PRICE_AREA_CODE": lambda v: is_text(v) & (v.cast("string") != ""),
    "READING_VALUE": lambda v: is_text(v) & v.cast("string").rlike(r"^-?[0-9]+(\.[0-9]+)?\z"),
}


def land_json_deliveries(spark: SparkSession, delivered: str, arrival_hour: str = "2025-01-15T00", out_dir: str | None = None) -> DataFrame:
    """Consumption records from files that each hold one JSON array.

    Valid records land in ``ingest`` under their arrival hour, the others in ``quarantine`` with
    the first field that breaks its rule.  A file that is not JSON counts as one record whose
    first field is missing; its text is kept.  Returns all records.
    """
    start(spark)
    out = out_dir or new_work_dir(spark, "json-deliveries")
    names = list(CONSUMPTION_RULES)
    checked = (read_json_arrays(spark, delivered, names).withColumn("InvalidField", first_invalid_field(CONSUMPTION_RULES))
               .select(*[F.col(c).cast("string").alias(c) for c in names], "InvalidField", "malformed", F.lit(arrival_hour).alias("arrival_hour")))
    checked.write.parquet(f"{out}/checked")
    stored = spark.read.schema(checked.schema).parquet(f"{out}/checked")
    stored.where("InvalidField IS NULL").select(*names, "arrival_hour").write.mode("append").partitionBy("arrival_hour").json(f"{out}/ingest")
    stored.where("InvalidField IS NOT NULL").write.mode("append").partitionBy("InvalidField").parquet(f"{out}/quarantine")
    return stored.select(*names, "InvalidField")


def load_solar_days(spark: SparkSession, feed: DataFrame, first_day: date = date(2023, 12, 1), end_day: date = date(2024, 2, 1),
                    out_dir: str | None = None) -> DataFrame:
    """The solar feed, whose hour texts lack seconds, for Copenhagen local days from
    ``first_day`` up to, not including, ``end_day``.

    One record per hour and municipality with the mean reading of each size band, written as
    JSON with ISO times.  Records without a value in any band are left out.
    """
    start(spark)
    out = out_dir or new_work_dir(spark, "solar-days")
    day = local_date("HourUTC")
    events = (feed.withColumn("HourUTC", parse_time("UTC_HOUR_TEXT_FULL", FEED_MINUTE_FORMAT))
              .where((day >= F.lit(first_day)) & (day < F.lit(end_day))))
    bands = ["GE10LT40", "GE40", "LT10"]
    records = (production.solar_by_municipality(events).dropna(how="all", subset=bands)
               .select(F.col("HourUTC").alias("TimestampUTC"), F.col("MunicipalityCode").alias("MunicipalityNo"), *bands))
    if not write_json_records(records, out):
        return spark.createDataFrame([], records.schema)
    return read_json_records(spark, out, records.schema)


def fetch_flow_days(spark: SparkSession, first_day: str, last_day: str, area: str, fetcher: str = "gridcraft.sources.odata:http_fetch",
                    **source: str) -> DataFrame:
    """Exchange readings of one home area from the metering service, one request per day from
    ``first_day`` to ``last_day``.  ``source`` names the service (``url``) or a ``folder`` of saved
    responses.  The service picks columns and rows."""
    start(spark)
    odata.register(spark)
    columns = ", ".join(f"{c} string" for c in schemas.FLOW_FEED_COLUMNS)
    return (spark.read.format("gridcraft_odata").option("schema", columns).option("start", first_day).option("end", last_day)
            .options(fetcher=fetcher, **source).load().where(F.col("FOREIGN_PRICE_AREA") == area))
