"""Raw metering feeds to typed events.

Feeds arrive as text with an arrival stamp (``ingested_at``).  A *record* is a feed
row without its arrival stamp; a record delivered twice is one event, while a
re-delivery with a revised value is a second, different event.  Every pipeline in
this module starts from those distinct records.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcraft.functions.numbers import decimal_comma_number, null_token, to_number
from gridcraft.functions.timefmt import FEED_HOUR_FORMAT, as_utc, parse_time
from gridcraft.operators.frames import distinct_rows

ARRIVAL_COL = "ingested_at"
HOUR_TEXT = "UTC_HOUR_TEXT_FULL"


def hour_text_range(start: datetime | None, end: datetime | None) -> Column:
    """A range on the raw hour text that covers ``[start, end)`` hours.

    The feed text ``yyyy.MM.dd HH:mm:ss`` sorts like the time it names and only
    zero-padded text parses, so this filter on the raw column is exact for parsed
    rows and is pushed into the Parquet scan as a min/max statistics filter.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(HOUR_TEXT) >= F.lit(as_utc(start).strftime("%Y.%m.%d %H:%M:%S")))
    if end is not None:
        cond = cond & (F.col(HOUR_TEXT) < F.lit(as_utc(end).strftime("%Y.%m.%d %H:%M:%S")))
    return cond


def feed_records(feed: DataFrame) -> DataFrame:
    """Distinct records of a feed: the arrival stamp is left out, null equals null."""
    return distinct_rows(feed, exclude=[ARRIVAL_COL])


def production_events(feed: DataFrame) -> DataFrame:
    """Distinct production records with ``HourUTC`` and numeric ``Qnt`` (kWh).

    ``Qnt`` reads a decimal comma as a point; empty, ``n/a`` or other text is null.
    """
    return (feed_records(feed)
            .withColumn("HourUTC", parse_time(HOUR_TEXT, FEED_HOUR_FORMAT))
            .withColumn("Qnt", decimal_comma_number("READING_VALUE")))


PLANT_FEED_RENAMES = {
    "PROD_GSRN": "GSRN",
    "PRICE_AREA_CODE": "PriceArea",
    "CURRENT_MERGE_MUNICIPALITY_CODE": "MunicipalityCode",
    "PROD_HOVED_ENERGI": "MainEnergy",
    "PROD_POWER_TYPE": "PowerType",
    "PROD_VRK_TYPE": "PlantType",
    "PROD_EFF_CAT": "SizeCategory",
    "OFFSHORE": "Offshore",
    "TYPE_OF_MP": "TypeOfMP",
    "CHILD_TYPE_OF_MP": "ChildTypeOfMP",
}

PLANT_FEED_COLUMNS = ["HourUTC", "GSRN", "PriceArea", "MunicipalityCode", "MainEnergy",
                      "PowerType", "PlantType", "SizeCategory", "Offshore", "TypeOfMP",
                      "ChildTypeOfMP", "Qnt"]


def _plant_feed_typed(records: DataFrame) -> DataFrame:
    typed = records.select(
        parse_time(HOUR_TEXT, FEED_HOUR_FORMAT).alias("HourUTC"),
        null_token("PROD_GSRN").alias("GSRN"),
        *[F.col(src).alias(dst) for src, dst in PLANT_FEED_RENAMES.items() if src != "PROD_GSRN"],
        decimal_comma_number("READING_VALUE").alias("Qnt"),
        F.col("PROD_GSRN").alias("RawGSRN"),
        F.col("READING_VALUE").alias("RawValue"),
        *[F.col(c).alias(f"_raw_{c}") for c in records.columns],
    )
    reason = (F.when(F.col("HourUTC").isNull(), F.lit("bad_time"))
              .when(F.col("Qnt").isNull(), F.lit("bad_value")))
    return typed.withColumn("reason", reason)


#: Raw texts kept beside the typed values: two records that differ only in how
#: the id or value was written (``'null'`` or null, ``12,5`` or ``12.5``) are
#: different records and stay two rows.
RAW_TEXT_COLUMNS = ["RawGSRN", "RawValue"]


def normalize_plant_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed, duplicate-free plant production events, and the rejected records.

    Accepted rows carry ``PLANT_FEED_COLUMNS`` plus ``RAW_TEXT_COLUMNS``; a record whose value is not a number
    (or whose hour does not parse) is rejected with its raw columns and a reason.
    The two outputs come from one projection of the distinct records.
    """
    typed = _plant_feed_typed(feed_records(feed))
    accepted = typed.where(F.col("reason").isNull()).select(*PLANT_FEED_COLUMNS, *RAW_TEXT_COLUMNS)
    raw_cols = [c for c in typed.columns if c.startswith("_raw_")]
    rejected = typed.where(F.col("reason").isNotNull()).select(
        *[F.col(c).alias(c[len("_raw_"):]) for c in raw_cols], "reason")
    return accepted, rejected


def plant_feed_with_arrival(feed: DataFrame) -> DataFrame:
    """Accepted plant events with each arrival stamp kept (one row per delivery)."""
    typed = (feed.select(parse_time(HOUR_TEXT, FEED_HOUR_FORMAT).alias("HourUTC"),
                     null_token("PROD_GSRN").alias("GSRN"),
                     F.col("PRICE_AREA_CODE").alias("PriceArea"),
                     F.col("PROD_HOVED_ENERGI").alias("MainEnergy"),
                     decimal_comma_number("READING_VALUE").alias("Qnt"),
                     F.col(ARRIVAL_COL)))
    return typed.where(F.col("HourUTC").isNotNull() & F.col("Qnt").isNotNull())


def cross_border_flows(feed: DataFrame, placement: str = "DK") -> DataFrame:
    """Directed, unsigned hourly flows from the exchange feed, one meter country.

    ``InArea`` is the home price area for ``Import`` rows, otherwise the connected
    area; ``OutArea`` is the home area for ``Eksport`` rows, otherwise the connected
    area.  ``Qnt`` is the absolute value.  One row per distinct input record.
    """
    direction = F.col("FOREIGN_IMPORT_EKSPORT")
    home, other = F.col("FOREIGN_PRICE_AREA"), F.col("FOREIGN_CONNECTED_AREA")
    records = feed_records(feed.where(F.col("FOREIGN_PLACEMENT") == F.lit(placement)))
    return records.select(
        parse_time(HOUR_TEXT, FEED_HOUR_FORMAT).alias("HourUTC"),
        F.col("FOREIGN_CONNECTION").alias("Connection"),
        F.when(direction == F.lit("Import"), home).otherwise(other).alias("InArea"),
        F.when(direction == F.lit("Eksport"), home).otherwise(other).alias("OutArea"),
        F.abs(to_number("NETTO_VALUE")).alias("Qnt"),
    )


def normalize_consumption(feed: DataFrame) -> DataFrame:
    """Typed hourly consumption, keeping the source hour text and area."""
    return (feed_records(feed)
            .select(HOUR_TEXT, "PRICE_AREA_CODE",
                    parse_time(HOUR_TEXT, FEED_HOUR_FORMAT).alias("HourUTC"),
                    to_number("READING_VALUE").alias("Qnt")))


def quarantine_reason(feed: DataFrame) -> Column:
    """Why a raw production row is rejected; null when it is valid.

    Checks in order: hour text, plant id, value present, value numeric.
    """
    value = F.col("READING_VALUE")
    gsrn = F.col("PROD_GSRN")
    return (F.when(parse_time(HOUR_TEXT, FEED_HOUR_FORMAT).isNull(), F.lit("bad_time"))
            .when(gsrn.isNull() | (gsrn == F.lit("null")), F.lit("no_gsrn"))
            .when(value.isNull() | (value == F.lit("")), F.lit("no_value"))
            .when(decimal_comma_number(value).isNull(), F.lit("bad_value")))


def split_production_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every raw row goes to exactly one side: valid rows, or rejected rows with a
    ``reason``."""
    tagged = feed.withColumn("reason", quarantine_reason(feed))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected
