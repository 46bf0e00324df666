"""Lake jobs: extraction into the ingest zone, event-time merges, reads, deletes,
backfills and exports."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcraft import schemas
from gridcraft.functions.numbers import to_number
from gridcraft.functions.timefmt import FEED_HOUR_FORMAT, backfill_days, parse_time, partition_texts
from gridcraft.jobs.common import FLOWS_SQL, REPORT_NOW, production_events, start
from gridcraft.jobs.emissions import _joined
from gridcraft.jobs.reports import MUNICIPALITY_MONTH_REPORT_SQL
from gridcraft.operators.merge import as_state, latest_state, merge_unique
from gridcraft.plans import emissions as E
from gridcraft.plans import feeds, reports
from gridcraft.session import new_work_dir
from gridcraft.sources.cursor import CursorStore
from gridcraft.sources.files import write_locale_csv
from gridcraft.sources.lake import (
    DatasetSpec, delete_range, merge_into_event_time, publish_table, read_dataset, read_range,
    upsert_partitions,
)
from gridcraft.sources.lake import read_partition as read_stored_partition
from gridcraft.sources.tables import read_table, select_range
from gridcraft.streaming.event_time import merge_stream, with_text_partitions, write_ingest_time
from gridcraft.streaming.extract import extract_by_id, extract_by_time

UTC = timezone.utc
RECORD_COLUMNS = list(schemas.PRODUCTION_FEED_COLUMNS)
SENSOR_COLUMNS = list(schemas.SENSOR_READINGS.names)


# ---------------------------------------------------------------- telemetry

def telemetry_spec(path: str) -> DatasetSpec:
    """Telemetry filed by the UTC hour of the reading time."""
    return DatasetSpec(path, schemas.SENSOR_READINGS, "Timestamp", "HOUR")


INGEST_TELEMETRY_SCHEMA = with_text_partitions(schemas.SENSOR_READINGS, ["arrival_hour", "id_slice"])


def land_telemetry(spark: SparkSession, source: DataFrame, out: str, start_cursor: int = 0,
                   id_range: int = 1_000_000, stop_after_groups: int | None = None) -> int:
    """Extract telemetry by id slices into ``out/ingest``, filed by the hour each slice
    arrives there, resuming from the cursor in ``out/cursor``."""
    return extract_by_id(source, "ID", CursorStore(spark, f"{out}/cursor"), f"{out}/ingest",
                         start=start_cursor, id_range=id_range, records_per_file=10_000,
                         landed_at=datetime.now(UTC),
                         stop_after_groups=stop_after_groups)


def extract_telemetry_by_id(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drain telemetry from the source in id ranges until caught up; returns the
    landed rows."""
    start(spark)
    out = out_dir or new_work_dir(spark, "telemetry-extract")
    land_telemetry(spark, read_table(spark, tables_dir, "sensor_readings"), out)
    return spark.read.schema(INGEST_TELEMETRY_SCHEMA).parquet(f"{out}/ingest").select(*SENSOR_COLUMNS)


EXTRACT_TELEMETRY_BY_ID_SQL = "SELECT DISTINCT ID, Timestamp, Tag, Value, Inserted FROM sensor_readings WHERE ID > 0"


def extract_telemetry_by_time(spark: SparkSession, tables_dir: str, cursor_start: datetime = datetime(2023, 1, 1, tzinfo=UTC),
                              now: datetime = datetime(2025, 1, 1, tzinfo=UTC), span: timedelta = timedelta(days=5),
                              stop_after_groups: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Extract telemetry by the time the source stored it, in slices up to 5 minutes behind
    ``now``, resuming from the saved cursor; returns the landed rows."""
    start(spark)
    out = out_dir or new_work_dir(spark, "telemetry-slices")
    extract_by_time(read_table(spark, tables_dir, "sensor_readings"), "Inserted", CursorStore(spark, f"{out}/cursor"), f"{out}/ingest",
                    cursor_start, now, span=span, delay=timedelta(minutes=5), records_per_file=1_000_000, stop_after_groups=stop_after_groups)
    schema = with_text_partitions(schemas.SENSOR_READINGS, ["rev_slice"])
    return spark.read.schema(schema).parquet(f"{out}/ingest").select(*SENSOR_COLUMNS)


EXTRACT_TELEMETRY_BY_TIME_SQL = """
SELECT DISTINCT ID, Timestamp, Tag, Value, Inserted FROM sensor_readings
WHERE Inserted >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND Inserted < TIMESTAMPTZ '2024-12-31 23:55:00+00'
"""


STREAM_TELEMETRY_SCHEMA = with_text_partitions(schemas.SENSOR_READINGS, ["arrival_day"])


def stream_telemetry(spark: SparkSession, out: str, max_files_per_trigger: int = 1000) -> int:
    """Stream the telemetry landed in ``out/stream`` into the hourly event-time
    table ``out/events`` (new records appended to the hours they belong to)."""
    spec = telemetry_spec(f"{out}/events")
    return merge_stream(spark, f"{out}/stream", STREAM_TELEMETRY_SCHEMA, spec,
                        f"{out}/checkpoint", f"{out}/_stage",
                        prepare=lambda b: spec.with_partitions(b.select(*SENSOR_COLUMNS)),
                        mode="append", max_files_per_trigger=max_files_per_trigger)


def telemetry_to_event_time(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land raw telemetry in the ingest zone by the day the source stored it and
    stream it, in that order, into the hourly event-time table without duplicates,
    however late rows arrive."""
    start(spark)
    out = out_dir or new_work_dir(spark, "telemetry-event-time")
    readings = read_table(spark, tables_dir, "sensor_readings")
    write_ingest_time(readings, f"{out}/stream", F.date_format("Inserted", "yyyy-MM-dd"),
                      name="arrival_day")
    stream_telemetry(spark, out)
    return read_dataset(spark, telemetry_spec(f"{out}/events"))


TELEMETRY_TO_EVENT_TIME_SQL = """
SELECT DISTINCT ID, Timestamp, Tag, Value, Inserted, strftime(Timestamp AT TIME ZONE 'UTC', '%Y') AS year,
  strftime(Timestamp AT TIME ZONE 'UTC', '%m') AS month, strftime(Timestamp AT TIME ZONE 'UTC', '%d') AS day,
  strftime(Timestamp AT TIME ZONE 'UTC', '%H') AS hour
FROM sensor_readings
"""


def read_time_range(spark: SparkSession, tables_dir: str,
                    start_at: datetime = datetime(2024, 2, 28, 22, tzinfo=UTC),
                    end_at: datetime = datetime(2024, 3, 1, 1, tzinfo=UTC),
                    out_dir: str | None = None) -> DataFrame:
    """Rows of the telemetry event-time table in ``[start_at, end_at)``, pruned by
    partition.  The table is built from the readings in one merge first."""
    start(spark)
    out = out_dir or new_work_dir(spark, "telemetry-table")
    spec = telemetry_spec(f"{out}/events")
    readings = read_table(spark, tables_dir, "sensor_readings")
    merge_into_event_time(spec.with_partitions(readings), spec, f"{out}/_stage")
    return read_range(spark, spec, start_at, end_at).select(*SENSOR_COLUMNS)


READ_TIME_RANGE_SQL = """
SELECT DISTINCT ID, Timestamp, Tag, Value, Inserted FROM sensor_readings
WHERE Timestamp >= TIMESTAMPTZ '2024-02-28 22:00:00+00' AND Timestamp < TIMESTAMPTZ '2024-03-01 01:00:00+00'
"""


# ---------------------------------------------------------------- production feed

def production_spec(path: str) -> DatasetSpec:
    """Production feed records filed by the UTC hour of their hour text."""
    return DatasetSpec(path, T.StructType([schemas.PRODUCTION_FEED[c] for c in RECORD_COLUMNS]),
                       "HourUTC", "HOUR")


def production_records(rows: DataFrame) -> DataFrame:
    """Feed rows without arrival data, with the partition texts of their hour."""
    hour = parse_time("UTC_HOUR_TEXT_FULL", FEED_HOUR_FORMAT)
    return rows.select(*RECORD_COLUMNS).withColumns(partition_texts(hour, "HOUR"))


INGEST_PRODUCTION_SCHEMA = with_text_partitions(schemas.PRODUCTION_FEED, ["arrival_day"])


def production_to_event_time(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int = 1000) -> DataFrame:
    """Land the production feed by arrival day and stream it into the hourly
    event-time table: stored rows stay, new distinct records are added, touched
    hour partitions are staged and replaced."""
    start(spark)
    out = out_dir or new_work_dir(spark, "production-event-time")
    feed = read_table(spark, tables_dir, "production_feed")
    write_ingest_time(feed, f"{out}/ingest", F.date_format("ingested_at", "yyyy-MM-dd"),
                      name="arrival_day")
    spec = production_spec(f"{out}/events")
    merge_stream(spark, f"{out}/ingest", INGEST_PRODUCTION_SCHEMA, spec, f"{out}/checkpoint",
                 f"{out}/_stage", prepare=production_records, mode="rewrite",
                 max_files_per_trigger=max_files_per_trigger)
    return read_dataset(spark, spec)


PRODUCTION_TO_EVENT_TIME_SQL = f"""
WITH r AS (SELECT DISTINCT {", ".join(RECORD_COLUMNS)} FROM production_feed),
h AS (SELECT *, try_strptime(UTC_HOUR_TEXT_FULL, '%Y.%m.%d %H:%M:%S') AS t FROM r)
SELECT {", ".join(RECORD_COLUMNS)}, strftime(t, '%Y') AS year, strftime(t, '%m') AS month,
       strftime(t, '%d') AS day, strftime(t, '%H') AS hour FROM h
"""


def build_production_table(spark: SparkSession, feed: DataFrame, path: str) -> DatasetSpec:
    """The event-time table of the given feed rows, built in one merge."""
    spec = production_spec(path)
    merge_into_event_time(production_records(feed), spec, f"{path}_stage")
    return spec


def replay_arrivals(spark: SparkSession, feed: DataFrame, spec: DatasetSpec,
                    arrived_from: datetime, arrived_to: datetime, stage_root: str) -> int:
    """Merge again the feed rows that arrived in ``[arrived_from, arrived_to)``.

    Records already stored change nothing; only touched partitions are rewritten.
    """
    batch = feed.where((F.col("ingested_at") >= F.lit(arrived_from))
                       & (F.col("ingested_at") < F.lit(arrived_to)))
    return merge_into_event_time(production_records(batch), spec, stage_root)


REPLAY_HOUR = datetime(2024, 6, 1, 0, tzinfo=UTC)


def replay_ingest_hour(spark: SparkSession, tables_dir: str, hour: datetime = REPLAY_HOUR,
                       out_dir: str | None = None) -> DataFrame:
    """The event-time table of everything that arrived before ``hour``, with the
    records that arrived in that hour replayed into it."""
    start(spark)
    out = out_dir or new_work_dir(spark, "replay")
    feed = read_table(spark, tables_dir, "production_feed")
    spec = build_production_table(spark, feed.where(F.col("ingested_at") < F.lit(hour)),
                                  f"{out}/events")
    replay_arrivals(spark, feed, spec, hour, hour + timedelta(hours=1), f"{out}/_stage")
    return read_dataset(spark, spec)


REPLAY_INGEST_HOUR_SQL = f"""
WITH r AS (SELECT DISTINCT {", ".join(RECORD_COLUMNS)} FROM production_feed
           WHERE ingested_at < TIMESTAMPTZ '2024-06-01 01:00:00+00'),
h AS (SELECT *, try_strptime(UTC_HOUR_TEXT_FULL, '%Y.%m.%d %H:%M:%S') AS t FROM r)
SELECT {", ".join(RECORD_COLUMNS)}, strftime(t, '%Y') AS year, strftime(t, '%m') AS month,
       strftime(t, '%d') AS day, strftime(t, '%H') AS hour FROM h
"""


def read_partition(spark: SparkSession, tables_dir: str, year: str = "2024", month: str = "02",
                       out_dir: str | None = None) -> DataFrame:
    """One year-month partition of the production event-time table."""
    start(spark)
    out = out_dir or new_work_dir(spark, "production-table")
    spec = build_production_table(spark, read_table(spark, tables_dir, "production_feed"),
                                  f"{out}/events")
    return read_stored_partition(spark, spec, year=year, month=month)


READ_PARTITION_SQL = f"""
SELECT DISTINCT {", ".join(RECORD_COLUMNS)}, '2024' AS year, '02' AS month,
  strftime(try_strptime(UTC_HOUR_TEXT_FULL, '%Y.%m.%d %H:%M:%S'), '%d') AS day,
  strftime(try_strptime(UTC_HOUR_TEXT_FULL, '%Y.%m.%d %H:%M:%S'), '%H') AS hour
FROM production_feed WHERE UTC_HOUR_TEXT_FULL LIKE '2024.02.%'
  AND try_strptime(UTC_HOUR_TEXT_FULL, '%Y.%m.%d %H:%M:%S') IS NOT NULL
"""


MERGE_CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)


def merge_unique_batch(spark: SparkSession, tables_dir: str, cutoff: datetime = MERGE_CUTOFF,
                       batch_span: timedelta = timedelta(days=7)) -> DataFrame:
    """Stored records (arrived before ``cutoff``, repeats as stored) merged with the
    next week's arrivals: each distinct new record is added once."""
    start(spark)
    feed = read_table(spark, tables_dir, "production_feed")
    stored = feed.where(F.col("ingested_at") < F.lit(cutoff)).select(*RECORD_COLUMNS)
    incoming = feed.where((F.col("ingested_at") >= F.lit(cutoff))
                          & (F.col("ingested_at") < F.lit(cutoff + batch_span))).select(*RECORD_COLUMNS)
    return merge_unique(stored, incoming)


MERGE_UNIQUE_BATCH_SQL = f"""
WITH s AS (SELECT {", ".join(RECORD_COLUMNS)} FROM production_feed
           WHERE ingested_at < TIMESTAMPTZ '2024-03-01 00:00:00+00'),
i AS (SELECT DISTINCT {", ".join(RECORD_COLUMNS)} FROM production_feed
      WHERE ingested_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND ingested_at < TIMESTAMPTZ '2024-03-08 00:00:00+00')
SELECT * FROM s
UNION ALL
SELECT * FROM i WHERE NOT EXISTS (SELECT 1 FROM s WHERE {" AND ".join(f"s.{c} IS NOT DISTINCT FROM i.{c}" for c in RECORD_COLUMNS)})
"""


# ---------------------------------------------------------------- published monthly table

def delete_month_range(spark: SparkSession, tables_dir: str, first: date = date(2023, 3, 1),
                       last: date = date(2023, 5, 1), out_dir: str | None = None) -> DataFrame:
    """Publish the monthly municipality table, filed by month, delete the months ``first``
    to ``last`` inclusive, and return the table after the deletion."""
    start(spark)
    out = out_dir or new_work_dir(spark, "month-table")
    table = reports.municipality_month_report(production_events(spark, tables_dir),
                                              "2023-01-01", "2025-01-01")
    schema = f"published_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{out}/{schema}'")
    name = f"{schema}.municipality_months"
    publish_table(table.withColumn("period", F.date_format("Month", "yyyy-MM")), name, ["period"])
    remaining, _ = delete_months(spark, name, first, last, f"{out}/_stage")
    return remaining.select("Month", "MunicipalityNo", *reports.MUNICIPALITY_MONTH_MEASURES)


def published_month_range(spark: SparkSession, tables_dir: str, first: date = date(2023, 6, 1), end: date = date(2024, 1, 1)) -> DataFrame:
    """Monthly wind and solar production of a span of months from the published table, newest
    month first."""
    start(spark)
    published = new_work_dir(spark, "published-months")
    reports.municipality_month_report(production_events(spark, tables_dir), "2023-01-01", "2025-01-01").write.parquet(published)
    columns = ["Month", "MunicipalityNo", "OnshoreWindPower", "OffshoreWindPower", "SolarPower"]
    return select_range(spark, spark.read.parquet(published), columns, "Month", first, end, newest_first=True)


PUBLISHED_MONTH_RANGE_SQL = f"""
SELECT Month, MunicipalityNo, OnshoreWindPower, OffshoreWindPower, SolarPower FROM ({MUNICIPALITY_MONTH_REPORT_SQL})
WHERE Month >= DATE '2023-06-01' AND Month < DATE '2024-01-01'
"""


def delete_months(spark: SparkSession, name: str, first: date, last: date,
                  stage_root: str) -> tuple[DataFrame, int]:
    """Delete the rows of a table filed by ``period`` whose ``Month`` lies in
    ``[first, last]``; returns the table and the number of rows deleted."""
    return delete_range(spark, name, ["period"], F.col("Month").between(first, last), stage_root)


DELETE_MONTH_RANGE_SQL = f"""
SELECT * FROM ({MUNICIPALITY_MONTH_REPORT_SQL})
WHERE Month < DATE '2023-03-01' OR Month > DATE '2023-05-01'
"""


# ---------------------------------------------------------------- flows backfill

FLOW_TABLE_SCHEMA = T.StructType([
    T.StructField("HourUTC", T.TimestampType(), True),
    T.StructField("Connection", T.StringType(), True),
    T.StructField("InArea", T.StringType(), True),
    T.StructField("OutArea", T.StringType(), True),
    T.StructField("Qnt", T.DoubleType(), True),
    *[T.StructField(c, T.StringType(), True) for c in schemas.FLOW_FEED_COLUMNS],
])


def fetch_flow_day(feed: DataFrame, day: date, now: datetime) -> DataFrame:
    """One source request: the feed rows of one UTC day known at ``now``.

    The day test is a prefix of the raw hour text, pushed into the scan.
    """
    prefix = day.strftime("%Y.%m.%d")
    return feed.where(F.col("UTC_HOUR_TEXT_FULL").startswith(prefix)
                      & (F.col("ingested_at") < F.lit(now)))


BACKFILL_NOW = datetime(2024, 6, 20, 3, tzinfo=UTC)


def backfill_flow_days(spark: SparkSession, tables_dir: str, now: datetime = BACKFILL_NOW,
                       out_dir: str | None = None) -> DataFrame:
    """Reload the exchange feed for the days 11 to 9 days behind ``now`` (one
    request per day) and merge them into the event-time flow table."""
    start(spark)
    out = out_dir or new_work_dir(spark, "flow-backfill")
    feed = read_table(spark, tables_dir, "flow_feed")
    days = backfill_days(now)
    fetched = None
    for day in days:
        part = fetch_flow_day(feed, day, now)
        fetched = part if fetched is None else fetched.unionByName(part)
    records = fetched.where(F.col("FOREIGN_PLACEMENT") == F.lit("DK")).drop("ingested_at").dropDuplicates()
    direction = F.col("FOREIGN_IMPORT_EKSPORT")
    home, other = F.col("FOREIGN_PRICE_AREA"), F.col("FOREIGN_CONNECTED_AREA")
    rows = records.select(
        parse_time("UTC_HOUR_TEXT_FULL", FEED_HOUR_FORMAT).alias("HourUTC"),
        F.col("FOREIGN_CONNECTION").alias("Connection"),
        F.when(direction == F.lit("Import"), home).otherwise(other).alias("InArea"),
        F.when(direction == F.lit("Eksport"), home).otherwise(other).alias("OutArea"),
        F.abs(to_number("NETTO_VALUE")).alias("Qnt"),
        *schemas.FLOW_FEED_COLUMNS)
    spec = DatasetSpec(f"{out}/flows", FLOW_TABLE_SCHEMA, "HourUTC", "HOUR")
    merge_into_event_time(spec.with_partitions(rows), spec, f"{out}/_stage")
    lo = datetime.combine(days[0], datetime.min.time(), UTC)
    hi = datetime.combine(days[-1] + timedelta(days=1), datetime.min.time(), UTC)
    return read_range(spark, spec, lo, hi).select("HourUTC", "Connection", "InArea", "OutArea", "Qnt")


BACKFILL_FLOW_DAYS_SQL = f"""
WITH src AS (SELECT * FROM flow_feed WHERE ingested_at < TIMESTAMPTZ '2024-06-20 03:00:00+00'
             AND (UTC_HOUR_TEXT_FULL LIKE '2024.06.09%' OR UTC_HOUR_TEXT_FULL LIKE '2024.06.10%'
                  OR UTC_HOUR_TEXT_FULL LIKE '2024.06.11%')),
{FLOWS_SQL.replace("FROM flow_feed", "FROM src")}
SELECT * FROM fl
"""


# ---------------------------------------------------------------- exports

def export_locale_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Emissions by area as semicolon text with decimal commas and a header line;
    returns the data lines read back."""
    start(spark)
    out = out_dir or new_work_dir(spark, "emissions-csv")
    by_area = E.emissions_by_area(E.emissions_by_fuel(E.plant_emissions(_joined(spark, tables_dir, REPORT_NOW))))
    write_locale_csv(by_area.select("HourUTC", "PriceArea", "Ellev", "CO2125"), out)
    header = "HourUTC;PriceArea;Ellev;CO2125"
    return spark.read.text(out).where(F.col("value") != F.lit(header)).select(F.col("value").alias("line"))


# ---------------------------------------------------------------- latest plant readings

LATEST_READING_SCHEMA = T.StructType([
    T.StructField("GSRN", T.StringType(), True),
    T.StructField("HourUTC", T.TimestampType(), True),
    T.StructField("PriceArea", T.StringType(), True),
    T.StructField("MainEnergy", T.StringType(), True),
    T.StructField("Qnt", T.DoubleType(), True),
    T.StructField("ingested_at", T.TimestampType(), True),
    T.StructField("values_seen", T.ArrayType(T.DoubleType()), True),
])


def latest_reading_spec(path: str) -> DatasetSpec:
    return DatasetSpec(path, LATEST_READING_SCHEMA, "HourUTC", "HOUR")


def upsert_latest_readings(arrivals: DataFrame, spec: DatasetSpec, stage_root: str) -> int:
    """Apply arrivals to the current-reading table: per plant and hour the latest
    arrival wins (then the greatest value); distinct values seen are kept."""
    state = spec.with_partitions(as_state(
        arrivals.where(F.col("GSRN").isNotNull())
        .select("GSRN", "HourUTC", "PriceArea", "MainEnergy", "Qnt", "ingested_at"),
        "Qnt", "values_seen"))

    def combine(rows: DataFrame) -> DataFrame:
        return latest_state(rows, ["GSRN", "HourUTC", *spec.partition_cols], ["ingested_at", "Qnt"],
                            ["PriceArea", "MainEnergy", "Qnt", "ingested_at"], "values_seen", "Qnt")

    return upsert_partitions(state, spec, combine, stage_root)


def production_upsert_latest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current reading per plant and hour: the latest arrival replaces earlier ones."""
    start(spark)
    out = out_dir or new_work_dir(spark, "latest-readings")
    arrivals = feeds.plant_feed_with_arrival(read_table(spark, tables_dir, "production_feed"))
    spec = latest_reading_spec(f"{out}/latest")
    upsert_latest_readings(arrivals, spec, f"{out}/_stage")
    return (read_dataset(spark, spec)
            .select("GSRN", "HourUTC", "PriceArea", "MainEnergy", "Qnt", "ingested_at",
                    F.size("values_seen").cast("long").alias("Revisions")))


PRODUCTION_UPSERT_LATEST_SQL = """
WITH a AS (SELECT nullif(PROD_GSRN, 'null') AS GSRN, try_strptime(UTC_HOUR_TEXT_FULL, '%Y.%m.%d %H:%M:%S') AS HourUTC,
                  PRICE_AREA_CODE AS PriceArea, PROD_HOVED_ENERGI AS MainEnergy,
                  TRY_CAST(replace(READING_VALUE, ',', '.') AS DOUBLE) AS Qnt, ingested_at
           FROM production_feed),
v AS (SELECT * FROM a WHERE GSRN IS NOT NULL AND HourUTC IS NOT NULL AND Qnt IS NOT NULL),
r AS (SELECT GSRN, HourUTC, count(DISTINCT Qnt) AS Revisions FROM v GROUP BY 1, 2),
w AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY GSRN, HourUTC ORDER BY ingested_at DESC, Qnt DESC) = 1)
SELECT w.*, r.Revisions FROM w JOIN r USING (GSRN, HourUTC)
"""


def extract_gas_by_revision(spark: SparkSession, tables_dir: str,
                            cursor_start: datetime = datetime(2023, 1, 1, tzinfo=UTC),
                            now: datetime = datetime(2025, 3, 1, tzinfo=UTC),
                            out_dir: str | None = None) -> DataFrame:
    """Extract gas allocations in 7-day revision-time slices one day behind now,
    resuming from the saved cursor; returns the landed rows."""
    start(spark)
    out = out_dir or new_work_dir(spark, "gas-extract")
    extract_by_time(read_table(spark, tables_dir, "gas_allocations"), "REV_DATE",
                    CursorStore(spark, f"{out}/cursor"), f"{out}/ingest", cursor_start, now)
    schema = with_text_partitions(schemas.GAS_ALLOCATIONS, ["rev_slice"])
    return spark.read.schema(schema).parquet(f"{out}/ingest").select(*schemas.GAS_ALLOCATIONS.names)


EXTRACT_GAS_BY_REVISION_SQL = """
SELECT DISTINCT * FROM gas_allocations
WHERE REV_DATE >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND REV_DATE < TIMESTAMPTZ '2025-02-28 00:00:00+00'
"""
