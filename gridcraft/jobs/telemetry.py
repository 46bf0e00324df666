"""Telemetry quality, statistics and current-value jobs over the sensor readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcraft.jobs.common import start
from gridcraft.operators.merge import as_state, latest_state
from gridcraft.plans import telemetry as P
from gridcraft.session import new_work_dir
from gridcraft.sources.lake import DatasetSpec, read_dataset, upsert_partitions
from gridcraft.sources.tables import read_table


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    start(spark)
    return read_table(spark, tables_dir, "sensor_readings")


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry readings that repeat an earlier reading of the same tag and time."""
    return P.duplicate_readings(_readings(spark, tables_dir))


DUPLICATE_READINGS_SQL = """
SELECT Timestamp, Tag, ID, Value FROM sensor_readings
QUALIFY row_number() OVER (PARTITION BY Timestamp, Tag ORDER BY Inserted, ID, Value NULLS FIRST) > 1
ORDER BY Tag, Timestamp, Inserted, ID
"""


def orphan_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags that have telemetry but no master-data row, with their reading counts."""
    return P.orphan_tags(_readings(spark, tables_dir), read_table(spark, tables_dir, "tag_master"))


ORPHAN_TAGS_SQL = """
SELECT Tag, count(DISTINCT ID) AS Readings, min(Timestamp) AS FirstTimestamp, max(Timestamp) AS LastTimestamp
FROM sensor_readings r WHERE NOT EXISTS (SELECT 1 FROM tag_master t WHERE t.InfoPunkt = r.Tag)
GROUP BY Tag
"""


def reading_counts_by_day(spark: SparkSession, tables_dir: str,
                          first_day: date = date(2023, 1, 1),
                          last_day: date = date(2024, 12, 31)) -> DataFrame:
    """Row count and distinct tags per UTC day, every day of the range present."""
    return P.reading_counts_by_day(spark, _readings(spark, tables_dir), first_day, last_day)


READING_COUNTS_BY_DAY_SQL = """
WITH d AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS Day),
c AS (SELECT CAST(Timestamp AT TIME ZONE 'UTC' AS DATE) AS Day, count(*) AS Rows, count(DISTINCT Tag) AS Tags
      FROM sensor_readings GROUP BY 1)
SELECT d.Day, coalesce(c.Rows, 0) AS Rows, coalesce(c.Tags, 0) AS Tags FROM d LEFT JOIN c USING (Day)
"""


def telemetry_hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly count, mean, minimum and maximum of each tag's readings."""
    return P.telemetry_hourly_stats(_readings(spark, tables_dir))


TELEMETRY_HOURLY_STATS_SQL = """
WITH r AS (SELECT DISTINCT ID, Tag, Timestamp, Value FROM sensor_readings)
SELECT Tag, date_trunc('hour', Timestamp) AS HourUTC, count(*) AS Readings,
       avg(Value) AS MeanValue, min(Value) AS MinValue, max(Value) AS MaxValue
FROM r GROUP BY 1, 2
"""


def telemetry_lateness_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late telemetry reaches the source, per day."""
    return P.telemetry_lateness_by_day(_readings(spark, tables_dir))


TELEMETRY_LATENESS_BY_DAY_SQL = """
WITH r AS (SELECT DISTINCT ID, Timestamp, Inserted FROM sensor_readings),
l AS (SELECT CAST(Timestamp AT TIME ZONE 'UTC' AS DATE) AS Day, epoch_us(Inserted) - epoch_us(Timestamp) AS lag FROM r)
SELECT Day, count(*) AS Readings, count(*) FILTER (WHERE lag > 3600000000) AS LateHour,
       count(*) FILTER (WHERE lag > 86400000000) AS LateDay,
       CAST(floor(max(lag) / 1000000) AS BIGINT) AS MaxLagSeconds
FROM l GROUP BY 1
"""


def telemetry_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each tag's values."""
    return P.telemetry_value_quantiles(_readings(spark, tables_dir))


def telemetry_distinct_tags_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct active tags per day."""
    return P.telemetry_distinct_tags_approx(_readings(spark, tables_dir))


def telemetry_leak_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-hours with pressure and flow signals and a leak flag."""
    return P.leak_signals(_readings(spark, tables_dir), read_table(spark, tables_dir, "tag_master"))


CURRENT_VALUES_SCHEMA = T.StructType([
    T.StructField("Tag", T.StringType(), True),
    T.StructField("Timestamp", T.TimestampType(), True),
    T.StructField("Value", T.DoubleType(), True),
    T.StructField("ID", T.LongType(), True),
    T.StructField("Inserted", T.TimestampType(), True),
    T.StructField("ids", T.ArrayType(T.LongType()), True),
])

CURRENT_KEYS = ["Tag", "Timestamp", "year", "month", "day"]


def current_values_spec(path: str) -> DatasetSpec:
    """The current-value table: one row per tag and reading time, filed by day."""
    return DatasetSpec(path, CURRENT_VALUES_SCHEMA, "Timestamp", "DAY")


def upsert_current_values(batch: DataFrame, spec: DatasetSpec, stage_root: str) -> int:
    """Apply a batch of readings to the current-value table.

    The latest Inserted (then greatest ID) wins; the distinct IDs seen are kept so
    the version count survives batches and replays.
    """
    state = spec.with_partitions(as_state(batch.select("Tag", "Timestamp", "Value", "ID", "Inserted"),
                                          "ID", "ids"))

    def combine(rows: DataFrame) -> DataFrame:
        return latest_state(rows, CURRENT_KEYS, ["Inserted", "ID"], ["Value", "ID", "Inserted"],
                            "ids", "ID")

    return upsert_partitions(state, spec, combine, stage_root)


def telemetry_current_values(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Upsert telemetry into the current table; returns the table read back."""
    readings = _readings(spark, tables_dir)
    out = out_dir or new_work_dir(spark, "current-values")
    spec = current_values_spec(f"{out}/current")
    upsert_current_values(readings, spec, f"{out}/_stage")
    return (read_dataset(spark, spec)
            .select("Tag", "Timestamp", "Value", "ID", "Inserted",
                    F.size("ids").cast("long").alias("Versions")))


TELEMETRY_CURRENT_VALUES_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
v AS (SELECT Tag, Timestamp, count(DISTINCT ID) AS Versions FROM r GROUP BY 1, 2),
w AS (SELECT Tag, Timestamp, Value, ID, Inserted FROM r
      QUALIFY row_number() OVER (PARTITION BY Tag, Timestamp ORDER BY Inserted DESC, ID DESC) = 1)
SELECT w.*, v.Versions FROM w JOIN v USING (Tag, Timestamp)
"""


def flow_meter_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily gas volume per flow meter."""
    values = (_readings(spark, tables_dir).groupBy("Tag", "Timestamp")
              .agg(F.max(F.struct("Inserted", "ID", "Value"))["Value"].alias("Value")))
    return P.flow_meter_daily_volume(values, read_table(spark, tables_dir, "tag_master"))


FLOW_METER_DAILY_VOLUME_SQL = """
WITH w AS (SELECT Tag, Timestamp AT TIME ZONE 'UTC' AS t, Value FROM sensor_readings
           WHERE Tag IN (SELECT InfoPunkt FROM tag_master WHERE twDimT = 'Nm3/h')
           QUALIFY row_number() OVER (PARTITION BY Tag, Timestamp ORDER BY Inserted DESC, ID DESC) = 1),
n AS (SELECT *, lead(t) OVER (PARTITION BY Tag ORDER BY t) AS e FROM w),
d AS (SELECT *, unnest(generate_series(date_trunc('day', t), date_trunc('day', e), INTERVAL 1 DAY)) AS day FROM n WHERE e > t AND Value IS NOT NULL),
h AS (SELECT Tag, day::DATE AS Day, Value, date_diff('microseconds', greatest(t, day), least(e, day + INTERVAL 1 DAY)) / 3600e6 AS hours FROM d)
SELECT Tag, Day, sum(Value * hours) AS VolumeNm3, sum(hours) AS KnownHours FROM h WHERE hours > 0 GROUP BY 1, 2
"""


def telemetry_quarter_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry in 15-minute buckets, the resolution at which balances are settled."""
    return P.telemetry_buckets(_readings(spark, tables_dir))


TELEMETRY_QUARTER_HOURS_SQL = """
SELECT Tag, time_bucket(INTERVAL 15 MINUTE, Timestamp AT TIME ZONE 'UTC') AS Start, count(*) AS Readings, avg(Value) AS Mean, min(Value) AS Low, max(Value) AS High
FROM (SELECT DISTINCT * FROM sensor_readings) GROUP BY 1, 2
"""
