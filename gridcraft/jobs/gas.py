"""Gas allocation jobs: current allocations, as-of views and monthly balances."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcraft.jobs.common import start
from gridcraft.operators.merge import as_state, latest_state
from gridcraft.plans import gas as G
from gridcraft.session import new_work_dir
from gridcraft.sources.lake import DatasetSpec, read_dataset, upsert_partitions
from gridcraft.sources.tables import read_table

LATEST_SCHEMA = T.StructType([
    T.StructField("POINT_ID", T.LongType(), True),
    T.StructField("GASDAY", T.StringType(), True),
    T.StructField("GASMONTH", T.StringType(), True),
    T.StructField("DIRECTION", T.StringType(), True),
    T.StructField("REV_DATE", T.TimestampType(), True),
    T.StructField("QUANTITY_KWH", T.DoubleType(), True),
    T.StructField("revisions", T.ArrayType(T.TimestampType()), True),
])


def latest_spec(path: str) -> DatasetSpec:
    """Current allocations filed by gas month (``period`` partition text)."""
    return DatasetSpec(path, LATEST_SCHEMA, "GASMONTH", partition_by=("period",))


def upsert_latest_allocations(batch: DataFrame, spec: DatasetSpec, stage_root: str) -> int:
    """Apply a batch of allocation revisions to the current table (partitioned by
    gas month); the greatest revision wins, revision times seen are kept."""
    state = as_state(batch.select("POINT_ID", "GASDAY", "GASMONTH", "DIRECTION", "REV_DATE",
                                  "QUANTITY_KWH"), "REV_DATE", "revisions")
    state = state.withColumn("period", F.col("GASMONTH"))

    def combine(rows: DataFrame) -> DataFrame:
        return latest_state(rows, ["POINT_ID", "GASDAY", "period"], ["REV_DATE"],
                            ["GASMONTH", "DIRECTION", "REV_DATE", "QUANTITY_KWH"],
                            "revisions", "REV_DATE")

    return upsert_partitions(state, spec, combine, stage_root)


def gas_allocation_latest(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Current gas allocation per point and gas day, upserted into a stored table."""
    start(spark)
    rows = read_table(spark, tables_dir, "gas_allocations")
    out = out_dir or new_work_dir(spark, "gas-latest")
    spec = latest_spec(f"{out}/latest")
    upsert_latest_allocations(rows, spec, f"{out}/_stage")
    stored = read_dataset(spark, spec)
    return stored.select("POINT_ID", "GASDAY", "GASMONTH", "DIRECTION", "REV_DATE", "QUANTITY_KWH",
                         F.size("revisions").cast("long").alias("Revisions"))


GAS_ALLOCATION_LATEST_SQL = """
WITH r AS (SELECT DISTINCT * FROM gas_allocations),
v AS (SELECT POINT_ID, GASDAY, count(DISTINCT REV_DATE) AS Revisions FROM r GROUP BY 1, 2),
w AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY POINT_ID, GASDAY ORDER BY REV_DATE DESC) = 1)
SELECT POINT_ID, GASDAY, GASMONTH, DIRECTION, REV_DATE, QUANTITY_KWH, Revisions FROM w JOIN v USING (POINT_ID, GASDAY)
"""


AS_OF = datetime(2024, 3, 1, tzinfo=timezone.utc)


def gas_allocation_as_of(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Gas allocations as they were known at ``as_of``."""
    start(spark)
    return G.allocation_as_of(read_table(spark, tables_dir, "gas_allocations"), as_of)


GAS_ALLOCATION_AS_OF_SQL = """
SELECT POINT_ID, GASDAY, REV_DATE, QUANTITY_KWH
FROM (SELECT DISTINCT * FROM gas_allocations WHERE REV_DATE <= TIMESTAMPTZ '2024-03-01 00:00:00+00')
QUALIFY row_number() OVER (PARTITION BY POINT_ID, GASDAY ORDER BY REV_DATE DESC) = 1
"""


def gas_monthly_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly entry, exit and net gas per point from the current allocations."""
    start(spark)
    return G.monthly_balance(G.latest_allocation(read_table(spark, tables_dir, "gas_allocations")))


GAS_MONTHLY_BALANCE_SQL = """
WITH l AS (SELECT GASMONTH, POINT_ID, GASDAY, DIRECTION, QUANTITY_KWH AS Q
           FROM (SELECT DISTINCT * FROM gas_allocations)
           QUALIFY row_number() OVER (PARTITION BY POINT_ID, GASDAY ORDER BY REV_DATE DESC) = 1)
SELECT GASMONTH, POINT_ID, coalesce(sum(Q) FILTER (WHERE DIRECTION = 'ENTRY'), 0.0) AS EntryKWh,
       coalesce(sum(Q) FILTER (WHERE DIRECTION = 'EXIT'), 0.0) AS ExitKWh,
       coalesce(sum(Q) FILTER (WHERE DIRECTION = 'ENTRY'), 0.0) + coalesce(sum(Q) FILTER (WHERE DIRECTION = 'EXIT'), 0.0) AS NetKWh,
       count(DISTINCT GASDAY) AS Days
FROM l GROUP BY 1, 2
"""


def gas_allocation_changes(spark: SparkSession, tables_dir: str,
                           since: datetime = datetime(2023, 4, 15, tzinfo=timezone.utc),
                           until: datetime = datetime(2023, 5, 15, tzinfo=timezone.utc)) -> DataFrame:
    """Gas allocations to publish again: new or revised since the last publication."""
    start(spark)
    return G.allocation_changes(read_table(spark, tables_dir, "gas_allocations"), since, until)


GAS_ALLOCATION_CHANGES_SQL = """
WITH old AS (SELECT POINT_ID, GASDAY, arg_max(struct_pack(q := QUANTITY_KWH), (REV_DATE, DIRECTION, GASMONTH, QUANTITY_KWH IS NOT NULL, QUANTITY_KWH)) AS v
  FROM gas_allocations WHERE REV_DATE <= TIMESTAMPTZ '2023-04-15 00:00:00+00' GROUP BY ALL),
new AS (SELECT POINT_ID, GASDAY, max(REV_DATE) AS REV_DATE,
  arg_max(struct_pack(q := QUANTITY_KWH), (REV_DATE, DIRECTION, GASMONTH, QUANTITY_KWH IS NOT NULL, QUANTITY_KWH)) AS v
  FROM gas_allocations WHERE REV_DATE <= TIMESTAMPTZ '2023-05-15 00:00:00+00' GROUP BY ALL)
SELECT new.POINT_ID, new.GASDAY, CASE WHEN old.v IS NULL THEN 'new' ELSE 'revised' END AS Change,
  old.v.q AS OldKWh, new.v.q AS NewKWh, new.REV_DATE
FROM new LEFT JOIN old USING (POINT_ID, GASDAY)
WHERE old.v IS NULL OR old.v.q IS DISTINCT FROM new.v.q
"""
