"""Shared pieces of the job entry points.

Every job takes ``(spark, tables_dir)``: the folder holding one Parquet dataset per
published table.  Jobs that write (event-time tables, exports, cursors) write
into a fresh folder below the shared ``spark.checkpoint.dir`` and return what
they wrote, read back.

``REPORT_NOW`` is the reporting date the published tables are cut at.  Scheduled
runs pass the real time as ``now``.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gridcraft.plans import feeds
from gridcraft.session import use_utc
from gridcraft.sources.tables import read_table

REPORT_NOW = datetime(2025, 1, 15, tzinfo=timezone.utc)
#: First month of the published history.
HISTORY_START = date(2023, 1, 1)


def start(spark: SparkSession) -> None:
    """Per-job session set-up: times are UTC."""
    use_utc(spark)


def production_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.production_events(read_table(spark, tables_dir, "production_feed"))


def flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.cross_border_flows(read_table(spark, tables_dir, "flow_feed"))


# DuckDB reference fragments shared by the reference SQL of several jobs.  The
# published tables are registered as views under their own names.
PRODUCTION_EVENTS_SQL = """
ev AS (
  SELECT *,
         try_strptime(UTC_HOUR_TEXT_FULL, '%Y.%m.%d %H:%M:%S') AS HourUTC,
         TRY_CAST(replace(READING_VALUE, ',', '.') AS DOUBLE) AS Qnt
  FROM (SELECT DISTINCT UTC_HOUR_TEXT_FULL, TYPE_OF_MP, CHILD_TYPE_OF_MP, PROD_POWER_TYPE,
               CURRENT_MERGE_MUNICIPALITY_CODE, PRICE_AREA_CODE, PROD_HOVED_ENERGI,
               PROD_GSRN, PROD_VRK_TYPE, PROD_EFF_CAT, OFFSHORE, READING_VALUE
        FROM production_feed)
)"""

FLOWS_SQL = """
fl AS (
  SELECT try_strptime(UTC_HOUR_TEXT_FULL, '%Y.%m.%d %H:%M:%S') AS HourUTC,
         FOREIGN_CONNECTION AS Connection,
         CASE WHEN FOREIGN_IMPORT_EKSPORT = 'Import' THEN FOREIGN_PRICE_AREA
              ELSE FOREIGN_CONNECTED_AREA END AS InArea,
         CASE WHEN FOREIGN_IMPORT_EKSPORT = 'Eksport' THEN FOREIGN_PRICE_AREA
              ELSE FOREIGN_CONNECTED_AREA END AS OutArea,
         abs(TRY_CAST(NETTO_VALUE AS DOUBLE)) AS Qnt
  FROM (SELECT DISTINCT UTC_HOUR_TEXT_FULL, FOREIGN_CONNECTION, FOREIGN_IMPORT_EKSPORT,
               FOREIGN_PRICE_AREA, FOREIGN_CONNECTED_AREA, FOREIGN_PLACEMENT, NETTO_VALUE
        FROM flow_feed WHERE FOREIGN_PLACEMENT = 'DK')
)"""
