"""Master-data jobs: turbine register, parent chains and sensor tag snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcraft.jobs.common import start
from gridcraft.plans import masterdata as M
from gridcraft.session import new_work_dir
from gridcraft.sources.lake import DatasetSpec, read_dataset, write_event_time
from gridcraft.sources.tables import read_table

RUN_DATE = date(2025, 1, 15)


def turbine_register(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register of turbines and plants with parent, balance party and common
    validity; written as one snapshot table, returned sorted."""
    start(spark)
    reg = M.turbine_register(read_table(spark, tables_dir, "assets"),
                             read_table(spark, tables_dir, "asset_links"),
                             read_table(spark, tables_dir, "actors"))
    out = out_dir or new_work_dir(spark, "turbine-register")
    reg.write.mode("overwrite").parquet(out)
    back = spark.read.schema(reg.schema).parquet(out)
    return back.orderBy(F.col("gsrn").asc_nulls_first(), F.col("valid_from").desc_nulls_first())


TURBINE_REGISTER_SQL = """
WITH j AS (
  SELECT a.PRA_GSRN AS gsrn, a.PRA_KORT_NAVN AS turbine_short_name, a.PRA_NAVN AS turbine_name,
    a.PRA_KATEGORI AS turbine_type, p.PRA_GSRN AS parent_gsrn, a.PRA_IDRIFT AS in_service,
    a.PRA_AFMELDT AS out_service, a.PRA_BBR_KOMMUNE AS bbr_municipal, a.PRA_PLAC_TYPE AS placement,
    a.PRA_UTM_X AS utm_x, a.PRA_UTM_Y AS utm_y, a.PRA_UTM_PRECISION AS utm_precision,
    a.PRA_INST_EL_KW AS capacity_kw, a.PRA_MODEL AS model, a.PRA_FABRIKAT AS manufacturer,
    a.PRA_ROTOR AS rotor_diameter, a.PRA_NAV_HOEJDE AS navhub_height,
    a.PRA_FULDLAST_SALDO AS fullload_amount, a.PRA_FULDLAST_KVOTE AS fullload_quota,
    a.PRA_FULDLAST_TIDSPUNKT AS fullload_datetime, b.BA_KORT_NAVN AS actor_short_name,
    b.BA_FULDT_NAVN AS actor_name,
    CASE WHEN a.valid_til IS NULL OR l.valid_til IS NULL OR b.valid_til IS NULL THEN NULL
         ELSE strftime(least(a.valid_til, l.valid_til, b.valid_til) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') END AS valid_to,
    CASE WHEN a.valid_fra IS NULL OR l.valid_fra IS NULL OR b.valid_fra IS NULL THEN NULL
         ELSE strftime(greatest(a.valid_fra, l.valid_fra, b.valid_fra) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') END AS valid_from
  FROM assets a
  LEFT JOIN asset_links l ON l.pra_c106 = a.stmp_id
  LEFT JOIN actors b ON b.stmp_id = l.ba_c14
  LEFT JOIN (SELECT DISTINCT ID, PRA_GSRN FROM assets) p ON p.ID = a.PRA_TILH_ANLAEG
  WHERE a.PRA_KATEGORI IN ('P', 'H', 'W', 'M') AND (l.tso_c189 IS NOT NULL OR a.PRA_KATEGORI = 'M')
)
SELECT DISTINCT * FROM j
"""


def asset_root_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every asset, the top of its parent chain in the register."""
    start(spark)
    return M.asset_root_parent(read_table(spark, tables_dir, "assets"))


ASSET_ROOT_PARENT_SQL = """
WITH RECURSIVE e AS (SELECT ID, max(PRA_TILH_ANLAEG) AS parent FROM assets GROUP BY ID),
n AS (SELECT e.ID, CASE WHEN p.ID IS NOT NULL THEN e.parent END AS parent FROM e LEFT JOIN e p ON p.ID = e.parent),
walk(ID, cur, depth) AS (
  SELECT ID, ID, 0 FROM n
  UNION ALL
  SELECT w.ID, n.parent, w.depth + 1 FROM walk w JOIN n ON n.ID = w.cur
  WHERE n.parent IS NOT NULL AND w.depth < (SELECT count(*) FROM n)
),
last AS (SELECT ID, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY ID)
SELECT l.ID, CASE WHEN n.parent IS NULL THEN l.cur END AS RootID,
       CAST(CASE WHEN n.parent IS NULL THEN l.depth END AS INTEGER) AS Depth
FROM last l JOIN n ON n.ID = l.cur
"""


def tag_master_snapshot(spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE,
                        out_dir: str | None = None) -> DataFrame:
    """Readable sensor tag master filed under year, month, day of the run date;
    a re-run for the same date replaces that partition."""
    start(spark)
    snap = M.tag_master_snapshot(read_table(spark, tables_dir, "tag_master"), run_date)
    out = out_dir or new_work_dir(spark, "tag-master")
    spec = DatasetSpec(out, snap.schema, "RunDate", "DAY")
    write_event_time(spec.with_partitions(snap), spec)
    return (read_dataset(spark, spec)
            .where((F.col("year") == F.lit(f"{run_date:%Y}")) & (F.col("month") == F.lit(f"{run_date:%m}"))
                   & (F.col("day") == F.lit(f"{run_date:%d}")))
            .select(*snap.columns))


TAG_MASTER_SNAPSHOT_SQL = """
SELECT b1T AS Station, b2T AS ComponentType, b3T AS ProcessArea, b4T AS Component, b5T AS Signal,
       tw123T AS Description, InfoPunkt AS Tag, kBereichT AS Area, twAKST AS TagName, twDimT AS Unit,
       DATE '2025-01-15' AS RunDate
FROM (SELECT DISTINCT * FROM tag_master)
"""
