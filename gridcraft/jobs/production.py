"""Production roll-up jobs over the published production feed."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcraft.jobs.common import PRODUCTION_EVENTS_SQL, production_events, start
from gridcraft.plans import feeds, production, reports
from gridcraft.plans.emissions import plant_readings
from gridcraft.session import new_work_dir
from gridcraft.sources.lake import DatasetSpec, read_dataset, upsert_partitions
from gridcraft.sources.tables import read_table


def hydro_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly hydro production per price area."""
    start(spark)
    return production.hydro_production(production_events(spark, tables_dir))


HYDRO_PRODUCTION_SQL = f"""
WITH {PRODUCTION_EVENTS_SQL}
SELECT HourUTC, PRICE_AREA_CODE AS PriceArea, coalesce(sum(Qnt), 0.0) AS Hydro
FROM ev WHERE PROD_HOVED_ENERGI = 'Vandkraft'
  AND HourUTC IS NOT NULL AND PRICE_AREA_CODE IS NOT NULL
GROUP BY 1, 2
"""


def solar_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly solar production per price area."""
    start(spark)
    return production.solar_production(production_events(spark, tables_dir))


SOLAR_PRODUCTION_SQL = f"""
WITH {PRODUCTION_EVENTS_SQL}
SELECT HourUTC, PRICE_AREA_CODE AS PriceArea, coalesce(sum(Qnt), 0.0) AS Solar
FROM ev WHERE PROD_HOVED_ENERGI = 'Sol'
  AND HourUTC IS NOT NULL AND PRICE_AREA_CODE IS NOT NULL
GROUP BY 1, 2
"""


def solar_production_by_band(spark: SparkSession, tables_dir: str,
                             band: str = "> 40 kW") -> DataFrame:
    """Hourly solar production per price area for one size band."""
    start(spark)
    return production.solar_production(production_events(spark, tables_dir), band=band)


SOLAR_PRODUCTION_BY_BAND_SQL = f"""
WITH {PRODUCTION_EVENTS_SQL}
SELECT HourUTC, PRICE_AREA_CODE AS PriceArea, coalesce(sum(Qnt), 0.0) AS Solar
FROM ev WHERE PROD_HOVED_ENERGI = 'Sol' AND PROD_EFF_CAT = '> 40 kW'
  AND HourUTC IS NOT NULL AND PRICE_AREA_CODE IS NOT NULL
GROUP BY 1, 2
"""


def wind_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly onshore and offshore wind production per price area."""
    start(spark)
    return production.wind_production(production_events(spark, tables_dir))


WIND_PRODUCTION_SQL = f"""
WITH {PRODUCTION_EVENTS_SQL}
SELECT HourUTC, PRICE_AREA_CODE AS PriceArea,
  CASE WHEN count(CASE WHEN OFFSHORE = 'Offshore' THEN 1 END) > 0
       THEN coalesce(sum(CASE WHEN OFFSHORE = 'Offshore' THEN Qnt END), 0.0) END AS Offshore,
  CASE WHEN count(CASE WHEN OFFSHORE = 'Onshore' THEN 1 END) > 0
       THEN coalesce(sum(CASE WHEN OFFSHORE = 'Onshore' THEN Qnt END), 0.0) END AS Onshore
FROM ev WHERE OFFSHORE IN ('Offshore', 'Onshore')
  AND HourUTC IS NOT NULL AND PRICE_AREA_CODE IS NOT NULL
GROUP BY 1, 2
"""


def wind_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly wind production per municipality in four size classes."""
    start(spark)
    return production.wind_by_size(production_events(spark, tables_dir))


WIND_BY_SIZE_SQL = f"""
WITH {PRODUCTION_EVENTS_SQL},
w AS (
  SELECT HourUTC, CURRENT_MERGE_MUNICIPALITY_CODE AS MunicipalityCode, Qnt,
    CASE WHEN coalesce(OFFSHORE = 'Onshore', false)
         THEN CASE WHEN coalesce(contains(PROD_EFF_CAT, '<'), false) THEN 'OnshoreLt50' ELSE 'OnshoreGe50' END
         ELSE CASE WHEN coalesce(contains(PROD_EFF_CAT, '<'), false) THEN 'OffshoreLt100' ELSE 'OffshoreGe100' END
    END AS cls
  FROM ev WHERE PROD_HOVED_ENERGI = 'Vind'
)
SELECT HourUTC, MunicipalityCode,
  CASE WHEN count(CASE WHEN cls = 'OnshoreLt50' THEN 1 END) > 0 THEN coalesce(sum(CASE WHEN cls = 'OnshoreLt50' THEN Qnt END), 0.0) END AS OnshoreLt50,
  CASE WHEN count(CASE WHEN cls = 'OnshoreGe50' THEN 1 END) > 0 THEN coalesce(sum(CASE WHEN cls = 'OnshoreGe50' THEN Qnt END), 0.0) END AS OnshoreGe50,
  CASE WHEN count(CASE WHEN cls = 'OffshoreLt100' THEN 1 END) > 0 THEN coalesce(sum(CASE WHEN cls = 'OffshoreLt100' THEN Qnt END), 0.0) END AS OffshoreLt100,
  CASE WHEN count(CASE WHEN cls = 'OffshoreGe100' THEN 1 END) > 0 THEN coalesce(sum(CASE WHEN cls = 'OffshoreGe100' THEN Qnt END), 0.0) END AS OffshoreGe100
FROM w WHERE HourUTC IS NOT NULL AND MunicipalityCode IS NOT NULL
GROUP BY 1, 2
"""


def plant_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly production per price area for commercial, central and decentral plants."""
    start(spark)
    return production.plant_by_type(production_events(spark, tables_dir))


PLANT_BY_TYPE_SQL = f"""
WITH {PRODUCTION_EVENTS_SQL},
p AS (
  SELECT HourUTC, PRICE_AREA_CODE AS PriceArea, PROD_VRK_TYPE AS t, Qnt FROM ev
  WHERE PROD_GSRN IS NOT NULL AND PROD_GSRN <> 'null' AND PROD_VRK_TYPE IN ('COM', 'CEN', 'DEC')
)
SELECT HourUTC, PriceArea,
  CASE WHEN count(CASE WHEN t = 'COM' THEN 1 END) > 0 THEN coalesce(sum(CASE WHEN t = 'COM' THEN Qnt END), 0.0) END AS CommercialProduction,
  CASE WHEN count(CASE WHEN t = 'CEN' THEN 1 END) > 0 THEN coalesce(sum(CASE WHEN t = 'CEN' THEN Qnt END), 0.0) END AS CentralProduction,
  CASE WHEN count(CASE WHEN t = 'DEC' THEN 1 END) > 0 THEN coalesce(sum(CASE WHEN t = 'DEC' THEN Qnt END), 0.0) END AS DecentralProduction
FROM p WHERE HourUTC IS NOT NULL AND PriceArea IS NOT NULL
GROUP BY 1, 2
"""


def solar_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly solar per municipality in three size bands, averaging repeats in a cell."""
    start(spark)
    return production.solar_by_municipality(production_events(spark, tables_dir))


SOLAR_BY_MUNICIPALITY_SQL = f"""
WITH {PRODUCTION_EVENTS_SQL},
s AS (
  SELECT HourUTC, CURRENT_MERGE_MUNICIPALITY_CODE AS MunicipalityCode, Qnt,
    CASE WHEN PROD_EFF_CAT = '> 40 kW' THEN 'GE40' WHEN PROD_EFF_CAT = '10-40 kW' THEN 'GE10LT40'
         ELSE 'LT10' END AS band
  FROM ev WHERE PROD_HOVED_ENERGI = 'Sol'
)
SELECT HourUTC, MunicipalityCode,
  avg(CASE WHEN band = 'GE40' THEN Qnt END) AS GE40,
  avg(CASE WHEN band = 'GE10LT40' THEN Qnt END) AS GE10LT40,
  avg(CASE WHEN band = 'LT10' THEN Qnt END) AS LT10
FROM s WHERE HourUTC IS NOT NULL AND MunicipalityCode IS NOT NULL
GROUP BY 1, 2
"""


def grid_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly grid loss per area, split by what kind of grid area lost it; readings sent
    again count once."""
    start(spark)
    readings = read_table(spark, tables_dir, "grid_loss_readings").drop("ingested_at").distinct()
    return production.grid_loss(readings)


def production_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours to reload: spans in which a plant has no metered value."""
    start(spark)
    return production.production_gaps(plant_readings(production_events(spark, tables_dir)))


PRODUCTION_GAPS_SQL = f"""
WITH {PRODUCTION_EVENTS_SQL},
m AS (SELECT DISTINCT PROD_GSRN AS GSRN, HourUTC FROM ev
      WHERE Qnt IS NOT NULL AND HourUTC IS NOT NULL AND PROD_GSRN <> 'null'),
n AS (SELECT *, lead(HourUTC) OVER (PARTITION BY GSRN ORDER BY HourUTC) AS nxt FROM m)
SELECT GSRN, HourUTC + INTERVAL 1 HOUR AS GapStart, nxt - INTERVAL 1 HOUR AS GapEnd, date_diff('hour', HourUTC, nxt) - 1 AS Hours
FROM n WHERE nxt > HourUTC + INTERVAL 1 HOUR
"""


def balance_party_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly production per balance responsible party."""
    start(spark)
    assets, links, actors = (read_table(spark, tables_dir, t) for t in ("assets", "asset_links", "actors"))
    return production.balance_party_production(plant_readings(production_events(spark, tables_dir)), assets, links, actors)


BALANCE_PARTY_PRODUCTION_SQL = f"""
WITH {PRODUCTION_EVENTS_SQL},
r AS (SELECT row_number() OVER () AS rn, PROD_GSRN AS GSRN, HourUTC, Qnt FROM ev WHERE PROD_GSRN <> 'null'),
p AS (SELECT rn, arg_max(l.ba_c14, (l.valid_fra, l.ba_c14)) AS PartyID
      FROM r JOIN assets a ON a.PRA_GSRN = r.GSRN AND r.HourUTC >= a.valid_fra AND (a.valid_til IS NULL OR r.HourUTC < a.valid_til)
      JOIN asset_links l ON l.pra_c106 = a.stmp_id AND r.HourUTC >= l.valid_fra AND (l.valid_til IS NULL OR r.HourUTC < l.valid_til)
      GROUP BY rn)
SELECT date_trunc('month', HourUTC)::DATE AS Month, PartyID, any_value(n.BA_FULDT_NAVN) AS PartyName,
       count(DISTINCT GSRN) AS Plants, coalesce(sum(Qnt), 0) / 1000 AS MWh
FROM r LEFT JOIN p USING (rn) LEFT JOIN (SELECT DISTINCT stmp_id, BA_FULDT_NAVN FROM actors) n ON n.stmp_id = PartyID GROUP BY 1, 2
"""


def plant_full_load_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly full-load hours and capacity factor per plant, from each plant-hour's latest reading."""
    start(spark)
    arrivals = feeds.plant_feed_with_arrival(read_table(spark, tables_dir, "production_feed")).where("GSRN IS NOT NULL")
    latest = arrivals.groupBy("GSRN", "HourUTC").agg(F.max(F.struct("ingested_at", "Qnt"))["Qnt"].alias("Qnt"))
    return production.full_load_hours(latest, read_table(spark, tables_dir, "assets"))


PLANT_FULL_LOAD_HOURS_SQL = """
WITH f AS (SELECT PROD_GSRN AS GSRN, try_strptime(UTC_HOUR_TEXT_FULL, '%Y.%m.%d %H:%M:%S') AS HourUTC,
                  TRY_CAST(replace(READING_VALUE, ',', '.') AS DOUBLE) AS Qnt, ingested_at FROM production_feed WHERE PROD_GSRN <> 'null'),
r AS (SELECT GSRN, HourUTC, arg_max(Qnt, (ingested_at, Qnt)) AS Qnt FROM f WHERE HourUTC IS NOT NULL AND Qnt IS NOT NULL GROUP BY 1, 2),
c AS (SELECT r.*, (SELECT arg_max(struct_pack(kw := PRA_INST_EL_KW), (valid_fra, stmp_id)).kw FROM assets a WHERE a.PRA_GSRN = r.GSRN
                   AND a.valid_fra <= r.HourUTC AND (a.valid_til IS NULL OR r.HourUTC < a.valid_til)) AS k FROM r),
p AS (SELECT *, CASE WHEN k > 0 THEN k END AS kW FROM c)
SELECT GSRN, year(HourUTC)::INT AS Year, count(kW) AS Hours, count(*) - count(kW) AS HoursWithoutCapacity,
       sum(Qnt / kW) AS FullLoadHours, sum(Qnt / kW) / nullif(count(kW), 0) AS CapacityFactor
FROM p GROUP BY 1, 2
"""


PUBLISHED_SCHEMA = T.StructType([
    T.StructField("Day", T.DateType(), True),
    T.StructField("PriceArea", T.StringType(), True),
    T.StructField("MainEnergy", T.StringType(), True),
    T.StructField("kWh", T.DoubleType(), True),
    T.StructField("Hours", T.LongType(), True),
    T.StructField("PublishedAt", T.TimestampType(), True),
])


def publish_days(days: DataFrame, spec: DatasetSpec, at: datetime, stage_root: str) -> int:
    """Put daily figures into the published table, replacing those with the same day, area and
    energy; only months that hold one are rewritten."""
    def newest(rows: DataFrame) -> DataFrame:
        keys = ["Day", "PriceArea", "MainEnergy", *spec.partition_cols]
        return rows.groupBy(*keys).agg(F.max(F.struct("PublishedAt", "kWh", "Hours")).alias("now")).select(*keys, "now.*")

    return upsert_partitions(spec.with_partitions(days.withColumn("PublishedAt", F.lit(at))), spec, newest, stage_root)


def published_spec(path: str) -> DatasetSpec:
    """Daily production as published, filed by month."""
    return DatasetSpec(path, PUBLISHED_SCHEMA, "Day", "MONTH")


def republish_late_production(spark: SparkSession, tables_dir: str, published: datetime = datetime(2024, 4, 1, tzinfo=timezone.utc),
                              now: datetime = datetime(2024, 7, 1, tzinfo=timezone.utc), out_dir: str | None = None) -> DataFrame:
    """Bring the daily production published at ``published`` up to date at ``now``; returns the
    replaced and added figures with the old ones."""
    start(spark)
    out = out_dir or new_work_dir(spark, "published-days")
    feed = read_table(spark, tables_dir, "production_feed")
    spec = published_spec(f"{out}/days")
    if read_dataset(spark, spec).isEmpty():
        known = reports.local_day_production(feeds.production_events(feed.where(F.col("ingested_at") < F.lit(published))))
        publish_days(known, spec, published, f"{out}/_stage")
    changes, path = production.late_changes(feed, published, now), new_work_dir(spark, "late-changes")
    changes.write.parquet(path)
    changes = spark.read.schema(changes.schema).parquet(path)
    publish_days(changes.select("Day", "PriceArea", "MainEnergy", "kWh", "Hours"), spec, now, f"{out}/_stage")
    return changes


REPUBLISH_LATE_PRODUCTION_SQL = """
WITH e AS (SELECT UTC_HOUR_TEXT_FULL, TYPE_OF_MP, CHILD_TYPE_OF_MP, PROD_POWER_TYPE, CURRENT_MERGE_MUNICIPALITY_CODE, PRICE_AREA_CODE,
                  PROD_HOVED_ENERGI, PROD_GSRN, PROD_VRK_TYPE, PROD_EFF_CAT, OFFSHORE, READING_VALUE, min(ingested_at) AS arrived
           FROM production_feed WHERE ingested_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY ALL),
d AS (SELECT CAST(timezone('Europe/Copenhagen', try_strptime(UTC_HOUR_TEXT_FULL, '%Y.%m.%d %H:%M:%S') AT TIME ZONE 'UTC') AS DATE) AS Day,
             PRICE_AREA_CODE AS PriceArea, PROD_HOVED_ENERGI AS MainEnergy, UTC_HOUR_TEXT_FULL AS h,
             TRY_CAST(replace(READING_VALUE, ',', '.') AS DOUBLE) AS q, arrived >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AS late FROM e)
SELECT Day, PriceArea, MainEnergy, CASE WHEN count(*) FILTER (NOT late) > 0 THEN coalesce(sum(q) FILTER (NOT late), 0) END AS OldKWh,
       coalesce(sum(q), 0) AS kWh, count(DISTINCT h) AS Hours, count(*) FILTER (late) AS AddedEvents
FROM d WHERE Day IS NOT NULL AND PriceArea IS NOT NULL AND MainEnergy IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) FILTER (late) > 0
"""
