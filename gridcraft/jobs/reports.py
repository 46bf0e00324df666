"""Report jobs: local-time production tables, wind ranking, flows and balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcraft.jobs.common import (
    FLOWS_SQL, PRODUCTION_EVENTS_SQL, flows, production_events, start,
)
from gridcraft.plans import feeds, production, reports
from gridcraft.sources.tables import read_table


def settlement_report(spark: SparkSession, tables_dir: str, first_day: str = "2024-03-01",
                      end_day: str = "2024-04-01") -> DataFrame:
    """Hourly national production by technology for a span of Copenhagen local
    days, with a totals row."""
    start(spark)
    return reports.settlement_report(production_events(spark, tables_dir), first_day, end_day)


SETTLEMENT_REPORT_SQL = f"""
WITH {PRODUCTION_EVENTS_SQL},
s AS (SELECT *, PROD_HOVED_ENERGI AS e FROM ev
      WHERE CAST(timezone('Europe/Copenhagen', HourUTC AT TIME ZONE 'UTC') AS DATE)
            BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'),
r AS (
  SELECT HourUTC, timezone('Europe/Copenhagen', HourUTC AT TIME ZONE 'UTC') AS HourDK,
    coalesce(sum(CASE WHEN e = 'Sol' THEN Qnt / 1000.0 END), 0.0) AS SolarMWh,
    coalesce(sum(CASE WHEN e = 'Vind' AND OFFSHORE = 'Onshore' THEN Qnt / 1000.0 END), 0.0) AS OnshoreWindMWh,
    coalesce(sum(CASE WHEN e = 'Vind' AND OFFSHORE = 'Offshore' THEN Qnt / 1000.0 END), 0.0) AS OffshoreWindMWh,
    coalesce(sum(CASE WHEN e = 'Vandkraft' THEN Qnt / 1000.0 END), 0.0) AS HydroMWh,
    coalesce(sum(CASE WHEN coalesce(e NOT IN ('Sol', 'Vind', 'Vandkraft'), true) AND PROD_VRK_TYPE = 'CEN' THEN Qnt / 1000.0 END), 0.0) AS CentralMWh,
    coalesce(sum(CASE WHEN coalesce(e NOT IN ('Sol', 'Vind', 'Vandkraft'), true) AND PROD_VRK_TYPE = 'DEC' THEN Qnt / 1000.0 END), 0.0) AS DecentralMWh,
    coalesce(sum(CASE WHEN coalesce(e NOT IN ('Sol', 'Vind', 'Vandkraft'), true) AND PROD_VRK_TYPE = 'COM' THEN Qnt / 1000.0 END), 0.0) AS CommercialMWh
  FROM s WHERE HourUTC IS NOT NULL GROUP BY HourUTC
)
SELECT * FROM r
UNION ALL
SELECT NULL, NULL, coalesce(sum(SolarMWh), 0.0), coalesce(sum(OnshoreWindMWh), 0.0),
       coalesce(sum(OffshoreWindMWh), 0.0), coalesce(sum(HydroMWh), 0.0), coalesce(sum(CentralMWh), 0.0),
       coalesce(sum(DecentralMWh), 0.0), coalesce(sum(CommercialMWh), 0.0) FROM r
"""


def municipality_hour_report(spark: SparkSession, tables_dir: str,
                             first_day: str = "2024-10-20", end_day: str = "2024-11-03") -> DataFrame:
    """Hourly production per municipality by technology for a span of local days,
    with a totals row."""
    start(spark)
    return reports.municipality_hour_report(production_events(spark, tables_dir), first_day, end_day)


MUNICIPALITY_HOUR_REPORT_SQL = f"""
WITH {PRODUCTION_EVENTS_SQL},
s AS (SELECT *, PROD_HOVED_ENERGI AS e, coalesce(contains(PROD_EFF_CAT, '<'), false) AS small,
             coalesce(OFFSHORE = 'Offshore', false) AS is_off
      FROM ev WHERE CAST(timezone('Europe/Copenhagen', HourUTC AT TIME ZONE 'UTC') AS DATE)
            BETWEEN DATE '2024-10-20' AND DATE '2024-11-02'
        AND CURRENT_MERGE_MUNICIPALITY_CODE IS NOT NULL),
r AS (
  SELECT HourUTC, CURRENT_MERGE_MUNICIPALITY_CODE AS MunicipalityNo,
    coalesce(sum(CASE WHEN e = 'Sol' THEN Qnt / 1000.0 END), 0.0) AS SolarMWh,
    coalesce(sum(CASE WHEN e = 'Vind' AND is_off AND small THEN Qnt / 1000.0 END), 0.0) AS OffshoreWindLt100MW_MWh,
    coalesce(sum(CASE WHEN e = 'Vind' AND is_off AND NOT small THEN Qnt / 1000.0 END), 0.0) AS OffshoreWindGe100MW_MWh,
    coalesce(sum(CASE WHEN e = 'Vind' AND NOT is_off THEN Qnt / 1000.0 END), 0.0) AS OnshoreWindMWh,
    coalesce(sum(CASE WHEN PROD_POWER_TYPE = 'Termisk' THEN Qnt / 1000.0 END), 0.0) AS ThermalPowerMWh
  FROM s WHERE HourUTC IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM r
UNION ALL
SELECT NULL, NULL, coalesce(sum(SolarMWh), 0.0), coalesce(sum(OffshoreWindLt100MW_MWh), 0.0),
       coalesce(sum(OffshoreWindGe100MW_MWh), 0.0), coalesce(sum(OnshoreWindMWh), 0.0),
       coalesce(sum(ThermalPowerMWh), 0.0) FROM r
"""


def municipality_month_report(spark: SparkSession, tables_dir: str,
                              first_month: str = "2023-01-01",
                              end_month: str = "2025-01-01") -> DataFrame:
    """Monthly production per municipality by technology, months in Copenhagen time."""
    start(spark)
    return reports.municipality_month_report(production_events(spark, tables_dir),
                                             first_month, end_month)


MUNICIPALITY_MONTH_REPORT_SQL = f"""
WITH {PRODUCTION_EVENTS_SQL},
s AS (SELECT *, PROD_HOVED_ENERGI AS e, coalesce(OFFSHORE = 'Onshore', false) AS onshore,
             coalesce(PROD_VRK_TYPE = 'CEN', false) AS cen,
             date_trunc('month', CAST(timezone('Europe/Copenhagen', HourUTC AT TIME ZONE 'UTC') AS DATE))::DATE AS Month
      FROM ev WHERE CURRENT_MERGE_MUNICIPALITY_CODE IS NOT NULL AND HourUTC IS NOT NULL)
SELECT Month, CURRENT_MERGE_MUNICIPALITY_CODE AS MunicipalityNo,
  coalesce(sum(CASE WHEN e = 'Vind' AND onshore THEN Qnt / 1000.0 END), 0.0) AS OnshoreWindPower,
  coalesce(sum(CASE WHEN e = 'Vind' AND NOT onshore THEN Qnt / 1000.0 END), 0.0) AS OffshoreWindPower,
  coalesce(sum(CASE WHEN e = 'Sol' THEN Qnt / 1000.0 END), 0.0) AS SolarPower,
  coalesce(sum(CASE WHEN coalesce(e NOT IN ('Vind', 'Sol'), true) AND cen THEN Qnt / 1000.0 END), 0.0) AS CentralPower,
  coalesce(sum(CASE WHEN coalesce(e NOT IN ('Vind', 'Sol'), true) AND NOT cen THEN Qnt / 1000.0 END), 0.0) AS DecentralPower
FROM s WHERE Month >= DATE '2023-01-01' AND Month < DATE '2025-01-01'
GROUP BY 1, 2
"""


def local_day_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily production per price area and main energy by Copenhagen local day."""
    start(spark)
    return reports.local_day_production(production_events(spark, tables_dir))


LOCAL_DAY_PRODUCTION_SQL = f"""
WITH {PRODUCTION_EVENTS_SQL}
SELECT CAST(timezone('Europe/Copenhagen', HourUTC AT TIME ZONE 'UTC') AS DATE) AS Day,
       PRICE_AREA_CODE AS PriceArea, PROD_HOVED_ENERGI AS MainEnergy,
       coalesce(sum(Qnt), 0.0) AS kWh, count(DISTINCT HourUTC) AS Hours
FROM ev WHERE HourUTC IS NOT NULL AND PRICE_AREA_CODE IS NOT NULL AND PROD_HOVED_ENERGI IS NOT NULL
GROUP BY 1, 2, 3
"""


def top_production_hours(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The hours with the highest national wind production."""
    start(spark)
    return reports.top_wind_hours(production.wind_production(production_events(spark, tables_dir)), k)


TOP_PRODUCTION_HOURS_SQL = f"""
WITH {PRODUCTION_EVENTS_SQL},
w AS (SELECT HourUTC, sum(Qnt) FILTER (WHERE OFFSHORE IN ('Offshore', 'Onshore')) AS s,
             count(*) FILTER (WHERE OFFSHORE IN ('Offshore', 'Onshore')) AS n
      FROM ev WHERE HourUTC IS NOT NULL AND PRICE_AREA_CODE IS NOT NULL GROUP BY HourUTC, PRICE_AREA_CODE),
h AS (SELECT HourUTC, sum(coalesce(s, 0.0)) AS Wind FROM w WHERE n > 0 GROUP BY HourUTC)
SELECT CAST(row_number() OVER (ORDER BY Wind DESC, HourUTC) AS INTEGER) AS Rank, HourUTC, Wind
FROM h ORDER BY Wind DESC, HourUTC LIMIT 10
"""


def page_flows(spark: SparkSession, tables_dir: str, connection: str | None = None,
               limit: int = 100, offset: int = 200) -> DataFrame:
    """One page of the newest cross-border flow rows for one connection."""
    start(spark)
    return reports.page_flows(flows(spark, tables_dir), connection, limit, offset)


PAGE_FLOWS_SQL = f"""
WITH {FLOWS_SQL},
c AS (SELECT min(Connection) AS c FROM fl),
o AS (SELECT fl.*, row_number() OVER (ORDER BY HourUTC DESC, InArea ASC NULLS FIRST,
                                      OutArea ASC NULLS FIRST, Qnt ASC NULLS FIRST) AS Pos
      FROM fl JOIN c ON fl.Connection = c.c)
SELECT CAST(Pos AS INTEGER) AS Pos, HourUTC, Connection, InArea, OutArea, Qnt FROM o
WHERE Pos > 200 AND Pos <= 300
"""


def net_exchange_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly imports, exports and net import per area from the cross-border flows."""
    start(spark)
    return reports.net_exchange_by_area(flows(spark, tables_dir))


NET_EXCHANGE_BY_AREA_SQL = f"""
WITH {FLOWS_SQL},
legs AS (SELECT HourUTC, InArea AS Area, Qnt AS imp, NULL::DOUBLE AS exp FROM fl
         UNION ALL SELECT HourUTC, OutArea, NULL, Qnt FROM fl)
SELECT HourUTC, Area, coalesce(sum(imp), 0.0) AS Import, coalesce(sum(exp), 0.0) AS Export,
       coalesce(sum(imp), 0.0) - coalesce(sum(exp), 0.0) AS NetImport
FROM legs WHERE HourUTC IS NOT NULL AND Area IS NOT NULL GROUP BY 1, 2
"""


def area_hourly_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly consumption, production and net import side by side per Danish area."""
    start(spark)
    cons = feeds.normalize_consumption(read_table(spark, tables_dir, "consumption_feed"))
    return reports.area_hourly_balance(cons, production_events(spark, tables_dir),
                                       flows(spark, tables_dir))


AREA_HOURLY_BALANCE_SQL = f"""
WITH {PRODUCTION_EVENTS_SQL}, {FLOWS_SQL},
c AS (SELECT try_strptime(UTC_HOUR_TEXT_FULL, '%Y.%m.%d %H:%M:%S') AS HourUTC, PRICE_AREA_CODE AS PriceArea,
             coalesce(sum(TRY_CAST(READING_VALUE AS DOUBLE)), 0.0) AS ConsumptionKWh
      FROM (SELECT DISTINCT UTC_HOUR_TEXT_FULL, PRICE_AREA_CODE, READING_VALUE FROM consumption_feed)
      GROUP BY 1, 2),
p AS (SELECT HourUTC, PRICE_AREA_CODE AS PriceArea, coalesce(sum(Qnt), 0.0) AS ProductionKWh FROM ev GROUP BY 1, 2),
legs AS (SELECT HourUTC, InArea AS PriceArea, Qnt AS imp, NULL::DOUBLE AS exp FROM fl
         UNION ALL SELECT HourUTC, OutArea, NULL, Qnt FROM fl),
n AS (SELECT HourUTC, PriceArea, coalesce(sum(imp), 0.0) - coalesce(sum(exp), 0.0) AS NetImportKWh
      FROM legs GROUP BY 1, 2),
k AS (SELECT HourUTC, PriceArea FROM c UNION SELECT HourUTC, PriceArea FROM p UNION SELECT HourUTC, PriceArea FROM n)
SELECT k.HourUTC, k.PriceArea, c.ConsumptionKWh, p.ProductionKWh, n.NetImportKWh
FROM k LEFT JOIN c USING (HourUTC, PriceArea) LEFT JOIN p USING (HourUTC, PriceArea)
LEFT JOIN n USING (HourUTC, PriceArea)
WHERE k.PriceArea IN ('DK1', 'DK2') AND k.HourUTC IS NOT NULL
"""
