"""Emission declaration jobs over the production feed and yearly plant declarations."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcraft.functions.timefmt import month_spine
from gridcraft.functions.timefmt import as_utc
from gridcraft.jobs.common import (
    HISTORY_START, PRODUCTION_EVENTS_SQL, REPORT_NOW, production_events, start,
)
from gridcraft.plans import emissions as E
from gridcraft.plans import production
from gridcraft.session import new_work_dir
from gridcraft.sources.files import write_locale_csv
from gridcraft.sources.lake import DatasetSpec, read_dataset, write_event_time
from gridcraft.sources.tables import read_table


def _declaration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.clean_declaration(read_table(spark, tables_dir, "plant_declaration"))


def _joined(spark: SparkSession, tables_dir: str, now: datetime) -> DataFrame:
    readings = E.plant_readings(production_events(spark, tables_dir))
    return E.readings_with_factors(readings, _declaration(spark, tables_dir).dropDuplicates(),
                                   now.year)


def load_plant_declaration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the yearly declarations and file them one partition per year.

    Returns the filed table read back.
    """
    start(spark)
    clean = _declaration(spark, tables_dir)
    out = new_work_dir(spark, "declaration")
    spec = DatasetSpec(out, clean.schema, "Year", partition_by=("declaration_year",))
    write_event_time(clean.withColumn("declaration_year", F.col("Year").cast("string")), spec)
    return read_dataset(spark, spec).select(*E.DECLARATION_COLUMNS)


_FUEL_CASE = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in E.FUEL_NAMES.items())
_NUMBER_SQL = ",\n    ".join(
    f"TRY_CAST(replace({src}, ',', '.') AS DOUBLE) AS {dst}"
    for src, dst in E.DECLARATION_NUMBERS.items())

DECLARATION_SQL = f"""
decl AS (
  SELECT TRY_CAST(aar AS INTEGER) AS Year, substr(VrkGsrn, 5) AS GSRN, Prisomraade AS PriceArea,
    CASE RapGrp {_FUEL_CASE} ELSE RapGrp END AS ProductionType, SCADA,
    {_NUMBER_SQL}
  FROM (SELECT DISTINCT * FROM plant_declaration)
)"""

LOAD_PLANT_DECLARATION_SQL = f"WITH {DECLARATION_SQL} SELECT * FROM decl"


def declaration_for_period(spark: SparkSession, tables_dir: str,
                           first_month: date = date(2023, 1, 1),
                           end_month: date = date(2025, 1, 1),
                           now: datetime = REPORT_NOW) -> DataFrame:
    """The declaration year that applies to each month of ``[first_month, end_month)``."""
    start(spark)
    months = month_spine(spark, first_month, end_month)
    return E.declaration_for_period(months, _declaration(spark, tables_dir), now.year)


DECLARATION_FOR_PERIOD_SQL = """
WITH m AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS Month),
y AS (SELECT DISTINCT TRY_CAST(aar AS INTEGER) AS P FROM plant_declaration)
SELECT Month, max(P)::INTEGER AS DeclarationYear
FROM m JOIN y ON y.P > 2025 - 5 AND y.P <= year(m.Month)
GROUP BY Month
"""


def plant_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly metered production per plant, shaped for the emission calculation."""
    start(spark)
    return E.plant_readings(production_events(spark, tables_dir))


PLANT_READINGS_SQL = f"""
WITH {PRODUCTION_EVENTS_SQL}
SELECT PROD_GSRN AS GSRN, HourUTC, PRICE_AREA_CODE AS PriceArea, Qnt AS kWh
FROM ev WHERE PROD_GSRN IS NOT NULL AND PROD_GSRN <> 'null'
"""

_JOINED_SQL = f"""
WITH {PRODUCTION_EVENTS_SQL}, {DECLARATION_SQL},
rd AS (SELECT PROD_GSRN AS GSRN, HourUTC, PRICE_AREA_CODE AS PriceArea, Qnt AS kWh
       FROM ev WHERE PROD_GSRN IS NOT NULL AND PROD_GSRN <> 'null'),
yrs AS (SELECT DISTINCT Year AS P FROM decl WHERE Year > 2025 - 5),
best AS (SELECT y.Y, max(P) AS DeclarationYear
         FROM (SELECT DISTINCT year(HourUTC) AS Y FROM rd) y JOIN yrs ON yrs.P <= y.Y GROUP BY y.Y),
j AS (SELECT rd.*, d.* EXCLUDE (GSRN, PriceArea)
      FROM rd JOIN best ON year(rd.HourUTC) = best.Y
      JOIN (SELECT DISTINCT * FROM decl) d ON d.GSRN = rd.GSRN AND d.Year = best.DeclarationYear)
"""


def allocate_production(spark: SparkSession, tables_dir: str,
                        now: datetime = REPORT_NOW) -> DataFrame:
    """Split each plant-hour reading over the plant's declared fuels by electricity share."""
    start(spark)
    return E.allocate_production(_joined(spark, tables_dir, now))


ALLOCATE_PRODUCTION_SQL = _JOINED_SQL + """
SELECT HourUTC, PriceArea, GSRN, ProductionType, kWh * AndelEl / 1000.0 AS Production_MWh,
       '' AS Version, 'Grid' AS HeatPowerAllocation, 'Total' AS FuelAllocationMethod
FROM j
"""

_MEASURES_SQL = ",\n  ".join(
    ["kWh * AndelEl / 1000.0 AS Ellev", "kWh * CO2 / 1000.0 AS CO2",
     "kWh * CO2 / 1000.0 * Faktor125 AS CO2125", "kWh * CO2 / 1000.0 * Faktor200 AS CO2200"]
    + [f"kWh * {f} / 1000.0 * Faktor125 AS {name}" for name, f in E.SCALED_125])


def plant_emissions(spark: SparkSession, tables_dir: str, now: datetime = REPORT_NOW) -> DataFrame:
    """Fifteen emission measures per plant, fuel and hour."""
    start(spark)
    return E.plant_emissions(_joined(spark, tables_dir, now))


PLANT_EMISSIONS_SQL = _JOINED_SQL + f"""
SELECT HourUTC, PriceArea, GSRN, ProductionType,
  {_MEASURES_SQL}
FROM j
"""

_BY_FUEL_SQL = _JOINED_SQL + f""",
pe AS (SELECT HourUTC, PriceArea, GSRN, ProductionType, {_MEASURES_SQL} FROM j),
bf AS (SELECT HourUTC, PriceArea, ProductionType,
  {", ".join(f"coalesce(sum({m}), 0.0) AS {m}" for m in E.EMISSION_MEASURES)}
  FROM pe WHERE HourUTC IS NOT NULL AND PriceArea IS NOT NULL AND ProductionType IS NOT NULL
  GROUP BY 1, 2, 3)
"""


def emissions_by_fuel(spark: SparkSession, tables_dir: str, now: datetime = REPORT_NOW) -> DataFrame:
    """Emission measures summed per price area, hour and fuel."""
    start(spark)
    return E.emissions_by_fuel(E.plant_emissions(_joined(spark, tables_dir, now)))


EMISSIONS_BY_FUEL_SQL = _BY_FUEL_SQL + "SELECT * FROM bf"


def emissions_by_area(spark: SparkSession, tables_dir: str, now: datetime = REPORT_NOW) -> DataFrame:
    """Delivered electricity and CO2 (125 percent method) per price area and hour."""
    start(spark)
    return E.emissions_by_area(E.emissions_by_fuel(E.plant_emissions(_joined(spark, tables_dir, now))))


EMISSIONS_BY_AREA_SQL = _BY_FUEL_SQL + """
SELECT HourUTC, PriceArea, coalesce(sum(Ellev), 0.0) AS Ellev, coalesce(sum(CO2125), 0.0) AS CO2125
FROM bf GROUP BY 1, 2
"""


def production_declaration(spark: SparkSession, tables_dir: str,
                           now: datetime = REPORT_NOW) -> DataFrame:
    """Per-fuel hourly emission rows with the area's solar and hydro production attached."""
    start(spark)
    by_fuel = E.emissions_by_fuel(E.plant_emissions(_joined(spark, tables_dir, now)))
    return E.production_declaration(by_fuel, E.renewables_by_hour(production_events(spark, tables_dir)))


_RENEWABLES_SQL = """,
sol AS (SELECT HourUTC, PRICE_AREA_CODE AS PriceArea, coalesce(sum(Qnt), 0.0) AS Solar FROM ev
        WHERE PROD_HOVED_ENERGI = 'Sol' AND HourUTC IS NOT NULL AND PRICE_AREA_CODE IS NOT NULL GROUP BY 1, 2),
hyd AS (SELECT HourUTC, PRICE_AREA_CODE AS PriceArea, coalesce(sum(Qnt), 0.0) AS Hydro FROM ev
        WHERE PROD_HOVED_ENERGI = 'Vandkraft' AND HourUTC IS NOT NULL AND PRICE_AREA_CODE IS NOT NULL GROUP BY 1, 2),
pd AS (SELECT bf.*, sol.Solar, hyd.Hydro FROM bf
       LEFT JOIN sol USING (HourUTC, PriceArea) LEFT JOIN hyd USING (HourUTC, PriceArea))
"""

PRODUCTION_DECLARATION_SQL = _BY_FUEL_SQL + _RENEWABLES_SQL + "SELECT * FROM pd"


def undeclared_plants(spark: SparkSession, tables_dir: str, now: datetime = REPORT_NOW) -> DataFrame:
    """Plant-months with metered production but no row in the applicable declaration."""
    start(spark)
    readings = E.plant_readings(production_events(spark, tables_dir))
    return E.undeclared_plants(readings, _declaration(spark, tables_dir), now.year)


UNDECLARED_PLANTS_SQL = f"""
WITH {PRODUCTION_EVENTS_SQL}, {DECLARATION_SQL},
rd AS (SELECT PROD_GSRN AS GSRN, HourUTC, Qnt AS kWh
       FROM ev WHERE PROD_GSRN IS NOT NULL AND PROD_GSRN <> 'null' AND HourUTC IS NOT NULL),
yrs AS (SELECT DISTINCT Year AS P FROM decl WHERE Year > 2025 - 5),
best AS (SELECT y.Y, max(P) AS DeclarationYear
         FROM (SELECT DISTINCT year(HourUTC) AS Y FROM rd) y JOIN yrs ON yrs.P <= y.Y GROUP BY y.Y),
m AS (SELECT rd.*, best.DeclarationYear FROM rd LEFT JOIN best ON year(rd.HourUTC) = best.Y)
SELECT GSRN, date_trunc('month', HourUTC)::DATE AS Month, coalesce(sum(kWh), 0.0) AS kWh,
       count(DISTINCT HourUTC) AS Hours
FROM m WHERE NOT EXISTS (SELECT 1 FROM decl d WHERE d.GSRN = m.GSRN AND d.Year = m.DeclarationYear)
GROUP BY 1, 2
"""


MONTHLY_COLUMNS = ["Month", "HourUTC", "PriceArea", "ProductionType", "Ellev", "CO2125",
                   "CO2200", "Solar", "Hydro"]


def emission_declaration_monthly(spark: SparkSession, tables_dir: str,
                                 first_month: date = HISTORY_START,
                                 now: datetime = REPORT_NOW,
                                 out_dir: str | None = None) -> DataFrame:
    """The scheduled declaration job: every closed month since ``first_month``.

    Each run rebuilds all closed months (so revised feed rows and declarations take
    effect) and replaces the outputs whole, so a month without rows disappears.  Outputs, each partitioned by
    month: the plant emissions (all 15 measures), the production allocation, the
    per-fuel declaration with solar and hydro, and the declaration as semicolon
    CSV with decimal commas.  Returns the declaration table read back.
    """
    start(spark)
    out = out_dir or new_work_dir(spark, "emission-declaration")
    now = as_utc(now)
    lo = as_utc(datetime(first_month.year, first_month.month, 1))
    hi = as_utc(datetime(now.year, now.month, 1))

    def in_months(df: DataFrame) -> DataFrame:
        return df.where((F.col("HourUTC") >= F.lit(lo)) & (F.col("HourUTC") < F.lit(hi)))

    period = F.date_format("HourUTC", "yyyy-MM")
    joined = in_months(_joined(spark, tables_dir, now))
    emissions = E.plant_emissions(joined).withColumn("period", period)
    em_spec = DatasetSpec(f"{out}/plant_emissions", emissions.drop("period").schema, "HourUTC", "NONE")
    (emissions.hint("rebalance", "period").write.mode("overwrite")
     .partitionBy("period").parquet(em_spec.path))
    # Later outputs read the written emissions: one pass over the feed and join.
    stored = spark.read.schema(emissions.schema).parquet(em_spec.path)
    allocation = (stored.select("HourUTC", "PriceArea", "GSRN", "ProductionType",
                                F.col("Ellev").alias("Production_MWh"), "period")
                  .withColumn("Version", F.lit("")).withColumn("HeatPowerAllocation", F.lit("Grid"))
                  .withColumn("FuelAllocationMethod", F.lit("Total")))
    (allocation.select(*E.ALLOCATION_COLUMNS, "period").hint("rebalance", "period").write.mode("overwrite")
     .partitionBy("period")
     .parquet(f"{out}/production_allocation"))
    by_fuel = E.emissions_by_fuel(stored.drop("period"))
    renewables = in_months(E.renewables_by_hour(production_events(spark, tables_dir)))
    declaration = (E.production_declaration(by_fuel, renewables)
                   .withColumn("Month", F.trunc(F.to_date("HourUTC"), "month"))
                   .withColumn("period", period))
    (declaration.hint("rebalance", "period").write.mode("overwrite")
     .partitionBy("period")
     .parquet(f"{out}/production_declaration"))
    written = spark.read.schema(declaration.schema).parquet(f"{out}/production_declaration")
    write_locale_csv(written, f"{out}/production_declaration_csv", partition_cols=["period"])
    return written.select(*MONTHLY_COLUMNS)


EMISSION_DECLARATION_MONTHLY_SQL = _BY_FUEL_SQL + _RENEWABLES_SQL + """
SELECT date_trunc('month', HourUTC)::DATE AS Month, HourUTC, PriceArea, ProductionType,
       Ellev, CO2125, CO2200, Solar, Hydro
FROM pd WHERE HourUTC >= TIMESTAMP '2023-01-01' AND HourUTC < TIMESTAMP '2025-01-01'
"""


def attach_plant_definitions(spark: SparkSession, tables_dir: str, now: datetime = REPORT_NOW) -> DataFrame:
    """Hourly plant readings joined with the plant register version valid at each
    hour and the plant's declared fuels."""
    start(spark)
    readings = E.plant_readings(production_events(spark, tables_dir))
    return E.attach_plant_definitions(readings, read_table(spark, tables_dir, "assets"),
                                      _declaration(spark, tables_dir), now.year)


def co2_intensity_monthly(spark: SparkSession, tables_dir: str, now: datetime = REPORT_NOW) -> DataFrame:
    """The declaration's headline figure: grams of CO2 per produced kWh, by month and area."""
    events = production_events(spark, tables_dir)
    return production.co2_intensity_monthly(emissions_by_area(spark, tables_dir, now), [
        (production.solar_production(events), ["Solar"]), (production.hydro_production(events), ["Hydro"]),
        (production.wind_production(events), ["Offshore", "Onshore"])])
