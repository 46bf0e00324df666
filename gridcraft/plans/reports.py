"""Published reports: local-day slices, municipality and settlement tables, flows.

Reports in Copenhagen local time take a UTC pre-filter on the raw hour text (it
reaches the Parquet scan) plus the exact local-day test.  Totals rows are
computed from the aggregated rows, and Spark reuses the aggregation's shuffle
for them, so the feed is scanned once.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcraft.functions.timefmt import COPENHAGEN, local_date, local_wall_time
from gridcraft.operators.frames import page, top_k, total_or_zero, with_totals_row
from gridcraft.plans.feeds import hour_text_range


def _local_days(events: DataFrame, first_day: str, end_day: str, zone: str) -> DataFrame:
    lo = datetime.fromisoformat(first_day) - timedelta(days=1)
    hi = datetime.fromisoformat(end_day) + timedelta(days=1)
    day = local_date("HourUTC", zone)
    return (events.where(hour_text_range(lo, hi))
            .where((day >= F.lit(date.fromisoformat(first_day)))
                   & (day < F.lit(date.fromisoformat(end_day)))))


def _mwh(cond) -> F.Column:
    return total_or_zero(F.when(cond, F.col("Qnt") / F.lit(1000.0)))


SETTLEMENT_MEASURES = ["SolarMWh", "OnshoreWindMWh", "OffshoreWindMWh", "HydroMWh",
                       "CentralMWh", "DecentralMWh", "CommercialMWh"]


def settlement_report(events: DataFrame, first_day: str, end_day: str,
                      zone: str = COPENHAGEN) -> DataFrame:
    """Hourly national production by technology for local days
    ``[first_day, end_day)``, with a totals row (null hour)."""
    energy, off, plant = (F.col("PROD_HOVED_ENERGI"), F.col("OFFSHORE"), F.col("PROD_VRK_TYPE"))
    other = ~F.coalesce(energy.isin("Sol", "Vind", "Vandkraft"), F.lit(False))
    rows = (_local_days(events, first_day, end_day, zone)
            .groupBy("HourUTC")
            .agg(_mwh(energy == F.lit("Sol")).alias("SolarMWh"),
                 _mwh((energy == F.lit("Vind")) & (off == F.lit("Onshore"))).alias("OnshoreWindMWh"),
                 _mwh((energy == F.lit("Vind")) & (off == F.lit("Offshore"))).alias("OffshoreWindMWh"),
                 _mwh(energy == F.lit("Vandkraft")).alias("HydroMWh"),
                 _mwh(other & (plant == F.lit("CEN"))).alias("CentralMWh"),
                 _mwh(other & (plant == F.lit("DEC"))).alias("DecentralMWh"),
                 _mwh(other & (plant == F.lit("COM"))).alias("CommercialMWh"))
            .select("HourUTC", local_wall_time("HourUTC", zone).alias("HourDK"),
                    *SETTLEMENT_MEASURES))
    return with_totals_row(rows, SETTLEMENT_MEASURES)


MUNICIPALITY_HOUR_MEASURES = ["SolarMWh", "OffshoreWindLt100MW_MWh", "OffshoreWindGe100MW_MWh",
                              "OnshoreWindMWh", "ThermalPowerMWh"]


def municipality_hour_report(events: DataFrame, first_day: str, end_day: str,
                             zone: str = COPENHAGEN) -> DataFrame:
    """Hourly production per municipality by technology for local days
    ``[first_day, end_day)``, with a totals row."""
    energy, off = F.col("PROD_HOVED_ENERGI"), F.col("OFFSHORE")
    small = F.coalesce(F.contains(F.col("PROD_EFF_CAT"), F.lit("<")), F.lit(False))
    is_off = F.coalesce(off == F.lit("Offshore"), F.lit(False))
    wind = energy == F.lit("Vind")
    rows = (_local_days(events, first_day, end_day, zone)
            .withColumnRenamed("CURRENT_MERGE_MUNICIPALITY_CODE", "MunicipalityNo")
            .where(F.col("MunicipalityNo").isNotNull())
            .groupBy("HourUTC", "MunicipalityNo")
            .agg(_mwh(energy == F.lit("Sol")).alias("SolarMWh"),
                 _mwh(wind & is_off & small).alias("OffshoreWindLt100MW_MWh"),
                 _mwh(wind & is_off & ~small).alias("OffshoreWindGe100MW_MWh"),
                 _mwh(wind & ~is_off).alias("OnshoreWindMWh"),
                 _mwh(F.col("PROD_POWER_TYPE") == F.lit("Termisk")).alias("ThermalPowerMWh")))
    return with_totals_row(rows, MUNICIPALITY_HOUR_MEASURES)


MUNICIPALITY_MONTH_MEASURES = ["OnshoreWindPower", "OffshoreWindPower", "SolarPower",
                               "CentralPower", "DecentralPower"]


def municipality_month_report(events: DataFrame, first_month: str, end_month: str,
                              zone: str = COPENHAGEN) -> DataFrame:
    """Monthly production per municipality by technology; months are local
    (``Month`` is the first day of the local month), ``[first_month, end_month)``."""
    energy, plant = F.col("PROD_HOVED_ENERGI"), F.col("PROD_VRK_TYPE")
    onshore = F.coalesce(F.col("OFFSHORE") == F.lit("Onshore"), F.lit(False))
    wind, sol = energy == F.lit("Vind"), energy == F.lit("Sol")
    other = ~F.coalesce(energy.isin("Vind", "Sol"), F.lit(False))
    cen = F.coalesce(plant == F.lit("CEN"), F.lit(False))
    month = F.trunc(local_date("HourUTC", zone), "month")
    lo = datetime.fromisoformat(first_month) - timedelta(days=1)
    hi = datetime.fromisoformat(end_month) + timedelta(days=1)
    return (events.where(hour_text_range(lo, hi))
            .withColumn("Month", month)
            .where((F.col("Month") >= F.lit(date.fromisoformat(first_month)))
                   & (F.col("Month") < F.lit(date.fromisoformat(end_month))))
            .withColumnRenamed("CURRENT_MERGE_MUNICIPALITY_CODE", "MunicipalityNo")
            .where(F.col("MunicipalityNo").isNotNull())
            .groupBy("Month", "MunicipalityNo")
            .agg(_mwh(wind & onshore).alias("OnshoreWindPower"),
                 _mwh(wind & ~onshore).alias("OffshoreWindPower"),
                 _mwh(sol).alias("SolarPower"),
                 _mwh(other & cen).alias("CentralPower"),
                 _mwh(other & ~cen).alias("DecentralPower")))


def local_day_production(events: DataFrame, zone: str = COPENHAGEN) -> DataFrame:
    """Daily kWh per local day, price area and main energy, with the number of
    distinct UTC hours (23 or 25 on clock-change days)."""
    keyed = (events.select(local_date("HourUTC", zone).alias("Day"),
                           F.col("PRICE_AREA_CODE").alias("PriceArea"),
                           F.col("PROD_HOVED_ENERGI").alias("MainEnergy"), "HourUTC", "Qnt")
             .dropna(subset=["Day", "PriceArea", "MainEnergy"]))
    hourly = keyed.groupBy("Day", "PriceArea", "MainEnergy", "HourUTC").agg(F.sum("Qnt").alias("kWh"))
    return (hourly.groupBy("Day", "PriceArea", "MainEnergy")
            .agg(total_or_zero("kWh").alias("kWh"), F.count(F.lit(1)).alias("Hours")))


def top_wind_hours(wind: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` UTC hours with the most national wind (offshore plus onshore,
    nulls as 0); ties go to the earlier hour."""
    national = (wind.groupBy("HourUTC")
                .agg(F.sum(F.coalesce(F.col("Offshore"), F.lit(0.0))
                           + F.coalesce(F.col("Onshore"), F.lit(0.0))).alias("Wind")))
    order = [F.col("Wind").desc(), F.col("HourUTC").asc()]
    ranked = top_k(national, order, k, rank_col="Rank")
    return ranked.select(F.col("Rank").cast("int"), "HourUTC", "Wind")


def page_flows(flows: DataFrame, connection: str | None, limit: int = 100,
               offset: int = 0) -> DataFrame:
    """One page of the newest flow rows of a connection, newest first.

    ``connection=None`` takes the smallest connection in the data (a one-row
    aggregate joined back, no driver round trip).
    """
    if connection is None:
        pick = flows.agg(F.min("Connection").alias("_c"))
        rows = flows.join(F.broadcast(pick), F.col("Connection") == F.col("_c")).drop("_c")
    else:
        rows = flows.where(F.col("Connection") == F.lit(connection))
    order = [F.col("HourUTC").desc(), F.col("InArea").asc_nulls_first(),
             F.col("OutArea").asc_nulls_first(), F.col("Qnt").asc_nulls_first()]
    out = page(rows, order, limit, offset, pos_col="Pos")
    return out.select("Pos", "HourUTC", "Connection", "InArea", "OutArea", "Qnt")


def net_exchange_by_area(flows: DataFrame) -> DataFrame:
    """Hourly import, export and net import per area.

    Each flow contributes an import to its in-area and an export to its out-area
    (both when they are equal), expanded in place and summed in one aggregate.
    """
    sides = F.array(
        F.struct(F.col("InArea").alias("Area"), F.col("Qnt").alias("imp"),
                 F.lit(None).cast("double").alias("exp")),
        F.struct(F.col("OutArea").alias("Area"), F.lit(None).cast("double").alias("imp"),
                 F.col("Qnt").alias("exp")))
    legs = flows.select("HourUTC", F.inline(sides)).dropna(subset=["HourUTC", "Area"])
    return (legs.groupBy("HourUTC", "Area")
            .agg(total_or_zero("imp").alias("Import"), total_or_zero("exp").alias("Export"))
            .withColumn("NetImport", F.col("Import") - F.col("Export")))


def area_hourly_balance(consumption: DataFrame, events: DataFrame, flows: DataFrame,
                        areas: tuple[str, ...] = ("DK1", "DK2")) -> DataFrame:
    """Consumption, production and net import side by side per hour and area.

    The three sources are tagged and unioned, then summed in a single aggregate
    (one shuffle for all three).  A column is null where its source has no row.
    """
    cons = consumption.select("HourUTC", F.col("PRICE_AREA_CODE").alias("PriceArea"),
                              F.col("Qnt").alias("c"), F.lit(1).alias("src"))
    prod = events.select("HourUTC", F.col("PRICE_AREA_CODE").alias("PriceArea"),
                         F.col("Qnt").alias("p"), F.lit(2).alias("src"))
    sides = F.array(
        F.struct(F.col("InArea").alias("PriceArea"), F.col("Qnt").alias("fi"),
                 F.lit(None).cast("double").alias("fo")),
        F.struct(F.col("OutArea").alias("PriceArea"), F.lit(None).cast("double").alias("fi"),
                 F.col("Qnt").alias("fo")))
    flow = flows.select("HourUTC", F.inline(sides)).withColumn("src", F.lit(3))
    allrows = (cons.unionByName(prod, allowMissingColumns=True)
               .unionByName(flow, allowMissingColumns=True)
               .where(F.col("PriceArea").isin(*areas) & F.col("HourUTC").isNotNull()))

    def present(tag: int, value):
        return F.when(F.count(F.when(F.col("src") == F.lit(tag), F.lit(1))) > 0, value)

    return (allrows.groupBy("HourUTC", "PriceArea")
            .agg(present(1, total_or_zero("c")).alias("ConsumptionKWh"),
                 present(2, total_or_zero("p")).alias("ProductionKWh"),
                 present(3, total_or_zero("fi") - total_or_zero("fo")).alias("NetImportKWh")))
