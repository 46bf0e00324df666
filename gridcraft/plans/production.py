"""Hourly production roll-ups by technology, area and municipality.

Inputs are production events from ``plans.feeds.production_events`` (distinct
records with ``HourUTC`` and ``Qnt`` in kWh).  Every roll-up is one hash aggregate
with conditional sums: filters on raw columns run before the de-duplication
shuffle, and the pivot columns are fixed so no job is spent discovering them.
Category matches are exact and case-sensitive, as the feed delivers them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcraft.functions.numbers import contains_or_false, decimal_comma_number
from gridcraft.functions.rules import classify
from gridcraft.functions.timefmt import local_date, parse_time
from gridcraft.operators.frames import cell_sum, pivot_mean, pivot_sum, sum_by, total_or_zero

HOUR_AREA = ["HourUTC", "PriceArea"]


def _by_main_energy(events: DataFrame, energy: str) -> DataFrame:
    return (events.where(F.col("PROD_HOVED_ENERGI") == F.lit(energy))
            .select("HourUTC", F.col("PRICE_AREA_CODE").alias("PriceArea"), "Qnt"))


def hydro_production(events: DataFrame) -> DataFrame:
    """Hydro (``Vandkraft``) kWh per UTC hour and price area."""
    return sum_by(_by_main_energy(events, "Vandkraft"), HOUR_AREA, ["Qnt"]) \
        .withColumnRenamed("Qnt", "Hydro")


def solar_production(events: DataFrame, band: str | None = None) -> DataFrame:
    """Solar (``Sol``) kWh per UTC hour and price area, optionally one size band."""
    src = events
    if band is not None:
        src = src.where(F.col("PROD_EFF_CAT") == F.lit(band))
    return sum_by(_by_main_energy(src, "Sol"), HOUR_AREA, ["Qnt"]) \
        .withColumnRenamed("Qnt", "Solar")


def wind_production(events: DataFrame) -> DataFrame:
    """Offshore and onshore wind kWh side by side per UTC hour and price area.

    ``OFFSHORE`` must be exactly ``Offshore`` or ``Onshore``; other rows drop.  A
    column with no event in its row is null; events that all lack a value give 0.
    """
    off = F.col("OFFSHORE")
    flagged = (events.where(off.isin("Offshore", "Onshore"))
               .select("HourUTC", F.col("PRICE_AREA_CODE").alias("PriceArea"),
                       (off == F.lit("Offshore")).alias("Offshore"), "Qnt"))
    return (flagged.dropna(subset=HOUR_AREA).groupBy(*HOUR_AREA)
            .agg(cell_sum(F.col("Offshore"), "Qnt").alias("Offshore"),
                 cell_sum(~F.col("Offshore"), "Qnt").alias("Onshore")))


WIND_CLASSES = ["OnshoreLt50", "OnshoreGe50", "OffshoreLt100", "OffshoreGe100"]


def wind_size_class(offshore: str = "OFFSHORE", category: str = "PROD_EFF_CAT"):
    """Size class of a wind event: anything not exactly ``Onshore`` (null included)
    counts as offshore; a size label containing ``<`` is the smaller class."""
    small = contains_or_false(category, "<")
    onshore = F.coalesce(F.col(offshore) == F.lit("Onshore"), F.lit(False))
    return (F.when(onshore & small, F.lit("OnshoreLt50"))
            .when(onshore, F.lit("OnshoreGe50"))
            .when(small, F.lit("OffshoreLt100"))
            .otherwise(F.lit("OffshoreGe100")))


def wind_by_size(events: DataFrame) -> DataFrame:
    """Wind kWh per UTC hour and municipality in four size classes."""
    wind = (events.where(F.col("PROD_HOVED_ENERGI") == F.lit("Vind"))
            .select("HourUTC", F.col("CURRENT_MERGE_MUNICIPALITY_CODE").alias("MunicipalityCode"),
                    wind_size_class().alias("Class"), "Qnt"))
    return pivot_sum(wind, ["HourUTC", "MunicipalityCode"], "Class", WIND_CLASSES, "Qnt")


PLANT_TYPES = {"COM": "CommercialProduction", "CEN": "CentralProduction",
               "DEC": "DecentralProduction"}


def plant_by_type(events: DataFrame) -> DataFrame:
    """kWh per UTC hour and price area for commercial, central and decentral plants.

    Events without a plant id (null or the text ``null``) and other plant types drop.
    """
    gsrn = F.col("PROD_GSRN")
    typed = (events.where(gsrn.isNotNull() & (gsrn != F.lit("null"))
                          & F.col("PROD_VRK_TYPE").isin(*PLANT_TYPES))
             .select("HourUTC", F.col("PRICE_AREA_CODE").alias("PriceArea"),
                     F.col("PROD_VRK_TYPE").alias("Type"), "Qnt"))
    out = pivot_sum(typed, HOUR_AREA, "Type", list(PLANT_TYPES), "Qnt")
    return out.withColumnsRenamed(PLANT_TYPES)


SOLAR_BANDS = ["GE40", "GE10LT40", "LT10"]


def solar_band(category: str = "PROD_EFF_CAT"):
    """``> 40 kW`` is GE40, ``10-40 kW`` is GE10LT40, anything else (null too) LT10."""
    c = F.col(category)
    return (F.when(c == F.lit("> 40 kW"), F.lit("GE40"))
            .when(c == F.lit("10-40 kW"), F.lit("GE10LT40"))
            .otherwise(F.lit("LT10")))


def solar_by_municipality(events: DataFrame, agg: str = "mean") -> DataFrame:
    """Solar per UTC hour and municipality in three size bands.

    ``agg='mean'`` averages repeated readings in a cell (nulls skipped);
    ``agg='sum'`` sums them instead.
    """
    solar = (events.where(F.col("PROD_HOVED_ENERGI") == F.lit("Sol"))
             .select("HourUTC", F.col("CURRENT_MERGE_MUNICIPALITY_CODE").alias("MunicipalityCode"),
                     solar_band().alias("Band"), "Qnt"))
    keys = ["HourUTC", "MunicipalityCode"]
    if agg == "sum":
        return pivot_sum(solar, keys, "Band", SOLAR_BANDS, "Qnt")
    if agg != "mean":
        raise ValueError("agg must be 'mean' or 'sum'")
    return pivot_mean(solar, keys, "Band", SOLAR_BANDS, "Qnt")


GRID_LOSS_FLAGS = ["GridAreaMarket", "GridAreaTSONet", "GridAreaInterConnector"]


def grid_loss(readings: DataFrame) -> DataFrame:
    """Grid loss per time and area split by the three ``X`` flags.

    A later flag in ``GRID_LOSS_FLAGS`` overrides an earlier one (interconnector
    beats TSO net beats market); rows with no flag drop.  Input columns:
    ``TimestampUTC, PriceArea, GridAreaMarket, GridAreaTSONet,
    GridAreaInterConnector, Qnt``.
    """
    cat = classify([(F.col(f) == F.lit("X"), f) for f in GRID_LOSS_FLAGS])
    tagged = readings.withColumn("Cat", cat).where(F.col("Cat").isNotNull())
    return pivot_sum(tagged, ["TimestampUTC", "PriceArea"], "Cat", GRID_LOSS_FLAGS, "Qnt")


def production_gaps(readings: DataFrame) -> DataFrame:
    """Runs of hours without a metered value between a plant's first and last metered hour.

    Only metered hours are read; a gap is a step of more than an hour to the next one.
    """
    metered = readings.where(F.col("kWh").isNotNull() & F.col("HourUTC").isNotNull()).select("GSRN", "HourUTC").distinct()
    following = F.lead("HourUTC").over(Window.partitionBy("GSRN").orderBy("HourUTC"))
    hours = ((F.unix_seconds("Next") - F.unix_seconds("HourUTC")) / 3600).cast("long") - 1
    return (metered.withColumn("Next", following).withColumn("Hours", hours).where("Hours > 0")
            .select("GSRN", (F.col("HourUTC") + F.expr("interval 1 hour")).alias("GapStart"),
                    (F.col("Next") - F.expr("interval 1 hour")).alias("GapEnd"), "Hours"))


def balance_party_production(readings: DataFrame, assets: DataFrame, links: DataFrame, actors: DataFrame) -> DataFrame:
    """Monthly production per balance party, by the party linked to each plant at each hour.

    Readings are summed per plant and hour before they meet the register, so each counts once
    however many links are valid; of those the latest, then the greatest party, counts.
    """
    versions = assets.select("stmp_id", F.col("PRA_GSRN").alias("_gsrn"), F.col("valid_fra").alias("_a"), F.col("valid_til").alias("_b")).distinct()
    spans = (links.join(versions, F.col("pra_c106") == F.col("stmp_id"))
             .select("_gsrn", "_a", "_b", F.col("valid_fra").alias("_from"), F.col("valid_til").alias("_to"), "ba_c14").distinct())
    hour = F.col("HourUTC")
    valid = ((F.col("GSRN") == F.col("_gsrn")) & (hour >= F.col("_a")) & (F.col("_b").isNull() | (hour < F.col("_b")))
             & (hour >= F.col("_from")) & (F.col("_to").isNull() | (hour < F.col("_to"))))
    party = (readings.groupBy("GSRN", "HourUTC").agg(F.sum("kWh").alias("kWh")).join(spans, valid, "left")
             .groupBy("GSRN", "HourUTC").agg(F.max(F.struct("_from", "ba_c14"))["ba_c14"].alias("PartyID"), F.max("kWh").alias("kWh")))
    names = actors.groupBy(F.col("stmp_id").alias("_party")).agg(F.max("BA_FULDT_NAVN").alias("PartyName"))
    return (party.groupBy(F.trunc(F.to_date("HourUTC"), "month").alias("Month"), "PartyID")
            .agg(F.count_distinct("GSRN").alias("Plants"), (F.coalesce(F.sum("kWh"), F.lit(0.0)) / 1000).alias("MWh"))
            .join(names, F.col("PartyID") == F.col("_party"), "left").select("Month", "PartyID", "PartyName", "Plants", "MWh"))


def co2_intensity_monthly(declared: DataFrame, renewables: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Grams of CO2 per produced kWh by month and area, as the ratio of the month's sums.

    ``declared`` has ``Ellev`` (MWh) and ``CO2125`` (kg); each of ``renewables`` is a table
    with the names of its kWh columns.
    """
    zero = F.lit(0.0)
    rows = declared.select("HourUTC", "PriceArea", F.col("Ellev").alias("d"), zero.alias("r"), F.col("CO2125").alias("c"))
    for table, columns in renewables:
        kwh = sum((F.coalesce(F.col(c), zero) for c in columns), zero)
        rows = rows.unionByName(table.select("HourUTC", "PriceArea", zero.alias("d"), kwh.alias("r"), zero.alias("c")))
    sums = rows.groupBy(F.trunc(F.to_date("HourUTC"), "month").alias("Month"), "PriceArea").agg(
        F.coalesce(F.sum("d"), zero).alias("DeclaredMWh"), (F.coalesce(F.sum("r"), zero) / 1000).alias("RenewableMWh"),
        F.coalesce(F.sum("c"), zero).alias("CO2Kg"))
    return sums.withColumn("GramsPerKWh", F.try_divide("CO2Kg", F.col("DeclaredMWh") + F.col("RenewableMWh")))


def full_load_hours(readings: DataFrame, assets: DataFrame) -> DataFrame:
    """Full-load hours and capacity factor per plant and UTC year.

    ``readings`` hold one row per ``GSRN`` and ``HourUTC``.  Each is divided by the capacity
    registered at its hour: that of the version valid then, the latest to begin if several are.
    A capacity that is null or not above 0 counts as none.  A plant's versions are few, so they
    travel as one list per plant and the readings are aggregated without being multiplied.
    """
    versions = (assets.where("PRA_GSRN IS NOT NULL").groupBy(F.col("PRA_GSRN").alias("GSRN"))
                .agg(F.collect_set(F.struct("valid_fra", "stmp_id", "PRA_INST_EL_KW", "valid_til")).alias("versions")))
    hour = F.col("HourUTC")
    valid = F.array_max(F.filter("versions", lambda v: (v["valid_fra"] <= hour) & (v["valid_til"].isNull() | (hour < v["valid_til"]))))
    capacity = valid["PRA_INST_EL_KW"]
    yearly = (readings.join(versions, "GSRN", "left").select("GSRN", F.year("HourUTC").alias("Year"), "Qnt", F.when(capacity > 0, capacity).alias("kW"))
              .groupBy("GSRN", "Year").agg(F.count("kW").alias("Hours"), F.count_if(F.col("kW").isNull()).alias("HoursWithoutCapacity"),
                                           F.sum(F.col("Qnt") / F.col("kW")).alias("FullLoadHours")))
    return yearly.withColumn("CapacityFactor", F.try_divide("FullLoadHours", "Hours"))


def late_changes(feed: DataFrame, published: datetime, now: datetime) -> DataFrame:
    """Daily production that events arriving from ``published`` up to ``now`` have changed.

    ``feed`` holds raw rows; an event arrives with the first of its equal records.  Old and
    new figures come from one pass: per day, area and main energy, the sum over all events and
    over those known at ``published``.
    """
    record = [c for c in feed.columns if c != "ingested_at"]
    events = (feed.where(F.col("ingested_at") < F.lit(now)).groupBy(*record).agg(F.min("ingested_at").alias("arrived"))
              .select(local_date(parse_time("UTC_HOUR_TEXT_FULL")).alias("Day"), F.col("PRICE_AREA_CODE").alias("PriceArea"),
                      F.col("PROD_HOVED_ENERGI").alias("MainEnergy"), "UTC_HOUR_TEXT_FULL", decimal_comma_number("READING_VALUE").alias("Qnt"),
                      (F.col("arrived") >= F.lit(published)).alias("late")).dropna(subset=["Day", "PriceArea", "MainEnergy"]))
    keys = ["Day", "PriceArea", "MainEnergy"]
    hourly = events.groupBy(*keys, "UTC_HOUR_TEXT_FULL").agg(
        F.sum("Qnt").alias("kWh"), F.sum(F.when(~F.col("late"), F.col("Qnt"))).alias("old"),
        F.count_if(~F.col("late")).alias("known"), F.count_if("late").alias("added"))
    return (hourly.groupBy(*keys)
            .agg(F.when(F.sum("known") > 0, total_or_zero("old")).alias("OldKWh"), total_or_zero("kWh").alias("kWh"),
                 F.count("*").alias("Hours"), F.sum("added").alias("AddedEvents"))
            .where("AddedEvents > 0"))
