"""Emission declarations: yearly plant factors applied to hourly plant readings.

Chain: ``clean_declaration`` (raw yearly text) and ``plant_readings`` (feed) meet
in ``plant_emissions``; the sums by fuel and area, and the declaration with solar
and hydro attached, are roll-ups of it.  A reading uses the declaration of one
whole published year (the latest within the look-back), never a per-plant latest
row; plants without a declaration in that year drop out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcraft.functions.numbers import decimal_comma_number, null_token, strip_prefix
from gridcraft.functions.rules import recode
from gridcraft.operators.frames import cell_sum, sum_by
from gridcraft.operators.joins import attach_year, year_choice, year_table

#: Fuel group names of the declaration (Danish) and their English names.  Wood
#: also arrives with a replacement character where the letter æ was lost.
FUEL_NAMES = {
    "Træ_mm": "Wood",
    "Tr�_mm": "Wood",
    "Affald": "Waste",
    "Halm": "Straw",
    "Olie": "Oil",
    "Naturgas": "NaturalGas",
    "Biogas": "BioGas",
    "Kul": "Coal",
}

#: Declaration number columns and their names after cleaning.
DECLARATION_NUMBERS = {
    "ElBrMWhLev": "ElBrMWhLev",
    "GJialtPerMWh": "FuelConsumptionGJ",
    "ElBrMWh": "ElBrMWh",
    "AndelElProd": "AndelEl",
    "CO2KWh": "CO2",
    "SO2KWh": "SO2",
    "NOxKWh": "NOx",
    "NmvocKWh": "Nmvoc",
    "CH4KWh": "CH4",
    "COKWh": "CO",
    "N2OKWh": "N2O",
    "PartiklerKWh": "Particles",
    "FlyveaskeKWh": "Flyash",
    "SlaggeKWh": "Slag",
    "AfsvovlKWh": "Desulp",
    "AffaldKWh": "Waste",
    "Faktor200": "Faktor200",
    "Faktor125": "Faktor125",
    "CO2oprKWh": "CO2oprKWh",
}

DECLARATION_COLUMNS = ["Year", "GSRN", "PriceArea", "ProductionType", "SCADA",
                       *DECLARATION_NUMBERS.values()]


def clean_declaration(raw: DataFrame) -> DataFrame:
    """Typed declaration rows from the delivered text.

    Identical rows count once.  ``GSRN`` drops the 4-character prefix of
    ``VrkGsrn``; numbers read a decimal comma, and text that is not a number
    (``''``, ``-``, ``i.a.``) is null; fuels are translated.
    """
    return raw.dropDuplicates().select(
        F.col("aar").try_cast("int").alias("Year"),
        strip_prefix("VrkGsrn", 4).alias("GSRN"),
        F.col("Prisomraade").alias("PriceArea"),
        recode("RapGrp", FUEL_NAMES).alias("ProductionType"),
        F.col("SCADA"),
        *[decimal_comma_number(src).alias(dst) for src, dst in DECLARATION_NUMBERS.items()],
    )


def declaration_for_period(months: DataFrame, declaration: DataFrame, now_year: int,
                           lookback: int = 5) -> DataFrame:
    """For each month, the whole declaration year that applies (or no row).

    ``months`` has a ``Month`` date column; ``declaration`` a ``Year`` column.
    """
    best = year_choice(months.select(F.year("Month").alias("_y")), "_y",
                       declaration.select("Year"), "Year", now_year, lookback)
    return (months.join(F.broadcast(best), F.year("Month") == F.col("_y"), "inner")
            .select("Month", "DeclarationYear"))


def plant_readings(events: DataFrame) -> DataFrame:
    """Hourly plant readings: ``GSRN, HourUTC, PriceArea, kWh``.

    Events without a plant id (null or the text ``null``) are dropped.
    """
    gsrn = null_token("PROD_GSRN")
    return events.where(gsrn.isNotNull()).select(
        gsrn.alias("GSRN"), "HourUTC", F.col("PRICE_AREA_CODE").alias("PriceArea"),
        F.col("Qnt").alias("kWh"))


def readings_with_factors(readings: DataFrame, declaration: DataFrame, now_year: int,
                          lookback: int = 5) -> DataFrame:
    """Each reading with every declared fuel row of its plant in the applicable year.

    The applicable year depends only on the reading's year, so it is chosen over
    distinct years and attached by a broadcast equi-join.  The declaration is joined on
    plant and year; Spark broadcasts it when its measured size allows.
    """
    best = year_table(declaration.select("Year"), "Year", now_year, lookback)
    dated = attach_year(readings, "HourUTC", best, now_year, "inner")
    decl = declaration.drop("PriceArea").withColumnRenamed("GSRN", "_dgsrn")
    return (dated.join(decl, (F.col("GSRN") == F.col("_dgsrn"))
                       & (F.col("DeclarationYear") == F.col("Year")), "inner")
            .drop("_dgsrn"))


ALLOCATION_COLUMNS = ["HourUTC", "PriceArea", "GSRN", "ProductionType", "Production_MWh",
                      "Version", "HeatPowerAllocation", "FuelAllocationMethod"]


def allocate_production(joined: DataFrame) -> DataFrame:
    """Production per reading and declared fuel: ``kWh * AndelEl / 1000`` MWh."""
    return joined.select(
        "HourUTC", "PriceArea", "GSRN", "ProductionType",
        (F.col("kWh") * F.col("AndelEl") / F.lit(1000.0)).alias("Production_MWh"),
        F.lit("").alias("Version"), F.lit("Grid").alias("HeatPowerAllocation"),
        F.lit("Total").alias("FuelAllocationMethod"))


#: The 15 emission measures in output order.
EMISSION_MEASURES = ["Ellev", "CO2", "CO2125", "CO2200", "SO2125", "NOx125", "Nmvoc125",
                     "CH4125", "CO125", "N2O125", "Particles125", "Flyash", "Slag125",
                     "Sulfid125", "Waste125"]

#: Measures scaled by ``Faktor125``: output name and the declaration factor used.
SCALED_125 = [("SO2125", "SO2"), ("NOx125", "NOx"), ("Nmvoc125", "Nmvoc"), ("CH4125", "CH4"),
              ("CO125", "CO"), ("N2O125", "N2O"), ("Particles125", "Particles"),
              ("Flyash", "Flyash"), ("Slag125", "Slag"), ("Sulfid125", "Desulp"),
              ("Waste125", "Waste")]


def emission_measures() -> list[Column]:
    """The 15 measures of one reading and fuel; any null input gives null."""
    kwh = F.col("kWh")
    co2 = kwh * F.col("CO2") / F.lit(1000.0)
    cols = [
        (kwh * F.col("AndelEl") / F.lit(1000.0)).alias("Ellev"),
        co2.alias("CO2"),
        (co2 * F.col("Faktor125")).alias("CO2125"),
        (co2 * F.col("Faktor200")).alias("CO2200"),
    ]
    cols += [(kwh * F.col(f) / F.lit(1000.0) * F.col("Faktor125")).alias(name)
             for name, f in SCALED_125]
    return cols


def plant_emissions(joined: DataFrame) -> DataFrame:
    """The 15 measures per plant, fuel and hour (not multiplied by the fuel share)."""
    return joined.select("HourUTC", "PriceArea", "GSRN", "ProductionType", *emission_measures())


def emissions_by_fuel(emissions: DataFrame) -> DataFrame:
    """Measures summed per hour, price area and fuel (null keys dropped)."""
    return sum_by(emissions, ["HourUTC", "PriceArea", "ProductionType"], EMISSION_MEASURES)


def emissions_by_area(by_fuel: DataFrame) -> DataFrame:
    """Delivered electricity and CO2 (125 percent method) per hour and price area."""
    return sum_by(by_fuel, ["HourUTC", "PriceArea"], ["Ellev", "CO2125"])


def renewables_by_hour(events: DataFrame) -> DataFrame:
    """Solar and hydro kWh per hour and area in one aggregate.

    A column is null where the hour and area has no event of that energy, and 0
    where its events all lack a value, matching the separate solar and hydro
    roll-ups.
    """
    energy = F.col("PROD_HOVED_ENERGI")
    src = (events.where(energy.isin("Sol", "Vandkraft"))
           .select("HourUTC", F.col("PRICE_AREA_CODE").alias("PriceArea"), energy.alias("E"), "Qnt")
           .dropna(subset=["HourUTC", "PriceArea"]))
    return (src.groupBy("HourUTC", "PriceArea")
            .agg(cell_sum(F.col("E") == F.lit("Sol"), "Qnt").alias("Solar"),
                 cell_sum(F.col("E") == F.lit("Vandkraft"), "Qnt").alias("Hydro")))


def production_declaration(by_fuel: DataFrame, renewables: DataFrame,
                           wind: DataFrame | None = None) -> DataFrame:
    """Per-fuel rows with the area's solar and hydro (and optionally wind) attached.

    The attached values repeat on every fuel row of an hour and area, so they must
    not be summed across fuels afterwards.
    """
    out = by_fuel.join(renewables, ["HourUTC", "PriceArea"], "left")
    if wind is not None:
        out = out.join(wind, ["HourUTC", "PriceArea"], "left")
    return out


def undeclared_plants(readings: DataFrame, declaration: DataFrame, now_year: int,
                      lookback: int = 5) -> DataFrame:
    """Plant-months with readings but no declaration row in the applicable year.

    Months with no applicable year count all their plants.  ``kWh`` sums the
    month's readings (0 if all null); ``Hours`` counts distinct reading hours.
    """
    best = year_table(declaration.select("Year"), "Year", now_year, lookback)
    dated = attach_year(readings.where(F.col("GSRN").isNotNull() & F.col("HourUTC").isNotNull()),
                        "HourUTC", best, now_year, "left")
    declared = declaration.select(F.col("GSRN").alias("_g"), F.col("Year").alias("_yr")).distinct()
    missing = dated.join(declared, (F.col("GSRN") == F.col("_g"))
                         & (F.col("DeclarationYear") == F.col("_yr")), "left_anti")
    hourly = (missing.groupBy("GSRN", F.trunc(F.to_date("HourUTC"), "month").alias("Month"), "HourUTC")
              .agg(F.sum("kWh").alias("kWh")))
    return (hourly.groupBy("GSRN", "Month")
            .agg(F.coalesce(F.sum("kWh"), F.lit(0.0)).alias("kWh"),
                 F.count(F.lit(1)).alias("Hours")))


def attach_plant_definitions(readings: DataFrame, assets: DataFrame, declaration: DataFrame,
                             now_year: int, lookback: int = 5) -> DataFrame:
    """Hourly plant readings with the plant's register version valid at that hour
    and the number of fuels it declared for the applicable year.

    ``CapacityFactor`` is the hour's energy over installed power (kWh / kW), the
    share of full load.  The register is matched on GSRN (an equi-join; a plant
    has one to three versions) and then on validity ``valid_fra <= hour <
    valid_til`` (open end when null).  Spark broadcasts
    either dimension when its measured size allows.
    """
    versions = (assets.dropDuplicates(["stmp_id"]).where(F.col("PRA_GSRN").isNotNull())
        .select(F.col("PRA_GSRN").alias("_g"), F.col("ID").alias("AssetID"),
                F.col("PRA_KATEGORI").alias("Category"), F.col("PRA_INST_EL_KW").alias("CapacityKW"),
                F.col("PRA_BBR_KOMMUNE").alias("MunicipalityCode"),
                F.col("valid_fra").alias("_from"), F.col("valid_til").alias("_to")))
    valid = ((F.col("GSRN") == F.col("_g")) & (F.col("HourUTC") >= F.col("_from"))
             & (F.col("HourUTC") < F.coalesce(F.col("_to"), F.lit("9999-12-31").cast("timestamp"))))
    with_asset = readings.join(versions, valid, "left").drop("_g", "_from", "_to")
    best = year_table(declaration.select("Year"), "Year", now_year, lookback)
    fuels = (declaration.groupBy(F.col("GSRN").alias("_dg"), F.col("Year").alias("_dy"))
        .agg(F.countDistinct("ProductionType").alias("DeclaredFuels")))
    return (attach_year(with_asset, "HourUTC", best, now_year, "left")
            .join(fuels, (F.col("GSRN") == F.col("_dg")) & (F.col("DeclarationYear") == F.col("_dy")), "left")
            .select("GSRN", "HourUTC", "PriceArea", "kWh", "AssetID", "Category", "CapacityKW",
                    "MunicipalityCode",
                    F.when(F.col("CapacityKW") > 0, F.col("kWh") / F.col("CapacityKW")).alias("CapacityFactor"),
                    "DeclarationYear", F.coalesce("DeclaredFuels", F.lit(0)).cast("long").alias("DeclaredFuels")))
