"""Hand-computed cases: congestion rent, emissions, merge, year choice, rules, time."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcraft.functions.numbers import round_half_even
from gridcraft.functions.timefmt import local_to_utc
from gridcraft.operators.joins import year_choice
from gridcraft.operators.merge import merge_unique
from gridcraft.plans import auctions as A
from gridcraft.plans import emissions as E
from gridcraft.plans import masterdata as M
from gridcraft.plans import production as P
from gridcraft.plans import feeds

AUCTION_SCHEMA = ("ordinal long, horizon string, year string, month string, corridor string, "
                  "response array<struct<results: array<struct<offeredCapacity: double, auctionPrice: double>>, "
                  "maintenances: array<struct<periodStart: string, periodStop: string, reducedOfferedCap: double>>>>")


def _auction(ordinal, horizon, year, month, corridor, cap, price, maint=None):
    return (ordinal, horizon, year, month, corridor,
            [{"results": [{"offeredCapacity": cap, "auctionPrice": price}],
              "maintenances": [maint] if maint else []}])


def test_congestion_rent_february_2021(spark):
    auctions = spark.createDataFrame([
        # An earlier record of the same filing with no result does not count.
        (1, "monthly", "2021", "01", "D1-DE", [{"results": [], "maintenances": []}]),
        _auction(2, "monthly", "2021", "01", "D1-DE", 100.0, 2.0,
                 {"periodStart": "2021-02-10T02:00", "periodStop": "2021-02-10T05:00",
                  "reducedOfferedCap": 40.0}),
        _auction(3, "monthly", "2021", "01", "DE-D1", 50.0, 1.0),
        _auction(4, "yearly", "2020", None, "D1-DE", 200.0, 0.5),
        _auction(5, "yearly", "2020", None, "DE-D1", 80.0, 0.25),
    ], AUCTION_SCHEMA)
    rates = spark.createDataFrame([("2020-12-30", 744.0), ("2021-02-01", 743.0),
                                   ("2021-02-02", 744.0), ("2021-02-02", 744.0)], "Date string, EUR double")
    rent = A.congestion_rent(spark, auctions, rates, ["D1-DE"], date(2021, 2, 1), date(2021, 3, 1)).toPandas()
    assert len(rent) == 672
    normal = rent[rent.ExportCapacitySold == -300]
    cut = rent[rent.ExportCapacitySold == -240]
    assert len(normal) == 668 and len(cut) == 4
    assert (normal.ImportCapacitySold == 130).all() and (normal.MonthRentEUR == 250).all()
    assert (normal.MonthRentDKK == 1858.75).all() and (normal.YearRentEUR == 120).all()
    assert (normal.YearRentDKK == 892.80).all()
    assert (cut.MonthRentEUR == 130).all() and (cut.MonthRentDKK == 966.55).all()
    assert sorted(cut.HourUTC.dt.hour) == [2, 3, 4, 5]


def test_congestion_rent_missing_corridor_gives_nulls_or_raises(spark):
    auctions = spark.createDataFrame([_auction(1, "monthly", "2021", "01", "D1-DE", 100.0, 2.0)],
                                     AUCTION_SCHEMA)
    rates = spark.createDataFrame([("2021-02-01", 743.0)], "Date string, EUR double")
    rent = A.congestion_rent(spark, auctions, rates, ["D1-DE"], date(2021, 2, 1), date(2021, 3, 1))
    assert rent.count() == 672
    assert rent.where(F.col("ImportCapacitySold").isNotNull()).count() == 0
    with pytest.raises(ValueError):
        A.congestion_rent(spark, auctions, rates, ["D1-DE"], date(2021, 2, 1), date(2021, 3, 1),
                          strict=True)


def test_every_day_of_a_month_has_24_hours(spark):
    months = spark.createDataFrame([(date(2021, 3, 1),), (date(2021, 10, 1),)], "Month date")
    hours = months.select("Month", F.explode(A.hours_of_month(F.col("Month"))).alias("h"))
    per_day = hours.groupBy(F.to_date("h")).count().toPandas()
    assert (per_day["count"] == 24).all() and len(per_day) == 31 + 31


def test_emissions_worked_example(spark):
    readings = spark.createDataFrame([("P1", datetime(2021, 5, 1, 10), "DK1", 2000.0)],
                                     "GSRN string, HourUTC timestamp, PriceArea string, kWh double")
    cols = ["Year", "GSRN", "ProductionType", "AndelEl", "CO2", "SO2", "NOx", "Nmvoc", "CH4", "CO",
            "N2O", "Particles", "Flyash", "Slag", "Desulp", "Waste", "Faktor125", "Faktor200"]
    decl = spark.createDataFrame([
        (2020, "P1", "Coal", 0.75, 600.0, 4.0) + (0.0,) * 10 + (0.5, 0.25),
        (2020, "P1", "Straw", 0.25, 0.0, 1.0) + (0.0,) * 10 + (0.5, 0.25),
    ], cols).withColumn("PriceArea", F.lit("DK1"))
    joined = E.readings_with_factors(readings, decl, now_year=2021)
    em = {r.ProductionType: r for r in E.plant_emissions(joined).collect()}
    assert (em["Coal"].Ellev, em["Coal"].CO2, em["Coal"].CO2125, em["Coal"].CO2200, em["Coal"].SO2125) == (1.5, 1200.0, 600.0, 300.0, 4.0)
    assert (em["Straw"].Ellev, em["Straw"].CO2, em["Straw"].SO2125) == (0.5, 0.0, 1.0)
    area = E.emissions_by_area(E.emissions_by_fuel(E.plant_emissions(joined))).collect()[0]
    assert (area.Ellev, area.CO2125) == (2.0, 600.0)


def test_year_choice_takes_a_whole_recent_year(spark):
    years = spark.createDataFrame([(2016,), (2020,)], "Year int")
    periods = spark.createDataFrame([(2019,), (2020,), (2021,)], "y int")
    got = {r._y: r.DeclarationYear for r in year_choice(periods, "y", years, "Year", 2021).collect()}
    assert got == {2020: 2020, 2021: 2020}


def test_merge_unique_worked_example(spark):
    stored = spark.createDataFrame([("a", 1), ("a", 1), ("b", None)], "k string, v int")
    incoming = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), ("b", None)], "k string, v int")
    out = sorted(merge_unique(stored, incoming).collect(), key=str)
    assert [tuple(r) for r in out] == sorted([("a", 1), ("a", 1), ("a", 2), ("b", None)], key=str)
    again = merge_unique(merge_unique(stored, incoming), incoming)
    assert again.count() == 4
    assert merge_unique(None, incoming).count() == 3


def _events(spark, rows):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in
                           ["PROD_HOVED_ENERGI", "PRICE_AREA_CODE", "CURRENT_MERGE_MUNICIPALITY_CODE",
                            "PROD_EFF_CAT", "OFFSHORE"]]
                          + [T.StructField("HourUTC", T.TimestampType()), T.StructField("Qnt", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def test_solar_pivot_means_or_sums_repeated_readings(spark):
    h = datetime(2021, 6, 1, 12)
    ev = _events(spark, [("Sol", "DK1", "101", "> 40 kW", None, h, 1.0),
                         ("Sol", "DK1", "101", "> 40 kW", None, h, 3.0)])
    assert P.solar_by_municipality(ev).collect()[0].GE40 == 2.0
    assert P.solar_by_municipality(ev, agg="sum").collect()[0].GE40 == 4.0


def test_wind_without_offshore_flag_is_large_offshore(spark):
    ev = _events(spark, [("Vind", "DK1", "101", None, None, datetime(2021, 6, 1), 5.0)])
    row = P.wind_by_size(ev).collect()[0]
    assert row.OffshoreGe100 == 5.0 and row.OnshoreLt50 is None


def test_grid_loss_interconnector_flag_wins(spark):
    rows = spark.createDataFrame([(datetime(2021, 6, 1), "DK1", "X", "X", "X", 7.0),
                                  (datetime(2021, 6, 1), "DK1", None, None, None, 9.0)],
                                 "TimestampUTC timestamp, PriceArea string, GridAreaMarket string, "
                                 "GridAreaTSONet string, GridAreaInterConnector string, Qnt double")
    row = P.grid_loss(rows).collect()[0]
    assert row.GridAreaInterConnector == 7.0 and row.GridAreaMarket is None and row.GridAreaTSONet is None


def test_export_flow_direction(spark):
    feed = spark.createDataFrame([("2021.06.01 10:00:00", "L1", "Eksport", "DK1", "DE", "DK", "-5", None)],
                                 "UTC_HOUR_TEXT_FULL string, FOREIGN_CONNECTION string, FOREIGN_IMPORT_EKSPORT string, "
                                 "FOREIGN_PRICE_AREA string, FOREIGN_CONNECTED_AREA string, FOREIGN_PLACEMENT string, "
                                 "NETTO_VALUE string, ingested_at timestamp")
    row = feeds.cross_border_flows(feed).collect()[0]
    assert (row.InArea, row.OutArea, row.Qnt) == ("DE", "DK1", 5.0)


def test_copenhagen_wall_clock_to_utc_on_change_days(spark):
    df = spark.createDataFrame([("2021-10-31 02:30:00",), ("2021-03-28 02:30:00",), ("2021-06-01 12:00:00",)], "t string")
    got = [r.u for r in df.select(F.date_format(local_to_utc(F.to_timestamp("t")), "yyyy-MM-dd HH:mm").alias("u")).collect()]
    assert got == ["2021-10-31 01:30", "2021-03-28 01:30", "2021-06-01 10:00"]


def test_rounding_matches_numpy_half_even(spark):
    values = [0.125, 1.015, 2.675, -0.125, 743.455, 1858.745]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.select(round_half_even("x", 2).alias("r")).collect()]
    assert got == [float(np.round(v, 2)) for v in values]
    assert got[:3] == [0.12, 1.01, 2.68]


def test_register_keeps_unlinked_category_m_with_null_validity(spark):
    assets = spark.createDataFrame([
        Row(ID=1, stmp_id=10, PRA_TILH_ANLAEG=None, PRA_GSRN="G1", PRA_KORT_NAVN="a", PRA_NAVN="A",
            PRA_KATEGORI="M", PRA_BBR_KOMMUNE=None, PRA_PLAC_TYPE=None, PRA_UTM_PRECISION=None,
            PRA_MODEL=None, PRA_FABRIKAT=None, PRA_UTM_X=None, PRA_UTM_Y=None, PRA_INST_EL_KW=None,
            PRA_ROTOR=None, PRA_NAV_HOEJDE=None, PRA_FULDLAST_SALDO=None, PRA_FULDLAST_KVOTE=None,
            PRA_IDRIFT=None, PRA_AFMELDT=None, PRA_FULDLAST_TIDSPUNKT=None,
            valid_fra=datetime(2020, 1, 1), valid_til=None)],
        "ID long, stmp_id long, PRA_TILH_ANLAEG long, PRA_GSRN string, PRA_KORT_NAVN string, PRA_NAVN string, "
        "PRA_KATEGORI string, PRA_BBR_KOMMUNE string, PRA_PLAC_TYPE string, PRA_UTM_PRECISION string, "
        "PRA_MODEL string, PRA_FABRIKAT string, PRA_UTM_X double, PRA_UTM_Y double, PRA_INST_EL_KW double, "
        "PRA_ROTOR double, PRA_NAV_HOEJDE double, PRA_FULDLAST_SALDO double, PRA_FULDLAST_KVOTE double, "
        "PRA_IDRIFT timestamp, PRA_AFMELDT timestamp, PRA_FULDLAST_TIDSPUNKT timestamp, "
        "valid_fra timestamp, valid_til timestamp")
    links = spark.createDataFrame([], "pra_c106 long, ba_c14 long, tso_c189 long, valid_fra timestamp, valid_til timestamp")
    actors = spark.createDataFrame([], "stmp_id long, BA_KORT_NAVN string, BA_FULDT_NAVN string, valid_fra timestamp, valid_til timestamp")
    rows = M.turbine_register(assets, links, actors).collect()
    assert len(rows) == 1 and rows[0].valid_from is None and rows[0].valid_to is None


def test_parent_chain_roots_depths_and_cycles(spark):
    edges = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 7), (7, 6), (8, 6)],
                                  "ID long, Parent long")
    from gridcraft.operators.graph import chain_roots
    got = {r.ID: (r.RootID, r.Depth) for r in chain_roots(edges).collect()}
    assert got[1] == (1, 0) and got[2] == (1, 1) and got[4] == (1, 3)
    assert got[5] == (5, 0)
    assert got[6] == (None, None) and got[7] == (None, None) and got[8] == (None, None)
