"""Jobs without an exact SQL statement, checked against brute force or planted cases."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import functions as F

from conftest import data_dir, duck
from gridcraft import schemas
from gridcraft.jobs import emissions, lake, telemetry
from gridcraft.plans import telemetry as P

UTC = timezone.utc


def test_quantiles_are_values_within_the_rank_bound(spark):
    got = telemetry.telemetry_value_quantiles(spark, data_dir("odd")).toPandas()
    vals = duck("odd").sql("SELECT DISTINCT ID, Tag, Value FROM sensor_readings WHERE Value IS NOT NULL").df()
    assert len(got) == vals.Tag.nunique()
    for row in got.itertuples():
        v = sorted(vals[vals.Tag == row.Tag].Value)
        n = len(v)
        assert n == row.N
        for p, q in [(0.05, row.P05), (0.5, row.P50), (0.95, row.P95)]:
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= max(0.01 * n, 1)


def test_distinct_tags_within_five_percent(spark):
    got = telemetry.telemetry_distinct_tags_approx(spark, data_dir("odd")).toPandas()
    exact = duck("odd").sql('SELECT CAST(CAST("Timestamp" AS DATE) AS VARCHAR) AS d, count(DISTINCT Tag) AS n '
                            'FROM sensor_readings GROUP BY 1').df()
    got["d"] = got.Day.astype(str)
    m = got.merge(exact, on="d")
    assert len(m) == len(exact) == len(got)
    assert ((m.ApproxTags - m.n).abs() <= 0.05 * m.n).all()


def test_leak_flag_fires_on_a_planted_drop_and_rise(spark):
    # Made-up station telemetry: steady pressure and flow for two days, then one
    # hour where pressure falls and flow jumps.
    start = datetime(2024, 1, 1, tzinfo=UTC)
    rows, i = [], 0
    for h in range(48):
        t = start + timedelta(hours=h)
        leak = h == 40
        for tag, base, wobble in [("ST1.PT0001.PV", 50.0, 0.2), ("ST1.FT0001.PV", 100.0, 1.0)]:
            i += 1
            value = base + wobble * ((h % 3) - 1)
            if leak:
                value = 40.0 if "PT" in tag else 150.0
            rows.append((i, t, tag, value, t))
    readings = spark.createDataFrame(rows, schemas.SENSOR_READINGS)
    master = spark.createDataFrame(
        [("ST1", "x", "x", "PT0001", "PV", None, "ST1.PT0001.PV", "A", "n", "bar"),
         ("ST1", "x", "x", "FT0001", "PV", None, "ST1.FT0001.PV", "A", "n", "Nm3/h")], schemas.TAG_MASTER)
    flagged = P.leak_signals(readings, master).where("Leak").collect()
    assert [r.HourUTC.replace(tzinfo=None) for r in flagged] == [datetime(2024, 1, 2, 16)]


def test_plant_definitions_match_a_pandas_join(spark):
    got = emissions.attach_plant_definitions(spark, data_dir("sf0.001")).toPandas()
    readings = emissions.plant_readings(spark, data_dir("sf0.001")).toPandas()
    assert len(got) == len(readings)
    assets = duck("sf0.001").sql("SELECT DISTINCT * FROM assets WHERE PRA_GSRN IS NOT NULL").df()
    for c in ["valid_fra", "valid_til"]:
        assets[c] = pd.to_datetime(assets[c]).dt.tz_localize(None)
    got["HourUTC"] = pd.to_datetime(got.HourUTC)
    for row in got.sample(min(200, len(got)), random_state=1).itertuples():
        a = assets[(assets.PRA_GSRN == row.GSRN) & (assets.valid_fra <= row.HourUTC)
                   & (assets.valid_til.isna() | (assets.valid_til > row.HourUTC))]
        if a.empty:
            assert pd.isna(row.AssetID)
        else:
            assert row.AssetID in set(a.ID)


def test_emission_csv_lines_read_back_to_the_area_rows(spark):
    lines = lake.export_locale_csv(spark, data_dir("sf0.001")).toPandas().line
    area = emissions.emissions_by_area(spark, data_dir("sf0.001")).toPandas()
    parts = lines.str.split(";", expand=True)
    assert len(parts) == len(area) and parts.shape[1] == 4
    parsed = {(h, a): (float(e.replace(",", ".")), float(c.replace(",", ".")))
              for h, a, e, c in parts.itertuples(index=False)}
    for row in area.itertuples():
        key = (pd.Timestamp(row.HourUTC).tz_localize(None).strftime("%Y-%m-%d %H:%M:%S"), row.PriceArea)
        assert parsed[key] == (row.Ellev, row.CO2125)


def test_monthly_declaration_job_is_idempotent(spark):
    from gridcraft.session import shared_dir
    import uuid
    out = f"{shared_dir(spark)}/test-monthly-{uuid.uuid4().hex[:8]}"
    first = emissions.emission_declaration_monthly(spark, data_dir("sf0.001"), out_dir=out).toPandas()
    second = emissions.emission_declaration_monthly(spark, data_dir("sf0.001"), out_dir=out).toPandas()
    assert len(first) == len(second)
    alloc = spark.read.parquet(f"{out}/production_allocation")
    assert alloc.count() == spark.read.parquet(f"{out}/plant_emissions").count()
    csv = spark.read.text(f"{out}/production_declaration_csv").where(~F.col("value").startswith("HourUTC"))
    assert csv.count() == len(first)
