"""Plan checks: filters and columns reach the Parquet scan, dimensions are
broadcast, and no Python UDF runs in the main jobs."""

from __future__ import annotations

from conftest import data_dir
from gridcraft.jobs import auctions, emissions, production, reports, telemetry


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_energy_filter_and_columns_are_pushed_into_the_scan(spark):
    plan = _plan(production.hydro_production(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(PROD_HOVED_ENERGI), EqualTo(PROD_HOVED_ENERGI,Vandkraft)" in plan


def test_local_day_report_prefilters_the_raw_hour_text(spark):
    plan = _plan(reports.settlement_report(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(UTC_HOUR_TEXT_FULL" in plan and "LessThan(UTC_HOUR_TEXT_FULL" in plan


def test_declaration_is_broadcast_into_the_emission_join(spark):
    plan = _plan(emissions.plant_emissions(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_no_python_udf_in_main_jobs(spark):
    jobs = [production.wind_production, emissions.production_declaration, auctions.congestion_rent_frame,
            reports.area_hourly_balance, telemetry.telemetry_hourly_stats, telemetry.telemetry_leak_detection]
    for job in jobs:
        plan = _plan(job(spark, data_dir("sf0.001")))
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_hours_use_a_distributed_take_ordered(spark):
    plan = _plan(reports.top_production_hours(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
