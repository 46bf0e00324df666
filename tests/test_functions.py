"""Column functions: plain number text, rule chains, recoding, feed numbers."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridcraft.functions.numbers import decimal_comma_number, latest_of, plain_number_text
from gridcraft.functions.rules import classify, first_match, recode
from gridcraft.functions.timefmt import shift_period, time_bucket


@settings(max_examples=3, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=200))
def test_plain_text_reads_back_to_the_same_double(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = df.select("x", plain_number_text("x", ",").alias("t")).collect()
    for row in out:
        assert "E" not in row.t
        back = float(row.t.replace(",", "."))
        assert back == row.x or (math.copysign(1, back) != math.copysign(1, row.x) and back == 0)


def test_last_matching_rule_wins_and_null_conditions_do_not_match(spark):
    df = spark.createDataFrame([("X", "X"), ("X", None), (None, None)], "a string, b string")
    rules = [(F.col("a") == "X", "A"), (F.col("b") == "X", "B")]
    got = [r.c for r in df.select(classify(rules).alias("c")).collect()]
    assert got == ["B", "A", None]
    got = [r.c for r in df.select(first_match(rules, "none").alias("c")).collect()]
    assert got == ["A", "A", "none"]


def test_recode_passes_unmapped_values_through(spark):
    df = spark.createDataFrame([("Kul",), ("Vind",), (None,)], "f string")
    got = [r.g for r in df.select(recode("f", {"Kul": "Coal"}).alias("g")).collect()]
    assert got == ["Coal", "Vind", None]


def test_feed_numbers_and_validity_bounds(spark):
    df = spark.createDataFrame([("12,5",), ("12.5",), ("",), ("n/a",), (None,)], "v string")
    assert [r.q for r in df.select(decimal_comma_number("v").alias("q")).collect()] == [12.5, 12.5, None, None, None]
    t = spark.createDataFrame([(1, 2, None), (1, 2, 3)], "a int, b int, c int")
    assert [r.m for r in t.select(latest_of("a", "b", "c").alias("m")).collect()] == [None, 3]


def test_periods_shift_by_days_months_and_years(spark):
    row = spark.sql("SELECT DATE '2024-02-29' AS d").select(
        shift_period("d", 1, "day"), shift_period("d", -1), shift_period("d", 1, "year")).first()
    assert [str(d) for d in row] == ["2024-03-01", "2024-01-29", "2025-02-28"]


def test_a_time_on_a_border_starts_the_next_bucket(spark):
    times = ["2024-01-01 00:14:59.999999", "2024-01-01 00:15:00", "2024-01-01 00:29:59", "2024-01-01 00:30:00"]
    got = spark.createDataFrame([(t,) for t in times], "t string").select(F.date_format(time_bucket(F.to_timestamp("t")), "HH:mm")).collect()
    assert [r[0] for r in got] == ["00:00", "00:15", "00:15", "00:30"]
