"""Joins: null-safe anti-join, as-of year choice, intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def null_safe_condition(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def new_rows(incoming: DataFrame, stored: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``incoming`` equal to no row of ``stored`` (null equals null)."""
    cols = list(cols or incoming.columns)
    return incoming.join(stored.select(*cols), null_safe_condition(incoming, stored, cols),
                         "left_anti")


def applicable_year(periods: DataFrame, period_col: str, years: DataFrame, year_col: str,
                    now_year: int, lookback: int = 5, out_col: str = "DeclarationYear") -> DataFrame:
    """As-of choice of a whole published year for each period.

    For a period in year Y the chosen year is the greatest published P with
    ``now_year - lookback < P <= Y``; periods with none are left out.

    Only distinct calendar years take part in the choice (a handful of rows, bounded
    by the calendar), so a running maximum over them in one task is cheap; the
    periods then meet the result in an equi-join on their year.
    """
    best = year_choice(periods.select(F.year(F.col(period_col)).alias("_y")), "_y",
                       years, year_col, now_year, lookback, out_col)
    return (periods.join(F.broadcast(best), F.year(F.col(period_col)) == F.col("_y"), "inner")
            .drop("_y"))


def year_choice(period_years: DataFrame, period_year_col: str, years: DataFrame,
                year_col: str, now_year: int, lookback: int = 5,
                out_col: str = "DeclarationYear") -> DataFrame:
    """Distinct period years ``_y`` with the published year that applies to each."""
    from pyspark.sql import Window

    wanted = (period_years.select(F.col(period_year_col).cast("int").alias("_k")).distinct()
              .withColumn("_p", F.lit(None).cast("int")).withColumn("_want", F.lit(True)))
    cand = (years.select(F.col(year_col).cast("int").alias("_k")).distinct()
            .where(F.col("_k") > F.lit(now_year - lookback))
            .withColumn("_p", F.col("_k")).withColumn("_want", F.lit(False)))
    running = Window.orderBy("_k").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (wanted.unionByName(cand)
            .withColumn(out_col, F.max("_p").over(running))
            .where(F.col("_want") & F.col(out_col).isNotNull())
            .select(F.col("_k").alias("_y"), F.col(out_col).cast("int").alias(out_col)))


def override_in_interval(value: Column, at: Column, start: Column, stop: Column,
                         replacement: Column) -> Column:
    """``replacement`` when ``start <= at <= stop`` (both ends included), else ``value``."""
    inside = (at >= start) & (at <= stop)
    return F.when(inside, replacement).otherwise(value)


#: Years after ``now`` covered by the year table; later dates use its last year.
YEAR_HORIZON = 100


def year_table(years: DataFrame, year_col: str, now_year: int, lookback: int = 5,
               out_col: str = "DeclarationYear", horizon: int = YEAR_HORIZON) -> DataFrame:
    """The applicable published year for every calendar year that can have one.

    Calendar years run from ``now_year - lookback + 1`` (earlier years have no
    candidate) to ``now_year + horizon``, a spine made from the parameters, so
    the table is built without scanning the periods at all.  Join it with
    ``attach_year``.
    """
    spark = years.sparkSession
    spine = spark.range(now_year - lookback + 1, now_year + horizon + 1).select(
        F.col("id").cast("int").alias("_y"))
    return year_choice(spine, "_y", years, year_col, now_year, lookback, out_col)


def attach_year(df: DataFrame, time_col: str, table: DataFrame, now_year: int,
                how: str = "inner", horizon: int = YEAR_HORIZON) -> DataFrame:
    """Join each row's year to ``year_table``; years past the horizon use its last
    year.  The table has at most ``lookback + horizon`` rows and is broadcast."""
    key = F.least(F.year(F.col(time_col)), F.lit(now_year + horizon))
    return df.join(F.broadcast(table), key == F.col("_y"), how).drop("_y")
