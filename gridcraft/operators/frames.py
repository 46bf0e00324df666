"""DataFrame building blocks: projections, grouped sums, pivots, ordering, paging.

Aggregations are written as single hash aggregates with conditional expressions,
so Spark combines partial results map-side before the shuffle: a hot key costs a
few partial rows per task, not a third of the input in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcraft.functions.timefmt import as_utc
from gridcraft.functions.numbers import decimal_comma_number, null_token, to_number


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename in mapping order; names that are absent are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def normalize_nulls(df: DataFrame, cols: Sequence[str], token: str = "null") -> DataFrame:
    """Treat the text ``token`` as a missing value in ``cols``."""
    return df.withColumns({c: null_token(c, token) for c in cols})


def coerce_numeric(df: DataFrame, cols: Sequence[str], strict: bool = False,
                   decimal_comma: bool = False) -> DataFrame:
    """Cast text columns to double; lenient mode turns bad text into null."""
    if decimal_comma:
        return df.withColumns({c: decimal_comma_number(c) for c in cols})
    return df.withColumns({c: to_number(c, strict) for c in cols})


def fill_missing(df: DataFrame, value: float = 0.0, cols: Sequence[str] | None = None) -> DataFrame:
    """Opt-in zero fill of numeric columns."""
    return df.na.fill(value, subset=list(cols) if cols else None)


def filter_period(df: DataFrame, col: str, start: datetime | str | None,
                  end: datetime | str | None) -> DataFrame:
    """Rows with ``start <= col < end``; a missing bound is no limit, and one without a
    zone is UTC."""
    start, end = (as_utc(t) if isinstance(t, datetime) else t for t in (start, end))
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col(col) < F.lit(end).cast("timestamp"))
    return df.where(cond)


def total_or_zero(c: Column | str) -> Column:
    """Sum skipping nulls, 0 when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def sum_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Grouped sums.  Rows with a null key are dropped; an all-null group gives 0."""
    return (df.dropna(subset=list(keys))
            .groupBy(*keys)
            .agg(*[total_or_zero(m).alias(m) for m in measures]))


def cell_sum(cond: Column, value: Column | str) -> Column:
    """Sum of ``value`` over rows matching ``cond``.

    Null when no row matches (an absent pivot cell), 0 when the matching rows all
    hold null.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.count(F.when(cond, F.lit(1))) > 0,
                  F.coalesce(F.sum(F.when(cond, v)), F.lit(0.0)))


def pivot_sum(df: DataFrame, keys: Sequence[str], category: str, values: Sequence[str],
              measure: str) -> DataFrame:
    """Sum per key and category, laid out one column per category value.

    The category list is fixed, so the schema is stable and no extra job is needed
    to discover the values.  A cell with no row is null.
    """
    return (df.dropna(subset=list(keys))
            .groupBy(*keys)
            .agg(*[cell_sum(F.col(category) == F.lit(v), measure).alias(v) for v in values]))


def pivot_mean(df: DataFrame, keys: Sequence[str], category: str, values: Sequence[str],
               measure: str) -> DataFrame:
    """Mean per key and category cell; repeated readings in a cell are averaged."""
    return (df.dropna(subset=list(keys))
            .groupBy(*keys)
            .agg(*[F.avg(F.when(F.col(category) == F.lit(v), F.col(measure))).alias(v)
                   for v in values]))


def column_totals(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row holding the sum of each column (0 when all are null)."""
    return df.agg(*[total_or_zero(c).alias(c) for c in cols])


def with_totals_row(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``rows`` plus one row of column sums, with null in every other column.

    Both branches read the same aggregated rows; Spark reuses the shuffle of the
    shared sub-plan, so the source is scanned once.
    """
    totals = column_totals(rows, measures)
    for c in rows.columns:
        if c not in measures:
            totals = totals.withColumn(c, F.lit(None).cast(rows.schema[c].dataType))
    return rows.unionByName(totals.select(*rows.columns))


def count_rows(df: DataFrame) -> DataFrame:
    """Row count as a one-row DataFrame (stays lazy)."""
    return df.agg(F.count(F.lit(1)).alias("Rows"))


def distinct_rows(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Whole-record de-duplication, leaving out ``exclude`` (e.g. arrival metadata).

    Null equals null.  Spark runs it as a hash aggregate with a map-side partial
    step, so repeated records are collapsed before the shuffle.
    """
    keep = [c for c in df.columns if c not in set(exclude)]
    return df.select(*keep).dropDuplicates()


def duplicate_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Every row of a key group after the first in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") > 1).drop("_rn")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order``.

    ``orderBy().limit()`` runs as a distributed take-ordered: each partition keeps
    its own top ``k`` and only those rows are merged.
    """
    out = df.orderBy(*order).limit(k)
    if rank_col:
        out = out.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return out


def page(df: DataFrame, order: Sequence[Column], limit: int, offset: int = 0,
         pos_col: str | None = None) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` in ``order``, with their position.

    Only ``offset + limit`` rows per partition reach the final merge.
    """
    out = df.orderBy(*order).limit(offset + limit).offset(offset)
    if pos_col:
        out = out.withColumn(pos_col, (F.row_number().over(Window.orderBy(*order))
                                       + F.lit(offset)).cast("int"))
    return out


def first_by_order(df: DataFrame, keys: Sequence[str], order_col: str,
                   where: Column | None = None) -> DataFrame:
    """For each key, the row with the smallest ``order_col`` (optionally filtered).

    Written as ``min(struct(order, row))`` so it is a partial aggregate, not a
    window over whole groups.
    """
    src = df if where is None else df.where(where)
    rest = [c for c in src.columns if c not in keys]
    picked = (src.groupBy(*keys)
              .agg(F.min(F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in rest]))
                   .alias("_first")))
    return picked.select(*keys, *[F.col("_first")[c].alias(c) for c in rest])


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
            keep: Sequence[str]) -> DataFrame:
    """For each key, the ``keep`` columns of the row that is greatest in ``order``."""
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(c) for c in keep])
    out = df.groupBy(*keys).agg(F.max(packed).alias("_last"))
    return out.select(*keys, *[F.col("_last")[c].alias(c) for c in keep])


def apply_steps(df: DataFrame, *steps) -> DataFrame:
    """Run user transform steps (table in, table out) in order."""
    for step in steps:
        df = df.transform(step)
    return df
