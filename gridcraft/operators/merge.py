"""Idempotent merge of arriving records into stored records.

A record's identity is the whole record (null equals null).  Stored rows always
stay, repeats included; each distinct incoming record that is not stored yet is
added once.  A revised value is therefore a new row, not an update, and merging
the same batch again adds nothing, so a retried batch is harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcraft.operators.joins import new_rows


def merge_unique(stored: DataFrame | None, incoming: DataFrame,
                 cols: Sequence[str] | None = None) -> DataFrame:
    """Stored rows plus the distinct incoming records not already stored.

    ``stored`` may be None (a missing partition counts as empty).  Columns missing
    on one side are filled with nulls.
    """
    cols = list(cols or incoming.columns)
    fresh = incoming.select(*cols).dropDuplicates()
    if stored is None:
        return fresh
    stored = stored.select(*[c if c in stored.columns else F.lit(None).cast(
        incoming.schema[c].dataType).alias(c) for c in cols])
    return stored.unionByName(new_rows(fresh, stored, cols))


def latest_state(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                 keep: Sequence[str], seen_col: str, seen_value: str) -> DataFrame:
    """Reduce rows to one current row per key, remembering the distinct values seen.

    ``rows`` may mix earlier state rows (which already hold an array ``seen_col``)
    and raw rows (which do not: pass them through ``as_state`` first).  The winner is
    the row greatest in ``order``; ``seen_col`` is the union of the seen arrays.
    The reduction is associative, commutative and idempotent, so arrivals may be
    applied in any batches, in any order, or twice.
    """
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(c) for c in keep])
    out = (rows.groupBy(*keys)
           .agg(F.max(packed).alias("_w"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_list(seen_col)))).alias(seen_col)))
    return out.select(*keys, *[F.col("_w")[c].alias(c) for c in keep], seen_col)


def as_state(rows: DataFrame, seen_value: str, seen_col: str) -> DataFrame:
    """Raw rows in state shape: the value to remember wrapped in a one-element array."""
    return rows.withColumn(seen_col, F.array(F.col(seen_value)))
