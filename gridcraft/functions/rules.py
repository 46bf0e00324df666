"""Rule chains that give a category, and dictionary recoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def classify(rules: Sequence[tuple[Column, str]], default: str | None = None) -> Column:
    """Category from ordered rules where the **last** matching rule wins.

    This mirrors a sequence of assignments ``df.loc[cond, 'Cat'] = value`` in which
    a later assignment overwrites an earlier one.  A null condition never matches.
    """
    out = F.lit(default).cast("string")
    chain = None
    for cond, value in reversed(list(rules)):
        chain = F.when(cond, F.lit(value)) if chain is None else chain.when(cond, F.lit(value))
    if chain is None:
        return out
    return chain.otherwise(out)


def first_match(rules: Sequence[tuple[Column, str]], default: str | None = None) -> Column:
    """Category from ordered rules where the **first** matching rule wins."""
    return classify(list(reversed(list(rules))), default)


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Dictionary replacement; values not in ``mapping`` pass through."""
    col = F.col(c) if isinstance(c, str) else c
    chain = None
    for src, dst in mapping.items():
        cond = col == F.lit(src)
        chain = F.when(cond, F.lit(dst)) if chain is None else chain.when(cond, F.lit(dst))
    return col if chain is None else chain.otherwise(col)
