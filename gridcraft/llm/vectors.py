"""Tables of vectors: which rows take part, and vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and holds neither nulls nor infinite or undefined numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def of_one_length(vectors: DataFrame, name: str, step: int = 1) -> tuple[DataFrame, int, int]:
    """The rows with every vector filled up with zeros to the longest one's length, rounded up
    to a multiple of ``step``; that length, and the number of rows."""
    found = vectors.agg(F.min(F.size(name)), F.max(F.size(name)), F.count("*")).first()
    width = -(-(found[1] or 0) // step) * step
    if found[0] != width:
        vectors = vectors.withColumn(name, F.concat(name, F.array_repeat(F.lit(0).cast(vectors.schema[name].dataType.elementType), F.lit(width) - F.size(name))))
    return vectors, width, found[2]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
