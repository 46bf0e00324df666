"""Database sources and sinks over JDBC.

Reads split the query into parallel partitions (numeric bounds, or one predicate
per id or time slice) so executors each fetch a part; writes go in batches, each
partition in its own transaction.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession


def id_slice_predicates(column: str, cursor: int, id_range: int, slices: int) -> list[str]:
    """``cursor < id <= cursor + range`` slices as JDBC predicates, one per partition."""
    return [f"{column} > {cursor + i * id_range} AND {column} <= {cursor + (i + 1) * id_range}"
            for i in range(slices)]


def time_slice_predicates(column: str, start: datetime, end: datetime, slices: int) -> list[str]:
    """``start <= t < end`` split into equal slices as JDBC predicates."""
    step = (end - start) / slices
    out = []
    for i in range(slices):
        lo, hi = start + step * i, start + step * (i + 1)
        out.append(f"{column} >= TIMESTAMP '{lo:%Y-%m-%d %H:%M:%S}' AND {column} < TIMESTAMP '{hi:%Y-%m-%d %H:%M:%S}'")
    return out


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              predicates: Sequence[str] | None = None, column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int | None = None,
              fetch_size: int = 10_000, query_timeout: int = 240) -> DataFrame:
    """A table or ``(query) q`` as a DataFrame, read in parallel partitions.

    Give ``predicates`` (one partition each) or ``column``/``lower``/``upper``/
    ``partitions`` (numeric strides); otherwise the read is a single full snapshot
    (fine for small master-data tables).
    """
    props = {"fetchsize": str(fetch_size), "queryTimeout": str(query_timeout), **(properties or {})}
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "append", batch_size: int = 10_000, partitions: int | None = None,
               isolation: str = "READ_COMMITTED") -> None:
    """Write in batches of ``batch_size`` rows; each partition commits or rolls
    back as one transaction (the whole write is not atomic across partitions)."""
    out = df.repartition(partitions) if partitions else df
    props = {"batchsize": str(batch_size), "isolationLevel": isolation, **(properties or {})}
    out.write.jdbc(url, table, mode=mode, properties=props)
