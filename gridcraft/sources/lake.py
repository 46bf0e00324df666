"""The event-time lake: Parquet tables partitioned by zero-padded time texts.

A dataset is a folder, a schema, a time column and a resolution.  Partition
values are text (``year=2023/month=01/...``) and are always read back with an
explicit text type, so a table read and written again keeps its folder names.

Writes replace only the partitions that receive rows (dynamic partition
overwrite).  Spark does that by removing a partition's folder and then moving the new
one into place, so a crash between the two loses the partition.  Merges, upserts and
deletes therefore stage their output first and note where it is beside the table
(``<table>.replacing``).  Whatever changes the table next first completes a
replacement that was noted and not finished (``repair``).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from gridcraft.functions.timefmt import (
    as_utc,
    partition_key_text, partition_names, partition_texts, time_key_text,
)
from gridcraft.operators.joins import new_rows
from gridcraft.sources.cursor import CursorStore


@dataclass(frozen=True)
class DatasetSpec:
    """Where a dataset lives and how it is filed.

    ``schema`` holds the data columns only; the partition columns follow from
    ``resolution`` (``NONE``, ``YEAR``, ``MONTH``, ``DAY``, ``HOUR`` or ``MINUTE``)
    and are derived from ``time_col``, unless ``partition_by`` names them.
    """

    path: str
    schema: T.StructType
    time_col: str
    resolution: str = "HOUR"
    #: Explicit partition text columns; when given they replace the time parts.
    partition_by: tuple[str, ...] = ()

    @property
    def partition_cols(self) -> list[str]:
        if self.partition_by:
            return list(self.partition_by)
        return partition_names(self.resolution)

    @property
    def full_schema(self) -> T.StructType:
        fields = list(self.schema.fields) + [
            T.StructField(c, T.StringType(), True) for c in self.partition_cols]
        return T.StructType(fields)

    def with_partitions(self, df: DataFrame, time_expr: Column | None = None) -> DataFrame:
        """Add the partition texts derived from the time column (or ``time_expr``)."""
        t = time_expr if time_expr is not None else F.col(self.time_col)
        return df.withColumns(partition_texts(t, self.resolution))


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet at ``path`` read with ``schema``; a missing folder is an empty table."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_dataset(spark: SparkSession, spec: DatasetSpec) -> DataFrame:
    """The whole dataset; a missing folder reads as an empty table."""
    return read_parquet_or_empty(spark, spec.path, spec.full_schema)


def read_partition(spark: SparkSession, spec: DatasetSpec, **values: str) -> DataFrame:
    """Rows of one partition, e.g. ``read_partition(spark, spec, year='2024', month='02')``.

    The predicate is on partition columns only, so just those folders are listed
    and read.  An absent partition gives no rows.
    """
    df = read_dataset(spark, spec)
    for name, value in values.items():
        if name not in spec.partition_cols:
            raise ValueError(f"{name} is not a partition column of {spec.path}")
        df = df.where(F.col(name) == F.lit(str(value)))
    return df


def read_range(spark: SparkSession, spec: DatasetSpec, start: datetime | None = None,
               end: datetime | None = None) -> DataFrame:
    """Rows with ``start <= time < end``; a missing bound means no limit.

    The range is applied twice: on the partition key text (prunes folders) and on
    the time column itself (pushed into the Parquet scan as a row-group filter).
    """
    start, end = (t if t is None else as_utc(t) for t in (start, end))
    df = read_dataset(spark, spec)
    res = spec.resolution.upper()
    if res != "NONE":
        key = partition_key_text(res)
        if start is not None:
            df = df.where(key >= F.lit(time_key_text(start, res)))
        if end is not None:
            df = df.where(key <= F.lit(time_key_text(end, res)))
    if start is not None:
        df = df.where(F.col(spec.time_col) >= F.lit(start).cast("timestamp"))
    if end is not None:
        df = df.where(F.col(spec.time_col) < F.lit(end).cast("timestamp"))
    return df


#: Per-write option: tasks commit their own files, so the job commit does not move
#: every file of a many-partition write one by one.  Every write below is either
#: idempotent or staged, so a partly committed failed job is repaired by its rerun.
TASK_COMMIT = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def write_parallelism(spark: SparkSession) -> int:
    """Tasks used to write a partitioned table: every core gets a share of the
    partitions (an explicit count, so adaptive execution does not merge them into
    one task that writes every folder in turn).  A task sorts its share, so there are
    no fewer than ``spark.sql.shuffle.partitions``, however few the cores."""
    return max(2, spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def distribute_for_write(df: DataFrame, parts: Sequence[str], files_per_partition: int = 1) -> DataFrame:
    """Hash-distribute rows on the partition columns for a partitioned write.

    Each partition folder is written by ``files_per_partition`` tasks: a salt taken
    from the record's hash spreads a hot partition (say, one hour holding a third
    of the rows) over several tasks and files.
    """
    n = write_parallelism(df.sparkSession)
    keys = [F.col(c) for c in parts]
    if files_per_partition > 1:
        keys.append(F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition)))
    return df.repartition(max(n, files_per_partition), *keys)


def write_event_time(df: DataFrame, spec: DatasetSpec, files_per_partition: int = 1,
                     max_records_per_file: int | None = None, mode: str = "overwrite") -> None:
    """Replace the partitions that receive rows; leave all others untouched.

    ``mode="append"`` adds files instead.  For a new table it does the same in a third of
    the time, as no folder has to be swapped.
    """
    out = df.select(*[f.name for f in spec.full_schema.fields])
    parts = spec.partition_cols
    if parts:
        out = distribute_for_write(out, parts, files_per_partition)
    writer = out.write.mode(mode).option("partitionOverwriteMode", "dynamic").options(**TASK_COMMIT)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(spec.path)


def write_keyed(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """One output per key combination (e.g. year, month, corridor); replaces only
    the combinations present in ``df``."""
    (distribute_for_write(df, partition_cols).write.mode("overwrite").options(**TASK_COMMIT)
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path))


#: Stands for a null partition text in partition keys; no time text holds it.
NULL_PART = "\u0002"


def _key_list(rows: Sequence[tuple]) -> list[str]:
    return ["\u0001".join(NULL_PART if v is None else str(v) for v in r) for r in rows]


def _partition_filter(parts: Sequence[str], keys: list[str]) -> Column:
    return F.concat_ws("\u0001", *[F.coalesce(F.col(c), F.lit(NULL_PART)) for c in parts]).isin(keys)


def touched_partitions(df: DataFrame, parts: Sequence[str]) -> list[tuple]:
    """The distinct partition values present in ``df`` (a short list, to the driver)."""
    return [tuple(r) for r in df.select(*parts).distinct().collect()]


#: What the note beside a table says when no replacement is under way.
FINISHED = "finished"


def _replacing(spark: SparkSession, spec: DatasetSpec) -> CursorStore:
    return CursorStore(spark, f"{spec.path.rstrip('/')}.replacing")


def staged_copy(spec: DatasetSpec, stage_root: str) -> DatasetSpec:
    """A place below ``stage_root`` for rows that are to replace some of ``spec``."""
    return replace(spec, path=f"{stage_root.rstrip('/')}/stage-{uuid.uuid4().hex[:12]}")


def replace_partitions(spark: SparkSession, spec: DatasetSpec, stage: DatasetSpec, files_per_partition: int = 1,
                       max_records_per_file: int | None = None) -> None:
    """Put the complete staged partitions in the place of the table's."""
    note = _replacing(spark, spec)
    note.save_text(stage.path)
    write_event_time(read_dataset(spark, stage), spec, files_per_partition, max_records_per_file)
    note.save_text(FINISHED)


def repair(spark: SparkSession, spec: DatasetSpec) -> bool:
    """Complete a replacement that a crash cut short; returns whether there was one."""
    staged = _replacing(spark, spec).load_text()
    if staged in (None, FINISHED):
        return False
    replace_partitions(spark, spec, replace(spec, path=staged))
    return True


def merge_into_event_time(batch: DataFrame, spec: DatasetSpec, stage_root: str,
                          mode: str = "rewrite", files_per_partition: int = 1,
                          max_records_per_file: int | None = None) -> int:
    """Merge a batch of records (with partition columns) into the dataset.

    Stored rows stay; each distinct batch record not stored yet is added once.
    Only partitions the batch touches are read and written.

    ``mode='rewrite'`` stages every partition that gains a record (its stored rows
    plus the new rows) in ``stage_root`` and then replaces those partitions,
    compacting them; partitions the batch touches without adding anything are
    left alone.
    ``mode='append'`` writes only the new rows as new files; a crash part-way is
    repaired by the next run of the same batch, which adds only what is missing.

    Returns the number of partitions written (-1 when the table was created).
    """
    spark = batch.sparkSession
    parts = spec.partition_cols
    cols = [f.name for f in spec.full_schema.fields]
    incoming = batch.select(*cols).dropDuplicates()
    repair(spark, spec)
    stored = read_dataset(spark, spec)
    if not stored.columns or stored.isEmpty():
        # Nothing stored yet: the distinct batch is the table.  A crash part-way
        # loses nothing; the rerun of the batch adds what is missing.
        write_event_time(incoming, spec, files_per_partition, max_records_per_file, mode="append")
        return -1
    touched = touched_partitions(incoming, parts) if parts else [()]
    if not touched:
        return 0
    if parts:
        stored = stored.where(_partition_filter(parts, _key_list(touched)))
    fresh = new_rows(incoming, stored, cols)
    if mode == "append":
        out = distribute_for_write(fresh, parts, files_per_partition) if parts else fresh
        writer = out.write.mode("append").options(**TASK_COMMIT)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(spec.path)
        return len(touched)
    # Only partitions that gain a record are rewritten: a replayed or re-sent
    # batch finds nothing new and writes nothing.
    gaining = touched_partitions(fresh, parts) if parts else ([()] if not fresh.isEmpty() else [])
    if not gaining:
        return 0
    if parts:
        keys = _key_list(gaining)
        stored = stored.where(_partition_filter(parts, keys))
        fresh = fresh.where(_partition_filter(parts, keys))
    stage = staged_copy(spec, stage_root)
    write_event_time(stored.unionByName(fresh), stage, files_per_partition, max_records_per_file, mode="append")
    replace_partitions(spark, spec, stage, files_per_partition, max_records_per_file)
    return len(gaining)


def publish_table(df: DataFrame, name: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` as a table of Spark's catalog, which keeps a list of its partitions."""
    (distribute_for_write(df, partition_cols).write.mode("errorifexists").options(**TASK_COMMIT)
     .format("parquet").partitionBy(*partition_cols).saveAsTable(name))


def published_spec(spark: SparkSession, name: str, partition_cols: Sequence[str]) -> DatasetSpec:
    """Where the catalog keeps a published table, and how it is filed."""
    where = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": name})
    path = where.where("col_name = 'Location'").select("data_type").first()[0]
    fields = [f for f in spark.table(name).schema.fields if f.name not in partition_cols]
    return DatasetSpec(path, T.StructType(fields), "", partition_by=tuple(partition_cols))


def delete_range(spark: SparkSession, name: str, partition_cols: Sequence[str], condition: Column,
                 stage_root: str) -> tuple[DataFrame, int]:
    """Delete the rows of a published table that match ``condition``.

    Partitions that keep some rows are replaced by a staged copy of those; partitions left
    without rows are dropped, with their folders.  No other is touched.  A null condition
    keeps the row.  Returns the table after the deletion and the number of deleted rows.
    """
    parts = list(partition_cols)
    spec = published_spec(spark, name, parts)
    if repair(spark, spec):
        spark.catalog.refreshTable(name)
    doomed = F.coalesce(condition, F.lit(False))
    table = spark.table(name)
    touched = (table.groupBy(*parts).agg(F.count_if(doomed).alias("gone"), F.count_if(~doomed).alias("kept"))
               .where("gone > 0").collect())
    kept = [tuple(r[c] for c in parts) for r in touched if r["kept"]]
    if kept:
        stage = staged_copy(spec, stage_root)
        write_event_time(table.where(~doomed & _partition_filter(parts, _key_list(kept))), stage, mode="append")
        replace_partitions(spark, spec, stage)
    for row in touched:
        if not row["kept"]:
            values = ", ".join(f"`{c}` = " + ("null" if row[c] is None else f"'{row[c]}'") for c in parts)
            spark.sql(f"ALTER TABLE {name} DROP PARTITION ({values})")
    spark.catalog.refreshTable(name)
    return spark.table(name), sum(r["gone"] for r in touched)


def upsert_partitions(batch_state: DataFrame, spec: DatasetSpec, combine, stage_root: str) -> int:
    """Upsert rows into a keyed table, rewriting only the partitions they touch.

    ``batch_state`` holds rows in the table's shape (``spec.full_schema``);
    ``combine`` reduces any set of such rows to one row per key.  It must be
    associative, commutative and idempotent, so batches may arrive in any order,
    in any split, or twice.  Stored rows of the touched partitions and the batch
    are combined, staged below ``stage_root`` and then replace those partitions.
    Returns the number of touched partitions (-1 when the table was created).
    """
    spark = batch_state.sparkSession
    parts = spec.partition_cols
    cols = [f.name for f in spec.full_schema.fields]
    batch_state = batch_state.select(*cols)
    repair(spark, spec)
    stored = read_dataset(spark, spec)
    if stored.isEmpty():
        # A crash part-way leaves whole rows; the rerun combines them with the batch again.
        write_event_time(combine(batch_state).select(*cols), spec, mode="append")
        return -1
    touched = touched_partitions(batch_state, parts) if parts else [()]
    if not touched:
        return 0
    if parts:
        stored = stored.where(_partition_filter(parts, _key_list(touched)))
    merged = combine(stored.unionByName(batch_state)).select(*cols)
    stage = staged_copy(spec, stage_root)
    write_event_time(merged, stage, mode="append")
    replace_partitions(spark, spec, stage)
    return len(touched)
