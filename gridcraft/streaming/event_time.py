"""Streaming raw records from the ingest zone into event-time tables.

The ingest zone holds files filed by arrival time.  A file stream over it feeds
``foreachBatch``, where each batch is merged into the event-time table with
``merge_into_event_time``: only partitions the batch touches are read and
written, and a record already stored is never added again.  There is no
watermark, so a row is never dropped for being late; the stored table itself is
the de-duplication state.  Progress is checkpointed after every batch, and a
replayed batch (after a crash between the write and the checkpoint) adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcraft.sources.lake import TASK_COMMIT, DatasetSpec, merge_into_event_time


def write_ingest_time(df: DataFrame, path: str, arrival: Column,
                      name: str = "arrival_hour", max_records_per_file: int | None = None) -> bool:
    """Land raw records under their arrival time (e.g. the arrival hour text).

    Records are appended; an empty batch writes nothing.  Returns whether rows
    were written.
    """
    if df.isEmpty():
        return False
    out = df.withColumn(name, arrival)
    out = out.repartition(max(2, df.sparkSession.sparkContext.defaultParallelism), F.col(name))
    writer = out.write.mode("append").options(**TASK_COMMIT).partitionBy(name)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    return True


def merge_stream(spark: SparkSession, source_path: str, source_schema: T.StructType,
                 spec: DatasetSpec, checkpoint: str, stage_root: str,
                 prepare: Callable[[DataFrame], DataFrame], mode: str = "rewrite",
                 max_files_per_trigger: int = 1000, files_per_partition: int = 1,
                 query_name: str | None = None) -> int:
    """Run the ingest-zone stream to the end of the available files.

    ``prepare`` turns a batch of raw rows into records with the table's columns
    and partition texts.  Uses ``availableNow``: all files present at the start are
    processed in batches of at most ``max_files_per_trigger`` files, then the query
    stops; the next run resumes from the checkpoint.  Returns the number of
    batches run.
    """
    batches = []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into_event_time(prepare(batch), spec, f"{stage_root}/batch-{batch_id}", mode=mode,
                              files_per_partition=files_per_partition)
        batches.append(batch_id)

    stream = (spark.readStream.schema(source_schema)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_path))
    writer = (stream.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return len(batches)


def with_text_partitions(schema: T.StructType, names: Sequence[str]) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(n, T.StringType(), True) for n in names])
