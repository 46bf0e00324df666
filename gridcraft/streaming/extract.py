"""Incremental extraction from a source table in id or revision-time slices.

A source is any DataFrame (a JDBC table with pushed-down predicates, or a lake
table).  Slices follow the source protocol - ``cursor < id <= cursor + range``
or ``cursor <= t < min(cursor + range, now - delay)``.  Slices
land in the ingest zone partitioned by slice, so re-running a slice after a crash
replaces exactly what it wrote; the cursor is saved after each written slice (or
group, if ``slices_per_job`` puts several into one job).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcraft.session import new_work_dir
from gridcraft.sources.cursor import CursorStore
from gridcraft.sources.lake import TASK_COMMIT

#: Slices of ids written at the same time, each by a Spark job of a few tasks.
SLICES_AT_ONCE = 16


def _write_slices(rows: DataFrame, path: str, partition_cols: list[str],
                  records_per_file: int) -> None:
    (rows
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**TASK_COMMIT)
     .option("maxRecordsPerFile", records_per_file)
     .partitionBy(*partition_cols).parquet(path))


def extract_by_id(source: DataFrame, id_col: str, cursor: CursorStore, sink: str,
                  start: int = 0, id_range: int = 1_000_000, slices_per_job: int = 1,
                  records_per_file: int = 10_000, landed_at: datetime | None = None,
                  stop_after_groups: int | None = None) -> int:
    """Drain rows with ids above the saved cursor, slice by slice, until caught up.

    The source is read once: its rows are first filed by id range, and a slice reads only
    the ranges it touches.  Slices are written side by side, and the cursor follows in
    their order, as soon as a slice and all before it are written.

    The cursor becomes the largest id taken.  Ranges without rows are skipped in one step
    (the protocol advances over them one range at a time).  With ``landed_at``, slices are
    filed under that hour.  The hour is saved before slices are written, so a restart after
    a crash files them under the same one and replaces what was written.  Whole-row repeats
    in the source land once.  Returns the final cursor.
    """
    spark = source.sparkSession
    cur = cursor.load_int(start)
    pending = CursorStore(spark, f"{cursor.path}-pending")
    ids = F.col(id_col)
    bounds = source.where(ids > F.lit(cur)).agg(F.min(id_col).alias("lo"), F.max(id_col).alias("hi")).collect()[0]
    if bounds["hi"] is None:
        return cur
    lo_id, hi_id = int(bounds["lo"]), int(bounds["hi"])
    origin = first = cur + ((lo_id - cur - 1) // id_range) * id_range
    path = new_work_dir(spark, "id-ranges")
    (source.where((ids > F.lit(cur)) & (ids <= F.lit(hi_id)))
     .withColumn("id_block", F.floor((ids - F.lit(origin) - F.lit(1)) / F.lit(id_range)))
     .repartition("id_block").dropDuplicates().write.partitionBy("id_block").parquet(path))
    filed = spark.read.schema(T.StructType([*source.schema.fields, T.StructField("id_block", T.LongType())])).parquet(path)

    def rows_of(after: int, last: int) -> DataFrame:
        blocks = F.col("id_block").between((after - origin) // id_range, (last - origin - 1) // id_range)
        return filed.where(blocks & (ids > F.lit(after)) & (ids <= F.lit(last))).drop("id_block")

    # The latest slice begun by an earlier run, and the hour that it and those before it are filed under.
    begun, begun_hour = (pending.load_text() or f"{start - 1} ").split(" ")
    groups = 0
    while first < hi_id and (stop_after_groups is None or groups < stop_after_groups):
        resumed = first <= int(begun)
        most = SLICES_AT_ONCE if stop_after_groups is None else min(SLICES_AT_ONCE, stop_after_groups - groups)
        slices: list[tuple[int, int, int]] = []
        while first < hi_id and len(slices) < most and resumed == (first <= int(begun)):
            last = first + id_range * slices_per_job
            taken = hi_id if last >= hi_id else rows_of(first, last).agg(F.max(id_col)).first()[0]
            if taken is None:
                after = filed.where((F.col("id_block") >= (last - origin) // id_range) & (ids > F.lit(last))).agg(F.min(id_col)).first()[0]
                first = last + ((after - last - 1) // id_range) * id_range
                continue
            slices.append((first, last, taken))
            first = taken
        hour = None
        if landed_at is not None:
            hour = begun_hour if resumed else landed_at.strftime("%Y-%m-%dT%H")
            if slices and not resumed:
                pending.save_text(f"{slices[-1][0]} {hour}")

        def write(part: tuple[int, int, int]) -> None:
            after, last, _ = part
            slice_no = F.floor((ids - F.lit(after) - F.lit(1)) / F.lit(id_range))
            rows = rows_of(after, last).withColumn("id_slice", (F.lit(after) + slice_no * F.lit(id_range)).cast("string"))
            if hour is None:
                _write_slices(rows, sink, ["id_slice"], records_per_file)
            else:
                _write_slices(rows.withColumn("arrival_hour", F.lit(hour)), sink, ["arrival_hour", "id_slice"], records_per_file)

        with ThreadPoolExecutor(SLICES_AT_ONCE) as pool:
            for (_, _, taken), _ in zip(slices, pool.map(inheritable_thread_target(spark)(write), slices)):
                cur = taken
                cursor.save_int(cur)
        groups += len(slices)
    return cur


def extract_by_time(source: DataFrame, time_col: str, cursor: CursorStore, sink: str,
                    start: datetime, now: datetime, span: timedelta = timedelta(days=7),
                    delay: timedelta = timedelta(days=1), slices_per_job: int = 1,
                    records_per_file: int = 5_000,
                    stop_after_groups: int | None = None) -> datetime:
    """Extract rows in revision-time slices up to ``now - delay``.

    Slice k is ``[c_k, min(c_k + span, now - delay))``; the cursor moves to each
    written group's end.  Identical rows land once; rows with equal keys but
    different revision times are all kept.  Returns the final cursor.
    """
    cur = cursor.load_time(start)
    end = now - delay
    groups = 0
    while cur < end:
        last = min(cur + span * slices_per_job, end)
        rows = source.where((F.col(time_col) >= F.lit(cur)) & (F.col(time_col) < F.lit(last)))
        k = F.floor((F.unix_micros(time_col) - F.lit(int(cur.timestamp() * 1_000_000)))
                    / F.lit(int(span.total_seconds() * 1_000_000)))
        slice_start = F.timestamp_micros(F.lit(int(cur.timestamp() * 1_000_000))
                                         + k * F.lit(int(span.total_seconds() * 1_000_000)))
        rows = rows.dropDuplicates().withColumn(
            "rev_slice", F.date_format(slice_start, "yyyy-MM-dd'T'HH:mm"))
        _write_slices(rows, sink, ["rev_slice"], records_per_file)
        cur = last
        cursor.save_time(cur)
        groups += 1
        if stop_after_groups is not None and groups >= stop_after_groups:
            break
    return cur
