"""Bounds in any time zone, plain numbers, malformed records, and merges of records
without a readable hour.  All rows are made up for the tests."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcraft.functions.numbers import decimal_comma_number, to_number
from gridcraft.functions.timefmt import as_utc, backfill_days
from gridcraft.operators.frames import filter_period
from gridcraft.session import new_work_dir
from gridcraft.sources.cursor import CursorStore
from gridcraft.sources.files import validate_records
from gridcraft.sources.lake import DatasetSpec, distribute_for_write, merge_into_event_time, read_dataset, read_range
from gridcraft.streaming.extract import extract_by_id

SCHEMA = T.StructType([T.StructField("at", T.TimestampType()), T.StructField("v", T.IntegerType())])
CET = timezone(timedelta(hours=1))


def _spec(spark, resolution="HOUR"):
    return DatasetSpec(f"{new_work_dir(spark, 'bounds')}/t", SCHEMA, "at", resolution)


def _rows(spark, spec, *values):
    return spec.with_partitions(spark.createDataFrame(list(values), SCHEMA))


@pytest.mark.parametrize("mode", ["rewrite", "append"])
def test_records_without_an_hour_are_kept_once(spark, mode):
    spec, stage, hour = _spec(spark), new_work_dir(spark, "stage"), datetime(2024, 1, 1, 5, tzinfo=timezone.utc)
    batches = [[(None, 1), (hour, 1)], [(None, 2), (None, 1)], [(None, 3), (hour, 2)]]
    for batch in [*batches, batches[1]]:
        merge_into_event_time(_rows(spark, spec, *batch), spec, stage, mode=mode)
    assert sorted((r["at"] is None, r["v"]) for r in read_dataset(spark, spec).collect()) == [
        (False, 1), (False, 2), (True, 1), (True, 2), (True, 3)]


def test_bounds_name_instants(spark):
    spec = _spec(spark)
    merge_into_event_time(_rows(spark, spec, (datetime(2024, 1, 1, 5, 30, tzinfo=timezone.utc), 1)), spec, new_work_dir(spark, "stage"))
    for lo in (datetime(2024, 1, 1, 5), datetime(2024, 1, 1, 5, tzinfo=timezone.utc), datetime(2024, 1, 1, 6, tzinfo=CET)):
        assert read_range(spark, spec, lo, lo + timedelta(hours=1)).count() == 1
        assert filter_period(read_dataset(spark, spec), "at", lo, lo + timedelta(hours=1)).count() == 1
    assert as_utc(datetime(2024, 1, 1, tzinfo=CET)) == datetime(2023, 12, 31, 23, tzinfo=timezone.utc)


def test_only_plain_numbers_are_numbers(spark):
    texts = ["12,5", "12.5", "-3", " 4 ", "1e3", "NaN", "Infinity", "1d", "1.5f", "1.234,5", "", "-", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(decimal_comma_number("t"), to_number("t")).collect()
    assert [r[0] for r in rows] == [12.5, 12.5, -3, 4, 1000, *[None] * 8]
    assert [r[1] for r in rows][1:] == [12.5, -3, 4, 1000, *[None] * 8]


def test_malformed_records_are_rejected(spark):
    texts = ['{"id":1,"v":2.5}', '{"id":1,"v":"abc"}', "not json", "[1]", '{"v":1}', None]
    valid, rejected = validate_records(spark.createDataFrame([(t,) for t in texts], "value string"),
                                       T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.DoubleType())]), ["id"])
    assert [tuple(r) for r in valid.collect()] == [(1, 2.5)]
    assert rejected.count() == 5


def test_days_to_reload():
    now = datetime(2024, 6, 20, 3, tzinfo=timezone.utc)
    assert [d.day for d in backfill_days(now)] == [9, 10, 11]
    assert [d.day for d in backfill_days(now, start=datetime(2024, 6, 5).date(), end=datetime(2024, 6, 30).date())] == [5, 6, 7, 8, 9, 10, 11]


def test_extraction_stopped_between_slices_ends_with_the_same_rows(spark):
    source, out = spark.range(1, 48).select("id", F.col("id").cast("string").alias("t")), f"{new_work_dir(spark, 'slices')}/{uuid.uuid4().hex}"
    for hour in range(1, 9):  # each run stops after one slice, an hour after the last
        extract_by_id(source, "id", CursorStore(spark, f"{out}/cursor"), f"{out}/rows", id_range=10,
                      landed_at=datetime(2024, 1, 1, hour), stop_after_groups=1)
    assert sorted(r["id"] for r in spark.read.parquet(f"{out}/rows").collect()) == list(range(1, 48))


def test_extraction_reads_its_source_as_often_for_many_slices_as_for_few(spark):
    read, out = spark.sparkContext.accumulator(0), f"{new_work_dir(spark, 'reads')}/{uuid.uuid4().hex}"

    def number(i):
        read.add(1)
        return i if i <= 60 else i + 10 ** 9  # a gap of many empty ranges

    source = spark.range(1, 101).select(F.udf(number, "long")("id").alias("id"))
    cursor = CursorStore(spark, f"{out}/cursor")
    assert extract_by_id(source, "id", cursor, f"{out}/rows", id_range=5) == cursor.load_int(0) == 10 ** 9 + 100
    landed = spark.read.parquet(f"{out}/rows")
    assert sorted(r["id"] for r in landed.collect()) == [*range(1, 61), *range(10 ** 9 + 61, 10 ** 9 + 101)]
    assert landed.select("id_slice").distinct().count() == 20 and read.value <= 400


def test_writes_are_dealt_to_as_many_tasks_as_the_session_asks_for(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        dealt = distribute_for_write(spark.range(100).select(F.col("id").cast("string").alias("day")), ["day"])
        assert dealt.rdd.getNumPartitions() == 60
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
