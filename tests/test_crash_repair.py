"""A job that stops while partitions are replaced loses no stored rows."""

from __future__ import annotations

import os
import shutil
import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from gridcraft.session import shared_dir
from gridcraft.sources import lake
from gridcraft.sources.lake import DatasetSpec

ROWS = "k bigint, day date, v bigint"


class Stopped(Exception):
    pass


def _fresh(spark, label):
    return f"{shared_dir(spark)}/test-{label}-{uuid.uuid4().hex[:8]}"


@pytest.fixture
def stop_at_replacement(monkeypatch):
    """The next write into ``path`` removes its partition of 2024 and stops there."""
    write = lake.write_event_time

    def arm(path):
        def stopping(df, spec, *args, **more):
            if spec.path == path:
                monkeypatch.setattr(lake, "write_event_time", write)
                shutil.rmtree(os.path.join(path.removeprefix("file:"), "year=2024"))
                raise Stopped
            write(df, spec, *args, **more)
        monkeypatch.setattr(lake, "write_event_time", stopping)
    return arm


def rows(spark, *values):
    return spark.createDataFrame([(k, date(year, 1, 1), v) for k, year, v in values], ROWS)


def test_merge_completes_what_a_stopped_one_began(spark, stop_at_replacement):
    spec = DatasetSpec(_fresh(spark, "merge"), rows(spark, (1, 2024, 1)).schema, "day", "YEAR")
    stage = _fresh(spark, "stage")
    lake.merge_into_event_time(spec.with_partitions(rows(spark, (1, 2023, 1), (2, 2024, 2))), spec, stage)
    stop_at_replacement(spec.path)
    with pytest.raises(Stopped):
        lake.merge_into_event_time(spec.with_partitions(rows(spark, (3, 2024, 3))), spec, stage)
    assert {r.k for r in lake.read_dataset(spark, spec).collect()} == {1}
    lake.merge_into_event_time(spec.with_partitions(rows(spark, (4, 2024, 4))), spec, stage)
    assert sorted(r.k for r in lake.read_dataset(spark, spec).collect()) == [1, 2, 3, 4]
    assert not lake.repair(spark, spec)


def test_upsert_completes_what_a_stopped_one_began(spark, stop_at_replacement):
    spec = DatasetSpec(_fresh(spark, "upsert"), rows(spark, (1, 2024, 1)).schema, "day", "YEAR")
    stage = _fresh(spark, "stage")

    def largest(found):
        return found.groupBy("k", "day", "year").agg(F.max("v").alias("v"))

    lake.upsert_partitions(spec.with_partitions(rows(spark, (1, 2024, 1), (2, 2024, 2))), spec, largest, stage)
    stop_at_replacement(spec.path)
    with pytest.raises(Stopped):
        lake.upsert_partitions(spec.with_partitions(rows(spark, (2, 2024, 5))), spec, largest, stage)
    lake.upsert_partitions(spec.with_partitions(rows(spark, (1, 2024, 0))), spec, largest, stage)
    assert sorted((r.k, r.v) for r in lake.read_dataset(spark, spec).collect()) == [(1, 1), (2, 5)]


def test_delete_completes_what_a_stopped_one_began(spark, stop_at_replacement):
    schema, stage = f"crash_{uuid.uuid4().hex[:8]}", _fresh(spark, "stage")
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{_fresh(spark, 'schema')}'")
    name = f"{schema}.rows"
    lake.publish_table(rows(spark, (1, 2023, 1), (2, 2024, 2), (3, 2024, 3)).withColumn("year", F.year("day").cast("string")), name, ["year"])
    stop_at_replacement(lake.published_spec(spark, name, ["year"]).path)
    with pytest.raises(Stopped):
        lake.delete_range(spark, name, ["year"], F.col("k") == 2, stage)
    table, gone = lake.delete_range(spark, name, ["year"], F.col("k") == 1, stage)
    assert gone == 1 and [r.k for r in table.collect()] == [3]
