"""Properties of the incremental jobs: idempotent merges, order-free upserts,
restartable extraction, stream equals batch."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from gridcraft import schemas
from gridcraft.jobs import lake, telemetry
from gridcraft.session import shared_dir
from gridcraft.sources.cursor import CursorStore
from gridcraft.sources.lake import merge_into_event_time, read_dataset
from gridcraft.sources.tables import read_table
from gridcraft.streaming.extract import extract_by_id, extract_by_time

UTC = timezone.utc


def _fresh(spark, label):
    return f"{shared_dir(spark)}/test-{label}-{uuid.uuid4().hex[:8]}"


def _small_readings(spark):
    # A slice of real readings plus odd rows: a whole-row copy, a re-send with a
    # new id and revised value, a null value and a very late arrival.
    base = read_table(spark, data_dir("sf0.001"), "sensor_readings").orderBy("ID").limit(300)
    extra = spark.createDataFrame([
        (9_000_000_001, datetime(2023, 5, 1, 10, 0, tzinfo=UTC), "T.X", 1.5, datetime(2023, 5, 1, 10, 1, tzinfo=UTC)),
        (9_000_000_001, datetime(2023, 5, 1, 10, 0, tzinfo=UTC), "T.X", 1.5, datetime(2023, 5, 1, 10, 1, tzinfo=UTC)),
        (9_000_000_002, datetime(2023, 5, 1, 10, 0, tzinfo=UTC), "T.X", 2.5, datetime(2023, 5, 3, 0, 0, tzinfo=UTC)),
        (9_000_000_003, datetime(2023, 5, 1, 11, 0, tzinfo=UTC), "T.X", None, datetime(2023, 5, 21, 0, 0, tzinfo=UTC)),
    ], schemas.SENSOR_READINGS)
    return base.unionByName(extra)


def test_event_time_merge_twice_equals_once_and_split_equals_whole(spark):
    rows = _small_readings(spark)
    whole = lake.telemetry_spec(_fresh(spark, "whole"))
    merge_into_event_time(whole.with_partitions(rows), whole, _fresh(spark, "stage"))
    merge_into_event_time(whole.with_partitions(rows), whole, _fresh(spark, "stage"))
    split = lake.telemetry_spec(_fresh(spark, "split"))
    late_first = rows.where(F.col("ID") % 2 == 1)
    for part in (late_first, rows.where(F.col("ID") % 2 == 0), late_first):
        for mode in ("rewrite", "append"):
            merge_into_event_time(split.with_partitions(part), split, _fresh(spark, "stage"), mode=mode)
    a = read_dataset(spark, whole).toPandas()
    b = read_dataset(spark, split).toPandas()
    assert len(a) == rows.distinct().count()
    assert_same_rows(a, b)


def test_current_values_do_not_depend_on_batches_or_replays(spark):
    rows = _small_readings(spark)
    one = telemetry.current_values_spec(_fresh(spark, "cv1"))
    telemetry.upsert_current_values(rows, one, _fresh(spark, "stage"))
    many = telemetry.current_values_spec(_fresh(spark, "cv2"))
    for part in (rows.where("ID % 3 = 2"), rows.where("ID % 3 = 0"), rows.where("ID % 3 = 1"),
                 rows.where("ID % 3 = 0")):
        telemetry.upsert_current_values(part, many, _fresh(spark, "stage"))
    def flat(spec):
        return (read_dataset(spark, spec)
                .withColumn("ids", F.array_join(F.col("ids").cast("array<string>"), ",")).toPandas())

    assert_same_rows(flat(one), flat(many))
    got = read_dataset(spark, one).where("Tag = 'T.X'").orderBy("Timestamp").collect()
    assert (got[0].Value, got[0].ID, len(got[0].ids)) == (2.5, 9_000_000_002, 2)


def test_extract_by_id_restarts_from_the_cursor(spark):
    src = _small_readings(spark)
    out = _fresh(spark, "extract")
    cursor = CursorStore(spark, f"{out}/cursor")
    extract_by_id(src, "ID", cursor, f"{out}/ingest", id_range=1000, slices_per_job=1, stop_after_groups=1)
    first = cursor.load_int(0)
    extract_by_id(src, "ID", cursor, f"{out}/ingest", id_range=1000, slices_per_job=1)
    assert cursor.load_int(0) == 9_000_000_003 and first < 9_000_000_003
    landed = spark.read.schema(schemas.with_text_columns(schemas.SENSOR_READINGS, ["id_slice"])).parquet(f"{out}/ingest")
    assert landed.count() == src.distinct().count() == landed.select("ID").distinct().count()


def test_extract_by_time_covers_the_range_once(spark):
    src = read_table(spark, data_dir("sf0.001"), "gas_allocations")
    out = _fresh(spark, "gas")
    cursor = CursorStore(spark, f"{out}/cursor")
    start, now = datetime(2023, 1, 1, tzinfo=UTC), datetime(2025, 3, 1, tzinfo=UTC)
    extract_by_time(src, "REV_DATE", cursor, f"{out}/ingest", start, now, slices_per_job=5, stop_after_groups=2)
    extract_by_time(src, "REV_DATE", cursor, f"{out}/ingest", start, now, slices_per_job=5)
    assert cursor.load_time(start) == datetime(2025, 2, 28, tzinfo=UTC)
    landed = spark.read.schema(schemas.with_text_columns(schemas.GAS_ALLOCATIONS, ["rev_slice"])).parquet(f"{out}/ingest")
    expected = src.where(F.col("REV_DATE") < F.lit(datetime(2025, 2, 28, tzinfo=UTC))).distinct()
    assert landed.drop("rev_slice").exceptAll(expected).count() == 0
    assert expected.exceptAll(landed.drop("rev_slice")).count() == 0


def test_cursor_values_survive_save_and_load(spark):
    store = CursorStore(spark, _fresh(spark, "cursor"))
    store.save_int(1234342166)
    assert store.load_int(0) == 1234342166
    t = datetime(2021, 1, 2, 10, 12, tzinfo=UTC)
    store.save_time(t)
    assert store.load_time(datetime(2000, 1, 1, tzinfo=UTC)) == t


def test_stream_equals_batch(spark):
    rows = _small_readings(spark)
    out = _fresh(spark, "stream")
    from gridcraft.streaming.event_time import write_ingest_time
    write_ingest_time(rows, f"{out}/stream", F.date_format("Inserted", "yyyy-MM-dd"), name="arrival_day")
    lake.stream_telemetry(spark, out, max_files_per_trigger=3)
    batch = lake.telemetry_spec(_fresh(spark, "batch"))
    merge_into_event_time(batch.with_partitions(rows), batch, _fresh(spark, "stage"))
    streamed = lake.telemetry_spec(f"{out}/events")
    assert_same_rows(read_dataset(spark, streamed).toPandas(), read_dataset(spark, batch).toPandas())
    # A second run over the same files finds nothing new.
    assert lake.stream_telemetry(spark, out) == 0


def test_area_sums_equal_fuel_sums(spark):
    from gridcraft.jobs import emissions
    by_area = emissions.emissions_by_area(spark, data_dir("sf0.001")).toPandas()
    pe = emissions.plant_emissions(spark, data_dir("sf0.001")).toPandas()
    direct = pe.groupby(["HourUTC", "PriceArea"], as_index=False)[["Ellev", "CO2125"]].sum(min_count=0)
    assert_same_rows(by_area, direct, rtol=1e-9)


def test_replayed_batch_rewrites_nothing(spark):
    rows = _small_readings(spark)
    spec = lake.telemetry_spec(_fresh(spark, "replay"))
    assert merge_into_event_time(spec.with_partitions(rows), spec, _fresh(spark, "stage")) == -1
    assert merge_into_event_time(spec.with_partitions(rows), spec, _fresh(spark, "stage")) == 0
    one_new = spark.createDataFrame(
        [(9_000_000_009, datetime(2023, 5, 1, 10, 30, tzinfo=UTC), "T.Y", 3.0, datetime(2023, 6, 1, tzinfo=UTC))],
        schemas.SENSOR_READINGS)
    assert merge_into_event_time(spec.with_partitions(rows.unionByName(one_new)), spec,
                                 _fresh(spark, "stage")) == 1
    assert read_dataset(spark, spec).count() == rows.distinct().count() + 1
