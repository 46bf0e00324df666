"""Sources and sinks: envelopes, validation, locale CSV, JSON records, OData reader,
event-time reads and deletes."""

from __future__ import annotations

import json
import os
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import EqualTo, IsNotNull

from conftest import assert_same_rows, data_dir
from gridcraft import schemas
from gridcraft.jobs import deliveries
from gridcraft.plans import emissions as E
from gridcraft.session import shared_dir
from gridcraft.sources import files, jdbc, odata
from gridcraft.sources.lake import (
    DatasetSpec, delete_range, publish_table, read_partition, read_range, write_event_time,
)
from gridcraft.sources.cursor import CursorStore
from gridcraft.sources.tables import read_table, select_range
from gridcraft.streaming.extract import extract_by_id, extract_by_time

UTC = timezone.utc


def _fresh(spark, label):
    return f"{shared_dir(spark)}/test-{label}-{uuid.uuid4().hex[:8]}"


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_unwrap_both_envelope_layouts(spark):
    schema = T.StructType([T.StructField("A", T.StringType()), T.StructField("B", T.StringType())])
    raw = spark.createDataFrame([
        (json.dumps({"d": {"results": [{"__metadata": {"uri": "x"}, "A": "1", "B": None},
                                       {"A": "2", "B": "y"}]}}),)], "value string")
    assert sorted(tuple(r) for r in files.unwrap_envelope(raw, schema).collect()) == [("1", None), ("2", "y")]
    raw2 = spark.createDataFrame([(json.dumps({"result": {"records": [{"A": "3", "B": "z"}]}}),)], "value string")
    assert [tuple(r) for r in files.unwrap_envelope(raw2, schema, layout="result.records").collect()] == [("3", "z")]


def test_validate_records_splits_valid_and_rejected(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.DoubleType())])
    raw = spark.createDataFrame([('{"id": 1, "v": 2.5}',), ('{"v": 1.0}',), ("not json",)], "value string")
    valid, rejected = files.validate_records(raw, schema, required=["id"])
    assert [tuple(r) for r in valid.collect()] == [(1, 2.5)]
    assert rejected.count() == 2


def test_declaration_csv_in_latin1_reads_like_the_table(spark):
    raw = read_table(spark, data_dir("sf0.001"), "plant_declaration")
    # In the Latin-1 file the wood group is spelled with the letter the table
    # shows as a replacement character.
    latin = raw.withColumn("RapGrp", F.regexp_replace("RapGrp", "\ufffd", "\u00e6"))
    path = _fresh(spark, "decl-csv")
    (latin.write.option("sep", ";").option("header", True).option("encoding", "ISO-8859-1").csv(path))
    back = files.read_locale_csv(spark, path, raw.columns)
    assert_same_rows(E.clean_declaration(back).toPandas(), E.clean_declaration(raw).toPandas())


def test_locale_csv_round_trips_doubles_exactly(spark):
    values = [1.23e-7, 1e7, -2.5e-5, 123.456, 0.1 + 0.2, 5e-324, 1.7976931348623157e308, None, 0.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, x double")
    path = _fresh(spark, "csv")
    files.write_locale_csv(df, path)
    back = files.read_locale_csv(spark, path, ["i", "x"], number_cols=["x"]).orderBy(F.col("i").cast("long"))
    assert [r.x for r in back.collect()] == values
    lines = spark.read.text(path).where(~F.col("value").startswith("i;")).collect()
    assert all("E" not in r.value and "." not in r.value for r in lines)


def test_json_records_round_trip_with_iso_times_and_nulls(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 31, 1, tzinfo=UTC), "L1", None, 2.5)],
                               "HourUTC timestamp, Connection string, InArea string, Qnt double")
    path = _fresh(spark, "json")
    assert files.write_json_records(df, path)
    text = spark.read.text(path).collect()[0].value
    assert '"HourUTC":"2024-03-31T01:00:00Z"' in text and '"InArea":null' in text
    assert [tuple(r) for r in files.read_json_records(spark, path, df.schema).collect()] == \
        [tuple(r) for r in df.collect()]
    assert not files.write_json_records(df.limit(0), _fresh(spark, "empty"))


def test_odata_reader_fetches_one_day_per_partition(spark):
    folder = _local(_fresh(spark, "odata"))
    for day, rows in {"2024-01-01": [{"A": "1", "B": "DK1"}, {"A": "2", "B": "DK2"}],
                      "2024-01-02": [{"A": "3", "B": "DK1"}]}.items():
        os.makedirs(f"{folder}/day={day}")
        with open(f"{folder}/day={day}/page-0.json", "w", encoding="utf-8") as fh:
            # Made-up service response for the test.
            fh.write(json.dumps({"d": {"results": [{"__metadata": {}, **r} for r in rows]}}) + "\n")
    odata.register(spark)
    df = (spark.read.format("gridcraft_odata").option("schema", "A string, B string")
          .option("start", "2024-01-01").option("end", "2024-01-03").option("folder", folder)
          .option("fetcher", "gridcraft.sources.odata:folder_fetch")
          .load())
    assert df.rdd.getNumPartitions() == 3
    assert sorted(r.A for r in df.collect()) == ["1", "2", "3"]
    # An equality test reaches the request, so fewer rows are fetched; others stay with Spark.
    picked = df.where("B = 'DK1' AND A > '1'")
    assert [r.A for r in picked.collect()] == ["3"]
    reader = odata.ODataFeedReader({"folder": folder, "filter": "A eq '1'"}, df.schema)
    kept = list(reader.pushFilters([EqualTo(("B",), "it's"), IsNotNull(("B",))]))
    assert kept == [IsNotNull(("B",))] and reader.options["filter"] == "A eq '1' and B eq 'it''s'"
    fetched = [len(odata.records_of(body)) for keep in ({}, {"filter": "B eq 'DK2'"})
               for body in odata.folder_fetch("2024-01-01", {"folder": folder, **keep})]
    assert fetched == [2, 1]


def test_jdbc_slice_predicates():
    assert jdbc.id_slice_predicates("ID", 100, 10, 2) == ["ID > 100 AND ID <= 110", "ID > 110 AND ID <= 120"]
    p = jdbc.time_slice_predicates("T", datetime(2024, 1, 1), datetime(2024, 1, 3), 2)
    assert p[1] == "T >= TIMESTAMP '2024-01-02 00:00:00' AND T < TIMESTAMP '2024-01-03 00:00:00'"


def test_partition_and_range_reads_prune_and_match_filters(spark):
    readings = read_table(spark, data_dir("sf0.001"), "sensor_readings")
    spec = DatasetSpec(_fresh(spark, "tel"), schemas.SENSOR_READINGS, "Timestamp", "DAY")
    write_event_time(spec.with_partitions(readings), spec)
    lo, hi = datetime(2024, 2, 28, 22, tzinfo=UTC), datetime(2024, 3, 1, 1, tzinfo=UTC)
    got = read_range(spark, spec, lo, hi)
    assert "PartitionFilters" in got._jdf.queryExecution().executedPlan().toString()
    expected = readings.where((F.col("Timestamp") >= F.lit(lo)) & (F.col("Timestamp") < F.lit(hi))).distinct()
    assert_same_rows(got.select(*schemas.SENSOR_READINGS.names).distinct().toPandas(), expected.toPandas())
    assert read_partition(spark, spec, year="1999", month="01").count() == 0
    assert read_range(spark, DatasetSpec(_fresh(spark, "none"), schemas.SENSOR_READINGS, "Timestamp")).count() == 0


def test_delete_drops_emptied_partitions_and_counts(spark):
    df = spark.createDataFrame([(date(2023, m, 1), f"{m:03d}", float(m)) for m in range(1, 13)]
                               + [(date(2024, 1, 1), "001", 13.0), (None, "002", 14.0)], "Month date, MunicipalityNo string, X double")
    schema = f"published_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{_fresh(spark, 'schema')}'")
    name = f"{schema}.months"
    publish_table(df.withColumn("year", F.date_format("Month", "yyyy")), name, ["year"])

    def years():
        return sorted(r.partition for r in spark.sql(f"SHOW PARTITIONS {name}").collect())

    table, n = delete_range(spark, name, ["year"], F.col("Month") >= F.lit(date(2023, 3, 1)), _fresh(spark, "stage"))
    assert n == 11 and sorted(r.X for r in table.collect()) == [1.0, 2.0, 14.0] and "year=2024" not in years() and len(years()) == 2
    table, n = delete_range(spark, name, ["year"], F.col("X") < 20, _fresh(spark, "stage"))
    assert n == 3 and table.count() == 0 and years() == []
    assert delete_range(spark, name, ["year"], F.col("X") < 20, _fresh(spark, "stage"))[1] == 0


def test_query_tables_binds_parameters_and_prunes(spark):
    from gridcraft.sources.tables import query_tables
    flows = read_table(spark, data_dir("sf0.001"), "flow_feed")
    df = query_tables(spark, "SELECT FOREIGN_CONNECTION, count(*) AS n FROM {flows} "
                             "WHERE FOREIGN_PRICE_AREA = :area GROUP BY 1",
                      {"flows": flows}, {"area": "DK1"})
    expected = flows.where("FOREIGN_PRICE_AREA = 'DK1'").groupBy("FOREIGN_CONNECTION").count()
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, expected.collect()))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "FOREIGN_PRICE_AREA" in plan
    assert not spark.catalog.tableExists("flows")


def test_select_range_binds_names_and_orders(spark):
    table = spark.createDataFrame([(h, datetime(2024, 1, 1, h)) for h in range(6)], "`a b` int, at timestamp")
    got = select_range(spark, table, ["a b"], "at", datetime(2024, 1, 1, 1), datetime(2024, 1, 1, 4), newest_first=True)
    assert [r["a b"] for r in got.collect()] == [3, 2, 1]


def test_delivered_files_are_read_by_their_own_headers(spark):
    """Two made-up deliveries: other column orders, a further column, a missing one."""
    folder = _local(_fresh(spark, "delivered"))
    os.makedirs(folder)
    for name, text in {"a.csv": 'aar;RapGrp;CO2\r\n2022;Træ_mm;1,5\r\n2022;"x;""y""";-\r\n',
                       "b.csv": "CO2;Note;aar\n 2,25;ny; 2023\ni.a.;;\n", "c.csv": "aar;RapGrp;CO2\n"}.items():
        with open(f"{folder}/{name}", "w", encoding="latin-1", newline="") as file:
            file.write(text)
    got = files.read_delivered_csv(spark, folder, ["aar", "RapGrp", "CO2"], ["CO2"]).collect()
    assert {tuple(r) for r in got} == {("2022", "Træ_mm", 1.5), ("2022", 'x;"y"', None), (" 2023", None, 2.25), (None, None, None)}
    assert len(got) == 4


def test_json_arrays_are_checked_field_by_field(spark):
    """Made-up deliveries: an array on one line and over many, wrong types, and a broken file."""
    folder = _local(_fresh(spark, "arrays"))
    os.makedirs(folder)
    good = '{"UTC_HOUR_TEXT_FULL": "2024.01.01 00:00:00", "PRICE_AREA_CODE": "DK1", "READING_VALUE": "%s"}'
    for name, text in {"a.json": "[" + good % "-1.5" + ",\n" + good % "1 " + ", " + (good % "2").replace('"DK1"', "null") + "]",
                       "b.json": '[\n{"READING_VALUE": 3, "PRICE_AREA_CODE": "DK2",\n"UTC_HOUR_TEXT_FULL": "2024.01.01 00:00:00"}\n,'
                                 '{"UTC_HOUR_TEXT_FULL": "2024.02.30 00:00:00"}]', "c.json": '[{"READING_VALUE"'}.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    out = _fresh(spark, "landed")
    got = sorted((r.READING_VALUE or "", r.InvalidField or "") for r in deliveries.land_json_deliveries(spark, folder, out_dir=out).collect())
    assert got == [("", "UTC_HOUR_TEXT_FULL"), ("", "UTC_HOUR_TEXT_FULL"), ("-1.5", ""), ("1 ", "READING_VALUE"), ("2", "PRICE_AREA_CODE"), ("3", "READING_VALUE")]
    assert spark.read.json(f"{out}/ingest").count() == 1 and spark.read.parquet(f"{out}/quarantine").count() == 5


def test_files_hold_no_more_rows_than_asked(spark):
    source = spark.range(1, 101).select("id", F.timestamp_seconds("id").alias("t"))
    out = _fresh(spark, "chunks")
    extract_by_id(source, "id", CursorStore(spark, f"{out}/cursor"), f"{out}/ids", id_range=60, records_per_file=7)
    extract_by_time(source, "t", CursorStore(spark, f"{out}/times"), f"{out}/slices", datetime(1970, 1, 1, tzinfo=UTC), datetime(1970, 1, 3, tzinfo=UTC), records_per_file=7)
    for path in ("ids", "slices"):
        sizes = [r["count"] for r in spark.read.parquet(f"{out}/{path}").groupBy(F.input_file_name()).count().collect()]
        assert sum(sizes) == 100 and max(sizes) == 7
