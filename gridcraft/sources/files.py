"""File formats at the edges of the lake: JSON records, locale CSV, envelopes.

Readers always take an explicit schema.  Writers format times and numbers with
built-in expressions so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcraft.functions.numbers import decimal_comma_number, with_plain_number_texts
from gridcraft.functions.timefmt import ISO_UTC_FORMAT, SQL_TIME_FORMAT

LATIN_1 = "ISO-8859-1"


def read_json_records(spark: SparkSession, path: str, schema: T.StructType,
                      array: bool = False) -> DataFrame:
    """Records from JSON Lines files, or from files holding one JSON array
    (``array=True``).  Timestamps are read as ISO 8601."""
    reader = (spark.read.schema(schema).option("timestampFormat", ISO_UTC_FORMAT)
              .option("mode", "PERMISSIVE"))
    if array:
        reader = reader.option("multiLine", True)
    return reader.json(path)


def write_json_records(df: DataFrame, path: str, partition_cols: Sequence[str] = (),
                       mode: str = "overwrite") -> bool:
    """JSON Lines with ISO timestamps and explicit nulls, replacing those at ``path``.  An empty frame writes
    nothing; returns whether anything was written."""
    if df.isEmpty():
        return False
    writer = (df.write.mode(mode).option("timestampFormat", ISO_UTC_FORMAT)
              .option("ignoreNullFields", False))
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.json(path)
    return True


def read_locale_csv(spark: SparkSession, path: str, columns: Sequence[str],
                    number_cols: Sequence[str] = (), encoding: str = LATIN_1,
                    header: bool = True, sep: str = ";",
                    keep: Sequence[str] | None = None) -> DataFrame:
    """Semicolon CSV in a given encoding with decimal-comma numbers.

    Every column is read as text under the given ``columns`` names (a headerless
    file takes them in order); ``number_cols`` are then read as numbers, text that
    is not a number becoming null.  ``keep`` selects a column subset.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    df = (spark.read.schema(schema).option("sep", sep).option("header", header)
          .option("encoding", encoding).option("enforceSchema", True).csv(path))
    df = df.withColumns({c: decimal_comma_number(c) for c in number_cols})
    return df.select(*keep) if keep else df


def read_delivered_csv(spark: SparkSession, path: str, columns: Sequence[str], number_cols: Sequence[str] = (),
                       encoding: str = LATIN_1, sep: str = ";") -> DataFrame:
    """Semicolon text files that each name their columns in a header line of their own.

    A file's columns are found by name, so their order may differ between files, further
    columns are left out, and a missing one is null.  Fields are text as delivered (quotes
    inside quoted fields are doubled, an empty field is null); ``number_cols`` are read with
    a decimal comma, and text that is not a number is null.  A record is one line.

    Only the distinct header lines pass through the driver.  Every line is then parsed by the
    header of its file.
    """
    lines = spark.read.text(path).select(
        F.decode(F.col("value").cast("binary"), encoding).alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("place"))
    headers = lines.where("start = 0").groupBy("file").agg(F.min_by("line", "place").alias("header"))
    layouts = headers.select("header").distinct().collect()
    if not layouts:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.DoubleType() if c in number_cols else T.StringType()) for c in columns]))
    parsed = F.lit(None)
    options = {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    for (header,) in layouts:
        names = next(csv.reader([header], delimiter=sep))
        layout = T.StructType([T.StructField(f"c{n}", T.StringType()) for n in range(len(names))])
        record = F.from_csv("line", F.lit(layout.toDDL()), options)
        fields = [F.nullif(record[f"c{names.index(c)}"], F.lit("")) if c in names else F.lit(None).cast("string") for c in columns]
        parsed = F.when(F.col("header") == header, F.struct(*[f.alias(c) for f, c in zip(fields, columns)])).otherwise(parsed)
    records = lines.join(headers, "file").where(F.col("line") != F.col("header")).select(parsed.alias("record")).select("record.*")
    return records.withColumns({c: decimal_comma_number(c) for c in number_cols})


def to_locale_text(df: DataFrame, time_format: str = SQL_TIME_FORMAT,
                   decimal_sep: str = ",", keep: Sequence[str] = ()) -> DataFrame:
    """Every column as text: times formatted, numbers plain with ``decimal_sep``.

    Columns in ``keep`` pass through unchanged.
    """
    numbers = [f.name for f in df.schema.fields if f.name not in keep
               and isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    other: dict[str, Column] = {}
    for field in df.schema.fields:
        if field.name in keep or field.name in numbers:
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            other[field.name] = F.date_format(c, time_format)
        elif isinstance(field.dataType, T.DateType):
            other[field.name] = F.date_format(c, "yyyy-MM-dd")
        else:
            other[field.name] = c.cast("string")
    return with_plain_number_texts(df.withColumns(other), numbers, decimal_sep)


def write_locale_csv(df: DataFrame, path: str, sep: str = ";", decimal_sep: str = ",",
                     time_format: str = SQL_TIME_FORMAT, mode: str = "overwrite",
                     partition_cols: Sequence[str] = ()) -> None:
    """UTF-8 CSV with a header line, ``;`` separators and decimal commas; null is an
    empty field."""
    text = to_locale_text(df, time_format, decimal_sep, keep=partition_cols)
    writer = (text.write.mode(mode).option("sep", sep).option("header", True)
              .option("encoding", "UTF-8").option("nullValue", "").option("quoteAll", False))
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.csv(path)


def unwrap_envelope(raw: DataFrame, record_schema: T.StructType, text_col: str = "value",
                    layout: str = "d.results") -> DataFrame:
    """Records out of a service response envelope held as JSON text.

    ``layout='d.results'`` reads ``{"d": {"results": [...]}}`` (per-record
    ``__metadata`` is not part of ``record_schema`` and so is dropped);
    ``layout='result.records'`` reads ``{"result": {"records": [...]}}``.
    """
    outer, inner = layout.split(".")
    envelope = T.StructType([T.StructField(outer, T.StructType([
        T.StructField(inner, T.ArrayType(record_schema), True)]), True)])
    parsed = raw.select(F.from_json(F.col(text_col), envelope).alias("_env"))
    return parsed.select(F.inline(F.col(f"_env.{outer}.{inner}")))


def validate_records(raw: DataFrame, schema: T.StructType, required: Sequence[str] = (),
                     text_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split JSON text rows into typed valid records and rejected raw rows.

    A row is rejected when it is not a JSON object matching ``schema`` or when a
    ``required`` field is missing.
    """
    checked = T.StructType([*schema.fields, T.StructField("_malformed", T.StringType())])
    parsed = raw.withColumn("_rec", F.from_json(F.col(text_col), checked, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed"}))
    ok = F.col("_rec").isNotNull() & F.col("_rec._malformed").isNull() & F.ltrim(F.col(text_col)).startswith("{")
    for name in required:
        ok = ok & F.col(f"_rec.{name}").isNotNull()
    tagged = parsed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    valid = tagged.where("_ok").select(*[F.col("_rec")[f].alias(f) for f in schema.names])
    rejected = tagged.where(~F.col("_ok")).select(text_col)
    return valid, rejected


def read_json_arrays(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """The objects of JSON files that each hold one array of records.

    Every field keeps its JSON type (``variant``), so a check can tell the text ``"1"`` from
    the number ``1``.  A file that is not JSON gives one row with its text in ``malformed``.
    """
    schema = T.StructType([*[T.StructField(f, T.VariantType()) for f in fields], T.StructField("malformed", T.StringType())])
    return spark.read.schema(schema).option("multiLine", True).option("columnNameOfCorruptRecord", "malformed").json(path)


def is_text(value: Column) -> Column:
    """Whether a ``variant`` holds text."""
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def first_invalid_field(rules: Mapping[str, Callable[[Column], Column]]) -> Column:
    """The first field, in the rules' order, whose rule does not hold; null for valid records.

    A rule maps a column to a condition.  A condition that is null does not hold.
    """
    return F.coalesce(*[F.when(~F.coalesce(rule(F.col(name)), F.lit(False)), F.lit(name)) for name, rule in rules.items()])
