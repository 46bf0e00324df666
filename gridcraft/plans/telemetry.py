"""Gas grid telemetry: data-quality checks, hourly statistics, current values, leaks.

Readings carry an extract ``ID``; rows with the same ID are copies of one reading,
while a re-sent reading has a new ID.  Statistics that count readings first
collapse copies with a group on ``ID`` (together with the output keys, so the
second aggregate needs only partial rows), never with a window over whole tags:
one tag may hold a large share of all rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcraft.functions.timefmt import day_spine, time_bucket
from gridcraft.operators.frames import duplicate_rows

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Readings repeating an earlier reading of the same tag and time.

    Groups are (Timestamp, Tag) ordered by Inserted, ID, Value (nulls first);
    every row after the first is returned, whole-row copies included, sorted by
    Tag, Timestamp, Inserted, ID.  Groups hold a handful of re-sends, so the
    window partitions stay small even for a hot tag.
    """
    dups = duplicate_rows(readings, ["Timestamp", "Tag"],
                          [F.col("Inserted").asc(), F.col("ID").asc(), F.col("Value").asc_nulls_first()])
    return (dups.orderBy("Tag", "Timestamp", "Inserted", "ID")
            .select("Timestamp", "Tag", "ID", "Value"))


def orphan_tags(readings: DataFrame, tag_master: DataFrame) -> DataFrame:
    """Tags with telemetry but no master-data row, with reading counts and span."""
    known = (tag_master.select(F.col("InfoPunkt").alias("Tag")).distinct())
    orphans = readings.join(known, "Tag", "left_anti")
    per_id = (orphans.groupBy("Tag", "ID")
              .agg(F.min("Timestamp").alias("lo"), F.max("Timestamp").alias("hi")))
    return (per_id.groupBy("Tag")
            .agg(F.count(F.lit(1)).alias("Readings"), F.min("lo").alias("FirstTimestamp"),
                 F.max("hi").alias("LastTimestamp")))


def reading_counts_by_day(spark: SparkSession, readings: DataFrame, first_day: date,
                          last_day: date) -> DataFrame:
    """Rows and distinct tags per UTC day, every day of the range present."""
    day = F.to_date("Timestamp")
    per_tag = (readings.where((day >= F.lit(first_day)) & (day <= F.lit(last_day)))
               .groupBy(day.alias("Day"), "Tag").agg(F.count(F.lit(1)).alias("n")))
    daily = per_tag.groupBy("Day").agg(F.sum("n").alias("Rows"), F.count(F.lit(1)).alias("Tags"))
    spine = day_spine(spark, first_day, last_day)
    return (spine.join(daily, "Day", "left")
            .select("Day", F.coalesce("Rows", F.lit(0)).cast("long").alias("Rows"),
                    F.coalesce("Tags", F.lit(0)).cast("long").alias("Tags")))


def distinct_readings(readings: DataFrame, *keys) -> DataFrame:
    """One row per reading ID (copies collapsed), keeping ``keys`` and Value."""
    return readings.groupBy(*keys, "ID").agg(F.max("Value").alias("Value"))


def telemetry_hourly_stats(readings: DataFrame) -> DataFrame:
    """Per tag and UTC hour: distinct readings, and mean, min, max of the values."""
    hour = F.date_trunc("hour", "Timestamp").alias("HourUTC")
    per_id = distinct_readings(readings.select("Tag", hour, "ID", "Value"), "Tag", "HourUTC")
    return (per_id.groupBy("Tag", "HourUTC")
            .agg(F.count(F.lit(1)).alias("Readings"), F.avg("Value").alias("MeanValue"),
                 F.min("Value").alias("MinValue"), F.max("Value").alias("MaxValue")))


def telemetry_lateness_by_day(readings: DataFrame) -> DataFrame:
    """How late readings reach the source, per UTC day of the reading time."""
    lag = F.unix_micros("Inserted") - F.unix_micros("Timestamp")
    per_id = (readings.groupBy(F.to_date("Timestamp").alias("Day"), "ID")
              .agg(F.max(lag).alias("lag")))
    return (per_id.groupBy("Day")
            .agg(F.count(F.lit(1)).alias("Readings"),
                 F.count(F.when(F.col("lag") > F.lit(HOUR_MICROS), F.lit(1))).alias("LateHour"),
                 F.count(F.when(F.col("lag") > F.lit(DAY_MICROS), F.lit(1))).alias("LateDay"),
                 F.floor(F.max("lag") / F.lit(1_000_000)).cast("long").alias("MaxLagSeconds")))


def telemetry_value_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each tag's values.

    ``percentile_approx`` keeps a mergeable sketch per tag, combined map-side, and
    returns actual values whose rank error is at most about ``N / accuracy``.
    """
    per_id = distinct_readings(readings.where(F.col("Value").isNotNull()), "Tag")
    q = F.percentile_approx("Value", [0.05, 0.5, 0.95], accuracy)
    return (per_id.groupBy("Tag")
            .agg(F.count(F.lit(1)).alias("N"), q.alias("q"))
            .select("Tag", "N", F.col("q")[0].alias("P05"), F.col("q")[1].alias("P50"),
                    F.col("q")[2].alias("P95")))


def telemetry_distinct_tags_approx(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tags per UTC day (HyperLogLog++, relative error ``rsd``)."""
    return (readings.groupBy(F.to_date("Timestamp").alias("Day"))
            .agg(F.approx_count_distinct("Tag", rsd).alias("ApproxTags")))


def current_values(readings: DataFrame) -> DataFrame:
    """Latest reading per tag and time (latest Inserted, then greatest ID) with the
    number of distinct versions."""
    packed = F.struct("Inserted", "ID", "Value")
    per_id = readings.groupBy("Tag", "Timestamp", "ID").agg(F.max(packed).alias("v"))
    return (per_id.groupBy("Tag", "Timestamp")
            .agg(F.max("v").alias("w"), F.count(F.lit(1)).alias("Versions"))
            .select("Tag", "Timestamp", F.col("w.Value").alias("Value"), F.col("w.ID").alias("ID"),
                    F.col("w.Inserted").alias("Inserted"), "Versions"))


#: Tag roles for leak detection, from the component code of the tag (pressure
#: and flow transmitters) or from the unit.
PRESSURE_CODES = ("PT",)
FLOW_CODES = ("FT",)
PRESSURE_UNITS = ("bar",)
FLOW_UNITS = ("Nm3/h",)


def leak_signals(readings: DataFrame, tag_master: DataFrame, window_hours: int = 24,
                 pressure_drop_z: float = 3.0, flow_rise_z: float = 2.0) -> DataFrame:
    """Flag station-hours that look like a leak: pressure falls well below its
    recent level while flow rises well above it.

    Tags are given a role from master data (component code ``PT``/``FT`` or unit
    ``bar``/``Nm3/h``).  Per station and hour the mean pressure and flow are
    compared with the mean and standard deviation of the previous
    ``window_hours`` hours (a bounded, per-station window over hourly rows).
    ``Leak`` is true when the pressure z-score is below ``-pressure_drop_z`` and
    the flow z-score above ``flow_rise_z``.
    """
    comp = F.upper(F.col("b4T"))
    role = (F.when(comp.substr(1, 2).isin(*PRESSURE_CODES) | F.col("twDimT").isin(*PRESSURE_UNITS),
                   F.lit("pressure"))
            .when(comp.substr(1, 2).isin(*FLOW_CODES) | F.col("twDimT").isin(*FLOW_UNITS),
                  F.lit("flow")))
    roles = (tag_master.select(F.col("InfoPunkt").alias("Tag"), F.col("b1T").alias("Station"),
                          role.alias("Role"))
        .where(F.col("Role").isNotNull()).dropDuplicates(["Tag"]))
    hour = F.date_trunc("hour", "Timestamp").alias("HourUTC")
    per_id = distinct_readings(readings.where(F.col("Value").isNotNull())
                               .select("Tag", hour, "ID", "Value"), "Tag", "HourUTC")
    hourly = (per_id.join(roles, "Tag", "inner")
              .groupBy("Station", "HourUTC")
              .agg(F.avg(F.when(F.col("Role") == "pressure", F.col("Value"))).alias("Pressure"),
                   F.avg(F.when(F.col("Role") == "flow", F.col("Value"))).alias("Flow")))
    secs = F.unix_seconds("HourUTC")
    w = (Window.partitionBy("Station").orderBy(secs)
         .rangeBetween(-window_hours * 3600, -1))
    out = hourly
    for m in ("Pressure", "Flow"):
        base, sd = F.avg(m).over(w), F.stddev_samp(m).over(w)
        out = out.withColumn(f"{m}Baseline", base).withColumn(f"{m}Std", sd)
        out = out.withColumn(f"{m}Z", F.when(F.col(f"{m}Std") > 0,
                                             (F.col(m) - F.col(f"{m}Baseline")) / F.col(f"{m}Std")))
    leak = (F.col("PressureZ") < F.lit(-pressure_drop_z)) & (F.col("FlowZ") > F.lit(flow_rise_z))
    return out.select("Station", "HourUTC", "Pressure", "PressureBaseline", "PressureZ",
                      "Flow", "FlowBaseline", "FlowZ",
                      F.coalesce(leak, F.lit(False)).alias("Leak"))


def flow_meter_daily_volume(current: DataFrame, tag_master: DataFrame) -> DataFrame:
    """Gas volume per flow meter and UTC day from readings at irregular times.

    ``current`` holds one value per tag and time.  A reading in Nm3/h holds until the tag's next
    one, the last for no time, and the flow is unknown while a null holds.  The next reading is
    looked up within the tag's month; only the last of each month takes the first reading of
    the tag's next month with any.  So no task gets all readings of one tag.
    """
    meters = tag_master.where(F.col("twDimT") == "Nm3/h").select(F.col("InfoPunkt").alias("Tag")).distinct()
    readings = current.join(meters, "Tag", "left_semi").select("Tag", "Timestamp", "Value", F.date_trunc("month", "Timestamp").alias("Month"))
    firsts = readings.groupBy("Tag", "Month").agg(F.min("Timestamp").alias("first"))
    later = firsts.select("Tag", "Month", F.lead("first").over(Window.partitionBy("Tag").orderBy("Month")).alias("later"))
    within = F.lead("Timestamp").over(Window.partitionBy("Tag", "Month").orderBy("Timestamp"))
    spans = (readings.withColumn("next", within).join(later, ["Tag", "Month"])
             .select("Tag", "Value", F.col("Timestamp").alias("begin"), F.coalesce("next", "later").alias("end"))
             .where("Value IS NOT NULL AND end > begin"))
    daily = spans.withColumn("Day", F.explode(F.sequence(F.to_date("begin"), F.to_date("end"))))
    seconds = (F.unix_micros(F.least("end", F.to_timestamp(F.date_add("Day", 1)))) - F.unix_micros(F.greatest("begin", F.to_timestamp("Day")))) / 1e6
    return (daily.withColumn("hours", seconds / 3600).where("hours > 0").groupBy("Tag", "Day")
            .agg(F.sum(F.col("Value") * F.col("hours")).alias("VolumeNm3"), F.sum("hours").alias("KnownHours")))


def telemetry_buckets(readings: DataFrame, width: str = "15 minutes") -> DataFrame:
    """Count, mean, minimum and maximum of each tag's readings per time span of ``width``;
    whole-row repeats count once, null values only in the count."""
    return (readings.distinct().groupBy("Tag", time_bucket("Timestamp", width).alias("Start"))
            .agg(F.count("*").alias("Readings"), F.avg("Value").alias("Mean"), F.min("Value").alias("Low"), F.max("Value").alias("High")))
