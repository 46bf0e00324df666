"""Gas allocations: revisions per point and gas day, as-of views, monthly balance."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcraft.operators.frames import total_or_zero

KEYS = ["POINT_ID", "GASDAY"]


def latest_allocation(rows: DataFrame) -> DataFrame:
    """Current allocation per point and gas day: the greatest revision wins
    (its value kept even when null).  ``Revisions`` counts distinct revision times."""
    packed = F.struct("REV_DATE", "DIRECTION", "GASMONTH", "QUANTITY_KWH")
    per_rev = rows.groupBy(*KEYS, "REV_DATE").agg(F.max(packed).alias("v"))
    return (per_rev.groupBy(*KEYS)
            .agg(F.max("v").alias("w"), F.count(F.lit(1)).alias("Revisions"))
            .select(*KEYS, F.col("w.GASMONTH").alias("GASMONTH"),
                    F.col("w.DIRECTION").alias("DIRECTION"), F.col("w.REV_DATE").alias("REV_DATE"),
                    F.col("w.QUANTITY_KWH").alias("QUANTITY_KWH"), "Revisions"))


def allocation_as_of(rows: DataFrame, as_of: datetime) -> DataFrame:
    """Allocations as known at ``as_of``: the latest revision not after it."""
    known = rows.where(F.col("REV_DATE") <= F.lit(as_of).cast("timestamp"))
    return latest_allocation(known).select(*KEYS, "REV_DATE", "QUANTITY_KWH")


def monthly_balance(latest: DataFrame) -> DataFrame:
    """Monthly entry, exit (negative) and net kWh per point, and gas days present."""
    d, q = F.col("DIRECTION"), F.col("QUANTITY_KWH")
    return (latest.groupBy("GASMONTH", "POINT_ID")
            .agg(total_or_zero(F.when(d == F.lit("ENTRY"), q)).alias("EntryKWh"),
                 total_or_zero(F.when(d == F.lit("EXIT"), q)).alias("ExitKWh"),
                 F.countDistinct("GASDAY").alias("Days"))
            .withColumn("NetKWh", F.col("EntryKWh") + F.col("ExitKWh"))
            .select("GASMONTH", "POINT_ID", "EntryKWh", "ExitKWh", "NetKWh", "Days"))


def allocation_changes(rows: DataFrame, since: datetime, until: datetime) -> DataFrame:
    """Points and gas days that are new at ``until`` or have another quantity than at
    ``since``; applied to the earlier state they give the later one."""
    old = allocation_as_of(rows, since).select(*[F.col(k).alias(f"_{k}") for k in KEYS], F.col("QUANTITY_KWH").alias("OldKWh"),
                                               F.lit(True).alias("_known"))
    new = allocation_as_of(rows, until)
    same_key = new["POINT_ID"].eqNullSafe(old["_POINT_ID"]) & new["GASDAY"].eqNullSafe(old["_GASDAY"])
    return (new.join(old, same_key, "left").where(F.col("_known").isNull() | ~F.col("OldKWh").eqNullSafe(F.col("QUANTITY_KWH")))
            .select(*KEYS, F.when(F.col("_known").isNull(), "new").otherwise("revised").alias("Change"),
                    "OldKWh", F.col("QUANTITY_KWH").alias("NewKWh"), "REV_DATE"))
