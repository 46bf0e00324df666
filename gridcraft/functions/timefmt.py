"""Time expressions: parsing feed texts, local time, spines and partition texts.

All functions return Columns (JVM-side, inside whole-stage codegen).  They assume
the session zone is UTC (see ``gridcraft.session.use_utc``).
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Feed hour text, e.g. ``2023.02.04 21:00:00`` (UTC).
FEED_HOUR_FORMAT = "yyyy.MM.dd HH:mm:ss"
#: Solar feed hour text without seconds.
FEED_MINUTE_FORMAT = "yyyy.MM.dd HH:mm"
#: Text form used by register validity columns and locale CSV exports.
SQL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
#: ISO 8601 with an explicit UTC offset, used for JSON records.
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

COPENHAGEN = "Europe/Copenhagen"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str, fmt: str = FEED_HOUR_FORMAT) -> Column:
    """Text to timestamp; text that does not match ``fmt`` gives null."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def format_time(c: Column | str, fmt: str = SQL_TIME_FORMAT) -> Column:
    """Timestamp to text."""
    return F.date_format(_col(c), fmt)


def local_wall_time(c: Column | str, zone: str = COPENHAGEN) -> Column:
    """UTC instant to the wall-clock time of ``zone`` (timestamp without zone)."""
    return F.from_utc_timestamp(_col(c), zone).cast("timestamp_ntz")


def local_date(c: Column | str, zone: str = COPENHAGEN) -> Column:
    """The calendar date of a UTC instant in ``zone``."""
    return F.to_date(F.from_utc_timestamp(_col(c), zone))


def local_to_utc(c: Column | str, zone: str = COPENHAGEN) -> Column:
    """Wall-clock time of ``zone`` to a UTC instant.

    In the autumn clock change an hour occurs twice; the later (standard time)
    instant is taken.  A time in the spring gap moves forward by the gap, so
    Copenhagen 02:30 on both change days gives 01:30Z.
    """
    wall = _col(c).cast("timestamp_ntz").cast("timestamp")
    first = F.to_utc_timestamp(wall, zone)
    later = first + F.expr("INTERVAL 1 HOUR")
    return F.when(F.from_utc_timestamp(later, zone) == wall, later).otherwise(first)


def utc_bounds_of_local_days(start_day: str, end_day: str,
                             zone: str = COPENHAGEN) -> tuple[datetime, datetime]:
    """A UTC range that surely covers local days ``[start_day, end_day)``.

    Used as a coarse, push-down friendly pre-filter; the exact local-day test is
    applied on top.  Zone offsets never exceed 14 hours, so one day of margin on
    each side is enough.
    """
    from datetime import timedelta
    lo = datetime.fromisoformat(start_day) - timedelta(days=1)
    hi = datetime.fromisoformat(end_day) + timedelta(days=1)
    return lo, hi


def month_start(c: Column | str) -> Column:
    """First day (date) of the UTC month of a timestamp or date."""
    return F.trunc(F.to_date(_col(c)), "month")


def shift_period(c: Column | str, n: int, unit: str = "month") -> Column:
    """A date ``n`` days, months or years later (earlier if negative).  The last days of long
    months move to the end of shorter ones."""
    if unit == "day":
        return F.date_add(_col(c), n)
    return F.add_months(_col(c), {"month": 1, "year": 12}[unit] * n)


def month_spine(spark: SparkSession, start: str | date, end_exclusive: str | date,
                name: str = "Month") -> DataFrame:
    """One row per month start from ``start`` up to, not including, the month of
    ``end_exclusive``.  An empty range gives no rows."""
    start_d = date.fromisoformat(str(start)[:10]).replace(day=1)
    end_d = date.fromisoformat(str(end_exclusive)[:10]).replace(day=1)
    if end_d <= start_d:
        return spark.range(0).select(F.lit(None).cast("date").alias(name))
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start_d), F.add_months(F.lit(end_d), -1),
                             F.expr("INTERVAL 1 MONTH"))).alias(name))


def day_spine(spark: SparkSession, first: str | date, last: str | date,
              name: str = "Day") -> DataFrame:
    """One row per date from ``first`` to ``last``, both included."""
    first_d = date.fromisoformat(str(first)[:10])
    last_d = date.fromisoformat(str(last)[:10])
    if last_d < first_d:
        return spark.range(0).select(F.lit(None).cast("date").alias(name))
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first_d), F.lit(last_d))).alias(name))


def hours_of_month(month: Column | str) -> Column:
    """Array of every UTC hour start of the month beginning at ``month``."""
    start = F.to_timestamp(_col(month))
    stop = F.to_timestamp(F.add_months(_col(month), 1)) - F.expr("INTERVAL 1 HOUR")
    return F.sequence(start, stop, F.expr("INTERVAL 1 HOUR"))


RESOLUTIONS = {
    "NONE": [],
    "YEAR": [("year", "yyyy")],
    "MONTH": [("year", "yyyy"), ("month", "MM")],
    "DAY": [("year", "yyyy"), ("month", "MM"), ("day", "dd")],
    "HOUR": [("year", "yyyy"), ("month", "MM"), ("day", "dd"), ("hour", "HH")],
    "MINUTE": [("year", "yyyy"), ("month", "MM"), ("day", "dd"), ("hour", "HH"),
               ("minute", "mm")],
}


def time_bucket(c: Column | str, width: str = "15 minutes") -> Column:
    """Start of the time span of the given width that holds a time.  Spans begin at whole
    multiples of the width; a time on a border belongs to the later one."""
    return F.window(_col(c), width)["start"]


def partition_names(resolution: str) -> list[str]:
    return [name for name, _ in RESOLUTIONS[resolution.upper()]]


def partition_texts(c: Column | str, resolution: str = "HOUR") -> dict[str, Column]:
    """Zero-padded partition texts (``year='2023'``, ``month='01'``...) of a UTC time.

    Partition values are text so that a table read back and written again keeps
    its padded folder names.
    """
    return {name: F.date_format(_col(c), pattern)
            for name, pattern in RESOLUTIONS[resolution.upper()]}


def partition_key_text(resolution: str = "HOUR") -> Column:
    """The partition columns joined as one sortable text, e.g. ``2024-02-28 22``.

    It compares like the time it stands for, so a time range becomes a range on
    partition values and the scan reads only those folders.
    """
    names = partition_names(resolution)
    seps = ["", "-", "-", " ", ":"]
    parts: list[Column] = []
    for i, name in enumerate(names):
        if i:
            parts.append(F.lit(seps[i]))
        parts.append(F.col(name))
    return F.concat(*parts)


def as_utc(t: datetime) -> datetime:
    """The same instant in UTC; a time without a zone is taken as UTC, whatever zone the
    machine is in."""
    return t.replace(tzinfo=timezone.utc) if t.tzinfo is None else t.astimezone(timezone.utc)


def time_key_text(t: datetime, resolution: str = "HOUR") -> str:
    """The partition key text of a Python time (UTC), matching ``partition_key_text``."""
    fmt = {"YEAR": "%Y", "MONTH": "%Y-%m", "DAY": "%Y-%m-%d", "HOUR": "%Y-%m-%d %H",
           "MINUTE": "%Y-%m-%d %H:%M"}[resolution.upper()]
    return as_utc(t).strftime(fmt)


def backfill_days(now: datetime, lag_days: int = 8, span_days: int = 3, start: date | None = None,
                  end: date | None = None) -> list[date]:
    """The UTC days to reload: from ``start``, or ``lag_days + span_days`` before ``now``, up
    to, not including, ``end``, which is at most ``lag_days`` before ``now``."""
    today = as_utc(now).date()
    last = today - timedelta(days=lag_days)
    last = last if end is None else min(last, end)
    first = start or today - timedelta(days=lag_days + span_days)
    return [first + timedelta(days=i) for i in range((last - first).days)]
