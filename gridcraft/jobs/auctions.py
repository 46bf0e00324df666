"""Auction, exchange-rate and congestion-rent jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcraft.functions.timefmt import month_spine
from gridcraft.jobs.common import HISTORY_START, REPORT_NOW, start
from gridcraft.plans import auctions as A
from gridcraft.session import new_work_dir
from gridcraft.sources.lake import read_parquet_or_empty, write_keyed
from gridcraft.sources.tables import read_table

#: Borders whose congestion rent is published.
BORDERS = ("DK1-DE", "DK2-DE", "DK1-NL")


def first_auction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The auction record that counts for each filing and corridor."""
    start(spark)
    return A.first_auction(read_table(spark, tables_dir, "auctions"))


_FIRST_AUCTION_CTE = """
fa AS (
  SELECT horizon, year, month, corridor, ordinal,
         response[1].results[1].offeredCapacity AS offeredCapacity,
         response[1].results[1].auctionPrice AS auctionPrice,
         response[1].maintenances[1].periodStart AS periodStart,
         response[1].maintenances[1].periodStop AS periodStop,
         response[1].maintenances[1].reducedOfferedCap AS reducedOfferedCap
  FROM auctions WHERE coalesce(len(response[1].results), 0) > 0
  QUALIFY row_number() OVER (PARTITION BY horizon, year, month, corridor ORDER BY ordinal) = 1
)"""

FIRST_AUCTION_SQL = f"WITH {_FIRST_AUCTION_CTE} SELECT * FROM fa"


def monthly_mean_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean DKK per 100 EUR of each month, rounded to two decimals."""
    start(spark)
    return A.monthly_mean_rate(read_table(spark, tables_dir, "exchange_rates"))


MONTHLY_MEAN_RATE_SQL = """
SELECT date_trunc('month', CAST(Date AS DATE))::DATE AS Month, round_even(avg(EUR) * 100, 0) / 100 AS Rate
FROM (SELECT DISTINCT Date, EUR FROM exchange_rates) GROUP BY 1
"""


def year_end_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each year, the last quoted rate of the previous year."""
    start(spark)
    return A.year_end_rate(read_table(spark, tables_dir, "exchange_rates"))


YEAR_END_RATE_SQL = """
SELECT (year(CAST(Date AS DATE)) + 1)::INTEGER AS Year, arg_max(EUR, CAST(Date AS DATE)) AS Rate
FROM (SELECT DISTINCT Date, EUR FROM exchange_rates) GROUP BY year(CAST(Date AS DATE))
"""


def auction_capacity_hourly(spark: SparkSession, tables_dir: str,
                            first_month: date = date(2023, 1, 1),
                            end_month: date = date(2025, 1, 1)) -> DataFrame:
    """Hourly capacity and price per corridor and horizon, maintenance cuts applied."""
    start(spark)
    months = month_spine(spark, first_month, end_month)
    return A.auction_capacity_hourly(months, A.first_auction(read_table(spark, tables_dir, "auctions")))


_CAPACITY_CTE = _FIRST_AUCTION_CTE + """,
m AS (SELECT unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 MONTH))::DATE AS Month),
sel AS (
  SELECT m.Month, fa.* FROM m JOIN fa ON fa.horizon = 'monthly'
    AND fa.year = strftime(m.Month - INTERVAL 1 MONTH, '%Y') AND fa.month = strftime(m.Month - INTERVAL 1 MONTH, '%m')
  UNION ALL
  SELECT m.Month, fa.* FROM m JOIN fa ON fa.horizon = 'yearly' AND fa.year = CAST(year(m.Month) - 1 AS VARCHAR)
),
rec AS (
  SELECT *,
    date_trunc('hour', coalesce(try_strptime(periodStart, '%Y-%m-%dT%H:%M'), try_strptime(periodStart, '%Y-%m-%d'))) AS cut_start,
    CASE WHEN try_strptime(periodStop, '%Y-%m-%dT%H:%M') IS NULL
         THEN try_strptime(periodStop, '%Y-%m-%d') + INTERVAL 23 HOUR
         ELSE date_trunc('hour', try_strptime(periodStop, '%Y-%m-%dT%H:%M')) END AS cut_last
  FROM sel
),
cap AS (
  SELECT HourUTC, corridor, horizon,
    CASE WHEN HourUTC >= cut_start AND HourUTC <= cut_last THEN reducedOfferedCap ELSE offeredCapacity END AS Capacity,
    auctionPrice AS Price, Month
  FROM (SELECT rec.*, unnest(generate_series(Month::TIMESTAMP, Month::TIMESTAMP + INTERVAL 1 MONTH - INTERVAL 1 HOUR,
                                             INTERVAL 1 HOUR)) AS HourUTC FROM rec)
)"""

AUCTION_CAPACITY_HOURLY_SQL = ("WITH " + _CAPACITY_CTE.format(first="2023-01-01", last="2024-12-01")
                               + " SELECT HourUTC, corridor, horizon, Capacity, Price FROM cap")


def congestion_rent_frame(spark: SparkSession, tables_dir: str,
                          borders: Sequence[str] = BORDERS, first_month: date = HISTORY_START,
                          now: datetime = REPORT_NOW, strict: bool = False) -> DataFrame:
    """Congestion rent for every closed month, not written."""
    start(spark)
    end_month = date(now.year, now.month, 1)
    return A.congestion_rent(spark, read_table(spark, tables_dir, "auctions"),
                             read_table(spark, tables_dir, "exchange_rates"),
                             borders, first_month, end_month, strict=strict)


def congestion_rent(spark: SparkSession, tables_dir: str, borders: Sequence[str] = BORDERS,
                    first_month: date = HISTORY_START, now: datetime = REPORT_NOW,
                    strict: bool = False, out_dir: str | None = None) -> DataFrame:
    """Hourly sold capacity and congestion rent per border for all closed months.

    Rebuilt whole on every run (revised auctions and rates take effect) and
    written one output per month and border, replacing those partitions.
    Returns the written table read back.
    """
    rent = congestion_rent_frame(spark, tables_dir, borders, first_month, now, strict)
    out = out_dir or new_work_dir(spark, "congestion-rent")
    parts = ["year", "month", "border_key"]
    keyed = rent.withColumns({"year": F.date_format("HourUTC", "yyyy"),
                              "month": F.date_format("HourUTC", "MM"),
                              "border_key": F.col("border")})
    write_keyed(keyed, out, parts)
    schema = T.StructType(list(rent.schema.fields)
                          + [T.StructField(p, T.StringType(), True) for p in parts])
    return read_parquet_or_empty(spark, out, schema).select(*A.RENT_COLUMNS)


CONGESTION_RENT_SQL = "WITH " + _CAPACITY_CTE.format(first="2023-01-01", last="2024-12-01") + """,
b AS (SELECT * FROM (VALUES ('DK1-DE', 'DK1-DE', 'DE-DK1'), ('DK2-DE', 'DK2-DE', 'DE-DK2'),
                            ('DK1-NL', 'DK1-NL', 'NL-DK1')) t(border, exp, imp)),
hrs AS (SELECT Month, unnest(generate_series(Month::TIMESTAMP, Month::TIMESTAMP + INTERVAL 1 MONTH - INTERVAL 1 HOUR,
                                             INTERVAL 1 HOUR)) AS HourUTC FROM m),
q AS (SELECT DISTINCT CAST(Date AS DATE) AS d, EUR FROM exchange_rates),
mr AS (SELECT date_trunc('month', d)::DATE AS Month, round_even(avg(EUR) * 100, 0) / 100 AS MonthRate FROM q GROUP BY 1),
yr AS (SELECT (year(d) + 1)::INTEGER AS Year, arg_max(EUR, d) AS YearRate FROM q GROUP BY year(d)),
x AS (
  SELECT hrs.HourUTC, b.border,
    me.Capacity AS mexp_c, me.Price AS mexp_p, ye.Capacity AS yexp_c, ye.Price AS yexp_p,
    mi.Capacity AS mimp_c, mi.Price AS mimp_p, yi.Capacity AS yimp_c, yi.Price AS yimp_p,
    mr.MonthRate, yr.YearRate
  FROM hrs CROSS JOIN b
  LEFT JOIN cap me ON me.HourUTC = hrs.HourUTC AND me.corridor = b.exp AND me.horizon = 'monthly'
  LEFT JOIN cap ye ON ye.HourUTC = hrs.HourUTC AND ye.corridor = b.exp AND ye.horizon = 'yearly'
  LEFT JOIN cap mi ON mi.HourUTC = hrs.HourUTC AND mi.corridor = b.imp AND mi.horizon = 'monthly'
  LEFT JOIN cap yi ON yi.HourUTC = hrs.HourUTC AND yi.corridor = b.imp AND yi.horizon = 'yearly'
  LEFT JOIN mr ON mr.Month = hrs.Month
  LEFT JOIN yr ON yr.Year = year(hrs.Month)
)
SELECT HourUTC, border,
  -(mexp_c + yexp_c) AS ExportCapacitySold,
  mimp_c + yimp_c AS ImportCapacitySold,
  mexp_c * mexp_p + mimp_c * mimp_p AS MonthRentEUR,
  yexp_c * yexp_p + yimp_c * yimp_p AS YearRentEUR,
  round_even((mexp_c * mexp_p + mimp_c * mimp_p) * MonthRate / 100 * 100, 0) / 100 AS MonthRentDKK,
  round_even((yexp_c * yexp_p + yimp_c * yimp_p) * YearRate / 100 * 100, 0) / 100 AS YearRentDKK
FROM x
"""
