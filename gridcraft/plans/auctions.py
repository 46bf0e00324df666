"""Cross-border capacity auctions, exchange rates and congestion rent.

Auction records are nested: ``response[].results[]`` holds offered capacity and
price, ``response[].maintenances[]`` a capacity cut for a period.  Only the first
response, result and maintenance of a record count, and per filing and corridor
the first record in file order that has a result counts.

Everything is joined at month granularity (months x borders x auction filings x
rates are a few thousand rows) and exploded to hours only at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcraft.functions.numbers import round_half_even
from gridcraft.functions.timefmt import hours_of_month, month_spine
from gridcraft.operators.frames import first_by_order
from gridcraft.operators.joins import override_in_interval

FILING_KEYS = ["horizon", "year", "month", "corridor"]


def first_auction(auctions: DataFrame) -> DataFrame:
    """The record that counts per filing (horizon, year, month) and corridor.

    The smallest ``ordinal`` whose ``response[0].results`` is not empty; yearly
    filings have a null month, matched as equal.
    """
    resp = F.get(F.col("response"), 0)
    result = F.get(resp["results"], 0)
    maint = F.get(resp["maintenances"], 0)
    flat = auctions.select(
        *FILING_KEYS, "ordinal",
        result["offeredCapacity"].alias("offeredCapacity"),
        result["auctionPrice"].alias("auctionPrice"),
        maint["periodStart"].alias("periodStart"),
        maint["periodStop"].alias("periodStop"),
        maint["reducedOfferedCap"].alias("reducedOfferedCap"),
        (F.coalesce(F.size(resp["results"]), F.lit(0)) > 0).alias("_has"),
    )
    return first_by_order(flat.where("_has").drop("_has"), FILING_KEYS, "ordinal")


def distinct_quotes(rates: DataFrame) -> DataFrame:
    """Daily quotes with repeated identical quotes of a date counted once."""
    return rates.select(F.to_date("Date").alias("Day"), F.col("EUR")).dropDuplicates()


def monthly_mean_rate(rates: DataFrame) -> DataFrame:
    """Mean DKK per 100 EUR of each quoted month, rounded half-even to 2 decimals."""
    return (distinct_quotes(rates)
            .groupBy(F.trunc("Day", "month").alias("Month"))
            .agg(round_half_even(F.avg("EUR"), 2).alias("Rate")))


def year_end_rate(rates: DataFrame) -> DataFrame:
    """For year Y, the quote on the latest quoted date of year Y-1."""
    return (distinct_quotes(rates)
            .groupBy((F.year("Day") + F.lit(1)).cast("int").alias("Year"))
            .agg(F.max_by("EUR", "Day").alias("Rate")))


def maintenance_start(text: Column) -> Column:
    """Start of a maintenance cut floored to its hour (a bare date is its midnight)."""
    t = F.coalesce(F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm")),
                   F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
                   F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    return F.date_trunc("hour", t)


def maintenance_last_hour(text: Column) -> Column:
    """Last hour covered by a cut: the stop's hour, or 23:00 for a bare date."""
    bare = F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))
    timed = F.coalesce(F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm")),
                       F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss")))
    return F.when(bare.isNotNull() & timed.isNull(), bare + F.expr("INTERVAL 23 HOURS")) \
        .otherwise(F.date_trunc("hour", timed))


def _filing_key_of(month: Column, horizon: str) -> tuple[Column, Column]:
    """(year text, month text) of the filing a delivery month uses."""
    if horizon == "monthly":
        prev = F.add_months(month, -1)
        return F.date_format(prev, "yyyy"), F.date_format(prev, "MM")
    return (F.year(month) - F.lit(1)).cast("string"), F.lit(None).cast("string")


def _records_for_months(months: DataFrame, first: DataFrame, horizon: str) -> DataFrame:
    """Each delivery month with the filings it uses for ``horizon``: monthly
    auctions filed in the previous month, yearly ones filed in the previous year."""
    fy, fm = _filing_key_of(F.col("Month"), horizon)
    keyed = months.withColumns({"_fy": fy, "_fm": fm})
    f = (first.where(F.col("horizon") == F.lit(horizon))
         .withColumnsRenamed({"year": "_ay", "month": "_am"}))
    cond = (F.col("_fy") == F.col("_ay")) & F.col("_fm").eqNullSafe(F.col("_am"))
    return keyed.join(F.broadcast(f), cond, "inner").drop("_fy", "_fm", "_ay", "_am")


def capacity_by_month(months: DataFrame, first: DataFrame) -> DataFrame:
    """Month-level capacity records: ``Month, horizon, corridor, offeredCapacity,
    auctionPrice, cut_start, cut_last, reducedOfferedCap``."""
    recs = (_records_for_months(months, first, "monthly")
            .unionByName(_records_for_months(months, first, "yearly")))
    return recs.select("Month", "horizon", "corridor", "offeredCapacity", "auctionPrice",
                       maintenance_start(F.col("periodStart")).alias("cut_start"),
                       maintenance_last_hour(F.col("periodStop")).alias("cut_last"),
                       "reducedOfferedCap")


def hourly_capacity(hour: Column, rec_prefix: str = "") -> Column:
    """Capacity in an hour: reduced inside the cut (both ends included), else offered."""
    p = rec_prefix
    return override_in_interval(F.col(f"{p}offeredCapacity"), hour, F.col(f"{p}cut_start"),
                                F.col(f"{p}cut_last"), F.col(f"{p}reducedOfferedCap"))


def auction_capacity_hourly(months: DataFrame, first: DataFrame) -> DataFrame:
    """Hourly capacity and price per corridor and horizon for each delivery month."""
    recs = capacity_by_month(months, first)
    hours = recs.withColumn("HourUTC", F.explode(hours_of_month(F.col("Month"))))
    return hours.select("HourUTC", "corridor", "horizon",
                        hourly_capacity(F.col("HourUTC")).alias("Capacity"),
                        F.col("auctionPrice").alias("Price"))


def corridor_pairs(borders: Sequence[str]) -> list[tuple[str, str, str]]:
    """Border ``A-B`` gives export corridor ``A-B`` and import corridor ``B-A``;
    entries without ``-`` are skipped."""
    out = []
    for b in borders:
        if "-" not in b:
            continue
        a, c = b.split("-", 1)
        out.append((b, f"{a}-{c}", f"{c}-{a}"))
    return out


LEGS = [("mexp", "monthly", "export"), ("yexp", "yearly", "export"),
        ("mimp", "monthly", "import"), ("yimp", "yearly", "import")]

RENT_COLUMNS = ["HourUTC", "border", "ExportCapacitySold", "ImportCapacitySold",
                "MonthRentEUR", "YearRentEUR", "MonthRentDKK", "YearRentDKK"]


def congestion_rent(spark: SparkSession, auctions: DataFrame, rates: DataFrame,
                    borders: Sequence[str], start: date, end_month: date,
                    strict: bool = False) -> DataFrame:
    """Hourly sold capacity and congestion rent per border for months
    ``[start, end_month)``.

    Every hour of every month is present; a missing corridor or horizon gives
    null amounts, or raises with ``strict=True``.  Monthly rent in DKK uses the
    month's mean rate, yearly rent the previous year's last rate.
    """
    pairs = corridor_pairs(borders)
    months = month_spine(spark, start, end_month)
    pair_rows = F.array(*[F.struct(F.lit(b).alias("border"), F.lit(e).alias("export"),
                                   F.lit(i).alias("import")) for b, e, i in pairs])
    base = months.select("Month", F.inline(pair_rows))
    recs = capacity_by_month(months, first_auction(auctions))
    for leg, horizon, side in LEGS:
        r = recs.where(F.col("horizon") == F.lit(horizon)).select(
            F.col("Month").alias(f"{leg}_Month"), F.col("corridor").alias(f"{leg}_corridor"),
            *[F.col(c).alias(f"{leg}_{c}") for c in
              ["offeredCapacity", "auctionPrice", "cut_start", "cut_last", "reducedOfferedCap"]],
            F.lit(True).alias(f"{leg}_found"))
        base = (base.join(F.broadcast(r), (F.col("Month") == F.col(f"{leg}_Month"))
                          & (F.col(side) == F.col(f"{leg}_corridor")), "left")
                .drop(f"{leg}_Month", f"{leg}_corridor"))
    if strict:
        missing = base.where(~(F.coalesce(F.col("mexp_found"), F.lit(False))
                               & F.coalesce(F.col("yexp_found"), F.lit(False))
                               & F.coalesce(F.col("mimp_found"), F.lit(False))
                               & F.coalesce(F.col("yimp_found"), F.lit(False))))
        bad = missing.select("Month", "border").limit(5).collect()
        if bad:
            raise ValueError(f"no auction for some corridor and horizon: {bad}")
    base = (base.join(F.broadcast(monthly_mean_rate(rates).withColumnRenamed("Rate", "MonthRate")),
                      "Month", "left")
            .join(F.broadcast(year_end_rate(rates).withColumnRenamed("Rate", "YearRate")),
                  F.year("Month") == F.col("Year"), "left").drop("Year"))
    hours = base.withColumn("HourUTC", F.explode(hours_of_month(F.col("Month"))))
    h = F.col("HourUTC")
    cap = {leg: hourly_capacity(h, f"{leg}_") for leg, _, _ in LEGS}
    price = {leg: F.col(f"{leg}_auctionPrice") for leg, _, _ in LEGS}
    month_eur = cap["mexp"] * price["mexp"] + cap["mimp"] * price["mimp"]
    year_eur = cap["yexp"] * price["yexp"] + cap["yimp"] * price["yimp"]
    return hours.select(
        "HourUTC", "border",
        (-(cap["mexp"] + cap["yexp"])).alias("ExportCapacitySold"),
        (cap["mimp"] + cap["yimp"]).alias("ImportCapacitySold"),
        month_eur.alias("MonthRentEUR"),
        year_eur.alias("YearRentEUR"),
        round_half_even(month_eur * F.col("MonthRate") / F.lit(100.0), 2).alias("MonthRentDKK"),
        round_half_even(year_eur * F.col("YearRate") / F.lit(100.0), 2).alias("YearRentDKK"),
    )
