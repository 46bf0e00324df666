"""Quality rules with risk-controlled cutoffs, in DataFrame functions only.

Every rule rejects documents whose share of something (symbols, repeated lines, ...)
exceeds a cutoff.  The cutoffs are chosen on labelled documents, separately for each
stratum such as a language.  All rules together may reject at most ``risk`` of the good
documents there, so each gets an even part of it: a cutoff may be used only if an exact
binomial test shows that it rejects no larger part.  Cutoffs are tested from the loosest to
the strictest and stop at the first failure, so they need no correction among themselves;
rules and strata share the error level ``error`` evenly (Bonferroni).  With probability
``1 - error``, no stratum exceeds the risk.  Of the allowed cutoffs, the loosest that removes the most bad documents net of good ones is used.  A stratum with too
few labelled documents to prove anything keeps all that the fixed base rules keep.

Null and empty texts have no words and fail the base rules.  A null stratum is a stratum of
its own.  A document labelled twice counts twice, and one labelled only with nulls not at
all; repeated documents are judged alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcraft.session import new_work_dir

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
RISK = 0.02
ERROR = 0.05
CUTOFFS = [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.075, 0.05, 0.03, 0.02, 0.01]

#: Shares that the rules look at, from the counts of :func:`text_counts`.
SHARES: dict[str, Callable[[Column], Column]] = {
    "symbols": lambda c: c["n_symbols"] / c["word_chars"],
    "repeated_lines": lambda c: c["n_dup_lines"] / c["n_lines"],
    "repeated_words": lambda c: c["n_repeat_words"] / c["n_words"],
    "capitals": lambda c: c["n_capitals"] / c["word_chars"],
    "exclamations": lambda c: c["n_exclamations"] / c["word_chars"],
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _count(text: Column, signs: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, signs, ""))).cast("bigint")


def _repeat_words(words: Column) -> Column:
    """Words that lie in a run of three which the text holds twice or more."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("run"), i.alias("at")))

    def covered(runs: Column) -> Column:
        twice = F.filter(runs, lambda r, i: F.get(runs, i - 1)["run"].eqNullSafe(r["run"])
                         | F.get(runs, i + 1)["run"].eqNullSafe(r["run"]))
        return F.size(F.array_distinct(F.flatten(F.transform(
            twice, lambda r: F.array(r["at"], r["at"] + 1, r["at"] + 2)))))

    return F.when(F.size(words) < 3, 0).otherwise(_let(F.sort_array(runs), covered)).cast("bigint")


def text_counts(text: Column) -> Column:
    """Struct of the counts that the rules use, over the whole text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(F.struct(words.alias("words"), lines.alias("lines")), lambda t: F.struct(
        F.size(t["words"]).cast("bigint").alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("bigint").alias("word_chars"),
        _count(text, SYMBOLS).alias("n_symbols"),
        F.size(t["lines"]).cast("bigint").alias("n_lines"),
        (F.size(t["lines"]) - F.size(F.array_distinct(t["lines"]))).cast("bigint").alias("n_dup_lines"),
        _repeat_words(t["words"]).alias("n_repeat_words"),
        _count(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        _count(text, "!").alias("n_exclamations")))


def base_failed(counts: Column) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])


def _binomial_tail(rejected: Column, good: Column, risk: float) -> Column:
    """Probability of at most ``rejected`` out of ``good`` if each is rejected with
    probability ``risk``."""
    start = F.struct((good * F.log1p(F.lit(-risk))).alias("term"), F.exp(good * F.log1p(F.lit(-risk))).alias("total"))

    def step(state: Column, k: Column) -> Column:
        term = state["term"] + F.log((good - k + 1) / k * (risk / (1 - risk)))
        return F.struct(term.alias("term"), (state["total"] + F.exp(term)).alias("total"))

    return F.aggregate(F.when(rejected > 0, F.sequence(F.lit(1).cast("bigint"), rejected)).otherwise(F.array().cast("array<bigint>")),
                       start, step, lambda state: state["total"])


def choose_cutoffs(labelled: DataFrame, stratum: str = "stratum", counts: str = "counts", good: str = "good",
                   risk: float = RISK, error: float = ERROR) -> DataFrame:
    """``(stratum, cutoffs)``: a map from rule to its cutoff, for strata that have any.

    ``labelled`` has one row per labelled document with its ``counts`` and whether it is
    ``good``.  Documents that fail the base rules are left out: they are rejected anyway.
    """
    shares = F.array(*[F.struct(F.lit(name).alias("rule"), share(F.col(counts)).alias("share")) for name, share in SHARES.items()])
    tested = (labelled.where(~base_failed(F.col(counts)) & F.col(good).isNotNull())
              .select(F.col(stratum).alias("stratum"), F.col(good).alias("good"), F.inline(shares))
              .groupBy("stratum", "rule").agg(
                  F.count_if("good").alias("n_good"),
                  F.array(*[F.struct(F.lit(c).alias("cutoff"), F.lit(i).alias("step"),
                                     F.count_if(F.col("good") & (F.col("share") > c)).alias("good_out"),
                                     F.count_if(~F.col("good") & (F.col("share") > c)).alias("bad_out"))
                            for i, c in enumerate(CUTOFFS)]).alias("steps")))
    strata = tested.select("stratum").distinct().count()
    level, part = error / len(SHARES) / max(strata, 1), risk / len(SHARES)
    failed = F.filter("steps", lambda s: F.when(s["good_out"] >= part * F.col("n_good"), True)
                      .otherwise(_binomial_tail(s["good_out"], F.col("n_good"), part) > level))
    allowed = F.filter("steps", lambda s: s["step"] < F.coalesce(F.get("failed", F.lit(0))["step"], F.lit(len(CUTOFFS))))
    best = F.array_max(F.transform(allowed, lambda s: F.struct(
        (s["bad_out"] - s["good_out"]).alias("net"), s["cutoff"].alias("cutoff"))))
    return (tested.withColumn("failed", failed).select("stratum", "rule", best.alias("best")).where("best.net > 0")
            .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "best.cutoff"))).alias("cutoffs")))


def passes(counts: Column, cutoffs: Column) -> Column:
    """Whether a document passes the base rules and its stratum's cutoffs."""
    out = base_failed(counts)
    for name, share in SHARES.items():
        out = out | F.coalesce(share(counts) > cutoffs[name], F.lit(False))
    return ~out


def judge(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
          stratum: str = "lang", quality: str = "quality", risk: float = RISK, error: float = ERROR) -> DataFrame:
    """``id_column``, ``counts``, ``base_failed`` and ``kept`` for every document.

    Texts are read once; the counts wait in the shared folder while the cutoffs are chosen.
    """
    spark = documents.sparkSession
    staged = new_work_dir(spark, "text-counts")
    documents.select(F.col(id_column), F.col(stratum).alias("stratum"), text_counts(F.col(text)).alias("counts")).write.parquet(staged)
    counted = spark.read.parquet(staged)
    cutoffs = stored_cutoffs(counted, labels, id_column, quality, risk, error)
    return (counted.join(cutoffs, counted["stratum"].eqNullSafe(cutoffs["stratum"]), "left")
            .select(id_column, "counts", base_failed(F.col("counts")).alias("base_failed"),
                    passes(F.col("counts"), F.col("cutoffs")).alias("kept")))


def stored_cutoffs(counted: DataFrame, labels: DataFrame, id_column: str, quality: str, risk: float, error: float) -> DataFrame:
    """The cutoffs as a written table of one row per stratum.  Spark knows its size, so
    the documents meet it without a shuffle as long as it is small."""
    known = labels.select(F.col(id_column).alias("labelled_id"), (F.col(quality) > 0).alias("good"))
    labelled = counted.join(known, counted[id_column] == known["labelled_id"])
    path = new_work_dir(counted.sparkSession, "cutoffs")
    choose_cutoffs(labelled, risk=risk, error=error).coalesce(1).write.parquet(path)
    return counted.sparkSession.read.parquet(path)


def keep_good(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
              stratum: str = "lang", quality: str = "quality", risk: float = RISK, error: float = ERROR) -> DataFrame:
    """The documents that pass, with all their columns.

    Documents are written once with their counts, so the cutoffs need no second look at the
    texts and no join moves them.
    """
    spark = documents.sparkSession
    staged = new_work_dir(spark, "counted-documents")
    documents.select(F.struct("*").alias("document"), F.col(id_column).alias(id_column), F.col(stratum).alias("stratum"),
                     text_counts(F.col(text)).alias("counts")).write.parquet(staged)
    counted = spark.read.parquet(staged)
    cutoffs = stored_cutoffs(counted.drop("document"), labels, id_column, quality, risk, error)
    return (counted.join(cutoffs, counted["stratum"].eqNullSafe(cutoffs["stratum"]), "left")
            .where(passes(F.col("counts"), F.col("cutoffs"))).select("document.*"))
