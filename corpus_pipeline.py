"""From raw documents to training tokens: quality rules, near-duplicates, repeated passages,
benchmark passages, encoding.

Every stage reads all that the one before kept and is written to the shared folder, so a
lost executor costs part of one stage.  Ids may be null or repeat: rows are told apart by
keys of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcraft.llm import decontamination, jobs, quality_rules, simhash_dedup, substring_dedup
from gridcraft.session import new_work_dir
from gridcraft.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every near-duplicate group: the one with the smallest id, and of several
    with that id the first.  Row keys are written down, so that they stay the same."""
    path = new_work_dir(spark, "keyed-documents")
    (docs.select(F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("key"), F.struct("*").alias("document"))
     .write.parquet(path))
    keyed = spark.read.parquet(path)
    first = simhash_dedup.near_groups(keyed, "key", "document.text").where("key.row = component_id.row").select("key.row")
    return keyed.join(first, keyed["key.row"] == first["row"], "left_semi").select("document.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand earlier; those left without a word go."""
    kept = substring_dedup.remove_repeats(docs)
    return (kept.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))).select("document.*")
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    found = decontamination.find_items(docs.select(F.struct("*").alias("document"), "text"), read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("found.spans") == 0).select("document.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    return jobs.encoded_digests(docs, keep_ids=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
