"""Entry points of the corpus jobs: ``job(spark, tables_dir)`` applies one operator to a
whole published table and returns one row per document or page."""

from __future__ import annotations

import hashlib
import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcraft.jobs.common import REPORT_NOW
from gridcraft.llm import (
    byte_bpe, context_mixing, decontamination, html_content, quality_rules, simhash_dedup, source_audit, substring_dedup, training_order,
    unigram_counts, vector_codes, vector_search, warc,
)
from gridcraft.session import new_work_dir, use_utc
from gridcraft.sources.tables import read_table


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the number of words, and the items, they share with ``benchmark``."""
    found = decontamination.find_items(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                       read_table(spark, tables_dir, "benchmark"))
    return (found.select("doc_id", "found.n_words", decontamination.words_hit(F.col("found")).alias("n_hit"),
                         F.array_sort("found.items").alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with their SimHash fingerprint and near-duplicate group."""
    groups = simhash_dedup.near_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def bpe_round_trip(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Documents encoded to byte-level BPE tokens and decoded again, as digests."""
    return encoded_digests(read_table(spark, tables_dir, "documents"), vocabulary)


def encoded_digests(documents: DataFrame, vocabulary: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of what they decode to."""
    tokens = byte_bpe.load_vocabulary(documents.sparkSession, vocabulary or vocabulary_path("byte_bpe_50k.json"))
    return (documents.select("doc_id", byte_bpe.round_trip(F.col("text"), tokens).alias("found"))
            .select("doc_id", "found.ids", F.col("found.text").alias("decoded"))
            .select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), *["ids"] * keep_ids))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of 20 words or more that occur earlier."""
    kept = substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.filter(F.split("document.text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return kept.select("document.doc_id", "n_words", "n_removed",
                       F.sha2(F.coalesce(F.array_join(words, " "), F.lit("")), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with their quality counts and whether the rules keep them."""
    judged = quality_rules.judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", *[f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                         "base_failed", "kept")


def unigram_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Documents with their length in pieces of a unigram vocabulary."""
    pieces = unigram_counts.load_pieces(spark, vocabulary or vocabulary_path("piece_bpe_32k.model"))
    counted = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), unigram_counts.token_count(F.col("text"), pieces).alias("found"))
    return counted.select("doc_id", "n_bytes", "found.n_tokens", "found.score")


def training_shards(spark: SparkSession, tables_dir: str, vocabulary: str | None = None, key: str = "epoch-0") -> DataFrame:
    """All documents as token shards in a shuffled training order, one row per sequence."""
    tokens = byte_bpe.load_vocabulary(spark, vocabulary or vocabulary_path("byte_bpe_50k.json"))
    end = byte_bpe.codec_of(tokens.value).special["<|endoftext|>"]
    return training_order.write_in_training_order(read_table(spark, tables_dir, "documents"), tokens, end,
                                                  new_work_dir(spark, "training-order"), key)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return (read_table(spark, tables_dir, "pages").select("page_id", "url", html_content.extract(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def page_archives(spark: SparkSession, tables_dir: str, captured_at: datetime = REPORT_NOW) -> DataFrame:
    """All pages written to WARC archives, indexed by URL and time, and read back."""
    use_utc(spark)
    folder, runs = new_work_dir(spark, "archives"), new_work_dir(spark, "index-runs")
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder, captured_at).write.parquet(runs)
    captures = warc.merge_index(spark.read.parquet(runs))
    return (warc.read_archives(captures, folder)
            .select("record.page_id", "record.payload_bytes", "record.payload_digest", "record.record_type", "record.refers_to",
                    "url_key", "captured_at", "index_part", "position", "archive", "byte_offset"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents scored by models that nine tenths of them train."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return context_mixing.score(read_table(spark, tables_dir, "documents"), held_out)


def vector_part_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors as codes of their parts, with squared errors, also summed over equal labels."""
    vectors, width = vector_codes.whole_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", "label")
    books = vector_codes.train_codebooks(vectors, width)
    path = new_work_dir(spark, "vector-codes")
    vector_codes.encode(vectors, width, books).write.parquet(path)
    coded = spark.read.parquet(path)
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("same")))
            .select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which terms."""
    return source_audit.audit(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
