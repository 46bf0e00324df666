"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import corpus_pipeline


def test_one_row_of_every_near_duplicate_group_stays(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (1, texts[3]), (1, texts[4]), (2, texts[3]), (3, texts[5])]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({*rows} - {(2, texts[3])}, key=str)


def test_removing_passages_shuffles_texts_once(spark, tmp_path):
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(i, f"{' '.join(f'd{i}w{k}' for k in range(i))} {passage} end{i}", 0, Decimal(i), datetime(2024, 1, 1 + i), [{"k": i}]) for i in range(8)]
    (spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint, price decimal(9,2), seen timestamp, more array<map<string,int>>")
     .write.parquet(str(tmp_path / "documents")))
    documents = spark.read.parquet(str(tmp_path / "documents"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # tables too large to be copied to every task
    try:
        kept = corpus_pipeline.remove_repeated_passages(spark, documents, "")
        found = {r["doc_id"]: r for r in kept.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    texts = {i: text if i == 0 else " ".join([*(f"d{i}w{k}" for k in range(i)), f"end{i}"]) for i, text, *_ in rows}
    assert {i: tuple(r) for i, r in found.items()} == {i: (i, texts[i], len(texts[i]), *rest) for i, _, _, *rest in rows}
    final = kept._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("ReusedExchange") == 1
