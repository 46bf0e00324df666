"""Operators on documents against brute force on small made-up rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from gridcraft.llm import (
    byte_bpe, decontamination, quality_rules, simhash_dedup, substring_dedup, training_order, unigram_counts,
)
from gridcraft.session import new_work_dir

from .conftest import ODD_TEXTS

RANDOM = random.Random(4)
WORDS = [f"w{i}" for i in range(30)]


def _text(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_repeated_passages_match_a_search_of_all_windows(spark, odd_documents):
    shared, rows = _text(60), []
    for i in range(40):
        at = RANDOM.randrange(35)
        rows.append((i, f"{_text(RANDOM.randrange(40))} {' '.join(shared.split()[at:at + RANDOM.randrange(5, 40)])} {_text(RANDOM.randrange(30))}"))
    rows += [(40, rows[0][1]), (41, "again and " * 50)]
    seen, expected = set(), {}
    for i, text in rows:
        words = text.split()
        gone = [False] * len(words)
        for s in range(len(words) - 19):
            if (window := tuple(words[s:s + 20])) in seen:
                gone[s:s + 20] = [True] * 20
            seen.add(window)
        expected[i] = [w for w, g in zip(words, gone) if not g]
    found = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["document"]["doc_id"]: r["document"]["text"].split() for r in found} == expected
    odd = substring_dedup.remove_repeats(odd_documents)
    assert odd.select("document.*").columns == odd_documents.columns and odd.count() == odd_documents.count()
    assert substring_dedup.remove_repeats(odd_documents.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(spark, odd_documents):
    base, rows = [_text(300).split() for _ in range(5)], []
    for i in range(60):
        words = list(base[i % 5])
        for _ in range(i % 4):
            words[RANDOM.randrange(300)] = "new"
        rows.append((i, " ".join(words)))
    rows += [(i + 100, t) for i, t in enumerate(ODD_TEXTS)]

    def simhash(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        ones = [sum(xxhash.xxh64_intdigest(r, 42) >> b & 1 for r in runs) for b in range(64)]
        return sum((2 * n > len(runs)) << b for b, n in enumerate(ones))

    prints = {i: simhash(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    found = simhash_dedup.near_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert simhash_dedup.near_groups(odd_documents).count() == odd_documents.count()
    assert simhash_dedup.near_groups(odd_documents.limit(0)).count() == 0


@pytest.mark.parametrize("pass_bytes", [1 << 20, 300])
def test_benchmark_search_matches_a_plain_scan(spark, odd_documents, pass_bytes):
    items = [(i, _text(n)) for i, n in enumerate([30, 25, 10, 12, 3, 1])] + [(6, None), (7, "!"), (0, "Other words HERE")]
    rows = [(i, f"{_text(20)} {' '.join(items[i % 4][1].split()[:12]).upper()}, {_text(9)}") for i in range(30)]
    windows = {}
    for item, text in items:
        words = re.findall("[a-z0-9]+", (text or "").lower())
        for s in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[s:s + 10]), set()).add(str(item))
    found = decontamination.find_items(spark.createDataFrame(rows, "doc_id bigint, text string"),
                                       spark.createDataFrame(items, "item_id bigint, text string"), pass_bytes=pass_bytes)
    for row in found.withColumn("n_hit", decontamination.words_hit(F.col("found"))).collect():
        words, hit, ids = re.findall("[a-z0-9]+", row["text"].lower()), set(), set()
        for s in range(len(words)):
            for n in range(1, 11):
                if (w := tuple(words[s:s + n])) in windows and len(w) == n:
                    hit |= {*range(s, s + n)}
                    ids |= windows[w]
        assert (row["found"]["n_words"], row["n_hit"], set(row["found"]["items"])) == (len(words), len(hit), ids)
    assert decontamination.find_items(odd_documents, found.select("doc_id", "text").limit(0), item_id="doc_id").count() == odd_documents.count()


def test_quality_counts_and_cutoffs(spark, odd_documents):
    texts = [*ODD_TEXTS, "A b c!\nA b c!\n\nd #$ e a b c", _text(200)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", quality_rules.text_counts(F.col("text")).alias("c"))
    for row in rows.collect():
        text = texts[row["i"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (row["c"]["n_words"], row["c"]["word_chars"], row["c"]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
    # One good document in a thousand has many symbols, and so has every bad one.
    good, bad = " ".join(f"g{i}" for i in range(60)), " ".join(f"#$%{i}" for i in range(60))
    documents = spark.range(3000).select(F.col("id").alias("doc_id"), F.when((F.col("id") % 10 == 0) | (F.col("id") % 1000 == 1), bad).otherwise(good).alias("text"),
                                         F.lit("en").alias("lang"))
    labels = documents.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    kept = quality_rules.judge(documents, labels).where("kept").agg(F.count("*")).first()[0]
    assert kept == 2697
    few = quality_rules.judge(documents.limit(50), labels).where("not base_failed and not kept")
    assert few.count() == 0
    assert quality_rules.keep_good(odd_documents.withColumn("lang", F.lit(None).cast("string")), labels).columns == [*odd_documents.columns, "lang"]


def test_all_rules_together_keep_the_limit(spark):
    """Made-up documents: three rules would each reject other good ones, 1.5 % for each rule."""
    plain = " ".join(f"g{i}" for i in range(60))
    odd = {0: plain + " #$%" * 15, 1: plain + "!" * 60, 2: plain + " ABCDEFGHIJKLMNOPQRST" * 3}
    rows = [(i, odd[i % 200] if i % 200 < 3 else odd[i % 3] if i % 10 == 9 else plain, "en", int(i % 200 < 3 or i % 10 != 9)) for i in range(20_000)]
    rows += [(20_000 + i, odd[i % 3], "en", 1) for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, lang string, quality int")
    judged = quality_rules.judge(documents, documents.select("doc_id", "quality")).join(documents, "doc_id")
    lost, good = judged.where("quality = 1").agg(F.count_if(~F.col("kept")), F.count("*")).first()
    assert lost <= quality_rules.RISK * good


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10, .1), (3, 50, .02), (19, 1000, .02), (150, 10_000, .02)]
    for k, n, p in cases:
        exact = sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1)) if n < 1000 else sum(
            math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)) for i in range(k + 1))
        found = spark.range(1).select(quality_rules._binomial_tail(F.lit(k).cast("bigint"), F.lit(n).cast("bigint"), p)).first()[0]
        assert found == pytest.approx(exact, rel=1e-6)


def test_tokens_equal_the_library_and_round_trip(spark, vocabulary, odd_documents):
    library = Tokenizer.from_file(vocabulary)
    texts = [*ODD_TEXTS, "it's  <|endoftext|> here", " lead", "tail ", "aaaa" * 400]
    shared = byte_bpe.load_vocabulary(spark, vocabulary)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").withColumn("ids", byte_bpe.encode(F.col("text"), shared))
    for row in rows.withColumn("back", byte_bpe.decode(F.col("ids"), shared)).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(texts[row["i"]] or "", add_special_tokens=False).ids
        assert row["back"] == (texts[row["i"]] or "")


def test_streamed_tokens_equal_whole_merges(vocabulary):
    codec = byte_bpe.ByteBpe(open(vocabulary, encoding="utf-8").read())
    pieces = [b for b in codec.id_bytes.values() if b.isalpha()]
    for _ in range(40):
        data = b"".join(RANDOM.choice(pieces) for _ in range(200))
        assert list(codec.stream(data)) == codec._merge(data)
    assert codec.decode(np.array([codec.byte_ids[0xE4], codec.byte_ids[0x41]], "<u4").tobytes()) == "�A"


def test_bpe_encodes_texts_once_and_forgets_rare_words(spark, vocabulary):
    """Texts of made-up words, more than an encoder remembers."""
    texts = [" ".join(f"w{i}x{n}" for n in range(200)) for i in range(1100)]
    codec = byte_bpe.ByteBpe(open(vocabulary, encoding="utf-8").read())
    ids = codec.encode_all(texts)
    assert len(codec.words) <= 200_000 < 1100 * 200
    shared = byte_bpe.load_vocabulary(spark, vocabulary)
    rows = spark.createDataFrame([*enumerate(texts), (1100, None)], "i int, text string").coalesce(1)
    found = rows.select("i", byte_bpe.round_trip(F.col("text"), shared).alias("found")).select("i", "found.ids", "found.text")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ids_and_text(") == 1
    assert [(bytes(r["ids"]), r["text"]) for r in found.orderBy("i").collect()] == [*zip(ids, texts), (b"", "")]



def test_unigram_counts_equal_the_library():
    pieces = unigram_counts.piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *[(f"<0x{b:02X}>", -50.0) for b in range(256)], *pieces], unk_id=0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    counter = unigram_counts.PieceCounter(pieces)
    for text in [*ODD_TEXTS, "plain words, and unusualwordforms", "𓀀𓀁 x"]:
        assert counter.count(text or "")["n_tokens"] == len(library.encode(text or "").ids)


def test_training_shards_hold_every_token_once_and_resume(spark, vocabulary):
    for count in (1, 2, 3, 1000):
        assert sorted(training_order.SlotOrder(count, "k").slots(np.arange(count))) == list(range(count))
    texts = [_text(n) for n in range(1, 80)] + [None, ""]
    documents = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3).checkpoint()
    shared, folder = byte_bpe.load_vocabulary(spark, vocabulary), new_work_dir(spark, "shards")
    folder = folder if ":" in folder else f"file://{folder}"
    rows = training_order.write_in_training_order(documents, shared, 50256, folder, "k", length=16, shard_sequences=50).collect()
    read = list(training_order.read_from_slot(folder, length=16, shard_sequences=50))
    assert len(read) == len(rows) and sorted(r["slot"] for r in rows) == list(range(len(rows)))
    assert np.array_equal(np.stack(read[70:]), np.stack(list(training_order.read_from_slot(folder, 70, length=16, shard_sequences=50))))
    codec, stream = byte_bpe.ByteBpe(shared.value), np.concatenate([read[r["slot"]] for r in sorted(rows, key=lambda r: r["sequence"])])
    found = Counter(codec.decode(np.array(list(part), "<u4").tobytes()) for end, part in itertools.groupby(stream, lambda t: t == 50256) if not end)
    assert found == Counter(t for t in texts if t)
    blanks = spark.createDataFrame([(" " * 1_500_000 + "x",)], "text string")
    assert training_order.write_in_training_order(blanks, shared, 50256, f"{folder}-blanks", "k").count() == -(-1_500_001 // 1024)
