"""Vector codes, vector search and the source audit against plain versions of the same results."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridcraft.llm import jobs, source_audit, vector_codes, vector_search
from gridcraft.llm.term_transducer import TermTransducer

VECTORS = "vec_id bigint, embedding array<float>, label int, id string, vector int"


def vector_rows(n: int, width: int = 32) -> list[tuple]:
    """Random vectors made up for the test: clusters, copies, nulls and undefined numbers."""
    random = np.random.default_rng(3)
    middles = random.standard_normal((12, width))
    rows = []
    for i in range(n):
        vector = (middles[i % 12] + 0.4 * random.standard_normal(width)).astype(np.float32).tolist()
        if i % 9 == 0:
            vector = middles[1].astype(np.float32).tolist()
        if i % 50 == 7:
            vector = [None, [], [float("nan")] * width, [float("inf")] * width, [None] * width, [0.0] * width][i // 50 % 6]
        rows.append((i, vector, [None, 1, 2][i % 3], "x", 1))
    return rows


def usable(vector) -> bool:
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


def plain_codes(rows: list[tuple]) -> tuple[dict, str]:
    kept = {r[0]: ([math.floor(256 * x) for x in r[1]], r[2]) for r in sorted(rows, key=lambda r: r[0]) if usable(r[1])}
    width = len(next(iter(kept.values()))[0]) // 16
    cut = {i: [v[n * width:(n + 1) * width] for n in range(16)] for i, (v, _) in kept.items()}
    books = [[parts[n] for parts in list(cut.values())[:64]] for n in range(16)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(2):
        for n, book in enumerate(books):
            own = defaultdict(list)
            for parts in cut.values():
                own[nearest(parts[n], book)[1]].append(parts[n])
            books[n] = [[sum(c) // len(own[e]) for c in zip(*own[e])] if e in own else entry for e, entry in enumerate(book)]
    found = {i: [nearest(p, b) for p, b in zip(parts, books)] for i, parts in cut.items()}
    by_label = Counter()
    for i, best in found.items():
        by_label[kept[i][1]] += sum(d for d, _ in best)
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return ({i: ("".join(f"{n:02x}" for _, n in best), sum(d for d, _ in best), by_label[kept[i][1]]) for i, best in found.items()},
            hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("n", [400, 20])
def test_codes_equal_plain_quantization(spark, tmp_path, n):
    rows = vector_rows(n)
    spark.createDataFrame(rows, VECTORS).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.vector_part_codes(spark, str(tmp_path)).collect()
    expected, digest = plain_codes(rows)
    assert {r["vec_id"]: (r["code"], r["error"], r["label_error"]) for r in got} == expected
    assert len(got) == len(expected) and {r["codebooks_sha256"] for r in got} == {digest}


def test_trie_takes_the_first_of_equally_near_entries():
    parts, _, times = vector_codes.sorted_parts(np.array([[1, 1], [0, 5], [1, 1], [1, 0]]))
    assert parts.tolist() == [[0, 5], [1, 0], [1, 1]] and times.tolist() == [1, 1, 2]
    entry, distance = vector_codes.nearest_entries(parts, np.array([[2, 1], [0, 1], [0, 1]]))
    assert entry.tolist() == [1, 0, 0] and distance.tolist() == [16, 2, 1]


def test_empty_vectors(spark):
    empty = spark.createDataFrame([(1, None, 1, "x", 1)], VECTORS)
    vectors, width = vector_codes.whole_vectors(empty, "vec_id", "embedding", "label")
    assert vector_codes.encode(vectors, width, vector_codes.train_codebooks(vectors, width)).count() == 0
    assert vector_search.nearest(empty, empty["vec_id"] > 0).count() == 0


def recall_of(spark, rows: list[tuple]) -> float:
    got = vector_search.nearest(spark.createDataFrame(rows, VECTORS), jobs.F.col("vec_id") % 20 == 0).collect()
    kept = [(r[0], np.array(r[1], np.float64)) for r in rows if usable(r[1]) and any(r[1])]
    found = defaultdict(list)
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found[r["query_id"]].append((r["vec_id"], r["score"], r["rank"]))
    hits = total = 0
    assert set(found) == {i for i, _ in kept if i % 20 == 0}
    vectors = dict(kept)
    for i, near in found.items():
        true = sorted(((-(vectors[i] * v).sum(), j) for j, v in kept if j != i))[:20]
        assert [r for _, _, r in near] == list(range(1, len(true) + 1))
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
        assert all(s == (vectors[i] * vectors[j]).sum() for j, s, _ in near)
        hits += len({j for _, j in true} & {j for j, _, _ in near})
        total += len(true)
    return hits / total


def test_search_finds_nearly_all_true_neighbours(spark):
    assert recall_of(spark, vector_rows(6000)) >= 0.95


def test_search_of_evenly_spread_vectors_of_many_lengths(spark):
    random = np.random.default_rng(4)
    rows = [(i, (random.standard_normal(24) * random.uniform(0.2, 2)).astype(np.float32).tolist(), None, "x", 1) for i in range(5000)]
    assert recall_of(spark, rows) >= 0.9


def test_search_among_few_rows(spark):
    assert recall_of(spark, vector_rows(15)) == 1


def test_transducer_gives_every_term_its_place():
    terms = sorted({w.encode() for w in "a an ant and be bee been bees ë ëa z zant".split()})
    words = [*terms, b"", b"ants", b"b", b"zz"]
    text = np.frombuffer(b"".join(words), np.uint8)
    sizes = np.array([len(w) for w in words])
    found = TermTransducer(terms).ordinals(text, np.cumsum(sizes) - sizes, sizes)
    assert found.tolist() == [*range(len(terms)), -1, -1, -1, -1]


def plain_audit(rows: list[tuple], top: int) -> set[tuple]:
    terms = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in terms.findall(text or "")]
        counts[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    result = set()
    for lang, own in holders.items():
        kept = sorted((t for t, n in own.items() if n >= 3), key=str.encode)
        groups = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // total for t in kept}

        q, p = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for s in groups:
            pairs = sorted(((-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode(), o) for o in groups if o != s))
            result |= {(lang, s, "pair", o, -v, n) for n, (v, _, o) in enumerate(pairs, 1)}
            best = sorted((-((p[s][t] - q[t]) ** 2 // q[t]), t.encode(), t) for t in kept if groups[s][t] and p[s][t] > q[t])
            result |= {(lang, s, "term", t, -v, n) for n, (v, _, t) in enumerate(best[:top], 1)}
    return result


def test_audit_equals_plain_counting(spark):
    """Documents made up for the test, some without text, language or source."""
    random = np.random.default_rng(5)
    words = ["Anna", "bob", "Éa", "中文", "z", "x1y", "under_score", "it's", *[f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]]
    rows = [(" ".join(random.choice(words, random.integers(0, 60))), ["en", "de", None][i % 3], ["a", "b", "é", None, "a"][i % 5]) for i in range(300)]
    rows += [(None, "fr", "a"), ("only here", "fr", "b"), ("bob " * 3000, "en", "a")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, value int, place int").repartition(5)
    got = [tuple(r) for r in source_audit.audit(docs, top=20).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_audit(rows, 20)


def test_audit_of_no_documents(spark):
    assert source_audit.audit(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_shares_are_exact_for_huge_counts():
    counts = [0, 7, 123_456_789_012, 9 * 10 ** 13]
    total = sum(counts) + 4
    assert source_audit.shares(np.array(counts), total).tolist() == [1 + 10 ** 9 * (c + 1) // total for c in counts]
