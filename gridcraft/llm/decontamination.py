"""Finding passages of benchmark items in documents (Wu-Manber multi-pattern search).

Words are the symbols.  Every run of ``window`` words of an item is a pattern; an item
with fewer words is one pattern of its own length.  For each pattern length a shift
table says how far the search may jump when a block of words ends at a position, so
most words are never looked at.  Where no jump is allowed, a bucket chosen by the
block gives the patterns that end there, and a direct comparison confirms them.

ASCII letters are compared in lower case and words are runs of ASCII letters, digits
and all non-ASCII characters.  Null and empty texts have no words: as a document they
are clean, as an item they have no pattern.  Repeated items count once per id, and an
item without an id is listed as an empty string.  Each document row is judged by
itself, so repeated rows and repeated ids get equal results.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
#: Words in a block of the shift table.
BLOCK_WORDS = 3
#: Item text searched for at a time.  More items are searched in further passes over
#: the documents, so what is sent to the executors keeps this size.
PASS_BYTES = 32_000_000

_TO_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
FOUND = "struct<n_words: bigint, spans: array<struct<start: int, end: int>>, items: array<string>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


class WuManber:
    """Shift and bucket tables for patterns of one length."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(BLOCK_WORDS, length)
        self.jump = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list] = defaultdict(list)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block:end]
                self.shifts[block] = min(length - end, self.shifts.get(block, self.jump))
            self.buckets[pattern[-self.block:]].append((list(pattern), items))

    def search(self, words: list[bytes]):
        """Yield ``(start, items)`` for every occurrence of every pattern."""
        end, block, jump, shift_of = self.length, self.block, self.jump, self.shifts.get
        while end <= len(words):
            key = tuple(words[end - block:end])
            shift = shift_of(key, jump)
            if shift:
                end += shift
                continue
            for pattern, items in self.buckets[key]:
                if words[end - self.length:end] == pattern:
                    yield end - self.length, items
            end += 1


@lru_cache(maxsize=2)
def _searchers(items: tuple[tuple[str, str], ...], window: int) -> list[WuManber]:
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1) if words else ():
            by_length[length][tuple(words[start:start + length])].add(item)
    return [WuManber(length, patterns) for length, patterns in sorted(by_length.items())]


def _search(text: str | None, searchers: list[WuManber], before: dict | None) -> dict:
    words = words_of(text)
    hits = [(s["start"], s["end"]) for s in before["spans"]] if before else []
    found = set(before["items"]) if before else set()
    for searcher in searchers:
        for start, items in searcher.search(words):
            hits.append((start, start + searcher.length))
            found |= items
    spans: list[dict] = []
    for start, end in sorted(hits):
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(end, spans[-1]["end"])
        else:
            spans.append({"start": start, "end": end})
    return {"n_words": len(words), "spans": spans, "items": sorted(found)}


def find_items(documents: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = WINDOW_WORDS, pass_bytes: int = PASS_BYTES,
               into: str = "found") -> DataFrame:
    """Add the struct column ``into`` to every document: its number of words, the word
    ranges ``[start, end)`` that occur in items, and the ids of those items."""
    spark = documents.sparkSession
    texts = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"),
                         F.col(item_text).alias("text")).where("text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // pass_bytes) or 1
    found: Column = F.lit(None).cast(FOUND)
    for n in range(passes):
        rows = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == n).collect()
        shared = spark.sparkContext.broadcast(tuple(sorted({(r["id"], r["text"]) for r in rows})))
        documents = documents.withColumn(into, _search_column(F.col(text), found, shared, window))
        found = F.col(into)
    return documents


def _search_column(text: Column, before: Column, items, window: int) -> Column:
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        searchers = _searchers(items.value, window)
        kind = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string()))])
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        kind = pa.struct([kind.field(0), pa.field("spans", spans), kind.field(1)])
        return pa.array([_search(t, searchers, b) for t, b in zip(texts.to_pylist(), earlier.to_pylist())], kind)

    return search(text, before)


def words_hit(found: Column) -> Column:
    """How many words of a document lie in the ranges of :func:`find_items`."""
    return F.aggregate(found["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
