"""Removing passages that occur earlier in the corpus, by blocks cut at content-defined anchors.

A run of at least ``window`` words that stands earlier is a repeat, and its words go.

Blocks are cut by content, so equal passages give equal blocks wherever they stand: each
window of words is anchored at its smallest hashed ``GRAM_WORDS``-gram, and neighbouring
windows with the same anchor form a block.  All blocks of all documents are indexed by
anchor, then:

* a block equal to an earlier one is repeated as a whole;
* a block that shares its anchor with a different block may hold a repeat's border; its
  windows are compared one by one, so repeats end at the exact word;
* every other block holds nothing that occurs elsewhere.

Touching repeats join to one.  Earlier means a smaller document id, or the same
document and an earlier start.  Equal blocks of one batch are settled before the shuffle,
so a passage found in a third of all documents sends a few rows per task.

Words are runs of non-blank characters.  Null and empty texts have none and stay as they
are; texts under ``window`` words are never cut.  A null id sorts after all others.  Rows
that repeat an id don't count as earlier than each other at the same start, so a row
delivered twice gets the same result twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcraft.session import new_work_dir

WINDOW_WORDS = 20
#: Words of the hashed runs that anchor windows.
GRAM_WORDS = 8
#: Words hashed at a time; longer texts are hashed in overlapping stretches.
STRETCH_WORDS = 50_000
NO_ID = (1 << 63) - 1

#: A place: ``start`` word of a run of windows and how many windows it has.
PLACES = "anchor bigint, content bigint, doc bigint, tag int, start int, windows int, settled boolean"
RANGES = "doc bigint, tag int, start int, stop int, border boolean"

_RANDOM = np.random.default_rng(20)
_BYTE_CODES = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
_BASES = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base)
    out[0] = 1
    return np.multiply.accumulate(out)


class _RunHashes:
    """64-bit hashes of runs of words, from running sums over their bytes."""

    def __init__(self, words: list[bytes], which: int):
        data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        self.ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        base = _BASES[which]
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_CODES[data] * _powers(base, len(data)))])
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.back = _powers(inverse, len(data))[self.starts]

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the words ``first`` to ``last``, both included."""
        value = (self.sums[self.ends[last]] - self.sums[self.starts[first]]) * self.back[first]
        value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(32))


def _blocks(words: list[bytes], window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, content hash, first window and number of windows of each block."""
    gram = min(GRAM_WORDS, window)
    for at in range(0, len(words) - window + 1, STRETCH_WORDS):
        part = words[at:at + STRETCH_WORDS + window - 1]
        hashes, others = _RunHashes(part, 0), _RunHashes(part, 1)
        first = np.arange(len(part) - gram + 1)
        grams = hashes.of(first, first + gram - 1)
        anchor = np.lib.stride_tricks.sliding_window_view(grams, window - gram + 1).argmin(axis=1)
        anchor += np.arange(len(anchor))
        starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        counts = np.diff(np.append(starts, len(anchor)))
        yield grams[anchor[starts]], others.of(starts, starts + counts + window - 2), starts + at, counts


def _windows(words: list[bytes], runs: list[dict], window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Both hashes and the place of every window of the given runs."""
    for run in runs:
        part = words[run["start"]:run["stop"]]
        first = np.arange(len(part) - window + 1)
        last = first + window - 1
        yield _RunHashes(part, 0).of(first, last), _RunHashes(part, 1).of(first, last), first + run["start"], np.ones_like(first)


def _table(columns: list[np.ndarray]) -> dict[str, np.ndarray]:
    return dict(zip(("anchor", "content", "doc", "tag", "start", "windows", "settled"), columns))


def _order(t: dict[str, np.ndarray]) -> np.ndarray:
    return np.lexsort((t["start"], t["doc"], t["content"], t["anchor"]))


def _later(t: dict[str, np.ndarray]) -> np.ndarray:
    """Of sorted places, those whose content also stands at an earlier place."""
    if not len(t["doc"]):
        return np.zeros(0, bool)
    new = np.concatenate([[True], (t["anchor"][1:] != t["anchor"][:-1]) | (t["content"][1:] != t["content"][:-1])])
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return (t["doc"] != t["doc"][first]) | (t["start"] != t["start"][first])


def _place_batches(parse, window: int):
    """Places of a batch of documents; those that the batch itself settles are marked
    and dealt out evenly."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                for anchor, content, start, windows in parse((row["text"] or "").encode().split(), row, window):
                    found.append((anchor, content, np.full(len(start), row["doc"]), np.full(len(start), row["tag"]), start, windows))
            if not found:
                continue
            t = _table([np.concatenate(c) for c in zip(*found)])
            t = {k: v[order] for order in [_order(t)] for k, v in t.items()}
            t["settled"] = _later(t)
            spread = (t["doc"].astype(np.uint64) + t["start"].astype(np.uint64)) * _BASES[0]
            t["anchor"] = np.where(t["settled"], spread, t["anchor"])
            yield pa.record_batch([pa.array(t["anchor"].view(np.int64)), pa.array(t["content"].view(np.int64)), pa.array(t["doc"]),
                                   pa.array(t["tag"].astype(np.int32)), pa.array(t["start"].astype(np.int32)),
                                   pa.array(t["windows"].astype(np.int32)), pa.array(t["settled"])], [*t])

    return places


def _repeats(window: int):
    """Word ranges of sorted places that stand earlier, and of those that share their
    anchor with other content (``border``).  The last anchor of a batch waits for the next."""
    def ranges(t: dict[str, np.ndarray], chosen: np.ndarray, border: bool) -> pa.RecordBatch:
        stop = t["start"] + t["windows"] + np.int32(window - 1)
        return pa.record_batch([pa.array(t["doc"][chosen]), pa.array(t["tag"][chosen]), pa.array(t["start"][chosen]),
                                pa.array(stop[chosen].astype(np.int32)), pa.array(np.full(int(chosen.sum()), border))],
                               ["doc", "tag", "start", "stop", "border"])

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, np.ndarray] | None = None

        def borders(t: dict[str, np.ndarray]) -> pa.RecordBatch:
            new = np.concatenate([[True], t["anchor"][1:] != t["anchor"][:-1]])
            group = np.cumsum(new) - 1
            same = np.concatenate([[True], t["content"][1:] == t["content"][:-1]]) | new
            mixed = np.bincount(group, ~same) > 0
            return ranges(t, mixed[group], True)

        for batch in batches:
            t = {k: batch.column(k).to_numpy(zero_copy_only=False) for k in batch.schema.names}
            yield ranges(t, t["settled"], False)
            t = {k: v[~t["settled"]] for k, v in t.items()}
            if kept is not None:
                t = {k: np.concatenate([kept[k], v]) for k, v in t.items()}
            if not len(t["doc"]):
                continue
            later = _later(t)
            yield ranges(t, later, False)
            t = {k: v[~later] for k, v in t.items()}
            open_ = t["anchor"] == t["anchor"][-1]
            kept = {k: v[open_] for k, v in t.items()}
            if not open_.all():
                yield borders({k: v[~open_] for k, v in t.items()})
        if kept is not None and len(kept["doc"]):
            yield borders(kept)

    return resolve


def _find_repeats(texts: DataFrame, parse, window: int) -> DataFrame:
    return (texts.mapInArrow(_place_batches(parse, window), PLACES)
            .repartition("anchor").sortWithinPartitions("anchor", "content", "doc", "start")
            .mapInArrow(_repeats(window), RANGES))


def _cut(text: str | None, ranges: list[dict] | None) -> dict:
    data = (text or "").encode()
    if not ranges:
        return {"text": text, "n_words": len(data.split()), "n_removed": 0}
    words = _WORD.findall(data)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, [r["start"] for r in ranges], 1)
    np.add.at(edges, [r["stop"] for r in ranges], -1)
    keep = np.cumsum(edges[:-1]) == 0
    return {"text": b"".join(compress(words, keep)).decode(), "n_words": len(words), "n_removed": int((~keep).sum())}


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their ranges, beside the other columns of their rows."""
    kind = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
    for batch in batches:
        cut = pa.array([_cut(t, r) for t, r in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist())], kind)
        yield pa.record_batch([batch.column("rest"), *cut.flatten()], ["rest", "text", "n_words", "n_removed"])


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text: str = "text",
                   window: int = WINDOW_WORDS) -> DataFrame:
    """The struct ``document`` with the columns of ``documents``, its ``text`` without
    repeated passages, and how many words it had (``n_words``) and lost (``n_removed``).

    White space after removed words goes with them; the rest of the layout stays.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col(id_column).cast("bigint"), F.lit(NO_ID)).alias("doc"),
                             F.hash(F.col(text)).alias("tag"), F.col(text).alias("text"),
                             F.struct(*[F.col(c) for c in documents.columns if c != text]).alias("rest"))
    staged = new_work_dir(spark, "repeats")
    _find_repeats(texts.drop("rest"), lambda words, row, size: _blocks(words, size), window).write.parquet(staged)
    ranges = spark.read.schema(RANGES).parquet(staged)

    keys = ["doc", "tag"]
    borders = ranges.where("border").groupBy(*keys).agg(F.collect_set(F.struct("start", "stop")).alias("runs"))
    exact = _find_repeats(texts.join(borders, keys), lambda words, row, size: _windows(words, row["runs"], size), window)
    repeats = (ranges.where("not border").unionByName(exact.where("not border"))
               .groupBy(*keys).agg(F.collect_list(F.struct("start", "stop")).alias("ranges")))
    # Both joins hand whole rows to Python, so whatever columns the caller uses, they read the
    # same shuffled texts and each text is cut once.
    kinds = T.StructType([texts.schema["rest"]]).add("text", "string").add("n_words", "long").add("n_removed", "long")
    return (texts.join(repeats, keys, "left").mapInArrow(_cut_batches, kinds)
            .select(F.struct(*[F.col("text").alias(c) if c == text else F.col("rest")[c].alias(c)
                               for c in documents.columns]).alias("document"), "n_words", "n_removed"))
