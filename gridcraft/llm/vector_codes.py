"""Product quantization in whole numbers: vectors as short codes of their parts.

A vector's components become ``floor(256 x)`` and are cut into equal parts, each with a
codebook of its own.  A part's code is its nearest codebook entry.

Every task sorts the distinct parts of its rows, so that they are the leaves of a
lexicographic trie with one level for each dimension.  It is walked depth first: the distances
from a prefix to all entries are worked out once and shared by every part that starts with it;
a leaf takes the smallest, and its weight is the number of rows with that part.  Only the
branches of one run of leaves are in memory.  Training moves codebooks by sums for each entry,
so a round reads the table once and shuffles one row for each entry and task.

All results are exact.  Vectors that are null, empty or hold null or non-finite numbers are
left out.  Shorter vectors count as filled up with zeros.  Repeated rows count as often as they
stand.  With fewer rows than entries, codebooks are as small.  Components beyond ``2^21`` would
not fit the distances and are refused.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcraft.llm.vectors import is_finite, matrix, of_one_length

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Largest whole-number component.
LIMIT = 1 << 29
#: Leaves of the trie that are worked on together.
LEAVES = 8192


def whole_vectors(table: DataFrame, id_column: str, vector: str, label: str, parts: int = PARTS) -> tuple[DataFrame, int]:
    """``(id, label, vector)`` of the rows that take part, in whole numbers, and the vectors' length."""
    rows = table.where(is_finite(F.col(vector))).select(
        F.col(id_column).alias("id"), F.col(label).alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("bigint")).alias("vector"))
    rows, width, _ = of_one_length(rows, "vector", parts)
    return rows, width


def sorted_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows of ``parts`` in lexicographic order, the place of each row among them,
    and how often each stands there."""
    order = np.lexsort(parts.T[::-1])
    rows = parts[order]
    new = np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return rows[new], place, np.diff(np.append(np.flatnonzero(new), len(rows)))


def nearest_entries(leaves: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For distinct parts in lexicographic order: the nearest entry, the first of equally near
    ones, and its squared distance."""
    entry, distance = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    for at in range(0, len(leaves), LEAVES):
        run = leaves[at:at + LEAVES]
        branch, sums = np.zeros(len(run), np.int64), np.zeros((1, len(codebook)), np.int64)
        new = np.zeros(len(run), bool)
        new[0] = True
        for level in range(run.shape[1]):
            new[1:] |= run[1:, level] != run[:-1, level]
            first = np.flatnonzero(new)
            sums = sums[branch[first]] + (run[first, level, None] - codebook[:, level]) ** 2
            branch = np.cumsum(new) - 1
        best = sums.argmin(axis=1)
        entry[at:at + LEAVES], distance[at:at + LEAVES] = best[branch], sums[np.arange(len(sums)), best][branch]
    return entry, distance


def _parts(column: pa.Array, width: int, parts: int) -> np.ndarray:
    """A batch of vectors by part position, row and dimension."""
    rows = matrix(column, width)
    if rows.size and max(rows.max(), -rows.min()) > LIMIT:
        raise ValueError(f"vector components must lie within {LIMIT // SCALE} of zero")
    return rows.reshape(len(rows), parts, -1).transpose(1, 0, 2)


def train_codebooks(vectors: DataFrame, width: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks by part position, entry and dimension.

    They start as the parts of the vectors with the smallest ids.  In each round an entry
    moves to the rounded-down mean of the parts next to it; one without parts stays.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    books = np.array([row["vector"] for row in first], np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2).copy()
    if not first:
        return books
    size = width // parts

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for n, part in enumerate(_parts(batch.column(0), width, parts)):
                leaves, _, times = sorted_parts(part)
                entry, _ = nearest_entries(leaves, books[n])
                np.add.at(total[n], entry, leaves * times[:, None])
                np.add.at(count[n], entry, times)
        part, entry = np.nonzero(count)
        yield pa.record_batch([pa.array(part), pa.array(entry), pa.array(count[part, entry]),
                               pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    for _ in range(rounds):
        moved = (vectors.select("vector").mapInArrow(sums, "part bigint, entry bigint, n bigint, total array<bigint>")
                 .groupBy("part", "entry").agg(F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(size)]).collect())
        books = books.copy()
        for part, entry, n, *total in moved:
            books[part, entry] = [t // n for t in total]
    return books


def encode(vectors: DataFrame, width: int, books: np.ndarray) -> DataFrame:
    """``(id, label, code, error)``: the entry of each part as a byte, and the squared distances' sum."""
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, error = np.empty((batch.num_rows, len(books)), np.uint8), np.zeros(batch.num_rows, np.int64)
            for n, part in enumerate(_parts(batch.column("vector"), width, len(books)) if batch.num_rows else ()):
                leaves, place, _ = sorted_parts(part)
                entry, distance = nearest_entries(leaves, books[n])
                found[:, n] = entry[place]
                error += distance[place]
            yield pa.record_batch([batch.column("id"), batch.column("label"), pa.array([row.tobytes() for row in found], pa.binary()),
                                   pa.array(error)], ["id", "label", "code", "error"])

    kinds = ", ".join(f"{c} {vectors.schema[c].dataType.simpleString()}" for c in ("id", "label"))
    return vectors.select("id", "label", "vector").mapInArrow(codes, f"{kinds}, code binary, error bigint")
