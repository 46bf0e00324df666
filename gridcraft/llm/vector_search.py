"""Nearest neighbours by largest inner product, with a forest of sorted hash strings.

Each tree gives every vector a string of bits, the sides of random planes on which it lies, and
keeps the strings sorted, so rows that share a prefix lie together.  A query descends every
tree to its longest matching prefix and then ascends all trees one bit at a time, in step,
until the rows under its prefixes suffice.  Those rows, all of them, are compared exactly.

How many rows suffice depends on the data: clustered vectors need few, evenly spread ones
many.  It is measured on a sample of at most about ``SAMPLE`` rows, as the smallest share of
rows that finds ``RECALL`` of the true neighbours there.  In the whole table neighbours are
nearer than in a sample, so the share errs on the safe side.

All rows are indexed, dealt at random into blocks with a forest each, and every query visits
every block.  A block fits in a task's memory whatever the table's size; queries pass through it
in batches.  Equal vectors share every prefix, so none of a group of copies is missed.

For unlike lengths of vectors, one more dimension makes the nearest angle the largest product.
Vectors that are null, empty, zero or hold null or non-finite numbers take no part, nor do rows
without an id; shorter vectors count as filled up with zeros.  Ids are numbers.  A query never
finds rows with its own id.  Repeated rows are found one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcraft.llm.vectors import is_finite, matrix, of_one_length

TREES, BITS = 32, 32
SAMPLE, SAMPLE_QUERIES, RECALL = 8192, 256, 0.97
#: Numbers in a block at most, and rows that are worth a task of their own.
BLOCK_NUMBERS, SMALL_BLOCK = 1 << 24, 4096
#: Queries that ascend together.
TOGETHER = 256


def random_planes(width: int, seed: int = 11) -> np.ndarray:
    """Normals of the planes of all trees; within each set of ``width`` they are at right angles,
    which spreads rows more evenly."""
    random = np.random.default_rng(seed)
    sets = [np.linalg.qr(random.standard_normal((width, width)))[0] for _ in range(-(-TREES * BITS // width))]
    return np.concatenate(sets, axis=1)[:, :TREES * BITS].astype(np.float32)


class Forest:
    """Hash strings of some rows, sorted in every tree."""

    def __init__(self, rows: np.ndarray, planes: np.ndarray, longest: float):
        self.rows, self.planes = rows, planes
        rest = np.sqrt(np.maximum(longest ** 2 - (rows.astype(np.float64) ** 2).sum(axis=1), 0)).astype(np.float32)
        strings = self._strings(rows, rest)
        self.order = np.argsort(strings, axis=1, kind="stable").astype(np.int32)
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, rows: np.ndarray, rest: np.ndarray) -> np.ndarray:
        out = np.empty((TREES, len(rows)), np.uint32)
        for at in range(0, len(rows), 4096):
            sides = rows[at:at + 4096].astype(np.float32) @ self.planes[:-1] + rest[at:at + 4096, None] * self.planes[-1] > 0
            out[:, at:at + 4096] = np.packbits(sides, axis=1).view(">u4").T
        return out

    def candidates(self, queries: np.ndarray, enough: float) -> Iterator[np.ndarray]:
        """For each query the places of all rows under the prefixes at which its ascent ends."""
        strings = self._strings(queries, np.zeros(len(queries), np.float32))
        match = np.zeros(len(queries), np.uint32) - np.uint32(1)
        for own, tree in zip(strings, self.strings):
            at = np.searchsorted(tree, own)
            for near in (np.maximum(at - 1, 0), np.minimum(at, len(tree) - 1)):
                match = np.minimum(match, own ^ tree[near])
        free = np.ceil(np.log2(match.astype(np.float64) + 1)).astype(int)  # bits below the longest match
        low, high = np.zeros(strings.shape, np.int64), np.zeros(strings.shape, np.int64)
        open_ = np.ones(len(queries), bool)
        for bits in range(free.min(initial=0), BITS + 1):
            now = np.flatnonzero(open_ & (free <= bits))
            if not len(now):
                continue
            below = np.uint32((1 << bits) - 1)
            for n, (own, tree) in enumerate(zip(strings, self.strings)):
                low[n, now] = np.searchsorted(tree, own[now] & ~below, side="left")
                high[n, now] = np.searchsorted(tree, own[now] | below, side="right")
            open_[now] = (high[:, now] - low[:, now]).sum(axis=0) < enough
        for first, last in zip(low.T.tolist(), high.T.tolist()):
            seen = np.zeros(len(self.rows), bool)
            for order, a, b in zip(self.order, first, last):
                seen[order[a:b]] = True
            yield np.flatnonzero(seen)

    def nearest(self, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, share: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and products of its ``k`` nearest candidates, nearest first."""
        for at in range(0, len(queries), TOGETHER):
            part = queries[at:at + TOGETHER]
            for query, own, found in zip(part, query_ids[at:at + TOGETHER], self.candidates(part, share * len(self.rows))):
                found = found[ids[found] != own]
                rows = self.rows[found]
                if len(found) > k:
                    rough = rows @ query
                    least = np.partition(rough, -k)[-k]
                    size = np.abs(query).astype(np.float64).sum() * np.abs(rows).max(initial=0)
                    close = rough >= least - size * len(query) * np.finfo(rows.dtype).eps  # whatever rounding may hide
                    found, rows = found[close], rows[close]
                exact = (rows.astype(np.float64) * query.astype(np.float64)).sum(axis=1)
                order = np.lexsort([ids[found], -exact])[:k]
                yield ids[found[order]], exact[order]


def fit_share(sample: np.ndarray, planes: np.ndarray, longest: float, k: int, recall: float = RECALL) -> float:
    """The smallest share of rows that an ascent has to gather, counting a row for each tree, to find
    ``recall`` of the true neighbours within the sample."""
    forest, ids = Forest(sample, planes, longest), np.arange(len(sample))
    queries = sample[:SAMPLE_QUERIES]
    products = queries.astype(np.float64) @ sample.T.astype(np.float64)
    products[ids[:len(queries)], ids[:len(queries)]] = -np.inf
    true = np.argsort(-products, axis=1, kind="stable")[:, :min(k, len(sample) - 1)]
    share = 2.0 ** -8
    while share < TREES:
        found = sum(np.isin(best, some).sum() for best, some in zip(true, forest.candidates(queries, share * len(sample))))
        if found >= recall * true.size:
            break
        share *= 2 ** 0.5
    return min(share, TREES)


def nearest(table: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row that ``is_query`` its ``k`` nearest other
    rows, ties by id."""
    rows = table.where(F.col(id_column).isNotNull() & is_finite(F.col(vector)) & F.exists(vector, lambda x: x != 0)).select(
        F.col(id_column).alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows, width, total = of_one_length(rows, "vector")
    kind = rows.schema["id"].dataType.simpleString()
    result = f"query_id {kind}, vec_id {kind}, score double"
    if not total:
        return table.sparkSession.createDataFrame([], result).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    longest = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()[0] ** 0.5
    planes = random_planes(width + 1)
    sample = rows.where(F.pmod(F.xxhash64("id", "vector"), F.lit(-(-total // SAMPLE))) == 0).limit(2 * SAMPLE).select("vector").toArrow()
    share = fit_share(matrix(sample.column(0).combine_chunks(), width), planes, longest, k) if len(sample) > 1 else TREES

    tasks = table.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-total * width // BLOCK_NUMBERS), min(2 * tasks, -(-total // SMALL_BLOCK)))
    indexed = rows.select(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "id", "vector")
    asking = rows.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "asks", "id", "vector")
    dealt = indexed.unionByName(asking).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored, forest, ids = [], None, None
        for batch in batches:
            border = batch.num_rows - batch.column("asks").true_count
            if border:
                stored.append(batch.slice(0, border))
            asked = batch.slice(border)
            if not asked.num_rows or not stored and forest is None:
                continue
            if forest is None:
                ids = np.concatenate([b.column("id").to_numpy(zero_copy_only=False) for b in stored])
                forest = Forest(np.concatenate([matrix(b.column("vector"), width) for b in stored]), planes, longest)
                stored.clear()
            own = asked.column("id").to_numpy(zero_copy_only=False)
            found = list(forest.nearest(ids, matrix(asked.column("vector"), width), own, k, share))
            sizes = [len(f) for f, _ in found]
            yield pa.record_batch([pa.array(np.repeat(own, sizes)), pa.array(np.concatenate([f for f, _ in found])),
                                   pa.array(np.concatenate([s for _, s in found]))], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (dealt.select("asks", "id", "vector").mapInArrow(search, result)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
