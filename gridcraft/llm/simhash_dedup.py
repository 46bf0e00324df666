"""SimHash near-duplicates: fingerprints within a few bits of each other are linked.

Two fingerprints that differ in at most ``2 r`` bits have a value halfway between them,
within ``r`` bits of both.  So every fingerprint emits all values within ``r`` bits
(its ball), the values are shuffled, and fingerprints that meet at a value are linked
to the smallest one there.  All that meet are linked to each other, so a group of any
size costs one link per member, never one per pair.

A ball of two bits holds 2,081 values, too many to emit for every fingerprint of a
corpus.  The same idea on parts of the fingerprint first finds those that can have a
neighbour: of three parts, two together differ in at most two thirds of the bits, so
the balls of the three pairs of parts are shuffled (132 values), and only fingerprints
that meet another one there emit their whole ball.  No link is lost by this.

Words are runs of non-blank characters, ASCII letters in lower case.  A text with fewer
words than a shingle is one shingle; null and empty texts have fingerprint zero and are
linked like others.  Repeated rows and ids share a fingerprint's group.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcraft.llm.components import connected_components
from gridcraft.session import new_work_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42


def _fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends)], np.uint64)
    ones = np.zeros(64, np.int64)
    for block in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[block:block + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of the text's word shingles: a bit is one if more than half of
    the shingles' XXH64 values have it."""
    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())

    return simhash(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _ball(value: Column, bits: list[int], radius: int) -> Column:
    """All values that differ from ``value`` in at most ``radius`` of ``bits``."""
    masks = [sum(1 << b for b in flipped) for n in range(radius + 1) for flipped in combinations(bits, n)]
    if radius < 2:
        return F.array(*[value.bitwiseXOR(F.lit(_signed(m)).cast("bigint")) for m in masks])
    inner = _ball(value, bits, 1)
    return F.array_distinct(F.flatten(F.transform(inner, lambda v: _ball(v, bits, radius - 1))))


def _meeting(values: DataFrame) -> DataFrame:
    """Rows of ``values`` that hold more than one fingerprint, with the smallest one there.
    Both sides of the join use the same shuffle."""
    dealt = values.repartition("value")
    shared = dealt.groupBy("value").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low <> high")
    return dealt.join(shared.hint("shuffle_hash"), "value")


def _midpoint(low: Column, high: Column, radius: int) -> Column:
    """The one value halfway between two fingerprints that has the lower half of the bits in
    which they differ from ``high``."""
    differ, flipped = low.bitwiseXOR(high), F.lit(0).cast("bigint")
    left, half = differ, F.bit_count(differ) / 2
    top = F.lit(-(1 << 63)).cast("bigint")
    for n in range(1, radius + 1):
        lowest = F.when(left == top, top).otherwise(left.bitwiseAND(F.bitwise_not(left - 1)))
        flipped = F.when(half >= n, flipped.bitwiseOR(lowest)).otherwise(flipped)
        left = F.when(left != 0, left.bitwiseXOR(lowest)).otherwise(left)
    return low.bitwiseXOR(flipped)


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct ``fp`` values within ``max_bits``
    differing bits of each other, directly or through others.

    Where many meet, each is linked to the smallest one there, and only at their own midpoint, so
    a large group gives few links.  None is lost: two that meet at their midpoint beside a
    smaller third one are both linked to that one, there or at another value.
    """
    radius = -(-max_bits // 2)
    parts = [range(0, 21), range(21, 42), range(42, 64)]
    part_radius = -(-(2 * max_bits // 3) // 2)
    balls = []
    for left, right in combinations(parts, 2):
        bits = [*left, *right]
        kept = F.col("fp").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))).cast("bigint"))
        balls.append(_ball(kept, bits, part_radius))
    partial = fingerprints.select("fp", F.explode(F.concat(*balls)).alias("value"))
    # Written down, as both sides of the next join start from them.
    path = new_work_dir(fingerprints.sparkSession, "near-fingerprints")
    _meeting(partial).select("fp").distinct().write.parquet(path)
    near = fingerprints.sparkSession.read.parquet(path)
    whole = near.select("fp", F.explode(_ball(F.col("fp"), [*range(64)], radius)).alias("value"))
    return (_meeting(whole).where((F.col("fp") != F.col("low")) & (F.col("value") == _midpoint(F.col("low"), F.col("fp"), radius)))
            .select(F.col("fp").alias("a"), F.col("low").alias("b")).distinct())


def near_groups(documents: DataFrame, id_column: str = "doc_id", text: str = "text",
                shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (bigint) and ``component_id``, the
    smallest id among the documents it is linked to in any number of steps."""
    if max_bits % 2:
        raise ValueError("max_bits must be even: a ball reaches half of it")
    spark = documents.sparkSession
    staged = new_work_dir(spark, "fingerprints")
    documents.select(F.col(id_column), fingerprint(F.col(text), shingle).alias("fingerprint")).write.parquet(staged)
    rows = spark.read.parquet(staged)
    groups = rows.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(id_column).alias("first_id"))
    node = F.struct(F.col("first_id").isNull().alias("nameless"), "first_id", "fp")  # the smallest node names the group
    nodes = groups.select("fp", node.alias("node"))
    links = (near_links(groups.select("fp"), max_bits)
             .join(nodes.select(F.col("fp").alias("a"), F.col("node").alias("from")), "a")
             .join(nodes.select(F.col("fp").alias("b"), F.col("node").alias("to")), "b").select(F.col("from").alias("a"), F.col("to").alias("b")))
    named = connected_components(links).select(F.col("node.fp").alias("fp"), F.col("root.first_id").alias("group_id"))
    found = groups.join(named, "fp", "left").select("fp", F.when(named["fp"].isNotNull(), F.col("group_id")).otherwise(F.col("first_id")).alias("component_id"))
    return rows.join(found, rows["fingerprint"] == found["fp"]).select(id_column, "fingerprint", "component_id")
