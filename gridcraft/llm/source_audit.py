"""How far each source's use of words is from the other sources of its language.

A term is a run of letters, ASCII ones in lower case.  A language keeps the terms that at least
``MIN_DOCUMENTS`` of its documents hold.  Every source, and the language as a whole, gives each
kept term a smoothed share ``p = 1 + floor(10^9 (count + 1) / (N + V))``; the divergence of ``p``
from ``q`` at a term is ``floor((p - q)^2 / q)``.  All of it is whole-number arithmetic.

1. Tasks count the words of their documents for each source and cut the counts into ranges of
   terms.  A frequent word is one row for each source and task, never one for each occurrence.
   The ranges' borders come from a sample of at most about ``SAMPLE`` documents; they balance the
   tasks and do not affect results.
2. Each range builds a minimal acyclic transducer from its kept terms in sorted order and streams
   the counted words through it, which gives every word its ordinal.  Ranges are in order too, so
   range and ordinal order all terms of a language.
3. Blocks of terms meet the sources' totals.  Each adds up its part of the divergence between
   every two sources and keeps its best terms for each source; ties go by ordinal.

The result has a row for every two sources of a language, so a language's list of sources is small
beside it and fits in memory.  Null text, language and source count as empty.  Repeated rows are
documents of their own.  Sources without terms take part with a count of zero everywhere; in a
language without kept terms all divergences are zero.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcraft.llm.term_transducer import TermTransducer
from gridcraft.session import new_work_dir

MIN_DOCUMENTS, TOP_TERMS = 3, 200
SHARES = 1_000_000_000
SAMPLE, SAMPLE_TERMS = 2000, 100
#: Different words of a source that a task holds before it passes them on.
HELD_WORDS = 1_000_000
#: Counts in one block of terms.
BLOCK_COUNTS = 1 << 18
#: Letters as they are, capitals A-Z in lower case, all else a blank.
LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split(b" ")


def range_borders(documents: DataFrame, ranges: int) -> list[bytes]:
    """Terms that cut the vocabulary into about equally busy ranges."""
    total = documents.count()

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0).to_pylist():
                terms = sorted({*terms_of(text)} - {b""})
                found += terms[::-(-len(terms) // SAMPLE_TERMS) or 1]
            yield pa.record_batch([pa.array(found, pa.binary())], ["term"])

    sample = documents.select("text").sample(min(1.0, SAMPLE / max(total, 1)), seed=1).mapInArrow(some, "term binary").toArrow()
    terms = sorted(sample.column(0).to_pylist())
    return sorted({terms[len(terms) * n // ranges] for n in range(1, ranges)}) if terms else []


COUNTED = "place int, langs array<string>, sources array<string>, sizes array<int>, terms array<binary>, counts array<bigint>, documents array<bigint>"


def count_words(documents: DataFrame, borders: list[bytes]) -> DataFrame:
    """What tasks found in each range of terms, one row for each task and range: runs of terms
    that belong to one source, with the number of times and of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, holders = defaultdict(Counter), defaultdict(Counter)

        def passed_on() -> Iterator[pa.RecordBatch]:
            runs = [[] for _ in range(len(borders) + 1)]
            for key, own in counts.items():
                own.pop(b"", None)
                words = sorted(own)
                cuts = [0, *[bisect_left(words, b) for b in borders], len(words)]
                for place, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if a < b:
                        runs[place].append((key, words[a:b]))
            for place, found in enumerate(runs):
                if found:
                    columns = [[lang for (lang, _), _ in found], [source for (_, source), _ in found], [len(words) for _, words in found],
                               [w for _, words in found for w in words], [counts[key][w] for key, words in found for w in words],
                               [holders[key][w] for key, words in found for w in words]]
                    kinds = [pa.string(), pa.string(), pa.int32(), pa.binary(), pa.int64(), pa.int64()]
                    yield pa.record_batch([pa.array([place], pa.int32()), *[pa.array([c], pa.list_(k)) for c, k in zip(columns, kinds)]],
                                          ["place", "langs", "sources", "sizes", "terms", "counts", "documents"])
            counts.clear()
            holders.clear()

        for batch in batches:
            for text, lang, source in zip(*[batch.column(c).to_pylist() for c in ("text", "lang", "source")]):
                words = terms_of(text)
                counts[lang, source].update(words)
                holders[lang, source].update(set(words))
            if sum(map(len, counts.values())) > HELD_WORDS:
                yield from passed_on()
        yield from passed_on()

    return documents.mapInArrow(count, COUNTED)


def keep_terms(counted: DataFrame, ranges: int, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(lang, place, first, terms, sources, totals, counts)``: blocks of kept terms in sorted order
    with the counts of every source that has one of them, source by source, and their sums.
    ``first`` is the ordinal of the first term within its range."""
    def summed(parts: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(parts).group_by(["lang", "source", "terms"], use_threads=False).aggregate([("counts", "sum"), ("documents", "sum")])
        return table.rename_columns({"counts_sum": "counts", "documents_sum": "documents"}).select(["lang", "source", "terms", "counts", "documents"])

    def blocks(place: int, lang: str, table: pa.Table) -> Iterator[pa.RecordBatch]:
        held = table.group_by("terms", use_threads=False).aggregate([("documents", "sum")])
        terms = sorted(held.filter(pc.greater_equal(held["documents_sum"], min_documents))["terms"].to_pylist())
        if not terms:
            return
        words = table["terms"].combine_chunks()
        ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
        ordinals = TermTransducer(terms).ordinals(np.frombuffer(words.buffers()[2], np.uint8), ends[:-1], np.diff(ends))
        names = table["source"].combine_chunks().dictionary_encode()
        owner, counts = names.indices.to_numpy(), table["counts"].to_numpy()
        order = np.argsort(ordinals, kind="stable")
        step = max(1, BLOCK_COUNTS // len(names.dictionary))
        for at in range(0, len(terms), step):
            own = order[slice(*np.searchsorted(ordinals[order], [at, at + step]))]
            there, row = np.unique(owner[own], return_inverse=True)
            block = np.zeros((len(there), len(terms[at:at + step])), np.int64)
            block[row, ordinals[own] - at] = counts[own]
            yield pa.record_batch([pa.array([lang]), pa.array([place], pa.int32()), pa.array([at]), pa.array([[t.decode() for t in terms[at:at + step]]]),
                                   pa.array([names.dictionary.take(pa.array(there)).to_pylist()], pa.list_(pa.string())),
                                   pa.array([block.sum(axis=1)], pa.list_(pa.int64())), pa.array([block.ravel()], pa.list_(pa.int64()))],
                                  ["lang", "place", "first", "terms", "sources", "totals", "counts"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All rows of a task are of one range."""
        place, parts, size = None, [], 0
        for batch in batches:
            for n in range(batch.num_rows):
                row = {c: batch.column(c)[n] for c in batch.schema.names}
                place = row.pop("place").as_py()
                own = pa.array(np.repeat(np.arange(len(row["sizes"])), row["sizes"].values.to_numpy()))
                parts.append(pa.table({"lang": row["langs"].values.take(own), "source": row["sources"].values.take(own),
                                       **{c: row[c].values for c in ("terms", "counts", "documents")}}))
                size += len(own)
                if size > 4 * HELD_WORDS:
                    parts = [summed(parts)]
                    size = len(parts[0])
        if parts:
            table = summed(parts)
            for lang in pc.unique(table["lang"]).to_pylist():
                yield from blocks(place, lang, table.filter(pc.equal(table["lang"], lang)))

    return (counted.repartitionById(ranges, F.col("place"))
            .mapInArrow(build, "lang string, place int, first bigint, terms array<string>, sources array<string>, totals array<bigint>, counts array<bigint>"))


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """``1 + floor(10^9 (count + 1) / total)`` without numbers beyond 64 bits."""
    step = 32_000
    whole, rest = np.divmod((counts + 1) * (SHARES // step), total)
    return 1 + whole * step + rest * step // total


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def compare(blocks: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, place, ordinal)``: each block's share of the divergence
    between sources, and its terms that sources use most above their language.

    ``blocks`` carry ``groups``, all sources of the language with their counts, and ``kept``, its
    number of terms."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: dict[str, tuple[list[str], np.ndarray]] = {}
        kinds = [pa.string()] * 4 + [pa.int64(), pa.int32(), pa.int64()]
        names = ["lang", "source", "part", "item", "value", "place", "ordinal"]
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                lang, place, first, kept = (batch.column(c)[row].as_py() for c in ("lang", "place", "first", "kept"))
                groups = {g["source"]: g["total"] for g in batch.column("groups")[row].as_py()}
                terms, there = batch.column("terms")[row].as_py(), batch.column("sources")[row].as_py()
                counts = batch.column("counts")[row].values.to_numpy().reshape(len(there), len(terms))
                own = dict(zip(there, counts))
                nothing = np.zeros(len(terms), np.int64)
                p = np.stack([shares(own.get(s, nothing), total + kept) for s, total in groups.items()])
                sums = pairs.setdefault(lang, ([*groups], np.zeros((len(groups), len(groups)), np.int64)))[1]
                for n in range(len(groups)):
                    sums[n] += divergence(p[n], p).sum(axis=1)
                whole = shares(counts.sum(axis=0), sum(groups.values()) + kept)
                for n, source in enumerate(groups):
                    if source in own:
                        more = np.flatnonzero((own[source] > 0) & (p[n] > whole))
                        value = divergence(p[n][more], whole[more])
                        best = np.argsort(-value, kind="stable")[:top]
                        found += [(lang, source, "term", terms[t], v, place, first + t) for t, v in zip(more[best].tolist(), value[best].tolist())]
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*found) if found else [()] * 7, kinds)], names)
        rows = [(lang, s, "pair", other, v, None, None) for lang, (groups, sums) in pairs.items()
                for s, values in zip(groups, sums.tolist()) for other, v in zip(groups, values) if s != other]
        yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [()] * 7, kinds)], names)

    return blocks.mapInArrow(work, "lang string, source string, part string, item string, value bigint, place int, ordinal bigint")


def audit(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", top: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``.

    Part ``pair`` ranks the other sources of the language by their divergence, part ``term`` the
    ``top`` terms that the source uses above its language.
    """
    spark = documents.sparkSession
    read = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((text, "text"), (lang, "lang"), (source, "source"))])
    borders = range_borders(read, int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks_path, found_path = new_work_dir(spark, "term-blocks"), new_work_dir(spark, "divergence")
    keep_terms(count_words(read, borders), len(borders) + 1).write.parquet(blocks_path)
    blocks = spark.read.parquet(blocks_path)

    totals = (blocks.select("lang", F.inline(F.arrays_zip("sources", "totals"))).groupBy("lang", F.col("sources").alias("source"))
              .agg(F.sum("totals").alias("n")))
    groups = (read.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
              .select("lang", "source", F.coalesce("n", F.lit(0)).alias("total")))
    by_lang = (groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("groups"))
               .join(blocks.groupBy("lang").agg(F.sum(F.size("terms")).alias("kept")), "lang"))
    compare(blocks.drop("totals").join(by_lang, "lang"), top).write.parquet(found_path)
    found = spark.read.parquet(found_path)

    sums = found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    own = groups.select("lang", "source")
    pairs = (own.join(own.withColumnRenamed("source", "item"), "lang").where("source <> item").join(sums, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    nearest = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    strongest = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "place", "ordinal")
    terms = found.where("part = 'term'").withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("rank", F.row_number().over(nearest)).select(columns).unionByName(terms.select(columns))
