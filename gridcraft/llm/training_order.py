"""Writing tokenized text in training order, as shards of fixed-size sequences.

The tokens of all documents, each followed by an end token, are cut into sequences of one
length.  A keyed Feistel network permutes the sequence numbers: walking its cycles until a
number falls below the number of sequences gives every sequence its own slot, with no
sort, no random draw and no state.  Slots are dealt to shards by range.  In a shard,
sequence ``slot`` starts at ``(slot - first slot) * stride``, so training reads
sequentially and resumes from a slot number alone.

Documents are read twice, once to count tokens and once to write them.  Both reads see the
rows in the same order, and a shard's name and content follow from the key and the data, so
a task that runs again replaces its shard with the same bytes.  Sequences do not cross input
partitions: the last one of each is filled up with end tokens.  Null and empty texts add one
end token.  No document gives no shard.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.fs
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcraft.llm.byte_bpe import SPLIT_PATTERN, ByteBpe

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 16_384
ROUNDS = 4
CODE = np.dtype("<u2")


@lru_cache(maxsize=2)
def _codecs(spec: str) -> tuple[tiktoken.Encoding, ByteBpe]:
    """The vocabulary in a library's encoder, which is faster on whole texts, and in the streaming one."""
    vocabulary = ByteBpe(spec)
    special = set(vocabulary.special.values())
    ranks = {data: i for i, data in vocabulary.id_bytes.items() if i not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=vocabulary.special), vocabulary


def _encode(text: str, codecs: tuple[tiktoken.Encoding, ByteBpe]) -> np.ndarray:
    library, streaming = codecs
    try:
        return np.array(library.encode(text, allowed_special="all"), CODE)
    except ValueError:  # the library cannot split white space of a million characters
        return np.frombuffer(streaming.encode(text), "<u4").astype(CODE)


class SlotOrder:
    """A keyed permutation of the numbers below ``count``."""

    def __init__(self, count: int, key: str):
        self.count = count
        self.half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
        self.keys = [np.uint64(int.from_bytes(hashlib.sha256(f"{key}/{r}".encode()).digest()[:8], "little")) for r in range(ROUNDS)]

    def _pass(self, numbers: np.ndarray) -> np.ndarray:
        half, low = np.uint64(self.half), np.uint64((1 << self.half) - 1)
        left, right = numbers >> half, numbers & low
        for key in self.keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        return left << half | right

    def slots(self, numbers: np.ndarray) -> np.ndarray:
        out = self._pass(numbers.astype(np.uint64))
        while (outside := out >= self.count).any():
            out[outside] = self._pass(out[outside])
        return out.astype(np.int64)


def _token_batches(batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, end: int) -> Iterator[np.ndarray]:
    codecs, stop = _codecs(vocabulary.value), np.array([end], CODE)
    for batch in batches:
        for text in batch.column(0):
            yield _encode(text.as_py() or "", codecs)
            yield stop


def _sequences(tokens: Iterator[np.ndarray], length: int, end: int, block: int = 256) -> Iterator[np.ndarray]:
    """Rows of ``length`` tokens, some hundred at a time."""
    held, size = [], 0
    for part in tokens:
        held.append(part)
        size += len(part)
        if size >= length * block:
            joined = np.concatenate(held)
            whole = size - size % length
            yield joined[:whole].reshape(-1, length)
            held, size = [joined[whole:]], size - whole
    if size:
        yield np.concatenate([*held, np.full(-size % length, end, CODE)]).reshape(-1, length)


def write_in_training_order(documents: DataFrame, vocabulary: Broadcast, end_token: int, folder: str, key: str,
                            text: str = "text", length: int = SEQUENCE_TOKENS,
                            shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Write shards below ``folder`` and return one row per sequence: ``slot``,
    ``sequence``, ``shard``, ``byte_offset`` and the SHA-256 of its bytes."""
    if end_token >= 1 << 16:
        raise ValueError("token ids take two bytes")
    texts = documents.select(F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(len, _token_batches(batches, vocabulary, end_token)))
        yield pa.record_batch([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([-(-total // length)], pa.int64())], ["part", "sequences"])

    sizes = {row["part"]: row["sequences"] for row in texts.mapInArrow(count, "part int, sequences bigint").collect()}
    total = sum(sizes.values())
    first = dict(zip(sorted(sizes), accumulate((sizes[part] for part in sorted(sizes)), initial=0)))
    order = SlotOrder(total, key)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = first[TaskContext.get().partitionId()]
        for rows in _sequences(_token_batches(batches, vocabulary, end_token), length, end_token):
            numbers = np.arange(at, at + len(rows))
            at += len(rows)
            slots = order.slots(numbers)
            yield pa.record_batch([pa.array((slots // shard_sequences).astype(np.int32)), pa.array(slots), pa.array(numbers),
                                   pa.array([r.tobytes() for r in rows], pa.binary())], ["shard", "slot", "sequence", "tokens"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name, out, shard = "", None, -1
        for batch in batches:
            shards, tokens = batch.column("shard").to_numpy(), batch.column("tokens")
            for s in np.unique(shards):
                if s != shard:
                    if out:
                        out.close()
                        store.move(name, shard_path(path, shard))
                    shard, name = int(s), f"{path}/.{s}-{uuid.uuid4().hex}"
                    out = store.open_output_stream(name)
                for row in np.flatnonzero(shards == s):
                    out.write(tokens[row].as_buffer())
            yield pa.record_batch([batch.column("slot"), batch.column("sequence"), batch.column("shard"),
                                   pa.array((batch.column("slot").to_numpy() - shards.astype(np.int64) * shard_sequences) * length * CODE.itemsize),
                                   pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in tokens])],
                                  ["slot", "sequence", "shard", "byte_offset", "tokens_sha256"])
        if out:
            out.close()
            store.move(name, shard_path(path, shard))

    return (texts.mapInArrow(deal, "shard int, slot bigint, sequence bigint, tokens binary")
            .repartitionById(max(1, -(-total // shard_sequences)), F.col("shard")).sortWithinPartitions("slot")
            .mapInArrow(write, "slot bigint, sequence bigint, shard int, byte_offset bigint, tokens_sha256 string"))


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def read_from_slot(folder: str, slot: int = 0, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES) -> Iterator[np.ndarray]:
    """Sequences in training order, from ``slot`` on."""
    store, path = pyarrow.fs.FileSystem.from_uri(folder)
    shard, skip, size = slot // shard_sequences, slot % shard_sequences, length * CODE.itemsize
    while store.get_file_info(shard_path(path, shard)).is_file:
        with store.open_input_file(shard_path(path, shard)) as file:
            file.seek(skip * size)
            while data := file.read(size):
                yield np.frombuffer(data, CODE)
        shard, skip = shard + 1, 0
