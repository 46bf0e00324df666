"""Byte-level BPE encoding and decoding as streaming column functions.

The encoder is a transducer with bounded look-ahead.  From the merge list it
computes how many bytes before the end of the known text a token border can still
move (``lookahead``).  Tokens further left are stable, so they are emitted and
forgotten: a run of letters of any length needs the same memory.  The decoder turns
token ids into bytes and feeds them to an incremental UTF-8 state machine, which
holds back at most one unfinished character.

Rows are independent: repeated rows and repeated ids each get their own result, a
null text counts as empty, and an empty text has no tokens.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How byte-level BPE files split text before merging: contractions, words, numbers
#: and other signs with one leading blank, and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Encoded words that one Python worker remembers before it starts afresh.
CACHED_WORDS = 100_000
#: Texts whose new words are encoded together.
TEXTS_AT_A_TIME = 500
#: Longest piece that is merged side by side with others; longer ones are streamed.
SHORT_PIECE = 64
#: Rank of a pair that never merges.
NO_MERGE = 1 << 60
#: Tokens decoded at a time.
DECODE_BLOCK = 65_536


_SAFE_BORDER = regex.compile(r"(?<=\S)(?= \S)")


def byte_signs() -> list[str]:
    """The printable sign that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others take the code points
    from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder of one byte-level BPE vocabulary (``tokenizer.json`` text)."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model, before = spec["model"], spec["pre_tokenizer"]
        if (model["type"], before["type"], before["add_prefix_space"], spec["normalizer"]) != ("BPE", "ByteLevel", False, None):
            raise ValueError("not a plain byte-level BPE vocabulary")
        byte_of = {sign: b for b, sign in enumerate(byte_signs())}
        as_bytes = {token: bytes(map(byte_of.__getitem__, token)) for token in model["vocab"] if all(c in byte_of for c in token)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.id_bytes = {model["vocab"][t]: b for t, b in as_bytes.items()} | {i: t.encode() for t, i in self.special.items()}
        one_byte = {b[0]: model["vocab"][t] for t, b in as_bytes.items() if len(b) == 1}
        self.byte_ids = [one_byte[b] for b in range(256)]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        self.ranks = {(model["vocab"][left], model["vocab"][right]): rank for rank, (left, right) in enumerate(pairs)}
        self.merged = [model["vocab"][left + right] for left, right in pairs]
        self.lookahead = self._sufficient_lookahead()
        self.pieces = regex.compile(SPLIT_PATTERN)
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.words: dict[str, bytes | None] = {}
        self.known_pieces: dict[str, bytes] = {}
        order = sorted((left << 32 | right, rank) for (left, right), rank in self.ranks.items())
        self.pair_keys, self.pair_ranks = np.array([*order, (1 << 62, 0)], np.int64).T.copy()
        self.merged_ids = np.array(self.merged, np.int64)

    def _sufficient_lookahead(self) -> int:
        """Bytes before the end of the known text within which token borders can move.

        More text can only change a border through a chain of merges of rising rank,
        each taking in the token left of the last one.  ``reach`` holds, by the token
        at the chain's left end, the longest such chain so far in bytes.
        """
        size = {i: len(b) for i, b in self.id_bytes.items()}
        reach = dict(size)
        for (left, right), rank in self.ranks.items():
            both = self.merged[rank]
            chain = size[left] + reach[right]
            reach[both] = max(reach[both], chain, reach[left])
            reach[left] = max(reach[left], chain)
        return max(reach.values())

    def _merge(self, data: bytes) -> list[int]:
        """Token ids of ``data``: the lowest-ranked pair merges first, from the left."""
        ids, rank_of = [self.byte_ids[b] for b in data], self.ranks.get
        ranks = [rank_of(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < NO_MERGE:
            i = ranks.index(rank)
            ids[i:i + 2] = [self.merged[rank]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), NO_MERGE)
        return ids

    def stream(self, data: bytes):
        """Token ids of one piece, emitted once no later byte can change them."""
        start, window = 0, 2 * self.lookahead + 64
        while len(data) - start > window:
            stable = start + window - self.lookahead
            for token in self._merge(data[start:start + window]):
                if start + len(self.id_bytes[token]) > stable:
                    break
                start += len(self.id_bytes[token])
                yield token
        yield from self._merge(data[start:])

    def _ranks_at(self, ids: np.ndarray, owner: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Ranks of the pairs that start at ``places``; pairs across two pieces never merge."""
        after = np.minimum(places + 1, len(ids) - 1)
        keys = ids[places] << 32 | ids[after]
        at = np.searchsorted(self.pair_keys, keys)
        pair = (self.pair_keys[at] == keys) & (owner[places] == owner[after]) & (after > places)
        return np.where(pair, self.pair_ranks[at], len(self.merged))

    def _merge_side_by_side(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of many short pieces: each step merges the lowest-ranked pair of every piece."""
        ids = np.array(self.byte_ids, np.int64)[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), np.fromiter(map(len, pieces), np.int64, len(pieces)))
        ranks = self._ranks_at(ids, owner, np.arange(len(ids)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            best = np.full(len(pieces), len(self.merged))
            np.minimum.at(best, owner, ranks)
            lowest = best[owner]
            active = lowest < len(self.merged)
            chosen = active & (ranks == lowest)
            # In a run of overlapping equal pairs, every other one merges, from the left.
            place = np.arange(len(ids))
            run = place - np.maximum.accumulate(np.where(chosen, 0, place + 1))
            chosen &= run % 2 == 0
            ids[chosen] = self.merged_ids[ranks[chosen]]
            done.append((owner[~active], ids[~active]))
            changed = chosen.copy()
            changed[:-1] |= chosen[1:]
            active[1:] &= ~chosen[:-1]
            ids, owner, ranks = ids[active], owner[active], ranks[active]
            places = np.flatnonzero(changed[active])
            ranks[places] = self._ranks_at(ids, owner, places)
        owner, ids = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(owner, kind="stable")
        data, ends = ids[order].astype("<u4").tobytes(), (4 * np.cumsum(np.bincount(owner, minlength=len(pieces)))).tolist()
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of stretches of text without special tokens."""
        split, known = [self.pieces.findall(word) for word in words], self.known_pieces
        if len(known) > CACHED_WORDS:
            known.clear()
        new = {piece for pieces in split for piece in pieces if piece not in known}
        short = [piece for piece in new if len(piece) <= SHORT_PIECE]
        if short:
            known.update(zip(short, self._merge_side_by_side([piece.encode() for piece in short])))
        for piece in new.difference(short):
            known[piece] = np.fromiter(self.stream(piece.encode()), "<u4").tobytes()
        return [b"".join([known[piece] for piece in pieces]) for pieces in split]

    def _learn(self, keys: set[str]) -> None:
        """Remember the ids of ``" " + key``, or of a text's first word if the key ends in a
        blank.  A blank beside other white space is no certain border between pieces; such
        keys have no ids of their own.  A key of letters alone is one piece with its blank."""
        letters = [k for k in keys if k.isalpha() and len(k) < SHORT_PIECE]
        if letters:
            self.words.update(zip(letters, self._merge_side_by_side([b" " + k.encode() for k in letters])))
            keys = keys.difference(letters)
        sure = [k for k in keys if (w := k.rstrip(" ")) and not w[-1].isspace() and (k != w or not w[0].isspace())]
        self.words.update(dict.fromkeys(keys))
        self.words.update(zip(sure, self.encode_words([k[:-1] if k[-1] == " " else " " + k for k in sure])))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, each id as four little-endian bytes.  The strings of special
        tokens become those tokens."""
        out: list[bytes] = []
        for start in range(0, len(texts), TEXTS_AT_A_TIME):
            some = texts[start:start + TEXTS_AT_A_TIME]
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
            known, split = self.words, [text.split(" ") for text in some]
            for words in split:
                words[0] += " "
            self._learn(set().union(*split).difference(known))
            for text, words in zip(some, split):
                ids = list(map(known.__getitem__, words))
                if None in ids or any(s in text for s in self.special):
                    ids = self._encode_with_care(text)
                out.append(b"".join(ids))
        return out

    def _encode_with_care(self, text: str) -> Iterator[bytes]:
        for part in self.specials.split(text) if self.special else [text]:
            if part in self.special:
                yield self.special[part].to_bytes(4, "little")
            else:
                yield from self.encode_words(_SAFE_BORDER.split(part))

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def decode(self, ids: bytes) -> str:
        """Text of token ids; bytes that form no character become U+FFFD."""
        numbers, state = np.frombuffer(ids, "<u4"), codecs.getincrementaldecoder("utf-8")("replace")
        parts = [state.decode(b"".join(map(self.id_bytes.__getitem__, numbers[i:i + DECODE_BLOCK].tolist())))
                 for i in range(0, len(numbers), DECODE_BLOCK)]
        return "".join(parts) + state.decode(b"", final=True)


@lru_cache(maxsize=2)
def codec_of(spec: str) -> ByteBpe:
    return ByteBpe(spec)


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Ship a vocabulary file (a few MB, whatever the corpus) to the executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _some_at_a_time(values: pa.Array, convert: Callable[[list], list], kind: pa.DataType) -> pa.Array:
    """``convert`` applied to a column; few values at a time are Python objects."""
    parts = [pa.array(convert(values.slice(at, TEXTS_AT_A_TIME).to_pylist()), kind) for at in range(0, len(values), TEXTS_AT_A_TIME)]
    return pa.concat_arrays([pa.array([], kind), *parts])


def encode(text: Column, vocabulary: Broadcast) -> Column:
    """Token ids of ``text`` as binary, four little-endian bytes each."""
    @F.arrow_udf("binary")
    def token_ids(texts: pa.Array) -> pa.Array:
        codec = codec_of(vocabulary.value)
        return _some_at_a_time(texts, lambda some: codec.encode_all([t or "" for t in some]), pa.binary())

    return token_ids(text)


def decode(ids: Column, vocabulary: Broadcast) -> Column:
    """Text of token ids as :func:`encode` writes them."""
    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        codec = codec_of(vocabulary.value)
        return _some_at_a_time(ids, lambda some: [codec.decode(i or b"") for i in some], pa.string())

    return text(ids)


def round_trip(text: Column, vocabulary: Broadcast) -> Column:
    """Token ids of ``text`` and what they decode to, as a struct of ``ids`` and ``text``.

    Every text is encoded once.  Where a query keeps the result of :func:`encode` and decodes
    it too, Spark puts both calls into one step and encodes twice."""
    @F.arrow_udf("struct<ids:binary,text:string>")
    def ids_and_text(texts: pa.Array) -> pa.Array:
        codec = codec_of(vocabulary.value)
        return _some_at_a_time(texts, lambda some: [{"ids": i, "text": codec.decode(i)} for i in codec.encode_all([t or "" for t in some])],
                               pa.struct({"ids": pa.binary(), "text": pa.string()}))

    return ids_and_text(text)
