"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton enumerates every vocabulary piece in a word.  Dynamic
programming over its matches keeps, for each end position, the best sum of scores and how
many pieces it takes.  Ties keep the match that starts first, and a character that is no
piece costs ten below the lowest score, as unigram tokenizers have it; such characters
count as their UTF-8 bytes.

A text is split before every blank, and each part starts with the word mark.  Null and
empty texts have no tokens; repeated rows get equal counts.
"""

from __future__ import annotations

import math
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MARK = "▁"
UNKNOWN_PENALTY = 10.0
#: Words whose count one Python worker remembers before it starts afresh.
CACHED_WORDS = 500_000


def piece_scores(path: str) -> tuple[tuple[str, float], ...]:
    """Pieces of a SentencePiece file with log-probabilities that fall with their rank.

    The pieces of a merge vocabulary stand in order of how common they are, so the n-th
    gets the share that Zipf's law gives it.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    total = math.log(sum(1 / n for n in range(1, len(pieces) + 1)))
    return tuple((piece, -math.log(n) - total) for n, piece in enumerate(pieces, 1))


class PieceCounter(dict):
    """``(pieces, score)`` of words, worked out at first sight."""

    def __init__(self, pieces: tuple[tuple[str, float], ...]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> tuple[int, float]:
        found = self.best(MARK + word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) < 100:
            self[word] = found
        return found

    def best(self, text: str) -> tuple[int, float]:
        """Number of pieces and score of the best split of ``text``."""
        ends: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, match in self.automaton.iter(text):
            ends[end].append(match)
        scores, counts = [0.0], [0]
        for end, matches in enumerate(ends):
            best, count = -math.inf, 0
            for length, score in sorted(matches, reverse=True):
                if (total := scores[end + 1 - length] + score) > best:
                    best, count = total, counts[end + 1 - length] + 1
            if text[end] not in self.single and (total := scores[end] + self.unknown) > best:
                best, count = total, counts[end] + len(text[end].encode())
            scores.append(best)
            counts.append(count)
        return counts[-1], scores[-1]

    def count(self, text: str) -> dict:
        if not text:
            return {"n_tokens": 0, "score": 0.0}
        found = [self[word] for word in text[text[0] == " ":].split(" ")]
        return {"n_tokens": sum(n for n, _ in found), "score": math.fsum(s for _, s in found)}


@lru_cache(maxsize=2)
def _counter(pieces: tuple[tuple[str, float], ...]) -> PieceCounter:
    return PieceCounter(pieces)


def load_pieces(spark: SparkSession, path: str) -> Broadcast:
    """Ship a vocabulary (under a MB, whatever the corpus) to the executors."""
    return spark.sparkContext.broadcast(piece_scores(path))


def token_count(text: Column, pieces: Broadcast) -> Column:
    """Struct of the ``n_tokens`` of the best split of ``text`` and its ``score``."""
    @F.arrow_udf("struct<n_tokens: bigint, score: double>")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(pieces.value)
        return pa.array([counter.count(t or "") for t in texts.to_pylist()],
                        pa.struct([("n_tokens", pa.int64()), ("score", pa.float64())]))

    return count(text)
