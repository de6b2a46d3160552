"""Count the tokens of a unigram vocabulary without building them.

An Aho-Corasick automaton finds every vocabulary piece that ends at each
character. A dynamic program over the characters keeps, for each, the best score
of a segmentation up to there and how many pieces it has. That is all a count
needs; no path is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from giftlens.llm.batches import id_of, keyed_texts, slices

SPACE = "▁"
# Taken off the least score for a character that no piece covers.
UNKNOWN = 10.0
# Scores are multiples of this, so their sums are exact in any order.
STEP = 2.0**-16
KNOWN_WORDS = 1 << 18


def rounded(vocabulary: list[tuple[str, float]]) -> list[tuple[str, float]]:
    return [(piece, round(score / STEP) * STEP) for piece, score in vocabulary]


class Counter:
    """Counts pieces with the ties of the usual unigram tokenizers: of equal scores
    the segmentation whose last piece begins first wins, and neighbouring unknown
    characters are one token."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.found = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN
        # If no piece goes on over a space, words can be counted one by one.
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece, _ in vocabulary)
        self.counts: dict[str, int] = {}

    def pieces(self, text: str) -> int:
        score, count, open_end = [0.0], [0], [False]
        ends: list[list[tuple[int, float]]] = [[] for _ in text]
        if len(self.found):
            for end, match in self.found.iter(text):
                ends[end].append(match)
        for i, matches in enumerate(ends):
            best, pieces, unknown, covered = -float("inf"), 0, False, False
            # Longest first: a tie goes to the piece that begins first.
            for length, value in sorted(matches, reverse=True):
                covered |= length == 1
                if score[i + 1 - length] + value > best:
                    best, pieces, unknown = score[i + 1 - length] + value, count[i + 1 - length] + 1, False
            if not covered and score[i] + self.unknown > best:
                best, pieces, unknown = score[i] + self.unknown, count[i] + (not open_end[i]), True
            score.append(best)
            count.append(pieces)
            open_end.append(unknown)
        return count[-1]

    def tokens(self, text: str) -> int:
        """Tokens of ``text``, in which spaces are SPACE already."""
        if not self.by_word:
            return self.pieces(text)
        total, parts = 0, text.split(SPACE)
        # Each word begins with the spaces before it.
        spaces = 0
        for i, part in enumerate(parts):
            spaces += i > 0
            if part or i == len(parts) - 1:
                word = SPACE * spaces + part
                spaces = 0
                if word not in self.counts:
                    if len(self.counts) >= KNOWN_WORDS:
                        self.counts.clear()
                    self.counts[word] = self.pieces(word)
                total += self.counts[word]
        return total


@lru_cache(maxsize=1)
def counter(vocabulary: tuple[tuple[str, float], ...]) -> Counter:
    return Counter(list(vocabulary))


def token_counts(documents: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``doc_id``, ``n_chars`` (code points) and ``n_tokens`` of each row of ``documents``.

    ``vocabulary`` has the pieces with their log-probabilities, in which a space
    is written as SPACE; it has one-character pieces for what isn't to be
    unknown, SPACE among them. Each text gets one space in front. NULL texts
    count as empty and have no tokens. Other columns are ignored.
    """
    pieces = tuple(rounded(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(pieces).tokens
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            sizes = [tokens(SPACE + t.replace(" ", SPACE)) if t else 0 for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(map(len, texts), pa.int64()), pa.array(sizes, pa.int64())], names=["doc", "n_chars", "n_tokens"]
            )

    counted = keyed_texts(documents).select("doc", "text").mapInArrow(count, "doc long, n_chars long, n_tokens long")
    return counted.select(id_of().alias("doc_id"), "n_chars", "n_tokens")
