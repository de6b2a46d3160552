"""Rank documents for each text of a fixed query set by the terms they share.

The items' terms make up a compact vocabulary. A task turns each block of its
documents into a tile of term impacts and multiplies it with tiles of term counts
of the items, so one matrix product scores hundreds of documents for hundreds of
items. All impacts are whole numbers; tiles are cut so that no sum reaches 2^53,
which keeps the products exact in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftlens.llm.batches import id_of, keyed_texts, slices
from giftlens.llm.words import Words, find_words, word_hashes

# Anything but ASCII letters and digits separates terms; A-Z are read as a-z.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

# About the most terms, repeats included, of the items that one pass over the documents serves.
PASS_TERMS = 1 << 19
TILE_ITEMS, TILE_DOCUMENTS = 64, 512
EXACT = 2**53
# Impacts are below a term's weight times this.
SCALE = 1_000_000
SPREAD = 64


def terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The terms of each text and their hashes."""
    words = find_words(texts, BETWEEN)
    return words, word_hashes(words._replace(data=LOWER[words.data]))


class Items(NamedTuple):
    """Query texts: ``ids``, the sorted ``vocabulary`` of their terms, and how
    often (``count``) each ``item`` holds each ``term``."""

    ids: list[int | None]
    vocabulary: np.ndarray
    item: np.ndarray
    term: np.ndarray
    count: np.ndarray


def read_items(rows: list) -> Items:
    words, hashes = terms(pa.array([r.text for r in rows], pa.string()))
    vocabulary, term = np.unique(hashes, return_inverse=True)
    item = np.repeat(np.arange(len(rows)), np.diff(words.at))
    pairs, count = np.unique(item * max(vocabulary.size, 1) + term, return_counts=True)
    return Items([r.item_id for r in rows], vocabulary, *np.divmod(pairs, max(vocabulary.size, 1)), count)


def passes(items: DataFrame) -> Iterator[Items]:
    """The distinct rows of ``items`` in blocks of about PASS_TERMS terms."""
    rows, size = [], 0
    for row in items.select("item_id", "text").where("text is not null").distinct().orderBy("item_id", "text").toLocalIterator():
        rows.append(row)
        size += len(row.text) // 2
        if size >= PASS_TERMS:
            yield read_items(rows)
            rows, size = [], 0
    if rows:
        yield read_items(rows)


def known_terms(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms in each text; then text, term and count for each text and term of ``vocabulary`` in it."""
    words, hashes = terms(texts)
    place = np.minimum(np.searchsorted(vocabulary, hashes), vocabulary.size - 1)
    hits = np.flatnonzero(vocabulary[place] == hashes)
    text = np.searchsorted(words.at, hits, side="right") - 1
    pairs, count = np.unique(text * vocabulary.size + place[hits], return_counts=True)
    return np.diff(words.at), *np.divmod(pairs, vocabulary.size), count


def counted(texts: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all terms, and for each of ``vocabulary`` the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two places are for the documents and all their terms.
        total = np.zeros(vocabulary.size + 2, np.int64)
        for batch in slices(batches):
            n, _, term, _ = known_terms(batch.column("text"), vocabulary)
            total += np.bincount(term, minlength=total.size)
            total[-2:] += (n > 0).sum(), n.sum()
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "n"])

    total = np.zeros(vocabulary.size + 2, np.int64)
    for r in texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        total[r.term] = r.n
    return int(total[-2]), int(total[-1]), total[:-2]


class Tile(NamedTuple):
    """Some items, the terms they use, and a matrix of how often."""

    items: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def tiles(items: Items, weight: np.ndarray) -> Iterator[Tile]:
    """Tiles whose products with impacts stay below EXACT, and that together hold every term of every item."""
    most = np.maximum(weight[items.term], 1) * SCALE
    # A term that alone could reach the limit is counted in several entries.
    fits = (EXACT // 2 - 1) // most
    n = -(-items.count // fits)
    entry = np.repeat(np.arange(n.size), n)
    nth = np.arange(entry.size) - np.repeat(np.cumsum(n) - n, n)
    count = np.minimum(items.count[entry] - nth * fits[entry], fits[entry])
    item, term, layer, at = items.item[entry], items.term[entry], np.zeros(entry.size, np.int64), 0
    used, own = 0, -1
    for i, size in enumerate((count * most[entry]).tolist()):
        if item[i] != own:
            used, own, at = 0, item[i], 0
        if used + size >= EXACT:
            used, at = 0, at + 1
        used, layer[i] = used + size, at
    for key in np.unique(np.stack([item // TILE_ITEMS, layer]), axis=1).T:
        here = np.flatnonzero((item // TILE_ITEMS == key[0]) & (layer == key[1]))
        some, row = np.unique(item[here], return_inverse=True)
        used_terms, column = np.unique(term[here], return_inverse=True)
        counts = np.zeros((some.size, used_terms.size))
        np.add.at(counts, (row, column), count[here])
        yield Tile(some, used_terms, counts)


class Best:
    """The ``top`` highest scores of each item so far; of equal scores those with the smallest documents."""

    def __init__(self, n_items: int, top: int):
        self.top, self.least = top, np.ones(n_items, np.int64)
        self.rows = np.empty((3, 0), np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """``scores`` has a row for each item and a column for each of ``docs``."""
        # A score equal to the least kept one may still win by its document.
        item, column = np.nonzero(scores >= self.least[:, None])
        rows = np.concatenate([self.rows, np.stack([item, scores[item, column], docs[column]])], axis=1)
        item, score, doc = rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(item, item)
        rank = np.arange(item.size) - first
        self.rows = rows[:, rank < self.top]
        full = rank == self.top - 1
        self.least[item[full]] = score[full]


def impacts(weight: np.ndarray, n: np.ndarray, text: np.ndarray, term: np.ndarray, count: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What one occurrence of each term in an item adds to its score of a document: the more
    often the document holds the term the more, but ever less, and less in longer documents."""
    # Python's numbers, as products of the corpus' and a document's size can pass 64 bits.
    length = np.array([75 + 25 * size * n_docs // n_terms for size in n.tolist()], np.int64)
    return weight[term] * (1_000_000_000 * count // (1000 * count + 12 * length[text]))


def scored(texts: DataFrame, items: Items, corpus: tuple[int, int, np.ndarray], top: int) -> DataFrame:
    """Each task's ``top`` documents for each item."""
    n_docs, n_terms, holders = corpus
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    ids = pa.array(items.ids, pa.int64())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, parts = Best(len(items.ids), top), list(tiles(items, weight))
        for batch in slices(batches):
            for at in range(0, batch.num_rows, TILE_DOCUMENTS):
                rows = batch.slice(at, TILE_DOCUMENTS)
                n, text, term, count = known_terms(rows.column("text"), items.vocabulary)
                impact = impacts(weight, n, text, term, count, n_docs, n_terms)
                scores = np.zeros((len(items.ids), rows.num_rows), np.int64)
                for part in parts:
                    row = np.minimum(np.searchsorted(part.terms, term), part.terms.size - 1)
                    used = part.terms[row] == term
                    tile = np.zeros((part.terms.size, rows.num_rows))
                    tile[row[used], text[used]] = impact[used]
                    scores[part.items] += (part.counts @ tile).astype(np.int64)
                best.add(scores, rows.column("doc").to_numpy())
        item, found, docs = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(item), ids.take(pa.array(item)), pa.array(docs), pa.array(found)], names=["item", "item_id", "doc", "score"])

    return texts.mapInArrow(score, "item long, item_id long, doc long, score long")


def best_matches(documents: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each row of ``items`` (``item_id``, ``text``).

    Terms are runs of ASCII letters, digits and all characters beyond ASCII; only
    A-Z are the same as a-z. A score sums, over the item's terms with repeats,
    their weight (rare terms weigh more) times their saturated frequency in the
    document, in whole numbers. Returns ``item_id``, ``rank`` (from 1), ``doc_id``
    and ``score``; equal scores are ranked by ``doc_id``.

    NULL texts have no terms. A NULL doc_id comes before all others. Rows of
    ``documents`` that share an id are ranked one by one. Equal rows of ``items``
    count once; rows that share only their id are ranked each for itself. Other
    columns are ignored. ``items`` is a query set: it passes through the driver in
    blocks of PASS_TERMS terms, and ``documents`` is read twice for each block.
    Runs Spark jobs when called.
    """
    texts = keyed_texts(documents).select("doc", "text")
    found = documents.sparkSession.createDataFrame([], "pass int, item long, item_id long, doc long, score long")
    for i, block in enumerate(passes(items)):
        # Without terms on either side nothing matches.
        if block.vocabulary.size and (corpus := counted(texts, block.vocabulary))[1]:
            found = found.unionByName(scored(texts, block, corpus, top).withColumn("pass", F.lit(i)))
    # With very many tasks, even their best rows are too many for one task an item.
    for share in ([F.pmod(F.spark_partition_id(), F.lit(SPREAD))], []):
        group = Window.partitionBy("pass", "item", *share).orderBy(F.col("score").desc(), "doc")
        found = found.withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= top)
    return found.select("item_id", "rank", id_of().alias("doc_id"), "score")
