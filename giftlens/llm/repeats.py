"""Sort all fixed-length windows of tokens by digits, and mark the repeated ones.

Tokens are bytes or words. Moving every window of a corpus would take many
times its size, so windows travel in bundles. Of the short grams inside a
window, the one with the least hash is its anchor: a choice that depends on
the window's own tokens only, so equal windows have equal anchors at equal
places. Neighbouring windows with one anchor form a region, and a corpus has
one region for some tens of tokens.

``decide`` is one pass over bundles in order of key (the digit), content and
place. A bundle whose whole content came earlier is repeated; a key with one
content only is done; what else is left is split into finer bundles for the
next pass. The order of the first pass is by ranges, so an anchor that a third
of all documents share is spread over many tasks, and tasks stream through
their ranges holding one batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftlens.llm.batches import slices, stored, table
from giftlens.llm.hashing import BASE, Prefix, mixed

# Texts longer than this many tokens are searched in overlapping parts.
PART = 1 << 20
HIGH, LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)
MOST = (1 << 20) - 1

REGION = pa.schema([(c, pa.int64()) for c in ("key", "content", "doc", "place")])
REGION_DDL = "key long, content long, doc long, place long"

# A task-side function: a batch with a text column -> (token hashes, offsets of the texts in them).
Tokens = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def place_of(start: np.ndarray, tag: np.ndarray, n: np.ndarray) -> np.ndarray:
    """First window, tag of the text and number of windows in one value that sorts by them."""
    return (start << 32) | (tag << 20) | n


def unplaced(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return place >> 32, (place >> 20) & 0xFFF, place & MOST


def start_of(place: str) -> Column:
    return F.shiftright(place, 32)


def tag_of(place: str) -> Column:
    return F.shiftright(place, 20).bitwiseAND(F.lit(0xFFF))


def windows_of(place: str) -> Column:
    return F.col(place).bitwiseAND(F.lit(MOST))


def gram_hashes(tokens: np.ndarray, gram: int) -> np.ndarray:
    """Hash of each gram along the last axis; ``gram`` is a power of two."""
    h, width = tokens, 1
    while width < gram:
        h = h[..., :-width] * np.uint64(BASE + 2 * width) + h[..., width:]
        width *= 2
    return mixed(h)


def anchors(tokens: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each gram, and for each window start the place of its anchor."""
    h = gram_hashes(tokens, gram)
    least, width, span = (h & HIGH) | np.arange(h.size, dtype=np.uint64), 1, window - gram + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: least.size - (span - width)], least[span - width :])
    return h, (least & LOW).astype(np.int64)


NO_REGIONS = (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2


def part_regions(tokens: np.ndarray, offsets: np.ndarray, window: int, gram: int, own: bool) -> tuple[np.ndarray, ...]:
    """Regions of texts that stand one after another: text index, start in the
    text, number of windows, anchor hash, content hash.

    A text that repeats itself without a break has runs of equal regions. Such
    a run counts as one region; with ``own`` all but its first part become a
    region of key 0, which is known to be repeated.
    """
    if tokens.size < window:
        return NO_REGIONS
    h, anchor = anchors(tokens, window, gram)
    ends = np.repeat(offsets[1:], np.diff(offsets))[: anchor.size]
    at = np.flatnonzero(np.arange(anchor.size) + window <= ends)
    if not at.size:
        return NO_REGIONS
    of = anchor[at]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(of) != 0) | (np.diff(at) != 1)]))
    start, last = at[new], at[np.concatenate([new[1:], [at.size]]) - 1]
    lead = (of[new] - start).astype(np.uint64)
    content = mixed(Prefix(tokens).of(start, last + window) + lead * np.uint64(BASE) + (last - start).astype(np.uint64))
    key = h[of[new]]
    same = np.concatenate([[False], (content[1:] == content[:-1]) & (key[1:] == key[:-1]) & (start[1:] == last[:-1] + 1)])
    first = np.flatnonzero(~same)
    run_end = last[np.concatenate([first[1:], [same.size]]) - 1]
    start, last, key, content = start[first], last[first], key[first], content[first]
    if own:
        more = np.flatnonzero(run_end > last)
        start, run_end = np.concatenate([start, last[more] + 1]), np.concatenate([last, run_end[more]])
        key = np.concatenate([key, np.zeros(more.size, np.uint64)])
        content = np.concatenate([content, content[more]])
    text = np.searchsorted(offsets, start, side="right") - 1
    return text, start - offsets[text], run_end - start + 1, key, content


def regions(tokens: np.ndarray, offsets: np.ndarray, window: int, gram: int, own: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """``part_regions`` of any number of texts, in parts of bounded size."""
    i, n = 0, offsets.size - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + PART, side="right")) - 1)
        lo, hi = int(offsets[i]), int(offsets[j])
        for at in range(lo, max(hi - window + 1, lo + 1), PART) if j == i + 1 else [lo]:
            to = min(hi, at + PART + window - 1) if j == i + 1 else hi
            bounds = np.array([0, to - at]) if j == i + 1 else offsets[i : j + 1] - lo
            text, start, *rest = part_regions(tokens[at:to], bounds, window, gram, own)
            yield text + i, start + (at - lo), *rest
        i = j


def find_regions(batches: Iterator[pa.RecordBatch], tokens: Tokens, window: int, gram: int, own: bool) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        docs, tags = (batch.column(c).to_numpy() for c in ("doc", "tag"))
        for text, start, n, key, content in regions(*tokens(batch), window, gram, own):
            while (n > MOST).any():
                long = n > MOST
                text, key, content = (np.concatenate([x, x[long]]) for x in (text, key, content))
                start, n = np.concatenate([start, start[long] + MOST]), np.concatenate([np.minimum(n, MOST), n[long] - MOST])
            yield table(REGION, key.view(np.int64), content.view(np.int64), docs[text], place_of(start, tags[text], n))


def decide(batches: Iterator[pa.RecordBatch], own: bool) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """One pass over bundles (key, content columns, doc, place) in that order.

    Yields each batch's bundles that are repeated or still open, with a flag
    for the repeated, and the document and place of the first that holds the
    content. With ``own`` a bundle also repeats an earlier one of its own
    document. Whatever a task's range cuts off stays open: a first bundle of a
    range or batch is never taken for settled.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, *content, doc, place = (c.to_numpy() for c in batch.columns)
        begins = [last is None or last[0] != [key[0], *(c[0] for c in content)]]
        new_key = np.concatenate([[True], key[1:] != key[:-1]])
        other = np.logical_or.reduce([c[1:] != c[:-1] for c in content])
        run = np.concatenate([begins, new_key[1:] | other])
        since = np.maximum.accumulate(np.where(run, np.arange(key.size), -1))
        first = np.where(since >= 0, doc[since], last[1] if last else 0)
        where = np.where(since >= 0, place[since], last[2] if last else 0)
        last = [key[-1], *(c[-1] for c in content)], first[-1], where[-1]
        groups = np.flatnonzero(new_key)
        settled = np.add.reduceat(run & ~new_key, groups) == 0
        settled[[0, -1]] = False
        repeated = doc > first
        if own:
            repeated |= (doc == first) & (place > where) | (key == 0)
        keep = np.flatnonzero(repeated | ~np.repeat(settled, np.diff(np.append(groups, key.size))))
        yield batch.take(pa.array(keep)), repeated[keep], first[keep], where[keep]


def first_pass(texts: DataFrame, tokens: Tokens, window: int, gram: int, own: bool) -> DataFrame:
    """The regions of ``texts`` (as from ``keyed_texts``) that are repeated, with
    the first ``ref`` document and ``ref_place``, or still open, with NULLs.
    Runs a Spark job that stores them."""
    found = texts.mapInArrow(lambda it: find_regions(it, tokens, window, gram, own), REGION_DDL)
    order = ["key", "content", "doc", "place"]
    ranged = found.repartitionByRange(*order).sortWithinPartitions(*order)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, repeated, ref, where in decide(batches, own):
            refs = [pa.array(x, pa.int64(), mask=~repeated) for x in (ref, where)]
            yield pa.RecordBatch.from_arrays([*rows.columns[-2:], *refs], names=["doc", "place", "ref", "ref_place"])

    return stored(ranged.mapInArrow(marked, "doc long, place long, ref long, ref_place long"))


def texts_of_open(texts: DataFrame, marked: DataFrame) -> DataFrame:
    """Each text that has open regions, with their places as ``open``."""
    places = marked.where(F.col("ref").isNull()).groupBy("doc", tag_of("place").alias("tag")).agg(F.collect_list("place").alias("open"))
    return texts.join(places, ["doc", "tag"])


def open_places(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a slice of ``texts_of_open``: row, start and number of windows of each open region."""
    lists = batch.column("open")
    start, _, n = unplaced(lists.flatten().to_numpy())
    return np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy())), start, n


def with_found(texts: DataFrame, found: DataFrame, *columns: str) -> DataFrame:
    """``texts`` with ``found``, the list of their repeated stretches (NULL: none)."""
    per_text = found.groupBy("doc", tag_of("place").alias("tag")).agg(F.collect_list(F.struct("place", *columns)).alias("found"))
    return texts.join(per_text, ["doc", "tag"], "left")


def covered(size: int, start: np.ndarray, n: np.ndarray, window: int) -> np.ndarray:
    """A flag for each of ``size`` tokens: inside one of the windows."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, start, 1)
    np.add.at(steps, start + n - 1 + window, -1)
    return np.cumsum(steps[:-1]) > 0
