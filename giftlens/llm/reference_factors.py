"""Factor documents against all earlier ones, and remove long factors.

A relative Lempel-Ziv parse writes a document as stretches copied from
reference blocks. Here every document is a reference block for those with
larger ids. All blocks are indexed by phrase: the words under neighbouring
windows that share an anchor (see ``repeats``), so that equal passages are cut
into equal phrases wherever they stand.

1. Each phrase looks up the first block that holds it. While the next phrase
   goes on in the same block at the same distance, the factor grows.
2. At factor boundaries a phrase is only partly held by any block. There each
   window of words is looked up by itself, so a copied passage is found to its
   last word, also where it is put together from several blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.llm import repeats
from giftlens.llm.batches import NO_ID, id_of, keyed_texts, ranges, slices, table
from giftlens.llm.hashing import Prefix
from giftlens.llm.words import find_words, word_hashes

GRAM = 8

FACTOR = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "ref_doc", "ref_start")]))
RESULT_SCHEMA = pa.schema(
    [("doc", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("factors", FACTOR), ("kept_sha256", pa.string())]
)
RESULT = (
    "doc long, n_words long, n_removed long, "
    "factors array<struct<start:long,length:long,ref_doc:long,ref_start:long>>, kept_sha256 string"
)


def word_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(batch.column("text"))
    return word_hashes(words), words.at


def boundary_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each window of the open regions, by the hashes of its two halves."""
    for batch in slices(batches):
        tokens, offsets = word_tokens(batch)
        docs, tags = (batch.column(c).to_numpy() for c in ("doc", "tag"))
        row, start, n = repeats.open_places(batch)
        at, row = ranges(offsets[row] + start, n), np.repeat(row, n)
        sums, middle = Prefix(tokens), at + window // 2
        halves = (sums.of(at, middle).view(np.int64), sums.of(middle, at + window).view(np.int64))
        yield table(repeats.REGION, *halves, docs[row], repeats.place_of(at - offsets[row], tags[row], 1))


def held_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, held, ref, where in repeats.decide(batches, own=False):
        doc, place = (c.to_numpy()[held] for c in rows.columns[-2:])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc, place, ref[held], where[held])], names=["doc", "place", "ref", "ref_place"])


def parse(found: pa.StructArray, window: int) -> list[np.ndarray]:
    """Factors of one document as start, length, ref_doc and ref_start, in words."""
    start, _, n = repeats.unplaced(found.field("place").to_numpy())
    ref, ref_start = found.field("ref").to_numpy(), found.field("ref_place").to_numpy() >> 32
    order = np.argsort(start, kind="stable")
    start, n, ref, ref_start = (x[order] for x in (start, n, ref, ref_start))
    goes_on = (ref[1:] == ref[:-1]) & (np.diff(ref_start) == np.diff(start)) & (start[1:] <= (start + n)[:-1])
    first = np.flatnonzero(np.concatenate([[True], ~goes_on]))
    end = np.maximum.reduceat(start + n, first) - 1 + window
    return [start[first], end - start[first], ref[first], ref_start[first]]


def factor(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, out = find_words(batch.column("text")), []
        raw = words.data.tobytes()
        for i, (doc, found) in enumerate(zip(batch.column("doc").to_pylist(), batch.column("found"), strict=True)):
            lo, hi = words.at[i : i + 2]
            keep, factors = np.ones(hi - lo, bool), []
            if found.is_valid:
                parts = parse(found.values, window)
                keep = ~repeats.covered(hi - lo, parts[0], parts[1] - window + 1, window)
                names = ("start", "length", "ref_doc", "ref_start")
                factors = [dict(zip(names, f, strict=True)) for f in zip(*(p.tolist() for p in parts), strict=True)]
                for f in factors:
                    f["ref_doc"] = None if f["ref_doc"] == NO_ID else f["ref_doc"]
            kept = b" ".join([raw[s:e] for s, e in zip(words.start[lo:hi][keep].tolist(), words.end[lo:hi][keep].tolist(), strict=True)])
            out.append((doc, int(hi - lo), int((~keep).sum()), factors, hashlib.sha256(kept).hexdigest()))
        yield pa.RecordBatch.from_pylist([dict(zip(RESULT_SCHEMA.names, x, strict=True)) for x in out], schema=RESULT_SCHEMA)


def repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """For each row of ``documents`` the factors of ``window`` words or more that
    documents with smaller ids hold, and what stays without them.

    Words are runs of anything but ASCII white space. Returns ``doc_id``,
    ``n_words``, ``n_removed`` (words inside a factor), ``factors`` (``start``
    and ``length`` in words, ``ref_doc`` and ``ref_start`` of the block copied
    from; factors may overlap) and ``kept_sha256``, a digest of the other
    words, joined by one space. Where a text repeats one phrase without a
    break, a factor may be longer than its block's copy of that phrase.

    NULL texts have no words, a NULL id comes before all others. Rows that
    share an id do not count as earlier than one another. Repeats inside one
    document stay. ``window`` is at least 16. Other columns are ignored. Runs a
    Spark job when called.
    """
    if window < 2 * GRAM:
        raise ValueError(f"window must be at least {2 * GRAM}")
    texts = keyed_texts(documents)
    phrases = repeats.first_pass(texts, word_tokens, window, GRAM, own=False)
    windows = repeats.texts_of_open(texts, phrases).select("doc", "tag", "text", "open")
    windows = windows.mapInArrow(lambda it: boundary_windows(it, window), repeats.REGION_DDL)
    windows = windows.repartition("key", "content").sortWithinPartitions("key", "content", "doc", "place")
    edges = windows.mapInArrow(held_windows, "doc long, place long, ref long, ref_place long")
    found = phrases.where(F.col("ref").isNotNull()).unionByName(edges)
    parsed = repeats.with_found(texts, found, "ref", "ref_place").select("doc", "text", "found")
    parsed = parsed.mapInArrow(lambda it: factor(it, window), RESULT)
    return parsed.select(id_of().alias("doc_id"), *[c for c in parsed.columns if c != "doc"])
