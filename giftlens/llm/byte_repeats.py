"""Remove byte strings that occur earlier in the corpus: a radix sort of all
suffixes, only as deep as the least length that counts as a repeat.

Each pass orders what is left by its next digit and drops what stands alone;
suffixes that are still equal at the full depth are the repeated windows.

1. Regions (see ``repeats``), by anchor.
2. Open regions are cut into blocks of up to eight neighbouring windows, by
   the bytes that all eight have in common.
3. Blocks whose common bytes occur with other surroundings are cut into
   single windows, by the few bytes that are left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.llm import repeats
from giftlens.llm.batches import id_of, keyed_texts, slices, table, utf8
from giftlens.llm.hashing import BYTES, Prefix

GRAM = 32
BLOCK = 8
REGIONS_AT_ONCE = 4096

BUNDLE = pa.schema([(c, pa.int64()) for c in ("key", "left", "right", "doc", "place")])
BUNDLE_DDL = "key long, left long, right long, doc long, place long"
RESULT = "doc long, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept_sha256 string"


def byte_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(batch.column("text"))
    return BYTES[data], offsets


def packed(some: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The first ``count`` of up to seven bytes in one value."""
    value = np.zeros(len(some), np.int64)
    for k in range(some.shape[1]):
        value |= np.where(k < count, some[:, k].astype(np.int64) << (8 * k), 0)
    return value


def cut_blocks(data: np.ndarray, start: np.ndarray, n: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of the regions that begin at ``start`` in ``data``: index of the
    region, key, left and right content, first window in the region, number of windows.

    A window's lead is the distance to its anchor; a block has the windows
    whose leads share a quotient by BLOCK, so equal windows are in blocks with
    equal keys. Window i of a block has i bytes to the left of the common
    bytes and BLOCK - 1 - i to their right.
    """
    span, most = window - GRAM + 1, BLOCK - 1
    wide = np.minimum(start[:, None] + np.arange(span + window + most), data.size - 1)
    rows, shown = np.arange(start.size), data[wide]
    h = repeats.gram_hashes(BYTES[shown[:, :window]], GRAM)
    lead = ((h & repeats.HIGH) | np.arange(span, dtype=np.uint64)).argmin(axis=1)
    flat = Prefix(BYTES[shown].ravel())
    for j in range(span // BLOCK + 1):
        high = np.minimum(lead - BLOCK * j, most)
        low = np.maximum(lead - n + 1 - BLOCK * j, 0)
        mine = np.flatnonzero((high >= low) & (high >= 0))
        if not mine.size:
            continue
        common, high, low = (lead - BLOCK * j)[mine], high[mine], low[mine]
        at = mine * shown.shape[1] + common
        key = flat.of(at, at + window - most)
        key[key == 0] = 1
        left = packed(shown[mine[:, None], common[:, None] - 1 - np.arange(most)], high) | (high << 56)
        right = packed(shown[mine[:, None], common[:, None] + window - most + np.arange(most)], most - low) | (low << 56)
        yield rows[mine], key, left, right, common - high, high - low + 1


def blocks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = utf8(batch.column("text"))
        docs, tags = (batch.column(c).to_numpy() for c in ("doc", "tag"))
        row, start, n = repeats.open_places(batch)
        for lo in range(0, row.size, REGIONS_AT_ONCE):
            r, s, k = (x[lo : lo + REGIONS_AT_ONCE] for x in (row, start, n))
            for i, key, left, right, first, count in cut_blocks(data, offsets[r] + s, k, window):
                yield table(BUNDLE, key.view(np.int64), left, right, docs[r[i]], repeats.place_of(s[i] + first, tags[r[i]], count))


def split_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated blocks with key 0, and open ones as single windows."""
    most = BLOCK - 1
    for rows, repeated, _, _ in repeats.decide(batches, own=True):
        key, left, right, doc, place = (c.to_numpy() for c in rows.columns)
        yield table(BUNDLE, np.zeros(repeated.sum(), np.int64), left[repeated], right[repeated], doc[repeated], place[repeated])
        key, left, right, doc, place = (x[~repeated] for x in (key, left, right, doc, place))
        start, tag, _ = repeats.unplaced(place)
        high, low = left >> 56, right >> 56
        for i in range(BLOCK):
            has = (low <= i) & (i <= high)
            yield table(
                BUNDLE,
                key[has],
                (left[has] & ((1 << 8 * i) - 1)) | (i << 56),
                (right[has] & ((1 << 8 * (most - i)) - 1)) | (i << 56),
                doc[has],
                repeats.place_of(start[has] + high[has] - i, tag[has], 1),
            )


def repeated_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, repeated, _, _ in repeats.decide(batches, own=True):
        yield pa.RecordBatch.from_arrays([c.filter(pa.array(repeated)) for c in rows.columns[-2:]], names=["doc", "place"])


def cut_out(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        out = []
        for doc, text, found in zip(*(batch.column(c) for c in ("doc", "text", "found")), strict=True):
            raw = text.as_buffer()
            edges, gone, kept = np.empty(0, np.int64), 0, raw
            if found.is_valid:
                start, _, n = repeats.unplaced(found.values.field("place").to_numpy())
                flags = repeats.covered(raw.size, start, n, window)
                edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
                gone, kept = int(flags.sum()), np.frombuffer(raw, np.uint8)[~flags].tobytes()
            spans = [{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()]
            out.append((doc.as_py(), raw.size, gone, spans, hashlib.sha256(kept).hexdigest()))
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("doc", "n_bytes", "n_removed", "spans", "kept_sha256"), x, strict=True)) for x in out], schema=RESULT_SCHEMA
        )


SPAN = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
RESULT_SCHEMA = pa.schema([("doc", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("spans", SPAN), ("kept_sha256", pa.string())])


def repeated_bytes(documents: DataFrame, window: int = 100) -> DataFrame:
    """For each row of ``documents`` the byte spans that strings of ``window``
    bytes cover which also start earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same one.
    Spans are maximal and judged on the whole input. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``spans`` (start, end of the bytes to remove)
    and ``kept_sha256``, a digest of what stays.

    NULL texts count as empty, a NULL id comes before all others. Texts below
    ``window`` bytes lose nothing. Of rows that share an id, an equal start
    goes by a checksum of the text; rows equal in id and text get the same
    result. ``window`` is at least 64. Other columns are ignored. Runs a Spark
    job when called.
    """
    if window < 2 * GRAM:
        raise ValueError(f"window must be at least {2 * GRAM}")
    texts = keyed_texts(documents)
    marked = repeats.first_pass(texts, byte_tokens, window, GRAM, own=True)
    by_block = repeats.texts_of_open(texts, marked).select("doc", "tag", "text", "open")
    by_block = by_block.mapInArrow(lambda it: blocks(it, window), BUNDLE_DDL)
    order = ["key", "left", "right", "doc", "place"]
    single = by_block.repartition("key").sortWithinPartitions(*order).mapInArrow(split_open, BUNDLE_DDL)
    edges = single.repartition("key", "left", "right").sortWithinPartitions(*order).mapInArrow(repeated_only, "doc long, place long")
    found = marked.where(F.col("ref").isNotNull()).select("doc", "place").unionByName(edges)
    cut = repeats.with_found(texts, found).select("doc", "text", "found").mapInArrow(lambda it: cut_out(it, window), RESULT)
    return cut.select(id_of().alias("doc_id"), *[c for c in cut.columns if c != "doc"])
