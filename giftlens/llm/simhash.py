"""Near-duplicate documents by SimHash, searched with pigeonring filtering.

Fingerprints of 64 bits are cut into five segments that form a ring. If two
fingerprints differ in at most four bits, then from one of the segments on the
differences of 1, 2, ... consecutive segments stay within 0, 1, 2, 3 and 4
bits: a chain within proportional budgets. So that segment is equal, the next
one differs in one bit at most and the next two in two bits, and of the four
halves of these two segments some pair is equal too, which isn't the second
segment's. Each fingerprint is looked up by the segment and each such pair of
halves: 25 keys of about 26 bits. Candidates then have to pass the chain's
budgets one after the other; the last of them is the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.llm.batches import free_name, slices, stored, table
from giftlens.llm.components import components
from giftlens.llm.hashing import mixed

SEED = 42
SEGMENTS = 5
EDGES = [0, 13, 26, 39, 52, 64]
PAIRS_AT_ONCE = 1 << 20
SHINGLES_AT_ONCE = 1 << 16

KEYED = pa.schema([("key", pa.int64()), ("fingerprint", pa.int64())])
LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the text's word shingles, lower-cased in ASCII, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    count = np.zeros(64, np.int64)
    spans = list(zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True))
    for lo in range(0, len(spans), SHINGLES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in spans[lo : lo + SHINGLES_AT_ONCE]], np.uint64)
        count += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * count > len(spans), bitorder="little").tobytes(), "little", signed=True)


def with_fingerprints(documents: DataFrame, shingle: int, name: str = "fingerprint") -> DataFrame:
    """``documents`` with the fingerprint of each text in column ``name``; NULL texts count as empty."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text")
            prints = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints, pa.int64())], names=[*batch.schema.names, name])

    return documents.mapInArrow(add, documents.withColumn(name, F.lit(0).cast("long")).schema)


def halves(i: int) -> list[tuple[int, int]]:
    lo, hi = EDGES[i % SEGMENTS], EDGES[i % SEGMENTS + 1]
    return [(lo, (lo + hi + 1) // 2), ((lo + hi + 1) // 2, hi)]


def mask(*spans: tuple[int, int]) -> np.uint64:
    return np.uint64(sum((1 << hi) - (1 << lo) for lo, hi in spans))


def segment(i: int) -> tuple[int, int]:
    return EDGES[i % SEGMENTS], EDGES[i % SEGMENTS + 1]


# For each key its bits, and the chain's masks with 2, 3, 4 and 5 segments.
KEYS = []
for first in range(SEGMENTS):
    near, far = halves(first + 1), halves(first + 2)
    chain = [mask(*(segment(first + k) for k in range(length))) for length in range(2, SEGMENTS + 1)]
    for pair in [near, *([a, b] for a in near for b in far)]:
        KEYS.append((mask(segment(first), *pair), chain))


def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy()
        for k, (bits, _) in enumerate(KEYS):
            key = mixed(prints.view(np.uint64) & bits) // np.uint64(len(KEYS)) * np.uint64(len(KEYS)) + np.uint64(k)
            yield table(KEYED, key.view(np.int64), prints)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as hold together what the links a > b do: each node with the least it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: a.size], ends[a.size :]
    root = np.arange(nodes.size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b, root[a], root[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    inner = np.flatnonzero(root != np.arange(nodes.size))
    return nodes[inner], nodes[root[inner]]


def near(key: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of one key that differ in at most ``most`` bits, as a forest."""
    chains = np.array([chain for _, chain in KEYS])
    found, held, at, step = [], 0, np.arange(key.size), 0
    bits = prints.view(np.uint64)
    while True:
        step += 1
        at = at[at + step < key.size]
        at = at[key[at] == key[at + step]]
        if not at.size:
            break
        one, differ = at, bits[at] ^ bits[at + step]
        chain = chains[(key[at].view(np.uint64) % np.uint64(len(KEYS))).astype(np.int64)]
        for length in range(2, SEGMENTS + 1):
            within = np.bitwise_count(differ & chain[:, length - 2]) <= length * most // SEGMENTS
            one, differ, chain = one[within], differ[within], chain[within]
        if one.size:
            pair = prints[one], prints[one + step]
            found.append((np.maximum(*pair), np.minimum(*pair)))
            held += one.size
        if held > PAIRS_AT_ONCE:
            found = [forest(*map(np.concatenate, zip(*found, strict=True)))]
            held = 0
    return forest(*map(np.concatenate, zip(*found, strict=True))) if found else (prints[:0], prints[:0])


def link(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """From (key, fingerprint) in order of key. Holds a batch and the fingerprints of its last key."""
    key = prints = np.empty(0, np.int64)
    for batch in batches:
        key, prints = (np.concatenate([x, batch.column(i).to_numpy()]) for i, x in enumerate((key, prints)))
        if not key.size or key[0] == key[-1]:
            continue
        cut = int(np.flatnonzero(key != key[-1])[-1]) + 1
        yield table(LINK, *near(key[:cut], prints[:cut], most))
        key, prints = key[cut:], prints[cut:]
    yield table(LINK, *near(key, prints, most))


def grouped(prints: DataFrame, most: int) -> DataFrame:
    """For each distinct ``fingerprint`` of ``prints`` its component's
    ``component_id``, the smallest doc_id in it, and ``kept``, the fingerprint of
    that document (the least if it has several)."""
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    keyed = distinct.select("fingerprint").mapInArrow(look_up, "key long, fingerprint long")
    keyed = keyed.repartition("key").sortWithinPartitions("key")
    links = keyed.mapInArrow(lambda it: link(it, most), "a long, b long").distinct()
    roots = components(links).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    # A NULL id comes after all others here, as min() passes over it.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint")
    least = rooted.groupBy("root").agg(F.min(order).alias("least"))
    return rooted.join(least, "root").select(
        "fingerprint", F.col("least.doc_id").alias("component_id"), F.col("least.fingerprint").alias("kept")
    )


def near_duplicates(documents: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest doc_id that can be reached over links, for each row of ``documents``.

    A fingerprint bit is 1 if it is set in over half of the XXH64 hashes of the
    text's shingles of ``shingle`` words. Shorter texts have one shingle; texts
    without words have fingerprint zero and link like any other. Fingerprints
    link at ``most`` differing bits or fewer; it may be 0 to 4.

    NULL texts count as empty. Rows with a NULL id take part; only a component
    without any other id has a NULL ``component_id``. Other columns are ignored.
    Copies are searched once: equal fingerprints meet in a pre-aggregation. Runs
    Spark jobs when called.
    """
    if not 0 <= most < SEGMENTS:
        raise ValueError(f"most must be from 0 to {SEGMENTS - 1}")
    prints = stored(with_fingerprints(documents.select("doc_id", "text"), shingle).drop("text"))
    return prints.join(grouped(prints, most), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(documents: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """``documents`` with one row of each component of ``near_duplicates``: the one
    with the smallest doc_id. Columns stay as they are."""
    name = free_name(documents, "fingerprint")
    marked = with_fingerprints(documents, shingle, name)
    prints = stored(marked.select("doc_id", F.col(name).alias("fingerprint")))
    kept = grouped(prints, most).where("fingerprint = kept").select("component_id", "kept")
    same = marked["doc_id"].eqNullSafe(kept["component_id"]) & (marked[name] == kept["kept"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", name]).select(documents.columns)
