"""Mix sources to target weights.

The words of each source, document after document, are packed into blocks of
fixed length. Each output shard draws how many of its slots go to which source:
multinomial counts, given that all shards together meet every source's target.
A source's slots go through a pseudorandom permutation of its blocks, so one
pass over them takes each block once, in an order that needs no shuffle to
compute. Slots and blocks then meet by block index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftlens.llm.batches import free_name, slices, stored
from giftlens.llm.hashing import mixed
from giftlens.llm.running import with_running_sum
from giftlens.llm.words import find_words

BLOCK = 64
SHARD_SLOTS = 1 << 16
ROUNDS = 4


def targets(sizes: np.ndarray, weights: np.ndarray, share: float, most: float) -> np.ndarray:
    """``share`` of all sizes by weight; none gets over ``most`` times its size, the others share the rest by weight."""
    out, free = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    total = share * sizes.sum()
    while free.any():
        out[free] = (total - out[~free].sum()) * weights[free] / weights[free].sum()
        over = free & (out > most * sizes)
        if not over.any():
            break
        out[over] = most * sizes[over]
        free &= ~over
    return out


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0 to ``size`` - 1: a Feistel network over the
    next even power of two, walked until it is back in range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    out, todo = index.astype(np.uint64), np.arange(index.size)
    while todo.size:
        left, right = out[todo] >> shift, out[todo] & low
        for r in range(ROUNDS):
            left, right = right, left ^ (mixed(right + np.uint64((key * ROUNDS + r) * 2654435761 % 2**63)) & low)
        out[todo] = (left << shift) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def shard_counts(quotas: np.ndarray, seed: int) -> Iterator[np.ndarray]:
    """How many slots each source gets in each shard."""
    rng, left = np.random.default_rng(seed), quotas.copy()
    while left.sum():
        drawn = rng.multivariate_hypergeometric(left, min(SHARD_SLOTS, int(left.sum())), method="marginals")
        left = left - drawn
        yield drawn


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


class Mix:
    """Which blocks of ``rows`` (row long, doc_id, size long, source) make up a mix.

    ``weigh`` gives the weights of the sources, from their sorted list (by code
    point, NULL last). Sources without words get nothing. Runs Spark jobs.
    """

    def __init__(self, rows: DataFrame, weigh, share: float, most: float, seed: int):
        spark = rows.sparkSession
        found = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
        found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
        sizes = np.array([r["size"] for r in found], np.int64)
        target = targets(sizes, np.array(weigh([r["source"] for r in found]), float), share, most)
        blocks = -(-sizes // BLOCK)
        # A slot brings the source's mean block, which the last one makes shorter than BLOCK.
        quotas = np.where(sizes > 0, np.minimum(np.rint(target * blocks / np.maximum(sizes, 1)), most * blocks // 1), 0).astype(np.int64)
        listed = [(r["source"], i, int(sizes[i]), float(target[i])) for i, r in enumerate(found)]
        self.sources = spark.createDataFrame(listed, "source string, source_index long, source_size long, target double").coalesce(1)
        indexed = rows.join(self.sources, rows["source"].eqNullSafe(self.sources["source"]))
        indexed = indexed.select("row", F.coalesce("doc_id", F.lit(-(2**63))).alias("doc"), "size", "source_index")
        packed = with_running_sum(indexed.where("size > 0"), "source_index", ["doc", "size", "row"], "size", "before")
        parts = packed.select("*", F.explode(F.sequence(F.expr(f"before div {BLOCK}"), F.expr(f"(before + size - 1) div {BLOCK}"))).alias("block"))
        self.parts = parts.select(
            "row",
            "source_index",
            "block",
            F.greatest(F.lit(0), F.col("block") * BLOCK - F.col("before")).alias("start"),
            F.least("size", (F.col("block") + 1) * BLOCK - F.col("before")).alias("end"),
        )
        self.slots = self._slots(spark, blocks, quotas, seed)

    @staticmethod
    def _slots(spark, blocks: np.ndarray, quotas: np.ndarray, seed: int) -> DataFrame:
        """A row for each slot of the mix: shard, position there, source_index, epoch and block."""
        first, runs = np.zeros(len(quotas), np.int64), []
        for shard, drawn in enumerate(shard_counts(quotas, seed)):
            position = 0
            for s in np.flatnonzero(drawn).tolist():
                runs.append((shard, int(drawn.sum()), position, s, int(first[s]), int(drawn[s]), int(blocks[s])))
                position += int(drawn[s])
            first += drawn

        def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard, width, position, s, start, count, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    slot = np.arange(start, start + count)
                    epoch, block = slot // size, np.empty(count, np.int64)
                    for e in np.unique(epoch).tolist():
                        mine = epoch == e
                        block[mine] = permuted(slot[mine] % size, size, seed + 1000003 * s + e)
                    at = permuted(np.arange(position, position + count), width, seed - 1 - shard)
                    columns = [np.full(count, shard), at, np.full(count, s), epoch, block]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shard", "position", "source_index", "epoch", "block"])

        ddl = "shard long, width long, position long, source_index long, start long, count long, size long"
        runs = spark.createDataFrame(runs, ddl).repartition("shard", "source_index")
        return runs.mapInArrow(fill, "shard long, position long, source_index long, epoch long, block long")

    def taken(self) -> DataFrame:
        """The mix: its slots with the words ``start`` to ``end`` of ``row`` that each holds."""
        # Spark takes the slots for as few as the runs that they are made from, and would broadcast them.
        return self.slots.join(self.parts.hint("merge"), ["source_index", "block"])


def mixed_sizes(documents: DataFrame, weigh, share: float = 1.5, most: float = 2.0, seed: int = 1) -> DataFrame:
    """How many words of each row of ``documents`` a mix takes.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its
    source) and ``taken`` (repeats counted). NULL texts have no words. NULL is a
    source of its own, the last. Repeated rows count each. The same rows give
    the same mix on every run. Runs Spark jobs when called.
    """
    sized = documents.select("doc_id", F.col("source").cast("string"), word_count().alias("size"))
    rows = stored(sized.withColumn("row", F.monotonically_increasing_id()))
    mix = Mix(rows, weigh, share, most, seed)
    taken = mix.taken().groupBy("row").agg(F.sum(F.col("end") - F.col("start")).alias("taken"))
    known = rows.join(mix.sources, rows["source"].eqNullSafe(mix.sources["source"])).join(taken, "row", "left")
    return known.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(documents: DataFrame, weigh, share: float = 1.5, most: float = 2.0, seed: int = 1) -> DataFrame:
    """The mix as documents, with the columns of ``documents``.

    Each pass over a source gives a row for each document that it takes words
    from, with these words (and the white space between neighbours) as text; a
    document taken whole keeps its whole text. ``n_chars``, if there, is the new
    length. Documents without words are left out. Runs Spark jobs when called.
    """
    row = free_name(documents, "row")
    rows = stored(documents.withColumn(row, F.monotonically_increasing_id()))
    sized = stored(rows.select(F.col(row).alias("row"), "doc_id", F.col("source").cast("string"), word_count().alias("size")))
    taken = Mix(sized, weigh, share, most, seed).taken()
    spans = taken.groupBy("row").agg(F.collect_list(F.struct("epoch", "start", "end")).alias("spans"))
    name = free_name(rows, "spans")
    spans = spans.select(F.col("row").alias(row), F.col("spans").alias(name))
    joined = rows.join(spans, row).select(*documents.columns, name)

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, origin, texts = find_words(batch.column("text")), [], []
            raw = words.data.tobytes()
            for i, found in enumerate(batch.column(name)):
                lo, hi = words.at[i : i + 2]
                epoch, start, end = (found.values.field(k).to_numpy() for k in range(3))
                for e in np.unique(epoch).tolist():
                    mine = np.flatnonzero(epoch == e)
                    mine = mine[np.argsort(start[mine])]
                    s, t = start[mine], end[mine]
                    new = np.flatnonzero(np.concatenate([[True], s[1:] != t[:-1]]))
                    s, t = s[new], t[np.append(new[1:], t.size) - 1]
                    spans = [raw[words.start[lo + a] : words.end[lo + b - 1]] for a, b in zip(s.tolist(), t.tolist(), strict=True)]
                    whole = s.size == 1 and t[0] - s[0] == hi - lo
                    texts.append((raw[words.offsets[i] : words.offsets[i + 1]] if whole else b"\n".join(spans)).decode())
                    origin.append(i)
            out = batch.drop_columns([name]).take(pa.array(origin, pa.int64()))
            new = {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}
            yield pa.RecordBatch.from_arrays(
                [new[f.name].cast(f.type) if f.name in new else c for f, c in zip(out.schema, out.columns, strict=True)], schema=out.schema
            )

    return joined.mapInArrow(take, documents.schema)
