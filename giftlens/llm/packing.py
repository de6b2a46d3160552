"""Pack tokenized documents into as few fixed-length sequences as possible.

Only the histogram of piece lengths goes to the driver. There the
configuration program (see ``cutting_stock``) says how many sequences hold
which lengths. A piece's place follows from its length and its rank among the
pieces of that length, so all pieces are placed side by side.
"""

from __future__ import annotations

import base64
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.llm.batches import id_of, keyed_texts, slices, stored
from giftlens.llm.cutting_stock import fillings
from giftlens.llm.running import with_running_sum

# How a text is split before byte pairs are merged, for the vocabularies that PATTERN belongs to.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 2
PIECE = "doc long, tag long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """A byte-pair tokenizer from the lines of a rank file. Strings of special tokens are ordinary text to it."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def cut(batches: Iterator[pa.RecordBatch], ranks: bytes, size: int) -> Iterator[pa.RecordBatch]:
    encode = tokenizer(ranks).encode_ordinary
    names = ["doc", "tag", "piece", "start", "length", "ids_crc32"]
    for batch in slices(batches):
        out: list[tuple[int, ...]] = []
        for doc, tag, text in zip(*(batch.column(c).to_pylist() for c in ("doc", "tag", "text")), strict=True):
            ids = array("I", encode(text))
            ids.append(END)
            ends = range(len(ids) % size or size, len(ids) + 1, size)
            for piece, end in enumerate(ends):
                start = max(0, end - size) if piece else 0
                out.append((doc, tag, piece, start, end - start, zlib.crc32(ids[start:end])))
        columns = [pa.array(x, pa.int32() if n == "piece" else pa.int64()) for n, x in zip(names, zip(*out, strict=True), strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names=names)


def places(histogram: np.ndarray, size: int) -> np.ndarray:
    """Rows of length, first rank, pieces of that length in a sequence, first
    sequence and offset there, in order of length and rank."""
    ranks, sequence, out = np.zeros(size + 1, np.int64), 0, []
    for length, count, times in fillings(histogram, size):
        offset = 0
        for x, n in zip(length.tolist(), count.tolist(), strict=True):
            out.append((x, ranks[x], n, sequence, offset))
            ranks[x] += n * times
            offset += n * x
        sequence += times
    return np.array(sorted(out), np.int64).reshape(-1, 5)


def packed_sequences(documents: DataFrame, ranks: bytes, size: int = 1024) -> DataFrame:
    """Where each piece of each row of ``documents`` lies in sequences of ``size`` tokens.

    ``ranks`` is the content of a byte-pair rank file. A document is its
    text's ids and the end token. Only documents longer than ``size`` are cut;
    their first piece takes what full pieces leave over. Returns a row for each
    piece: ``doc_id``, ``piece`` from 0 on, ``start`` (ids of the document before
    it), ``length``, ``ids_crc32`` of its ids as little-endian 32-bit numbers,
    ``sequence_id`` and ``offset``. Sequences have no gaps but at their end.

    NULL texts count as empty and have the end token only. Repeated rows are
    packed as often as they occur. Other columns are ignored. Runs Spark jobs
    when called.
    """
    pieces = stored(keyed_texts(documents).mapInArrow(lambda it: cut(it, ranks, size), PIECE))
    histogram = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    table = places(histogram, size)
    ranked = with_running_sum(pieces.withColumn("one", F.lit(1).cast("long")), "length", ["doc", "tag", "piece"], "one", "rank")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, count, sequence, offset = table[np.searchsorted(key, (length << 48) + rank, side="right") - 1].T
            found = [pa.array(sequence + (rank - first) // count), pa.array(offset + (rank - first) % count * length)]
            yield pa.RecordBatch.from_arrays(batch.columns[:6] + found, names=[*batch.schema.names[:6], "sequence_id", "offset"])

    placed = ranked.select("doc", "tag", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(place, f"{PIECE}, sequence_id long, offset long")
    return placed.select(id_of().alias("doc_id"), *placed.columns[2:])
