"""Words of UTF-8 texts: unless said otherwise, runs of anything but the six ASCII spaces."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from giftlens.llm.batches import utf8
from giftlens.llm.hashing import BYTES, Prefix

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


class Words(NamedTuple):
    """``start`` and ``end`` of each word in ``data``; text i has the words
    ``at[i]`` to ``at[i + 1]`` and the bytes ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    at: np.ndarray


def find_words(texts: pa.Array, between: np.ndarray = SPACE) -> Words:
    """The longest runs of bytes that are not in ``between``, which has an entry for each byte."""
    data, offsets = utf8(texts)
    inside = ~between[data]
    edge = np.zeros(data.size + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (np.concatenate([[True], ~inside[:-1]]) | edge[:-1]) if data.size else inside)
    end = np.flatnonzero(inside & (np.concatenate([~inside[1:], [True]]) | edge[1:]) if data.size else inside) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def word_hashes(words: Words) -> np.ndarray:
    return Prefix(BYTES[words.data]).of(words.start, words.end)


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's words where ``keep`` is true, joined by one space."""
    kept = np.flatnonzero(keep)
    change = np.zeros(words.data.size + 1, np.int8)
    change[words.start[kept]] += 1
    change[words.end[kept]] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    # A word that another one of its text follows keeps the byte after it.
    text = np.searchsorted(words.at, kept, side="right")
    gaps = words.end[kept[:-1][text[1:] == text[:-1]]]
    data = words.data.copy()
    data[gaps], inside[gaps] = 32, True
    sizes = np.append(0, np.cumsum(inside, dtype=np.int64))[words.offsets]
    return pa.LargeStringArray.from_buffers(words.offsets.size - 1, pa.py_buffer(sizes), pa.py_buffer(data[inside])).cast(pa.string())
