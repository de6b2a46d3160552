"""Packed sequences against the tokenizer's own ids and lower bounds."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from giftlens.llm.cutting_stock import best_fit, fillings, fractional, rounded
from giftlens.llm.packing import packed_sequences
from tests.llm.conftest import made_up_texts


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def test_every_id_is_packed_once(make_documents, ranks):
    texts = [*made_up_texts(31, 120, length=6000), None, "<|endoftext|> it's\t\n  été 12345 日本語 \U0001f600 " * 400, "x" * 5000]
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own.encode_special_tokens = True
    ids = [[*own.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    rows = packed_sequences(make_documents(list(enumerate(texts)), 5), ranks).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert r.ids_crc32 == zlib.crc32(part.tobytes()) and part.size == r.length
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, own_ids in enumerate(ids):
        piece, start, length = zip(*sorted(pieces[doc]), strict=True)
        assert piece == tuple(range(len(piece))) and sum(length) == len(own_ids) and set(length[1:]) <= {1024}
        assert start == tuple(np.cumsum(length) - length)
    for parts in sequences.values():
        offset, length = zip(*sorted(parts), strict=True)
        assert offset == tuple(np.cumsum(length) - length) and sum(length) <= 1024
    assert len(sequences) <= 1.03 * sum(map(len, ids)) / 1024 + 2


@pytest.mark.parametrize("kind", ["even", "skewed", "long"])
def test_few_bins(kind):
    rng = np.random.default_rng(4)
    draw = {"even": lambda n: rng.integers(1, 1025, n), "skewed": lambda n: np.minimum(rng.geometric(0.004, n), 1024), "long": lambda n: rng.integers(400, 700, n)}
    histogram = np.bincount(draw[kind](100_000), minlength=1025)
    used, bins = np.zeros(1025, np.int64), 0
    for length, count, times in fillings(histogram, 1024):
        assert (length * count).sum() <= 1024
        used[length] += count * times
        bins += times
    assert (used == histogram).all()
    assert bins <= sum(b.times for b in best_fit(histogram, 1024))


def fewest(pieces: list[int], rooms: tuple[int, ...] = ()) -> int:
    """The true minimum of bins of size 20, by trying every way to place the pieces."""
    if not pieces:
        return len(rooms)
    piece, rest = pieces[0], pieces[1:]
    ways = [(*rooms[:i], r - piece, *rooms[i + 1 :]) for i, r in enumerate(rooms) if r >= piece and r not in rooms[:i]]
    return min(fewest(rest, way) for way in [*ways, (*rooms, 20 - piece)])


def test_fewest_bins_for_few_pieces():
    for seed in range(80):
        rng = np.random.default_rng(seed)
        pieces = rng.integers(1, 21, rng.integers(0, 8))
        assert sum(b.times for b in fillings(np.bincount(pieces, minlength=21), 20)) == fewest(pieces.tolist())


def test_weights_save_bins():
    rng = np.random.default_rng(5)
    histogram = np.bincount(np.minimum(rng.gamma(1.2, 380, 20_000).astype(int) + 1, 1024), minlength=1025) * 1_000_000
    total = -(-(histogram * np.arange(1025)).sum() // 1024)
    weighed = sum(b.times for b in fillings(histogram, 1024))
    plain = sum(b.times for b in rounded(fractional(histogram, 1024, 0.0), histogram, 1024))
    assert total <= weighed < plain


def test_repeated_rows_and_no_rows(make_documents, ranks):
    documents = make_documents([(None, "same"), (1, "same"), (1, "same")])
    rows = packed_sequences(documents, ranks).collect()
    assert sorted((r.offset, r.length) for r in rows) == [(0, 2), (2, 2), (4, 2)]
    assert packed_sequences(documents.limit(0), ranks).count() == 0
