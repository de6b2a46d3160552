"""Mixes against their targets, and permutations against all their values."""

import re
from collections import defaultdict

import numpy as np
import pytest

from giftlens.llm.mixing import mixed_documents, mixed_sizes, permuted, targets
from tests.llm.conftest import made_up_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def weigh(sources):
    return [(3, 1, 2)[i % 3] for i in range(len(sources))]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts(41, 300, length=2500)
    return [(i, t, ["a", "b", "é", None][i % 9 // 3 if i % 7 else 3]) for i, t in enumerate(texts)] + [(900, None, "empty")]


def test_targets_stop_at_their_sources():
    got = targets(np.array([100, 1000, 1000]), np.array([3.0, 1.0, 2.0]), 1.5, 2.0)
    assert got[0] == 200 and np.isclose(got[1:], [2950 / 3, 5900 / 3]).all()
    assert targets(np.array([0, 0]), np.array([1.0, 1.0]), 1.5, 2.0).tolist() == [0, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000])
def test_permutation_has_every_index_once(size):
    orders = [permuted(np.arange(size), size, key) for key in range(4)]
    assert all(sorted(o.tolist()) == list(range(size)) for o in orders)
    assert size < 64 or len({tuple(o) for o in orders}) == 4


def test_sources_come_near_their_targets(make_documents, rows):
    got = mixed_sizes(make_documents(rows, 5), weigh).collect()
    assert sorted((r.doc_id, r.size) for r in got) == sorted((i, len(WORD.findall(t or ""))) for i, t, _ in rows)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    source, taken, target = {i: s for i, _, s in rows}, defaultdict(int), {}
    for r in got:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    for s, t in target.items():
        assert abs(taken[s] - t) <= max(64, 0.01 * t)
    again = mixed_sizes(make_documents(rows[::-1], 2), weigh).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_documents_carry_the_words_taken(make_documents, rows):
    documents = make_documents(rows, 5)
    taken = {r.doc_id: r.taken for r in mixed_sizes(documents, weigh).collect()}
    words, texts = defaultdict(int), {i: t for i, t, _ in rows}
    mixed = mixed_documents(documents, weigh)
    assert mixed.columns == documents.columns
    for r in mixed.collect():
        assert r.n_chars == len(r.text) and all(part in texts[r.doc_id] for part in r.text.split("\n"))
        words[r.doc_id] += len(WORD.findall(r.text))
    assert dict(words) == {i: n for i, n in taken.items() if n}


def test_no_rows(make_documents):
    assert mixed_sizes(make_documents([(1, "a")]).limit(0), weigh).count() == 0
    assert mixed_documents(make_documents([(1, None)]), weigh).count() == 0
