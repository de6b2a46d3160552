"""Ranked search against a plain computation. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from giftlens.llm import lexical_search
from giftlens.llm.lexical_search import EXACT, SCALE, best_matches, read_items, tiles

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(rows, items, top):
    docs = [(doc, Counter(terms(text))) for doc, text in rows]
    n_docs, n_terms = sum(1 for _, c in docs if c), sum(c.total() for _, c in docs)
    holders = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in docs:
            m = 75 + 25 * c.total() * n_docs // n_terms
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) for t in terms(text)}
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text)), doc))
        out += [(item, i, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:top], 1) if score]
    return sorted(out)


@pytest.fixture
def make_items(spark):
    return lambda rows: spark.createDataFrame(rows, "item_id long, text string")


def made_up(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcéñ1") for _ in range(rng.randint(1, 4))) for _ in range(150)]

    def text(n):
        return "".join(rng.choice([w, w.upper() if w.isascii() else w]) + rng.choice([" ", "\n", "-", "_", "\x00", "! "]) for w in rng.choices(words, k=n))

    rows = [(i, text(rng.randint(0, 60))) for i in range(300)]
    rows += [(i + 400, t) for i, t in rng.choices(rows, k=200)] + [(1000, None), (1001, ""), (1002, "- !"), (1003, text(40_000))]
    return rows, [(i, text(rng.randint(1, 30))) for i in range(90)] + [(90, None), (91, "zzz ???"), (92, rows[7][1]), (92, rows[7][1])]


@pytest.mark.parametrize("pass_terms", [1 << 19, 300])
def test_equals_plain_computation(make_documents, make_items, monkeypatch, pass_terms):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", pass_terms)
    rows, items = made_up(4)
    got = best_matches(make_documents(rows, 6), make_items(items), top=20)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, items[:-1], 20)


def test_tiles_keep_sums_exact():
    texts = ["a " * 400_000 + "b c " * (i + 1) for i in range(3)] + ["c"]
    items = read_items([Row(item_id=i, text=text) for i, text in enumerate(texts)])
    weight = np.array([60_000, 60_000, 60_000])
    total, parts = np.zeros((4, 3), np.int64), list(tiles(items, weight))
    for part in parts:
        assert (part.counts @ (weight[part.terms] * SCALE) < EXACT).all()
        total[np.ix_(part.items, part.terms)] += part.counts.astype(np.int64)
    assert len(parts) > 2
    assert [sorted(row) for row in total.tolist()] == [[1, 1, 400_000], [2, 2, 400_000], [3, 3, 400_000], [0, 0, 1]]


def test_odd_rows(make_documents, make_items):
    rows = [(None, "apple pie"), (5, "apple pie"), (5, "apple pie"), (2, "apple pie"), (1, "plum")]
    items = make_items([(1, "APPLE"), (1, "plum"), (None, "pie")]).withColumn("doc", F.lit(1))
    got = best_matches(make_documents(rows).withColumn("rank", F.lit(1)), items, top=3).collect()
    assert sorted((r.item_id or 0, r["rank"], r.doc_id or 0) for r in got) == [(0, 1, 0), (0, 2, 2), (0, 3, 5), (1, 1, 0), (1, 1, 1), (1, 2, 2), (1, 3, 5)]
    for documents, queries in [(make_documents(rows).limit(0), items), (make_documents(rows), items.limit(0)), (make_documents([(1, None)]), items)]:
        assert best_matches(documents, queries).count() == 0
