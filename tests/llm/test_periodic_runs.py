"""Runs of repeated phrases against a brute-force search. All texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from giftlens.llm.periodic_runs import find_runs, without_repeated_phrases


def brute_force(words):
    """(start, length, period) of every run, and the words that stay."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    runs = sorted((start, length, period) for (start, length), period in found.items())
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, [w for i, w in enumerate(words) if i not in gone]


def made_up_words(rng):
    words, letters = [], "abcd"[: rng.randint(1, 4)]
    for _ in range(rng.randint(0, 6)):
        unit = [rng.choice(letters) for _ in range(rng.randint(1, 8))]
        words += unit * rng.choice([1, 1, 3, 4, 5, 9]) + unit[: rng.randint(0, len(unit))]
    return words


def test_equals_brute_force_in_batches(make_documents):
    rng = random.Random(5)
    texts = [made_up_words(rng) for _ in range(600)]
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(words)) for i, words in enumerate(texts)]
    got = {r.doc_id: r for r in without_repeated_phrases(make_documents(rows)).collect()}
    n_runs = 0
    for i, words in enumerate(texts):
        runs, kept = brute_force(words)
        n_runs += len(runs)
        assert [tuple(r) for r in got[i].runs] == runs
        assert (got[i].n_words, got[i].text) == (len(words), " ".join(kept))
    assert n_runs > 400


@pytest.mark.parametrize(
    ("words", "runs"),
    [
        (np.zeros(200_000), [(0, 200_000, 1)]),
        (np.tile(np.arange(700), 50), [(0, 35_000, 700)]),
        # Holds no phrase three times in a row, and defeats hashes modulo a power of two.
        ([i.bit_count() % 2 for i in range(1 << 16)], []),
    ],
)
def test_long_regular_texts(words, runs):
    ids = np.array(words, np.int64)
    start, end, period = find_runs(ids, np.array([ids.size]))
    assert list(zip(start.tolist(), (end - start).tolist(), period.tolist(), strict=True)) == runs


def test_odd_rows(make_documents):
    rows = [(None, "é " * 9), (1, None), (2, ""), (3, "x"), (4, "no no no no no"), (4, "no no no no no no"), (4, "no no no no no no")]
    documents = make_documents(rows).withColumn("runs", F.lit(1)).withColumn("doc", F.lit(2))
    got = sorted((r.doc_id or 0, r.text, len(r.runs)) for r in without_repeated_phrases(documents).collect())
    assert got == [(0, "é", 1), (1, "", 0), (2, "", 0), (3, "x", 0), (4, "no", 1), (4, "no", 1), (4, "no no no no no", 0)]
    assert without_repeated_phrases(documents.limit(0)).count() == 0
