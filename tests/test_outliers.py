"""Unusual gifts: measures against SQL, scores against a plain forest. Gifts are made up for the tests."""

import random

import numpy as np

from giftlens.operators.outliers import GIFT_MEASURES_SQL, forest_scores, gift_measures, grow_forest, mean_depth, unusual_gifts
from giftlens.sources.tables import read_donations
from tests.compare import assert_same, duck


def plain_score(rows, trees, seed):
    rng = random.Random(seed)

    def grow(here, level):
        varies = [m for m in range(len(here[0])) if min(r[m] for r in here) < max(r[m] for r in here)]
        if level == 8 or not varies:
            return level + mean_depth(len(here))
        m = rng.choice(varies)
        at = rng.uniform(min(r[m] for r in here), max(r[m] for r in here))
        first, second = [r for r in here if r[m] < at], [r for r in here if r[m] >= at]
        return (m, at, grow(first, level + 1), grow(second, level + 1)) if first and second else level + mean_depth(len(here))

    def depth(tree, row):
        while isinstance(tree, tuple):
            tree = tree[2] if row[tree[0]] < tree[1] else tree[3]
        return tree

    size = min(256, len(rows))
    forest = [grow(rng.sample(rows, size), 0) for _ in range(trees)]
    return np.array([2 ** -(sum(depth(t, r) for t in forest) / trees / mean_depth(size)) for r in rows])


def test_scores_are_those_of_a_large_plain_forest():
    rng = np.random.default_rng(1)
    rows = np.stack([rng.exponential(50, 1500), rng.poisson(3, 1500), rng.exponential(90, 1500).round(), np.ones(1500)], axis=1)
    rows[:4] = [[50_000, 400, 900, 1], [900, 500, 3000, 1], [9000, 90, 2500, 60], [49_000, 400, 3000, 40]]
    scores = forest_scores(grow_forest(rows), rows)
    assert np.mean(np.abs(scores - plain_score(rows.tolist(), 400, 2)) < 0.05) >= 0.99
    assert set(np.argsort(-scores)[:4]) == {0, 1, 2, 3} and scores[3] > 0.75


def test_few_and_equal_rows():
    assert forest_scores(grow_forest(np.ones((1, 4))), np.ones((1, 4))).tolist() == [0.5]
    assert np.allclose(forest_scores(grow_forest(np.ones((9, 4))), np.ones((9, 4))), 0.5)


def test_measures_match_sql_and_every_gift_is_scored(spark, odd_dir):
    donations = read_donations(spark, odd_dir)
    assert_same(gift_measures(donations), duck(odd_dir), GIFT_MEASURES_SQL)
    first = {r.donation_id: r.score for r in unusual_gifts(donations).collect()}
    again = {r.donation_id: r.score for r in unusual_gifts(donations.repartition(7)).collect()}
    assert first == again and len(first) == donations.select("donation_id").distinct().count()
    assert unusual_gifts(donations.limit(0)).count() == 0
