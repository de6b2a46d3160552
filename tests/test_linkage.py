"""Supporter linkage on records made up for the tests, with known duplicates."""

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from giftlens.operators.linkage import DETAILS, comparable_records, fit_agreement, linked_records, pairs_by_agreement, supporter_linkage
from giftlens.sources.tables import DONATIONS_SCHEMA, DONORS_SCHEMA

COLUMNS = "donor_id string, region string, born string, town string, channel string"


def made_up_people(seed, n, copies):
    """Records with random details, and second records of some people with one detail changed or missing."""
    rng = random.Random(seed)

    def details():
        return [f"r{rng.randrange(40)}", f"b{rng.randrange(20_000)}", f"t{int(rng.paretovariate(0.8)) % 300}", rng.choice("abcde")]

    people = [details() for _ in range(n)]
    planted = set()
    for i in rng.sample(range(n), copies):
        again = list(people[i])
        if rng.random() < 0.5:
            again[rng.choice([0, 2, 3])] = rng.choice([None, "typo"])
        planted.add((i, len(people)))
        people.append(again)
    return people, planted


def test_pair_counts_equal_counting_all_pairs(spark):
    people, _ = made_up_people(1, 150, 40)
    people = [[p[0], "b" + p[1][-1], *p[2:]] for p in people] + [[None, None, None, "a"], [None] * 4, ["r1", None, "t1", None]]
    names = ["region", "born", "town", "channel"]
    records = spark.createDataFrame([(str(i), *p) for i, p in enumerate(people)], COLUMNS)
    got = pairs_by_agreement(records.groupBy(*names).agg(F.count("*").alias("n")), names)
    want = Counter(sum(1 << i for i in range(4) if a[i] == b[i] and a[i] is not None) for a, b in itertools.combinations(people, 2))
    assert got.tolist() == [want[s] for s in range(16)]


def test_known_mix_is_recovered():
    within, chance, share = np.array([0.95, 0.8, 0.9, 0.7]), np.array([0.1, 0.001, 0.05, 0.2]), 1e-5
    agrees = (np.arange(16)[:, None] >> np.arange(4) & 1).astype(bool)
    pairs = 1e9 * (share * np.where(agrees, within, 1 - within).prod(axis=1) + (1 - share) * np.where(agrees, chance, 1 - chance).prod(axis=1))
    fit = fit_agreement(pairs, 4)
    assert fit.share == pytest.approx(share, rel=0.1) and fit.within == pytest.approx(within, abs=0.02)


def test_planted_duplicates_are_found(spark):
    people, planted = made_up_people(2, 5000, 300)
    records = spark.createDataFrame([(f"{i:06d}", *p) for i, p in enumerate(people)], COLUMNS).repartition(5)
    rows = linked_records(records, ["region", "born", "town", "channel"], 0.5).collect()
    found = {(int(r.match_id), int(r.donor_id)) for r in rows}
    assert len(found) == len(rows) and all(0.5 <= r.probability <= 1 for r in rows)
    # Copies that share little but common values can not be told from chance.
    assert len(found & planted) > 0.75 * len(planted) and len(found - planted) < 0.25 * len(found)
    # As many are right as the probabilities say.
    assert sum(r.probability for r in rows) == pytest.approx(len(found & planted), rel=0.15)
    for r in rows:
        a, b = people[int(r.match_id)], people[int(r.donor_id)]
        assert r["agree"] == [n for n, x, y in zip(["region", "born", "town", "channel"], a, b, strict=True) if x == y and x is not None]


def test_details_that_go_together_are_not_taken_for_one_person(spark):
    people, planted = made_up_people(4, 10_000, 500)
    rng = random.Random(5)
    # Made up: most people of a town came by the channel that is usual there. A person's records have one house number.
    people = [[r, b, t, "abcde"[int(t[1:]) % 4] if t and t != "typo" and c and rng.random() < 0.9 else c, rng.randrange(50)] for r, b, t, c in people]
    for i, j in planted:
        people[j][4] = people[i][4]
    records = spark.createDataFrame([(f"{i:06d}", *p) for i, p in enumerate(people)], f"{COLUMNS}, house int").repartition(5)
    found = linked_records(records, ["region", "born", "town", "channel", "house"], 0.5).select("match_id", "donor_id")
    assert found.count() < len(people)
    found = {(int(a), int(b)) for a, b in found.collect()}
    assert len(found & planted) > 0.75 * len(planted) and len(found - planted) < 0.25 * len(found)


def test_many_copies_give_one_row_each(spark):
    people, _ = made_up_people(3, 2000, 100)
    people += [["r1", "b9999", "t299", "a"]] * 400 + [["r1", "b9999", "t299", "b"]] * 300
    records = spark.createDataFrame([(f"{i:06d}", *p) for i, p in enumerate(people)], COLUMNS)
    rows = [r for r in linked_records(records, ["region", "born", "town", "channel"], 0.5).collect() if int(r.donor_id) >= 2100]
    assert len(rows) == 699 and Counter(r.match_id for r in rows) == {"002100": 400, "002500": 299}


def test_details_of_real_records(spark):
    day = dt.date(2024, 1, 1)
    donors = spark.createDataFrame(
        [("A", " individual", "On line", " North ", day, True), ("A", " individual", "On line", " North ", day, True), ("B", None, "event", None, None, None)],
        DONORS_SCHEMA,
    )
    now = dt.datetime(2024, 2, 1)
    gifts = [("1", "A", 10, "Gala"), ("2", "A", 30, "gala "), ("3", "A", None, None), ("4", "X", 5, "Gala")]
    donations = spark.createDataFrame([(i, d, a and Decimal(a), day, c, None, None, now) for i, d, a, c in gifts], DONATIONS_SCHEMA)
    got = {r.donor_id: tuple(r[d] for d in DETAILS) for r in comparable_records(donors, donations).collect()}
    assert got == {"A": ("Individual", None, "north", day, "gala", 3), "B": (None, "Event", None, None, None, None)}
    assert supporter_linkage(donors.limit(0), donations.limit(0)).count() == 0
