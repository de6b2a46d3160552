"""Campaign credit, expected giving, survival and income levels. All rows are made up for the tests."""

import datetime as dt
import itertools
import math
import random
from decimal import Decimal

import numpy as np
import pytest

from giftlens.operators.credit import campaign_credit, removal_losses
from giftlens.operators.lasting import Giving, fit_giving, future_giving
from giftlens.operators.levels import best_cuts, income_level_shifts
from giftlens.sources.tables import CAMPAIGNS_SCHEMA, DONATIONS_SCHEMA, DONORS_SCHEMA

D = dt.date
AS_OF = D(2024, 12, 31)


@pytest.fixture
def make_gifts(spark):
    def make(rows):
        """Donations from (donor_id, amount, donation_date, campaign)."""
        full = [(f"G{i:05d}", d, None if a is None else Decimal(str(a)), day, c, None, None, dt.datetime(2025, 1, 1)) for i, (d, a, day, c) in enumerate(rows)]
        return spark.createDataFrame(full, DONATIONS_SCHEMA)

    return make


@pytest.fixture
def campaigns(spark):
    return spark.createDataFrame([("C1", "Gala", D(2020, 1, 1), None, None, "Event")], CAMPAIGNS_SCHEMA)


def test_credit_of_a_small_case(make_gifts, campaigns):
    gifts = make_gifts([
        # Gala, then Run; Gala only; Run only. A later gift to Gala is part of the same visit.
        ("a", 10, D(2024, 1, 1), "gala "), ("a", 20, D(2024, 2, 1), "Run"), ("a", 30, D(2024, 3, 1), "Gala"),
        ("b", 20, D(2024, 1, 5), "Gala"), ("c", 40, D(2024, 1, 1), "Run"),
        (None, 99, D(2024, 1, 1), "Gala"), ("d", 99, D(2025, 1, 1), "Gala"), ("e", 99, None, "Gala"),
    ])
    # A visit is worth 30 in both. Paths begin at Gala in 2 of 3 cases, and half of those go on to Run.
    # Worth of a path: 2/3 * (30 + 15) + 1/3 * 30 = 40. Without Gala 10 is left, without Run 20.
    got = {r.campaign: r for r in campaign_credit(gifts, campaigns, AS_OF).collect()}
    assert {c: (r.donors, r.income) for c, r in got.items()} == {"Gala": (2, Decimal("60.00")), "Run": (2, Decimal("60.00"))}
    assert [got[c].removal_loss for c in ("Gala", "Run")] == pytest.approx([0.75, 0.5])
    assert [got[c].credit for c in ("Gala", "Run")] == pytest.approx([72, 48])


def test_removal_equals_solving_without_each_state():
    rng = np.random.default_rng(1)
    moves, worth = rng.integers(0, 9, (7, 7)), rng.uniform(0, 50, 6)
    moves[1:, -1] += 1
    moves[1:, :-1][np.eye(6, dtype=bool)] = 0
    moves[0, -1] = 0

    def total(without=None):
        chance = moves / moves.sum(axis=1, keepdims=True)
        if without is not None:
            chance[:, without] = 0
        return chance[0, :-1] @ np.linalg.solve(np.eye(6) - chance[1:, :-1], worth)

    assert removal_losses(moves, worth) == pytest.approx([1 - total(i) / total() for i in range(6)])


def test_credit_without_income_and_without_gifts(make_gifts, campaigns):
    gifts = make_gifts([("a", None, D(2024, 1, 1), None), ("a", 0, D(2024, 1, 2), "Run")])
    assert [(r.donors, r.income, r.removal_loss, r.credit) for r in campaign_credit(gifts, campaigns, AS_OF).collect()] == [(1, 0, None, None)] * 2
    assert campaign_credit(gifts.limit(0), campaigns, AS_OF).count() == 0


def brute_force_cuts(values):
    n, ways = len(values), []
    penalty = math.log(n) * sum((b - a) ** 2 for a, b in itertools.pairwise(values)) / (n - 1)
    for k in range(n // 6):
        for cuts in itertools.combinations(range(6, n - 5), k):
            parts = [values[a:b] for a, b in itertools.pairwise((0, *cuts, n))]
            if min(map(len, parts)) >= 6:
                ways.append((round(sum(np.var(p) * len(p) for p in parts) + k * penalty, 6), k, cuts))
    return min(ways)[2]


def test_cuts_equal_trying_all():
    rng = random.Random(2)
    cut = 0
    for _ in range(150):
        values = [x for _ in range(4) for x in [rng.choice([0, 0, 50, 90])] * rng.randint(1, 9)]
        values = [x + rng.choice([0, 0, 1, 5]) for x in values]
        if len(values) > 11:
            assert best_cuts(values) == brute_force_cuts(values), values
            cut += bool(best_cuts(values))
    assert cut > 30
    assert best_cuts([7] * 40) == best_cuts([1, 9] * 5) == best_cuts([3]) == ()


def test_levels_fill_months_without_gifts(make_gifts, campaigns):
    gifts = make_gifts([("a", 100, D(2023, m, 5), c) for m in range(1, 13) for c in ("Gala", "GALA ")] + [("a", 5, D(2025, 1, 1), "Gala"), ("a", 5, None, "Gala"), ("a", 5, AS_OF, None)])
    got = sorted(tuple(r) for r in income_level_shifts(gifts, campaigns, D(2024, 12, 30)).collect())
    assert got == [("Gala", D(2023, 1, 1), D(2023, 12, 1), 200.0, None), ("Gala", D(2024, 1, 1), D(2024, 11, 1), 0.0, -200.0)]


def made_up_history(rng, law, years):
    """Days of one supporter's gifts in the years from the first one on."""
    rate, stop, at, days = rng.gamma(law.shape, 1 / law.scale), rng.beta(law.stops, law.stays), 0.0, [0.0]
    while rng.random() >= stop and (at := at + rng.exponential(1 / rate)) < years:
        days.append(at)
    return days


def test_known_laws_are_recovered():
    rng, law = np.random.default_rng(3), Giving(1.5, 0.8, 1.0, 6.0)
    ages = rng.uniform(1, 8, 20_000)
    histories = [made_up_history(rng, law, age) for age in ages]
    fit = fit_giving(np.array([len(h) - 1 for h in histories]), np.array([h[-1] for h in histories]), ages, np.ones(ages.size))
    assert fit.shape / fit.scale == pytest.approx(law.shape / law.scale, rel=0.1)
    assert fit.stops / (fit.stops + fit.stays) == pytest.approx(1 / 7, rel=0.1)
    assert fit.shape == pytest.approx(law.shape, rel=0.2)


def test_expected_gifts_beat_their_mean(spark, make_gifts):
    rng, law, start = np.random.default_rng(4), Giving(1.5, 0.8, 1.0, 6.0), D(2018, 1, 1)
    rows = []
    for i in range(3000):
        first = float(rng.uniform(0, 5))
        rows += [(f"D{i}", 20 + i % 7, start + dt.timedelta(days=int(365.25 * (first + at))), "Gala") for at in made_up_history(rng, law, 7 - first)]
    donors = spark.createDataFrame([(f"D{i}", None, None, None, None, None) for i in [*range(3000), 1, 9999]], DONORS_SCHEMA)
    got = future_giving(donors, make_gifts([*rows, ("orphan", 5, start, "Gala")]), AS_OF).toPandas()
    assert len(got) == 6000 and got.still_giving.between(0, 1).all() and (got.expected_gifts >= 0).all()
    past = got[got.scored_at == D(2023, 12, 31)]
    # Chance alone makes up half of the variance.
    assert ((past.expected_gifts - past.actual_gifts) ** 2).mean() < 0.7 * past.actual_gifts.var()
    assert past.expected_gifts.sum() == pytest.approx(past.actual_gifts.sum(), rel=0.1)
    assert past.expected_income.sum() == pytest.approx(float(past.actual_income.sum()), rel=0.1)
    assert got[got.scored_at == AS_OF].actual_gifts.isna().all()
    assert future_giving(donors, make_gifts(rows).limit(0), AS_OF).count() == 0
