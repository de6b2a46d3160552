"""Steps on gifts hold and write no more than they need."""

import datetime as dt
import gc
import weakref

import pandas as pd

from giftlens.operators.campaign_runs import _partition_cooccurrence
from giftlens.operators.gifts import current_gifts
from giftlens.operators.giving import acquisition_cohorts
from giftlens.sources import loaders
from giftlens.sources.tables import SCHEMAS


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def gift(key, donor, day, hour=1, campaign=None, fund=None):
    """A made-up row of the gift export."""
    return key, donor, None, day, campaign, fund, None, hour and dt.datetime(2024, 5, 1, hour)


def test_current_gifts_take_one_sort(spark):
    plan = plan_of(current_gifts(spark.createDataFrame([], SCHEMAS["donations"])))
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan


def test_shared_supporters_are_counted_batch_by_batch():
    rows = [(f"D{d:02d}", c) for d in range(30) for c in "ABCDE"[: 1 + d % 5]]
    seen = []

    def batches():
        for i in range(0, len(rows), 4):
            gc.collect()
            # Only the last batch may still be in use.
            assert all(batch() is None for batch in seen[:-1])
            batch = pd.DataFrame(rows[i : i + 4], columns=["donor_id", "campaign"])
            seen.append(weakref.ref(batch))
            yield batch
            del batch

    (counts,) = _partition_cooccurrence(batches())
    got = {(a, b): n for a, b, n in counts.itertuples(index=False)}
    assert got == {(a, b): 6 * (5 - "ABCDE".index(b)) for a in "ABCDE" for b in "ABCDE" if a < b}


def test_cohorts_take_gifts_once(spark):
    gifts = [
        gift("1", "A", dt.date(2019, 12, 31)), gift("2", "A", dt.date(2022, 1, 1)), gift("3", "A", dt.date(2022, 5, 1)),
        gift("4", "B", dt.date(2019, 3, 1)), gift("4", "B", dt.date(2019, 3, 1)),
        gift("5", "C", dt.date(2018, 1, 1)), gift("5", "C", dt.date(2023, 1, 1), hour=2),
        gift("6", None, dt.date(2017, 1, 1)), gift("7", "D", None), gift("8", "A", dt.date(2016, 1, 1), hour=None),
    ]
    cohorts = acquisition_cohorts(spark.createDataFrame(gifts, SCHEMAS["donations"]))
    plan = plan_of(cohorts)
    assert plan.count("Exchange hashpartitioning(donation_id") == 1 and "Join" not in plan
    # Years without gifts are listed, up to the last gift year.
    assert sorted(tuple(r) for r in cohorts.collect()) == [
        (2019, 0, 2, 2, 100.0), (2019, 1, 2, 0, 0.0), (2019, 2, 2, 0, 0.0), (2019, 3, 2, 1, 50.0), (2019, 4, 2, 0, 0.0),
        (2023, 0, 1, 1, 100.0),
    ]
    assert acquisition_cohorts(spark.createDataFrame([], SCHEMAS["donations"])).count() == 0


def test_gift_load_holds_little(spark, monkeypatch):
    monkeypatch.setattr(loaders, "BROADCAST_BYTES", 0)  # as with many supporters
    day = dt.date(2024, 5, 1)
    gifts = [
        # Copies, a corrected gift, and rows that differ only in which column is empty.
        gift("1", "A", day), gift("1", "A", day), gift("2", "A", day), gift("2", "B", day, hour=2),
        gift("3", "A", day, campaign="x"), gift("3", "A", day, fund="x"), gift(None, "A", day), gift("A", None, day),
        gift("4", "A", day, hour=None), gift("4", "A", day, hour=None),
    ]
    donations = spark.createDataFrame(gifts, SCHEMAS["donations"])
    donors = spark.createDataFrame([("A",) + (None,) * 5] * 2, SCHEMAS["donors"])
    classified = loaders.classify_gifts(donations, donors, spark.createDataFrame([], SCHEMAS["campaigns"]), day)
    # Gifts are not sorted again to look up their supporters, and whole rows are not kept to count copies.
    assert "ShuffledHashJoin [donor_id" in plan_of(classified)
    counts = loaders.gift_load_counts(donations, classified)
    assert not any("keys=" in line and "fund_type" in line for line in plan_of(counts).splitlines())
    row = counts.first()
    assert (row["read"], row["repeated"], row["superseded"]) == (10, 2, 3)
    assert (row["rejected_missing_donor"], row["rejected_orphan_donor"], row["rejected_missing_amount"]) == (1, 1, 3)
