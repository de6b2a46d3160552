"""Approximate queries against exact answers computed the slow way."""

import math

from pyspark.sql import functions as F

from giftlens.operators.gifts import current_gifts
from giftlens.plans import analytics
from giftlens.sources.tables import read_donations


def test_reach_estimates_within_five_percent(spark, sf_mid):
    est = analytics.approx_campaign_reach(spark, sf_mid)
    gifts = current_gifts(read_donations(spark, sf_mid)).where(
        F.col("campaign").isNotNull() & F.col("donor_id").isNotNull() & F.col("donation_date").isNotNull()
    )
    exact = gifts.groupBy("campaign", F.trunc("donation_date", "month").alias("month")).agg(
        F.count_distinct("donor_id").alias("exact"), F.count(F.lit(1)).alias("n")
    )
    rows = est.join(exact, ["campaign", "month"], "full").collect()
    assert all(r["donors_est"] is not None and r["exact"] is not None for r in rows)
    assert all(r["gifts"] == r["n"] for r in rows)
    close = sum(abs(r["donors_est"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)
    assert close >= 0.95 * len(rows)


def test_quantile_ranks_within_one_percent(spark, sf_mid):
    got = analytics.approx_gift_amount_quantiles(spark, sf_mid).collect()
    gifts = current_gifts(read_donations(spark, sf_mid)).where(
        F.col("campaign").isNotNull() & F.col("amount").isNotNull()
    )
    amounts = {}
    for r in gifts.select("campaign", "amount").collect():
        amounts.setdefault(r["campaign"], []).append(r["amount"])
    assert len(got) == 7 * len(amounts)
    for r in got:
        values = sorted(amounts[r["campaign"]])
        n = len(values)
        assert r["gifts"] == n
        target = math.ceil(r["q"] * n)
        lo = sum(v < r["amount_q"] for v in values) + 1
        hi = sum(v <= r["amount_q"] for v in values)
        assert lo <= hi
        assert min(abs(k - target) for k in range(lo, hi + 1)) <= 0.01 * n + 1
