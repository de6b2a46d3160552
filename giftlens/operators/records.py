"""Record maintenance: merge duplicate supporters, match refunds to gifts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftlens.operators.gifts import GIFTS_CTE, SUPPORTERS_CTE, current_gifts, supporters
from giftlens.operators.quality import DUPLICATE_KEYS


def survivor_map(donors: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """donor_id -> survivor: the smallest donor_id among supporters with the
    same region, channel and first gift date (NULL matching NULL)."""
    keys = keys or DUPLICATE_KEYS
    people = supporters(donors).select("donor_id", *keys)
    groups = people.groupBy(*keys).agg(F.min("donor_id").alias("survivor"))
    cond = reduce(lambda a, b: a & b, [people[k].eqNullSafe(groups[k]) for k in keys])
    return people.join(groups, cond, "inner").select(people["donor_id"], groups["survivor"])


def merge_duplicate_donors(donors: DataFrame, donations: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Every gift with its supporter id re-pointed at the surviving record of
    its duplicate group; orphan and NULL ids stay as they are."""
    gifts = current_gifts(donations).select("donation_id", "donor_id", "amount", "donation_date")
    mapping = survivor_map(donors, keys)
    joined = gifts.join(mapping, "donor_id", "left")
    return joined.select(
        "donation_id",
        F.col("donor_id").alias("original_donor_id"),
        F.coalesce(F.col("survivor"), F.col("donor_id")).alias("donor_id"),
        "amount",
        "donation_date",
    )


MERGE_DUPLICATE_DONORS_SQL = f"""
WITH {GIFTS_CTE}, {SUPPORTERS_CTE},
grp AS (SELECT region, acquisition_channel, first_gift_date, min(donor_id) AS survivor FROM supporters GROUP BY 1, 2, 3),
m AS (SELECT s.donor_id, g.survivor FROM supporters s JOIN grp g
      ON s.region IS NOT DISTINCT FROM g.region AND s.acquisition_channel IS NOT DISTINCT FROM g.acquisition_channel
     AND s.first_gift_date IS NOT DISTINCT FROM g.first_gift_date)
SELECT g.donation_id, g.donor_id AS original_donor_id, coalesce(m.survivor, g.donor_id) AS donor_id, g.amount,
       g.donation_date
FROM gifts g LEFT JOIN m ON m.donor_id = g.donor_id
"""


def refund_matching(donations: DataFrame) -> DataFrame:
    """Each refund (negative gift) with the earlier gift it most likely
    reverses: same supporter id, the opposite amount, dated on or before
    the refund; the latest such gift, ties to the largest donation_id.

    An as-of join without pairing every refund with every candidate:
    candidates are reduced to the best gift per (supporter, amount, day),
    refunds to their distinct (supporter, amount, day), and one running
    window over each (supporter, amount) carries the latest candidate
    forward. A window partition holds at most two rows per calendar day.
    """
    gifts = current_gifts(donations)
    refunds = gifts.where(F.col("amount") < 0).select("donation_id", "donor_id", "amount", "donation_date")
    dated = F.col("donor_id").isNotNull() & F.col("donation_date").isNotNull()
    candidates = (
        gifts.where(dated & (F.col("amount") > 0))
        .groupBy("donor_id", F.col("amount").alias("_amt"), "donation_date")
        .agg(F.max("donation_id").alias("_best"))
        .select("donor_id", "_amt", "donation_date", F.lit(0).alias("_kind"), "_best")
    )
    asks = (
        refunds.where(dated)
        .select("donor_id", (-F.col("amount")).alias("_amt"), "donation_date")
        .distinct()
        .select("donor_id", "_amt", "donation_date", F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("_best"))
    )
    running = (
        Window.partitionBy("donor_id", "_amt")
        .orderBy("donation_date", "_kind")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    answered = (
        candidates.unionByName(asks)
        .withColumn("_match", F.last("_best", ignorenulls=True).over(running))
        .where(F.col("_kind") == 1)
        .select("donor_id", "_amt", "donation_date", "_match")
    )
    keyed = refunds.withColumn("_amt", -F.col("amount"))
    out = keyed.join(answered, ["donor_id", "_amt", "donation_date"], "left")
    return out.select("donation_id", "donor_id", "amount", F.col("_match").alias("matched_donation_id"))


REFUND_MATCHING_SQL = f"""
WITH {GIFTS_CTE},
r AS (SELECT donation_id, donor_id, amount, donation_date FROM gifts WHERE amount < 0)
SELECT r.donation_id, r.donor_id, r.amount, (
    SELECT c.donation_id FROM gifts c
    WHERE c.donor_id = r.donor_id AND c.amount = -r.amount AND c.donation_date <= r.donation_date
      AND c.donation_id <> r.donation_id
    ORDER BY c.donation_date DESC, c.donation_id DESC LIMIT 1) AS matched_donation_id
FROM r
"""
