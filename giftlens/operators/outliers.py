"""Score gifts by how much they stand out, so that likely keying errors are checked first."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftlens.operators.gifts import GIFTS_CTE, current_gifts
from giftlens.operators.scale import stored

MEASURES = ["amount", "delay_days", "gap_days", "same_day"]
TREES, SAMPLE, DEPTH = 128, 256, 8
SEED = 11


def gift_measures(donations: DataFrame) -> DataFrame:
    """Each gift's amount, days until it was loaded, days since the supporter's gift
    before it (by day, then donation_id) and the supporter's gifts on its day. What is missing is 0.

    Gifts are counted by supporter and day first: the window that looks back runs
    over a supporter's days, which the calendar bounds, not over their gifts."""
    gifts = current_gifts(donations).select("donation_id", "donor_id", "amount", "donation_date", "recorded_at")
    days = gifts.where("donor_id is not null and donation_date is not null").groupBy("donor_id", "donation_date")
    days = days.agg(F.count("*").alias("same_day"), F.min("donation_id").alias("first"))
    before = F.lag("donation_date").over(Window.partitionBy("donor_id").orderBy("donation_date"))
    days = days.withColumn("gap", F.datediff("donation_date", before))
    return gifts.join(days, ["donor_id", "donation_date"], "left").select(
        "donation_id",
        F.coalesce("amount", F.lit(0)).cast("decimal(10,2)").alias("amount"),
        F.coalesce(F.datediff(F.to_date("recorded_at"), "donation_date"), F.lit(0)).alias("delay_days"),
        F.coalesce(F.when(F.col("donation_id") == F.col("first"), F.col("gap")), F.lit(0)).alias("gap_days"),
        F.coalesce("same_day", F.lit(0)).alias("same_day"),
    )


GIFT_MEASURES_SQL = f"""
WITH {GIFTS_CTE}
SELECT donation_id, coalesce(amount, 0)::DECIMAL(10,2) AS amount, coalesce(recorded_at::DATE - donation_date, 0)::INTEGER AS delay_days,
       CASE WHEN donor_id IS NULL OR donation_date IS NULL THEN 0 ELSE coalesce(donation_date - lag(donation_date) OVER (
            PARTITION BY donor_id, donation_date IS NULL ORDER BY donation_date, donation_id), 0) END::INTEGER AS gap_days,
       CASE WHEN donor_id IS NULL OR donation_date IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY donor_id, donation_date) END::BIGINT AS same_day
FROM gifts
"""


def mean_depth(n: int) -> float:
    """How many splits it takes on average to part one of n values from the others."""
    return 2 * sum(1 / i for i in range(1, n)) - 2 * (n - 1) / n if n > 1 else 0.0


class Forest(NamedTuple):
    """Full binary trees of DEPTH levels: node i has the children 2i + 1 and 2i + 2.
    Values below the ``split`` go to the first."""

    measure: np.ndarray
    split: np.ndarray
    depth: np.ndarray
    typical: float


def grow_forest(rows: np.ndarray, trees: int = TREES, seed: int = SEED) -> Forest:
    """Each tree parts SAMPLE random ``rows`` (all if fewer) at random values of random measures."""
    rng, size = np.random.default_rng(seed), min(SAMPLE, len(rows))
    measure, split = np.zeros((trees, 2**DEPTH - 1), np.int64), np.full((trees, 2**DEPTH - 1), np.inf)
    depth = np.zeros((trees, 2 ** (DEPTH + 1) - 1))
    for tree in range(trees):
        todo = [(0, 0, rng.choice(rows, size, replace=False))]
        while todo:
            node, level, here = todo.pop()
            low, high = here.min(axis=0), here.max(axis=0)
            varies = np.flatnonzero(low < high)
            if level == DEPTH or not varies.size:
                # A leaf above the last level goes down to it by first children.
                for _ in range(level, DEPTH):
                    node = 2 * node + 1
                depth[tree, node] = level + mean_depth(len(here))
                continue
            m = rng.choice(varies)
            at = rng.uniform(low[m], high[m])
            at = high[m] if at <= low[m] else at
            measure[tree, node], split[tree, node] = m, at
            first = here[:, m] < at
            todo += [(2 * node + 1, level + 1, here[first]), (2 * node + 2, level + 1, here[~first])]
    return Forest(measure, split, depth, mean_depth(size))


def forest_scores(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """2^(-h / typical h) for the mean depth h of each of ``rows``: near 1 for what is soon alone."""
    total, every = np.zeros(len(rows)), np.arange(len(rows))
    for measure, split, depth in zip(forest.measure, forest.split, forest.depth, strict=True):
        node = np.zeros(len(rows), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (rows[every, measure[node]] >= split[node])
        total += depth[node]
    return 2 ** -(total / len(forest.depth) / forest.typical) if forest.typical else np.full(len(rows), 0.5)


def unusual_gifts(donations: DataFrame) -> DataFrame:
    """Every gift with its measures and its isolation-forest ``score``.

    The forest is grown on TREES x SAMPLE gifts, picked by a hash of their id so that
    reruns agree, and then scores all gifts. Runs Spark jobs when called.
    """
    gifts = stored(gift_measures(donations))
    picked = gifts.orderBy(F.xxhash64("donation_id", F.lit(SEED)), "donation_id").limit(TREES * SAMPLE).select(*MEASURES).collect()
    forest = grow_forest(np.array(picked, float)) if picked else None

    @F.pandas_udf("double")
    def score(amount: pd.Series, delay: pd.Series, gap: pd.Series, same: pd.Series) -> pd.Series:
        return pd.Series(forest_scores(forest, np.stack([amount, delay, gap, same], axis=1).astype(float)))

    return gifts.withColumn("score", score(*[F.col(m).cast("double") for m in MEASURES]))
