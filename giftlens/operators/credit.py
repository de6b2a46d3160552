"""Share income among campaigns along the paths that supporters take."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftlens.operators.campaign_runs import with_campaign_names
from giftlens.operators.donors import as_date
from giftlens.operators.gifts import current_gifts

CREDIT_SCHEMA = "campaign string, donors long, income decimal(20,2), removal_loss double, credit double"


def removal_losses(moves: np.ndarray, worth: np.ndarray) -> np.ndarray:
    """For each state, the share of a path's expected worth that is lost without it.

    ``moves[a, b]`` counts moves from a to b: row 0 is the start, the last column the end, and state c has
    row and column c + 1 and c. ``worth`` is what each visit to a state brings.

    Paths are a Markov chain that ends for certain. Without a state, a path is the same
    until it would first get there and brings nothing from then on. So the loss is the
    chance to get there at all, times the worth of all that follows.
    """
    chance = moves / np.maximum(moves.sum(axis=1, keepdims=True), 1)
    start, between = chance[0, :-1], chance[1:, :-1]
    # Row a: expected visits to each state on a path that is at a now.
    visits = np.linalg.inv(np.eye(worth.size) - between)
    ahead = visits @ worth
    total = start @ ahead
    if total == 0:
        return np.full(worth.size, np.nan)
    return start @ visits / np.diag(visits) * ahead / total


def campaign_credit(donations: DataFrame, campaigns: DataFrame, as_of) -> DataFrame:
    """Income of each campaign, and all income shared out by what would be lost without each.

    A supporter's path is the campaigns in the order of their first gift to each.
    ``removal_loss`` is the share of a path's expected worth that is lost if supporters
    stop where they would have gone on to the campaign, so it counts later gifts
    elsewhere too. ``credit`` splits the income of all campaigns in proportion to it.

    Gifts are summed by supporter and campaign first. Only counts of moves between
    campaigns reach the driver: campaigns squared, however many gifts there are.
    Runs Spark jobs when called.
    """
    gifts = current_gifts(donations).where(F.col("donor_id").isNotNull() & (F.col("donation_date") <= as_date(as_of)))

    def summed(df: DataFrame, first, income) -> DataFrame:
        return df.groupBy("donor_id", "campaign").agg(F.min(first).alias("first"), F.sum(income).cast("decimal(20,2)").alias("income"))

    visits = summed(gifts, F.struct("donation_date", "donation_id"), F.coalesce("amount", F.lit(0)))
    # Spellings of one campaign meet here.
    visits = summed(with_campaign_names(visits, campaigns, source=donations), F.col("first"), F.col("income"))

    path = Window.partitionBy("donor_id").orderBy("first")
    steps = visits.select("campaign", "income", F.lag("campaign").over(path).alias("before"), F.row_number().over(path).alias("place"), F.lead("first").over(path).isNull().alias("last"))
    moves = steps.groupBy("before", "campaign", (F.col("place") == 1).alias("starts")).agg(F.count("*").alias("n"), F.count_if("last").alias("ends"), F.sum("income").alias("income")).collect()

    names = sorted({r.campaign for r in moves}, key=lambda c: (c is None, c))
    at = {name: i for i, name in enumerate(names)}
    count, income = np.zeros((len(names) + 1, len(names) + 1)), [0] * len(names)
    donors = [0] * len(names)
    for r in moves:
        i = at[r.campaign]
        count[0 if r.starts else at[r.before] + 1, i] += r.n
        count[i + 1, -1] += r.ends
        donors[i] += r.n
        income[i] += r.income
    losses = removal_losses(count, np.array([float(x) / n for x, n in zip(income, donors, strict=True)]))
    shared = float(losses.sum())
    rows = [
        (name, donors[i], income[i], None, None) if np.isnan(losses[i]) else (name, donors[i], income[i], float(losses[i]), float(sum(income)) * float(losses[i]) / shared if shared else None)
        for i, name in enumerate(names)
    ]
    return donations.sparkSession.createDataFrame(rows, CREDIT_SCHEMA)
