"""Find when a campaign's monthly income moved to a new lasting level."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.operators.campaign_runs import with_campaign_names
from giftlens.operators.donors import as_date
from giftlens.operators.gifts import current_gifts

LEAST_MONTHS = 6
LEVELS = "campaign string, from_month date, to_month date, monthly_income double, change double"


def best_cuts(values: list[int]) -> tuple[int, ...]:
    """Where to cut ``values`` so that squared deviations from each level's mean, plus a penalty for each cut, sum to the least.

    Levels have LEAST_MONTHS values or more. The best way to cut the first n values
    ends in some last level, before which the cuts are the best ones too, so each n takes
    one look at all shorter ones. Sums are fractions: ties are exact and go to fewer, then earlier cuts.
    """
    n = len(values)
    if n < 2 * LEAST_MONTHS:
        return ()
    jumps = Fraction(sum((b - a) ** 2 for a, b in zip(values, values[1:], strict=False)), n - 1)
    penalty = jumps * Fraction(math.log(n))
    total, squares = [0], [0]
    for x in values:
        total.append(total[-1] + x)
        squares.append(squares[-1] + x * x)

    def spread(lo: int, hi: int) -> Fraction:
        return squares[hi] - squares[lo] - Fraction((total[hi] - total[lo]) ** 2, hi - lo)

    best: dict[int, tuple[Fraction, int, tuple[int, ...]]] = {}
    for end in range(LEAST_MONTHS, n + 1):
        ways = [(spread(0, end), 0, ())]
        for cut in range(LEAST_MONTHS, end - LEAST_MONTHS + 1):
            loss, count, cuts = best[cut]
            ways.append((loss + spread(cut, end) + penalty, count + 1, (*cuts, cut)))
        best[end] = min(ways)
    return best[n][2]


def income_level_shifts(donations: DataFrame, campaigns: DataFrame, as_of) -> DataFrame:
    """The levels of each campaign's monthly income, from its first gift to the last full month up to ``as_of``.

    Gifts are summed by campaign and month first; one task then sees one campaign's months at a time.
    """
    day = as_date(as_of)
    end = F.when(day == F.last_day(day), day).otherwise(F.last_day(F.add_months(day, -1)))
    gifts = current_gifts(donations).where(F.col("campaign").isNotNull() & (F.col("donation_date") <= end))
    month = F.trunc("donation_date", "month").alias("month")
    monthly = gifts.groupBy("campaign", month).agg(F.sum("amount").alias("income"))
    named = with_campaign_names(monthly, campaigns, source=donations).where(F.col("campaign").isNotNull())
    pence = (F.coalesce(F.sum("income"), F.lit(0)) * 100).cast("decimal(38,0)").cast("string").alias("pence")
    series = named.groupBy("campaign", "month").agg(pence).withColumn("end", F.trunc(end, "month"))

    def levels(rows: pd.DataFrame) -> pd.DataFrame:
        income = {(m.year, m.month): int(p) for m, p in zip(rows["month"], rows["pence"], strict=True)}
        months = pd.date_range(min(rows["month"]), rows["end"].iloc[0], freq="MS")
        values = [income.get((m.year, m.month), 0) for m in months]
        out, before = [], None
        for lo, hi in spans(best_cuts(values), len(values)):
            mean = sum(values[lo:hi]) / (hi - lo) / 100
            out.append((rows["campaign"].iloc[0], months[lo].date(), months[hi - 1].date(), mean, None if before is None else mean - before))
            before = mean
        return pd.DataFrame(out, columns=["campaign", "from_month", "to_month", "monthly_income", "change"]).astype({"change": "float64"})

    return series.groupBy("campaign").applyInPandas(levels, LEVELS)


def spans(cuts: tuple[int, ...], n: int) -> Iterator[tuple[int, int]]:
    yield from zip((0, *cuts), (*cuts, n), strict=True)
