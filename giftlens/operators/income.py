"""Income over time and by acquisition channel.

Windows in this module run over aggregated rows only (one per month or per
channel), whose number is bounded by the calendar or the code list, never by
the number of gifts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType

from giftlens.operators.donors import gift_totals
from giftlens.operators.gifts import GIFTS_CTE, SUPPORTERS_CTE, current_gifts, supporters


def donation_calendar(donations: DataFrame) -> DataFrame:
    """Each gift with its month (first day) and calendar year."""
    return current_gifts(donations).withColumns(
        {
            "month": F.trunc("donation_date", "month"),
            "year": F.year("donation_date").cast(IntegerType()),
        }
    )


DONATION_CALENDAR_SQL = f"""
WITH {GIFTS_CTE}
SELECT *, date_trunc('month', donation_date)::DATE AS month, year(donation_date)::INTEGER AS year FROM gifts
"""


def monthly_income(donations: DataFrame, window: int = 3) -> DataFrame:
    """Income and Gift Aid gift count per calendar month with gifts (empty
    months are not filled), and the mean income of the month and the
    ``window - 1`` preceding rows, at four decimals half to even."""
    months = (
        current_gifts(donations)
        .where(F.col("donation_date").isNotNull())
        .groupBy(F.trunc("donation_date", "month").alias("month"))
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast(DecimalType(20, 2)).alias("income"),
            F.count_if(F.col("gift_aid")).cast(LongType()).alias("gift_aid"),
        )
    )
    # One row per month: a single ordered window over at most a few hundred rows.
    trailing = Window.orderBy("month").rowsBetween(-(window - 1), 0)
    full = F.count(F.lit(1)).over(trailing) == window
    mean = F.sum("income").over(trailing) / F.lit(window)
    return months.select(
        "month",
        "income",
        "gift_aid",
        F.date_format("month", "yyyy-MM").alias("month_str"),
        F.when(full, F.bround(mean, 4)).cast(DoubleType()).alias("ma3"),
    )


MONTHLY_INCOME_SQL = f"""
WITH {GIFTS_CTE},
m AS (
    SELECT date_trunc('month', donation_date)::DATE AS month, coalesce(sum(amount), 0)::DECIMAL(20,2) AS income,
           count(*) FILTER (WHERE gift_aid)::BIGINT AS gift_aid
    FROM gifts WHERE donation_date IS NOT NULL GROUP BY 1),
w AS (
    SELECT *, count(*) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n,
           sum(income) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s
    FROM m)
SELECT month, income, gift_aid, strftime(month, '%Y-%m') AS month_str,
       CASE WHEN n = 3 THEN round_even((s::DECIMAL(38,10)) / 3, 4)::DOUBLE END AS ma3
FROM w
"""


def income_by_channel(donors: DataFrame, donations: DataFrame) -> DataFrame:
    """Income per non-NULL acquisition channel of the giving supporter."""
    per_donor = gift_totals(current_gifts(donations)).select("donor_id", F.coalesce("total", F.lit(0)).alias("income"))
    people = supporters(donors).select("donor_id", "acquisition_channel")
    return (
        per_donor.join(people, "donor_id", "inner")
        .where(F.col("acquisition_channel").isNotNull())
        .groupBy("acquisition_channel")
        .agg(F.sum("income").cast(DecimalType(20, 2)).alias("income"))
    )


def channel_income(donors: DataFrame, donations: DataFrame) -> DataFrame:
    """Income by the supporter's acquisition channel (as keyed), in pounds,
    thousands and share of the total over all channels. Orphan gifts drop."""
    by_channel = income_by_channel(donors, donations)
    everything = Window.partitionBy()
    total = F.sum("income").over(everything)
    return by_channel.select(
        "acquisition_channel",
        "income",
        (F.col("income") / F.lit(Decimal("1000"))).cast(DoubleType()).alias("income_k"),
        F.when(total != 0, F.col("income") * F.lit(100) / total).cast(DoubleType()).alias("income_pct"),
    )


CHANNEL_INCOME_SQL = f"""
WITH {GIFTS_CTE}, {SUPPORTERS_CTE},
c AS (
    SELECT s.acquisition_channel, coalesce(sum(g.amount), 0)::DECIMAL(20,2) AS income
    FROM gifts g JOIN supporters s ON g.donor_id = s.donor_id
    WHERE s.acquisition_channel IS NOT NULL GROUP BY 1)
SELECT acquisition_channel, income, (income / 1000)::DOUBLE AS income_k,
       CASE WHEN sum(income) OVER () <> 0 THEN (income * 100 / sum(income) OVER ())::DOUBLE END AS income_pct
FROM c
"""


def top_channel(donors: DataFrame, donations: DataFrame) -> DataFrame:
    """The acquisition channel with the most income (ties to the smallest
    name); no row when no gift has a channel."""
    return (
        income_by_channel(donors, donations)
        .orderBy(F.col("income").desc(), F.col("acquisition_channel").asc())
        .limit(1)
    )


TOP_CHANNEL_SQL = f"""
WITH {GIFTS_CTE}, {SUPPORTERS_CTE}
SELECT s.acquisition_channel, coalesce(sum(g.amount), 0)::DECIMAL(20,2) AS income
FROM gifts g JOIN supporters s ON g.donor_id = s.donor_id
WHERE s.acquisition_channel IS NOT NULL GROUP BY 1 ORDER BY income DESC, acquisition_channel ASC LIMIT 1
"""
