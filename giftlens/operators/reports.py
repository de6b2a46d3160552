"""Headline report tables: KPIs with display labels, the segment
distribution and the closing findings summary. Each is a one-row or
few-row DataFrame built from the operators of the other modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from giftlens.functions import labels, rules
from giftlens.functions.numeric import round_half_even_ratio
from giftlens.operators.campaigns import top_campaign
from giftlens.operators.donors import DONOR_STATS_CTE, donor_stats
from giftlens.operators.gifts import GIFTS_CTE, SUPPORTERS_CTE, current_gifts, report_gifts
from giftlens.operators.income import top_channel
from giftlens.operators.quality import combine_one_row


def _money_totals(donations: DataFrame) -> DataFrame:
    gifts = current_gifts(donations)
    return gifts.agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(DecimalType(20, 2)).alias("total_income"),
        rules.gift_aid_value(F.coalesce(F.sum(F.when(F.col("gift_aid"), F.col("amount"))), F.lit(0)))
        .cast(DecimalType(24, 4))
        .alias("total_gift_aid"),
    )


def headline_kpis(donors: DataFrame, donations: DataFrame, as_of, totals: DataFrame | None = None) -> DataFrame:
    """Total income (orphans included), Gift Aid value and the number of
    supporters not lapsed in the report segments, with display labels such
    as £3.05M, £478K and 3,431. ``totals``: the ``gift_totals`` of the gifts, if
    they are at hand."""
    donations = report_gifts(donations)
    stats = donor_stats(donors, donations if totals is None else totals, as_of)
    active = stats.agg(F.count_if(F.col("segment") != "Lapsed").cast(LongType()).alias("active_donors"))
    row = combine_one_row(_money_totals(donations), active)
    return row.select(
        "total_income",
        "total_gift_aid",
        "active_donors",
        labels.money_millions(F.col("total_income")).alias("income_label"),
        labels.money_thousands(F.col("total_gift_aid")).alias("gift_aid_label"),
        labels.count_label(F.col("active_donors")).alias("donors_label"),
    )


_MONEY_TOTALS_CTE = """
money AS (
    SELECT coalesce(sum(amount), 0)::DECIMAL(20,2) AS total_income,
           (0.25 * coalesce(sum(amount) FILTER (WHERE gift_aid), 0))::DECIMAL(24,4) AS total_gift_aid
    FROM gifts)"""

HEADLINE_KPIS_SQL = f"""
WITH {GIFTS_CTE}, {DONOR_STATS_CTE}, {_MONEY_TOTALS_CTE},
act AS (SELECT count(*) FILTER (WHERE segment <> 'Lapsed')::BIGINT AS active_donors FROM donor_stats)
SELECT total_income, total_gift_aid, active_donors,
       '£' || printf('%.2f', round_even(total_income::DECIMAL(38,10) / 1000000, 2)) || 'M' AS income_label,
       '£' || printf('%.0f', round_even(total_gift_aid::DECIMAL(38,10) / 1000, 0)) || 'K' AS gift_aid_label,
       format('{{:,}}', active_donors) AS donors_label
FROM money, act
"""


def segment_distribution(donors: DataFrame, donations: DataFrame, as_of) -> DataFrame:
    """Supporters per report segment with whole-number shares (half to even)
    and the total on every row."""
    counts = donor_stats(donors, donations, as_of).groupBy("segment").agg(F.count(F.lit(1)).alias("donors"))
    # At most four segment rows: a window over all of them is one small task.
    total = F.sum("donors").over(Window.partitionBy())
    return counts.select(
        "segment",
        F.col("donors").cast(LongType()),
        round_half_even_ratio(F.col("donors") * 100, total).cast(LongType()).alias("pct"),
        total.cast(LongType()).alias("total_donors"),
    )


SEGMENT_DISTRIBUTION_SQL = f"""
WITH {GIFTS_CTE}, {DONOR_STATS_CTE},
c AS (SELECT segment, count(*)::BIGINT AS donors FROM donor_stats GROUP BY segment),
t AS (SELECT *, sum(donors) OVER ()::BIGINT AS total_donors FROM c)
SELECT segment, donors,
       (100 * donors // total_donors + CASE WHEN 2 * (100 * donors % total_donors) > total_donors
            OR (2 * (100 * donors % total_donors) = total_donors AND (100 * donors // total_donors) % 2 = 1)
            THEN 1 ELSE 0 END)::BIGINT AS pct,
       total_donors
FROM t
"""


def findings_summary(donors: DataFrame, donations: DataFrame, as_of) -> DataFrame:
    """The closing summary in one row: income, Gift Aid, the top campaign,
    major and lapsed supporters in the report segments, the top channel."""
    donations = report_gifts(donations)
    stats = donor_stats(donors, donations, as_of)
    segments = stats.agg(
        F.count_if(F.col("segment") == "Major Donor").cast(LongType()).alias("major_donors"),
        F.count_if(F.col("segment") == "Lapsed").cast(LongType()).alias("lapsed_donors"),
    )
    row = combine_one_row(
        _money_totals(donations),
        top_campaign(donations).select(F.col("campaign").alias("top_campaign")),
        segments,
        top_channel(donors, donations).select(F.col("acquisition_channel").alias("top_channel")),
    )
    return row.select("total_income", "total_gift_aid", "top_campaign", "major_donors", "lapsed_donors", "top_channel")


FINDINGS_SUMMARY_SQL = f"""
WITH {GIFTS_CTE}, {SUPPORTERS_CTE}, {DONOR_STATS_CTE}, {_MONEY_TOTALS_CTE}
SELECT total_income, total_gift_aid,
       (SELECT campaign FROM gifts WHERE campaign IS NOT NULL GROUP BY campaign
        ORDER BY coalesce(sum(amount), 0) DESC, campaign ASC LIMIT 1) AS top_campaign,
       (SELECT count(*) FROM donor_stats WHERE segment = 'Major Donor')::BIGINT AS major_donors,
       (SELECT count(*) FROM donor_stats WHERE segment = 'Lapsed')::BIGINT AS lapsed_donors,
       (SELECT acquisition_channel FROM (
        SELECT s.acquisition_channel, coalesce(sum(g.amount), 0) AS income
        FROM gifts g JOIN supporters s ON g.donor_id = s.donor_id WHERE s.acquisition_channel IS NOT NULL
        GROUP BY 1 ORDER BY income DESC, acquisition_channel ASC LIMIT 1)) AS top_channel
FROM money
"""
