"""Who an appeal may be sent to, and what the supporters that campaigns
recruited went on to give."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType

from giftlens.functions import rules
from giftlens.functions.text import sql_clean
from giftlens.operators.campaign_runs import with_campaign_names
from giftlens.operators.changes import DONOR_CHANGE_APPLY_SQL, donor_change_apply
from giftlens.operators.donors import RETENTION_REVIEW_DAYS, as_date, gift_totals
from giftlens.operators.gifts import GIFTS_CTE, current_gifts

CONTACT = "contact"


def outreach_list(donors: DataFrame, donor_updates: DataFrame, donations: DataFrame, as_of) -> DataFrame:
    """Each supporter left after all changes and erasures, with the segment to
    address (NULL without gifts) and one decision: 'missing consent',
    'refused consent', 'suppression review' (latest gift over three years
    old) or 'contact'."""
    people = donor_change_apply(donors, donor_updates).select("donor_id", "donor_type", "is_active")
    recency = F.datediff(as_date(as_of), F.col("last_gift"))
    decision = (
        F.when(F.col("is_active").isNull(), F.lit("missing consent"))
        .when(~F.col("is_active"), F.lit("refused consent"))
        .when(recency > RETENTION_REVIEW_DAYS, F.lit("suppression review"))
        .otherwise(F.lit(CONTACT))
    )
    segment = F.when(F.col("gifts").isNotNull(), rules.rfm_segment(F.col("total"), recency, F.col("gifts")))
    return people.join(gift_totals(current_gifts(donations)), "donor_id", "left").select(
        "donor_id", "donor_type", segment.alias("segment"), decision.alias("decision")
    )


OUTREACH_LIST_SQL = f"""
WITH {GIFTS_CTE}, people AS ({DONOR_CHANGE_APPLY_SQL}),
t AS (SELECT donor_id, DATE '$as_of' - max(donation_date) AS recency, count(*) AS n, sum(amount) AS total
      FROM gifts GROUP BY 1)
SELECT p.donor_id, p.donor_type,
       CASE WHEN t.n IS NULL THEN NULL WHEN recency IS NULL OR recency > 365 THEN 'Lapsed'
            WHEN total >= 5000 AND n >= 3 THEN 'Major Donor' WHEN total >= 1000 THEN 'Mid-Level'
            ELSE 'Regular' END AS segment,
       CASE WHEN is_active IS NULL THEN 'missing consent' WHEN NOT is_active THEN 'refused consent'
            WHEN recency > 1095 THEN 'suppression review' ELSE 'contact' END AS decision
FROM people p LEFT JOIN t ON t.donor_id = p.donor_id
"""


def recruitment_value(donations: DataFrame, campaigns: DataFrame, as_of) -> DataFrame:
    """Per campaign and year since recruitment: supporter ids recruited whose
    year has ended by ``as_of``, those who gave in it, their income and the
    income per recruit. A supporter's earliest gift (ties: smallest id) is the
    recruiting one.

    Gifts are summed per supporter and day first, so a supporter has one row
    per calendar day at most. Campaign texts are cleaned on the summed rows.
    """
    end = F.date_add(as_date(as_of), 1)
    daily = (
        current_gifts(donations)
        .where(F.col("donor_id").isNotNull() & (F.col("donation_date") <= as_date(as_of)))
        .groupBy("donor_id", "donation_date")
        .agg(F.sum("amount").alias("income"), F.min(F.struct("donation_id", "campaign")).alias("first"))
    )
    recruited = F.min(F.struct("donation_date", "first")).over(Window.partitionBy("donor_id"))

    def whole_years(until):
        years = F.year(until) - F.year("_day")
        return F.when(F.add_months("_day", years * 12) > until, years - 1).otherwise(years)

    yearly = (
        daily.withColumn("_recruited", recruited)
        .withColumns({"_day": F.col("_recruited.donation_date"), "campaign": F.col("_recruited.first.campaign")})
        .withColumns({"_year": whole_years(F.col("donation_date")) + 1, "_ended": whole_years(end)})
        .where(F.col("_year") <= F.col("_ended"))
        .groupBy("donor_id", "campaign", "_ended", "_year")
        .agg(F.sum("income").alias("income"))
    )
    # The first year holds the recruiting gift, so its row stands for the recruit in every year that ended.
    first = F.col("_year") == 1
    own = F.col("_year") == F.col("year_number")
    counted = yearly.withColumn(
        "year_number", F.explode(F.when(first, F.sequence(F.lit(1), F.col("_ended"))).otherwise(F.array("_year")))
    )
    by_text = counted.groupBy("campaign", "year_number").agg(
        F.count_if(first).alias("recruits"),
        F.count_if(own).alias("givers"),
        F.sum(F.when(own, F.col("income"))).alias("income"),
    )
    sums = with_campaign_names(by_text, campaigns, source=donations).groupBy("campaign", "year_number").agg(
        F.sum("recruits").cast(LongType()).alias("recruits"),
        F.sum("givers").cast(LongType()).alias("givers"),
        F.coalesce(F.sum("income"), F.lit(0)).cast(DecimalType(20, 2)).alias("income"),
    )
    return sums.select(
        "campaign",
        F.col("year_number").cast(IntegerType()),
        "recruits",
        "givers",
        "income",
        (F.col("income").cast(DoubleType()) / F.col("recruits")).alias("income_per_recruit"),
    )


# Year n of a supporter runs from n - 1 to n years after the recruiting gift.
RECRUITMENT_VALUE_SQL = f"""
WITH {GIFTS_CTE},
names AS (SELECT lower(campaign_name) AS k, min(campaign_name) AS spelling FROM campaigns GROUP BY 1),
g AS (SELECT * FROM gifts WHERE donor_id IS NOT NULL AND donation_date <= DATE '$as_of'),
r AS (SELECT DISTINCT ON (donor_id) donor_id, donation_date AS day, campaign FROM g
      ORDER BY donor_id, donation_date, donation_id),
y AS (SELECT donor_id, coalesce(spelling, {sql_clean("campaign")}) AS campaign, n AS year_number,
             (day + to_years(n - 1))::DATE AS a, (day + to_years(n))::DATE AS b
      FROM r LEFT JOIN names ON k = lower({sql_clean("campaign")}), (SELECT unnest(range(1, 30))::INTEGER AS n)
      WHERE (day + to_years(n))::DATE - 1 <= DATE '$as_of'),
t AS (SELECT y.donor_id, y.campaign, year_number, count(g.donation_id) AS gifts, sum(amount) AS income
      FROM y LEFT JOIN g ON g.donor_id = y.donor_id AND donation_date >= a AND donation_date < b GROUP BY ALL)
SELECT campaign, year_number, count(*)::BIGINT AS recruits, count(*) FILTER (WHERE gifts > 0)::BIGINT AS givers,
       coalesce(sum(income), 0)::DECIMAL(20,2) AS income, coalesce(sum(income), 0)::DOUBLE / count(*) AS income_per_recruit
FROM t GROUP BY 1, 2
"""
