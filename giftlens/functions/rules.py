"""Business rules of the fundraising reports, as column expressions.

Each rule is first-match-wins, like a searched CASE. A NULL in a test fails
that test, so it falls through to the next branch.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gift Aid: the charity reclaims 25p of basic-rate tax per £1 of an eligible gift.
GIFT_AID_RATE = Decimal("0.25")

# RFM thresholds: lifetime value for a major and a mid-level donor, the
# recency window in days, and the minimum gifts for a major donor.
MAJOR_DONOR_VALUE = Decimal("5000")
MID_LEVEL_VALUE = Decimal("1000")
RECENT_DAYS = 365
MAJOR_DONOR_GIFTS = 3

# Share of target at which a campaign is on track.
ON_TRACK_SHARE = Decimal("0.85")


def gift_aid_value(amount: Column, rate: Decimal = GIFT_AID_RATE) -> Column:
    """Gift Aid reclaimable on ``amount``, at four decimal places."""
    return amount * F.lit(rate)


def lifecycle_status(last_gift: Column, as_of: Column) -> Column:
    """'Active' within 12 calendar months of ``as_of``, 'Lapsed (1-2yr)' within
    24, else 'Lapsed (2yr+)' (a NULL date included)."""
    return (
        F.when(last_gift >= F.add_months(as_of, -12), F.lit("Active"))
        .when(last_gift >= F.add_months(as_of, -24), F.lit("Lapsed (1-2yr)"))
        .otherwise(F.lit("Lapsed (2yr+)"))
    )


def _major(value: Column, recency: Column, frequency: Column) -> Column:
    return (
        (value >= F.lit(MAJOR_DONOR_VALUE))
        & (recency <= F.lit(RECENT_DAYS))
        & (frequency >= F.lit(MAJOR_DONOR_GIFTS))
    )


def _mid(value: Column, recency: Column) -> Column:
    return (value >= F.lit(MID_LEVEL_VALUE)) & (recency <= F.lit(RECENT_DAYS))


def rfm_segment(value: Column, recency: Column, frequency: Column) -> Column:
    """Segment of the SQL report: an unknown recency ends up 'Lapsed'."""
    return (
        F.when(_major(value, recency, frequency), F.lit("Major Donor"))
        .when(_mid(value, recency), F.lit("Mid-Level"))
        .when(recency <= F.lit(RECENT_DAYS), F.lit("Regular"))
        .otherwise(F.lit("Lapsed"))
    )


def report_segment(value: Column, recency: Column, frequency: Column) -> Column:
    """Segment of the dashboard report: only a known recency over the window
    is 'Lapsed', so an unknown recency stays 'Regular'."""
    return (
        F.when(_major(value, recency, frequency), F.lit("Major Donor"))
        .when(_mid(value, recency), F.lit("Mid-Level"))
        .when(recency > F.lit(RECENT_DAYS), F.lit("Lapsed"))
        .otherwise(F.lit("Regular"))
    )


def target_status(gross: Column, target: Column) -> Column:
    """'Exceeded', 'On Track' (85% or more) or 'Below Target'; no target or
    no income is below target. Gift Aid never counts towards the target."""
    return (
        F.when(gross >= target, F.lit("Exceeded"))
        .when(gross >= target * F.lit(ON_TRACK_SHARE), F.lit("On Track"))
        .otherwise(F.lit("Below Target"))
    )


def rag_rating(pct_target: Column, gross: Column, target: Column) -> Column:
    """Red/amber/green on the rounded share of target; a zero target with
    positive income is green."""
    return (
        F.when(pct_target >= F.lit(100), F.lit("GREEN"))
        .when(pct_target >= F.lit(85), F.lit("AMBER"))
        .when((target == F.lit(0)) & (gross > F.lit(0)), F.lit("GREEN"))
        .otherwise(F.lit("RED"))
    )
