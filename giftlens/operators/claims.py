"""The ledger of monthly Gift Aid claims, and gifts on which a claim was missed.

A claim is made at the start of each month from the gift rows loaded by then.
Gifts are corrected and sent again later, so a claim also takes back, or adds,
what earlier claims got wrong.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from giftlens.functions import rules
from giftlens.operators.breakdowns import individual_ids, sql_is_individual
from giftlens.operators.donors import as_date
from giftlens.operators.gifts import GIFTS_CTE, SUPPORTERS_CTE, current_gifts
from giftlens.operators.scale import stored

VALUE = DecimalType(14, 4)


def _next_month(day: Column) -> Column:
    """The first month start after ``day``."""
    return F.add_months(F.trunc(day, "month"), 1)


def gift_aid_claim_ledger(
    donors: DataFrame, donations: DataFrame, last_claim, rate: Decimal = rules.GIFT_AID_RATE
) -> DataFrame:
    """One row per gift and claim, up to ``last_claim``, that changes what was
    claimed on the gift: the value before, the value now and the change.

    A claim sees the latest row of a gift loaded before it. The gift counts if
    that row is declared for Gift Aid, above zero, dated before the claim and
    given by an individual. So a row matters from the first claim after it was
    loaded, and a gift dated later than that counts from its own next month on:
    two possible changes per row, and no row per month.
    """
    last = as_date(last_claim)
    people = individual_ids(donors).withColumn("_individual", F.lit(True))
    rows = donations.join(people, "donor_id", "left").select(
        "donation_id",
        "recorded_at",
        _next_month(F.to_date("recorded_at")).alias("claim_date"),
        F.when(
            F.col("_individual") & F.col("gift_aid") & (F.col("amount") > 0),
            F.struct(
                (F.col("amount") * F.lit(rate)).cast(VALUE).alias("value"),
                _next_month(F.col("donation_date")).alias("counts_from"),
            ),
        ).alias("claim"),
    )
    # Rows of one gift meet once; grouping and both windows then stay in place.
    seen = (
        rows.where(F.col("claim_date") <= last)
        .repartition("donation_id")
        .groupBy("donation_id", "claim_date")
        .agg(F.max_by("claim", "recorded_at").alias("claim"))
    )
    by_claim = Window.partitionBy("donation_id").orderBy("claim_date")
    starts = F.col("claim.counts_from")
    nothing = F.lit(0).cast(VALUE)
    at_once = F.when(starts <= F.col("claim_date"), F.col("claim.value")).otherwise(nothing)
    later = (starts > F.col("claim_date")) & (starts <= last) & F.coalesce(starts < F.col("_replaced"), F.lit(True))
    values = seen.withColumn("_replaced", F.lead("claim_date").over(by_claim)).select(
        "donation_id",
        F.inline(
            F.array_compact(
                F.array(
                    F.struct(F.col("claim_date"), at_once.alias("value_now")),
                    F.when(later, F.struct(starts.alias("claim_date"), F.col("claim.value").alias("value_now"))),
                )
            )
        ),
    )
    before = F.coalesce(F.lag("value_now").over(by_claim), nothing)
    return (
        values.withColumn("value_before", before)
        .where(F.col("value_now") != F.col("value_before"))
        .select(
            "donation_id",
            "claim_date",
            "value_before",
            "value_now",
            (F.col("value_now") - F.col("value_before")).cast(DecimalType(15, 4)).alias("change"),
        )
    )


def further_claims(ledger: DataFrame, claimed: DataFrame, first_claim) -> DataFrame:
    """The rows to add to the stored ledger ``claimed`` for claims from ``first_claim`` on.

    ``ledger`` is worked out afresh from today's records. They can differ from those that
    earlier claims saw, as when a supporter turns out to be a company. The first
    new claim then takes back, or adds, the difference, so a gift's changes always sum
    to its value.
    """
    first = as_date(first_claim)
    nothing = F.lit(0).cast(VALUE)
    known = ledger.select(
        "donation_id", F.greatest("claim_date", first).alias("claim_date"), F.col("claim_date").alias("since"), "value_now", F.lit(None).cast(VALUE).alias("sum")
    )
    sums = claimed.groupBy("donation_id").agg(F.sum("change").cast(VALUE).alias("sum"))
    # Dated before every claim: a gift's value is 0 only if the fresh ledger has nothing on it by then.
    before_all = F.lit("0001-01-01").cast("date")
    sums = sums.select("donation_id", first.alias("claim_date"), before_all.alias("since"), nothing.alias("value_now"), "sum")
    values = known.unionByName(sums).groupBy("donation_id", "claim_date").agg(F.max_by("value_now", "since").alias("value_now"), F.max("sum").alias("sum"))
    by_claim = Window.partitionBy("donation_id").orderBy("claim_date")
    return (
        values.withColumn("value_before", F.coalesce(F.lag("value_now").over(by_claim), "sum", nothing))
        .where(F.col("value_now") != F.col("value_before"))
        .select("donation_id", "claim_date", "value_before", "value_now", (F.col("value_now") - F.col("value_before")).cast(DecimalType(15, 4)).alias("change"))
    )


GIFT_AID_CLAIM_LEDGER_SQL = f"""
WITH {SUPPORTERS_CTE},
claims AS (SELECT unnest(generate_series(date_trunc('month', (SELECT min(recorded_at) FROM donations)),
                                         TIMESTAMP '$last_claim', INTERVAL 1 MONTH)) AS c),
seen AS (SELECT DISTINCT ON (d.donation_id, c) d.*, c FROM donations d JOIN claims ON d.recorded_at < c
         ORDER BY d.donation_id, c, d.recorded_at DESC),
worth AS (SELECT donation_id, c::DATE AS claim_date,
                 CASE WHEN gift_aid AND amount > 0 AND donation_date < c AND donor_id IN
                           (SELECT donor_id FROM supporters WHERE {sql_is_individual("donor_type")})
                      THEN 0.25 * amount ELSE 0 END::DECIMAL(14,4) AS value_now FROM seen),
steps AS (SELECT *, coalesce(lag(value_now) OVER (PARTITION BY donation_id ORDER BY claim_date), 0)::DECIMAL(14,4)
                    AS value_before FROM worth)
SELECT donation_id, claim_date, value_before, value_now, (value_now - value_before)::DECIMAL(15,4) AS change
FROM steps WHERE value_now <> value_before
"""


def missed_gift_aid(donors: DataFrame, donations: DataFrame, as_of, years: int = 4, min_share: float = 0.5) -> DataFrame:
    """Gifts without a Gift Aid declaration from individuals who usually make one, with
    what could be reclaimed and the day until which it can.

    Usual means on ``min_share`` or more of the gifts where the supporter's answer is known.
    Gifts are those above zero in the ``years`` up to ``as_of``. Runs a Spark job when called.
    """
    end = as_date(as_of)
    gifts = current_gifts(donations)
    answers = gifts.where(F.col("gift_aid").isNotNull()).groupBy("donor_id").agg(F.avg(F.col("gift_aid").cast("int")).alias("share"))
    usual = answers.where(F.col("share") >= min_share).join(individual_ids(donors), "donor_id", "left_semi").select("donor_id")
    missed = gifts.where(
        ~F.coalesce("gift_aid", F.lit(False)) & (F.col("amount") > 0) & (F.col("donation_date") <= end) & (F.col("donation_date") > F.add_months(end, -12 * years))
    )
    # Stored, so that Spark can split the gifts of a supporter who has very many when they are joined.
    return missed.join(stored(usual), "donor_id", "left_semi").select(
        "donation_id",
        "donor_id",
        "donation_date",
        "amount",
        rules.gift_aid_value(F.col("amount")).cast("decimal(14,4)").alias("gift_aid_value"),
        F.add_months("donation_date", 12 * years).alias("claim_by"),
    )


MISSED_GIFT_AID_SQL = f"""
WITH {GIFTS_CTE}, {SUPPORTERS_CTE},
usual AS (SELECT donor_id FROM gifts WHERE gift_aid IS NOT NULL GROUP BY 1 HAVING avg(gift_aid::INTEGER) >= 0.5)
SELECT donation_id, donor_id, donation_date, amount, (0.25 * amount)::DECIMAL(14,4) AS gift_aid_value,
       (donation_date + INTERVAL 4 YEAR)::DATE AS claim_by
FROM gifts WHERE gift_aid IS NOT TRUE AND amount > 0 AND donation_date <= DATE '$as_of'
  AND donation_date > DATE '$as_of' - INTERVAL 4 YEAR AND donor_id IN (SELECT donor_id FROM usual)
  AND donor_id IN (SELECT donor_id FROM supporters WHERE {sql_is_individual("donor_type")})
"""
