"""Campaign runs and campaign-level insight.

A campaign name can have several runs (e.g. a winter appeal each year), and
gift rows carry the name as typed. Matching a gift to a run cleans the name
and uses the run dates. Cleaning touches only the distinct campaign texts,
never every gift; the run table, a few rows per campaign, is broadcast.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from giftlens.functions import rules
from giftlens.functions.numeric import decimal_percent, sql_money_percent
from giftlens.functions.text import match_key, sql_clean
from giftlens.operators.donors import as_date
from giftlens.operators.gifts import GIFTS_CTE, current_gifts
from giftlens.operators.texts import with_clean_texts

def sql_match_key(column: str) -> str:
    """DuckDB spelling of ``match_key``."""
    return f"lower({sql_clean(column)})"


def _runs_by_campaign_text(gifts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """For each distinct campaign text on gifts, the runs whose cleaned name
    matches, as an array ordered by start date and id, latest first."""
    texts = gifts.select("campaign").where(F.col("campaign").isNotNull()).distinct()
    keyed = texts.withColumn("_key", match_key("campaign"))
    runs = campaigns.select(
        match_key("campaign_name").alias("_key"),
        F.struct(
            F.col("start_date"), F.col("campaign_id"), F.col("end_date")
        ).alias("run"),
    )
    matched = keyed.join(runs, "_key", "inner")
    return matched.groupBy("campaign").agg(
        F.reverse(F.array_sort(F.collect_list("run"))).alias("_runs")
    )


def with_campaign_run(gifts: DataFrame, campaigns: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """``gifts`` with ``campaign_id``, the run whose cleaned name equals the
    gift's cleaned campaign and whose dates contain the gift date (an open end
    never closes); the latest start wins, then the largest id. NULL when none
    matches. ``source``: a table that holds all campaign texts of ``gifts`` and
    is cheaper to read."""
    inside = F.filter(
        "_runs",
        lambda r: (r["start_date"] <= F.col("donation_date"))
        & (F.coalesce(r["end_date"], F.col("donation_date")) >= F.col("donation_date")),
    )
    joined = gifts.join(_runs_by_campaign_text(gifts if source is None else source, campaigns), "campaign", "left")
    return joined.withColumn("campaign_id", F.get(inside, 0)["campaign_id"]).drop("_runs")


def with_campaign_names(df: DataFrame, campaigns: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """``df`` with ``campaign`` cleaned, and spelled as in the campaign table
    where a campaign has that name ignoring case. ``source``: see ``with_clean_texts``."""
    spelled = campaigns.groupBy(F.lower("campaign_name").alias("_name_key")).agg(
        F.min("campaign_name").alias("_spelling")
    )
    cleaned = with_clean_texts(df, "campaign", source=source)
    named = cleaned.join(spelled, F.lower(cleaned["campaign"]) == spelled["_name_key"], "left")
    return named.withColumn("campaign", F.coalesce("_spelling", "campaign")).drop("_name_key", "_spelling")


def gift_campaign_run(donations: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each current gift with the campaign run it belongs to."""
    gifts = current_gifts(donations).select("donation_id", "campaign", "donation_date")
    return with_campaign_run(gifts, campaigns).select("donation_id", "campaign", "campaign_id")


GIFT_CAMPAIGN_RUN_CTE = f"""
gcr AS (
    SELECT g.donation_id, g.campaign, (
        SELECT c.campaign_id FROM campaigns c
        WHERE {sql_match_key("c.campaign_name")} = {sql_match_key("g.campaign")}
          AND g.donation_date >= c.start_date AND (c.end_date IS NULL OR g.donation_date <= c.end_date)
        ORDER BY c.start_date DESC, c.campaign_id DESC LIMIT 1) AS campaign_id
    FROM gifts g)"""

GIFT_CAMPAIGN_RUN_SQL = f"""
WITH {GIFTS_CTE}, {GIFT_CAMPAIGN_RUN_CTE}
SELECT * FROM gcr
"""


def campaign_run_performance(donations: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign run: gifts attributed to it by name and dates, their
    gross and Gift Aid value, against its target with a status."""
    gifts = current_gifts(donations).select("donation_id", "campaign", "donation_date", "amount", "gift_aid")
    attributed = with_campaign_run(gifts, campaigns).where(F.col("campaign_id").isNotNull())
    per_run = attributed.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("gifts"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("gross"),
        F.coalesce(F.sum(F.when(F.col("gift_aid"), F.col("amount"))), F.lit(0)).alias("aided"),
    )
    out = campaigns.join(per_run, "campaign_id", "left")
    gross = F.coalesce(F.col("gross"), F.lit(0)).cast(DecimalType(20, 2))
    target = F.col("target_amount")
    return out.select(
        "campaign_id",
        "campaign_name",
        F.coalesce(F.col("gifts"), F.lit(0)).cast(LongType()).alias("gifts"),
        gross.alias("gross"),
        rules.gift_aid_value(F.coalesce(F.col("aided"), F.lit(0))).cast(DecimalType(24, 4)).alias("gift_aid_value"),
        target.cast(DecimalType(14, 2)).alias("target_amount"),
        decimal_percent(gross, target, 1, half_even=False).alias("pct_target"),
        rules.target_status(gross, target).alias("status"),
    )


CAMPAIGN_RUN_PERFORMANCE_SQL = f"""
WITH {GIFTS_CTE}, {GIFT_CAMPAIGN_RUN_CTE},
a AS (SELECT gcr.campaign_id, count(*) AS gifts, coalesce(sum(g.amount), 0) AS gross,
             coalesce(sum(g.amount) FILTER (WHERE g.gift_aid), 0) AS aided
      FROM gcr JOIN gifts g USING (donation_id) WHERE gcr.campaign_id IS NOT NULL GROUP BY 1)
SELECT c.campaign_id, c.campaign_name, coalesce(a.gifts, 0)::BIGINT AS gifts,
       coalesce(a.gross, 0)::DECIMAL(20,2) AS gross, (0.25 * coalesce(a.aided, 0))::DECIMAL(24,4) AS gift_aid_value,
       c.target_amount, {sql_money_percent("coalesce(a.gross, 0)", "c.target_amount", 1, False)} AS pct_target,
       CASE WHEN coalesce(a.gross, 0) >= c.target_amount THEN 'Exceeded'
            WHEN coalesce(a.gross, 0) >= c.target_amount * 0.85 THEN 'On Track' ELSE 'Below Target' END AS status
FROM campaigns c LEFT JOIN a USING (campaign_id)
"""


def campaign_pacing(donations: DataFrame, campaigns: DataFrame, as_of) -> DataFrame:
    """Per campaign run: income so far (gifts with exactly the run's name,
    dated from its start to the earlier of its end and ``as_of``) against
    target, the share of the run's days elapsed, and their ratio."""
    when = as_date(as_of)
    upto = F.least(F.coalesce(F.col("end_date"), when), when)
    runs = campaigns.select("campaign_id", "campaign_name", "start_date", "end_date", "target_amount")
    daily = (
        current_gifts(donations)
        .where(F.col("campaign").isNotNull() & F.col("donation_date").isNotNull())
        .groupBy("campaign", "donation_date")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("gross"))
    )
    within = daily.join(
        F.broadcast(runs),
        (daily["campaign"] == runs["campaign_name"])
        & (daily["donation_date"] >= runs["start_date"])
        & (daily["donation_date"] <= F.least(F.coalesce(runs["end_date"], when), when)),
        "inner",
    )
    per_run = within.groupBy("campaign_id").agg(F.sum("gross").alias("gross_to_date"))
    out = runs.join(per_run, "campaign_id", "left")
    gross = F.coalesce(F.col("gross_to_date"), F.lit(0)).cast(DecimalType(20, 2))
    pct_target = F.when(F.col("target_amount") != 0, gross * 100 / F.col("target_amount")).cast(DoubleType())
    elapsed = F.datediff(upto, F.col("start_date")) + 1
    length = F.datediff(F.col("end_date"), F.col("start_date")) + 1
    pct_time = F.when(
        F.col("end_date").isNotNull() & (when >= F.col("start_date")) & (length != 0),
        F.least(F.greatest(elapsed * 100.0 / length, F.lit(0.0)), F.lit(100.0)),
    )
    return out.select(
        "campaign_id",
        "campaign_name",
        gross.alias("gross_to_date"),
        pct_target.alias("pct_target"),
        pct_time.cast(DoubleType()).alias("pct_time"),
        F.when(pct_time != 0, pct_target / pct_time).cast(DoubleType()).alias("pace"),
    )


CAMPAIGN_PACING_SQL = f"""
WITH {GIFTS_CTE},
r AS (SELECT *, least(coalesce(end_date, DATE '$as_of'), DATE '$as_of') AS upto FROM campaigns),
a AS (SELECT r.campaign_id, coalesce(sum(g.amount), 0) AS gross
      FROM r JOIN gifts g ON g.campaign = r.campaign_name AND g.donation_date >= r.start_date
                          AND g.donation_date <= r.upto GROUP BY 1),
b AS (SELECT r.campaign_id, r.campaign_name, coalesce(a.gross, 0)::DECIMAL(20,2) AS gross_to_date,
             CASE WHEN r.target_amount <> 0 THEN (coalesce(a.gross, 0) * 100 / r.target_amount)::DOUBLE END AS pct_target,
             CASE WHEN r.end_date IS NOT NULL AND DATE '$as_of' >= r.start_date AND r.end_date - r.start_date + 1 <> 0 THEN
                  least(greatest((r.upto - r.start_date + 1) * 100.0 / (r.end_date - r.start_date + 1), 0.0), 100.0)
             END::DOUBLE AS pct_time
      FROM r LEFT JOIN a USING (campaign_id))
SELECT *, CASE WHEN pct_time <> 0 THEN pct_target / pct_time END AS pace FROM b
"""


def campaign_daily_cumulative(donations: DataFrame) -> DataFrame:
    """Daily income and gifts per campaign value, with the running total of
    the campaign up to each day. The running window covers one campaign's
    gift days, at most one row per calendar day."""
    daily = (
        current_gifts(donations)
        .where(F.col("campaign").isNotNull() & F.col("donation_date").isNotNull())
        .groupBy("campaign", "donation_date")
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast(DecimalType(20, 2)).alias("daily_gross"),
            F.count(F.lit(1)).cast(LongType()).alias("gifts"),
        )
    )
    running = Window.partitionBy("campaign").orderBy("donation_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_gross", F.sum("daily_gross").over(running).cast(DecimalType(20, 2)))


CAMPAIGN_DAILY_CUMULATIVE_SQL = f"""
WITH {GIFTS_CTE},
d AS (SELECT campaign, donation_date, coalesce(sum(amount), 0)::DECIMAL(20,2) AS daily_gross, count(*)::BIGINT AS gifts
      FROM gifts WHERE campaign IS NOT NULL AND donation_date IS NOT NULL GROUP BY 1, 2)
SELECT *, sum(daily_gross) OVER (PARTITION BY campaign ORDER BY donation_date)::DECIMAL(20,2) AS cumulative_gross
FROM d
"""

# Supporters listed per campaign by the top-givers report.
TOP_DONORS_PER_CAMPAIGN = 10


def top_donors_per_campaign(donations: DataFrame, k: int = TOP_DONORS_PER_CAMPAIGN) -> DataFrame:
    """The ``k`` supporter ids giving most to each campaign value, ranked by
    gross then donor_id. Spark keeps the top ``k`` per campaign in each task
    before the shuffle, so a campaign's rows never meet in one task."""
    per_pair = (
        current_gifts(donations)
        .where(F.col("campaign").isNotNull() & F.col("donor_id").isNotNull())
        .groupBy("campaign", "donor_id")
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast(DecimalType(20, 2)).alias("gross"),
            F.count(F.lit(1)).cast(LongType()).alias("gifts"),
        )
    )
    best = Window.partitionBy("campaign").orderBy(F.col("gross").desc(), F.col("donor_id"))
    ranked = per_pair.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("campaign", F.col("rank").cast(IntegerType()), "donor_id", "gross", "gifts")


TOP_DONORS_PER_CAMPAIGN_SQL = f"""
WITH {GIFTS_CTE},
p AS (SELECT campaign, donor_id, coalesce(sum(amount), 0)::DECIMAL(20,2) AS gross, count(*)::BIGINT AS gifts
      FROM gifts WHERE campaign IS NOT NULL AND donor_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY campaign ORDER BY gross DESC, donor_id) AS rank FROM p)
SELECT campaign, rank::INTEGER AS rank, donor_id, gross, gifts FROM r WHERE rank <= $k
"""

# ------------------------------------------------------------ co-occurrence

_PAIR_SCHEMA = StructType(
    [
        StructField("campaign_a", StringType()),
        StructField("campaign_b", StringType()),
        StructField("shared_donors", LongType()),
    ]
)


def _count_pairs(rows: pd.DataFrame, counts: Counter) -> None:
    """Add to ``counts`` the supporters in ``rows`` that each pair of campaigns shares."""
    codes, names = pd.factorize(rows["campaign"], sort=True)
    donors, _ = pd.factorize(rows["donor_id"])
    order = np.lexsort((codes, donors))
    donors, codes = donors[order], codes[order].astype(np.int64)
    step = 1
    while (same := np.flatnonzero(donors[step:] == donors[:-step])).size:
        pairs, n = np.unique(codes[same] * len(names) + codes[same + step], return_counts=True)
        for pair, c in zip(pairs.tolist(), n.tolist()):
            counts[names[pair // len(names)], names[pair % len(names)]] += c
        step += 1


def _partition_cooccurrence(batches):
    """Per task: co-occurrence counts of campaigns over the task's
    supporters, as the sparse product X'X of the supporter-by-campaign
    incidence matrix. Rows come in order of supporter, so only one batch, the
    last supporter's rows and the counts are in memory."""
    counts: Counter = Counter()
    held = None
    for batch in batches:
        if batch.empty:
            continue
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        # The last supporter may go on in the next batch.
        last = rows["donor_id"] == rows["donor_id"].iloc[-1]
        held = rows[last]
        _count_pairs(rows[~last], counts)
    if held is not None:
        _count_pairs(held, counts)
    if counts:
        yield pd.DataFrame([(a, b, n) for (a, b), n in counts.items()], columns=_PAIR_SCHEMA.names)


def campaign_cooccurrence(donations: DataFrame) -> DataFrame:
    """For each pair of campaign values sharing supporters, the number of
    supporter ids that gave to both (campaign_a < campaign_b in binary
    order).

    Distinct (supporter, campaign) pairs are hash partitioned by supporter,
    so each supporter's campaigns sit in one task; each task accumulates the
    sparse product X'X of its incidence rows, and the per-task counts are
    summed with a shuffle of campaign pairs only.
    """
    pairs = (
        current_gifts(donations)
        .where(F.col("campaign").isNotNull() & F.col("donor_id").isNotNull())
        .select("donor_id", "campaign")
        .distinct()
    )
    by_supporter = pairs.repartition("donor_id").sortWithinPartitions("donor_id")
    partial = by_supporter.mapInPandas(_partition_cooccurrence, _PAIR_SCHEMA)
    return partial.groupBy("campaign_a", "campaign_b").agg(F.sum("shared_donors").cast(LongType()).alias("shared_donors"))


CAMPAIGN_COOCCURRENCE_SQL = f"""
WITH {GIFTS_CTE},
p AS (SELECT DISTINCT donor_id, campaign FROM gifts WHERE campaign IS NOT NULL AND donor_id IS NOT NULL)
SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, count(*)::BIGINT AS shared_donors
FROM p a JOIN p b ON a.donor_id = b.donor_id AND a.campaign < b.campaign
GROUP BY 1, 2
"""

# ----------------------------------------------------------- reconciliation


def campaign_name_reconciliation(donations: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaign texts on gifts that match no campaign name exactly, with
    gifts, gross and the campaign name they equal once both are cleaned
    (NFC, white space, case), NULL if none."""
    names = campaigns.select("campaign_name").distinct()
    unmatched = (
        current_gifts(donations)
        .where(F.col("campaign").isNotNull())
        .groupBy("campaign")
        .agg(
            F.count(F.lit(1)).cast(LongType()).alias("gifts"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(DecimalType(20, 2)).alias("gross"),
        )
        .join(F.broadcast(names), F.col("campaign") == F.col("campaign_name"), "left_anti")
    )
    keyed_names = names.select(match_key("campaign_name").alias("_key"), "campaign_name").groupBy("_key").agg(
        F.min("campaign_name").alias("matched_name")
    )
    keyed = unmatched.withColumn("_key", match_key("campaign"))
    return keyed.join(F.broadcast(keyed_names), "_key", "left").select("campaign", "gifts", "gross", "matched_name")


CAMPAIGN_NAME_RECONCILIATION_SQL = f"""
WITH {GIFTS_CTE},
u AS (SELECT campaign, count(*)::BIGINT AS gifts, coalesce(sum(amount), 0)::DECIMAL(20,2) AS gross FROM gifts
      WHERE campaign IS NOT NULL AND campaign NOT IN (SELECT campaign_name FROM campaigns) GROUP BY 1),
k AS (SELECT {sql_match_key("campaign_name")} AS key, min(campaign_name) AS matched_name FROM campaigns GROUP BY 1)
SELECT u.campaign, u.gifts, u.gross, k.matched_name FROM u LEFT JOIN k ON k.key = {sql_match_key("u.campaign")}
"""

# ------------------------------------------------------------- approximations

# Relative standard deviation of the distinct-count sketch: about 1.25%, well
# inside a 5% error bound for nearly every group.
REACH_RSD = 0.0125


def approx_campaign_reach(donations: DataFrame, rsd: float = REACH_RSD) -> DataFrame:
    """Estimated distinct supporter ids per campaign value and month
    (HyperLogLog++ sketches merged across tasks), with the exact gift count."""
    return (
        current_gifts(donations)
        .where(F.col("campaign").isNotNull() & F.col("donor_id").isNotNull() & F.col("donation_date").isNotNull())
        .groupBy("campaign", F.trunc("donation_date", "month").alias("month"))
        .agg(
            F.approx_count_distinct("donor_id", rsd).cast(LongType()).alias("donors_est"),
            F.count(F.lit(1)).cast(LongType()).alias("gifts"),
        )
    )


# Percentiles of the gift-size table, and the sketch accuracy (relative rank
# error about 1 / accuracy).
GIFT_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
QUANTILE_ACCURACY = 10_000


def approx_gift_amount_quantiles(donations: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate gift amount percentiles per campaign value (Greenwald-
    Khanna sketches merged across tasks), with the exact gift count."""
    per_campaign = (
        current_gifts(donations)
        .where(F.col("campaign").isNotNull() & F.col("amount").isNotNull())
        .groupBy("campaign")
        .agg(
            F.percentile_approx("amount", GIFT_QUANTILES, accuracy).alias("_qs"),
            F.count(F.lit(1)).cast(LongType()).alias("gifts"),
        )
    )
    qs = F.array(*[F.lit(q) for q in GIFT_QUANTILES])
    return per_campaign.select(
        "campaign", F.posexplode(qs).alias("_i", "q"), "_qs", "gifts"
    ).select(
        "campaign",
        F.col("q").cast(DoubleType()),
        F.get("_qs", F.col("_i")).cast(DecimalType(10, 2)).alias("amount_q"),
        "gifts",
    )


def reactivation_by_campaign(donations: DataFrame, gap_days: int = 730) -> DataFrame:
    """Per campaign value (NULL is one): gifts that won a supporter back
    after more than ``gap_days`` days without giving, the supporters won
    back and the amount. Gifts meet reactivation days on (supporter, day),
    a key no single supporter dominates."""
    from giftlens.operators.giving import reactivations

    back = reactivations(donations, gap_days).select(
        "donor_id", F.col("reactivation_date").alias("donation_date")
    )
    gifts = current_gifts(donations).where(F.col("donor_id").isNotNull() & F.col("donation_date").isNotNull())
    winning = gifts.join(back, ["donor_id", "donation_date"], "left_semi")
    return winning.groupBy("campaign").agg(
        F.count(F.lit(1)).cast(LongType()).alias("reactivating_gifts"),
        F.count_distinct("donor_id").cast(LongType()).alias("reactivated_donors"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(DecimalType(20, 2)).alias("amount"),
    )


def _reactivation_by_campaign_sql() -> str:
    from giftlens.operators.giving import REACTIVATIONS_CTE

    return f"""
WITH {GIFTS_CTE}, {REACTIVATIONS_CTE}
SELECT g.campaign, count(*)::BIGINT AS reactivating_gifts, count(DISTINCT g.donor_id)::BIGINT AS reactivated_donors,
       coalesce(sum(g.amount), 0)::DECIMAL(20,2) AS amount
FROM gifts g JOIN react r ON r.donor_id = g.donor_id AND r.reactivation_date = g.donation_date
GROUP BY g.campaign
"""


REACTIVATION_BY_CAMPAIGN_SQL = _reactivation_by_campaign_sql()
