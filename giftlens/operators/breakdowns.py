"""Income breakdowns, Gift Aid claims and load audits.

Where a gift needs an attribute of its supporter, gifts are first reduced
to one row per supporter and period, so the join pairs small rows; only the
claim lists, which must name each gift, join gift rows, through the
join, whose skewed partitions Spark splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, IntegerType, LongType

from giftlens.functions import rules
from giftlens.functions.text import WHITE_SPACE_CLASS
from giftlens.operators.donors import as_date
from giftlens.operators.gifts import GIFTS_CTE, SUPPORTERS_CTE, current_gifts, supporters
from giftlens.operators.scale import attach_row, checkpoint_dir
from giftlens.operators.texts import with_clean_texts


def is_individual(donor_type: Column) -> Column:
    """True when the supporter type, trimmed of white space, is 'individual'
    ignoring case. Gift Aid can only be claimed on an individual's gift."""
    edges = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
    return F.coalesce(F.lower(F.regexp_replace(donor_type, edges, "")) == F.lit("individual"), F.lit(False))


SQL_WS = "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def sql_is_individual(column: str) -> str:
    """DuckDB spelling of ``is_individual``."""
    edges = "^" + SQL_WS + "+|" + SQL_WS + "+$"
    return f"coalesce(lower(regexp_replace({column}, '{edges}', '', 'g')) = 'individual', false)"


def individual_ids(donors: DataFrame) -> DataFrame:
    """Ids of the supporters on whose gifts Gift Aid can be claimed."""
    return supporters(donors).where(is_individual(F.col("donor_type"))).select("donor_id")


# ------------------------------------------------------------------ cube


def income_cube(donors: DataFrame, donations: DataFrame) -> DataFrame:
    """Income and gifts by year, region and channel with every subtotal and
    the grand total. ``level`` flags the rolled-up dimensions: 4 year, 2
    region, 1 channel. Orphan gifts drop; NULL is a value."""
    per_year = (
        current_gifts(donations)
        .where(F.col("donor_id").isNotNull())
        .groupBy("donor_id", F.year("donation_date").alias("year"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("income"), F.count(F.lit(1)).alias("gifts"))
    )
    people = supporters(donors).select("donor_id", "region", "acquisition_channel")
    joined = per_year.join(people, "donor_id", "inner")
    cube = joined.cube("year", "region", "acquisition_channel").agg(
        F.grouping_id().alias("level"),
        F.sum("income").cast(DecimalType(20, 2)).alias("income"),
        F.sum("gifts").cast(LongType()).alias("gifts"),
    )
    return cube.select(
        F.col("level").cast(IntegerType()),
        F.col("year").cast(IntegerType()),
        "region",
        "acquisition_channel",
        "income",
        "gifts",
    )


INCOME_CUBE_SQL = f"""
WITH {GIFTS_CTE}, {SUPPORTERS_CTE},
j AS (SELECT year(g.donation_date) AS year, s.region, s.acquisition_channel, g.amount
      FROM gifts g JOIN supporters s ON g.donor_id = s.donor_id)
SELECT grouping(year, region, acquisition_channel)::INTEGER AS level, year::INTEGER AS year, region,
       acquisition_channel, coalesce(sum(amount), 0)::DECIMAL(20,2) AS income, count(*)::BIGINT AS gifts
FROM j GROUP BY CUBE (year, region, acquisition_channel)
"""


def fund_type_income_by_year(donations: DataFrame) -> DataFrame:
    """Income and gifts per year and fund type (NULL is one), with each fund
    type's share of the year's income."""
    per = (
        current_gifts(donations)
        .where(F.col("donation_date").isNotNull())
        .groupBy(F.year("donation_date").alias("year"), "fund_type")
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast(DecimalType(20, 2)).alias("income"),
            F.count(F.lit(1)).cast(LongType()).alias("gifts"),
        )
    )
    year_total = F.sum("income").over(Window.partitionBy("year"))
    return per.select(
        F.col("year").cast(IntegerType()),
        "fund_type",
        "income",
        "gifts",
        F.when(year_total != 0, F.col("income") * 100 / year_total).cast(DoubleType()).alias("share_pct"),
    )


FUND_TYPE_INCOME_BY_YEAR_SQL = f"""
WITH {GIFTS_CTE},
p AS (SELECT year(donation_date) AS year, fund_type, coalesce(sum(amount), 0)::DECIMAL(20,2) AS income,
             count(*)::BIGINT AS gifts FROM gifts WHERE donation_date IS NOT NULL GROUP BY 1, 2)
SELECT year::INTEGER AS year, fund_type, income, gifts,
       CASE WHEN sum(income) OVER (PARTITION BY year) <> 0
            THEN (income * 100 / sum(income) OVER (PARTITION BY year))::DOUBLE END AS share_pct
FROM p
"""


def donor_type_income_by_year(donors: DataFrame, donations: DataFrame) -> DataFrame:
    """Supporters, gifts and income per year and supporter type as keyed;
    gifts of orphan or missing ids form type 'Unknown'."""
    per = (
        current_gifts(donations)
        .where(F.col("donation_date").isNotNull())
        .groupBy("donor_id", F.year("donation_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("gifts"), F.coalesce(F.sum("amount"), F.lit(0)).alias("income"))
    )
    people = supporters(donors).select("donor_id", "donor_type", F.lit(True).alias("_known"))
    joined = per.join(people, "donor_id", "left")
    dtype = F.when(F.col("_known"), F.col("donor_type")).otherwise(F.lit("Unknown"))
    return (
        joined.groupBy("year", dtype.alias("donor_type"))
        .agg(
            F.count_distinct("donor_id").cast(LongType()).alias("donors"),
            F.sum("gifts").cast(LongType()).alias("gifts"),
            F.sum("income").cast(DecimalType(20, 2)).alias("income"),
        )
        .select(F.col("year").cast(IntegerType()), "donor_type", "donors", "gifts", "income")
    )


DONOR_TYPE_INCOME_BY_YEAR_SQL = f"""
WITH {GIFTS_CTE}, {SUPPORTERS_CTE}
SELECT year(g.donation_date)::INTEGER AS year,
       CASE WHEN s.donor_id IS NULL THEN 'Unknown' ELSE s.donor_type END AS donor_type,
       count(DISTINCT g.donor_id)::BIGINT AS donors, count(*)::BIGINT AS gifts,
       coalesce(sum(g.amount), 0)::DECIMAL(20,2) AS income
FROM gifts g LEFT JOIN supporters s ON g.donor_id = s.donor_id
WHERE g.donation_date IS NOT NULL GROUP BY 1, 2
"""

# -------------------------------------------------------------- gift aid


def _claimable_candidates(donations: DataFrame) -> DataFrame:
    return current_gifts(donations).where(
        F.col("gift_aid") & (F.col("amount") > 0) & F.col("donation_date").isNotNull()
    )


def gift_aid_by_month(donors: DataFrame, donations: DataFrame) -> DataFrame:
    """Per month: Gift Aid declared income from individuals (claimable) and
    reclaim value, declared income that cannot be claimed (doubtful), and
    all declared gifts."""
    per = (
        _claimable_candidates(donations)
        .groupBy("donor_id", F.trunc("donation_date", "month").alias("month"))
        .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("gifts"))
    )
    individuals = individual_ids(donors).withColumn("_ind", F.lit(True))
    joined = per.join(individuals, "donor_id", "left")
    claimable = F.col("_ind").isNotNull()
    out = joined.groupBy("month").agg(
        F.coalesce(F.sum(F.when(claimable, F.col("amount"))), F.lit(0)).alias("claimable_amount"),
        F.coalesce(F.sum(F.when(~claimable, F.col("amount"))), F.lit(0)).alias("doubtful_amount"),
        F.sum("gifts").alias("gifts"),
    )
    return out.select(
        "month",
        F.col("claimable_amount").cast(DecimalType(20, 2)),
        rules.gift_aid_value(F.col("claimable_amount")).cast(DecimalType(24, 4)).alias("claimable_value"),
        F.col("doubtful_amount").cast(DecimalType(20, 2)),
        F.col("gifts").cast(LongType()),
    )


GIFT_AID_BY_MONTH_SQL = f"""
WITH {GIFTS_CTE}, {SUPPORTERS_CTE},
ind AS (SELECT donor_id FROM supporters WHERE {sql_is_individual("donor_type")}),
g AS (SELECT date_trunc('month', donation_date)::DATE AS month, amount, donor_id IN (SELECT donor_id FROM ind) AS ok
      FROM gifts WHERE gift_aid AND amount > 0 AND donation_date IS NOT NULL)
SELECT month, coalesce(sum(amount) FILTER (WHERE ok), 0)::DECIMAL(20,2) AS claimable_amount,
       (0.25 * coalesce(sum(amount) FILTER (WHERE ok), 0))::DECIMAL(24,4) AS claimable_value,
       coalesce(sum(amount) FILTER (WHERE NOT ok OR ok IS NULL), 0)::DECIMAL(20,2) AS doubtful_amount,
       count(*)::BIGINT AS gifts
FROM g GROUP BY month
"""


def gift_aid_claim_batch(donors: DataFrame, donations: DataFrame, as_of) -> DataFrame:
    """Gifts eligible for a Gift Aid claim (declared, above zero, dated up
    to ``as_of``, given by an individual supporter) with the reclaim value."""
    candidates = _claimable_candidates(donations).where(F.col("donation_date") <= as_date(as_of))
    eligible = candidates.join(individual_ids(donors), "donor_id", "left_semi")
    return eligible.select(
        "donation_id",
        "donor_id",
        "donation_date",
        "amount",
        rules.gift_aid_value(F.col("amount")).cast(DecimalType(14, 4)).alias("claim_value"),
    )


GIFT_AID_CLAIM_BATCH_SQL = f"""
WITH {GIFTS_CTE}, {SUPPORTERS_CTE}
SELECT donation_id, donor_id, donation_date, amount, (0.25 * amount)::DECIMAL(14,4) AS claim_value
FROM gifts WHERE gift_aid AND amount > 0 AND donation_date IS NOT NULL AND donation_date <= DATE '$as_of'
  AND donor_id IN (SELECT donor_id FROM supporters WHERE {sql_is_individual("donor_type")})
"""


def gift_aid_ineligible_claims(donors: DataFrame, donations: DataFrame) -> DataFrame:
    """Gifts declared for Gift Aid that cannot be claimed: 'unknown_donor'
    (no supporter record) or 'not_individual'."""
    declared = current_gifts(donations).where(F.col("gift_aid")).select("donation_id", "donor_id", "amount")
    people = supporters(donors).select("donor_id", "donor_type", F.lit(True).alias("_known"))
    joined = declared.join(people, "donor_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_donor"))
        .when(~is_individual(F.col("donor_type")), F.lit("not_individual"))
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "donation_id", "donor_id", "donor_type", "amount", "reason"
    )


GIFT_AID_INELIGIBLE_CLAIMS_SQL = f"""
WITH {GIFTS_CTE}, {SUPPORTERS_CTE},
j AS (SELECT g.donation_id, g.donor_id, s.donor_type, g.amount, s.donor_id IS NOT NULL AS known
      FROM gifts g LEFT JOIN supporters s ON g.donor_id = s.donor_id WHERE g.gift_aid)
SELECT donation_id, donor_id, donor_type, amount,
       CASE WHEN NOT known THEN 'unknown_donor' ELSE 'not_individual' END AS reason
FROM j WHERE NOT known OR NOT {sql_is_individual("donor_type")}
"""

# --------------------------------------------------------------- load audits

# A gift loaded this many days or more after its date is a late row.
LATE_DAYS = 30


def late_gift_report(donations: DataFrame) -> DataFrame:
    """Per gift month: gifts, gifts loaded ``LATE_DAYS`` or more days after
    their date, their amount, and the longest delay."""
    gifts = current_gifts(donations).where(F.col("donation_date").isNotNull())
    lag = F.datediff(F.to_date("recorded_at"), F.col("donation_date"))
    late = lag >= LATE_DAYS
    return gifts.groupBy(F.trunc("donation_date", "month").alias("month")).agg(
        F.count(F.lit(1)).cast(LongType()).alias("gifts"),
        F.count_if(late).cast(LongType()).alias("late_gifts"),
        F.coalesce(F.sum(F.when(late, F.col("amount"))), F.lit(0)).cast(DecimalType(20, 2)).alias("late_amount"),
        F.max(lag).cast(IntegerType()).alias("max_lag_days"),
    )


LATE_GIFT_REPORT_SQL = f"""
WITH {GIFTS_CTE},
g AS (SELECT *, (recorded_at::DATE - donation_date) AS lag FROM gifts WHERE donation_date IS NOT NULL)
SELECT date_trunc('month', donation_date)::DATE AS month, count(*)::BIGINT AS gifts,
       count(*) FILTER (WHERE lag >= 30)::BIGINT AS late_gifts,
       coalesce(sum(amount) FILTER (WHERE lag >= 30), 0)::DECIMAL(20,2) AS late_amount, max(lag)::INTEGER AS max_lag_days
FROM g GROUP BY 1
"""

# Days after a month's end at which its books close.
CLOSE_DAYS = 7


def month_close_restatement(donations: DataFrame, close_days: int = CLOSE_DAYS) -> DataFrame:
    """Per gift month: income as the books saw it at close (midnight at the
    start of day ``close_days + 1`` of the next month), income now, and the
    restatement between them.

    Each gift version is valid from its ``recorded_at`` until the next
    version's. A version counts at its own month's close when it was the
    gift's current version at that instant, so one window over each gift's
    versions and one aggregation replace a replay per month.
    """
    versions = donations.select("donation_id", "amount", "donation_date", "recorded_at").distinct()
    by_load = Window.partitionBy("donation_id").orderBy("recorded_at")
    versions = versions.withColumn("_next", F.lead("recorded_at").over(by_load))
    month = F.trunc("donation_date", "month")
    close_at = F.date_add(F.add_months(month, 1), close_days).cast("timestamp_ntz")
    at_close = (F.col("recorded_at") < close_at) & (F.col("_next").isNull() | (F.col("_next") >= close_at))
    current = F.col("_next").isNull()
    amt = F.coalesce(F.col("amount"), F.lit(0))
    per = (
        versions.where(F.col("donation_date").isNotNull())
        .groupBy(month.alias("month"))
        .agg(
            F.coalesce(F.sum(F.when(at_close, amt)), F.lit(0)).alias("income_at_close"),
            F.coalesce(F.sum(F.when(current, amt)), F.lit(0)).alias("income_final"),
            F.count_if(current).alias("_current"),
        )
        .where(F.col("_current") > 0)
    )
    return per.select(
        "month",
        F.col("income_at_close").cast(DecimalType(20, 2)),
        F.col("income_final").cast(DecimalType(20, 2)),
        (F.col("income_final") - F.col("income_at_close")).cast(DecimalType(21, 2)).alias("restated"),
    )


MONTH_CLOSE_RESTATEMENT_SQL = """
WITH v AS (SELECT DISTINCT donation_id, amount, donation_date, recorded_at FROM donations),
w AS (SELECT *, lead(recorded_at) OVER (PARTITION BY donation_id ORDER BY recorded_at) AS nxt,
             date_trunc('month', donation_date)::DATE AS month FROM v),
x AS (SELECT *, (month + INTERVAL 1 MONTH + INTERVAL ($close_days) DAY)::TIMESTAMP AS close_at FROM w
      WHERE donation_date IS NOT NULL)
SELECT month,
       coalesce(sum(coalesce(amount, 0)) FILTER (WHERE recorded_at < close_at AND (nxt IS NULL OR nxt >= close_at)), 0)
           ::DECIMAL(20,2) AS income_at_close,
       coalesce(sum(coalesce(amount, 0)) FILTER (WHERE nxt IS NULL), 0)::DECIMAL(20,2) AS income_final,
       (coalesce(sum(coalesce(amount, 0)) FILTER (WHERE nxt IS NULL), 0)
        - coalesce(sum(coalesce(amount, 0)) FILTER (WHERE recorded_at < close_at AND (nxt IS NULL OR nxt >= close_at)), 0))
           ::DECIMAL(21,2) AS restated
FROM x GROUP BY month HAVING count(*) FILTER (WHERE nxt IS NULL) > 0
"""


def gift_resend_audit(donations: DataFrame) -> DataFrame:
    """Per load day: rows loaded, exact repeats, corrections (re-issued
    gifts) and gifts loaded for the first time."""
    # Copies have the same gift id too, so one shuffle by it serves the grouping and the window.
    by_gift = donations.repartition("donation_id")
    distinct = by_gift.groupBy(*donations.columns).agg(F.count(F.lit(1)).alias("_copies"))
    first_load = F.min("recorded_at").over(Window.partitionBy("donation_id"))
    tagged = distinct.withColumn("_first", F.col("recorded_at") == first_load)
    return tagged.groupBy(F.to_date("recorded_at").alias("load_date")).agg(
        F.sum("_copies").cast(LongType()).alias("rows"),
        F.sum(F.col("_copies") - 1).cast(LongType()).alias("exact_repeats"),
        F.count_if(~F.col("_first")).cast(LongType()).alias("corrections"),
        F.count_if(F.col("_first")).cast(LongType()).alias("new_gifts"),
    )


GIFT_RESEND_AUDIT_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM donations GROUP BY ALL),
t AS (SELECT *, recorded_at = min(recorded_at) OVER (PARTITION BY donation_id) AS first FROM d)
SELECT recorded_at::DATE AS load_date, sum(copies)::BIGINT AS rows, sum(copies - 1)::BIGINT AS exact_repeats,
       count(*) FILTER (WHERE NOT first)::BIGINT AS corrections, count(*) FILTER (WHERE first)::BIGINT AS new_gifts
FROM t GROUP BY 1
"""

# ------------------------------------------------------------- supporter audits


def first_gift_mismatch(donors: DataFrame, donations: DataFrame) -> DataFrame:
    """Supporters whose recorded first gift date is missing or differs from
    their earliest dated gift, with the difference in days."""
    actual = (
        current_gifts(donations)
        .where(F.col("donor_id").isNotNull() & F.col("donation_date").isNotNull())
        .groupBy("donor_id")
        .agg(F.min("donation_date").alias("actual_first"))
    )
    joined = supporters(donors).join(actual, "donor_id", "inner")
    return joined.where(
        F.col("first_gift_date").isNull() | (F.col("first_gift_date") != F.col("actual_first"))
    ).select(
        "donor_id",
        F.col("first_gift_date").alias("recorded_first"),
        "actual_first",
        F.datediff("first_gift_date", "actual_first").cast(IntegerType()).alias("diff_days"),
    )


FIRST_GIFT_MISMATCH_SQL = f"""
WITH {GIFTS_CTE}, {SUPPORTERS_CTE},
a AS (SELECT donor_id, min(donation_date) AS actual_first FROM gifts WHERE donation_date IS NOT NULL GROUP BY 1)
SELECT s.donor_id, s.first_gift_date AS recorded_first, a.actual_first,
       (s.first_gift_date - a.actual_first)::INTEGER AS diff_days
FROM supporters s JOIN a USING (donor_id)
WHERE s.first_gift_date IS NULL OR s.first_gift_date <> a.actual_first
"""


def consent_coverage_by_region(donors: DataFrame) -> DataFrame:
    """Per cleaned, lower-cased region (NULL is one): supporters with
    consent given, refused and missing, and the missing share."""
    people = with_clean_texts(supporters(donors), "region", source=donors).withColumn("region_key", F.lower("region"))
    out = people.groupBy("region_key").agg(
        F.count(F.lit(1)).alias("supporters"),
        F.count_if(F.col("is_active")).alias("consent_true"),
        F.count_if(~F.col("is_active")).alias("consent_false"),
        F.count_if(F.col("is_active").isNull()).alias("consent_missing"),
    )
    return out.select(
        "region_key",
        *[F.col(c).cast(LongType()) for c in ["supporters", "consent_true", "consent_false", "consent_missing"]],
        (F.col("consent_missing") * 100.0 / F.col("supporters")).cast(DoubleType()).alias("pct_missing"),
    )


def _consent_coverage_sql() -> str:
    from giftlens.operators.campaign_runs import sql_match_key

    return f"""
WITH {SUPPORTERS_CTE}
SELECT {sql_match_key("region")} AS region_key, count(*)::BIGINT AS supporters,
       count(*) FILTER (WHERE is_active)::BIGINT AS consent_true,
       count(*) FILTER (WHERE NOT is_active)::BIGINT AS consent_false,
       count(*) FILTER (WHERE is_active IS NULL)::BIGINT AS consent_missing,
       (count(*) FILTER (WHERE is_active IS NULL) * 100.0 / count(*))::DOUBLE AS pct_missing
FROM supporters GROUP BY 1
"""


# Share of all gifts from which a supporter id is reported as a heavy hitter.
HEAVY_HITTER_SHARE = 0.005


def heavy_hitter_donors(donations: DataFrame, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Supporter id values (NULL is one) holding at least ``min_share`` of
    all gifts, such as pooled cash-collection records: gifts, share, gross."""
    checkpoint_dir(donations.sparkSession)
    per_id = (
        current_gifts(donations)
        .groupBy("donor_id")
        .agg(F.count(F.lit(1)).alias("gifts"), F.coalesce(F.sum("amount"), F.lit(0)).alias("gross"))
        .checkpoint()
    )
    total = per_id.agg(F.sum("gifts").alias("_all"))
    shared = attach_row(per_id, total).withColumn("share", F.col("gifts") / F.col("_all"))
    return shared.where(F.col("share") >= min_share).select(
        "donor_id",
        F.col("gifts").cast(LongType()),
        F.col("share").cast(DoubleType()),
        F.col("gross").cast(DecimalType(20, 2)),
    )


HEAVY_HITTER_DONORS_SQL = f"""
WITH {GIFTS_CTE},
p AS (SELECT donor_id, count(*) AS gifts, coalesce(sum(amount), 0)::DECIMAL(20,2) AS gross FROM gifts GROUP BY 1)
SELECT donor_id, gifts::BIGINT AS gifts, (gifts / (SELECT count(*) FROM gifts))::DOUBLE AS share, gross
FROM p WHERE gifts / (SELECT count(*) FROM gifts) >= $min_share
"""


CONSENT_COVERAGE_BY_REGION_SQL = _consent_coverage_sql()
