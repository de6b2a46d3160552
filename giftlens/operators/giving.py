"""Giving behaviour over time: supporter profiles, statements, retention,
cohorts, lifecycle transitions, reactivation, gift intervals and scores.

Group sizes here are bounded by the calendar, not by the data: per
supporter the work runs over distinct gift dates (at most one row per day),
or over gift years and months. That keeps even a pooled record holding a
large share of all gifts to a few thousand rows per window partition.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType

from giftlens.functions import rules
from giftlens.operators.donors import as_date
from giftlens.operators.gifts import GIFTS_CTE, SUPPORTERS_CTE, current_gifts, supporters
from giftlens.operators.scale import attach_row, checkpoint_dir, with_global_position


def _dated(donations: DataFrame) -> DataFrame:
    """Gifts with a supporter id and a date."""
    return current_gifts(donations).where(F.col("donor_id").isNotNull() & F.col("donation_date").isNotNull())


def _gift_days(donations: DataFrame) -> DataFrame:
    """Distinct (donor_id, donation_date) of dated gifts: at most one row per
    supporter and calendar day."""
    return _dated(donations).select("donor_id", "donation_date").distinct()


# --------------------------------------------------------------------- donor_360


def donor_360(donors: DataFrame, donations: DataFrame, as_of) -> DataFrame:
    """One profile row per supporter, those without gifts included: first
    and last gift, gift count, lifetime value, Gift Aid value, distinct
    campaigns, lifecycle status and RFM segment (NULL without gifts) and
    whether the consent flag is missing."""
    when = as_date(as_of)
    totals = (
        current_gifts(donations)
        .where(F.col("donor_id").isNotNull())
        .groupBy("donor_id")
        .agg(
            F.min("donation_date").alias("first_gift"),
            F.max("donation_date").alias("last_gift"),
            F.count(F.lit(1)).alias("n"),
            F.sum("amount").alias("total"),
            F.sum(F.when(F.col("gift_aid"), F.col("amount"))).alias("aided"),
            F.count_distinct("campaign").alias("campaigns"),
        )
    )
    joined = supporters(donors).join(totals, "donor_id", "left")
    gave = F.col("n").isNotNull()
    recency = F.datediff(when, F.col("last_gift"))
    return joined.select(
        "donor_id",
        "first_gift",
        "last_gift",
        F.coalesce(F.col("n"), F.lit(0)).cast(LongType()).alias("gifts"),
        F.coalesce(F.col("total"), F.lit(0)).cast(DecimalType(20, 2)).alias("lifetime_value"),
        rules.gift_aid_value(F.coalesce(F.col("aided"), F.lit(0))).cast(DecimalType(24, 4)).alias("gift_aid_value"),
        F.coalesce(F.col("campaigns"), F.lit(0)).cast(LongType()).alias("campaigns"),
        F.when(gave, rules.lifecycle_status(F.col("last_gift"), when)).alias("donor_status"),
        F.when(gave, rules.rfm_segment(F.col("total"), recency, F.col("n"))).alias("segment"),
        F.col("is_active").isNull().alias("consent_missing"),
    )


DONOR_360_SQL = f"""
WITH {GIFTS_CTE}, {SUPPORTERS_CTE},
t AS (
    SELECT donor_id, min(donation_date) AS first_gift, max(donation_date) AS last_gift, count(*) AS n,
           sum(amount) AS total, sum(amount) FILTER (WHERE gift_aid) AS aided,
           count(DISTINCT campaign) AS campaigns
    FROM gifts WHERE donor_id IS NOT NULL GROUP BY donor_id)
SELECT s.donor_id, t.first_gift, t.last_gift, coalesce(t.n, 0)::BIGINT AS gifts,
       coalesce(t.total, 0)::DECIMAL(20,2) AS lifetime_value,
       (0.25 * coalesce(t.aided, 0))::DECIMAL(24,4) AS gift_aid_value,
       coalesce(t.campaigns, 0)::BIGINT AS campaigns,
       CASE WHEN t.n IS NULL THEN NULL
            WHEN t.last_gift >= DATE '$as_of' - INTERVAL 12 MONTH THEN 'Active'
            WHEN t.last_gift >= DATE '$as_of' - INTERVAL 24 MONTH THEN 'Lapsed (1-2yr)'
            ELSE 'Lapsed (2yr+)' END AS donor_status,
       CASE WHEN t.n IS NULL THEN NULL
            WHEN t.total >= 5000 AND (DATE '$as_of' - t.last_gift) <= 365 AND t.n >= 3 THEN 'Major Donor'
            WHEN t.total >= 1000 AND (DATE '$as_of' - t.last_gift) <= 365 THEN 'Mid-Level'
            WHEN (DATE '$as_of' - t.last_gift) <= 365 THEN 'Regular'
            ELSE 'Lapsed' END AS segment,
       s.is_active IS NULL AS consent_missing
FROM supporters s LEFT JOIN t ON s.donor_id = t.donor_id
"""

# ------------------------------------------------------- annual_giving_statement


def annual_giving_statement(donations: DataFrame) -> DataFrame:
    """Per supporter id (orphans included) and calendar year: gifts, total
    given and the Gift Aid eligible total (Gift Aid gifts above zero) with
    its reclaim value."""
    eligible = F.col("gift_aid") & (F.col("amount") > 0)
    per_year = (
        _dated(donations)
        .groupBy("donor_id", F.year("donation_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("gifts"),
            F.coalesce(F.sum("amount"), F.lit(0)).alias("total"),
            F.coalesce(F.sum(F.when(eligible, F.col("amount"))), F.lit(0)).alias("gift_aid_total"),
        )
    )
    return per_year.select(
        "donor_id",
        F.col("year").cast(IntegerType()),
        F.col("gifts").cast(LongType()),
        F.col("total").cast(DecimalType(20, 2)),
        F.col("gift_aid_total").cast(DecimalType(20, 2)),
        rules.gift_aid_value(F.col("gift_aid_total")).cast(DecimalType(24, 4)).alias("gift_aid_value"),
    )


ANNUAL_GIVING_STATEMENT_SQL = f"""
WITH {GIFTS_CTE}
SELECT donor_id, year(donation_date)::INTEGER AS year, count(*)::BIGINT AS gifts,
       coalesce(sum(amount), 0)::DECIMAL(20,2) AS total,
       coalesce(sum(amount) FILTER (WHERE gift_aid AND amount > 0), 0)::DECIMAL(20,2) AS gift_aid_total,
       (0.25 * coalesce(sum(amount) FILTER (WHERE gift_aid AND amount > 0), 0))::DECIMAL(24,4) AS gift_aid_value
FROM gifts WHERE donor_id IS NOT NULL AND donation_date IS NOT NULL GROUP BY 1, 2
"""

# ------------------------------------------------------------ retention, cohorts


def _donor_years(donations: DataFrame) -> DataFrame:
    # Only the year counts, and equal dates pack better when the gifts are shuffled.
    in_year = donations.withColumn("donation_date", F.trunc("donation_date", "year"))
    return _dated(in_year).select("donor_id", F.year("donation_date").alias("year")).distinct()


def yearly_retention_rate(donations: DataFrame) -> DataFrame:
    """For each year after a gift year: supporter ids that gave the year
    before, how many of them gave again, and that share in percent."""
    years = _donor_years(donations)
    prev = years.select("donor_id", (F.col("year") + 1).alias("year"))
    again = years.select("donor_id", "year", F.lit(True).alias("_again"))
    paired = prev.join(again, ["donor_id", "year"], "left")
    out = paired.groupBy("year").agg(
        F.count(F.lit(1)).alias("donors_prev"), F.count("_again").alias("retained")
    )
    return out.select(
        F.col("year").cast(IntegerType()),
        F.col("donors_prev").cast(LongType()),
        F.col("retained").cast(LongType()),
        (F.col("retained") * 100.0 / F.col("donors_prev")).cast(DoubleType()).alias("retention_pct"),
    )


YEARLY_RETENTION_RATE_SQL = f"""
WITH {GIFTS_CTE},
dy AS (SELECT DISTINCT donor_id, year(donation_date) AS year FROM gifts
       WHERE donor_id IS NOT NULL AND donation_date IS NOT NULL)
SELECT (p.year + 1)::INTEGER AS year, count(*)::BIGINT AS donors_prev, count(c.donor_id)::BIGINT AS retained,
       (count(c.donor_id) * 100.0 / count(*))::DOUBLE AS retention_pct
FROM dy p LEFT JOIN dy c ON c.donor_id = p.donor_id AND c.year = p.year + 1
GROUP BY p.year
"""


def acquisition_cohorts(donations: DataFrame) -> DataFrame:
    """Supporter ids grouped by the year of their first gift, and how many of
    each cohort give in each later year up to the last gift year."""
    first_year = F.min("year").over(Window.partitionBy("donor_id"))
    active = (
        _donor_years(donations)
        .select("year", first_year.alias("cohort"))
        .groupBy("cohort", (F.col("year") - F.col("cohort")).alias("since"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    # Cohort-by-year cells: at most (years)^2 rows, so unpartitioned windows are cheap.
    in_order = Window.partitionBy("cohort").orderBy("since")
    last_year = F.max(F.col("cohort") + F.col("since")).over(Window.partitionBy())
    following = F.coalesce(F.lead("since").over(in_order), last_year - F.col("cohort") + 1)
    cells = active.select(
        "cohort", "since", "count", F.first("count").over(in_order).alias("cohort_size"), following.alias("next")
    )
    # Years in which nobody of the cohort gave have no cell: they are listed after the cell before them.
    out = cells.withColumn("years_since", F.explode(F.sequence(F.col("since"), F.col("next") - 1)))
    act = F.when(F.col("years_since") == F.col("since"), F.col("count")).otherwise(0)
    return out.select(
        F.col("cohort").cast(IntegerType()),
        F.col("years_since").cast(IntegerType()),
        F.col("cohort_size").cast(LongType()),
        act.cast(LongType()).alias("active"),
        (act * 100.0 / F.col("cohort_size")).cast(DoubleType()).alias("active_pct"),
    )


ACQUISITION_COHORTS_SQL = f"""
WITH {GIFTS_CTE},
dy AS (SELECT DISTINCT donor_id, year(donation_date) AS year FROM gifts
       WHERE donor_id IS NOT NULL AND donation_date IS NOT NULL),
c AS (SELECT donor_id, min(year) AS cohort FROM dy GROUP BY donor_id),
sz AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
grid AS (SELECT cohort, unnest(range(0, (SELECT max(year) FROM dy) - cohort + 1)) AS years_since FROM sz),
act AS (SELECT c.cohort, dy.year - c.cohort AS years_since, count(*) AS active
        FROM dy JOIN c USING (donor_id) GROUP BY 1, 2)
SELECT g.cohort::INTEGER AS cohort, g.years_since::INTEGER AS years_since, sz.cohort_size::BIGINT AS cohort_size,
       coalesce(a.active, 0)::BIGINT AS active, (coalesce(a.active, 0) * 100.0 / sz.cohort_size)::DOUBLE AS active_pct
FROM grid g JOIN sz USING (cohort) LEFT JOIN act a ON a.cohort = g.cohort AND a.years_since = g.years_since
"""


def donor_status_transitions(donors: DataFrame, donations: DataFrame) -> DataFrame:
    """How supporters moved between lifecycle states from one year end to
    the next: per year and (status at the previous year end, status at this
    year end), the number of supporters."""
    people = supporters(donors).select("donor_id")
    # Three steps below use these rows, one per supporter and year, so they are computed once.
    checkpoint_dir(donations.sparkSession)
    latest_in_year = (
        _dated(donations)
        .groupBy("donor_id", F.year("donation_date").alias("year"))
        .agg(F.max("donation_date").alias("latest"))
        .join(people, "donor_id", "left_semi")
        .checkpoint()
    )
    span = latest_in_year.agg(F.min("year").alias("_first"), F.max("year").alias("_last"))
    first_year = latest_in_year.groupBy("donor_id").agg(F.min("year").alias("_start"))
    # Year ends from each supporter's first gift year to the last gift year:
    # at most one row per supporter and calendar year.
    grid = attach_row(first_year, span).select(
        "donor_id", "_first", F.explode(F.sequence(F.col("_start"), F.col("_last"))).alias("year")
    )
    running = Window.partitionBy("donor_id").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    by_year = Window.partitionBy("donor_id").orderBy("year")
    filled = grid.join(latest_in_year, ["donor_id", "year"], "left").withColumn(
        "_last_gift", F.max("latest").over(running)
    )
    year_end = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    status = rules.lifecycle_status(F.col("_last_gift"), year_end)
    stated = filled.withColumn("to_status", status).withColumn("from_status", F.lag("to_status").over(by_year))
    return (
        stated.where(F.col("year") > F.col("_first"))
        .groupBy("year", "from_status", "to_status")
        .agg(F.count(F.lit(1)).cast(LongType()).alias("donors"))
        .select(F.col("year").cast(IntegerType()), "from_status", "to_status", "donors")
    )


DONOR_STATUS_TRANSITIONS_SQL = f"""
WITH {GIFTS_CTE}, {SUPPORTERS_CTE},
g AS (SELECT g.donor_id, g.donation_date FROM gifts g
      WHERE g.donation_date IS NOT NULL AND g.donor_id IN (SELECT donor_id FROM supporters)),
span AS (SELECT min(year(donation_date)) AS fy, max(year(donation_date)) AS ly FROM g),
ids AS (SELECT DISTINCT donor_id FROM g),
ye AS (SELECT unnest(range((SELECT fy FROM span), (SELECT ly FROM span) + 1)) AS year),
st AS (
    SELECT ids.donor_id, ye.year,
           (SELECT max(donation_date) FROM g WHERE g.donor_id = ids.donor_id
              AND g.donation_date <= make_date(ye.year, 12, 31)) AS l
    FROM ids, ye),
lab AS (
    SELECT donor_id, year, CASE WHEN l IS NULL THEN NULL
        WHEN l >= make_date(year, 12, 31) - INTERVAL 12 MONTH THEN 'Active'
        WHEN l >= make_date(year, 12, 31) - INTERVAL 24 MONTH THEN 'Lapsed (1-2yr)'
        ELSE 'Lapsed (2yr+)' END AS s
    FROM st)
SELECT c.year::INTEGER AS year, p.s AS from_status, c.s AS to_status, count(*)::BIGINT AS donors
FROM lab c JOIN lab p ON p.donor_id = c.donor_id AND p.year = c.year - 1
WHERE c.s IS NOT NULL
GROUP BY 1, 2, 3
"""

# ----------------------------------------------------------------- reactivation

# Days without giving after which a new gift counts as winning the supporter back.
REACTIVATION_GAP_DAYS = 730


def reactivations(donations: DataFrame, gap_days: int = REACTIVATION_GAP_DAYS) -> DataFrame:
    """(donor_id, reactivation_date, previous_gift_date, gap) for each gift
    day more than ``gap_days`` after the supporter's previous gift day."""
    days = _gift_days(donations)
    by_date = Window.partitionBy("donor_id").orderBy("donation_date")
    prev = days.withColumn("previous_gift_date", F.lag("donation_date").over(by_date))
    gap = F.datediff(F.col("donation_date"), F.col("previous_gift_date"))
    return prev.where(gap > gap_days).select(
        "donor_id",
        F.col("donation_date").alias("reactivation_date"),
        "previous_gift_date",
        gap.cast(IntegerType()).alias("gap_days_observed"),
    )


def reactivated_donors(donations: DataFrame, gap_days: int = REACTIVATION_GAP_DAYS) -> DataFrame:
    """Gift days that bring a supporter id back after more than
    ``gap_days`` days without giving, with the previous gift day."""
    return reactivations(donations, gap_days)


REACTIVATIONS_CTE = """
days AS (SELECT DISTINCT donor_id, donation_date FROM gifts WHERE donor_id IS NOT NULL AND donation_date IS NOT NULL),
lagged AS (SELECT donor_id, donation_date,
                  lag(donation_date) OVER (PARTITION BY donor_id ORDER BY donation_date) AS prev FROM days),
react AS (SELECT donor_id, donation_date AS reactivation_date, prev AS previous_gift_date,
                 (donation_date - prev)::INTEGER AS gap_days_observed
          FROM lagged WHERE donation_date - prev > $gap_days)"""

REACTIVATED_DONORS_SQL = f"""
WITH {GIFTS_CTE}, {REACTIVATIONS_CTE}
SELECT * FROM react
"""

# ------------------------------------------------------------ first gifts, months


def _first_days(donations: DataFrame) -> DataFrame:
    """Per supporter id: first gift date and the value given that day."""
    daily = (
        _dated(donations)
        .groupBy("donor_id", "donation_date")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("value"))
    )
    first = daily.groupBy("donor_id").agg(F.min(F.struct("donation_date", "value")).alias("f"))
    return first.select("donor_id", F.col("f.donation_date").alias("first_date"), F.col("f.value").alias("first_value"))


def new_donors_by_month(donations: DataFrame) -> DataFrame:
    """New supporter ids per month of their first gift, and the value of
    those first days' gifts."""
    return (
        _first_days(donations)
        .groupBy(F.trunc("first_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).cast(LongType()).alias("new_donors"),
            F.sum("first_value").cast(DecimalType(20, 2)).alias("first_gift_value"),
        )
    )


NEW_DONORS_BY_MONTH_SQL = f"""
WITH {GIFTS_CTE},
d AS (SELECT donor_id, donation_date, coalesce(sum(amount), 0) AS v FROM gifts
      WHERE donor_id IS NOT NULL AND donation_date IS NOT NULL GROUP BY 1, 2),
f AS (SELECT donor_id, min(donation_date) AS fd FROM d GROUP BY 1)
SELECT date_trunc('month', f.fd)::DATE AS month, count(*)::BIGINT AS new_donors,
       sum(d.v)::DECIMAL(20,2) AS first_gift_value
FROM f JOIN d ON d.donor_id = f.donor_id AND d.donation_date = f.fd GROUP BY 1
"""


def upgrade_downgrade(donations: DataFrame, year: int) -> DataFrame:
    """Each supporter id's giving in ``year`` against the year before:
    'New', 'Lapsed', 'Upgraded', 'Downgraded' or 'Same'."""
    yr = F.year("donation_date")
    amt = F.coalesce(F.col("amount"), F.lit(0))
    totals = (
        _dated(donations)
        .where(yr.isin(year - 1, year))
        .groupBy("donor_id")
        .agg(
            F.coalesce(F.sum(F.when(yr == year - 1, amt)), F.lit(0)).cast(DecimalType(20, 2)).alias("prev_total"),
            F.coalesce(F.sum(F.when(yr == year, amt)), F.lit(0)).cast(DecimalType(20, 2)).alias("curr_total"),
            F.count_if(yr == year - 1).alias("_prev"),
            F.count_if(yr == year).alias("_curr"),
        )
    )
    change = (
        F.when(F.col("_prev") == 0, F.lit("New"))
        .when(F.col("_curr") == 0, F.lit("Lapsed"))
        .when(F.col("curr_total") > F.col("prev_total"), F.lit("Upgraded"))
        .when(F.col("curr_total") < F.col("prev_total"), F.lit("Downgraded"))
        .otherwise(F.lit("Same"))
    )
    return totals.select("donor_id", "prev_total", "curr_total", change.alias("change"))


UPGRADE_DOWNGRADE_SQL = f"""
WITH {GIFTS_CTE},
t AS (SELECT donor_id,
             coalesce(sum(coalesce(amount, 0)) FILTER (WHERE year(donation_date) = $year - 1), 0)::DECIMAL(20,2) AS prev_total,
             coalesce(sum(coalesce(amount, 0)) FILTER (WHERE year(donation_date) = $year), 0)::DECIMAL(20,2) AS curr_total,
             count(*) FILTER (WHERE year(donation_date) = $year - 1) AS np,
             count(*) FILTER (WHERE year(donation_date) = $year) AS nc
      FROM gifts WHERE donor_id IS NOT NULL AND donation_date IS NOT NULL
        AND year(donation_date) IN ($year - 1, $year) GROUP BY donor_id)
SELECT donor_id, prev_total, curr_total,
       CASE WHEN np = 0 THEN 'New' WHEN nc = 0 THEN 'Lapsed' WHEN curr_total > prev_total THEN 'Upgraded'
            WHEN curr_total < prev_total THEN 'Downgraded' ELSE 'Same' END AS change
FROM t
"""


def second_gift_conversion(donations: DataFrame) -> DataFrame:
    """Per month of first gift: new supporter ids and how many gave again
    (on a later day) within 90 and 365 days."""
    days = _gift_days(donations)
    by_date = Window.partitionBy("donor_id").orderBy("donation_date")
    firsts = (
        days.withColumn("_n", F.row_number().over(by_date))
        .where(F.col("_n") <= 2)
        .groupBy("donor_id")
        .agg(
            F.min("donation_date").alias("first"),
            F.max(F.when(F.col("_n") == 2, F.col("donation_date"))).alias("second"),
        )
    )
    gap = F.datediff(F.col("second"), F.col("first"))
    per_month = firsts.groupBy(F.trunc("first", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("new_donors"),
        F.count_if(gap <= 90).alias("converted_90"),
        F.count_if(gap <= 365).alias("converted_365"),
    )
    return per_month.select(
        "month",
        F.col("new_donors").cast(LongType()),
        F.col("converted_90").cast(LongType()),
        F.col("converted_365").cast(LongType()),
        (F.col("converted_365") * 100.0 / F.col("new_donors")).cast(DoubleType()).alias("conversion_365_pct"),
    )


SECOND_GIFT_CONVERSION_SQL = f"""
WITH {GIFTS_CTE},
days AS (SELECT DISTINCT donor_id, donation_date FROM gifts WHERE donor_id IS NOT NULL AND donation_date IS NOT NULL),
f AS (SELECT donor_id, min(donation_date) AS fd FROM days GROUP BY 1),
s AS (SELECT f.donor_id, f.fd, min(d.donation_date) AS sd FROM f LEFT JOIN days d
      ON d.donor_id = f.donor_id AND d.donation_date > f.fd GROUP BY 1, 2)
SELECT date_trunc('month', fd)::DATE AS month, count(*)::BIGINT AS new_donors,
       count(*) FILTER (WHERE sd - fd <= 90)::BIGINT AS converted_90,
       count(*) FILTER (WHERE sd - fd <= 365)::BIGINT AS converted_365,
       (count(*) FILTER (WHERE sd - fd <= 365) * 100.0 / count(*))::DOUBLE AS conversion_365_pct
FROM s GROUP BY 1
"""


def active_donor_trend(donations: DataFrame) -> DataFrame:
    """Per month from the first to the last gift month (empty months
    included): supporter ids giving in the trailing twelve months, new in
    the month, and giving in the month."""
    months = _dated(donations).select("donor_id", F.trunc("donation_date", "month").alias("month")).distinct()
    by_donor = Window.partitionBy("donor_id").orderBy("month")
    a_year_on = F.add_months("month", 12)
    # A giving month keeps a supporter active until a year on. Only the ends of unbroken spells are
    # counted: one more supporter where a spell starts, one fewer where it has run out.
    starts = F.col("_before").isNull() | (F.add_months("_before", 12) <= F.col("month"))
    ends = F.col("_after").isNull() | (F.col("_after") >= a_year_on)
    changes = months.withColumns(
        {"_before": F.lag("month").over(by_donor), "_after": F.lead("month").over(by_donor)}
    ).select(
        F.inline(
            F.array(
                F.struct(
                    F.col("month"),
                    starts.cast("int").alias("change"),
                    F.col("_before").isNull().cast("int").alias("new"),
                    F.lit(1).alias("gave"),
                ),
                F.struct(
                    a_year_on.alias("month"),
                    (-ends.cast("int")).alias("change"),
                    F.lit(0).alias("new"),
                    F.lit(0).alias("gave"),
                ),
            )
        )
    )
    by_month = changes.groupBy("month").agg(*[F.sum(c).alias(c) for c in ["change", "new", "gave"]])
    # One row per calendar month from here on, so a single task holds them all.
    in_order = Window.partitionBy(F.lit(0)).orderBy("month")
    last = F.max(F.when(F.col("gave") > 0, F.col("month"))).over(Window.partitionBy(F.lit(0)))
    until = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), F.col("month"))
    running = by_month.withColumns({"active": F.sum("change").over(in_order), "_last": last, "_until": until})
    filled = running.where("month <= _last").withColumn(
        "_at", F.explode(F.sequence("month", F.least("_until", "_last"), F.expr("INTERVAL 1 MONTH")))
    )
    own = F.col("_at") == F.col("month")
    return filled.select(
        F.col("_at").alias("month"),
        F.col("active").cast(LongType()).alias("active_12m"),
        F.when(own, F.col("new")).otherwise(F.lit(0)).cast(LongType()).alias("new_in_month"),
        F.when(own, F.col("gave")).otherwise(F.lit(0)).cast(LongType()).alias("gave_in_month"),
    )


ACTIVE_DONOR_TREND_SQL = f"""
WITH {GIFTS_CTE},
m AS (SELECT DISTINCT donor_id, date_trunc('month', donation_date)::DATE AS gm FROM gifts
      WHERE donor_id IS NOT NULL AND donation_date IS NOT NULL),
grid AS (SELECT unnest(generate_series((SELECT min(gm) FROM m), (SELECT max(gm) FROM m), INTERVAL 1 MONTH))::DATE AS month)
SELECT g.month,
       (SELECT count(DISTINCT donor_id) FROM m WHERE m.gm > g.month - INTERVAL 12 MONTH AND m.gm <= g.month)::BIGINT
           AS active_12m,
       (SELECT count(*) FROM (SELECT donor_id, min(gm) AS fm FROM m GROUP BY 1) x WHERE x.fm = g.month)::BIGINT
           AS new_in_month,
       (SELECT count(*) FROM m WHERE m.gm = g.month)::BIGINT AS gave_in_month
FROM grid g
"""

# --------------------------------------------------------------- intervals


def gift_intervals(donations: DataFrame) -> DataFrame:
    """Per supporter id with two or more gift days: number of gaps between
    consecutive gift days, their mean, median and maximum in days."""
    days = _gift_days(donations)
    by_date = Window.partitionBy("donor_id").orderBy("donation_date")
    gaps = days.select(
        "donor_id", F.datediff("donation_date", F.lag("donation_date").over(by_date)).alias("gap")
    ).where(F.col("gap").isNotNull())
    return gaps.groupBy("donor_id").agg(
        F.count(F.lit(1)).cast(LongType()).alias("gaps"),
        F.avg("gap").cast(DoubleType()).alias("mean_gap"),
        F.median("gap").cast(DoubleType()).alias("median_gap"),
        F.max("gap").cast(IntegerType()).alias("max_gap"),
    )


GIFT_INTERVALS_SQL = f"""
WITH {GIFTS_CTE},
days AS (SELECT DISTINCT donor_id, donation_date FROM gifts WHERE donor_id IS NOT NULL AND donation_date IS NOT NULL),
g AS (SELECT donor_id, donation_date - lag(donation_date) OVER (PARTITION BY donor_id ORDER BY donation_date) AS gap
      FROM days)
SELECT donor_id, count(*)::BIGINT AS gaps, avg(gap)::DOUBLE AS mean_gap, median(gap)::DOUBLE AS median_gap,
       max(gap)::INTEGER AS max_gap
FROM g WHERE gap IS NOT NULL GROUP BY donor_id
"""

# Months with a gift, out of the last twelve, that make a regular giver.
REGULAR_MIN_MONTHS = 10


def regular_givers(donations: DataFrame, as_of, min_months: int = REGULAR_MIN_MONTHS) -> DataFrame:
    """Supporter ids giving in at least ``min_months`` distinct months of
    the twelve calendar months ending with ``as_of``'s month, up to
    ``as_of``: months given, gifts, total and average gift."""
    when = as_date(as_of)
    start = F.add_months(F.trunc(when, "month"), -11)
    window_gifts = _dated(donations).where(
        (F.col("amount") > 0) & (F.col("donation_date") >= start) & (F.col("donation_date") <= when)
    )
    per_donor = window_gifts.groupBy("donor_id").agg(
        F.count_distinct(F.trunc("donation_date", "month")).alias("months_given"),
        F.count(F.lit(1)).alias("gifts"),
        F.sum("amount").alias("total"),
    )
    return per_donor.where(F.col("months_given") >= min_months).select(
        "donor_id",
        F.col("months_given").cast(IntegerType()),
        F.col("gifts").cast(LongType()),
        F.col("total").cast(DecimalType(20, 2)),
        (F.col("total") / F.col("gifts")).cast(DoubleType()).alias("avg_gift"),
    )


REGULAR_GIVERS_SQL = f"""
WITH {GIFTS_CTE}
SELECT donor_id, count(DISTINCT date_trunc('month', donation_date))::INTEGER AS months_given,
       count(*)::BIGINT AS gifts, sum(amount)::DECIMAL(20,2) AS total, (sum(amount) / count(*))::DOUBLE AS avg_gift
FROM gifts
WHERE donor_id IS NOT NULL AND amount > 0 AND donation_date <= DATE '$as_of'
  AND donation_date >= date_trunc('month', DATE '$as_of') - INTERVAL 11 MONTH
GROUP BY donor_id HAVING count(DISTINCT date_trunc('month', donation_date)) >= $min_months
"""

# ------------------------------------------------------------------ quintiles


def _quintile(position: str, total: str):
    return (F.floor((F.col(position) - 1) * 5 / F.col(total)) + 1).cast(IntegerType())


def rfm_scores(donors: DataFrame, donations: DataFrame, as_of) -> DataFrame:
    """Recency, frequency and value scores from 1 to 5 (5 best) by quintile
    of position: recency most recent last, frequency and value ascending,
    NULLs first and ties by donor_id. Runs Spark jobs when called (three
    range-partitioned rankings)."""
    from giftlens.operators.donors import rfm_segments

    rfm = rfm_segments(donors, donations, as_of).select("donor_id", "recency_days", "frequency", "lifetime_value")
    r = with_global_position(
        rfm.select("donor_id", "recency_days"), [F.col("recency_days").desc_nulls_first(), F.col("donor_id")], "p"
    ).select("donor_id", _quintile("p", "p_of").alias("r_score"))
    f = with_global_position(
        rfm.select("donor_id", "frequency"), [F.col("frequency").asc(), F.col("donor_id")], "p"
    ).select("donor_id", _quintile("p", "p_of").alias("f_score"))
    m = with_global_position(
        rfm.select("donor_id", "lifetime_value"), [F.col("lifetime_value").asc_nulls_first(), F.col("donor_id")], "p"
    ).select("donor_id", _quintile("p", "p_of").alias("m_score"))
    out = r.join(f, "donor_id").join(m, "donor_id")
    return out.select(
        "donor_id", "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
        .alias("rfm_code"),
    )


# Top shares of supporter ids reported by the concentration table, in percent.
PARETO_SHARES = [1, 5, 10, 20, 50]


def donor_pareto(donations: DataFrame, shares: list[int] | None = None) -> DataFrame:
    """Concentration of income: for each top share q% of supporter ids by
    value, the number of ids (ceil(q n / 100)), their income and its share
    of all income. Runs Spark jobs when called (a range-partitioned
    ranking)."""
    shares = shares or PARETO_SHARES
    values = (
        current_gifts(donations)
        .where(F.col("donor_id").isNotNull())
        .groupBy("donor_id")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("value"))
    )
    ranked = with_global_position(values, [F.col("value").desc(), F.col("donor_id")], "p")
    tops = {q: F.ceil(F.col("p_of") * q / 100) for q in shares}
    wide = ranked.agg(
        F.max("p_of").alias("n"),
        F.sum("value").alias("total"),
        *[F.coalesce(F.sum(F.when(F.col("p") <= tops[q], F.col("value"))), F.lit(0)).alias(f"i{q}") for q in shares],
    )
    stacked = ", ".join(f"{q}, i{q}" for q in shares)
    rows = wide.select(
        F.coalesce("n", F.lit(0)).alias("n"), "total", F.expr(f"stack({len(shares)}, {stacked}) AS (top_pct, income)")
    )
    return rows.select(
        F.col("top_pct").cast(IntegerType()),
        F.ceil(F.col("n") * F.col("top_pct") / 100).cast(LongType()).alias("top_donors"),
        F.col("income").cast(DecimalType(20, 2)),
        F.when(F.col("total") != 0, F.col("income").cast(DoubleType()) * 100 / F.col("total").cast(DoubleType())).alias("income_share"),
    )


DONOR_PARETO_SQL = f"""
WITH {GIFTS_CTE},
v AS (SELECT donor_id, coalesce(sum(amount), 0) AS value FROM gifts WHERE donor_id IS NOT NULL GROUP BY 1),
r AS (SELECT value, row_number() OVER (ORDER BY value DESC, donor_id) AS p FROM v),
n AS (SELECT count(*) AS n, sum(value) AS t FROM v),
q AS (SELECT unnest([1, 5, 10, 20, 50]) AS top_pct)
SELECT q.top_pct::INTEGER AS top_pct, ceil(n.n * q.top_pct / 100)::BIGINT AS top_donors,
       coalesce((SELECT sum(value) FROM r WHERE p <= ceil(n.n * q.top_pct / 100)), 0)::DECIMAL(20,2) AS income,
       CASE WHEN n.t <> 0 THEN (coalesce((SELECT sum(value) FROM r WHERE p <= ceil(n.n * q.top_pct / 100)), 0)
            * 100 / n.t)::DOUBLE END AS income_share
FROM q, n
"""
