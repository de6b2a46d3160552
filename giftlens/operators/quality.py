"""Data-quality checks on the supporter and gift exports.

The checks count and list problems; none of them changes the data. Every
check is an aggregation, so Spark combines partial results map-side before
any shuffle, and a supporter id that holds a large share of all gifts costs
no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType

from giftlens.functions.numeric import round_half_even_ratio
from giftlens.operators.gifts import GIFTS_CTE, SUPPORTERS_CTE, current_gifts, report_gifts, supporters
from giftlens.operators.scale import with_group_rank

# Fields that identify a probable duplicate supporter record.
DUPLICATE_KEYS = ["region", "acquisition_channel", "first_gift_date"]


def combine_one_row(*frames: DataFrame) -> DataFrame:
    """Put several one-row aggregates side by side in one row.

    Each input holds one row with its own columns. They are unioned with the
    other columns NULL and folded with ``max``; unlike a cross join, this is
    one aggregation over a union of tiny inputs.
    """
    columns = [c for f in frames for c in f.columns]
    padded = [
        f.select(*[F.col(c) if c in f.columns else F.lit(None).cast(t).alias(c) for c, t in _types(frames, columns)])
        for f in frames
    ]
    union = padded[0]
    for p in padded[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.max(c).alias(c) for c in columns])


def _types(frames, columns):
    types = {}
    for f in frames:
        for field in f.schema.fields:
            types[field.name] = field.dataType
    return [(c, types[c]) for c in columns]


# ---------------------------------------------------------------- ingest_summary


def ingest_summary(donors: DataFrame, donations: DataFrame) -> DataFrame:
    """Control totals of a load, rows as received: supporter rows, gift rows
    and gross income (NULL amounts skipped, 0 when none)."""
    return combine_one_row(
        donors.agg(F.count(F.lit(1)).alias("donors")),
        donations.agg(
            F.count(F.lit(1)).alias("donations"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(DecimalType(20, 2)).alias("gross_income"),
        ),
    )


INGEST_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM donors)::BIGINT AS donors,
       (SELECT count(*) FROM donations)::BIGINT AS donations,
       (SELECT coalesce(sum(amount), 0) FROM donations)::DECIMAL(20,2) AS gross_income
"""

# ---------------------------------------------------------- constraint_violations

# Declared maximum lengths (characters) of the text columns of each table.
COLUMN_LIMITS = {
    "donors": {"donor_id": 10, "donor_type": 20, "acquisition_channel": 30, "region": 30},
    "donations": {"donation_id": 15, "donor_id": 10, "campaign": 40, "fund_type": 20},
    "campaigns": {"campaign_id": 15, "campaign_name": 40, "channel": 20},
}
PRIMARY_KEYS = {"donors": "donor_id", "donations": "donation_id", "campaigns": "campaign_id"}


def _table_checks(df: DataFrame, table: str) -> DataFrame:
    key = PRIMARY_KEYS[table]
    aggs: list[Column] = [
        F.count_if(F.col(key).isNull()).alias(f"{key}|null_key"),
        (F.count(key) - F.count_distinct(key)).alias(f"{key}|duplicate_key"),
    ]
    for column, limit in COLUMN_LIMITS[table].items():
        aggs.append(F.count_if(F.length(column) > limit).alias(f"{column}|too_long"))
    wide = df.agg(*aggs)
    names = wide.columns
    stacked = ", ".join(f"'{n.split('|')[0]}', '{n.split('|')[1]}', `{n}`" for n in names)
    return wide.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(names)}, {stacked}) AS (column_name, rule, violations)"),
    )


def constraint_violations(donors: DataFrame, donations: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Audit of the declared keys and text lengths, rows as given: NULL and
    repeated primary keys, gift supporter ids with no supporter row, and text
    longer than its declared limit. One row per check, zeros included."""
    # Unmatched supporter references: aggregate gifts per id first, so the
    # anti join sees one row per id whatever the skew of the gift table.
    per_id = donations.where(F.col("donor_id").isNotNull()).groupBy("donor_id").agg(F.count(F.lit(1)).alias("n"))
    unmatched = per_id.join(donors.select("donor_id").distinct(), "donor_id", "left_anti")
    foreign = unmatched.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(
        F.lit("donations").alias("table_name"),
        F.lit("donor_id").alias("column_name"),
        F.lit("foreign_key").alias("rule"),
        F.col("violations"),
    )
    parts = [_table_checks(donors, "donors"), _table_checks(donations, "donations"), foreign,
             _table_checks(campaigns, "campaigns")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "rule", F.col("violations").cast(LongType()))


def _constraint_sql() -> str:
    parts = []
    for table, key in PRIMARY_KEYS.items():
        parts.append(f"SELECT '{table}', '{key}', 'null_key', count(*) FILTER (WHERE {key} IS NULL) FROM {table}")
        parts.append(f"SELECT '{table}', '{key}', 'duplicate_key', count({key}) - count(DISTINCT {key}) FROM {table}")
        for column, limit in COLUMN_LIMITS[table].items():
            parts.append(
                f"SELECT '{table}', '{column}', 'too_long', count(*) FILTER (WHERE length({column}) > {limit}) FROM {table}"
            )
    parts.append(
        "SELECT 'donations', 'donor_id', 'foreign_key', count(*) FROM donations g "
        "WHERE g.donor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM donors d WHERE d.donor_id = g.donor_id)"
    )
    body = "\nUNION ALL ".join(parts)
    return (
        "SELECT col0 AS table_name, col1 AS column_name, col2 AS rule, col3::BIGINT AS violations FROM (\n"
        + body.replace("SELECT '", "SELECT '", 1)
        + ") t(col0, col1, col2, col3)"
    )


CONSTRAINT_VIOLATIONS_SQL = _constraint_sql()

# --------------------------------------------------------------------- duplicates


def duplicate_donors(donors: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Supporter records that repeat an earlier record's region, channel and
    first gift date (NULL matching NULL), ranked by donor_id within each match;
    the first of each match is not listed. Ranks come from global positions
    over ranges, so a match group holding a large share of the supporters
    (a default first gift date, say) is not ranked in one task."""
    keys = keys or DUPLICATE_KEYS
    ranked = with_group_rank(supporters(donors), keys, [F.col("donor_id")], "duplicate_rank")
    return ranked.where(F.col("duplicate_rank") > 1).select(
        "donor_id", "region", "acquisition_channel", "first_gift_date",
        F.col("duplicate_rank").cast(IntegerType()),
    )


def duplicate_donor_count(donors: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row: supporter records beyond the first on the same match key."""
    keys = keys or DUPLICATE_KEYS
    groups = supporters(donors).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast(LongType()).alias("duplicate_donors"))


DUPLICATE_DONOR_COUNT_SQL = f"""
WITH {SUPPORTERS_CTE}
SELECT coalesce(sum(n - 1), 0)::BIGINT AS duplicate_donors
FROM (SELECT count(*) AS n FROM supporters GROUP BY region, acquisition_channel, first_gift_date)
"""


def dedup_donors(donors: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The supporter with the lowest donor_id of each match group, all
    columns unchanged. A grouped ``min`` finds the survivors, so a very large
    group is reduced map-side instead of being ranked in one task."""
    keys = keys or DUPLICATE_KEYS
    people = supporters(donors)
    survivors = people.groupBy(*keys).agg(F.min("donor_id").alias("donor_id")).select("donor_id")
    return people.join(survivors, "donor_id", "left_semi").select(
        "donor_id", "donor_type", "acquisition_channel", "region", "first_gift_date", "is_active"
    )


DEDUP_DONORS_SQL = f"""
WITH {SUPPORTERS_CTE}
SELECT * FROM supporters
WHERE donor_id IN (SELECT min(donor_id) FROM supporters GROUP BY region, acquisition_channel, first_gift_date)
"""

# ------------------------------------------------------------------ gift checks


def orphan_donor_ids(donors: DataFrame, donations: DataFrame) -> DataFrame:
    """Distinct supporter ids on gift rows (any version) with no supporter
    record. A NULL id is one orphan value."""
    ids = donations.select("donor_id").distinct()
    known = donors.select("donor_id").distinct()
    return ids.join(known, ids["donor_id"] == known["donor_id"], "left_anti").select(ids["donor_id"])


ORPHAN_DONOR_IDS_SQL = """
SELECT DISTINCT donor_id FROM donations g
WHERE g.donor_id IS NULL OR NOT EXISTS (SELECT 1 FROM donors d WHERE d.donor_id = g.donor_id)
"""


def negative_amount_count(donations: DataFrame) -> DataFrame:
    """One row: gifts with an amount below zero (zero and NULL pass)."""
    return current_gifts(donations).agg(F.count_if(F.col("amount") < 0).cast(LongType()).alias("negative_amounts"))


NEGATIVE_AMOUNT_COUNT_SQL = f"""
WITH {GIFTS_CTE}
SELECT count(*) FILTER (WHERE amount < 0)::BIGINT AS negative_amounts FROM gifts
"""

# Gift columns counted by the completeness check; month and year derive from
# donation_date, so a missing date empties three cells.
COMPLETENESS_COLUMNS = ["donation_id", "donor_id", "amount", "donation_date", "campaign", "gift_aid"]


def data_completeness(donations: DataFrame) -> DataFrame:
    """One row: 100 x (1 - empty cells / (8 x gifts)) over the gift columns
    plus month and year, at one decimal, half to even; NULL without gifts."""
    gifts = current_gifts(donations)
    empty = sum(
        (F.count_if(F.col(c).isNull()) for c in COMPLETENESS_COLUMNS),
        F.lit(0),
    ) + F.count_if(F.col("donation_date").isNull()) * 2
    counted = gifts.agg(F.count(F.lit(1)).alias("n"), empty.alias("empty"))
    # 10 x percentage = 1000 x (8n - empty) / 8n = 125 x (8n - empty) / n
    tenths = round_half_even_ratio((F.col("n") * 8 - F.col("empty")) * 125, F.col("n"))
    return counted.select((tenths.cast(DoubleType()) / F.lit(10.0)).alias("completeness_pct"))


DATA_COMPLETENESS_SQL = f"""
WITH {GIFTS_CTE},
c AS (
    SELECT count(*)::HUGEINT AS n,
           (count(*) FILTER (WHERE donation_id IS NULL) + count(*) FILTER (WHERE donor_id IS NULL)
            + count(*) FILTER (WHERE amount IS NULL) + 3 * count(*) FILTER (WHERE donation_date IS NULL)
            + count(*) FILTER (WHERE campaign IS NULL) + count(*) FILTER (WHERE gift_aid IS NULL))::HUGEINT AS e
    FROM gifts),
r AS (SELECT n, 125 * (8 * n - e) AS a FROM c WHERE n > 0),
q AS (SELECT n, a, a // n AS q, a - (a // n) * n AS rem FROM r)
SELECT (SELECT (CASE WHEN 2 * rem > n OR (2 * rem = n AND q % 2 = 1) THEN q + 1 ELSE q END)::DOUBLE / 10 FROM q)
       AS completeness_pct
"""

# ------------------------------------------------------------ validation_report


def validation_report(
    donors: DataFrame, donations: DataFrame, as_of, gifts: DataFrame | None = None, totals: DataFrame | None = None
) -> DataFrame:
    """The five headline data checks in one row: duplicate supporter records,
    orphan supporter ids, negative gifts, supporters due a retention review
    and the completeness percentage.

    Orphans are sought in all versions of the gifts, so the export is read for
    them; the other checks use ``gifts``, from ``report_gifts`` if not given, and
    the retention review ``totals``, the ``gift_totals`` of the gifts, if given."""
    from giftlens.operators.donors import suppression_review

    gifts = report_gifts(donations) if gifts is None else gifts
    return combine_one_row(
        duplicate_donor_count(donors),
        orphan_donor_ids(donors, donations).agg(F.count(F.lit(1)).cast(LongType()).alias("orphan_donor_ids")),
        negative_amount_count(gifts),
        suppression_review(gifts if totals is None else totals, as_of).agg(F.count(F.lit(1)).cast(LongType()).alias("suppression_review")),
        data_completeness(gifts),
    ).select("duplicate_donors", "orphan_donor_ids", "negative_amounts", "suppression_review", "completeness_pct")


def _validation_sql() -> str:
    from giftlens.operators.donors import SUPPRESSION_REVIEW_SQL

    def scalar(sql):
        return "(" + sql.strip() + ")"

    return (
        "SELECT "
        + scalar(DUPLICATE_DONOR_COUNT_SQL) + " AS duplicate_donors, "
        + "(SELECT count(*) FROM (" + ORPHAN_DONOR_IDS_SQL + "))::BIGINT AS orphan_donor_ids, "
        + scalar(NEGATIVE_AMOUNT_COUNT_SQL) + " AS negative_amounts, "
        + "(SELECT count(*) FROM (" + SUPPRESSION_REVIEW_SQL.replace("$days", "1095") + "))::BIGINT AS suppression_review, "
        + scalar(DATA_COMPLETENESS_SQL) + " AS completeness_pct"
    )


VALIDATION_REPORT_SQL = _validation_sql()
