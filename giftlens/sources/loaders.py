"""Conform the raw CRM exports into clean tables, setting bad values aside.

Each loader returns a ``Load``: the clean table, the quarantine (the key,
the rule broken and, for gifts, the rejected row) and one row of load
counts. All three are lazy DataFrames; ``giftlens.plans.storage_jobs`` writes
them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from giftlens.functions.text import ACQUISITION_CHANNELS, DONOR_TYPES, canonical_choice, clean_text, sql_clean
from giftlens.operators.campaign_runs import with_campaign_names
from giftlens.operators.donors import as_date
from giftlens.operators.gifts import current_gifts
from giftlens.operators.scale import stored
from giftlens.operators.texts import BROADCAST_BYTES, with_clean_texts

# Longest region text the supporter table holds (characters).
REGION_LIMIT = 30

# Gift reject rules, in the order they are tested; a gift takes the first.
REJECT_RULES = ["missing_donor", "orphan_donor", "missing_amount", "negative_amount", "missing_date", "future_date"]

DONOR_COLUMNS = ["donor_id", "donor_type", "acquisition_channel", "region", "first_gift_date", "is_active"]
GIFT_COLUMNS = [
    "donation_id", "donor_id", "amount", "donation_date", "campaign", "fund_type", "gift_aid", "recorded_at",
]
CAMPAIGN_COLUMNS = ["campaign_id", "campaign_name", "start_date", "end_date", "target_amount", "channel"]


@dataclass
class Load:
    table: DataFrame
    quarantine: DataFrame
    counts: DataFrame


# ------------------------------------------------------------------- donors


def clean_donors(donors: DataFrame) -> DataFrame:
    """The supporter table with text conformed, before quarantine rules:
    one row per donor_id; donor type and channel mapped onto their
    canonical spellings (NULL when unmatched); region cleaned, case kept."""
    people = with_clean_texts(donors.dropDuplicates(["donor_id"]), "donor_type", "acquisition_channel", "region", source=donors)
    return people.select(
        "donor_id",
        F.col("donor_type").alias("_type"),
        F.col("acquisition_channel").alias("_channel"),
        "region",
        "first_gift_date",
        "is_active",
    ).select(
        "donor_id",
        canonical_choice(F.col("_type"), DONOR_TYPES).alias("donor_type"),
        canonical_choice(F.col("_channel"), ACQUISITION_CHANNELS).alias("acquisition_channel"),
        "region",
        "first_gift_date",
        "is_active",
        "_type",
        "_channel",
    )


def load_donors(donors: DataFrame) -> Load:
    """Load the supporter export. Quarantine rules: unmatched_donor_type,
    unmatched_acquisition_channel (text present but not a known code) and
    region_too_long (cleaned region over 30 characters)."""
    cleaned = clean_donors(donors)
    table = cleaned.select(*DONOR_COLUMNS)
    rules = [
        ("unmatched_donor_type", F.col("_type").isNotNull() & F.col("donor_type").isNull()),
        ("unmatched_acquisition_channel", F.col("_channel").isNotNull() & F.col("acquisition_channel").isNull()),
        ("region_too_long", F.length("region") > REGION_LIMIT),
    ]
    flagged = cleaned.select(
        "donor_id",
        F.explode(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))).alias("rule"),
    )
    counts = _donor_counts(donors)
    return Load(table, flagged, counts)


def _donor_counts(donors: DataFrame) -> DataFrame:
    """rows_read, repeats_dropped and rows_written in one aggregation: rows
    sharing a donor_id are copies, so written rows are the distinct ids."""
    out = donors.agg(F.count(F.lit(1)).alias("rows_read"), F.count_distinct("donor_id").alias("rows_written"))
    return out.select(
        F.col("rows_read").cast(LongType()),
        (F.col("rows_read") - F.col("rows_written")).cast(LongType()).alias("repeats_dropped"),
        F.col("rows_written").cast(LongType()),
    )


# ---------------------------------------------------------------- donations


def classify_gifts(donations: DataFrame, donors: DataFrame, campaigns: DataFrame, as_of) -> DataFrame:
    """Current gifts with cleaned campaign and fund type and ``reject_rule``,
    the first reject rule the gift breaks (NULL when accepted). Runs Spark jobs
    when called."""
    gifts = current_gifts(donations)
    known = stored(donors.select("donor_id").distinct().withColumn("_known", F.lit(True)))
    size = known.agg(F.sum(F.octet_length("donor_id") + 32)).first()[0] or 0
    # A task holds supporter ids, of which there are few, and need not sort its gifts to look them up.
    known = F.broadcast(known) if size <= BROADCAST_BYTES else known.hint("shuffle_hash")
    checked = gifts.join(known, "donor_id", "left")
    rule = (
        F.when(F.col("donor_id").isNull(), F.lit("missing_donor"))
        .when(F.col("_known").isNull(), F.lit("orphan_donor"))
        .when(F.col("amount").isNull(), F.lit("missing_amount"))
        .when(F.col("amount") < 0, F.lit("negative_amount"))
        .when(F.col("donation_date").isNull(), F.lit("missing_date"))
        .when(F.col("donation_date") > as_date(as_of), F.lit("future_date"))
    )
    cleaned = with_clean_texts(checked.withColumn("reject_rule", rule), "fund_type", source=donations)
    return with_campaign_names(cleaned, campaigns, source=donations).select(*GIFT_COLUMNS, "reject_rule")


def load_donations(donations: DataFrame, donors: DataFrame, campaigns: DataFrame, as_of) -> Load:
    """Load the gift export: the current version of each gift, accepted
    unless it breaks a reject rule (missing or orphan supporter, missing or
    negative amount, missing or future date); rejects are quarantined with
    their rule."""
    classified = classify_gifts(donations, donors, campaigns, as_of)
    table = classified.where(F.col("reject_rule").isNull()).select(*GIFT_COLUMNS)
    quarantine = classified.where(F.col("reject_rule").isNotNull()).withColumnRenamed("reject_rule", "rule")
    return Load(table, quarantine, gift_load_counts(donations, classified))


def _row_hashes(df: DataFrame) -> DataFrame:
    """Two 64-bit hashes of each row, which stand for it where rows are only compared.
    Hashing skips NULLs, so each value is followed by whether it is one."""
    cells = [cell for c in df.columns for cell in (F.col(c), F.col(c).isNull())]
    return df.select(F.xxhash64(*cells).alias("_hash"), F.xxhash64(F.lit(1), *cells).alias("_other_hash"))


def gift_load_counts(donations: DataFrame, classified: DataFrame) -> DataFrame:
    """One row: rows read, exact repeats, superseded versions, accepted and
    rejected per rule."""
    raw = donations.agg(F.count(F.lit(1)).alias("read"))
    distinct = _row_hashes(donations).distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    outcome = classified.agg(
        F.count(F.lit(1)).alias("_gifts"),
        F.count_if(F.col("reject_rule").isNull()).alias("accepted"),
        *[F.count_if(F.col("reject_rule") == r).alias(f"rejected_{r}") for r in REJECT_RULES],
    )
    from giftlens.operators.quality import combine_one_row

    row = combine_one_row(raw, distinct, outcome)
    return row.select(
        F.col("read").cast(LongType()),
        (F.col("read") - F.col("_distinct")).cast(LongType()).alias("repeated"),
        (F.col("_distinct") - F.col("_gifts")).cast(LongType()).alias("superseded"),
        F.col("accepted").cast(LongType()),
        *[F.col(f"rejected_{r}").cast(LongType()) for r in REJECT_RULES],
    )


# ---------------------------------------------------------------- campaigns


def load_campaigns(campaigns: DataFrame) -> Load:
    """Conform the campaign runs: one row per campaign_id with name and
    channel cleaned (case kept); other columns unchanged. Runs ending
    before they start are flagged (rule end_before_start) but kept."""
    runs = campaigns.dropDuplicates(["campaign_id"])
    table = runs.select(
        "campaign_id",
        clean_text("campaign_name").alias("campaign_name"),
        "start_date",
        "end_date",
        "target_amount",
        clean_text("channel").alias("channel"),
    )
    flagged = runs.where(F.col("end_date") < F.col("start_date")).select(
        "campaign_id", F.lit("end_before_start").alias("rule")
    )
    counts = runs.agg(F.count(F.lit(1)).cast(LongType()).alias("rows_written")).select(
        F.col("rows_written")
    )
    return Load(table, flagged, counts)


def _sql_canonical(column: str, choices: list[str]) -> str:
    key = f"lower(regexp_replace({sql_clean(column)}, ' ?/ ?', '/', 'g'))"
    arms = " ".join(f"WHEN '{c.lower()}' THEN '{c}'" for c in choices)
    return f"CASE {key} {arms} END"


LOAD_DONORS_SQL = f"""
SELECT donor_id, {_sql_canonical("donor_type", DONOR_TYPES)} AS donor_type,
       {_sql_canonical("acquisition_channel", ACQUISITION_CHANNELS)} AS acquisition_channel,
       {sql_clean("region")} AS region, first_gift_date, is_active
FROM (SELECT DISTINCT * FROM donors)
"""

LOAD_CAMPAIGNS_SQL = f"""
SELECT campaign_id, {sql_clean("campaign_name")} AS campaign_name, start_date, end_date, target_amount,
       {sql_clean("channel")} AS channel
FROM (SELECT DISTINCT * FROM campaigns)
"""


def _load_donations_sql() -> str:
    from giftlens.operators.gifts import GIFTS_CTE

    return f"""
WITH {GIFTS_CTE},
names AS (SELECT lower(campaign_name) AS k, min(campaign_name) AS spelling FROM campaigns GROUP BY 1),
ok AS (SELECT * FROM gifts g
       WHERE donor_id IS NOT NULL AND donor_id IN (SELECT donor_id FROM donors) AND amount IS NOT NULL
         AND amount >= 0 AND donation_date IS NOT NULL AND donation_date <= DATE '$as_of')
SELECT donation_id, donor_id, amount, donation_date,
       coalesce(n.spelling, {sql_clean("campaign")}) AS campaign, {sql_clean("fund_type")} AS fund_type,
       gift_aid, recorded_at
FROM ok LEFT JOIN names n ON n.k = lower({sql_clean("campaign")})
"""


LOAD_DONATIONS_SQL = _load_donations_sql()
