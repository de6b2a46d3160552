"""Jobs whose purpose is to store tables: loads, the nightly report run,
the gift upsert, change-feed application and erasure.

Every table is published as a new committed run (``giftlens.sources.store``),
so a job stopped midway and started again ends in the same state, and no
earlier table is deleted or overwritten in place. Where a job is also
registered as a query, the query form returns the stored result read back.

``run_`` jobs report as of today unless they are given a date; the query forms
use the fixed dates of ``giftlens.plans``, so that their results stay the same.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from giftlens.operators import campaigns as camp
from giftlens.operators import changes as chg
from giftlens.operators import claims as clm
from giftlens.operators import facts as fct
from giftlens.operators import giving as giv
from giftlens.operators import income as inc
from giftlens.operators import outreach as out
from giftlens.operators import quality as qual
from giftlens.operators import reports as rep
from giftlens.operators import breakdowns as brk
from giftlens.operators import records as rec
from giftlens.operators.donors import gift_totals
from giftlens.operators.gifts import current_gifts, report_gifts
from giftlens.operators.scale import checkpoint_dir, stored
from giftlens.plans import LAST_CLAIM, LOAD_DATE, REPORT_DATE
from giftlens.sources import loaders
from giftlens.sources import store
from giftlens.sources.tables import read_campaigns, read_donations, read_donor_updates, read_donors


def default_output(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's tables inside the session's shared
    checkpoint folder, used when the caller names none."""
    return f"{checkpoint_dir(spark).rstrip('/')}/giftlens-{job}-{uuid.uuid4().hex[:12]}"


# -------------------------------------------------------------------- loads


def _publish_load(load: loaders.Load, out_dir: str, name: str) -> dict:
    tables = {name: load.table, f"{name}_quarantine": load.quarantine, f"{name}_load_counts": load.counts}
    store.publish_all(tables, out_dir)
    return store.read_latest(load.table.sparkSession, out_dir, f"{name}_load_counts").first().asDict()


def run_load_donors(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the clean supporter table, its quarantine list and load counts."""
    return _publish_load(loaders.load_donors(read_donors(spark, data_dir)), out_dir, "donors")


def run_load_donations(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.date | None = None) -> dict:
    """Write the accepted gift table, the quarantined gifts with their rule
    and the load counts. The classified gifts are checkpointed once, so
    both tables come from one pass over the export."""
    checkpoint_dir(spark)
    donations = read_donations(spark, data_dir)
    classified = loaders.classify_gifts(
        donations, read_donors(spark, data_dir), read_campaigns(spark, data_dir), as_of or dt.date.today()
    ).checkpoint()
    table = classified.where(F.col("reject_rule").isNull()).select(*loaders.GIFT_COLUMNS)
    quarantine = classified.where(F.col("reject_rule").isNotNull()).withColumnRenamed("reject_rule", "rule")
    return _publish_load(
        loaders.Load(table, quarantine, loaders.gift_load_counts(donations, classified)), out_dir, "donations"
    )


def run_load_campaigns(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the campaign dimension and the list of runs ending before they start."""
    return _publish_load(loaders.load_campaigns(read_campaigns(spark, data_dir)), out_dir, "campaigns")


def _stored(spark: SparkSession, data_dir: str, job: Callable, table: str, **dates: dt.date) -> DataFrame:
    """Run a job into a fresh folder and read back the table that it stored."""
    out_dir = default_output(spark, table)
    job(spark, data_dir, out_dir, **dates)
    return store.read_latest(spark, out_dir, table)


def load_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, run_load_donors, "donors")


def load_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, run_load_donations, "donations", as_of=LOAD_DATE)


def load_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, run_load_campaigns, "campaigns")


# ---------------------------------------------------------- nightly reports

REPORT_ROWS_SCHEMA = StructType([StructField("report", StringType()), StructField("row_count", LongType())])


def report_tables(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> dict[str, DataFrame]:
    """The six report tables of the nightly run, on the same inputs. The gift export is
    read twice: for the current gifts, which all reports share, and for orphan ids.
    Reports on supporters share the totals of each supporter's gifts."""
    donors = read_donors(spark, data_dir)
    donations = read_donations(spark, data_dir)
    campaigns = read_campaigns(spark, data_dir)
    gifts = report_gifts(donations)
    totals = stored(gift_totals(gifts).drop("first_gift"))
    return {
        "validation_report": qual.validation_report(donors, donations, as_of, gifts, totals),
        "monthly_income": inc.monthly_income(gifts),
        "channel_income": inc.channel_income(donors, totals),
        "segment_distribution": rep.segment_distribution(donors, totals, as_of),
        "campaign_rag": camp.campaign_rag(gifts, campaigns),
        "headline_kpis": rep.headline_kpis(donors, gifts, as_of, totals),
    }


def run_nightly_reports(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Validate, build and store the six report tables under ``out_dir``,
    each replacing the previous run's table whole. Returns one row per
    report with the rows read back from storage.

    The reports are independent, so Spark runs their jobs side by side, and
    readers see the new reports all at once."""
    tables = report_tables(spark, data_dir, as_of or dt.date.today())
    run = store.publish_all(tables, out_dir)
    return spark.createDataFrame(
        [(name, spark.read.parquet(store.run_dir(out_dir, name, run)).count()) for name in tables], REPORT_ROWS_SCHEMA
    )


def nightly_reports(spark: SparkSession, data_dir: str, as_of=REPORT_DATE) -> DataFrame:
    return run_nightly_reports(spark, data_dir, default_output(spark, "reports"), as_of)


# --------------------------------------------------------------- gift upsert


def run_gift_upsert(spark: SparkSession, data_dir: str, table_base: str, name: str = "gifts") -> DataFrame:
    """Merge the gift rows loaded since the last run into the gift table.

    The high-water mark (latest ``recorded_at`` merged) is stored with each
    committed run. A run takes rows after it, unions them with the table and
    keeps each gift's latest version; a stopped run commits nothing, so
    running again gives the same table.
    """
    donations = read_donations(spark, data_dir)
    last = store.latest_commit(spark, table_base, name)
    previous = store.read_latest(spark, table_base, name)
    fresh = donations if last is None or last["high_water"] is None else donations.where(
        F.col("recorded_at") > F.lit(last["high_water"])
    )
    mark = fresh.agg(F.max("recorded_at").alias("m")).collect()[0]["m"]
    if mark is None:
        return previous if previous is not None else current_gifts(donations.limit(0))
    merged = fresh if previous is None else previous.unionByName(fresh)
    table = current_gifts(merged)
    store.publish(table, table_base, name, high_water=mark)
    return store.read_latest(spark, table_base, name)


def gift_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_gift_upsert(spark, data_dir, default_output(spark, "upsert"))


# -------------------------------------------------------- change feed, erasure


def donor_change_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, run_donor_change_apply, "donors")


def run_donor_change_apply(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Publish the supporter table with the change feed applied."""
    applied = chg.donor_change_apply(read_donors(spark, data_dir), read_donor_updates(spark, data_dir))
    return store.publish(applied, out_dir, "donors")


def donor_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, run_donor_history_versions, "donor_history")


def run_donor_history_versions(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    versions = chg.donor_history_versions(read_donors(spark, data_dir), read_donor_updates(spark, data_dir))
    return store.publish(versions, out_dir, "donor_history")


def gdpr_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, run_gdpr_erasure, "erasure_audit")


def run_gdpr_erasure(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Publish the supporter and gift tables with erased supporters removed
    and their gifts detached, and the audit rows, in one commit. Folders of
    earlier runs still hold the erased records: remove them by the storage's
    own retention rules."""
    donors, donations, updates = (
        read_donors(spark, data_dir), read_donations(spark, data_dir), read_donor_updates(spark, data_dir)
    )
    kept, detached = chg.apply_erasure(donors, donations, updates)
    audit = chg.gdpr_erasure(donors, donations, updates)
    return store.publish_all({"donors": kept, "donations": detached, "erasure_audit": audit}, out_dir)


# --------------------------------------------------- record maintenance, exports


def merge_duplicate_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, run_merge_duplicate_donors, "gifts_merged")


def run_merge_duplicate_donors(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Publish the re-pointed gift table and the merged-to-survivor map."""
    donors = read_donors(spark, data_dir)
    gifts = rec.merge_duplicate_donors(donors, read_donations(spark, data_dir))
    mapping = rec.survivor_map(donors).where(F.col("donor_id") != F.col("survivor"))
    return store.publish_all({"gifts_merged": gifts, "merged_donor_map": mapping}, out_dir)


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.refund_matching(read_donations(spark, data_dir))


def run_annual_giving_statement(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    return store.publish(giv.annual_giving_statement(read_donations(spark, data_dir)), out_dir, "annual_statements")


def run_donor_360(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.date | None = None) -> str:
    return store.publish(
        giv.donor_360(read_donors(spark, data_dir), read_donations(spark, data_dir), as_of or dt.date.today()), out_dir, "donor_360"
    )


def run_gift_aid_claim_batch(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.date | None = None) -> str:
    return store.publish(
        brk.gift_aid_claim_batch(read_donors(spark, data_dir), read_donations(spark, data_dir), as_of or dt.date.today()),
        out_dir,
        "gift_aid_claims",
    )


def annual_giving_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, run_annual_giving_statement, "annual_statements")


def donor_360(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, run_donor_360, "donor_360", as_of=REPORT_DATE)


def gift_aid_claim_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, run_gift_aid_claim_batch, "gift_aid_claims", as_of=REPORT_DATE)


# ----------------------------------------------------- claims, facts, outreach


def run_gift_aid_claim_ledger(spark: SparkSession, data_dir: str, out_dir: str, last_claim: dt.date | None = None) -> DataFrame:
    """Add the claims made since the last run, up to ``last_claim`` (today, unless
    given), to the stored ledger and return all of it. The date claimed up to is
    stored with each run, so making the same claim again adds nothing."""
    name = "gift_aid_ledger"
    last_claim = last_claim or dt.date.today()
    last = store.latest_commit(spark, out_dir, name)
    following = last and (last["high_water"].date().replace(day=1) + dt.timedelta(days=31)).replace(day=1)
    if last is None or following <= last_claim:
        ledger = clm.gift_aid_claim_ledger(read_donors(spark, data_dir), read_donations(spark, data_dir), last_claim)
        if last is not None:
            ledger = clm.further_claims(ledger, store.read_all(spark, out_dir, name), following)
        store.publish(ledger, out_dir, name, high_water=dt.datetime.combine(last_claim, dt.time()))
    return store.read_all(spark, out_dir, name)


def gift_aid_claim_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_gift_aid_claim_ledger(spark, data_dir, default_output(spark, "claims"), LAST_CLAIM)


def run_gift_fact_table(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    facts = fct.gift_fact_table(
        read_donors(spark, data_dir),
        read_donations(spark, data_dir),
        read_donor_updates(spark, data_dir),
        read_campaigns(spark, data_dir),
    )
    return store.publish(facts, out_dir, "gift_facts")


def gift_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, run_gift_fact_table, "gift_facts")


def run_month_end_snapshots(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.date | None = None) -> str:
    snapshots = fct.month_end_snapshots(read_donors(spark, data_dir), read_donations(spark, data_dir), as_of or dt.date.today())
    return store.publish(snapshots, out_dir, "month_end_snapshots")


def month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, run_month_end_snapshots, "month_end_snapshots", as_of=REPORT_DATE)


def run_outreach_list(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.date | None = None) -> str:
    """Store every supporter's decision, and the list of those to contact."""
    checkpoint_dir(spark)
    decisions = out.outreach_list(
        read_donors(spark, data_dir), read_donor_updates(spark, data_dir), read_donations(spark, data_dir), as_of or dt.date.today()
    ).checkpoint()
    contacts = decisions.where(F.col("decision") == out.CONTACT)
    return store.publish_all({"outreach_decisions": decisions, "contact_list": contacts}, out_dir)


def outreach_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, run_outreach_list, "outreach_decisions", as_of=REPORT_DATE)
