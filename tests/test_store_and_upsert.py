"""Versioned tables and the gift upsert."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from giftlens.plans import REPORT_DATE
from giftlens.plans.storage_jobs import report_tables, run_gift_upsert, run_load_donations, run_load_donors, run_nightly_reports
from giftlens.plans.reference import reference_sql
from giftlens.sources import store
from tests.compare import assert_same, duck


def test_publish_replaces_whole_and_ignores_uncommitted(spark):
    base = tempfile.mkdtemp(prefix="store-")
    store.publish(spark.range(5).toDF("x"), base, "t")
    # A run that wrote its folder but stopped before committing stays invisible.
    spark.range(100).toDF("x").write.parquet(store.run_dir(base, "t", "99999999T999999999999-stopped"))
    assert store.read_latest(spark, base, "t").count() == 5
    store.publish(spark.range(3).toDF("x"), base, "t")
    assert store.read_latest(spark, base, "t").count() == 3


def test_upsert_in_batches_equals_one_run(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "donations.parquet")).sort_by("recorded_at")
    cut = rows.num_rows // 3
    src = tempfile.mkdtemp(prefix="upsert-src-")
    base = tempfile.mkdtemp(prefix="upsert-table-")
    # First run: the export holds only the first third of the rows.
    pq.write_table(rows.slice(0, cut), os.path.join(src, "donations.parquet"))
    run_gift_upsert(spark, src, base).count()
    # Later runs see the full export; repeating a run changes nothing.
    pq.write_table(rows, os.path.join(src, "donations.parquet"))
    run_gift_upsert(spark, src, base).count()
    runs = store.commits(spark, base, "gifts").count()
    table = run_gift_upsert(spark, src, base)
    assert store.commits(spark, base, "gifts").count() == runs == 2
    assert_same(table, duck(odd_dir), reference_sql()["gift_upsert"])


def test_nightly_reports_counts_match_reports(spark, sf_small):
    out = tempfile.mkdtemp(prefix="reports-")
    first = run_nightly_reports(spark, sf_small, out, REPORT_DATE)
    again = run_nightly_reports(spark, sf_small, out, REPORT_DATE)
    assert sorted(first.collect()) == sorted(again.collect())
    assert_same(again, duck(sf_small), reference_sql()["nightly_reports"])


def test_loads_write_table_quarantine_and_counts(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="loads-")
    donor_counts = run_load_donors(spark, odd_dir, out)
    donors = store.read_latest(spark, out, "donors")
    assert donor_counts["rows_written"] == donors.count()
    assert donor_counts["rows_read"] == donor_counts["rows_written"] + donor_counts["repeats_dropped"]
    quarantine = store.read_latest(spark, out, "donors_quarantine")
    assert quarantine.where(F.col("rule") == "region_too_long").count() > 0

    gift_counts = run_load_donations(spark, odd_dir, out)
    accepted = store.read_latest(spark, out, "donations")
    rejected = store.read_latest(spark, out, "donations_quarantine")
    assert gift_counts["accepted"] == accepted.count()
    per_rule = {r["rule"]: r["count"] for r in rejected.groupBy("rule").count().collect()}
    for rule, n in per_rule.items():
        assert gift_counts[f"rejected_{rule}"] == n
    total = gift_counts["accepted"] + sum(per_rule.values())
    assert gift_counts["read"] == total + gift_counts["repeated"] + gift_counts["superseded"]


def test_reports_share_one_read_of_the_gifts(spark, sf_small):
    tables = report_tables(spark, sf_small)
    # Only the search for orphans reads the export again.
    assert [name for name, df in tables.items() if any("donations.parquet" in f for f in df.inputFiles())] == ["validation_report"]


def test_reports_on_supporters_share_their_totals(spark, sf_small):
    files = {name: set(df.inputFiles()) for name, df in report_tables(spark, sf_small).items()}
    gifts = files["monthly_income"]
    # These need one row for each supporter and do not go through the gifts again.
    assert not gifts & files["channel_income"] and not gifts & files["segment_distribution"]
    assert files["channel_income"] == files["segment_distribution"] < files["headline_kpis"]


def test_reports_on_shared_inputs_match_their_own_sql(spark, odd_dir):
    sql = reference_sql()
    for name, report in report_tables(spark, odd_dir).items():
        assert_same(report, duck(odd_dir), sql[name])
