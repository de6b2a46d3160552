"""Worked examples of the claim ledger, gift facts, snapshots and recruitment
value, and of jobs that store several tables. All rows are made up."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from giftlens.operators.claims import gift_aid_claim_ledger
from giftlens.operators.outreach import recruitment_value
from giftlens.plans import LAST_CLAIM, storage_jobs
from giftlens.sources import store
from giftlens.sources.tables import CAMPAIGNS_SCHEMA, DONATIONS_SCHEMA, DONORS_SCHEMA

D = dt.date
AT = dt.datetime


def gift(key, donor, amount, day, loaded, campaign="Spring", aid=True):
    return key, donor, None if amount is None else Decimal(amount), day, campaign, None, aid, loaded


@pytest.fixture(scope="module")
def donors(spark):
    rows = [("D1", "individual ", "Online", "North", None, True), ("D2", "Corporate", "Event", "South", None, True)]
    return spark.createDataFrame(rows, DONORS_SCHEMA)


def test_ledger_takes_back_corrected_claims(spark, donors):
    gifts = spark.createDataFrame(
        [
            gift("G1", "D1", "100", D(2024, 1, 5), AT(2024, 1, 6)),
            gift("G1", "D1", "100", D(2024, 1, 5), AT(2024, 1, 6)),
            gift("G1", "D1", "60", D(2024, 1, 5), AT(2024, 3, 1)),  # loaded at the claim's moment: next claim
            gift("G2", "D1", "8", D(2024, 4, 1), AT(2024, 1, 2)),  # dated ahead of its loading
            gift("G3", "D1", "8", D(2024, 6, 1), AT(2024, 1, 2)),  # replaced before it counts
            gift("G3", "D1", "8", D(2024, 6, 1), AT(2024, 2, 2), aid=False),
            gift("G4", "D2", "8", D(2024, 1, 1), AT(2024, 1, 2)),
            gift("G5", "D1", None, None, AT(2024, 1, 2)),
        ],
        DONATIONS_SCHEMA,
    )
    rows = gift_aid_claim_ledger(donors, gifts, D(2024, 7, 15)).collect()
    assert sorted((r["donation_id"], r["claim_date"], float(r["change"])) for r in rows) == [
        ("G1", D(2024, 2, 1), 25.0), ("G1", D(2024, 4, 1), -10.0), ("G2", D(2024, 5, 1), 2.0)
    ]


def test_repeated_claim_adds_nothing_and_later_claim_only_adds(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="claims-")
    early = storage_jobs.run_gift_aid_claim_ledger(spark, odd_dir, out, D(2022, 6, 1))
    again = storage_jobs.run_gift_aid_claim_ledger(spark, odd_dir, out, D(2022, 6, 1))
    assert early.count() == again.count() > 0
    full = storage_jobs.run_gift_aid_claim_ledger(spark, odd_dir, out, LAST_CLAIM)
    assert sorted(full.collect()) == sorted(storage_jobs.gift_aid_claim_ledger(spark, odd_dir).collect())


def test_later_claim_takes_back_what_new_records_rule_out(spark):
    def export(kind_of_d1, kind_of_d2):
        folder = tempfile.mkdtemp(prefix="exports-")
        people = [("D1", kind_of_d1, None, None, None, True), ("D2", kind_of_d2, None, None, None, True), ("D3", "Individual", None, None, None, True)]
        gifts = [gift(f"G{i}", f"D{i}", "100", D(2024, 1, 5), AT(2024, 1, 6)) for i in (1, 2, 3)]
        gifts += [gift("G3", "D3", "60", D(2024, 1, 5), AT(2024, 4, 6)), gift("G4", "D3", "8", D(2024, 3, 1), AT(2024, 3, 6))]
        spark.createDataFrame(people, DONORS_SCHEMA).write.parquet(f"{folder}/donors.parquet")
        spark.createDataFrame(gifts, DONATIONS_SCHEMA).write.parquet(f"{folder}/donations.parquet")
        return folder

    out = tempfile.mkdtemp(prefix="claims-")
    storage_jobs.run_gift_aid_claim_ledger(spark, export("Individual", "Corporate"), out, D(2024, 2, 1))
    later = export("Corporate", "Individual")
    rows = storage_jobs.run_gift_aid_claim_ledger(spark, later, out, D(2024, 6, 15)).collect()
    assert sorted((r["donation_id"], r["claim_date"], float(r["change"])) for r in rows) == [
        ("G1", D(2024, 2, 1), 25.0), ("G1", D(2024, 3, 1), -25.0), ("G2", D(2024, 3, 1), 25.0),
        ("G3", D(2024, 2, 1), 25.0), ("G3", D(2024, 5, 1), -10.0), ("G4", D(2024, 4, 1), 2.0),
    ]
    assert storage_jobs.run_gift_aid_claim_ledger(spark, later, out, D(2024, 6, 30)).count() == len(rows)


def test_recruitment_years_start_on_the_recruiting_day(spark):
    loaded = AT(2024, 6, 1)
    gifts = spark.createDataFrame(
        [
            gift("G2", "D1", "10", D(2020, 2, 29), loaded, campaign="Other"),
            gift("G1", "D1", "10", D(2020, 2, 29), loaded, campaign="SPRING "),
            gift("G3", "D1", "5", D(2021, 2, 27), loaded),  # last day of year 1
            gift("G4", "D1", "3", D(2021, 2, 28), loaded),  # first day of year 2
            gift("G5", "D2", None, D(2021, 3, 1), loaded),
        ],
        DONATIONS_SCHEMA,
    )
    campaigns = spark.createDataFrame([("C1", "Spring", D(2020, 1, 1), None, None, "Event")], CAMPAIGNS_SCHEMA)
    rows = recruitment_value(gifts, campaigns, D(2022, 2, 28)).orderBy("year_number").collect()
    assert [tuple(r)[:4] + (float(r["income"]), r["income_per_recruit"]) for r in rows] == [
        ("Spring", 1, 2, 2, 25.0, 12.5), ("Spring", 2, 1, 1, 3.0, 3.0)
    ]


def test_tables_of_a_stopped_run_stay_as_they_were(spark):
    base = tempfile.mkdtemp(prefix="together-")
    store.publish_all({"a": spark.range(2), "b": spark.range(2)}, base)
    broken = spark.range(3).selectExpr("raise_error('stopped') AS id")
    with pytest.raises(Exception, match="stopped"):
        store.publish_all({"a": spark.range(3), "b": broken}, base)
    assert store.read_latest(spark, base, "a").count() == store.read_latest(spark, base, "b").count() == 2
