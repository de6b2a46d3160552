"""Hand-built edge cases with answers worked out from the business rules.

All rows here are made up for the test. Reporting date is 2024-12-31.
"""

import datetime as dt
from decimal import Decimal

import pytest
from giftlens.operators import income as inc
from giftlens.operators import quality as qual
from giftlens.operators import reports as rep
from giftlens.sources.tables import CAMPAIGNS_SCHEMA, DONATIONS_SCHEMA, DONORS_SCHEMA

AS_OF = dt.date(2024, 12, 31)
D = dt.date


def _ts(day):
    return dt.datetime.combine(day or D(2025, 1, 1), dt.time(9, 0))


@pytest.fixture(scope="module")
def tables(spark):
    donors = [
        ("D01", "Individual", "Online", "North", D(2020, 1, 1), True),
        ("D02", "Individual", "Online", "North", D(2020, 1, 1), None),
        ("D03", "Corporate", "Online", "North", D(2020, 1, 1), False),
        ("D04", "Individual", "Event", None, D(2021, 5, 5), True),
        ("D05", "Trust/Foundation", "Event", None, D(2021, 5, 5), True),
        ("D06", "Individual", "Referral", "South", D(2021, 6, 1), None),
        ("D07", "Individual", "Legacy", "South", D(2021, 7, 1), True),
        ("D08", "Individual", "Direct Mail", "South", D(2021, 8, 1), True),
        ("D09", "Individual", "Referral", "East", D(2021, 9, 1), True),
    ]
    gifts = [
        ("G01", "D01", "2000.00", D(2023, 10, 10), "A", True),
        ("G02", "D01", "2000.00", D(2023, 11, 10), "A", False),
        ("G03", "D01", "1000.00", D(2024, 1, 1), "A", True),     # exactly 5000, 3 gifts, 365 days
        ("G04", "D02", "8496.00", D(2024, 6, 15), "B", False),   # 84.96% of target
        ("G05", "D03", "850.00", D(2023, 12, 31), "C", True),    # 12 months but 366 days; 85%
        ("G06", "D04", "999.99", D(2024, 12, 31), "Z", None),    # a penny under mid-level; zero target
        ("G07", "D05", "10.00", D(2022, 12, 31), "U", False),    # exactly 24 months
        ("G08", "D07", "20.00", D(2022, 1, 1), "U", False),      # exactly 1095 days
        ("G09", "D08", "-5.00", D(2021, 12, 31), "U", False),    # 1096 days; negative
        ("G10", "X99", "30.00", D(2024, 6, 20), None, True),     # orphan; NULL campaign
        ("G11", "X99", None, D(2024, 6, 21), "U", False),        # same orphan, NULL amount
        ("G12", "D09", "40.00", None, "U", False),               # NULL date
    ]
    rows = [
        (g, d, None if a is None else Decimal(a), day, c, None, ga, _ts(day)) for g, d, a, day, c, ga in gifts
    ]
    # An exact repeat of G01 and an older, superseded version of G03.
    rows.append(rows[0])
    rows.append(("G03", "D01", Decimal("9999.00"), D(2024, 1, 1), "A", None, True, dt.datetime(2023, 12, 1)))
    campaigns = [
        (name, name, D(2020, 1, 1), None, Decimal(t), "Online")
        for name, t in [("A", "5000"), ("B", "10000"), ("C", "1000"), ("Z", "0"), ("E", "100")]
    ]
    return (
        spark.createDataFrame(donors, DONORS_SCHEMA),
        spark.createDataFrame(rows, DONATIONS_SCHEMA),
        spark.createDataFrame(campaigns, CAMPAIGNS_SCHEMA),
    )


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_ingest_counts_rows_as_given(tables):
    donors, donations, _ = tables
    row = qual.ingest_summary(donors, donations).first()
    assert (row.donors, row.donations, row.gross_income) == (9, 14, Decimal("27439.99"))


def test_income_tables(tables):
    donors, donations, _ = tables
    months = inc.monthly_income(donations).orderBy("month").collect()
    assert len(months) == 9
    assert [m.ma3 for m in months[:3]] == [None, None, 8.3333]
    channels = {r.acquisition_channel: r.income for r in inc.channel_income(donors, donations).collect()}
    assert channels == {"Direct Mail": Decimal("-5.00"), "Legacy": Decimal("20.00"), "Referral": Decimal("40.00"),
                        "Event": Decimal("1009.99"), "Online": Decimal("14346.00")}
    assert inc.top_channel(donors, donations).first().acquisition_channel == "Online"


def test_headline_labels(tables):
    donors, donations, _ = tables
    row = rep.headline_kpis(donors, donations, AS_OF).first()
    assert (row.total_income, row.total_gift_aid, row.active_donors) == (Decimal("15440.99"), Decimal("970.0000"), 4)
    assert (row.income_label, row.gift_aid_label, row.donors_label) == ("£0.02M", "£1K", "4")


def test_pareto_share_keeps_its_digits(spark):
    from giftlens.operators.giving import donor_pareto

    gifts = [(f"P{i}", f"D{i}", Decimal(a), D(2024, 1, 1), "A", None, None, _ts(None)) for i, a in enumerate(["1.00", "1.00", "1.00"])]
    rows = {r.top_pct: r.income_share for r in donor_pareto(spark.createDataFrame(gifts, DONATIONS_SCHEMA)).collect()}
    assert abs(rows[1] - 100 / 3) < 1e-12


def test_pacing_of_a_run_that_ends_before_it_starts(spark):
    from giftlens.operators.campaign_runs import campaign_pacing

    runs = [("C1", "A", D(2024, 3, 10), D(2024, 3, 1), Decimal("10"), "Online"), ("C2", "A", D(2024, 3, 10), None, Decimal("10"), "Online")]
    gifts = spark.createDataFrame([], DONATIONS_SCHEMA)
    rows = campaign_pacing(gifts, spark.createDataFrame(runs, CAMPAIGNS_SCHEMA), AS_OF).collect()
    assert {r.campaign_id: r.pct_time for r in rows} == {"C1": 100.0, "C2": None}
