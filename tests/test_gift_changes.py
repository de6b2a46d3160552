"""The log of gift changes that the running totals are folded from."""

import datetime as dt
import os
from decimal import Decimal

from giftlens.plans import streaming_jobs
from giftlens.sources import store
from giftlens.sources.tables import DONATIONS_SCHEMA
from giftlens.streaming.gift_streams import CHANGES

DAY = dt.date(2024, 5, 1)


def gift(gift_id, hour, campaign, amount, donor="D1", day=DAY):
    return (gift_id, donor, Decimal(amount), day, campaign, None, True, dt.datetime(2024, 5, 2, hour))


# Made-up loads: the second corrects gift 1 and re-sends gift 2, the third brings an outdated version of gift 1.
LOADS = [
    [gift("1", 1, "Gala", 10), gift("2", 1, "Gala", 5), gift("2", 1, "Gala", 5), gift("3", 1, "Gala", 1), gift("3", 2, "Run", 2)],
    [gift("1", 5, "Run", 12, donor="D2"), gift("2", 1, "Gala", 5)],
    [gift("1", 3, "Walk", 99), gift("4", 6, "Walk", 7, day=dt.date(2024, 6, 1))],
]


def run_loads(spark, tmp_path, job):
    """The job's result after each load, with a restart between them."""
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    for i, rows in enumerate(LOADS):
        spark.createDataFrame(rows, DONATIONS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        yield sorted(tuple(r) for r in job(spark, "", work_dir=work, source=source).collect())
    # What a gift's next version replaces is looked up in the log: no state of every gift is kept in memory.
    assert not os.path.exists(f"{work}/checkpoint/state")
    signs = [(r.donation_id, r.sign) for r in store.read_all(spark, f"{work}/changes", CHANGES).collect()]
    assert sorted(signs) == [("1", -1), ("1", 1), ("1", 1), ("2", 1), ("3", 1), ("4", 1)]


def test_campaign_totals_follow_corrections(spark, tmp_path):
    first, second, third = run_loads(spark, tmp_path, streaming_jobs.stream_campaign_totals)
    assert first == [("Gala", 2, 15, 2), ("Run", 1, 2, 1)]
    assert second == [("Gala", 1, 5, 1), ("Run", 2, 14, 2)]
    assert third == [*second, ("Walk", 1, 7, 1)]


def test_supporter_totals_follow_corrections(spark, tmp_path):
    first, second, third = run_loads(spark, tmp_path, streaming_jobs.stream_donor_last_gift)
    assert first == [("D1", DAY, 3, 17)]
    assert second == [("D1", DAY, 2, 7), ("D2", DAY, 1, 12)]
    assert third == [("D1", dt.date(2024, 6, 1), 3, 14), ("D2", DAY, 1, 12)]
