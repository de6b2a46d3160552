"""Streaming jobs: splitting the gift export into micro-batches and stopping
and restarting from the checkpoint leave the same result as one pass."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from giftlens.plans import streaming_jobs
from giftlens.plans.reference import reference_sql
from tests.compare import assert_same, duck

JOBS = ["gift_stream_load", "stream_campaign_totals", "stream_donor_last_gift", "stream_daily_income",
        "stream_quality_counts"]


def _split_export(data_dir, folder, parts):
    table = pq.read_table(os.path.join(data_dir, "donations.parquet")).sort_by("recorded_at")
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("name", JOBS)
def test_restart_gives_same_result(spark, odd_dir, name):
    work = tempfile.mkdtemp(prefix="stream-work-")
    source = tempfile.mkdtemp(prefix="stream-src-")
    staging = tempfile.mkdtemp(prefix="stream-stage-")
    paths = _split_export(odd_dir, staging, 5)
    job = getattr(streaming_jobs, name)
    # First run sees two files, one micro-batch each, then stops.
    for p in paths[:2]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    job(spark, odd_dir, work_dir=work, max_files_per_trigger=1, source=source).count()
    # The rest arrives; the second run resumes from the checkpoint.
    for p in paths[2:]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    result = job(spark, odd_dir, work_dir=work, max_files_per_trigger=2, source=source)
    assert_same(result, duck(odd_dir), reference_sql()[name])
