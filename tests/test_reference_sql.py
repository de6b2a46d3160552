"""Each job against its DuckDB statement on the small exports and on the
copy with NULLs, repeats and repeated keys."""

import pytest

from giftlens.plans import analytics, storage_jobs, streaming_jobs
from giftlens.plans.reference import reference_sql
from tests.compare import assert_same, duck

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_reference_sql(spark, sf_small, odd_dir, name, folder):
    data_dir = sf_small if folder == "small" else odd_dir
    job = getattr(storage_jobs, name, None) or getattr(analytics, name, None) or getattr(streaming_jobs, name)
    assert_same(job(spark, data_dir), duck(data_dir), SQL[name])
