"""Check that each job with a DuckDB reference query matches its columns, types and rows."""

import pytest

from tarry.jobs import discover_jobs
from tests.compare import assert_matches_sql, get_reference_sql

JOBS = {name: job for name, job in discover_jobs().items() if get_reference_sql(job)}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_dir, name):
    job = JOBS[name]
    assert (
        assert_matches_sql(job(spark, data_dir), get_reference_sql(job), data_dir) > 0
    )
