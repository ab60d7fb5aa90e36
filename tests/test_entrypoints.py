"""Folder-level jobs compared with their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same
from eventlens.operators import derive, estimate
from eventlens.plans import jobs

CASES = [
    (jobs.materialize_once, derive.HOURLY_COMMIT_COUNTS_SQL),
    (jobs.partitioned_event_store, jobs.PARTITIONED_EVENT_STORE_SQL),
    (jobs.run_named_query, jobs.RUN_NAMED_QUERY_SQL),
    (jobs.sql_over_events, jobs.SQL_OVER_EVENTS_SQL),
    (jobs.tolerance_coverage_study, estimate.TOLERANCE_COVERAGE_STUDY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, duck, job, sql):
    assert_same(job(spark, data_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)
