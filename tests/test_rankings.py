"""Rankings and their reference SQL agree, on clean and on odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from eventlens.operators import rankings as R
from eventlens.plans import jobs

CASES = [
    (jobs.event_type_counts, R.EVENT_TYPE_COUNTS_SQL),
    (jobs.action_counts, R.ACTION_COUNTS_SQL),
    (jobs.languages_by_prs, R.LANGUAGES_BY_PRS_SQL),
    (jobs.repos_by_events, R.REPOS_BY_EVENTS_SQL),
    (jobs.repos_by_prs, R.REPOS_BY_PRS_SQL),
    (jobs.repos_by_new_forks, R.REPOS_BY_NEW_FORKS_SQL),
    (jobs.repos_by_total_forks, R.REPOS_BY_TOTAL_FORKS_SQL),
    (jobs.repos_by_pushes, R.REPOS_BY_PUSHES_SQL),
    (jobs.repos_by_new_issues, R.REPOS_BY_NEW_ISSUES_SQL),
    (jobs.repos_by_open_issues, R.REPOS_BY_OPEN_ISSUES_SQL),
    (jobs.actors_by_events, R.ACTORS_BY_EVENTS_SQL),
    (jobs.repos_by_distinct_actors, R.REPOS_BY_DISTINCT_ACTORS_SQL),
    (jobs.language_popularity_by_events, R.LANGUAGE_POPULARITY_BY_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ranking_matches_sql(spark, data_dir, duck, job, sql):
    assert_same(job(spark, data_dir), duck, sql, ordered=True)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ranking_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql, ordered=True)


def test_ranking_survives_repartition(spark, data_dir):
    events = jobs.events(spark, data_dir)
    a = R.repos_by_pushes(events).collect()
    b = R.repos_by_pushes(events.repartition(13)).collect()
    assert a == b


def test_ranking_plan_prunes_and_pushes(spark, data_dir):
    df = jobs.languages_by_prs(spark, data_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "IsNotNull(type)" in plan
    # only the two leaves the query needs reach the reader
    assert "ReadSchema: struct<type:string,payload:struct<pull_request:struct<base:struct<repo:struct<language:string>>>>>" in plan
    assert "TakeOrderedAndProject" in plan


def test_null_groups_and_ties(spark):
    from pyspark.sql import Row

    rows = [Row(type=None), Row(type="B"), Row(type="A"), Row(type="A"), Row(type="B"), Row(type=None)]
    df = spark.createDataFrame(rows, "type string")
    got = [tuple(r) for r in R.event_type_counts(df, k=None).collect()]
    assert got == [("A", 2), ("B", 2), (None, 2)]
