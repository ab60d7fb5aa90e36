"""Properties: word counts equal a plain-Python model on random text, the
estimators' job count does not grow with the groups, native queries run no
Python worker, and estimates meet the tolerance at the nominal rate."""

from __future__ import annotations

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.functions.text import OUTER_WHITESPACE, mean_words_per_commit, word_count
from eventlens.operators import derive
from eventlens.operators import estimate as E
from eventlens.plans import jobs

# Random messages mix letters with every stripped white-space character,
# tabs, newlines, CR and a few non-space symbols and emoji.
ALPHABET = string.ascii_letters[:6] + OUTER_WHITESPACE + "  \t\n\r.é😀"


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=30)), min_size=0, max_size=12))
def test_word_count_matches_python(spark, messages):
    rows = [(i, m) for i, m in enumerate(messages)]
    df = spark.createDataFrame(rows, "i int, m string")
    got = {r.i: r.w for r in df.select("i", word_count(F.col("m")).alias("w")).collect()}
    want = {i: (None if m is None else len(m.strip().split(" "))) for i, m in rows}
    assert got == want

    arr = spark.createDataFrame([(messages,)], "ms array<string>")
    mean = arr.select(mean_words_per_commit(F.col("ms")).alias("x")).first().x
    if not messages:
        assert mean == 0.0
    elif any(m is None for m in messages):
        assert mean is None
    else:
        assert mean == sum(len(m.strip().split(" ")) for m in messages) / len(messages)


def _jobs_run(spark, action):
    tracker = spark.sparkContext.statusTracker()
    group = f"count-{id(action)}"
    spark.sparkContext.setJobGroup(group, "job count")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(tracker.getJobIdsForGroup(group))


def test_job_count_does_not_grow_with_groups(spark):
    def run(groups):
        rows = [(f"k{i}", float(i % 17), i % groups) for i in range(4000)]
        df = spark.createDataFrame(rows, "k string, x double, g int")
        return _jobs_run(spark, lambda: E.adaptive_mean(df, "x", F.col("k"), tol=0.05, pilot=30,
                                                         groups=["g"]).stats.collect())

    assert run(24) <= run(2) + 1


def test_native_queries_run_no_python(spark, data_dir):
    for job in (jobs.languages_by_prs, jobs.commit_wordcount_by_repo, jobs.compare_mean,
                jobs.top_repos_per_hour, jobs.repo_activity_profile, jobs.flatten_push_commits):
        plan = job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_word_count_reads_only_messages(spark, data_dir):
    plan = derive.commit_wordcount(jobs.events(spark, data_dir))._jdf.queryExecution().executedPlan().toString()
    assert "payload:struct<commits:array<struct<message:string>>>" in plan


def test_estimates_meet_tolerance_at_nominal_rate(spark, data_dir):
    rows = jobs.tolerance_coverage_study(spark, data_dir).collect()
    runs = sum(r.runs for r in rows)
    within = sum(r.within_tolerance for r in rows)
    assert runs == 100 and within >= 90


def test_hot_key_holding_a_third_of_rows(spark):
    from collections import Counter

    from eventlens.operators import rankings

    # made-up events: one repository holds a third of all rows
    names = ["hot/repo" if i % 3 == 0 else f"r{i % 97}/x" for i in range(30000)]
    rows = [(str(i), "PushEvent", (n, 1), (i % 5,)) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "id string, type string, repo struct<name:string, id:int>, "
                                     "payload struct<size:int>").repartition(16)
    got = dict((r.repository, r.total_number_of_events) for r in rankings.repos_by_events(df, k=None).collect())
    assert got == dict(Counter(names))
    plan = rankings.repos_by_events(df)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan

    values = df.select("id", F.col("repo.name").alias("g"), F.col("payload.size").cast("double").alias("x"))
    grouped = {r.g: r for r in E.adaptive_mean(values, "x", F.col("id"), tol=0.05, pilot=30,
                                                groups=["g"]).stats.collect()}
    hot = values.where(F.col("g") == "hot/repo")
    alone = E.adaptive_mean(hot, "x", F.col("id"), tol=0.05, pilot=30).stats.first()
    mine = grouped["hot/repo"]
    assert (mine.path, mine.sample_size, mine.sample_mean) == (alone.path, alone.sample_size, alone.sample_mean)
