"""Estimators: reference SQL, hand-built edge cases, brute-force models."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_rows, spark_rows
from eventlens.functions.sampling import repo_hour_key
from eventlens.operators import derive as D
from eventlens.operators import estimate as E
from eventlens.plans import jobs

HOURLY_KEYED_SQL = f"""
SELECT *, coalesce(name, '') || '|' || coalesce(strftime(date_hour, '%Y-%m-%d %H:%M:%S'), '') AS k,
       CAST(hour(date_hour) AS INTEGER) AS hour
FROM ({D.HOURLY_COMMIT_COUNTS_SQL})
"""


def _wordcounts(spark, data_dir):
    return D.commit_wordcount(jobs.events(spark, data_dir))


def _cols(df):
    return df.select("sample_mean", "sample_size", "population_size", "theoretical_tol",
                     "used_all_data", "path")


@pytest.mark.parametrize("tol", [0.5, 0.2, 0.1, 0.05, 0.02, 0.005])
@pytest.mark.parametrize("pilot", [30, 60])
def test_adaptive_mean_matches_sql(spark, data_dir, duck, tol, pilot):
    est = E.adaptive_mean(_wordcounts(spark, data_dir), "avg_commit_wordcount", F.col("id"),
                          tol=tol, pilot=pilot)
    sql = E.adaptive_mean_sql(D.COMMIT_WORDCOUNT_SQL, "id", "avg_commit_wordcount", tol, pilot)
    assert_same(_cols(est.stats), duck, sql)


@pytest.mark.parametrize("tol", [0.3, 0.2, 0.1, 0.05])
def test_grouped_estimate_matches_sql(spark, data_dir, duck, tol):
    hourly = D.hourly_commit_counts(jobs.events(spark, data_dir))
    est = E.compare_mean_by_group(hourly, "commit_count", "date_hour",
                                  key=repo_hour_key(F.col("name"), F.col("date_hour")),
                                  transform=lambda c: F.hour(c).cast("int"), tol=tol,
                                  max_groups=None, group_name="hour")
    rows = f"SELECT * FROM ({HOURLY_KEYED_SQL}) WHERE hour IS NOT NULL"
    sql = E.adaptive_mean_sql(rows, "k", "commit_count", tol, 30, group="hour", score=True)
    assert_same(est.stats.where("hour IS NOT NULL"), duck, sql)


def test_compare_mean_by_group_keeps_three_smallest(spark, data_dir, duck):
    df = jobs.compare_mean_by_group(spark, data_dir)
    rows = (f"SELECT * FROM ({HOURLY_KEYED_SQL}) WHERE hour IN "
            f"(SELECT DISTINCT hour FROM ({HOURLY_KEYED_SQL}) WHERE hour IS NOT NULL ORDER BY hour LIMIT 3)")
    sql = E.adaptive_mean_sql(rows, "k", "commit_count", 0.2, 30, group="hour", score=True)
    assert_same(df, duck, sql)
    assert [r.hour for r in df.collect()] == sorted(r.hour for r in df.collect())


def test_compare_mean_matches_sql(spark, data_dir, duck):
    sql = E.adaptive_mean_sql(D.COMMIT_WORDCOUNT_SQL, "id", "avg_commit_wordcount", 0.2, 30, score=True)
    assert_same(jobs.compare_mean(spark, data_dir), duck, sql)


def test_sample_rows_match_chosen_stage(spark, data_dir):
    wc = _wordcounts(spark, data_dir)
    for tol in (0.5, 0.2, 0.01):
        est = E.adaptive_mean(wc, "avg_commit_wordcount", F.col("id"), tol=tol, pilot=30)
        stats = est.stats.first()
        sample = est.sample.agg(F.count("avg_commit_wordcount").alias("n"),
                                F.avg("avg_commit_wordcount").alias("m")).first()
        assert sample.n == stats.sample_size
        assert math.isclose(sample.m, stats.sample_mean, rel_tol=1e-9)


def _frame(spark, values):
    rows = [(str(i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, x double")


def test_small_inputs(spark):
    df = _frame(spark, [2, 4, 4, 4, 5, 5, 7, 9])
    ms = E.mean_stats(df, "x").first()
    assert (ms.mean, round(ms.std, 5), ms.size, round(ms.tol, 5)) == (5.0, 2.13809, 8, 0.29632)
    with_nulls = _frame(spark, [2, 4, 4, 4, 5, 5, 7, 9, None, None])
    assert E.mean_stats(with_nulls, "x").first() == ms

    r = E.compare_mean(df, "x", F.col("k"), tol=0.3).stats.first()
    assert (r.path, r.sample_size, r.theoretical_tol, r.used_all_data) == ("pilot", 8, 0.29632, False)
    r = E.compare_mean(df, "x", F.col("k"), tol=0.2).stats.first()
    assert (r.path, r.sample_size, r.theoretical_tol, r.used_all_data) == ("full_size", 8, 0.0, True)

    r = E.compare_mean(_frame(spark, [3, 3, 3]), "x", F.col("k"), tol=0.2).stats.first()
    assert (r.path, r.theoretical_tol) == ("pilot", 0.0)

    one = E.adaptive_mean(_frame(spark, [7]), "x", F.col("k")).stats.first()
    assert (one.path, one.sample_mean, one.sample_size, one.used_all_data) == ("full_miss", 7.0, 1, True)

    zero = E.adaptive_mean(_frame(spark, [-1, 1, -1, 1]), "x", F.col("k")).stats.first()
    assert zero.path == "full_miss" and zero.sample_mean == 0.0

    neg = E.compare_mean(_frame(spark, [-2, -4, -4, -4, -5, -5, -7, -9]), "x", F.col("k"), tol=0.3).stats.first()
    assert (neg.path, neg.theoretical_tol, neg.error) == ("pilot", 0.29632, 0.0)

    empty = E.adaptive_mean(_frame(spark, [None, None]), "x", F.col("k")).stats.first()
    assert (empty.sample_size, empty.population_size, empty.sample_mean, empty.path) == (0, 0, None, None)

    forced = E.adaptive_mean(df, "x", F.col("k"), tol=0.0).stats.first()
    assert (forced.path, forced.sample_size, forced.theoretical_tol, forced.used_all_data) == ("forced", 8, 0.0, True)
    with pytest.raises(ValueError):
        E.adaptive_mean(df, "x", F.col("k"), tol=-0.1)


def test_grouped_equals_ungrouped_per_group(spark):
    rows = [(f"k{i}", float(i % 13 + (7 if i % 3 == 0 else 0)), i % 3 if i % 5 else None) for i in range(900)]
    df = spark.createDataFrame(rows, "k string, x double, g int")
    grouped = {r.g: r for r in E.adaptive_mean(df, "x", F.col("k"), tol=0.05, pilot=30, groups=["g"]).stats.collect()}
    for g in (0, 1, 2, None):
        part = df.where(F.col("g").eqNullSafe(F.lit(g)))
        alone = E.adaptive_mean(part, "x", F.col("k"), tol=0.05, pilot=30).stats.first()
        mine = grouped[g]
        assert (mine.path, mine.sample_size, mine.sample_mean) == (alone.path, alone.sample_size, alone.sample_mean)


def test_group_box_stats_example(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 4, 5, 100)] + [(2, None)], "g int, x double")
    r = E.group_box_stats(df, "x", F.col("g"), "g").collect()
    assert len(r) == 1
    r = r[0]
    assert (r.n, r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.outliers) == \
        (6, 2.25, 3.5, 4.75, 1.0, 5.0, 1)


def test_group_box_stats_matches_sql(spark, data_dir, duck):
    sql = f"""
    WITH v AS (SELECT hour, CAST(commit_count AS DOUBLE) AS x FROM ({HOURLY_KEYED_SQL}) WHERE commit_count IS NOT NULL),
    q AS (SELECT hour, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
                 quantile_cont(x, 0.75) AS q3 FROM v GROUP BY hour)
    SELECT q.hour, n, q1, median, q3,
      min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
      max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
      count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
    FROM q JOIN v ON q.hour IS NOT DISTINCT FROM v.hour GROUP BY q.hour, n, q1, median, q3
    """
    assert_same(jobs.group_box_stats(spark, data_dir), duck, sql)


def test_mean_stats_by_hour_matches_sql(spark, data_dir, duck):
    sql = f"""
    SELECT hour, avg(commit_count) AS mean, stddev_samp(commit_count) AS std, count(commit_count) AS size,
      CASE WHEN stddev_samp(commit_count) IS NOT NULL AND avg(commit_count) <> 0
           THEN 1.96 * stddev_samp(commit_count) / (sqrt(count(commit_count)) * abs(avg(commit_count))) END AS tol
    FROM ({HOURLY_KEYED_SQL}) GROUP BY hour
    """
    assert_same(jobs.mean_stats_by_hour(spark, data_dir), duck, sql)


def _u(seed, stage, key):
    return int(hashlib.md5(f"{seed}:{stage}:{key}".encode()).hexdigest()[:8], 16) / 4294967296.0


def _model_iterative(pairs, tol, pilot, max_rounds, seed=42):
    """Plain-Python model of the iterative estimator."""
    values = [(k, x) for k, x in pairs if x is not None]
    n_pop = len(values)
    frac = min(pilot, n_pop) / n_pop
    for r in range(1, max_rounds + 1):
        s = [x for k, x in values if _u(seed, r, k) < frac]
        n = len(s)
        m = sum(s) / n if n else None
        sd = math.sqrt(sum((x - m) ** 2 for x in s) / (n - 1)) if n >= 2 else None
        t = 1.96 * sd / (math.sqrt(n) * abs(m)) if sd is not None and m else None
        need = (1.96 * sd / (m * tol)) ** 2 if sd is not None and m else None
        nxt = n_pop if need is None else min(n_pop, need)
        if t is not None and t <= tol:
            return r, n, "met"
        if n == n_pop:
            return r, n, "all_rows"
        if nxt <= n:
            return r, n, "no_growth"
        frac = nxt / n_pop
    return max_rounds, n_pop, "max_rounds"


@pytest.mark.parametrize("tol", [0.2, 0.05, 0.01, 0.003])
def test_iterative_mean_matches_model(spark, data_dir, tol):
    wc = _wordcounts(spark, data_dir)
    pairs = [(r.id, r.avg_commit_wordcount) for r in wc.collect()]
    got = E.iterative_mean(spark, wc, "avg_commit_wordcount", F.col("id"), tol=tol, pilot=60).first()
    assert (got.rounds, got.sample_size, got.path) == _model_iterative(pairs, tol, 60, 10)
    with pytest.raises(ValueError):
        E.iterative_mean(spark, wc, "avg_commit_wordcount", F.col("id"), tol=1.0)


def test_coverage_study_runs_each_seed(spark, data_dir):
    df = jobs.tolerance_coverage_study(spark, data_dir)
    rows = df.collect()
    assert sum(r.runs for r in rows) == 100
    assert all(r.within_tolerance <= r.runs for r in rows)
    wc = _wordcounts(spark, data_dir)
    per_seed = E.compare_mean(wc, "avg_commit_wordcount", F.col("id"), seeds=[7, 8]).stats
    for r in per_seed.collect():
        alone = E.compare_mean(wc, "avg_commit_wordcount", F.col("id"), seed=r.seed).stats.first()
        assert (alone.path, alone.sample_size, alone.sample_mean) == (r.path, r.sample_size, r.sample_mean)


def test_bernoulli_sample_matches_sql(spark, data_dir, duck):
    from eventlens.functions.sql import FLAT_SELECT_SQL

    sql = f"""SELECT {FLAT_SELECT_SQL} FROM activity_events
    WHERE CAST(('0x' || substr(md5('42:1:' || id), 1, 8)) AS BIGINT)::DOUBLE / 4294967296.0 < 0.01"""
    assert_same(jobs.bernoulli_sample(spark, data_dir), duck, sql)
    a = spark_rows(jobs.bernoulli_sample(spark, data_dir).select("id"))
    b = spark_rows(E.bernoulli_sample(jobs.events(spark, data_dir).repartition(7), F.col("id"), 0.01)
                   .select("id"))
    assert sorted(a) == sorted(b)


def test_cap_is_exact_smallest_hashes(spark, data_dir):
    wc = _wordcounts(spark, data_dir)
    ids = [r.id for r in wc.select("id").collect()]
    want = sorted(ids, key=lambda k: (_u(42, 0, k), k))[:1000]
    got = [r.id for r in E.smallest_by_hash(wc, F.col("id"), 1000).select("id").collect()]
    assert sorted(got) == sorted(want)


def test_reports(spark, data_dir, duck):
    wc = jobs.wordcount_tolerance_report(spark, data_dir)
    metrics = {r.metric: r.value for r in wc.collect()}
    cm = jobs.compare_mean(spark, data_dir).first()
    assert metrics["population_mean"] == cm.population_mean
    assert metrics["sample_size"] == cm.sample_size
    assert math.isclose(metrics["abs_error"], abs(cm.population_mean - cm.sample_mean), abs_tol=2e-5)
    hourly = jobs.hourly_tolerance_report(spark, data_dir).collect()
    assert [r.hour for r in hourly] == [0, 1, 2][: len(hourly)] or len(hourly) == 3
    for r in hourly:
        assert math.isclose(r.abs_error, r.error * r.population_mean, abs_tol=1e-3)


def test_approx_bounds(spark, data_dir, duck):
    exact = dict(duck_rows(duck, "SELECT repo.name, count(DISTINCT actor.id) FROM activity_events GROUP BY 1"))
    for repo, est in spark_rows(jobs.approx_distinct_actors_per_repo(spark, data_dir)):
        c = exact[repo]
        assert abs(est - c) <= max(0.1 * c, 2)
    n = duck_rows(duck, "SELECT count(*) FROM activity_events")[0][0]
    counts = dict(duck_rows(duck, "SELECT repo.name, count(*) FROM activity_events GROUP BY 1"))
    got = dict(spark_rows(jobs.approx_top_repos(spark, data_dir)))
    for repo, c in counts.items():
        if c >= 0.01 * n:
            assert repo in got
        if c < 0.008 * n:
            assert repo not in got
    for repo, est in got.items():
        assert abs(est - counts[repo]) <= 0.001 * n
    types = dict(duck_rows(duck, "SELECT type, count(*) FROM activity_events GROUP BY 1"))
    for t, est in spark_rows(jobs.approx_event_type_counts(spark, data_dir)):
        assert abs(est - types[t]) <= 5 * math.sqrt(9 * types[t]) + 10
    values = {}
    for h, c in duck_rows(duck, f"SELECT hour, commit_count FROM ({HOURLY_KEYED_SQL}) "
                                "WHERE commit_count IS NOT NULL AND hour IS NOT NULL"):
        values.setdefault(h, []).append(c)
    for h, n_h, q1, med, q3 in spark_rows(jobs.approx_box_stats(spark, data_dir)):
        vs = sorted(values[h])
        assert n_h == len(vs)
        for p, q in ((0.25, q1), (0.5, med), (0.75, q3)):
            target = math.ceil(p * n_h)
            ranks = [i + 1 for i, v in enumerate(vs) if v == q]
            assert any(abs(r - target) <= max(1, 0.01 * n_h) for r in ranks)


REGISTERED = [
    (jobs.mean_stats, E.MEAN_STATS_SQL),
    (jobs.mean_stats_by_hour, E.MEAN_STATS_BY_HOUR_SQL),
    (jobs.adaptive_mean, E.ADAPTIVE_MEAN_SQL),
    (jobs.compare_mean, E.COMPARE_MEAN_SQL),
    (jobs.compare_mean_by_group, E.COMPARE_MEAN_BY_GROUP_SQL),
    (jobs.group_box_stats, E.GROUP_BOX_STATS_SQL),
    (jobs.bernoulli_sample, E.BERNOULLI_SAMPLE_SQL),
    (jobs.iterative_mean, E.ITERATIVE_MEAN_SQL),
]


@pytest.mark.parametrize("job,sql", REGISTERED, ids=[c[0].__name__ for c in REGISTERED])
def test_estimators_match_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_reports_match_sql(spark, data_dir, duck, odd_dir, duck_odd):
    from eventlens.operators import reports as RR

    for folder, con in ((data_dir, duck), (odd_dir, duck_odd)):
        assert_same(jobs.wordcount_tolerance_report(spark, folder), con, RR.WORDCOUNT_TOLERANCE_REPORT_SQL)
        assert_same(jobs.hourly_tolerance_report(spark, folder), con, RR.HOURLY_TOLERANCE_REPORT_SQL)


def test_grouped_estimate_needs_both_columns(spark):
    df = spark.createDataFrame([(1.0, 2, "k")], "x double, g int, k string")
    with pytest.raises(ValueError):
        E.compare_mean_by_group(df, "missing", "g", key=F.col("k"))
    with pytest.raises(ValueError):
        E.compare_mean_by_group(df, "x", "missing", key=F.col("k"))


@pytest.mark.parametrize("tol", [0.2, 0.05, 0.01])
def test_iterative_mean_matches_sql(spark, data_dir, duck, tol):
    wc = _wordcounts(spark, data_dir)
    sql = E.iterative_mean_sql(D.COMMIT_WORDCOUNT_SQL, "id", "avg_commit_wordcount", tol, 60)
    assert_same(E.iterative_mean(spark, wc, "avg_commit_wordcount", F.col("id"), tol=tol), duck, sql)


def test_null_category_is_a_group_and_comes_last(spark):
    rows = spark.createDataFrame([(i, float(i % 7 + 1), None if i % 3 == 0 else i % 3) for i in range(90)],
                                 "id int, x double, c int")
    every = E.compare_mean_by_group(rows, "x", "c", F.col("id")).stats.collect()
    assert [r.category for r in every] == [1, 2, None] and every[2].population_size == 30
    assert [r.category for r in E.compare_mean_by_group(rows, "x", "c", F.col("id"), max_groups=3).stats.collect()] == [1, 2]


def test_spread_starts_no_job(spark):
    from eventlens.session import spread

    grouped = spark.range(100).groupBy((F.col("id") % 3).alias("k")).count()
    spark.sparkContext.setJobGroup("spread", "spread")
    assert spread(grouped) is grouped
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("spread")
