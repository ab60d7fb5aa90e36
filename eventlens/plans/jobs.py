"""Batch jobs over a folder of stored tables.

Each job takes a session and the folder holding the Parquet tables
``activity_events``, ``event_lines`` and ``repo_catalog``, applies one
operator, and returns its result as a lazy DataFrame.  Jobs that store
tables write under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.sampling import repo_hour_key
from eventlens.functions.sql import event_time_sql
from eventlens.operators import (activity, approx, backlog, derive, estimate, lead_times, quality, rankings, related,
                                 releases, reports, repos, retention, sessions, studies)
from eventlens.schema import flatten_events
from eventlens.plans import batch, catalog, dashboard
from eventlens.session import ensure_utc, fresh_dir
from eventlens.sources import lines as raw_lines
from eventlens.sources import tables

EVENTS = "activity_events"
LINES = "event_lines"
CATALOG = "repo_catalog"

# The tolerance reports show how an estimate fares on an input of this size.
REPORT_ROWS = 40_000


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Open a named table of a data folder (UTC session assumed)."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, EVENTS)


# --- rankings -------------------------------------------------------------

def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per event type (null is a group), top 15."""
    return rankings.event_type_counts(events(spark, data_dir))


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per non-null payload action, across all types, top 15."""
    return rankings.action_counts(events(spark, data_dir))


def languages_by_prs(spark: SparkSession, data_dir: str) -> DataFrame:
    """PullRequestEvent events per base-repository language, top 15."""
    return rankings.languages_by_prs(events(spark, data_dir))


def repos_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of any type per repository name, top 15."""
    return rankings.repos_by_events(events(spark, data_dir))


def repos_by_prs(spark: SparkSession, data_dir: str) -> DataFrame:
    """PullRequestEvent events per repository name, top 15."""
    return rankings.repos_by_prs(events(spark, data_dir))


def repos_by_new_forks(spark: SparkSession, data_dir: str) -> DataFrame:
    """ForkEvent events per repository name, every repository."""
    return rankings.repos_by_new_forks(events(spark, data_dir))


def repos_by_total_forks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest fork count seen on pull-request events per repository, top 15."""
    return rankings.repos_by_total_forks(events(spark, data_dir))


def repos_by_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pushes and pushed commits per repository (at least one commit per push), top 15."""
    return rankings.repos_by_pushes(events(spark, data_dir))


def repos_by_new_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues opened per repository, top 15."""
    return rankings.repos_by_new_issues(events(spark, data_dir))


def repos_by_open_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest open-issue count seen on pull-request events per repository, top 15."""
    return rankings.repos_by_open_issues(events(spark, data_dir))


def actors_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with the most events, bots included, top 15."""
    return rankings.actors_by_events(events(spark, data_dir))


def repos_by_distinct_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories with the most distinct acting accounts, top 15."""
    return rankings.repos_by_distinct_actors(events(spark, data_dir))


def language_popularity_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of every type per repository language from the stored catalog, top 15."""
    return rankings.language_popularity_by_events(events(spark, data_dir),
                                                  load(spark, data_dir, CATALOG))


# --- derived tables and activity profiles ---------------------------------

def commit_wordcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean words per commit message per push, stored as a table."""
    return store(spark, "commit_wordcount", derive.commit_wordcount(events(spark, data_dir)))


def hourly_commit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits per repository name and UTC hour, stored as a table."""
    return store(spark, "hourly_commit_counts", derive.hourly_commit_counts(events(spark, data_dir)))


def flatten_push_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed commit of each distinct push, with its word count."""
    return derive.flatten_push_commits(events(spark, data_dir))


def commit_wordcount_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retained pushes and mean words per commit per repository, top 15."""
    return derive.commit_wordcount_by_repo(events(spark, data_dir))


def hourly_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per UTC clock hour and event type."""
    return activity.hourly_event_type_counts(events(spark, data_dir))


def top_repos_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest repositories of every UTC clock hour."""
    return activity.top_repos_per_hour(events(spark, data_dir))


def top_repos_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest repositories of every event type."""
    return activity.top_repos_per_type(events(spark, data_dir))


def daily_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: events, distinct repositories and accounts, pushes, commits."""
    return activity.daily_activity_summary(events(spark, data_dir))


def event_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events by type and action, with per-type subtotals and a grand total."""
    return activity.event_counts_rollup(events(spark, data_dir))


def issue_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue events per repository split into opened, closed, reopened and other."""
    return activity.issue_action_counts(events(spark, data_dir))


def hourly_language_pr_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """PullRequestEvent events per base-repository language and UTC hour."""
    return activity.hourly_language_pr_counts(events(spark, data_dir))


def commits_per_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active repository-hours, total and mean commits per UTC hour of day."""
    return activity.commits_per_hour_of_day(derive.hourly_commit_counts(events(spark, data_dir)))


def repo_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ten rankings' measures in one wide row per repository."""
    return activity.repo_activity_profile(events(spark, data_dir))


def daily_language_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull-request events per language and UTC day, with the day-on-day change."""
    return activity.daily_language_trend(events(spark, data_dir))


def bot_activity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository: events, events by bot accounts, and their share."""
    return activity.bot_activity_share(events(spark, data_dir))


def pr_merge_rate_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per base-repository language: closed pull requests, merged ones, merge rate."""
    return activity.pr_merge_rate_by_language(events(spark, data_dir))


def repo_push_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of pushes per repository, split by gaps of 30 minutes or more."""
    return sessions.repo_push_sessions(events(spark, data_dir))


def actor_repo_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: events, distinct repositories and the busiest one's share."""
    return sessions.actor_repo_reach(events(spark, data_dir))


# --- quality and repositories ---------------------------------------------

def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event id, repeated deliveries removed, flattened."""
    return quality.dedupe_events(events(spark, data_dir))


def event_time_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time text classified as valid, missing or invalid, with ranges."""
    return quality.event_time_validation(events(spark, data_dir))


def push_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing-row counts of five data-quality checks on push events."""
    return quality.push_consistency_check(events(spark, data_dir))


def repo_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest base-repository snapshot of pull-request events per repository id."""
    return repos.repo_latest_snapshot(events(spark, data_dir))


def merge_repo_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored catalog with the latest pull-request snapshots upserted.

    :func:`eventlens.plans.batch.upsert_catalog` applies the same merge to
    a stored catalog in place.
    """
    return repos.merge_repo_catalog(load(spark, data_dir, CATALOG),
                                    repos.repo_latest_snapshot(events(spark, data_dir)))


def repo_rename_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repository ids seen under two or more names, with all the names."""
    return repos.repo_rename_report(events(spark, data_dir))


def repo_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository id: events, first and last event time, active hours."""
    return repos.repo_activity_span(events(spark, data_dir))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored events, flattened to one column per leaf."""
    ensure_utc(spark)
    return tables.scan_table(spark, table_path(data_dir, EVENTS))


def store(spark: SparkSession, label: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as a new table under the shared folder and open it."""
    target = fresh_dir(spark, label)
    df.write.parquet(target)
    return spark.read.parquet(target)


# --- estimators -------------------------------------------------------------

def _wordcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive.commit_wordcount(events(spark, data_dir))


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive.hourly_commit_counts(events(spark, data_dir))


def _hour_key() -> Column:
    return repo_hour_key(F.col("name"), F.col("date_hour"))


def mean_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of ``payload.size`` over every stored event."""
    return estimate.mean_stats(events(spark, data_dir), F.col("payload.size"))


def mean_stats_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of commits per active repository-hour, per UTC hour of day."""
    hourly = _hourly(spark, data_dir)
    return estimate.mean_stats(hourly, "commit_count",
                               groups=[F.hour("date_hour").cast("int").alias("hour")])


def adaptive_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adaptive estimate of mean words per commit message (pilot 60)."""
    est = estimate.adaptive_mean(_wordcounts(spark, data_dir), "avg_commit_wordcount",
                                 F.col("id"), tol=0.2, pilot=60)
    return est.stats.drop("pop_mean")


def compare_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored adaptive estimate of mean words per commit message (pilot 30)."""
    return estimate.compare_mean(_wordcounts(spark, data_dir), "avg_commit_wordcount",
                                 F.col("id"), tol=0.2, pilot=30).stats


def compare_mean_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored estimates of commits per active repository-hour for the three
    smallest UTC hours of day."""
    hourly = _hourly(spark, data_dir)
    return estimate.compare_mean_by_group(
        hourly, "commit_count", "date_hour", key=_hour_key(),
        transform=lambda c: F.hour(c).cast("int"), tol=0.2, pilot=30, max_groups=3,
        group_name="hour").stats


def iterative_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iterative estimate of mean words per commit message."""
    return estimate.iterative_mean(spark, _wordcounts(spark, data_dir), "avg_commit_wordcount",
                                   F.col("id"), tol=0.2, pilot=60, max_rounds=10)


def group_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of commits per active repository-hour by hour of day."""
    hourly = _hourly(spark, data_dir)
    return estimate.group_box_stats(hourly, "commit_count", F.hour("date_hour").cast("int"), "hour")


def bernoulli_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 1% sample of the stored events, flattened."""
    sample = estimate.bernoulli_sample(events(spark, data_dir), F.col("id"), 0.01, seed=42)
    return flatten_events(sample)


def tolerance_coverage_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome frequencies of the scored estimate over seeds 1 to 100."""
    return studies.tolerance_coverage_study(_wordcounts(spark, data_dir), "avg_commit_wordcount",
                                            F.col("id"), tol=0.2, seeds=range(1, 101))


def wordcount_tolerance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored estimate of mean words per commit message, as metric rows."""
    return reports.wordcount_tolerance_report(_wordcounts(spark, data_dir), tol=0.2, max_rows=REPORT_ROWS)


def hourly_tolerance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored per-hour-of-day estimates of mean commits per active repository-hour."""
    return reports.hourly_tolerance_report(_hourly(spark, data_dir), tol=0.2, max_rows=REPORT_ROWS, max_groups=3)


def release_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases per repository and the median hours between them."""
    return releases.release_cadence(load(spark, data_dir, "event_history"), events(spark, data_dir))


def pull_request_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository, how long pull requests wait for a review and a merge."""
    return lead_times.pull_request_lead_times(load(spark, data_dir, "event_history"), events(spark, data_dir))


def pull_request_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository and day, the pull requests left open and the oldest of them."""
    return backlog.pull_request_backlog(load(spark, data_dir, "event_history"), events(spark, data_dir))


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of first contribution, how many accounts contribute again in later weeks."""
    return retention.contributor_retention(load(spark, data_dir, "event_history"), events(spark, data_dir))


def repo_catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name and language of each repository with its period, stored as a table."""
    return batch.store_catalog_history(spark, fresh_dir(spark, "repo_catalog_history"),
                                       load(spark, data_dir, CATALOG), events(spark, data_dir))


# --- approximate answers ------------------------------------------------------

def approx_distinct_actors_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct acting accounts per repository."""
    return approx.approx_distinct_actors_per_repo(events(spark, data_dir))


def approx_top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories holding at least 1% of all events, with their counts."""
    return approx.approx_top_repos(events(spark, data_dir))


def approx_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per type estimated from a one-in-ten key-hash sample."""
    return approx.approx_event_type_counts(events(spark, data_dir))


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of commits per active repository-hour by hour of day."""
    return approx.approx_box_stats(_hourly(spark, data_dir))


# --- raw lines, stored tables and the query catalogue -------------------------

def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivery lines (``file_name, line_no, line``) of a data folder."""
    return load(spark, data_dir, LINES)


def quarantine_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot become clean events, with their first failing
    reason; stored as a side table, with the valid lines stored as events."""
    checked = raw_lines.check_lines(lines(spark, data_dir)).persist()
    try:
        bad = store(spark, "quarantine", checked.where(F.col("reason").isNotNull())
                    .select("file_name", "line_no", "reason", "line"))
        store(spark, "valid_events", checked.where(F.col("reason").isNull())
              .select(*raw_lines.nested(F.col("event"))))
    finally:
        checked.unpersist()
    return bad


def late_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole hours between each valid raw event's hour and its delivery hour."""
    return raw_lines.late_event_profile(lines(spark, data_dir))


def delivery_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour of the delivered days, and whether it has a usable delivery."""
    return raw_lines.delivery_gap_report(lines(spark, data_dir))


def daily_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dashboard rankings of every delivered day, stored, with positions on the day before."""
    target = fresh_dir(spark, "daily_dashboard")
    dashboard.build_days(lines(spark, data_dir), target)
    return dashboard.dashboard(spark, target)


def related_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each repository, the five others whose stargazers overlap most with its own."""
    return related.related_repositories(events(spark, data_dir))


def materialize_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly commit table, stored once under the shared folder."""
    target = fresh_dir(spark, "hourly_commit_counts")
    return tables.materialize_once(spark, target,
                                   lambda: derive.hourly_commit_counts(events(spark, data_dir)))


def partitioned_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events stored partitioned by UTC event date and type, read back."""
    return batch.partitioned_event_store(spark, events(spark, data_dir),
                                         fresh_dir(spark, "events_by_date_type"))


def run_named_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview of the default ranking (first 10 rows)."""
    return catalog.run_named_query(events(spark, data_dir))


# Text the SQL entry point runs when none is given: events per type.
DEFAULT_EVENTS_SQL = "SELECT type AS event_type, count(*) AS number_of_events FROM events GROUP BY type"

# Reference SQL (DuckDB) for the entry points above.
SQL_OVER_EVENTS_SQL = DEFAULT_EVENTS_SQL.replace("FROM events", "FROM activity_events")
RUN_NAMED_QUERY_SQL = rankings.LANGUAGES_BY_PRS_SQL.replace("LIMIT 15", "LIMIT 10")
PARTITIONED_EVENT_STORE_SQL = quality.SCAN_TABLE_SQL.replace(
    "FROM activity_events", f", CAST({event_time_sql()} AS DATE) AS event_date FROM activity_events")


def sql_over_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller SQL over the stored events registered as the view ``events``."""
    return catalog.sql_over_events(spark, events(spark, data_dir), DEFAULT_EVENTS_SQL)
