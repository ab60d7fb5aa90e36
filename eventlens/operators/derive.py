"""Derived tables: commit word counts, hourly commit counts, listed commits.

All three are narrow projections of push events computed with native
expressions (``transform``/``aggregate`` over the commit array, ``btrim`` and
``split`` on each message), so they stay inside whole-stage code generation
and read only the nested leaves they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.sql import event_time_sql, mean_words_sql, word_count_sql
from eventlens.functions.text import mean_words_per_commit, word_count
from eventlens.functions.time import event_hour
from eventlens.operators.rankings import DEFAULT_TOP, top_rows
from eventlens.session import spread

# Pushes whose mean words per commit reach this bound are dropped.
WORDCOUNT_LIMIT = 15.0


def push_wordcounts(events: DataFrame) -> DataFrame:
    """Every push event with its mean words per listed commit message."""
    pushes = spread(events.where(F.col("type") == "PushEvent").select(
        F.col("id"), F.col("repo.name").alias("repository"),
        F.col("payload.commits.message").alias("_messages")))
    return pushes.select(
        "id", "repository",
        mean_words_per_commit(F.col("_messages")).alias("avg_commit_wordcount"),
    )


def commit_wordcount(events: DataFrame, limit: float = WORDCOUNT_LIMIT) -> DataFrame:
    """Per push, the mean number of words per listed commit message.

    One row per PushEvent row (a repeated delivery gives a repeated row)
    whose mean is below ``limit``.  The mean divides by the array length,
    never ``payload.size``; an empty array scores 0.0 and is kept; a null
    array or any null message gives a null mean, which the cut drops.
    """
    scored = push_wordcounts(events)
    return (scored.where(F.col("avg_commit_wordcount") < F.lit(limit))
            .select("id", "avg_commit_wordcount"))


def hourly_commit_counts(events: DataFrame) -> DataFrame:
    """Sum of ``payload.size`` over pushes per repository name and UTC hour.

    A null or unparseable event time is its own hour group, as is a null
    name.  Hours without a push have no row.
    """
    pushes = events.where(F.col("type") == "PushEvent")
    return (pushes.groupBy(F.col("repo.name").alias("name"),
                           event_hour(F.col("created_at")).alias("date_hour"))
            .agg(F.sum(F.col("payload.size")).cast("bigint").alias("commit_count")))


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per event id: the copy with the smallest ``created_at`` text.

    Copies of an id carry the same event and differ at most in the text of
    ``created_at``.  The window shuffles on the id, which is near unique,
    so no task sees more than a handful of copies.
    """
    w = Window.partitionBy("id").orderBy(F.col("created_at").asc_nulls_last())
    return (events.withColumn("_copy", F.row_number().over(w))
            .where(F.col("_copy") == 1).drop("_copy"))


def flatten_push_commits(events: DataFrame) -> DataFrame:
    """One row per listed commit of each distinct push event.

    ``position`` is the 1-based place in the array; ``words`` the message's
    word count (null for a null message).  Repeated deliveries of an id
    count once, so pushes are de-duplicated before the array is exploded.
    """
    pushes = (events.where((F.col("type") == "PushEvent") & F.col("payload.commits").isNotNull())
              .select("id", "created_at", F.col("repo.name").alias("repository"),
                      F.col("payload.commits").alias("commits")))
    distinct = first_deliveries(pushes)
    exploded = distinct.select("id", "repository", F.posexplode("commits").alias("pos", "commit"))
    return exploded.select(
        "id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "repository",
        F.col("commit.sha").alias("sha"),
        F.col("commit.message").alias("message"),
        word_count(F.col("commit.message")).cast("int").alias("words"),
    )


def commit_wordcount_by_repo(events: DataFrame, k: int | None = DEFAULT_TOP) -> DataFrame:
    """Retained pushes and their mean words per commit, per repository.

    Built on the rows :func:`commit_wordcount` keeps; top ``k`` by pushes.
    """
    kept = push_wordcounts(events).where(F.col("avg_commit_wordcount") < F.lit(WORDCOUNT_LIMIT))
    agg = kept.groupBy("repository").agg(
        F.count(F.lit(1)).alias("pushes"),
        F.avg("avg_commit_wordcount").alias("mean_words"))
    return top_rows(agg, "pushes", "repository", k)


# Reference SQL (DuckDB) for the derived tables.
COMMIT_WORDCOUNT_SQL = f"""
SELECT id, avg_commit_wordcount FROM (
  SELECT id, {mean_words_sql()} AS avg_commit_wordcount
  FROM activity_events WHERE type = 'PushEvent'
) WHERE avg_commit_wordcount < 15
"""

HOURLY_COMMIT_COUNTS_SQL = f"""
SELECT repo.name AS name, date_trunc('hour', {event_time_sql()}) AS date_hour,
       CAST(sum(payload.size) AS BIGINT) AS commit_count
FROM activity_events WHERE type = 'PushEvent'
GROUP BY 1, 2
"""

FLATTEN_PUSH_COMMITS_SQL = f"""
WITH d AS (
  SELECT id, repo.name AS repository, payload.commits AS commits
  FROM activity_events
  WHERE type = 'PushEvent' AND payload.commits IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at NULLS LAST) = 1
), x AS (
  SELECT id, repository, commits, unnest(generate_series(1, len(commits))) AS i FROM d
)
SELECT id, CAST(i AS INTEGER) AS position, repository,
       commits[i].sha AS sha, commits[i].message AS message,
       {word_count_sql('commits[i].message')} AS words
FROM x
"""

COMMIT_WORDCOUNT_BY_REPO_SQL = f"""
SELECT repository, count(*) AS pushes, avg(w) AS mean_words FROM (
  SELECT repo.name AS repository, {mean_words_sql()} AS w
  FROM activity_events WHERE type = 'PushEvent'
) WHERE w < 15
GROUP BY 1
ORDER BY pushes DESC, repository ASC NULLS LAST LIMIT 15
"""
