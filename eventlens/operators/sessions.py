"""Bursts of activity and how widely accounts act.

A push session is a run of a repository's pushes with no gap of ``gap``
or more between consecutive pushes.  Sessionizing with a window over each
repository's pushes would put a hot repository (one bot can push a third of
all events) into a single task.  Instead the pushes are first aggregated to
one row per repository and clock minute (count, commits, first and last push
time); a gap inside a minute is under a minute, so a session boundary can
only fall between minute buckets, and the window then runs over at most
1,440 buckets per repository and day, whatever the push volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.sql import event_time_sql
from eventlens.functions.time import event_time

DEFAULT_GAP_MINUTES = 30


def repo_push_sessions(events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Per repository name, each burst of pushes separated from the next by
    at least ``gap_minutes`` without a push: start, end, pushes, commits.

    Pushes need a repository name and a valid event time; ``commits`` sums
    ``payload.size`` (nulls ignored, null when all are null).
    """
    if gap_minutes < 1:
        raise ValueError("the gap must be at least one minute")
    pushes = (events.where(F.col("type") == "PushEvent")
              .select(F.col("repo.name").alias("repository"),
                      event_time(F.col("created_at")).alias("t"),
                      F.col("payload.size").alias("size"))
              .where(F.col("repository").isNotNull() & F.col("t").isNotNull()))
    minutes = pushes.groupBy("repository", F.date_trunc("minute", "t").alias("minute")).agg(
        F.count(F.lit(1)).alias("pushes"), F.sum("size").alias("commits"),
        F.min("t").alias("first"), F.max("t").alias("last"))
    order = Window.partitionBy("repository").orderBy("minute")
    gap = F.unix_micros("first") - F.lag(F.unix_micros("last")).over(order)
    starts = minutes.withColumn("_new", F.when(gap.isNull() | (gap >= gap_minutes * 60_000_000), 1).otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("repository", "_session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.sum("pushes").alias("pushes"), F.sum("commits").cast("bigint").alias("commits"))
            .drop("_session"))


def actor_repo_reach(events: DataFrame) -> DataFrame:
    """Per account login: events, distinct repositories acted on, and the
    share of its events in its busiest repository.

    Counting per (account, repository) first keeps each level a partial
    aggregation; mirrors and bots show as one repository with share 1.
    Rows need a non-null login; a null repository name is one repository.
    """
    pairs = (events.where(F.col("actor.login").isNotNull())
             .groupBy(F.col("actor.login").alias("actor"), F.col("repo.name").alias("_repo"))
             .agg(F.count(F.lit(1)).alias("_n")))
    per_actor = pairs.groupBy("actor").agg(
        F.sum("_n").cast("bigint").alias("events"),
        F.count(F.lit(1)).alias("repositories"),
        F.max("_n").alias("_top"))
    return per_actor.select("actor", "events", "repositories",
                            (F.col("_top") / F.col("events")).alias("top_repo_share"))


_T = event_time_sql()

REPO_PUSH_SESSIONS_SQL = f"""
WITH p AS (
  SELECT repo.name AS repository, {_T} AS t, payload.size AS size
  FROM activity_events WHERE type = 'PushEvent' AND repo.name IS NOT NULL AND {_T} IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(t) OVER (PARTITION BY repository ORDER BY t) IS NULL
                   OR epoch(t) - epoch(lag(t) OVER (PARTITION BY repository ORDER BY t)) >= 1800
                 THEN 1 ELSE 0 END AS new_session
  FROM p
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY repository ORDER BY t
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM g
)
SELECT repository, min(t) AS session_start, max(t) AS session_end, count(*) AS pushes,
       CAST(sum(size) AS BIGINT) AS commits
FROM s GROUP BY repository, session
"""

ACTOR_REPO_REACH_SQL = """
WITH pairs AS (
  SELECT actor.login AS actor, repo.name AS repo, count(*) AS n
  FROM activity_events WHERE actor.login IS NOT NULL GROUP BY 1, 2
)
SELECT actor, CAST(sum(n) AS BIGINT) AS events, count(*) AS repositories, max(n) / sum(n) AS top_repo_share
FROM pairs GROUP BY actor
"""
