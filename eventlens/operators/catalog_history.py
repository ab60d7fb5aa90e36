"""Every name and language of a repository, with the time each was valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.sql import event_time_sql
from eventlens.functions.time import event_time
from eventlens.schema import PULL_REQUEST_TYPES


def _changes(seen: DataFrame, *keys: str | Column) -> DataFrame:
    """Observations that differ from the one before, with unknown languages filled in."""
    order = Window.partitionBy(*keys).orderBy("seen_at")
    known = seen.withColumn("language", F.last("language", ignorenulls=True).over(order))
    same = (F.lag("full_name").over(order) == F.col("full_name")) & F.lag("language").over(order).eqNullSafe(F.col("language"))
    return known.withColumn("_same", F.coalesce(same, F.lit(False))).where("not _same").drop("_same")


def repo_catalog_history(catalog: DataFrame, events: DataFrame) -> DataFrame:
    """``repo_id, full_name, language, valid_from, valid_to``, one row per version.

    A repository is observed in its catalog row and in the snapshots on
    pull-request events.  An unknown language stands for the last known one; of
    observations at one instant the greatest name, then language, counts.  The
    periods of a repository leave no gaps, and the last one is open.  Each day
    is first reduced to its changes, so that what is put in order
    for a busy repository is days and changes, not events.
    """
    base = F.col("payload.pull_request.base.repo")
    snapshots = events.where(F.col("type").isin(*PULL_REQUEST_TYPES)).select(
        base["id"].alias("repo_id"), base["name"].alias("full_name"), base["language"].alias("language"),
        event_time(F.col("created_at")).alias("seen_at"))
    rows = catalog.select("repo_id", "full_name", "language", F.col("updated_at").cast("timestamp").alias("seen_at"))
    seen = (rows.unionByName(snapshots).dropna(subset=["repo_id", "full_name", "seen_at"])
            .groupBy("repo_id", "seen_at").agg(F.max(F.struct("full_name", "language")).alias("value"))
            .select("repo_id", "seen_at", "value.*"))
    versions = _changes(_changes(seen, "repo_id", F.to_date("seen_at")), "repo_id")
    following = F.lead("seen_at").over(Window.partitionBy("repo_id").orderBy("seen_at"))
    return versions.select("repo_id", "full_name", "language", F.col("seen_at").alias("valid_from"), following.alias("valid_to"))


REPO_CATALOG_HISTORY_SQL = f"""
WITH seen AS (
  SELECT repo_id, full_name, language, CAST(updated_at AS TIMESTAMP) AS t FROM repo_catalog
  UNION ALL
  SELECT payload.pull_request.base.repo.id, payload.pull_request.base.repo.name,
         payload.pull_request.base.repo.language, {event_time_sql()}
  FROM activity_events
  WHERE type IN ('PullRequestEvent', 'PullRequestReviewEvent', 'PullRequestReviewCommentEvent')
), instants AS (
  SELECT * FROM seen WHERE repo_id IS NOT NULL AND full_name IS NOT NULL AND t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY repo_id, t ORDER BY full_name DESC, language DESC NULLS LAST) = 1
), filled AS (
  SELECT repo_id, t, full_name, last_value(language IGNORE NULLS) OVER (PARTITION BY repo_id ORDER BY t) AS language FROM instants
), versions AS (
  SELECT * FROM filled
  WINDOW w AS (PARTITION BY repo_id ORDER BY t)
  QUALIFY lag(full_name) OVER w IS DISTINCT FROM full_name OR lag(language) OVER w IS DISTINCT FROM language
)
SELECT repo_id, full_name, language, t AS valid_from, lead(t) OVER (PARTITION BY repo_id ORDER BY t) AS valid_to FROM versions
"""
