"""Repository-level operators: snapshots, catalog upsert, renames, spans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.sql import event_time_sql
from eventlens.functions.time import event_time
from eventlens.schema import PULL_REQUEST_TYPES

SNAPSHOT_FIELDS = ("language", "forks_count", "open_issues_count", "stargazers_count")

CATALOG_COLUMNS = ("repo_id", "full_name", "owner_login", "description", "language",
                   "forks_count", "open_issues_count", "stargazers_count", "is_fork", "updated_at")


def repo_latest_snapshot(events: DataFrame) -> DataFrame:
    """Latest base-repository snapshot on pull-request events, per repo id.

    The latest by event time, ties going to the larger event id read as an
    integer; it is the latest value, not the largest.  ``max_by`` keeps
    this a partial-then-final aggregation, so a repository with a large
    share of the pull requests never lands whole in one task.
    """
    base = "payload.pull_request.base.repo."
    t = event_time(F.col("created_at"))
    rows = (events.where(F.col("type").isin(*PULL_REQUEST_TYPES) & F.col(base + "id").isNotNull())
            .select(F.col(base + "id").alias("repo_id"), t.alias("as_of"),
                    F.col("id").try_cast("decimal(38,0)").alias("_event"),
                    F.struct(F.col(base + "name").alias("full_name"),
                             *[F.col(base + f).alias(f) for f in SNAPSHOT_FIELDS]).alias("_snap"))
            .where(F.col("as_of").isNotNull()))
    order = F.struct("as_of", "_event")
    latest = rows.groupBy("repo_id").agg(F.max_by("_snap", order).alias("_snap"),
                                         F.max("as_of").alias("as_of"))
    return latest.select("repo_id", "_snap.full_name", *[f"_snap.{f}" for f in SNAPSHOT_FIELDS], "as_of")


def merge_repo_catalog(catalog: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Upsert snapshots (:func:`repo_latest_snapshot`) into a catalog.

    One row per repo id of either side.  A catalog row with no snapshot, or
    one written no earlier than the snapshot, is kept unchanged; otherwise
    the snapshot's name and counts win (nulls included), the owner is the
    name's text before the first '/', and ``updated_at`` becomes the
    snapshot time.  Description and fork flag keep the catalog values.
    Both sides have one row per repository, so the full outer join is a
    plain key-partitioned join without skew.
    """
    c = catalog.select(*CATALOG_COLUMNS).alias("c")
    s = snapshots.alias("s")
    joined = c.join(s, F.col("c.repo_id") == F.col("s.repo_id"), "full_outer")
    take = F.col("s.repo_id").isNotNull() & (
        F.col("c.repo_id").isNull() | (F.col("c.updated_at") < F.col("s.as_of")))

    def pick(name: str, new):
        return F.when(take, new).otherwise(F.col(f"c.{name}")).alias(name)

    return joined.select(
        F.coalesce(F.col("c.repo_id"), F.col("s.repo_id")).alias("repo_id"),
        pick("full_name", F.col("s.full_name")),
        pick("owner_login", F.substring_index(F.col("s.full_name"), "/", 1)),
        F.col("c.description").alias("description"),
        *[pick(f, F.col(f"s.{f}")) for f in SNAPSHOT_FIELDS],
        F.col("c.is_fork").alias("is_fork"),
        pick("updated_at", F.col("s.as_of")),
    )


def repo_rename_report(events: DataFrame) -> DataFrame:
    """Repository ids seen under two or more distinct names (exact text).

    ``names`` lists the distinct names in ascending code-point order;
    ``events`` counts every row of the id, repeats included.
    """
    rows = events.where(F.col("repo.id").isNotNull())
    agg = rows.groupBy(F.col("repo.id").alias("repo_id")).agg(
        F.array_sort(F.collect_set(F.col("repo.name"))).alias("names"),
        F.count(F.lit(1)).alias("events"))
    return agg.where(F.size("names") >= 2)


def repo_activity_span(events: DataFrame) -> DataFrame:
    """Per repository id: events, first and last event time, active hours."""
    t = event_time(F.col("created_at"))
    rows = (events.where(F.col("repo.id").isNotNull())
            .select(F.col("repo.id").alias("repo_id"), t.alias("_t")))
    return rows.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("_t").alias("first_event"),
        F.max("_t").alias("last_event"),
        F.countDistinct(F.date_trunc("hour", "_t")).alias("active_hours"))


# Reference SQL (DuckDB).
_T = event_time_sql()

REPO_LATEST_SNAPSHOT_SQL = f"""
SELECT repo_id, full_name, language, forks_count, open_issues_count, stargazers_count, as_of FROM (
  SELECT payload.pull_request.base.repo.id AS repo_id,
         payload.pull_request.base.repo.name AS full_name,
         payload.pull_request.base.repo.language AS language,
         payload.pull_request.base.repo.forks_count AS forks_count,
         payload.pull_request.base.repo.open_issues_count AS open_issues_count,
         payload.pull_request.base.repo.stargazers_count AS stargazers_count,
         {_T} AS as_of,
         row_number() OVER (PARTITION BY payload.pull_request.base.repo.id
                            ORDER BY {_T} DESC, CAST(id AS DECIMAL(38,0)) DESC) AS rn
  FROM activity_events
  WHERE type IN ('PullRequestEvent', 'PullRequestReviewEvent', 'PullRequestReviewCommentEvent')
    AND payload.pull_request.base.repo.id IS NOT NULL AND {_T} IS NOT NULL
) WHERE rn = 1
"""

MERGE_REPO_CATALOG_SQL = f"""
WITH s AS ({REPO_LATEST_SNAPSHOT_SQL}),
c AS (SELECT repo_id, full_name, owner_login, description, language, forks_count,
             open_issues_count, stargazers_count, is_fork, CAST(updated_at AS TIMESTAMP) AS updated_at
      FROM repo_catalog),
j AS (SELECT c.*, s.repo_id AS s_id, s.full_name AS s_name, s.language AS s_language,
             s.forks_count AS s_forks, s.open_issues_count AS s_issues, s.stargazers_count AS s_stars,
             s.as_of AS s_as_of, c.repo_id AS c_id,
             (s.repo_id IS NOT NULL AND (c.repo_id IS NULL OR c.updated_at < s.as_of)) AS take
      FROM c FULL OUTER JOIN s ON c.repo_id = s.repo_id)
SELECT coalesce(c_id, s_id) AS repo_id,
       CASE WHEN take THEN s_name ELSE full_name END AS full_name,
       CASE WHEN take THEN split_part(s_name, '/', 1) ELSE owner_login END AS owner_login,
       description,
       CASE WHEN take THEN s_language ELSE language END AS language,
       CASE WHEN take THEN s_forks ELSE forks_count END AS forks_count,
       CASE WHEN take THEN s_issues ELSE open_issues_count END AS open_issues_count,
       CASE WHEN take THEN s_stars ELSE stargazers_count END AS stargazers_count,
       is_fork,
       CASE WHEN take THEN s_as_of ELSE updated_at END AS updated_at
FROM j
"""

REPO_RENAME_REPORT_SQL = """
SELECT repo.id AS repo_id, list_sort(list_distinct(list(repo.name))) AS names, count(*) AS events
FROM activity_events WHERE repo.id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT repo.name) >= 2
"""

REPO_ACTIVITY_SPAN_SQL = f"""
SELECT repo.id AS repo_id, count(*) AS events, min({_T}) AS first_event, max({_T}) AS last_event,
       count(DISTINCT date_trunc('hour', {_T})) AS active_hours
FROM activity_events WHERE repo.id IS NOT NULL GROUP BY 1
"""
