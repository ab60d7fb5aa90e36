"""The ten popularity rankings over stored events, and further rankings.

Each ranking filters the events, groups by one key, and keeps the top rows by
its first measure, ties broken by the key ascending with null last so the
result is deterministic.  Spark plans each as scan (with the filter and the
few nested leaves it needs pushed into the Parquet reader), partial hash
aggregate, one shuffle on the key, final aggregate and a top-k
(TakeOrderedAndProject) that never sorts the whole table.  Partial
aggregation absorbs hot keys: a repository holding a third of all events
sends one row per map task across the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.schema import PULL_REQUEST_TYPES

DEFAULT_TOP = 15


def top_rows(df: DataFrame, measure: str, key: str, k: int | None = DEFAULT_TOP) -> DataFrame:
    """Order by ``measure`` descending (nulls last), then ``key`` ascending
    (nulls last), and keep ``k`` rows; ``k=None`` keeps every row."""
    ordered = df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last())
    return ordered if k is None else ordered.limit(k)


def _count_by(df: DataFrame, key: Column, key_name: str, measure: str) -> DataFrame:
    return df.groupBy(key.alias(key_name)).agg(F.count(F.lit(1)).alias(measure))


def _pr_repo(field: str) -> Column:
    return F.col(f"payload.pull_request.base.repo.{field}")


def event_type_counts(events: DataFrame, k: int | None = DEFAULT_TOP) -> DataFrame:
    """Events per type (null is a group), top ``k``."""
    counts = _count_by(events, F.col("type"), "event_type", "number_of_events")
    return top_rows(counts, "number_of_events", "event_type", k)


def action_counts(events: DataFrame, k: int | None = DEFAULT_TOP) -> DataFrame:
    """Events per non-null payload action, across all types, top ``k``."""
    action = F.col("payload.action")
    counts = _count_by(events.where(action.isNotNull()), action, "action", "action_counts")
    return top_rows(counts, "action_counts", "action", k)


def languages_by_prs(events: DataFrame, k: int | None = DEFAULT_TOP) -> DataFrame:
    """PullRequestEvent events per non-null base-repository language.

    Counts events, so a pull request opened and then closed counts twice.
    """
    language = _pr_repo("language")
    prs = events.where((F.col("type") == "PullRequestEvent") & language.isNotNull())
    counts = _count_by(prs, language, "language", "number_of_PR_events")
    return top_rows(counts, "number_of_PR_events", "language", k)


def repos_by_events(events: DataFrame, k: int | None = DEFAULT_TOP) -> DataFrame:
    """Events of any type per repository name (null is a group)."""
    counts = _count_by(events, F.col("repo.name"), "repository", "total_number_of_events")
    return top_rows(counts, "total_number_of_events", "repository", k)


def repos_by_prs(events: DataFrame, k: int | None = DEFAULT_TOP) -> DataFrame:
    """PullRequestEvent events per repository name."""
    prs = events.where(F.col("type") == "PullRequestEvent")
    counts = _count_by(prs, F.col("repo.name"), "repository", "number_of_PRs")
    return top_rows(counts, "number_of_PRs", "repository", k)


def repos_by_new_forks(events: DataFrame, k: int | None = None) -> DataFrame:
    """ForkEvent events per repository name; every repository by default."""
    forks = events.where(F.col("type") == "ForkEvent")
    counts = _count_by(forks, F.col("repo.name"), "repository", "number_of_forks")
    return top_rows(counts, "number_of_forks", "repository", k)


def repos_by_total_forks(events: DataFrame, k: int | None = DEFAULT_TOP) -> DataFrame:
    """Largest base-repository fork count seen on the three pull-request types.

    The largest snapshot, not the latest; a group whose counts are all null
    stays, with a null measure that sorts after every number.
    """
    prs = events.where(F.col("type").isin(*PULL_REQUEST_TYPES))
    agg = prs.groupBy(F.col("repo.name").alias("repository")).agg(
        F.max(_pr_repo("forks_count")).alias("total_forks"))
    return top_rows(agg, "total_forks", "repository", k)


def repos_by_pushes(events: DataFrame, k: int | None = DEFAULT_TOP) -> DataFrame:
    """Pushes and pushed commits (sum of ``payload.size``) per repository.

    Keeps repositories with at least one commit per push; a null sum drops
    the repository, since the comparison is then unknown.
    """
    pushes = events.where(F.col("type") == "PushEvent")
    agg = pushes.groupBy(F.col("repo.name").alias("repository")).agg(
        F.count(F.lit(1)).alias("number_of_pushes"),
        F.sum(F.col("payload.size")).cast("bigint").alias("number_of_commits"))
    kept = agg.where(F.col("number_of_pushes") <= F.col("number_of_commits"))
    return top_rows(kept, "number_of_pushes", "repository", k)


def repos_by_new_issues(events: DataFrame, k: int | None = DEFAULT_TOP) -> DataFrame:
    """IssuesEvent events whose action is exactly 'opened', per repository."""
    opened = events.where((F.col("type") == "IssuesEvent") & (F.col("payload.action") == "opened"))
    counts = _count_by(opened, F.col("repo.name"), "repository", "newly_opened_issues")
    return top_rows(counts, "newly_opened_issues", "repository", k)


def repos_by_open_issues(events: DataFrame, k: int | None = DEFAULT_TOP) -> DataFrame:
    """Largest base-repository open-issue count seen on pull-request events."""
    prs = events.where(F.col("type").isin(*PULL_REQUEST_TYPES))
    agg = prs.groupBy(F.col("repo.name").alias("repository")).agg(
        F.max(_pr_repo("open_issues_count")).alias("total_open_issues"))
    return top_rows(agg, "total_open_issues", "repository", k)


# Dashboard titles of the ten rankings, in the order the dashboard lists them.
RANKINGS: dict[str, Callable[..., DataFrame]] = {
    "Language popularity - PR counts": languages_by_prs,
    "Event type counts": event_type_counts,
    "Event action counts": action_counts,
    "Repo popularity - num new issues": repos_by_new_issues,
    "Repo popularity - fork counts": repos_by_new_forks,
    "Repo popularity - num PRs": repos_by_prs,
    "Repo popularity - push counts": repos_by_pushes,
    "Repo popularity - num all open issues": repos_by_open_issues,
    "Repo popularity - total fork counts": repos_by_total_forks,
    "Repo popularity - num events": repos_by_events,
}


def actors_by_events(events: DataFrame, k: int | None = DEFAULT_TOP) -> DataFrame:
    """Events per account login, bots included (null is a group)."""
    counts = _count_by(events, F.col("actor.login"), "actor", "number_of_events")
    return top_rows(counts, "number_of_events", "actor", k)


def repos_by_distinct_actors(events: DataFrame, k: int | None = DEFAULT_TOP) -> DataFrame:
    """Distinct non-null acting account ids per repository name.

    Spark plans the distinct count as two aggregation levels, first on
    (repository, account) and then on repository, so a hot repository is
    spread over many tasks in the first level.
    """
    agg = events.groupBy(F.col("repo.name").alias("repository")).agg(
        F.countDistinct(F.col("actor.id")).alias("distinct_actors"))
    return top_rows(agg, "distinct_actors", "repository", k)


def language_popularity_by_events(events: DataFrame, catalog: DataFrame,
                                  k: int | None = DEFAULT_TOP) -> DataFrame:
    """Events of every type per repository language from the stored catalog.

    Events are first counted per repository id, which shrinks them to one
    row per repository and removes any skew before the join; the join to the
    catalog (unique ``repo_id``) is then one row per repository on each side,
    and adaptive execution broadcasts whichever side turns out small.
    """
    per_repo = (events.where(F.col("repo.id").isNotNull())
                .groupBy(F.col("repo.id").alias("repo_id"))
                .agg(F.count(F.lit(1)).alias("n")))
    languages = catalog.where(F.col("language").isNotNull()).select("repo_id", "language")
    joined = per_repo.join(languages, "repo_id")
    agg = joined.groupBy("language").agg(F.sum("n").cast("bigint").alias("number_of_events"))
    return top_rows(agg, "number_of_events", "language", k)


# Reference SQL (DuckDB) for each ranking, over a view named activity_events.
EVENT_TYPE_COUNTS_SQL = """
SELECT type AS event_type, count(*) AS number_of_events
FROM activity_events GROUP BY type
ORDER BY number_of_events DESC, event_type ASC NULLS LAST LIMIT 15
"""

ACTION_COUNTS_SQL = """
SELECT payload.action AS action, count(*) AS action_counts
FROM activity_events WHERE payload.action IS NOT NULL GROUP BY payload.action
ORDER BY action_counts DESC, action ASC NULLS LAST LIMIT 15
"""

LANGUAGES_BY_PRS_SQL = """
SELECT payload.pull_request.base.repo.language AS language, count(*) AS number_of_PR_events
FROM activity_events
WHERE type = 'PullRequestEvent' AND payload.pull_request.base.repo.language IS NOT NULL
GROUP BY 1
ORDER BY number_of_PR_events DESC, language ASC NULLS LAST LIMIT 15
"""

REPOS_BY_EVENTS_SQL = """
SELECT repo.name AS repository, count(*) AS total_number_of_events
FROM activity_events GROUP BY 1
ORDER BY total_number_of_events DESC, repository ASC NULLS LAST LIMIT 15
"""

REPOS_BY_PRS_SQL = """
SELECT repo.name AS repository, count(*) AS number_of_PRs
FROM activity_events WHERE type = 'PullRequestEvent' GROUP BY 1
ORDER BY number_of_PRs DESC, repository ASC NULLS LAST LIMIT 15
"""

REPOS_BY_NEW_FORKS_SQL = """
SELECT repo.name AS repository, count(*) AS number_of_forks
FROM activity_events WHERE type = 'ForkEvent' GROUP BY 1
ORDER BY number_of_forks DESC, repository ASC NULLS LAST
"""

REPOS_BY_TOTAL_FORKS_SQL = """
SELECT repo.name AS repository, max(payload.pull_request.base.repo.forks_count) AS total_forks
FROM activity_events
WHERE type IN ('PullRequestEvent', 'PullRequestReviewEvent', 'PullRequestReviewCommentEvent')
GROUP BY 1
ORDER BY total_forks DESC NULLS LAST, repository ASC NULLS LAST LIMIT 15
"""

REPOS_BY_PUSHES_SQL = """
SELECT repo.name AS repository, count(*) AS number_of_pushes,
       CAST(sum(payload.size) AS BIGINT) AS number_of_commits
FROM activity_events WHERE type = 'PushEvent' GROUP BY 1
HAVING count(*) <= sum(payload.size)
ORDER BY number_of_pushes DESC, repository ASC NULLS LAST LIMIT 15
"""

REPOS_BY_NEW_ISSUES_SQL = """
SELECT repo.name AS repository, count(*) AS newly_opened_issues
FROM activity_events WHERE type = 'IssuesEvent' AND payload.action = 'opened' GROUP BY 1
ORDER BY newly_opened_issues DESC, repository ASC NULLS LAST LIMIT 15
"""

REPOS_BY_OPEN_ISSUES_SQL = """
SELECT repo.name AS repository,
       max(payload.pull_request.base.repo.open_issues_count) AS total_open_issues
FROM activity_events
WHERE type IN ('PullRequestEvent', 'PullRequestReviewEvent', 'PullRequestReviewCommentEvent')
GROUP BY 1
ORDER BY total_open_issues DESC NULLS LAST, repository ASC NULLS LAST LIMIT 15
"""

ACTORS_BY_EVENTS_SQL = """
SELECT actor.login AS actor, count(*) AS number_of_events
FROM activity_events GROUP BY 1
ORDER BY number_of_events DESC, actor ASC NULLS LAST LIMIT 15
"""

REPOS_BY_DISTINCT_ACTORS_SQL = """
SELECT repo.name AS repository, count(DISTINCT actor.id) AS distinct_actors
FROM activity_events GROUP BY 1
ORDER BY distinct_actors DESC, repository ASC NULLS LAST LIMIT 15
"""

LANGUAGE_POPULARITY_BY_EVENTS_SQL = """
SELECT c.language AS language, count(*) AS number_of_events
FROM activity_events e JOIN repo_catalog c ON e.repo.id = c.repo_id
WHERE c.language IS NOT NULL
GROUP BY 1
ORDER BY number_of_events DESC, language ASC LIMIT 15
"""
