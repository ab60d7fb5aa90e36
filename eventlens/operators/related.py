"""Repositories that are starred by the same accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import freeze

# An account with more stars than this is too busy to list its pairs.
BUSY = 1000


def stars(events: DataFrame) -> DataFrame:
    """Distinct ``account, repo`` pairs of people's stars; bots are left out."""
    person = ~F.coalesce(F.endswith(F.col("actor.login"), F.lit("[bot]")), F.lit(False))
    account, repo = F.col("actor.id"), F.col("repo.id")
    watched = events.where((F.col("type") == "WatchEvent") & person & account.isNotNull() & repo.isNotNull())
    return watched.select(account.alias("account"), repo.alias("repo")).distinct()


def _side(frame: DataFrame, suffix: str, *shared: str) -> DataFrame:
    return frame.select(*shared, *[F.col(name).alias(f"{name}_{suffix}") for name in frame.columns if name not in shared])


def _first(frame: DataFrame, k: int, group: list[str], *order: Column) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return frame.withColumn("rank", rank).where(F.col("rank") <= k)


def related_repositories(events: DataFrame, k: int = 5, busy: int = BUSY) -> DataFrame:
    """For each repository, the ``k`` others whose stargazers overlap most.

    ``similarity`` is the share of common accounts among those that starred
    either; ties go to more common accounts, then to the smaller id.

    Pairs of repositories are listed account by account, but an account with
    ``d`` stars has about ``d * d`` pairs, so accounts with more than ``busy``
    stars take another way that is as exact.  Repositories with the same busy
    stargazers form a team.  If two teams have ``c`` busy accounts in common,
    their repositories share ``c`` accounts at least, and the fewer stargazers
    a repository has, the more similar it is to any in the other team.  So only
    the ``k`` smallest of a team (and one more, which may be the repository
    itself) can be among the first ``k`` by busy accounts alone.  One account
    that starred everything thus adds ``k + 1`` candidates per repository.
    """
    all_stars = freeze(stars(events))
    many = all_stars.groupBy("account").count().where(F.col("count") > busy).select("account")
    shared_by_busy = all_stars.join(many, "account", "left_semi")

    # a team's name: its accounts' hashes combined, whatever their order
    hashes = [F.bit_xor(F.xxhash64("account", F.lit(salt))) for salt in (1, 2)]
    teams = shared_by_busy.groupBy("repo").agg(F.concat_ws(" ", *hashes, F.count("account")).alias("team"))
    repos = freeze(all_stars.groupBy("repo").agg(F.count("account").alias("n")).join(teams, "repo", "left"))

    members = repos.where("team is not null")
    examples = members.groupBy("team").agg(F.min("repo").alias("repo"))
    fans = shared_by_busy.join(examples, "repo").select("account", "team")
    common = freeze(_side(fans, "a", "account").join(_side(fans, "b", "account"), "account")
                    .groupBy("team_a", "team_b").agg(F.count("account").alias("by_busy")))

    smallest = _first(members, k + 1, ["team"], F.col("n"), F.col("repo")).drop("rank")
    nearest = common.join(_side(smallest, "b"), "team_b")
    nearest = _first(nearest, k + 1, ["team_a", "by_busy"], F.col("n_b"), F.col("repo_b")).drop("rank")
    by_busy = (nearest.join(_side(members, "a"), "team_a").where("repo_a <> repo_b")
               .select("repo_a", "repo_b", "n_a", "n_b", F.col("by_busy").alias("shared")))

    others = all_stars.join(many, "account", "left_anti").join(repos, "repo")
    pairs = (_side(others, "a", "account").join(_side(others, "b", "account"), "account").where("repo_a < repo_b")
             .groupBy("repo_a", "repo_b")
             .agg(F.count("account").alias("by_others"), *[F.max(c).alias(c) for c in ("n_a", "n_b", "team_a", "team_b")])
             .join(common, ["team_a", "team_b"], "left")
             .withColumn("shared", F.col("by_others") + F.coalesce("by_busy", F.lit(0))))
    both = pairs.select(F.explode(F.array(*[F.struct(
        F.col(f"repo_{a}").alias("repo_a"), F.col(f"repo_{b}").alias("repo_b"), F.col(f"n_{a}").alias("n_a"),
        F.col(f"n_{b}").alias("n_b"), "shared") for a, b in ("ab", "ba")])).alias("pair")).select("pair.*")

    # a pair found both ways has its full count on one of them
    found = both.unionByName(by_busy).groupBy("repo_a", "repo_b").agg(*[F.max(c).alias(c) for c in ("n_a", "n_b", "shared")])
    found = found.select(F.col("repo_a").alias("repo_id"), F.col("repo_b").alias("related_repo_id"),
                         F.col("shared").alias("shared_stargazers"),
                         (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("similarity"))
    ranked = _first(found, k, ["repo_id"], F.desc("similarity"), F.desc("shared_stargazers"), F.asc("related_repo_id"))
    return ranked.select("repo_id", "rank", "related_repo_id", "shared_stargazers", "similarity")


RELATED_REPOSITORIES_SQL = """
WITH stars AS (
  SELECT DISTINCT actor.id AS account, repo.id AS repo FROM activity_events
  WHERE type = 'WatchEvent' AND actor.id IS NOT NULL AND repo.id IS NOT NULL
    AND NOT coalesce(ends_with(actor.login, '[bot]'), false)),
sizes AS (SELECT repo, count(*) AS n FROM stars GROUP BY repo),
pairs AS (
  SELECT a.repo AS repo_id, b.repo AS related_repo_id, count(*) AS shared_stargazers
  FROM stars a JOIN stars b ON a.account = b.account AND a.repo <> b.repo GROUP BY ALL),
scored AS (
  SELECT p.*, shared_stargazers::DOUBLE / (a.n + b.n - shared_stargazers) AS similarity
  FROM pairs p JOIN sizes a ON a.repo = repo_id JOIN sizes b ON b.repo = related_repo_id)
SELECT repo_id, CAST(row_number() OVER (PARTITION BY repo_id
         ORDER BY similarity DESC, shared_stargazers DESC, related_repo_id) AS INTEGER) AS rank,
       related_repo_id, shared_stargazers, similarity
FROM scored QUALIFY rank <= 5
"""
