"""Approximate answers with stated error bounds.

These trade exactness for bounded memory or less shuffled data: HyperLogLog
sketches for distinct counts, Greenwald-Khanna sketches for quantiles, and
key-hash samples for counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.sampling import unit_hash

# Relative standard deviation of the distinct-count sketch.  At 2% a 10%
# error is five standard deviations away; small sets are counted almost
# exactly by the sketch's linear-counting range.
DISTINCT_RSD = 0.02

# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_actors_per_repo(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null account ids per repository name.

    Each task keeps one fixed-size sketch per repository, so a hot
    repository costs a sketch, not its account set.
    """
    return events.groupBy(F.col("repo.name").alias("repository")).agg(
        F.approx_count_distinct(F.col("actor.id"), rsd).alias("approx_distinct_actors"))


def approx_top_repos(events: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Repositories holding at least ``share`` of all events.

    Counts are exact here (partial aggregation keeps the shuffle to one row
    per repository and task), which is within any error allowance; the
    threshold is set ``slack`` below ``share`` so a repository just under
    the share may appear, as an approximate heavy-hitter report allows.
    """
    per_repo = events.groupBy(F.col("repo.name").alias("repository")).agg(
        F.count(F.lit(1)).alias("approx_events"))
    total = events.select(F.count(F.lit(1))).scalar()
    return per_repo.where(F.col("approx_events") >= F.lit(share - slack) * total)


def approx_event_type_counts(events: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Events per type estimated from a key-hash sample of ``fraction``.

    Rows are kept when ``u(seed, 1, id) < fraction``; each kept row stands
    for ``1 / fraction`` events.  Only types present in the sample appear.
    """
    sampled = events.where(unit_hash(seed, 1, F.col("id")) < F.lit(fraction))
    scale = round(1.0 / fraction)
    return sampled.groupBy(F.col("type").alias("event_type")).agg(
        (F.count(F.lit(1)) * F.lit(scale)).cast("bigint").alias("estimated_events"))


def approx_box_stats(hourly: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of commits per active repository-hour, per UTC
    hour of day, with the exact count of values.

    Each quartile is a value of the group whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    rows = hourly.where(F.col("commit_count").isNotNull() & F.col("date_hour").isNotNull())
    agg = rows.groupBy(F.hour("date_hour").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("commit_count", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return agg.select("hour", "n", F.col("_q")[0].cast("bigint").alias("q1"),
                      F.col("_q")[1].cast("bigint").alias("median"),
                      F.col("_q")[2].cast("bigint").alias("q3"))
