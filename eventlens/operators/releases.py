"""How often repositories publish releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.sql import event_time_sql
from eventlens.functions.time import event_time


def release_cadence(history: DataFrame, events: DataFrame) -> DataFrame:
    """Per repository id: releases published, and the median hours from one to the next.

    Both tables are one log.  Repeated deliveries are one release, published
    at their earliest valid time; releases without one count, but have no gap.
    """
    log = [part.where((F.col("type") == "ReleaseEvent") & (F.col("payload.action") == "published")
                      & F.col("repo.id").isNotNull())
           .select(F.col("repo.id").alias("repo_id"), "id", event_time(F.col("created_at")).alias("t"))
           for part in (history, events)]
    releases = log[0].unionByName(log[1]).groupBy("repo_id", "id").agg(F.min("t").alias("t"))
    before = F.lag("t").over(Window.partitionBy("repo_id").orderBy("t"))  # null times come first
    gaps = releases.withColumn("hours", (F.unix_micros("t") - F.unix_micros(before)) / F.lit(3.6e9))
    return gaps.groupBy("repo_id").agg(F.count("*").alias("releases"),
                                       F.percentile("hours", 0.5).alias("median_hours_between"))


_T = event_time_sql()

RELEASE_CADENCE_SQL = f"""
WITH log AS (
  SELECT repo.id AS repo_id, id, {_T} AS t FROM event_history
  WHERE type = 'ReleaseEvent' AND payload.action = 'published' AND repo.id IS NOT NULL
  UNION ALL
  SELECT repo.id, id, {_T} FROM activity_events
  WHERE type = 'ReleaseEvent' AND payload.action = 'published' AND repo.id IS NOT NULL
), releases AS (SELECT repo_id, id, min(t) AS t FROM log GROUP BY ALL
), gaps AS (
  SELECT repo_id, id, (epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY repo_id ORDER BY t NULLS FIRST))) / 3.6e9 AS hours
  FROM releases
)
SELECT repo_id, count(*) AS releases, median(hours) AS median_hours_between FROM gaps GROUP BY repo_id
"""
