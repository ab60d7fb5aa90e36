"""Whether accounts that start to contribute come back in later weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.sql import event_time_sql
from eventlens.functions.time import event_time


def contributor_retention(history: DataFrame, events: DataFrame) -> DataFrame:
    """Per week of first contribution and each later week: accounts that
    opened a pull request again.

    Both tables are one log; accounts whose login ends with ``[bot]`` don't
    count.  Weeks start on Monday, UTC.  Every week up to the last with a
    contribution is listed, also those in which nobody came back.  An account
    shrinks to its set of weeks before anything is compared, so a busy one costs
    no more than its active weeks.
    """
    opened = (F.col("type") == "PullRequestEvent") & (F.col("payload.action") == "opened")
    person = ~F.coalesce(F.col("actor.login").endswith("[bot]"), F.lit(False))
    week = F.to_date(F.date_trunc("week", event_time(F.col("created_at"))))
    log = [part.where(opened & person).select(F.col("actor.id").alias("account"), week.alias("week")).dropna()
           for part in (history, events)]
    accounts = log[0].unionByName(log[1]).groupBy("account").agg(F.collect_set("week").alias("weeks"))
    active = (accounts.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("returning")))
    last = active.agg(F.max("week").alias("last"))
    cohorts = active.where("week = cohort_week").select("cohort_week", F.col("returning").alias("cohort_size"))
    weeks = cohorts.crossJoin(F.broadcast(last)).select(
        "cohort_week", "cohort_size", F.explode(F.expr("sequence(cohort_week, last, interval 7 days)")).alias("week"))
    returning = F.coalesce("returning", F.lit(0).cast("bigint"))
    return weeks.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since"), "cohort_size",
        returning.alias("returning"), (returning / F.col("cohort_size")).alias("retention"))


_LOGGED = f"""SELECT actor.id AS account, CAST(date_trunc('week', {event_time_sql()}) AS DATE) AS week,
    actor.login AS login, type, payload.action AS action"""

CONTRIBUTOR_RETENTION_SQL = f"""
WITH log AS (
  SELECT DISTINCT account, week FROM ({_LOGGED} FROM event_history UNION ALL {_LOGGED} FROM activity_events)
  WHERE type = 'PullRequestEvent' AND action = 'opened' AND account IS NOT NULL AND week IS NOT NULL
    AND (login IS NULL OR NOT ends_with(login, '[bot]'))
), firsts AS (
  SELECT account, min(week) AS cohort_week FROM log GROUP BY account
), cohorts AS (
  SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week
), grid AS (
  SELECT cohort_week, cohort_size,
    unnest(range(0, 1 + (SELECT max(week) FROM log) - cohort_week, 7)) // 7 AS weeks_since FROM cohorts
)
SELECT g.cohort_week, g.weeks_since, g.cohort_size, count(l.account) AS returning, count(l.account) / g.cohort_size AS retention
FROM grid g JOIN firsts f USING (cohort_week)
LEFT JOIN log l ON l.account = f.account AND l.week = g.cohort_week + CAST(7 * g.weeks_since AS INTEGER)
GROUP BY g.cohort_week, g.weeks_since, g.cohort_size
"""
