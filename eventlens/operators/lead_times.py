"""How long pull requests wait for a review and for their merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.sql import event_time_sql
from eventlens.functions.time import event_time


def pull_request_lead_times(history: DataFrame, events: DataFrame) -> DataFrame:
    """Per repository id: pull requests opened, reviewed and merged, and the
    median hours from opening to the first review and to the merge.

    Both tables are one log.  A pull request without an opening is left out,
    and so are reviews and merges before it.  Only earliest times count, so
    repeated deliveries change nothing.  The openings are aggregated and joined
    back: no task has to hold all events of one busy pull request.
    """
    request = F.col("payload.pull_request")
    action = F.col("payload.action")
    step = (F.when((F.col("type") == "PullRequestEvent") & (action == "opened"), "opened")
            .when(F.col("type") == "PullRequestReviewEvent", "reviewed")
            .when((F.col("type") == "PullRequestEvent") & (action == "closed") & request["merged"], "merged"))
    log = [part.select(F.col("repo.id").alias("repo_id"), request["id"].alias("request_id"), step.alias("step"),
                       event_time(F.col("created_at")).alias("t")).dropna() for part in (history, events)]
    steps = log[0].unionByName(log[1])
    opened = steps.where("step = 'opened'").groupBy("repo_id", "request_id").agg(F.min("t").alias("opened"))
    first = lambda name: F.min(F.when((F.col("step") == name) & (F.col("t") >= F.col("opened")), F.col("t")))
    requests = (steps.join(opened, ["repo_id", "request_id"]).groupBy("repo_id", "request_id")
                .agg(F.min("opened").alias("opened"), first("reviewed").alias("reviewed"), first("merged").alias("merged")))
    hours = lambda name: (F.unix_micros(name) - F.unix_micros("opened")) / F.lit(3.6e9)
    return requests.groupBy("repo_id").agg(
        F.count("opened").alias("opened"), F.count("reviewed").alias("reviewed"), F.count("merged").alias("merged"),
        F.percentile(hours("reviewed"), 0.5).alias("median_hours_to_review"),
        F.percentile(hours("merged"), 0.5).alias("median_hours_to_merge"))


_STEPS = f"""SELECT repo.id AS repo_id, payload.pull_request.id AS request_id, type, payload.action AS action,
    payload.pull_request.merged AS merged, {event_time_sql()} AS t"""

PULL_REQUEST_LEAD_TIMES_SQL = f"""
WITH log AS (
  {_STEPS} FROM event_history UNION ALL {_STEPS} FROM activity_events
), opened AS (
  SELECT repo_id, request_id, min(t) AS t FROM log
  WHERE type = 'PullRequestEvent' AND action = 'opened' AND t IS NOT NULL
    AND repo_id IS NOT NULL AND request_id IS NOT NULL
  GROUP BY ALL
), waits AS (
  SELECT o.repo_id, o.request_id,
    (SELECT min(epoch_us(l.t)) FROM log l WHERE l.repo_id = o.repo_id AND l.request_id = o.request_id
       AND l.type = 'PullRequestReviewEvent' AND l.t >= o.t) - epoch_us(o.t) AS review,
    (SELECT min(epoch_us(l.t)) FROM log l WHERE l.repo_id = o.repo_id AND l.request_id = o.request_id
       AND l.type = 'PullRequestEvent' AND l.action = 'closed' AND l.merged AND l.t >= o.t) - epoch_us(o.t) AS merge
  FROM opened o
)
SELECT repo_id, count(*) AS opened, count(review) AS reviewed, count(merge) AS merged,
  quantile_cont(review / 3.6e9, 0.5) AS median_hours_to_review,
  quantile_cont(merge / 3.6e9, 0.5) AS median_hours_to_merge
FROM waits GROUP BY repo_id
"""
