"""How many pull requests are open at the end of each day, and since when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.sql import event_time_sql
from eventlens.functions.time import event_time
from eventlens.session import freeze

REQUEST = ["repo_id", "request_id"]
YEAR_ZERO = 719_528   # days from the start of year 0 to 1970
LEVELS = 22           # 2 ** 22 days reach past the year 9999


def request_days(history: DataFrame, events: DataFrame) -> DataFrame:
    """``repo_id, request_id, day, since, reviewed``: every pull request at the end
    of each day on which something happened to it.

    ``since`` is null when it is closed.  Of a day only the last closing and the
    first opening after it matter; they are aggregated, so no task holds all
    events of one pull request.
    """
    action, kind = F.col("payload.action"), F.col("type")
    step = (F.when((kind == "PullRequestEvent") & action.isin("opened", "reopened"), "opened")
            .when((kind == "PullRequestEvent") & (action == "closed"), "closed")
            .when(kind == "PullRequestReviewEvent", "reviewed"))
    log = [part.select(F.col("repo.id").alias("repo_id"), F.col("payload.pull_request.id").alias("request_id"),
                       step.alias("step"), event_time(F.col("created_at")).alias("t")).dropna() for part in (history, events)]
    steps = log[0].unionByName(log[1]).withColumn("day", F.to_date("t"))
    time_of = lambda name: F.when(F.col("step") == name, F.col("t"))
    closed = steps.where("step = 'closed'").groupBy(*REQUEST, "day").agg(F.max("t").alias("closed"))
    days = (steps.join(closed, [*REQUEST, "day"], "left").groupBy(*REQUEST, "day")
            .agg(F.max("closed").alias("closed"), F.max(time_of("reviewed")).isNotNull().alias("reviewed"),
                 F.min(F.when(F.col("closed").isNull() | (F.col("t") > F.col("closed")), time_of("opened"))).alias("opened")))
    so_far = Window.partitionBy(*REQUEST).orderBy("day")
    days = days.withColumn("closings", F.count("closed").over(so_far)).withColumn("reviewed", F.max("reviewed").over(so_far))
    since = F.min("opened").over(Window.partitionBy(*REQUEST, "closings").orderBy("day"))
    return days.select(*REQUEST, "day", since.alias("since"), "reviewed")


def oldest_open(states: DataFrame) -> DataFrame:
    """``repo_id, day, oldest_open_since`` for the days in ``states`` on which a pull request is open.

    A state holds from its day to the next one of the same pull request.  That
    stretch is cut into blocks of 1, 2, 4, ... days, each starting at a multiple of its
    length; a day then looks up the blocks around it.  So neither the
    days of a long wait nor the open requests of a busy repository are listed.
    """
    number = lambda day: F.unix_date(day) + YEAR_ZERO
    until = F.coalesce(number(F.lead("day").over(Window.partitionBy(*REQUEST).orderBy("day"))), F.lit(1 << LEVELS))
    stretches = states.select("repo_id", "since", number(F.col("day")).alias("first"), until.alias("end")).where("since is not null")
    blocks = []
    for level in range(LEVELS + 1):
        first, end = F.ceil(F.col("first") / (1 << level)), F.floor(F.col("end") / (1 << level))
        for at, odd in ((first, first), (end - 1, end)):
            blocks.append(F.when((first < end) & (odd % 2 == 1), F.struct(F.lit(level).alias("level"), at.alias("block"))))
    oldest = (stretches.select("repo_id", "since", F.explode(F.array_compact(F.array(*blocks))).alias("b"))
              .groupBy("repo_id", "b.level", "b.block").agg(F.min("since").alias("since")))
    around = F.array(*(F.struct(F.lit(level).alias("level"), F.floor(number(F.col("day")) / (1 << level)).alias("block"))
                       for level in range(LEVELS + 1)))
    return (states.select("repo_id", "day").distinct().select("repo_id", "day", F.explode(around).alias("b"))
            .select("repo_id", "day", "b.*").join(oldest, ["repo_id", "level", "block"])
            .groupBy("repo_id", "day").agg(F.min("since").alias("oldest_open_since")))


def pull_request_backlog(history: DataFrame, events: DataFrame) -> DataFrame:
    """Per repository id and UTC day with news: open pull requests, those without
    any review, and since when the oldest is open.

    Both tables are one log.  A pull request is open from its first opening
    after its last closing; at one instant the closing wins.  Repeated
    deliveries and their order change nothing.
    """
    states = freeze(request_days(history, events))
    is_open = F.col("since").isNotNull().cast("bigint")
    waits = (F.col("since").isNotNull() & ~F.col("reviewed")).cast("bigint")
    before = Window.partitionBy(*REQUEST).orderBy("day")
    change = lambda value: value - F.coalesce(F.lag(value).over(before), F.lit(0))
    days = (states.select("repo_id", "day", change(is_open).alias("opened"), change(waits).alias("waiting"))
            .groupBy("repo_id", "day").agg(F.sum("opened").alias("opened"), F.sum("waiting").alias("waiting")))
    so_far = Window.partitionBy("repo_id").orderBy("day")
    return (days.select("repo_id", "day", F.sum("opened").over(so_far).alias("open_pull_requests"),
                        F.sum("waiting").over(so_far).alias("unreviewed"))
            .join(oldest_open(states), ["repo_id", "day"], "left"))


_STEPS = f"""SELECT repo.id AS repo_id, payload.pull_request.id AS request_id, {event_time_sql()} AS t,
    CASE WHEN type = 'PullRequestReviewEvent' THEN 'reviewed'
         WHEN type = 'PullRequestEvent' AND payload.action IN ('opened', 'reopened') THEN 'opened'
         WHEN type = 'PullRequestEvent' AND payload.action = 'closed' THEN 'closed' END AS step"""

PULL_REQUEST_BACKLOG_SQL = f"""
WITH log AS (
  SELECT * FROM ({_STEPS} FROM event_history UNION ALL {_STEPS} FROM activity_events)
  WHERE repo_id IS NOT NULL AND request_id IS NOT NULL AND t IS NOT NULL AND step IS NOT NULL
), days AS (
  SELECT DISTINCT repo_id, CAST(t AS DATE) AS day FROM log
), known AS (
  SELECT d.repo_id, d.day, l.request_id, max(t) FILTER (step = 'closed') AS closed,
    bool_or(step = 'reviewed') AS reviewed, list(t) FILTER (step = 'opened') AS openings
  FROM days d JOIN log l ON l.repo_id = d.repo_id AND CAST(l.t AS DATE) <= d.day GROUP BY ALL
), states AS (
  SELECT *, list_min(list_filter(openings, lambda o: closed IS NULL OR o > closed)) AS since FROM known
)
SELECT repo_id, day, count(since) AS open_pull_requests, count(since) FILTER (NOT reviewed) AS unreviewed,
  min(since) AS oldest_open_since
FROM states GROUP BY ALL
"""
