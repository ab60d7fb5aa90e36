"""The nightly dashboard: all rankings of every delivered day, kept as a table.

All rankings of all days come from one pass over the events.  An event adds an
entry to each ranking that it counts for, and the entries are summed before the
shuffle, so a busy repository costs no more than a quiet one.

A build writes the days it covers into a folder of its own and leaves earlier
builds alone.  Readers take each day from the latest finished build that has
it, so a day built again replaces the old one at once, and a build that stops
half-way changes nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.positions import with_positions
from eventlens.operators.rankings import DEFAULT_TOP
from eventlens.schema import PULL_REQUEST_TYPES
from eventlens.session import freeze
from eventlens.sources.lines import delivery_day, parsed_events
from eventlens.sources.tables import finished_folders

ENTRY = "day date, title string, position int, label string, value bigint"
UNLIMITED = "Repo popularity - fork counts"
PUSHES = "Repo popularity - push counts"
OPEN_ISSUES = "Repo popularity - num all open issues"
TOTAL_FORKS = "Repo popularity - total fork counts"


def _entries() -> dict[str, tuple[Column, Column]]:
    """Which events count for a ranking, and under which label."""
    kind, action, name = F.col("type"), F.col("payload.action"), F.col("repo.name")
    language = F.col("payload.pull_request.base.repo.language")
    pull_request, everything = kind == "PullRequestEvent", F.lit(True)
    return {
        "Language popularity - PR counts": (pull_request & language.isNotNull(), language),
        "Event type counts": (everything, kind),
        "Event action counts": (action.isNotNull(), action),
        "Repo popularity - num new issues": ((kind == "IssuesEvent") & (action == "opened"), name),
        UNLIMITED: (kind == "ForkEvent", name),
        "Repo popularity - num PRs": (pull_request, name),
        PUSHES: (kind == "PushEvent", name),
        OPEN_ISSUES: (kind.isin(*PULL_REQUEST_TYPES), name),
        TOTAL_FORKS: (kind.isin(*PULL_REQUEST_TYPES), name),
        "Repo popularity - num events": (everything, name),
    }


def daily_rankings(events: DataFrame) -> DataFrame:
    """``day, title, position, label, value`` of all rankings of each ``day`` of ``events``."""
    base = F.col("payload.pull_request.base.repo")
    measure = {PUSHES: F.col("payload.size"), OPEN_ISSUES: base["open_issues_count"], TOTAL_FORKS: base["forks_count"]}
    entries = [F.when(counts, F.struct(F.lit(title).alias("title"), label.alias("label"),
                                       measure.get(title, F.lit(None)).cast("bigint").alias("measure")))
               for title, (counts, label) in _entries().items()]
    listed = (events.select("day", F.explode(F.array_compact(F.array(*entries))).alias("entry"))
              .groupBy("day", "entry.title", "entry.label")
              .agg(F.count(F.lit(1)).alias("events"), F.sum("entry.measure").alias("total"), F.max("entry.measure").alias("largest")))
    # a repository counts as pushed to with one commit per push at least
    listed = listed.where((F.col("title") != PUSHES) | (F.col("events") <= F.col("total")))
    value = F.when(F.col("title").isin(OPEN_ISSUES, TOTAL_FORKS), F.col("largest")).otherwise(F.col("events"))
    listed = freeze(listed.select("day", "title", "label", value.alias("value")))
    order = F.desc_nulls_last("value"), F.asc_nulls_last("label")
    place = F.row_number().over(Window.partitionBy("day", "title").orderBy(*order))
    top = listed.where(F.col("title") != UNLIMITED).withColumn("position", place).where(F.col("position") <= DEFAULT_TOP)
    every = with_positions(listed.where(F.col("title") == UNLIMITED), ["day", "title"], *order)
    return top.unionByName(every).select("day", "title", "position", "label", "value")


def build_days(lines: DataFrame, location: str, days: list | None = None) -> None:
    """Build and store the rankings of all delivered days, or of ``days`` only.

    ``lines`` are delivered lines (``file_name, line_no, line``); a file belongs
    to the day at the start of its name, and files without one are left out.
    """
    day = delivery_day(F.col("file_name"))
    lines = lines.where(day.isNotNull() if days is None else day.isin(*days))
    ranked = daily_rankings(parsed_events(lines, keep=("file_name",)).withColumn("day", day))
    # a row without a title marks a day as built, even when nothing happened on it
    built = lines.select(day.alias("day")).distinct()
    spark = lines.sparkSession
    past = [folder.rsplit("build=", 1)[1] for folder in finished_folders(spark, location, "build=*")]
    number = max((int(name.split("-")[0]) for name in past), default=0) + 1
    (ranked.unionByName(built, allowMissingColumns=True).write.partitionBy("day")
     .parquet(f"{location.rstrip('/')}/build={number:08d}-{uuid.uuid4().hex[:8]}"))


def dashboard(spark: SparkSession, location: str) -> DataFrame:
    """All stored rankings, each entry with its position on the day before.

    ``previous_position`` is null where the label was not listed on the
    calendar day before.
    """
    latest = {}
    for folder in sorted(finished_folders(spark, location, "build=*")):
        latest |= {path.rsplit("/", 1)[1]: path for path in finished_folders(spark, folder, "day=*", marked=False)}
    days = [spark.read.schema(ENTRY.split(", ", 1)[1]).parquet(path).withColumn("day", F.lit(name.split("=")[1]).cast("date"))
            for name, path in sorted(latest.items())]
    if not days:
        return spark.createDataFrame([], f"{ENTRY}, previous_position int")
    entries = reduce(DataFrame.unionByName, days).where("title is not null")
    before = entries.select(F.date_add("day", 1).alias("_day"), F.col("title").alias("_title"), F.col("label").alias("_label"),
                            F.col("position").alias("previous_position"))
    same = (F.col("day") == F.col("_day")) & (F.col("title") == F.col("_title")) & F.col("label").eqNullSafe(F.col("_label"))
    return entries.join(before, same, "left").select("day", "title", "position", "label", "value", "previous_position")
