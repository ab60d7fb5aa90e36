"""The dashboard's query catalogue: rankings by title, and free SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators.rankings import RANKINGS

DEFAULT_TITLE = "Language popularity - PR counts"
DEFAULT_PREVIEW_ROWS = 10
EVENTS_VIEW = "events"


def titles() -> list[str]:
    """Titles of the ten rankings, in dashboard order."""
    return list(RANKINGS)


def run_named_query(events: DataFrame, title: str = DEFAULT_TITLE,
                    n_rows: int = DEFAULT_PREVIEW_ROWS) -> DataFrame:
    """The first ``n_rows`` rows of the ranking with this title, in order.

    An unknown title is an error.
    """
    if title not in RANKINGS:
        raise KeyError(f"unknown query title {title!r}; known: {titles()}")
    return RANKINGS[title](events).limit(n_rows)


def sql_over_events(spark: SparkSession, events: DataFrame, sql_text: str) -> DataFrame:
    """Register ``events`` as the temporary view ``events`` and run SQL on it."""
    events.createOrReplaceTempView(EVENTS_VIEW)
    return spark.sql(sql_text)
