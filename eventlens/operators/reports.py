"""Tolerance reports: scored estimates over capped inputs, ready to chart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.sampling import repo_hour_key
from eventlens.functions.stats import round_half_up
from eventlens.operators.estimate import (
    COMPARE_COLUMNS,
    compare_mean,
    compare_mean_by_group,
    smallest_by_hash,
)

# Metrics of the word-count report, in display order.
WORDCOUNT_METRICS = ("population_mean", "sample_mean", "abs_error", "target_tolerance",
                     "theoretical_tol", "population_size", "sample_size", "sample_fraction")


def wordcount_tolerance_report(wordcounts: DataFrame, tol: float = 0.2,
                               max_rows: int | None = None) -> DataFrame:
    """Scored estimate of mean words per commit message, as metric rows.

    With ``max_rows``, the input (:func:`eventlens.operators.derive.commit_wordcount`)
    is capped at that many pushes with the smallest ``u(0)`` of their id.
    ``abs_error`` is the absolute difference of the unrounded means.
    """
    capped = smallest_by_hash(wordcounts, F.col("id"), max_rows)
    est = compare_mean(capped, "avg_commit_wordcount", F.col("id"), tol=tol, keep_unrounded=True)
    wide = est.stats.select(
        *[F.col(c).cast("double").alias(c) for c in WORDCOUNT_METRICS if c != "abs_error"],
        round_half_up(F.col("_abs_error")).alias("abs_error"))
    return wide.unpivot([], list(WORDCOUNT_METRICS), "metric", "value")


def hourly_tolerance_report(hourly: DataFrame, tol: float = 0.2,
                            max_rows: int | None = None,
                            max_groups: int | None = None) -> DataFrame:
    """Scored per-hour-of-day estimates of mean commits per active
    repository-hour, over a capped set of repository-hours.

    With ``max_rows``, the rows of the hourly commit table are capped at that
    many with the smallest ``u(0)`` of the key ``name|date_hour``; with
    ``max_groups``, only the smallest hours of day are estimated.  ``abs_error`` is
    the relative error times the population mean, from unrounded values.
    """
    keyed = hourly.withColumn("_key", repo_hour_key(F.col("name"), F.col("date_hour")))
    capped = smallest_by_hash(keyed, F.col("_key"), max_rows)
    est = compare_mean_by_group(capped, "commit_count", "date_hour", key=F.col("_key"),
                                transform=lambda c: F.hour(c).cast("int"), tol=tol,
                                max_groups=max_groups, group_name="hour", keep_unrounded=True)
    return est.stats.select("hour", *COMPARE_COLUMNS,
                            round_half_up(F.col("_error") * F.col("_pop_mean")).alias("abs_error"))


def _report_sql() -> tuple[str, str]:
    from eventlens.operators.estimate import HOURLY_CAPPED_SQL, WORDCOUNT_CAPPED_SQL, adaptive_mean_sql

    body = adaptive_mean_sql(WORDCOUNT_CAPPED_SQL, "id", "avg_commit_wordcount", 0.2, 30)
    body = body[: body.rindex("SELECT ")]
    wordcount = body + """
SELECT metric, value FROM (
  SELECT floor(pm * 100000.0 + 0.5) / 100000.0 AS population_mean,
         floor(sample_mean * 100000.0 + 0.5) / 100000.0 AS sample_mean,
         floor(abs(pm - sample_mean) * 100000.0 + 0.5) / 100000.0 AS abs_error,
         0.2::DOUBLE AS target_tolerance,
         floor(theoretical_tol * 100000.0 + 0.5) / 100000.0 AS theoretical_tol,
         population_size::DOUBLE AS population_size, sample_size::DOUBLE AS sample_size,
         floor(sample_size::DOUBLE / population_size * 100000.0 + 0.5) / 100000.0 AS sample_fraction
  FROM o
) UNPIVOT (value FOR metric IN (population_mean, sample_mean, abs_error, target_tolerance,
                                theoretical_tol, population_size, sample_size, sample_fraction))
"""
    capped = (f"SELECT * FROM ({HOURLY_CAPPED_SQL}) WHERE hour IN (SELECT DISTINCT hour FROM "
              f"({HOURLY_CAPPED_SQL}) WHERE hour IS NOT NULL ORDER BY hour LIMIT 3)")
    scored = adaptive_mean_sql(capped, "k", "commit_count", 0.2, 30, group="hour", score=True, raw=True)
    hourly = (f"SELECT hour, population_mean, sample_mean, error, population_size, sample_size, "
              f"sample_fraction, target_tolerance, theoretical_tol, used_all_data, path, "
              f"floor(_error * _pm * 100000.0 + 0.5) / 100000.0 AS abs_error FROM ({scored})")
    return wordcount, hourly


WORDCOUNT_TOLERANCE_REPORT_SQL, HOURLY_TOLERANCE_REPORT_SQL = _report_sql()
