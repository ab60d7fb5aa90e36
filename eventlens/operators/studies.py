"""Studies of the estimators themselves."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.estimate import compare_mean


def tolerance_coverage_study(df: DataFrame, value, key, tol: float = 0.2,
                             seeds: Iterable[int] = range(1, 101), pilot: int = 30) -> DataFrame:
    """Run the scored estimate once per seed and summarise the outcomes.

    All seeds run in one plan (the seed is a dimension of the estimate, not
    a driver loop).  One row per path that occurs: ``runs`` counts seeds,
    ``within_tolerance`` those whose unrounded relative error is at most
    ``tol``, and ``mean_error`` their mean unrounded error.
    """
    est = compare_mean(df, value, key, tol=tol, pilot=pilot, seeds=list(seeds), keep_unrounded=True)
    return est.stats.groupBy("path").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("_error") <= F.lit(tol)).alias("within_tolerance"),
        F.avg("_error").alias("mean_error"))
