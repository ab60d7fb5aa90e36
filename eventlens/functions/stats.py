"""Statistical helper expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% normal quantile used for every confidence interval.
Z_95 = 1.96


def round_half_up(x: Column, places: int = 5) -> Column:
    """Round half up: floor(x * 10**places + 0.5) / 10**places.

    Unlike banker's or engine-specific rounding this gives the same digits in
    every engine (valid while |x| * 10**places stays below about 9e13).
    """
    scale = float(10 ** places)
    return F.floor(x * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)


def relative_half_width(mean: Column, std: Column, n: Column) -> Column:
    """Z * std / (sqrt(n) * |mean|): relative half-width of the 95% interval.

    Null when std is null (fewer than two values) or the mean is 0.
    """
    denom = F.sqrt(n.cast("double")) * F.abs(mean)
    return F.when(std.isNotNull() & (mean != 0) & (n > 0),
                  F.lit(Z_95) * std / denom)


def required_size(mean: Column, std: Column, tol) -> Column:
    """(Z * std / (mean * tol))**2, the sample size that meets ``tol``.

    Null when std is null, the mean is 0 or tol is 0.
    """
    tol_c = tol if isinstance(tol, Column) else F.lit(float(tol))
    return F.when(std.isNotNull() & (mean != 0) & (tol_c != 0),
                  F.pow(F.lit(Z_95) * std / (mean * tol_c), F.lit(2.0)))
