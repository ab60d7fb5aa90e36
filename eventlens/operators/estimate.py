"""Error-bounded mean estimation from samples.

The adaptive estimator draws a pilot sample, sizes a second sample from the
pilot's spread so the relative half-width of the 95% interval meets a target
tolerance, and falls back to the exact mean when it cannot.  All groups (and,
for coverage studies, all seeds) are estimated together in one plan:

1. one aggregate gives each group's population size ``N`` and exact mean;
2. the rows are joined to their group's pilot fraction and filtered by a
   key hash, ``u(seed, 1, key) < min(P, N) / N``, then aggregated;
3. groups that need it get a second fraction ``need / N`` and a second
   filter ``u(seed, 2, key) < need / N``, then a third aggregate;
4. the per-group frames are joined and the outcome chosen per group.

The per-group frames hold one row per group, so they are tiny next to the
rows; they are broadcast when their size is bounded (no groups, or at most
``max_groups``), and otherwise left to adaptive execution, which broadcasts
them when small and splits skewed partitions when not.  Sampling by key hash
makes every estimate repeatable for any partitioning and lets an independent
engine reproduce it.

Outcome paths: ``pilot`` (the pilot met the tolerance), ``full_size`` (the
required size is at least N), ``second`` (the second sample met it),
``full_miss`` (it did not, or a sample had fewer than two values or a zero
mean), ``forced`` (exact mean requested, or tolerance 0).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.sampling import unit_hash
from eventlens.functions.stats import Z_95, relative_half_width, required_size, round_half_up
from eventlens.session import freeze

FULL_PATHS = ("full_size", "full_miss", "forced")
DEFAULT_SEED = 42


@dataclass(frozen=True)
class Estimate:
    """Per-group estimate statistics, and the sample rows behind them."""

    stats: DataFrame
    sample: DataFrame


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _stats_agg(x: str = "_x") -> list[Column]:
    return [F.avg(x).alias("m"), F.stddev_samp(x).alias("sd"), F.count(x).alias("n")]


def mean_stats(df: DataFrame, value, groups: list | None = None) -> DataFrame:
    """Mean, sample standard deviation, non-null count and relative
    half-width of the 95% interval of ``value``, overall or per group.

    ``std`` is null below two values; ``tol`` is null when ``std`` is null
    or the mean is 0; with no non-null value, size is 0 and the rest null.
    """
    x = _as_col(value).cast("double")
    cols = [_as_col(g) for g in (groups or [])]
    grouped = df.groupBy(*cols) if cols else df.groupBy()
    agg = grouped.agg(F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.count(x).alias("size"))
    names = [c for c in agg.columns if c not in ("mean", "std", "size")]
    return agg.select(*names, "mean", "std", "size",
                      relative_half_width(F.col("mean"), F.col("std"), F.col("size")).alias("tol"))


def _null_safe_join(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
                    broadcast: bool = False) -> DataFrame:
    """Join on ``keys`` treating null as an ordinary key value."""
    renamed = small
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    if broadcast:
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        c = big[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = big.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def adaptive_mean(df: DataFrame, value, key, tol: float = 0.2, pilot: int = 60,
                  seed: int = DEFAULT_SEED, groups: list[str] | None = None,
                  use_all_data: bool = False, safety_factor: float = 1.0,
                  seeds: list[int] | None = None, broadcast_groups: bool | None = None,
                  checkpoint: bool = True) -> Estimate:
    """Estimate the mean of ``value`` to a relative tolerance ``tol``.

    ``key`` identifies rows for sampling; ``groups`` names grouping columns
    of ``df`` (null is a group).  ``seeds`` runs one independent estimate per
    seed in the same plan (a ``seed`` column is then added).
    ``safety_factor`` scales the required size of the second sample.
    With ``checkpoint`` the narrow (group, key, value) rows are written once
    to the shared checkpoint folder and every pass reads them from there.

    Returns per-group statistics ``sample_mean, sample_size,
    population_size, theoretical_tol, used_all_data, path`` and the chosen
    sample rows.  A group with no non-null value has size 0 and nulls.
    """
    if tol < 0:
        raise ValueError("tolerance must not be negative")
    g = list(groups or [])
    bounded = not g
    if not g:
        df = df.withColumn("_g", F.lit(0))
        g = ["_g"]
    if broadcast_groups is None:
        broadcast_groups = bounded
    seed_list = list(seeds) if seeds is not None else [seed]

    rows = df.withColumn("_k", _as_col(key).cast("string")).withColumn("_x", _as_col(value).cast("double"))
    narrow = rows.select(*g, "_k", "_x")
    if checkpoint:
        narrow = freeze(narrow)
    pop0 = narrow.groupBy(*g).agg(F.count("_x").alias("N"), F.avg("_x").alias("pop_mean"))
    pop = pop0.withColumn("_seed", F.explode(F.array(*[F.lit(s) for s in seed_list])))
    values = narrow.where(F.col("_x").isNotNull())

    forced = use_all_data or tol == 0
    if forced:
        decided = pop.withColumn("path", F.when(F.col("N") > 0, F.lit("forced")))
        for c, t in (("m1", "double"), ("sd1", "double"), ("n1", "bigint"), ("f1", "double"),
                     ("m2", "double"), ("sd2", "double"), ("n2", "bigint"), ("f2", "double")):
            decided = decided.withColumn(c, F.lit(None).cast(t))
    else:
        n_col = F.col("N").cast("double")
        f1 = F.when(F.col("N") > 0, F.least(F.lit(float(pilot)), n_col) / n_col)
        fractions1 = pop0.select(*g, "N").withColumn("f1", f1)
        # a row is copied only for the seeds whose pilot takes it
        taking = F.filter(F.array(*[F.lit(s) for s in seed_list]),
                          lambda s: unit_hash(s, 1, F.col("_k")) < F.col("f1"))
        stage1 = (_null_safe_join(values, fractions1, g, broadcast=broadcast_groups)
                  .withColumn("_seed", F.explode(taking)))
        s1 = stage1.groupBy(*g, "_seed").agg(*_stats_agg())
        s1 = s1.select(*g, "_seed", F.col("m").alias("m1"), F.col("sd").alias("sd1"), F.col("n").alias("n1"))
        d1 = _null_safe_join(pop, s1, g + ["_seed"], "left", broadcast=broadcast_groups)
        d1 = d1.withColumn("f1", f1)
        ok1 = F.coalesce(F.col("n1"), F.lit(0)) >= 2
        ok1 = ok1 & (F.col("m1") != 0)
        t1 = relative_half_width(F.col("m1"), F.col("sd1"), F.col("n1"))
        need1 = required_size(F.col("m1"), F.col("sd1"), tol) * F.lit(float(safety_factor))
        path1 = (F.when(F.col("N") == 0, F.lit(None).cast("string"))
                 .when(~ok1, F.lit("full_miss"))
                 .when(t1 <= F.lit(tol), F.lit("pilot"))
                 .when(need1 >= n_col, F.lit("full_size")))
        d1 = d1.withColumn("path1", path1).withColumn(
            "f2", F.when((F.col("N") > 0) & F.col("path1").isNull(), need1 / n_col))
        if checkpoint:
            # one row per group and seed; both the second stage and the
            # final choice read it, so the pilot runs once
            d1 = freeze(d1)

        fractions2 = d1.where(F.col("f2").isNotNull()).select(*g, "_seed", "f2")
        stage2 = (_null_safe_join(values, fractions2, g, broadcast=broadcast_groups)
                  .where(unit_hash(F.col("_seed"), 2, F.col("_k")) < F.col("f2")))
        s2 = stage2.groupBy(*g, "_seed").agg(*_stats_agg())
        s2 = s2.select(*g, "_seed", F.col("m").alias("m2"), F.col("sd").alias("sd2"), F.col("n").alias("n2"))
        decided = _null_safe_join(d1, s2, g + ["_seed"], "left", broadcast=broadcast_groups)
        ok2 = (F.coalesce(F.col("n2"), F.lit(0)) >= 2) & (F.col("m2") != 0)
        t2 = relative_half_width(F.col("m2"), F.col("sd2"), F.col("n2"))
        second = F.when(ok2 & (t2 <= F.lit(tol)), F.lit("second")).otherwise(F.lit("full_miss"))
        decided = decided.withColumn(
            "path", F.when(F.col("N") == 0, F.lit(None).cast("string"))
            .otherwise(F.coalesce(F.col("path1"), second)))

    p = F.col("path")
    full = p.isin(*FULL_PATHS)
    t1 = relative_half_width(F.col("m1"), F.col("sd1"), F.col("n1"))
    t2 = relative_half_width(F.col("m2"), F.col("sd2"), F.col("n2"))
    stats = decided.select(
        *g, "_seed",
        F.when(p == "pilot", F.col("m1")).when(p == "second", F.col("m2"))
         .when(full, F.col("pop_mean")).alias("sample_mean"),
        F.when(p == "pilot", F.col("n1")).when(p == "second", F.col("n2"))
         .otherwise(F.col("N")).cast("bigint").alias("sample_size"),
        F.col("N").cast("bigint").alias("population_size"),
        F.when(p == "pilot", t1).when(p == "second", t2)
         .when(full, F.lit(0.0)).alias("theoretical_tol"),
        F.when(p.isNotNull(), full).alias("used_all_data"),
        p.alias("path"),
        "pop_mean", "f1", "f2",
    )

    chosen = stats.select(*g, "_seed", "path", "f1", "f2")
    full_rows = rows.where(F.col("_x").isNotNull())
    picked = _null_safe_join(full_rows, chosen, g, broadcast=broadcast_groups).where(
        ((F.col("path") == "pilot") & (unit_hash(F.col("_seed"), 1, F.col("_k")) < F.col("f1")))
        | ((F.col("path") == "second") & (unit_hash(F.col("_seed"), 2, F.col("_k")) < F.col("f2")))
        | F.col("path").isin(*FULL_PATHS))
    drop = ["_k", "_x", "path", "f1", "f2"] + (["_g"] if "_g" in g else [])
    sample = picked.drop(*drop)
    if seeds is None:
        sample = sample.drop("_seed")
    else:
        sample = sample.withColumnRenamed("_seed", "seed")

    out_groups = [c for c in g if c != "_g"]
    seed_out = [] if seeds is None else [F.col("_seed").alias("seed")]
    result = stats.select(*out_groups, *seed_out, "sample_mean", "sample_size", "population_size",
                          "theoretical_tol", "used_all_data", "path", "pop_mean")
    return Estimate(result, sample)


def _score(stats: DataFrame, tol: float, keep: list[str]) -> DataFrame:
    """Compare an estimate with the exact mean, rounding for reporting.

    ``error`` is relative; ``_error`` keeps it unrounded for studies.
    """
    pm, sm = F.col("pop_mean"), F.col("sample_mean")
    err = F.try_divide(F.abs(pm - sm), F.abs(pm))
    frac = F.try_divide(F.col("sample_size").cast("double"), F.col("population_size").cast("double"))
    return stats.select(
        *keep,
        round_half_up(pm).alias("population_mean"),
        round_half_up(sm).alias("sample_mean"),
        round_half_up(err).alias("error"),
        "population_size", "sample_size",
        round_half_up(frac).alias("sample_fraction"),
        F.lit(float(tol)).alias("target_tolerance"),
        round_half_up(F.col("theoretical_tol")).alias("theoretical_tol"),
        "used_all_data", "path",
        err.alias("_error"), F.abs(pm - sm).alias("_abs_error"), pm.alias("_pop_mean"),
    )


COMPARE_COLUMNS = ["population_mean", "sample_mean", "error", "population_size", "sample_size",
                   "sample_fraction", "target_tolerance", "theoretical_tol", "used_all_data", "path"]


def compare_mean(df: DataFrame, value, key, tol: float = 0.2, pilot: int = 30,
                 seed: int = DEFAULT_SEED, seeds: list[int] | None = None,
                 keep_unrounded: bool = False) -> Estimate:
    """Run :func:`adaptive_mean` (pilot 30) and score it against the exact mean.

    Means, error, fraction and achieved tolerance are rounded half up to 5
    places; the path is chosen on unrounded values.
    """
    est = adaptive_mean(df, value, key, tol=tol, pilot=pilot, seed=seed, seeds=seeds)
    keep = ["seed"] if seeds is not None else []
    scored = _score(est.stats, tol, keep)
    cols = keep + COMPARE_COLUMNS + (["_error", "_abs_error", "_pop_mean"] if keep_unrounded else [])
    return Estimate(scored.select(*cols), est.sample)


def compare_mean_by_group(df: DataFrame, target_col: str, category_col: str, key,
                          transform=None, tol: float = 0.2, pilot: int = 30,
                          max_groups: int | None = None, seed: int = DEFAULT_SEED,
                          group_name: str = "category", keep_unrounded: bool = False) -> Estimate:
    """:func:`compare_mean` separately per value of a derived category.

    The category is ``transform(col(category_col))`` (the column itself when
    ``transform`` is None).  All groups are estimated, a null category last;
    with ``max_groups``, only that many of the smallest non-null categories.
    Both named columns must exist.
    """
    missing = [c for c in (target_col, category_col) if c not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} not found in {df.columns}")
    cat = F.col(category_col) if transform is None else transform(F.col(category_col))
    rows = df.withColumn(group_name, cat)
    bounded = max_groups is not None
    if bounded:
        rows = rows.where(F.col(group_name).isNotNull())
        chosen = (rows.select(group_name).distinct()
                  .orderBy(F.col(group_name).asc()).limit(max_groups))
        rows = rows.join(F.broadcast(chosen), group_name, "left_semi")
    est = adaptive_mean(rows, target_col, key, tol=tol, pilot=pilot, seed=seed, groups=[group_name],
                        broadcast_groups=True if bounded else None)
    scored = _score(est.stats, tol, [group_name])
    cols = [group_name] + COMPARE_COLUMNS + (["_error", "_abs_error", "_pop_mean"] if keep_unrounded else [])
    ordered = scored.select(*cols).orderBy(F.col(group_name).asc_nulls_last())
    return Estimate(ordered, est.sample)


def smallest_by_hash(df: DataFrame, key, max_rows: int | None, seed: int = DEFAULT_SEED) -> DataFrame:
    """The ``max_rows`` rows with the smallest ``u(seed, 0, key)``, ties by key.

    A repeatable cap in place of an arbitrary ``limit``.  A plain top-k
    would send up to ``max_rows`` rows per partition to one task; instead
    the rows are first cut to ``u(0)`` below a bound sized from the row
    count (about ``max_rows`` rows survive), and the exact top-k runs on
    those.  If fewer than ``max_rows`` rows pass the bound, all rows are
    used, so the result is always exact.
    """
    if max_rows is None:
        return df
    k = _as_col(key).cast("string")
    total = df.count()
    if total <= max_rows:
        return df
    keyed = df.withColumn("_u0", unit_hash(seed, 0, k)).withColumn("_k0", k)
    bound = min(1.0, (max_rows + 8.0 * math.sqrt(max_rows) + 64.0) / total)
    candidates = freeze(keyed.where(F.col("_u0") < F.lit(bound)))  # about max_rows rows
    if bound < 1.0 and candidates.count() < max_rows:
        candidates = keyed
    return candidates.orderBy("_u0", "_k0").limit(max_rows).drop("_u0", "_k0")


ITERATIVE_SCHEMA = T.StructType([
    T.StructField("rounds", T.IntegerType()),
    T.StructField("sample_mean", T.DoubleType()),
    T.StructField("sample_size", T.LongType()),
    T.StructField("theoretical_tol", T.DoubleType()),
    T.StructField("used_all_data", T.BooleanType()),
    T.StructField("path", T.StringType()),
])


def iterative_mean(spark: SparkSession, df: DataFrame, value, key, tol: float = 0.2,
                   pilot: int = 60, max_rounds: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Resample at the newly required size until the tolerance is met.

    Round r keeps rows with ``u(seed, r, key) < f_r``, starting at
    ``f_1 = min(pilot, N) / N``.  After a round of size n the next size is
    ``min(N, need)`` (N when ``need`` is undefined).  It stops with
    ``met`` (t <= tol), ``all_rows`` (n = N) or ``no_growth`` (next <= n);
    after ``max_rounds`` rounds it reports the exact mean (``max_rounds``).

    Each round depends on the previous round's size, so rounds run one
    after another; each is one distributed filter and aggregate over the
    rows, and stopping early skips the remaining passes.
    """
    if not 0.0 < tol < 1.0:
        raise ValueError("tolerance must lie in (0, 1)")
    rows = freeze(df.select(_as_col(key).cast("string").alias("_k"), _as_col(value).cast("double").alias("_x"))
                  .where(F.col("_x").isNotNull()))
    pop = rows.agg(F.count("_x").alias("N"), F.avg("_x").alias("m")).first()
    n_pop, pop_mean = int(pop["N"]), pop["m"]
    if n_pop == 0:
        return spark.createDataFrame([(0, None, 0, None, None, None)], ITERATIVE_SCHEMA)
    fraction = min(pilot, n_pop) / n_pop
    for r in range(1, max_rounds + 1):
        s = rows.where(unit_hash(seed, r, F.col("_k")) < F.lit(fraction)).agg(*_stats_agg()).first()
        m, sd, n = s["m"], s["sd"], int(s["n"])
        t = (Z_95 * sd / (math.sqrt(n) * abs(m))) if (sd is not None and m not in (None, 0) and n > 0) else None
        need = (Z_95 * sd / (m * tol)) ** 2 if (sd is not None and m not in (None, 0)) else None
        nxt = n_pop if need is None else min(n_pop, need)
        path = None
        if t is not None and t <= tol:
            path = "met"
        elif n == n_pop:
            path = "all_rows"
        elif nxt <= n:
            path = "no_growth"
        if path is not None:
            return spark.createDataFrame([(r, m, n, t, n == n_pop, path)], ITERATIVE_SCHEMA)
        fraction = nxt / n_pop
    return spark.createDataFrame([(max_rounds, pop_mean, n_pop, 0.0, True, "max_rounds")], ITERATIVE_SCHEMA)


def group_box_stats(df: DataFrame, value, group, group_name: str = "group") -> DataFrame:
    """Per group: n, quartiles (linear interpolation at p*(n-1)), whiskers
    (extreme values within 1.5 IQR of the quartiles) and outlier count.

    ``percentile`` keeps a count per distinct value, so its memory follows
    the number of distinct values, not rows.  The fences join back to the
    rows as a per-group frame and one more aggregate finds the whiskers.
    """
    x = _as_col(value).cast("double")
    rows = df.select(_as_col(group).alias(group_name), x.alias("_x")).where(F.col("_x").isNotNull())
    q = rows.groupBy(group_name).agg(
        F.count("_x").alias("n"),
        F.percentile("_x", [0.25, 0.5, 0.75]).alias("_q"))
    q = q.select(group_name, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(group_name, (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    tagged = _null_safe_join(rows, fences, [group_name])
    inside_lo = F.col("_x") >= F.col("_lo")
    inside_hi = F.col("_x") <= F.col("_hi")
    w = tagged.groupBy(group_name).agg(
        F.min(F.when(inside_lo, F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(inside_hi, F.col("_x"))).alias("upper_whisker"),
        F.count_if(~inside_lo | ~inside_hi).alias("outliers"))
    out = _null_safe_join(q, w, [group_name])
    return out.select(group_name, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def bernoulli_sample(df: DataFrame, key, fraction: float, seed: int = DEFAULT_SEED,
                     stage: int = 1) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision is ``u(seed, stage, key) < fraction``, so it is repeatable
    for any partitioning and rows sharing a key are kept or dropped
    together.
    """
    return df.where(unit_hash(seed, stage, _as_col(key)) < F.lit(float(fraction)))


def _u_sql(seed, stage: int, key: str, seed_sql: str | None = None) -> str:
    """u(seed, stage, key) in SQL; ``seed_sql`` takes the seed from a column."""
    text = (f"'{seed}:{stage}:' || {key}" if seed_sql is None
            else f"CAST({seed_sql} AS VARCHAR) || ':{stage}:' || {key}")
    return (f"(CAST(('0x' || substr(md5({text}), 1, 8)) AS BIGINT)::DOUBLE"
            f" / 4294967296.0::DOUBLE)")


def adaptive_mean_sql(rows_sql: str, key: str, value: str, tol: float = 0.2, pilot: int = 60,
                      seed: int = DEFAULT_SEED, group: str | None = None, score: bool = False,
                      raw: bool = False, seed_from_group: bool = False) -> str:
    """Reference SQL (DuckDB) for :func:`adaptive_mean` and, with
    ``score``, :func:`compare_mean`, over the rows of ``rows_sql``.
    ``raw`` adds the unrounded error and exact mean as ``_error, _pm``.
    ``seed_from_group`` takes each group's seed from the group column."""
    seed_sql = f"v.{group}" if seed_from_group else None
    G = f"{group}, " if group else ""

    def on(a: str, b: str) -> str:
        return f"{a}.{group} IS NOT DISTINCT FROM {b}.{group}" if group else "TRUE"

    gv = f"v.{group}, " if group else ""
    z = "1.96::DOUBLE"
    body = f"""
WITH src AS ({rows_sql}),
r AS (SELECT {G}CAST({key} AS VARCHAR) AS _k, CAST({value} AS DOUBLE) AS _x FROM src),
p AS (SELECT {G}count(_x) AS N, avg(_x) AS pm FROM r GROUP BY ALL),
v AS (SELECT * FROM r WHERE _x IS NOT NULL),
s1 AS (SELECT {gv}avg(v._x) AS m1, stddev_samp(v._x) AS sd1, count(v._x) AS n1
       FROM v JOIN p ON {on('v', 'p')}
       WHERE p.N > 0 AND {_u_sql(seed, 1, 'v._k', seed_sql)} < least({pilot}, p.N)::DOUBLE / p.N GROUP BY ALL),
d1 AS (SELECT p.*, s1.m1, s1.sd1, s1.n1 FROM p LEFT JOIN s1 ON {on('p', 's1')}),
d2 AS (SELECT *,
  CASE WHEN n1 > 0 AND sd1 IS NOT NULL AND m1 <> 0 THEN {z} * sd1 / (sqrt(n1) * abs(m1)) END AS t1,
  CASE WHEN sd1 IS NOT NULL AND m1 <> 0 THEN pow({z} * sd1 / (m1 * {float(tol)}::DOUBLE), 2) END AS need1
  FROM d1),
d3 AS (SELECT *, CASE WHEN N = 0 THEN NULL
                      WHEN NOT (coalesce(n1, 0) >= 2 AND coalesce(m1 <> 0, FALSE)) THEN 'full_miss'
                      WHEN t1 <= {float(tol)} THEN 'pilot'
                      WHEN need1 >= N THEN 'full_size' END AS path1 FROM d2),
s2 AS (SELECT {gv}avg(v._x) AS m2, stddev_samp(v._x) AS sd2, count(v._x) AS n2
       FROM v JOIN d3 ON {on('v', 'd3')}
       WHERE d3.N > 0 AND d3.path1 IS NULL AND {_u_sql(seed, 2, 'v._k', seed_sql)} < d3.need1 / d3.N GROUP BY ALL),
d4 AS (SELECT d3.*, s2.m2, s2.sd2, s2.n2 FROM d3 LEFT JOIN s2 ON {on('d3', 's2')}),
d5 AS (SELECT *,
  CASE WHEN n2 > 0 AND sd2 IS NOT NULL AND m2 <> 0 THEN {z} * sd2 / (sqrt(n2) * abs(m2)) END AS t2
  FROM d4),
f AS (SELECT *, CASE WHEN N = 0 THEN NULL ELSE coalesce(path1,
        CASE WHEN coalesce(n2, 0) >= 2 AND coalesce(m2 <> 0, FALSE) AND t2 <= {float(tol)}
             THEN 'second' ELSE 'full_miss' END) END AS path FROM d5),
o AS (SELECT {G}
  CASE path WHEN 'pilot' THEN m1 WHEN 'second' THEN m2 WHEN 'full_size' THEN pm WHEN 'full_miss' THEN pm END
    AS sample_mean,
  CAST(CASE path WHEN 'pilot' THEN n1 WHEN 'second' THEN n2 ELSE N END AS BIGINT) AS sample_size,
  CAST(N AS BIGINT) AS population_size,
  CASE path WHEN 'pilot' THEN t1 WHEN 'second' THEN t2 WHEN 'full_size' THEN 0.0 WHEN 'full_miss' THEN 0.0 END
    AS theoretical_tol,
  CASE WHEN path IS NOT NULL THEN path IN ('full_size', 'full_miss') END AS used_all_data,
  path, pm
  FROM f)
"""
    if not score:
        return body + f"SELECT {G}sample_mean, sample_size, population_size, theoretical_tol, used_all_data, path FROM o"

    def r5(x: str) -> str:
        return f"floor(({x}) * 100000.0 + 0.5) / 100000.0"

    extra = ", abs(pm - sample_mean) / abs(pm) AS _error, pm AS _pm" if raw else ""

    return body + f"""SELECT {G}{r5('pm')} AS population_mean, {r5('sample_mean')} AS sample_mean,
  {r5('abs(pm - sample_mean) / abs(pm)')} AS error, population_size, sample_size,
  {r5('sample_size::DOUBLE / population_size')} AS sample_fraction,
  {float(tol)}::DOUBLE AS target_tolerance, {r5('theoretical_tol')} AS theoretical_tol, used_all_data, path{extra}
FROM o"""


# Reference SQL (DuckDB) for the registered estimator queries.
def _hourly_keyed_sql() -> str:
    from eventlens.operators.derive import HOURLY_COMMIT_COUNTS_SQL

    return (f"SELECT *, coalesce(name, '') || '|' || "
            f"coalesce(strftime(date_hour, '%Y-%m-%d %H:%M:%S'), '') AS k, "
            f"CAST(hour(date_hour) AS INTEGER) AS hour FROM ({HOURLY_COMMIT_COUNTS_SQL})")


def _wordcount_sql() -> str:
    from eventlens.operators.derive import COMMIT_WORDCOUNT_SQL

    return COMMIT_WORDCOUNT_SQL


HOURLY_KEYED_SQL = _hourly_keyed_sql()

MEAN_STATS_SQL = """
SELECT avg(payload.size) AS mean, stddev_samp(payload.size) AS std, count(payload.size) AS size,
  CASE WHEN stddev_samp(payload.size) IS NOT NULL AND avg(payload.size) <> 0
       THEN 1.96 * stddev_samp(payload.size) / (sqrt(count(payload.size)) * abs(avg(payload.size))) END AS tol
FROM activity_events
"""

MEAN_STATS_BY_HOUR_SQL = f"""
SELECT hour, avg(commit_count) AS mean, stddev_samp(commit_count) AS std, count(commit_count) AS size,
  CASE WHEN stddev_samp(commit_count) IS NOT NULL AND avg(commit_count) <> 0
       THEN 1.96 * stddev_samp(commit_count) / (sqrt(count(commit_count)) * abs(avg(commit_count))) END AS tol
FROM ({HOURLY_KEYED_SQL}) GROUP BY hour
"""

ADAPTIVE_MEAN_SQL = adaptive_mean_sql(_wordcount_sql(), "id", "avg_commit_wordcount", 0.2, 60)

COMPARE_MEAN_SQL = adaptive_mean_sql(_wordcount_sql(), "id", "avg_commit_wordcount", 0.2, 30, score=True)

COMPARE_MEAN_BY_GROUP_SQL = adaptive_mean_sql(
    f"SELECT * FROM ({HOURLY_KEYED_SQL}) WHERE hour IN (SELECT DISTINCT hour FROM ({HOURLY_KEYED_SQL}) "
    f"WHERE hour IS NOT NULL ORDER BY hour LIMIT 3)",
    "k", "commit_count", 0.2, 30, group="hour", score=True)

GROUP_BOX_STATS_SQL = f"""
WITH v AS (SELECT hour, CAST(commit_count AS DOUBLE) AS x FROM ({HOURLY_KEYED_SQL})
           WHERE commit_count IS NOT NULL),
q AS (SELECT hour, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY hour)
SELECT q.hour, n, q1, median, q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v ON q.hour IS NOT DISTINCT FROM v.hour GROUP BY q.hour, n, q1, median, q3
"""


def _bernoulli_sql() -> str:
    from eventlens.functions.sql import FLAT_SELECT_SQL

    return (f"SELECT {FLAT_SELECT_SQL} FROM activity_events "
            f"WHERE {_u_sql(DEFAULT_SEED, 1, 'id')} < 0.01")


BERNOULLI_SAMPLE_SQL = _bernoulli_sql()

WORDCOUNT_CAPPED_SQL = (f"SELECT * FROM ({_wordcount_sql()}) "
                        f"ORDER BY {_u_sql(DEFAULT_SEED, 0, 'id')}, id LIMIT 40000")

HOURLY_CAPPED_SQL = (f"SELECT * FROM ({HOURLY_KEYED_SQL}) "
                     f"ORDER BY {_u_sql(DEFAULT_SEED, 0, 'k')}, k LIMIT 40000")


def _coverage_sql() -> str:
    seeded = f"SELECT w.*, s.seed FROM ({_wordcount_sql()}) w, range(1, 101) s(seed)"
    scored = adaptive_mean_sql(seeded, "id", "avg_commit_wordcount", 0.2, 30, group="seed",
                               score=True, raw=True, seed_from_group=True)
    return (f"SELECT path, count(*) AS runs, count(*) FILTER (WHERE _error <= 0.2) AS within_tolerance, "
            f"avg(_error) AS mean_error FROM ({scored}) GROUP BY path")


TOLERANCE_COVERAGE_STUDY_SQL = _coverage_sql()


def iterative_mean_sql(rows_sql: str, key: str, value: str, tol: float = 0.2, pilot: int = 60,
                       max_rounds: int = 10, seed: int = DEFAULT_SEED) -> str:
    """Reference SQL (DuckDB) for :func:`iterative_mean`, one CTE per round."""
    z = "1.96::DOUBLE"
    nxt = "(CASE WHEN need IS NULL THEN pop_n::DOUBLE ELSE least(pop_n::DOUBLE, need) END)"
    parts = [f"src AS ({rows_sql})",
             f"v AS (SELECT CAST({key} AS VARCHAR) AS _k, CAST({value} AS DOUBLE) AS _x FROM src "
             f"WHERE {value} IS NOT NULL)",
             "p AS (SELECT count(_x) AS pop_n, avg(_x) AS pm FROM v)",
             f"r1 AS (SELECT 1 AS r, pop_n, pm, least({pilot}, pop_n)::DOUBLE / pop_n AS f FROM p WHERE pop_n > 0)"]
    for r in range(1, max_rounds + 1):
        parts.append(
            f"s{r} AS (SELECT avg(v._x) AS m, stddev_samp(v._x) AS sd, count(v._x) AS cnt FROM v, r{r} "
            f"WHERE {_u_sql(seed, r, 'v._k')} < r{r}.f)")
        parts.append(
            f"e{r} AS (SELECT r{r}.*, s{r}.*, "
            f"CASE WHEN sd IS NOT NULL AND m <> 0 AND cnt > 0 THEN {z} * sd / (sqrt(cnt) * abs(m)) END AS t, "
            f"CASE WHEN sd IS NOT NULL AND m <> 0 THEN pow({z} * sd / (m * {float(tol)}::DOUBLE), 2) END AS need "
            f"FROM r{r}, s{r})")
        parts.append(
            f"d{r} AS (SELECT *, {nxt} AS nxt, "
            f"CASE WHEN t <= {float(tol)} THEN 'met' WHEN cnt = pop_n THEN 'all_rows' "
            f"WHEN {nxt} <= cnt THEN 'no_growth' END AS path FROM e{r})")
        if r < max_rounds:
            parts.append(f"r{r + 1} AS (SELECT {r + 1} AS r, pop_n, pm, nxt / pop_n AS f "
                         f"FROM d{r} WHERE path IS NULL)")
    stops = " UNION ALL ".join(
        f"SELECT r AS rounds, m AS sample_mean, cnt AS sample_size, t AS theoretical_tol, "
        f"cnt = pop_n AS used_all_data, path FROM d{r} WHERE path IS NOT NULL" for r in range(1, max_rounds + 1))
    final = (f"SELECT CAST(rounds AS INTEGER) AS rounds, sample_mean, CAST(sample_size AS BIGINT) AS sample_size, "
             f"theoretical_tol, used_all_data, path FROM ({stops} "
             f"UNION ALL SELECT {max_rounds}, pm, pop_n, 0.0, TRUE, 'max_rounds' FROM d{max_rounds} "
             f"WHERE path IS NULL "
             f"UNION ALL SELECT 0, NULL, 0, NULL, NULL, NULL FROM p WHERE pop_n = 0)")
    return "WITH " + ",\n".join(parts) + "\n" + final


ITERATIVE_MEAN_SQL = iterative_mean_sql(_wordcount_sql(), "id", "avg_commit_wordcount", 0.2, 60)
