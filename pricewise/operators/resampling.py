"""Bootstrap confidence interval of the Sharpe-ratio gap between two strategies.

The resampling is a Poisson bootstrap: in replicate ``b`` every month enters
with a Poisson(1) count instead of being drawn with replacement.  It needs no
per-series sample of the rows, so each replicate is a weighted aggregate that
Spark computes in parallel, and the counts are a seeded hash of
``(series, period, b)``: a re-run, or a task retried after a lost executor,
draws exactly the same replicates.  Months stay paired, so both strategies see
the same resampled history.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions.arithmetic import safe_div
from pricewise.operators.metrics import PERIODS_PER_YEAR, RISK_FREE

_UNIT = float(2**53)


def _poisson_one(u: Column) -> Column:
    """Inverse CDF of Poisson(1) applied to a uniform ``u`` in [0, 1).

    Counts stop where the remaining probability is below the resolution of ``u``.
    """
    cdf = 0.0
    thresholds = []
    while 1.0 - cdf > 1.0 / _UNIT:
        k = len(thresholds)
        cdf += math.exp(-1.0) / math.factorial(k)
        thresholds.append((k, cdf))
    expr = F.lit(len(thresholds))
    for k, c in reversed(thresholds):
        expr = F.when(u < F.lit(c), F.lit(k)).otherwise(expr)
    return expr


def _sharpe(sw: Column, s1: Column, s2: Column, risk_free: float, ppy: int) -> Column:
    mean = s1 / sw
    var = F.when(sw > 1, (s2 - sw * mean * mean) / (sw - F.lit(1.0)))
    vol = F.sqrt(F.greatest(var, F.lit(0.0))) * F.sqrt(F.lit(float(ppy)))
    return safe_div(mean * F.lit(float(ppy)) - F.lit(risk_free), vol)


def sharpe_gap_interval(
    positions: DataFrame,
    keys: list[str],
    replicates: int = 500,
    confidence: float = 0.95,
    seed: int = 20240101,
    risk_free: float = RISK_FREE,
    periods_per_year: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """Per series: full-period Sharpe ratios of both strategies, their gap, and a bootstrap interval.

    Columns: ``keys, n_months, sharpe_bh, sharpe_mom, sharpe_gap, ci_low, ci_high, n_replicates``.
    ``n_replicates`` counts the replicates whose gap is finite; the interval is
    taken over those.
    """
    rows = positions.where(F.col("ret").isNotNull() & F.col("strategy_ret").isNotNull()).select(
        *keys, "period", F.col("ret").alias("x"), F.col("strategy_ret").alias("y")
    )
    r, s = F.col("x"), F.col("y")
    # Replicate -1 weighs every month once: it is the point estimate, computed in
    # the same pass and aggregate as the resampled replicates.
    b = F.explode(F.sequence(F.lit(-1), F.lit(replicates - 1))).alias("b")
    replicated = rows.select(*keys, "period", "x", "y", b)
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.col("period"), F.col("b")), F.lit(2**53)) / F.lit(_UNIT)
    weight = F.when(F.col("b") < 0, F.lit(1)).otherwise(_poisson_one(u))
    weighted = replicated.select(*keys, "b", "x", "y", weight.cast("double").alias("w")).where(F.col("w") > 0)
    w = F.col("w")
    per_replicate = weighted.groupBy(*keys, "b").agg(
        F.sum(w).alias("sw"), F.sum(w * r).alias("sx"), F.sum(w * r * r).alias("sxx"),
        F.sum(w * s).alias("sy"), F.sum(w * s * s).alias("syy"),
    )
    sharpe_bh = _sharpe(F.col("sw"), F.col("sx"), F.col("sxx"), risk_free, periods_per_year)
    sharpe_mom = _sharpe(F.col("sw"), F.col("sy"), F.col("syy"), risk_free, periods_per_year)
    gaps = per_replicate.select(*keys, "b", "sw", sharpe_bh.alias("bh"), sharpe_mom.alias("mom")).withColumn(
        "gap", F.col("bh") - F.col("mom")
    )
    point = F.col("b") < 0
    gap = F.col("gap")
    usable = (F.col("b") >= 0) & gap.isNotNull() & ~F.isnan(gap) & (F.abs(gap) < F.lit(float("inf")))
    kept = F.when(usable, gap)
    alpha = (1.0 - confidence) / 2.0
    return gaps.groupBy(*keys).agg(
        F.max(F.when(point, F.col("sw"))).cast("bigint").alias("n_months"),
        F.max(F.when(point, F.col("bh"))).alias("sharpe_bh"),
        F.max(F.when(point, F.col("mom"))).alias("sharpe_mom"),
        F.percentile(kept, F.lit(alpha)).alias("ci_low"),
        F.percentile(kept, F.lit(1.0 - alpha)).alias("ci_high"),
        F.count(kept).alias("n_replicates"),
    ).select(
        *keys, "n_months", "sharpe_bh", "sharpe_mom", (F.col("sharpe_bh") - F.col("sharpe_mom")).alias("sharpe_gap"),
        "ci_low", "ci_high", "n_replicates",
    )
