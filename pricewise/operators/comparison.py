"""Buy-and-hold against momentum after the warm-up: rebased curves and the paired t-test.

Everything here runs per series on the positions table.  The positions are
already clustered by series (their windows shuffled once), and every window and
grouped aggregate below reuses that partitioning, so no further exchange is
planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.arithmetic import compound, long_or_flat, safe_div, weighted_return
from pricewise.functions.stats import t_test_columns
from pricewise.operators.metrics import equity_curve, max_drawdown_aggregates
from pricewise.operators.momentum import FAR_LAG

COMPARISON_COLUMNS = ["period", "ret_bh", "ret_mom", "equity_bh", "equity_mom", "dd_bh", "dd_mom"]
T_TEST_COLUMNS = ["n", "df", "mean_diff", "stderr", "t_stat", "p_value", "ci_low", "ci_high"]


def warmup_trim(positions: DataFrame, keys: list[str], warmup: int = FAR_LAG, order: str = "period") -> DataFrame:
    """Drop the first ``warmup`` rows of every series (per series, unlike a global offset)."""
    w = Window.partitionBy(*keys).orderBy(order)
    return positions.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") > warmup).drop("_rn")


def _rebased(df: DataFrame, keys: list[str], ret: str, name: str, order: str) -> DataFrame:
    cum = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = F.col(ret)
    broken = F.sum(F.when(r.isNull(), 1).otherwise(0)).over(cum) > 0
    eq = f"equity_{name}"
    return df.withColumn(eq, F.when(~broken, F.product(F.lit(1.0) + r).over(cum))).withColumn(
        f"dd_{name}", safe_div(F.col(eq), F.when(F.col(eq).isNotNull(), F.max(eq).over(cum))) - F.lit(1.0)
    )


def rebased_comparison(
    positions: DataFrame, keys: list[str], warmup: int = FAR_LAG, order: str = "period"
) -> DataFrame:
    """Equity and drawdown of both strategies compounded afresh from the first row after the warm-up."""
    kept = warmup_trim(positions, keys, warmup, order).select(
        *keys, order, F.col("ret").alias("ret_bh"), F.col("strategy_ret").alias("ret_mom")
    )
    out = _rebased(_rebased(kept, keys, "ret_bh", "bh", order), keys, "ret_mom", "mom", order)
    return out.select(*keys, *COMPARISON_COLUMNS)


def long_equity(comparison: DataFrame, keys: list[str]) -> DataFrame:
    """Two rows per comparison row, one per strategy, for charting both curves; NULLs kept."""
    return comparison.select(
        *keys, "period", F.col("equity_bh").alias("buy_and_hold"), F.col("equity_mom").alias("momentum")
    ).unpivot([*keys, "period"], ["buy_and_hold", "momentum"], "strategy", "value")


def t_test_from_aggregates(n: Column, mean: Column, sd: Column, confidence: float = 0.95) -> list[Column]:
    parts = t_test_columns(n, mean, sd, confidence)
    return [
        n.alias("n"),
        (n - F.lit(1)).alias("df"),
        mean.alias("mean_diff"),
        *[parts[c].alias(c) for c in ["stderr", "t_stat", "p_value", "ci_low", "ci_high"]],
    ]


def paired_t_test(
    pairs: DataFrame, keys: list[str], x: str, y: str, confidence: float = 0.95
) -> DataFrame:
    """Paired t-test of ``x - y`` per series; incomplete pairs drop, zero differences count.

    Undefined statistics are NULL (fewer than two pairs, or all differences equal),
    so one degenerate series cannot fail a job over many.
    """
    d = (F.col(x) - F.col(y)).alias("_d")
    moments = pairs.select(*keys, d).where(F.col("_d").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("_d").alias("_mean"), F.stddev_samp("_d").alias("_sd")
    )
    return moments.select(*keys, *t_test_from_aggregates(F.col("_n"), F.col("_mean"), F.col("_sd"), confidence))


def strategy_scorecard(positions: DataFrame, keys: list[str], warmup: int = FAR_LAG) -> DataFrame:
    """One row per series: total growth and maximum drawdown of both strategies, time invested, t-test."""
    w = Window.partitionBy(*keys).orderBy("period")
    curves = equity_curve(equity_curve(positions, keys, "ret", prefix="bh_"), keys, "strategy_ret", prefix="mom_")
    d = F.when(F.row_number().over(w) > warmup, F.col("ret") - F.col("strategy_ret"))
    scored = curves.withColumn("_d", d).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_months"),
        compound("ret").alias("total_bh"),
        compound("strategy_ret").alias("total_mom"),
        F.min("bh_drawdown").alias("mdd_bh"),
        F.min("mom_drawdown").alias("mdd_mom"),
        F.avg("weight").alias("invested_share"),
        F.count("_d").alias("_n"),
        F.avg("_d").alias("_mean"),
        F.stddev_samp("_d").alias("_sd"),
    )
    test = t_test_columns(F.col("_n"), F.col("_mean"), F.col("_sd"))
    return scored.select(
        *keys,
        "n_months",
        "total_bh",
        "total_mom",
        "mdd_bh",
        "mdd_mom",
        "invested_share",
        test["t_stat"].alias("t_stat"),
        test["p_value"].alias("p_value"),
    )


def max_drawdowns(positions: DataFrame, keys: list[str]) -> DataFrame:
    """Whole-history maximum drawdown and trough of both strategies, one row per series and strategy."""
    curves = equity_curve(equity_curve(positions, keys, "ret", prefix="bh_"), keys, "strategy_ret", prefix="mom_")
    agg = curves.groupBy(*keys).agg(
        *max_drawdown_aggregates("bh_drawdown", prefix="bh_"), *max_drawdown_aggregates("mom_drawdown", prefix="mom_")
    )
    rows = F.array(
        F.struct(F.lit("buy_and_hold").alias("strategy"), F.col("bh_max_drawdown").alias("max_drawdown"),
                 F.col("bh_trough_period").alias("trough_period")),
        F.struct(F.lit("momentum").alias("strategy"), F.col("mom_max_drawdown").alias("max_drawdown"),
                 F.col("mom_trough_period").alias("trough_period")),
    )
    return agg.select(*keys, F.inline(rows))


def with_lags(returns: DataFrame, keys: list[str], lags: list[int], basis: str) -> DataFrame:
    """``keys, period, ret`` with the row number and the price or return of each lag, all from one window pass."""
    x = "price" if basis == "price" else "ret"
    w = Window.partitionBy(*keys).orderBy("period")
    lagged = [F.lag(x, k).over(w).alias(f"_lag{k}") for k in lags]
    return returns.select(*keys, "period", "ret", F.row_number().over(w).alias("_rn"), *lagged)


def lag_pair_return(near: int, far: int) -> Column:
    """The momentum return of a lag pair on rows made by ``with_lags``."""
    weight = long_or_flat(safe_div(F.col(f"_lag{near}"), F.col(f"_lag{far}")) - F.lit(1.0))
    return weighted_return(weight, F.col("ret"))


def lag_grid_t_tests(
    returns: DataFrame,
    keys: list[str],
    near_lags: tuple[int, ...] = (1, 2, 3),
    far_lags: tuple[int, ...] = (7, 10, 13, 25),
    basis: str = "price",
) -> DataFrame:
    """Paired t-test of buy-and-hold minus momentum for every (near, far) lag pair.

    All lags come from one window pass and all pairs from one grouped aggregate
    over the same rows (a column per pair), instead of replicating the returns
    once per pair; the small result is then turned into one row per pair.
    """
    base = with_lags(returns, keys, sorted(set(near_lags) | set(far_lags)), basis)
    aggs: list[Column] = []
    pairs = [(n, f) for n in near_lags for f in far_lags]
    for near, far in pairs:
        d = F.when(F.col("_rn") > far, F.col("ret") - lag_pair_return(near, far))
        tag = f"_{near}_{far}"
        aggs += [F.count(d).alias(f"n{tag}"), F.avg(d).alias(f"m{tag}"), F.stddev_samp(d).alias(f"s{tag}")]
    moments = base.groupBy(*keys).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(near).alias("near"),
                F.lit(far).alias("far"),
                F.col(f"n_{near}_{far}").alias("_n"),
                F.col(f"m_{near}_{far}").alias("_mean"),
                F.col(f"s_{near}_{far}").alias("_sd"),
            )
            for near, far in pairs
        ]
    )
    long = moments.select(*keys, F.inline(rows)).where(F.col("_n") > 0)
    test = t_test_columns(F.col("_n"), F.col("_mean"), F.col("_sd"))
    return long.select(
        *keys,
        "near",
        "far",
        F.col("_n").alias("n"),
        F.col("_mean").alias("mean_diff"),
        test["t_stat"].alias("t_stat"),
        test["p_value"].alias("p_value"),
    )
