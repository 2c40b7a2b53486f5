"""Momentum traded out of sample: each year with the lags that did best on the history before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.arithmetic import compound
from pricewise.operators.comparison import lag_pair_return, with_lags

NEAR_LAGS, FAR_LAGS = (1, 2, 3), (7, 10, 13, 25)
#: Growth that differs by no more than this share counts as equal, and the shorter lags are taken.
TOLERANCE = 1e-9


def _lagged(returns: DataFrame, keys: list[str]) -> DataFrame:
    """Returns with the prices that every lag pair needs and the year."""
    return with_lags(returns, keys, sorted({*NEAR_LAGS, *FAR_LAGS}), "price").withColumn("year", F.year("period"))


def traded_years(returns: DataFrame, keys: list[str], min_months: int = 12) -> DataFrame:
    """``keys, year, near, far, n_months, return_mom, return_bh`` of every year with enough history before it.

    ``returns`` has ``keys, period, price, ret``.  Rows that the longest lag
    cannot reach are a warm-up for every pair; ``min_months`` rows must follow
    it before the first traded year.  Growth is reduced to one row per series
    and year first, so the choice never looks at the year itself.
    """
    pairs = [(near, far) for near in NEAR_LAGS for far in FAR_LAGS]
    warm = F.col("_rn") > max(FAR_LAGS)
    yearly = _lagged(returns, keys).groupBy(*keys, "year").agg(
        F.count(F.lit(1)).alias("n_months"),
        compound("ret").alias("return_bh"),
        F.count_if(warm).alias("_known"),
        *[F.coalesce(F.product(F.when(warm, 1 + lag_pair_return(n, f))), F.lit(1.0)).alias(f"_growth_{n}_{f}") for n, f in pairs],
        *[compound(lag_pair_return(n, f)).alias(f"_year_{n}_{f}") for n, f in pairs],
    )
    before = Window.partitionBy(*keys).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    options = F.array(
        *[
            F.struct(
                F.lit(n).alias("near"),
                F.lit(f).alias("far"),
                F.product(f"_growth_{n}_{f}").over(before).alias("growth"),
                F.col(f"_year_{n}_{f}").alias("return_mom"),
            )
            for n, f in pairs
        ]
    )
    known = yearly.select(*keys, "year", "n_months", "return_bh", F.sum("_known").over(before).alias("_known"), options.alias("_options"))
    largest = F.array_max(F.transform("_options", lambda o: o["growth"]))
    best = F.filter("_options", lambda o: o["growth"] >= F.col("_largest") * (1 - TOLERANCE))[0]
    return (
        known.where(F.col("_known") >= min_months)
        .withColumn("_largest", largest)
        .withColumn("_best", best)
        .select(*keys, "year", "_best.near", "_best.far", "n_months", "_best.return_mom", "return_bh")
    )


def traded_months(returns: DataFrame, years: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, period, ret, strategy_ret`` of the months in ``years``, with the lags chosen there."""
    chosen = years.select(*keys, "year", "near", "far")
    strategy = F.coalesce(
        *[F.when((F.col("near") == n) & (F.col("far") == f), lag_pair_return(n, f)) for n in NEAR_LAGS for f in FAR_LAGS]
    )
    return _lagged(returns, keys).join(chosen, [*keys, "year"]).select(*keys, "period", "ret", strategy.alias("strategy_ret"))
