"""Jobs over all markets together, and studies of when momentum works."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators.comparison import long_equity, paired_t_test, warmup_trim
from pricewise.operators.metrics import annual_metrics_by_strategy, equity_curve
from pricewise.operators.multiple_tests import with_q_values
from pricewise.operators.rank_test import signed_rank_test
from pricewise.operators.regimes import stretches
from pricewise.plans import panels, period_prices, quotes
from pricewise.sources.workspace import fresh_dir, write_table

#: A difference counts when at most this share of such findings would be false.
FALSE_DISCOVERIES = 0.05


def cross_market_verdict(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether momentum differs from buy-and-hold in each series, allowing for the number of series tested.

    Gathers the paired t-tests of all markets in one table and names the winner
    where the difference stands, 'none' where it does not.
    """
    markets = {
        "prices": (period_prices.paired_t_test, "series_code"),
        "quotes": (quotes.quote_paired_t_test, "symbol"),
        "panels": (panels.panel_paired_t_test, "panel_code"),
    }
    tests = reduce(
        DataFrame.unionByName,
        [
            job(spark, base_dir).select(F.lit(market).alias("market"), F.col(key).alias("series"), "n", "mean_diff", "t_stat", "p_value")
            for market, (job, key) in markets.items()
        ],
    )
    judged = with_q_values(write_table(tests, out_dir or fresh_dir(spark, "cross_market_tests")))
    winner = F.when(F.col("q_value") >= FALSE_DISCOVERIES, "none").when(F.col("mean_diff") > 0, "buy_and_hold").otherwise("momentum")
    return judged.withColumn("winner", F.when(F.col("q_value").isNotNull(), winner))


def rank_test_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    """A signed-rank test beside the t-test for each series of all markets.

    Shows whether a verdict on momentum rests on the assumption of normally
    distributed returns.
    """
    markets = {
        "prices": (period_prices.strategy_comparison, "series_code"),
        "quotes": (quotes.quote_strategy_comparison, "symbol"),
        "panels": (panels.panel_comparison_rows, "panel_code"),
    }
    rows = [job(spark, base_dir).select(F.lit(market).alias("market"), F.col(key).alias("series"), "ret_bh", "ret_mom") for market, (job, key) in markets.items()]
    pairs = write_table(reduce(DataFrame.unionByName, rows), fresh_dir(spark, "paired-returns"))
    keys = ["market", "series"]
    t_tests = paired_t_test(pairs, keys, "ret_bh", "ret_mom").select(*keys, F.col("p_value").alias("t_p_value"))
    return signed_rank_test(pairs, keys, "ret_bh", "ret_mom").join(t_tests, keys)


def volatility_regime_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calm and turbulent stretches of each price series, and what holding and momentum earned in them."""
    return stretches(period_prices.price_momentum_positions(spark, base_dir), "series_code")


def momentum_portfolio(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One portfolio of all series of all markets with equal shares, held or traded by momentum, month by month.

    Writes its months, which it returns, the yearly metrics, the t-test of
    holding minus momentum, and the long equity table.
    """
    out_dir = out_dir or fresh_dir(spark, "momentum_portfolio")
    jobs = [
        (period_prices.price_momentum_positions, "series_code"), (quotes.return_ratio_positions, "symbol"), (panels.panel_momentum_positions, "panel_code")
    ]
    traded = []
    for job, key in jobs:
        rows = warmup_trim(job(spark, base_dir), [key]).where("ret is not null")
        traded.append(rows.select(F.trunc("period", "month").alias("period"), "ret", "weight", "strategy_ret"))
    monthly = reduce(DataFrame.unionByName, traded).groupBy(F.lit("all").alias("portfolio"), "period").agg(
        F.count(F.lit(1)).alias("n_series"), F.count_if(F.col("weight") == 1).alias("n_invested"), F.avg("ret").alias("ret_bh"), F.avg("strategy_ret").alias("ret_mom")
    )
    # From here on there is one row for each calendar month.
    keys, curves = ["portfolio"], write_table(monthly, f"{out_dir}/returns")
    for name in ("bh", "mom"):
        curves = equity_curve(curves, keys, f"ret_{name}", prefix=f"{name}_").withColumnsRenamed({f"{name}_equity": f"equity_{name}", f"{name}_drawdown": f"dd_{name}"})
    columns = ["period", "n_series", "n_invested", "ret_bh", "ret_mom", "equity_bh", "equity_mom", "dd_bh", "dd_mom"]
    months = write_table(curves.select(*keys, *columns), f"{out_dir}/months")
    write_table(annual_metrics_by_strategy(months, keys, strategies={"buy_and_hold": "ret_bh", "momentum": "ret_mom"}), f"{out_dir}/annual")
    write_table(paired_t_test(months, keys, "ret_bh", "ret_mom"), f"{out_dir}/t_test")
    write_table(long_equity(months, keys), f"{out_dir}/long_equity")
    return months.select(*columns)
