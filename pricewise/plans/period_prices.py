"""Jobs over year-month labelled price series (``monthly_prices``, ``annual_prices``).

Each job takes the session and the folder holding the tables and returns a
lazy DataFrame.  The chain bars -> returns -> positions clusters the rows by
series once; the windows and per-series aggregates after it reuse that
partitioning.  A series is one row per month, so a series partition stays
small however many series there are; parallelism comes from the series count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.functions.arithmetic import compound
from pricewise.operators import bars as bar_ops
from pricewise.operators import comparison, metrics, momentum, period_performance, ranking, resampling, walk_forward
from pricewise.operators.returns import simple_returns
from pricewise.sources.tables import read_annual_prices, read_monthly_prices
from pricewise.sources.workspace import fresh_dir, write_table

KEYS = ["series_code"]


def monthly_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return bar_ops.labelled_bars(read_monthly_prices(spark, base_dir), KEYS)


def period_price_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the clean monthly bar table: ``series_code, period, price``, a real date per month.

    Labels are read as text with an explicit schema and parsed strictly; rows
    with a missing price or an invalid label are dropped, repeats count once.
    """
    out_dir = out_dir or fresh_dir(spark, "period_price_ingest")
    return write_table(monthly_bars(spark, base_dir), f"{out_dir}/monthly_bars")


def annual_price_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean year-end bar table: ``series_code, year, period, price``."""
    return bar_ops.annual_bars(read_annual_prices(spark, base_dir), KEYS)


def monthly_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Simple monthly returns per series; the first bar of each series gives no row."""
    return simple_returns(monthly_bars(spark, base_dir), KEYS).select(*KEYS, "period", "price", "ret")


def annual_yoy_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-over-year returns from year-end prices; a missing year is spanned, not filled."""
    annual = bar_ops.annual_bars(read_annual_prices(spark, base_dir), KEYS)
    return simple_returns(annual, KEYS, order="year").select(*KEYS, "year", "ret")


def price_momentum_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """12-1 price momentum signal, long-or-flat weight and strategy return per series and month."""
    rets = simple_returns(monthly_bars(spark, base_dir), KEYS)
    return momentum.momentum_positions(rets, KEYS, basis="price").select(
        *KEYS, "period", "price", "ret", "signal", "weight", "strategy_ret"
    )


def buy_and_hold_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly compounded return, annualised volatility and Sharpe ratio of holding each series."""
    return metrics.annual_metrics(monthly_returns(spark, base_dir), KEYS)


def annual_compound_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compounded calendar-year return per series; partial first and last years kept."""
    rets = monthly_returns(spark, base_dir)
    return rets.groupBy(*KEYS, F.year("period").alias("year")).agg(compound("ret").alias("annual_return"))


def annual_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annualised volatility (sample deviation times the square root of 12) per series and year."""
    return buy_and_hold_report(spark, base_dir).select(*KEYS, "year", "n_months", "volatility")


def annual_sharpe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly Sharpe ratio per series: annualised mean return less the risk-free rate, over volatility."""
    return buy_and_hold_report(spark, base_dir).select(*KEYS, "year", "sharpe")


def momentum_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly metrics of the long-or-flat 12-1 price momentum strategy, warm-up years included."""
    pos = price_momentum_positions(spark, base_dir)
    return pos.groupBy(*KEYS, F.year("period").alias("year")).agg(
        F.count("strategy_ret").alias("n_months"),
        F.count_if(F.col("weight") == 1.0).alias("invested_months"),
        *metrics.metric_aggregates("strategy_ret"),
    )


def equity_drawdown_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buy-and-hold equity, running peak and drawdown over each series' whole history."""
    curve = metrics.equity_curve(monthly_returns(spark, base_dir), KEYS, "ret")
    return curve.select(*KEYS, "period", "equity", "peak", "drawdown")


def momentum_drawdown_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equity, running peak and drawdown of the momentum strategy, warm-up included."""
    curve = metrics.equity_curve(price_momentum_positions(spark, base_dir), KEYS, "strategy_ret")
    return curve.select(*KEYS, "period", "equity", "peak", "drawdown")


def max_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest peak-to-trough loss of each strategy per series, with the trough month."""
    return comparison.max_drawdowns(price_momentum_positions(spark, base_dir), KEYS)


def strategy_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebased equity and drawdown of both strategies after the 13-month warm-up."""
    return comparison.rebased_comparison(price_momentum_positions(spark, base_dir), KEYS)


def study_long_equity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebased equity of both strategies in long form, ready for a chart."""
    return comparison.long_equity(strategy_comparison(spark, base_dir), KEYS)


def paired_t_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paired t-test of buy-and-hold minus momentum monthly returns after the warm-up."""
    return comparison.paired_t_test(strategy_comparison(spark, base_dir), KEYS, "ret_bh", "ret_mom")


def strategy_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-history summary of both strategies and the t-test result, one row per series."""
    return comparison.strategy_scorecard(price_momentum_positions(spark, base_dir), KEYS)


def drawdown_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every buy-and-hold drawdown episode: start, trough, depth, recovery month and length."""
    return metrics.drawdown_episodes(equity_drawdown_curve(spark, base_dir), KEYS)


def position_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries into and exits from the market of the momentum strategy per series and year."""
    return momentum.yearly_turnover(price_momentum_positions(spark, base_dir), KEYS)


def lag_grid_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price momentum t-test repeated over a grid of near and far lags."""
    return comparison.lag_grid_t_tests(simple_returns(monthly_bars(spark, base_dir), KEYS), KEYS)


def walk_forward_study(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each year of every series traded with the lag pair that did best on its earlier history.

    Writes the traded years, which it returns, and the paired t-test of
    buy-and-hold minus momentum over all traded months.
    """
    out_dir = out_dir or fresh_dir(spark, "walk_forward_study")
    returns = simple_returns(monthly_bars(spark, base_dir), KEYS)
    years = write_table(walk_forward.traded_years(returns, KEYS), f"{out_dir}/years")
    months = walk_forward.traded_months(returns, years, KEYS)
    write_table(comparison.paired_t_test(months, KEYS, "ret", "strategy_ret"), f"{out_dir}/t_test")
    return years


def rolling_volatility(spark: SparkSession, base_dir: str, window: int = 12) -> DataFrame:
    """Trailing 12-month compounded return and annualised volatility per series and month."""
    return metrics.rolling_metrics(monthly_returns(spark, base_dir), KEYS, window)


def rolling_sharpe(spark: SparkSession, base_dir: str, window: int = 12) -> DataFrame:
    """Trailing 12-month Sharpe ratio per series and month, with the risk-free rate of the yearly reports."""
    return metrics.rolling_sharpe(monthly_returns(spark, base_dir), KEYS, window)


def bar_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of calendar months missing inside each series."""
    return bar_ops.bar_gaps(monthly_bars(spark, base_dir), KEYS)


def annual_monthly_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-end prices of the annual file that differ from, or lack, the monthly December price."""
    monthly = monthly_bars(spark, base_dir)
    december = monthly.where(F.month("period") == 12).select(
        *KEYS, F.year("period").alias("year"), F.col("price").alias("monthly_price")
    )
    annual = bar_ops.annual_bars(read_annual_prices(spark, base_dir), KEYS).select(
        *KEYS, "year", F.col("price").alias("annual_price")
    )
    a, m = F.col("annual_price"), F.col("monthly_price")
    differs = F.abs(a - m) > F.lit(1e-9) * F.greatest(F.abs(a), F.abs(m))
    return (
        annual.join(december, [*KEYS, "year"], "left")
        .withColumn("status", F.when(m.isNull(), F.lit("missing_monthly")).when(differs, F.lit("revised")))
        .where(F.col("status").isNotNull())
        .select(*KEYS, "year", "annual_price", "monthly_price", (a - m).alias("diff"), "status")
    )


def yearly_leaders(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """Per year, the series with the highest compounded return among those with twelve returns."""
    rets = monthly_returns(spark, base_dir)
    yearly = rets.groupBy(*KEYS, F.year("period").alias("year")).agg(
        F.count(F.lit(1)).alias("_n"), compound("ret").alias("annual_return")
    )
    full = yearly.where(F.col("_n") == 12)
    return ranking.top_per_group(full, ["year"], [F.desc("annual_return"), F.asc("series_code")], top).select(
        "year", "rank", "series_code", "annual_return"
    )


def bootstrap_sharpe_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bootstrap confidence interval of the full-period Sharpe gap, buy-and-hold minus momentum."""
    return resampling.sharpe_gap_interval(price_momentum_positions(spark, base_dir), KEYS)


def period_price_study(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full study from the year-month and year-end files; see ``pricewise.plans.studies``."""
    from pricewise.plans.studies import run_period_price_study

    return run_period_price_study(spark, base_dir, out_dir)


def performance_by_period(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Return, volatility and Sharpe ratio of both strategies for every quarter, year and whole history.

    Stores small summaries under ``summaries``: first those of all complete
    years, then those of the latest months, which extend them.
    """
    out_dir = out_dir or fresh_dir(spark, "performance")
    positions = write_table(price_momentum_positions(spark, base_dir), f"{out_dir}/positions")
    latest = positions.agg(F.trunc(F.max("period"), "year")).first()[0]
    for label, months in (("history", F.col("period") < latest), ("latest", F.col("period") >= latest)):
        period_performance.add_months(positions.where(months), KEYS, f"{out_dir}/summaries", label)
    return period_performance.performance(period_performance.stored_summaries(spark, KEYS, f"{out_dir}/summaries"), KEYS)
