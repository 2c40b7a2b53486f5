"""End-to-end studies: every table of a buy-and-hold versus momentum comparison, written to storage.

A study writes its positions table first and reads it back, so the derived
tables (curves, drawdowns, comparison, t-test, long equity, yearly metrics)
all start from durable files instead of recomputing the upstream shuffles,
and a lost executor never re-runs the ingest.  Each study returns its yearly
metrics table: one row per series, strategy and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import bars as bar_ops
from pricewise.operators import comparison, metrics, momentum
from pricewise.operators.returns import equal_weight_index, simple_returns, usable_member_returns
from pricewise.operators.quotes import last_clean_prices
from pricewise.sources.tables import read_annual_prices, read_member_returns, read_monthly_prices, read_quotes
from pricewise.sources.workspace import fresh_dir, run_concurrently, write_table

ANNUAL_COLUMNS = ["strategy", "year", "annual_return", "volatility", "sharpe"]


def strategy_curves(positions: DataFrame, keys: list[str]) -> DataFrame:
    """Whole-history equity, peak and drawdown of both strategies in long form.

    Both curves come from one pass of the same windows; the long form is a
    projection of that pass, not a second one.
    """
    wide = metrics.equity_curve(
        metrics.equity_curve(positions, keys, "ret", prefix="bh_"), keys, "strategy_ret", prefix="mom_"
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("strategy"),
                F.col(f"{tag}_equity").alias("equity"),
                F.col(f"{tag}_peak").alias("peak"),
                F.col(f"{tag}_drawdown").alias("drawdown"),
            )
            for name, tag in (("buy_and_hold", "bh"), ("momentum", "mom"))
        ]
    )
    return wide.select(*keys, "period", F.inline(rows)).select(*keys, "strategy", "period", "equity", "peak", "drawdown")


def write_strategy_tables(positions: DataFrame, keys: list[str], out_dir: str) -> dict[str, DataFrame]:
    """Write curves, maximum drawdowns, rebased comparison, t-test and long equity of a positions table.

    Maximum drawdowns are read off the stored curves and the t-test and long
    equity off the stored comparison, so only two of the five tables run
    windows.  The two chains are independent and run as concurrent jobs.
    """

    def drawdown_chain() -> tuple[DataFrame, DataFrame]:
        curves = write_table(strategy_curves(positions, keys), f"{out_dir}/curves")
        worst = curves.groupBy(*keys, "strategy").agg(*metrics.max_drawdown_aggregates("drawdown"))
        return curves, write_table(worst, f"{out_dir}/max_drawdowns")

    def comparison_chain() -> tuple[DataFrame, DataFrame, DataFrame]:
        comp = write_table(comparison.rebased_comparison(positions, keys), f"{out_dir}/comparison")
        t_test, long_equity = run_concurrently(
            lambda: write_table(comparison.paired_t_test(comp, keys, "ret_bh", "ret_mom"), f"{out_dir}/t_test"),
            lambda: write_table(comparison.long_equity(comp, keys), f"{out_dir}/long_equity"),
        )
        return comp, t_test, long_equity

    (curves, worst), (comp, t_test, long_equity) = run_concurrently(drawdown_chain, comparison_chain)
    return {
        "curves": curves,
        "max_drawdowns": worst,
        "comparison": comp,
        "t_test": t_test,
        "long_equity": long_equity,
    }


def year_over_year(annual_bars: DataFrame, keys: list[str]) -> DataFrame:
    """Change from the previous year-end price; a missing year is spanned, not filled."""
    return simple_returns(annual_bars, keys, order="year").select(*keys, "year", "ret")


def study_from_returns(
    returns: DataFrame,
    keys: list[str],
    basis: str,
    out_dir: str,
    buy_and_hold_years: DataFrame | None = None,
) -> DataFrame:
    """Every table of the comparison from a returns table (``keys, period, ret`` and ``price`` for price momentum).

    Writes positions, curves, maximum drawdowns, the rebased comparison, the
    t-test, long equity and the yearly metrics table, which it returns.
    ``buy_and_hold_years`` (``keys, year, ret``) replaces buy-and-hold's
    compounded yearly return when year-end prices come from their own file.
    """
    positions = write_table(momentum.momentum_positions(returns, keys, basis=basis), f"{out_dir}/positions")
    yearly = metrics.annual_metrics_by_strategy(positions, keys)
    if buy_and_hold_years is not None:
        bh = buy_and_hold_years.select(*keys, "year", F.col("ret").alias("_yoy"))
        yearly = yearly.join(bh, [*keys, "year"], "left").withColumn(
            "annual_return",
            F.when(F.col("strategy") == "buy_and_hold", F.col("_yoy")).otherwise(F.col("annual_return")),
        )
    _, annual = run_concurrently(
        lambda: write_strategy_tables(positions, keys, out_dir),
        lambda: write_table(yearly.select(*keys, *ANNUAL_COLUMNS), f"{out_dir}/annual"),
    )
    return annual


def period_price_study(
    monthly_bars: DataFrame, annual_bars: DataFrame | None, keys: list[str], out_dir: str
) -> DataFrame:
    """Study from month-start bars (``keys, period, price``) and optional year-end bars (``keys, year, price``).

    Uses the price momentum signal.  With year-end bars, buy-and-hold's yearly
    return is the change from the year-end price before.
    """
    yoy = None
    if annual_bars is not None:
        yoy = write_table(year_over_year(annual_bars, keys), f"{out_dir}/year_over_year")
    return study_from_returns(simple_returns(monthly_bars, keys), keys, "price", out_dir, yoy)


def daily_price_study(observations: DataFrame, keys: list[str], out_dir: str, tiebreak: str | None = None) -> DataFrame:
    """Study from dated prices (``keys, ts, price``, missing prices allowed), with return-ratio momentum.

    Month-end bars are the last valid price of each month, dated the first of
    the month.
    """
    valid = observations.where(F.col("price").isNotNull() & ~F.isnan("price"))
    bars = bar_ops.last_price_bars(valid, keys, bar_ops.month_start("ts"), ts="ts", tiebreak=tiebreak)
    return month_end_bar_study(bars, keys, out_dir)


def month_end_bar_study(bars: DataFrame, keys: list[str], out_dir: str) -> DataFrame:
    """Study from month-end bars (``keys, period, price``) with return-ratio momentum; the bars are stored first."""
    stored = write_table(bars.select(*keys, "period", "price"), f"{out_dir}/bars")
    return study_from_returns(simple_returns(stored, keys), keys, "return", out_dir)


def return_panel_study(long_returns: DataFrame, keys: list[str], out_dir: str) -> DataFrame:
    """Study from member returns (``keys, period, member, ret``): equal-weight index, return-ratio momentum.

    Missing index months propagate: a year holding one has NULL metrics.
    """
    index = write_table(equal_weight_index(long_returns, keys), f"{out_dir}/index")
    return study_from_returns(index, keys, "return", out_dir)


def run_period_price_study(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Period-price study over the ``monthly_prices`` and ``annual_prices`` tables."""
    keys = ["series_code"]
    out_dir = out_dir or fresh_dir(spark, "period_price_study")
    monthly = bar_ops.labelled_bars(read_monthly_prices(spark, base_dir), keys)
    annual = bar_ops.annual_bars(read_annual_prices(spark, base_dir), keys)
    return period_price_study(monthly, annual, keys, out_dir)


def run_daily_quote_study(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily-price study over the clean observations of the ``quotes`` feed."""
    keys = ["symbol"]
    out_dir = out_dir or fresh_dir(spark, "daily_quote_study")
    closes = last_clean_prices(read_quotes(spark, base_dir), bar_ops.month_start("obs_ts"))
    return month_end_bar_study(closes, keys, out_dir)


def run_panel_study(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Return-panel study over the ``member_returns`` table."""
    keys = ["panel_code"]
    out_dir = out_dir or fresh_dir(spark, "panel_study")
    return return_panel_study(usable_member_returns(read_member_returns(spark, base_dir)), keys, out_dir)
