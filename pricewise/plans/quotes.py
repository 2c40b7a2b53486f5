"""Jobs over the raw quote feed (``quotes``).

The feed is the largest table and one index symbol carries a large share of
it.  Every job starts with aggregates keyed at least by ``(symbol, obs_ts)`` or
``(symbol, month)`` that combine map-side, so a hot symbol is never gathered
into one task; windows only ever run over month-end bars, one row per symbol
and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.functions.arithmetic import safe_div
from pricewise.operators import bars as bar_ops
from pricewise.operators import comparison, momentum, quotes as quote_ops, ranking
from pricewise.operators.returns import simple_returns
from pricewise.sources.tables import read_quotes, read_table
from pricewise.sources.workspace import fresh_dir, run_concurrently, write_table

KEYS = ["symbol"]
HOT_INDEX = "^QVX"


def clean_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return quote_ops.clean_observations(read_quotes(spark, base_dir))


def quote_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean observation table and the quarantine of rejected rows; return the clean table.

    Both tables are overwritten, so a re-run replaces its output instead of
    appending it twice.  The two writes are independent and run as concurrent jobs.
    """
    out_dir = out_dir or fresh_dir(spark, "quote_ingest")
    raw = read_quotes(spark, base_dir)
    _, clean = run_concurrently(
        lambda: write_table(quote_ops.quarantine(raw), f"{out_dir}/quarantine"),
        lambda: write_table(quote_ops.clean_observations(raw), f"{out_dir}/observations"),
    )
    return clean


def quote_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw quote whose price text is unusable, with the reason."""
    return quote_ops.quarantine(read_quotes(spark, base_dir)).select(*quote_ops.QUARANTINE_COLUMNS)


def quote_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return bar_ops.month_end_bars(clean_quotes(spark, base_dir))


def month_end_bars(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Month-end bars of clean quotes, written partitioned by month and returned from storage."""
    out_dir = out_dir or fresh_dir(spark, "month_end_bars")
    bars = quote_bars(spark, base_dir).select("symbol", "period", "price", "last_obs_ts", "n_obs")
    bars = write_table(bars, fresh_dir(spark, "bars"))  # small next to the feed, and counted before it is dealt to files
    return write_table(bars, f"{out_dir}/bars", partition_by=["period"], spread_by="symbol")


def quote_closes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-end close of every symbol (``symbol, period, price, last_obs_ts``) in one aggregate over the feed.

    The same prices as ``quote_bars`` without the observation count, which
    would need the feed shuffled by observation first.
    """
    return quote_ops.last_clean_prices(read_quotes(spark, base_dir), bar_ops.month_start("obs_ts"))


def quote_monthly_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly returns of every symbol from its month-end bars; months without a bar are skipped."""
    return simple_returns(quote_closes(spark, base_dir), KEYS).select("symbol", "period", "price", "ret")


def quote_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    rets = simple_returns(quote_closes(spark, base_dir), KEYS)
    return momentum.momentum_positions(rets, KEYS, basis="return")


def return_ratio_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return-ratio momentum signal, weight and strategy return per symbol and month."""
    return quote_positions(spark, base_dir).select("symbol", "period", "ret", "signal", "weight", "strategy_ret")


def quote_strategy_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebased buy-and-hold and momentum equity and drawdown per symbol after the warm-up."""
    return comparison.rebased_comparison(quote_positions(spark, base_dir), KEYS)


def quote_paired_t_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paired t-test per symbol of buy-and-hold minus momentum returns after the warm-up."""
    return comparison.paired_t_test(quote_strategy_comparison(spark, base_dir), KEYS, "ret_bh", "ret_mom")


def top_momentum_edge(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The symbols where momentum most beats buy-and-hold: smallest paired t statistics."""
    tests = quote_paired_t_test(spark, base_dir).where(F.col("t_stat").isNotNull())
    best = ranking.top_overall(tests, [F.asc("t_stat"), F.asc("symbol")], top)
    return best.select(F.col("rank").cast("int").alias("rank"), "symbol", "t_stat", "p_value", "n")


def hot_index_month_end(spark: SparkSession, base_dir: str, symbol: str = HOT_INDEX) -> DataFrame:
    """Month-end close, high, low and return of one heavily quoted symbol from intraday snapshots."""
    only = (
        read_table(spark, base_dir, "quotes")
        .where(F.col("symbol") == F.lit(symbol))
        .select("quote_id", "symbol", "obs_ts", "price_text", "received_at")
    )
    raw = only
    clean = quote_ops.clean_observations(raw)
    monthly = clean.groupBy("symbol", bar_ops.month_start("obs_ts").alias("period")).agg(
        F.max_by("price", "obs_ts").alias("close"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.count(F.lit(1)).alias("n_obs"),
    )
    w = Window.partitionBy("symbol").orderBy("period")
    ret = safe_div(F.col("close"), F.lag("close").over(w)) - F.lit(1.0)
    return monthly.select("period", "close", "high", "low", "n_obs", ret.alias("ret"))


def quote_daily_closes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last valid price of each symbol and calendar day."""
    return bar_ops.daily_closes(clean_quotes(spark, base_dir))


def quote_corrections_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations restated after first delivery, with first and final price."""
    return quote_ops.corrections_report(read_quotes(spark, base_dir))


def quote_lateness_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and month: how many quotes arrived after the month closed, and the worst delay."""
    return quote_ops.lateness_profile(read_quotes(spark, base_dir))


def quote_source_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed source and year: share of unusable price texts and of superseded rows."""
    return quote_ops.source_quality(read_quotes(spark, base_dir))


def approx_distinct_symbols(spark: SparkSession, base_dir: str, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct symbols per month from mergeable HyperLogLog sketches.

    The sketch keeps exact coupon lists while a month has few symbols, so small
    counts come out exact; large ones are within about 1.6% at ``lg_config_k=12``.
    """
    q = read_quotes(spark, base_dir)
    return q.groupBy(bar_ops.month_start("obs_ts").alias("period")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("symbol", lg_config_k)).alias("n_symbols")
    )


def daily_quote_study(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full study from raw quotes; see ``pricewise.plans.studies``."""
    from pricewise.plans.studies import run_daily_quote_study

    return run_daily_quote_study(spark, base_dir, out_dir)
