"""Plan shape: no Python evaluation, filters reach the scan, raw rows combine before their shuffle."""

import inspect
import re

import pytest

from pricewise.plans import panels, period_prices, quotes

WRITES = {"period_price_ingest", "panel_comparison", "panel_returns_ingest", "quote_ingest", "month_end_bars",
          "panel_wide_export", "period_price_study", "daily_quote_study", "panel_study", "bootstrap_sharpe_gap",
          "winner_loser_study", "walk_forward_study"}


def _jobs():
    for module in (period_prices, quotes, panels):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and fn.__doc__ and params[:2] == ["spark", "base_dir"] and name not in WRITES:
                yield name, fn


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", sorted(_jobs()))
def test_no_python_evaluation_or_single_partition_exchange(spark, data_dir, name, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "job", [period_prices.buy_and_hold_report, period_prices.strategy_comparison, period_prices.paired_t_test,
            period_prices.strategy_scorecard, period_prices.momentum_report, period_prices.drawdown_episodes]
)
def test_per_series_chain_combines_rows_before_shuffling(spark, data_dir, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # Raw rows are de-duplicated map-side on (series, period); the windows and
    # yearly aggregates over the bars then share a single exchange by series.
    assert len(exchanges) == 2
    assert sorted(e.split(",")[0].split("#")[0] for e in exchanges) == ["series_code", "series_code"]
    first = plan.rindex("Exchange hashpartitioning")
    assert "HashAggregate" in plan[first:] and "partial_max" in plan[first:]


def test_symbol_filter_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(quotes.hot_index_month_end(spark, f"{data_dir}/sf0.001"))
    scan = re.search(r"FileScan parquet \[([^\]]*)\].*?PushedFilters: \[([^\]]*)\]", plan)
    assert "EqualTo(symbol,^QVX)" in scan.group(2)
    assert "source" not in scan.group(1)


@pytest.mark.parametrize("job", [quotes.quote_monthly_returns, quotes.return_ratio_positions, quotes.quote_paired_t_test])
def test_quote_return_jobs_never_shuffle_the_feed_by_observation(spark, data_dir, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert not any("obs_ts" in e for e in exchanges)
    # One exchange by (symbol, month) for the closes, one by symbol for the windows.
    assert [e.split("#")[0] for e in exchanges].count("symbol") == 2
    deepest = plan.rindex("Exchange hashpartitioning(symbol")
    below = plan[deepest:].split("Exchange", 2)[1]
    assert "partial_max_by" in below
