"""Jobs over equal-weight panels (``member_returns``, ``constituents``).

A panel is rebuilt as an index by a grouped mean per panel and month, which
combines map-side however many members a panel has.  The index then has one
row per panel and month, so its windows stay small.  Per-member series are
one row per member and month and are windowed per ``(panel, member)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import comparison, constituents as cons_ops, cross_section, metrics, momentum, risk_sources, risk_weights
from pricewise.operators import returns as ret_ops
from pricewise.sources.tables import read_constituents, read_member_returns
from pricewise.sources.workspace import fresh_dir, write_table

KEYS = ["panel_code"]
MEMBER_KEYS = ["panel_code", "member"]
SECTOR_KEYS = ["panel_code", "sector"]
QUANTILES = (0.01, 0.05, 0.5, 0.95)


class DuplicateKeyError(ValueError):
    """Raised when a table that must be keyed uniquely holds a key twice."""


def usable_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return ret_ops.usable_member_returns(read_member_returns(spark, base_dir))


def panel_returns_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate that ``(panel_code, period_end, member)`` is unique, then write the long return table.

    NaN becomes NULL; rows with a NULL return stay, so an all-missing month still
    reaches the index.  The uniqueness check is one distributed aggregate.
    """
    raw = read_member_returns(spark, base_dir)
    repeated = raw.groupBy("panel_code", "period_end", "member").count().where(F.col("count") > 1)
    if not repeated.isEmpty():
        example = repeated.first()
        raise DuplicateKeyError(f"member return key occurs more than once: {tuple(example)[:3]}")
    out_dir = out_dir or fresh_dir(spark, "panel_returns_ingest")
    return write_table(ret_ops.usable_member_returns(raw), f"{out_dir}/member_returns")


def equal_weight_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-weight index return and member count per panel and month."""
    return ret_ops.equal_weight_index(usable_returns(spark, base_dir), KEYS)


def index_equity_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equity, running peak and drawdown of each panel index; NULL from the first missing month on."""
    curve = metrics.equity_curve(equal_weight_index(spark, base_dir), KEYS, "ret")
    return curve.select(*KEYS, "period", "equity", "peak", "drawdown")


def panel_rolling_volatility(spark: SparkSession, base_dir: str, window: int = 12) -> DataFrame:
    """Trailing 12-month compounded return and annualised volatility of each panel index.

    A month whose index return is missing leaves every window that holds it
    NULL, so each figure covers exactly twelve observed index returns.
    """
    return metrics.rolling_metrics(equal_weight_index(spark, base_dir), KEYS, window)


def panel_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return momentum.momentum_positions(equal_weight_index(spark, base_dir), KEYS, basis="return")


def panel_momentum_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return-ratio momentum on each panel index: signal, weight and strategy return."""
    return panel_positions(spark, base_dir).select(*KEYS, "period", "ret", "signal", "weight", "strategy_ret")


def panel_comparison(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebased equity and drawdown of the index and of its momentum strategy after the warm-up.

    Writes the comparison and, derived from the stored comparison, the paired
    t-test per panel; returns the comparison.
    """
    out_dir = out_dir or fresh_dir(spark, "panel_comparison")
    comp = write_table(comparison.rebased_comparison(panel_positions(spark, base_dir), KEYS), f"{out_dir}/comparison")
    write_table(comparison.paired_t_test(comp, KEYS, "ret_bh", "ret_mom"), f"{out_dir}/t_test")
    return comp


def panel_comparison_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return comparison.rebased_comparison(panel_positions(spark, base_dir), KEYS)


def panel_paired_t_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paired t-test per panel of index minus momentum returns after the warm-up."""
    return comparison.paired_t_test(panel_comparison_rows(spark, base_dir), KEYS, "ret_bh", "ret_mom")


def panel_lag_grid_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """The return-ratio momentum t-test of each panel index repeated over a grid of near and far lags."""
    return comparison.lag_grid_t_tests(equal_weight_index(spark, base_dir), KEYS, basis="return")


def tidy_constituents(spark: SparkSession, base_dir: str) -> DataFrame:
    return cons_ops.tidy_constituents(read_constituents(spark, base_dir))


def constituents_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Constituent lists with trimmed names and canonical sector labels."""
    return tidy_constituents(spark, base_dir)


def constituent_sector_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed constituents per panel and canonical sector."""
    return cons_ops.sector_counts(tidy_constituents(spark, base_dir))


def constituent_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed tickers without returns and current members that are not listed."""
    return cons_ops.reconcile(tidy_constituents(spark, base_dir), usable_returns(spark, base_dir))


def sector_member_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member returns tagged with the listed sector; members without a listing are left out.

    The constituent side is small, and the planner broadcasts it only when its
    measured size is under the broadcast threshold; otherwise it is a
    sort-merge join.
    """
    listing = tidy_constituents(spark, base_dir).select("panel_code", F.col("ticker").alias("member"), "sector")
    return usable_returns(spark, base_dir).join(listing, ["panel_code", "member"])


def sector_equal_weight_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal-weight index per panel, sector and month over the listed members."""
    return ret_ops.equal_weight_index(sector_member_returns(spark, base_dir), SECTOR_KEYS)


def sector_momentum_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly buy-and-hold and return-ratio momentum metrics of every panel-sector index."""
    index = sector_equal_weight_index(spark, base_dir)
    positions = momentum.momentum_positions(index, SECTOR_KEYS, basis="return")
    return metrics.annual_metrics_by_strategy(positions, SECTOR_KEYS)


def sector_paired_t_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paired t-test per panel-sector index of buy-and-hold minus return-ratio momentum after the warm-up."""
    index = sector_equal_weight_index(spark, base_dir)
    positions = momentum.momentum_positions(index, SECTOR_KEYS, basis="return")
    return comparison.paired_t_test(comparison.rebased_comparison(positions, SECTOR_KEYS), SECTOR_KEYS, "ret_bh", "ret_mom")


def member_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every member's usable returns as a series of its own; missing months are skipped."""
    return usable_returns(spark, base_dir).where(F.col("ret").isNotNull())


def member_momentum_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly buy-and-hold and return-ratio momentum metrics of every panel member."""
    positions = momentum.momentum_positions(member_series(spark, base_dir), MEMBER_KEYS, basis="return")
    return metrics.annual_metrics_by_strategy(positions, MEMBER_KEYS)


def member_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-history summary per panel member: growth and maximum drawdown of both strategies,
    time invested, and the paired t-test after the warm-up (return-ratio momentum)."""
    positions = momentum.momentum_positions(member_series(spark, base_dir), MEMBER_KEYS, basis="return")
    return comparison.strategy_scorecard(positions, MEMBER_KEYS)


def member_max_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-history maximum drawdown of holding each member."""
    curve = metrics.equity_curve(member_series(spark, base_dir), MEMBER_KEYS, "ret")
    return curve.groupBy(*MEMBER_KEYS).agg(
        F.count(F.lit(1)).alias("n_months"), F.min("drawdown").alias("max_drawdown")
    )


def panel_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per panel and month: member rows with usable, NULL, NaN and total-loss returns."""
    return ret_ops.panel_coverage(read_member_returns(spark, base_dir))


def return_dispersion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-sectional spread of member returns per panel and month."""
    return ret_ops.return_dispersion(usable_returns(spark, base_dir), KEYS)


def member_contribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each member's share of its panel's equal-weight return per month."""
    return ret_ops.member_contributions(usable_returns(spark, base_dir), KEYS).select(
        *KEYS, "period", "member", "ret", "contribution"
    )


def approx_return_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 1%, 5%, 50% and 95% quantiles of member returns per panel and year.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    large panel-year is summarised map-side; its rank error is at most
    ``n / accuracy``.
    """
    rets = usable_returns(spark, base_dir).where(F.col("ret").isNotNull())
    q = F.percentile_approx("ret", list(QUANTILES), accuracy)
    out = rets.groupBy(*KEYS, F.year("period").alias("year")).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        *KEYS, "year", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["q01", "q05", "q50", "q95"])]
    )


def survivorship_bias_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much better a panel's year looks when only members on today's list are counted."""
    listed = read_constituents(spark, base_dir).select("panel_code", F.col("ticker").alias("member"))
    return cross_section.survivorship_bias(usable_returns(spark, base_dir), listed)


def winner_loser_study(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly return of each panel's past winners and losers beside its equal-weight index.

    Writes the ranked members, the monthly returns, which it returns, the yearly
    metrics of winners, losers and index, and the t-test of index minus winners.
    """
    out_dir = out_dir or fresh_dir(spark, "winner_loser_study")
    returns = usable_returns(spark, base_dir)
    ranked = write_table(cross_section.ranked_members(returns), f"{out_dir}/ranked_members")
    write_table(ranked.where("winner OR loser"), f"{out_dir}/winners_and_losers")
    index = ret_ops.equal_weight_index(returns, KEYS)
    monthly = write_table(cross_section.winner_loser_returns(ranked, index), f"{out_dir}/monthly")
    strategies = {"winners": "winner_ret", "losers": "loser_ret", "index": "index_ret"}
    write_table(metrics.annual_metrics_by_strategy(monthly, KEYS, strategies=strategies), f"{out_dir}/annual")
    write_table(comparison.paired_t_test(monthly, KEYS, "index_ret", "winner_ret"), f"{out_dir}/t_test")
    return monthly


def risk_weighted_index(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly return of each panel with calm members weighted more, beside the plain mean of the same members.

    Writes each member's volatility after every month, the monthly returns, which
    it returns, the yearly metrics of both indices, and the t-test of equal minus
    risk weighting.
    """
    out_dir = out_dir or fresh_dir(spark, "risk_weighted_index")
    members = risk_weights.recent_variance(usable_returns(spark, base_dir), MEMBER_KEYS)
    members = write_table(members.withColumn("volatility", F.sqrt(12.0 * F.col("variance"))), f"{out_dir}/member_volatility")
    monthly = write_table(risk_weights.risk_weighted_index(members, KEYS), f"{out_dir}/monthly")
    strategies = {"risk_weighted": "ret_risk", "equal_weight": "ret_equal"}
    write_table(metrics.annual_metrics_by_strategy(monthly, KEYS, strategies=strategies), f"{out_dir}/annual")
    write_table(comparison.paired_t_test(monthly, KEYS, "ret_equal", "ret_risk"), f"{out_dir}/t_test")
    return monthly


def index_risk_sources(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each member's share in the variance of its panel's equal-weight index; the shares of a panel add up to 1.

    Writes the members, and ``diversification``: each index's volatility beside
    the mean volatility of its members.
    """
    out_dir = out_dir or fresh_dir(spark, "index_risk_sources")
    members = write_table(risk_sources.risk_shares(usable_returns(spark, base_dir), KEYS), f"{out_dir}/members")
    spread = members.groupBy(*KEYS).agg(F.first("index_volatility").alias("index_volatility"), F.avg("volatility").alias("mean_member_volatility"))
    write_table(spread, f"{out_dir}/diversification")
    return members.drop("index_volatility")


def panel_wide_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each panel as a month-by-member wide table; return the long rows read back from them."""
    from pricewise.sources.csv_layouts import export_wide_panels

    out_dir = out_dir or fresh_dir(spark, "panel_wide_export")
    return export_wide_panels(usable_returns(spark, base_dir), out_dir)


def panel_study(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full study from member returns; see ``pricewise.plans.studies``."""
    from pricewise.plans.studies import run_panel_study

    return run_panel_study(spark, base_dir, out_dir)
