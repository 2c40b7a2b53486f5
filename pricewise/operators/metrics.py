"""Performance and risk metrics: yearly return, volatility and Sharpe ratio; equity and drawdown.

Missing returns propagate rather than being skipped: a year with a missing
month has no metrics, and an equity curve stops at its first missing month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.arithmetic import all_present, compound, safe_div

RISK_FREE = 0.0347
PERIODS_PER_YEAR = 12

STRATEGY_COLUMNS = {"buy_and_hold": "ret", "momentum": "strategy_ret"}


def _cum(keys: list[str], order: str):
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def metric_aggregates(
    ret: str,
    prefix: str = "",
    risk_free: float = RISK_FREE,
    periods_per_year: int = PERIODS_PER_YEAR,
    propagate_nulls: bool = True,
) -> list[Column]:
    """Aggregates ``annual_return``, ``volatility`` and ``sharpe`` of one return column."""
    r = F.col(ret)
    vol = F.stddev_samp(r) * F.sqrt(F.lit(float(periods_per_year)))
    sharpe = safe_div(F.avg(r) * F.lit(float(periods_per_year)) - F.lit(risk_free), vol)
    complete = all_present(r) if propagate_nulls else F.lit(True)
    return [
        F.when(complete, compound(r)).alias(f"{prefix}annual_return"),
        F.when(complete, vol).alias(f"{prefix}volatility"),
        F.when(complete, sharpe).alias(f"{prefix}sharpe"),
    ]


def annual_metrics(
    returns: DataFrame,
    keys: list[str],
    ret: str = "ret",
    risk_free: float = RISK_FREE,
    periods_per_year: int = PERIODS_PER_YEAR,
    propagate_nulls: bool = True,
) -> DataFrame:
    """Per series and calendar year: ``n_months``, compounded return, volatility and Sharpe ratio.

    Partial years keep the full annualisation factor; a one-month year has NULL
    volatility and Sharpe ratio; zero volatility gives a signed infinite Sharpe.
    """
    return returns.groupBy(*keys, F.year("period").alias("year")).agg(
        F.count(F.col(ret)).alias("n_months"),
        *metric_aggregates(ret, "", risk_free, periods_per_year, propagate_nulls),
    )


def annual_metrics_by_strategy(
    positions: DataFrame,
    keys: list[str],
    risk_free: float = RISK_FREE,
    periods_per_year: int = PERIODS_PER_YEAR,
    propagate_nulls: bool = True,
    strategies: dict[str, str] | None = None,
) -> DataFrame:
    """Yearly metrics of every strategy in one aggregate, then one row per strategy.

    Aggregating the wide positions table once (instead of unpivoting first) keeps
    the rows shuffled to one per period and reuses the per-series partitioning.
    """
    strategies = strategies or STRATEGY_COLUMNS
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, column in enumerate(strategies.values()):
        aggs += metric_aggregates(column, f"_{i}_", risk_free, periods_per_year, propagate_nulls)
    yearly = positions.groupBy(*keys, F.year("period").alias("year")).agg(*aggs)
    per_strategy = F.array(
        *[
            F.struct(
                F.lit(name).alias("strategy"),
                F.col(f"_{i}_annual_return").alias("annual_return"),
                F.col(f"_{i}_volatility").alias("volatility"),
                F.col(f"_{i}_sharpe").alias("sharpe"),
            )
            for i, name in enumerate(strategies)
        ]
    )
    return yearly.select(*keys, "year", F.inline(per_strategy)).select(
        *keys, "strategy", "year", "annual_return", "volatility", "sharpe"
    )


def equity_curve(
    returns: DataFrame,
    keys: list[str],
    ret: str = "ret",
    order: str = "period",
    prefix: str = "",
) -> DataFrame:
    """Add ``equity`` (growth of one unit), ``peak`` (running maximum) and ``drawdown``.

    Equity starts at ``1 + r`` of the first row and the peak is not seeded with
    1, so a first-period loss is no drawdown.  From the first NULL return on,
    all three are NULL.
    """
    cum = _cum(keys, order)
    r = F.col(ret)
    broken = F.sum(F.when(r.isNull(), 1).otherwise(0)).over(cum) > 0
    eq, pk = f"{prefix}equity", f"{prefix}peak"
    return (
        returns.withColumn(eq, F.when(~broken, F.product(F.lit(1.0) + r).over(cum)))
        .withColumn(pk, F.when(F.col(eq).isNotNull(), F.max(eq).over(cum)))
        .withColumn(f"{prefix}drawdown", safe_div(F.col(eq) - F.col(pk), F.col(pk)))
    )


def rolling_metrics(
    returns: DataFrame,
    keys: list[str],
    window: int = PERIODS_PER_YEAR,
    ret: str = "ret",
    periods_per_year: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """Trailing ``window``-row compounded return and annualised volatility at every row.

    Both are NULL until the window is full or while it holds a missing return,
    so every figure covers exactly ``window`` periods.
    """
    trailing = Window.partitionBy(*keys).orderBy("period").rowsBetween(-(window - 1), Window.currentRow)
    r = F.col(ret)
    full = (F.count(r).over(trailing) == window) & (F.count(F.lit(1)).over(trailing) == window)
    return returns.select(
        *keys,
        "period",
        F.when(full, F.product(F.lit(1.0) + r).over(trailing) - F.lit(1.0)).alias("rolling_return"),
        F.when(full, F.stddev_samp(r).over(trailing) * F.sqrt(F.lit(float(periods_per_year)))).alias(
            "rolling_volatility"
        ),
    )


def rolling_sharpe(
    returns: DataFrame,
    keys: list[str],
    window: int = PERIODS_PER_YEAR,
    ret: str = "ret",
    risk_free: float = RISK_FREE,
    periods_per_year: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """Trailing ``window``-row Sharpe ratio at every row: annualised mean less ``risk_free`` over annualised volatility.

    NULL until the window is full or while it holds a missing return; a zero
    volatility gives a signed infinity, and NULL when the excess return is zero too.
    """
    trailing = Window.partitionBy(*keys).orderBy("period").rowsBetween(-(window - 1), Window.currentRow)
    r = F.col(ret)
    full = (F.count(r).over(trailing) == window) & (F.count(F.lit(1)).over(trailing) == window)
    vol = F.stddev_samp(r).over(trailing) * F.sqrt(F.lit(float(periods_per_year)))
    excess = F.avg(r).over(trailing) * F.lit(float(periods_per_year)) - F.lit(risk_free)
    return returns.select(*keys, "period", F.when(full, safe_div(excess, vol)).alias("rolling_sharpe"))


def max_drawdown_aggregates(
    drawdown: str, period: str = "period", prefix: str = "", skip_nulls: bool = False
) -> list[Column]:
    """Minimum drawdown and the earliest period where it is reached.

    Both are NULL if any drawdown is, since a part of the history says nothing
    about the whole; ``skip_nulls`` uses what there is instead.
    """
    dd = F.col(drawdown)
    known = F.lit(True) if skip_nulls else F.count_if(dd.isNull()) == 0
    key = F.when(dd.isNotNull(), F.struct(dd.alias("dd"), F.col(period).alias("p")))
    return [
        F.when(known, F.min(dd)).alias(f"{prefix}max_drawdown"),
        F.when(known, F.min_by(F.col(period), key)).alias(f"{prefix}trough_period"),
    ]


def drawdown_episodes(curve: DataFrame, keys: list[str], order: str = "period") -> DataFrame:
    """Each maximal run of rows below the running peak: start, trough, depth, recovery, length.

    Runs are labelled by counting the at-peak rows before each row (a running
    sum), so episodes are found without any self-join.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    cum = _cum(keys, order)
    under = F.col("drawdown") < 0
    labelled = curve.select(
        *keys,
        F.col(order).alias("period"),
        "drawdown",
        F.row_number().over(w).alias("_rn"),
        F.lead(order).over(w).alias("_next"),
        F.sum(F.when(F.col("drawdown") < 0, 0).otherwise(1)).over(cum).alias("_run"),
    ).where(under)
    trough = F.struct(F.col("drawdown"), F.col("period"))
    episodes = labelled.groupBy(*keys, "_run").agg(
        F.min("period").alias("start_period"),
        F.min_by("period", trough).alias("trough_period"),
        F.max_by("_next", F.col("period")).alias("end_period"),
        F.min("drawdown").alias("depth"),
        (F.min_by("_rn", trough) - F.min("_rn") + F.lit(1)).cast("int").alias("months"),
    )
    return episodes.select(*keys, "start_period", "trough_period", "end_period", "depth", "months")
