"""Returns from bars, and equal-weight indices from member returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.arithmetic import nan_to_null, safe_div


def simple_returns(bars: DataFrame, keys: list[str], order: str = "period", price: str = "price") -> DataFrame:
    """``ret = price / previous price - 1`` per series in ``order``; the first bar gives no row.

    Lags count rows, not calendar steps: a return after a missing month spans it.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    return (
        bars.withColumn("_prev", F.lag(price).over(w))
        .where(F.col("_prev").isNotNull())
        .withColumn("ret", safe_div(F.col(price), F.col("_prev")) - F.lit(1.0))
        .drop("_prev")
    )


def usable_member_returns(member_returns: DataFrame) -> DataFrame:
    """Member returns with NaN turned into NULL and the date renamed to ``period``."""
    return member_returns.select(
        "panel_code", F.col("period_end").alias("period"), "member", nan_to_null("ret").alias("ret")
    )


def equal_weight_index(returns: DataFrame, keys: list[str], member_ret: str = "ret") -> DataFrame:
    """Mean of the members' non-NULL returns per ``keys`` and ``period``, rebalanced every period.

    A period where no member has a return keeps its row with NULL ``ret``.  The
    mean is a partial aggregate, so a panel of any size is reduced map-side.
    """
    r = nan_to_null(member_ret)
    return returns.groupBy(*keys, "period").agg(F.avg(r).alias("ret"), F.count(r).alias("n_members"))


def member_contributions(returns: DataFrame, keys: list[str]) -> DataFrame:
    """Each usable member return divided by the number of usable members of its period.

    The count comes from a grouped aggregate joined back on ``(keys, period)``
    rather than a window over the period, so a period holding a large share of
    all rows is still counted map-side.
    """
    usable = returns.where(F.col("ret").isNotNull())
    counts = usable.groupBy(*keys, "period").agg(F.count(F.lit(1)).alias("_k"))
    return usable.join(counts, [*keys, "period"]).withColumn("contribution", F.col("ret") / F.col("_k")).drop("_k")


def panel_coverage(member_returns: DataFrame) -> DataFrame:
    """Per panel and month: member rows, usable, NULL, NaN and total-loss returns."""
    r = F.col("ret")
    return (
        member_returns.groupBy("panel_code", F.col("period_end").alias("period"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(r.isNotNull() & ~F.isnan(r)).alias("n_valid"),
            F.count_if(r.isNull()).alias("n_null"),
            F.count_if(F.isnan(r)).alias("n_nan"),
            F.count_if(r == F.lit(-1.0)).alias("n_total_loss"),
        )
        .withColumn("empty", F.col("n_valid") == 0)
    )


def return_dispersion(returns: DataFrame, keys: list[str]) -> DataFrame:
    """Cross-sectional count, mean, sample deviation and range of usable member returns."""
    r = F.col("ret")
    return returns.groupBy(*keys, "period").agg(
        F.count(r).alias("n_members"),
        F.avg(r).alias("mean_ret"),
        F.stddev_samp(r).alias("dispersion"),
        F.min(r).alias("min_ret"),
        F.max(r).alias("max_ret"),
    )
