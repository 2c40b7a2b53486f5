"""Members weighted by how calm their recent returns were."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.arithmetic import nan_to_null

#: Share of the variance that each further return leaves in place, and returns needed before a member is held.
DECAY, MIN_HISTORY = 0.97, 12


def recent_variance(returns: DataFrame, keys: list[str], decay: float = DECAY) -> DataFrame:
    """Adds ``variance`` after each period, ``variance_before`` it, and ``n_before``, the usable returns until then.

    The variance starts with the first squared return and moves by ``1 - decay``
    of the way towards each later one; periods without a return leave it.  After
    ``k`` returns it is ``decay**k`` times a running sum of terms of their own, so
    one pass in order gives all values, for series of up to some ten thousand
    returns.
    """
    until = Window.partitionBy(*keys).orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = returns.withColumn("ret", nan_to_null("ret")).withColumn("n", F.count("ret").over(until))
    share = F.when(F.col("n") == 1, 1.0).otherwise(1.0 - decay)
    term = share * F.col("ret") * F.col("ret") * F.pow(F.lit(decay), -F.col("n"))
    rows = rows.withColumn("variance", F.when(F.col("n") > 0, F.sum(term).over(until) * F.pow(F.lit(decay), F.col("n"))))
    order = Window.partitionBy(*keys).orderBy("period")
    before = {"variance_before": F.lag("variance").over(order), "n_before": F.coalesce(F.lag("n").over(order), F.lit(0))}
    return rows.withColumns(before).drop("n")


def risk_weighted_index(returns: DataFrame, keys: list[str]) -> DataFrame:
    """``n_held, ret_risk, ret_equal`` per ``keys`` and period, from the result of ``recent_variance``.

    A member counts once it has enough history and has moved at all.  Its weight
    is one over its volatility before the period.  Both returns are null where
    no member is held.
    """
    held = F.col("ret").isNotNull() & (F.col("n_before") >= MIN_HISTORY) & (F.col("variance_before") > 0)
    weight = F.when(held, 1.0 / F.sqrt("variance_before"))
    return returns.groupBy(*keys, "period").agg(
        F.count_if(held).alias("n_held"), (F.sum(weight * F.col("ret")) / F.sum(weight)).alias("ret_risk"), F.avg(F.when(held, F.col("ret"))).alias("ret_equal")
    )
