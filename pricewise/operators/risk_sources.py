"""How much of an equal-weight index's ups and downs comes from each member."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.operators.metrics import PERIODS_PER_YEAR
from pricewise.operators.returns import equal_weight_index, member_contributions


def risk_shares(returns: DataFrame, keys: list[str]) -> DataFrame:
    """``n_months, volatility, risk_share, index_volatility`` of every member with a usable return.

    ``risk_share`` is the covariance of a member's contributions with the index
    return, zero where it has none, over the index's variance.  Deviations of the
    index from its mean add up to nothing, so only months with a contribution
    count in that sum, and the work grows with the rows, not with pairs of members.
    """
    panel = Window.partitionBy(*keys)
    index = equal_weight_index(returns, keys).where("ret is not null").select(*keys, "period", F.col("ret").alias("index_ret"))
    n, varied = F.count("index_ret").over(panel), F.min("index_ret").over(panel) < F.max("index_ret").over(panel)
    weight = F.when(varied, (F.col("index_ret") - F.avg("index_ret").over(panel)) / (n - 1) / F.var_samp("index_ret").over(panel))
    a_year = F.sqrt(F.lit(float(PERIODS_PER_YEAR)))
    months = index.select(*keys, "period", weight.alias("weight"), (F.stddev_samp("index_ret").over(panel) * a_year).alias("index_volatility"))
    parts = member_contributions(returns, keys).join(months, [*keys, "period"])
    return parts.groupBy(*keys, "member").agg(
        F.count("ret").alias("n_months"),
        (F.stddev_samp("ret") * a_year).alias("volatility"),
        F.sum(F.col("contribution") * F.col("weight")).alias("risk_share"),
        F.first("index_volatility").alias("index_volatility"),
    )
