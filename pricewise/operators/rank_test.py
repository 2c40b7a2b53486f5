"""Signed-rank test of paired returns, which assumes no distribution of the differences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.stats import normal_two_sided_p

#: Differences whose sizes are this close are tied; series with fewer get an exact p-value.
TIED_WITHIN, EXACT_BELOW = 1e-12, 50


def _exact_p(doubled_ranks: Column, low: Column, total: Column) -> Column:
    """Share of all choices of signs that give a rank sum at least as far from the middle as ``low``.

    Works on doubled ranks, which are whole numbers with ties too.  Rank by rank,
    an array takes up how probable each sum up to ``low`` is; the other side has
    the same probability.
    """
    start = F.transform(F.sequence(F.lit(0), low), lambda i: F.when(i == 0, 1.0).otherwise(0.0))

    def with_rank(shares: Column, rank: Column) -> Column:
        return F.transform(shares, lambda share, i: (share + F.when(i >= rank, F.get(shares, i - rank)).otherwise(0.0)) / 2.0)

    one_side = F.aggregate(F.aggregate(doubled_ranks, start, with_rank), F.lit(0.0), lambda total, share: total + share)
    return F.when(low * 2 == total, 1.0).otherwise(one_side * 2.0)


def signed_rank_test(pairs: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """``n, rank_sum, p_value`` of ``x - y`` per series; zero differences and incomplete pairs drop.

    ``rank_sum`` adds the ranks of positive differences.  The p-value is exact
    for short series and normal, with a correction for ties, for long ones; a
    series without any difference has none.
    """
    d = F.col(x) - F.col(y)
    differences = pairs.select(*keys, d.alias("d")).where("d is not null")
    order = Window.partitionBy(*keys).orderBy(F.abs("d"))
    apart = F.coalesce(F.abs("d") - F.lag(F.abs("d")).over(order) > TIED_WITHIN, F.lit(True))
    placed = differences.where("d != 0").select(*keys, "d", F.row_number().over(order).alias("nth"), apart.cast("int").alias("apart"))
    # Rows in one order, so ties take the number of gaps before them.
    tie = F.sum("apart").over(Window.partitionBy(*keys).orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ties = placed.withColumn("tie", tie).groupBy(*keys, "tie").agg(
        F.avg("nth").alias("rank"), F.count(F.lit(1)).alias("t"), F.count_if(F.col("d") > 0).alias("positive")
    )
    t = F.col("t")
    summed = ties.groupBy(*keys).agg(
        F.sum("t").alias("n"),
        F.sum(F.col("rank") * F.col("positive")).alias("rank_sum"),
        F.sum(t * t * t - t).alias("tied"),
        F.flatten(F.collect_list(F.array_repeat((F.col("rank") * 2).cast("int"), t.cast("int")))).alias("doubled"),
    )
    n, total = F.col("n"), (F.col("n") * (F.col("n") + 1)).cast("int")
    doubled_sum = (F.col("rank_sum") * 2).cast("int")
    deviation = F.sqrt(n * (n + 1) * (2 * n + 1) / 24.0 - F.col("tied") / 48.0)
    z = (F.abs(F.col("rank_sum") - n * (n + 1) / 4.0) - 0.5) / deviation
    exact = _exact_p(F.col("doubled"), F.least(doubled_sum, total - doubled_sum), total)
    tested = summed.select(*keys, "n", "rank_sum", F.when(n < EXACT_BELOW, exact).when(z < 0, 1.0).otherwise(normal_two_sided_p(z)).alias("p_value"))
    return differences.select(*keys).distinct().join(tested, keys, "left").fillna({"n": 0, "rank_sum": 0.0})
