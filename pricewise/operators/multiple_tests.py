"""Allowing for how many tests were made when many series are tested at once."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.sources.workspace import fresh_dir, write_table

#: Distinct p-values are ranked in slices of about so many, each a task of its own.
SLICE_ROWS = 100_000


def with_q_values(tests: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``tests`` plus ``q_value``: the false discovery rate at which a test would just count as a finding.

    For each ``p_value`` it is the least ``p * tests / tests with at most p``
    among all p-values from its own on; without a p-value it is NULL.  P-values
    are ranked within slices of their range, and only one count and one minimum
    of each slice reach the driver.
    """
    levels = tests.where(F.col("p_value").isNotNull()).groupBy("p_value").count()
    levels = write_table(levels, fresh_dir(tests.sparkSession, "p-values"))
    slices = levels.count() // slice_rows + 1
    cuts = levels.agg(F.percentile_approx("p_value", [i / slices for i in range(1, slices + 1)])).first()[0] or []
    above = F.size(F.filter(F.lit(cuts[:-1]).cast("array<double>"), lambda cut: cut < F.col("p_value")))
    sliced = levels.withColumn("slice", above)

    counts = {r["slice"]: r["n"] for r in sliced.groupBy("slice").agg(F.sum("count").alias("n")).collect()}
    sizes = [counts.get(i, 0) for i in range(slices)]
    earlier = [0, *accumulate(sizes)]
    order = Window.partitionBy("slice").orderBy("p_value")
    at_most = F.get(F.lit(earlier).cast("array<bigint>"), "slice") + F.sum("count").over(order)
    rates = sliced.withColumn("rate", F.col("p_value") * earlier[-1] / at_most)

    least = {r["slice"]: r["rate"] for r in rates.groupBy("slice").agg(F.min("rate").alias("rate")).collect()}
    later = [1.0, *accumulate((least.get(i, 1.0) for i in range(slices - 1, 0, -1)), min)][::-1]
    onward = F.min("rate").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    q_values = rates.select("p_value", F.least(onward, F.get(F.lit(later), "slice")).alias("q_value"))
    return tests.join(q_values, "p_value", "left").select(*tests.columns, "q_value")
