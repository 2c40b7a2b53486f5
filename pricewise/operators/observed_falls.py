"""Worst fall of a price over every observation, however many there are.

A running peak needs all earlier prices, but a stretch of time can be summed up
by its highest and lowest price and its own worst fall.  Whatever the peak
before a stretch, its worst fall is then either its own or the one from that
peak to its lowest price.  So months are summed up in parallel, and only the
summaries are read in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.operators.bars import month_start


def _summary(price: Column, order, prefix: str) -> list[tuple[str, Column, Column]]:
    """Name, row value and aggregate of what a stretch's summary holds; null prices take no part."""
    peak = F.max(price).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fall = F.when(price.isNotNull(), F.struct((price / peak - 1.0).alias("fall"), "obs_ts", peak.alias("peak")))
    low = F.when(price.isNotNull(), F.struct(price.alias("price"), "obs_ts"))
    return [(f"{prefix}_top", price, F.max), (f"{prefix}_low", low, F.min), (f"{prefix}_worst", fall, F.min)]


def month_summaries(observations: DataFrame) -> DataFrame:
    """One row for each symbol and month: size, close, and summaries with (``all``) and without (``later``) the first price."""
    order = Window.partitionBy("symbol", "month").orderBy("obs_ts")
    later = F.when(F.row_number().over(order) > 1, F.col("price"))
    parts = _summary(F.col("price"), order, "all") + _summary(later, order, "later")
    rows = observations.withColumn("month", month_start("obs_ts")).select("*", *[value.alias(name) for name, value, _ in parts])
    return rows.groupBy("symbol", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("obs_ts").alias("first_ts"),
        F.max_by("price", "obs_ts").alias("close"),
        *[merge(name).alias(name) for name, _, merge in parts],
    )


def worst_falls(observations: DataFrame) -> DataFrame:
    """Worst fall of each symbol over its observations (``symbol, obs_ts, price``, a stored table) and over month ends.

    The first observation, and the first month end, only start the first return
    and are no peak.  A symbol with one observation is left out; the times are
    null where the price never fell.  Ties go to the earliest trough.
    """
    order = Window.partitionBy("symbol").orderBy("month")
    until, before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow), order.rowsBetween(Window.unboundedPreceding, -1)
    months = month_summaries(observations).withColumn("nth", F.row_number().over(order))
    chosen = {name: F.when(F.col("nth") == 1, F.col(f"later_{name}")).otherwise(F.col(f"all_{name}")).alias(name) for name in ("top", "low", "worst")}
    months = months.select("symbol", "month", "n", "first_ts", F.when(F.col("nth") > 1, F.col("close")).alias("close"), *chosen.values())
    peak = F.col("peak_before")
    from_before = F.when(peak.isNotNull(), F.struct((F.col("low.price") / peak - 1.0).alias("fall"), F.col("low.obs_ts").alias("obs_ts"), peak.alias("peak")))
    months = months.withColumn("peak_before", F.max("top").over(before)).withColumn("month_peak", F.max("close").over(until))
    found = (
        months.groupBy("symbol")
        .agg(
            F.sum("n").alias("n_obs"),
            F.min("first_ts").alias("first_ts"),
            F.min(F.least("worst", from_before)).alias("worst"),
            F.min(F.col("close") / F.col("month_peak") - 1.0).alias("month_end_drawdown"),
        )
        .where("n_obs > 1")
    )
    at, fell = F.col("obs_ts"), F.col("worst.fall") < 0
    trough, top = F.col("worst.obs_ts"), F.col("worst.peak")
    # One small row for each symbol beside its observations, which are counted where they lie.
    return (
        observations.join(found, "symbol")
        .groupBy("symbol", "n_obs", "worst", "month_end_drawdown")
        .agg(
            F.max(F.when(fell & (at > F.col("first_ts")) & (at < trough) & (F.col("price") == top), at)).alias("peak_ts"),
            F.min(F.when(fell & (at > trough) & (F.col("price") >= top), at)).alias("recovered_ts"),
        )
        .select(
            "symbol", "n_obs", F.col("worst.fall").alias("max_drawdown"), "peak_ts", F.when(fell, trough).alias("trough_ts"), "recovered_ts", "month_end_drawdown"
        )
    )
