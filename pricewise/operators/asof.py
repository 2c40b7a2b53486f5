"""Series observed at different times: each time gets the latest value at or before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_values(times: DataFrame, series: DataFrame) -> DataFrame:
    """``ts, value, value_ts`` for every distinct ``ts`` of ``times`` that has a value at or before it.

    ``series`` has one ``value`` for each ``ts``.  Both are merged in time order
    and the last value is carried forward, day by day in parallel; a day's first
    rows take the last value of the days before.
    """
    seen = F.struct("ts", "value")
    merged = times.select("ts", F.lit(True).alias("asked")).distinct().unionByName(series.select("ts", seen.alias("seen")), allowMissingColumns=True)
    merged = merged.withColumn("day", F.col("ts").cast("date"))
    # One row for each day in all, so a single ordered window may hold them.
    days = merged.groupBy("day").agg(F.max("seen").alias("last"))
    earlier = F.max("last").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    until = Window.partitionBy("day").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    carried = merged.withColumn("latest", F.max("seen").over(until)).where("asked").join(days.select("day", earlier.alias("earlier")), "day")
    found = carried.select("ts", F.coalesce("latest", "earlier").alias("seen")).where("seen is not null")
    return found.select("ts", F.col("seen.value").alias("value"), F.col("seen.ts").alias("value_ts"))


def beta_to(closes: DataFrame, levels: DataFrame, key: str = "symbol") -> DataFrame:
    """How each series of ``closes`` (``key, ts, price``) moves with the ``levels`` beside them (see ``latest_values``).

    ``n`` counts pairs of returns, from one close with a level to the next;
    ``beta`` and ``correlation`` are null where either side never moves apart
    from its mean, and ``max_age_seconds`` is the age of the oldest level used.
    """
    beside = closes.join(levels, "ts").withColumn("age", F.timestamp_diff("SECOND", F.col("value_ts"), F.col("ts")))
    order = Window.partitionBy(key).orderBy("ts")
    own, other = F.col("price") / F.lag("price").over(order) - 1.0, F.col("value") / F.lag("value").over(order) - 1.0
    pairs = beside.select(key, "age", own.alias("own"), other.alias("other"))
    varied = F.min("other") < F.max("other")
    return (
        pairs.groupBy(key)
        .agg(
            F.count("own").alias("n"),
            F.when(varied, F.covar_samp("own", "other") / F.var_samp("other")).alias("beta"),
            F.when(varied & (F.min("own") < F.max("own")), F.corr("own", "other")).alias("correlation"),
            F.max("age").cast("long").alias("max_age_seconds"),
        )
        .where("n > 0")
    )
