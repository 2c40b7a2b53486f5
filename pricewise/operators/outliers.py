"""Prices far out of line with those observed just before and after."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.operators.bars import month_start

#: Observations on each side that a price is compared with, and observations of a symbol judged in one stretch.
NEIGHBOURS, STRETCH = 5, 20_000
#: Deviations beyond three standard deviations of normal noise count, if they are also at least about 5 %.
MAX_SPREADS, MIN_LOG_MOVE = 4.4478, 0.05


def _median(values: Column) -> Column:
    ordered, size = F.array_sort(values), F.size(values)
    middle = lambda at: F.get(ordered, F.floor(at).cast("int"))
    return (middle((size - 1) / 2) + middle(size / 2)) / 2.0


def with_expected(observations: DataFrame) -> DataFrame:
    """Adds ``expected``, the median price around each observation, ``spread`` and ``ends_month``.

    ``observations`` (``symbol, obs_ts, price``) are numbered by symbol: within
    each month, then by the months before.  Stretches of that order are judged
    apart, each with copies of the few rows beyond its ends, so a symbol with a
    large share of all rows is spread over many tasks.
    """
    in_month = Window.partitionBy("symbol", "month").orderBy("obs_ts")
    numbered = observations.withColumn("month", month_start("obs_ts")).withColumns(
        {"nth": F.row_number().over(in_month) - 1, "ends_month": F.lead("obs_ts").over(in_month).isNull()}
    )
    earlier = Window.partitionBy("symbol").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = observations.groupBy("symbol", month_start("obs_ts").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    offsets = months.select("symbol", "month", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    placed = numbered.join(offsets, ["symbol", "month"]).withColumn("nth", F.col("nth") + F.col("offset"))
    own = F.floor(F.col("nth") / STRETCH)
    reach = F.array_distinct(F.array(own, F.floor((F.col("nth") - NEIGHBOURS) / STRETCH), F.floor((F.col("nth") + NEIGHBOURS) / STRETCH)))
    near = Window.partitionBy("symbol", "stretch").orderBy("obs_ts").rowsBetween(-NEIGHBOURS, NEIGHBOURS)
    around = placed.withColumn("own", own).withColumn("stretch", F.explode(reach)).withColumn("around", F.collect_list("price").over(near))
    judged = around.where("stretch = own").withColumn("expected", _median(F.col("around")))
    distances = F.transform("around", lambda price: F.abs(price - F.col("expected")))
    return judged.withColumn("spread", _median(distances)).select(*observations.columns, "expected", "spread", "ends_month")


def is_suspect() -> Column:
    """Whether a price is many spreads away from what is expected, and clearly so in relative terms."""
    far = F.abs(F.col("price") - F.col("expected")) > MAX_SPREADS * F.col("spread")
    return far & (F.abs(F.ln(F.col("price") / F.col("expected"))) > MIN_LOG_MOVE)
