"""Top-k reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered from 1 in ``rank``.

    A ``row_number() <= k`` filter is planned with a group limit on both sides of
    the shuffle, so each map task forwards at most ``k`` rows per group even when
    one group is very large.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_overall(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of the whole table in ``order``, numbered from 1 in ``rank``.

    ``orderBy().limit()`` keeps a bounded top-k per partition before the final
    merge; the numbering then runs over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
