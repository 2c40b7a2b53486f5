"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.sources.workspace import fresh_dir, write_table


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b"), F.col("a")))


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them.

    With ``larger_only`` a node passes on its larger neighbours; without, the
    smaller ones and itself.  Alternating the two turns any component into a
    star around its smallest node in a number of rounds that grows with the
    logarithm of its size.
    """
    near = _both_ways(links) if larger_only else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
    moved = near.join(least, "a")
    moved = moved.where(F.col("b") > F.col("a")) if larger_only else moved.union(least.select("a", "a", "least"))
    return (
        moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable from each node that has a link to another.

    ``links`` has columns ``a`` and ``b``, in any order and with repeats.  Every
    round is written to shared storage, so lost executors never restart it.
    """
    spark = links.sparkSession
    edges = write_table(links.where("a <> b").select("a", "b").distinct(), fresh_dir(spark, "links"))
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        edges = write_table(_to_smallest(_to_smallest(edges, True), False), fresh_dir(spark, "links"))
