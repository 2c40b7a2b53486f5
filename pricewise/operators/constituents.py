"""Constituent lists of equal-weight panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions.text import canonical_sector, strip_spaces


def tidy_constituents(constituents: DataFrame) -> DataFrame:
    """Names without surrounding white space, sectors mapped onto the eleven canonical names."""
    return constituents.select(
        "listing_id",
        "panel_code",
        "ordinal",
        strip_spaces("name").alias("name"),
        "ticker",
        canonical_sector("sector").alias("sector"),
    )


def sector_counts(tidy: DataFrame) -> DataFrame:
    """Listed constituents per panel and canonical sector (NULL sector is its own group)."""
    return tidy.groupBy("panel_code", "sector").agg(F.count_distinct("listing_id").alias("n_listed"))


def reconcile(tidy: DataFrame, usable_returns: DataFrame) -> DataFrame:
    """Tickers listed without usable returns, and members with a current return that are not listed.

    ``usable_returns`` holds ``panel_code, period, member, ret`` with NULL for
    missing returns.  Both checks are anti-joins on ``(panel_code, ticker)``.
    """
    usable = usable_returns.where(F.col("ret").isNotNull())
    with_returns = usable.groupBy("panel_code", "member").agg(F.max("period").alias("last_period"))
    listed = tidy.select("panel_code", "ticker").distinct()

    listed_no_returns = listed.join(
        with_returns.withColumnRenamed("member", "ticker"), ["panel_code", "ticker"], "left_anti"
    ).select("panel_code", "ticker", F.lit("listed_no_returns").alias("status"), F.lit(None).cast("date").alias("last_period"))

    latest = usable_returns.groupBy("panel_code").agg(F.max("period").alias("_latest"))
    current = (
        usable.join(latest, "panel_code")
        .where(F.col("period") == F.col("_latest"))
        .select("panel_code", F.col("member").alias("ticker"))
        .distinct()
    )
    returns_not_listed = (
        current.join(listed, ["panel_code", "ticker"], "left_anti")
        .join(with_returns.withColumnRenamed("member", "ticker"), ["panel_code", "ticker"])
        .select("panel_code", "ticker", F.lit("returns_not_listed").alias("status"), "last_period")
    )
    return listed_no_returns.unionByName(returns_not_listed)
