"""Comparisons between the members of a panel: past winners and losers, listed and delisted members."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.arithmetic import all_present, compound


def survivorship_bias(returns: DataFrame, listed: DataFrame) -> DataFrame:
    """Per panel and year, the equal-weight return of all members and of those still listed.

    ``returns`` has ``panel_code, period, member, ret``, ``listed`` the
    ``panel_code, member`` of today's list, where repeats count once.  A year
    with a month in which an index has no return has none either.
    """
    keys, year = ["panel_code"], F.year("period").alias("year")
    today = listed.select(*keys, "member").distinct().withColumn("_listed", F.lit(True))
    marked = returns.join(today, [*keys, "member"], "left").withColumn("_ret", F.when(F.col("_listed"), F.col("ret")))
    index = marked.groupBy(*keys, "period").agg(F.avg("ret").alias("all"), F.avg("_ret").alias("listed"))
    yearly = index.groupBy(*keys, year).agg(
        *[F.when(all_present(c), compound(c)).alias(f"return_{c}") for c in ("all", "listed")]
    )
    members = (
        marked.groupBy(*keys, year, "member")
        .agg(F.count("ret").alias("all"), F.count("_ret").alias("listed"))
        .groupBy(*keys, "year")
        .agg(F.count_if(F.col("all") > 0).alias("n_all"), F.count_if(F.col("listed") > 0).alias("n_listed"))
    )
    return yearly.join(members, [*keys, "year"]).select(
        *keys, "year", "n_all", "n_listed", "return_all", "return_listed",
        (F.col("return_listed") - F.col("return_all")).alias("bias"),
    )


def numbered_months(returns: DataFrame) -> DataFrame:
    """The months of every panel, numbered in order: ``panel_code, period, nth``."""
    order = Window.partitionBy("panel_code").orderBy("period")
    return returns.select("panel_code", "period").distinct().withColumn("nth", F.row_number().over(order))


def ranked_members(returns: DataFrame, months: int = 12, share: int = 10) -> DataFrame:
    """Members ranked each month by their compounded return over the panel's ``months`` months before.

    Only members with a usable return in all of those months take part.
    ``winner`` marks the first of ``share`` equal parts, rounded up, and
    ``loser`` the last; in a small panel a member can be both.  A member without a
    return in the month itself is ranked with a NULL ``ret``.
    """
    keys = ["panel_code"]
    calendar = numbered_months(returns)
    usable = returns.where(F.col("ret").isNotNull()).join(calendar, [*keys, "period"]).select(*keys, "member", "nth", "ret")
    past = Window.partitionBy(*keys, "member").orderBy("nth").rangeBetween(1 - months, 0)
    scored = usable.select(
        *keys, "member", (F.col("nth") + 1).alias("nth"), (F.product(1 + F.col("ret")).over(past) - 1).alias("score"), F.count("ret").over(past).alias("_n")
    ).where(F.col("_n") == months)
    month = Window.partitionBy(*keys, "nth")
    part = F.ceil(F.col("n_ranked") / share)
    return (
        scored.withColumn("rank", F.row_number().over(month.orderBy(F.desc("score"), "member")))
        .withColumn("n_ranked", F.count(F.lit(1)).over(month))
        .withColumns({"winner": F.col("rank") <= part, "loser": F.col("rank") > F.col("n_ranked") - part})
        .join(calendar, [*keys, "nth"])
        .join(usable, [*keys, "member", "nth"], "left")
        .select(*keys, "period", "member", "score", "rank", "n_ranked", "winner", "loser", "ret")
    )


def winner_loser_returns(ranked: DataFrame, index: DataFrame) -> DataFrame:
    """Per panel and month of ``index``, the mean return of winners and of losers beside the index's own.

    Months with fewer than two ranked members have neither.
    """
    keys = ["panel_code", "period"]
    enough = F.count(F.lit(1)) >= 2
    monthly = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_ranked"),
        *[F.when(enough, F.avg(F.when(F.col(c), F.col("ret")))).alias(f"{c}_ret") for c in ("winner", "loser")],
    )
    return index.select(*keys, F.col("ret").alias("index_ret")).join(monthly, keys, "left").select(
        *keys, F.coalesce("n_ranked", F.lit(0)).alias("n_ranked"), "winner_ret", "loser_ret",
        (F.col("winner_ret") - F.col("loser_ret")).alias("spread"), "index_ret",
    )
