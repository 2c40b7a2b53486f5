"""Momentum as it could be decided at the time, from the quotes that had arrived by then.

Late and restated quotes change past closes.  A month's close therefore has
versions, each with the month from whose start on it was known.  Almost all
months have one version, so a table of versions is hardly longer than one of
closes, and a decision needs no more than the latest closes known before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.arithmetic import long_or_flat, safe_div, weighted_return
from pricewise.functions.text import parsed_price
from pricewise.operators.bars import month_start
from pricewise.operators.momentum import FAR_LAG, NEAR_LAG


def close_versions(quotes: DataFrame) -> DataFrame:
    """``symbol, known_from, month, price``: each month's close and the first month start at which it had arrived.

    One partial aggregate over the feed: among the rows that arrived in the same
    month, the greatest ``(obs_ts, received_at, quote_id)`` wins, and a later
    arrival counts only if it beats those before it.
    """
    order = F.struct("obs_ts", "received_at", "quote_id", parsed_price("price_text").alias("price"))
    valid = F.when(order["price"].isNotNull(), order)
    known_from = F.add_months(month_start("received_at"), 1).alias("known_from")
    arrived = quotes.groupBy("symbol", month_start("obs_ts").alias("month"), known_from).agg(F.max(valid).alias("best")).where("best is not null")
    so_far = Window.partitionBy("symbol", "month").orderBy("known_from").rowsBetween(Window.unboundedPreceding, -1)
    before = F.max("best").over(so_far)
    news = arrived.withColumn("before", before).where(F.col("before").isNull() | (F.col("best") > F.col("before")))
    return news.select("symbol", "known_from", "month", F.col("best.price").alias("price"))


def _signal(closes: Column, near: int, far: int) -> Column:
    """Ratio of two past returns from the last ``far + 1`` closes, oldest first; null with fewer."""
    ret = lambda lag: safe_div(F.get(closes, F.lit(far + 1 - lag))["price"], F.get(closes, F.lit(far - lag))["price"]) - 1.0
    return F.when(F.size(closes) == far + 1, safe_div(ret(near), ret(far)) - 1.0)


def known_signals(versions: DataFrame, near: int = NEAR_LAG, far: int = FAR_LAG) -> DataFrame:
    """``symbol, known_from, signal_known``: the return-ratio signal after each month start that brought news.

    A symbol's versions are read in order of arrival.  Only the last ``far + 1``
    closes are kept on the way: once that many later months are known, an older
    one can't matter again.
    """
    news = F.struct("known_from", "month", "price")
    listed = versions.groupBy("symbol").agg(F.array_sort(F.collect_list(news)).alias("news"))
    close = "struct<month: date, price: double>"
    start = F.struct(
        F.array().cast(f"array<{close}>").alias("closes"), F.array().cast("array<struct<known_from: date, signal_known: double>>").alias("signals")
    )

    def read(state: Column, new: Column) -> Column:
        others = F.filter(state["closes"], lambda c: c["month"] != new["month"])
        closes = F.array_sort(F.array_append(others, F.struct(new["month"].alias("month"), new["price"].alias("price"))))
        kept = F.when(F.size(closes) > far + 1, F.slice(closes, -(far + 1), far + 1)).otherwise(closes)
        return F.struct(kept.alias("closes"), F.array_append(state["signals"], _after(kept, new)).alias("signals"))

    def _after(kept: Column, new: Column) -> Column:
        return F.struct(new["known_from"].alias("known_from"), _signal(kept, near, far).alias("signal_known"))

    signals = listed.select("symbol", F.posexplode(F.aggregate("news", start, read, lambda state: state["signals"])).alias("nth", "s"))
    # Of several news at one month start, the signal after the last one counts.
    return signals.groupBy("symbol", "s.known_from").agg(F.max_by("s.signal_known", "nth").alias("signal_known"))


def point_in_time_positions(positions: DataFrame, signals: DataFrame) -> DataFrame:
    """Final positions (``symbol, period, ret, weight``) beside those that were possible at the time.

    Each period takes the signal of the latest month start with news at or before it.
    """
    news = signals.select("symbol", F.col("known_from").alias("period"), F.struct("signal_known").alias("known"))
    rows = positions.select("symbol", "period", "ret", F.col("weight").alias("weight_final"))
    both = rows.unionByName(news, allowMissingColumns=True)
    until = Window.partitionBy("symbol").orderBy("period").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = both.withColumn("known", F.last("known", ignorenulls=True).over(until)).where("weight_final is not null")
    decided = known.select("symbol", "period", "ret", F.col("known.signal_known").alias("signal_known"), "weight_final")
    weighted = decided.withColumn("weight_known", long_or_flat("signal_known"))
    return weighted.select(
        "symbol",
        "period",
        "ret",
        "signal_known",
        "weight_known",
        "weight_final",
        weighted_return("weight_known", "ret").alias("strategy_ret_known"),
        weighted_return("weight_final", "ret").alias("strategy_ret_final"),
    )
