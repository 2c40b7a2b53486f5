"""Bars: one price per series and period.

Bars come either from observations (the last valid price of each calendar
month or day) or from files that already hold one price per labelled month or
year.  Observations are reduced with partial aggregates, so the shuffle carries
one partial row per map task and bucket however hot a symbol is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.text import month_from_label


def month_start(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(c.cast("date"), "month")


def last_price_bars(
    clean: DataFrame,
    keys: list[str],
    bucket: Column,
    bucket_name: str = "period",
    ts: str = "obs_ts",
    price: str = "price",
    tiebreak: str | None = None,
) -> DataFrame:
    """Per key and bucket, the price at the latest observation time, plus that time and the count.

    Rows with a NULL price must be filtered first (a NULL price would otherwise
    be taken as the close).  When several rows share the latest time,
    ``tiebreak`` decides (largest wins); without it ``(keys, ts)`` must be unique.
    """
    order = F.struct(F.col(ts), F.col(tiebreak)) if tiebreak else F.col(ts)
    return clean.groupBy(*keys, bucket.alias(bucket_name)).agg(
        F.max_by(F.col(price), order).alias(price),
        F.max(ts).alias(f"last_{ts}"),
        F.count(F.lit(1)).alias("n_obs"),
    )


def month_end_bars(clean: DataFrame) -> DataFrame:
    """Month-end bars of clean observations: ``symbol, period, price, last_obs_ts, n_obs``."""
    return last_price_bars(clean, ["symbol"], month_start("obs_ts"))


def daily_closes(clean: DataFrame) -> DataFrame:
    """Last valid price of each symbol and calendar day: ``symbol, day, close, n_obs``."""
    return (
        last_price_bars(clean, ["symbol"], F.col("obs_ts").cast("date"), bucket_name="day")
        .select("symbol", "day", F.col("price").alias("close"), "n_obs")
    )


def labelled_bars(prices: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Bars from ``yyyy-MM`` labelled prices: ``keys, period, price``.

    Invalid labels and missing prices are dropped; repeated rows count once.
    The de-duplication is a partial aggregate, so copies of a row collapse in
    the map task that read them and only one row per series and month per
    task is shuffled, however many copies a group holds.  Per-series windows
    after it then shuffle the de-duplicated bars once more, by series.
    """
    keys = keys or ["series_code"]
    rows = prices.select(*keys, month_from_label("period_label").alias("period"), F.col("price")).where(
        F.col("period").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price")
    )
    return rows.groupBy(*keys, "period").agg(F.max("price").alias("price"))


def annual_bars(prices: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Year-end bars from ``yyyy-MM`` labelled prices: ``keys, year, period, price``."""
    keys = keys or ["series_code"]
    bars = labelled_bars(prices, keys)
    return bars.select(*keys, F.year("period").alias("year"), "period", "price")


def bar_gaps(bars: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Runs of calendar months missing between a series' first and last bar.

    Row-based lags silently span such gaps; this reports each run once with its
    first missing month and its length.
    """
    keys = keys or ["series_code"]
    w = Window.partitionBy(*keys).orderBy("period")
    prev = F.lag("period").over(w)
    return (
        bars.select(*keys, "period", prev.alias("_prev"))
        .where(F.col("_prev").isNotNull())
        .withColumn("_months", F.months_between("period", "_prev").cast("int") - F.lit(1))
        .where(F.col("_months") > 0)
        .select(*keys, F.add_months("_prev", 1).alias("gap_start"), F.col("_months").alias("gap_months"))
    )
