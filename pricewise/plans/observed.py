"""Jobs that look at quotes as they were observed and received, not only at month-end bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import asof, observed_falls, outliers, point_in_time
from pricewise.operators.bars import month_end_bars
from pricewise.operators.quotes import clean_observations, last_clean_prices
from pricewise.plans.quotes import HOT_INDEX, quote_positions
from pricewise.sources.tables import read_quotes
from pricewise.sources.workspace import fresh_dir, write_table


def point_in_time_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return-ratio momentum decided with the quotes that had arrived by then, beside the final version.

    The difference is the look-ahead that late and restated quotes bring into a backtest.
    """
    signals = point_in_time.known_signals(point_in_time.close_versions(read_quotes(spark, base_dir)))
    return point_in_time.point_in_time_positions(quote_positions(spark, base_dir), signals)


def quote_index_beta(spark: SparkSession, base_dir: str, index: str = HOT_INDEX) -> DataFrame:
    """Beta and correlation of each symbol's daily closes with the index level last seen at each close."""
    quotes = read_quotes(spark, base_dir)
    closes = last_clean_prices(quotes.where(F.col("symbol") != index), F.col("obs_ts").cast("date"), "day")
    closes = write_table(closes.select("symbol", F.col("last_obs_ts").alias("ts"), "price"), fresh_dir(spark, "daily-closes"))
    levels = clean_observations(quotes.where(F.col("symbol") == index)).select(F.col("obs_ts").alias("ts"), F.col("price").alias("value"))
    return asof.beta_to(closes, asof.latest_values(closes, levels))


def observed_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worst fall of each symbol over all its observations, with its times, beside the one that month ends show."""
    clean = clean_observations(read_quotes(spark, base_dir)).select("symbol", "obs_ts", "price")
    return observed_falls.worst_falls(write_table(clean, fresh_dir(spark, "observations")))


def suspect_quotes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean prices far out of line with those around them, and whether each would set a month-end bar.

    Writes the month-end bars made without them to ``bars``.
    """
    out_dir = out_dir or fresh_dir(spark, "suspect-quotes")
    clean = write_table(clean_observations(read_quotes(spark, base_dir)).select("symbol", "obs_ts", "price"), f"{out_dir}/observations")
    judged = write_table(outliers.with_expected(clean).withColumn("suspect", outliers.is_suspect()), f"{out_dir}/judged")
    write_table(month_end_bars(judged.where("not suspect")), f"{out_dir}/bars")
    reason = F.when(F.col("price") > F.col("expected"), "high").otherwise("low")
    return judged.where("suspect").select("symbol", "obs_ts", "price", "expected", reason.alias("reason"), F.col("ends_month").alias("sets_bar"))
