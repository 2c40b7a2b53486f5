"""Cleaning of raw quote feeds.

A feed delivers each observation ``(symbol, obs_ts)`` one or more times: exact
re-deliveries share a ``quote_id``; restatements carry a new ``quote_id`` and a
later ``received_at``.  The clean observation of a key is its valid row with the
greatest ``(received_at, quote_id)``.  That choice is a ``max_by`` aggregate, so
it is order-free, idempotent and combines map-side before the shuffle: re-running
a batch, reading rows twice or in any order gives the same table, and a symbol
that holds a large share of the feed is still spread over many
``(symbol, obs_ts)`` keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions.arithmetic import safe_div
from pricewise.functions.text import parsed_price, price_reason

CLEAN_COLUMNS = ["symbol", "obs_ts", "price", "quote_id", "received_at", "source"]
QUARANTINE_COLUMNS = ["quote_id", "symbol", "obs_ts", "price_text", "received_at", "source", "reason"]


def with_price(quotes: DataFrame) -> DataFrame:
    """Add ``price`` (parsed, NULL when unusable) and ``reason`` (NULL when usable)."""
    return quotes.withColumns({"price": parsed_price("price_text"), "reason": price_reason("price_text")})


def valid_quotes(quotes: DataFrame) -> DataFrame:
    """Rows whose price text is a decimal number above zero, with the parsed ``price``."""
    carried = [c for c in ("quote_id", "symbol", "obs_ts", "received_at", "source") if c in quotes.columns]
    return quotes.select(*carried, parsed_price("price_text").alias("price")).where(F.col("price").isNotNull())


def latest_version(priced: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row with a price and the latest ``received_at``; ties go to the larger ``quote_id``.

    Rows without a price take no part: their ordering key is NULL, which
    ``max_by`` skips, and keys left without any priced row are dropped after
    the aggregate.
    """
    payload = [c for c in ["price", "quote_id", "received_at", "source"] if c in priced.columns]
    order = F.when(F.col("price").isNotNull(), F.struct("received_at", "quote_id"))
    winner = F.max_by(F.struct(*payload), order)
    return (
        priced.groupBy(*keys)
        .agg(winner.alias("_w"))
        .where(F.col("_w").isNotNull())
        .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload])
    )


def clean_observations(quotes: DataFrame) -> DataFrame:
    """One row per ``(symbol, obs_ts)`` with at least one valid price: the latest valid version.

    Invalid rows are skipped inside the aggregate, which combines map-side, so
    only keys with no valid row at all reach the shuffle as empty groups.
    """
    carried = [c for c in ("quote_id", "symbol", "obs_ts", "received_at", "source") if c in quotes.columns]
    priced = quotes.select(*carried, parsed_price("price_text").alias("price"))
    clean = latest_version(priced, ["symbol", "obs_ts"])
    return clean.select(*[c for c in CLEAN_COLUMNS if c in clean.columns])


def last_clean_prices(quotes: DataFrame, bucket: Column, bucket_name: str = "period") -> DataFrame:
    """Per symbol and time bucket, the clean price of the latest observation: ``symbol, bucket, price, last_obs_ts``.

    Equal to cleaning first and then taking the latest observation, but in one
    aggregate over the raw rows: among the valid rows of a bucket, the greatest
    ``(obs_ts, received_at, quote_id)`` is the latest observation in its
    latest version.  Each map task then sends at most one partial row per
    symbol and bucket, so the feed is never shuffled by observation.
    """
    return last_prices(quotes, bucket, bucket_name).where(F.col("price").isNotNull())


def last_prices(quotes: DataFrame, bucket: Column, bucket_name: str = "period") -> DataFrame:
    """``last_clean_prices`` with a row, without a price, also for buckets whose quotes are all invalid."""
    priced = quotes.select("symbol", "obs_ts", "received_at", "quote_id", parsed_price("price_text").alias("price"))
    order = F.when(F.col("price").isNotNull(), F.struct("obs_ts", "received_at", "quote_id"))
    return (
        priced.groupBy("symbol", bucket.alias(bucket_name))
        .agg(F.max_by(F.struct("price", "obs_ts"), order).alias("_c"))
        .select("symbol", bucket_name, F.col("_c.price").alias("price"), F.col("_c.obs_ts").alias("last_obs_ts"))
    )


def quarantine(quotes: DataFrame) -> DataFrame:
    """Every distinct rejected quote (one row per ``quote_id``) with the reason it was rejected."""
    rejected = quotes.withColumn("reason", price_reason("price_text")).where(F.col("reason").isNotNull())
    # Rows sharing a quote_id are exact copies, so any representative will do;
    # max_by on the id keeps the choice deterministic.
    rest = [c for c in QUARANTINE_COLUMNS if c != "quote_id"]
    return (
        rejected.groupBy("quote_id")
        .agg(F.max_by(F.struct(*rest), F.col("quote_id")).alias("_r"))
        .select("quote_id", *[F.col(f"_r.{c}").alias(c) for c in rest])
    )


def distinct_deliveries(quotes: DataFrame) -> DataFrame:
    """One row per ``quote_id``; re-deliveries are exact copies and count once."""
    rest = [c for c in quotes.columns if c != "quote_id"]
    return (
        quotes.groupBy("quote_id")
        .agg(F.max_by(F.struct(*rest), F.col("quote_id")).alias("_r"))
        .select("quote_id", *[F.col(f"_r.{c}").alias(c) for c in rest])
    )


def corrections_report(quotes: DataFrame) -> DataFrame:
    """Observations restated after first delivery, with the first and the final valid price."""
    priced = quotes.select("quote_id", "symbol", "obs_ts", "received_at", parsed_price("price_text").alias("price"))
    valid = F.col("price").isNotNull()
    # Invalid rows get NULL keys, which the aggregates skip (see clean_observations).
    first_key = F.when(valid, F.struct(F.col("received_at"), (-F.col("quote_id")).alias("neg_id")))
    last_key = F.when(valid, F.struct("received_at", "quote_id"))
    return (
        priced.groupBy("symbol", "obs_ts")
        .agg(
            F.count_distinct(F.when(valid, F.col("quote_id"))).alias("n_versions"),
            F.min_by("price", first_key).alias("first_price"),
            F.max_by("price", last_key).alias("final_price"),
        )
        .where(F.col("n_versions") >= 2)
        .withColumn("change", safe_div("final_price", "first_price") - F.lit(1.0))
    )


def lateness_profile(quotes: DataFrame) -> DataFrame:
    """Per symbol and month of observation: rows, rows received after the month closed, worst delay."""
    q = distinct_deliveries(quotes.select("quote_id", "symbol", "obs_ts", "received_at"))
    month = F.trunc(F.col("obs_ts").cast("date"), "month")
    next_month_start = F.add_months(month, 1).cast("timestamp_ntz")
    delay_us = F.timestamp_diff("MICROSECOND", F.col("obs_ts"), F.col("received_at"))
    return q.groupBy("symbol", month.alias("period")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("received_at") >= next_month_start).alias("n_after_month"),
        F.max(F.floor(delay_us / F.lit(1_000_000))).cast("bigint").alias("max_delay_seconds"),
    )


def source_quality(quotes: DataFrame) -> DataFrame:
    """Per source and year: share of unusable price texts and of superseded valid rows.

    A valid row is superseded when another valid row of the same observation wins.
    Each observation has exactly one winner, so the superseded count of a group is
    its valid rows minus the winners it supplied: two aggregates, no per-row join.
    """
    q = with_price(distinct_deliveries(quotes))
    year = F.year("obs_ts").alias("year")
    counts = q.groupBy("source", year).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("price").isNull()).alias("n_invalid"),
        F.count_if(F.col("price").isNotNull()).alias("_n_valid"),
    )
    winners = (
        latest_version(q.where(F.col("price").isNotNull()), ["symbol", "obs_ts"])
        .groupBy("source", F.year("obs_ts").alias("year"))
        .agg(F.count(F.lit(1)).alias("_n_won"))
    )
    return (
        counts.join(winners, ["source", "year"], "left")
        .select(
            "source",
            "year",
            "n_rows",
            "n_invalid",
            (F.col("n_invalid") / F.col("n_rows")).alias("invalid_share"),
            (F.col("_n_valid") - F.coalesce(F.col("_n_won"), F.lit(0))).alias("n_superseded"),
        )
    )
