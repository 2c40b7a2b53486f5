"""Month-end bars published once, when their month is over.

The other stream tables follow every late quote.  Here a bar never changes:
Spark's own streaming state gathers a month's quotes, and a watermark releases
the bar as soon as any quote has been received after the month's end.  What
arrives later goes to a table of its own.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewise.functions.text import parsed_price
from pricewise.operators.bars import month_start
from pricewise.sources.tables import QUOTES_SCHEMA

BARS = "symbol string, closes timestamp, price double, n_obs long"


def _month_end(ts: str) -> Column:
    """The first instant after the month of a time."""
    return F.add_months(month_start(ts), 1).cast("timestamp")


def publish_closed_months(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the checkpointed streams that write ``bars`` and ``late_quotes`` under ``out_dir``.

    Batches must follow the order in which quotes were received.  Both tables are
    Spark file sinks, which write each batch once, also after a stop.
    """
    # A quote received in its own month closes that month with it; a late one still moves the clock on.
    timed = stream.withColumn("closes", _month_end("received_at")).withWatermark("closes", "1 millisecond")
    on_time = _month_end("obs_ts") == F.col("closes")
    price = parsed_price("price_text")
    version = F.when(price.isNotNull() & on_time, F.struct("obs_ts", "received_at", "quote_id", price.alias("price")))
    bars = (
        timed.groupBy("symbol", "closes", on_time.alias("on_time"))
        .agg(F.max(version).alias("last"), F.size(F.collect_set(version["obs_ts"])).cast("long").alias("n_obs"))
        .where("on_time")
        .select("symbol", "closes", F.col("last.price").alias("price"), "n_obs")
    )
    late = stream.where(month_start("received_at") > month_start("obs_ts"))
    started = []
    for name, rows in (("bars", bars), ("late_quotes", late)):
        writer = rows.writeStream.format("parquet").outputMode("append").option("path", posixpath.join(out_dir, name))
        writer = writer.option("checkpointLocation", posixpath.join(checkpoint_dir, name))
        started.append((writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start())
    return started


def closed_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    """``symbol, period, price, n_obs, n_late`` of every closed month with a quote, on time or late."""
    bars = spark.read.schema(BARS).parquet(posixpath.join(out_dir, "bars"))
    bars = bars.select("symbol", F.add_months(F.col("closes").cast("date"), -1).alias("period"), "price", "n_obs")
    late = spark.read.schema(QUOTES_SCHEMA).parquet(posixpath.join(out_dir, "late_quotes"))
    counts = late.select("symbol", month_start("obs_ts").alias("period"), "quote_id").distinct().groupBy("symbol", "period").agg(F.count("quote_id").alias("n_late"))
    return bars.join(counts, ["symbol", "period"], "full").select(
        "symbol", "period", "price", F.coalesce("n_obs", F.lit(0)).alias("n_obs"), F.coalesce("n_late", F.lit(0)).alias("n_late")
    )
