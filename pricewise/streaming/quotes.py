"""Quote feed as a stream: clean observations, month-end bars and what derives from them, kept current.

Every micro-batch (``foreachBatch``, with a checkpointed stream) is merged into
partitioned tables under ``out_dir``:

========== ======================= ===========================================
table      partitioned by          content of a touched partition
========== ======================= ===========================================
quarantine month, symbol bucket    rejected rows, one per ``quote_id``
observations month, symbol bucket  latest valid version per ``(symbol, obs_ts)``
bars       year, symbol bucket     month-end bars, those of touched months recomputed
latest     symbol bucket           latest clean price per symbol
returns    symbol bucket           monthly returns of the bucket's symbols
alerts     symbol bucket           momentum entries and exits of those symbols
========== ======================= ===========================================

There is no lateness cut-off: a row months late reopens its month, but only the
``(month, bucket)`` partitions of the symbols it belongs to are rewritten, and
the bars of that year and bucket.  The observation merge is a ``max_by`` reduction, so arrival order, batch sizes and
replays do not change the result; every other table is recomputed for the
touched partitions from the one above it.  After the whole feed has been read,
each table equals the batch job over the same rows.
"""

from __future__ import annotations

import posixpath
from collections import Counter
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.functions.text import price_reason
from pricewise.operators import bars as bar_ops
from pricewise.operators import quotes as quote_ops
from pricewise.operators.momentum import momentum_positions, position_changes
from pricewise.operators.returns import simple_returns
from pricewise.sources.tables import QUOTES_SCHEMA
from pricewise.sources.workspace import ROWS_PER_FILE
from pricewise.streaming.partitions import read_partitions, replace_partitions, table_exists

# Symbol hash buckets of the bars and the per-symbol tables (latest, returns, alerts):
# the unit they are read and rewritten in.
SYMBOL_BUCKETS = 16
# Symbol hash buckets within each month of the observation and quarantine
# tables: the unit a late row rewrites.  One keeps a folder per month; feeds with
# many symbols raise it so that a late row rewrites only a slice of its month.
MONTH_BUCKETS = 1
ALL_TABLES = ("quarantine", "observations", "bars", "latest", "returns", "alerts")

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("obs_ts", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quote_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("obs_ts", T.TimestampNTZType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)
BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("last_obs_ts", T.TimestampNTZType()),
        T.StructField("n_obs", T.LongType()),
        T.StructField("period", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)
MONTH_PARTS = ["month", "bucket"]
YEAR_PARTS = ["year", "bucket"]
BUCKET_PARTS = ["bucket"]


def symbol_bucket(symbol: str = "symbol", buckets: int = SYMBOL_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(symbol)), F.lit(buckets)).cast("int")


def quote_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw quotes arriving as Parquet files in ``landing_dir``, read with the quote schema."""
    reader = spark.readStream.schema(QUOTES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


class QuoteTables:
    """The tables a quote stream maintains under one folder, and how a batch is merged into them."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        tables=ALL_TABLES,
        buckets: int = SYMBOL_BUCKETS,
        month_buckets: int = MONTH_BUCKETS,
    ):
        self.spark = spark
        self.out_dir = out_dir
        self.buckets = buckets
        self.month_buckets = month_buckets
        wanted = set(tables)
        if wanted & {"latest", "returns", "alerts"}:
            wanted.add("bars")
        if "bars" in wanted:
            wanted.add("observations")
        self.tables = wanted

    def path(self, name: str) -> str:
        return posixpath.join(self.out_dir, name)

    # -- merge one batch -------------------------------------------------

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch of raw quotes into every maintained table; repeatable per ``batch_id``."""
        raw = batch.select(*QUOTES_SCHEMA.fieldNames()).withColumns(
            {"month": bar_ops.month_start("obs_ts"), "bucket": symbol_bucket(buckets=self.month_buckets)}
        )
        # The batch is read again for each table: that costs less than keeping a copy of a large one.
        places = {"month": F.col("month"), "bucket": F.col("bucket"), "of_bars": symbol_bucket(buckets=self.buckets)}
        counts = raw.groupBy(*[place.alias(name) for name, place in places.items()]).count().collect()
        if not counts:
            return
        rows: Counter[tuple] = Counter()
        for month, bucket, _, n in counts:
            rows[month, bucket] += n
        touched = list(rows)
        if "quarantine" in self.tables:
            self._merge_quarantine(raw, touched, batch_id)
        if "observations" in self.tables:
            self._merge_observations(raw, touched, ceil(max(rows.values()) / ROWS_PER_FILE), batch_id)
        if "bars" in self.tables:
            years = sorted({(month.year, of_bars) for month, _, of_bars, _ in counts})
            self._merge_bars(touched, years, batch_id)
            buckets = sorted({(bucket,) for _, bucket in years})
            for name in ("latest", "returns", "alerts"):
                if name in self.tables:
                    self._rebuild_bucketed(name, buckets, batch_id)

    def _merge_quarantine(self, raw: DataFrame, touched: list, batch_id: int) -> None:
        def build() -> DataFrame:
            rejected = raw.withColumn("reason", price_reason("price_text")).where(F.col("reason").isNotNull())
            existing = read_partitions(self.spark, self.path("quarantine"), QUARANTINE_SCHEMA, MONTH_PARTS, touched)
            both = existing.unionByName(rejected.select(*QUARANTINE_SCHEMA.fieldNames()))
            rest = [c for c in QUARANTINE_SCHEMA.fieldNames() if c != "quote_id"]
            return both.groupBy("quote_id").agg(F.max_by(F.struct(*rest), F.col("quote_id")).alias("_r")).select(
                "quote_id", *[F.col(f"_r.{c}").alias(c) for c in rest]
            )

        replace_partitions(self.spark, self.path("quarantine"), MONTH_PARTS, batch_id, build)

    def _merge_observations(self, raw: DataFrame, touched: list, files: int, batch_id: int) -> None:
        """Rows are dealt once, by the partition they are stored in (each in ``files`` parts), and merged there."""

        def build() -> DataFrame:
            fresh = quote_ops.valid_quotes(raw).withColumns(
                {"month": bar_ops.month_start("obs_ts"), "bucket": symbol_bucket(buckets=self.month_buckets)}
            )
            existing = read_partitions(self.spark, self.path("observations"), OBSERVATION_SCHEMA, MONTH_PARTS, touched)
            both = existing.unionByName(fresh.select(*OBSERVATION_SCHEMA.fieldNames()))
            part = F.pmod(F.xxhash64("symbol", "obs_ts"), F.lit(files))
            dealt = both.withColumn("_part", part).repartition(*MONTH_PARTS, "_part")
            merged = quote_ops.latest_version(dealt, ["symbol", "obs_ts", *MONTH_PARTS, "_part"])
            return merged.select(*OBSERVATION_SCHEMA.fieldNames())

        replace_partitions(self.spark, self.path("observations"), MONTH_PARTS, batch_id, build)

    def _bars_of(self, buckets: list) -> DataFrame:
        return read_partitions(self.spark, self.path("bars"), BAR_SCHEMA, BUCKET_PARTS, buckets)

    def _merge_bars(self, touched: list, years: list, batch_id: int) -> None:
        """Bars of the touched months, from observations, replace those that the touched years held."""

        def build() -> DataFrame:
            obs = read_partitions(self.spark, self.path("observations"), OBSERVATION_SCHEMA, MONTH_PARTS, touched)
            # One number for year and bucket, so that the symbol is hashed once for each row.
            place = F.year("obs_ts") * self.buckets + symbol_bucket(buckets=self.buckets)
            here = place.isin([year * self.buckets + bucket for year, bucket in years])
            fresh = bar_ops.month_end_bars(obs.where(here)).withColumns(
                {"year": F.year("period"), "bucket": symbol_bucket(buckets=self.buckets), "_fresh": F.lit(1)}
            )
            held = read_partitions(self.spark, self.path("bars"), BAR_SCHEMA, YEAR_PARTS, years)
            both = held.withColumn("_fresh", F.lit(0)).unionByName(fresh)
            rest = [c for c in BAR_SCHEMA.fieldNames() if c not in ("symbol", "period")]
            newest = both.groupBy("symbol", "period").agg(F.max_by(F.struct(*rest), "_fresh").alias("_b"))
            return newest.select("symbol", "period", "_b.*").select(*BAR_SCHEMA.fieldNames())

        replace_partitions(self.spark, self.path("bars"), YEAR_PARTS, batch_id, build)

    def _rebuild_bucketed(self, name: str, buckets: list, batch_id: int) -> None:
        def build() -> DataFrame:
            return derive(name, self._bars_of(buckets)).withColumn("bucket", symbol_bucket(buckets=self.buckets))

        replace_partitions(self.spark, self.path(name), BUCKET_PARTS, batch_id, build)

    # -- read the maintained tables --------------------------------------

    def schema(self, name: str) -> T.StructType:
        """The stored schema of one maintained table, partition column included."""
        stored = {"quarantine": QUARANTINE_SCHEMA, "observations": OBSERVATION_SCHEMA, "bars": BAR_SCHEMA}
        if name in stored:
            return stored[name]
        empty_bars = self.spark.createDataFrame([], BAR_SCHEMA)
        return derive(name, empty_bars).withColumn("bucket", symbol_bucket(buckets=self.buckets)).schema

    def read(self, name: str) -> DataFrame:
        """The current content of one maintained table, without its partition helper column."""
        columns = OUTPUT_COLUMNS[name]
        if not table_exists(self.spark, self.path(name)):
            raise FileNotFoundError(f"table {name} has not been written yet")
        return self.spark.read.schema(self.schema(name)).parquet(self.path(name)).select(*columns)


OUTPUT_COLUMNS = {
    "quarantine": quote_ops.QUARANTINE_COLUMNS,
    "observations": quote_ops.CLEAN_COLUMNS,
    "bars": ["symbol", "period", "price", "last_obs_ts", "n_obs"],
    "latest": ["symbol", "obs_ts", "price"],
    "returns": ["symbol", "period", "price", "ret"],
    "alerts": ["symbol", "period", "action", "signal"],
}


def derive(name: str, bars: DataFrame) -> DataFrame:
    """The per-symbol tables that follow from month-end bars."""
    if name == "latest":
        latest = F.max_by(F.struct(F.col("last_obs_ts").alias("obs_ts"), "price"), F.col("period"))
        return bars.groupBy("symbol").agg(latest.alias("_l")).select("symbol", "_l.obs_ts", "_l.price")
    returns = simple_returns(bars, ["symbol"])
    if name == "returns":
        return returns.select("symbol", "period", "price", "ret")
    if name == "alerts":
        changes = position_changes(momentum_positions(returns, ["symbol"], basis="return"), ["symbol"])
        return changes.where(F.col("action").isNotNull()).select("symbol", "period", "action", "signal")
    raise ValueError(f"unknown derived table {name}")


def upsert_month_end_bars(spark: SparkSession, batch: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """Merge one batch of raw quotes into the observation and month-end bar tables under ``out_dir``.

    Bars of the months the batch touches are inserted or replaced; applying the
    same ``batch_id`` again, for example after a failed run, leaves the tables
    as they were.  Returns the bar table.
    """
    tables = QuoteTables(spark, out_dir, ("observations", "bars"))
    tables.apply_batch(batch, batch_id)
    return tables.read("bars")


def run_quote_stream(
    spark: SparkSession,
    stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    tables=ALL_TABLES,
    available_now: bool = True,
):
    """Start the checkpointed stream that keeps the quote tables current; returns the started query.

    With ``available_now`` the query reads what has landed, in as many batches
    as the source allows, and stops; started again on the same checkpoint it
    resumes after the last committed batch.
    """
    sink = QuoteTables(spark, out_dir, tables)
    writer = stream.writeStream.foreachBatch(sink.apply_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
