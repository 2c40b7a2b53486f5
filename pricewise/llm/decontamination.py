"""Removal of benchmark passages from training documents.

The word windows of all benchmark items form a hash set that is broadcast and
probed with every window of every document.  The set holds the words
themselves, so a hit is verified by comparing them, not by a hash alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.text import carried, others, quoted, spaced_words
from pricewise.sources.workspace import fresh_dir, write_table

#: Window rows that are broadcast at most; more are joined by a shuffle.
MAX_BROADCAST_WINDOWS = 500_000

#: Documents are scanned in stretches of so many words, which bounds the memory of a very long one.
STRETCH = 4096


def _n_words(spaced: str) -> Column:
    return F.char_length(spaced) - F.char_length(F.replace(F.col(spaced), F.lit(" "), F.lit("")))


def _windows(spaced: str, size: int) -> Column:
    """The text of ``size`` words from every word on, as far as so many follow."""
    return F.regexp_extract_all(F.col(spaced), F.lit(rf"(?=((?:[^ ]++ ){{{size}}}))[^ ]++ "), F.lit(1))


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, window_words: int) -> DataFrame:
    """``window, size, items``: every distinct window and the items (as text) that hold it.

    An item with fewer words than ``window_words`` is one window; one without
    words, or without an id, has none.
    """
    items = benchmark.where(quoted(id_col).isNotNull()).select(quoted(id_col).cast("string").alias("item"), spaced_words(quoted(text_col)).alias("words"))
    items = items.withColumn("size", _n_words("words"))
    long = items.where(F.col("size") >= window_words).select("item", F.lit(window_words).alias("size"), F.explode(_windows("words", window_words)).alias("window"))
    short = items.where(F.col("size").between(1, window_words - 1)).select("item", "size", F.col("words").alias("window"))
    return long.union(short).groupBy("window", "size").agg(F.collect_set("item").alias("items"))


def _covered(spans: Column) -> Column:
    """Positions covered by sorted ``(at, size)`` spans that may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))

    def add(seen: Column, span: Column) -> Column:
        end = span["at"] + span["size"]
        fresh = end - F.greatest(span["at"], seen["end"])
        return F.struct((seen["n"] + F.greatest(fresh, F.lit(0))).alias("n"), F.greatest(seen["end"], end).alias("end"))

    return F.aggregate(spans, start, add, lambda seen: seen["n"])


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 10,
) -> DataFrame:
    """``id, n_hit, items, spans`` of every document that holds a benchmark window.

    ``n_hit`` counts the words inside any found window, ``items`` lists the ids
    of the items found, sorted as text, and ``spans`` has the found windows as
    first word and size.
    """
    spark = docs.sparkSession
    windows = write_table(benchmark_windows(benchmark, item_id_col, item_text_col, window_words), fresh_dir(spark, "benchmark-windows"))
    found = windows.groupBy("size").agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("items")).alias("members")).collect()
    sizes = sorted(r["size"] for r in found) or [window_words]  # at most window_words of them
    if sum(r["members"] for r in found) <= MAX_BROADCAST_WINDOWS:
        windows = F.broadcast(windows)

    # Each stretch is followed by the words that its last windows take from the next one.
    follow = STRETCH + max(sizes) - 1
    stretch = F.regexp_extract_all(F.col("words"), F.lit(rf"(?=((?:[^ ]++ ){{1,{follow}}}+))(?:[^ ]++ ){{1,{STRETCH}}}+"), F.lit(1))
    words = docs.where(quoted(id_col).isNotNull()).select(quoted(id_col).alias("id"), spaced_words(quoted(text_col)).alias("words"))
    stretches = words.select("id", F.posexplode(stretch).alias("nth", "stretch"))
    probed = [stretches.select("id", "nth", F.lit(n).alias("size"), F.posexplode(_windows("stretch", n)).alias("at", "window")) for n in sizes]
    hits = reduce(DataFrame.union, probed).join(windows, ["window", "size"]).withColumn("at", F.col("nth") * STRETCH + F.col("at"))
    return hits.groupBy("id").agg(
        F.array_sort(F.collect_set(F.struct("at", "size"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    ).select("id", _covered(F.col("spans")).alias("n_hit"), "items", "spans")


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` plus ``n_words``, ``n_hit``, ``items`` and ``contaminated``, replacing columns of those names.

    A null text has no words.  Rows without an id are never marked.  Repeated
    rows get the same marks.  ``options`` are those of ``benchmark_hits``.
    """
    own = ("n_words", "n_hit", "items", "contaminated")
    base = docs.select(quoted(id_col).alias("key"), carried(docs, *own).alias("row"), spaced_words(quoted(text_col)).alias("words"))
    base = base.select("key", "row", F.coalesce(_n_words("words"), F.lit(0)).cast("long").alias("n_words"))
    hits = benchmark_hits(docs, benchmark, id_col, text_col, **options).drop("spans")
    return base.join(hits, base["key"] == hits["id"], "left").select(
        *[F.col("row").getField(name).alias(name) for name in others(docs, *own)],
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without those that hold a benchmark window."""
    hits = benchmark_hits(docs, benchmark, id_col, text_col, **options).select(F.col("id").alias(id_col))
    return docs.join(hits, docs[id_col] == hits[id_col], "left_anti")
