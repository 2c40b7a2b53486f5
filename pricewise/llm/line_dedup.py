"""Removal of lines that many documents share, such as menus, notices and licence texts.

Lines are exploded and normalised, documents are counted per line hash, and the
lines over the threshold are dropped by their position in each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.text import ascii_lower, carried, others, quoted
from pricewise.sources.workspace import fresh_dir, write_table

WHITE_SPACE = " \t\n\x0b\f\r"


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = 2, min_chars: int = 10
) -> DataFrame:
    """``docs`` with shared lines removed, plus ``n_lines`` (before) and ``n_dropped``.

    Lines are equal if they match after stripping white space at both ends and
    lower-casing A-Z.  A line of at least ``min_chars`` characters found in at
    least ``min_documents`` documents stays only in the smallest id holding it,
    with all its repeats there.  Existing columns called ``n_lines`` or
    ``n_dropped`` are replaced.

    A null text stays null and counts as one empty line.  Rows without an id
    keep all lines and are not counted.  Rows repeating an id should be copies;
    each gets the same result.
    """
    text, doc = quoted(text_col), quoted(id_col)
    keys = F.transform(F.split(ascii_lower(text), "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    # Two hashes with different seeds: one would collide by chance among the lines of a large corpus.
    lines = (
        docs.where(doc.isNotNull())
        .select(doc.alias("doc"), F.posexplode(keys).alias("position", "key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc", "position", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), F.col("key")).alias("check"))
    )
    # Counting after the first aggregate keeps a line that is everywhere from meeting in one task.
    shared = (
        lines.select("hash", "check", "doc")
        .distinct()
        .groupBy("hash", "check")
        .agg(F.count(F.lit(1)).alias("documents"), F.min("doc").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("hash", "check", "keeper")
    )
    # From a table of its own, the join can split a line that is everywhere between tasks.
    shared = write_table(shared, fresh_dir(docs.sparkSession, "shared-lines"))
    dropped = (
        lines.join(shared, ["hash", "check"])
        .where(F.col("doc") != F.col("keeper"))
        .groupBy("doc")
        .agg(F.collect_set("position").alias("dropped"))
    )

    own = (text_col, "n_lines", "n_dropped")
    split = docs.select(doc.alias("id"), carried(docs, *own).alias("row"), F.split(text, "\n").alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    rebuilt = F.transform(kept, lambda position: F.get(F.col("lines"), position))
    columns = {name: F.col("row").getField(name) for name in others(docs, *own)}
    columns[text_col] = F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(rebuilt), "\n")
    return split.join(dropped, split["id"] == dropped["doc"], "left").select(
        *[columns[name].alias(name) for name in docs.columns if name in columns],
        F.when(F.col("lines").isNull(), 1).otherwise(F.size("lines")).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
