"""Labelled documents for training classifiers: all of them, or a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.text import quoted


def fold(id_col: str, folds: int) -> Column:
    """A document's fold from 0 on, by the CRC-32 of its id as text."""
    return F.crc32(quoted(id_col).cast("string").cast("binary")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", per_class: int = 3000, max_chars: int = 20_000
) -> list[tuple[str, int]]:
    """Up to ``per_class`` texts of each label 0 and 1, in a fixed order that does not depend on the label.

    Texts of more than ``max_chars`` characters, null ones and null labels are
    not sampled, and an id gives one text however often it is repeated, so what
    reaches the driver is bound by the two limits.
    """
    key, label = quoted(id_col), quoted(label_col).cast("int")
    order = F.xxhash64(key.cast("string"))
    known = labels.where(key.isNotNull()).select(key.alias("key"), label.alias("label"), order.alias("order")).distinct()
    short = docs.where(F.char_length(quoted(text_col)) <= max_chars)
    chosen = known.where("label = 0").orderBy("order").limit(per_class).union(known.where("label = 1").orderBy("order").limit(per_class))
    found = short.join(F.broadcast(chosen), key == F.col("key")).select("order", quoted(text_col).alias("text"), "label")
    single = found.groupBy("order").agg(F.min(F.struct("text", "label")).alias("row"))
    return [(r["row"]["text"], r["row"]["label"]) for r in sorted(single.collect(), key=lambda r: r["order"])]


def with_likely_ids(docs: DataFrame, key: Column, known: DataFrame, count: int) -> DataFrame:
    """The documents whose id may be one of the ``count`` keys of ``known``: all that are, and about one in nine others.

    Every key sets one bit of a small table, eight bits for each key, so that
    few texts are moved for a join that would drop them.
    """

    def place(column: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(column.cast("string"))
        return F.pmod(hashed, F.lit(1 + count // 8)), F.pmod(F.shiftrightunsigned(hashed, 40), F.lit(64)).cast("int")

    word, bit = place(F.col("key"))
    marks = known.select(word.alias("_word"), bit.alias("bit")).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("_bits"))
    word, bit = place(key)
    return docs.join(F.broadcast(marks), (word == F.col("_word")) & (F.getbit("_bits", bit) == 1), "left_semi")


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, texts_a_task: int, most_tasks: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``order, text, label`` of every document labelled 0 or 1, in an order that does not depend on the label.

    Null texts and null labels are left out, and an id gives one text however
    often it is repeated.  Tasks get about ``texts_a_task`` rows each, more if
    there would be over ``most_tasks`` of them.
    """
    key, label = quoted(id_col), quoted(label_col).cast("int")
    known = labels.where(key.isNotNull() & label.isin(0, 1)).select(key.alias("key"), label.alias("label")).distinct()
    count = known.count()
    tasks = min(most_tasks, 1 + count // texts_a_task)
    likely = with_likely_ids(docs.where(quoted(text_col).isNotNull()), key, known, count)
    texts = likely.select(key.alias("key"), quoted(text_col).alias("text"))
    # Texts meet their labels in the tasks that learn from them, so that they are moved only once.
    both = texts.unionByName(known, allowMissingColumns=True).withColumn("order", F.xxhash64(F.col("key").cast("string")))
    single = both.repartition(tasks, "order").groupBy("order", "key").agg(F.min("text").alias("text"), F.min("label").alias("label"))
    return single.where("text IS NOT NULL AND label IS NOT NULL").select("order", "text", "label").sortWithinPartitions("order")
