"""Turns a raw document table into packed training sequences.

Documents that are toxic, near copies of others or contaminated by benchmark
items are removed, lines that many documents share are kept once, and the rest
is packed.  Each stage is written before the next one starts, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm import decontamination, line_dedup, packing, simhash, toxicity
from pricewise.llm.labelled import fold
from pricewise.llm.queries import table
from pricewise.sources.workspace import fresh_dir, write_table

TOXIC_FROM = 0.7


def remove_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents scored below the threshold by a classifier trained on two thirds of the labels."""
    labels = table(spark, base_dir, "labels").where(fold("doc_id", 3) != 1)
    model = toxicity.train_on_labels(docs, labels, "toxic")
    return docs.where(toxicity.toxicity(F.col("text"), model) < TOXIC_FROM)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, each shared line kept only in the first one that has it; ``n_chars``, if there, follows."""
    kept = line_dedup.drop_repeated_lines(docs).select(*docs.columns)
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def remove_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Rows that repeat an id are one document and stay together; rows without an
    id belong to no group and stay.
    """
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_bits=3)
    copies = groups.where(F.col("component") != F.col("doc_id")).select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("copy"), "left_anti")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.remove_contaminated(docs, table(spark, base_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of the documents with their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, max_tokens=2048)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``base_dir``."""
    docs, folder = table(spark, base_dir, "documents"), fresh_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, base_dir), posixpath.join(folder, name))
    return docs
