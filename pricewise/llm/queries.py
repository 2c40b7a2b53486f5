"""The text operators applied to the tables ``documents``, ``pages``, ``benchmark`` and ``labels`` of a folder.

Each query is ``(spark, base_dir) -> DataFrame``.  It runs an operator with its
usual settings over the whole table and condenses long outputs to counts and
digests, which makes two runs easy to compare.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm import class_model, decontamination, line_dedup, packing, personal_data, quality, secret_scan, simhash, toxicity, web_archive
from pricewise.llm.labelled import fold, labelled_sample
from pricewise.sources.workspace import fresh_dir


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(base_dir, f"{name}.parquet"))


def best_fit_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, base_dir, "documents"), max_tokens=2048)


def _scored(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Scores of all documents, with the fold that no label was learned from marked as held out."""
    scored = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic each document is, by a model trained on two thirds of the labels."""
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels").where(fold("doc_id", 3) != 1)
    return _scored(docs, toxicity.toxicity(F.col("text"), toxicity.train_on_labels(docs, labels, "toxic")), 0.7)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How good the text of each document is, by a model trained on two thirds of the labels."""
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels").where(fold("doc_id", 3) != 1)
    return _scored(docs, quality.quality(F.col("text"), quality.train(labelled_sample(docs, labels, "quality"))), 0.5)


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of each document under a class-based model learned from nine tenths of them."""
    docs = table(spark, base_dir, "documents")
    model = class_model.train(docs.where(fold("doc_id", 10) != 0).select(F.col("text").cast("binary").alias("text")))
    scored = class_model.score(docs, model)
    return scored.select(
        "doc_id",
        (fold("doc_id", 10) == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which ones."""
    marked = decontamination.mark_contaminated(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: counts and digest of the strict spans, and all spans as text."""
    docs = table(spark, base_dir, "documents")
    spans = personal_data.find_personal_data(docs)
    rank = F.array_position(F.array(*[F.lit(k) for k in personal_data.KINDS]), F.col("kind"))
    listed = F.struct(rank.alias("rank"), "start", "end", "kind")

    def joined(chosen: Column) -> Column:
        name = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        return F.concat_ws(",", F.transform(F.array_sort(chosen), name))

    counts = [F.count_if(F.col("base") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in personal_data.KINDS]
    by_document = spans.groupBy("id").agg(
        *counts,
        joined(F.collect_list(F.when(F.col("base"), listed))).alias("base_spans"),
        joined(F.collect_list(listed)).alias("spans"),
    )
    return docs.select("doc_id").join(by_document, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id",
        *[F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(F.coalesce("base_spans", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each document: counts and digest of the general kinds, and all spans as text."""
    docs = table(spark, base_dir, "documents")
    general = [rule.kind for rule in secret_scan.GENERAL]
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    of_kind = lambda kind: F.filter("found", lambda s: s["kind"] == kind)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in general],
        F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(general))), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of each document, lines dropped because other documents have them, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of each document."""
    groups = simhash.near_duplicate_groups(table(spark, base_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page as read back from a web archive written for it."""
    pages = table(spark, base_dir, "pages")
    path = fresh_dir(spark, "web-archive")
    web_archive.write_archive(pages, path)
    key = pages.schema["page_id"].dataType
    return web_archive.read_archive(spark, path).select(
        F.col("record_id").cast(key).alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(key).alias("refers_to"),
    )
