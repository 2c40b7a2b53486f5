"""Document fingerprints from spot signatures.

A spot signature is the chain of content words that follows a very common word.
Such chains come from running prose rather than from menus or headings, so the
set of them tells whether two documents carry the same article.  Lists, code and
languages without such words have chains from every word of a long stretch.  Sets are
compared by Jaccard similarity; documents whose sets differ too much in size
are never compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.text import quoted, spaced_words
from pricewise.sources.workspace import fresh_dir, write_table

#: Very common words of English, German, French and Spanish.
ANCHORS = (
    "the of and to in is that it for with "
    "der die und das den von zu mit "
    "le la les et des que un est "
    "de el los en y las por"
).split()
#: So many words in a row without an anchor make a long stretch.
STRETCH_WORDS = 8


def with_signatures(
    docs: DataFrame, text_col: str = "text", name: str = "signatures", chain_words: int = 2, anchors: list[str] = ANCHORS
) -> DataFrame:
    """Adds the sorted distinct 32-bit hashes of the spot signatures of a text as column ``name``.

    A run of anchors counts once, and anchors inside a chain are skipped.  A
    chain also starts at each word that begins a long stretch without anchors;
    that depends on the next words only, so an edit leaves the other chains as
    they are.  A short text without any chain has one signature of all its words,
    so that every text can be compared; a null text counts as empty.
    """
    marked, chains = f"{name}: marked words", f"{name}: chains"
    chain = rf"\| (?=((?:(?:\| )?+[^ |]++ ){{{chain_words}}}))"
    stretch = rf"(?<= )(?=((?:[^ |]++ ){{{chain_words}}})(?:[^ |]++ ){{{max(0, STRETCH_WORDS - chain_words)}}})[^ |]++ "
    hashed = lambda words: F.xxhash64(F.replace(words, F.lit("| "), F.lit(""))).bitwiseAND(F.lit(0xFFFFFFFF))
    return (
        docs.withColumn(marked, F.regexp_replace(F.concat(F.lit(" "), spaced_words(F.coalesce(quoted(text_col), F.lit("")))), rf"(?<= )(?:(?:{'|'.join(anchors)}) )++", "| "))
        .withColumn(chains, F.concat(*[F.regexp_extract_all(F.col(marked), F.lit(p), F.lit(1)) for p in (chain, stretch)]))
        .withColumn(chains, F.when(F.size(chains) > 0, F.col(chains)).otherwise(F.array(marked)))
        .withColumn(name, F.array_sort(F.array_distinct(F.transform(chains, hashed))))
        .drop(marked, chains)
    )


def as_text(signature_set: Column) -> Column:
    """A signature set as eight hexadecimal digits for each member."""
    return F.array_join(F.transform(signature_set, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), "")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, or 0 where it is below ``at_least``.

    It can't exceed the ratio of the set sizes, so sets of too unequal size are
    not intersected.
    """
    ratio = F.least(F.size(a), F.size(b)) / F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    jaccard = common / (F.size(a) + F.size(b) - common)
    return F.when(ratio < at_least, 0.0).otherwise(F.when(jaccard >= at_least, jaccard).otherwise(0.0))


def _length_class(size: Column, threshold: float) -> Column:
    """Classes of set sizes so wide that similar sets are in the same or in neighbouring ones."""
    return F.floor(F.log(size.cast("double")) / F.lit(-math.log(threshold))).cast("int")


def similar_documents(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Pairs of documents with a likeness of at least ``threshold``, and who stands for whom.

    The first table has ``a, b, likeness`` for representatives, the smallest ids
    of their signature sets; the second has ``<id>, representative`` for every
    document.  Candidates share one of their first signatures and a length class:
    two sets this similar must agree within their first ``(1 - threshold)`` parts.
    """
    spark = docs.sparkSession
    texts = docs.where(quoted(id_col).isNotNull()).select(quoted(id_col).alias("id"), quoted(text_col).alias("text"))
    sets = write_table(with_signatures(texts).drop("text"), fresh_dir(spark, "signatures"))
    groups = write_table(sets.groupBy("signatures").agg(F.min("id").alias("representative")), fresh_dir(spark, "signature-sets"))
    members = sets.join(groups, "signatures").select(F.col("id").alias(id_col), "representative")
    size = F.size("signatures")
    prefix = F.slice("signatures", 1, size - F.ceil(size * threshold).cast("int") + 1)
    # Only ids, sizes and keys are joined; whole sets are fetched once for each pair that is left.
    keyed = groups.select("representative", size.alias("size"), _length_class(size, threshold).alias("class"), F.explode(prefix).alias("key"))
    wider = keyed.withColumn("class", F.explode(F.array(F.col("class"), F.col("class") + 1)))
    a, b = wider.alias("a"), keyed.alias("b")
    smaller = F.struct("a.size", "a.representative") < F.struct("b.size", "b.representative")
    as_large = F.col("a.size") >= F.col("b.size") * threshold
    candidates = (
        a.join(b, (F.col("a.class") == F.col("b.class")) & (F.col("a.key") == F.col("b.key")) & smaller & as_large)
        .select(F.least("a.representative", "b.representative").alias("a"), F.greatest("a.representative", "b.representative").alias("b"))
        .distinct()
    )
    of = lambda end: groups.select(F.col("representative").alias(end), F.col("signatures").alias(f"{end}_set"))
    close = likeness(F.col("a_set"), F.col("b_set"), threshold)
    pairs = candidates.join(of("a"), "a").join(of("b"), "b").select("a", "b", close.alias("likeness")).where("likeness > 0")
    return pairs, members
