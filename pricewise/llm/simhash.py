"""Near-duplicate documents by SimHash fingerprints.

A fingerprint condenses a text to 64 bits, so that texts sharing most word
shingles differ in few bits.  Each fingerprint's Hamming distances to 64 fixed
reference fingerprints are tabulated once.  Two fingerprints at most ``d`` bits
apart cannot differ by more than ``d`` in any of those distances, so pairs fall
on comparing the tables and only the survivors are verified.

Any two references differ in exactly half of the bits.  That makes the squared
differences of two rows of the table average to the number of differing bits, so
pairs more than ``d * d`` bits apart never survive.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.components import smallest_reachable
from pricewise.llm.text import quoted
from pricewise.sources.workspace import fresh_dir, write_table

HASH_SEED = 42
BLOCK_OF_SHINGLES = 1 << 16
#: Bit ``j`` of reference ``i`` tells whether ``i`` and ``j`` share an odd number of binary ones.
REFERENCES = [sum(((i & j).bit_count() & 1) << j for j in range(64)) for i in range(64)]


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit majority of the XXH64 hashes of all word shingles, as a signed integer."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    shingles = list(zip(*(words[i:] for i in range(shingle_words)))) or [words]
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(shingles), BLOCK_OF_SHINGLES):
        block = shingles[start : start + BLOCK_OF_SHINGLES]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in block), "<u8", len(block))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column.  Words are split at ASCII white space, A-Z lower-cased."""

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(text.cast("binary"))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _agreeing_blocks(max_bits: int) -> list[int]:
    """Masks of 64 bits, one of which any two fingerprints at most ``max_bits`` apart agree on.

    The bits are cut into ``max_bits + 2`` blocks; so many differing bits leave
    at least two blocks untouched.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [((1 << (high - low)) - 1) << low for low, high in zip(edges, edges[1:])]
    return [_signed(a | b) for a, b in combinations(blocks, 2)]


def reference_distances(value: Column) -> Column:
    """Hamming distances of a fingerprint to all references."""
    return F.array(*[F.bit_count(value.bitwiseXOR(F.lit(_signed(r)))).cast("byte") for r in REFERENCES])


def may_be_close(a: Column, b: Column, max_bits: int) -> Column:
    """Whether two rows of distances differ by at most ``max_bits`` everywhere; stops at the first that doesn't."""
    places = F.array(*[F.lit(i) for i in range(len(REFERENCES))])
    return F.forall(places, lambda i: F.abs(a[i] - b[i]) <= max_bits)


def close_pairs(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``a, b``: every pair of distinct values of ``fingerprint`` at most ``max_bits`` apart, once or more."""
    value = F.col("fingerprint")
    table = fingerprints.select("fingerprint").distinct().withColumn("distances", reference_distances(value))
    keys = [F.struct(F.lit(i).alias("mask"), value.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(_agreeing_blocks(max_bits))]
    keyed = table.withColumn("key", F.explode(F.array(*keys))).select("fingerprint", "distances", "key.*")
    a, b = keyed.alias("a"), keyed.alias("b")
    condition = (F.col("a.mask") == F.col("b.mask")) & (F.col("a.bits") == F.col("b.bits"))
    condition &= F.col("a.fingerprint") < F.col("b.fingerprint")
    condition &= may_be_close(F.col("a.distances"), F.col("b.distances"), max_bits)
    condition &= F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    return a.join(b, condition).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``<id>, fingerprint, component``: the smallest id reachable over links of at most ``max_bits`` bits.

    Texts without words, null ones included, have fingerprint zero and are
    linked like any other.  Rows without an id are left out; repeated ids give
    a row each.
    """
    spark, doc = docs.sparkSession, quoted(id_col)
    prints = docs.where(doc.isNotNull()).select(doc.alias("id"), fingerprint(quoted(text_col), shingle_words).alias("fingerprint"))
    prints = write_table(prints, fresh_dir(spark, "fingerprints"))
    # Equal fingerprints are one node, named after its smallest id: copies never multiply the pairs.
    nodes = write_table(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), fresh_dir(spark, "distinct-fingerprints"))
    named = nodes.select(F.col("fingerprint").alias("f"), "first")
    links = (
        close_pairs(nodes, max_bits)
        .join(named, F.col("a") == F.col("f")).select("b", F.col("first").alias("from"))
        .join(named, F.col("b") == F.col("f")).select(F.col("from").alias("a"), F.col("first").alias("b"))
    )
    components = smallest_reachable(links)
    labelled = nodes.join(components, nodes["first"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component")
    )
    return prints.join(labelled, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component")
