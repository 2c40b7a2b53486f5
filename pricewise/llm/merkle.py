"""Merkle manifest: one digest for a whole table, and a short proof for each of its rows.

Rows are the leaves of one hash tree for each group, ordered by id; the groups'
roots are the leaves of a tree above them, whose root stands for the table.
Only every third level of a tree is stored.  A proof needs the levels between
too, so each small aligned subtree is hashed again from its stored lowest nodes,
gives its part of the proofs of these nodes, and is forgotten.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.llm.text import quoted
from pricewise.sources.workspace import fresh_dir, write_table

#: Children of a node, and levels from one stored level to the next.
ARITY, STEP = 3, 3
SIBLINGS = "array<struct<before: string, after: string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 over values in order, each as its length in UTF-8 bytes, a colon and its text; null is ``-``."""
    texts = [value.cast("string") for value in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The table's digest as a leaf and the siblings in its proof give it."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 over all siblings in a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _placed(leaves: DataFrame, path: str) -> DataFrame:
    """``group, index, height, hash, row`` of leaves with ``key, id, hash, row``.

    ``group`` numbers the keys in their order, ``index`` the leaves of a group.
    Sorted stretches of rows are counted apart, so a group may hold any share of
    the table.
    """
    ordered = leaves.repartitionByRange("key", "id", "hash").sortWithinPartitions("key", "id", "hash")
    stored = write_table(ordered.withColumn("at", F.monotonically_increasing_id()), posixpath.join(path, "ordered"))
    stretch = F.shiftright("at", 33)
    runs = stored.groupBy("key", stretch.alias("stretch")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("key")
    before = F.sum("n").over(whole.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(
        F.col("key").alias("run_key"),
        F.col("stretch").alias("run"),
        F.min("first").over(whole).alias("group"),
        (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("size"),
    )
    # A tree of more than one leaf has as many levels above them as its last index has digits to base 3.
    height = F.when(F.col("size") == 1, 0).otherwise(F.length(F.conv((F.col("size") - 1).cast("string"), 10, ARITY)))
    return stored.join(runs, F.col("key").eqNullSafe(F.col("run_key")) & (stretch == F.col("run"))).select(
        "group", (F.col("at") + F.col("shift")).alias("index"), height.alias("height"), "hash", "row"
    )


def _subtrees(nodes: DataFrame) -> DataFrame:
    """One row for each aligned subtree: its stored ``nodes`` and all levels hashed from them, ``level0`` to ``level3``."""
    above = F.floor(F.col("index") / ARITY**STEP).cast("long").alias("above")
    listed = [F.col(name) for name in nodes.columns if name not in ("group", "height", "index")]
    trees = nodes.groupBy("group", "height", above).agg(F.array_sort(F.collect_list(F.struct("index", *listed))).alias("nodes"))
    trees = trees.withColumn("level0", F.col("nodes.hash"))
    for k in range(STEP):
        below = F.col(f"level{k}")
        starts = F.sequence(F.lit(1), F.size(below), F.lit(ARITY))
        joined = F.transform(starts, lambda at: F.sha2(F.array_join(F.slice(below, at, F.lit(ARITY)), ""), 256))
        # The tree may end within these levels; its root then goes up as it is.
        trees = trees.withColumn(f"level{k + 1}", F.when(F.col("height") > k, joined).otherwise(below))
    return trees


def _stored_tree(leaves: DataFrame, path: str) -> int:
    """Store the leaves and every third level above them until each group has one node; return how many were stored."""
    nodes = write_table(_placed(leaves, path), posixpath.join(path, "level-0"))
    left, levels = nodes.agg(F.max("height")).first()[0] or 0, 1
    while left > 0 or levels == 1:
        raised = _subtrees(nodes.drop("row")).select(
            "group", F.col("above").alias("index"), F.greatest(F.col("height") - STEP, F.lit(0)).alias("height"), F.get(f"level{STEP}", F.lit(0)).alias("hash")
        )
        nodes = write_table(raised, posixpath.join(path, f"level-{levels}"))
        left, levels = left - STEP, levels + 1
    return levels


def _siblings(place: Column, k: int) -> Column:
    """The other children beside the ancestor, ``k`` levels up, of the node at a place in its subtree."""
    at = F.floor(place / ARITY**k).cast("int")
    nth, level = at % ARITY, F.col(f"level{k}")
    return F.struct(
        F.array_join(F.slice(level, at - nth + 1, nth), "").alias("before"),
        F.array_join(F.slice(level, at + 2, ARITY - 1 - nth), "").alias("after"),
    )


def _proofs_below(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Proofs of stored nodes from those of the stored level above (``group, index, proof, subroot``)."""
    trees = _subtrees(nodes).join(above.withColumnRenamed("index", "above"), ["group", "above"])
    each = trees.select("*", F.explode("nodes").alias("node"))
    place = F.col("node.index") % ARITY**STEP
    own = F.filter(F.array(*[F.when(F.col("height") > k, _siblings(place, k)) for k in range(STEP)]), lambda s: s.isNotNull())
    carried = [F.col("node.hash").alias("hash"), F.col("node.row").alias("row")] if "row" in nodes.columns else []
    return each.select("group", F.col("node.index").alias("index"), F.concat(own, "proof").alias("proof"), "subroot", *carried)


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Proofs of a tree's leaves from those of its highest stored nodes."""
    for nodes in reversed(levels[:-1]):
        above = _proofs_below(nodes, above)
    return above


@dataclass
class Manifest:
    """Where a manifest is stored, how many levels its trees have there, and the table's digest (null without rows)."""

    path: str
    row_levels: int
    group_levels: int
    root: str | None


def write_manifest(
    rows: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "source", carry: list[str] | None = None, path: str | None = None
) -> Manifest:
    """Store the manifest of a table, whose leaves digest ``columns``.

    Null ids and groups come first in their order; rows with one id are ordered
    by their digests, so copies are leaves side by side.  ``carry`` names columns
    to be given back beside each row's proof.
    """
    spark = rows.sparkSession
    path = path or fresh_dir(spark, "manifest")
    kept = F.struct(quoted(id_col), *[quoted(name) for name in carry or []])
    leaves = rows.select(quoted(group_col).alias("key"), quoted(id_col).alias("id"), record_digest(*[quoted(c) for c in columns]).alias("hash"), kept.alias("row"))
    # Stored first, so that finding the order does not hash the texts again.
    leaves = write_table(leaves, posixpath.join(path, "leaves"))
    row_levels = _stored_tree(leaves, posixpath.join(path, "rows"))
    subroots = _level(spark, path, "rows", row_levels - 1).select(
        F.lit(None).cast("long").alias("key"), F.col("group").alias("id"), "hash", F.struct("group").alias("row")
    )
    group_levels = _stored_tree(subroots, posixpath.join(path, "groups"))
    root = _level(spark, path, "groups", group_levels - 1).select("hash").first()
    return Manifest(path, row_levels, group_levels, root and root["hash"])


def _level(spark: SparkSession, path: str, tree: str, level: int) -> DataFrame:
    return spark.read.parquet(posixpath.join(path, tree, f"level-{level}"))


def prove(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """Every row's id and carried columns with its ``leaf``, ``proof`` and ``subroot``, the digest of its group.

    ``proof`` lists, from the leaf up to the table's digest, the digests that
    stand before and after the node on the way.
    """
    groups = [_level(spark, manifest.path, "groups", k) for k in range(manifest.group_levels)]
    rows = [_level(spark, manifest.path, "rows", k) for k in range(manifest.row_levels)]
    top = groups[-1].select("group", "index", F.array().cast(SIBLINGS).alias("proof"), F.lit(None).cast("string").alias("subroot"))
    above = _proofs(groups, top).select("row.group", F.lit(0).cast("long").alias("index"), "proof", F.col("hash").alias("subroot"))
    return _proofs(rows, above).select("row.*", F.col("hash").alias("leaf"), "proof", "subroot")
