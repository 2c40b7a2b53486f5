"""Manifests and proofs against trees built in plain Python."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pricewise.llm import merkle
from tests.llm.plain import sha


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha("".join(below[i : i + 3])) for i in range(0, len(below), 3)])
    return levels


def siblings(levels, at):
    out = []
    for nodes in levels[:-1]:
        first = at - at % 3
        out.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 3])))
        at //= 3
    return out


def plain_proofs(rows):
    """{row: (leaf, subroot, root, siblings)} of rows ``(id, group, text)``; nulls first."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda row: sha("".join(map(field, row)))
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(r))):
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels_of([leaf(r) for r in groups[g]]) for g in names}
    top = levels_of([trees[g][-1][0] for g in names])
    return {
        row: (trees[g][0][i], trees[g][-1][0], top[-1][0], siblings(trees[g], i) + siblings(top, n))
        for n, g in enumerate(names)
        for i, row in enumerate(groups[g])
    }


@pytest.mark.parametrize("sizes", [[1], [2, 1, 3, 4], [27, 28, 1, 100, 9, 10, 81, 82]])
def test_every_proof_equals_the_plain_one(spark, sizes):
    groups = [None, "b", "B", "é", "z", "", "ü", "long name"]
    rows = [(7 * i - 50, groups[g], None if i % 9 == 0 else f"text ä{i}\n" * (i % 4)) for g, n in enumerate(sizes) for i in range(g, g + n)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, text string, row string, `index` int").repartition(5)
    manifest = merkle.write_manifest(frame, ["doc_id", "source", "text"], carry=["source", "text", "index"])
    want = plain_proofs(rows)
    got = merkle.prove(spark, manifest).withColumn("root", merkle.folded(F.col("leaf"), F.col("proof"))).withColumn("digest", merkle.siblings_digest(F.col("proof")))
    found = {(r["doc_id"], r["source"], r["text"]): r for r in got.collect()}
    assert found.keys() == want.keys()
    for row, (leaf, subroot, root, proof) in want.items():
        r = found[row]
        assert (r["leaf"], r["subroot"], r["root"], manifest.root) == (leaf, subroot, root, root)
        assert [(s["before"], s["after"]) for s in r["proof"]] == proof
        assert r["digest"] == sha("".join(a + b for a, b in proof))


def test_repeated_rows_and_missing_ids_are_leaves_too(spark):
    rows = [(1, "a", "x")] * 5 + [(None, "a", "y"), (None, None, None)]
    manifest = merkle.write_manifest(spark.createDataFrame(rows, "doc_id long, source string, text string"), ["doc_id", "source", "text"])
    folded = merkle.prove(spark, manifest).select(merkle.folded(F.col("leaf"), F.col("proof")).alias("root")).collect()
    assert [r["root"] for r in folded] == [manifest.root] * 7


def test_a_changed_row_does_not_verify(spark):
    rows = [(i, "a", f"text {i}") for i in range(30)]
    manifest = merkle.write_manifest(spark.createDataFrame(rows, "doc_id long, source string, text string"), ["text"])
    changed = merkle.prove(spark, manifest).withColumn("text", F.when(F.col("doc_id") == 7, "text 8").otherwise(F.concat(F.lit("text "), "doc_id")))
    good = changed.select("doc_id", (merkle.folded(merkle.record_digest(F.col("text")), F.col("proof")) == manifest.root).alias("good"))
    assert [r["doc_id"] for r in good.where("not good").collect()] == [7]


def test_an_empty_table_has_no_digest(spark):
    manifest = merkle.write_manifest(spark.createDataFrame([], "doc_id long, source string, text string"), ["text"])
    assert manifest.root is None and merkle.prove(spark, manifest).count() == 0
