"""Counts, digests and joined strings of the text queries against plain Python."""

import pytest

from pricewise.llm import queries
from tests.llm import plain
from tests.llm.test_operators import PASSAGE, TEXTS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("texts")
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(path / "documents.parquet"))
    items = [("b", PASSAGE), ("a", PASSAGE + " and more"), ("c", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_personal_data_digests(spark, folder):
    got = by_id(queries.personal_data_spans(spark, folder))
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        spans = plain.strict_personal_data(text)
        assert got[i]["base_sha256"] == plain.sha(plain.spans_text(spans))
        assert [got[i][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [sum(s[0] == kind for s in spans) for kind in ("email", "ip", "card", "phone")]
        assert {plain.spans_text([s]) for s in spans} <= set(got[i]["spans"].split(","))


def test_repeated_line_digests(spark, folder):
    want = plain.keep_first_lines(list(enumerate(TEXTS)))
    got = by_id(queries.repeated_lines(spark, folder))
    assert {i: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for i, r in got.items()} == {i: (n, gone, plain.sha(text)) for i, (n, gone, text) in want.items()}


def test_benchmark_digests(spark, folder):
    want = plain.benchmark_overlap(list(enumerate(TEXTS)), [("b", PASSAGE), ("a", PASSAGE + " and more"), ("c", None)])
    got = by_id(queries.benchmark_contamination(spark, folder))
    for i, (words, hit, items) in want.items():
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["n_items"], got[i]["contaminated"]) == (words, hit, len(items), hit > 0)
        assert got[i]["items_sha256"] == plain.sha(",".join(items))
    assert any(items == ["a", "b"] for _, _, items in want.values())


def test_group_fingerprints_are_hexadecimal(spark, folder):
    want = plain.simhash_components(list(enumerate(TEXTS)))
    got = by_id(queries.simhash_groups(spark, folder))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{f:016x}", c) for i, (f, c) in want.items()}
