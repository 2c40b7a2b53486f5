"""Generated inputs against plain-Python statements of the column rules.

Each property builds one DataFrame holding every generated value, so a run is
a handful of Spark jobs.  The texts are random strings made up for the test.
"""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricewise.functions.arithmetic import long_or_flat, safe_div
from pricewise.functions.text import SECTORS, canonical_sector, parsed_price, price_reason

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def expected_reason(text):
    if text is None:
        return "missing"
    t = text.strip(" \t\n\r\f\v").replace(",", "")
    if t in ("", ".", "NA"):
        return "missing"
    if not DECIMAL.fullmatch(t):
        return "not_numeric"
    return "not_positive" if float(t) <= 0 else None


def expected_price(text):
    if expected_reason(text) is not None:
        return None
    return float(text.strip(" \t\n\r\f\v").replace(",", ""))


texts = st.one_of(st.none(), st.text(alphabet=" \t0123456789.,+-eNA", max_size=9))


@settings(max_examples=15, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_price_text_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = df.select("i", parsed_price("t").alias("p"), price_reason("t").alias("r")).orderBy("i").collect()
    for row, text in zip(got, values):
        assert row["r"] == expected_reason(text), text
        want = expected_price(text)
        assert (row["p"] is None and want is None) or math.isclose(row["p"], want), text


numbers = st.one_of(st.none(), st.just(0.0), st.just(-0.0), st.floats(-1e6, 1e6, allow_nan=False))


def expected_div(a, b):
    if a is None or b is None:
        return None
    if b != 0:
        return a / b
    if a != 0:
        return math.copysign(math.inf, a)
    return None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(numbers, numbers), min_size=1, max_size=60))
def test_division_and_weight_rules(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a double, b double")
    q = safe_div("a", "b")
    got = df.select("i", q.alias("q"), long_or_flat(q - F.lit(1.0)).alias("w")).orderBy("i").collect()
    for row, (a, b) in zip(got, pairs):
        want = expected_div(a, b)
        if want is None:
            assert row["q"] is None and row["w"] == 0.0
        else:
            assert row["q"] == want or math.isclose(row["q"], want)
            assert row["w"] == (1.0 if want - 1.0 > 0 else 0.0)


spellings = st.sampled_from(list(SECTORS) + ["energy ", " ENERGY", "Health care", "real  estate", "Tech", "", None])


@settings(max_examples=10, deadline=None)
@given(st.lists(spellings, min_size=1, max_size=30))
def test_sector_labels(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = [r["c"] for r in df.select("i", canonical_sector("s").alias("c")).orderBy("i").collect()]
    canon = {name.lower(): name for name in SECTORS}
    want = [None if v is None else canon.get(v.strip().lower()) for v in values]
    assert got == want


def test_run_concurrently_keeps_order_and_raises_failures():
    from pricewise.sources.workspace import run_concurrently

    assert run_concurrently(lambda: 1, lambda: 2, lambda: 3) == [1, 2, 3]
    assert run_concurrently(lambda: "only") == ["only"]
    assert run_concurrently() == []

    def fail():
        raise ValueError("failure made up for the test")

    with pytest.raises(ValueError):
        run_concurrently(lambda: 1, fail)
