"""Spelling variants against a comparison of all pairs of words.  The misspelt words are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from pricewise.llm import spelling_variants
from tests.llm.plain import LOWER


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts, min_letters=5, min_count=3, ratio=2):
    """{word: (n, near words, form, its n, root)}"""
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    form = {}
    for w, vs in near.items():
        best = min(vs, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (words[w], len(near[w]), form[w], words.get(form[w]), root(w)) for w in words}


def texts(seed, n_words=150):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abéÉ", k=rng.randint(4, 9))) for _ in range(n_words)]
    words += ["strasse", "straße", "Strase", "aaaaa", "aaaaaa", "aaaaaaa", "ab" * 40, "ab" * 40 + "a", "x" * 3000]
    return [None, "", "12 + ?", *[" ".join(rng.choices(words, weights=[1 + 40 // (1 + i % 9) for i in range(len(words))], k=400)) for _ in range(12)]]


@pytest.mark.parametrize("block_letters", [spelling_variants.BLOCK_LETTERS, 40])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, block_letters):
    monkeypatch.setattr(spelling_variants, "BLOCK_LETTERS", block_letters)
    made = texts(1)
    docs = spark.createDataFrame([(t, "w", 1) for t in made], "text string, word string, n int").repartition(3)
    got = spelling_variants.group_variants(docs).collect()
    want = plain_variants(made)
    assert len(got) == len(want)
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in got} == want
    assert len({v[4] for v in want.values()}) < len(want)


def test_forms_are_followed_to_the_last(spark):
    # Each word is one letter longer and twice as frequent as the one before.
    words = ["letter" + "s" * i for i in range(7)]
    docs = spark.createDataFrame([(" ".join([w] * (3 * 2**i)),) for i, w in enumerate(words)], "text string")
    roots = {r["word"]: r["root"] for r in spelling_variants.group_variants(docs).collect()}
    assert roots == {w: words[-1] for w in words}


def test_a_table_without_words_gives_none(spark):
    docs = spark.createDataFrame([(None,), ("a b 1",)], "text string")
    assert spelling_variants.group_variants(docs).count() == spelling_variants.group_variants(docs.where("false")).count() == 0
