"""The verdict over all markets, and q-values against their definition."""

import math
import random
from collections import Counter, defaultdict

import pytest

from pricewise.operators.multiple_tests import with_q_values
from pricewise.operators.rank_test import signed_rank_test
from pricewise.plans import markets, panels, period_prices, quotes


def plain_q_values(p_values):
    known = [p for p in p_values if p is not None]
    rate = {p: p * len(known) / sum(other <= p for other in known) for p in known}
    return {p: min(r for other, r in rate.items() if other >= p) for p in known} | {None: None}


@pytest.mark.parametrize("slice_rows", [7, 1000])
def test_q_values_equal_their_definition_however_they_are_sliced(spark, slice_rows):
    rng = random.Random(4)
    p_values = [rng.random() ** 3 for _ in range(60)] + [0.01] * 30 + [0.0, 1.0, None, None]
    tests = spark.createDataFrame(list(enumerate(p_values)), "id int, p_value double")
    want = plain_q_values(p_values)
    got = with_q_values(tests, slice_rows).collect()
    assert len(got) == len(p_values)
    for r in got:
        assert r["q_value"] == (None if r["p_value"] is None else pytest.approx(want[r["p_value"]], rel=1e-12))


def test_no_tests_give_no_q_values(spark):
    assert with_q_values(spark.createDataFrame([], "id int, p_value double")).count() == 0
    assert with_q_values(spark.createDataFrame([(1, None)], "id int, p_value double")).first()["q_value"] is None


def test_every_series_of_every_market_gets_a_verdict(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    got = markets.cross_market_verdict(spark, base).collect()
    sizes = [job(spark, base).count() for job in (period_prices.paired_t_test, quotes.quote_paired_t_test, panels.panel_paired_t_test)]
    assert [sum(r["market"] == m for r in got) for m in ("prices", "quotes", "panels")] == sizes
    want = plain_q_values([r["p_value"] for r in got])
    for r in got:
        q = want[r["p_value"]]
        winner = None if q is None else "none" if q >= 0.05 else "buy_and_hold" if r["mean_diff"] > 0 else "momentum"
        assert r["winner"] == winner


def plain_rank_test(differences):
    """(n, rank sum, p-value), counting all choices of signs for short series."""
    d = sorted((x for x in differences if x), key=abs)
    ranks, i, tied = [], 0, 0
    while i < len(d):
        t = 1
        while i + t < len(d) and abs(d[i + t]) - abs(d[i + t - 1]) <= 1e-12:
            t += 1
        ranks += [i + (t + 1) / 2] * t
        i, tied = i + t, tied + t**3 - t
    n, c = len(d), len(d) * (len(d) + 1) / 4
    total = sum(r for r, x in zip(ranks, d) if x > 0)
    if n == 0:
        return 0, 0, None
    if n < 50:
        sums = Counter({0: 1})
        for r in ranks:
            sums = sums + Counter({s + r: k for s, k in sums.items()})
        return n, total, sum(k for s, k in sums.items() if abs(s - c) >= abs(total - c)) / 2**n
    z = (abs(total - c) - 0.5) / math.sqrt(n * (n + 1) * (2 * n + 1) / 24 - tied / 48)
    return n, total, 1.0 if z < 0 else math.erfc(z / math.sqrt(2))


def test_signed_ranks_equal_all_choices_of_signs(spark):
    rng = random.Random(6)
    series = {f"{n}-{k}": [rng.choice([0.0, rng.randint(-4, 6) / 8, rng.gauss(0.2, 1)]) for _ in range(n)] for n in (1, 2, 5, 12, 49, 70, 200) for k in range(3)}
    series |= {"zero": [0.0] * 5, "balanced": [1.0, -1.0, 2.0, -2.0], "one sign": [float(i) for i in range(1, 50)]}
    rows = [(name, x, 0.0) for name, xs in series.items() for x in [*xs, None]]
    got = {r["s"]: tuple(r)[1:] for r in signed_rank_test(spark.createDataFrame(rows, "s string, x double, y double"), ["s"], "x", "y").collect()}
    assert got.keys() == series.keys()
    for name, xs in series.items():
        assert got[name] == tuple(v if v is None else pytest.approx(v, rel=1e-9) for v in plain_rank_test(xs)), name


def test_rank_and_t_tests_stand_side_by_side(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    got = {(r["market"], r["series"]): r for r in markets.rank_test_verdict(spark, base).collect()}
    jobs = {"prices": period_prices, "quotes": quotes, "panels": panels}
    names = {"prices": ("paired_t_test", "strategy_comparison"), "quotes": ("quote_paired_t_test", "quote_strategy_comparison"), "panels": ("panel_paired_t_test", "panel_comparison_rows")}
    expected = 0
    for market, module in jobs.items():
        t_test, comparison = [getattr(module, name)(spark, base).collect() for name in names[market]]
        differences = defaultdict(list)
        for r in comparison:
            if r["ret_bh"] is not None and r["ret_mom"] is not None:
                differences[r[0]].append(r["ret_bh"] - r["ret_mom"])
        for t in t_test:
            r = got[market, t[0]]
            assert r["t_p_value"] == (None if t["p_value"] is None else pytest.approx(t["p_value"], rel=1e-9))
            assert (r["n"], r["rank_sum"], r["p_value"]) == tuple(v if v is None else pytest.approx(v, rel=1e-9) for v in plain_rank_test(differences[t[0]]))
        expected += len(t_test)
    assert len(got) == expected
