"""Risk weights and volatility regimes against plain loops."""

import math
from collections import defaultdict

import numpy as np
import pytest

from pricewise.operators.regimes import best_cuts
from pricewise.plans import markets, panels, period_prices, quotes


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_risk_weights_follow_the_recursion(spark, data_dir, tmp_path, dataset):
    base, months = f"{data_dir}/{dataset}", defaultdict(list)
    variance, count, volatility = {}, defaultdict(int), {}
    for r in sorted(panels.usable_returns(spark, base).collect(), key=lambda r: r["period"]):
        member, month = (r["panel_code"], r["member"]), months[r["panel_code"], r["period"]]
        if r["ret"] is not None:
            v = variance.get(member)
            if count[member] >= 12 and v > 0:
                month.append((r["ret"], 1 / math.sqrt(v)))
            variance[member] = r["ret"] ** 2 if v is None else 0.97 * v + 0.03 * r["ret"] ** 2
            count[member] += 1
        volatility[(*member, r["period"])] = math.sqrt(12 * variance[member]) if member in variance else None
    got = {(r["panel_code"], r["period"]): tuple(r)[2:] for r in panels.risk_weighted_index(spark, base, str(tmp_path / "out")).collect()}
    assert got.keys() == months.keys()
    for key, held in months.items():
        r, w = np.array(held).reshape(-1, 2).T
        want = (len(r), (r * w).sum() / w.sum(), r.mean()) if held else (0, None, None)
        assert got[key] == tuple(v if v is None else pytest.approx(v, rel=1e-9, abs=1e-12) for v in want), key
    stored = spark.read.parquet(str(tmp_path / "out" / "member_volatility")).collect()
    assert len(stored) == len(volatility)
    for r in stored:
        v = volatility[r["panel_code"], r["member"], r["period"]]
        assert r["volatility"] == (v if v is None else pytest.approx(v, rel=1e-9, abs=1e-12))
    assert spark.read.parquet(str(tmp_path / "out" / "t_test")).count() == len({panel for panel, _ in months})


def all_cuts(n, start=0):
    yield []
    for at in range(start + 12, n - 11):
        for rest in all_cuts(n, at):
            yield [at, *rest]


def cost(x, cuts):
    edges = [0, *cuts, len(x)]
    return sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + 2 * x.var(ddof=1) * math.log(len(x)) * len(cuts)


def test_cuts_are_the_best_of_all():
    rng, found = np.random.default_rng(2), set()
    for n in (5, 23, 24, 30, 45, 52):
        for sizes in ([1, 1], [1, 8], [8, 1, 6]):
            x = np.abs(np.concatenate([rng.normal(0, s, n // len(sizes) + 1) for s in sizes])[:n])
            best = min(all_cuts(n), key=lambda cuts: cost(x, cuts))
            assert best_cuts(x) == best
            found.add(len(best))
    assert len(found) > 2
    assert best_cuts(np.full(100, 0.3)) == best_cuts(np.zeros(100)) == []


def test_stretches_cover_every_series(spark, data_dir):
    base, series = f"{data_dir}/sf0.001", defaultdict(list)
    for r in period_prices.price_momentum_positions(spark, base).orderBy("period").collect():
        series[r["series_code"]].append(r)
    got = markets.volatility_regime_study(spark, base).orderBy("start_period").collect()
    for code, rows in series.items():
        edges = [0, *best_cuts(np.abs([r["ret"] for r in rows])), len(rows)]
        want = []
        for a, b in zip(edges, edges[1:]):
            bh, mom = [math.prod(1 + r[c] for r in rows[a:b]) - 1 for c in ("ret", "strategy_ret")]
            want.append((code, rows[a]["period"], rows[b - 1]["period"], b - a, np.mean([abs(r["ret"]) for r in rows[a:b]]), bh, mom))
        found = [r for r in got if r["series_code"] == code]
        assert len(found) == len(want)
        for r, w in zip(found, want):
            assert tuple(r) == tuple(pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v for v in w)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_risk_shares_are_covariances_with_the_index(spark, data_dir, tmp_path, dataset):
    base = f"{data_dir}/{dataset}"
    wide = panels.usable_returns(spark, base).toPandas().astype({"ret": float})
    got = {(r["panel_code"], r["member"]): tuple(r)[2:] for r in panels.index_risk_sources(spark, base, str(tmp_path / "out")).collect()}
    seen = 0
    for panel, rows in wide.groupby("panel_code"):
        returns = rows.pivot(index="period", columns="member", values="ret").dropna(how="all").dropna(axis=1, how="all")
        index, parts = returns.mean(axis=1), returns.div(returns.count(axis=1), axis=0).fillna(0.0)
        for member in returns:
            want = returns[member].count(), returns[member].std() * math.sqrt(12), parts[member].cov(index) / index.var()
            assert got[panel, member] == tuple(None if np.isnan(v) else pytest.approx(v, rel=1e-8, abs=1e-12) for v in want)
        assert sum(got[panel, member][2] for member in returns) == pytest.approx(1)
        seen += returns.shape[1]
    assert len(got) == seen and spark.read.parquet(str(tmp_path / "out" / "diversification")).count() == wide.panel_code.nunique()


def test_the_portfolio_shares_equally_among_all_series(spark, data_dir, tmp_path):
    base, months = f"{data_dir}/sf0.001", defaultdict(list)
    for job, key in ((period_prices.price_momentum_positions, "series_code"), (quotes.return_ratio_positions, "symbol"), (panels.panel_momentum_positions, "panel_code")):
        series = defaultdict(list)
        for r in job(spark, base).orderBy("period").collect():
            series[r[key]].append(r)
        for rows in series.values():
            for r in rows[13:]:
                if r["ret"] is not None:
                    months[r["period"].replace(day=1)].append((r["ret"], r["strategy_ret"], r["weight"]))
    got = markets.momentum_portfolio(spark, base, str(tmp_path / "out")).orderBy("period").collect()
    assert [r["period"] for r in got] == sorted(months)
    equity, peak = np.ones(2), np.zeros(2)
    for r in got:
        values = np.array(months[r["period"]])
        mean = values[:, :2].mean(axis=0)
        equity = equity * (1 + mean)
        peak = np.maximum(peak, equity)
        assert (r["n_series"], r["n_invested"]) == (len(values), values[:, 2].sum())
        assert tuple(r)[3:] == pytest.approx((*mean, *equity, *(equity / peak - 1)), rel=1e-9, abs=1e-12)
    for table, rows in (("annual", 2 * len({p.year for p in months})), ("t_test", 1), ("long_equity", 2 * len(months))):
        assert spark.read.parquet(str(tmp_path / "out" / table)).count() == rows
