"""Stored summaries against figures computed from all returns at once."""

import datetime as dt
import math

import numpy as np
import pytest

from pricewise.operators import period_performance
from pricewise.plans import period_prices
from tests.compare import mismatches


def plain(positions):
    spans = {"quarter": lambda p: p.replace(month=(p.month - 1) // 3 * 3 + 1), "year": lambda p: p.replace(month=1)}
    groups = {}
    for r in positions:
        for strategy, ret in (("buy_and_hold", r.ret), ("momentum", r.strategy_ret)):
            for span in ("quarter", "year", "all"):
                start = spans[span](r.period) if span != "all" else None
                groups.setdefault((r.series_code, strategy, span, start), []).append((r.period, ret))
    out = {}
    for (code, strategy, span, start), rows in groups.items():
        r = np.array([ret for _, ret in rows])
        vol = None if len(r) == 1 else 0.0 if np.ptp(r) == 0 else r.std(ddof=1) * math.sqrt(12)
        excess = r.mean() * 12 - 0.0347
        sharpe = None if vol is None or (vol == 0 and excess == 0) else excess / vol if vol else math.copysign(math.inf, excess)
        out[code, strategy, span, start or min(p for p, _ in rows)] = len(r), np.prod(1 + r) - 1, vol, sharpe
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_every_period_equals_its_returns_taken_together(spark, data_dir, dataset):
    base = f"{data_dir}/{dataset}"
    want = plain(period_prices.price_momentum_positions(spark, base).collect())
    got = {tuple(r)[:4]: tuple(r)[4:] for r in period_prices.performance_by_period(spark, base).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == tuple(v if v is None else pytest.approx(v, rel=1e-8, abs=1e-12) for v in values), key


def test_months_can_be_added_one_by_one_and_again(spark, tmp_path):
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(15)]
    rows = [("A", p, 0.01 * (i % 4) - 0.01, 0.02 if i < 6 else 0.0) for i, p in enumerate(months)]
    positions = spark.createDataFrame(rows, "series_code string, period date, ret double, strategy_ret double").cache()
    for p in [*months, months[3]]:
        period_performance.add_months(positions.where(positions["period"] == p), ["series_code"], str(tmp_path / "stored"), str(p))
    stored = period_performance.stored_summaries(spark, ["series_code"], str(tmp_path / "stored"))
    at_once = period_performance.quarter_summaries(positions, ["series_code"])
    each, whole = [period_performance.performance(s, ["series_code"]).toPandas() for s in (stored, at_once)]
    assert mismatches(each, whole) == [] and len(whole) == 2 * (5 + 2 + 1)
