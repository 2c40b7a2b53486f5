"""Jobs over observed and received quotes against plain loops, on given tables and on odd rows made up here."""

import datetime as dt
import math
import random
from bisect import bisect_right
from collections import defaultdict

import numpy as np
import pytest

from pricewise.operators import outliers
from pricewise.plans import observed, quotes as quote_jobs
from pricewise.sources.tables import QUOTES_SCHEMA, read_quotes


def odd_quotes():
    """Made-up quotes with late rows, restatements, bad prices, copies, equal prices and symbols of one or two rows."""
    rng, rows = random.Random(11), []
    for s, symbol in enumerate(["AA", "BB", "^QVX", "ONE", "FLAT", "UP"]):
        price = 100.0
        for i in range(1 if symbol == "ONE" else 400):
            at = dt.datetime(2018, 1, 3) + dt.timedelta(days=6 * i, seconds=rng.randrange(60_000))
            price = 50.0 if symbol == "FLAT" else price + 1 if symbol == "UP" else max(1.0, round(price * rng.uniform(0.8, 1.23)))
            text = rng.choice([str(price)] * 12 + ["NA", "", f" {price} "])
            late = rng.choice([60] * 6 + [40 * 86_400, 200 * 86_400])
            row = (len(rows) + 1, symbol, at, text, at + dt.timedelta(seconds=late), "feed_a")
            rows.append(row)
            if rng.random() < 0.1:
                rows.append(row)
            if rng.random() < 0.15:
                rows.append((len(rows) + 10_000, symbol, at, str(price * 1.5), at + dt.timedelta(days=rng.randrange(90), seconds=61), "correction"))
    return rows


@pytest.fixture(scope="module", params=["made up", "sf0.001", "odd"])
def base(request, spark, data_dir, tmp_path_factory):
    if request.param != "made up":
        return f"{data_dir}/{request.param}"
    path = str(tmp_path_factory.mktemp("quotes"))
    spark.createDataFrame(odd_quotes(), QUOTES_SCHEMA).write.parquet(f"{path}/quotes.parquet")
    return path


def number(text):
    try:
        value = float((text or "").strip().replace(",", ""))
        return value if value > 0 else None
    except ValueError:
        return None


def clean(rows):
    """{symbol: [(time, price)]} of the latest valid version of each observation."""
    best = {}
    for r in rows:
        if number(r.price_text) is not None:
            key = r.symbol, r.obs_ts
            best[key] = max(best.get(key, (dt.datetime.min, 0, 0.0)), (r.received_at, r.quote_id, number(r.price_text)))
    out = defaultdict(list)
    for (symbol, at), (_, _, price) in sorted(best.items()):
        out[symbol].append((at, price))
    return out


def ratio(a, b):
    if a is None or b is None or (a == 0 and b == 0):
        return None
    return a / b if b else math.copysign(math.inf, a)


def test_decisions_use_only_what_had_arrived(spark, base):
    by_month = defaultdict(lambda: defaultdict(list))
    for r in read_quotes(spark, base).collect():
        if number(r.price_text) is not None:
            by_month[r.symbol][r.obs_ts.year, r.obs_ts.month].append((r.obs_ts, r.received_at, r.quote_id, number(r.price_text)))
    settled = {symbol: {m: (max(v), max(q[1] for q in v)) for m, v in months.items()} for symbol, months in by_month.items()}
    final = {(r.symbol, r.period): r for r in quote_jobs.return_ratio_positions(spark, base).collect()}
    got = observed.point_in_time_momentum(spark, base).collect()
    assert len(got) == len(final) > 0
    for r in got:
        start, prices = dt.datetime.combine(r.period, dt.time()), []
        for month in sorted(m for m in by_month[r.symbol] if m < (start.year, start.month)):
            last, complete = settled[r.symbol][month]
            if complete >= start:
                last = max((q for q in by_month[r.symbol][month] if q[1] < start), default=None)
            prices += [last[3]] if last else []
        rets = [b / a - 1 for a, b in zip(prices, prices[1:])]
        quotient = ratio(rets[-1], rets[-13]) if len(rets) >= 13 else None
        want = None if quotient is None else quotient - 1
        assert r.signal_known == (want if want is None else pytest.approx(want, rel=1e-9))
        known = 1.0 if want is not None and want > 0 else 0.0
        f = final[r.symbol, r.period]
        assert (r.ret, r.weight_final, r.weight_known) == (f.ret, f.weight, known)
        assert (r.strategy_ret_known, r.strategy_ret_final) == (known * r.ret, f.weight * r.ret)


def test_betas_pair_each_close_with_the_latest_index_level(spark, base):
    series = clean(read_quotes(spark, base).collect())
    index = series.pop("^QVX", [])
    want = {}
    for symbol, observations in series.items():
        pairs, age = [], 0
        for at, price in {at.date(): (at, price) for at, price in observations}.values():
            i = bisect_right(index, (at, math.inf)) - 1
            if i >= 0:
                pairs.append((price, index[i][1]))
                age = max(age, math.floor((at - index[i][0]).total_seconds()))
        if len(pairs) > 1:
            own, other = (np.array(pairs)[1:] / np.array(pairs)[:-1] - 1).T
            varied = len(other) > 1 and np.ptp(other) > 0
            beta = np.cov(own, other)[0, 1] / np.var(other, ddof=1) if varied else None
            want[symbol] = len(own), beta, np.corrcoef(own, other)[0, 1] if varied and np.ptp(own) > 0 else None, age
    got = {r.symbol: tuple(r)[1:] for r in observed.quote_index_beta(spark, base).collect()}
    assert got.keys() == want.keys()
    for symbol, values in want.items():
        assert got[symbol] == tuple(v if v is None else pytest.approx(v, rel=1e-6, abs=1e-9) for v in values), symbol


def worst(observations):
    """(fall, peak time, trough time, recovery time); the first observation is no peak."""
    peak, found = None, (0.0, None, None, None)
    for at, price in observations[1:]:
        peak = price if peak is None else max(peak, price)
        if price / peak - 1 < found[0]:
            since = max(a for a, p in observations[1:] if p == peak and a < at)
            found = price / peak - 1, since, at, min((a for a, p in observations if a > at and p >= peak), default=None)
    return found


def test_worst_falls_equal_a_plain_walk_through_all_prices(spark, base):
    want = {}
    for symbol, observations in clean(read_quotes(spark, base).collect()).items():
        ends = list({(at.year, at.month): (at, price) for at, price in observations}.values())
        if len(observations) > 1:
            want[symbol] = len(observations), *worst(observations), worst(ends)[0] if len(ends) > 1 else None
    got = {r.symbol: tuple(r)[1:] for r in observed.observed_drawdown(spark, base).collect()}
    assert got == want and len(want) > 2


@pytest.mark.parametrize("stretch", [outliers.STRETCH, 7])
def test_suspects_are_judged_by_their_neighbours(spark, base, tmp_path, monkeypatch, stretch):
    monkeypatch.setattr(outliers, "STRETCH", stretch)
    want, bars = {}, {}
    for symbol, observations in clean(read_quotes(spark, base).collect()).items():
        ends = {(at.year, at.month): at for at, _ in observations}
        for i, (at, price) in enumerate(observations):
            around = [p for _, p in observations[max(0, i - 5) : i + 6]]
            expected = float(np.median(around))
            spread = float(np.median([abs(p - expected) for p in around]))
            if abs(price - expected) > 4.4478 * spread and abs(math.log(price / expected)) > 0.05:
                want[symbol, at] = price, expected, "high" if price > expected else "low", ends[at.year, at.month] == at
            else:
                bars[symbol, dt.date(at.year, at.month, 1)] = price
    got = {(r.symbol, r.obs_ts): tuple(r)[2:] for r in observed.suspect_quotes(spark, base, str(tmp_path / "out")).collect()}
    assert got == want and len(want) > 0
    assert {(r.symbol, r.period): r.price for r in spark.read.parquet(str(tmp_path / "out" / "bars")).collect()} == bars
