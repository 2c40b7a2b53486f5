"""Small hand-built series that pin the edge cases: gaps, missing members, first-period losses,
zero volatility, warm-up length, zero denominators and degenerate t-tests.

All prices and returns here are invented for the tests.
"""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from pricewise.functions.stats import t_critical, t_two_sided_p
from pricewise.operators import bars as bar_ops
from pricewise.operators import comparison, metrics, momentum
from pricewise.operators.returns import equal_weight_index, simple_returns
from pricewise.sources import csv_layouts

INF = float("inf")


def d(y, m, day=1):
    return dt.date(y, m, day)


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= tol


def test_daily_csv_blanks_gap_and_month_end(spark, tmp_path):
    folder = tmp_path / "daily" / "symbol=AAA"
    os.makedirs(folder)
    (folder / "part-0.csv").write_text(
        "observation_date,VALUE\n2021-01-28,100\n2021-01-29,\n2021-02-01,105\n2021-02-26,110\n2021-03-31,.\n2021-04-30,99\n"
    )
    daily = csv_layouts.read_daily_csv(spark, str(tmp_path / "daily"))
    clean = daily.where(F.col("price").isNotNull()).withColumnRenamed("ts", "obs_ts")
    bars = bar_ops.last_price_bars(clean, ["symbol"], bar_ops.month_start("obs_ts"))
    rets = simple_returns(bars, ["symbol"]).orderBy("period").collect()
    assert [r["period"] for r in rets] == [d(2021, 2), d(2021, 4)]
    assert [round(r["ret"], 9) for r in rets] == [0.1, -0.1]
    assert sorted(r["price"] for r in bars.collect()) == [99.0, 100.0, 110.0]


def test_panel_index_with_missing_members_propagates(spark):
    rows = [
        ("P", d(2021, 1, 31), "AAA", 0.10), ("P", d(2021, 1, 31), "BBB", 0.20), ("P", d(2021, 1, 31), "C-D", 0.30),
        ("P", d(2021, 2, 28), "AAA", None), ("P", d(2021, 2, 28), "BBB", -0.10), ("P", d(2021, 2, 28), "C-D", 0.30),
        ("P", d(2021, 3, 31), "AAA", None), ("P", d(2021, 3, 31), "BBB", float("nan")), ("P", d(2021, 3, 31), "C-D", None),
        ("P", d(2021, 4, 30), "AAA", 0.05), ("P", d(2021, 4, 30), "BBB", None), ("P", d(2021, 4, 30), "C-D", None),
    ]
    df = spark.createDataFrame(rows, "panel_code string, period date, member string, ret double")
    index = equal_weight_index(df, ["panel_code"])
    got = {r["period"]: (r["ret"], r["n_members"]) for r in index.collect()}
    assert approx(got[d(2021, 1, 31)][0], 0.2) and approx(got[d(2021, 2, 28)][0], 0.1)
    assert got[d(2021, 3, 31)] == (None, 0)
    assert approx(got[d(2021, 4, 30)][0], 0.05)
    curve = metrics.equity_curve(index, ["panel_code"]).orderBy("period").collect()
    assert approx(curve[0]["equity"], 1.2) and approx(curve[1]["equity"], 1.32)
    assert curve[2]["equity"] is None and curve[3]["equity"] is None and curve[3]["drawdown"] is None
    yearly = metrics.annual_metrics(index, ["panel_code"]).collect()[0]
    assert yearly["annual_return"] is None and yearly["volatility"] is None and yearly["sharpe"] is None


def test_first_period_loss_is_not_a_drawdown(spark):
    rets = [(d(2020, m), r) for m, r in zip(range(1, 5), [-0.5, 0.2, -0.25, 1.0])]
    df = spark.createDataFrame([("S", p, r) for p, r in rets], "s string, period date, ret double")
    curve = metrics.equity_curve(df, ["s"]).orderBy("period").collect()
    assert [round(r["equity"], 9) for r in curve] == [0.5, 0.6, 0.45, 0.9]
    assert [round(r["drawdown"], 9) + 0.0 for r in curve] == [0.0, 0.0, -0.25, 0.0]
    worst = metrics.equity_curve(df, ["s"]).groupBy("s").agg(*metrics.max_drawdown_aggregates("drawdown")).first()
    assert approx(worst["max_drawdown"], -0.25) and worst["trough_period"] == d(2020, 3)


def test_annual_metrics_partial_flat_and_single_month_years(spark):
    rows = [(d(2020, 1), 0.01), (d(2020, 2), 0.02), (d(2020, 3), 0.03), (d(2021, 1), 0.0), (d(2021, 2), 0.0), (d(2022, 1), 0.05)]
    df = spark.createDataFrame([("S", p, r) for p, r in rows], "s string, period date, ret double")
    got = {r["year"]: r for r in metrics.annual_metrics(df, ["s"]).collect()}
    assert approx(got[2020]["annual_return"], 0.061106) and approx(got[2020]["volatility"], 0.034641)
    assert approx(got[2020]["sharpe"], 5.926501)
    assert got[2021]["annual_return"] == 0.0 and got[2021]["volatility"] == 0.0 and got[2021]["sharpe"] == -INF
    assert approx(got[2022]["annual_return"], 0.05) and got[2022]["volatility"] is None and got[2022]["sharpe"] is None
    assert got[2020]["n_months"] == 3 and got[2022]["n_months"] == 1


def test_price_momentum_warm_up_and_rebased_comparison(spark):
    prices = [50.0] + [100.0] * 13 + [110.0, 121.0, 96.8, 121.0]
    periods = [d(2020 + (i // 12), i % 12 + 1) for i in range(len(prices))]
    bars = spark.createDataFrame([("S", p, x) for p, x in zip(periods, prices)], "series_code string, period date, price double")
    pos = momentum.momentum_positions(simple_returns(bars, ["series_code"]), ["series_code"], basis="price")
    rows = pos.orderBy("period").collect()
    assert len(rows) == 17
    assert all(r["signal"] is None for r in rows[:13]) and rows[13]["signal"] is not None
    comp = comparison.rebased_comparison(pos, ["series_code"]).orderBy("period").collect()
    assert [r["period"] for r in comp] == [d(2021, 3), d(2021, 4), d(2021, 5), d(2021, 6)]
    want = [(0.1, 0.0, 1.1, 1.0, 0.0, 0.0), (0.1, 0.1, 1.21, 1.1, 0.0, 0.0),
            (-0.2, -0.2, 0.968, 0.88, -0.2, -0.2), (0.25, 0.0, 1.21, 0.88, 0.0, -0.2)]
    for r, w in zip(comp, want):
        got = (r["ret_bh"], r["ret_mom"], r["equity_bh"], r["equity_mom"], r["dd_bh"], r["dd_mom"])
        assert all(approx(a, b) for a, b in zip(got, w)), (got, w)
    signals = [r["signal"] for r in rows[13:]]
    assert approx(signals[0], 0.0) and approx(signals[1], 0.1) and approx(signals[2], 0.21) and approx(signals[3], -0.032)
    assert [r["weight"] for r in rows[13:]] == [0.0, 1.0, 1.0, 0.0]


@pytest.mark.parametrize(
    "r1,r13,signal,weight",
    [
        (0.02, 0.01, 1.0, 1.0), (0.01, 0.02, -0.5, 0.0), (-0.02, -0.01, 1.0, 1.0), (0.02, -0.01, -3.0, 0.0),
        (0.01, 0.01, 0.0, 0.0), (0.01, 0.0, INF, 1.0), (-0.01, 0.0, -INF, 0.0), (0.0, 0.0, None, 0.0),
        (0.01, None, None, 0.0),
    ],
)
def test_return_ratio_signal_division_rules(spark, r1, r13, signal, weight):
    # The last row sees r1 one row back and r13 thirteen rows back.
    rets = [0.005, r13] + [0.005] * 11 + [r1, 0.0]
    rows = [("S", d(2000 + i // 12, i % 12 + 1), r) for i, r in enumerate(rets)]
    df = spark.createDataFrame(rows, "s string, period date, ret double")
    last = momentum.momentum_positions(df, ["s"], basis="return").orderBy(F.desc("period")).first()
    assert approx(last["signal"], signal) and last["weight"] == weight


@pytest.mark.parametrize(
    "diffs,n,mean,stderr,t,p,lo,hi",
    [
        ([1.0, 2.0, 3.0, None], 3, 2.0, 0.577350, 3.464102, 0.074180, -0.484138, 4.484138),
        ([0.1, 0.0, 0.0, 0.25], 4, 0.0875, 0.059073, 1.481226, 0.235139, -0.100496, 0.275496),
        ([0.0, 0.0, 0.0], 3, 0.0, 0.0, None, None, None, None),
        ([1.0], 1, 1.0, None, None, None, None, None),
    ],
)
def test_paired_t_test_worked_values(spark, diffs, n, mean, stderr, t, p, lo, hi):
    rows = [("S", i, None if x is None else x, 0.0 if x is not None else None) for i, x in enumerate(diffs)]
    df = spark.createDataFrame(rows, "s string, i int, x double, y double")
    got = comparison.paired_t_test(df, ["s"], "x", "y").first()
    assert got["n"] == n and got["df"] == n - 1
    for key, want in [("mean_diff", mean), ("stderr", stderr), ("t_stat", t), ("p_value", p), ("ci_low", lo), ("ci_high", hi)]:
        assert approx(got[key], want), (key, got[key], want)


def test_t_distribution_against_numeric_integration(spark):
    import numpy as np

    def density(x, k):
        c = math.gamma((k + 1) / 2) / (math.sqrt(k * math.pi) * math.gamma(k / 2))
        return c * (1 + x * x / k) ** (-(k + 1) / 2)

    cases = [(0.5, 1), (2.0, 3), (1.3, 10), (3.1, 40), (2.2, 120)]
    df = spark.createDataFrame(cases, "t double, k long")
    got = df.select(t_two_sided_p("t", "k").alias("p"), t_critical("k").alias("q")).collect()
    for (t, k), row in zip(cases, got):
        xs = np.linspace(0.0, t, 200001)
        inner = np.trapezoid([density(x, k) for x in xs], xs) if hasattr(np, "trapezoid") else np.trapz([density(x, k) for x in xs], xs)
        assert abs(row["p"] - (1.0 - 2.0 * inner)) < 1e-6
        qs = np.linspace(0.0, row["q"], 200001)
        mass = np.trapezoid([density(x, k) for x in qs], qs) if hasattr(np, "trapezoid") else np.trapz([density(x, k) for x in qs], qs)
        assert abs(2.0 * mass - 0.95) < 1e-6


def test_panel_rolling_window_skips_windows_holding_a_missing_month(spark):
    # Fourteen invented months of two members; in month 13 neither has a return.
    rows = []
    for m in range(1, 15):
        period = d(2020 + (m - 1) // 12, (m - 1) % 12 + 1)
        a = None if m == 13 else 0.01 * m
        b = None if m == 13 else float("nan") if m == 2 else -0.005 * m
        rows += [("P", period, "AAA", a), ("P", period, "BBB", b)]
    df = spark.createDataFrame(rows, "panel_code string, period date, member string, ret double")
    index = equal_weight_index(df, ["panel_code"])
    rolled = {r["period"]: r for r in metrics.rolling_metrics(index, ["panel_code"], 12).collect()}
    idx = [r["ret"] for r in index.orderBy("period").collect()]
    assert len(rolled) == 14
    assert all(rolled[p]["rolling_return"] is None for p in sorted(rolled)[:11])
    first = rolled[d(2020, 12)]
    want_return = math.prod(1 + x for x in idx[:12]) - 1
    mean = sum(idx[:12]) / 12
    want_vol = math.sqrt(sum((x - mean) ** 2 for x in idx[:12]) / 11) * math.sqrt(12)
    assert approx(first["rolling_return"], want_return) and approx(first["rolling_volatility"], want_vol)
    assert rolled[d(2021, 1)]["rolling_return"] is None and rolled[d(2021, 2)]["rolling_volatility"] is None


def test_wide_folder_read_finds_panels_and_members_from_the_files(spark, tmp_path):
    # Invented panels whose codes and member names need quoting in paths and columns.
    rows = [
        ("EQ W/1", d(2021, 1, 31), "BRK.B", 0.01), ("EQ W/1", d(2021, 1, 31), "A-B", None),
        ("EQ W/1", d(2021, 2, 28), "BRK.B", -0.02), ("EQ W/1", d(2021, 2, 28), "A-B", 0.03),
        ("P2", d(2021, 1, 31), "X`Y", 0.5),
    ]
    long = spark.createDataFrame(rows, "panel_code string, period date, member string, ret double")
    csv_layouts.write_wide_csv(long, str(tmp_path / "wide"))
    back = csv_layouts.read_wide_csv_folder(spark, str(tmp_path / "wide"))
    got = {(r["panel_code"], r["period"], r["member"]): r["ret"] for r in back.collect()}
    assert got == {(p, per, m): r for p, per, m, r in rows}


def test_rolling_sharpe_full_windows_and_zero_volatility(spark):
    # Invented monthly returns: twelve equal months, then a loss.
    rets = [0.01] * 12 + [-0.05]
    rows = [("S", d(2020 + i // 12, i % 12 + 1), r) for i, r in enumerate(rets)]
    df = spark.createDataFrame(rows, "series_code string, period date, ret double")
    got = [r["rolling_sharpe"] for r in metrics.rolling_sharpe(df, ["series_code"], 12).orderBy("period").collect()]
    assert got[:11] == [None] * 11
    assert got[11] == INF
    window = rets[1:13]
    mean = sum(window) / 12
    vol = math.sqrt(sum((x - mean) ** 2 for x in window) / 11) * math.sqrt(12)
    assert approx(got[12], (mean * 12 - 0.0347) / vol)
