"""Jobs without reference SQL, checked against brute-force recomputation or against each other."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricewise.operators import comparison, resampling
from pricewise.plans import panels, period_prices, quotes
from tests.compare import duck_tables, mismatches


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def _p(df, order):
    return df.toPandas().sort_values(order).reset_index(drop=True)


def test_lag_grid_pair_one_thirteen_reproduces_paired_t_test(spark, sf):
    grid = period_prices.lag_grid_sweep(spark, sf).where("near = 1 AND far = 13").drop("near", "far")
    test = period_prices.paired_t_test(spark, sf).select("series_code", "n", "mean_diff", "t_stat", "p_value")
    assert mismatches(grid.toPandas(), test.toPandas()) == []
    assert grid.select("series_code").distinct().count() == period_prices.lag_grid_sweep(spark, sf).select("series_code").distinct().count()


def test_panel_lag_grid_pair_one_thirteen_reproduces_panel_t_test(spark, sf):
    grid = panels.panel_lag_grid_sweep(spark, sf)
    pair = grid.where("near = 1 AND far = 13").drop("near", "far")
    test = panels.panel_paired_t_test(spark, sf).select("panel_code", "n", "mean_diff", "t_stat", "p_value")
    assert mismatches(pair.toPandas(), test.toPandas()) == []
    assert grid.select("near", "far").distinct().count() == 12


def test_lag_grid_matches_brute_force_per_pair(spark, sf):
    rets = period_prices.monthly_returns(spark, sf).toPandas()
    got = period_prices.lag_grid_sweep(spark, sf).toPandas().set_index(["series_code", "near", "far"])
    for code, g in rets.groupby("series_code"):
        g = g.sort_values("period").reset_index(drop=True)
        for near in (1, 2, 3):
            for far in (7, 10, 13, 25):
                sig = g["price"].shift(near) / g["price"].shift(far) - 1
                w = (sig > 0).astype(float)
                d = (g["ret"] - w * g["ret"])[far:]
                if len(d) == 0:
                    assert (code, near, far) not in got.index
                    continue
                row = got.loc[(code, near, far)]
                assert row["n"] == len(d) and math.isclose(row["mean_diff"], d.mean(), rel_tol=1e-9, abs_tol=1e-12)
                if len(d) > 1 and d.std(ddof=1) > 0:
                    assert math.isclose(row["t_stat"], d.mean() / (d.std(ddof=1) / math.sqrt(len(d))), rel_tol=1e-7)


def test_scorecard_agrees_with_its_parts(spark, sf):
    card = _p(period_prices.strategy_scorecard(spark, sf), ["series_code"])
    test = _p(period_prices.paired_t_test(spark, sf), ["series_code"])
    mdd = period_prices.max_drawdown(spark, sf).toPandas().pivot(index="series_code", columns="strategy", values="max_drawdown")
    pos = period_prices.price_momentum_positions(spark, sf).toPandas()
    for _, row in card.iterrows():
        g = pos[pos.series_code == row.series_code].sort_values("period")
        assert row.n_months == len(g)
        assert math.isclose(row.total_bh, np.prod(1 + g.ret) - 1, rel_tol=1e-9)
        assert math.isclose(row.total_mom, np.prod(1 + g.strategy_ret) - 1, rel_tol=1e-9)
        assert math.isclose(row.invested_share, g.weight.mean(), rel_tol=1e-12)
        assert math.isclose(row.mdd_bh, mdd.loc[row.series_code, "buy_and_hold"], rel_tol=1e-12)
        assert math.isclose(row.mdd_mom, mdd.loc[row.series_code, "momentum"], rel_tol=1e-12)
    assert np.allclose(card.t_stat.astype(float), test.t_stat.astype(float), equal_nan=True)


def test_top_momentum_edge_is_the_smallest_t_statistics(spark, sf):
    tests = quotes.quote_paired_t_test(spark, sf).where(F.col("t_stat").isNotNull()).toPandas()
    want = tests.sort_values(["t_stat", "symbol"]).head(10).reset_index(drop=True)
    got = quotes.top_momentum_edge(spark, sf).toPandas().sort_values("rank").reset_index(drop=True)
    assert list(got["rank"]) == list(range(1, len(want) + 1))
    assert list(got.symbol) == list(want.symbol)
    assert np.allclose(got.t_stat, want.t_stat)


def test_yearly_leaders_brute_force(spark, sf):
    rets = period_prices.monthly_returns(spark, sf).toPandas()
    rets["year"] = rets.period.map(lambda p: p.year)
    yearly = rets.groupby(["series_code", "year"]).agg(n=("ret", "size"), ar=("ret", lambda r: np.prod(1 + r) - 1)).reset_index()
    yearly = yearly[yearly.n == 12].sort_values(["year", "ar", "series_code"], ascending=[True, False, True])
    want = yearly.groupby("year").head(5)
    got = period_prices.yearly_leaders(spark, sf).toPandas().sort_values(["year", "rank"])
    assert list(zip(got.year, got.series_code)) == list(zip(want.year, want.series_code))


def test_approx_distinct_symbols_within_bounds(spark, sf):
    exact = duck_tables(sf, ["quotes"]).sql(
        "SELECT CAST(date_trunc('month', obs_ts) AS DATE) AS period, count(DISTINCT symbol) AS n FROM quotes GROUP BY 1"
    ).df()
    got = quotes.approx_distinct_symbols(spark, sf).toPandas()
    merged = got.assign(period=got.period.astype(str)).merge(exact.assign(period=exact.period.astype(str)), on="period")
    assert len(merged) == len(exact) == len(got)
    for _, r in merged.iterrows():
        assert (r.n_symbols == r.n) if r.n < 100 else abs(r.n_symbols - r.n) <= 0.05 * r.n


def test_approx_return_quantiles_rank_error(spark, sf):
    got = panels.approx_return_quantiles(spark, sf).toPandas()
    rets = panels.usable_returns(spark, sf).where(F.col("ret").isNotNull()).toPandas()
    rets["year"] = rets.period.map(lambda p: p.year)
    for _, row in got.iterrows():
        vals = np.sort(rets[(rets.panel_code == row.panel_code) & (rets.year == row.year)].ret.to_numpy())
        assert row.n == len(vals)
        for p, col in [(0.01, "q01"), (0.05, "q05"), (0.5, "q50"), (0.95, "q95")]:
            v = row[col]
            assert v in vals
            lo, hi = np.searchsorted(vals, v, "left") + 1, np.searchsorted(vals, v, "right")
            target = p * len(vals)
            slack = 0.001 * len(vals) + 1
            assert lo - slack <= target <= hi + slack


def test_bootstrap_matches_numpy_with_the_same_draws(spark, sf):
    pos = period_prices.price_momentum_positions(spark, sf)
    reps = 40
    got = resampling.sharpe_gap_interval(pos, ["series_code"], replicates=reps).toPandas().set_index("series_code")
    # Recompute each replicate from the same seeded Poisson counts, in pandas.
    u = F.pmod(F.xxhash64(F.lit(20240101), F.col("series_code"), F.col("period"), F.col("b")), F.lit(2**53)) / F.lit(float(2**53))
    draws = (
        pos.select("series_code", "period", "ret", "strategy_ret", F.explode(F.sequence(F.lit(0), F.lit(reps - 1))).alias("b"))
        .withColumn("w", resampling._poisson_one(u).cast("double"))
        .toPandas()
    )

    def sharpe(w, r):
        sw = w.sum()
        m = (w * r).sum() / sw
        var = ((w * r * r).sum() - sw * m * m) / (sw - 1)
        vol = math.sqrt(max(var, 0.0)) * math.sqrt(12)
        num = m * 12 - 0.0347
        return num / vol if vol > 0 else (math.copysign(math.inf, num) if num != 0 else None)

    for code, g in draws.groupby("series_code"):
        gaps = []
        for _, rep in g.groupby("b"):
            rep = rep[rep.w > 0]
            a, b = sharpe(rep.w, rep.ret), sharpe(rep.w, rep.strategy_ret)
            if a is not None and b is not None and math.isfinite(a - b):
                gaps.append(a - b)
        row = got.loc[code]
        assert row.n_replicates == len(gaps)
        assert math.isclose(row.ci_low, np.percentile(gaps, 2.5), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(row.ci_high, np.percentile(gaps, 97.5), rel_tol=1e-9, abs_tol=1e-12)


def test_results_ignore_row_order_and_partitioning(spark, sf):
    from pricewise.operators import bars as bar_ops
    from pricewise.operators.momentum import momentum_positions
    from pricewise.operators.returns import simple_returns
    from pricewise.sources.tables import read_monthly_prices

    def pipeline(raw):
        bars = bar_ops.labelled_bars(raw, ["series_code"])
        pos = momentum_positions(simple_returns(bars, ["series_code"]), ["series_code"])
        return comparison.rebased_comparison(pos, ["series_code"]).toPandas()

    raw = read_monthly_prices(spark, sf)
    shuffled = raw.withColumn("_r", F.rand(7)).repartition(5).orderBy("_r").drop("_r")
    assert mismatches(pipeline(shuffled), pipeline(raw)) == []


def test_adding_a_series_changes_no_other(spark, sf):
    from pricewise.operators import metrics
    from pricewise.operators.returns import simple_returns

    bars = period_prices.monthly_bars(spark, sf)
    extra = bars.where(F.col("series_code") == bars.first()["series_code"]).withColumn("series_code", F.lit("PX_ZZZZ")).withColumn(
        "price", F.col("price") * 3.0
    )
    base = metrics.annual_metrics(simple_returns(bars, ["series_code"]), ["series_code"]).toPandas()
    more = metrics.annual_metrics(simple_returns(bars.unionByName(extra), ["series_code"]), ["series_code"]).toPandas()
    assert mismatches(more[more.series_code != "PX_ZZZZ"], base) == []


def test_drawdowns_between_minus_one_and_zero(spark, sf):
    curve = period_prices.equity_drawdown_curve(spark, sf)
    bad = curve.where((F.col("drawdown") > 0) | (F.col("drawdown") <= -1)).count()
    assert bad == 0


def test_swapping_t_test_inputs_negates_t(spark, sf):
    comp = period_prices.strategy_comparison(spark, sf)
    ab = comparison.paired_t_test(comp, ["series_code"], "ret_bh", "ret_mom").toPandas().sort_values("series_code")
    ba = comparison.paired_t_test(comp, ["series_code"], "ret_mom", "ret_bh").toPandas().sort_values("series_code")
    assert np.allclose(ab.t_stat.astype(float), -ba.t_stat.astype(float), equal_nan=True)
    assert np.allclose(ab.p_value.astype(float), ba.p_value.astype(float), equal_nan=True)


def test_studies_agree_with_the_single_jobs(spark, sf, tmp_path):
    study = period_prices.period_price_study(spark, sf, str(tmp_path / "period")).toPandas()
    mom = study[study.strategy == "momentum"].drop(columns="strategy")
    report = period_prices.momentum_report(spark, sf).drop("n_months", "invested_months").toPandas()
    assert mismatches(mom[report.columns], report) == []
    bh = study[study.strategy == "buy_and_hold"]
    bh_report = period_prices.buy_and_hold_report(spark, sf).toPandas()
    assert mismatches(bh[["series_code", "year", "volatility", "sharpe"]], bh_report[["series_code", "year", "volatility", "sharpe"]]) == []
    yoy = period_prices.annual_yoy_returns(spark, sf).toPandas()
    want = bh[["series_code", "year"]].merge(yoy, "left", ["series_code", "year"]).rename(columns={"ret": "annual_return"})
    assert mismatches(bh[["series_code", "year", "annual_return"]], want) == []

    panel = panels.panel_study(spark, sf, str(tmp_path / "panel")).toPandas()
    pos = panels.panel_momentum_positions(spark, sf).toPandas()
    pos["year"] = pos.period.map(lambda p: p.year)
    for (code, year), g in pos.groupby(["panel_code", "year"]):
        row = panel[(panel.panel_code == code) & (panel.year == year) & (panel.strategy == "buy_and_hold")].iloc[0]
        if g.ret.isna().any():
            assert row.isna()[["annual_return", "volatility", "sharpe"]].all()
        else:
            assert math.isclose(row.annual_return, np.prod(1 + g.ret) - 1, rel_tol=1e-9, abs_tol=1e-12)


def test_quote_study_matches_its_building_blocks(spark, data_dir, tmp_path):
    small = f"{data_dir}/sf0.001"
    study = quotes.daily_quote_study(spark, small, str(tmp_path / "quotes")).toPandas()
    pos = quotes.quote_positions(spark, small).toPandas()
    pos["year"] = pos.period.map(lambda p: p.year)
    assert len(study) == 2 * pos.groupby(["symbol", "year"]).ngroups
    for (sym, year), g in pos.groupby(["symbol", "year"]):
        row = study[(study.symbol == sym) & (study.year == year) & (study.strategy == "momentum")].iloc[0]
        assert math.isclose(row.annual_return, np.prod(1 + g.strategy_ret) - 1, rel_tol=1e-9, abs_tol=1e-12)


def test_panel_exports_round_trip(spark, data_dir, tmp_path):
    from pricewise.operators.constituents import tidy_constituents
    from pricewise.plans import layouts
    from pricewise.sources.tables import read_constituents, read_monthly_prices

    small = f"{data_dir}/sf0.001"
    source = panels.usable_returns(spark, small).toPandas()
    wide = panels.panel_wide_export(spark, small, str(tmp_path / "wide")).toPandas()
    assert mismatches(wide, source) == []
    sources = {
        "daily": quotes.quote_bars(spark, small).select("symbol", "period", "price"),
        "year_month": read_monthly_prices(spark, small),
        "constituents": tidy_constituents(read_constituents(spark, small)),
        "wide": panels.usable_returns(spark, small),
    }
    folder = str(tmp_path / "csv")
    layouts.write_text_layouts(folder, **sources)
    scanned = layouts.read_text_layouts(spark, folder)
    assert set(scanned) == set(layouts.LAYOUTS)
    kept = layouts.verify_round_trip(scanned, sources).toPandas()
    assert mismatches(kept, source, rel=1e-12) == []
    daily = scanned["daily"].withColumnRenamed("ts", "period").toPandas()
    assert mismatches(daily, sources["daily"].toPandas(), rel=1e-12) == []


def test_round_trip_check_rejects_a_short_read(spark, data_dir, tmp_path):
    from pricewise.plans import layouts

    small = f"{data_dir}/sf0.001"
    long_returns = panels.usable_returns(spark, small)
    bars = quotes.quote_bars(spark, small).select("symbol", "period", "price")
    sources = {"daily": bars, "year_month": bars, "constituents": bars, "wide": long_returns}
    scanned = {"daily": bars.limit(1), "year_month": bars, "constituents": bars, "wide": long_returns}
    with pytest.raises(layouts.LayoutMismatchError):
        layouts.verify_round_trip(scanned, sources)


def test_duplicate_member_keys_fail_ingest(spark, tmp_path):
    # Two rows for the same panel, month and member: made up for the test.
    rows = [("EQWTST", "2020-01-31", "AAA", 0.01), ("EQWTST", "2020-01-31", "AAA", 0.02)]
    df = spark.createDataFrame(rows, "panel_code string, period_end string, member string, ret double").withColumn(
        "period_end", F.to_date("period_end")
    )
    df.write.parquet(str(tmp_path / "member_returns.parquet"))
    with pytest.raises(panels.DuplicateKeyError):
        panels.panel_returns_ingest(spark, str(tmp_path), str(tmp_path / "out"))


def _t_stat(d):
    d = d.dropna()
    if len(d) < 2 or d.std(ddof=1) == 0:
        return None
    return d.mean() / (d.std(ddof=1) / math.sqrt(len(d)))


def test_sector_paired_t_test_brute_force(spark, sf):
    index = panels.sector_equal_weight_index(spark, sf).toPandas()
    got = panels.sector_paired_t_test(spark, sf).toPandas()
    got["sector"] = got.sector.fillna("<none>")
    got = got.set_index(["panel_code", "sector"])
    index["sector"] = index.sector.fillna("<none>")
    for (code, sector), g in index.groupby(["panel_code", "sector"]):
        g = g.sort_values("period").reset_index(drop=True)
        r1, r13 = g.ret.shift(1), g.ret.shift(13)
        sig = np.where(r13 != 0, r1 / r13 - 1, np.where(r1 > 0, np.inf, np.where(r1 < 0, -np.inf, np.nan)))
        w = np.where(sig > 0, 1.0, 0.0)
        mom = np.where(g.ret.isna(), np.nan, w * g.ret)
        d = (g.ret - mom)[13:]
        if d.notna().sum() == 0:
            assert (code, sector) not in got.index
            continue
        row = got.loc[(code, sector)]
        assert row.n == d.notna().sum()
        want = _t_stat(d)
        assert (row.t_stat is None or math.isnan(row.t_stat)) if want is None else math.isclose(row.t_stat, want, rel_tol=1e-7)


def test_member_scorecard_brute_force(spark, sf):
    series = panels.member_series(spark, sf).toPandas()
    got = panels.member_scorecard(spark, sf).toPandas().set_index(["panel_code", "member"])
    assert len(got) == series.groupby(["panel_code", "member"]).ngroups
    for (code, member), g in series.groupby(["panel_code", "member"]):
        g = g.sort_values("period").reset_index(drop=True)
        r1, r13 = g.ret.shift(1), g.ret.shift(13)
        sig = np.where(r13 != 0, r1 / r13 - 1, np.where(r1 > 0, np.inf, np.where(r1 < 0, -np.inf, np.nan)))
        w = np.where(sig > 0, 1.0, 0.0)
        row = got.loc[(code, member)]
        assert row.n_months == len(g)
        assert math.isclose(row.total_bh, np.prod(1 + g.ret) - 1, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(row.total_mom, np.prod(1 + w * g.ret) - 1, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(row.invested_share, w.mean(), rel_tol=1e-12)
        equity = np.cumprod(1 + g.ret.to_numpy())
        peak = np.maximum.accumulate(equity)
        with np.errstate(invalid="ignore", divide="ignore"):
            dd = np.where(peak != 0, (equity - peak) / peak, np.nan)
        want = np.nanmin(dd) if not np.all(np.isnan(dd)) else None
        assert (row.mdd_bh is None or math.isnan(row.mdd_bh)) if want is None else math.isclose(row.mdd_bh, want, rel_tol=1e-9, abs_tol=1e-12)


def test_studies_from_text_files_match_the_table_studies(spark, data_dir, tmp_path):
    from pricewise.plans import studies
    from pricewise.plans.layouts import csv
    from pricewise.operators import quotes as quote_ops
    from pricewise.sources.tables import read_quotes

    small = f"{data_dir}/sf0.001"
    # daily prices exported one folder per symbol, read back and studied
    clean = quote_ops.clean_observations(read_quotes(spark, small))
    daily = clean.select("symbol", F.col("obs_ts").cast("date").alias("period"), "price")
    csv.write_daily_csv(daily, str(tmp_path / "daily"))
    observations = csv.read_daily_csv(spark, str(tmp_path / "daily"))
    from_files = studies.daily_price_study(observations, ["symbol"], str(tmp_path / "s1")).toPandas()
    from_tables = quotes.daily_quote_study(spark, small, str(tmp_path / "s2")).toPandas()
    assert mismatches(from_files, from_tables) == []

    # one wide return file per panel, members discovered from its header
    long_returns = panels.usable_returns(spark, small)
    layout = csv.write_wide_csv(long_returns, str(tmp_path / "wide"))
    frames = [csv.read_wide_csv_file(spark, csv._panel_folder(str(tmp_path / "wide"), p), p) for p in layout]
    wide = frames[0]
    for f in frames[1:]:
        wide = wide.unionByName(f)
    from_wide = studies.return_panel_study(wide, ["panel_code"], str(tmp_path / "s3")).toPandas()
    from_long = panels.panel_study(spark, small, str(tmp_path / "s4")).toPandas()
    assert mismatches(from_wide, from_long) == []


def test_wide_layouts_round_trip_many_panels(spark, tmp_path):
    from pricewise.sources import csv_layouts as csv

    # Five panels with dotted member names and missing returns, made up for the test.
    rows = [
        (f"P{p}", f"2020-{m:02d}-28", f"M{p}{k}.X", (p * 7 + m * 3 + k) / 100.0 if (p + m + k) % 4 else None)
        for p in range(5) for m in range(1, 7) for k in range(3)
    ]
    df = spark.createDataFrame(rows, "panel_code string, period string, member string, ret double").withColumn(
        "period", F.to_date("period")
    )
    want = df.toPandas()
    assert mismatches(csv.export_wide_panels(df, str(tmp_path / "pq")).toPandas(), want) == []
    layout = csv.write_wide_csv(df, str(tmp_path / "csv"))
    assert mismatches(csv.read_wide_csv(spark, str(tmp_path / "csv"), layout).toPandas(), want) == []


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_one_aggregate_closes_equal_clean_then_last(spark, data_dir, dataset):
    base = f"{data_dir}/{dataset}"
    two_step = quotes.quote_bars(spark, base).select("symbol", "period", "price", "last_obs_ts").toPandas()
    one_step = quotes.quote_closes(spark, base).toPandas()
    assert len(one_step) == len(two_step)
    assert mismatches(one_step, two_step, rel=0) == []


def test_one_aggregate_closes_pick_latest_version_of_latest_observation(spark):
    from pricewise.operators import bars as bar_ops
    from pricewise.operators.quotes import last_clean_prices

    # Invented feed rows: a restated month-end quote, an invalid later quote, copies and a blank month.
    rows = [
        (1, "AAA", "2021-01-29 16:00:00", "10.0", "2021-01-29 16:00:01", "s1"),
        (2, "AAA", "2021-01-29 16:00:00", "10.5", "2021-02-02 09:00:00", "s2"),
        (3, "AAA", "2021-01-31 16:00:00", "n/a", "2021-01-31 16:00:01", "s1"),
        (4, "AAA", "2021-01-15 16:00:00", "9.0", "2021-03-01 00:00:00", "s1"),
        (5, "AAA", "2021-02-26 16:00:00", "1,100.0", "2021-02-26 16:00:01", "s1"),
        (5, "AAA", "2021-02-26 16:00:00", "1,100.0", "2021-02-26 16:00:01", "s1"),
        (6, "AAA", "2021-03-31 16:00:00", "-1", "2021-03-31 16:00:01", "s1"),
        (7, "BBB", "2021-01-29 16:00:00", "5", "2021-01-29 16:00:01", "s1"),
        (8, "BBB", "2021-01-29 16:00:00", "6", "2021-01-29 16:00:01", "s1"),
    ]
    df = spark.createDataFrame(rows, "quote_id long, symbol string, obs_ts string, price_text string, received_at string, source string")
    df = df.withColumn("obs_ts", F.to_timestamp_ntz("obs_ts")).withColumn("received_at", F.to_timestamp_ntz("received_at"))
    got = {(r["symbol"], str(r["period"])): r["price"] for r in last_clean_prices(df, bar_ops.month_start("obs_ts")).collect()}
    assert got == {("AAA", "2021-01-01"): 10.5, ("AAA", "2021-02-01"): 1100.0, ("BBB", "2021-01-01"): 6.0}


RISK_FREE = 0.0347


def _momentum_returns(ret: pd.Series) -> np.ndarray:
    r1, r13 = ret.shift(1), ret.shift(13)
    with np.errstate(divide="ignore", invalid="ignore"):
        sig = np.where(r13 != 0, r1 / r13 - 1, np.where(r1 > 0, np.inf, np.where(r1 < 0, -np.inf, np.nan)))
    w = np.where(sig > 0, 1.0, 0.0)
    return np.where(ret.isna(), np.nan, w * ret)


def _yearly(r: pd.Series) -> tuple:
    if r.isna().any():
        return None, None, None
    total = float(np.prod(1 + r) - 1)
    if len(r) < 2:
        return total, None, None
    vol = float(r.std(ddof=1) * math.sqrt(12))
    excess = float(r.mean() * 12 - RISK_FREE)
    if vol == 0:
        sharpe = None if excess == 0 else math.copysign(math.inf, excess)
    else:
        sharpe = excess / vol
    return total, vol, sharpe


def _same(got, want, rel=1e-9):
    missing = got is None or (isinstance(got, float) and math.isnan(got))
    if want is None:
        return missing
    if missing:
        return False
    if math.isinf(want):
        return got == want
    return math.isclose(got, want, rel_tol=rel, abs_tol=1e-12)


def _check_study(got: pd.DataFrame, series: pd.DataFrame, keys: list[str]):
    got = got.set_index([*keys, "strategy", "year"]).sort_index()
    seen = 0
    for key, g in series.groupby(keys):
        key = key if isinstance(key, tuple) else (key,)
        g = g.sort_values("period").reset_index(drop=True)
        g["mom"] = _momentum_returns(g.ret)
        g["year"] = g.period.map(lambda p: p.year)
        for year, y in g.groupby("year"):
            for strategy, col in (("buy_and_hold", "ret"), ("momentum", "mom")):
                row = got.loc[(*key, strategy, year)]
                want = _yearly(y[col])
                for name, value in zip(("annual_return", "volatility", "sharpe"), want):
                    assert _same(row[name], value), (key, strategy, year, name, row[name], value)
                seen += 1
    assert seen == len(got)


def test_member_momentum_study_brute_force(spark, sf):
    series = panels.member_series(spark, sf).toPandas()
    _check_study(panels.member_momentum_study(spark, sf).toPandas(), series, ["panel_code", "member"])


def test_sector_momentum_study_brute_force(spark, sf):
    index = panels.sector_equal_weight_index(spark, sf).toPandas()
    index["sector"] = index.sector.fillna("<none>")
    got = panels.sector_momentum_study(spark, sf).toPandas()
    got["sector"] = got.sector.fillna("<none>")
    _check_study(got, index, ["panel_code", "sector"])


def _student_two_sided_p(t: float, df: int) -> float:
    # Simpson's rule on the Student t density from 0 to |t|.
    x = np.linspace(0.0, abs(t), 200001)
    log_c = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    f = np.exp(log_c - (df + 1) / 2 * np.log1p(x * x / df))
    h = x[1] - x[0]
    area = h / 3 * (f[0] + f[-1] + 4 * f[1:-1:2].sum() + 2 * f[2:-1:2].sum())
    return max(0.0, 1.0 - 2.0 * area)


def test_panel_paired_t_test_brute_force(spark, sf):
    index = panels.equal_weight_index(spark, sf).toPandas()
    got = panels.panel_paired_t_test(spark, sf).toPandas().set_index("panel_code")
    checked = 0
    for code, g in index.groupby("panel_code"):
        g = g.sort_values("period").reset_index(drop=True)
        d = (g.ret - _momentum_returns(g.ret))[13:].dropna()
        if d.empty:
            assert code not in got.index
            continue
        row = got.loc[code]
        assert row.n == len(d) and row.df == len(d) - 1
        assert _same(row.mean_diff, float(d.mean()))
        if len(d) < 2 or d.std(ddof=1) == 0:
            assert _same(row.t_stat, None)
            continue
        stderr = d.std(ddof=1) / math.sqrt(len(d))
        t = d.mean() / stderr
        assert _same(row.stderr, stderr) and _same(row.t_stat, t)
        assert math.isclose(row.p_value, _student_two_sided_p(t, len(d) - 1), rel_tol=1e-6, abs_tol=1e-9)
        q = (row.ci_high - row.mean_diff) / stderr
        assert math.isclose(row.mean_diff - row.ci_low, row.ci_high - row.mean_diff, rel_tol=1e-9)
        assert math.isclose(1.0 - _student_two_sided_p(q, len(d) - 1), 0.95, abs_tol=1e-6)
        checked += 1
    assert checked > 0
