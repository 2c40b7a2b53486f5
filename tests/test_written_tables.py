"""The tables that jobs leave behind hold what the single jobs return, also after a second run."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewise.plans import panels, period_prices, quotes
from pricewise.sources import csv_layouts, workspace
from tests.compare import mismatches

STUDIES = {
    "period": (period_prices.period_price_study, {
        "positions": period_prices.price_momentum_positions,
        "comparison": period_prices.strategy_comparison,
        "max_drawdowns": period_prices.max_drawdown,
        "t_test": period_prices.paired_t_test,
        "long_equity": period_prices.study_long_equity,
        "year_over_year": period_prices.annual_yoy_returns,
    }),
    "quotes": (quotes.daily_quote_study, {
        "positions": quotes.return_ratio_positions,
        "comparison": quotes.quote_strategy_comparison,
        "t_test": quotes.quote_paired_t_test,
    }),
    "panels": (panels.panel_study, {
        "index": panels.equal_weight_index,
        "positions": panels.panel_momentum_positions,
        "comparison": panels.panel_comparison_rows,
        "t_test": panels.panel_paired_t_test,
    }),
    "panel comparison": (panels.panel_comparison, {"t_test": panels.panel_paired_t_test}),
    "quote ingest": (quotes.quote_ingest, {"quarantine": quotes.quote_quarantine}),
}


@pytest.mark.parametrize("name", STUDIES)
def test_written_tables_equal_the_single_jobs(spark, data_dir, tmp_path, name):
    study, tables = STUDIES[name]
    base, out = f"{data_dir}/sf0.001", str(tmp_path / "out")
    for _ in range(2):
        study(spark, base, out)
    for table, job in tables.items():
        want = job(spark, base)
        got = spark.read.parquet(f"{out}/{table}").select(*want.columns)
        assert mismatches(got.toPandas(), want.toPandas()) == [], table


def test_lags_are_chosen_on_earlier_years_only(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    returns = period_prices.monthly_returns(spark, base).toPandas().sort_values(["series_code", "period"])
    want = {}
    for code, g in returns.groupby("series_code"):
        price, ret = g.price.to_numpy(), g.ret.to_numpy()
        year, row = np.array([p.year for p in g.period]), np.arange(len(g))
        traded = {}
        for pair in [(n, f) for n in (1, 2, 3) for f in (7, 10, 13, 25)]:
            long = [i >= pair[1] and price[i - pair[0]] > price[i - pair[1]] for i in row]
            traded[pair] = np.where(long, ret, 0.0)
        for y in np.unique(year):
            before, here = (row >= 25) & (year < y), year == y
            if before.sum() >= 12:
                growth = {pair: np.prod(1 + r[before]) for pair, r in traded.items()}
                best = min(pair for pair, value in growth.items() if value >= max(growth.values()) * (1 - 1e-9))
                want[code, y] = (*best, here.sum(), np.prod(1 + traded[best][here]) - 1, np.prod(1 + ret[here]) - 1)
    got = period_prices.walk_forward_study(spark, base, str(tmp_path / "out")).collect()
    assert len(got) == len(want) > 0
    for r in got:
        assert tuple(r)[2:] == pytest.approx(want[r["series_code"], r["year"]], rel=1e-9, abs=1e-12)
    tested = spark.read.parquet(str(tmp_path / "out" / "t_test")).collect()
    assert {r["series_code"]: r["n"] for r in tested} == {c: sum(w[2] for (s, _), w in want.items() if s == c) for c, _ in want}


@pytest.mark.parametrize("rows_per_file", [1_000_000, 50])
def test_files_follow_the_size_of_their_folder(spark, tmp_path, monkeypatch, rows_per_file):
    monkeypatch.setattr(workspace, "ROWS_PER_FILE", rows_per_file)
    rows = [(p, i, f"name {i}", f"T{i}", "s") for p, n in (("large", 200), ("small", 40)) for i in range(n)]
    tidy = spark.createDataFrame(rows, "panel_code string, ordinal int, name string, ticker string, sector string")
    csv_layouts.write_constituents_csv(tidy, str(tmp_path / "list"))
    bars = tidy.select(F.col("panel_code").alias("symbol"), F.date_add(F.lit("2020-01-01").cast("date"), F.col("ordinal")).alias("period"), F.lit(1.0).alias("price"))
    csv_layouts.write_daily_csv(bars, str(tmp_path / "daily"))
    workspace.write_table(tidy, str(tmp_path / "table"), ["panel_code"], spread_by="ticker")
    for folder in ("list/panel_code", "daily/symbol", "table/panel_code"):
        large, small = [len(list(tmp_path.glob(f"{folder}={p}/part-*"))) for p in ("large", "small")]
        assert small == 1 and (large == 1 if rows_per_file > 200 else 1 < large <= 4), folder
    assert sorted(map(tuple, csv_layouts.read_constituents_csv(spark, str(tmp_path / "list")).collect())) == sorted(rows)
    assert csv_layouts.read_daily_csv(spark, str(tmp_path / "daily")).where("price = 1").count() == 240


def test_very_wide_panels_are_read_whole(spark, tmp_path):
    members = [f"M{i}" for i in range(25_000)]
    line = lambda day, shift: ",".join([f"2021-01-{day}", *["NA" if i % 10 == 9 else str(i + shift) for i in range(len(members))]])
    (tmp_path / "P").mkdir()
    (tmp_path / "P" / "part.csv").write_text("\n".join([",".join(["Date", *members]), line(30, 0), line(31, 0.5)]) + "\n")
    back = csv_layouts.read_wide_csv_folder(spark, str(tmp_path)).toPandas().set_index(["period", "member"]).ret
    for day, shift in ((30, 0), (31, 0.5)):
        values = back[datetime.date(2021, 1, day)].reindex(members)
        assert len(back) == 50_000 and all(np.isnan(v) if i % 10 == 9 else v == i + shift for i, v in enumerate(values))


def test_winners_and_losers_leave_their_yearly_figures_and_test(spark, data_dir, tmp_path):
    out = str(tmp_path / "out")
    monthly = panels.winner_loser_study(spark, f"{data_dir}/sf0.001", out).toPandas()
    read = lambda name: spark.read.parquet(f"{out}/{name}").collect()
    annual = {(r["panel_code"], r["strategy"], r["year"]): r["annual_return"] for r in read("annual")}
    monthly["year"] = [p.year for p in monthly.period]
    for strategy, column in (("winners", "winner_ret"), ("losers", "loser_ret"), ("index", "index_ret")):
        for (panel, year), rows in monthly.groupby(["panel_code", "year"]):
            want = None if rows[column].isna().any() else pytest.approx((1 + rows[column]).prod() - 1, rel=1e-9)
            assert annual.pop((panel, strategy, year)) == want
    assert not annual
    for r in read("t_test"):
        rows = monthly[monthly.panel_code == r["panel_code"]]
        d = (rows.index_ret - rows.winner_ret).dropna()
        assert (r["n"], r["t_stat"]) == (len(d), pytest.approx(d.mean() / (d.std() / np.sqrt(len(d))), rel=1e-9))
    chosen = read("winners_and_losers")
    assert chosen and all(r["winner"] or r["loser"] for r in chosen)
