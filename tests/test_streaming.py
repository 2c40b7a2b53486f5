"""The quote tables kept by the stream: order-free, idempotent per batch, restartable, equal to batch jobs.

The quotes below are made up for the test: two symbols, a re-delivery, a late
correction, a blank close and a row arriving months after it was observed.
"""

import datetime as dt

from pyspark.sql import functions as F

from pricewise.operators import bars as bar_ops
from pricewise.operators import quotes as quote_ops
from pricewise.operators.momentum import momentum_positions, position_changes
from pricewise.operators.returns import simple_returns
from pricewise.sources.tables import QUOTES_SCHEMA
from pricewise.streaming.quotes import QuoteTables, quote_stream, run_quote_stream, symbol_bucket
from tests.compare import mismatches


def ts(y, m, d, h=16):
    return dt.datetime(y, m, d, h)


ROWS = [
    (1, "AAA", ts(2020, 1, 30), "10.0", ts(2020, 1, 30, 17), "feed_a"),
    (2, "AAA", ts(2020, 1, 31), "", ts(2020, 1, 31, 17), "feed_a"),
    (3, "AAA", ts(2020, 2, 28), "11.0", ts(2020, 2, 28, 17), "feed_a"),
    (3, "AAA", ts(2020, 2, 28), "11.0", ts(2020, 2, 28, 17), "feed_a"),
    (4, "AAA", ts(2020, 2, 28), "11.5", ts(2020, 3, 2, 9), "correction"),
    (5, "BBB", ts(2020, 1, 31), " 1,200.00 ", ts(2020, 1, 31, 18), "feed_b"),
    (6, "BBB", ts(2020, 2, 27), "NA", ts(2020, 2, 27, 18), "feed_b"),
    (7, "BBB", ts(2020, 2, 26), "1250", ts(2020, 6, 1, 9), "manual"),
    (8, "AAA", ts(2020, 3, 31), "0", ts(2020, 3, 31, 17), "feed_a"),
    (9, "AAA", ts(2020, 4, 30), "12.1", ts(2020, 4, 30, 17), "feed_a"),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, QUOTES_SCHEMA)


def batch_answer(spark, rows):
    raw = frame(spark, rows)
    clean = quote_ops.clean_observations(raw)
    bars = bar_ops.month_end_bars(clean)
    rets = simple_returns(bars, ["symbol"])
    alerts = position_changes(momentum_positions(rets, ["symbol"], basis="return"), ["symbol"])
    return {
        "observations": clean.toPandas(),
        "quarantine": quote_ops.quarantine(raw).select(*quote_ops.QUARANTINE_COLUMNS).toPandas(),
        "bars": bars.select("symbol", "period", "price", "last_obs_ts", "n_obs").toPandas(),
        "returns": rets.select("symbol", "period", "price", "ret").toPandas(),
        "alerts": alerts.where(F.col("action").isNotNull()).select("symbol", "period", "action", "signal").toPandas(),
    }


def test_batches_in_any_order_and_replayed_give_the_batch_answer(spark, tmp_path):
    want = batch_answer(spark, ROWS)
    tables = QuoteTables(spark, str(tmp_path / "tables"))
    cuts = [ROWS[6:], ROWS[:3], ROWS[3:6]]
    for batch_id, rows in enumerate(cuts):
        tables.apply_batch(frame(spark, rows), batch_id)
    # The same batch again, as after a run that failed before committing it.
    tables.apply_batch(frame(spark, cuts[1]), 1)
    for name in ("observations", "quarantine", "bars", "returns", "alerts"):
        assert mismatches(tables.read(name).toPandas(), want[name]) == [], name
    latest = {r["symbol"]: (r["obs_ts"], r["price"]) for r in tables.read("latest").collect()}
    assert latest == {"AAA": (ts(2020, 4, 30), 12.1), "BBB": (ts(2020, 2, 26), 1250.0)}


def test_late_correction_changes_its_month(spark, tmp_path):
    tables = QuoteTables(spark, str(tmp_path / "tables"), ("bars",))
    tables.apply_batch(frame(spark, ROWS[:4]), 0)
    feb = tables.read("bars").where("symbol = 'AAA' AND period = DATE'2020-02-01'").first()
    assert feb["price"] == 11.0
    tables.apply_batch(frame(spark, [ROWS[4]]), 1)
    feb = tables.read("bars").where("symbol = 'AAA' AND period = DATE'2020-02-01'").first()
    assert feb["price"] == 11.5 and feb["n_obs"] == 1


def test_late_row_rewrites_one_year_of_one_bucket_of_bars(spark, tmp_path):
    tables = QuoteTables(spark, str(tmp_path / "tables"), ("bars",))
    years = [(100 + y, symbol, ts(y, 5, 29), "10", ts(y, 5, 29, 17), "feed_a") for y in range(2015, 2020) for symbol in ("AAA", "BBB")]
    # Each symbol's quote in a year of its own must not touch the other symbol's bars of that year.
    late = [(1, "AAA", ts(2016, 7, 29), "11", ts(2020, 1, 2), "manual"), (2, "BBB", ts(2018, 7, 31), "12", ts(2020, 1, 2), "manual")]
    tables.apply_batch(frame(spark, years), 0)
    files = lambda: {p for p in (tmp_path / "tables" / "bars").rglob("year=*/bucket=*/*.parquet")}
    before = files()
    tables.apply_batch(frame(spark, late), 1)
    places = spark.createDataFrame([("AAA",), ("BBB",)], "symbol string").select("symbol", symbol_bucket().alias("b")).collect()
    bucket = {r["symbol"]: r["b"] for r in places}
    assert len(set(bucket.values())) == 2
    rewritten = {(p.parts[-3], p.parts[-2]) for p in before ^ files()}
    assert rewritten == {("year=2016", f"bucket={bucket['AAA']}"), ("year=2018", f"bucket={bucket['BBB']}")}
    want = bar_ops.month_end_bars(quote_ops.clean_observations(frame(spark, years + late)))
    columns = ["symbol", "period", "price", "last_obs_ts", "n_obs"]
    assert mismatches(tables.read("bars").toPandas(), want.select(*columns).toPandas()) == []


def test_stream_stopped_and_restarted_loses_and_repeats_nothing(spark, tmp_path):
    landing, out, checkpoint = str(tmp_path / "landing"), str(tmp_path / "tables"), str(tmp_path / "checkpoint")
    want = batch_answer(spark, ROWS)
    for wave in (ROWS[:5], ROWS[5:]):
        frame(spark, wave).repartition(2).write.mode("append").parquet(landing)
        query = run_quote_stream(spark, quote_stream(spark, landing, files_per_batch=1), out, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    tables = QuoteTables(spark, out)
    for name in ("observations", "bars", "returns", "quarantine"):
        assert mismatches(tables.read(name).toPandas(), want[name]) == [], name


def test_finer_month_buckets_give_the_same_tables(spark, tmp_path):
    want = batch_answer(spark, ROWS)
    tables = QuoteTables(spark, str(tmp_path / "tables"), month_buckets=4, buckets=3)
    for batch_id, rows in enumerate([ROWS[4:], ROWS[:4]]):
        tables.apply_batch(frame(spark, rows), batch_id)
    for name in ("observations", "quarantine", "bars", "returns", "alerts"):
        assert mismatches(tables.read(name).toPandas(), want[name]) == [], name


def test_crash_during_partition_swap_is_repaired_by_the_replay(spark, tmp_path, monkeypatch):
    import glob
    import posixpath
    import shutil

    import pricewise.streaming.quotes as stream_quotes
    from pricewise.streaming.partitions import stage_path, write_stage

    want = batch_answer(spark, ROWS)
    out = str(tmp_path / "tables")
    tables = QuoteTables(spark, out)
    tables.apply_batch(frame(spark, ROWS[4:]), 0)

    original = stream_quotes.replace_partitions

    def crash_mid_swap(spark_, table, columns, batch_id, build):
        if batch_id == 1 and table.endswith("observations"):
            write_stage(build(), stage_path(table, batch_id))
            # The swap had removed January before the process died.
            shutil.rmtree(glob.glob(posixpath.join(table, "month=2020-01-01"))[0])
            raise RuntimeError("crash made up for the test")
        return original(spark_, table, columns, batch_id, build)

    monkeypatch.setattr(stream_quotes, "replace_partitions", crash_mid_swap)
    try:
        tables.apply_batch(frame(spark, ROWS[:4]), 1)
    except RuntimeError:
        pass
    monkeypatch.setattr(stream_quotes, "replace_partitions", original)
    QuoteTables(spark, out).apply_batch(frame(spark, ROWS[:4]), 1)
    for name in ("observations", "quarantine", "bars", "returns", "alerts"):
        assert mismatches(tables.read(name).toPandas(), want[name]) == [], name


def test_a_merge_writes_no_file_for_every_task_and_partition(spark, tmp_path):
    from pricewise.streaming.partitions import replace_partitions

    table = str(tmp_path / "table")
    rows = spark.range(4000).selectExpr("id", "cast(id % 20 as int) AS bucket").repartition(8, "id")
    replace_partitions(spark, table, ["bucket"], 0, lambda: rows)
    assert len(list(tmp_path.glob("table/bucket=*/*.parquet"))) == 20
    assert spark.read.parquet(table).where("id % 20 = bucket").count() == 4000


def test_observations_are_sorted_once_and_moved_once_in_a_merge(spark, tmp_path, monkeypatch):
    import pricewise.streaming.quotes as stream_quotes

    plans = {}
    original = stream_quotes.replace_partitions

    def noted(spark_, table, columns, batch_id, build):
        plans[table.rsplit("/", 1)[-1]] = build()._jdf.queryExecution().executedPlan().toString()
        original(spark_, table, columns, batch_id, build)

    monkeypatch.setattr(stream_quotes, "replace_partitions", noted)
    tables = QuoteTables(spark, str(tmp_path / "tables"), ("observations",))
    for batch_id, rows in enumerate([ROWS[4:], ROWS[:4]]):
        tables.apply_batch(frame(spark, rows), batch_id)
        assert plans["observations"].count("Exchange ") == 1
        assert plans["observations"].count("Sort ") == 1
    assert mismatches(tables.read("observations").toPandas(), batch_answer(spark, ROWS)["observations"]) == []


def test_rows_staged_by_partition_are_not_moved_again(spark, tmp_path):
    from pricewise.streaming.partitions import _is_dealt

    rows = spark.range(4000).selectExpr("id", "cast(id % 20 as int) AS bucket")
    for name, dealt in (("bucket", True), ("id", False)):
        rows.repartition(8, name).write.parquet(str(tmp_path / name))
        assert _is_dealt(spark.read.parquet(str(tmp_path / name)), ["bucket"]) is dealt
