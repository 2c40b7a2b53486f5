"""Files with impossible values, incomplete histories and merges that a crash broke off."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pricewise.functions.stats import t_critical
from pricewise.operators import metrics
from pricewise.plans import layouts
from pricewise.sources import csv_layouts
from pricewise.streaming import partitions


def test_plain_files_are_series_of_their_own(spark, tmp_path):
    for name, price in (("a", "1.5"), ("b", "2.5")):
        (tmp_path / f"{name}.csv").write_text(f"observation_date,VALUE\n2021-02-01,{price}\n2021-02-30,1\nn/a,1\n")
    both = [csv_layouts.read_daily_csv(spark, str(tmp_path / f"{n}.csv"), name=n) for n in "ab"]
    rows = both[0].union(both[1]).where("ts IS NOT NULL").collect()
    assert {(r["symbol"], r["ts"], r["price"]) for r in rows} == {("a", dt.date(2021, 2, 1), 1.5), ("b", dt.date(2021, 2, 1), 2.5)}


def test_member_names_may_hold_commas(spark, tmp_path):
    (tmp_path / "panel.csv").write_text('Date,"A,B",CCC\n2021-01-31,0.1,0.2\n2021-02-30,0.3,NA\n')
    rows = csv_layouts.read_wide_csv_file(spark, str(tmp_path / "panel.csv"), "P").where("period IS NOT NULL").collect()
    assert {r["member"]: r["ret"] for r in rows} == {"A,B": 0.1, "CCC": 0.2}


def test_wide_panels_keep_awkward_member_names_apart(spark, tmp_path):
    names = ["A", "a", "period", "Date", "x,y", 'say "hi"', "b.c-d", " e "]
    rows = [("P", dt.date(2021, m, 28), name, m + i / 10) for i, name in enumerate(names) for m in (1, 2) if (name, m) != ("a", 2)]
    long = spark.createDataFrame(rows, "panel_code string, period date, member string, ret double")
    want = {(n, dt.date(2021, m, 28)): None if (n, m) == ("a", 2) else m + i / 10 for i, n in enumerate(names) for m in (1, 2)}
    csv_layouts.write_wide_csv(long, str(tmp_path / "csv"))
    for back in (csv_layouts.export_wide_panels(long, str(tmp_path / "parquet")), csv_layouts.read_wide_csv_folder(spark, str(tmp_path / "csv"))):
        found = back.collect()
        assert len(found) == len(want) and {(r["member"], r["period"]): r["ret"] for r in found} == want


def test_critical_value_at_extreme_confidence(spark):
    got = spark.range(1).select(t_critical(F.lit(1), 0.99999).alias("q")).first()["q"]
    assert got == pytest.approx(1 / math.tan(math.pi * 0.00001 / 2), rel=1e-6)


def test_drawdown_of_an_incomplete_history_is_unknown(spark):
    curve = spark.createDataFrame([("a", 1, -0.5), ("a", 2, None), ("b", 1, 0.0), ("b", 2, -0.2)], "s string, period int, drawdown double")
    strict = {r["s"]: (r["max_drawdown"], r["trough_period"]) for r in curve.groupBy("s").agg(*metrics.max_drawdown_aggregates("drawdown")).collect()}
    partial = {r["s"]: r["max_drawdown"] for r in curve.groupBy("s").agg(*metrics.max_drawdown_aggregates("drawdown", skip_nulls=True)).collect()}
    assert strict == {"a": (None, None), "b": (-0.2, 2)} and partial == {"a": -0.5, "b": -0.2}


def test_no_later_merge_is_undone_by_a_broken_off_one(spark, tmp_path):
    table, schema = str(tmp_path / "table"), "v int, part int"

    def merge(batch_id, rows):
        def build():
            old = partitions.read_partitions(spark, table, spark.createDataFrame([], schema).schema, ["part"], [(1,)])
            return old.unionByName(spark.createDataFrame(rows, schema)).distinct()

        partitions.replace_partitions(spark, table, ["part"], batch_id, build)

    merge(0, [(0, 1)])
    # A crash made up for the test: batch 1 was staged but not swapped in.
    partitions.write_stage(spark.createDataFrame([(0, 1), (1, 1)], schema), partitions.stage_path(table, 1))
    merge(1, [(1, 1)])
    merge(2, [(2, 1)])
    merge(1, [(1, 1), (10, 1)])
    assert sorted(r["v"] for r in spark.read.parquet(table).collect()) == [0, 1, 2, 10]


def test_a_merge_opens_only_the_partitions_it_touches(spark, tmp_path):
    rows = [(v, month, bucket) for v, (month, bucket) in enumerate((m, b) for m in (1, 2, 3) for b in (0, 1))]
    frame = spark.createDataFrame(rows, "v int, month int, bucket int")
    frame.write.partitionBy("month", "bucket").parquet(str(tmp_path / "table"))
    some = partitions.read_partitions(spark, str(tmp_path / "table"), frame.schema, ["month", "bucket"], [(1, 0), (3, 0), (2, 1)])
    assert sorted(r["v"] for r in some.collect()) == [0, 3, 4]
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "Join" not in plan and "Exchange" not in plan


def test_plain_files_of_one_folder_take_the_names_given(spark, tmp_path):
    for file, price in (("1.csv", "1.5"), ("2.csv", "2.5"), ("3.csv", "9")):
        (tmp_path / file).write_text(f"Date,Price\n2021-01,{price}\n2021-13,1\n2021-02,\n2021-01,{price}\n")
    names = spark.createDataFrame([("1.csv", "A b"), ("2.csv", "a B ")], "file string, series string")
    bars = layouts.named_file_bars(spark, str(tmp_path), names, "monthly").collect()
    assert {tuple(r) for r in bars} == {("A b", dt.date(2021, 1, 1), 1.5), ("a B ", dt.date(2021, 1, 1), 2.5)} and len(bars) == 2
