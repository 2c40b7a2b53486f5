"""Bars published at the end of their month, against a plain walk through the quotes."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from pricewise.sources.tables import read_quotes
from pricewise.streaming.closed_months import closed_bars, publish_closed_months
from pricewise.streaming.quotes import quote_stream
from tests.test_observed import number


def run(spark, folder):
    for query in publish_closed_months(quote_stream(spark, f"{folder}/landing", files_per_batch=1), f"{folder}/out", f"{folder}/checkpoint"):
        query.awaitTermination()
        assert query.exception() is None


def test_bars_are_published_once_when_their_month_is_over(spark, data_dir, tmp_path):
    quotes = read_quotes(spark, f"{data_dir}/odd").where(F.col("obs_ts") < dt.datetime(2003, 5, 20))
    rows = quotes.collect()
    cuts = [dt.datetime(1999, 1, 1), dt.datetime(2001, 2, 14), dt.datetime(2001, 2, 15), dt.datetime(2002, 7, 1), dt.datetime(2100, 1, 1)]
    published = set()
    for since, until in zip(cuts, cuts[1:]):
        quotes.where((F.col("received_at") >= since) & (F.col("received_at") < until)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        run(spark, tmp_path)
        bars = [tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/bars").collect()]
        assert published <= set(bars) and len(bars) == len(set(b[:2] for b in bars))
        published = set(bars)
    run(spark, tmp_path)  # nothing new: nothing is published again

    clock, months = max(r.received_at for r in rows), defaultdict(list)
    for r in rows:
        months[r.symbol, dt.date(r.obs_ts.year, r.obs_ts.month, 1)].append(r)
    want = {}
    for (symbol, month), quotes_of in months.items():
        end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
        if end <= clock:
            valid = [(r.obs_ts, r.received_at, r.quote_id, number(r.price_text)) for r in quotes_of if r.received_at < end and number(r.price_text)]
            late = {r.quote_id for r in quotes_of if r.received_at >= end}
            want[symbol, month] = max(valid)[3] if valid else None, len({v[0] for v in valid}), len(late)
    got = closed_bars(spark, f"{tmp_path}/out").collect()
    assert len(got) == len(want) and {(r.symbol, r.period): tuple(r)[2:] for r in got} == want
    assert any(late for _, _, late in want.values())
