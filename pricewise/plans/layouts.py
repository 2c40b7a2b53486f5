"""Reading a folder of prices exported in the plain-text layouts back into canonical tables.

A layout folder holds four sub-folders:

* ``daily``: one folder per symbol of ``observation_date,VALUE`` files;
* ``year_month``: one folder per series of ``Date,Price`` files with ``yyyy-MM`` dates;
* ``constituents``: one folder per panel of ``;``-separated lists;
* ``wide``: one folder per panel of ``Date`` then one column per member.

Every file is read with an explicit all-text schema and parsed afterwards (see
``pricewise.sources.csv_layouts``).  ``verify_round_trip`` compares what was
read with the tables the files were exported from, one distributed count per
layout, so an export can be checked before it is shipped.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators.bars import last_price_bars, month_start
from pricewise.sources import csv_layouts as csv
from pricewise.sources.workspace import run_concurrently

LAYOUTS = ("daily", "year_month", "constituents", "wide")


class LayoutMismatchError(RuntimeError):
    """Raised when a file read back does not hold the rows that were written."""


def write_text_layouts(
    folder: str, daily: DataFrame, year_month: DataFrame, constituents: DataFrame, wide: DataFrame
) -> None:
    """Export daily prices (``symbol, period, price``), year-month prices, tidy constituent lists and long panel returns.

    The four exports are independent and run as concurrent jobs.
    """
    run_concurrently(
        lambda: csv.write_daily_csv(daily, posixpath.join(folder, "daily")),
        lambda: csv.write_period_csv(year_month, posixpath.join(folder, "year_month")),
        lambda: csv.write_constituents_csv(constituents, posixpath.join(folder, "constituents")),
        lambda: csv.write_wide_csv(wide, posixpath.join(folder, "wide")),
    )


def read_text_layouts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four layouts under ``folder`` as canonical tables, keyed by layout name."""
    return {
        "daily": csv.read_daily_csv(spark, posixpath.join(folder, "daily")),
        "year_month": csv.read_period_csv(spark, posixpath.join(folder, "year_month")),
        "constituents": csv.read_constituents_csv(spark, posixpath.join(folder, "constituents")),
        "wide": csv.read_wide_csv_folder(spark, posixpath.join(folder, "wide")),
    }


def named_file_bars(spark: SparkSession, folder: str, names: DataFrame, layout: str) -> DataFrame:
    """Month-end bars ``series, period, price`` of plain price files, each its own series; see ``read_named_files``.

    Lines with a blank price or an impossible date are dropped, repeats count once.
    """
    prices = csv.read_named_files(spark, folder, names, layout).where("ts IS NOT NULL AND price IS NOT NULL")
    return last_price_bars(prices, ["series"], month_start("ts"), ts="ts").select("series", "period", "price")


def _check(name: str, written: int, read: int) -> None:
    if written != read:
        raise LayoutMismatchError(f"{name}: wrote {written} rows, read back {read}")


def _panel_cells(long_returns: DataFrame) -> int:
    """Cells of the wide tables: every month of a panel meets every member."""
    cells = F.count_distinct("period") * F.count_distinct("member")
    return long_returns.groupBy("panel_code").agg(cells.alias("n")).agg(F.sum("n")).first()[0] or 0


def verify_round_trip(scanned: dict[str, DataFrame], sources: dict[str, DataFrame]) -> DataFrame:
    """Check row counts of every layout read back against its source; return the panels.

    A wide file holds a cell for every month and member of its panel, also
    where the long table had no row.  The count of cells and that of returns in
    them must both match.
    """
    known = [df["wide"].where(F.col("ret").isNotNull()) for df in (sources, scanned)]
    pairs = {name: (sources[name].count, scanned[name].count) for name in ("daily", "year_month", "constituents")}
    pairs["wide panels"] = (lambda: _panel_cells(sources["wide"]), scanned["wide"].count)
    pairs["wide panel values"] = (known[0].count, known[1].count)
    counts = run_concurrently(*[lambda a=a, b=b: (a(), b()) for a, b in pairs.values()])
    for name, (written, read) in zip(pairs, counts):
        _check(name, written, read)
    return scanned["wide"]
