"""The plain-text layouts market files are exchanged in, written and read back with Spark.

* daily prices: ``observation_date,VALUE``, blank when the price is missing;
* year-month prices: ``Date,Price`` with ``yyyy-MM`` dates;
* wide panels: ``Date`` then one column per member, ``NA`` for a missing return;
* constituent lists: ``;``-separated with an empty first header cell.

Readers always pass an explicit all-text schema and parse afterwards, so
``''``, ``.`` and ``NA`` become NULL instead of failing a cast, and member
names containing ``-`` or ``.`` survive as data.
"""

from __future__ import annotations

import csv
import posixpath
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.functions.text import lenient_double, month_from_label, strip_spaces
from pricewise.sources.workspace import by_folder, fresh_dir, run_concurrently, write_table


def _text_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def _date(column: str) -> Column:
    """An ISO date, NULL for any text that is none."""
    return F.try_to_timestamp(strip_spaces(column), F.lit("yyyy-MM-dd")).cast("date")


def _named(raw: DataFrame, key: str, name: str | None) -> Column:
    """The series key: from the folder name, or given for a plain file."""
    return F.col(key) if name is None else F.lit(name).alias(key)


def _panel_folder(root: str, panel: str) -> str:
    return posixpath.join(root, quote(panel, safe=""))


def _write_csv(lines: DataFrame, path: str, key: str, sep: str = ",") -> None:
    """Files with a header line in one folder for each value of ``key``."""
    lines.write.mode("overwrite").partitionBy(key).csv(path, header=True, sep=sep)


# ---------------------------------------------------------------- daily prices

def write_daily_csv(bars: DataFrame, path: str, key: str = "symbol") -> None:
    """One folder per series with ``observation_date,VALUE`` files; NULL prices stay blank."""
    lines = bars.select(key, F.date_format("period", "yyyy-MM-dd").alias("observation_date"), F.col("price").cast("string").alias("VALUE"))
    _write_csv(by_folder(lines, [key], "observation_date"), path, key)


def read_daily_csv(spark: SparkSession, path: str, key: str = "symbol", name: str | None = None) -> DataFrame:
    """Daily prices from one folder per series, or from one plain file as the series ``name``."""
    raw = spark.read.schema(_text_schema(["observation_date", "VALUE", key])).option("header", True).csv(path)
    return raw.select(
        _named(raw, key, name), _date("observation_date").alias("ts"), lenient_double("VALUE").alias("price")
    )


# ---------------------------------------------------------- year-month prices

def write_period_csv(prices: DataFrame, path: str, key: str = "series_code") -> None:
    """One folder per series with ``Date,Price`` files and ``yyyy-MM`` dates."""
    lines = prices.select(key, F.col("period_label").alias("Date"), F.col("price").cast("string").alias("Price"))
    _write_csv(by_folder(lines, [key], "Date"), path, key)


def read_period_csv(spark: SparkSession, path: str, key: str = "series_code", name: str | None = None) -> DataFrame:
    """Year-month prices from one folder per series, or from one plain file as the series ``name``."""
    raw = spark.read.schema(_text_schema(["Date", "Price", key])).option("header", True).csv(path)
    return raw.select(_named(raw, key, name), month_from_label(strip_spaces("Date")).alias("period"), lenient_double("Price").alias("price"))


# ------------------------------------------------------- many plain price files

def read_named_files(spark: SparkSession, folder: str, names: DataFrame, layout: str) -> DataFrame:
    """``series, ts, price`` of plain price files that lie flat in one folder and do not name their series.

    ``names`` (``file, series``) gives the series of each file; others are left
    out.  ``layout`` is 'daily' or 'monthly' for all of them.  All files are
    read in one scan, however many there are.
    """
    date = {"daily": _date("date"), "monthly": month_from_label(strip_spaces("date"))}[layout]
    raw = spark.read.schema(_text_schema(["date", "price"])).option("header", True).csv(folder)
    lines = raw.select(F.col("_metadata.file_name").alias("file"), date.alias("ts"), lenient_double("price").alias("price"))
    return lines.join(names.select("file", "series"), "file").select("series", "ts", "price")


# ------------------------------------------------------------ constituent list

def write_constituents_csv(tidy: DataFrame, path: str) -> None:
    """``;``-separated list per panel; the ordinal column has an empty header cell."""
    dealt = by_folder(tidy.select("panel_code", "ordinal", "name", "ticker", "sector"), ["panel_code"], "ticker")
    _write_csv(dealt.withColumnRenamed("ordinal", ""), path, "panel_code", sep=";")


def read_constituents_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = (
        spark.read.schema(_text_schema(["ordinal", "name", "ticker", "sector", "panel_code"]))
        .option("header", True)
        .option("sep", ";")
        .csv(path)
    )
    return raw.select("panel_code", F.col("ordinal").try_cast("int").alias("ordinal"), "name", "ticker", "sector")


# ------------------------------------------------------------------ wide panels

def panel_members(long_returns: DataFrame) -> dict[str, list[str]]:
    """Member names of every panel: the column headers of the wide layout.

    A wide table's columns are named on the driver, so this brings one name per
    column there.
    """
    members = long_returns.select("panel_code", "member").distinct()
    out: dict[str, list[str]] = {}
    for row in members.orderBy("panel_code", "member").collect():
        out.setdefault(row["panel_code"], []).append(row["member"])
    return out


def _by_panel(long_returns: DataFrame) -> DataFrame:
    """The returns stored with a folder per panel, so that each panel's export reads only its own.

    They are read in a session of their own that tells column names apart by
    case, because members' names may differ in nothing else.
    """
    spark = long_returns.sparkSession
    columns = long_returns.select("panel_code", "period", "member", "ret")
    folder = fresh_dir(spark, "panel-returns")
    write_table(columns, folder, ["panel_code"], spread_by="member")
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    return exact.read.schema(columns.schema).parquet(folder).select(*columns.columns)


def _by_place(wide: DataFrame) -> DataFrame:
    """A wide table with its date column as ``period`` and the members as ``m0``, ``m1`` and so on."""
    return wide.toDF("period", *_places(len(wide.columns) - 1))


def _places(members: int) -> list[str]:
    return [f"m{i}" for i in range(members)]


def _wide(long_returns: DataFrame, panel: str, members: list[str]) -> DataFrame:
    pivoted = (
        long_returns.where(F.col("panel_code") == F.lit(panel))
        .groupBy("period")
        .pivot("member", members)
        .agg(F.first("ret"))
    )
    return _by_place(pivoted)


def _headers(date_name: str, members: list[str]) -> list[str]:
    """Column names of a wide table; the date column gives way to a member of the same name."""
    while date_name in members:
        date_name += "_"
    return [date_name, *members]


def _cells(wide: DataFrame, panel: str, members: list[str]) -> DataFrame:
    """One row per date and member column, with the member's name as data."""
    values = F.array(*[F.col(m) for m in _places(len(members))])
    cells = _by_place(wide).select("period", F.posexplode(values).alias("at", "ret"))
    return cells.select(F.lit(panel).alias("panel_code"), "period", F.get(F.lit(members), "at").alias("member"), "ret")


# Per-panel writes are independent jobs; this many run at once.
CONCURRENT_PANEL_WRITES = 8


def _for_each_panel(layout: dict[str, list[str]], write) -> None:
    """Run ``write(panel, members)`` for every panel, several Spark jobs at a time."""
    with ThreadPoolExecutor(max_workers=max(1, min(CONCURRENT_PANEL_WRITES, len(layout)))) as pool:
        for done in [pool.submit(write, panel, members) for panel, members in layout.items()]:
            done.result()


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def export_wide_panels(long_returns: DataFrame, out_dir: str) -> DataFrame:
    """Write one Parquet table per panel with a column per member; return the cells read back long.

    Every month of a panel meets every member, so a month and member without an
    input row come back with a NULL return.
    """
    spark = long_returns.sparkSession
    stored = _by_panel(long_returns)
    layout, cells = panel_members(stored), fresh_dir(spark, "panel-cells")

    def write(panel: str, members: list[str]) -> None:
        folder = _panel_folder(out_dir, panel)
        _wide(stored, panel, members).toDF(*_headers("period", members)).write.mode("overwrite").parquet(folder)
        _cells(stored.sparkSession.read.parquet(folder), panel, members).write.parquet(_panel_folder(cells, panel))

    _for_each_panel(layout, write)
    if not layout:
        return spark.createDataFrame([], stored.schema)
    return spark.read.schema(stored.schema).option("recursiveFileLookup", True).parquet(cells)


def write_wide_csv(long_returns: DataFrame, path: str) -> dict[str, list[str]]:
    """One ``Date,<member>...`` CSV folder per panel, ``NA`` for a missing return."""
    stored = _by_panel(long_returns)
    layout = panel_members(stored)
    exactly = {"header": True, "nullValue": "NA", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

    def write(panel: str, members: list[str]) -> None:
        text = [F.date_format("period", "yyyy-MM-dd"), *[F.col(m).cast("string") for m in _places(len(members))]]
        wide = _wide(stored, panel, members).select(*[c.alias(n) for c, n in zip(text, _headers("Date", members))])
        wide.write.mode("overwrite").options(**exactly).csv(_panel_folder(path, panel))

    _for_each_panel(layout, write)
    return layout


def _header(spark: SparkSession, path: str) -> str | None:
    """The first line of a wide file or of a folder of them."""
    line = spark.read.text(path).first()
    return line and line["value"]


def _names(header: str | None) -> list[str]:
    """Member names in a header line: every cell after the date."""
    return next(csv.reader([header], escapechar="\\"))[1:] if header else []


def read_wide_csv_file(spark: SparkSession, path: str, panel: str) -> DataFrame:
    """One wide return file, ``Date`` then a column per member, as ``panel_code, period, member, ret``.

    The member columns come from the file's own header, so any panel layout is read.
    """
    return _read_wide(spark, {panel: path})


def read_wide_csv(spark: SparkSession, path: str, panels: Iterable[str]) -> DataFrame:
    """The wide CSV folders of some panels under ``path`` as ``panel_code, period, member, ret``."""
    return _read_wide(spark, {panel: _panel_folder(path, panel) for panel in panels})


def _read_wide(spark: SparkSession, places: dict[str, str]) -> DataFrame:
    """Panels by file or folder.

    A line stays one text until it is split into an array, so the plan is as
    small for a panel of many thousand members.  Cells are dates and numbers,
    quoted or not: commas only separate them.
    """
    headers = run_concurrently(*[partial(_header, spark, path) for path in places.values()])
    frames = [spark.createDataFrame([], "panel_code string, period date, member string, ret double")]
    for (panel, path), header in zip(places.items(), headers):
        if header is None:
            continue
        lines = spark.read.text(path).where(F.col("value") != F.lit(header))
        cells = lines.select(F.split(F.replace("value", F.lit('"'), F.lit("")), ",").alias("cells"))
        members = F.split(F.lit("\n".join(_names(header))), "\n")
        values = cells.select(F.get("cells", F.lit(0)).alias("period"), "cells", F.posexplode(members).alias("at", "member"))
        ret = F.get("cells", F.col("at") + 1)
        frames.append(
            values.select(F.lit(panel).alias("panel_code"), _date("period").alias("period"), "member", ret.alias("ret")).withColumn("ret", lenient_double("ret"))
        )
    return _union_all(frames[1:] or frames)


def panel_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Panel code and folder of every panel folder under ``path``; a file listing, no data read."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out: dict[str, str] = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            out[unquote(name)] = status.getPath().toString()
    return out


def read_wide_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every wide panel folder under ``path`` as ``panel_code, period, member, ret``.

    Panels are the sub-folders and each panel's members come from its own
    header line, so no layout needs to be known in advance.
    """
    return _read_wide(spark, dict(sorted(panel_folders(spark, path).items())))
