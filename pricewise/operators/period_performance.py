"""Performance of any period from stored quarterly summaries, which new months extend.

A summary holds what adds up: number of returns, growth, mean, squared deviations
from it, and range.  Summaries of the same quarter, year or history merge into
one, so older returns are never read again.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.functions.arithmetic import safe_div
from pricewise.operators.metrics import PERIODS_PER_YEAR, RISK_FREE

STRATEGIES = {"buy_and_hold": "ret", "momentum": "strategy_ret"}
SUMMARY = "strategy string, quarter date, first date, n long, growth double, mean double, squares double, low double, high double"


def quarter_summaries(positions: DataFrame, keys: list[str]) -> DataFrame:
    """One summary for each series, strategy and quarter of ``positions`` (``keys, period, ret, strategy_ret``)."""
    earned = F.explode(F.array(*[F.struct(F.lit(name).alias("strategy"), F.col(ret).alias("r")) for name, ret in STRATEGIES.items()]))
    rows = positions.select(*keys, "period", earned.alias("e")).select(*keys, "period", "e.*").where("r is not null")
    return rows.groupBy(*keys, "strategy", F.trunc("period", "quarter").alias("quarter")).agg(
        F.min("period").alias("first"),
        F.count("r").alias("n"),
        F.product(1.0 + F.col("r")).alias("growth"),
        F.avg("r").alias("mean"),
        (F.var_pop("r") * F.count("r")).alias("squares"),
        F.min("r").alias("low"),
        F.max("r").alias("high"),
    )


def add_months(positions: DataFrame, keys: list[str], path: str, label: str) -> None:
    """Store the summaries of some months under a label of their own; the same label again replaces them."""
    quarter_summaries(positions, keys).write.mode("overwrite").parquet(posixpath.join(path, f"added={label}"))


def stored_summaries(spark: SparkSession, keys: list[str], path: str) -> DataFrame:
    """All summaries under ``path``; a quarter has one for each time that months of it were added."""
    return spark.read.schema(", ".join([*[f"`{key}` string" for key in keys], SUMMARY])).parquet(path)


def performance(summaries: DataFrame, keys: list[str], risk_free: float = RISK_FREE) -> DataFrame:
    """Return, volatility and Sharpe ratio of each quarter, year and whole history (``span, start``).

    Volatility is null for a single return and exactly zero for equal ones; a
    whole history starts with its first return.
    """
    spans = {"quarter": F.col("quarter"), "year": F.trunc("quarter", "year"), "all": F.lit(None).cast("date")}
    span = F.explode(F.array(*[F.struct(F.lit(name).alias("span"), start.alias("start")) for name, start in spans.items()]))
    rows = summaries.withColumn("s", span).select("*", "s.*")
    merged = [*keys, "strategy", "span", "start"]
    whole = Window.partitionBy(*merged)
    # Deviations from the common mean: those within each summary, and that of its own mean.
    rows = rows.withColumn("common", F.sum(F.col("mean") * F.col("n")).over(whole) / F.sum("n").over(whole))
    apart = F.sum(F.col("squares") + F.col("n") * F.pow(F.col("mean") - F.col("common"), 2))
    n, year = F.sum("n"), F.lit(float(PERIODS_PER_YEAR))
    volatility = F.when(n > 1, F.when(F.min("low") == F.max("high"), 0.0).otherwise(F.sqrt(apart / (n - 1) * year)))
    totals = rows.groupBy(*merged).agg(
        F.min("first").alias("first"),
        n.alias("n_months"),
        (F.product("growth") - 1.0).alias("total_return"),
        volatility.alias("volatility"),
        (F.first("common") * year - risk_free).alias("excess"),
    )
    return totals.withColumn("start", F.coalesce("start", "first")).select(
        *merged, "n_months", "total_return", "volatility", safe_div("excess", "volatility").alias("sharpe")
    )
