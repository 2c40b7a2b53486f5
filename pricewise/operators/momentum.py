"""Long-or-flat momentum positions.

The signal at a period uses only earlier rows: ``x[t-near] / x[t-far] - 1``,
where ``x`` is the price (``basis="price"``) or the return (``basis="return"``).
It is computed on return rows, after the first bar has been dropped, so the
first ``far`` rows of a series have no signal and hold nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.arithmetic import long_or_flat, safe_div, weighted_return

NEAR_LAG = 1
FAR_LAG = 13


def momentum_signal(x: str, near: int, far: int, w) -> F.Column:
    return safe_div(F.lag(x, near).over(w), F.lag(x, far).over(w)) - F.lit(1.0)


def momentum_positions(
    returns: DataFrame,
    keys: list[str],
    basis: str = "price",
    near: int = NEAR_LAG,
    far: int = FAR_LAG,
    order: str = "period",
) -> DataFrame:
    """Add ``signal``, ``weight`` (1.0 long, 0.0 flat) and ``strategy_ret`` to a returns table."""
    if basis not in ("price", "return"):
        raise ValueError("basis must be 'price' or 'return'")
    x = "price" if basis == "price" else "ret"
    w = Window.partitionBy(*keys).orderBy(order)
    return (
        returns.withColumn("signal", momentum_signal(x, near, far, w))
        .withColumn("weight", long_or_flat("signal"))
        .withColumn("strategy_ret", weighted_return("weight", "ret"))
    )


def position_changes(positions: DataFrame, keys: list[str], order: str = "period") -> DataFrame:
    """Add ``prev_weight`` and ``action``: 'enter' for flat to long, 'exit' for long to flat."""
    w = Window.partitionBy(*keys).orderBy(order)
    prev = F.lag("weight").over(w)
    return positions.withColumn("prev_weight", prev).withColumn(
        "action",
        F.when((F.col("weight") == 1.0) & (F.col("prev_weight") == 0.0), F.lit("enter")).when(
            (F.col("weight") == 0.0) & (F.col("prev_weight") == 1.0), F.lit("exit")
        ),
    )


def yearly_turnover(positions: DataFrame, keys: list[str]) -> DataFrame:
    """Per series and year: months, months invested, entries and exits."""
    changes = position_changes(positions, keys)
    return changes.groupBy(*keys, F.year("period").alias("year")).agg(
        F.count(F.lit(1)).alias("n_months"),
        F.count_if(F.col("weight") == 1.0).alias("invested_months"),
        F.count_if(F.col("action") == "enter").alias("entries"),
        F.count_if(F.col("action") == "exit").alias("exits"),
    )
