"""Calm and turbulent stretches of a series: the cuts that explain the size of its returns best."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Rows of a stretch at least.
SHORTEST = 12
COLUMNS = "start_period date, end_period date, n_months long, mean_abs_ret double, return_bh double, return_mom double"


def best_cuts(x: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where to cut ``x`` so that deviations from each stretch's mean, plus a price for each cut, are smallest.

    The price is twice the variance of ``x`` times the logarithm of its length.
    From the end backwards, the best way to cut each rest of the series follows
    from those of the shorter rests.  Of equally good ways the one with fewer
    cuts counts, then the one that cuts earlier.
    """
    n = len(x)
    if n < 2 * shortest:
        return []
    x = x - x.mean()
    price = 2 * x.var(ddof=1) * math.log(n)
    sums, squares = np.concatenate([[0], x.cumsum()]), np.concatenate([[0], (x * x).cumsum()])
    total, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, "i8"), np.full(n + 1, n)
    total[n] = -price  # the last stretch ends without a cut
    cuts[n] = -1
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        each = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start) + price + total[ends]
        equal = ends[each <= each.min() + 1e-12 * squares[n]]
        end = equal[np.lexsort([equal, cuts[equal]])[0]]
        total[start], cuts[start], following[start] = each[end - ends[0]], cuts[end] + 1, end
    out, at = [], following[0]
    while at < n:
        out.append(int(at))
        at = following[at]
    return out


def stretches(positions: DataFrame, key: str) -> DataFrame:
    """One row for each stretch of each series of ``positions`` (``key, period, ret, strategy_ret``), with both returns.

    A series is a few hundred months, so each is cut by one task as a whole.
    """

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("period")
        size = series["ret"].abs().to_numpy()
        edges = [0, *best_cuts(size), len(series)]
        rows = []
        for a, b in zip(edges, edges[1:]):
            part = series.iloc[a:b]
            growth = [float(np.prod(1 + part[c].to_numpy()) - 1) for c in ("ret", "strategy_ret")]
            rows.append((part[key].iloc[0], part["period"].iloc[0], part["period"].iloc[-1], b - a, float(size[a:b].mean()), *growth))
        return pd.DataFrame(rows)

    return positions.select(key, "period", "ret", "strategy_ret").groupBy(key).applyInPandas(cut, f"{key} string, {COLUMNS}")
