"""Row-by-row comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd


def duck_tables(base_dir: str, names) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.map(lambda v: None if pd.isna(v) else pd.Timestamp(v).isoformat())
        elif s.dtype == object and s.map(lambda v: hasattr(v, "isoformat")).any():
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else pd.Timestamp(v).isoformat())
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
        else:
            out[c] = s.astype(object).where(s.notna(), None)
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    a_missing = a is None or (isinstance(a, float) and math.isnan(a))
    b_missing = b is None or (isinstance(b, float) and math.isnan(b))
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def mismatches(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two result sets, ignoring row order; an empty list means they agree."""
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} != {list(want.columns)}"]
    if len(got) != len(want):
        return [f"row counts differ: {len(got)} != {len(want)}"]
    g, w = _normalise(got), _normalise(want)
    keys = [c for c in g.columns if not pd.api.types.is_float_dtype(g[c])] or list(g.columns)
    floats = [c for c in g.columns if c not in keys]
    order = keys + floats
    g = g.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    w = w.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    out = []
    for i in range(len(g)):
        for c in g.columns:
            if not _close(g.at[i, c], w.at[i, c], rel, abs_):
                out.append(f"row {i} column {c}: {g.at[i, c]!r} != {w.at[i, c]!r}  ({dict(g.iloc[i])})")
                break
        if len(out) >= limit:
            break
    return out


def finite(x) -> bool:
    return x is not None and not (isinstance(x, float) and (math.isnan(x) or math.isinf(x)))


__all__ = ["duck_tables", "mismatches", "finite", "np"]
