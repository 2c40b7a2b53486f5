"""Column arithmetic with the missing-value and division rules every metric shares.

Two rules matter across the library:

* Division never raises and keeps the direction of a blow-up: a non-zero number
  over zero is a signed infinity, 0/0 is NULL.  A momentum ratio with a zero
  denominator therefore still buys (``+inf > 0``) or stays flat (``-inf``).
* NaN never reaches a comparison.  Spark orders NaN above every number, so
  ``NaN > 0`` would be a buy; inputs turn NaN into NULL first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(numerator: str | Column, denominator: str | Column) -> Column:
    """``a / b`` that never raises: signed infinity for x/0, NULL for 0/0 and NULL input."""
    a, b = as_col(numerator), as_col(denominator)
    return F.when(b != 0, a / b).when((b == 0) & (a != 0), F.signum(a) * F.lit(INFINITY))


def nan_to_null(c: str | Column) -> Column:
    x = as_col(c)
    return F.when(~F.isnan(x), x)


def long_or_flat(signal: str | Column) -> Column:
    """Weight 1.0 when the signal is strictly positive, else 0.0 (also when NULL)."""
    s = as_col(signal)
    return F.when((s > 0) & ~F.isnan(s), F.lit(1.0)).otherwise(F.lit(0.0))


def weighted_return(weight: str | Column, ret: str | Column) -> Column:
    """``weight * ret`` without a negative zero when flat; NULL where the return is NULL."""
    w, r = as_col(weight), as_col(ret)
    return F.when(r.isNull(), F.lit(None).cast("double")).when(w > 0, w * r).otherwise(F.lit(0.0))


def all_present(c: str | Column) -> Column:
    """Aggregate predicate: true when no value of ``c`` in the group is NULL."""
    return F.count(as_col(c)) == F.count(F.lit(1))


def compound(c: str | Column) -> Column:
    """Aggregate ``product(1 + r) - 1``; works for zero and negative factors."""
    return F.product(F.lit(1.0) + as_col(c)) - F.lit(1.0)
