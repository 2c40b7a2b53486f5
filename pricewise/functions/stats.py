"""Student's t and the normal distribution as JVM-side column expressions.

Spark has no t distribution function, but Apache Commons Math ships with it.
The two-sided p-value of ``t`` with ``df`` degrees of freedom is the regularised
incomplete beta function ``I_x(df/2, 1/2)`` at ``x = df / (df + t^2)``, called
through ``try_reflect``.  The critical value for a confidence interval is found by
bisection inside ``aggregate(sequence(...))``, so everything stays in generated
code on the executors; it is evaluated on one row per series.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewise.functions.arithmetic import as_col

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"
_BISECTION_STEPS = 60


def _regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return F.try_reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, a, b).cast("double")


def t_two_sided_p(t: str | Column, df: str | Column) -> Column:
    """Two-sided p-value of a t statistic; NULL when ``t`` or ``df`` is NULL or ``df < 1``."""
    tc, dfc = as_col(t), as_col(df).cast("double")
    x = dfc / (dfc + tc * tc)
    return F.when(tc.isNotNull() & (dfc >= 1), _regularized_beta(x, dfc / F.lit(2.0), F.lit(0.5)))


def normal_two_sided_p(z: str | Column) -> Column:
    """Two-sided p-value of a standard normal statistic."""
    return F.try_reflect(F.lit(_ERF), F.lit("erfc"), F.abs(as_col(z)) / F.lit(math.sqrt(2.0))).cast("double")


def t_critical(df: str | Column, confidence: float = 0.95) -> Column:
    """Two-sided critical value: ``q`` with ``P(|T| > q) = 1 - confidence``."""
    dfc = as_col(df).cast("double")
    alpha = F.lit(1.0 - confidence)

    def step(acc: Column, _i: Column) -> Column:
        mid = (acc["lo"] + acc["hi"]) / F.lit(2.0)
        p = _regularized_beta(dfc / (dfc + mid * mid), dfc / F.lit(2.0), F.lit(0.5))
        return F.when(p > alpha, F.struct(mid.alias("lo"), acc["hi"].alias("hi"))).otherwise(
            F.struct(acc["lo"].alias("lo"), mid.alias("hi"))
        )

    # One degree of freedom has the largest critical value, and a closed form for it.
    largest = 1.001 / math.tan(math.pi * (1.0 - confidence) / 2.0)
    start = F.struct(F.lit(0.0).alias("lo"), F.lit(largest).alias("hi"))
    q = F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)),
        start,
        step,
        lambda acc: (acc["lo"] + acc["hi"]) / F.lit(2.0),
    )
    return F.when(dfc >= 1, q)


def t_test_columns(n: str | Column, mean: str | Column, sd: str | Column, confidence: float = 0.95) -> dict:
    """One-sample t-test on aggregated ``n``, ``mean`` and sample ``sd`` of differences.

    Undefined parts are NULL instead of errors: fewer than two values gives no
    standard error; a zero standard error gives no statistic, p-value or interval.
    """
    nc, mc, sc = as_col(n), as_col(mean), as_col(sd)
    stderr = F.when(nc >= 2, sc / F.sqrt(nc.cast("double")))
    t = F.when(stderr > 0, mc / stderr)
    df = nc - F.lit(1)
    q = t_critical(df, confidence)
    defined = t.isNotNull()
    return {
        "stderr": stderr,
        "t_stat": t,
        "p_value": t_two_sided_p(t, df),
        "ci_low": F.when(defined, mc - q * stderr),
        "ci_high": F.when(defined, mc + q * stderr),
    }
