"""Two-sided tail probability of Student's t distribution.

Spark has no t-distribution function, so the p-value is evaluated in Python
with the regularised incomplete beta function,

    P(|T| >= |t|) = I_x(df / 2, 1 / 2),   x = df / (df + t^2),

computed by its continued fraction (modified Lentz method).  It only ever runs
on aggregated rows - one row per test and group - never on per-post data.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Ship this module's code with the UDF so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TINY = 1e-300
_EPS = 1e-15
_MAX_ITER = 1_000_000
# Above it the normal tail with its first correction is closer than the fraction, which loses digits.
LARGE_DF = 1e7


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, _MAX_ITER + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            break
    return h


def regularized_incomplete_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (
        math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    )
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_continued_fraction(a, b, x) / a
    return 1.0 - front * _beta_continued_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float | None, df: float | None) -> float | None:
    """Two-sided p-value of a t statistic; None when t or df is missing or df <= 0."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return None
    if math.isinf(t):
        return 0.0
    if df > LARGE_DF:
        density = math.exp(-t * t / 2) / math.sqrt(2 * math.pi)
        return min(1.0, math.erfc(abs(t) / math.sqrt(2)) + density * (abs(t) ** 3 + abs(t)) / (2 * df))
    x = df / (df + t * t)
    p = regularized_incomplete_beta(df / 2.0, 0.5, x)
    return min(1.0, max(0.0, p))


@F.pandas_udf(DoubleType())
def student_t_two_sided_p(t: pd.Series, df: pd.Series) -> pd.Series:
    """Vectorised column version of :func:`t_two_sided_p` (one call per Arrow batch)."""
    values = [
        t_two_sided_p(None if pd.isna(ti) else float(ti), None if pd.isna(di) else float(di))
        for ti, di in zip(t, df)
    ]
    return pd.Series(values, dtype="float64")
