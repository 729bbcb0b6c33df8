"""Descriptive statistics of per-post counts.

All statistics of all metrics of one grouping come from a single ``agg``: the
input is scanned once and each task ships one partial buffer per group and
statistic.  The wide result (``likes$mean``, ``comments$mean``, ...) is then
turned into one row per metric with ``inline(array(struct(...)))``, so nothing
is duplicated before the aggregation.

Conventions:

* quantiles are exact, with linear interpolation at position ``q * (n - 1)``
  (Spark's ``percentile``); its buffer holds one entry per distinct value, which
  stays small for counts;
* ``stddev`` is the sample deviation (null for one row), ``stddev_pop`` the
  population one;
* ``skewness`` is the population coefficient g1, null when the variance is 0;
* ``mode`` is the most frequent value, the smallest on ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ("likes", "comments")
QUARTILES = (0.25, 0.5, 0.75)


def _aggregate(name: str, c: str, at_least: int) -> Column:
    x = F.col(c)
    if name == "n":
        return F.count(x)
    if name == "mean":
        return F.avg(x)
    if name == "quartiles":
        return F.percentile(x, list(QUARTILES))
    if name == "mode":
        return F.mode(x, deterministic=True)
    if name == "stddev":
        return F.stddev_samp(x)
    if name == "stddev_pop":
        return F.stddev_pop(x)
    if name == "min_value":
        return F.min(x)
    if name == "max_value":
        return F.max(x)
    if name == "skewness":
        return F.skewness(x)
    if name == "at_least":
        return F.count_if(x >= F.lit(at_least))
    raise ValueError(f"unknown aggregate {name}")


# Which aggregates each reported statistic is computed from.
_NEEDS = {
    "n": ["n"],
    "n_posts": ["n"],
    "mean": ["mean"],
    "median": ["quartiles"],
    "q1": ["quartiles"],
    "q2": ["quartiles"],
    "q3": ["quartiles"],
    "iqr": ["quartiles"],
    "lower_fence": ["quartiles"],
    "upper_fence": ["quartiles"],
    "mode": ["mode"],
    "stddev": ["stddev"],
    "stddev_pop": ["stddev_pop"],
    "min_value": ["min_value"],
    "max_value": ["max_value"],
    "value_range": ["min_value", "max_value"],
    "skewness": ["skewness"],
    "at_least_4": ["at_least"],
    "share_at_least_4": ["at_least", "n"],
}


def _stat(name: str, c: str, k: float) -> Column:
    def agg(a: str) -> Column:
        return F.col(f"{c}${a}")

    q = agg("quartiles")
    q1, q2, q3 = q.getItem(0), q.getItem(1), q.getItem(2)
    if name in ("n", "n_posts"):
        return agg("n")
    if name in ("median", "q2"):
        return q2
    if name == "q1":
        return q1
    if name == "q3":
        return q3
    if name == "iqr":
        return q3 - q1
    if name == "lower_fence":
        return q1 - F.lit(k) * (q3 - q1)
    if name == "upper_fence":
        return q3 + F.lit(k) * (q3 - q1)
    if name == "value_range":
        return agg("max_value") - agg("min_value")
    if name == "at_least_4":
        return agg("at_least")
    if name == "share_at_least_4":
        return F.try_divide(agg("at_least").cast("double"), agg("n").cast("double"))
    return agg(name)


def profile(
    df: DataFrame,
    stats: Sequence[str],
    cols: Sequence[str] = METRICS,
    by: Sequence[str] = (),
    k: float = 1.5,
    at_least: int = 4,
) -> DataFrame:
    """One row per group of ``by`` and metric in ``cols`` with the requested ``stats``.

    Available statistics: n, n_posts, mean, median, q1, q2, q3, iqr, mode, stddev,
    stddev_pop, min_value, max_value, value_range, skewness, lower_fence,
    upper_fence (Tukey fences with factor ``k``), at_least_4 and share_at_least_4
    (rows with value >= ``at_least``).
    """
    needed = sorted({a for s in stats for a in _NEEDS[s]})
    wide = df.groupBy(*by).agg(
        *[_aggregate(a, c, at_least).alias(f"{c}${a}") for c in cols for a in needed]
    )
    rows = F.array(
        *[F.struct(F.lit(c).alias("metric"), *[_stat(s, c, k).alias(s) for s in stats]) for c in cols]
    )
    return wide.select(*by, F.inline(rows))


def value_distribution(df: DataFrame, cols: Sequence[str] = METRICS, by: Sequence[str] = ()) -> DataFrame:
    """Number and share of rows at each value of each metric.

    The unpivot feeds a partially aggregated count, so the window that computes
    shares runs on the reduced (metric, value) table only.
    """
    long = df.unpivot(list(by), list(cols), "metric", "value")
    freq = long.groupBy(*by, "metric", "value").agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy(*by, "metric"))
    return freq.withColumn("share", F.col("posts") / total)


def mode_with_frequency(df: DataFrame, cols: Sequence[str] = METRICS, by: Sequence[str] = ()) -> DataFrame:
    """Most frequent value per metric (smallest on ties) and how many rows hold it."""
    freq = value_distribution(df, cols, by)
    best = F.max_by(F.col("value"), F.struct(F.col("posts"), -F.col("value")))
    return freq.groupBy(*by, "metric").agg(
        best.alias("mode"), F.max("posts").alias("frequency")
    )


def compare_distributions(
    df: DataFrame, x: str = "likes", y: str = "comments", by: Sequence[str] = ()
) -> DataFrame:
    """Spread and shape of two metrics side by side, naming the wider and the more symmetric.

    One row, or one row per group of ``by``.
    """
    stats = ["q1", "q3", "stddev", "min_value", "max_value", "skewness"]
    needed = sorted({a for s in stats for a in _NEEDS[s]})
    wide = df.groupBy(*by).agg(*[_aggregate(a, c, 4).alias(f"{c}${a}") for c in (x, y) for a in needed])

    def pick(a: Column, b: Column, a_wins: Column, b_wins: Column) -> Column:
        return (
            F.when(a.isNull() | b.isNull(), F.lit(None).cast("string"))
            .when(a_wins, F.lit(x))
            .when(b_wins, F.lit(y))
            .otherwise(F.lit("equal"))
        )

    sx, sy = _stat("stddev", x, 1.5), _stat("stddev", y, 1.5)
    kx, ky = F.abs(_stat("skewness", x, 1.5)), F.abs(_stat("skewness", y, 1.5))
    return wide.select(
        *by,
        _stat("iqr", x, 1.5).alias(f"{x}_iqr"),
        _stat("iqr", y, 1.5).alias(f"{y}_iqr"),
        sx.alias(f"{x}_stddev"),
        sy.alias(f"{y}_stddev"),
        _stat("value_range", x, 1.5).alias(f"{x}_range"),
        _stat("value_range", y, 1.5).alias(f"{y}_range"),
        _stat("skewness", x, 1.5).alias(f"{x}_skewness"),
        _stat("skewness", y, 1.5).alias(f"{y}_skewness"),
        pick(sx, sy, sx > sy, sx < sy).alias("wider"),
        pick(kx, ky, kx < ky, kx > ky).alias("more_symmetric"),
    )


def approx_quartiles(
    df: DataFrame, cols: Sequence[str] = METRICS, by: Sequence[str] = (), accuracy: int = 10000
) -> DataFrame:
    """Approximate quartiles (values of the column, rank error about n / accuracy).

    ``percentile_approx`` keeps a bounded Greenwald-Khanna sketch per group, so
    memory does not grow with the number of distinct values.
    """
    wide = df.groupBy(*by).agg(
        *[F.percentile_approx(c, list(QUARTILES), accuracy).alias(f"{c}$q") for c in cols]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("metric"),
                *[F.col(f"{c}$q").getItem(i).alias(f"q{i + 1}") for i in range(3)],
            )
            for c in cols
        ]
    )
    return wide.select(*by, F.inline(rows))


# Single-statistic entry points, each one row per group and metric.


def metric_mean(df: DataFrame, cols: Sequence[str] = METRICS, by: Sequence[str] = ()) -> DataFrame:
    """``n`` and arithmetic ``mean``."""
    return profile(df, ["n", "mean"], cols, by)


def metric_median(df: DataFrame, cols: Sequence[str] = METRICS, by: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated ``median``."""
    return profile(df, ["median"], cols, by)


def metric_mode(df: DataFrame, cols: Sequence[str] = METRICS, by: Sequence[str] = ()) -> DataFrame:
    """``mode`` (smallest on ties) and its ``frequency``."""
    return mode_with_frequency(df, cols, by)


def metric_quartiles(
    df: DataFrame, cols: Sequence[str] = METRICS, by: Sequence[str] = (), exact: bool = True
) -> DataFrame:
    """``q1, q2, q3``: exact and interpolated, or approximate values of the column."""
    if exact:
        return profile(df, ["q1", "q2", "q3"], cols, by)
    return approx_quartiles(df, cols, by)


def metric_iqr(df: DataFrame, cols: Sequence[str] = METRICS, by: Sequence[str] = ()) -> DataFrame:
    """``q1, q3, iqr``."""
    return profile(df, ["q1", "q3", "iqr"], cols, by)


def metric_stddev(
    df: DataFrame, cols: Sequence[str] = METRICS, by: Sequence[str] = (), sample: bool = True
) -> DataFrame:
    """``n`` and ``stddev``, sample (null for one row) or population (0 for one row)."""
    if sample:
        return profile(df, ["n", "stddev"], cols, by)
    return profile(df, ["n", "stddev_pop"], cols, by).withColumnRenamed("stddev_pop", "stddev")


def metric_range(df: DataFrame, cols: Sequence[str] = METRICS, by: Sequence[str] = ()) -> DataFrame:
    """``min_value, max_value, value_range``."""
    return profile(df, ["min_value", "max_value", "value_range"], cols, by)


def metric_skewness(df: DataFrame, cols: Sequence[str] = METRICS, by: Sequence[str] = ()) -> DataFrame:
    """Population ``skewness`` g1, null when the variance is 0."""
    return profile(df, ["skewness"], cols, by)
