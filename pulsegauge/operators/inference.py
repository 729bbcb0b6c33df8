"""Correlation and significance tests of likes against comments.

One ``agg`` collects every moment the four tests need (count, means, sample
variances, covariance, mean and variance of the difference); the statistics are
plain column arithmetic on that one row per group, and only the t tail
probability runs in Python, on the aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegauge.functions.tdist import student_t_two_sided_p

TESTS = ("pearson", "paired", "student", "welch")


def moments(df: DataFrame, x: str = "likes", y: str = "comments", by: Sequence[str] = ()) -> DataFrame:
    """Per group: n, means, sample variances, covariance and moments of x - y.

    Rows where either value is null are skipped.
    """
    d = F.col(x) - F.col(y)
    return (
        df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(x).alias("mean_x"),
            F.avg(y).alias("mean_y"),
            F.var_samp(x).alias("var_x"),
            F.var_samp(y).alias("var_y"),
            F.covar_samp(x, y).alias("cov_xy"),
            F.avg(d).alias("mean_d"),
            F.var_samp(d).alias("var_d"),
        )
    )


def _pearson_r() -> Column:
    r = F.try_divide(F.col("cov_xy"), F.sqrt(F.col("var_x")) * F.sqrt(F.col("var_y")))
    # Rounding can leave a perfect correlation a hair away from +-1 (or beyond it):
    # values within 1e-12 of +-1 are taken as exactly +-1.  least/greatest skip
    # nulls, so null is kept explicitly.
    exact = F.when(F.abs(r) >= F.lit(1.0 - 1e-12), F.signum(r))
    return F.when(r.isNotNull(), F.coalesce(exact, r))


def _significance(p_col: str, alpha: float) -> Column:
    return F.col(p_col) < F.lit(alpha)


def correlation(df: DataFrame, x: str = "likes", y: str = "comments", by: Sequence[str] = ()) -> DataFrame:
    """Pearson r = sample covariance / (sample sd x * sample sd y), with n."""
    return moments(df, x, y, by).select(*by, "n", _pearson_r().alias("r"))


def correlation_test(
    df: DataFrame, x: str = "likes", y: str = "comments", by: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Pearson r with its t-test: ``n, r, t, df, p_value, significant``."""
    r = _pearson_r()
    n = F.col("n")
    usable = (n >= 3) & r.isNotNull()
    t = F.when(usable & (F.abs(r) < 1), r * F.sqrt((n - 2) / (F.lit(1.0) - r * r)))
    base = moments(df, x, y, by).select(
        *by, "n", r.alias("r"), t.alias("t"), (n - 2).alias("df"),
        (usable & (F.abs(r) >= 1)).alias("exact_one"),
    )
    p = F.when(F.col("exact_one"), F.lit(0.0)).when(
        F.col("t").isNotNull(), student_t_two_sided_p(F.col("t"), F.col("df").cast("double"))
    )
    return base.select(
        *by, "n", "r", "t", F.col("df").cast("long").alias("df"), p.alias("p_value")
    ).withColumn("significant", _significance("p_value", alpha))


def _mean_difference(method: str) -> tuple[Column, Column, Column]:
    """(estimate, t, df) for 'paired', 'student' or 'welch' over a moments row."""
    n = F.col("n").cast("double")
    valid_n = F.col("n") >= 2
    if method == "paired":
        est = F.col("mean_d")
        se = F.sqrt(F.col("var_d") / n)
        ok = valid_n & (F.col("var_d") > 0)
        return est, F.when(ok, est / se), n - 1
    est = F.col("mean_x") - F.col("mean_y")
    if method == "student":
        sp2 = ((n - 1) * F.col("var_x") + (n - 1) * F.col("var_y")) / (2 * n - 2)
        ok = valid_n & (sp2 > 0)
        return est, F.when(ok, est / F.sqrt(sp2 * (F.lit(2.0) / n))), 2 * n - 2
    if method == "welch":
        a = F.col("var_x") / n
        b = F.col("var_y") / n
        ok = valid_n & ((a + b) > 0)
        dof = (a + b) * (a + b) / (a * a / (n - 1) + b * b / (n - 1))
        return est, F.when(ok, est / F.sqrt(a + b)), F.when(ok, dof)
    raise ValueError(f"unknown method {method!r}")


def mean_difference_test(
    df: DataFrame,
    x: str = "likes",
    y: str = "comments",
    by: Sequence[str] = (),
    method: str = "paired",
    alpha: float = 0.05,
) -> DataFrame:
    """Paired, Student (pooled) or Welch t-test of equal means.

    Columns ``n, mean_difference, t, df, p_value, significant``; t, p_value and
    significant are null where the variance is 0 or n < 2.
    """
    est, t, dof = _mean_difference(method)
    base = moments(df, x, y, by).select(
        *by, "n", est.alias("mean_difference"), t.alias("t"), dof.alias("df")
    )
    p = F.when(F.col("t").isNotNull(), student_t_two_sided_p(F.col("t"), F.col("df")))
    return base.withColumn("p_value", p).withColumn("significant", _significance("p_value", alpha))


def likes_comments_tests(
    df: DataFrame, x: str = "likes", y: str = "comments", alpha: float = 0.05
) -> DataFrame:
    """All four tests from one aggregation: ``test, n, estimate, statistic, df, p_value, significant``."""
    m = moments(df, x, y)
    n = F.col("n")
    r = _pearson_r()
    usable = (n >= 3) & r.isNotNull()
    pearson = F.struct(
        F.lit("pearson").alias("test"),
        F.when(usable, r).alias("estimate"),
        F.when(usable & (F.abs(r) < 1), r * F.sqrt((n - 2) / (F.lit(1.0) - r * r))).alias("statistic"),
        (n - 2).cast("double").alias("df"),
        (usable & (F.abs(r) >= 1)).alias("exact_one"),
    )
    rows = [pearson]
    for method in ("paired", "student", "welch"):
        est, t, dof = _mean_difference(method)
        rows.append(
            F.struct(
                F.lit(method).alias("test"),
                F.when(t.isNotNull(), est).alias("estimate"),
                t.alias("statistic"),
                dof.cast("double").alias("df"),
                F.lit(False).alias("exact_one"),
            )
        )
    long = m.select("n", F.inline(F.array(*rows)))
    p = F.when(F.col("exact_one"), F.lit(0.0)).when(
        F.col("statistic").isNotNull(), student_t_two_sided_p(F.col("statistic"), F.col("df"))
    )
    return long.select(
        "test", "n", "estimate", "statistic", "df", p.alias("p_value")
    ).withColumn("significant", _significance("p_value", alpha))
