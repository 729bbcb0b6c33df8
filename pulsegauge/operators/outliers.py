"""Outliers: Tukey fences from exact quartiles, and a fixed cutoff.

The fences table has one row per group and metric.  For the whole data set it
is two rows, so it is broadcast; per group it is joined by key and adaptive
execution broadcasts it at run time when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegauge.operators.stats import METRICS, profile

FENCE_STATS = ["q1", "q3", "iqr", "lower_fence", "upper_fence"]


def outlier_fences(
    df: DataFrame, cols: Sequence[str] = METRICS, by: Sequence[str] = (), k: float = 1.5
) -> DataFrame:
    """``q1, q3, iqr, lower_fence = q1 - k*iqr, upper_fence = q3 + k*iqr`` per metric."""
    return profile(df, FENCE_STATS, cols, by, k=k)


def iqr_outliers(
    df: DataFrame,
    cols: Sequence[str] = METRICS,
    by: Sequence[str] = (),
    k: float = 1.5,
    key: str = "post_id",
) -> DataFrame:
    """Rows strictly outside their metric's (and group's) fences, with the side.

    A value equal to a fence is not an outlier.  Group keys are matched
    null-safely, so a null group has fences of its own.
    """
    fences = outlier_fences(df, cols, by, k).select(*by, "metric", "lower_fence", "upper_fence")
    long = df.unpivot([key, *by], list(cols), "metric", "value")
    if by:
        f = fences.alias("f")
        cond = [F.col(f"l.{b}").eqNullSafe(F.col(f"f.{b}")) for b in by]
        cond.append(F.col("l.metric") == F.col("f.metric"))
        joined = long.alias("l").join(f, cond).select(
            *[F.col(f"l.{c}") for c in [key, *by, "metric", "value"]],
            F.col("f.lower_fence"),
            F.col("f.upper_fence"),
        )
    else:
        joined = long.join(F.broadcast(fences), "metric")
    side = (
        F.when(F.col("value") < F.col("lower_fence"), F.lit("low"))
        .when(F.col("value") > F.col("upper_fence"), F.lit("high"))
    )
    return (
        joined.withColumn("side", side)
        .where(F.col("side").isNotNull())
        .select(*by, "metric", key, "value", "side", "lower_fence", "upper_fence")
    )


def threshold_outliers(df: DataFrame, col: str = "likes", at_least: int = 4) -> DataFrame:
    """Rows whose ``col`` is at least ``at_least`` (inclusive)."""
    return df.where(F.col(col) >= F.lit(at_least))
