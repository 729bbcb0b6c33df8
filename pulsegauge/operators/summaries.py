"""Small stored summaries of engagement per day of publication, from which any period can be answered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegauge.functions.columns import utc_date

# Size of a sketch: quantiles are then off by about a third of a percentage point in rank.
SKETCH_SIZE = 1_000


def daily_summaries(engagement: DataFrame) -> DataFrame:
    """One row per UTC day of ``created_at``: ``day``, ``n_posts`` and a quantile ``sketch`` of a few kilobytes."""
    return engagement.groupBy(utc_date(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.kll_sketch_agg_bigint("engagement", SKETCH_SIZE).alias("sketch")
    )


def period_quantiles(summaries: DataFrame, periods: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """``n_posts`` and ``quantiles`` of the posts in each period, from the summaries alone.

    ``periods`` names for each period the days it covers, as rows ``period`` and ``day``.
    Periods without posts have no row.  Quantiles are values that occur among the posts.
    """
    merged = periods.join(summaries, "day").groupBy("period").agg(
        F.sum("n_posts").alias("n_posts"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")
    )
    values = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in quantiles.items()]
    return merged.select("period", "n_posts", *values)


def rolling_quantiles(
    summaries: DataFrame, days: int = 28, quantiles: dict[str, float] | None = None
) -> DataFrame:
    """For each day with posts, the quantiles of the posts of the ``days`` days that end with it."""
    covered = F.explode(F.sequence(F.date_sub("day", days - 1), "day"))
    periods = summaries.select(F.col("day").alias("period"), covered.alias("day"))
    found = period_quantiles(summaries, periods, quantiles or {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return found.withColumnRenamed("period", "day")
