"""Point-in-time engagement: what the store knew at a given moment.

Only rows ingested at or before ``as_of`` exist in the snapshot, so a report
computed for a past moment stays the same while late rows keep arriving.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegauge.functions.columns import COMMENT, LIKE
from pulsegauge.operators.engagement import with_post_rows, reaction_rows

DEFAULT_AS_OF = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def _instant(as_of: dt.datetime | str):
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    micros = int(as_of.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def engagement_snapshot_as_of(
    posts: DataFrame, interactions: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    """``post_id, likes, comments, engagement, late_after`` as known at ``as_of``.

    ``late_after`` counts the post's interactions that happened by ``as_of``
    (non-null ``ts``) but were ingested after it.  Both counts come from one
    pass: the scan keeps rows ingested by ``as_of`` or timed by it (filters
    pushed to Parquet), then one union aggregation with the existing posts.
    """
    cut = _instant(as_of)
    known_posts = posts.where(F.col("ingested_at") <= cut).select("post_id")
    relevant = interactions.where((F.col("ingested_at") <= cut) | (F.col("ts") <= cut))
    rows = reaction_rows(relevant, ["ts", "ingested_at"])
    in_store = F.col("ingested_at") <= cut
    flags = rows.select(
        "post_id",
        (in_store & (F.col("kind") == LIKE)).cast("int").alias("likes"),
        (in_store & (F.col("kind") == COMMENT)).cast("int").alias("comments"),
        (~in_store & (F.col("ts") <= cut)).cast("int").alias("late_after"),
    )
    # One union aggregation with the existing posts: counts, zeros and the
    # existence check together, partially aggregated per task, no join.
    merged = with_post_rows(known_posts, flags, ["likes", "comments", "late_after"]).groupBy("post_id").agg(
        F.max("_post").alias("_post"),
        F.sum("likes").cast("long").alias("likes"),
        F.sum("comments").cast("long").alias("comments"),
        F.sum("late_after").cast("long").alias("late_after"),
    )
    return merged.where(F.col("_post") == 1).select(
        "post_id",
        "likes",
        "comments",
        (F.col("likes") + F.col("comments")).alias("engagement"),
        "late_after",
    )
