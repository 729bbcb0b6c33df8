"""Bursts of reactions: runs of likes and comments on a post without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegauge.functions.columns import COMMENT, LIKE
from pulsegauge.operators.engagement import reaction_rows

MINUTE = 60_000_000  # microseconds
# Reactions of a post are first divided by the time they come in.
PIECE = 60 * MINUTE


def engagement_bursts(posts: DataFrame, interactions: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per post and burst, which ends where no reaction comes for ``pause_minutes``.

    ``burst_start`` and ``burst_end`` are the times of its first and last reaction,
    ``engagers`` its different known accounts.  Reactions without a time are left out.

    Reactions are sorted within each post and hour only.  The pieces of a burst found
    there, a few per post and hour at most, are then put together, so no task holds
    all reactions of a post.
    """
    pause = pause_minutes * MINUTE
    timed = reaction_rows(interactions, ["user_id", "ts"]).where("ts is not null").withColumn("at", F.unix_micros("ts"))
    in_piece = Window.partitionBy("post_id", F.floor(F.col("at") / PIECE)).orderBy("at")
    gap = F.col("at") - F.lag("at").over(in_piece)
    opened = timed.withColumn("opens", F.when(gap.isNull() | (gap >= pause), F.col("at")))
    # Per account, so that accounts can be counted once in bursts of several pieces.
    by_account = (
        opened.withColumn("piece", F.max("opens").over(in_piece))
        .groupBy("post_id", "piece", "user_id")
        .agg(
            F.max("at").alias("last"),
            F.count_if(F.col("kind") == LIKE).alias("likes"),
            F.count_if(F.col("kind") == COMMENT).alias("comments"),
        )
    )
    pieces = by_account.groupBy("post_id", "piece").agg(F.max("last").alias("last"))
    of_post = Window.partitionBy("post_id").orderBy("piece")
    still = F.col("piece") - F.lag("last").over(of_post)
    starts = pieces.withColumn("opens", F.when(still.isNull() | (still >= pause), F.col("piece")))
    placed = starts.select("post_id", "piece", F.max("opens").over(of_post).alias("burst"))

    once = by_account.join(placed, ["post_id", "piece"]).groupBy("post_id", "burst", "user_id").agg(
        F.max("last").alias("last"), F.sum("likes").alias("likes"), F.sum("comments").alias("comments")
    )
    bursts = once.groupBy("post_id", "burst").agg(
        F.max("last").alias("last"), F.sum("likes").alias("likes"), F.sum("comments").alias("comments"), F.count("user_id").alias("engagers")
    )
    return bursts.join(posts.select("post_id").distinct(), "post_id", "left_semi").select(
        "post_id",
        F.timestamp_micros("burst").alias("burst_start"),
        F.timestamp_micros("last").alias("burst_end"),
        "likes",
        "comments",
        "engagers",
    )
