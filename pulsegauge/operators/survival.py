"""How fast posts reach a number of likes, counting those fairly that have not reached it yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegauge.functions.columns import LIKE
from pulsegauge.operators.engagement import distinct_posts, reaction_rows

HOUR = 3_600_000_000  # microseconds


def time_to_likes(posts: DataFrame, interactions: DataFrame, likes: int = 4) -> DataFrame:
    """Share of posts that have reached ``likes`` timed likes, per hour after publication.

    The product-limit (Kaplan-Meier) estimate: each hour counts the posts that reach
    the number among those that could still do so.  A post that has not reached
    it takes part until the end of observation, the latest ``ingested_at`` of both
    tables, so young posts do not pass for slow ones.

    One row per hour in which a post reaches the number: ``hour``, ``at_risk``,
    ``reached`` and ``share_reached``.  Times before the post count as hour 0.
    """
    timed = reaction_rows(interactions, ["ts"]).where((F.col("kind") == LIKE) & F.col("ts").isNotNull())
    # Every task keeps the earliest likes of each post only, so a post with very many of them stays small.
    place = F.row_number().over(Window.partitionBy("post_id").orderBy("ts"))
    reached = timed.withColumn("place", place).where(F.col("place") <= likes).where(F.col("place") == likes)

    latest = [table.agg(F.max("ingested_at")).scalar() for table in (posts, interactions)]
    joined = distinct_posts(posts, ["created_at"]).join(reached.select("post_id", "ts"), "post_id", "left")
    passed = F.unix_micros(F.coalesce("ts", F.greatest(*latest))) - F.unix_micros("created_at")
    hours = joined.groupBy(F.greatest(F.floor(passed / HOUR), F.lit(0)).cast("long").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"), F.count("ts").alias("reached")
    )
    # From here on there is one row per hour.
    later = Window.orderBy("hour").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = hours.withColumn("at_risk", F.sum("posts").over(later)).where("reached > 0")
    remain = 1 - F.col("reached") / F.col("at_risk")
    upto = Window.orderBy("hour")
    share = F.when(F.min(remain).over(upto) == 0, 1.0).otherwise(1 - F.exp(F.sum(F.ln(remain)).over(upto)))
    return left.select("hour", "at_risk", "reached", share.alias("share_reached"))
