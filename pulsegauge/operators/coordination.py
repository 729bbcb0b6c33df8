"""Accounts that keep reacting to the same posts at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegauge.operators.engagement import reaction_rows
from pulsegauge.operators.skew import hot_keys, split_hot_join
from pulsegauge.session import new_run_dir


def coordinated_accounts(posts: DataFrame, interactions: DataFrame, seconds: int = 60, least_posts: int = 3) -> DataFrame:
    """Pairs of accounts that meet on at least ``least_posts`` posts: ``account_a``, ``account_b``, ``posts_together``.

    Two accounts meet on a post when a like or comment of one comes at most
    ``seconds`` before or after one of the other.

    On crowded posts nearly everybody meets, so pairs are not sought there.  Posts
    are put in one order by their crowd.  Of the posts on which a pair meets, the
    least crowded is followed by at least ``least_posts - 1`` others, which both
    accounts know.  It is therefore never among the ``least_posts - 1`` most
    crowded posts of either account.  Pairs are found on the other posts alone;
    only these pairs are then looked up on the crowded ones.
    """
    spark = posts.sparkSession
    folder = new_run_dir(spark, "coordinated_accounts")
    width = seconds * 1_000_000
    at = F.unix_micros("ts")
    # Repeated deliveries change neither the first nor the last reaction of a span of time.
    reactions = _written(
        reaction_rows(interactions, ["user_id", "ts"], unique=True)
        .where("user_id is not null and ts is not null")
        .groupBy("post_id", F.col("user_id").alias("account"), F.floor(at / width).alias("span"))
        .agg(F.min(at).alias("first"), F.max(at).alias("last")),
        f"{folder}/reactions",
    )
    known = posts.select("post_id").distinct()
    crowds = reactions.groupBy("post_id").agg(F.count(F.lit(1)).alias("crowd")).join(known, "post_id", "left_semi")
    hot = hot_keys(reactions, "post_id")
    present = _written(split_hot_join(reactions, crowds, "post_id", "inner", "account", hot), f"{folder}/present")

    by_crowd = Window.partitionBy("account").orderBy(F.desc("crowd"), F.desc("post_id"))
    crowded = (
        present.select("account", "post_id", "crowd")
        .distinct()
        .withColumn("place", F.row_number().over(by_crowd))
        .where(F.col("place") < least_posts)
        .select("account", "post_id", F.lit(True).alias("crowded"))
    )
    marked = _written(
        present.join(crowded, ["account", "post_id"], "left").withColumn("crowded", F.coalesce("crowded", F.lit(False))),
        f"{folder}/marked",
    )

    quiet = marked.where("not crowded").select("post_id", "account", "span", "first", "last")
    met = _written(_meetings(quiet, width), f"{folder}/met")
    met_in_crowds = _lookups(met.select("one", "other").distinct(), marked, width)
    together = met.unionByName(met_in_crowds).distinct().groupBy("one", "other").agg(F.count(F.lit(1)).alias("posts_together"))
    return together.where(F.col("posts_together") >= least_posts).select(
        F.col("one").alias("account_a"), F.col("other").alias("account_b"), "posts_together"
    )


def _near(span: str) -> Column:
    """A row for the span and each of its neighbours."""
    return F.explode(F.array(F.col(span) - 1, F.col(span), F.col(span) + 1)).alias(span)


def _close(width: int) -> Column:
    return (F.col("from") - F.col("last") <= width) & (F.col("first") - F.col("to") <= width)


def _meetings(reactions: DataFrame, width: int) -> DataFrame:
    """``one``, ``other`` (the larger) and ``post_id``, once for each pair and post on which it meets.

    Reactions that are at most ``width`` apart lie in the same span or in adjoining ones.
    """
    others = reactions.select("post_id", F.col("account").alias("other"), _near("span"), F.col("first").alias("from"), F.col("last").alias("to"))
    joined = reactions.withColumnRenamed("account", "one").join(others, ["post_id", "span"])
    return joined.where(_close(width) & (F.col("one") < F.col("other"))).select("one", "other", "post_id").distinct()


def _sought(pairs: DataFrame, marked: DataFrame) -> DataFrame:
    """``post_id``, ``account``, ``other``: where to look for meetings of ``pairs`` on crowded posts.

    These are the posts that are crowded for one of the two and on which both
    react; ``account`` is the one that reacts there less often.
    """
    numbers = marked.groupBy("post_id", "account").agg(F.count(F.lit(1)).alias("number"), F.max("crowded").alias("crowded"))
    crowded = numbers.where("crowded").select("post_id", "account", F.struct("number", "account").alias("own"))
    present = numbers.select("post_id", F.col("account").alias("partner"), F.struct("number", "account").alias("theirs"))
    both_ways = pairs.toDF("account", "partner").union(pairs.select("other", "one"))
    both_there = both_ways.join(crowded, "account").join(present, ["post_id", "partner"])
    fewer, more = F.least("own", "theirs"), F.greatest("own", "theirs")
    return both_there.select("post_id", fewer["account"].alias("account"), more["account"].alias("other")).distinct()


def _lookups(pairs: DataFrame, marked: DataFrame, width: int) -> DataFrame:
    """Like :func:`_meetings`, for the given ``pairs`` on the posts that are crowded for one of the two.

    An account can react to a crowded post very often and have a great many
    partners, so a pair is looked up by the reactions of the one that has fewer.
    """
    reactions = marked.select("post_id", "account", "span", "first", "last")
    fewer = _sought(pairs, marked).join(reactions, ["post_id", "account"]).withColumn("span", _near("span"))
    others = reactions.select("post_id", F.col("account").alias("other"), "span", F.col("first").alias("from"), F.col("last").alias("to"))
    met = fewer.join(others, ["post_id", "other", "span"]).where(_close(width))
    return met.select(F.least("account", "other").alias("one"), F.greatest("account", "other").alias("other"), "post_id").distinct()


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
