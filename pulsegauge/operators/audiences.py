"""Who reacts to whom: audiences that authors share, and accounts whose reactions carry weight."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegauge.operators.engagement import distinct_posts, hot_posts, reaction_rows
from pulsegauge.operators.skew import split_hot_join
from pulsegauge.session import new_run_dir

# Ship this module's code with its grouped function so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAMPING = 0.85
# Relative error that influence may have.
TOLERANCE = 1e-5
MOST_STEPS = 500


def reaction_links(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """``actor``, ``author`` and ``weight``: how many likes and comments each account gave to the posts of each author.

    Reactions are added up per post and actor before they meet the posts, and posts
    with very many actors are split over several tasks.
    """
    given = reaction_rows(interactions, ["user_id"]).where("user_id is not null").groupBy("post_id", F.col("user_id").alias("actor"))
    authors = distinct_posts(posts, ["user_id"]).withColumnRenamed("user_id", "author")
    joined = split_hot_join(given.agg(F.count(F.lit(1)).alias("weight")), authors, "post_id", "inner", "actor", hot_posts(interactions))
    return joined.groupBy("actor", "author").agg(F.sum("weight").alias("weight"))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def audience_overlap(posts: DataFrame, interactions: DataFrame, authors: int = 100) -> DataFrame:
    """How much of their audience each two of the authors with the largest audiences share.

    An audience is everybody who liked or commented on a post of the author, without the
    author.  One row per pair, also of authors who share nobody.

    Each task counts shared accounts for all pairs in one small matrix, so an account
    that follows many authors never becomes a row per pair.
    """
    spark = posts.sparkSession
    links = _written(reaction_links(posts, interactions).where("actor != author"), new_run_dir(spark, "audience_links"))
    sizes = posts.select(F.col("user_id").alias("author"), F.lit(0).alias("engager")).distinct().union(
        links.select("author", F.lit(1))
    )
    largest = sizes.groupBy("author").agg(F.sum("engager").alias("engagers")).orderBy(F.desc("engagers"), "author").limit(authors)
    chosen = sorted((row["author"], row["engagers"]) for row in largest.collect())  # at most ``authors`` rows
    place = spark.createDataFrame([(i, author) for i, (author, _) in enumerate(chosen)], "place int, author long")
    followed = links.join(F.broadcast(place), "author").groupBy("actor").agg(F.collect_list("place").alias("places"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = np.zeros((len(chosen), len(chosen)), np.int64)
        for batch in batches:
            column = batch.column(0)
            follows = np.zeros((len(column), len(chosen)), np.float32)
            follows[np.repeat(np.arange(len(column)), column.value_lengths()), column.flatten()] = 1
            shared += (follows.T @ follows).astype(np.int64)
        a, b = np.triu_indices(len(chosen), 1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(shared[a, b])], ["a", "b", "shared"])

    partial = followed.select("places").mapInArrow(count, "a long, b long, shared long")
    # Every pair, in case no account follows any of the authors.
    every = [(i, j, *chosen[i], *chosen[j]) for i in range(len(chosen)) for j in range(i + 1, len(chosen))]
    pairs = spark.createDataFrame(every, "a long, b long, author_a long, engagers_a long, author_b long, engagers_b long")
    found = pairs.join(partial.groupBy("a", "b").agg(F.sum("shared").alias("shared")), ["a", "b"], "left")
    shared = F.coalesce("shared", F.lit(0))
    return found.select(
        "author_a",
        "author_b",
        "engagers_a",
        "engagers_b",
        shared.alias("shared_engagers"),
        F.try_divide(shared, F.col("engagers_a") + F.col("engagers_b") - shared).alias("overlap"),
    )


def account_influence(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """``user_id`` and ``influence`` of every author and every account that reacts.

    An account passes 85 % of its influence on to the authors it reacts to, in
    proportion to its reactions; the rest, and all influence of accounts that react
    to nobody else, is spread evenly.  Influence sums to 1.

    Spreading evenly only changes the scale, so it is left out until the end: the sum of
    1 + A + A^2 + ... applied to equal amounts has the same proportions, where A passes
    influence on once.  After a few steps the terms of all accounts shrink at nearly
    the same rate, and the rest of the sum lies between two geometric series.  The
    search ends when these differ by less than :data:`TOLERANCE` for every account.
    Each step is written to the shared folder.
    """
    spark = posts.sparkSession
    folder = new_run_dir(spark, "account_influence")
    links = _written(reaction_links(posts, interactions), f"{folder}/reactions")
    accounts = posts.select("user_id").union(links.select("actor")).distinct()
    others = links.where("actor != author")
    given = others.groupBy("actor").agg(F.sum("weight").alias("given"))
    shares = others.join(given, "actor").select("actor", "author", (DAMPING * F.col("weight") / F.col("given")).alias("share"))
    shares = _written(shares, f"{folder}/shares")

    state = _written(accounts.select("user_id", F.lit(0.0).alias("total"), F.lit(1.0).alias("term")), f"{folder}/0")
    rest = 1.0
    for step in range(1, MOST_STEPS):
        passing = state.where("term > 0").select(F.col("user_id").alias("actor"), "term")
        passed = shares.join(passing, "actor").groupBy(F.col("author").alias("user_id")).agg(F.sum(F.col("share") * F.col("term")).alias("next"))
        grown = state.join(passed, "user_id", "left").select(
            "user_id", (F.col("total") + F.col("term")).alias("total"), F.coalesce("next", F.lit(0.0)).alias("term"), F.col("term").alias("before")
        )
        state = _written(grown, f"{folder}/{step}")
        ratio = F.when(F.col("before") > 0, F.col("term") / F.col("before"))
        least, most, largest = state.agg(F.min(ratio), F.max(ratio), F.max(F.col("term") / F.col("total"))).first()
        if not largest:
            break
        if most < 1:
            low, high = 1 / (1 - least), 1 / (1 - most)
            if (high - low) / 2 * largest <= TOLERANCE:
                rest = (low + high) / 2
                break
    else:
        raise RuntimeError(f"influence has not settled after {MOST_STEPS} steps")
    amount = F.col("total") + F.lit(rest) * F.col("term")
    return state.select("user_id", (amount / state.agg(F.sum(amount)).scalar()).alias("influence"))
