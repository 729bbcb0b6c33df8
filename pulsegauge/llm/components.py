"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegauge.operators import skew
from pulsegauge.session import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest reachable id, for every linked id but the smallest itself.

    ``links`` holds pairs ``a`` and ``b``; order, repeats and self-links do not
    matter.  In each round every id hands its larger neighbours, and then its
    smaller ones, over to the smallest id it knows.  Links only move towards the
    smallest id, so the table does not grow, and the number of rounds follows the
    logarithm of the longest chain.  Each round is written to the shared folder.
    The links of an id with very many of them are divided over several tasks.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    current = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    number = 0
    while True:
        path = f"{folder}/{number}"
        current.write.parquet(path)
        current = spark.read.parquet(path)
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        number += 1
        # Both directions of all links together hold fewer rows than a divided id has: no id needs it.
        divide = 2 * state[0] >= skew.HOT_ROWS
        current = _small_stars(_large_stars(current, divide), divide)


def _with_smallest(links: DataFrame, divide: bool) -> DataFrame:
    """Add to every link the smallest ``b`` of its ``a`` as ``least``; ``divide`` the links of ids that have very many."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("n"))
    if not divide:
        return links.join(smallest.drop("n"), "a")
    salts = F.ceil(F.col("n") / F.lit(skew.ROWS_PER_SALT)).cast("int").alias("_salts")
    hot = smallest.where(F.col("n") >= F.lit(skew.HOT_ROWS)).select("a", salts)
    return skew.split_hot_join(links, smallest.drop("n"), "a", "inner", "b", hot)


def _large_stars(links: DataFrame, divide: bool) -> DataFrame:
    """Link the larger neighbours of every id to the smallest of its neighbours and itself."""
    both = _with_smallest(links.union(links.select("b", "a")), divide)
    return both.where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct()


def _small_stars(links: DataFrame, divide: bool) -> DataFrame:
    """Link every id and its smaller neighbours to the smallest of them."""
    found = _with_smallest(links, divide)
    moved = found.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(found.where("b = least").select("a", "b")).distinct()
