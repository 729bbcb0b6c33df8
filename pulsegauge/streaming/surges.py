"""An alert per post that takes off: many likes and comments within one hour.

A post surges at the latest with its 20th reaction in one clock hour.  So of each post
and clock hour only the first 20 reactions can matter: if an hour holds more, no later
one ends the first surge, nor does the hour after it.

Every micro-batch is reduced to these reactions.  Together with those that earlier
batches have stored of the same posts, on the same days and the days next to them, they
show which posts surge.  Then they are stored as well, divided by day, so a batch opens
only the folders of its own days, however long the stream has run.  Late rows count
however late they come, there is no watermark, and no state grows in memory.

Each batch appends the surges it finds to a table.  The earliest one of each post is its
alert, so a batch that runs again after a restart changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegauge.streaming.source import known_posts_only, reaction_stream, read_interaction_stream

REACTIONS = 20
HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR

SURGE_SCHEMA = "post_id long, surge_at timestamp"
REACTION_SCHEMA = "post_id long, interaction_id long, at long"
# Folder of no day; it always exists.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _begin(span: int) -> Column:
    """The beginning of the hour or day of ``at``."""
    return F.col("at") - F.pmod(F.col("at"), F.lit(span))


def first_of_each_hour(reactions: DataFrame) -> DataFrame:
    """The first 20 different reactions of each post and clock hour."""
    order = Window.partitionBy("post_id", "hour").orderBy("at", "interaction_id")
    # Copies share their time and id and so share a dense rank.
    ranked = reactions.withColumn("hour", _begin(HOUR)).withColumn("place", F.dense_rank().over(order))
    return ranked.where(F.col("place") <= REACTIONS).select("post_id", "hour", "interaction_id", "at").distinct().drop("hour")


def first_surges(reactions: DataFrame) -> DataFrame:
    """``post_id, surge_at``: the first reaction of each post that ends an hour with enough of them."""
    order = Window.partitionBy("post_id").orderBy("at", "interaction_id")
    timed = reactions.withColumn("begin", F.lag("at", REACTIONS - 1).over(order))
    ended = timed.where(F.col("at") - F.col("begin") < HOUR)
    return ended.groupBy("post_id").agg(F.timestamp_micros(F.min("at")).alias("surge_at"))


def _stored_near(spark: SparkSession, path: str, days: list[int]) -> DataFrame:
    """Stored reactions of ``days`` and the days next to them; other days are not opened."""
    near = {str(day + step) for day in days for step in (-DAY, 0, DAY)}
    names = ",".join(sorted({NO_DAY, *near}))
    return spark.read.schema(REACTION_SCHEMA).parquet(f"{path}/day={{{names}}}")


def _batch_writer(spark: SparkSession, surges_path: str):
    stored, found = os.path.join(surges_path, "reactions"), os.path.join(surges_path, "found")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = first_of_each_hour(batch).withColumn("day", _begin(DAY)).persist()
        days = [row["day"] for row in new.select("day").distinct().collect()]
        rows = new.drop("day")
        earlier = _stored_near(spark, stored, days).join(new.select("post_id").distinct(), "post_id", "left_semi")
        together = rows.unionByName(earlier).distinct() if batch_id else rows
        first_surges(together).write.mode("append").parquet(found)
        # In order of days, so that a task writes to few folders.
        new.repartitionByRange("day", "post_id").write.mode("append").partitionBy("day").parquet(stored)
        new.unpersist()

    return write


def start_surge_alerts(
    spark: SparkSession,
    interactions_path: str,
    surges_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the query; started again with the same folders, it goes on where it stopped.

    ``available_now`` processes everything present and stops; otherwise the query keeps
    running every 10 seconds.
    """
    # Empty first writes create the folders, so they can be read before any batch lands.
    for name, schema in ((f"reactions/day={NO_DAY}", REACTION_SCHEMA), ("found", SURGE_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("append").parquet(os.path.join(surges_path, name))
    stream = read_interaction_stream(spark, interactions_path, max_files_per_trigger=max_files_per_trigger)
    timed = reaction_stream(stream, "ts").where("ts is not null").withColumn("at", F.unix_micros("ts"))
    writer = timed.select("post_id", "interaction_id", "at").writeStream.option("checkpointLocation", checkpoint_path)
    writer = writer.foreachBatch(_batch_writer(spark, surges_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_surges(spark: SparkSession, surges_path: str, posts: DataFrame) -> DataFrame:
    """One alert for each existing post that has surged so far."""
    found = spark.read.schema(SURGE_SCHEMA).parquet(os.path.join(surges_path, "found"))
    return known_posts_only(found.groupBy("post_id").agg(F.min("surge_at").alias("surge_at")), posts)


def run_surge_alerts(spark: SparkSession, interactions_path: str, posts: DataFrame, folder: str) -> DataFrame:
    """Catch up on everything present and write the alerts, one per post, to a new table in ``folder``."""
    surges = os.path.join(folder, "surges")
    query = start_surge_alerts(spark, interactions_path, surges, os.path.join(folder, "checkpoint"))
    query.awaitTermination()
    alerts = os.path.join(folder, "alerts", str(query.runId))
    current_surges(spark, surges, posts).write.parquet(alerts)
    return spark.read.parquet(alerts)
