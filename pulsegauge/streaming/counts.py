"""Per-post like and comment counts, maintained from the interactions stream.

Every micro-batch drops the reactions that were counted before, appends the ids
of the new ones to ``counted/`` and their number per post to ``changes/``.  Copies
of a delivery share ``ingested_at``, and ``counted/`` is divided by that day first,
so a batch opens only the folders of the ingestion days that it holds itself,
however long the stream has run.  There is no watermark: a reaction counts however
late it comes, and no state grows in memory.

Below the day, both tables are divided by batch.  A batch that is run again after a
restart writes another ``attempt``; it ignores its own earlier ids, and readers take
the newest attempt of each batch.  From time to time the sums so far are written as
a snapshot (logged in ``_snapshot_log``), so that readers do not go through all
batches.
"""

from __future__ import annotations

import os
import time
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegauge.functions.columns import COMMENT, LIKE, utc_date
from pulsegauge.streaming.source import known_posts_only, reaction_stream, read_interaction_stream


COUNT_SCHEMA = "post_id long, likes long, comments long"
CHANGE_SCHEMA = COUNT_SCHEMA + ", batch_id long, attempt long"
COUNTED_SCHEMA = "interaction_id long, day date, batch_id long, attempt long"
# Folder of ingestion times that are null; it always exists.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"
SNAPSHOT_LOG_SCHEMA = "upto long, path string"


def _latest_snapshot(spark: SparkSession, table_path: str):
    log = os.path.join(table_path, "_snapshot_log")
    spark.createDataFrame([], SNAPSHOT_LOG_SCHEMA).write.mode("append").json(log)
    rows = spark.read.schema(SNAPSHOT_LOG_SCHEMA).json(log).orderBy(F.desc("upto")).limit(1).collect()
    return rows[0] if rows else None


def _create(spark: SparkSession, table_path: str) -> None:
    """Empty first writes create the folders, so they can be read before any batch lands."""
    for name, schema in (("counted", "interaction_id long"), ("changes", COUNT_SCHEMA)):
        keys = (f"day={NO_DAY}/" if name == "counted" else "") + "batch_id=-1/attempt=0"
        spark.createDataFrame([], schema).write.mode("append").parquet(os.path.join(table_path, name, keys))


def _latest_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """Counts per post id: the latest snapshot and the changes of all batches after it."""
    snap = _latest_snapshot(spark, table_path)
    upto = int(snap["upto"]) if snap else -1
    changes = (
        spark.read.schema(CHANGE_SCHEMA)
        .parquet(os.path.join(table_path, "changes"))
        .where(F.col("batch_id") > F.lit(upto))  # prunes the folders that the snapshot holds
    )
    # One row per batch after the snapshot.
    newest = changes.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    rows = changes.join(F.broadcast(newest), ["batch_id", "attempt"]).select("post_id", "likes", "comments")
    if snap:
        rows = rows.unionByName(spark.read.schema(COUNT_SCHEMA).parquet(snap["path"]))
    return rows.groupBy("post_id").agg(F.sum("likes").alias("likes"), F.sum("comments").alias("comments"))


def compact(spark: SparkSession, table_path: str, upto: int) -> str:
    """Write the table as of batch ``upto`` as a snapshot and log it (nothing is deleted)."""
    path = os.path.join(table_path, "_snapshots", f"upto={upto}-{uuid.uuid4().hex[:8]}")
    rows = _latest_rows(spark, table_path)
    rows.write.parquet(path)
    record = spark.createDataFrame([(upto, path)], SNAPSHOT_LOG_SCHEMA)
    record.coalesce(1).write.mode("append").json(os.path.join(table_path, "_snapshot_log"))
    return path


def counted_on(spark: SparkSession, table_path: str, days: list[date | None]) -> DataFrame:
    """The ids of counted reactions that were stored on one of ``days``; other days are not opened."""
    counted = os.path.join(table_path, "counted")
    names = ",".join(sorted({NO_DAY, *(day.isoformat() for day in days if day)}))
    return spark.read.schema(COUNTED_SCHEMA).option("basePath", counted).parquet(f"{counted}/day={{{names}}}")


def count_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Count the reactions of a batch that no earlier batch has counted; the batch is read once."""
    day = utc_date(F.col("ingested_at")).alias("day")
    rows = batch.select("interaction_id", "post_id", "kind", day).dropDuplicates(["interaction_id"]).persist()
    days = [row["day"] for row in rows.select("day").distinct().collect()]
    earlier = counted_on(spark, table_path, days).where(F.col("batch_id") < batch_id)
    new = rows.join(earlier.select("interaction_id"), "interaction_id", "left_anti").persist()
    written = {"batch_id": F.lit(batch_id), "attempt": F.lit(time.time_ns())}
    # Both are computed from earlier batches only, so their order does not matter.
    changes = new.groupBy("post_id").agg(
        F.count_if(F.col("kind") == LIKE).alias("likes"), F.count_if(F.col("kind") == COMMENT).alias("comments")
    )
    for name, table, keys in (("changes", changes, []), ("counted", new.select("interaction_id", "day"), ["day"])):
        keyed = table.withColumns(written).write.mode("append").partitionBy(*keys, *written)
        keyed.parquet(os.path.join(table_path, name))
    new.unpersist()
    rows.unpersist()


def _batch_writer(spark: SparkSession, table_path: str, compact_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        count_batch(spark, batch, batch_id, table_path)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact(spark, table_path, batch_id)

    return write


def start_engagement_stream(
    spark: SparkSession,
    interactions_path: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = 100,
):
    """Start the counting query; returns the ``StreamingQuery``.

    Every ``compact_every`` batches the current table is written as a snapshot,
    so reading it never scans more than that many batches of changes.

    ``available_now`` processes everything present and stops (a restartable
    catch-up run); otherwise the query keeps running every 10 seconds.
    """
    _create(spark, table_path)
    stream = read_interaction_stream(spark, interactions_path, max_files_per_trigger=max_files_per_trigger)
    writer = (
        reaction_stream(stream)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_batch_writer(spark, table_path, compact_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, table_path: str, posts: DataFrame) -> DataFrame:
    """The current counts of every existing post."""
    rows = _latest_rows(spark, table_path).withColumn("engagement", F.col("likes") + F.col("comments"))
    return known_posts_only(rows, posts)
