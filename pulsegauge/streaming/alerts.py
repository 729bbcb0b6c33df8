"""One alert per post when its fourth counted like arrives.

Likes are ordered by ``(ingested_at, interaction_id)``; the alert carries the
``ingested_at`` and id of the fourth distinct like.  Two chained queries:

1. **Candidates.** Each micro-batch of the interactions stream is reduced to
   the at most four earliest distinct likes of each post
   (``dense_rank() <= 4``, which Spark plans as a partial group limit before
   the shuffle, so a post drawing a large share of all likes contributes at
   most four rows per task) and appended to a candidates table.
2. **Alerts.** The candidates table is read as a stream; a stateful operator
   keeps the four earliest likes of each post, so copies never count twice, also
   across restarts.  Each time a post's fourth like appears or moves forward,
   because an earlier like came late, a row goes to an exactly-once Parquet
   sink.  The earliest one of each post that exists is its alert.

Calling Python once per post would take longer than all the rest.  So the state
belongs to groups of posts, dealt by a hash, and a group's posts are handled
together as NumPy columns.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pulsegauge.functions.columns import LIKE
from pulsegauge.streaming.source import known_posts_only, reaction_stream, read_interaction_stream

# Ship this module's code with the state function so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALERT_AT = 4
# Groups that posts are dealt to; their number bounds the calls of the state function in a batch.
GROUPS = 1 << 14

ALERT_SCHEMA = "post_id long, alert_at timestamp, fourth_like_id long"
CANDIDATE_SCHEMA = "post_id long, interaction_id long, ingested_at timestamp"
STATE_SCHEMA = "posts array<long>, times array<long>, ids array<long>"


def earliest_likes(likes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The at most four earliest different likes of each post, and which of them are the fourth.

    Columns of ``likes`` are likes; its rows are their posts, times and ids.
    """
    likes = np.unique(likes, axis=1)  # sorted by post, time and id
    place = np.arange(likes.shape[1]) - np.searchsorted(likes[0], likes[0])
    return likes[:, place < ALERT_AT], place[place < ALERT_AT] == ALERT_AT - 1


def _alert_state(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    likes = np.array(state.get if state.exists else ([], [], []), np.int64)
    before = None
    for chunk in chunks:
        if before is None:
            before = earliest_likes(likes)
        new = chunk[["post_id", "at", "interaction_id"]].to_numpy(np.int64).T
        likes, fourth = earliest_likes(np.concatenate([likes, new], axis=1))
    if before is None:
        return
    state.update(tuple(likes.tolist()))
    known, known_fourth = before
    found = likes[:, fourth]
    found = found[:, ~np.isin(found[2], known[2, known_fourth])]
    if found.shape[1]:
        yield pd.DataFrame({"post_id": found[0], "at": found[1], "fourth_like_id": found[2]})


def candidate_likes(likes: DataFrame, k: int = ALERT_AT) -> DataFrame:
    """The at most ``k`` earliest distinct likes of each post in a batch of like rows."""
    order = Window.partitionBy("post_id").orderBy("ingested_at", "interaction_id")
    # Copies share (ingested_at, interaction_id) and so share a dense rank.
    return (
        likes.withColumn("_rank", F.dense_rank().over(order))
        .where(F.col("_rank") <= F.lit(k))
        .select("post_id", "interaction_id", "ingested_at")
        .distinct()
    )


def _append_candidates(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        candidate_likes(batch).write.mode("append").parquet(path)

    return write


def start_like_candidates(
    spark: SparkSession,
    interactions_path: str,
    candidates_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Query 1: append each micro-batch's candidate likes to ``candidates_path``."""
    stream = read_interaction_stream(spark, interactions_path, max_files_per_trigger=max_files_per_trigger)
    likes = reaction_stream(stream).where(F.col("kind") == LIKE).select("post_id", "interaction_id", "ingested_at")
    writer = likes.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        _append_candidates(candidates_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def alert_stream(candidates: DataFrame) -> DataFrame:
    """Alerts ``post_id, alert_at, fourth_like_id``, again for a post whose fourth like changes (append mode)."""
    group = F.pmod(F.xxhash64("post_id"), F.lit(GROUPS)).alias("group")
    dealt = candidates.select(group, "post_id", F.unix_micros("ingested_at").alias("at"), "interaction_id")
    found = dealt.groupBy("group").applyInPandasWithState(
        _alert_state, "post_id long, at long, fourth_like_id long", STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return found.select("post_id", F.timestamp_micros("at").alias("alert_at"), "fourth_like_id")


def start_alerts_from_candidates(
    spark: SparkSession,
    candidates_path: str,
    alerts_path: str,
    checkpoint_path: str,
    available_now: bool = True,
):
    """Query 2: stateful alerts over the candidates table, to an exactly-once Parquet sink."""
    candidates = spark.readStream.schema(CANDIDATE_SCHEMA).parquet(candidates_path)
    writer = (
        alert_stream(candidates)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", alerts_path)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_like_alerts(
    spark: SparkSession,
    interactions_path: str,
    alerts_path: str,
    work_path: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Catch up on everything present: candidates first, then alerts; safe to rerun.

    ``work_path`` keeps the candidates table and both checkpoints; rerunning
    with the same folders resumes both queries where they stopped.
    """
    candidates = os.path.join(work_path, "candidates")
    # The candidates stream needs its folder to exist before the first candidate arrives.
    spark.createDataFrame([], CANDIDATE_SCHEMA).write.mode("append").parquet(candidates)
    start_like_candidates(
        spark, interactions_path, candidates, os.path.join(work_path, "candidates_checkpoint"), max_files_per_trigger
    ).awaitTermination()
    start_alerts_from_candidates(
        spark, candidates, alerts_path, os.path.join(work_path, "alerts_checkpoint")
    ).awaitTermination()


def start_like_alerts(
    spark: SparkSession,
    interactions_path: str,
    alerts_path: str,
    work_path: str,
    max_files_per_trigger: int | None = None,
):
    """Start both queries running continuously; returns ``(candidates_query, alerts_query)``.

    Stop them with ``stop()``; restarting with the same folders resumes both.
    """
    candidates = os.path.join(work_path, "candidates")
    spark.createDataFrame([], CANDIDATE_SCHEMA).write.mode("append").parquet(candidates)
    first = start_like_candidates(
        spark,
        interactions_path,
        candidates,
        os.path.join(work_path, "candidates_checkpoint"),
        max_files_per_trigger,
        available_now=False,
    )
    second = start_alerts_from_candidates(
        spark, candidates, alerts_path, os.path.join(work_path, "alerts_checkpoint"), available_now=False
    )
    return first, second


def current_alerts(spark: SparkSession, alerts_path: str, posts: DataFrame) -> DataFrame:
    """One alert for each existing post with a fourth like, read from the exactly-once sink."""
    found = spark.read.schema(ALERT_SCHEMA).parquet(alerts_path)
    first = found.groupBy("post_id").agg(F.min(F.struct("alert_at", "fourth_like_id")).alias("first"))
    return known_posts_only(first.select("post_id", "first.*"), posts)
