"""Ingestion: clean the raw exports into tables the analyses trust.

Posts: one row per ``post_id`` (repeated deliveries are exact copies) with its
content length.  Interactions: one row per ``interaction_id`` with a normalised
kind; likes and comments on known posts are kept, shares and views are left
out, and rows that cannot be attributed go to a quarantine with a reason:

1. ``missing_post``: ``post_id`` is null;
2. ``unknown_post``: ``post_id`` names no post;
3. ``missing_kind``: ``kind`` is null or only white space.

Only likes, comments and missing kinds are checked; any other non-null kind is
dropped without quarantine.  Kept and quarantined rows are classified in one
pass and written once, partitioned by ``status``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegauge.functions.columns import COUNTED_KINDS, code_point_length, normalized_kind
from pulsegauge.operators.skew import HOT_ROWS, ROWS_PER_SALT, hot_keys, split_hot_join

CLEAN_POST_COLUMNS = ["post_id", "user_id", "created_at", "content", "content_length", "ingested_at"]
CLEAN_INTERACTION_COLUMNS = ["interaction_id", "post_id", "user_id", "ts", "kind", "comment_text", "ingested_at"]
QUARANTINE_COLUMNS = ["interaction_id", "post_id", "raw_kind", "reason", "ingested_at"]


def clean_posts(posts: DataFrame) -> DataFrame:
    """One row per post with stored values and ``content_length`` (code points, null as 0)."""
    return (
        posts.select("post_id", "user_id", "created_at", "content", "ingested_at")
        .distinct()
        .withColumn("content_length", code_point_length(F.col("content")))
        .select(*CLEAN_POST_COLUMNS)
    )


def classify_interactions(
    interactions: DataFrame,
    posts: DataFrame,
    hot_rows: int = HOT_ROWS,
    keep: list[str] | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Every de-duplicated interaction that is kept or quarantined, with ``status``.

    Columns: ``keep`` (default: the clean columns, ``kind`` normalised),
    ``raw_kind``, ``reason`` (null when kept) and ``status`` ('kept' or
    'quarantined').  Copies are exact, so de-duplicating over just the kept
    columns gives one row per id and shuffles only what is needed.
    """
    keep = list(keep or CLEAN_INTERACTION_COLUMNS)
    needed = list(dict.fromkeys(["interaction_id", "post_id", "kind", "raw_kind", *keep]))
    norm = normalized_kind(F.col("kind"))
    rows = (
        interactions.withColumn("raw_kind", F.col("kind"))
        .withColumn("kind", norm)
        .where(F.col("kind").isNull() | (F.col("kind") == F.lit("")) | F.col("kind").isin(*COUNTED_KINDS))
        .select(*needed)
        .distinct()
    )
    known = posts.select("post_id").distinct().withColumn("_known", F.lit(True))
    # A post drawing a large share of all rows is split over several tasks.
    hot = hot_keys(interactions.select("post_id"), "post_id", hot_rows, rows_per_salt)
    joined = split_hot_join(rows, known, "post_id", "left", "interaction_id", hot)
    reason = (
        F.when(F.col("post_id").isNull(), F.lit("missing_post"))
        .when(F.col("_known").isNull(), F.lit("unknown_post"))
        .when(F.col("kind").isNull() | (F.col("kind") == F.lit("")), F.lit("missing_kind"))
    )
    status = F.when(F.col("reason").isNull(), F.lit("kept")).otherwise(F.lit("quarantined"))
    return (
        joined.withColumn("reason", reason)
        .withColumn("status", status)
        .select(*[c for c in keep if c != "raw_kind"], "raw_kind", "reason", "status")
    )


def clean_interactions(interactions: DataFrame, posts: DataFrame) -> DataFrame:
    """Kept likes and comments on known posts, once per id, with the normalised kind."""
    classified = classify_interactions(interactions, posts)
    return classified.where(F.col("status") == "kept").select(*CLEAN_INTERACTION_COLUMNS)


def quarantined_interactions(
    interactions: DataFrame,
    posts: DataFrame,
    hot_rows: int = HOT_ROWS,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Quarantined interactions, once each, with the first failing reason."""
    classified = classify_interactions(
        interactions, posts, hot_rows, ["interaction_id", "post_id", "ingested_at"], rows_per_salt
    )
    return classified.where(F.col("status") == "quarantined").select(*QUARANTINE_COLUMNS)


def write_clean_posts(posts: DataFrame, out_dir: str) -> str:
    """Write the clean posts table to ``<out_dir>/posts`` (a new folder)."""
    path = os.path.join(out_dir, "posts")
    clean_posts(posts).write.mode("errorifexists").parquet(path)
    return path


def write_classified_interactions(interactions: DataFrame, posts: DataFrame, out_dir: str) -> str:
    """Write kept and quarantined interactions once, partitioned by ``status``.

    ``<path>/status=kept`` is the clean interactions table and
    ``<path>/status=quarantined`` the quarantine; readers select one with a
    partition filter, so neither read scans the other.
    """
    path = os.path.join(out_dir, "interactions")
    classify_interactions(interactions, posts).write.mode("errorifexists").partitionBy("status").parquet(path)
    return path


def read_clean_interactions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("status") == "kept").select(*CLEAN_INTERACTION_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("status") == "quarantined").select(*QUARANTINE_COLUMNS)
