"""The interactions feed as a stream, cleaned like the batch jobs."""

from __future__ import annotations

import glob
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegauge.functions.columns import COUNTED_KINDS, normalized_kind
from pulsegauge.sources.schemas import INTERACTIONS_SCHEMA


def stream_location(path: str) -> str:
    """A location the file-stream source accepts for ``path``.

    The source watches a folder or a glob, but not a single file.  A path whose
    last component has an extension (``interactions.parquet``, a file or a
    folder of parts) is turned into a glob matching only that name, by writing
    its last character as a one-letter class; it works the same for a file and
    a folder, so the file system need not be asked which one it is.  Paths that
    already hold a glob, and plain folders, are returned unchanged.
    """
    trimmed = path.rstrip("/")
    head, name = posixpath.split(trimmed)
    if any(ch in trimmed for ch in "*?[{") or "." not in name:
        return path
    return posixpath.join(head, glob.escape(name[:-1]) + f"[{name[-1]}]")


def read_interaction_stream(
    spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Interactions as a stream with the declared schema (files picked up in arrival order)."""
    reader = spark.readStream.schema(INTERACTIONS_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_location(path))


def reaction_stream(stream: DataFrame, *columns: str) -> DataFrame:
    """Likes and comments (normalised kind) with a non-null ``post_id``, and further ``columns``.

    Whether the post exists is checked when the result is read (see
    ``known_posts_only``): a stream-static join would shuffle the whole posts
    table in every micro-batch once it is too large to broadcast, and would
    drop reactions to posts that reach the posts table after them.
    """
    return (
        stream.where(F.col("post_id").isNotNull())
        .withColumn("kind", normalized_kind(F.col("kind")))
        .where(F.col("kind").isin(*COUNTED_KINDS))
        .select("interaction_id", "post_id", "kind", "ingested_at", *columns)
    )


def known_posts_only(rows: DataFrame, posts: DataFrame) -> DataFrame:
    """Keep rows whose ``post_id`` names a post (batch left-semi join)."""
    return rows.join(posts.select("post_id").distinct(), "post_id", "left_semi")
