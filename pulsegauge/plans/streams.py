"""Streaming jobs over a data folder: run to completion and return the resulting table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pulsegauge.session import new_run_dir
from pulsegauge.sources import read_posts
from pulsegauge.streaming import alerts, counts, surges


def engagement_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count likes and comments per post from the interactions stream; return the current counts."""
    out = out_dir or new_run_dir(spark, "engagement_stream")
    posts = read_posts(spark, os.path.join(data_dir, "posts.parquet"))
    query = counts.start_engagement_stream(
        spark,
        os.path.join(data_dir, "interactions.parquet"),
        os.path.join(out, "counts"),
        os.path.join(out, "checkpoint"),
    )
    query.awaitTermination()
    return counts.current_counts(spark, os.path.join(out, "counts"), posts)


def like_threshold_alerts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alert once per post when its fourth like streams in; return the alerts table."""
    out = out_dir or new_run_dir(spark, "like_threshold_alerts_stream")
    posts = read_posts(spark, os.path.join(data_dir, "posts.parquet"))
    path = os.path.join(out, "alerts")
    alerts.run_like_alerts(spark, os.path.join(data_dir, "interactions.parquet"), path, os.path.join(out, "work"))
    return alerts.current_alerts(spark, path, posts)


def surge_alerts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alert once per post when it takes off: 20 likes and comments within one hour."""
    posts = read_posts(spark, os.path.join(data_dir, "posts.parquet"))
    out = out_dir or new_run_dir(spark, "surge_alerts_stream")
    return surges.run_surge_alerts(spark, os.path.join(data_dir, "interactions.parquet"), posts, out)
