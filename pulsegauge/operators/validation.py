"""Data-quality checks on the raw exports: repeated deliveries, ingestion lag,
and reactions timed before the post they react to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegauge.operators.engagement import distinct_posts, join_posts, reaction_rows

HOUR_SECONDS = 3600.0


def _seconds_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def duplicate_deliveries(df: DataFrame, id_col: str, table_name: str) -> DataFrame:
    """``table_name, raw_rows, distinct_ids, repeated_rows, max_copies`` for one table.

    One shuffle on the id (partially aggregated), then a global aggregate over
    the per-id copy counts.
    """
    copies = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("copies"))
    return copies.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.max("copies").cast("long").alias("max_copies"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "raw_rows",
        "distinct_ids",
        (F.col("raw_rows") - F.col("distinct_ids")).alias("repeated_rows"),
        "max_copies",
    )


def duplicate_deliveries_report(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    return duplicate_deliveries(posts, "post_id", "posts").unionByName(
        duplicate_deliveries(interactions, "interaction_id", "interactions")
    )


def lag_profile(df: DataFrame, table_name: str, late_seconds: float = HOUR_SECONDS) -> DataFrame:
    """Lag statistics of a de-duplicated ``(id, lag_seconds)`` table."""
    lag = F.col("lag_seconds")
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(lag > F.lit(late_seconds)).alias("late_rows"),
        F.max(lag).alias("max_lag_seconds"),
        F.count_if(lag < 0).alias("early_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "n",
        "late_rows",
        F.try_divide(F.col("late_rows").cast("double"), F.col("n").cast("double")).alias("late_share"),
        "max_lag_seconds",
        "early_rows",
    )


def ingestion_lag_profile(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """How late rows reach the store: posts from ``created_at``, interactions from ``ts``.

    Copies count once (all interaction kinds count); interactions without ``ts``
    are left out.
    """
    p = (
        posts.select("post_id", _seconds_between(F.col("ingested_at"), F.col("created_at")).alias("lag_seconds"))
        .distinct()
    )
    i = (
        interactions.where(F.col("ts").isNotNull())
        .select("interaction_id", _seconds_between(F.col("ingested_at"), F.col("ts")).alias("lag_seconds"))
        .distinct()
    )
    return lag_profile(p, "posts").unionByName(lag_profile(i, "interactions"))


def interactions_before_post(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Counted interactions timed strictly before their post's ``created_at``."""
    reactions = reaction_rows(interactions, ["ts"]).where(F.col("ts").isNotNull())
    created = distinct_posts(posts, ["created_at"])
    return (
        join_posts(reactions, created, interactions, "inner")
        .where(F.col("ts") < F.col("created_at"))
        .select(
            "interaction_id",
            "post_id",
            "ts",
            "created_at",
            _seconds_between(F.col("created_at"), F.col("ts")).alias("seconds_early"),
        )
    )
