"""Segments of posts for grouped statistics: author country, author group, month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegauge.functions.columns import country_key, utc_month
from pulsegauge.operators.skew import HOT_ROWS, hot_keys, split_hot_join


def hot_authors(posts: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Authors with at least ``hot_rows`` post rows in the raw posts table (one-column scan).

    At most posts / hot_rows authors qualify, so the list is broadcast.
    """
    return hot_keys(posts.select("user_id"), "user_id", hot_rows)


def _join_accounts(eng: DataFrame, acc: DataFrame, hot: DataFrame | None) -> DataFrame:
    """Left-join account attributes to per-post rows, splitting prolific authors.

    One author can write a large share of all posts; the authors in ``hot``
    (from :func:`hot_authors`; counted on ``eng`` itself when not given) are
    spread over several tasks, keyed by ``post_id``.
    """
    hot = hot_keys(eng.select("user_id"), "user_id") if hot is None else hot
    return split_hot_join(eng, acc, "user_id", "left", "post_id", hot)


def with_author_country(eng: DataFrame, accounts: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Add ``country``: the author's country trimmed and upper-cased, null when
    missing, blank or the author has no account.

    ``eng`` must carry ``user_id``.  Accounts hold one row per user, so the left
    join never multiplies posts; prolific authors are split over several tasks.
    """
    acc = accounts.select("user_id", country_key(F.col("country")).alias("country"))
    return _join_accounts(eng, acc, hot)


def with_author_group(eng: DataFrame, accounts: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Add ``author_group``: 'verified', 'unverified' or 'no_account'."""
    acc = accounts.select("user_id", F.col("is_verified").alias("_verified"), F.lit(True).alias("_has"))
    group = (
        F.when(F.col("_has").isNull(), F.lit("no_account"))
        .when(F.col("_verified"), F.lit("verified"))
        .otherwise(F.lit("unverified"))
    )
    joined = _join_accounts(eng, acc, hot)
    return joined.withColumn("author_group", group).drop("_verified", "_has")


def with_month(eng: DataFrame, ts: str = "created_at") -> DataFrame:
    """Add ``month``: 'YYYY-MM' of ``ts`` in UTC."""
    return eng.withColumn("month", utc_month(F.col(ts)))
