"""Model features: content length, the author's prior engagement, split and label.

Leakage rules: a post's own engagement defines its label and is never a
feature; prior engagement only uses interactions timed strictly before the post
was created, and the label cutoff is computed from training posts only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegauge.functions.columns import code_point_length, split_bucket, split_name
from pulsegauge.operators.engagement import distinct_posts, join_posts, post_engagement, reaction_rows
from pulsegauge.operators.skew import HOT_ROWS, ROWS_PER_SALT
from pulsegauge.session import new_run_dir

HOUR_MICROS = 3_600_000_000


def content_length(posts: DataFrame, col: str = "content") -> DataFrame:
    """``post_id, content_length`` in Unicode code points; null content gives 0."""
    sized = posts.select("post_id", code_point_length(F.col(col)).alias("content_length"))
    return sized.distinct()


def train_test_split(
    df: DataFrame, key: str = "post_id", test_percent: int = 20, seed: int = 42
) -> DataFrame:
    """Add ``bucket`` (md5-based, 0..99) and ``split`` ('train' below 100 - test_percent)."""
    bucket = split_bucket(F.col(key), seed)
    return df.withColumn("bucket", bucket).withColumn("split", split_name(F.col("bucket"), test_percent))


def timeline_buckets(events: DataFrame, bucket_micros: int, widths: DataFrame | None = None) -> DataFrame:
    """Add ``bucket``, the start of the time bucket that holds ``micros``.

    ``widths`` (``user_id, _slot, _width``), when given, divides the buckets that
    start at ``_slot`` into narrower ones, for the few that hold very many events.
    """
    inside = F.pmod(F.col("micros"), F.lit(bucket_micros))
    if widths is None:
        return events.withColumn("bucket", F.col("micros") - inside)
    marked = events.withColumn("_slot", F.col("micros") - inside).join(F.broadcast(widths), ["user_id", "_slot"], "left")
    narrow = F.pmod(inside, F.coalesce(F.col("_width"), F.lit(bucket_micros)))
    return marked.withColumn("bucket", F.col("micros") - narrow).drop("_slot", "_width")


def _earlier_counts(events: DataFrame, bucket_micros: int, widths: DataFrame | None = None) -> DataFrame:
    """For each post event, how many post and interaction events of its user came strictly earlier.

    ``events`` has ``user_id, micros, is_post (0/1), post_id`` (null for
    interactions).  A single window over a user's whole timeline would sort all
    events of a prolific user in one task, so the count is split in two levels:

    1. the timeline is shuffled and sorted once by (user, time bucket); a range
       window over exact times counts the events before each row inside its
       bucket, and the same pass yields each bucket's totals;
    2. the per-bucket totals (one row per active bucket, small even for the
       busiest user) get a running sum over the user's buckets, the opening
       balance, which is joined back to the post rows.

    The output of step 1 is read twice (post rows, bucket totals), so its
    reduced form - post rows plus one row per active bucket, far smaller than
    the timeline - is written once as Parquet to a fresh folder under the
    session's shared checkpoint folder and read back.  The timeline is then
    built, shuffled and sorted once, and a lost executor re-reads the written
    table instead of recomputing it.  This makes the call eager: it runs one job.

    The frame ``rangeBetween(unboundedPreceding, -1)`` on microseconds makes
    events at the same instant not earlier, so tied posts share one value.

    ``widths`` keeps the buckets of bursts small; see :func:`timeline_buckets`.
    """
    timed = timeline_buckets(events, bucket_micros, widths)
    is_inter = F.lit(1) - F.col("is_post")
    ordered = Window.partitionBy("user_id", "bucket").orderBy("micros")
    within = ordered.rangeBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("user_id", "bucket")
    scanned = timed.select(
        "user_id",
        "bucket",
        "post_id",
        "micros",
        "is_post",
        F.coalesce(F.sum("is_post").over(within), F.lit(0)).alias("within_posts"),
        F.coalesce(F.sum(is_inter).over(within), F.lit(0)).alias("within_interactions"),
        F.sum("is_post").over(whole).alias("bucket_posts"),
        F.sum(is_inter).over(whole).alias("bucket_interactions"),
        F.row_number().over(ordered).alias("rn"),
    )
    reduced = _write_and_read(scanned.where((F.col("is_post") == 1) | (F.col("rn") == 1)), "author_timeline")
    before = Window.partitionBy("user_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        reduced.where(F.col("rn") == 1)
        .select(
            "user_id",
            "bucket",
            "bucket_posts",
            F.coalesce(F.sum("bucket_posts").over(before), F.lit(0)).alias("open_posts"),
            F.coalesce(F.sum("bucket_interactions").over(before), F.lit(0)).alias("open_interactions"),
        )
        .where(F.col("bucket_posts") > 0)
        .drop("bucket_posts")
    )
    post_rows = reduced.where(F.col("is_post") == 1)
    return post_rows.join(opening, ["user_id", "bucket"]).select(
        "post_id",
        "user_id",
        F.timestamp_micros("micros").alias("created_at"),
        (F.col("open_posts") + F.col("within_posts")).cast("long").alias("earlier_posts"),
        (F.col("open_interactions") + F.col("within_interactions")).cast("long").alias("earlier_interactions"),
    )


def _write_and_read(df: DataFrame, name: str) -> DataFrame:
    """Cut the lineage of ``df``: write it to a fresh shared folder and read it back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def _slot(bucket_micros: int) -> Column:
    """Start of the time bucket of ``ts``; null without a time."""
    micros = _micros(F.col("ts"))
    return (micros - F.pmod(micros, F.lit(bucket_micros))).alias("_slot")


def burst_widths(per_bucket: DataFrame, bucket_micros: int, hot_rows: int, rows_per_bucket: int) -> DataFrame:
    """Widths for time buckets with at least ``hot_rows`` interactions of one user.

    Reactions come in bursts, so every bucket is divided by its own count:
    ``per_bucket`` has ``user_id, _slot, timed``, counted from the raw
    interactions.  A width leaves about ``rows_per_bucket`` of them in each part
    and is at least a millisecond.  At most ``rows / hot_rows`` buckets qualify,
    so the result is broadcast with a proven bound.
    """
    width = F.floor(F.lit(float(bucket_micros * rows_per_bucket)) / F.col("timed"))
    return per_bucket.where(F.col("timed") >= F.lit(hot_rows)).select(
        "user_id", "_slot", F.greatest(F.lit(1000), F.least(F.lit(bucket_micros), width)).cast("long").alias("_width")
    )


def prior_engagement(
    posts: DataFrame,
    interactions: DataFrame,
    direction: str = "received",
    bucket_micros: int = HOUR_MICROS,
    hot_rows: int = HOT_ROWS,
    rows_per_bucket: int = 250_000,
    rows_per_salt: int = ROWS_PER_SALT,
    unique: bool = False,
) -> DataFrame:
    """The author's interaction level before each post.

    ``received``: counted interactions (timed, on known posts) on any of the
    author's posts, strictly before the post's ``created_at``;
    ``given``: counted interactions the author made strictly before it.
    ``prior_engagement`` divides by the author's strictly earlier posts and is 0
    when there are none.  Returns ``post_id, user_id, created_at, earlier_posts,
    earlier_interactions, prior_engagement``.  Reactions are attached to posts
    with hot posts (``hot_rows`` rows or more) split over tasks of about
    ``rows_per_salt`` rows each, and
    time buckets with ``hot_rows`` events of one user are divided into narrower ones
    (about ``rows_per_bucket`` events each).  ``unique=True`` skips de-duplication for
    tables already cleaned by ingestion.
    """
    post_rows = distinct_posts(posts, ["user_id", "created_at"], unique)
    columns = ["ts"] if direction == "received" else ["user_id", "ts"]
    reactions = reaction_rows(interactions, columns, unique).where(F.col("ts").isNotNull())
    # Raw rows per post and time bucket: hot posts and hot buckets both come from this one aggregation.
    activity = (
        interactions.where(F.col("post_id").isNotNull())
        .groupBy("post_id", _slot(bucket_micros))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    hot = (
        activity.groupBy("post_id")
        .agg(F.sum("rows").alias("rows"))
        .where(F.col("rows") >= F.lit(hot_rows))
        .select("post_id", F.ceil(F.col("rows") / F.lit(rows_per_salt)).cast("int").alias("_salts"))
    )
    if direction == "received":
        authors = post_rows.select("post_id", F.col("user_id").alias("author_id"))
        acts = join_posts(reactions, authors, interactions, "inner", hot=hot).select(
            F.col("author_id").alias("user_id"), "ts"
        )
        timed = activity.where(F.col("_slot").isNotNull()).join(post_rows.select("post_id", "user_id"), "post_id")
        per_bucket = timed.groupBy("user_id", "_slot").agg(F.sum("rows").alias("timed"))
    elif direction == "given":
        known = post_rows.select("post_id")
        acts = join_posts(
            reactions.where(F.col("user_id").isNotNull()), known, interactions, "left_semi", hot=hot
        ).select("user_id", "ts")
        per_bucket = (
            interactions.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .groupBy("user_id", _slot(bucket_micros))
            .agg(F.count(F.lit(1)).alias("timed"))
        )
    else:
        raise ValueError(f"direction must be 'received' or 'given', not {direction!r}")

    events = post_rows.select(
        "user_id", _micros(F.col("created_at")).alias("micros"), F.lit(1).alias("is_post"), "post_id"
    ).unionByName(
        acts.select(
            "user_id",
            _micros(F.col("ts")).alias("micros"),
            F.lit(0).alias("is_post"),
            F.lit(None).cast("long").alias("post_id"),
        )
    )
    widths = burst_widths(per_bucket, bucket_micros, hot_rows, rows_per_bucket)
    counts = _earlier_counts(events, bucket_micros, widths)
    ratio = F.when(
        F.col("earlier_posts") > 0, F.col("earlier_interactions") / F.col("earlier_posts")
    ).otherwise(F.lit(0.0))
    return counts.select(
        "post_id",
        "user_id",
        "created_at",
        "earlier_posts",
        "earlier_interactions",
        ratio.cast("double").alias("prior_engagement"),
    )


def median_cutoff(
    labelled: DataFrame, col: str = "engagement", split: str = "train", quantile: float = 0.5
) -> Column:
    """Exact interpolated ``quantile`` (the median by default) of ``col`` over rows of ``split``.

    Returned as a scalar-subquery column: the subquery runs once and its value
    is shipped to tasks as a literal, so no join or broadcast of a one-row table
    is needed.
    """
    # A condition inside the aggregate, unlike a filter, leaves the shuffle of ``labelled`` reusable.
    value = F.when(F.col("split") == F.lit(split), F.col(col))
    return labelled.agg(F.percentile(value, quantile).cast("double")).scalar()


def popularity_label(
    df: DataFrame,
    threshold: float | None = None,
    col: str = "engagement",
    cutoff_source: DataFrame | None = None,
    quantile: float = 0.5,
) -> DataFrame:
    """Add ``is_popular`` = ``col`` strictly above a cutoff.

    With ``threshold`` the cutoff is that number; otherwise it is the
    ``quantile`` (default the median) of training rows (``split == 'train'``)
    and is added as column ``cutoff``.  ``cutoff_source`` (default ``df``) is the
    narrowest table holding ``col`` and ``split``, so the cutoff subquery does
    not recompute unrelated joins.
    """
    if threshold is not None:
        return df.withColumn("is_popular", (F.col(col) > F.lit(threshold)).cast("int"))
    source = df if cutoff_source is None else cutoff_source
    labelled = df.withColumn("cutoff", median_cutoff(source, col, quantile=quantile))
    return labelled.withColumn("is_popular", (F.col(col) > F.col("cutoff")).cast("int"))


def feature_table(
    posts: DataFrame,
    interactions: DataFrame,
    test_percent: int = 20,
    seed: int = 42,
    with_cutoff: bool = False,
    unique: bool = False,
) -> DataFrame:
    """One model-ready row per post.

    ``post_id, content_length, prior_engagement, engagement, split, is_popular``
    (plus ``cutoff`` and ``created_at`` when ``with_cutoff``).  Both inputs are
    read once: the counted reactions, without copies and texts, and one row per
    post with its engagement are written to the shared folder, and the cutoff,
    the hot posts and prior engagement are all computed from these two tables.
    ``unique=True`` skips de-duplication for interactions already cleaned by ingestion.
    """
    reactions = _write_and_read(reaction_rows(interactions, ["ts"], unique), "counted_reactions")
    sized = posts.withColumn("content_length", code_point_length(F.col("content")))
    eng = post_engagement(sized, reactions, ["user_id", "created_at", "content_length"], unique=True)
    base = _write_and_read(train_test_split(eng, "post_id", test_percent, seed), "post_features")
    prior = prior_engagement(base, reactions, "received", unique=True).select("post_id", "prior_engagement")
    joined = base.join(prior, "post_id", "left").withColumn(
        "prior_engagement", F.coalesce(F.col("prior_engagement"), F.lit(0.0))
    )
    labelled = popularity_label(joined, cutoff_source=base.select("engagement", "split"))
    cols = ["post_id", "content_length", "prior_engagement", "engagement", "split", "is_popular"]
    if with_cutoff:
        cols += ["cutoff", "created_at"]
    return labelled.select(*cols)
