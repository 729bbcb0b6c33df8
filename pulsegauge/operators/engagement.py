"""Per-post engagement: which reactions count, and how many each post received.

A reaction counts when its kind, trimmed and lower-cased, is ``like`` or
``comment``, its ``post_id`` names a post, and it is the first delivery of its
``interaction_id`` (repeated deliveries are exact copies).

Plan shape (designed for a hot post holding a large share of all reactions):

1. filter kinds and prune to three columns before any shuffle (pushed to the scan);
2. de-duplicate on the pruned columns - a shuffle on a near-unique key, so it is balanced;
3. union the post rows and the reaction rows and aggregate once by ``post_id`` with partial
   (map-side) aggregation: a hot post contributes one row per map task, repeated posts
   collapse, reactions on unknown posts fall away, and no join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegauge.functions.columns import COMMENT, COUNTED_KINDS, LIKE, normalized_kind
from pulsegauge.operators.skew import HOT_ROWS, hot_keys, split_hot_join


def distinct_posts(posts: DataFrame, columns: Sequence[str] = (), unique: bool = False) -> DataFrame:
    """One row per ``post_id`` with the given extra columns.

    Repeated deliveries of a post are exact copies, so ``distinct`` over the
    pruned columns gives one row per post; it plans as a hash aggregation on
    grouping keys only.  ``unique=True`` (for a table already cleaned by
    ingestion) skips that shuffle.
    """
    cols = ["post_id", *[c for c in columns if c != "post_id"]]
    pruned = posts.select(*cols)
    return pruned if unique else pruned.distinct()


def reaction_rows(interactions: DataFrame, columns: Sequence[str] = (), unique: bool = False) -> DataFrame:
    """Likes and comments with a non-null ``post_id``, once per ``interaction_id``.

    ``kind`` is returned normalised.  Copies are exact, so filtering before the
    de-duplication is equivalent and keeps the shuffle small, and ``distinct``
    over the pruned columns equals de-duplication by ``interaction_id`` while
    planning as a hash aggregation on grouping keys only.  ``unique=True`` (for
    interactions already cleaned by ingestion) skips that shuffle.  Whether the
    post exists is not checked here; see :func:`counted_interactions`.
    """
    extra = [c for c in columns if c not in ("interaction_id", "post_id", "kind")]
    rows = (
        interactions.where(F.col("post_id").isNotNull())
        .withColumn("kind", normalized_kind(F.col("kind")))
        .where(F.col("kind").isin(*COUNTED_KINDS))
        .select("interaction_id", "post_id", "kind", *extra)
    )
    return rows if unique else rows.distinct()


def hot_posts(interactions: DataFrame, min_rows: int = HOT_ROWS) -> DataFrame:
    """Post ids with at least ``min_rows`` raw interaction rows (at most rows / min_rows of them)."""
    return hot_keys(interactions.select("post_id"), "post_id", min_rows)


def join_posts(
    rows: DataFrame,
    post_side: DataFrame,
    interactions: DataFrame,
    how: str = "inner",
    min_rows: int = HOT_ROWS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Row-level join of reaction rows to one-row-per-post data, splitting hot posts.

    ``rows`` must carry ``interaction_id`` (the salt source); ``interactions`` is
    the raw table the hot posts are counted in, unless ``hot`` (from
    :func:`hot_posts` or :func:`pulsegauge.operators.skew.hot_keys`) is given.
    """
    hot = hot_posts(interactions, min_rows) if hot is None else hot
    return split_hot_join(rows, post_side, "post_id", how, "interaction_id", hot)


def counted_interactions(
    posts: DataFrame, interactions: DataFrame, columns: Sequence[str] = (), min_rows: int = HOT_ROWS
) -> DataFrame:
    """Counted likes and comments: :func:`reaction_rows` restricted to known posts."""
    known = posts.select("post_id").distinct()
    return join_posts(reaction_rows(interactions, columns), known, interactions, "left_semi", min_rows)


def post_engagement(
    posts: DataFrame, interactions: DataFrame, post_columns: Sequence[str] = (), unique: bool = False
) -> DataFrame:
    """``post_id, likes, comments, engagement`` for every distinct post, zeros included.

    ``post_columns`` (for example ``user_id`` or ``created_at``) are carried from
    the post rows.  Post rows (flag 1) and de-duplicated reaction rows (flag 0)
    are unioned and aggregated once by ``post_id``: the flag keeps posts only,
    so reactions on unknown posts fall away, repeated deliveries of a post
    collapse (they are identical, so ``max`` of each column is the value), and
    the counts come out of the same partially aggregated shuffle - no separate
    de-duplication of posts and no join.  ``unique=True`` states that the
    interactions are already free of repeated deliveries (the ingestion
    output), which saves their de-duplication shuffle.
    """
    cols = [c for c in post_columns if c != "post_id"]
    zero = F.lit(0)
    post_side = posts.select(
        "post_id", *cols, F.lit(1).alias("_post"), zero.alias("_like"), zero.alias("_comment")
    )
    reactions = reaction_rows(interactions, unique=unique).select(
        "post_id",
        *[F.lit(None).cast(posts.schema[c].dataType).alias(c) for c in cols],
        zero.alias("_post"),
        (F.col("kind") == LIKE).cast("int").alias("_like"),
        (F.col("kind") == COMMENT).cast("int").alias("_comment"),
    )
    merged = post_side.unionByName(reactions).groupBy("post_id").agg(
        F.max("_post").alias("_post"),
        *[F.max(c).alias(c) for c in cols],
        F.sum("_like").cast("long").alias("likes"),
        F.sum("_comment").cast("long").alias("comments"),
    )
    return merged.where(F.col("_post") == 1).select(
        "post_id", *cols, "likes", "comments", (F.col("likes") + F.col("comments")).alias("engagement")
    )


def early_engagement(posts: DataFrame, interactions: DataFrame, hours: int = 24) -> DataFrame:
    """Likes and comments in the first ``hours`` after a post, next to all of them.

    Reactions timed before the post, or without a time, are not early.  Rows of
    hot posts are split over several tasks where they meet the time of their post.
    """
    joined = join_posts(reaction_rows(interactions, ["ts"]), distinct_posts(posts, ["created_at"]), interactions)
    passed = F.unix_micros("ts") - F.unix_micros("created_at")
    early = F.coalesce((passed >= 0) & (passed < hours * 3_600_000_000), F.lit(False))
    counts = joined.select(
        "post_id",
        (early & (F.col("kind") == LIKE)).cast("int").alias("early_likes"),
        (early & (F.col("kind") == COMMENT)).cast("int").alias("early_comments"),
        F.lit(1).alias("engagement"),
    )
    names = ["early_likes", "early_comments", "engagement"]
    merged = with_post_rows(posts, counts, names).groupBy("post_id").agg(
        F.max("_post").alias("_post"), *(F.sum(name).cast("long").alias(name) for name in names)
    )
    return merged.where(F.col("_post") == 1).select(
        "post_id",
        "early_likes",
        "early_comments",
        (F.col("early_likes") + F.col("early_comments")).alias("early_engagement"),
        "engagement",
    )


def known_early(posts: DataFrame, interactions: DataFrame, hours: int = 1) -> DataFrame:
    """``post_id`` and ``known_early``: likes and comments that had been stored within ``hours`` of the post.

    Only the time of storage counts, so the number is what a prediction made at
    that moment could have used.  Posts without any are left out.
    """
    joined = join_posts(reaction_rows(interactions, ["ingested_at"]), distinct_posts(posts, ["created_at"]), interactions)
    passed = F.unix_micros("ingested_at") - F.unix_micros("created_at")
    return joined.where(passed < hours * 3_600_000_000).groupBy("post_id").agg(F.count(F.lit(1)).alias("known_early"))


def with_post_rows(posts: DataFrame, rows: DataFrame, zero_columns: Sequence[str]) -> DataFrame:
    """Union post rows (``_post`` = 1, ``zero_columns`` = 0) with per-post rows (``_post`` = 0).

    Aggregating the union by ``post_id`` and keeping groups whose ``max(_post)``
    is 1 gives one row per existing post, zeros included, without a join.
    """
    post_side = posts.select(
        "post_id", F.lit(1).alias("_post"), *[F.lit(0).cast(rows.schema[c].dataType).alias(c) for c in zero_columns]
    )
    return post_side.unionByName(rows.select("post_id", F.lit(0).alias("_post"), *zero_columns))


def distinct_engagers_per_post(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Distinct non-null actors per post: ``engagers``, ``likers``, ``commenters``.

    Distinct (post, actor) pairs do not depend on repeated deliveries, so no
    de-duplication by ``interaction_id`` is needed.  The first aggregation is keyed
    by (post, actor), which spreads a hot post over many tasks; the second is a
    union aggregation with the post rows, partially aggregated per task.
    """
    pairs = (
        interactions.where(F.col("post_id").isNotNull() & F.col("user_id").isNotNull())
        .withColumn("kind", normalized_kind(F.col("kind")))
        .where(F.col("kind").isin(*COUNTED_KINDS))
        .groupBy("post_id", "user_id")
        .agg(
            F.max((F.col("kind") == LIKE).cast("int")).alias("liked"),
            F.max((F.col("kind") == COMMENT).cast("int")).alias("commented"),
        )
        .withColumn("engaged", F.lit(1))
    )
    merged = with_post_rows(posts, pairs, ["engaged", "liked", "commented"]).groupBy("post_id").agg(
        F.max("_post").alias("_post"),
        F.sum("engaged").cast("long").alias("engagers"),
        F.sum("liked").cast("long").alias("likers"),
        F.sum("commented").cast("long").alias("commenters"),
    )
    return merged.where(F.col("_post") == 1).select("post_id", "engagers", "likers", "commenters")


def approx_distinct_engagers_per_post(
    posts: DataFrame, interactions: DataFrame, lg_k: int = 12
) -> DataFrame:
    """HyperLogLog estimate of distinct actors per post, for very large data.

    Each task keeps one sketch per post: small for few actors, and at most
    ``2 ** lg_k`` registers however many there are.  Post rows carry a null actor, which the
    sketch ignores, so one aggregation yields every post and posts without
    engagers get an exact 0.
    """
    actors = (
        interactions.where(F.col("post_id").isNotNull() & F.col("user_id").isNotNull())
        .where(normalized_kind(F.col("kind")).isin(*COUNTED_KINDS))
        .select("post_id", "user_id")
    )
    post_side = posts.select("post_id", F.lit(1).alias("_post"), F.lit(None).cast("long").alias("user_id"))
    merged = post_side.unionByName(actors.withColumn("_post", F.lit(0))).groupBy("post_id").agg(
        F.max("_post").alias("_post"), F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(lg_k))).alias("engagers")
    )
    return merged.where(F.col("_post") == 1).select("post_id", "engagers")


def author_audience_loyalty(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Per author: accounts that react to the posts, those that came back for another post, and mutual ones.

    Reactions are first reduced to one row per post and actor.  Both directions
    between two accounts then meet in one group, so mutual interest shows
    without joining the pairs to themselves.  Own reactions do not count.
    """
    actors = (
        interactions.where(F.col("post_id").isNotNull() & F.col("user_id").isNotNull())
        .where(normalized_kind(F.col("kind")).isin(*COUNTED_KINDS))
        .select("post_id", F.col("user_id").alias("actor_id"))
        .distinct()
    )
    authors = distinct_posts(posts, ["user_id"])
    joined = split_hot_join(actors, authors, "post_id", "inner", "actor_id", hot_posts(interactions))
    by_lower = F.col("user_id") < F.col("actor_id")
    pairs = (
        joined.where(F.col("user_id") != F.col("actor_id"))
        .groupBy(F.least("user_id", "actor_id").alias("lower"), F.greatest("user_id", "actor_id").alias("higher"))
        .agg(F.count_if(by_lower).alias("lower_posts"), F.count_if(~by_lower).alias("higher_posts"))
    )
    sides = F.array(
        F.struct(F.col("lower").alias("user_id"), F.col("lower_posts").alias("posts")),
        F.struct(F.col("higher").alias("user_id"), F.col("higher_posts").alias("posts")),
    )
    mutual = ((F.col("lower_posts") > 0) & (F.col("higher_posts") > 0)).cast("int")
    engagers = pairs.select(mutual.alias("mutual"), F.inline(sides)).where(F.col("posts") > 0)
    zero = F.lit(0)
    merged = posts.select("user_id", zero.alias("engager"), zero.alias("returning"), zero.alias("mutual")).unionByName(
        engagers.select("user_id", F.lit(1).alias("engager"), (F.col("posts") > 1).cast("int").alias("returning"), "mutual")
    )
    return merged.groupBy("user_id").agg(
        F.sum("engager").alias("engagers"),
        F.sum("returning").alias("returning_engagers"),
        F.sum("mutual").alias("mutual_engagers"),
    )


def author_engagement_summary(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Per author: posts, likes and comments received, mean and max engagement, first/last post.

    Authors without an account are included; the aggregation is partial per task,
    so a prolific author does not concentrate rows in one task.
    """
    eng = post_engagement(posts, interactions, ["user_id", "created_at"])
    return eng.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("likes").alias("likes"),
        F.sum("comments").alias("comments"),
        (F.sum("engagement") / F.count(F.lit(1))).alias("mean_engagement"),
        F.max("engagement").alias("max_engagement"),
        F.min("created_at").alias("first_post_at"),
        F.max("created_at").alias("last_post_at"),
    )


def top_engaged_posts(posts: DataFrame, interactions: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` posts with most engagement; ties by more likes, then smaller ``post_id``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge
    of k rows per partition, so no full sort or single-task shuffle of all posts.
    """
    eng = post_engagement(posts, interactions, ["user_id"])
    order = [F.desc("engagement"), F.desc("likes"), F.asc("post_id")]
    top = eng.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "post_id",
        "user_id",
        "likes",
        "comments",
        "engagement",
    )
