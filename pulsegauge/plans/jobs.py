"""Analysis jobs: read the tables in ``data_dir``, run operators, return a DataFrame.

Each job is lazy unless it has to fit a model; the caller triggers execution.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegauge.operators import engagement as eng_ops
from pulsegauge.operators import audiences, bursts, coordination, features, hashtags, inference, outliers, ranks, segments, snapshot, stats, survival, validation
from pulsegauge.session import new_run_dir
from pulsegauge.sources import ingest as ingest_ops
from pulsegauge.sources import read_tables

# ---------------------------------------------------------------- engagement


def _engagement(spark: SparkSession, data_dir: str, post_columns=()) -> DataFrame:
    t = read_tables(spark, data_dir)
    return eng_ops.post_engagement(t.posts, t.interactions, post_columns)


def post_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes, comments and engagement for every distinct post, zeros included."""
    return _engagement(spark, data_dir)


def distinct_engagers_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts that liked, commented or did either on each post."""
    t = read_tables(spark, data_dir)
    return eng_ops.distinct_engagers_per_post(t.posts, t.interactions)


def approx_distinct_engagers_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct engaging accounts per post, for very large data."""
    t = read_tables(spark, data_dir)
    return eng_ops.approx_distinct_engagers_per_post(t.posts, t.interactions)


def author_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: posts, likes and comments received, mean and largest engagement, first and last post."""
    t = read_tables(spark, data_dir)
    return eng_ops.author_engagement_summary(t.posts, t.interactions)


def author_audience_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: accounts that react, come back for another post, or share a mutual interest."""
    t = read_tables(spark, data_dir)
    return eng_ops.author_audience_loyalty(t.posts, t.interactions)


def audience_overlap(spark: SparkSession, data_dir: str, authors: int = 100) -> DataFrame:
    """How much of their audience the authors with the largest audiences share, pair by pair."""
    t = read_tables(spark, data_dir)
    return audiences.audience_overlap(t.posts, t.interactions, authors)


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which accounts carry weight: those that influential accounts react to."""
    t = read_tables(spark, data_dir)
    return audiences.account_influence(t.posts, t.interactions)


def engagement_sessions(spark: SparkSession, data_dir: str, pause_minutes: int = 30) -> DataFrame:
    """The bursts in which reactions to each post come, divided by pauses of half an hour."""
    t = read_tables(spark, data_dir)
    return bursts.engagement_bursts(t.posts, t.interactions, pause_minutes)


def top_engaged_posts(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k posts with most likes plus comments, ranked (ties: more likes, then smaller id)."""
    t = read_tables(spark, data_dir)
    return eng_ops.top_engaged_posts(t.posts, t.interactions, k)


def engagement_snapshot_as_of(spark: SparkSession, data_dir: str, as_of=snapshot.DEFAULT_AS_OF) -> DataFrame:
    """Per-post counts as the store knew them at ``as_of``, with reactions ingested later."""
    t = read_tables(spark, data_dir)
    return snapshot.engagement_snapshot_as_of(t.posts, t.interactions, as_of)


# ---------------------------------------------------------------- descriptive statistics


def engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, mode, quartiles, IQR and sample stddev of likes and comments."""
    return stats.profile(
        _engagement(spark, data_dir), ["mean", "median", "mode", "q1", "q3", "iqr", "stddev"]
    )


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of posts at each count of likes and of comments."""
    return stats.value_distribution(_engagement(spark, data_dir))


def metric_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of posts and mean likes and comments per post."""
    return stats.metric_mean(_engagement(spark, data_dir))


def metric_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of likes and of comments per post."""
    return stats.metric_median(_engagement(spark, data_dir))


def metric_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent count of likes and of comments (smallest on ties) and how many posts hold it."""
    return stats.metric_mode(_engagement(spark, data_dir))


def metric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated quartiles of likes and of comments per post."""
    return stats.metric_quartiles(_engagement(spark, data_dir))


def metric_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and interquartile range of likes and of comments per post."""
    return stats.metric_iqr(_engagement(spark, data_dir))


def metric_stddev_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of likes and of comments per post."""
    return stats.metric_stddev(_engagement(spark, data_dir))


def metric_stddev_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population standard deviation of likes and of comments per post."""
    return stats.metric_stddev(_engagement(spark, data_dir), sample=False)


def metric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and range of likes and of comments per post."""
    return stats.metric_range(_engagement(spark, data_dir))


def metric_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population skewness (g1) of likes and of comments per post."""
    return stats.metric_skewness(_engagement(spark, data_dir))


def compare_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread and shape of likes and comments side by side: which is wider, which more symmetric."""
    return stats.compare_distributions(_engagement(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles (values of the column, bounded rank error) for very large data."""
    return stats.metric_quartiles(_engagement(spark, data_dir), exact=False)


def engagement_stats_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre, spread and shape of likes and comments per author country (null is a group)."""
    t = read_tables(spark, data_dir)
    eng = segments.with_author_country(
        eng_ops.post_engagement(t.posts, t.interactions, ["user_id"]), t.accounts, segments.hot_authors(t.posts)
    )
    cols = ["n_posts", "mean", "median", "q1", "q3", "stddev", "skewness", "min_value", "max_value"]
    return stats.profile(eng, cols, by=["country"])


def engagement_stats_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and spread of likes and comments per month of publication (UTC)."""
    eng = segments.with_month(_engagement(spark, data_dir, ["created_at"]))
    cols = ["n_posts", "mean", "median", "q1", "q3", "mode", "stddev", "max_value"]
    return stats.profile(eng, cols, by=["month"])


def engagement_stats_by_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes and comments per post for verified authors, other authors and authors without an account."""
    t = read_tables(spark, data_dir)
    eng = segments.with_author_group(
        eng_ops.post_engagement(t.posts, t.interactions, ["user_id"]), t.accounts, segments.hot_authors(t.posts)
    )
    cols = ["n_posts", "mean", "median", "stddev", "share_at_least_4"]
    return stats.profile(eng, cols, by=["author_group"], at_least=4)


def approx_engagement_quantiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of engagement per month."""
    eng = segments.with_month(_engagement(spark, data_dir, ["created_at"]))
    return eng.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.percentile_approx("engagement", [0.5, 0.9, 0.99], 10000).alias("q"),
    ).select(
        "month",
        "n_posts",
        F.col("q").getItem(0).alias("p50"),
        F.col("q").getItem(1).alias("p90"),
        F.col("q").getItem(2).alias("p99"),
    )


# ---------------------------------------------------------------- outliers


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey fences (k = 1.5) of likes and of comments from the exact quartiles."""
    return outliers.outlier_fences(_engagement(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts strictly outside the Tukey fences of likes or comments, with the side."""
    return outliers.iqr_outliers(_engagement(spark, data_dir))


def threshold_outliers(spark: SparkSession, data_dir: str, at_least: int = 4) -> DataFrame:
    """Posts with ``at_least`` (default 4) likes or more."""
    rows = outliers.threshold_outliers(_engagement(spark, data_dir), "likes", at_least)
    return rows.select("post_id", "likes", "comments")


def time_to_outlier_cutoff(spark: SparkSession, data_dir: str, likes: int = 4) -> DataFrame:
    """How fast posts reach the outlier cutoff of 4 likes, with those that have not reached it yet."""
    t = read_tables(spark, data_dir)
    return survival.time_to_likes(t.posts, t.interactions, likes)


def iqr_outliers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose likes lie outside their publication month's Tukey fences."""
    eng = segments.with_month(_engagement(spark, data_dir, ["created_at"]))
    rows = outliers.iqr_outliers(eng, ["likes"], by=["month"])
    return rows.select("month", "post_id", F.col("value").alias("likes"), "side", "lower_fence", "upper_fence")


# ---------------------------------------------------------------- inference


def likes_comments_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of likes and comments per post."""
    return inference.correlation(_engagement(spark, data_dir))


def correlation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation with its t-test and two-sided p-value."""
    return inference.correlation_test(_engagement(spark, data_dir))


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether likes and comments rise together, whatever the shape of their relationship."""
    return ranks.rank_correlation(_engagement(spark, data_dir))


def correlation_test_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation and t-test of likes and comments per author country."""
    t = read_tables(spark, data_dir)
    eng = segments.with_author_country(
        eng_ops.post_engagement(t.posts, t.interactions, ["user_id"]), t.accounts, segments.hot_authors(t.posts)
    )
    return inference.correlation_test(eng, by=["country"])


def paired_mean_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired t-test of likes against comments per post."""
    return inference.mean_difference_test(_engagement(spark, data_dir), method="paired")


def student_mean_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample Student t-test (pooled variance) of likes against comments."""
    return inference.mean_difference_test(_engagement(spark, data_dir), method="student")


def welch_mean_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's unequal-variance t-test of likes against comments."""
    return inference.mean_difference_test(_engagement(spark, data_dir), method="welch")


def likes_comments_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson, paired, Student and Welch tests from one aggregation of per-post counts."""
    return inference.likes_comments_tests(_engagement(spark, data_dir))


# ---------------------------------------------------------------- features


def content_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each post's content in Unicode code points (null as 0)."""
    return features.content_length(read_tables(spark, data_dir).posts)


def prior_engagement_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """The author's interactions received before each post, per earlier post."""
    t = read_tables(spark, data_dir)
    return features.prior_engagement(t.posts, t.interactions, "received")


def prior_engagement_given(spark: SparkSession, data_dir: str) -> DataFrame:
    """The author's interactions made before each post, per earlier post."""
    t = read_tables(spark, data_dir)
    rows = features.prior_engagement(t.posts, t.interactions, "given")
    return rows.select("post_id", "earlier_posts", "earlier_interactions", "prior_engagement")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable md5-based bucket and train/test split of each post (80 to 20)."""
    posts = eng_ops.distinct_posts(read_tables(spark, data_dir).posts)
    return features.train_test_split(posts)


def popularity_label_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular when engagement is strictly above the median engagement of training posts."""
    eng = features.train_test_split(_engagement(spark, data_dir))
    labelled = features.popularity_label(eng)
    return labelled.select("post_id", "engagement", "split", "cutoff", "is_popular")


def popularity_label_threshold(spark: SparkSession, data_dir: str, threshold: float = 10) -> DataFrame:
    """Popular when engagement is strictly above ``threshold`` (default 10)."""
    labelled = features.popularity_label(_engagement(spark, data_dir), threshold=threshold)
    return labelled.select("post_id", "engagement", "is_popular")


def feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the model-ready feature table to a fresh folder and return it read back."""
    t = read_tables(spark, data_dir)
    path = os.path.join(out_dir or new_run_dir(spark, "feature_table"), "features")
    table = features.feature_table(t.posts, t.interactions)
    table.write.partitionBy("split").parquet(path)
    return spark.read.parquet(path).select(*table.columns)


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and popular share per split, to check the label before training."""
    labelled = popularity_label_median(spark, data_dir)
    return labelled.groupBy("split").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("is_popular") == 1).alias("popular")
    ).withColumn("popular_share", F.col("popular") / F.col("posts"))


def early_engagement_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement of the first 24 hours next to the final one; a report, not a feature of the model."""
    t = read_tables(spark, data_dir)
    return eng_ops.early_engagement(t.posts, t.interactions)


def hashtag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hashtags go with engaging and popular posts.

    Engagement and hashtags per post are written once; the median that makes a post popular reads them again.
    """
    t = read_tables(spark, data_dir)
    tagged = t.posts.withColumn("hashtags", hashtags.hashtags(F.col("content")))
    path = new_run_dir(spark, "hashtag_engagement")
    eng = eng_ops.post_engagement(tagged, t.interactions, ["user_id", "hashtags"])
    features.train_test_split(eng).write.parquet(path)
    return hashtags.hashtag_engagement(features.popularity_label(spark.read.parquet(path)))


def coordinated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of accounts that react to the same posts within a minute of each other, on at least 3 posts."""
    t = read_tables(spark, data_dir)
    return coordination.coordinated_accounts(t.posts, t.interactions)


# ---------------------------------------------------------------- validation


def duplicate_deliveries_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, distinct ids, repeated rows and largest copy count of posts and interactions."""
    t = read_tables(spark, data_dir)
    return validation.duplicate_deliveries_report(t.posts, t.interactions)


def ingestion_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late posts and interactions reach the store after they happen."""
    t = read_tables(spark, data_dir)
    return validation.ingestion_lag_profile(t.posts, t.interactions)


def interactions_before_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted interactions timed before the post they react to, with how early."""
    t = read_tables(spark, data_dir)
    return validation.interactions_before_post(t.posts, t.interactions)


def interaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions rejected by ingestion, once each, with the first failing reason."""
    t = read_tables(spark, data_dir)
    return ingest_ops.quarantined_interactions(t.interactions, t.posts)

