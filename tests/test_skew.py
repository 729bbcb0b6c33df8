"""Splitting hot keys changes how rows are spread, never the result."""

import pytest
from pyspark.sql import functions as F

from pulsegauge.operators import engagement, features
from pulsegauge.operators.skew import hot_keys, split_hot_join
from pulsegauge.sources import ingest, read_tables


@pytest.fixture(scope="module")
def skewed(spark):
    # Key 1 holds most rows; keys 2..5 a few each; key 9 has no partner; one key is null.
    rows = [(i, 1) for i in range(300)] + [(1000 + i, 2 + i % 4) for i in range(20)]
    rows += [(2000, 9), (2001, None)]
    big = spark.createDataFrame(rows, "rid long, k long")
    side = spark.createDataFrame([(k, f"v{k}") for k in range(1, 6)], "k long, v string")
    return big, side


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_split_join_equals_plain_join(skewed, how):
    big, side = skewed
    hot = hot_keys(big, "k", 100, rows_per_salt=40)
    assert [(r["k"], r["_salts"]) for r in hot.collect()] == [(1, 8)]
    split = split_hot_join(big, side, "k", how, "rid", hot).collect()
    plain = big.join(side, "k", how).collect()
    assert sorted(map(repr, split)) == sorted(map(repr, plain))


def test_hot_posts_split_keeps_table_results(spark, sf001):
    t = read_tables(spark, sf001)
    low = 100  # low enough that the busiest posts of the test data count as hot
    assert engagement.hot_posts(t.interactions, low).count() >= 1
    for direction in ("received", "given"):
        plain = features.prior_engagement(t.posts, t.interactions, direction).collect()
        split = features.prior_engagement(t.posts, t.interactions, direction, hot_rows=low).collect()
        assert sorted(map(tuple, plain)) == sorted(map(tuple, split))
    plain = ingest.classify_interactions(t.interactions, t.posts).collect()
    split = ingest.classify_interactions(t.interactions, t.posts, hot_rows=low).collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, split))
    plain = engagement.counted_interactions(t.posts, t.interactions).collect()
    split = engagement.counted_interactions(t.posts, t.interactions, min_rows=low).collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, split))


def test_split_through_shuffle_joins_matches_sql(spark, sf001):
    """With adaptive execution and broadcasts off, salted keys go through real shuffle joins."""
    from pulsegauge.plans import sql_equivalents as sql

    from .compare import assert_same_rows, duckdb_rows

    t = read_tables(spark, sf001)
    # Low thresholds: the busiest test post (about 2,400 rows) is hot and gets a dozen salts.
    hot = hot_keys(t.interactions.select("post_id"), "post_id", 500, 200).collect()
    assert hot and max(r["_salts"] for r in hot) > 1
    saved = {
        k: spark.conf.get(k)
        for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")
    }
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = features.prior_engagement(
            t.posts, t.interactions, "received", hot_rows=500, rows_per_bucket=50, rows_per_salt=200
        ).collect()
        quarantined = ingest.quarantined_interactions(t.interactions, t.posts, 500, 200).collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    _, want = duckdb_rows(sf001, sql.PRIOR_ENGAGEMENT_RECEIVED_SQL)
    assert_same_rows(got, want)
    _, want = duckdb_rows(sf001, sql.INTERACTION_QUARANTINE_SQL)
    assert_same_rows(quarantined, want)


def test_rows_with_null_keys_are_spread(spark):
    rows = spark.range(4000).selectExpr("id AS rid", "CAST(IF(id % 10 = 0, id, NULL) AS long) AS k")
    side = spark.range(4000).selectExpr("id AS k", "'v' AS v")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = split_hot_join(rows, side, "k", "left", "rid", hot_keys(rows, "k", 100))
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 4000 and max(sizes) < 1000


def test_bursts_are_divided_by_their_own_counts(spark):
    # One reaction a day for 500 days, and 3,000 within one hour of the tenth day.
    hour, day = features.HOUR_MICROS, 24 * features.HOUR_MICROS
    calm = spark.range(500).select(F.lit(1).alias("user_id"), (F.col("id") * day).alias("micros"))
    burst = spark.range(3000).select(F.lit(1).alias("user_id"), (10 * day + F.col("id") * (hour // 3000)).alias("micros"))
    events = calm.union(burst)
    per_bucket = features.timeline_buckets(events, hour).groupBy("user_id", F.col("bucket").alias("_slot"))
    widths = features.burst_widths(per_bucket.agg(F.count("micros").alias("timed")), hour, 500, 100)
    assert widths.count() == 1
    placed = features.timeline_buckets(events, hour, widths)
    assert max(r["count"] for r in placed.groupBy("bucket").count().collect()) <= 102
    assert placed.where("micros < bucket").count() == 0
