"""Laws of the snapshot, ingestion and validation jobs on the real tables."""

import datetime as dt

from pyspark.sql import functions as F

from pulsegauge.operators import engagement, snapshot, validation
from pulsegauge.sources import ingest, read_tables


def test_later_as_of_never_lowers_a_count(spark, sf001):
    t = read_tables(spark, sf001)
    early = snapshot.engagement_snapshot_as_of(t.posts, t.interactions, dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc))
    late = snapshot.engagement_snapshot_as_of(t.posts, t.interactions, dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc))
    joined = early.alias("a").join(late.alias("b"), "post_id")
    assert joined.count() == early.count()
    lowered = joined.where((F.col("b.likes") < F.col("a.likes")) | (F.col("b.comments") < F.col("a.comments")))
    assert lowered.count() == 0


def test_as_of_after_everything_equals_full_count(spark, sf001):
    t = read_tables(spark, sf001)
    last = t.interactions.agg(F.max("ingested_at")).first()[0]
    after = last.replace(tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    snap = snapshot.engagement_snapshot_as_of(t.posts, t.interactions, after)
    assert snap.where(F.col("late_after") != 0).count() == 0
    full = engagement.post_engagement(t.posts, t.interactions)
    assert snap.drop("late_after").exceptAll(full).count() == 0
    assert full.exceptAll(snap.drop("late_after")).count() == 0


def test_kept_and_quarantined_are_disjoint(spark, odd_dir):
    t = read_tables(spark, odd_dir)
    kept = ingest.clean_interactions(t.interactions, t.posts).select("interaction_id")
    held = ingest.quarantined_interactions(t.interactions, t.posts).select("interaction_id")
    assert kept.intersect(held).count() == 0
    assert kept.count() == kept.distinct().count()
    assert held.count() == held.distinct().count()
    reasons = {r[0] for r in ingest.quarantined_interactions(t.interactions, t.posts).select("reason").distinct().collect()}
    assert reasons <= {"missing_post", "unknown_post", "missing_kind"}


def test_counted_interactions_sum_to_engagement(spark, odd_dir):
    t = read_tables(spark, odd_dir)
    counted = engagement.counted_interactions(t.posts, t.interactions).count()
    total = engagement.post_engagement(t.posts, t.interactions).agg(F.sum("engagement")).first()[0]
    assert counted == total


def test_duplicate_report_adds_up(spark, odd_dir):
    t = read_tables(spark, odd_dir)
    rows = {r["table_name"]: r for r in validation.duplicate_deliveries_report(t.posts, t.interactions).collect()}
    assert rows["posts"]["raw_rows"] == t.posts.count()
    assert rows["interactions"]["distinct_ids"] == t.interactions.select("interaction_id").distinct().count()
    for r in rows.values():
        assert r["repeated_rows"] == r["raw_rows"] - r["distinct_ids"]


def test_clean_tables_give_the_same_results_without_deduplication(spark, odd_dir):
    from pulsegauge.operators import features

    t = read_tables(spark, odd_dir)
    clean_posts = ingest.clean_posts(t.posts)
    clean_inter = ingest.clean_interactions(t.interactions, t.posts)
    raw = engagement.post_engagement(t.posts, t.interactions)
    fast = engagement.post_engagement(clean_posts, clean_inter, unique=True)
    assert raw.exceptAll(fast).count() == 0 and fast.exceptAll(raw).count() == 0
    raw_f = features.feature_table(t.posts, t.interactions)
    fast_f = features.feature_table(clean_posts, clean_inter, unique=True)
    assert raw_f.exceptAll(fast_f).count() == 0 and fast_f.exceptAll(raw_f).count() == 0
