"""Streams and the incremental merge give the same result when stopped and resumed."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pulsegauge.plans import sql_equivalents as sql
from pulsegauge.sources import read_tables
from pulsegauge.streaming import alerts, counts
from pulsegauge.streaming.source import reaction_stream

from .compare import assert_same_rows, duckdb_rows


def _feed(spark, interactions, folder, parts=4):
    """Write interactions as ``parts`` files in ingestion order, one folder per part."""
    # A global ordering is fine for a test feed of a few thousand rows.
    ordered = interactions.withColumn("_part", F.ntile(parts).over(Window.orderBy("ingested_at", "interaction_id")))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def staged(spark, sf001):
    t = read_tables(spark, sf001)
    root = tempfile.mkdtemp(prefix="pulsegauge-restart-", dir="/tmp")
    staging = os.path.join(root, "staging")
    return t, root, _feed(spark, t.interactions, staging)


def _link_parts(paths, feed, upto):
    os.makedirs(feed, exist_ok=True)
    for p in paths[:upto]:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(feed, os.path.basename(p) + "-" + name)
                if not os.path.exists(target):
                    os.symlink(os.path.join(p, name), target)


def test_count_stream_resumes_without_loss_or_double_count(spark, sf001, staged):
    t, root, paths = staged
    run = tempfile.mkdtemp(prefix="counts-", dir=root)
    feed, table, cp = (os.path.join(run, n) for n in ("feed", "table", "cp"))
    _link_parts(paths, feed, 2)
    counts.start_engagement_stream(spark, feed, table, cp, max_files_per_trigger=1).awaitTermination()
    _link_parts(paths, feed, 4)
    counts.start_engagement_stream(spark, feed, table, cp, max_files_per_trigger=1).awaitTermination()
    got = counts.current_counts(spark, table, t.posts)
    cols, expected = duckdb_rows(sf001, sql.ENGAGEMENT_STREAM_SQL)
    assert got.columns == cols
    assert_same_rows(got.collect(), expected)


def test_count_table_snapshots_keep_the_result(spark, sf001, staged):
    t, root, paths = staged
    run = tempfile.mkdtemp(prefix="compact-", dir=root)
    feed, table, cp = (os.path.join(run, n) for n in ("feed", "table", "cp"))
    _link_parts(paths, feed, 4)
    query = counts.start_engagement_stream(spark, feed, table, cp, max_files_per_trigger=1, compact_every=1)
    query.awaitTermination()
    assert len(os.listdir(os.path.join(table, "_snapshots"))) >= 2
    got = counts.current_counts(spark, table, t.posts)
    cols, expected = duckdb_rows(sf001, sql.ENGAGEMENT_STREAM_SQL)
    assert_same_rows(got.collect(), expected)


def test_alerts_fire_once_across_restarts(spark, sf001, staged):
    t, root, paths = staged
    run = tempfile.mkdtemp(prefix="alerts-", dir=root)
    feed, out, work = (os.path.join(run, n) for n in ("feed", "alerts", "work"))
    _link_parts(paths, feed, 1)
    alerts.run_like_alerts(spark, feed, out, work, max_files_per_trigger=1)
    _link_parts(paths, feed, 4)
    alerts.run_like_alerts(spark, feed, out, work, max_files_per_trigger=1)
    # Running again over the same files with the same folders adds nothing.
    alerts.run_like_alerts(spark, feed, out, work)
    got = alerts.current_alerts(spark, out, t.posts)
    assert got.count() == got.select("post_id").distinct().count()
    cols, expected = duckdb_rows(sf001, sql.LIKE_THRESHOLD_ALERTS_STREAM_SQL)
    assert_same_rows(got.select(*cols).collect(), expected)


def test_a_late_like_corrects_the_alert(spark, sf001, staged):
    t, root, paths = staged
    run = tempfile.mkdtemp(prefix="alerts-late-", dir=root)
    feed, out, work = (os.path.join(run, n) for n in ("feed", "alerts", "work"))
    for path in reversed(paths):  # the newest reactions arrive first
        _link_parts([path], feed, 1)
        alerts.run_like_alerts(spark, feed, out, work)
    got = alerts.current_alerts(spark, out, t.posts)
    cols, expected = duckdb_rows(sf001, sql.LIKE_THRESHOLD_ALERTS_STREAM_SQL)
    assert_same_rows(got.select(*cols).collect(), expected)


def test_earliest_likes_of_many_posts_at_once():
    likes = np.array([(7, 5, 1), (7, 5, 0), (3, 9, 2), (7, 1, 3), (7, 8, 4), (7, 5, 1), (7, 9, 5)]).T
    kept, fourth = alerts.earliest_likes(likes)
    assert kept.T.tolist() == [[3, 9, 2], [7, 1, 3], [7, 5, 0], [7, 5, 1], [7, 8, 4]]
    assert fourth.tolist() == [False] * 4 + [True]


def test_candidates_keep_four_earliest_distinct_likes(spark):
    rows = [(1, i, f"2025-05-01 10:00:{i:02d}") for i in (5, 3, 9, 1, 7)] + [(1, 3, "2025-05-01 10:00:03")]
    rows += [(2, 20, "2025-05-01 11:00:00")]
    df = spark.createDataFrame(rows, "post_id long, interaction_id long, ts string").selectExpr(
        "post_id", "interaction_id", "timestamp(ts) AS ingested_at"
    )
    got = sorted((r["post_id"], r["interaction_id"]) for r in alerts.candidate_likes(df).collect())
    assert got == [(1, 1), (1, 3), (1, 5), (1, 7), (2, 20)]


def test_count_stream_takes_files_out_of_order(spark, sf001, staged):
    t, root, paths = staged
    run = tempfile.mkdtemp(prefix="disorder-", dir=root)
    feed, table, cp = (os.path.join(run, n) for n in ("feed", "table", "cp"))
    for part in ([paths[3]], [paths[0], paths[3]], [paths[2], paths[1]]):  # weeks behind, and one file twice
        for number, path in enumerate(part):
            _link_parts([path], os.path.join(feed), 1)
            if path == paths[3] and number:
                t.interactions.where("interaction_id % 50 = 0").coalesce(1).write.mode("append").parquet(feed)
        counts.start_engagement_stream(spark, feed, table, cp, max_files_per_trigger=1, compact_every=2).awaitTermination()
    got = counts.current_counts(spark, table, t.posts)
    cols, expected = duckdb_rows(sf001, sql.ENGAGEMENT_STREAM_SQL)
    assert_same_rows(got.collect(), expected)


def test_a_batch_that_runs_again_counts_once(spark, sf001):
    t = read_tables(spark, sf001)
    table = tempfile.mkdtemp(prefix="pulsegauge-replay-", dir="/tmp")
    counts._create(spark, table)
    first = reaction_stream(t.interactions.where("interaction_id % 2 = 0"))
    for batch_id, rows in ((0, first), (0, first), (1, reaction_stream(t.interactions)), (1, reaction_stream(t.interactions))):
        counts.count_batch(spark, rows, batch_id, table)
    _, expected = duckdb_rows(sf001, sql.ENGAGEMENT_STREAM_SQL)
    assert_same_rows(counts.current_counts(spark, table, t.posts).collect(), expected)


def test_count_stream_runs_continuously(spark, sf001, staged):
    t, root, paths = staged
    run = tempfile.mkdtemp(prefix="continuous-", dir=root)
    feed, table, cp = (os.path.join(run, n) for n in ("feed", "table", "cp"))
    _link_parts(paths, feed, 4)
    query = counts.start_engagement_stream(spark, feed, table, cp, available_now=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = counts.current_counts(spark, table, t.posts)
    cols, expected = duckdb_rows(sf001, sql.ENGAGEMENT_STREAM_SQL)
    assert_same_rows(got.collect(), expected)


def test_alerts_run_continuously(spark, sf001, staged):
    t, root, paths = staged
    run = tempfile.mkdtemp(prefix="alerts-live-", dir=root)
    feed, out, work = (os.path.join(run, n) for n in ("feed", "alerts", "work"))
    _link_parts(paths, feed, 4)
    first, second = alerts.start_like_alerts(spark, feed, out, work)
    try:
        first.processAllAvailable()
        second.processAllAvailable()
    finally:
        first.stop()
        second.stop()
    got = alerts.current_alerts(spark, out, t.posts)
    cols, expected = duckdb_rows(sf001, sql.LIKE_THRESHOLD_ALERTS_STREAM_SQL)
    assert_same_rows(got.select(*cols).collect(), expected)
