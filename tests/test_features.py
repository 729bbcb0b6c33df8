"""Content length, split, prior engagement and labels on small hand-built tables."""

import datetime as dt
import hashlib

import pytest

from pulsegauge.operators import engagement, features

DAY = dt.datetime(2025, 5, 1)


def at(h, m=0):
    return DAY + dt.timedelta(hours=h, minutes=m)


POST_DDL = "post_id long, user_id long, created_at timestamp, content string, ingested_at timestamp"
INTER_DDL = (
    "interaction_id long, post_id long, user_id long, ts timestamp, kind string, "
    "comment_text string, ingested_at timestamp"
)


@pytest.fixture(scope="module")
def history(spark):
    # Author 1 posts at 10:00, 11:00 (twice) and 12:00; author 2 at 12:00.
    posts = [
        (1, 1, at(10), "a", at(10)),
        (2, 1, at(11), "b", at(11)),
        (3, 1, at(11), "c", at(11)),
        (4, 1, at(12), "d", at(12)),
        (5, 2, at(12), "e", at(12)),
        (5, 2, at(12), "e", at(12)),  # repeated delivery
    ]
    received = [(1, at(10, 30)), (1, at(11)), (1, at(13)), (2, at(11, 30)), (2, at(11, 45))]
    inter = [(i + 100, p, 9, ts, "like", None, ts) for i, (p, ts) in enumerate(received)]
    # Odd rows: a view, a null kind, an unknown post, a null post and an exact copy.
    inter += [
        (200, 1, 9, at(10, 5), "view", None, at(10, 5)),
        (201, 1, 9, at(10, 6), None, None, at(10, 6)),
        (202, 99, 9, at(10, 7), "like", None, at(10, 7)),
        (203, None, 9, at(10, 8), "like", None, at(10, 8)),
        (100, 1, 9, at(10, 30), "like", None, at(10, 30)),
    ]
    return spark.createDataFrame(posts, POST_DDL), spark.createDataFrame(inter, INTER_DDL)


def test_prior_engagement_received_is_point_in_time(history):
    posts, inter = history
    got = {r["post_id"]: r for r in features.prior_engagement(posts, inter).collect()}
    assert {p: (got[p]["earlier_posts"], got[p]["earlier_interactions"]) for p in got} == {
        1: (0, 0),
        2: (1, 1),
        3: (1, 1),
        4: (3, 4),
        5: (0, 0),
    }
    assert got[4]["prior_engagement"] == pytest.approx(4 / 3)
    assert got[1]["prior_engagement"] == 0.0


def test_later_interactions_never_change_history(spark, history):
    posts, inter = history
    later = spark.createDataFrame([(300, 1, 9, at(12), "like", None, at(12)), (301, 4, 9, at(23), "like", None, at(23))], INTER_DDL)
    before = {r["post_id"]: r["prior_engagement"] for r in features.prior_engagement(posts, inter).collect()}
    after = {r["post_id"]: r["prior_engagement"] for r in features.prior_engagement(posts, inter.unionByName(later)).collect()}
    assert before == after


def test_small_time_buckets_give_same_answer(history):
    posts, inter = history
    coarse = features.prior_engagement(posts, inter).collect()
    fine = features.prior_engagement(posts, inter, bucket_micros=60_000_000).collect()
    assert sorted(map(tuple, coarse)) == sorted(map(tuple, fine))


def test_prior_engagement_given_counts_actor(spark, history):
    posts, inter = history
    # The actor 9 writes a post at 12:30; four of its five counted likes came before it.
    more = spark.createDataFrame([(6, 9, at(12, 30), None, at(12, 30))], POST_DDL)
    got = {r["post_id"]: r for r in features.prior_engagement(posts.unionByName(more), inter, "given").collect()}
    assert (got[6]["earlier_posts"], got[6]["earlier_interactions"], got[6]["prior_engagement"]) == (0, 4, 0.0)


def test_post_engagement_counts_each_id_once(history):
    posts, inter = history
    got = {r["post_id"]: (r["likes"], r["comments"]) for r in engagement.post_engagement(posts, inter).collect()}
    assert got == {1: (3, 0), 2: (2, 0), 3: (0, 0), 4: (0, 0), 5: (0, 0)}


def test_content_length_counts_code_points(spark):
    # 'ç😀 ' with a precomposed ç is 3 code points; a base letter plus combining mark is 2.
    rows = [(1, "ç😀 "), (2, None), (3, ""), (4, "é"), (5, " \t\n")]
    posts = spark.createDataFrame([(i, 1, DAY, c, DAY) for i, c in rows], POST_DDL)
    got = {r["post_id"]: r["content_length"] for r in features.content_length(posts).collect()}
    assert got == {1: 3, 2: 0, 3: 0, 4: 2, 5: 3}


def test_split_matches_md5_rule(spark):
    ids = [0, 1, 42, -7, 2**62]
    df = spark.createDataFrame([(i,) for i in ids], "post_id long")
    got = {r["post_id"]: (r["bucket"], r["split"]) for r in features.train_test_split(df).collect()}
    for i in ids:
        bucket = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100
        assert got[i] == (bucket, "train" if bucket < 80 else "test")


def test_median_label_uses_training_rows_only(spark):
    rows = [(1, 1, "train"), (2, 2, "train"), (3, 3, "train"), (4, 4, "train"), (5, 100, "test")]
    df = spark.createDataFrame(rows, "post_id long, engagement long, split string")
    got = {r["post_id"]: (r["cutoff"], r["is_popular"]) for r in features.popularity_label(df).collect()}
    assert got == {1: (2.5, 0), 2: (2.5, 0), 3: (2.5, 1), 4: (2.5, 1), 5: (2.5, 1)}
    fixed = {r["post_id"]: r["is_popular"] for r in features.popularity_label(df, threshold=3).collect()}
    assert fixed == {1: 0, 2: 0, 3: 0, 4: 1, 5: 1}


def test_feature_table_reads_the_tables_once(spark, sf001):
    posts, inter = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("posts", "interactions"))
    table = features.feature_table(posts, inter)
    assert not {*posts.inputFiles(), *inter.inputFiles()} & {*table.inputFiles()}
    assert table.count() == posts.select("post_id").distinct().count()
