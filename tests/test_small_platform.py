"""Reports over three small tables, with every expected value worked out by hand.

The tables are made up for these tests: two spellings of a country, a blank one,
an author without an account, repeated rows, unknown and missing posts, and
reactions that arrive late or seem to come before their post.
"""

import datetime as dt
from math import atan, pi, sqrt

import pytest

from pulsegauge.plans import jobs
from pulsegauge.sources.schemas import ACCOUNTS_SCHEMA, INTERACTIONS_SCHEMA, POSTS_SCHEMA

SECOND = dt.timedelta(seconds=1)
HOUR = 3600 * SECOND
TEN = dt.datetime(2025, 5, 1, 10)
CREATED = {
    10: TEN,
    11: TEN + 24 * HOUR,
    12: TEN + 48 * HOUR,
    13: dt.datetime(2025, 6, 1),
    14: dt.datetime(2025, 4, 30, 23, 59, 59),
}


def write(spark, folder, accounts, posts, interactions):
    for name, rows, schema in (
        ("accounts", accounts, ACCOUNTS_SCHEMA),
        ("posts", posts, POSTS_SCHEMA),
        ("interactions", interactions, INTERACTIONS_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def platform(spark, tmp_path_factory):
    joined = dt.datetime(2024, 1, 1)
    accounts = [(1, "a", joined, " de", True), (2, "b", joined, "DE ", False), (3, "c", joined, "  ", False)]
    authors = {10: 1, 11: 1, 12: 2, 13: 3, 14: 9}
    posts = [(p, authors[p], at, "text", at + (2 * HOUR if p == 11 else SECOND)) for p, at in CREATED.items()]
    after, micro = 60 * SECOND, dt.timedelta(microseconds=1)
    reactions = [  # post, actor, kind, time after the post, lag
        (10, 2, "LIKE", after, SECOND), (10, 2, "like", after, HOUR), (10, 3, " like", after, HOUR + micro),
        (10, None, "like", after, SECOND), (10, 2, "comment\n", after, -SECOND), (10, 4, "view", after, SECOND),
        (11, 3, "comment", after, SECOND),
        (12, 1, "like", -1.5 * SECOND, SECOND), (12, 1, "comment", 0 * SECOND, SECOND), (12, 3, "comment", after, SECOND),
        (13, 1, "like", after, SECOND), (13, 2, "like", None, SECOND),
        (14, None, "comment", after, SECOND), (14, None, "comment", after, SECOND),
        (99, 1, "like", after, SECOND), (None, 1, "like", after, SECOND),
    ]
    rows = []
    for number, (post, actor, kind, later, lag) in enumerate(reactions):
        ts = None if later is None else CREATED.get(post, TEN) + later
        rows.append((number, post, actor, ts, kind, None, (ts or TEN) + lag))
    return write(spark, tmp_path_factory.mktemp("platform"), accounts, posts + posts[:1], rows + rows[:3])


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def same(found, expected):
    assert len(found) == len(expected)
    for one, other in zip(found, expected, strict=True):
        assert one == tuple(v if v is None or isinstance(v, (str, bool, dt.datetime)) else pytest.approx(v) for v in other)


def test_by_country(spark, platform):
    found = rows_of(jobs.engagement_stats_by_country(spark, platform), "country", "metric")
    same(found, [
        (None, "comments", 2, 1, 1, 0.5, 1.5, sqrt(2), 0, 0, 2),
        (None, "likes", 2, 1, 1, 0.5, 1.5, sqrt(2), 0, 0, 2),
        ("DE", "comments", 3, 4 / 3, 1, 1, 1.5, sqrt(1 / 3), sqrt(1 / 2), 1, 2),
        ("DE", "likes", 3, 5 / 3, 1, 0.5, 2.5, sqrt(13 / 3), 70 / 27 / (26 / 9) ** 1.5, 0, 4),
    ])


def test_by_month(spark, platform):
    found = rows_of(jobs.engagement_stats_by_month(spark, platform), "month", "metric")
    same(found, [
        ("2025-04", "comments", 1, 2, 2, 2, 2, 2, None, 2),
        ("2025-04", "likes", 1, 0, 0, 0, 0, 0, None, 0),
        ("2025-05", "comments", 3, 4 / 3, 1, 1, 1.5, 1, sqrt(1 / 3), 2),
        ("2025-05", "likes", 3, 5 / 3, 1, 0.5, 2.5, 0, sqrt(13 / 3), 4),
        ("2025-06", "comments", 1, 0, 0, 0, 0, 0, None, 0),
        ("2025-06", "likes", 1, 2, 2, 2, 2, 2, None, 2),
    ])


def test_by_verified(spark, platform):
    found = rows_of(jobs.engagement_stats_by_verified(spark, platform), "author_group", "metric")
    same(found, [
        ("no_account", "comments", 1, 2, 2, None, 0),
        ("no_account", "likes", 1, 0, 0, None, 0),
        ("unverified", "comments", 2, 1, 1, sqrt(2), 0),
        ("unverified", "likes", 2, 1.5, 1.5, sqrt(1 / 2), 0),
        ("verified", "comments", 2, 1, 1, 0, 0),
        ("verified", "likes", 2, 2, 2, sqrt(8), 0.5),
    ])


def test_correlation_by_country(spark, platform):
    # With one degree of freedom the t distribution is the Cauchy distribution.
    few, german = rows_of(jobs.correlation_test_by_country(spark, platform), "country")
    assert (few[0], few[1], few[3], few[5], few[6]) == (None, 2, None, None, None)
    same([german], [("DE", 3, -1 / sqrt(13), -1 / sqrt(12), 1, 1 - 2 / pi * atan(1 / sqrt(12)), False)])


def test_author_summary(spark, platform):
    found = rows_of(jobs.author_engagement_summary(spark, platform), "user_id")
    same(found, [
        (1, 2, 4, 2, 3, 5, CREATED[10], CREATED[11]),
        (2, 1, 1, 2, 3, 3, CREATED[12], CREATED[12]),
        (3, 1, 2, 0, 2, 2, CREATED[13], CREATED[13]),
        (9, 1, 0, 2, 2, 2, CREATED[14], CREATED[14]),
    ])


def test_top_posts(spark, platform):
    # Posts 13 and 14 tie; the one with more likes comes first.
    ranked = [(1, 10, 1, 4, 1, 5), (2, 12, 2, 1, 2, 3), (3, 13, 3, 2, 0, 2), (4, 14, 9, 0, 2, 2), (5, 11, 1, 0, 1, 1)]
    assert rows_of(jobs.top_engaged_posts(spark, platform), "rank") == ranked
    assert rows_of(jobs.top_engaged_posts(spark, platform, 3), "rank") == ranked[:3]


def test_distinct_engagers(spark, platform):
    found = rows_of(jobs.distinct_engagers_per_post(spark, platform), "post_id")
    assert found == [(10, 2, 2, 1), (11, 1, 0, 1), (12, 2, 1, 2), (13, 2, 2, 0), (14, 0, 0, 0)]


def test_ingestion_lag(spark, platform):
    # A lag of exactly an hour is not late; the reaction without a time is not measured.
    found = rows_of(jobs.ingestion_lag_profile(spark, platform), "table_name")
    same(found, [("interactions", 15, 1, 1 / 15, 3600.000001, 1), ("posts", 5, 1, 0.2, 7200, 0)])


def test_reactions_before_the_post(spark, platform):
    found = rows_of(jobs.interactions_before_post(spark, platform), "interaction_id")
    assert found == [(7, 12, CREATED[12] - 1.5 * SECOND, CREATED[12], 1.5)]


def test_outliers_by_month(spark, tmp_path):
    # In May four posts of five have two likes, so both fences are 2; the two posts of June lie within theirs.
    likes = {1: 2, 2: 2, 3: 2, 4: 2, 5: 3, 6: 0, 7: 9}
    posts = [(p, 1, TEN + (31 * 24 * HOUR if p > 5 else HOUR), None, TEN) for p in likes]
    given = [post for post, count in likes.items() for _ in range(count)]
    reactions = [(number, post, 1, TEN, "like", None, TEN) for number, post in enumerate(given)]
    folder = write(spark, tmp_path, [], posts, reactions)
    assert rows_of(jobs.iqr_outliers_by_month(spark, folder), "post_id") == [("2025-05", 5, 3, "high", 2.0, 2.0)]
