"""Hashtags, accounts that react together, and what was known early, on small made-up tables."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

from pyspark.sql import functions as F

from pulsegauge.operators.coordination import _sought, coordinated_accounts
from pulsegauge.operators.engagement import known_early
from pulsegauge.operators.hashtags import hashtags
from pulsegauge.plans import reports

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
INTERACTIONS = "interaction_id long, post_id long, user_id long, kind string, ts timestamp, ingested_at timestamp"


def test_hashtags_of_odd_texts(spark):
    # Made up for the test.
    texts = {
        None: [],
        "": [],
        "# #- #́a none": [],
        "##Twice #twice a#TWICE": ["twice"],
        "#Café #café #CAFÉ!": ["café"],
        "#2024_x, #_ #١٢ #中文": ["2024_x", "_", "١٢", "中文"],
    }
    rows = spark.createDataFrame([(text,) for text in texts], "content string")
    found = {row.content: row.tags for row in rows.select("content", hashtags(F.col("content")).alias("tags")).collect()}
    assert found == texts


def test_coordinated_accounts_equal_brute_force(spark):
    pick = random.Random(3)
    # Post 0 draws every account at nearly the same time; post 9 does not exist.
    rows = [(i, 0, i % 12, "like", START + timedelta(seconds=i), START) for i in range(24)]
    for i in range(24, 500):
        post, kind = pick.choice([0, 1, 1, 2, 3, 4, 5, 6, 9]), pick.choice(["like", " Comment", "share"])
        at = None if pick.random() < 0.03 else START + timedelta(seconds=30 * pick.randint(0, 60))
        rows.append((i, post, pick.choice([*range(12), None]), kind, at, START))
    posts = spark.createDataFrame([(i,) for i in range(8)], "post_id long")
    interactions = spark.createDataFrame(rows + rows[:50], INTERACTIONS)

    times = defaultdict(list)
    for _, post, user, kind, at, _ in rows:
        if kind != "share" and post != 9 and user is not None and at is not None:
            times[user, post].append(at)
    for least in (1, 3, 4):
        expected = set()
        for a, b in combinations(range(12), 2):
            met = sum(any(abs(x - y) <= timedelta(seconds=60) for x in times[a, p] for y in times[b, p]) for p in range(8))
            if met >= least:
                expected.add((a, b, met))
        found = [tuple(row) for row in coordinated_accounts(posts, interactions, least_posts=least).collect()]
        assert expected and sorted(found) == sorted(expected)


def test_pairs_are_looked_up_by_the_account_with_fewer_reactions(spark):
    # Account 5 reacts all the time to post 0, which is crowded for everybody; accounts 1 to 8 are its partners.
    rows = [(0, 5, span, True) for span in range(40)] + [(0, other, 3, True) for other in (1, 2, 8)] + [(1, 3, 0, False)]
    marked = spark.createDataFrame(rows, "post_id long, account long, span long, crowded boolean").selectExpr("*", "span first", "span last")
    pairs = spark.createDataFrame([(1, 5), (2, 5), (3, 5), (5, 8)], "one long, other long")
    assert sorted(tuple(row) for row in _sought(pairs, marked).collect()) == [(0, 1, 5), (0, 2, 5), (0, 8, 5)]


def test_known_early_goes_by_the_time_of_storage(spark):
    posts = spark.createDataFrame([(1, START), (2, START)], "post_id long, created_at timestamp")
    hour = timedelta(hours=1)
    stored = [hour - timedelta(microseconds=1), hour, -hour, timedelta(0)]
    rows = [(i, 1, 5, "like", START + 9 * hour, START + late) for i, late in enumerate(stored)]
    interactions = spark.createDataFrame([*rows, rows[0], (9, 1, 5, "view", START, START)], INTERACTIONS)
    assert [tuple(row) for row in known_early(posts, interactions).collect()] == [(1, 3)]


def test_early_signal_report_starts_from_the_popularity_model(spark, sf001):
    base, early = reports.early_signal_model_report(spark, sf001).orderBy("model").collect()
    full = reports.popularity_model_report(spark, sf001).first()
    assert all(base[name] == full[name] for name in base.asDict() if name != "model")
    assert (early.n_train, early.n_test) == (base.n_train, base.n_test)
    assert early.recall > base.recall
