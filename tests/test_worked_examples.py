"""Results worked out by hand on a few rows."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from pulsegauge.functions.tdist import t_two_sided_p
from pulsegauge.operators import backtest, engagement, evaluation

from .test_model import newton_logistic


def at(hour, minute=0):
    return dt.datetime(2025, 5, 1) + dt.timedelta(hours=hour, minutes=minute)


def test_early_engagement(spark):
    posts = spark.createDataFrame([(1, at(0)), (1, at(0)), (2, at(5))], "post_id long, created_at timestamp")
    reactions = [
        (1, 1, "like", at(0)), (1, 1, "like", at(0)),  # delivered twice
        (2, 1, " COMMENT", at(23, 59)), (3, 1, "like", at(24)), (4, 1, "like", None), (5, 1, "like", at(-1)),
        (6, 1, "view", at(1)), (7, 9, "like", at(1)), (8, None, "like", at(1)),
    ]
    interactions = spark.createDataFrame(reactions, "interaction_id long, post_id long, kind string, ts timestamp")
    found = engagement.early_engagement(posts, interactions).orderBy("post_id").collect()
    assert [tuple(r) for r in found] == [(1, 1, 1, 2, 5), (2, 0, 0, 0, 0)]


def test_calibration(spark, tmp_path):
    # 23 posts, of which the likelier half is popular; two share a probability.
    rows = [(i, max(i, 1) / 23, int(i > 11)) for i in range(23)]
    pred = spark.createDataFrame(rows, "post_id long, probability double, is_popular int").repartition(4)
    ranked = evaluation.ranked(spark, pred, ["probability", "post_id"], str(tmp_path / "ranked"))
    assert [r["post_id"] for r in ranked.orderBy("rank").collect()] == list(range(23))
    found = evaluation.calibration(ranked).orderBy("decile").collect()
    assert [r["posts"] for r in found] == [3, 2, 2, 3, 2, 2, 3, 2, 2, 2]
    assert [r["popular"] for r in found] == [0, 0, 0, 0, 0, 2, 3, 2, 2, 2]
    assert ranked.agg(F.max("rank")).first()[0] == 23


def test_audience_loyalty(spark):
    # Author 1 wrote posts 10 and 11, author 2 post 20, author 3 post 30 without reactions.
    posts = spark.createDataFrame([(10, 1), (10, 1), (11, 1), (20, 2), (30, 3)], "post_id long, user_id long")
    reactions = [
        (1, 10, 2, "like"), (2, 11, 2, "comment"), (3, 10, 4, "like"), (4, 10, 4, "comment"),  # 4 stays with one post
        (5, 20, 1, "like"), (6, 20, 2, "like"), (7, 20, None, "like"), (8, 30, 1, "view"), (9, 99, 1, "like"),
    ]
    interactions = spark.createDataFrame(reactions, "interaction_id long, post_id long, user_id long, kind string")
    found = engagement.author_audience_loyalty(posts, interactions).orderBy("user_id").collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, 1), (2, 1, 0, 1), (3, 0, 0, 0)]


def test_cutoff_tradeoff(spark):
    rows = [(0.0, 0), (0.005, 1), (0.5, 1), (0.501, 0), (0.995, 1), (1.0, 1)]
    pred = spark.createDataFrame(rows, "probability double, is_popular int")
    found = {r.cutoff_percent: tuple(r)[1:] for r in evaluation.cutoff_tradeoff(pred).collect()}
    assert sorted(found) == list(range(1, 100))
    assert found[1] == (3, 1, 1, 1, 0.75, 0.75)
    assert found[49] == (3, 1, 1, 1, 0.75, 0.75)
    assert found[50] == (2, 1, 2, 1, 2 / 3, 0.5)
    assert found[99] == (2, 0, 2, 2, 1.0, 0.5)
    assert evaluation.cutoff_tradeoff(pred.limit(0)).where("precision is null and recall is null").count() == 99


def test_backtest_against_newton(spark):
    pick = random.Random(5)
    rows = []
    for number in range(400):
        month = 1 + number // 100
        length, prior = pick.randint(0, 200), pick.random() * 5
        engagement_count = 3 if month == 1 else int(length / 40 + prior + pick.gauss(0, 2))  # no popular posts in the first month
        rows.append((f"2025-{month:02d}", length, prior, engagement_count))
    table = spark.createDataFrame(rows, "month string, content_length int, prior_engagement double, engagement long")
    found = {r.month: r for r in backtest.popularity_backtest(table).collect()}
    assert sorted(found) == ["2025-02", "2025-03", "2025-04"]
    assert tuple(found["2025-02"]) == ("2025-02", 100, 100, 3.0, *[None] * 7)
    for month in ("2025-03", "2025-04"):
        train, test = [r for r in rows if r[0] < month], [r for r in rows if r[0] == month]
        cutoff = float(np.median([r[3] for r in train]))
        features = np.array([r[1:3] for r in train], float)
        b = newton_logistic(features, np.array([r[3] > cutoff for r in train], float))
        marks = [(b[0] + b[1] * r[1] + b[2] * r[2] > 0, r[3] > cutoff) for r in test]
        expected = [marks.count(pair) for pair in ((True, True), (True, False), (False, True), (False, False))]
        row = found[month]
        assert (row.n_train, row.n_test, row.label_cutoff) == (len(train), 100, cutoff)
        assert [row.tp, row.fp, row.fn, row.tn] == expected


def test_tail_of_very_large_samples():
    # The correction term vanishes with the degrees of freedom; the normal tail at 1.96 is 0.0499957903.
    assert abs(t_two_sided_p(1.96, 1e12) - 0.049995790296) < 1e-10
    assert abs(t_two_sided_p(1.96, 1.0001e7) / t_two_sided_p(1.96, 0.9999e7) - 1) < 1e-7
