"""Influence, stored summaries, calibrated probabilities and the interval report against separate computations."""

import datetime as dt

import numpy as np
import pytest

from pulsegauge.operators import audiences, evaluation, summaries, validation
from pulsegauge.plans import jobs, reports
from pulsegauge.plans.sql_equivalents import _BASE

from .compare import duckdb_rows


def solved_influence(accounts, links):
    """The influence equations, solved directly."""
    place = {account: i for i, account in enumerate(sorted(accounts))}
    n = len(place)
    weights = np.zeros((n, n))
    for actor, author, weight in links:
        if actor != author:
            weights[place[author], place[actor]] += weight
    given = weights.sum(0)
    spread = np.where(given > 0, weights / np.where(given > 0, given, 1), 1 / n)
    values = np.linalg.solve(np.eye(n) - 0.85 * spread, np.full(n, 0.15 / n))
    return {account: values[i] for account, i in place.items()}


def reactions(spark, links):
    """Made-up tables in which post 10 * a belongs to account a."""
    at = dt.datetime(2025, 5, 1)
    authors = {author for _, author, _ in links}
    posts = spark.createDataFrame([(10 * a, a, at) for a in authors], "post_id long, user_id long, created_at timestamp")
    rows = [(actor, author) for actor, author, weight in links for _ in range(weight)]
    table = [(i, 10 * author, actor, "like") for i, (actor, author) in enumerate(rows)]
    return posts, spark.createDataFrame(table, "interaction_id long, post_id long, user_id long, kind string")


@pytest.mark.parametrize(
    "links",
    [
        [(1, 2, 1), (2, 3, 4), (3, 1, 1), (3, 2, 2), (4, 1, 1), (5, 5, 3), (6, 4, 1)],  # a circle with tributaries, and one alone
        [(1, 2, 1), (2, 3, 1), (3, 4, 1)],  # a chain that ends
        [(1, 2, 1), (2, 1, 1), (7, 8, 5), (8, 9, 1), (9, 7, 1), (9, 8, 3)],  # groups that never meet, one of which swings
        [(1, 1, 2)],
    ],
)
def test_influence_solves_its_equations(spark, links):
    found = {r.user_id: r.influence for r in audiences.account_influence(*reactions(spark, links)).collect()}
    expected = solved_influence({a for link in links for a in link[:2]}, links)
    assert found == pytest.approx(expected, rel=1e-4)
    assert sum(found.values()) == pytest.approx(1)


def test_influence_on_given_tables(spark, sf001):
    _, links = duckdb_rows(sf001, f"{_BASE} SELECT r.user_id, p.user_id, count(*) FROM r JOIN p USING (post_id) WHERE r.user_id IS NOT NULL GROUP BY ALL")
    _, authors = duckdb_rows(sf001, "SELECT DISTINCT user_id FROM posts")
    expected = solved_influence({a for (a,) in authors} | {actor for actor, _, _ in links}, links)
    assert {r.user_id: r.influence for r in jobs.account_influence(spark, sf001).collect()} == pytest.approx(expected, rel=1e-4)


def test_summaries_answer_periods_within_their_error(spark, sf001):
    _, posts = duckdb_rows(sf001, f"{_BASE} SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE), likes + comments FROM e")
    days = {day for day, _ in posts}
    rows = reports.stored_engagement_sketches(spark, sf001).collect()
    assert {r.day for r in rows} == days and len(rows) == len(days)
    for row in rows:
        period = np.array([value for day, value in posts if dt.timedelta(0) <= row.day - day < dt.timedelta(28)])
        assert row.n_posts == len(period) and row.p50 <= row.p90 <= row.p99
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in period and np.mean(period < value) <= q + 0.01 and np.mean(period <= value) >= q - 0.01


def test_a_new_day_leaves_other_summaries_alone(spark):
    at = dt.datetime(2025, 5, 1, 23, 59)
    rows = [(at, i) for i in range(3000)]
    table = lambda rows: spark.createDataFrame(rows, "created_at timestamp, engagement long").coalesce(1)
    before = summaries.daily_summaries(table(rows)).collect()
    after = summaries.daily_summaries(table(rows + [(at + dt.timedelta(minutes=1), 7)])).collect()
    assert [(r.day, r.n_posts) for r in before] == [(dt.date(2025, 5, 1), 3000)]
    assert sorted((r.day, r.n_posts) for r in after) == [(dt.date(2025, 5, 1), 3000), (dt.date(2025, 5, 2), 1)]


def pooled(rows):
    """Pool neighbours until shares rise with the probability."""
    groups = []
    for probability in sorted({p for p, _ in rows}):
        labels = [label for p, label in rows if p == probability]
        groups.append([sum(labels), len(labels), [probability]])
        while len(groups) > 1 and groups[-2][0] * groups[-1][1] >= groups[-1][0] * groups[-2][1]:
            total, count, members = groups.pop()
            groups[-1] = [groups[-1][0] + total, groups[-1][1] + count, groups[-1][2] + members]
    return {p: total / count for total, count, members in groups for p in members}


def check_calibration(rows):
    train = [(r.probability, r.is_popular) for r in rows if r.split == "train"]
    expected = pooled(train)
    known = np.array(sorted(expected))
    for row in rows:
        if row.split == "train":
            assert row.calibrated_probability == pytest.approx(expected[row.probability], abs=1e-6)
        else:
            at = np.searchsorted(known, row.probability)
            low, high = (expected[known[np.clip(i, 0, len(known) - 1)]] for i in (at - 1, at))
            assert low - 1e-9 <= row.calibrated_probability <= high + 1e-9
    assert sum(r.calibrated_probability for r in rows if r.split == "train") == pytest.approx(sum(label for _, label in train))


def test_calibration_pools_violators(spark):
    pick = np.random.default_rng(5)
    rows = [(i, "train" if i % 4 else "test", int(pick.random() < i / 400), float(round(pick.random(), 2))) for i in range(400)]
    table = spark.createDataFrame(rows, "post_id long, split string, is_popular int, probability double")
    check_calibration(evaluation.calibrated(table.repartition(5)).collect())


def test_calibrated_predictions_of_given_posts(spark, sf001):
    found = reports.calibrated_predictions(spark, sf001)
    assert found.columns == ["post_id", "split", "is_popular", "probability", "calibrated_probability"]
    rows = found.collect()
    assert len(rows) == len({r.post_id for r in rows}) == duckdb_rows(sf001, "SELECT count(DISTINCT post_id) FROM posts")[1][0][0]
    check_calibration(rows)


def test_interval_report(spark, sf001):
    rows = {r.statistic: r for r in reports.metric_confidence_intervals(spark, sf001).collect()}
    assert list(rows) == ["median_likes", "median_comments", "pearson_r", "accuracy", "precision", "recall"]
    assert all(r.lower <= r.estimate <= r.upper for r in rows.values())
    _, posts = duckdb_rows(sf001, f"{_BASE} SELECT likes, comments FROM e")
    values = np.array(posts)
    drawn = values[np.random.default_rng(6).integers(0, len(values), (4000, len(values)))]
    for column, name in enumerate(("median_likes", "median_comments")):
        row, medians = rows[name], np.median(drawn[:, :, column], 1)
        assert row.n == len(values) and row.estimate == np.median(values[:, column])
        assert np.mean(medians < row.lower) <= 0.04 and np.mean(medians <= row.lower) >= 0.01
        assert np.mean(medians > row.upper) <= 0.04 and np.mean(medians >= row.upper) >= 0.01


def test_deliveries_of_an_empty_table(spark):
    row = validation.duplicate_deliveries(spark.createDataFrame([], "post_id long"), "post_id", "posts").first()
    assert (row.raw_rows, row.distinct_ids, row.repeated_rows, row.max_copies) == (0, 0, 0, None)
