"""Rank correlation and resampling intervals against brute force over all pairs and many resamples."""

import itertools
import random

import numpy as np
import pytest

from pulsegauge.operators import ranks, resampling

from .test_stats_and_tests import COMMENTS, LIKES


def table(spark, pairs, parts=3):
    return spark.createDataFrame(pairs, "likes long, comments long").repartition(parts)


def brute_force(pairs):
    counts = {"concordant": 0, "discordant": 0, "tied_likes": 0, "tied_comments": 0}
    for (a, b), (c, d) in itertools.combinations(pairs, 2):
        if a == c and b != d:
            counts["tied_likes"] += 1
        elif b == d and a != c:
            counts["tied_comments"] += 1
        elif a != c:
            counts["concordant" if (a < c) == (b < d) else "discordant"] += 1
    places = [[sum(v < x for v in column) + (sum(v == x for v in column) + 1) / 2 for x in column] for column in zip(*pairs)]
    return counts, np.corrcoef(places)[0, 1]


def test_rank_correlation_of_ten_posts(spark):
    row = ranks.rank_correlation(table(spark, list(zip(LIKES, COMMENTS)))).first()
    assert (row.n, row.concordant, row.discordant, row.tied_likes, row.tied_comments) == (10, 21, 5, 7, 10)
    assert (row.spearman, row.p_value, row.kendall) == pytest.approx((0.524004, 0.120019, 0.464207), abs=1e-6)


@pytest.mark.parametrize("seed", range(3))
def test_rank_correlation_equals_all_pairs(spark, seed):
    pick = random.Random(seed)
    pairs = [(pick.randint(0, 12), pick.choice([0, 1, 5, 1000, 10**12, -3])) for _ in range(150)]
    counts, spearman = brute_force(pairs)
    row = ranks.rank_correlation(table(spark, pairs + [(None, 1), (1, None)])).first().asDict()
    assert {name: row[name] for name in counts} == counts
    assert row["spearman"] == pytest.approx(spearman, abs=1e-12)
    # Strictly rising functions of the values change nothing.
    assert ranks.rank_correlation(table(spark, [(x**3, 2 * y + 1) for x, y in pairs])).first().asDict() == row


@pytest.mark.parametrize("pairs, spearman, p_value", [([], None, None), ([(1, 2)], None, None), ([(1, 2), (1, 3)], None, None), ([(1, 2), (2, 3)], 1, None), ([(1, 5), (2, 4), (3, 1)], -1, 0)])
def test_rank_correlation_of_few_posts(spark, pairs, spearman, p_value):
    row = ranks.rank_correlation(table(spark, pairs)).first()
    assert (row.n, row.spearman, row.p_value) == (len(pairs), spearman, p_value)
    assert row.concordant + row.discordant + row.tied_likes + row.tied_comments == len(pairs) * (len(pairs) - 1) // 2
    assert row.kendall == spearman


def holds(bounds, values):
    """Whether both ends leave out between 1 and 4 % of many resamples, counted as the ends allow."""
    lower, upper = bounds
    below, above = np.mean(values < lower), np.mean(values > upper)
    return below <= 0.04 and above <= 0.04 and np.mean(values <= lower) >= 0.01 and np.mean(values >= upper) >= 0.01


@pytest.mark.parametrize("n", [5, 40, 401])
def test_intervals_fit_resampled_rows(spark, monkeypatch, n):
    monkeypatch.setattr(resampling, "PAIRS_PER_TASK", 30)
    rng = np.random.default_rng(n)
    likes = rng.geometric(0.2, n)
    comments = likes // 2 + rng.geometric(0.3, n)
    df = table(spark, list(zip(likes.tolist(), comments.tolist())))
    rows = rng.integers(0, n, (20_000, n))
    x, y = likes[rows], comments[rows]
    medians = resampling.median_intervals(df)
    assert holds(medians["likes"], np.median(x, 1)) and holds(medians["comments"], np.median(y, 1))
    usable = (x.std(1) > 0) & (y.std(1) > 0)
    dx, dy = x - x.mean(1, keepdims=True), y - y.mean(1, keepdims=True)
    r = (dx * dy).sum(1)[usable] / np.sqrt((dx**2).sum(1) * (dy**2).sum(1))[usable]
    bounds = resampling.correlation_interval(df)
    assert holds(bounds, np.round(r, 12)) or holds(bounds, r)
    assert resampling.correlation_interval(df.repartition(7)) == bounds


def test_rate_intervals_fit_resampled_predictions():
    rng = np.random.default_rng(1)
    cells = np.repeat(np.arange(4), [30, 12, 9, 60])  # tp, fp, fn, tn
    drawn = cells[rng.integers(0, len(cells), (20_000, len(cells)))]
    tp, fp, fn, tn = ((drawn == kind).sum(1) for kind in range(4))
    found = resampling.rate_intervals(30, 12, 9, 60)
    assert holds(found["accuracy"], (tp + tn) / len(cells)) and holds(found["precision"], tp / (tp + fp)) and holds(found["recall"], tp / (tp + fn))
    assert resampling.rate_intervals(0, 0, 0, 5) == {"accuracy": (1, 1), "precision": (None, None), "recall": (None, None)}


def test_intervals_without_posts(spark):
    none = table(spark, [])
    assert resampling.median_intervals(none) == {"likes": (None, None), "comments": (None, None)}
    assert resampling.correlation_interval(none) == (None, None)
    assert resampling.correlation_interval(table(spark, [(1, 2), (1, 3)])) == (None, None)
    assert resampling.rate_intervals(0, 0, 0, 0)["accuracy"] == (None, None)
