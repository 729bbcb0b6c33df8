"""Model jobs on the real tables against a brute-force Newton fit and numpy scoring."""

import numpy as np
import pytest

from pulsegauge.functions.columns import utc_month
from pulsegauge.plans import reports

from .test_model import newton_logistic

BORDER = 1e-6


@pytest.fixture(scope="module")
def brute(spark, sf001):
    trained = reports.train_popularity_model(spark, sf001)
    feats = trained.features.withColumn("month", utc_month(trained.features.created_at)).collect()
    train = [r for r in feats if r["split"] == "train"]
    x = np.array([[r["content_length"], r["prior_engagement"]] for r in train], dtype=float)
    b = newton_logistic(x, np.array([r["is_popular"] for r in train], dtype=float))

    def prob(r):
        return 1 / (1 + np.exp(-(b[0] + b[1] * r["content_length"] + b[2] * r["prior_engagement"])))

    scored = {r["post_id"]: (r, prob(r)) for r in feats}
    return scored


def _cells(rows):
    c = {"tp": 0, "fp": 0, "fn": 0, "tn": 0}
    for r, p in rows:
        pred = int(p > 0.5)
        key = ("t" if pred == r["is_popular"] else "f") + ("p" if pred else "n")
        c[key] += 1
    return c


def test_confusion_and_rates(spark, sf001, brute):
    test = [v for v in brute.values() if v[0]["split"] == "test"]
    border = sum(1 for _, p in test if abs(p - 0.5) < BORDER)
    want = _cells(test)
    got = reports.confusion_matrix(spark, sf001).first()
    assert got["n"] == len(test)
    for k in want:
        assert abs(got[k] - want[k]) <= border
    acc = reports.model_accuracy(spark, sf001).first()["accuracy"]
    assert acc == pytest.approx((want["tp"] + want["tn"]) / len(test), abs=border / len(test) + 1e-12)
    prec = reports.model_precision(spark, sf001).first()
    assert prec["predicted_popular"] == want["tp"] + want["fp"]
    rec = reports.model_recall(spark, sf001).first()
    assert rec["actual_popular"] == want["tp"] + want["fn"]


def test_predictions_and_missed_posts(spark, sf001, brute):
    pred = {r["post_id"]: r for r in reports.predict_popularity(spark, sf001).collect()}
    test = {k: v for k, v in brute.items() if v[0]["split"] == "test"}
    assert set(pred) == set(test)
    for post_id, (r, p) in test.items():
        assert pred[post_id]["probability"] == pytest.approx(p, rel=1e-4)
        assert pred[post_id]["is_popular"] == r["is_popular"]
    missed = {r["post_id"] for r in reports.missed_popular_posts(spark, sf001).collect()}
    want = {k for k, (r, p) in test.items() if r["is_popular"] == 1 and p <= 0.5}
    near = {k for k, (_, p) in test.items() if abs(p - 0.5) < BORDER}
    assert missed ^ want <= near


def test_top_predicted_and_monthly_metrics(spark, sf001, brute):
    top = reports.top_predicted_posts(spark, sf001).collect()
    ranked = sorted(brute.items(), key=lambda kv: (-kv[1][1], kv[0]))[:10]
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert [r["post_id"] for r in top] == [k for k, _ in ranked]
    monthly = {r["month"]: r for r in reports.model_metrics_by_month(spark, sf001).collect()}
    test = [v for v in brute.values() if v[0]["split"] == "test"]
    assert set(monthly) == {r["month"] for r, _ in test}
    for month, row in monthly.items():
        rows = [v for v in test if v[0]["month"] == month]
        assert row["n"] == len(rows)
        assert row["tp"] + row["fp"] + row["fn"] + row["tn"] == len(rows)
