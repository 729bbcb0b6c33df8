"""End-to-end reports agree with the single-purpose jobs they combine."""

import math

import pytest

from pulsegauge.operators import model
from pulsegauge.plans import jobs, reports


def test_profile_report_matches_single_statistics(spark, sf001):
    report = {r["metric"]: r for r in reports.engagement_profile_report(spark, sf001).collect()}
    summary = {r["metric"]: r for r in jobs.engagement_summary(spark, sf001).collect()}
    fences = {r["metric"]: r for r in jobs.outlier_fences(spark, sf001).collect()}
    outliers = jobs.iqr_outliers(spark, sf001).groupBy("metric").count().collect()
    for metric in ("likes", "comments"):
        row = report[metric]
        for col in ("mean", "median", "mode", "q1", "q3", "iqr", "stddev"):
            assert row[col] == pytest.approx(summary[metric][col])
        assert row["upper_fence"] == fences[metric]["upper_fence"]
        assert row["iqr_outliers"] == next(r["count"] for r in outliers if r["metric"] == metric)
    assert report["likes"]["at_least_4"] == jobs.threshold_outliers(spark, sf001).count()


def test_model_report_is_consistent(spark, sf001):
    row, trained = reports.run_popularity_model_report(spark, sf001)
    r = row.first()
    posts = jobs.post_engagement(spark, sf001).count()
    assert r["n_train"] + r["n_test"] == posts
    assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["n_test"]
    assert r["accuracy"] == pytest.approx((r["tp"] + r["tn"]) / r["n_test"])
    coef = model.coefficient_map(model.load_model(trained.model_path))
    assert r["intercept"] == coef["intercept"]
    assert r["coef_content_length"] == coef["content_length"]
    balance = {b["split"]: b for b in jobs.label_balance(spark, sf001).collect()}
    assert balance["train"]["popular_share"] <= 0.5


def test_saved_model_scores_every_post(spark, sf001):
    _, trained = reports.run_popularity_model_report(spark, sf001)
    scored = reports.score_posts(spark, sf001, trained.model_path)
    feats = {r["post_id"]: r for r in trained.features.collect()}
    coef = model.coefficient_map(model.load_model(trained.model_path))
    rows = scored.collect()
    assert len(rows) == len(feats) == len({r["post_id"] for r in rows})
    for r in rows[:50]:
        f = feats[r["post_id"]]
        z = coef["intercept"] + coef["content_length"] * f["content_length"] + coef["prior_engagement"] * f["prior_engagement"]
        assert r["probability"] == pytest.approx(1 / (1 + math.exp(-z)), rel=1e-12)
        assert r["prediction"] == int(r["probability"] > 0.5)


def test_scoring_after_the_report_trains_no_model(spark, sf001, monkeypatch):
    _, trained = reports.run_popularity_model_report(spark, sf001)
    monkeypatch.setattr(reports, "run_popularity_model_report", None)
    assert reports.saved_model(spark, sf001) == trained.model_path
    assert reports.score_posts_with_saved_model(spark, sf001).count() > 0
