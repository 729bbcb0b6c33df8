"""Model fit against a Newton solve, and evaluation on a constructed confusion matrix."""

import math

import numpy as np
import pytest

from pulsegauge.operators import evaluation, model


def newton_logistic(x, y, steps=50):
    """Unpenalised logistic regression with intercept by Newton's method (test oracle)."""
    a = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(a.shape[1])
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-a @ b))
        grad = a.T @ (y - p)
        hess = a.T @ (a * (p * (1 - p))[:, None])
        b = b + np.linalg.solve(hess, grad)
    return b


@pytest.fixture(scope="module")
def training(spark):
    rng = np.random.default_rng(7)
    n = 400
    length = rng.integers(0, 3000, n).astype(float)
    prior = rng.exponential(10.0, n)
    margin = -1.0 + 0.0004 * length + 0.05 * prior
    label = (rng.random(n) < 1 / (1 + np.exp(-margin))).astype(int)
    rows = [(i, int(length[i]), float(prior[i]), int(label[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "post_id long, content_length int, prior_engagement double, is_popular int")
    return df, np.column_stack([length, prior]), label.astype(float)


def test_coefficients_match_newton(training):
    df, x, y = training
    fitted = model.fit_popularity_model(df)
    got = model.coefficient_map(fitted)
    want = newton_logistic(x, y)
    for name, value in zip(["intercept", "content_length", "prior_engagement"], want):
        assert got[name] == pytest.approx(value, rel=1e-4)


def test_probabilities_follow_coefficients(training):
    df, _, _ = training
    fitted = model.fit_popularity_model(df)
    c = model.coefficient_map(fitted)
    for r in model.predict_popularity(fitted, df).limit(20).collect():
        z = c["intercept"] + c["content_length"] * r["content_length"] + c["prior_engagement"] * r["prior_engagement"]
        assert r["probability"] == pytest.approx(1 / (1 + math.exp(-z)), rel=1e-12)
        assert r["prediction"] == int(r["probability"] > 0.5)


def test_saved_model_scores_the_same(spark, training, tmp_path):
    df, _, _ = training
    fitted = model.fit_popularity_model(df)
    path = model.save_model(fitted, str(tmp_path / "model"))
    a = model.predict_popularity(fitted, df).select("post_id", "probability").collect()
    b = model.predict_popularity(model.load_model(path), df).select("post_id", "probability").collect()
    assert sorted(a) == sorted(b)


def test_single_class_training_is_an_error(spark):
    rows = [(i, i * 10, float(i), 0) for i in range(20)]
    df = spark.createDataFrame(rows, "post_id long, content_length int, prior_engagement double, is_popular int")
    with pytest.raises(model.SingleClassError):
        model.fit_popularity_model(df)


def test_separable_training_is_an_error(spark):
    # Every post longer than 1,000 code points is popular and no other is: no finite optimum.
    rows = [(i, i * 50, float(i % 7), int(i * 50 > 1000)) for i in range(60)]
    df = spark.createDataFrame(rows, "post_id long, content_length int, prior_engagement double, is_popular int")
    with pytest.raises(model.NoFiniteOptimumError):
        model.fit_popularity_model(df)


def test_feature_effects(training):
    df, x, _ = training
    fitted = model.fit_popularity_model(df)
    rows = {r["feature"]: r for r in model.feature_effects(fitted, df).collect()}
    sd = np.std(x[:, 0], ddof=1)
    assert rows["content_length"]["stddev"] == pytest.approx(sd)
    eff = rows["content_length"]["coefficient"] * sd
    assert rows["content_length"]["odds_ratio_per_sd"] == pytest.approx(math.exp(eff))


@pytest.fixture(scope="module")
def twenty(spark):
    # Twenty predictions with TP = 7, FP = 2, FN = 3 and TN = 8.
    cells = [(1, 1)] * 7 + [(0, 1)] * 2 + [(1, 0)] * 3 + [(0, 0)] * 8
    rows = [(i, y, p) for i, (y, p) in enumerate(cells)]
    return spark.createDataFrame(rows, "post_id long, is_popular int, prediction int")


def test_confusion_and_rates(twenty):
    c = evaluation.confusion_matrix(twenty).first()
    assert (c["tp"], c["fp"], c["fn"], c["tn"], c["n"]) == (7, 2, 3, 8, 20)
    assert evaluation.model_accuracy(twenty).first()["accuracy"] == pytest.approx(0.75)
    assert evaluation.model_precision(twenty).first()["precision"] == pytest.approx(7 / 9)
    assert evaluation.model_recall(twenty).first()["recall"] == pytest.approx(0.7)
    missed = {r["post_id"] for r in evaluation.missed_popular_posts(twenty).collect()}
    assert missed == {9, 10, 11}


def test_nothing_predicted_popular_gives_null_precision(spark):
    df = spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "post_id long, is_popular int, prediction int")
    r = evaluation.model_precision(df).first()
    assert r["precision"] is None and r["predicted_popular"] == 0


def test_fit_on_the_tables_matches_newton(spark, sf001):
    from pulsegauge.plans import jobs

    train = jobs.feature_table(spark, sf001).where("split = 'train'")
    rows = train.select("content_length", "prior_engagement", "is_popular").collect()
    x = np.array([[r[0], r[1]] for r in rows], dtype=float)
    y = np.array([r[2] for r in rows], dtype=float)
    want = newton_logistic(x, y)
    got = model.coefficient_map(model.fit_popularity_model(train))
    for name, value in zip(["intercept", "content_length", "prior_engagement"], want):
        assert got[name] == pytest.approx(value, rel=1e-4)


def test_feature_that_separates_part_of_the_classes_is_an_error(spark):
    # Mixed labels where nothing came before, and only popular posts where something did.
    rows = [(i % 50, 0.0, i % 2) for i in range(200)] + [(i % 50, 1.0 + i % 3, 1) for i in range(60)]
    train = spark.createDataFrame(rows, "content_length int, prior_engagement double, is_popular int")
    with pytest.raises(model.NoFiniteOptimumError):
        model.fit_popularity_model(train)
