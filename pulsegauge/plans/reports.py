"""End-to-end reports that write their tables: engagement profile and popularity model."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegauge.operators import engagement as eng_ops
from pulsegauge.operators import backtest, evaluation, features, inference, model, outliers, resampling, segments, stats, summaries
from pulsegauge.session import new_run_dir, shared_dir
from pulsegauge.sources import read_tables

MODEL_LOG_SCHEMA = "saved long, path string"
PROFILE_STATS = [
    "n_posts", "mean", "median", "mode", "q1", "q3", "iqr", "stddev", "min_value", "max_value",
    "value_range", "skewness", "lower_fence", "upper_fence",
]


def engagement_profile_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile likes and comments per post end to end.

    Writes ``engagement`` (per post), ``iqr_outliers`` (metric, post, side) and
    ``at_least_4`` (posts with 4 or more likes), then returns one row per metric
    with counts, centre, spread, shape, fences and outlier counts.  The
    engagement table is read back from storage, so the profile, the outliers
    and the cutoff list all start from the written table.
    """
    out = out_dir or new_run_dir(spark, "engagement_profile_report")
    t = read_tables(spark, data_dir)
    eng_path = os.path.join(out, "engagement")
    eng_ops.post_engagement(t.posts, t.interactions).write.parquet(eng_path)
    eng = spark.read.parquet(eng_path)

    outlier_rows = outliers.iqr_outliers(eng)
    outlier_rows.write.parquet(os.path.join(out, "iqr_outliers"))
    outliers.threshold_outliers(eng, "likes", 4).write.parquet(os.path.join(out, "at_least_4"))

    prof = stats.profile(eng, PROFILE_STATS + ["at_least_4"])
    written = spark.read.parquet(os.path.join(out, "iqr_outliers"))
    counts = written.groupBy("metric").agg(F.count(F.lit(1)).alias("iqr_outliers"))
    return (
        prof.join(F.broadcast(counts), "metric", "left")
        .withColumn("iqr_outliers", F.coalesce(F.col("iqr_outliers"), F.lit(0)).cast("long"))
        .select("metric", *PROFILE_STATS, "iqr_outliers", "at_least_4")
    )


def stored_engagement_sketches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quantiles of engagement over rolling periods of 28 days, answered from stored daily summaries.

    Writes one summary per day of publication under ``daily``; a new day adds a
    folder and leaves the others as they are.
    """
    t = read_tables(spark, data_dir)
    eng = eng_ops.post_engagement(t.posts, t.interactions, ["created_at"])
    path = os.path.join(out_dir or new_run_dir(spark, "engagement_sketches"), "daily")
    summaries.daily_summaries(eng).write.partitionBy("day").parquet(path)
    stored = spark.read.schema("n_posts long, sketch binary, day date").parquet(path)
    return summaries.rolling_quantiles(stored).select("day", "n_posts", "p50", "p90", "p99")


# ---------------------------------------------------------------- popularity model


def _write_features(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write the feature table (with cutoff and created_at) and read it back.

    Labelling, fitting and scoring all reuse the written table, which cuts the
    lineage of the joins and windows that built it.
    """
    t = read_tables(spark, data_dir)
    path = os.path.join(out, "features")
    table = features.feature_table(t.posts, t.interactions, with_cutoff=True)
    # Partitioned by split, so fitting reads only the training files and scoring only the test files.
    table.write.partitionBy("split").parquet(path)
    return spark.read.parquet(path).select(*table.columns)


class TrainedModel:
    """A fitted popularity model together with the written feature table it came from."""

    def __init__(self, feats: DataFrame, fitted: PipelineModel, out: str, model_path: str):
        self.features = feats
        self.model = fitted
        self.out = out
        self.model_path = model_path

    @property
    def train(self) -> DataFrame:
        return self.features.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.features.where(F.col("split") == "test")

    def test_predictions(self) -> DataFrame:
        return model.predict_popularity(self.model, self.test)


def train_popularity_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> TrainedModel:
    """Write features, fit on the training split (error on one class) and save the model."""
    out = out_dir or new_run_dir(spark, "popularity_model")
    feats = _write_features(spark, data_dir, out)
    fitted = model.fit_popularity_model(feats.where(F.col("split") == "train"))
    path = model.save_model(fitted, os.path.join(out, "model"))
    return TrainedModel(feats, fitted, out, path)


def fit_popularity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients (intercept, content_length, prior_engagement) of the fitted model."""
    return model.coefficients_table(train_popularity_model(spark, data_dir).model)


def predict_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and predicted class for each held-out post, next to its label."""
    trained = train_popularity_model(spark, data_dir)
    return trained.test_predictions().select("post_id", "is_popular", "probability", "prediction")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positives and negatives on held-out posts."""
    return evaluation.confusion_matrix(train_popularity_model(spark, data_dir).test_predictions())


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-out posts predicted correctly."""
    return evaluation.model_accuracy(train_popularity_model(spark, data_dir).test_predictions())


def model_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-out posts predicted popular that are popular."""
    return evaluation.model_precision(train_popularity_model(spark, data_dir).test_predictions())


def model_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of popular held-out posts the model finds."""
    return evaluation.model_recall(train_popularity_model(spark, data_dir).test_predictions())


def missed_popular_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out popular posts predicted not popular, with their features."""
    pred = train_popularity_model(spark, data_dir).test_predictions()
    return evaluation.missed_popular_posts(pred).select(
        "post_id", "probability", "content_length", "prior_engagement", "engagement"
    )


def feature_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient, training stddev and odds ratio per standard deviation of each feature."""
    trained = train_popularity_model(spark, data_dir)
    return model.feature_effects(trained.model, trained.train)


def model_metrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision and recall on held-out posts per month."""
    pred = segments.with_month(train_popularity_model(spark, data_dir).test_predictions())
    counts = evaluation.with_rates(evaluation.confusion_matrix(pred, by=["month"]))
    return counts.select("month", "n", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall")


def author_country_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision and recall per author country: where are popular posts overlooked?"""
    t = read_tables(spark, data_dir)
    authors = eng_ops.distinct_posts(t.posts, ["user_id"])
    pred = train_popularity_model(spark, data_dir).test_predictions().join(authors, "post_id")
    placed = segments.with_author_country(pred, t.accounts, segments.hot_authors(t.posts))
    counts = evaluation.with_rates(evaluation.confusion_matrix(placed, by=["country"]))
    return counts.select("country", "n", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall")


def popularity_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted probability against the observed popular share, per tenth of the held-out posts."""
    trained = train_popularity_model(spark, data_dir)
    pred = trained.test_predictions().select("post_id", "probability", "is_popular")
    path = os.path.join(trained.out, "ranked_predictions")
    return evaluation.calibration(evaluation.ranked(spark, pred, ["probability", "post_id"], path))


def calibrated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of all posts, corrected so that they match observed shares; writes the table."""
    trained = train_popularity_model(spark, data_dir)
    scored = model.predict_popularity(trained.model, trained.features).select("post_id", "split", "is_popular", "probability")
    path = os.path.join(trained.out, "calibrated_predictions")
    evaluation.calibrated(scored).write.parquet(path)
    return spark.read.parquet(path)


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sure the medians, the correlation and the model's rates are: 95 % intervals over resampled posts.

    One row per statistic.  The model is not fitted again; its rates are resampled over the held-out posts.
    """
    trained = train_popularity_model(spark, data_dir)
    t = read_tables(spark, data_dir)
    path = os.path.join(trained.out, "engagement")
    eng_ops.post_engagement(t.posts, t.interactions).write.parquet(path)
    eng = spark.read.parquet(path)
    medians = {row["metric"]: row["median"] for row in stats.metric_median(eng).collect()}
    related = inference.correlation(eng).first()
    tested = evaluation.with_rates(evaluation.confusion_matrix(trained.test_predictions())).first()
    intervals = {f"median_{name}": bounds for name, bounds in resampling.median_intervals(eng).items()}
    intervals["pearson_r"] = resampling.correlation_interval(eng) if related["r"] is not None else (None, None)
    intervals |= resampling.rate_intervals(*(tested[cell] for cell in ("tp", "fp", "fn", "tn")))
    estimates = {f"median_{name}": median for name, median in medians.items()} | {"pearson_r": related["r"]}
    rows = []
    for name, (lower, upper) in intervals.items():
        n, estimate = (related["n"], estimates[name]) if name in estimates else (tested["n"], tested[name])
        rows.append((name, n, estimate, *((lower, upper) if estimate is not None else (None, None))))
    return spark.createDataFrame(rows, "statistic string, n long, estimate double, lower double, upper double")


def popularity_cutoff_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every probability cutoff, to choose how many popular posts to overlook."""
    return evaluation.cutoff_tradeoff(train_popularity_model(spark, data_dir).test_predictions())


def popularity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month, metrics of a model that was trained on all earlier months."""
    feats = _write_features(spark, data_dir, new_run_dir(spark, "popularity_backtest"))
    return backtest.popularity_backtest(segments.with_month(feats))


def early_signal_model_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Does the first hour of reactions help the model to overlook fewer popular posts?

    Fits the popularity model twice on the same training posts, without and with the
    reactions stored within an hour of the post, and evaluates both on the held-out
    posts.  A model without a unique finite optimum has no figures.
    """
    out = out_dir or new_run_dir(spark, "early_signal_model_report")
    t = read_tables(spark, data_dir)
    early = eng_ops.known_early(t.posts, t.interactions).withColumnRenamed("known_early", "first_hour")
    path = os.path.join(out, "early_features")
    joined = _write_features(spark, data_dir, out).join(early, "post_id", "left")
    joined.withColumn("first_hour", F.coalesce("first_hour", F.lit(0))).write.partitionBy("split").parquet(path)
    feats = spark.read.parquet(path)
    train, test = feats.where(F.col("split") == "train"), feats.where(F.col("split") == "test")
    sizes = (train.count(), test.count())
    figures = ("tp", "fp", "fn", "tn", "accuracy", "precision", "recall")
    rows = []
    for name, chosen in (("base", model.FEATURES), ("early", (*model.FEATURES, "first_hour"))):
        try:
            fitted = model.fit_popularity_model(train, chosen)
        except (model.SingleClassError, model.NoFiniteOptimumError):
            rows.append((name, *sizes, *[None] * len(figures)))
            continue
        tested = evaluation.with_rates(evaluation.confusion_matrix(model.predict_popularity(fitted, test))).first()
        rows.append((name, *sizes, *(tested[figure] for figure in figures)))
    kinds = "tp long, fp long, fn long, tn long, accuracy double, precision double, recall double"
    return spark.createDataFrame(rows, f"model string, n_train long, n_test long, {kinds}")


def top_predicted_posts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k posts rated most likely to be popular, with their features."""
    trained = train_popularity_model(spark, data_dir)
    scored = model.predict_popularity(trained.model, trained.features)
    return model.top_predicted_posts(scored, k)


def popularity_model_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Features, split, label, fit, save, score the test split, write predictions, evaluate.

    Returns one row: split sizes, label cutoff, coefficients, confusion counts
    and accuracy, precision and recall on the test split.
    """
    return run_popularity_model_report(spark, data_dir, out_dir)[0]


def run_popularity_model_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> tuple[DataFrame, TrainedModel]:
    """:func:`popularity_model_report` plus the trained model (with its saved path)."""
    trained = train_popularity_model(spark, data_dir, out_dir)
    log_model(spark, data_dir, trained.model_path)
    pred_path = os.path.join(trained.out, "test_predictions")
    trained.test_predictions().select("post_id", "is_popular", "probability", "prediction").write.parquet(
        pred_path
    )
    pred = spark.read.parquet(pred_path)
    coef = model.coefficient_map(trained.model)
    feats = trained.features
    n_train = feats.where(F.col("split") == "train").agg(F.count(F.lit(1))).scalar()
    n_test = feats.where(F.col("split") == "test").agg(F.count(F.lit(1))).scalar()
    cutoff = feats.agg(F.max("cutoff")).scalar()
    metrics = evaluation.with_rates(evaluation.confusion_matrix(pred))
    report = metrics.select(
        n_train.alias("n_train"),
        n_test.alias("n_test"),
        cutoff.alias("label_cutoff"),
        F.lit(coef["intercept"]).alias("intercept"),
        F.lit(coef["content_length"]).alias("coef_content_length"),
        F.lit(coef["prior_engagement"]).alias("coef_prior_engagement"),
        "tp",
        "fp",
        "fn",
        "tn",
        "accuracy",
        "precision",
        "recall",
    )
    return report, trained


def score_posts(spark: SparkSession, data_dir: str, model_path: str, out_dir: str | None = None) -> DataFrame:
    """Load a saved model and score every post (both splits, labelled or new).

    Features are computed as for training; the model is not refitted.  Writes
    the predictions table and returns it read back.
    """
    fitted = model.load_model(model_path)
    t = read_tables(spark, data_dir)
    length = features.content_length(t.posts)
    prior = features.prior_engagement(t.posts, t.interactions).select("post_id", "prior_engagement")
    rows = length.join(prior, "post_id", "left").select(
        "post_id",
        "content_length",
        F.coalesce(F.col("prior_engagement"), F.lit(0.0)).alias("prior_engagement"),
    )
    out = out_dir or new_run_dir(spark, "score_posts")
    path = os.path.join(out, "predictions")
    model.predict_popularity(fitted, rows).select("post_id", "probability", "prediction").write.parquet(path)
    return spark.read.parquet(path)


def _model_log(spark: SparkSession, data_dir: str) -> str:
    key = uuid.uuid5(uuid.NAMESPACE_URL, os.path.abspath(data_dir)).hex[:16]
    return os.path.join(shared_dir(spark), "pulsegauge", "saved_models", key)


def log_model(spark: SparkSession, data_dir: str, model_path: str) -> None:
    """Remember the model that was trained on ``data_dir``, for later scoring."""
    record = spark.createDataFrame([(time.time_ns(), model_path)], MODEL_LOG_SCHEMA)
    record.coalesce(1).write.mode("append").json(_model_log(spark, data_dir))


def saved_model(spark: SparkSession, data_dir: str) -> str | None:
    """Path of the newest model trained on ``data_dir``; None when there is none."""
    log = _model_log(spark, data_dir)
    # Appending no rows creates the log folder on first use, on any file system.
    spark.createDataFrame([], MODEL_LOG_SCHEMA).write.mode("append").json(log)
    newest = spark.read.schema(MODEL_LOG_SCHEMA).json(log).orderBy(F.desc("saved")).first()
    return newest["path"] if newest else None


def score_posts_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every post with the model saved by the popularity report.

    The session setting ``pulsegauge.model.path`` can name another model.  Only
    when there is none at all, the report is run first to train and save one.
    """
    path = spark.conf.get("pulsegauge.model.path", None) or saved_model(spark, data_dir)
    if not path:
        path = run_popularity_model_report(spark, data_dir)[1].model_path
    return score_posts(spark, data_dir, path)
