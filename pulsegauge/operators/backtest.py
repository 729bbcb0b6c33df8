"""Does the popularity model hold for posts it could not have seen?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegauge.operators.evaluation import confusion_matrix, with_rates
from pulsegauge.operators.model import (
    FEATURES,
    NoFiniteOptimumError,
    SingleClassError,
    coefficient_map,
    fit_popularity_model,
    probability_column,
)

TERMS = ("intercept", *FEATURES)
METRICS = ("tp", "fp", "fn", "tn", "accuracy", "precision", "recall")


def popularity_backtest(features: DataFrame) -> DataFrame:
    """For each month but the first, train on all earlier months and evaluate on that month's posts.

    ``features`` has ``month``, ``engagement`` and the model's features, and is
    read several times per month, so it should be a stored table.  A post is popular when its
    engagement is above the median of the training posts.  Months whose training
    posts allow no model keep their row, with null metrics.  The fits run one
    after the other, each distributed; all months are scored in one pass.
    """
    spark = features.sparkSession
    months = sorted(row["month"] for row in features.select("month").distinct().collect())
    models = []
    for month in months[1:]:
        train = features.where(F.col("month") < month)
        size, cutoff = train.agg(F.count(F.lit(1)), F.percentile("engagement", 0.5)).first()
        labelled = train.withColumn("is_popular", (F.col("engagement") > cutoff).cast("int"))
        try:
            fitted = coefficient_map(fit_popularity_model(labelled))
        except (SingleClassError, NoFiniteOptimumError):
            fitted = {}
        models.append((month, size, cutoff, bool(fitted), *(fitted.get(term) for term in TERMS)))
    columns = ", ".join(f"_{term} double" for term in TERMS)
    table = spark.createDataFrame(models, f"month string, n_train long, label_cutoff double, _fitted boolean, {columns}")

    # One row per month, so the models are broadcast.
    scored = features.join(F.broadcast(table), "month").select(
        "month",
        "n_train",
        "label_cutoff",
        "_fitted",
        (F.col("engagement") > F.col("label_cutoff")).cast("int").alias("is_popular"),
        (probability_column({term: F.col(f"_{term}") for term in TERMS}) > 0.5).cast("int").alias("prediction"),
    )
    counts = with_rates(confusion_matrix(scored, by=["month", "n_train", "label_cutoff", "_fitted"]))
    return counts.select(
        "month",
        "n_train",
        F.col("n").alias("n_test"),
        "label_cutoff",
        *(F.when(F.col("_fitted"), F.col(name)).alias(name) for name in METRICS),
    )
