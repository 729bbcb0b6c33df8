"""The popularity model: unpenalised binary logistic regression.

Fitting uses MLlib (distributed L-BFGS: each iteration aggregates gradients
from the executors, the training blocks are cached by MLlib).  Without a
penalty the optimum is unique when the classes overlap, so the solver is run to
a tight tolerance.  Scoring does not need the ``VectorUDT`` path: the fitted
coefficients become one column expression, evaluated in generated code with no
shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FEATURES = ("content_length", "prior_engagement")
# A finite optimum curves the mean loss by more than this in every direction.
LEAST_CURVATURE = 1e-6


class SingleClassError(ValueError):
    """Training data holds one class only, so no logistic model exists."""


class NoFiniteOptimumError(ValueError):
    """The classes are separable (or the solver diverged): coefficients are unbounded."""


def check_two_classes(train: DataFrame, label: str = "is_popular") -> tuple[int, int]:
    """Count positives and negatives in one aggregation; raise on a single class."""
    row = train.agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    ).first()
    pos, neg = int(row["pos"] or 0), int(row["neg"] or 0)
    if pos == 0 or neg == 0:
        raise SingleClassError(
            f"training data has {pos} popular and {neg} other rows; both classes are needed"
        )
    return pos, neg


def fit_popularity_model(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = "is_popular",
    reg_param: float = 0.0,
    max_iter: int = 1000,
    tol: float = 1e-10,
    separable_loss: float = 1e-6,
) -> PipelineModel:
    """Fit ``VectorAssembler -> LogisticRegression`` (intercept, no penalty by default).

    Without a penalty the optimum exists only when the classes overlap; a
    single-class training set, or one whose classes are separable (the mean
    log-loss falls below ``separable_loss``), raises instead of returning
    unbounded coefficients.
    """
    check_two_classes(train, label)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        family="binomial",
        regParam=reg_param,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
        maxIter=max_iter,
        tol=tol,
    )
    data = train.select(*features, F.col(label).cast("double").alias("label"))
    model = Pipeline(stages=[assembler, lr]).fit(data)
    coefficients = coefficient_map(model)
    values = list(coefficients.values())
    if any(v != v or abs(v) == float("inf") for v in values):
        raise NoFiniteOptimumError(f"fit produced non-finite coefficients: {coefficients}")
    if reg_param == 0.0:
        summary = _lr_stage(model).summary
        history = summary.objectiveHistory
        # Separable classes drive the log-loss towards 0 while the coefficients grow without bound.
        if history and history[-1] < separable_loss:
            raise NoFiniteOptimumError(
                f"training classes are separable (log-loss {history[-1]:.3g}); no finite optimum exists"
            )
        if summary.totalIterations >= max_iter:
            raise NoFiniteOptimumError(f"the fit did not converge within {max_iter} iterations")
        curvature = least_curvature(train, coefficients)
        if curvature < LEAST_CURVATURE:
            raise NoFiniteOptimumError(
                f"the loss is flat in one direction (curvature {curvature:.3g}): a feature separates part of the classes"
            )
    return model


def least_curvature(train: DataFrame, coefficients: dict[str, float]) -> float:
    """Smallest eigenvalue per row of the information matrix of the standardised features.

    Near 0 the loss does not change along some direction, so the solver stopped
    somewhere on the way to infinity.  Constant features are left out.
    """
    names = [name for name in coefficients if name != "intercept"]
    moments = train.agg(*(f(F.col(name).cast("double")) for name in names for f in (F.avg, F.stddev_pop))).first()
    scaled = [F.lit(1.0)]
    for i, name in enumerate(names):
        if moments[2 * i + 1]:
            scaled.append((F.col(name) - F.lit(moments[2 * i])) / F.lit(moments[2 * i + 1]))
    probability = probability_column(coefficients)
    weight = probability * (F.lit(1.0) - probability)
    size = len(scaled)
    cells = train.agg(*(F.avg(weight * a * b) for a in scaled for b in scaled)).first()
    return float(np.linalg.eigvalsh(np.array(cells, float).reshape(size, size))[0])


def _lr_stage(model: PipelineModel) -> LogisticRegressionModel:
    for stage in model.stages:
        if isinstance(stage, LogisticRegressionModel):
            return stage
    raise ValueError("pipeline has no logistic regression stage")


def model_features(model: PipelineModel) -> list[str]:
    """Names of the feature columns, in the order the model uses them."""
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            return list(stage.getInputCols())
    raise ValueError("pipeline has no vector assembler stage")


def coefficient_map(model: PipelineModel) -> dict[str, float]:
    """``{'intercept': b0, feature: b, ...}`` from a fitted pipeline."""
    lr = _lr_stage(model)
    out = {"intercept": float(lr.intercept)}
    for name, value in zip(model_features(model), lr.coefficients.toArray()):
        out[name] = float(value)
    return out


def coefficients_table(model: PipelineModel) -> DataFrame:
    """``term, coefficient`` rows: intercept first, then the features."""
    spark = SparkSession.getActiveSession()
    rows = list(coefficient_map(model).items())
    return spark.createDataFrame(rows, "term string, coefficient double")


def probability_column(coefficients: Mapping[str, float | Column]) -> Column:
    """``1 / (1 + exp(-(b0 + sum(b_i * x_i))))`` as a built-in expression; coefficients may be columns."""
    margin = F.lit(coefficients["intercept"])
    for name, value in coefficients.items():
        if name != "intercept":
            margin = margin + F.lit(value) * F.col(name).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def predict_popularity(model: PipelineModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``probability`` and ``prediction`` (1 when probability > threshold)."""
    prob = probability_column(coefficient_map(model))
    scored = df.withColumn("probability", prob)
    return scored.withColumn("prediction", (F.col("probability") > F.lit(threshold)).cast("int"))


def save_model(model: PipelineModel, path: str) -> str:
    """Save the pipeline (new folder; never overwrites)."""
    model.save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a pipeline saved by :func:`save_model`."""
    return PipelineModel.load(path)


def feature_effects(model: PipelineModel, train: DataFrame) -> DataFrame:
    """Per feature: coefficient, training stddev, effect and odds ratio per standard deviation."""
    coefficients = coefficient_map(model)
    names = model_features(model)
    sds = train.agg(*[F.stddev_samp(n).alias(n) for n in names])
    rows = F.array(
        *[
            F.struct(
                F.lit(n).alias("feature"),
                F.lit(coefficients[n]).alias("coefficient"),
                F.col(n).alias("stddev"),
            )
            for n in names
        ]
    )
    per = sds.select(F.inline(rows))
    effect = F.col("coefficient") * F.col("stddev")
    return per.withColumn("effect_per_sd", effect).withColumn("odds_ratio_per_sd", F.exp(effect))


def top_predicted_posts(scored: DataFrame, k: int = 10, extra: Sequence[str] = FEATURES) -> DataFrame:
    """The ``k`` highest probabilities (ties by smaller post_id) with rank 1..k."""
    order = [F.desc("probability"), F.asc("post_id")]
    top = scored.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "post_id",
        "probability",
        *extra,
    )

