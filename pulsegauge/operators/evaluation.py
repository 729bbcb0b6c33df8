"""Evaluation of predictions against labels: confusion counts and rates.

All four cells come from one aggregation with ``count_if``; rates use
``try_divide`` so an empty denominator gives null rather than an error or 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def confusion_matrix(pred: DataFrame, by: Sequence[str] = (), label: str = "is_popular") -> DataFrame:
    """``tp, fp, fn, tn, n`` per group."""
    y, p = F.col(label), F.col("prediction")
    return pred.groupBy(*by).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count(F.lit(1)).alias("n"),
    )


def _rate(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision and recall (popular class) to confusion counts."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return (
        counts.withColumn("accuracy", _rate(tp + tn, tp + fp + fn + tn))
        .withColumn("precision", _rate(tp, tp + fp))
        .withColumn("recall", _rate(tp, tp + fn))
    )


def model_accuracy(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return with_rates(confusion_matrix(pred, by)).select(*by, "accuracy", "n")


def model_precision(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return with_rates(confusion_matrix(pred, by)).select(
        *by, "precision", (F.col("tp") + F.col("fp")).alias("predicted_popular")
    )


def model_recall(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return with_rates(confusion_matrix(pred, by)).select(
        *by, "recall", (F.col("tp") + F.col("fn")).alias("actual_popular")
    )


def missed_popular_posts(pred: DataFrame) -> DataFrame:
    """Popular posts predicted not popular."""
    return pred.where((F.col("is_popular") == 1) & (F.col("prediction") == 0))


def cutoff_tradeoff(pred: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall with each whole percentage from 1 to 99 as the cutoff.

    Posts are first counted by how many cutoffs their probability is above, so
    only 100 rows are left to add up.
    """
    passed = F.greatest(F.lit(0), F.least(F.lit(99), F.ceil(F.col("probability") * 100) - 1))
    popular = (F.col("is_popular") == 1).cast("int")
    every = pred.sparkSession.range(100).select("id", F.lit(0), F.lit(0))
    counted = pred.select(passed.alias("cutoff"), popular.alias("popular"), (1 - popular).alias("other")).union(every)
    counts = counted.groupBy("cutoff").agg(F.sum("popular").alias("popular"), F.sum("other").alias("other"))
    above = Window.orderBy("cutoff").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    below = Window.orderBy("cutoff").rowsBetween(Window.unboundedPreceding, -1)
    cells = counts.select(
        F.col("cutoff").cast("int").alias("cutoff_percent"),
        F.sum("popular").over(above).alias("tp"),
        F.sum("other").over(above).alias("fp"),
        F.sum("popular").over(below).alias("fn"),
        F.sum("other").over(below).alias("tn"),
    )
    return with_rates(cells.where(F.col("cutoff_percent") > 0)).drop("accuracy")


def ranked(spark: SparkSession, df: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """Add ``rank``, from 1 on, by the ``order`` columns, without bringing all rows to one task.

    Rows are divided into ranges, written to ``path``, and numbered range by range;
    only the sizes of the ranges meet in one place.
    """
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return rows.withColumn("_inside", inside).join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_before") + F.col("_inside")).alias("rank")
    )


def calibration(ranked_predictions: DataFrame) -> DataFrame:
    """Mean probability and observed popular share per tenth of the predictions, least likely first."""
    total = ranked_predictions.agg(F.count(F.lit(1))).scalar()
    decile = (F.floor((F.col("rank") - 1) * 10 / total) + 1).cast("int")
    return ranked_predictions.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("probability").alias("mean_probability"),
        F.count_if(F.col("is_popular") == 1).alias("popular"),
    ).withColumn("popular_share", F.col("popular") / F.col("posts"))


def calibrated(pred: DataFrame) -> DataFrame:
    """Add ``calibrated_probability``: the popular share that posts with such a probability really have.

    Fitted to training posts, it never falls as ``probability`` rises and has the least squared
    error of all such functions (isotonic regression).  Neighbouring posts that
    break the order are pooled within each task first.  Between two training
    posts the value is interpolated.
    """
    rows = pred.withColumn("_label", F.col("is_popular").cast("double"))
    fitted = IsotonicRegression(
        featuresCol="probability", labelCol="_label", predictionCol="calibrated_probability"
    ).fit(rows.where(F.col("split") == "train"))
    return fitted.transform(rows).drop("_label")
