"""Rank correlation: do two counts rise together, whatever the shape of their relationship?

Everything is computed from the number of posts at each pair of values, so a post
is never compared with another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegauge.functions.tdist import student_t_two_sided_p

WIDE = "decimal(38,0)"  # products of counts outgrow 64 bits


def _ranked_values(pairs: DataFrame, value: str) -> DataFrame:
    """Per value its place among the different ones, from 0 on, its mean rank and how many posts hold it."""
    order = Window.orderBy(value)
    counted = pairs.groupBy(value).agg(F.sum("posts").alias("holders"))
    return counted.select(
        value,
        (F.row_number().over(order) - 1).alias(f"{value}_place"),
        (F.sum("holders").over(order) - (F.col("holders") - 1) / 2).alias(f"{value}_rank"),
        F.col("holders").alias(f"{value}_holders"),
    )


def _pairs_of(count: Column) -> Column:
    """How many pairs that many posts form."""
    return (count.cast("decimal(19,0)") * (count - 1).cast("decimal(19,0)") / 2).cast(WIDE)


def _tidied(r: Column) -> Column:
    """Rounding can leave a perfect correlation a hair away from 1 or -1."""
    return F.when(F.abs(r) >= 1 - 1e-12, F.signum(r)).otherwise(r)


def _discordant(placed: DataFrame) -> DataFrame:
    """Number of pairs of posts that x and y order oppositely, as one row.

    Two different places of y first differ in one binary digit.  So for every digit,
    posts that agree in all higher ones are added up in the order of x: each post with a 0
    is discordant with all posts before it that have a 1.
    """
    digits = placed.agg(F.greatest(F.length(F.bin(F.max("y_place"))), F.lit(1))).scalar()
    digit = F.explode(F.sequence(F.lit(0), F.coalesce(digits, F.lit(1)) - 1)).alias("digit")
    one = F.expr("shiftright(y_place, digit) & 1")
    split = placed.select("x_place", "y_place", "posts", digit).select(
        "digit",
        F.expr("shiftright(y_place, digit + 1)").alias("higher"),
        "x_place",
        (one * F.col("posts")).alias("ones"),
        ((1 - one) * F.col("posts")).alias("zeros"),
    )
    # One row per value of x is left of every group before it is sorted.
    by_x = split.groupBy("digit", "higher", "x_place").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
    before = Window.partitionBy("digit", "higher").orderBy("x_place").rowsBetween(Window.unboundedPreceding, -1)
    found = by_x.select((F.sum("ones").over(before).cast("decimal(19,0)") * F.col("zeros").cast("decimal(19,0)")).alias("found"))
    return found.agg(F.coalesce(F.sum("found"), F.lit(0)).cast(WIDE).alias("discordant"))


def rank_correlation(df: DataFrame, x: str = "likes", y: str = "comments") -> DataFrame:
    """One row with Spearman's and Kendall's (tau-b) correlation and the pairs of rows behind them.

    ``concordant`` and ``discordant`` pairs are ordered alike and oppositely;
    ``tied_<x>`` and ``tied_<y>`` are equal in that column only.  ``p_value`` is
    that of a t-test of ``spearman``.  Rows where either value is null are skipped.
    Correlations are null for fewer than two rows or a constant column.
    """
    pairs = (
        df.select(F.col(x).alias("x"), F.col(y).alias("y")).dropna().groupBy("x", "y").agg(F.count(F.lit(1)).alias("posts"))
    )
    ranked_x, ranked_y = _ranked_values(pairs, "x"), _ranked_values(pairs, "y")
    placed = pairs.join(ranked_x, "x").join(ranked_y, "y")

    sums = lambda table, name: table.agg(F.coalesce(F.sum(_pairs_of(F.col(name))), F.lit(0)).cast(WIDE)).scalar()
    n = F.coalesce(F.col("n"), F.lit(0))
    middle = (pairs.agg(F.sum("posts")).scalar() + 1) / 2
    dx, dy, posts = F.col("x_rank") - middle, F.col("y_rank") - middle, F.col("posts")
    moments = placed.agg(
        F.sum("posts").alias("n"),
        F.sum(posts * dx * dy).alias("xy"),
        F.sum(posts * dx * dx).alias("xx"),
        F.sum(posts * dy * dy).alias("yy"),
        F.coalesce(F.sum(_pairs_of(posts)), F.lit(0)).cast(WIDE).alias("equal"),
    )
    counted = moments.select(
        n.alias("n"),
        F.try_divide(F.col("xy"), F.sqrt("xx") * F.sqrt("yy")).alias("r"),
        _discordant(placed).scalar().alias("discordant"),
        (sums(ranked_x, "x_holders") - F.col("equal")).alias("tied_x"),
        (sums(ranked_y, "y_holders") - F.col("equal")).alias("tied_y"),
        "equal",
        _pairs_of(n).alias("all_pairs"),
    ).withColumn("concordant", F.col("all_pairs") - F.col("equal") - F.col("tied_x") - F.col("tied_y") - F.col("discordant"))

    untied = (F.col("concordant") + F.col("discordant")).cast("double")
    kendall = F.try_divide(
        (F.col("concordant") - F.col("discordant")).cast("double"), F.sqrt(untied + F.col("tied_x")) * F.sqrt(untied + F.col("tied_y"))
    )
    t = F.when(F.abs("spearman") < 1, F.col("spearman") * F.sqrt((F.col("n") - 2) / (1 - F.col("spearman") * F.col("spearman"))))
    p_value = F.when(F.col("n") < 3, None).when(F.abs("spearman") == 1, 0.0).when(
        F.col("t").isNotNull(), student_t_two_sided_p(F.col("t"), (F.col("n") - 2).cast("double"))
    )
    tested = counted.withColumn("spearman", _tidied(F.col("r"))).withColumn("kendall", _tidied(kendall)).withColumn("t", F.when(F.col("n") >= 3, t))
    return tested.select(
        "n",
        "spearman",
        p_value.alias("p_value"),
        *(F.col(name).cast("long").alias(name) for name in ("concordant", "discordant")),
        F.col("tied_x").cast("long").alias(f"tied_{x}"),
        F.col("tied_y").cast("long").alias(f"tied_{y}"),
        "kendall",
    )
