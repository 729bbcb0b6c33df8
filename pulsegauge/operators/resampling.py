"""Intervals for statistics of posts: how far would they move if other posts had been drawn?

Each interval covers the middle 95 % of the values that a statistic takes over
resamples: as many posts as there are, drawn from them with replacement.  No
resample is ever built from rows.  What a statistic needs is first counted over
all posts, and resamples are drawn from the counts:

* rates of a classifier depend on four numbers, which a resample draws at once;
* a median is the middle one of sorted uniform positions, looked up in the counts of values;
* a correlation needs the counts of all pairs of values.  They are divided into
  groups; every task first works out how many posts each group gets in each
  resample, and then draws the pairs of its own group.

Random numbers depend on the counts only, not on how rows are stored.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegauge.operators.stats import METRICS, value_distribution

# Ship this module's code with the grouped function so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEVEL = 0.95
# Resamples; the ends of an interval are then off by a quarter of a percentage point at most times.
RESAMPLES = 4_000
SEED = 17
# Pairs of values that one task draws, and numbers it holds at once.
PAIRS_PER_TASK = 50_000
NUMBERS = 1 << 21
SUMS = ["x", "y", "xx", "yy", "xy"]
EDGES = ["min_x", "max_x", "min_y", "max_y"]


def interval(values: Iterable[float], level: float = LEVEL) -> tuple[float | None, float | None]:
    """The values between which ``level`` of all values lie; undefined ones are left out."""
    known = np.sort([v for v in values if v is not None and not math.isnan(v)])
    if not len(known):
        return None, None
    outside = max(1, math.ceil(len(known) * (1 - level) / 2))
    return float(known[outside - 1]), float(known[-outside])


def rate_intervals(tp: int, fp: int, fn: int, tn: int, level: float = LEVEL) -> dict[str, tuple[float | None, float | None]]:
    """Intervals for ``accuracy``, ``precision`` and ``recall`` of predictions with these counts."""
    cells = np.array([tp, fp, fn, tn], np.float64)
    if not cells.sum():
        return dict.fromkeys(("accuracy", "precision", "recall"), (None, None))
    drawn = np.random.default_rng(SEED).multinomial(int(cells.sum()), cells / cells.sum(), 10 * RESAMPLES)
    hit, false, missed, passed = drawn.T
    with np.errstate(invalid="ignore"):
        rates = {"accuracy": (hit + passed) / drawn.sum(1), "precision": hit / (hit + false), "recall": hit / (hit + missed)}
    return {name: interval(values, level) for name, values in rates.items()}


def median_ranks(n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each resample of ``n`` rows, which two of the original rows, in order, stand in its middle."""
    rng = np.random.default_rng(SEED)
    lower = (n + 1) // 2
    first = rng.beta(lower, n + 1 - lower, 5 * RESAMPLES)
    second = first if n % 2 else first + (1 - first) * rng.beta(1, n - lower, len(first))
    return tuple(np.clip(np.ceil(n * place), 1, n).astype(np.int64) for place in (first, second))


def median_intervals(df: DataFrame, cols: Sequence[str] = METRICS, level: float = LEVEL) -> dict[str, tuple[float | None, float | None]]:
    """Intervals for the medians of count columns; rows where a column is null do not count for it."""
    counted = value_distribution(df, cols).where("value is not null")
    upto = F.sum("posts").over(Window.partitionBy("metric").orderBy("value"))
    total = F.sum("posts").over(Window.partitionBy("metric"))
    # A resample's median hardly strays from the middle: 2.5 roots of n are ten standard deviations of its rank.
    near = F.abs(F.col("upto") - F.col("n") / 2) - F.col("posts") <= 5 * F.sqrt("n") + 2
    rows = counted.select("metric", "value", "posts", upto.alias("upto"), total.alias("n")).where(near).collect()
    found: dict[str, tuple[float | None, float | None]] = {}
    for name in cols:
        here = sorted((r["upto"], r["value"], r["n"]) for r in rows if r["metric"] == name)
        if not here:
            found[name] = (None, None)
            continue
        ends, values = np.array([r[0] for r in here]), np.array([r[1] for r in here], np.float64)
        low, high = (values[np.minimum(np.searchsorted(ends, ranks), len(ends) - 1)] for ranks in median_ranks(here[0][2]))
        found[name] = interval((low + high) / 2, level)
    return found


def _resampled_sums(totals: list[int], middle: tuple[float, float]):
    """A grouped function that draws the pairs of one group for all resamples and adds them up."""

    def draw(pairs: pd.DataFrame) -> pd.DataFrame:
        number = int(pairs["part"].iloc[0])
        pairs = pairs.sort_values(["x", "y"])
        shares = np.array(totals, np.float64) / sum(totals)
        sizes = np.random.default_rng(SEED).multinomial(sum(totals), shares, RESAMPLES)[:, number]
        rng = np.random.default_rng([SEED, number])
        counts = pairs["posts"].to_numpy(np.float64)
        x, y = (pairs[name].to_numpy(np.float64) for name in ("x", "y"))
        dx, dy = x - middle[0], y - middle[1]
        products = np.stack([dx, dy, dx * dx, dy * dy, dx * dy], 1)
        sums, edges = [], []
        step = max(1, NUMBERS // len(pairs))
        for start in range(0, RESAMPLES, step):
            drawn = rng.multinomial(sizes[start : start + step], counts / counts.sum())
            sums.append(drawn @ products)
            edges.append([_ends(values[row > 0]) for row in drawn for values in (x, y)])
        table = pd.DataFrame(np.concatenate(sums), columns=SUMS)
        table[EDGES] = np.concatenate(edges).reshape(RESAMPLES, 4)
        return table.assign(resample=np.arange(RESAMPLES), part=number)

    return draw


def _ends(values: np.ndarray) -> tuple[float, float]:
    return (values.min(), values.max()) if len(values) else (math.inf, -math.inf)


def correlation_interval(df: DataFrame, x: str = "likes", y: str = "comments", level: float = LEVEL) -> tuple[float | None, float | None]:
    """Interval for the Pearson correlation of two count columns; rows with a null do not count.

    Resamples in which a column is constant have no correlation and are left out.
    """
    pairs = df.select(F.col(x).alias("x"), F.col(y).alias("y")).dropna().groupBy("x", "y").agg(F.count(F.lit(1)).alias("posts"))
    size, posts, *middle = pairs.agg(
        F.count(F.lit(1)), F.sum("posts"), *(F.sum(F.col(c).cast("double") * F.col("posts")) / F.sum("posts") for c in ("x", "y"))
    ).first()
    if not size:
        return None, None
    groups = math.ceil(size / PAIRS_PER_TASK)
    parted = pairs.withColumn("part", F.pmod(F.xxhash64("x", "y"), F.lit(groups)).cast("int"))
    totals = [0] * groups
    for part, count in parted.groupBy("part").agg(F.sum("posts")).collect():
        totals[part] = count
    # Means are rounded, so that the order in which Spark adds them up leaves no trace.
    middle = tuple(float(round(value)) for value in middle)
    schema = ", ".join(f"{name} double" for name in SUMS + EDGES) + ", resample int, part int"
    drawn = parted.groupBy("part").applyInPandas(_resampled_sums(totals, middle), schema)
    by_part = drawn.groupBy("resample").agg(
        F.array_sort(F.collect_list(F.struct("part", *SUMS))).alias("parts"),
        (F.min("min_x") == F.max("max_x")).alias("constant_x"),
        (F.min("min_y") == F.max("max_y")).alias("constant_y"),
    )
    total = {name: F.aggregate("parts", F.lit(0.0), _adding(name)) for name in SUMS}
    values = [
        _correlation(posts, *row[2:])
        for row in by_part.select("constant_x", "constant_y", *(column.alias(name) for name, column in total.items())).collect()
        if not (row[0] or row[1])
    ]
    return interval(values, level)


def _adding(name: str) -> Callable[[Column, Column], Column]:
    return lambda whole, part: whole + part[name]


def _correlation(n: int, x: float, y: float, xx: float, yy: float, xy: float) -> float:
    r = (xy - x * y / n) / math.sqrt((xx - x * x / n) * (yy - y * y / n))
    return max(-1.0, min(1.0, r))
