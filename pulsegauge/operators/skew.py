"""Joins of a skewed table to a table with one row per key, with hot keys split.

A single post can draw a large share of all reactions, so a shuffle join of
reactions to posts on ``post_id`` would send all of that post's rows to one
task.  The hot keys are found first: keys with at least ``min_rows`` rows, of
which there are at most ``rows / min_rows`` - a proven bound, so the key list
is broadcast.  Each hot key gets ``ceil(key_rows / rows_per_salt)`` salts; its
rows get a salt from a hash of a row column, and the one matching row of the
other side is repeated once per salt.  The join on ``(key, salt)`` then gives
every task about ``rows_per_salt`` rows of a hot key, however large it is,
while the repeated rows total at most ``rows / rows_per_salt``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with at least this many rows are split; their number is at most rows / HOT_ROWS.
HOT_ROWS = 1_000_000
# Rows of a hot key that one task receives after the split.
ROWS_PER_SALT = 250_000
# Groups that rows with a null key are divided into.
NULL_SALTS = 1 << 20


def hot_keys(
    df: DataFrame, key: str, min_rows: int = HOT_ROWS, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Keys of ``df`` with at least ``min_rows`` rows and their salt counts (``_salts``)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= F.lit(min_rows))
        .select(key, F.ceil(F.col("_rows") / F.lit(rows_per_salt)).cast("int").alias("_salts"))
    )


def split_hot_join(
    rows: DataFrame,
    unique_side: DataFrame,
    key: str,
    how: str,
    salt_source: str,
    hot: DataFrame,
) -> DataFrame:
    """``rows.join(unique_side, key, how)`` with each key in ``hot`` spread over its ``_salts`` tasks.

    ``unique_side`` must hold at most one row per key; ``how`` is 'inner',
    'left' or 'left_semi' (the skewed side is the left one).  ``hot`` comes from
    :func:`hot_keys` and is broadcast.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError(f"unsupported join type {how!r}")
    marks = F.broadcast(hot)
    salted_rows = (
        rows.join(marks, key, "left")
        .withColumn(
            "_salt",
            F.when(
                F.col("_salts").isNotNull(), F.pmod(F.xxhash64(F.col(salt_source)), F.col("_salts")).cast("int")
            )
            # Null keys match nothing, so any salt spreads them and the other side needs no copies.
            .when(F.col(key).isNull(), F.pmod(F.xxhash64(F.col(salt_source)), F.lit(NULL_SALTS)).cast("int"))
            .otherwise(F.lit(0)),
        )
        .drop("_salts")
    )
    spread = F.when(
        F.col("_salts").isNotNull(), F.sequence(F.lit(0), F.col("_salts") - F.lit(1))
    ).otherwise(F.array(F.lit(0)))
    salted_side = (
        unique_side.join(marks, key, "left")
        .withColumn("_salt", F.explode(spread))
        .drop("_salts")
    )
    return salted_rows.join(salted_side, [key, "_salt"], how).drop("_salt")
