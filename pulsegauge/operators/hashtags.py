"""Hashtags of posts, and how posts that carry them do."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Ship this module's code with its function so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A letter, decimal digit or underscore, then more of these or combining marks.
HASHTAG = r"#([\p{L}\p{Nd}_][\p{L}\p{Nd}_\p{M}]*)"


@F.pandas_udf(ArrayType(StringType()))
def _composed(tags: pd.Series) -> pd.Series:
    return tags.map(lambda row: None if row is None else [unicodedata.normalize("NFC", tag) for tag in row])


def hashtags(content: Column) -> Column:
    """The different hashtags of a text, without ``#``, in lower case and composed form; none for null.

    Only texts with hashtags beyond ASCII go through Python, as Spark has no
    function that composes accented letters.
    """
    found = F.transform(F.regexp_extract_all(content, F.lit(HASHTAG), F.lit(1)), F.lower)
    beyond_ascii = F.when(F.exists(found, lambda tag: tag.rlike(r"[^\x00-\x7F]")), found)
    return F.array_distinct(F.coalesce(_composed(beyond_ascii), found, F.array().cast("array<string>")))


def hashtag_engagement(tagged: DataFrame) -> DataFrame:
    """Posts, authors, engagement and popular share per hashtag.

    ``tagged`` has one row per post: ``user_id``, ``hashtags`` (an array without
    repeats), ``engagement`` and ``is_popular``.  A post counts for each of its
    hashtags.  Rows are added up per hashtag and author first, so a hashtag that
    many posts carry is spread over many tasks.
    """
    carried = tagged.select(F.explode("hashtags").alias("hashtag"), "user_id", "engagement", "is_popular")
    by_author = carried.groupBy("hashtag", "user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("engagement").alias("engagement"), F.sum("is_popular").alias("popular")
    )
    totals = by_author.groupBy("hashtag").agg(
        F.sum("posts").alias("posts"),
        F.count("user_id").alias("authors"),
        F.sum("engagement").alias("engagement"),
        F.sum("popular").alias("popular"),
    )
    return totals.select(
        "hashtag",
        "posts",
        "authors",
        "engagement",
        (F.col("engagement") / F.col("posts")).alias("mean_engagement"),
        (F.col("popular") / F.col("posts")).alias("popular_share"),
    )
