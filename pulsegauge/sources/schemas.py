"""Declared schemas of the raw exports.

Reading with a declared schema (instead of inferring one) keeps the column
types stable across files and lets the Parquet reader prune columns and push
filters down without a schema-discovery pass.
"""

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ACCOUNTS_SCHEMA = StructType(
    [
        StructField("user_id", LongType(), False),
        StructField("handle", StringType(), False),
        StructField("joined_at", TimestampType(), False),
        StructField("country", StringType(), True),
        StructField("is_verified", BooleanType(), False),
    ]
)

POSTS_SCHEMA = StructType(
    [
        StructField("post_id", LongType(), False),
        StructField("user_id", LongType(), False),
        StructField("created_at", TimestampType(), False),
        StructField("content", StringType(), True),
        StructField("ingested_at", TimestampType(), False),
    ]
)

INTERACTIONS_SCHEMA = StructType(
    [
        StructField("interaction_id", LongType(), False),
        StructField("post_id", LongType(), True),
        StructField("user_id", LongType(), True),
        StructField("ts", TimestampType(), True),
        StructField("kind", StringType(), True),
        StructField("comment_text", StringType(), True),
        StructField("ingested_at", TimestampType(), False),
    ]
)
