"""Readers for the raw tables.

Each reader takes the location of one table and returns a lazily evaluated
DataFrame with the declared schema.  Nothing is cached or collected here:
callers select the columns they need and Catalyst prunes the Parquet scan.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pulsegauge.sources.schemas import ACCOUNTS_SCHEMA, INTERACTIONS_SCHEMA, POSTS_SCHEMA


Options = dict[str, str] | None


def _read(spark: SparkSession, path: str, schema, fmt: str, options: Options) -> DataFrame:
    return spark.read.schema(schema).format(fmt).options(**(options or {})).load(path)


def read_posts(spark: SparkSession, path: str, fmt: str = "parquet", options: Options = None) -> DataFrame:
    """Raw posts: one row per delivery, repeated deliveries are exact copies.

    ``options`` go to the reader (for CSV, for example ``multiLine`` and ``escape``).
    """
    return _read(spark, path, POSTS_SCHEMA, fmt, options)


def read_interactions(
    spark: SparkSession, path: str, fmt: str = "parquet", options: Options = None
) -> DataFrame:
    """Raw reaction events: likes, comments, shares, views, with dirty kinds."""
    return _read(spark, path, INTERACTIONS_SCHEMA, fmt, options)


def read_accounts(spark: SparkSession, path: str, fmt: str = "parquet", options: Options = None) -> DataFrame:
    """Accounts, one row per user_id."""
    return _read(spark, path, ACCOUNTS_SCHEMA, fmt, options)


class Tables:
    """``posts``, ``interactions`` and ``accounts`` of one folder, each read on first use.

    Jobs that never touch a table (most never need ``accounts``) do not require it to exist.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet", options: Options = None):
        self._spark = spark
        self._data_dir = data_dir
        self._fmt = fmt
        self._options = options

    def _loc(self, name: str) -> str:
        return os.path.join(self._data_dir, f"{name}.{self._fmt}")

    @cached_property
    def posts(self) -> DataFrame:
        return read_posts(self._spark, self._loc("posts"), self._fmt, self._options)

    @cached_property
    def interactions(self) -> DataFrame:
        return read_interactions(self._spark, self._loc("interactions"), self._fmt, self._options)

    @cached_property
    def accounts(self) -> DataFrame:
        return read_accounts(self._spark, self._loc("accounts"), self._fmt, self._options)


def read_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet", options: Options = None) -> Tables:
    """The tables stored side by side in ``data_dir`` as ``<data_dir>/<table>.<fmt>``.

    Each is a file or a folder of parts, read with its declared schema when first used.
    """
    return Tables(spark, data_dir, fmt, options)
