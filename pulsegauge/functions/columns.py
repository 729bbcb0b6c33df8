"""Row-level column expressions.

All of these are built from Spark SQL built-ins, so they stay inside
whole-stage code generation and never call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The two reaction kinds that count as engagement, after normalisation.
LIKE = "like"
COMMENT = "comment"
COUNTED_KINDS = (LIKE, COMMENT)

# White space removed around kinds and country codes: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_space(col: Column) -> Column:
    """Remove surrounding white space (not only the space character)."""
    return F.trim(col, F.lit(WHITE_SPACE))


def normalized_kind(col: Column) -> Column:
    """Kind with surrounding white space removed, lower-cased; null stays null."""
    return F.lower(strip_space(col))


def code_point_length(col: Column) -> Column:
    """Number of Unicode code points, white space included; null counts as 0.

    Spark's ``length`` counts characters of the UTF-8 string, i.e. code points:
    a letter plus a combining mark is 2 and each code point of an emoji sequence
    counts on its own.
    """
    return F.coalesce(F.length(col), F.lit(0)).cast("int")


def split_bucket(key: Column, seed: int = 42) -> Column:
    """Stable bucket 0..99: first 8 hex digits of md5('<seed>:<key>') modulo 100.

    The bucket depends only on the key, never on partitioning or run, so the
    train/test split is reproducible anywhere, including outside Spark.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(100)).cast("int")


def split_name(bucket: Column, test_percent: int = 20) -> Column:
    """'train' for buckets below 100 - test_percent, else 'test'."""
    return F.when(bucket < F.lit(100 - test_percent), F.lit("train")).otherwise(F.lit("test"))


def _session_time_zone() -> str:
    spark = SparkSession.getActiveSession()
    if spark is None:
        return "UTC"
    return spark.conf.get("spark.sql.session.timeZone", "UTC")


def _utc_wall_clock(ts: Column) -> Column:
    """The timestamp shifted so that rendering it in the session zone shows its UTC wall clock."""
    zone = _session_time_zone()
    return ts if zone in ("UTC", "Etc/UTC", "Z", "+00:00") else F.to_utc_timestamp(ts, zone)


def utc_month(ts: Column) -> Column:
    """'YYYY-MM' of a timestamp in UTC, whatever the session time zone."""
    return F.date_format(_utc_wall_clock(ts), "yyyy-MM")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.date_format(_utc_wall_clock(ts), "yyyy-MM-dd"))


def country_key(col: Column) -> Column:
    """Country code trimmed and upper-cased; null when null or blank."""
    code = F.upper(strip_space(col))
    return F.when(code != F.lit(""), code)
