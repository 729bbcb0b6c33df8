"""Ingestion jobs: write the clean posts and interactions tables and the quarantine.

Each run writes into a fresh folder under the shared checkpoint folder and
returns the table read back from storage, so downstream work starts from the
written files instead of the raw lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegauge.session import new_run_dir
from pulsegauge.sources import ingest, read_tables


def ingest_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read raw posts with the declared schema, drop repeats, write and return the clean table."""
    t = read_tables(spark, data_dir)
    path = ingest.write_clean_posts(t.posts, out_dir or new_run_dir(spark, "ingest_posts"))
    return spark.read.parquet(path).select(*ingest.CLEAN_POST_COLUMNS)


def ingest_interactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalise kinds, drop repeats, write kept and quarantined rows; return the kept table."""
    t = read_tables(spark, data_dir)
    path = ingest.write_classified_interactions(
        t.interactions, t.posts, out_dir or new_run_dir(spark, "ingest_interactions")
    )
    return ingest.read_clean_interactions(spark, path)
