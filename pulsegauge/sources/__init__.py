"""Declared schemas, readers and ingestion of the raw social tables."""

from pulsegauge.sources.readers import read_accounts, read_interactions, read_posts, read_tables
from pulsegauge.sources.schemas import ACCOUNTS_SCHEMA, INTERACTIONS_SCHEMA, POSTS_SCHEMA

__all__ = [
    "ACCOUNTS_SCHEMA",
    "INTERACTIONS_SCHEMA",
    "POSTS_SCHEMA",
    "read_accounts",
    "read_interactions",
    "read_posts",
    "read_tables",
]
