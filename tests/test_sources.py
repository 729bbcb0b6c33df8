"""Readers give the same results from other file formats under the declared schemas."""

import os
import tempfile

import pytest

from pulsegauge.operators import engagement
from pulsegauge.sources import read_tables

# CSV needs quoting that survives new lines inside content and kinds.
CSV = {"header": "false", "quoteAll": "true", "escape": '"', "multiLine": "true"}


@pytest.mark.parametrize("fmt", ["json", "csv", "orc"])
def test_formats_give_the_same_engagement(spark, data_root, fmt):
    source = os.path.join(data_root, "sf0.001")
    copy = tempfile.mkdtemp(prefix=f"pulsegauge-{fmt}-", dir="/tmp")
    options = CSV if fmt == "csv" else None
    t = read_tables(spark, source)
    for name, df in (("posts", t.posts), ("interactions", t.interactions), ("accounts", t.accounts)):
        df.write.format(fmt).options(**(options or {})).save(os.path.join(copy, f"{name}.{fmt}"))
    other = read_tables(spark, copy, fmt, options)
    want = engagement.post_engagement(t.posts, t.interactions)
    got = engagement.post_engagement(other.posts, other.interactions)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_jobs_without_accounts_need_no_accounts_file(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    copy = tempfile.mkdtemp(prefix="pulsegauge-noaccounts-", dir="/tmp")
    t = read_tables(spark, source)
    t.posts.write.parquet(os.path.join(copy, "posts.parquet"))
    t.interactions.write.parquet(os.path.join(copy, "interactions.parquet"))
    got = engagement.post_engagement(read_tables(spark, copy).posts, read_tables(spark, copy).interactions)
    assert got.count() == engagement.post_engagement(t.posts, t.interactions).count()
