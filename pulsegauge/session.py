"""Session settings and the shared output folder.

Jobs that write tables put them under the cluster's shared checkpoint folder,
named by ``spark.checkpoint.dir`` (or set with ``SparkContext.setCheckpointDir``),
so that written results and cut lineages survive the loss of any executor.
Every run writes into a fresh sub-folder; nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast conversion of small sides), UTC timestamps, and
# the RocksDB state store, which keeps streaming state (one row per post) on
# local disk instead of the executor heap.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app_name: str = "pulsegauge",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or get) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir`` of the session.

    Falls back to the folder set with ``SparkContext.setCheckpointDir``.  Raises
    when neither is set, because a machine-local folder is not visible to a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a location every executor can reach."
    )


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder ``<base>/<job>/<time>-<uuid>`` for one run of ``job``."""
    root = base or os.path.join(shared_dir(spark), "pulsegauge")
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(root, job, f"{stamp}-{uuid.uuid4().hex[:12]}")
