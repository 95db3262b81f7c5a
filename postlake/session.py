"""Session settings and shared working folders.

All jobs read and write times in UTC: the archive stores ISO strings ending
in ``Z`` and every period, day and month boundary is a UTC boundary.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tables hash-partitioned by page_id already satisfy joins on
    # (page_id, key): do not shuffle them again for the extra key.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Text scoring and regex search cost CPU per row, not per byte: let
    # adaptive coalescing keep small shuffle partitions apart so that such
    # stages use every core. Large inputs never reach this floor.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and apply the job settings above
    (adaptive execution, co-partitioned joins, partition floor)."""
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app: str = "postlake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    defaults = {
        **UTC_SETTINGS,
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return ensure_utc(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables, stream checkpoints or round-trip
    files put them below this folder so that every executor can reach them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
