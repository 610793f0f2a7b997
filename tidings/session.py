"""Session settings and the shared work folder.

Jobs that write tables (keyed loads, trend changelogs, stream checkpoints)
put them under the folder the cluster names in ``spark.checkpoint.dir``,
which must be visible to every executor.  Each run takes a fresh subfolder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC for every time bucket, adaptive execution for
# partition coalescing and skewed joins, stream state on disk, and Python batches that
# stay small when rows are whole pages.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job here expects (idempotent)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local fallback would break
    as soon as an executor on another host reads what this job wrote.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark)}/tidings/{name}-{uuid.uuid4().hex[:12]}"
