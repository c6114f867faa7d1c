"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time so that explicit zone
# conversions are exact, adaptive execution for runtime re-planning
# (partition coalescing, size-checked broadcast conversion, skew splitting).
# Topics and statistics compress to a small part of their size in memory, so
# tasks take smaller shares of stored and shuffled bytes than Spark's defaults.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the job settings to a session and return it."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and sink folders under
    it, so it must be storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/marketlake/{name}-{uuid.uuid4().hex[:12]}"
