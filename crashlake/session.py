"""Spark session settings and the shared work folder of a job.

Jobs write staging batches, stored tables and streaming checkpoints under
the folder named by ``spark.checkpoint.dir``, which on a cluster must be a
shared file system that every executor and the driver can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are designed for: adaptive execution re-plans joins at
# runtime (broadcast when a side turns out small, split skewed partitions)
# and coalesces small shuffle partitions; timestamps carry no time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.parquet.mergeSchema": "false",
}


# Sizing for a large cluster reading on the order of 100 TB. Shuffles start
# with many partitions and adaptive execution coalesces them to about the
# advisory size; file splits are large enough that a scan task reads a few
# hundred megabytes; partitions over the skew threshold are split; broadcasts
# stay small enough to ship to a thousand executors.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "16384",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16384",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "crashlake",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
    cluster: bool = False,
) -> SparkSession:
    """Create or get a session with the settings the jobs rely on (and :data:`CLUSTER_CONF` if ``cluster``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF, **(CLUSTER_CONF if cluster else {}))
    for key, value in settings.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def workspace_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, read from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder of its own; a
    cluster session without it is an error, because a machine-local folder
    is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_CONF} to a shared folder; jobs write their tables and checkpoints there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crashlake-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the workspace root."""
    return os.path.join(workspace_root(spark), "runs", job, uuid.uuid4().hex)
