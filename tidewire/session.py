"""Session settings the jobs are written for.

Adaptive execution re-plans joins and coalesces or splits shuffle partitions at run time, and
skew-join handling splits a partition that one hot key makes large.  Times are UTC wall clock.
``shuffle_partitions`` and ``max_partition_bytes`` should match the cluster: roughly two to
three shuffle partitions per core, and scan splits small enough for a task's memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def cluster_conf(shuffle_partitions: int = 4000, max_partition_bytes: str = "256m") -> dict[str, str]:
    """Settings for a large cluster run."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": max_partition_bytes,
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Keeps streaming state on local disk instead of the executors' heap, and uploads only its changes.
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.ui.enabled": "false",
    }


def build_session(app: str = "tidewire", master: str | None = None, **overrides: str) -> SparkSession:
    """A session with ``cluster_conf`` plus ``overrides`` (dots written as underscores).

    A session already active in this process is returned as it is, settings untouched.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = cluster_conf()
    conf.update({k.replace("_", "."): v for k, v in overrides.items()})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
