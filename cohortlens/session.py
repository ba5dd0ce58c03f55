"""Spark session settings and the shared folder for durable intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC dates, adaptive execution with skew-join
# splitting and partition coalescing to the advisory size (many small report
# stages would otherwise run as many tiny tasks).  Shuffled rows of the study's
# narrow tables take 10 to 20 bytes each, so 8 MB are about half a million
# rows, which a task can sort several times over in memory; Spark's default
# would give it several million.  Partitions can only be joined up to that size,
# not cut, so shuffles start with many; only joins can cut them, which they do
# from that size on, as one placeholder member has a tenth of all claims.
# A task that scans a table holds its rows in memory until they are shuffled.
# On disk they take even fewer bytes, so it gets 16 MB of a file, not 128.
# Further: runtime bloom filters where
# Spark finds one side of a join small enough to build them from, streaming
# state kept in RocksDB (the whole-stream de-duplication state grows with the
# data, so it must not live on the JVM heap), and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "cohortlens") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.driver.memory", os.environ.get("COHORTLENS_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Pin the runtime settings that change results (time zone) or plans (AQE)."""
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.ui.enabled":
            continue
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment (a folder every executor
    can reach).  Only a local-mode session without the setting gets a fresh
    folder of its own, so tests and single-machine runs work unchanged.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    root = spark.conf.get("spark.checkpoint.dir", None) or (sc.getCheckpointDir() if sc else None)
    if root:
        if sc is not None and sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="cohortlens-")
    if sc is not None:
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir()
    return root


def new_work_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
