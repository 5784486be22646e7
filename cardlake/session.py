"""Session helpers: building a session and finding the shared working folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Settings for large clusters (hundreds of executors, tens of terabytes): many
# initial shuffle partitions that adaptive execution coalesces to ~256 MB each,
# 256 MB input splits, skew splitting above 512 MB, and RocksDB for streaming
# state (the transaction dedupe keeps every id).
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(app_name: str = "cardlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and UTC as the session time zone.

    Pass ``conf=CLUSTER_CONF`` (plus your own settings) on a large cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    A cluster must name one. Only a local-mode session without the setting gets
    a fresh temporary folder, registered as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="cardlake-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


# Version of the warehouse layout (table folders, stream checkpoints and their
# sinks). A new layout starts in a new folder, so streams never resume from
# checkpoints written by an incompatible layout.
WAREHOUSE_LAYOUT = "layout-4"


def warehouse_for(spark: SparkSession, source_dir: str) -> str:
    """Default warehouse folder for the tables loaded from one source folder.

    ``spark.cardlake.warehouse`` overrides it; otherwise each source folder gets
    its own warehouse under the shared folder, so loads of different sources
    never mix.
    """
    configured = spark.conf.get("spark.cardlake.warehouse", None)
    if configured:
        return configured.rstrip("/")
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/cardlake-warehouse/{WAREHOUSE_LAYOUT}/{tag}"
