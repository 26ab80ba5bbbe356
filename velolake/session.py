"""Session settings and the shared working folder.

Every public job calls :func:`configure` first: station times are UTC, and
Parquet timestamps are written as INT64 microseconds so that any reader (not
only Spark) sees the declared type. Observations take about ten bytes each in
files and 25 times as much in a task that sorts them, so tasks read and
fetch small pieces. For that, shuffled rows are dealt into many partitions
first, of which adaptive execution puts small ones together.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

# How many partitions shuffled rows are dealt into before small ones are put together.
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
LEAST_PARTITIONS = 200
# Bytes of a table's files whose rows one of them gets at most.
PARTITION_BYTES = 2 << 20


def configure(spark: SparkSession, table_bytes: int = 0) -> SparkSession:
    """Apply the settings every job relies on; returns the same session.

    Rows of a table whose files have ``table_bytes`` are dealt into partitions that stay small
    however large it is. A session that asks for more shuffle partitions keeps its number.
    """
    asked = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get(FIRST_PARTITIONS, None) or 0)
    for key, value in {**SESSION_SETTINGS, FIRST_PARTITIONS: str(max(LEAST_PARTITIONS, -(-table_bytes // PARTITION_BYTES), *map(int, asked)))}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh private folder, as in
    tests; a cluster session without one is a configuration error, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="velolake-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/velolake-runs/{name}-{uuid.uuid4().hex[:12]}"
