"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Event times carry no zone on the wire and are read as UTC; hours, minutes,
# calendar dates and alert ids are all taken in UTC.
SESSION_TIME_ZONE = "UTC"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tickwatch") -> SparkSession:
    """A session configured the way the jobs expect (used by tools and tests).

    On a cluster the session comes from the launcher; only the time zone is
    required there, see :func:`ensure_utc`.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", SESSION_TIME_ZONE)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("TICKWATCH_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every job's dates assume."""
    if spark.conf.get("spark.sql.session.timeZone") != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster it must name a shared file system; without it executors would
    write to their own disks, so that is an error. Only a ``local`` session may
    go without: it gets a private temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tickwatch-ckpt-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def size_for_input(spark: SparkSession, input_bytes: int, total_cores: int,
                   partition_bytes: int = 256 * 1024 * 1024) -> int:
    """Scan and shuffle partitioning for a run over ``input_bytes`` of Parquet.

    Scans split files into ``partition_bytes`` pieces; the first shuffle gets
    one partition per ``partition_bytes`` of input (at least two per core, at
    most 200,000), which adaptive execution then coalesces to its advisory size
    or splits where a key is skewed. Returns the shuffle partition count.
    """
    partitions = max(2 * total_cores, min(200_000, -(-input_bytes // partition_bytes)))
    settings = {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    return partitions


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state (open bar windows) in RocksDB instead of the JVM heap.

    Worth it when many symbols keep windows open at once. Set it before a
    query's first start: the checkpoint records the provider.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
