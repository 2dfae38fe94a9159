"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job of this library is written for.  Adaptive execution
# re-plans joins and coalesces partitions at run time; skew handling splits
# hot join keys; the session time zone pins date arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def cluster_settings(input_bytes: int, cores: int, target_partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Suggested settings for a cluster job over ``input_bytes`` of Parquet on ``cores`` cores.

    Shuffle partitions start at about one per ``target_partition_bytes`` of
    input (at least two per core) and adaptive execution coalesces them to
    the advisory size at run time, so every task holds a slice that fits in
    executor memory.  Scan splits use the same size.  Skewed join partitions
    are split once they exceed five times the median and the target size.
    Streaming state (the de-duplication keys of weeks of late data) is kept
    in RocksDB off the JVM heap, with changelog checkpoints.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    size = str(target_partition_bytes)
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": size,
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "vaxtrail",
    checkpoint_dir: str | None = None,
    driver_memory: str | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings.

    ``checkpoint_dir`` sets ``spark.checkpoint.dir``; on a cluster it must be
    shared storage.  ``driver_memory`` matters in local mode, where the
    driver's JVM also runs every task.
    """
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


# Private folders made for sessions started without spark.checkpoint.dir.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream progress and derived tables.

    It is read from ``spark.checkpoint.dir``.  On a cluster that setting must
    name shared storage, and a cluster session without it is refused.  Only
    a local session (as in tests) without it gets a private folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder; a machine-local folder is unsafe on a cluster")
        root = tempfile.mkdtemp(prefix="vaxtrail-checkpoints-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), *parts)


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match a pattern and hold a completed write, in name order.

    Spark's own file systems are asked, so this works for any shared storage.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(pattern, "_SUCCESS"))
    system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(str(found.getPath().getParent()) for found in system.globStatus(target) or [])


def is_folder(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(target) and system.getFileStatus(target).isDirectory()
