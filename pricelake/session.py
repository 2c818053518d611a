"""Session helpers: where jobs keep intermediate and published data.

Jobs never write to a machine-local folder on a cluster.  Their working area
lives under the shared folder the cluster names in ``spark.checkpoint.dir``;
only a local-mode session without that setting gets a private temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one if unset.

    A cluster must configure ``spark.checkpoint.dir`` on a shared file system;
    asking for a working folder without it fails rather than silently using a
    disk that executors cannot see.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect sessions expose no SparkContext
        sc = None
    if sc is None:
        if configured:
            return configured
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricelake-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()`` but stores compressed columns
    on the shared file system and computes the input exactly once.  Later
    steps that branch from the result (for example an append and a rejects
    write) read the staged files instead of recomputing the plan.
    """
    spark = df.sparkSession
    path = work_dir(spark, f"stage-{name}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scale_settings(input_bytes: int, total_cores: int,
                   partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``total_cores`` cores.

    * File splits and shuffle partitions target ``partition_bytes`` each, so a
      task's data fits comfortably in executor memory and spills rarely.
    * The shuffle partition count starts at input size / partition size (at
      least two per core); adaptive
      execution then merges the small ones, since filters and map-side
      aggregation usually shrink the shuffled data well below the input.
    * Skewed join partitions and rebalanced writes are split at run time.
    * Streaming state (response deduplication, running aggregates) is kept in
      RocksDB, which spills to local disk and checkpoints incrementally
      instead of holding every key on the JVM heap.
    """
    wanted = -(-input_bytes // partition_bytes)
    shuffle = max(wanted, 2 * total_cores)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply_scale_settings(spark: SparkSession, input_bytes: int, total_cores: int, **kwargs) -> None:
    """Set :func:`scale_settings` on a running session."""
    for key, value in scale_settings(input_bytes, total_cores, **kwargs).items():
        spark.conf.set(key, value)
