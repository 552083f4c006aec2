"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC clock for load times, adaptive execution for
# runtime re-planning (partition coalescing, skew splitting, join switching).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Small inputs split across all cores instead of packing into a few 4 MB
    # tasks; large files still split at spark.sql.files.maxPartitionBytes.
    "spark.sql.files.openCostInBytes": "1048576",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "shelfwise",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    A cluster names it in ``spark.checkpoint.dir``; that setting wins. Only when
    nothing is set in a local session is a fresh local folder created and
    registered. Executors of a cluster could not share it, so there the setting
    is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="shelfwise-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


# Stored bytes that one task reads, and shuffled bytes that it takes in.
TASK_BYTES = 16 << 20


def bounded_tasks(spark: SparkSession, path: str) -> None:
    """Let queries on the table at ``path`` run in more tasks as it grows, not in
    larger ones: sorting and counting distinct ids hold a task's rows in memory,
    and compressed sales take many times their stored size there."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = files.getContentSummary(folder).getLength() * 4 // TASK_BYTES
    # Spark joins shuffled partitions that turn out small.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                   max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES)
    spark.conf.set("spark.sql.files.maxPartitionBytes", TASK_BYTES)
