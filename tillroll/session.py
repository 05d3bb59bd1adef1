"""Session helpers and the shared working folder used for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tillroll") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and its skew handling splits the partitions of hot users and stores.
    ``shuffle_partitions`` is the upper bound adaptive execution coalesces
    from: set it for the largest shuffle (about input bytes / 256 MB), and
    adaptive execution merges the partitions of smaller ones towards 256 MB.
    Scans split files into 256 MB partitions. Streaming state lives in RocksDB,
    on local disk with checkpointed changes, instead of the executors' heap:
    the monthly spend stream keeps a row per (user, month) for good. The
    session time zone is UTC so
    that ``created_at`` and month boundaries do not move with the machine's
    clock settings.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
        .config("spark.sql.files.maxPartitionBytes", "256m")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for tables the jobs write for themselves.

    It is the folder named by ``spark.checkpoint.dir``. When that setting is
    missing and the session runs in local mode, a fresh folder is made and set,
    which is only safe because local mode has a single machine. On a cluster
    the setting must be given, since a machine-local folder would not be seen
    by the other executors.
    """
    conf_dir = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        local = tempfile.mkdtemp(prefix="tillroll-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "tillroll-runs", f"{label}-{uuid.uuid4().hex}")
