"""Spark session helpers and the shared working folder.

Jobs that must cut lineage or store intermediate tables write below the
checkpoint folder that the cluster names in ``spark.checkpoint.dir``. On a
cluster that folder is shared storage; the library never invents a
machine-local one there. Only a local-mode session without the setting gets a
private temporary folder, which is what tests and laptops use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "dockflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or return) a session configured for this library's jobs.

    AQE stays on so joins and shuffles are re-planned from runtime sizes, and
    skewed join partitions are split. The UI is off: batch jobs need no server.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables.

    Uses the session's ``spark.checkpoint.dir`` (or the checkpoint folder
    already set on the context). When neither is set and Spark runs in local
    mode, a private temporary folder is created and registered; on a cluster
    a missing setting is an error, because a driver-local folder would not be
    visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    folder = tempfile.mkdtemp(prefix="dockflow-checkpoint-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path below the checkpoint root."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = f"{root}/dockflow/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
