"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster one, for tests and timing.

    On a cluster the session comes from the platform; these settings are the
    ones the pipelines rely on: UTC time, AQE with skew handling, and the
    web UI off.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("reconcilia")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for materialised intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir`` when it is set; only when it
    is unset (local runs and tests) a fresh local folder is created and
    registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            current = tempfile.mkdtemp(prefix="reconcilia-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unique path under the work folder for one materialised table."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"
