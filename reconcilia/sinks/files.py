"""File sinks: materialised stages and versioned snapshots.

Writes never go over a path that is being read: every stage and snapshot
gets a new path.  Versioned tables keep one folder per version, named so that
the newest complete version sorts last, and a replayed step rewrites exactly
its own version.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reconcilia.session import fresh_path

T = TypeVar("T")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as an object of it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, p = file_system(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def stage(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh path in the shared work folder and read it back.

    Cuts the lineage (a lost executor re-reads the stage instead of redoing
    the plan) and lets several outputs reuse one computation.
    """
    path = fresh_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def count_while(df: DataFrame, write: Callable[[DataFrame], T]) -> tuple[T, int]:
    """What ``write(df)`` returns, and the number of rows it wrote, counted as they passed."""
    seen = Observation()
    written = write(df.observe(seen, F.count(F.lit(1)).alias("n")))
    return written, seen.get["n"]


def write_version(df: DataFrame, table_dir: str, version: str) -> str:
    """Write one version of a versioned table; rewriting the same version replaces it."""
    path = f"{table_dir.rstrip('/')}/{version}"
    df.write.mode("overwrite").parquet(path)
    return path


def latest_version(spark: SparkSession, table_dir: str, before: str | None = None) -> str | None:
    """Path of the newest complete version (one with a _SUCCESS marker), optionally older than ``before``."""
    names = [n for n in list_children(spark, table_dir) if not n.startswith((".", "_"))]
    if before is not None:
        names = [n for n in names if n < before]
    for name in reversed(names):
        path = f"{table_dir.rstrip('/')}/{name}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            return path
    return None
