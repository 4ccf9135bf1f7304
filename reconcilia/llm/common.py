"""Shared parts of the corpus operators: words, intermediate tables, worker code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcilia.session import fresh_path
from reconcilia.sinks.files import path_exists

#: The six white-space characters that separate words (space and U+0009 to U+000D).
WHITE = " \t\n\x0b\x0c\r"


def words_of(text: Column) -> Column:
    """The words of a text, split at runs of ``WHITE``; null text has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), WHITE[1:], " " * (len(WHITE) - 1))
    return F.array_remove(F.split(spaced, " "), "")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Scratch:
    """Intermediate tables of one run, in a fresh folder of the shared work folder.

    A written table cuts the lineage: a lost executor re-reads it instead of
    repeating the plan.  ``drop`` removes tables that later steps no longer read.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.root = fresh_path(spark, label)

    def write(self, df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path, compression=compression)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        for name in names:
            path = f"{self.root}/{name}"
            if path_exists(self.spark, path):
                target = jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
