"""Reading the stored tables of a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet``; columns are pruned by the callers' selects."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    """A stored table by catalog name (``catalog.db.table``) or by path (a folder or file of Parquet).

    Selecting the needed ``columns`` here lets the scan read only them.
    """
    df = spark.read.parquet(name) if ("/" in name or name.endswith(".parquet")) else spark.table(name)
    return df.select(*columns) if columns else df
