"""Comparing a Spark DataFrame with a DuckDB statement as bags of rows.

Dates are compared as day numbers and timestamps as microseconds since the
epoch, so years beyond 9999 (which Python cannot hold) compare exactly.
"""

from __future__ import annotations

import glob
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with every Parquet table of the folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.DateType):
            c = F.unix_date(c)
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        cols.append(c.alias(f.name))
    return sorted((tuple(_norm(v) for v in r) for r in df.select(cols).collect()), key=repr)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, df: DataFrame) -> list[tuple]:
    exprs = []
    for f in df.schema.fields:
        q = f'"{f.name}"'
        if isinstance(f.dataType, T.DateType):
            exprs.append(f"date_diff('day', DATE '1970-01-01', {q})")
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            exprs.append(f"epoch_us({q})")
        else:
            exprs.append(q)
    rows = con.execute(f"SELECT {', '.join(exprs)} FROM ({sql}) AS q").fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql, df)
    if got != want:
        only_got = [r for r in got if r not in set(want)][:5]
        only_want = [r for r in want if r not in set(got)][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(want)} expected\n"
            f"only in Spark: {only_got}\nonly expected: {only_want}"
        )
