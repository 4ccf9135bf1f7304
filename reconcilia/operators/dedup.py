"""Keeping one row per key without a per-key window over raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (nulls equal): the row with the smallest ``order`` values.

    Written as ``min`` over a struct that leads with the order columns, so the
    choice is a partial (map-side) aggregate: a key repeated millions of times
    is reduced inside each input partition before the shuffle, instead of being
    gathered into one window partition.  ``order`` must identify a row.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, "_first.*").select(*df.columns)
