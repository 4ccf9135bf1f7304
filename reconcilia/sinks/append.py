"""Appending rows to stored tables, and the order outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_rows(rows: DataFrame, path: str, fmt: str = "parquet") -> bool:
    """Append ``rows`` to the table at ``path``; skip the write when there are none.

    Returns whether anything was written.  No deduplication against earlier
    appends: appending the same rows twice stores them twice.
    """
    if rows.isEmpty():
        return False
    rows.write.mode("append").format(fmt).save(path)
    return True


def write_orders(orders: DataFrame, rejects: DataFrame, orders_path: str, rejects_path: str) -> tuple[bool, bool]:
    """Append written orders (order_id, ingredients, name_on_order) and the rejected requests with their reason."""
    return append_rows(orders, orders_path), append_rows(rejects, rejects_path)
