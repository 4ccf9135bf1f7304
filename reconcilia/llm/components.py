"""Connected components of a table of links, by alternating star contractions.

Each round points every node at the smallest node it knows of, first from the
larger side, then from the smaller one.  After a few rounds (the logarithm of the
longest chain) every component is a star around its smallest node.  Links stay in tables
throughout; only their number and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconcilia.llm.common import Scratch


def _mark(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
    return row[0], row[1]


def connected_components(scratch: Scratch, links: DataFrame) -> DataFrame:
    """Map every linked node but the smallest of its component to that smallest one: (node, component).

    ``links`` has two long columns u and v.  Loops, repeats and links with a null end are ignored.
    """
    ends = links.where(F.col("u") != F.col("v"))
    current = scratch.write(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links-0")
    before, step = None, 0
    while (mark := _mark(current)) != before and mark[0]:
        before, step = mark, step + 1
        # From each node, its larger neighbours move to the smallest node around.
        both = current.select(F.col("u").alias("x"), F.col("v").alias("y")).union(current.select("v", "u"))
        least = scratch.write(both.groupBy("x").agg(F.least("x", F.min("y")).alias("m")), f"large-{step}")
        large = both.join(least, "x").where(F.col("y") > F.col("x")).select(F.col("y").alias("u"), F.col("m").alias("v")).distinct()
        large = scratch.write(large, f"half-{step}")
        # Then its smaller neighbours and the node itself do.
        least = scratch.write(large.groupBy("u").agg(F.min("v").alias("m")), f"small-{step}")
        moved = large.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = scratch.write(moved.union(least.select("u", F.col("m").alias("v"))).distinct(), f"links-{step}")
        scratch.drop(f"links-{step - 1}", f"large-{step}", f"half-{step}", f"small-{step}")
    return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
