"""Merkle manifest of a document table: one digest that proves every row.

The leaves of a source stand in the order of their ids.  Leaves are never sorted for that: the ids of each
source form a bitmap, kept as its non-zero words of 64 ids, and a leaf's place is the number of
bits before its own, read from counts per block and word.  Places then become keyed slots: up to ``FANOUT``
nodes fill the slots of their parent, level by level, until one node is left.  The same tree over the
sources gives the root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reconcilia.llm.common import Scratch

#: Nodes under one parent, and words of 64 ids in a block of a bitmap.
FANOUT, BLOCK = 16, 1024
#: The columns that a leaf covers.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Stands for the tree over the sources.  Real sources begin with "s", and the null source is "".
TOP = "top"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes in front, so that neighbouring values can't run into each other; null is "-"."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(columns: tuple[str, ...] = COLUMNS, **values: Column) -> Column:
    return digest(*[field(values.get(c, F.col(c))) for c in columns])


def _numbered(scratch: Scratch, rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Different rows with ``place``, their number from 0 in the given order, without sorting them all in one task."""
    marked = scratch.write(rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id()), name)
    # The upper bits of ``at`` number the sorted parts, and the lower ones the rows of a part.
    part = F.shiftright("at", 33)
    sizes = marked.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("part", before.alias("earlier"))
    return marked.join(sizes, part == F.col("part")).withColumn("place", F.col("earlier") + F.col("at") % F.lit(1 << 33)).drop("at", "part", "earlier")


def id_ranks(scratch: Scratch, leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, id, leaf, row and more) with ``place``, their number from 0 by id within their tree, and its ``size``.

    A null id comes first.  Leaves with the same id follow each other by digest.
    """
    bit = F.coalesce(F.col("id").bitwiseAND(F.lit(63)), F.lit(0)).cast("int")
    word = F.coalesce(F.shiftright("id", 6), F.lit(-(1 << 60)))
    leaves = leaves.withColumn("word", word)
    own = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    words = leaves.groupBy("tree", "word").agg(F.bit_or(own).alias("bits"), F.count(F.lit(1)).alias("n")).withColumn("block", F.floor(F.col("word") / BLOCK))
    words = scratch.write(words, "bitmap")
    # The directory: rows before each block of a source, and before each word of a block.
    past = lambda keys, order: F.coalesce(F.sum("n").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = words.groupBy("tree", "block").agg(F.sum("n").alias("n")).select("tree", "block", past(["tree"], "block").alias("first"), F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    words = words.withColumn("inside", past(["tree", "block"], "word")).join(blocks, ["tree", "block"])
    words = words.select("tree", "word", "bits", "size", (F.col("first") + F.col("inside")).alias("before"), (F.col("n") > F.bit_count("bits")).alias("repeats"))
    ranked = leaves.join(words, ["tree", "word"])
    # Shifting out the leaf's own bit and those above it leaves the smaller ids.
    shift = lambda bits, by: F.call_function("shiftleft", bits, by)
    lower = F.bit_count(shift(shift(F.col("bits"), 63 - bit), F.lit(1)))
    single = ranked.where(~F.col("repeats")).select(*leaves.columns, "size", (F.col("before") + lower).alias("place"))
    # A bit can't tell how often an id occurs, so words with repeated ids are numbered row by row.
    several = _numbered(scratch, ranked.where("repeats"), ["tree", "id", "leaf", "row"], "repeats")
    first = several.groupBy("tree", "word").agg(F.min("place").alias("first"))
    several = several.join(first, ["tree", "word"]).select(*leaves.columns, "size", (F.col("before") + F.col("place") - F.col("first")).alias("place"))
    return single.unionByName(several).drop("word")


def _slots(nodes: DataFrame, *more: str) -> DataFrame:
    """Parents of ``nodes``: (tree, place, size, slots, node); slots hold the digests (and ``more``) of the children from left to right."""
    slot = F.struct((F.col("place") % FANOUT).alias("slot"), "node", *more)
    parents = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(
        F.ceil(F.max("size") / FANOUT).alias("size"), F.array_sort(F.collect_list(slot)).alias("slots")
    )
    return parents.withColumn("node", digest(F.array_join("slots.node", "")))


def _levels(scratch: Scratch, nodes: DataFrame, name: str, *more: str) -> tuple[list[DataFrame], DataFrame]:
    """All levels above ``nodes`` (tree, place, size, node), lowest first, and (tree, node, level) of what remains of each tree; lone nodes stay as they are."""
    levels, tops = [], []
    while True:
        tops.append(nodes.where("size = 1").select("tree", "node", F.lit(len(levels)).alias("level")))
        rest = nodes.where("size > 1")
        if rest.isEmpty():
            return levels, reduce(DataFrame.unionByName, tops)
        levels.append(scratch.write(_slots(rest, *(() if levels else more)), f"{name}-{len(levels) + 1}"))
        nodes = levels[-1].select("tree", "place", "size", "node")


def _path_step() -> Column:
    """The digests on both sides of a slot."""
    side = lambda test: F.array_join(F.transform(F.filter("slots", test), lambda s: s["node"]), "")
    return F.struct(side(lambda s: s["slot"] < F.col("child.slot")).alias("left"), side(lambda s: s["slot"] > F.col("child.slot")).alias("right"))


def _descend(levels: list[DataFrame], tops: DataFrame, *more: str) -> DataFrame:
    """Siblings from each lowest node to the top: (tree, place, node, path, and ``more``); ``tops`` has the path above each tree."""
    names = ["tree", "place", "path", "above"]
    paths = None
    for level in range(len(levels), 0, -1):
        ends = tops.where(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("place"), "path", "above")
        paths = ends if paths is None else paths.select(*names).unionByName(ends)
        opened = levels[level - 1].select("tree", "place", "slots", F.explode("slots").alias("child")).join(paths, ["tree", "place"])
        extra = [F.col(f"child.{c}").alias(c) for c in more] if level == 1 else []
        place = (F.col("place") * FANOUT + F.col("child.slot")).alias("place")
        paths = opened.select("tree", place, F.concat(F.array(_path_step()), "path").alias("path"), "above", F.col("child.node").alias("node"), *extra)
    return paths


def _folded(leaf: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate("path", leaf, lambda node, step: digest(step["left"], node, step["right"]))


def build(spark: SparkSession, docs: DataFrame, changed: Column | None = None, columns: tuple[str, ...] = COLUMNS, key: str = "doc_id", source: str = "source") -> DataFrame:
    """One row per document: (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified).

    ``changed`` is the digest of the row as it is found when checked (null: as it was); ``folded_root`` follows it up
    the tree, and ``verified`` tells whether it meets the root.  Null sources form a tree of their own, before all
    others.  Null ids come first, and rows with equal ids stand in the order of their digests, equal rows
    each with a leaf.  An empty table gives no rows; columns other than ``columns`` are ignored.
    """
    scratch = Scratch(spark, "manifest")
    tree = F.coalesce(F.concat(F.lit("s"), F.col(source).cast("string")), F.lit(""))
    found = F.lit(None).cast("string") if changed is None else changed
    leaves = docs.select(F.col(key).cast("long").alias("id"), tree.alias("tree"), leaf_digest(columns).alias("leaf"), found.alias("found"))
    leaves = scratch.write(leaves.withColumn("row", F.monotonically_increasing_id()), "leaves")
    nodes = scratch.write(id_ranks(scratch, leaves).select("tree", "place", "size", F.col("leaf").alias("node"), "id", "found"), "places")
    levels, subroots = _levels(scratch, nodes, "level", "id", "found")
    subroots = scratch.write(subroots, "subroots")
    trees = scratch.write(_numbered(scratch, subroots, ["tree"], "trees").select(F.lit(TOP).alias("tree"), "place", F.lit(subroots.count()).alias("size"), "node", F.col("tree").alias("below"), "level"), "top")
    above, root = _levels(scratch, trees, "above", "below", "level")
    empty = F.array().cast("array<struct<left: string, right: string>>")
    ends = root.select("tree", "level", empty.alias("path"), F.struct(F.col("node").alias("root")).alias("above"))
    lone = trees.select("below", F.col("node").alias("subroot"), F.col("level").alias("height"))
    if above:
        tops = _descend(above, ends, "below", "level").select(F.col("below").alias("tree"), "level", "path", F.struct("above.root", F.col("node").alias("subroot")).alias("above"))
    else:  # a single source, or none
        tops = lone.select(F.col("below").alias("tree"), F.col("height").alias("level"), empty.alias("path"), F.struct(F.col("subroot").alias("root"), "subroot").alias("above"))
    tops = scratch.write(tops, "tops")
    single = nodes.join(tops.where("level = 0").drop("level"), "tree").select("id", "node", "found", "path", "above")
    rows = single if not levels else _descend(levels, tops, "id", "found").select(*single.columns).unionByName(single)
    proof = digest(F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), ""))
    rows = rows.select(
        F.col("id").alias("doc_id"), F.col("node").alias("leaf"), "above.subroot", "above.root", proof.alias("proof_sha256"), _folded(F.coalesce("found", "node")).alias("folded_root")
    )
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def lower_cased(columns: tuple[str, ...] = COLUMNS, text: str = "text") -> Column:
    """Digest of a row whose text lost its capital letters, A to Z."""
    return leaf_digest(columns, **{text: F.translate(F.col(text), UPPER, LOWER)})
