"""Nearest neighbours by largest inner product, with a forest of random-projection trees.

The trees are fitted on a bounded sample and sent to every task; every vector is filed
under one leaf per tree.  A query walks all trees through one priority queue, nearest
cells first, until the leaves it has reached hold a set share of the vectors, then its candidates are
ranked by their exact inner product.  Equal vectors are searched once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reconcilia.llm.common import Scratch
from reconcilia.shipping import ship_by_value

ship_by_value(__name__)

#: Vectors that the trees are fitted on, at most; leaves hold about LEAF of them.
SAMPLE, LEAF = 16_384, 48
#: Vectors in one block of leaves, and queries compared with a block, in one task.
BLOCK, QUERIES = 8_192, 16_384


@dataclass
class Tree:
    """A complete binary tree: node i has children 2i+1 and 2i+2; right is where the projection exceeds the cut."""

    depth: int
    normals: np.ndarray
    cuts: np.ndarray
    shares: np.ndarray  # of the sample, per leaf

    def leaves(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), np.int64)
        for _ in range(self.depth):
            side = np.einsum("ij,ij->i", x, self.normals[node]) > self.cuts[node]
            node = 2 * node + 1 + side
        return node - (2**self.depth - 1)


def grow_tree(sample: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
    """Split the sample at medians along the line between two of its vectors, level by level."""
    inner = 2**depth - 1
    normals, cuts, members = np.zeros((inner, sample.shape[1])), np.zeros(inner), {0: np.arange(len(sample))}
    for node in range(inner):
        mine = members.pop(node)
        pick = sample[rng.choice(mine, 2)] if len(mine) else rng.normal(size=(2, sample.shape[1]))
        line = pick[0] - pick[1]
        if not line.any():
            line = rng.normal(size=sample.shape[1])
        normals[node] = line / np.linalg.norm(line)
        at = sample[mine] @ normals[node]
        cuts[node] = np.median(at) if len(mine) else 0.0
        members[2 * node + 1], members[2 * node + 2] = mine[at <= cuts[node]], mine[at > cuts[node]]
    shares = np.array([len(members[inner + leaf]) for leaf in range(inner + 1)]) / max(len(sample), 1)
    return Tree(depth, normals, cuts, shares)


def reached_leaves(trees: list[Tree], query: np.ndarray, share: float) -> list[tuple[int, int]]:
    """(tree, leaf) in the order of a priority queue shared by all trees, until they hold ``share`` of the vectors.

    The priority is the squared distance from the query to the cell, as far as the cuts on the way tell.
    """
    sides = [tree.normals @ query - tree.cuts for tree in trees]
    queue, found, held = [(0.0, t, 0) for t in range(len(trees))], [], 0.0
    while queue and held < share:
        far, t, node = heapq.heappop(queue)
        inner = len(trees[t].cuts)
        if node >= inner:
            found.append((t, node - inner))
            held += trees[t].shares[node - inner]
            continue
        side = sides[t][node]
        heapq.heappush(queue, (far + max(side, 0.0) ** 2, t, 2 * node + 1))
        heapq.heappush(queue, (far + max(-side, 0.0) ** 2, t, 2 * node + 2))
    return found


def _lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that makes all equally long, so that the largest inner product is the nearest."""
    return np.column_stack([x, np.sqrt(np.maximum(longest**2 - (x * x).sum(axis=1), 0.0))])


def nearest(
    spark: SparkSession, vectors: DataFrame, is_query, k: int = 20, key: str = "vec_id", vector: str = "embedding", trees: int = 4, share: float = 1.6, seed: int = 5
) -> DataFrame:
    """For each row that meets ``is_query``, its ``k`` nearest other rows: (query_id, rank, vec_id, score).

    ``share`` sets recall against cost: the total of the leaves searched, over all trees, as a share
    of all vectors.  Vectors that are null, zero, of another length than most, or hold null or non-finite
    components take no part.  Ties go to the smaller id; equal vectors all count.
    """
    scratch = Scratch(spark, "ann")
    result = "query_id long, rank int, vec_id long, score double"
    sound = F.forall(vector, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False))) & F.exists(vector, lambda v: v != 0)
    rows = vectors.where(F.col(key).isNotNull() & sound).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
    rows = scratch.write(rows.withColumn("content", F.sha2(F.concat_ws(",", F.transform("v", lambda x: (x + 0.0).cast("string"))), 256)), "rows")
    size = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if size is None:
        return spark.createDataFrame([], result)
    # Of equal vectors, the k + 1 smallest ids are all that any answer can need.
    order = Window.partitionBy("content").orderBy("id")
    firsts = rows.where(F.size("v") == size[0]).withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)
    asking = rows.where(F.col("asks") & (F.size("v") == size[0]))
    distinct = firsts.groupBy("content").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.first("v").alias("v"))
    distinct = distinct.join(asking.select("content").distinct().withColumn("asked", F.lit(True)), "content", "left")
    distinct = scratch.write(distinct.select(F.get("ids", F.lit(0)).alias("rep"), "ids", "v", F.coalesce("asked", F.lit(False)).alias("asked")), "distinct")
    total, asked, longest = distinct.agg(F.count("*"), F.count_if("asked"), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))).first()
    picked = distinct.select("v", F.xxhash64("rep").alias("h")).orderBy("h").limit(SAMPLE).toPandas()
    sample = _lifted(np.stack(picked["v"].to_numpy()).astype(float), longest)
    depth, rng = max(0, int(np.log2(max(len(sample) / LEAF, 1)))), np.random.default_rng(seed)
    forest = [grow_tree(sample, depth, rng) for _ in range(trees)]
    # Neighbouring leaves form blocks of bounded size; queries come in groups of bounded size.
    shift = max(0, depth - max(3, int(np.ceil(np.log2(max(total / BLOCK, 1))))))
    groups = int(np.ceil(max(asked, 1) / QUERIES))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every vector once per tree, and every query once per block it has to search, with the leaves there."""
        for batch in batches:
            frame = batch.to_pandas()
            if not len(frame):
                continue
            x = _lifted(np.stack(frame["v"].to_numpy()).astype(float), longest)
            for t, tree in enumerate(forest):
                leaf = tree.leaves(x)
                for g in range(groups):
                    yield made(t, leaf >> shift, np.full(len(frame), g), frame["rep"], [[n] for n in leaf], frame["v"], False)
            for i in np.flatnonzero(frame["asked"].to_numpy()).tolist():
                query, cells = np.append(x[i, :-1], 0.0), {}
                for t, leaf in reached_leaves(forest, query, share):
                    cells.setdefault((t, leaf >> shift), []).append(leaf)
                rep, n = frame["rep"][i], len(cells)
                where = np.array(list(cells))
                yield made(where[:, 0], where[:, 1], np.full(n, hash(int(rep)) % groups), [rep] * n, list(cells.values()), [frame["v"][i]] * n, True)

    def made(tree, block, group, rep, leaves, v, asks) -> pa.RecordBatch:
        cell = (np.asarray(tree) << 40) | (np.asarray(block) << 20) | group
        columns = [pa.array(cell, pa.int64()), pa.array(rep, pa.int64()), pa.array(leaves, pa.list_(pa.int64())), pa.array(list(v), pa.list_(pa.float64())), pa.array(np.full(len(cell), asks))]
        return pa.RecordBatch.from_arrays(columns, ["cell", "rep", "leaves", "v", "asks"])

    def rank(frame: pd.DataFrame) -> pd.DataFrame:
        """The best k + 1 candidates of each query within one block."""
        asks = frame["asks"].to_numpy()
        queries, members = frame[asks], frame[~asks]
        if not len(queries) or not len(members):
            return pd.DataFrame({"query": [], "rep": [], "score": []}).astype({"query": "int64", "rep": "int64", "score": "float64"})
        leaf = members["leaves"].str[0].to_numpy()
        base = leaf.min()
        ids, x = members["rep"].to_numpy(), np.stack(members["v"].to_numpy())
        out = []
        for at in range(0, len(queries), 512):
            part = queries.iloc[at : at + 512]
            score = np.stack(part["v"].to_numpy()) @ x.T
            open_ = np.zeros((len(part), max(leaf.max(), part["leaves"].map(max).max()) - base + 1), bool)
            for i, wanted in enumerate(part["leaves"]):
                wanted = np.asarray(wanted)
                open_[i, wanted[wanted >= base] - base] = True
            score[~open_[:, leaf - base]] = -np.inf
            best = np.lexsort((np.broadcast_to(ids, score.shape), -score), axis=1)[:, : k + 1] if score.shape[1] <= 64 else _top(score, ids, k + 1)
            value = np.take_along_axis(score, best, axis=1)
            keep = np.isfinite(value)
            out.append(pd.DataFrame({"query": np.repeat(part["rep"].to_numpy(), keep.sum(axis=1)), "rep": ids[best][keep], "score": value[keep]}))
        return pd.concat(out)

    filed = distinct.select("rep", "v", "asked").mapInArrow(file, "cell long, rep long, leaves array<long>, v array<double>, asks boolean")
    found = filed.groupBy("cell").applyInPandas(rank, "query long, rep long, score double")
    # The same candidate may come from several trees.
    found = found.groupBy("query", "rep").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "rep")
    found = found.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1).drop("nth")
    lists = found.join(distinct.select("rep", "ids"), "rep").groupBy("query").agg(F.collect_list(F.struct((-F.col("score")).alias("far"), "ids")).alias("found"))
    # At most (k + 1) squared ids per distinct query: nearest first, then smaller ids.
    flat = F.flatten(F.transform("found", lambda f: F.transform(f["ids"], lambda i: F.struct(f["far"].alias("far"), i.alias("id")))))
    lists = scratch.write(lists.select("query", F.slice(F.sort_array(flat), 1, k + 1).alias("found")), "lists")
    reps = firsts.where("nth = 1").select("content", F.col("id").alias("query"))
    answers = asking.select("id", "content").join(scratch.write(reps.join(lists, "query"), "answers"), "content")
    own = F.slice(F.filter("found", lambda f: f["id"] != F.col("id")), 1, k)
    answers = answers.select(F.col("id").alias("query_id"), F.posexplode(own).alias("at", "near"))
    return answers.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("near.id").alias("vec_id"), (-F.col("near.far")).alias("score"))


def _top(score: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Columns of the n largest scores of each row; at the border, ties go to smaller ids."""
    n = min(n, score.shape[1])
    order = np.argsort(ids, kind="stable")  # columns by id, so that a stable sort keeps smaller ids first
    sorted_ = score[:, order]
    limit = -np.partition(-sorted_, n - 1, axis=1)[:, n - 1 : n]
    above, at = sorted_ > limit, sorted_ == limit
    take = above | (at & (np.cumsum(at, axis=1) <= n - above.sum(axis=1, keepdims=True)))
    return order[np.nonzero(take)[1].reshape(len(score), n)]
