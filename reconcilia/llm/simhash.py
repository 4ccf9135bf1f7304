"""Near-duplicate documents by SimHash fingerprints, found with Golay-code keys.

The 64 bits of a fingerprint form three segments.  When two fingerprints differ in
at most three bits, then either one segment agrees and another differs in at most one bit, or
all three differ in exactly one.  A segment that may differ in one bit is decoded to the nearest codewords of the
(23, 12) Golay code: any two 23-bit words one bit apart share such a codeword.  Fingerprints
that share a key are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcilia.llm.common import Scratch
from reconcilia.llm.components import connected_components
from reconcilia.shipping import ship_by_value

ship_by_value(__name__)

SEED = 42
#: Generator polynomial of the (23, 12) Golay code.
GENERATOR = 0b110001110101


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of a text; zero without words."""
    words = (text or "").encode().lower().split()  # bytes: A-Z only, and the six white-space characters
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(line, SEED)
    ends = [*accumulate(len(w) + 1 for w in words)]
    starts = [0, *ends]
    hashed = np.array([xxhash.xxh64_intdigest(line[a : b - 1], SEED) for a, b in zip(starts, ends[shingle - 1 :])], np.uint64)
    return _majority(hashed)


def _majority(hashed: np.ndarray) -> int:
    """The bits that are set in over half of the numbers."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashed), 4096):
        part = hashed[at : at + 4096].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(hashed)).tobytes(), "big")


def row_identity(key: str = "doc_id", text: str = "text") -> Column:
    """A number for each pair of id and text; both may be null."""
    return F.xxhash64(F.col(key).isNull(), F.col(key), F.col(text))


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fp, uid) with the fingerprint as a signed 64-bit number, and the row's identity."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64)), batch.column(2)], ["doc_id", "fp", "uid"])

    slim = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"), row_identity(key, text).alias("uid"))
    return slim.mapInArrow(work, "doc_id long, fp long, uid long")


def _golay() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of all 12-bit ends; by syndrome, the error patterns to the nearest codewords; their number."""

    def syndrome(x: int) -> int:
        for bit in range(22, 10, -1):
            if x >> bit & 1:
                x ^= GENERATOR << (bit - 11)
        return x

    high = np.array([syndrome(x << 11) for x in range(4096)], np.int64)
    errors, count = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            x = sum(1 << b for b in bits)
            s = high[x >> 11] ^ (x & 2047)
            # Up to three errors give the one nearest codeword. Patterns of four matter for words
            # three errors away from theirs, whose neighbours may be nearest to another codeword.
            if weight < 4 or errors[s, 0].item().bit_count() == 3:
                errors[s, count[s]] = x
                count[s] += 1
    return high, errors, count


#: Small tables that travel with the tasks.
SYNDROME, ERRORS, NEAR = _golay()


def near_codewords(segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For 23-bit words: positions and codeword indices, one pair for each key of a word."""
    s = SYNDROME[segment >> 11] ^ (segment & 2047)
    n = NEAR[s]
    row = np.repeat(np.arange(len(segment)), n)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    return row, (segment[row] ^ ERRORS[s[row], nth]) >> 11


def fuzzy_keys(fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and keys; fingerprints (unsigned) up to three bits apart share at least one key."""
    parts = [(fp & np.uint64((1 << 23) - 1)), (fp >> np.uint64(23)) & np.uint64((1 << 23) - 1), fp >> np.uint64(46)]
    a, b, c = parts = [p.astype(np.int64) for p in parts]
    near = [near_codewords(p) for p in parts]
    rows, keys = [], []

    def add(kind: int, row: np.ndarray, code: np.ndarray, exact: np.ndarray) -> None:
        rows.append(row)
        keys.append((kind << 40) | (exact[row] << 12) | code)

    pairs = [(x, y) for x in range(3) for y in range(3) if x != y]
    for kind, (x, y) in enumerate(pairs):  # one segment agrees, another differs in at most one bit
        add(kind, *near[y], parts[x])
    # One error in each segment: half of b and half of c agree.
    for kind, (half_b, half_c) in enumerate([(i, j) for i in (b >> 12, b & 4095) for j in (c >> 9, c & 511)], len(pairs)):
        add(kind, *near[0], half_b << 9 | half_c)
    return np.concatenate(rows), np.concatenate(keys)


def spanning_links(fp: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all numbers within ``distance`` bits of each other, at most one less than there are numbers."""
    links, rest, todo = [], np.arange(1, len(fp)), [0]
    while len(rest):
        if not todo:
            todo, rest = [rest[0]], rest[1:]
            continue
        i = todo.pop()
        close = np.bitwise_count(fp[rest] ^ fp[i]) <= distance
        if close.any():
            found = rest[close].tolist()
            links += [(i, j) for j in found]
            todo += found
            rest = rest[~close]
    return links


def _compare(distance: int):
    """Worker: reads (key, fp, rep) sorted by key, yields verified links between representatives."""

    def linked(key: np.ndarray, fp: np.ndarray, rep: np.ndarray) -> pa.RecordBatch:
        start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        size = np.diff(np.r_[start, len(key)])
        two = start[size == 2]
        two = two[np.bitwise_count(fp[two] ^ fp[two + 1]) <= distance]
        u, v = [rep[two]], [rep[two + 1]]
        for at, n in zip(start[size > 2].tolist(), size[size > 2].tolist()):
            if pairs := spanning_links(fp[at : at + n], distance):
                i, j = np.array(pairs).T + at
                u.append(rep[i])
                v.append(rep[j])
        found = np.unique(np.stack([np.concatenate(u), np.concatenate(v)], axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["u", "v"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(np.stack([batch.column(i).to_numpy() for i in range(3)]))
            if held[0][0, 0] == held[-1][0, -1]:
                continue  # all of one key so far
            rows = np.concatenate(held, axis=1)
            cut = np.searchsorted(rows[0], rows[0, -1])  # the last key may go on in the next batch
            yield linked(rows[0, :cut], rows[1, :cut].view(np.uint64), rows[2, :cut])
            held = [rows[:, cut:]]
        if held:
            rows = np.concatenate(held, axis=1)
            yield linked(rows[0], np.ascontiguousarray(rows[1]).view(np.uint64), rows[2])

    return work


def _check_distance(distance: int) -> None:
    if not 0 <= distance <= 3:
        raise ValueError("the keys find fingerprints up to 3 bits apart")


def near_duplicates(
    spark: SparkSession, docs: DataFrame, shingle: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, fp, component_id): the smallest doc_id reachable over fingerprints up to ``distance`` (at most 3) bits apart.

    Texts without words (null, empty, white space) have fingerprint zero and are linked like any
    other.  Documents with equal fingerprints are represented by the smallest doc_id before any
    comparison, so thousands of copies cost one row.  Documents with a null id join the
    component of their fingerprint but never name one.
    """
    _check_distance(distance)
    scratch = Scratch(spark, "simhash")
    prints = scratch.write(fingerprints(docs, shingle, key, text).drop("uid"), "prints")
    reps = scratch.write(prints.groupBy("fp").agg(F.min("doc_id").alias("rep")), "reps")
    return prints.join(_components(scratch, reps, distance), "fp").select("doc_id", "fp", "component_id")


def _components(scratch: Scratch, reps: DataFrame, distance: int) -> DataFrame:
    """(fp, component_id): the smallest ``rep`` reachable from each fingerprint of ``reps``."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp, rep = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            row, keys = fuzzy_keys(fp.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(fp[row]), pa.array(rep[row])], ["key", "fp", "rep"])

    keyed = reps.where(F.col("rep").isNotNull()).mapInArrow(spread, "key long, fp long, rep long")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_compare(distance), "u long, v long")
    groups = connected_components(scratch, links)
    named = reps.join(groups, F.col("rep") == F.col("node"), "left").select("fp", F.coalesce("component", "rep").alias("component_id"))
    return scratch.write(named, "named")


def keep_first(spark: SparkSession, docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id; columns unchanged.

    A document with a null doc_id stays only if no other of its group has one.  Different texts
    that share a doc_id are documents of their own; of rows equal in doc_id and text one stays.
    """
    _check_distance(distance)
    scratch = Scratch(spark, "simhash")
    prints = scratch.write(fingerprints(docs, shingle), "prints")
    # Fingerprints stand for themselves here, as ids may be null or repeated.
    reps = scratch.write(prints.select("fp", F.col("fp").alias("rep")).distinct(), "reps")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "uid")
    best = prints.groupBy("fp").agg(F.min(order).alias("best"))
    firsts = best.join(_components(scratch, reps, distance), "fp").groupBy("component_id").agg(F.min("best").alias("best"))
    packed = docs.select(row_identity().alias("uid"), F.struct(*docs.columns).alias("row"))
    return packed.join(firsts.select("best.uid"), "uid", "left_semi").dropDuplicates(["uid"]).select("row.*")
