"""Toxic passages: segments of maximal score over token log-odds.

Each token scores the log-odds that its text is toxic.  A linear scan finds the
segments whose sum cannot be raised by making them longer or shorter.  The best sums
of clean texts follow an extreme-value distribution, against which every segment is judged; what the
significant ones add up to becomes a probability.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcilia.shipping import ship_by_value

ship_by_value(__name__)

#: Most labelled documents that a model is fitted on, and slots of the hashed token table.
LABELLED, SLOTS = 40_000, 1 << 20
#: Features of a token from general to special: its first characters, then the whole of it.
PREFIXES = (3, 4, 5, 6)
#: Weight of the more general feature as a prior, in tokens, and the cost of each token of a segment.
PRIOR, DRIFT = 4.0, 1.0
REMEMBERED = 1_000_000
PUNCTUATION = ".,;:!?\"'()[]|*%$&#-"


def token_slots(token: str) -> list[int]:
    word = token.lower().strip(PUNCTUATION)
    parts = [f"{n}:{word[:n]}" for n in PREFIXES if len(word) > n] + [f"w:{word}"]
    return [zlib.crc32(p.encode()) % SLOTS for p in parts]


@dataclass
class Model:
    """Toxic and clean token counts per slot, and the calibration of segment sums."""

    toxic: np.ndarray
    clean: np.ndarray
    rate: float = 1.0  # of the extreme-value distribution
    size: float = 1.0
    slope: float = 1.0  # from evidence to probability
    shift: float = 0.0

    def token_score(self, token: str) -> float:
        """Log-odds of a token against those of all tokens, each feature with the one before as Dirichlet prior."""
        base = share = self.base
        for slot in token_slots(token):
            share = (self.toxic[slot] + PRIOR * share) / (self.toxic[slot] + self.clean[slot] + PRIOR)
        share = min(max(share, 1e-6), 1 - 1e-6)
        return float(np.log(share / (1 - share)) - np.log(base / (1 - base))) - DRIFT

    def prepare(self) -> Model:
        whole = self.toxic.sum() / max(self.toxic.sum() + self.clean.sum(), 1)
        self.base = float(min(max(whole, 1e-6), 1 - 1e-6))
        return self

    def evidence(self, segments: list[tuple[float, int, int]], n: int) -> float:
        """Sum over segments of how far each exceeds what a clean text of n tokens reaches by chance."""
        border = np.log(self.size * max(n, 1))
        return sum(max(0.0, self.rate * s - border) for s, _, _ in segments)

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * evidence + self.shift, -30, 30))))


def maximal_segments(scores: list[float]) -> list[tuple[float, int, int]]:
    """All maximal scoring segments as (sum, begin, end), in one pass (Ruzzo and Tompa).

    Each segment is kept with the running total before and after it.
    """
    found: list[tuple[float, float, int, int]] = []
    total = 0.0
    for at, score in enumerate(scores):
        before = total
        total += score
        if score <= 0:
            continue
        low, high, begin = before, total, at
        while found:
            # The nearest earlier segment that starts lower; those between stay behind it.
            j = len(found) - 1
            while j >= 0 and found[j][0] >= low:
                j -= 1
            if j < 0 or found[j][1] >= high:
                break
            low, begin = found[j][0], found[j][2]
            del found[j:]
        found.append((low, high, begin, at + 1))
    return [(high - low, begin, end) for low, high, begin, end in found]


class Scorer:
    """Scores texts; remembers tokens within a task."""

    def __init__(self, model: Model) -> None:
        self.model, self.known = model.prepare(), {}

    def segments(self, text: str | None) -> tuple[list[tuple[float, int, int]], int]:
        tokens = (text or "").split()
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for token in set(tokens).difference(known):
            known[token] = self.model.token_score(token)
        return maximal_segments([known[t] for t in tokens]), len(tokens)

    def score(self, text: str | None) -> float:
        return self.model.probability(self.model.evidence(*self.segments(text)))


def _counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of toxic and clean documents per slot: summed per task, then over tasks."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[toxic].update((text or "").split())
        table = np.zeros((2, SLOTS), np.int64)
        for toxic in (0, 1):
            for token, n in seen[toxic].items():
                for slot in token_slots(token):
                    table[toxic, slot] += n
        used = np.flatnonzero(table.any(axis=0))
        for at in range(0, len(used), 100_000):
            part = used[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(table[1, part]), pa.array(table[0, part])], ["slot", "toxic", "clean"])

    rows = docs.select("text", "toxic").mapInArrow(work, "slot long, toxic long, clean long").groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow()
    toxic, clean = np.zeros(SLOTS), np.zeros(SLOTS)
    toxic[rows["slot"].to_numpy()], clean[rows["slot"].to_numpy()] = rows["toxic"].to_numpy(), rows["clean"].to_numpy()
    return toxic, clean


def _calibrate(docs: DataFrame, model: Model) -> None:
    """Fit the extreme-value distribution on clean texts, then a logistic curve on all."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            found = [scorer.segments(t) for t in batch.column(0).to_pylist()]
            sums = [[s for s, _, _ in segments] for segments, _ in found]
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.list_(pa.float64())), pa.array([n for _, n in found]), batch.column(1)], ["sums", "n", "toxic"])

    rows = docs.select("text", "toxic").mapInArrow(work, "sums array<double>, n long, toxic int").toPandas()
    toxic = rows["toxic"].to_numpy() == 1
    best = np.array([max(s, default=0.0) for s in rows["sums"]])
    size = np.maximum(rows["n"].to_numpy(), 1)
    if toxic.all() or not toxic.any():
        model.shift = 10.0 if len(toxic) and toxic.all() else -10.0
        return
    # Gumbel: the spread gives the rate, the mean (less Euler's constant) the size.
    clean = best[~toxic]
    model.rate = float(np.pi / np.sqrt(6) / max(clean.std(), 0.05))
    model.size = float(np.exp(np.mean(model.rate * clean - np.log(size[~toxic])) - 0.5772))
    x = np.array([model.evidence([(v, 0, 0) for v in s], n) for s, n in zip(rows["sums"], size)])
    model.slope, model.shift = _logistic(x, toxic.astype(float))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve by Newton's method, with a weak pull towards zero."""
    scale = max(float(x.std()), 1e-9)
    rows, w = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2), rows.T @ (y - p) - 1e-3 * w)
        w += np.clip(step, -3, 3)
    return float(max(w[0], 0.0) / scale), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> Model:
    """Learn from labelled documents: (doc_id, toxic) and (doc_id, text).

    At most ``most`` labels are used, in an order that depends on doc_id alone.  Three in four
    documents give the token counts, the others the calibration.
    """
    sound = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64(F.lit("labels"), F.col("doc_id"))
    sample = sound.orderBy(order, "doc_id").limit(most).withColumn("check", F.pmod(order, F.lit(4)) == 0)
    # The sample has at most ``most`` short rows, so each task filters its documents by itself.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    model = Model(*_counts(texts.where("NOT check"))).prepare()
    _calibrate(texts.where("check"), model)
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every document; null and empty texts get the score of a text without evidence."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([scorer.score(t) for t in batch.column(1).to_pylist()], pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(work, "doc_id long, score double")


def passages(docs: DataFrame, model: Model, least: float = 0.0) -> DataFrame:
    """The significant toxic passages: (doc_id, begin, end, evidence, passage), positions in tokens."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found, n = scorer.segments(text)
                for s, begin, end in found:
                    if (e := scorer.model.evidence([(s, begin, end)], n)) > least:
                        words = list(re.finditer(r"\S+", text))[begin:end]
                        rows.append({"doc_id": key, "begin": begin, "end": end, "evidence": e, "passage": text[words[0].start() : words[-1].end()]})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("doc_id", pa.int64()), ("begin", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64()), ("passage", pa.string())]))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(work, "doc_id long, begin long, end long, evidence double, passage string")


def rate_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model that never saw a third of the labels (``held_out``)."""
    fold = lambda: F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    model = fit(docs, labels.where(~fold()))
    rated = score(docs, model)
    return rated.select("doc_id", F.coalesce(fold(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
