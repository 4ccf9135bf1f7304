"""A text classifier of averaged word vectors, for document quality.

Each word, each run of characters inside it and each pair of neighbouring words has a learned vector, found by
hashing.  A text is the average of its vectors, and a softmax layer tells its class.  The vectors are
trained by stochastic gradient descent.  For scoring, each vector shrinks to one number, as
the layer is linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconcilia.shipping import ship_by_value

ship_by_value(__name__)

#: Most labelled documents that a model is fitted on.
LABELLED = 8000
#: Hashed vectors, and numbers in each.
SLOTS, SIZE = 1 << 18, 8
#: Lengths of the character runs, with "<" and ">" around each word.
RUNS = (3, 4, 5)
#: Texts seen in training: few labels are gone through more often.
STEPS, RATE = 16_000, 0.5
#: Vectors of the end of every text, and of a word that follows itself.
END, AGAIN = 0, 1
#: Words that a task remembers, and words of texts that it works on at once.
REMEMBERED, TOGETHER = 1_000_000, 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def _slot(hashes: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        spread = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return 2 + ((spread >> np.uint64(20)) % np.uint64(SLOTS - 2)).astype(np.int64)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(word number, slot) of every word itself and of all character runs inside it."""
    shown = "".join(f"<{w.decode()}>" for w in words)
    codes = np.frombuffer(shown.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    size = np.fromiter((len(w.decode()) + 2 for w in words), np.int64, len(words))
    word = np.repeat(np.arange(len(words)), size)
    numbers, slots = [np.arange(len(words))], [_slot(word_hashes(words))]
    with np.errstate(over="ignore"):
        for n in RUNS:
            count = max(len(codes) - n + 1, 0)
            inside = np.flatnonzero(word[:count] == word[n - 1 : n - 1 + count])
            run = np.full(len(inside), n, np.uint64)
            for i in range(n):
                run = run * MIX + codes[inside + i]
            numbers.append(word[inside])
            slots.append(_slot(run))
    return np.concatenate(numbers), np.concatenate(slots)


def pair_slots(hashes: np.ndarray) -> np.ndarray:
    """Slots of all neighbouring words."""
    with np.errstate(over="ignore"):
        slots = _slot(hashes[:-1] * MIX + hashes[1:])
    return np.where(hashes[:-1] == hashes[1:], AGAIN, slots)


def text_features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Slots of a text and how much each counts; together they count 1."""
    words = (text or b"").split()
    known, place, count = np.unique(np.array(words, object), return_inverse=True, return_counts=True)
    slots, n = [np.array([END])], [np.ones(1)]
    if words:
        number, slot = word_features(list(known))
        pairs = pair_slots(word_hashes(list(known))[place])
        slots += [slot, pairs]
        n += [count[number], np.ones(len(pairs))]
    found, at = np.unique(np.concatenate(slots), return_inverse=True)
    share = np.bincount(at, np.concatenate(n))
    return found.astype(np.int32), (share / share.sum()).astype(np.float32)


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = STEPS, rate: float = RATE, seed: int = 1) -> np.ndarray:
    """Learn vectors and softmax layer, one text at a time; returns the log-odds that each slot stands for."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (SLOTS, SIZE)).astype(np.float32)
    layer, epochs = np.zeros((2, SIZE), np.float32), -(-steps // max(len(examples), 1))
    for step, i in enumerate(chain.from_iterable(rng.permutation(len(examples)) for _ in range(epochs))):
        slots, share = examples[i]
        used = vectors[slots]
        mean = share @ used
        power = np.exp(layer @ mean - (layer @ mean).max())
        off = power / power.sum()
        off[labels[i]] -= 1
        off *= rate * (1 - step / (epochs * len(examples)))
        vectors[slots] = used - np.outer(share, off @ layer)
        layer -= np.outer(off, mean)
    return vectors @ (layer[1] - layer[0])


def fit(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text", most: int = LABELLED) -> np.ndarray:
    """Train on the documents with a label of 0 or 1, at most ``most`` of them in an order that depends on the key alone."""
    sound = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(F.col(key).cast("long").alias("id")).agg(F.max(label).cast("int").alias("label"))
    sample = sound.orderBy(F.xxhash64(F.lit("labels"), "id"), "id").limit(most)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text")).join(F.broadcast(sample), "id")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(t) for t in batch.column(1).to_pylist()]
            parts = [pa.array([f[0] for f in found], pa.list_(pa.int32())), pa.array([f[1] for f in found], pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *parts], ["id", "label", "slots", "share"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            lists = [[a.values.to_numpy().copy() for a in batch.column(i)] for i in (2, 3)]
            rows += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), *lists)
        rows.sort(key=lambda r: (r[0], len(r[2]), float(r[3][0])))
        odds = train([r[2:] for r in rows], np.array([r[1] for r in rows], int))
        yield pa.RecordBatch.from_arrays([pa.array([odds.astype(np.float32).tobytes()], pa.binary())], ["odds"])

    # Training goes from text to text, so the bounded sample meets in one task.  The driver gets one number per slot.
    features = texts.mapInArrow(work, "id long, label int, slots array<int>, share array<float>")
    model = features.repartition(1).mapInArrow(learn, "odds binary").collect()
    return np.frombuffer(model[0].odds, np.float32) if model else np.zeros(SLOTS, np.float32)


class _Words(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Scorer:
    """Scores texts; the part of each word is worked out once within a task."""

    def __init__(self, odds: np.ndarray) -> None:
        self.odds = odds
        self.forget()

    def forget(self) -> None:
        self.words, self.hashes, self.sums, self.counts = _Words(), np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)

    def learn(self) -> None:
        new = list(self.words)[len(self.hashes) :]
        if new:
            number, slot = word_features(new)
            self.hashes = np.r_[self.hashes, word_hashes(new)]
            self.sums = np.r_[self.sums, np.bincount(number, self.odds[slot], len(new))]
            self.counts = np.r_[self.counts, np.bincount(number, minlength=len(new))]

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        if len(self.words) > REMEMBERED:
            self.forget()
        split = [(t or b"").split() for t in texts]
        size = np.array([len(s) for s in split])
        ids = np.fromiter(map(self.words.__getitem__, chain.from_iterable(split)), np.int64, int(size.sum()))
        self.learn()
        text = np.repeat(np.arange(len(texts)), size)
        within = np.flatnonzero(text[1:] == text[:-1])
        pairs = self.odds[pair_slots(self.hashes[ids])][within] if len(ids) else np.zeros(0)
        total = np.bincount(text, self.sums[ids], len(texts)) + np.bincount(text[within], pairs, len(texts)) + self.odds[END]
        count = np.bincount(text, self.counts[ids], len(texts)) + np.maximum(size - 1, 0) + 1
        return 1 / (1 + np.exp(-np.clip(total / count, -30, 30)))


def score(docs: DataFrame, odds: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) for every document: the probability of class 1."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(odds)
        for batch in batches:
            texts, begin, held, found = batch.column(1).to_pylist(), 0, 0, []
            for at, value in enumerate(texts, 1):
                held += len(value or b"")
                if held > 4 * TOGETHER or at == len(texts):
                    found.append(scorer.scores(texts[begin:at]))
                    begin, held = at, 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found) if found else np.zeros(0))], ["doc_id", "score"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text")).mapInArrow(work, "doc_id long, score double")


def held_out(key: Column) -> Column:
    """A fifth of the ids; never true for null."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def rate_documents(docs: DataFrame, labels: DataFrame, label: str = "quality", least: float = 0.3) -> DataFrame:
    """Score all documents with a model that never saw a fifth of the labels: (doc_id, held_out, score, predicted).

    Null and empty texts get the score that short labelled texts lead to.  Labels count once per id (the larger one if
    they differ), repeated documents each get a row, and without labels every score is 0.5.
    An empty table gives no rows; other columns are ignored.
    """
    odds = fit(docs, labels.where(~held_out(F.col("doc_id"))), label)
    return score(docs, odds).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
