"""Log-probability of whole texts under a context-mixing language model.

Every word of a text is predicted bit by bit: predictors for hashed contexts (the words before it) are
mixed with the word's price without context, under logistic weights that are chosen by how much each
context has seen and refined online (``word_contexts``).  That price mixes the word's share of the corpus,
its share of texts of its kind, and its spelling, for which the same kind of mixing works on the last bytes.
All corpus counts stay in tables: words and contexts travel to the task that counts them, and their counts
back to the documents that use them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcilia.llm.common import Scratch
from reconcilia.llm.packing import key_rows, pack, packed_documents, unpack
from reconcilia.llm.word_contexts import CLASS_BITS, answers, context_gains, context_keys, joined_answers, key_places, key_requests, prior_odds, word_classes
from reconcilia.shipping import ship_by_value

ship_by_value(__name__)

#: Hashed contexts: the last 0 to 4 bytes of the word; slots of each table.
ORDERS, SLOT_BITS = 5, 18
SLOTS = 1 << SLOT_BITS
#: Kinds of text, told apart by their letters, and groups that a task finds on the way to them.
KINDS, GROUPS = 6, 24
#: Grid on which the final mixture is fitted: how spelling compares with counts, and how both counts compare.
SPELLING_CELLS, SHARE_CELLS = 33, 11
END = b" "
#: Bytes of text in a chunk, about: what a task holds at once follows this, not the size of the corpus.
CHUNK_BYTES = 12 << 20


@dataclass
class Speller:
    """Bit predictors (zeros and ones seen per context and slot) and their weights by known contexts and bit."""

    tables: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.full((ORDERS + 1, 8, ORDERS), 0.3))

    def log10(self, words: list[bytes]) -> np.ndarray:
        """Log-probability of each word and its end."""
        out = [np.zeros(0)]
        for part in _blocks(words):
            steps, which, _, start = spelling_steps(part)
            price = np.zeros(len(steps))
            for b, bit, slots in _bits(steps):
                p = self._mixed(*self._inputs(slots), b)
                price += np.log10(np.where(bit, p, 1 - p))
            out.append(np.add.reduceat(price[which], start))
        return np.concatenate(out)

    def learn(self, words: list[bytes], rate: float = 0.1, batch: int = 2048) -> None:
        """Refine the weights online, a small batch of spelling steps after the other.

        The tables know these words, so each step is predicted as if it had been seen once less.
        """
        for part in _blocks(words):
            steps, _, count, _ = spelling_steps(part)
            order = np.random.default_rng(len(steps)).permutation(len(steps))
            for at in range(0, len(order), batch):
                i = order[at : at + batch]
                for b, bit, slots in _bits(steps[i]):
                    inputs, gate = self._inputs(slots, bit)
                    error = count[i] * (bit - self._mixed(inputs, gate, b))
                    total = np.maximum(np.bincount(gate, count[i], ORDERS + 1), 1)
                    for o in range(ORDERS):
                        self.weights[:, b, o] += rate * np.bincount(gate, error * inputs[o], ORDERS + 1) / total

    def _inputs(self, slots: list[np.ndarray], known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of a set bit in each context, and the number of contexts seen at least twice."""
        zeros, ones = (np.stack([self.tables[o, bit, s] for o, s in enumerate(slots)]) for bit in (0, 1))
        if known is not None:
            zeros, ones = np.maximum(zeros - (1 - known), 0), np.maximum(ones - known, 0)
        return np.log((ones + 0.4) / (zeros + 0.4)), (zeros + ones >= 2).sum(axis=0)

    def _mixed(self, inputs: np.ndarray, gate: np.ndarray, b: int) -> np.ndarray:
        """Probability that a bit is set, by the weights of its gate."""
        return 1 / (1 + np.exp(-np.clip((self.weights[gate, b].T * inputs).sum(axis=0), -12, 12)))


def _blocks(words: list[bytes], most: int = 1 << 16) -> Iterator[list[bytes]]:
    for at in range(0, len(words), most):
        yield words[at : at + most]


def spelling_steps(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct steps of spelling: a byte after the last bytes before it in its word.

    Returns them with the step of every byte of the words and their ends, the number of
    bytes with each step, and where each word begins.  A step is priced once for all words that share it.
    """
    size = np.array([len(w) + 1 for w in words])
    start = np.cumsum(size) - size
    data = np.frombuffer(END.join(words) + END, np.uint8)
    inside = np.arange(len(data)) - np.repeat(start, size)
    step = data.astype(np.int64)
    for o in range(1, ORDERS):
        step[o:] |= np.where(inside[o:] >= o, data[:-o], 0).astype(np.int64) << 8 * o
    which, steps = pd.factorize(step)
    return steps, which, np.bincount(which, minlength=len(steps)), start


def _bits(steps: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """Bit by bit: number of the bit, bits, and the slot of each context."""
    byte, shift = steps & 255, np.uint64(64 - SLOT_BITS)
    before = (steps >> 8).astype(np.uint64)
    context = [((before & np.uint64((1 << 8 * o) - 1)) + np.uint64(o)) * np.uint64(0x9E3779B97F4A7C15) for o in range(ORDERS)]
    for b in range(8):
        node = ((byte | 256) >> (8 - b)).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        yield b, (byte >> (7 - b)) & 1, [((c ^ node) * np.uint64(0xBF58476D1CE4E5B9) >> shift).astype(np.int64) for c in context]


def text_words(data: bytes) -> list[bytes]:
    """Words with A-Z in lower case, and the empty word for the end of the text."""
    return [*data.lower().split(), b""]


def _profile(data: bytes) -> np.ndarray:
    """Square roots of the shares of each byte."""
    count = np.bincount(np.frombuffer(data.lower(), np.uint8), minlength=256)
    return np.sqrt(count / max(len(data), 1))


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x**2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres**2).sum(axis=1)


def cluster(x: np.ndarray, weight: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``most`` centres of weighted points, with the weight around each."""
    centres = x[[weight.argmax()]]
    while len(centres) < min(most, len(x)):  # start far apart
        far = _distances(x, centres).min(axis=1) * weight
        if far.max() <= 1e-9:
            break
        centres = np.vstack([centres, x[far.argmax()]])
    for _ in range(10):
        near = _distances(x, centres).argmin(axis=1)
        total = np.bincount(near, weight, len(centres))
        member = np.zeros((len(centres), len(x)))
        member[near, np.arange(len(x))] = weight
        centres, total = (member @ x)[total > 0] / total[total > 0, None], total[total > 0]
    return centres, total


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Worker: groups of the texts of a task; those found so far join each new lot of texts as weighted points."""
    centres, weight, number = np.zeros((0, 256)), np.zeros(0), 0
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            number = part.column(0)[0].as_py() % 64
            x = np.stack([_profile(t) for t in part.column(1).to_pylist()])
            centres, weight = cluster(np.vstack([centres, x]), np.r_[weight, np.ones(len(x))], GROUPS)
    if len(weight):
        yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([pack(centres, weight)], pa.binary())], ["key", "data"])


def _regrouped(frame: pd.DataFrame) -> pd.DataFrame:
    centres, weight = np.zeros((0, 256)), np.zeros(0)
    for more, n in map(unpack, frame["data"]):
        centres, weight = cluster(np.vstack([centres, more]), np.r_[weight, n], GROUPS)
    return pd.DataFrame({"key": [0], "data": [pack(centres, weight)]})


def _kinds(docs: DataFrame) -> np.ndarray:
    """Centres of the kinds of text, from all texts: grouped by task, then over tasks."""
    rows = "key long, data binary"
    found = docs.select("uid", "text").mapInArrow(_grouped, rows).groupBy("key").applyInPandas(_regrouped, rows).collect()
    if not found:
        return np.zeros((1, 256))
    parts = [unpack(r["data"]) for r in found]
    return cluster(np.vstack([c for c, _ in parts]), np.concatenate([n for _, n in parts]), KINDS)[0]


def _checksums(words: list[bytes]) -> np.ndarray:
    return np.array([zlib.crc32(w) for w in words], np.int64)


def _chunk_words(texts: list[bytes], buckets: int) -> tuple[list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of one chunk of documents by bucket, in sorted order; for every token its word's place among them and its checksum; tokens of each text."""
    # Each distinct word is held once, however often the chunk repeats it.
    known: dict[bytes, int] = {}
    codes = [np.array([known.setdefault(w, len(known)) for w in text_words(t)], np.int32) for t in texts]
    size, codes, words = np.array([len(c) for c in codes]), np.concatenate(codes), np.array([*known], object)
    order = np.array(sorted(range(len(words)), key=words.__getitem__), np.int64)
    checks = _checksums(words)
    bucket = checks % buckets
    order = order[np.argsort(bucket[order], kind="stable")]
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    return [words[order[i:j]].tolist() for i, j in zip(cuts[:-1], cuts[1:])], place[codes], checks[codes], size


def _kind(text: bytes, centres: np.ndarray) -> int:
    return int(((centres - _profile(text)) ** 2).sum(axis=1).argmin())


def _gather(centres: np.ndarray, buckets: int):
    def work(frame: pd.DataFrame) -> pd.DataFrame:
        parts = [unpack(d) for d in frame["data"]]
        texts = [t for _, _, own in parts for t in own]
        by_bucket, at, checks, size = _chunk_words(texts, buckets)
        ends = np.cumsum([len(words) for words in by_bucket])
        trains = np.repeat(np.concatenate([p[1] for p in parts]).astype(bool), size)
        kind = np.repeat([_kind(t, centres) for t in texts], size)
        counts = np.bincount((kind * ends[-1] + at)[trains], minlength=len(centres) * ends[-1]).reshape(len(centres), -1)
        chunk = int(frame["key"].iloc[0])
        rows = [(b, pack(chunk, b" ".join(words), own)) for b, (words, own) in enumerate(zip(by_bucket, np.split(counts, ends[:-1], axis=1))) if words]
        del parts, texts, by_bucket, at, kind, counts
        # Contexts have buckets of their own, numbered after those of words.
        rows += [(buckets + b, data) for b, data in key_requests(chunk, context_keys(checks, size), buckets, trains)]
        return pd.DataFrame(rows, columns=["key", "data"])

    return work


def _count(buckets: int):
    def work(frame: pd.DataFrame) -> pd.DataFrame:
        """One row per bucket: its distinct words with their counts by kind, and where each chunk's words are among them; or its contexts' answers."""
        key, parts = int(frame["key"].iloc[0]), [unpack(d) for d in frame["data"]]
        if key >= buckets:
            return pd.DataFrame({"key": [key], "words": [None], "places": [pack(answers(key - buckets, parts))], "stats": [None]})
        listed = [p[1].split(b" ") for p in parts]
        words = sorted(set().union(*listed))
        where = {w: i for i, w in enumerate(words)}
        total = np.zeros((len(parts[0][2]), len(words)), np.int64)
        places = []
        for (chunk, _, counts), own in zip(parts, listed):
            at = np.array([where[w] for w in own])
            total[:, at] += counts
            places.append((chunk, at.astype(np.int32)))
        seen = total.sum(axis=0)
        stats = [seen.sum(), (seen > 0).sum(), (seen == 1).sum(), *total.sum(axis=1)]
        return pd.DataFrame({"key": [key], "words": [pack(b" ".join(words), total)], "places": [pack(places)], "stats": [np.array(stats, np.int64)]})

    return work


def _words(data: bytes) -> tuple[list[bytes], np.ndarray]:
    joined, total = unpack(data)
    return joined.split(b" "), total


def _context_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Zeros and ones per slot over the distinct words of a task: spelling is for words that are new or rare."""
    table, salt = np.zeros((ORDERS, 2, SLOTS), np.int64), 0
    for batch in batches:
        for key, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words, total = _words(data)
            seen, salt = total.sum(axis=0), key % 64
            words = [w for w, n in zip(words, seen.tolist()) if n]
            for part in _blocks(words):
                steps, _, count, _ = spelling_steps(part)
                for _, bit, slots in _bits(steps):
                    for o, slot in enumerate(slots):
                        np.add.at(table[o], (bit, slot), count)
    yield pa.RecordBatch.from_arrays([pa.array([o * 64 + salt for o in range(ORDERS)]), pa.array([pack(t) for t in table], pa.binary())], ["key", "data"])


def _summed(frame: pd.DataFrame) -> pd.DataFrame:
    total = unpack(frame["data"].iloc[0])[0]
    for data in frame["data"].iloc[1:]:
        total = total + unpack(data)[0]
    return pd.DataFrame({"key": [int(frame["key"].iloc[0]) // 64 * 64], "data": [pack(total)]})


def _trained(tables: np.ndarray):
    """Worker: weights after one pass over the words of a task, with the number of words."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller, n = Speller(tables), 0
        for batch in batches:
            for data in batch.column(0).to_pylist():
                words, total = _words(data)
                seen = total.sum(axis=0)
                learned = [w for w, count in zip(words, seen.tolist()) if count]
                speller.learn(learned)
                n += len(learned)
        yield pa.RecordBatch.from_arrays([pa.array([speller.weights.ravel()], pa.list_(pa.float64())), pa.array([n])], ["weights", "n"])

    return work


def mixture_cells(counts: np.ndarray, spelled: np.ndarray, kinds: np.ndarray, total: int) -> np.ndarray:
    """Training tokens of a bucket summed on a small grid: their number and their three predictions.

    Each occurrence is predicted from all others: by the word's share among its kind, its share of the corpus, and its spelling.
    """
    kind, word = np.nonzero(counts)
    n = counts[kind, word]
    p = np.stack([(n - 1) / kinds[kind], (counts.sum(axis=0)[word] - 1) / max(total, 1), 10.0 ** spelled[word]]) + 1e-300
    known = p[0] + p[1]
    half = SPELLING_CELLS // 2
    cell = np.clip(np.rint(2 * np.log10(p[2] / known)), -half, half).astype(np.int64) + half
    cell = (kind * SPELLING_CELLS + cell) * SHARE_CELLS + np.rint((SHARE_CELLS - 1) * p[0] / known).astype(np.int64)
    p /= p.sum(axis=0)  # only their proportions matter
    return np.concatenate([np.bincount(cell, w, len(kinds) * SPELLING_CELLS * SHARE_CELLS) for w in (n, *(p * n))])


def class_shares(words: list[bytes], counts: np.ndarray, spelled: np.ndarray) -> np.ndarray:
    """Training tokens of each class of words by kind of text, and the summed spelling of its training words."""
    classes, seen = word_classes(_checksums(words)), counts.sum(axis=0) > 0
    return np.concatenate([np.bincount(classes, w, 1 << CLASS_BITS) for w in (*counts, seen * 10.0**spelled)])


def class_odds(shares: np.ndarray, kinds: np.ndarray, total: int, weights: np.ndarray) -> np.ndarray:
    """Log-odds of the bits of a class without context, by kind of text: what the prices of its words add up to."""
    *counts, spelled = shares.reshape(len(kinds) + 1, -1)
    spelled = spelled + max(1 - spelled.sum(), 0) / len(spelled)  # new words are spread over all classes
    every = sum(counts) / max(total, 1)
    return np.stack([prior_odds(w[0] * c / n + w[1] * every + w[2] * spelled) for w, c, n in zip(weights, counts, kinds)])


def mixture(cells: np.ndarray, kinds: int) -> np.ndarray:
    """For each kind, weights of the three predictions, by expectation maximisation over the grid."""
    out = np.tile([0.6, 0.3, 0.1], (kinds, 1))
    for k, (n, *p) in enumerate(cells.reshape(4, kinds, -1).swapaxes(0, 1)):
        p, n = np.stack(p)[:, n > 0] / n[n > 0], n[n > 0]
        for _ in range(100 if len(n) else 0):
            part = out[k][:, None] * p
            part /= np.maximum(part.sum(axis=0), 1e-300)
            out[k] = np.maximum((part * n).sum(axis=1) / n.sum(), 1e-4)
            out[k] /= out[k].sum()
    return out


def _spelled(speller: Speller, kinds: np.ndarray, total: int):
    """Worker: counts and spelling of the words of each bucket, and its part of the grid."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, data, places in zip(*(c.to_pylist() for c in batch.columns)):
                words, counts = _words(data)
                spelled = speller.log10(words).astype(np.float32)
                columns = [pa.array([key]), pa.array([pack(counts, spelled)], pa.binary()), pa.array([places], pa.binary()), pa.array([pack(np.r_[mixture_cells(counts, spelled, kinds, total), class_shares(words, counts, spelled)])], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "facts", "places", "cells"])

    return work


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Worker: for each chunk, counts and spelling of its words in this bucket."""
    for batch in batches:
        for key, facts, places in zip(*(c.to_pylist() for c in batch.columns)):
            counts, spelled = unpack(facts)
            rows = [(chunk, pack(key, (counts[:, at], spelled[at]))) for chunk, at in unpack(places)[0]]
            yield key_rows(rows)


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Worker: the answers of a bucket of contexts, one row per chunk."""
    for batch in batches:
        for places in batch.column(0).to_pylist():
            for row in unpack(places)[0]:
                yield key_rows([row])


def _scored(centres: np.ndarray, buckets: int, stats: np.ndarray, weights: np.ndarray, odds: np.ndarray):
    """Worker: scores the documents of one chunk."""
    total, distinct, kinds = int(stats[0]), int(stats[1]), np.maximum(stats[3:], 1)

    def work(frame: pd.DataFrame) -> pd.DataFrame:
        parts = [unpack(d) for d in frame["data"]]
        texts = [p for p in parts if len(p) == 3]
        facts = dict(p for p in parts if len(p) == 2)
        if not texts:
            return pd.DataFrame({"uid": [], "n_tokens": [], "n_known": [], "base_score": [], "score": []})
        uid, trains = (np.concatenate([p[i] for p in texts]) for i in (0, 1))
        order, own = np.argsort(uid, kind="stable"), [t for p in texts for t in p[2]]
        uid, trains, own = uid[order], trains[order].astype(bool), [own[i] for i in order]  # the same order in every run
        by_bucket, at, checks, size = _chunk_words(own, buckets)
        used = [b for b in range(buckets) if by_bucket[b]]
        counts = np.concatenate([facts[b][0] for b in used], axis=1)
        spelled = 10.0 ** np.concatenate([facts[b][1] for b in used]).astype(float)
        seen = counts.sum(axis=0)
        base = np.log10((seen + 0.5) / (total + 0.5 * (distinct + 1)))
        price = np.log10(weights[:, [0]] * counts / kinds[:, None] + weights[:, [1]] * seen / max(total, 1) + weights[:, [2]] * spelled + 1e-300)
        kind = np.repeat([_kind(t, centres) for t in own], size)
        places = key_places(context_keys(checks, size))
        gain = context_gains(places, *joined_answers([p for p in parts if len(p) == 4]), word_classes(checks), kind, np.repeat(trains, size), odds)
        summed = [np.add.reduceat(x, np.cumsum(size) - size) for x in ((seen[at] > 0).astype(np.int64), base[at], price[kind, at] + gain)]
        # The kind of a text is part of its code.
        return pd.DataFrame({"uid": uid, "n_tokens": size, "n_known": summed[0], "base_score": summed[1], "score": summed[2] - np.log10(len(centres))})

    return work


def score_texts(spark: SparkSession, docs: DataFrame, trains: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document with a model learned from those where ``trains`` is true.

    Returns the key with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (a word-count model),
    ``score`` (both log10 probabilities) and ``bits_per_byte``.  Null texts are empty: one
    token, the end.  Rows equal in key and text share their score.  The contexts of a training text's words
    are counted without the word being predicted.  The weights of contexts are refined by each task over the
    training texts of its chunk, so scores differ slightly with the number of chunks.
    """
    scratch = Scratch(spark, "language-model")
    body = F.coalesce(F.col(text), F.lit(""))
    held = docs.agg(F.sum(F.octet_length(body).cast("long"))).first()[0] or 0
    parts = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")), -(-held // CHUNK_BYTES))
    uid = F.xxhash64(F.col(key), body)
    slim = docs.select(uid.alias("uid"), F.coalesce(trains, F.lit(False)).cast("long").alias("trains"), body.cast("binary").alias("text"))
    centres = _kinds(slim.where("trains = 1"))
    rows = "key long, data binary"
    texts = slim.mapInArrow(packed_documents(parts), rows)
    words = texts.groupBy("key").applyInPandas(_gather(centres, parts), rows)
    counted = scratch.write(words.groupBy("key").applyInPandas(_count(parts), "key long, words binary, places binary, stats array<long>"), "words")
    contexts, counted = counted.where("words is null"), counted.where("words is not null")
    stats = np.array(counted.select(F.posexplode("stats").alias("at", "n")).groupBy("at").agg(F.sum("n")).orderBy("at").toPandas().iloc[:, 1], np.int64)
    if not len(stats):
        stats = np.zeros(3 + len(centres), np.int64)
    # Tables of fixed size: summed in two steps, then sent to every task.
    tables = counted.select("key", "words").mapInArrow(_context_counts, rows).groupBy("key").applyInPandas(_summed, rows).groupBy("key").applyInPandas(_summed, rows).toPandas()
    seen = np.zeros((ORDERS, 2, SLOTS), np.float32)
    for at, data in zip(tables["key"], tables["data"]):
        seen[at // 64] = unpack(data)[0]
    speller = Speller(seen)
    trained = counted.select("words").mapInArrow(_trained(speller.tables), "weights array<double>, n long").where("n > 0")
    mean = trained.select(F.posexplode("weights").alias("at", "w"), "n").groupBy("at").agg(F.sum(F.col("w") * F.col("n")) / F.sum("n")).orderBy("at").toPandas()
    if len(mean):
        speller.weights = mean.iloc[:, 1].to_numpy().reshape(speller.weights.shape)
    spelled = counted.select("key", "words", "places").mapInArrow(_spelled(speller, np.maximum(stats[3:], 1), int(stats[0])), "key long, facts binary, places binary, cells binary")
    spelled = scratch.write(spelled, "spelled")
    cells = spelled.select((F.col("key") % 64).alias("key"), F.col("cells").alias("data")).groupBy("key").applyInPandas(_summed, rows).groupBy("key").applyInPandas(_summed, rows).collect()
    summed, kinds = unpack(cells[0]["data"])[0] if cells else np.zeros((5 * len(centres) + 1) << CLASS_BITS), len(centres)
    cut = len(summed) - ((kinds + 1) << CLASS_BITS)
    weights = mixture(summed[:cut], kinds)
    odds = class_odds(summed[cut:], np.maximum(stats[3:], 1), int(stats[0]), weights)
    facts = spelled.select("key", "facts", "places").mapInArrow(_dealt, rows).union(contexts.select("places").mapInArrow(_answered, rows))
    scored = texts.union(facts).groupBy("key").applyInPandas(_scored(centres, parts, stats, weights, odds), "uid long, n_tokens long, n_known long, base_score double, score double")
    scored = scratch.write(scored.dropDuplicates(["uid"]), "scored")
    scratch.drop("words", "spelled")
    named = docs.select(F.col(key).alias(key), uid.alias("uid"), F.octet_length(body).alias("size"))
    bits = -F.col("score") / float(np.log10(2)) / F.greatest(F.col("size"), F.lit(1))
    return named.join(scored, "uid").select(key, "n_tokens", "n_known", F.lit(int(stats[0])).alias("train_tokens"), "base_score", "score", bits.alias("bits_per_byte"))
