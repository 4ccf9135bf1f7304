"""Passages repeated across documents, found with longest-previous-factor arrays.

A byte goes when a string of ``LENGTH`` bytes around it also starts in a document with a
smaller id.  Only text that can repeat is compared: every such string has
a rarest piece (its smallest hashed k-gram), equal strings have the same one, and text
whose pieces occur in a single document is left out early.  What remains is sent, cut into
strings with one such piece, to the task that holds all strings with that piece.  There the suffixes
are sorted, and for each the nearest suffixes from smaller documents, before and after it
in that order, are its longest earlier matches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcilia.llm.common import Scratch, words_of
from reconcilia.llm.packing import key_rows, pack, packed_documents, text_groups, unpack
from reconcilia.shipping import ship_by_value

ship_by_value(__name__)

#: Length of the strings that count as repeats, and of the pieces that represent them.
LENGTH, PIECE = 50, 24
#: Longest run of strings sent as one.
RUN = 4096
BASE = 0x9E3779B97F4A7C15


def rolling_hash(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from every position, by joining hashes of half the length."""
    parts, power, n = {1: data.astype(np.uint64) + np.uint64(1)}, {1: np.uint64(BASE)}, 1
    with np.errstate(over="ignore"):
        while 2 * n <= length:
            parts[2 * n] = parts[n][:-n] * power[n] + parts[n][n:]
            power[2 * n] = power[n] * power[n]
            if not length & n:
                del parts[n]  # not needed again
            n *= 2
        out, done = parts[n], n
        while done < length:
            n = 1 << ((length - done).bit_length() - 1)
            size = min(len(out), len(parts[n]) - done)
            out = out[:size] * power[n] + parts[n][done : done + size]
            done += n
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with the same rarest piece: (piece, text number, begin, strings), and all bytes.

    ``begin`` is a position in the joined bytes.
    """
    size = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts) + bytes(2 * LENGTH), np.uint8)
    least, n, width = rolling_hash(data, PIECE), 1, LENGTH - PIECE + 1
    while 2 * n <= width:
        least = np.minimum(least[:-n], least[n:])
        n *= 2
    if width > n:
        least = np.minimum(least[: n - width], least[width - n :])
    count = np.maximum(size - LENGTH + 1, 0)  # strings of each text
    text = np.repeat(np.arange(len(texts)), count)
    at = np.arange(len(text)) + np.repeat(np.cumsum(size) - size - (np.cumsum(count) - count), count)
    piece = least[at]
    new = np.ones(len(at), bool)
    new[1:] = (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    long = np.diff(np.r_[begin, len(at)])
    if len(long) and long.max() > RUN:
        begin = np.concatenate([np.arange(b, b + n, RUN) for b, n in zip(begin, long)])
        long = np.diff(np.r_[begin, len(at)])
    return piece[begin], text[begin], at[begin], long, data


def string_hashes(data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """One hash for each of the given stretches of bytes."""
    out = np.zeros(len(begin), np.uint64)
    if not len(begin):
        return out
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(int(size.max()), BASE, np.uint64))
        for i in _blocks(size):
            n = size[i]
            start = np.cumsum(n) - n
            inside = np.arange(int(n.sum())) - np.repeat(start, n)
            out[i] = np.add.reduceat((data[np.repeat(begin[i], n) + inside].astype(np.uint64) + np.uint64(1)) * powers[inside], start)
        out = (out ^ (out >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(29)) ^ size.astype(np.uint64)


def _blocks(size: np.ndarray, most: int = 1 << 20) -> Iterator[slice]:
    """Slices of neighbouring stretches with about ``most`` bytes together, to bound the memory in use."""
    end = np.cumsum(size)
    cuts = np.unique(np.r_[0, np.searchsorted(end, np.arange(most, int(end[-1]), most)) + 1, len(size)])
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        yield slice(a, b)


def hashes_at(data: np.ndarray, at: np.ndarray, most: int = 1 << 20) -> np.ndarray:
    """Hash of the ``LENGTH`` bytes from each of the given positions, which ascend."""
    out = np.zeros(len(at), np.uint64)
    for begin in range(int(at[0]), int(at[-1]) + 1, most) if len(at) else ():
        i = slice(*np.searchsorted(at, [begin, begin + most]))
        if i.start < i.stop:
            out[i] = rolling_hash(data[begin : begin + most + LENGTH], LENGTH)[at[i] - begin]
    return out


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """Position of the nearest smaller value before each value, or -1, by following the pointers of those passed over."""
    at = np.arange(-1, len(values) - 1)
    todo = np.flatnonzero(at >= 0)
    while len(todo):
        todo = todo[(at[todo] >= 0) & (values[at[todo]] >= values[todo])]
        at[todo] = at[at[todo]]
    return at


def earlier_matches(data: np.ndarray, begin: np.ndarray, count: np.ndarray, doc: np.ndarray, most: int = 1 << 20) -> np.ndarray:
    """For each suffix, stretch by stretch: whether a smaller document has its first ``LENGTH`` bytes too.

    Stretch i holds the ``count[i]`` suffixes from ``begin[i]`` on, of document ``doc[i]``.  The stretches ascend and don't overlap.
    Equal strings have equal hashes, so suffixes are compared by ranges of their hash, about ``most`` at a time.
    """
    first, total = np.cumsum(count) - count, int(count.sum())
    hashed = np.empty(total, np.uint64)
    for i in _blocks(count) if total else ():
        hashed[first[i.start] : first[i.stop - 1] + count[i.stop - 1]] = hashes_at(data, _positions(begin[i], count[i]))
    parts = min(1 + total // most, 1 << 16)
    part = ((hashed >> np.uint64(40)) % np.uint64(parts)).astype(np.uint16)
    found = np.zeros(total, bool)
    for k in range(parts):
        at = np.flatnonzero(part == k)
        # Only suffixes whose first bytes occur twice need to be sorted.
        order = np.argsort(hashed[at])
        same = hashed[at[order[1:]]] == hashed[at[order[:-1]]]
        at = np.sort(at[order[np.r_[same, False] | np.r_[False, same]]]) if len(at) > 1 else at[:0]
        stretch = np.searchsorted(first, at, "right") - 1
        found[at] = _smaller_matches(data, begin[stretch] + at - first[stretch], doc[stretch])
    return found


def _positions(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All positions of the given stretches, one after the other."""
    return np.arange(int(count.sum())) + np.repeat(begin - np.cumsum(count) + count, count)


def _smaller_matches(data: np.ndarray, at: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For suffixes starting at ``at``: whether one from a smaller document shares its first ``LENGTH`` bytes."""
    words = np.zeros((len(at), 56), np.uint8)
    for i in range(LENGTH):
        words[:, i] = data[at + i]
    words = words.view(">u8").astype(np.uint64)
    order = np.lexsort(words.T[::-1])
    ids, new = doc[order], np.zeros(len(at), bool)
    for column in words.T:
        new[1:] |= column[order[1:]] != column[order[:-1]]
    del words
    # Suffixes with a common prefix of LENGTH bytes or more are neighbours in suffix order.
    group = np.cumsum(new)
    before, after = nearest_smaller(ids), len(ids) - 1 - nearest_smaller(ids[::-1])[::-1]
    match = (before >= 0) & (group[before] == group)
    inside = after < len(ids)
    match[inside] |= group[after[inside]] == group[inside]
    found = np.zeros(len(at), bool)
    found[order] = match
    return found


def _anchors(buckets: int, chunks: int):
    """Worker: pieces of every document, as 32-bit numbers by bucket, with the chunk of the document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uid, _, texts in text_groups(batches):
            piece, text, _, _, _ = runs(texts)
            chunk = (uid % chunks)[text].astype(np.int64)
            order = np.lexsort((text, piece, chunk))
            piece, text, chunk = piece[order], text[order], chunk[order]
            first = np.ones(len(piece), bool)
            first[1:] = (piece[1:] != piece[:-1]) | (chunk[1:] != chunk[:-1])
            begin = np.flatnonzero(first)
            last = np.r_[begin[1:], len(piece)] - 1
            several = text[begin] != text[last]
            piece, chunk = piece[begin], chunk[begin]
            bucket, short = (piece % np.uint64(buckets)).astype(np.int64), (piece // np.uint64(buckets)).astype(np.uint32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = [(b, pack(short[i], chunk[i].astype(np.uint32), several[i])) for b in range(buckets) if len(i := order[cuts[b] : cuts[b + 1]])]
            yield key_rows(rows)

    return work


def _shared(frame: pd.DataFrame) -> pd.DataFrame:
    """Worker: of one bucket, the pieces that occur in more than one document, by chunk."""
    parts = [unpack(d) for d in frame["data"]]
    short, chunk, several = (np.concatenate([p[i] for p in parts]) for i in range(3))
    values, where, count = np.unique(short, return_inverse=True, return_counts=True)
    many = count > 1
    many[where[several]] = True
    keep = many[where]
    short, chunk = short[keep], chunk[keep]
    order = np.argsort(chunk, kind="stable")
    found, cuts = np.unique(chunk[order], return_index=True)
    bucket = int(frame["key"].iloc[0])
    return pd.DataFrame({"key": found.astype(np.int64), "data": [pack(bucket, np.unique(s)) for s in np.split(short[order], cuts[1:])] if len(found) else []})


def _strings(buckets: int):
    """Worker: of one chunk of documents, the strings that may repeat, by bucket.

    A string that a smaller document of the chunk has too is known to repeat, so only its first holder is sent on.
    """

    def work(frame: pd.DataFrame) -> pd.DataFrame:
        parts = [unpack(d) for d in frame["data"]]
        flags = [(s.astype(np.uint64) * np.uint64(buckets) + np.uint64(b)) for b, s in (p for p in parts if len(p) == 2)]
        known = np.sort(np.concatenate(flags)) if flags else np.zeros(0, np.uint64)
        found: list[tuple] = []
        for uid, ids, texts in (part for p in parts if len(p) == 3 for part in _portions(*p)):
            piece, text, begin, count, data = runs(texts)
            short = (piece // np.uint64(buckets)).astype(np.uint32).astype(np.uint64) * np.uint64(buckets) + piece % np.uint64(buckets)
            at = np.minimum(np.searchsorted(known, short), max(len(known) - 1, 0))
            keep = known[at] == short if len(known) else np.zeros(len(short), bool)
            piece, text, begin, size = piece[keep], text[keep], begin[keep], count[keep] + LENGTH - 1
            start = np.cumsum([0, *map(len, texts)])[text]
            where = np.repeat(begin, size) + np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
            found.append((piece, uid[text], ids[text], begin - start, size, string_hashes(data, begin, size), data[where]))
        if not found:
            return pd.DataFrame({"key": [], "data": []})
        piece, uid, ids, begin, size, hashed, data = (np.concatenate([f[i] for f in found]) for i in range(7))
        del found, parts
        start = np.cumsum(size) - size
        bucket = (piece % np.uint64(buckets)).astype(np.int64)
        repeat = ids > _least(hashed, ids)
        rows = []
        order = np.lexsort((begin, ids, bucket))
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for b in range(buckets):
            if not len(i := order[cuts[b] : cuts[b + 1]]):
                continue
            old, new = i[repeat[i]], i[~repeat[i]]
            n = size[new]
            where = np.repeat(start[new], n) + np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
            rows.append((b, pack(_small(uid[old], begin[old], size[old]), _small(uid[new], begin[new], n), np.diff(ids[new], prepend=0), data[where])))
        return pd.DataFrame(rows, columns=["key", "data"])

    return work


def _portions(uid: np.ndarray, ids: np.ndarray, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Neighbouring documents with about 1 MB of text together, as hashing takes many times the memory of the text."""
    for i in _blocks(np.array([len(t) for t in texts], np.int64)):
        yield uid[i], ids[i], texts[i]


def _small(uid: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple:
    """Positions with every document named once."""
    new = np.ones(len(uid), bool)
    new[1:] = uid[1:] != uid[:-1]
    return uid[new], np.diff(np.flatnonzero(new), append=len(uid)).astype(np.int32), begin.astype(np.int32), size.astype(np.int32)


def _least(key: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every row, the smallest id among the rows with its key."""
    _, where = np.unique(key, return_inverse=True)
    least = np.full(int(where.max()) + 1 if len(where) else 0, np.iinfo(np.int64).max)
    np.minimum.at(least, where, ids)
    return least[where]


def _matched(chunks: int):
    """Worker: of one bucket, the repeated stretches of its documents, by chunk."""

    def work(frame: pd.DataFrame) -> pd.DataFrame:
        uid, low, high = _matches(frame)
        chunk = uid % chunks
        rows = [(int(c), pack(uid[i], low[i], high[i])) for c in np.unique(chunk) if len(i := np.flatnonzero(chunk == c))]
        return pd.DataFrame(rows, columns=["key", "data"])

    return work


def _joined(frame: pd.DataFrame) -> pd.DataFrame:
    """Worker: one row per document with its repeated stretches from all buckets."""
    parts = [unpack(d) for d in frame["data"]]
    uid, low, high = merge_spans(*(np.concatenate([p[i] for p in parts]) for i in range(3)))
    found, cuts = np.unique(uid, return_index=True)
    return pd.DataFrame({"uid": found, "low": np.split(low, cuts[1:]), "high": np.split(high, cuts[1:])})


def _matches(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    spans: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    parts = []
    for known, (uid, n, begin, size), ids, data in (unpack(d) for d in frame["data"]):
        spans.append((np.repeat(known[0], known[1]), known[2], known[2] + known[3]))
        parts.append((np.repeat(uid, n), begin, size, np.cumsum(ids), data))
    uid, begin, size, ids, data = (np.concatenate([p[i] for p in parts]) for i in range(5))
    del parts
    size = size.astype(np.int64)
    start = np.cumsum(size) - size
    hashed = string_hashes(data, start, size)
    repeat = ids > _least(hashed, ids)
    spans.append((uid[repeat], begin[repeat], (begin + size)[repeat]))
    # The first holder of each string may still share a part of it with another string.
    first = np.flatnonzero(~repeat)
    count = size[first] - LENGTH + 1
    hit = earlier_matches(np.r_[data, np.zeros(2 * LENGTH, np.uint8)], start[first], count, ids[first])
    # Neighbouring matches of a stretch become one span.
    edge = np.cumsum(count) - count
    opens, ends = hit.copy(), hit.copy()
    opens[1:] &= ~hit[:-1]
    opens[edge] = hit[edge]
    ends[:-1] &= ~hit[1:]
    ends[edge + count - 1] = hit[edge + count - 1]
    low, high = np.flatnonzero(opens), np.flatnonzero(ends)
    at = np.searchsorted(edge, low, "right") - 1
    row, low, high = first[at], low - edge[at], high - edge[at]
    spans.append((uid[row], begin[row] + low, begin[row] + high + LENGTH))
    uid, low, high = (np.concatenate([s[i] for s in spans]) for i in range(3))
    return merge_spans(uid, low.astype(np.int64), high.astype(np.int64))


def merge_spans(uid: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join overlapping and touching spans of each document, sorted by document and position."""
    if not len(uid):
        return uid, low, high
    order = np.lexsort((low, uid))
    uid, low, high = uid[order], low[order], high[order]
    new = np.ones(len(uid), bool)
    new[1:] = uid[1:] != uid[:-1]
    # Offsetting each document past the previous one turns the running maximum into one per document.
    shift = np.cumsum(new) * (int(high.max()) + 1)
    top = np.maximum.accumulate(high + shift)
    new[1:] |= (low + shift)[1:] > top[:-1]
    begin = np.flatnonzero(new)
    return uid[begin], low[begin], (top - shift)[np.r_[begin[1:], len(uid)] - 1]


def repeated_spans(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(uid, low, high): begins and ends of the repeated stretches of each document that has any, in bytes.

    ``uid`` is ``document_uid``.  The number of shuffle partitions decides into how many chunks and buckets
    the work is cut, so it should grow with the text.
    """
    parts = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    slim = docs.where(F.col(key).isNotNull() & (F.octet_length(text) >= LENGTH)).select(document_uid(key, text).alias("uid"), F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    rows = "key long, data binary"
    shared = slim.mapInArrow(_anchors(parts, parts), rows).groupBy("key").applyInPandas(_shared, rows)
    strings = slim.mapInArrow(packed_documents(parts), rows).union(shared).groupBy("key").applyInPandas(_strings(parts), rows)
    matches = strings.groupBy("key").applyInPandas(_matched(parts), rows)
    return matches.groupBy("key").applyInPandas(_joined, "uid long, low array<long>, high array<long>")


def document_uid(key: str, text: str):
    """A number for a row's id and text; rows equal in both share it, and their result."""
    return F.xxhash64(F.col(key).cast("long"), F.col(text))


#: What ``remove_repeats`` adds to a document.
FOUND = {"r_bytes": "long", "r_removed": "long", "r_spans": "long", "r_kept": "binary"}


def remove_repeats(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text", whole_characters: bool = False) -> DataFrame:
    """All documents with ``r_bytes``, ``r_removed``, ``r_spans``, ``r_kept`` (the remaining bytes), in place of columns so named.

    Null texts are empty, and documents without an id keep all of their text.  With ``whole_characters``, a character
    is only removed when all of its bytes repeat, so that the rest stays valid text.
    """
    return _cut(spark, docs.drop(*FOUND), key, text, whole_characters).select("row.*", *FOUND)


def _cut(spark: SparkSession, docs: DataFrame, key: str, text: str, whole_characters: bool) -> DataFrame:
    """Each document as ``row``, whose columns can have any name, and the columns of ``FOUND``."""
    scratch = Scratch(spark, "repeats")
    spans = scratch.write(repeated_spans(spark, docs, key, text), "spans")
    packed = docs.select(F.struct(*docs.columns).alias("row"), document_uid(key, text).alias("uid"))
    schema = packed.select("row").schema
    for name, kind in FOUND.items():
        schema = schema.add(name, kind)
    at = docs.columns.index(text)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = defaultdict(list)
            for value, low, high in zip(batch.column(0).field(at).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = (value or "").encode()
                n, left, spans, last = len(data), [], 0, 0
                if low:
                    for a, b in zip(low, high):
                        while whole_characters and a < b and data[a] & 0xC0 == 0x80:
                            a += 1
                        while whole_characters and a < b < n and data[b] & 0xC0 == 0x80:
                            b -= 1
                        if a < b:
                            left.append(data[last:a])
                            spans, last = spans + 1, b
                rest = b"".join([*left, data[last:]])
                for name, x in (("r_bytes", n), ("r_removed", n - len(rest)), ("r_spans", spans), ("r_kept", rest)):
                    out[name].append(x)
            found = [pa.array(out[name], pa.binary() if kind == "binary" else pa.int64()) for name, kind in FOUND.items()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], ["row", *FOUND])

    return packed.join(spans, "uid", "left").select("row", "low", "high").mapInArrow(work, schema)


def unrepeated_documents(spark: SparkSession, docs: DataFrame, text: str = "text", least_words: int = 0) -> DataFrame:
    """All documents without their repeated passages; a column ``n_chars`` follows the new text.

    Documents that the cut leaves with fewer than ``least_words`` words go; those that it doesn't touch stay.
    """
    cut = _cut(spark, docs, "doc_id", text, whole_characters=True)
    new = F.when(F.col("row")[text].isNotNull(), F.col("r_kept").cast("string"))
    cut = cut.where((F.col("r_removed") == 0) | (F.size(words_of(new)) >= least_words))
    values = {text: new} | ({"n_chars": F.length(new).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return cut.select(*[values.get(c, F.col("row")[c]).alias(c) for c in docs.columns])

