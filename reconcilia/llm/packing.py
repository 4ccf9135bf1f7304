"""Documents grouped into compressed rows, so that whole texts can be shuffled cheaply."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from reconcilia.shipping import ship_by_value

ship_by_value(__name__)


def pack(*parts: object) -> bytes:
    return zstandard.compress(pickle.dumps(parts, protocol=5), 1)


def unpack(data: bytes) -> tuple:
    return pickle.loads(zstandard.decompress(data))


def key_rows(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["key", "data"])


def text_groups(batches: Iterator[pa.RecordBatch], most: int = 2 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Rows of (uid, number, text) in groups of about ``most`` bytes."""
    uid, numbers, texts, held = [], [], [], 0
    for batch in batches:
        for u, i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            uid.append(u)
            numbers.append(i)
            texts.append(t)
            held += len(t)
            if held > most:
                yield np.array(uid, np.int64), np.array(numbers, np.int64), texts
                uid, numbers, texts, held = [], [], [], 0
    if texts:
        yield np.array(uid, np.int64), np.array(numbers, np.int64), texts


def packed_documents(chunks: int):
    """Worker: (uid, number, text) rows, compressed together by chunk of uid: (key, data)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uid, numbers, texts in text_groups(batches, 16 << 20):
            chunk = uid % chunks
            yield key_rows([(int(c), pack(uid[i], numbers[i], [texts[j] for j in i])) for c in np.unique(chunk) if len(i := np.flatnonzero(chunk == c))])

    return work
