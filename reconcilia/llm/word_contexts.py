"""Bit predictors for the next word, from hashed contexts of the one and two words before it.

A word's class is a hash of ``CLASS_BITS`` bits, predicted bit by bit.  For each bit, every context
knows how often it was set after the same words and the same earlier bits; the log-odds of all contexts
are added under weights that are chosen by how much each context has seen, and refined online.
"""

from __future__ import annotations

import numpy as np

from reconcilia.llm.packing import pack
from reconcilia.shipping import ship_by_value

ship_by_value(__name__)

CLASS_BITS, CONTEXTS = 16, 2
#: Bits of a context's hash; with a class they fill 56 bits.
CONTEXT_BITS = 40
#: Steps on which the number of occurrences that a context has seen, and the number of the bit, choose weights.
SEEN_STEPS, BIT_STEPS = np.array([1, 2, 3, 6]), np.array([1, 2, 4, 8])
#: Counts up to this are kept exactly, larger ones rounded; the count that each byte stands for.
EXACT = 100
COUNTS = np.r_[np.arange(EXACT + 1), EXACT * 1.15 ** np.arange(1, 256 - EXACT)].astype(np.float32)
LEAVING = np.log(COUNTS + np.float32(0.4))
SEEN_GATE = np.searchsorted(SEEN_STEPS, np.arange(SEEN_STEPS[-1] + 1), "right").astype(np.uint8)
GATE_OF_BIT = np.searchsorted(BIT_STEPS, np.arange(CLASS_BITS), "right").astype(np.uint8)[:, None]
#: Keys whose paths are counted at once.
BLOCK = 1 << 18
GATES = (len(SEEN_STEPS) + 1) ** CONTEXTS * (len(BIT_STEPS) + 1)


def _scattered(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def word_classes(checksums: np.ndarray) -> np.ndarray:
    """Class of each word, from its CRC-32."""
    return (_scattered(checksums.astype(np.uint64) + np.uint64(1)) >> np.uint64(64 - CLASS_BITS)).astype(np.int64)


def context_keys(checksums: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Each context of every token, followed by the token's class; ``size`` has the tokens of each text."""
    word = checksums.astype(np.uint64) + np.uint64(1)
    start = np.cumsum(size) - size
    before = np.zeros(len(word), np.uint64)
    keys = []
    for o in range(1, CONTEXTS + 1):
        last = np.zeros_like(word)
        last[o:] = word[:-o]
        for i in range(o):
            last[(start + i)[size > i]] = 0  # contexts end where the text begins
        before = _scattered(before * np.uint64(0x9E3779B97F4A7C15) + last + np.uint64(o))
        keys.append((before >> np.uint64(64 - CONTEXT_BITS) << np.uint64(CLASS_BITS)) | word_classes(checksums).astype(np.uint64))
    return np.stack(keys)


def key_places(keys: np.ndarray) -> np.ndarray:
    """The place of every key among the distinct ones in order."""
    order = np.argsort(keys, axis=None)
    found = keys.ravel()[order]
    place = np.empty(len(order), np.int32)
    place[order] = np.cumsum(_changes(found), dtype=np.int32) - 1
    return place.reshape(keys.shape)


def _changes(ordered: np.ndarray) -> np.ndarray:
    """Marks the first of each run of equal values."""
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return new


def _by_byte(keys: np.ndarray) -> np.ndarray:
    """Steps between sorted keys, first bytes first: they compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.copy()


def rounded(counts: np.ndarray) -> np.ndarray:
    """Counts in one byte each: exact up to ``EXACT``, in steps of 15 % above."""
    out = np.minimum(counts, EXACT).astype(np.uint8)
    large = np.flatnonzero(counts > EXACT)
    out[large] = np.minimum(EXACT + np.rint(np.log(counts[large] / EXACT) / np.log(1.15)), 255)
    return out


def key_requests(chunk: int, keys: np.ndarray, buckets: int, trains: np.ndarray) -> list[tuple[int, bytes]]:
    """What a chunk of texts asks of each bucket of contexts: its keys, their training tokens, and which others it has."""
    marked = keys << np.uint64(1)
    marked |= trains
    marked = marked.reshape(-1)
    marked.sort()
    trained = (marked & np.uint64(1)).astype(bool)
    marked >>= np.uint64(1)
    start = np.flatnonzero(_changes(marked))
    found, other, counts = marked[start], ~trained[start], np.add.reduceat(trained, start, dtype=np.int32)
    del marked, trained
    top = found >> np.uint64(CLASS_BITS + CONTEXT_BITS - 32)  # all classes after one context share a bucket
    cuts = np.searchsorted(top * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))
    return [(b, pack(chunk, _by_byte(found[i:j]), counts[i:j], np.packbits(other[i:j]))) for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if i < j]


def answers(bucket: int, requests: list[tuple]) -> list[tuple[int, bytes]]:
    """For each chunk, the paths of its keys whose context was seen at another place."""
    asked = [np.cumsum(steps.T.copy().view(np.uint64).ravel(), dtype=np.uint64) for _, steps, _, _ in requests]
    keys, sizes = np.concatenate(asked), [len(a) for a in asked]
    del asked
    order = np.argsort(keys, kind="stable")  # made for sorted runs
    keys = keys[order]
    new = _changes(keys)
    start, where = np.flatnonzero(new), np.empty(len(order), np.int32)
    where[order] = np.cumsum(new, dtype=np.int32) - 1
    keys = keys[start]
    counts = np.add.reduceat(np.concatenate([r[2] for r in requests])[order].astype(np.int64), start)
    other = np.logical_or.reduceat(np.concatenate([np.unpackbits(r[3], count=n) for r, n in zip(requests, sizes)])[order], start)
    del order, new, start
    context, use, paths = keys >> np.uint64(CLASS_BITS), np.zeros(len(keys), bool), []
    cuts = np.unique(np.searchsorted(context, context[::BLOCK]))  # whole contexts
    for i, j in zip(cuts, [*cuts[1:], len(keys)]):
        seen, _ = _totals(context[i:j], counts[i:j])
        use[i:j] = (seen > 1) | ((seen == 1) & other[i:j])
        paths.append(key_paths(keys[i:j], counts[i:j])[:, use[i:j]])
    column, paths = np.where(use, np.cumsum(use, dtype=np.int32) - 1, -1), np.concatenate(paths, axis=1)
    out = []
    for (chunk, *_), own in zip(requests, np.split(where, np.cumsum(sizes)[:-1])):
        own = column[own]
        out.append((chunk, pack(bucket, len(own), np.packbits(own >= 0), paths[:, own[own >= 0]])))
    return out


def joined_answers(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Answers of all buckets to one chunk: the column of each key (-1: never seen elsewhere), and the paths."""
    parts = sorted(parts, key=lambda p: p[0])
    used = np.concatenate([np.unpackbits(bits, count=n) for _, n, bits, _ in parts]).astype(bool)
    return np.where(used, np.cumsum(used, dtype=np.int32) - 1, -1), np.concatenate([p[3] for p in parts], axis=1)


def _totals(ordered: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, the summed counts and the number of keys in its run of equal values."""
    start = np.flatnonzero(_changes(ordered))
    size = np.diff(start, append=len(ordered))
    return np.repeat(np.add.reduceat(counts, start), size) if len(start) else counts, np.repeat(size, size)


def key_paths(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For sorted distinct keys: occurrences after their context that leave the class at each bit, then those of the class."""
    out = np.zeros((CLASS_BITS + 1, len(keys)), np.uint8)
    out[-1] = rounded(counts)
    at = np.arange(len(keys))
    seen, size = _totals(keys >> np.uint64(CLASS_BITS), counts)
    for b in range(CLASS_BITS):
        more = size > 1  # a key alone on its path meets no other
        at, keys, counts, seen = at[more], keys[more], counts[more], seen[more]
        same, size = _totals(keys >> np.uint64(CLASS_BITS - 1 - b), counts)
        out[b, at] = rounded(seen - same)
        seen = same
    return out


def path_inputs(codes: np.ndarray, trains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each bit of the tokens' classes: other occurrences that came so far, and the log-odds of the right bit among them."""
    steps = COUNTS.take(codes)
    steps[-1] = np.maximum(steps[-1] - trains, 0)
    total = np.cumsum(steps[::-1], axis=0)[::-1]
    return total[:-1], np.log(total[1:] + np.float32(0.4)) - LEAVING.take(codes[:-1])


def prior_odds(mass: np.ndarray) -> np.ndarray:
    """Log-odds of every bit without context, from the share of each class; bits are numbered as in a heap."""
    odds = np.zeros(2 << CLASS_BITS, np.float32)
    for b in range(CLASS_BITS, 0, -1):
        level = np.log(mass + 1e-12)
        odds[1 << b : 2 << b] = level - level.reshape(-1, 2)[:, ::-1].ravel()
        mass = mass.reshape(-1, 2).sum(axis=1)
    return odds


class Mixer:
    """Weights of the prior and of each context by gate, refined online by Newton steps."""

    def __init__(self) -> None:
        self.weights = np.tile([1.0, *[0.3] * CONTEXTS], (GATES, 1))
        self.curvature = np.tile(np.eye(CONTEXTS + 1) * 20.0, (GATES, 1, 1))

    def learn(self, inputs: list[np.ndarray], gate: np.ndarray) -> None:
        """Every input is the log-odds of the bit that was right."""
        wrong = 1 - np.exp(-self.price(inputs, gate))
        bend = wrong * (1 - wrong)
        slope = np.stack([np.bincount(gate, wrong * x, GATES) for x in inputs], axis=1)
        for i, x in enumerate(inputs):
            for j in range(i + 1):
                self.curvature[:, i, j] += np.bincount(gate, bend * x * inputs[j], GATES)
                self.curvature[:, j, i] = self.curvature[:, i, j]
        self.weights += np.clip(np.linalg.solve(self.curvature, slope[:, :, None])[:, :, 0], -0.5, 0.5)

    def price(self, inputs: list[np.ndarray], gate: np.ndarray) -> np.ndarray:
        """Minus the natural logarithm of the probability of the bit that was right."""
        total = sum(w.take(gate) * x for w, x in zip(self.weights.T.astype(np.float32), inputs))
        return _price(np.clip(total, -14, 14))


def _price(odds: np.ndarray) -> np.ndarray:
    return np.log(1 + np.exp(-odds))


def context_gains(places: np.ndarray, known: np.ndarray, paths: np.ndarray, classes: np.ndarray, kind: np.ndarray, trains: np.ndarray, odds: np.ndarray, block: int = 1 << 12) -> np.ndarray:
    """How much the contexts add to the log10 probability of every token.

    ``places`` has each token's keys, ``known`` the column of ``paths`` of a key (or -1), and ``odds`` the log-odds
    without context by kind of text.  A training token is predicted from all other occurrences.  The weights are
    refined first, over all training tokens.
    """
    gain, mixer, shift = np.zeros(len(classes)), Mixer(), np.arange(CLASS_BITS - 1, -1, -1)[:, None]
    paths = np.vstack([paths.T, np.zeros((1, CLASS_BITS + 1), np.uint8)])  # the last row is for unknown keys
    column = known[places]
    told = np.flatnonzero((column >= 0).any(axis=0))
    for learning, tokens in ((True, told[trains[told]]), (False, told)):
        for start in range(0, len(tokens), block):
            part = tokens[start : start + block]
            node = ((1 << CLASS_BITS) | classes[part]) >> shift
            inputs, gate, seen = [odds.take(node + kind[part] * odds.shape[1])], GATE_OF_BIT, np.float32(0)
            for c in column:
                before, x = path_inputs(np.ascontiguousarray(paths[c[part]].T), trains[part])
                inputs.append(x)
                gate = gate * np.uint8(len(SEEN_STEPS) + 1) + SEEN_GATE.take(np.minimum(before, np.float32(SEEN_STEPS[-1])).astype(np.uint8))
                seen = seen + before
            seen = seen > 0.5
            if learning:
                mixer.learn([x[seen] for x in inputs], gate[seen])
            else:  # the price without context is part of the word's price
                gain[part] = ((_price(inputs[0]) - mixer.price(inputs, gate)) * seen).sum(axis=0) / np.log(10)
    return gain
