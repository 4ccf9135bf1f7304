"""Word contexts against plain loops over all tokens."""

import math
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from reconcilia.llm import language_model, packing, word_contexts
from reconcilia.llm.word_contexts import CLASS_BITS, Mixer

BUCKETS = 3


def tokens(texts):
    words = [w for t in texts for w in [*t.split(), ""]]
    return np.array([zlib.crc32(w.encode()) for w in words]), np.array([len(t.split()) + 1 for t in texts])


def gains_by_loop(texts, trains, odds, weights):
    """Each bit of each token, with its contexts counted over all other training tokens."""
    rows = []
    for t, text in enumerate(texts):
        words = [*text.split(), ""]
        classes = word_contexts.word_classes(tokens([text])[0])
        for i, c in enumerate(classes):
            before = ["", "", *words[:i]]
            rows.append((trains[t], format(c, f"0{CLASS_BITS}b"), [(before[-1], i > 0), (*before[-2:], i > 0, i > 1)]))
    out = []
    for me, (_, bits, contexts) in enumerate(rows):
        gain = 0.0
        for b in range(CLASS_BITS):
            prior = float(odds[0, int("1" + bits[: b + 1], 2)])
            inputs, gate, known = [prior], sum(b >= s for s in word_contexts.BIT_STEPS), False
            for o, context in enumerate(contexts):
                others = [r[1] for k, r in enumerate(rows) if k != me and r[0] and r[2][o] == context and r[1][:b] == bits[:b]]
                same = sum(r[b] == bits[b] for r in others)
                known |= bool(others)
                inputs.append(math.log((same + 0.4) / (len(others) - same + 0.4)))
                gate = gate * 5 + sum(len(others) >= s for s in word_contexts.SEEN_STEPS)
            if known:
                total = sum(w * x for w, x in zip(weights[gate], inputs))
                gain += math.log10(1 + math.exp(-prior)) - math.log10(1 + math.exp(-total))
        out.append(gain)
    return np.array(out)


def test_gains_equal_a_plain_loop(monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdefg", k=rng.randint(0, 25))) for _ in range(12)] + ["", "a", "a b c a b c a b c"]
    trains = np.array([i % 4 != 1 for i in range(len(texts))])
    odds = word_contexts.prior_odds(np.random.default_rng(2).random(1 << CLASS_BITS))[None]
    weights = np.random.default_rng(3).random(Mixer().weights.shape)
    monkeypatch.setattr(Mixer, "learn", lambda self, *_: setattr(self, "weights", weights))
    # The texts lie in two chunks, which see each other's words only through the buckets.
    chunks, requests = [range(0, 8), range(8, len(texts))], {}
    for c, own in enumerate(chunks):
        checks, size = tokens([texts[i] for i in own])
        for b, data in word_contexts.key_requests(c, word_contexts.context_keys(checks, size), BUCKETS, np.repeat(trains[own], size)):
            requests.setdefault(b, []).append(packing.unpack(data))
    answers = [row for b, parts in requests.items() for row in word_contexts.answers(b, parts)]
    found = []
    for c, own in enumerate(chunks):
        checks, size = tokens([texts[i] for i in own])
        places = word_contexts.key_places(word_contexts.context_keys(checks, size))
        known, paths = word_contexts.joined_answers([packing.unpack(data) for chunk, data in answers if chunk == c])
        found.append(word_contexts.context_gains(places, known, paths, word_contexts.word_classes(checks), np.zeros(len(checks), int), np.repeat(trains[own], size), odds))
    assert np.allclose(np.concatenate(found), gains_by_loop(texts, trains, odds, weights), atol=1e-4)


def test_mixer_learns_which_input_to_trust():
    rng, mixer = np.random.default_rng(1), Mixer()
    for _ in range(50):
        right = rng.random(2000) < 0.9
        inputs = np.stack([rng.normal(size=2000), np.where(right, 1.0, -1.0), rng.normal(size=2000)])
        mixer.learn(list(inputs), np.zeros(2000, int))
    assert np.allclose(mixer.weights[0], [0, math.log(9), 0], atol=0.15)


def test_word_order_and_repeats_count(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(120)]
    mixed = texts[0].split()
    rng.shuffle(mixed)
    rows = [*enumerate(texts), (1000, texts[0]), (1001, " ".join(mixed)), (1002, None)]
    scored = language_model.score_texts(spark, spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 1000)
    score = {r.doc_id: r.score for r in scored.collect()}
    assert score[1000] > score[1001] + 30 and score[1002] < 0  # log10: the copy is far likelier than its words in another order


def test_chunks_follow_the_size_of_the_texts(spark, monkeypatch):
    chunks, packed = [], language_model.packed_documents
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 100, raising=False)
    monkeypatch.setattr(language_model, "packed_documents", lambda n: chunks.append(n) or packed(n))
    docs = spark.createDataFrame([(i, "one two three four " * 5) for i in range(20)], "doc_id long, text string")
    assert language_model.score_texts(spark, docs, F.lit(True)).count() == 20
    assert chunks == [19]  # 1900 bytes


def test_weights_are_learned_from_every_training_token(monkeypatch):
    n, learned = 200_000, []
    monkeypatch.setattr(Mixer, "learn", lambda self, inputs, gate: learned.append(gate.shape[-1] // word_contexts.CLASS_BITS))
    paths = np.full((word_contexts.CLASS_BITS + 1, 1), 5, np.uint8)
    places, trains = np.zeros((word_contexts.CONTEXTS, n), int), np.arange(n) % 5 > 0
    odds = word_contexts.prior_odds(np.ones(1 << CLASS_BITS))[None]
    word_contexts.context_gains(places, np.array([0]), paths, np.zeros(n, int), np.zeros(n, int), trains, odds)
    assert sum(learned) == trains.sum()


def test_repeated_words_of_a_chunk_are_held_once():
    import tracemalloc

    from reconcilia.llm.language_model import _chunk_words

    texts = [b"one Two three " * 400] * 200
    tracemalloc.start()
    by_bucket, at, _, size = _chunk_words(texts, 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    words = [w for own in by_bucket for w in own]
    assert sorted(words) == [b"", b"one", b"three", b"two"]
    assert [words[i] for i in at[:4]] == [b"one", b"two", b"three", b"one"] and size.tolist() == [1201] * 200
    assert peak < 40 * len(at)
