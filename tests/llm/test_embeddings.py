"""The classifier of averaged vectors on small texts made up for the tests, odd rows included."""

import random

import numpy as np
import pytest

from reconcilia.llm import embeddings

DOCS = "doc_id long, text string, lang string, label int, score double"
LABELS = "doc_id long, quality int, toxic int"


def made_up_texts(n: int) -> list[tuple]:
    """Good texts are varied, bad ones repeat words or carry symbols."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice(["ta", "ri", "mo", "él", "su", "ka"]) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(n):
        text = " ".join(word() for _ in range(60))
        if i % 4 == 0:
            text = " ".join(w + "%%" for w in text.split())
        elif i % 4 == 2:
            text = " ".join(f"{w} {w} {w}" for w in text.split()[:20])
        rows.append((i, text, "xx", None, None))
    return rows


@pytest.fixture(scope="module")
def rated(spark):
    odd = [(1000, None, None, None, None), (1001, "", "", 1, 1.0), (1002, " \t\n", "", 1, 1.0), (None, "mo", "", 1, 1.0), (1, "ta", "", 1, 1.0), (1003, "rimo " * 200_000, "", 1, 1.0)]
    docs = spark.createDataFrame(made_up_texts(400) + odd, DOCS)
    labels = [(i, i % 2, 0) for i in range(400)] + [(3, 1, 0), (None, 1, 0), (5, None, None), (7, 9, 0)]
    return embeddings.rate_documents(docs, spark.createDataFrame(labels, LABELS)).collect()


def test_held_out_texts_are_told_apart(rated):
    found = [(r.doc_id % 2, r.predicted) for r in rated if r.held_out and r.doc_id < 400]
    assert len(found) > 50 and np.mean([a == b for a, b in found]) > 0.95


def test_every_row_has_a_score(rated):
    assert len(rated) == 406 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rated)
    assert len({r.score for r in rated if r.doc_id in (1000, 1001, 1002)}) == 1
    assert [r.held_out for r in rated if r.doc_id is None] == [False]


def test_scores_equal_the_average_of_all_features():
    odds = np.random.default_rng(2).normal(size=embeddings.SLOTS)
    texts = [b"one two two three", None, "él  mo".encode(), b"x"]
    for text, score in zip(texts, embeddings.Scorer(odds).scores(texts)):
        slots, share = embeddings.text_features(text)
        assert score == pytest.approx(1 / (1 + np.exp(-(odds[slots] @ share))), rel=1e-5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], LABELS)
    assert embeddings.rate_documents(spark.createDataFrame([], DOCS), none).collect() == []
    assert embeddings.rate_documents(spark.createDataFrame([(1, "ta", "", 1, 1.0)], DOCS), none).first().score == 0.5
