"""All stages of the corpus pipeline in order, on documents made up for the test, odd ones included."""

import os
import random

import pytest

import corpus_pipeline

#: Names that operators use for columns of their own.
EXTRA = ["uid", "low", "high", "row", "target", "last", "source_size", "m_size", "r_kept", "q_row", "_row_identity", "key", "fp", "place"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)


def made_up_documents() -> list[tuple]:
    rng = random.Random(8)
    syllables = ["ta", "ri", "mo", "lu", "se", "ka", "no", "vi"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(2, 4)))
    prose = lambda n: " ".join(rng.choice(["the", "of", "and", "to"]) if i % 3 == 0 else word() for i in range(n)) + "."
    texts = [prose(120) for _ in range(40)]
    shared = prose(60)
    texts[3] = texts[4] = texts[5]  # copies
    texts[7], texts[8] = texts[7] + "\n" + shared, texts[8] + "\n" + shared
    texts[9] = shared + "\n" + prose(10)  # little is left without the shared passage
    texts += [None, "", "too short", "buy now " * 100, prose(20_000)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    rows += [(None, prose(90), None, None, None), rows[10], (11, prose(90), "en", "s1", 1)]
    return [(*r, *(f"{c}-{r[0]}" for c in EXTRA)) for r in rows]


@pytest.fixture()
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")


def test_each_stage_takes_effect_and_keeps_all_columns(spark):
    docs, kept = spark.createDataFrame(made_up_documents(), DOCS), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
        docs = spark.createDataFrame(rows := docs.collect(), DOCS)
        kept[name] = rows
        assert all(r[c] == f"{c}-{r.doc_id}" for r in rows for c in EXTRA)
    ids = {name: [r.doc_id for r in rows] for name, rows in kept.items()}
    assert not set(ids["quality rules"]) & {40, 41, 42, 43} and {3, 4, 5, 44, None} < set(ids["quality rules"])
    assert 3 in ids["near duplicates"] and not {4, 5} & set(ids["near duplicates"]) and ids["near duplicates"].count(10) == 1
    text = {r.doc_id: r.text for r in kept["repeated passages"]}
    assert len(text[7]) > 1.4 * len(text[8]) and 9 not in text
    assert set(ids["source mix"]) <= set(ids["repeated passages"])


def test_the_whole_run(spark, vocabulary, tmp_path):
    for name, rows in ("some", made_up_documents()), ("none", []):
        spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / name / "documents.parquet"))
        found = corpus_pipeline.run(spark, str(tmp_path / name))
        assert found.columns == ["doc_id", "n_tokens", "ids"] and (found.count() > 20) == (name == "some")
