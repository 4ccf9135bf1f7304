"""Phrase counts and scores against brute force on small texts made up for the tests, odd rows included."""

import random
import re
from collections import Counter, defaultdict

import pytest

from reconcilia.llm import phrases

DOCS = "doc_id long, text string, lang string, rank int, n string, word string"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_rows() -> list[tuple]:
    rng = random.Random(5)
    words = ["The", "of", "É", "é", "new", "york", "city", "\x00", "a b", "x-y", "…"]
    rows = [(i, " ".join(rng.choices(words, k=400)).replace("of of", "of, of"), rng.choice(["en", None, "und", "ß"]), 0, "", "") for i in range(60)]
    rows += [(100 + i, "new york city\thall  is. closed", "en", 0, "", "") for i in range(40)]
    rows += [rows[0], rows[0], (None, "new york city", "en", None, None, None), (200, None, "en", 0, "", ""), (201, "", None, 0, "", ""), (202, " ,;\n\t", "yy", 0, "", "")]
    return [*rows, (203, "in the long run " * 5000, "en", 0, "", "")]


def brute_force(rows: list[tuple], most: int) -> set[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(ASCII_LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for k in range(1, 5):
                counts[lang].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        inside = {p[i : i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i : i + k]]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return out


@pytest.mark.parametrize("heavy", [50, 10**9])
def test_phrases_match_brute_force(spark, monkeypatch, heavy):
    # Small limits, so that beginnings grow to several words and texts are split in several chunks.
    monkeypatch.setattr(phrases, "HEAVY", heavy)
    monkeypatch.setattr(phrases, "GROUP", 5000)
    monkeypatch.setattr(phrases, "CHUNK", 3000)
    rows = made_up_rows()
    got = phrases.collocations(spark, spark.createDataFrame(rows, DOCS), most=40).collect()
    assert len(got) == len({tuple(r) for r in got}) > 50
    assert {tuple(r) for r in got} == brute_force(rows, 40)


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark, spark.createDataFrame([], DOCS)).collect() == []


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    many = 5 * 10**15
    counts = spark.createDataFrame([("en", "a", many), ("en", "b", many + 1), ("en", "a b", many - 1)], "lang string, phrase string, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: (counts, spark.createDataFrame([("en", 3 * many)], "lang string, words long")))
    row = phrases.collocations(spark, None).first()
    assert row.score == 2000000 * (many - 1) // (2 * many + 1)
