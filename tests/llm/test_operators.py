"""Corpus operators against brute force on small rows made up for the tests, odd rows included."""

import base64
import hashlib
import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from reconcilia.llm import ann, bpe, language_model, mixing, packing, quality, repeats, sharding, simhash, toxicity, warc
from reconcilia.llm.common import Scratch

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(n: int = 60) -> list[tuple]:
    """Random words with exact copies, near copies, a shared passage, nulls, empty and very long texts."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéü") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 160))) for _ in range(n)]
    texts[5] = texts[20] = texts[3]
    texts[7] = texts[2] + " " + words[0]
    texts[9] = texts[9] + "\n" + texts[1][:70]
    texts[10:15] = [None, "", " \n\t ", "one", " ".join(words * 40)]
    return [(i, t, "xx", f"s{i % 3}" if i % 10 else None, len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_shards_are_even_and_numbered(spark, docs, none):
    rows = sharding.shard_documents(spark, docs.union(docs.limit(1)), shards=4).collect()
    assert len(rows) == 61
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(spark, none).count() == 0


def test_rebalancing_moves_slots_only_to_the_new_shard(spark):
    sizes = spark.createDataFrame([(i, 100, 1) for i in range(90)], "virtual_slot int, bytes long, rows long")
    first = sharding.rebalance(sizes, 2)
    old = {r.virtual_slot: r.shard for r in first.collect()}
    new = {r.virtual_slot: r.shard for r in sharding.rebalance(sizes, 3, first).collect()}
    assert all(new[s] in (old[s], 2) for s in old)
    assert sorted(list(new.values()).count(k) for k in range(3)) == [30, 30, 30]


def test_quality_counts_match_brute_force(docs, none):
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    for i, text, *_ in made_up_texts():
        words = (text or "").split()
        windows = list(zip(words, words[1:], words[2:]))
        repeated = {j + k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 1000 else None
        assert got[i].n_words == len(words) and got[i].word_chars == sum(map(len, words))
        assert repeated is None or got[i].n_repeat_words == len(repeated)
    assert quality.judge(none).count() == 0


def test_clean_text_is_kept_and_junk_is_not(spark):
    clean = " ".join(f"the house{i} of stone{i}" for i in range(30))
    rows = [(1, clean, "", "", 0), (2, clean.replace(" of", "%%% of$$$"), "", "", 0), (3, "buy now " * 60, "", "", 0), (4, "too short", "", "", 0)]
    df = spark.createDataFrame(rows, DOCS)
    assert [r.doc_id for r in quality.keep_good(df).collect()] == [1]


def test_mix_meets_its_budgets(spark, docs, none):
    rows = mixing.mix(spark, docs).collect()
    assert len(rows) == 60 and max(r.m_copies for r in rows) <= 3
    assert sorted((r.doc_id, r.m_copies) for r in rows) == sorted((r.doc_id, r.m_copies) for r in mixing.mix(spark, docs).collect())
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        taken = sum(r.m_size * r.m_copies for r in mine)
        assert abs(taken - mine[0].m_target) <= max(r.m_size for r in mine) / 2
    assert mixing.mix(spark, none).count() == 0


def test_golay_keys_find_all_close_fingerprints():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**63, 3000).astype(np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False)) for _ in a], np.uint64)
    (i, x), (j, y) = simhash.fuzzy_keys(a), simhash.fuzzy_keys(a ^ flips)
    assert len({*zip(i.tolist(), x.tolist())} & {*zip(j.tolist(), y.tolist())}) >= 3000
    assert {p for p, _ in {*zip(i.tolist(), x.tolist())} & {*zip(j.tolist(), y.tolist())}} == set(range(3000))


def test_near_duplicates_match_brute_force(spark, docs, none):
    got = {r.doc_id: (r.fp, r.component_id) for r in simhash.near_duplicates(spark, docs).collect()}
    prints = {i: simhash.fingerprint(t) for i, t, *_ in made_up_texts()}
    group = {i: i for i in prints}
    for _ in prints:  # spread the smallest id over all links
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert {i: c for i, (_, c) in got.items()} == group
    assert simhash.near_duplicates(spark, none).count() == 0


def test_one_document_stays_of_each_group_also_with_null_and_repeated_ids(spark, none):
    texts = {i: t for i, t, *_ in made_up_texts()}
    rows = [(None, texts[0]), (None, texts[1]), (4, texts[1]), (9, texts[1]), (6, texts[2]), (6, texts[2]), (7, texts[4]), (7, texts[6]), (None, texts[8]), (None, texts[8])]
    odd = spark.createDataFrame([(i, t, "xx", "s", len(t)) for i, t in rows], DOCS)
    got = sorted(((r.doc_id, r.text) for r in simhash.keep_first(spark, odd).collect()), key=str)
    assert got == sorted([(None, texts[0]), (4, texts[1]), (6, texts[2]), (7, texts[4]), (7, texts[6]), (None, texts[8])], key=str)
    assert simhash.keep_first(spark, none).count() == 0


def test_repeated_strings_match_brute_force(spark, docs, none):
    rows = {r.doc_id: r for r in repeats.remove_repeats(spark, docs).collect()}
    first: dict[bytes, int] = {}
    for i, text, *_ in made_up_texts():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for j in range(len(data) - 49):
            if first.setdefault(data[j : j + 50], i) < i:
                gone[j : j + 50] = b"\1" * 50
        assert bytes(rows[i].r_kept) == bytes(b for b, g in zip(data, gone) if not g)
    cut = repeats.unrepeated_documents(spark, docs).collect()
    assert len(cut) == 60 and all(r.text is None or r.n_chars == len(r.text) for r in cut)
    assert repeats.remove_repeats(spark, none).count() == 0


def test_matches_of_a_bucket_full_of_repeats_take_little_memory():
    rng = np.random.default_rng(4)
    text = rng.integers(97, 101, 200_000, np.uint8)
    data = np.r_[text, text[::-1], text, np.full(50_000, 97, np.uint8), np.full(50_000, 97, np.uint8), np.zeros(100, np.uint8)]
    begin = np.array([0, 200_000, 400_000, 600_000, 650_000])
    count = np.array([200_000, 200_000, 200_000, 50_000, 50_000]) - 49
    tracemalloc.start()
    found = repeats.earlier_matches(data, begin, count, np.array([7, 8, 3, 5, 5]), most=1 << 14)
    assert tracemalloc.get_traced_memory()[1] < 100 * len(data)
    tracemalloc.stop()
    by_stretch = np.split(found, np.cumsum(count)[:-1])
    assert by_stretch[0].all() and not np.concatenate(by_stretch[1:]).any()


def test_archive_round_trip(spark):
    inner = "WARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # a made-up record inside a payload
    html = ["<p>a</p>", inner, "WARC/1.0\r\nContent-Length: 9999999\r\n\r\n", None, "", "<p>a</p>", "x\r\n\r\n" + inner * 2, "é" * 5000]
    pages = spark.createDataFrame([(i, f"http://example.org/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.archived_pages(spark, pages).collect()}
    last = {h or "": i for i, h in enumerate(html)}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert got[i].refers_to == (None if last[h or ""] == i else last[h or ""])
    assert warc.archived_pages(spark, pages.limit(0)).count() == 0


def test_archive_is_read_whole_when_later_scans_are_split_otherwise(spark):
    inner = "WARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # a made-up record inside a payload
    pages = spark.createDataFrame([(i, "", f"{i}" * 50 + inner * (i % 3)) for i in range(200)], "page_id long, url string, html string")
    name = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(name)
    try:
        spark.conf.set(name, "2k")
        records = warc.archived_pages(spark, pages.coalesce(1))
        spark.conf.set(name, "1g")
        got = {r.page_id: r.payload_bytes for r in records.collect()}
    finally:
        spark.conf.set(name, usual)
    assert got == {r.page_id: len(r.html) for r in pages.collect()}


def test_encoding_equals_the_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    library = tokenizers.Tokenizer.from_file(bpe.default_vocabulary())
    odd = docs.union(docs.limit(1).withColumn("doc_id", F.lit(99).cast("long")).withColumn("text", F.lit("It's 12 <|endoftext|>x ÉΣ don't!!\x1c a b")))
    texts = {r.doc_id: r.text for r in odd.collect()}
    for r in bpe.encode(odd, bpe.default_vocabulary()).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == " ".join(map(str, ids)) and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_neighbours_are_exact_and_mostly_found(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 16))
    x[50:80] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = ann.nearest(spark, df, F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for q in range(0, 600, 20):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)).tolist() if i != q][:10]
        mine = [r for r in found if r.query_id == q]
        assert len(mine) == 10 and all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine)
        hits += len(set(best) & {r.vec_id for r in mine})
    assert hits >= 0.9 * 300
    assert ann.nearest(spark, df.limit(0), F.lit(True)).count() == 0


def test_maximal_segments():
    assert [(b, e) for _, b, e in toxicity.maximal_segments([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5])] == [(0, 1), (2, 3), (4, 11)]


def test_toxic_documents_score_higher_held_out(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet"))
    rated = toxicity.rate_documents(spark, read("documents"), read("labels")).join(read("labels"), "doc_id").where("held_out").collect()
    toxic, clean = ([r.score for r in rated if r.toxic == t] for t in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.9
    assert np.mean([s >= 0.7 for s in clean]) < 0.05


def test_language_model_counts_and_learns(spark, docs, none):
    rows = {r.doc_id: r for r in language_model.score_texts(spark, docs, F.col("doc_id") % 5 != 1).collect()}
    words = {i: (t or "").split() for i, t, *_ in made_up_texts()}
    seen = [w for i in words if i % 5 != 1 for w in [*words[i], ""]]
    assert len(rows) == 60 and rows[0].train_tokens == len(seen)
    assert all(rows[i].n_tokens == len(words[i]) + 1 and rows[i].score < 0 for i in words)
    assert rows[21].n_known == sum(w in set(seen) for w in [*words[21], ""])
    assert language_model.score_texts(spark, none, F.lit(True)).count() == 0


def test_kinds_and_mixture():
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.normal(at, 0.01, (200, 2)) for at in (0, 1, 5)])
    centres, weight = language_model.cluster(points, np.ones(600), 3)
    assert np.allclose(np.sort(centres[:, 0]), [0, 1, 5], atol=0.1) and weight.tolist() == [200] * 3
    # Words seen once can only be spelled; frequent words of one kind are known best from that kind.
    rare = language_model.mixture(language_model.mixture_cells(np.ones((1, 50), int), np.full(50, -3.0), np.array([50]), 50), 1)[0]
    often = language_model.mixture(language_model.mixture_cells(np.array([[900, 0], [0, 900]]), np.full(2, -9.0), np.array([900, 900]), 1800), 2)[0]
    assert rare.argmax() == 2 and rare[2] > 0.99 and often.argmax() == 0 and often[0] > 0.99


def test_packing_and_scratch(spark):
    assert packing.unpack(packing.pack(1, [b"x"])) == (1, [b"x"])
    scratch = Scratch(spark, "test")
    assert scratch.write(spark.range(3), "a").count() == 3
    scratch.drop("a", "missing")
