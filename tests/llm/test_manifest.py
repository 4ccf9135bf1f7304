"""The Merkle manifest against a plain loop on small rows made up for the tests, odd rows included."""

import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from reconcilia.llm import manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tree string, place string, node string, level int"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def up(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """What remains of the nodes, and each one's siblings (left, right) from below."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            begin = at[i] // 16 * 16
            path.append(("".join(nodes[begin : at[i]]), "".join(nodes[at[i] + 1 : begin + 16])))
            at[i] //= 16
        nodes = [h(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def by_loop(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, lang, source, n_chars, *_ in rows:
        own = leaf(doc_id, source, lang, n_chars, text)
        tampered = doc_id is not None and text is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0
        groups[source].append((doc_id is not None, doc_id or 0, own, doc_id, leaf(doc_id, source, lang, n_chars, text.translate(ASCII_LOWER)) if tampered else own))
    ordered = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: up([r[2] for r in sorted(groups[s])]) for s in ordered}
    root, above = up([trees[s][0] for s in ordered])
    out = []
    for s, top in zip(ordered, above):
        for (_, _, own, doc_id, found), path in zip(sorted(groups[s]), trees[s][1]):
            folded = found
            for left, right in path + top:
                folded = h(left, folded, right)
            out.append((doc_id, own, trees[s][0], root, h(*[a + b for a, b in path + top]), folded, folded == root))
    return sorted(out, key=str)


def made_up_rows(sources: int) -> list[tuple]:
    extra = ("x", "y", "z", 1)
    rows = [(i * 37 % 5003 - 900, f"Text {i} É", "en", f"s{i % 7 % sources}", i, *extra) for i in range(700)]
    rows += [(10**12 + i, "Far away", None, "s0", None, *extra) for i in range(3)] + [(-(2**63), "Least", "en", "s0", 1, *extra), (2**63 - 1, "Most", "en", "s0", 1, *extra)]
    if sources > 1:
        rows += [(i, None if i % 2 else "", "en", None, 0, *extra) for i in range(17)] + [(7, "Alone", "en", f"own{i}", 0, *extra) for i in range(20)]
        rows += [(5, f"Same id {i % 30}", "en", "ß", 0, *extra) for i in range(90)] + [(None, "No id", "en", "ß", 0, *extra)] * 3 + [(3, "A", "", "", 0, *extra)]
    return rows


@pytest.mark.parametrize("sources", [1, 7])
def test_proofs_match_a_plain_loop(spark, sources):
    rows = made_up_rows(sources)
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    got = manifest.build(spark, spark.createDataFrame(rows, DOCS).repartition(5), F.when(tampered, manifest.lower_cased())).collect()
    assert sorted((tuple(r) for r in got), key=str) == by_loop(rows)


def test_small_tables(spark):
    assert manifest.build(spark, spark.createDataFrame([], DOCS)).collect() == []
    row = (1, "one", "en", None, 3, None, None, None, None)
    only = manifest.build(spark, spark.createDataFrame([row], DOCS)).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof_sha256 == h("") and only.verified
