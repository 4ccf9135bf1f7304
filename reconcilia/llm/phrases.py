"""Frequent phrases that hold together, counted in suffix subtrees.

Every position of a text begins a suffix, here cut after ``LONGEST`` words.  Suffixes are
dealt out by their first words, so that all that share a beginning meet in one task, and a task
holds about ``GROUP`` positions.  A beginning that is too frequent for that is made longer,
word by word.  Each task sorts its suffixes into a tree, where the total of the leaves under
a node is the count of the phrase that leads to it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reconcilia.llm.common import Scratch
from reconcilia.shipping import ship_by_value

ship_by_value(__name__)

#: Words of the longest phrase, and occurrences that make a phrase a candidate.
LONGEST, LEAST = 4, 30
#: Text positions that one task sorts, and occurrences above which a word is heavy.
GROUP, HEAVY = 2_000_000, 250_000
#: Bits of the tables that tell frequent and heavy words; other words with the same bit only cost work.
SLOTS, BUCKET = 1 << 24, 32768
#: Bytes of text that are split at once.
CHUNK = 8 << 20
#: Unknown languages share one name.
NO_LANGUAGE = "und"
#: What ends a piece becomes a line feed, and a tab a space.
ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\n" * 10 + b" ")
#: A phrase with this share of its occurrences, as a fraction, inside a longer one is dropped.
INSIDE = (80, 100)


def tokens(texts: list[bytes]) -> list[bytes]:
    """Lower-case words of all texts; a line feed stands between pieces, and empty words may occur."""
    return b"\n".join(texts).lower().translate(ENDS).replace(b"\n", b" \n ").split(b" ")


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, list[bytes]]]:
    """Texts of one language at a time, about ``CHUNK`` bytes together."""
    held, size = defaultdict(list), Counter()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            held[lang].append(text)
            size[lang] += len(text)
            if size[lang] > CHUNK:
                yield lang, held.pop(lang)
                del size[lang]
    yield from held.items()


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Worker: (word, n) with the language before each word; the language alone has the number of all words."""
    seen: dict[bytes, Counter] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, counts in seen.items():
            words = [lang + b"\t" + w for w in counts]
            yield pa.RecordBatch.from_arrays([pa.array([lang, *words], pa.binary()).cast(pa.string()), pa.array([sum(counts.values()), *counts.values()], pa.int64())], ["word", "n"])
        seen.clear()

    for lang, texts in _by_language(batches):
        counts = seen[lang]
        counts.update(tokens(texts))
        del counts[b""], counts[b"\n"]
        if sum(map(len, seen.values())) > 1_000_000:
            yield from rows()
    yield from rows()


class _Numbers(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _bits(words: DataFrame) -> np.ndarray:
    """One bit for each of ``SLOTS`` hash values: whether one of the words has it."""
    slot = F.xxhash64("word").bitwiseAND(F.lit(SLOTS - 1))
    rows = words.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    table = np.zeros((SLOTS // BUCKET + 1, BUCKET // 8), np.uint8)
    for bucket, bits in rows.toLocalIterator():
        table[bucket] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def _has(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    # Spark gives the value 0 a bucket of its own, and the next bucket begins at 1.
    slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
    bucket = np.where(slot > 0, 1 + (slot - 1) // BUCKET, 0)
    bit = np.where(slot > 0, (slot - 1) % BUCKET, 0)
    return (table[bucket * (BUCKET // 8) + bit // 8] >> (bit % 8).astype(np.uint8)) & 1 == 1


def _suffixes(frequent: np.ndarray, heavy: np.ndarray):
    """Worker: (route, suffix, light, n) for all positions that begin two frequent words or more.

    A suffix ends before an infrequent word, since no candidate holds one.  ``route`` hashes its words up to the
    first that isn't heavy, and ``light`` is that word's number from 1 (``LONGEST`` + 1 if there is none).
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            number = _Numbers({b"": 0, b"\n": 1})
            split = tokens(texts)
            ids = np.fromiter(map(number.__getitem__, split), np.int64, len(split))
            del split, texts
            ids = ids[ids > 0]
            names = [lang + b"\t" + w for w in number]
            hashes = np.fromiter((xxhash.xxh64_intdigest(n, 42) for n in names), np.uint64, len(names))
            known, many = _has(frequent, hashes), _has(heavy, hashes)
            known[:2] = False
            # Number 0 stands for "no word" from here on.
            ids = np.r_[np.where(known[ids], ids, 0), np.zeros(LONGEST, np.int64)]
            at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
            columns = [ids[at], ids[at + 1]]
            for i in range(2, LONGEST):
                columns.append(np.where(columns[-1] > 0, ids[at + i], 0))
            columns, n = _distinct(columns, np.ones(len(at), np.int64))
            route, light = np.zeros(len(n), np.uint64), np.full(len(n), LONGEST + 1)
            with np.errstate(over="ignore"):
                for i, c in enumerate(columns):
                    open_ = (light > LONGEST) & (c > 0)
                    route = np.where(open_, route * np.uint64(0x9E3779B97F4A7C15) + hashes[c], route)
                    light[open_ & ~many[c]] = i + 1
            first, words = pa.array(names, pa.binary()), pa.array(list(number), pa.binary())
            for a in range(0, len(n), 200_000):
                part = [c[a : a + 200_000] for c in columns]
                parts = [(words if i else first).take(pa.array(c, mask=c == 0)) for i, c in enumerate(part)]
                suffix = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary()), null_handling="skip").cast(pa.string())
                rest = [pa.array(x[a : a + 200_000]) for x in (route.view(np.int64), light.astype(np.int32), n)]
                yield pa.RecordBatch.from_arrays([rest[0], suffix, *rest[1:]], ["route", "suffix", "light", "n"])

    return work


def _distinct(columns: list[np.ndarray], n: np.ndarray, *more: np.ndarray) -> tuple:
    """Different rows of ``columns`` in ascending order, with the sums of ``n`` and the first values of ``more``."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    begin = np.flatnonzero(new)
    sums = np.add.reduceat(n[order], begin) if len(begin) else n[:0]
    return ([c[begin] for c in columns], sums, *(m[order][begin] for m in more))


def _subtrees(least: int):
    """Worker: phrases of two words or more and their counts, from the suffixes of one partition.

    Phrases made of heavy words alone can have suffixes in other partitions, so these partial counts are all returned.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        light, n = table["light"].to_numpy(), table["n"].to_numpy()
        split = pc.split_pattern(table["suffix"].combine_chunks(), " ")
        split = split.combine_chunks() if isinstance(split, pa.ChunkedArray) else split
        del table, batches
        size, coded = pc.list_value_length(split).to_numpy(), split.flatten().dictionary_encode()
        del split
        words, ids = coded.dictionary, coded.indices.to_numpy()
        begin = np.cumsum(size) - size
        inside = lambda i: np.minimum(begin + i, len(ids) - 1)
        columns = [np.where(size > i, ids[inside(i)], -1) for i in range(LONGEST)]
        leaves, totals, light = _distinct(columns, n, light)
        for depth in range(2, LONGEST + 1):
            # Leaves in suffix order: those below one node are neighbours.
            new = np.ones(len(totals), bool)
            new[1:] = np.any([c[1:] != c[:-1] for c in leaves[:depth]], axis=0)
            node = np.flatnonzero(new)
            count = np.add.reduceat(totals, node)
            partial = (light[node] > depth) & (depth < LONGEST)
            keep = (leaves[depth - 1][node] >= 0) & ((count >= least) | partial)
            node, count = node[keep], count[keep]
            phrase = pc.binary_join_element_wise(*[words.take(pa.array(c[node])) for c in leaves[:depth]], " ")
            yield pa.RecordBatch.from_arrays([phrase, pa.array(count)], ["phrase", "n"])

    return work


def phrase_counts(spark: SparkSession, docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n) of all phrases of up to ``LONGEST`` words with ``least`` occurrences, and (lang, words) of all languages."""
    scratch = Scratch(spark, "phrases")
    name = lambda column, i: F.split(column, "\t", 2)[i]
    texts = docs.where(F.col(text).isNotNull()).select(F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).cast("binary").alias("lang"), F.col(text).cast("binary").alias("text"))
    counts = texts.mapInArrow(_word_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = scratch.write(counts.where((F.col("n") >= least) | ~F.col("word").contains("\t")), "words")
    total = counts.where(~F.col("word").contains("\t"))
    words = counts.where(F.col("word").contains("\t"))
    groups = 1 + (total.agg(F.sum("n")).first()[0] or 0) // GROUP
    # Two tables of fixed size go to all tasks, whatever the number of words.
    frequent, heavy = _bits(words), _bits(words.where(F.col("n") > HEAVY))
    suffixes = texts.mapInArrow(_suffixes(frequent, heavy), "route long, suffix string, light int, n long")
    found = suffixes.repartition(groups, "route").mapInArrow(_subtrees(least), "phrase string, n long")
    found = found.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    phrases = scratch.write(found.unionByName(words.withColumnRenamed("word", "phrase")), "phrases")
    return phrases.select(name("phrase", 0).alias("lang"), name("phrase", 1).alias("phrase"), "n"), total.select(F.col("word").alias("lang"), F.col("n").alias("words"))


def _parts(shortest: int):
    """All runs of words inside a phrase of ``word`` that are shorter than it and have ``shortest`` words or more."""
    words = F.split("phrase", " ")
    size = F.size(words)
    runs = F.transform(
        F.sequence(F.lit(shortest), size - 1),
        lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.array_join(F.slice(words, at, n), " ")),
    )
    return F.array_distinct(F.flatten(runs))


def collocations(spark: SparkSession, docs: DataFrame, text: str = "text", lang: str = "lang", most: int = 2000, least: int = LEAST) -> DataFrame:
    """The ``most`` best phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    ``a`` counts a phrase, ``l`` and ``r`` its two parts at the weakest cut, ``n`` all words of the language;
    ``score`` is 2,000,000 a / (l + r), rounded down.  Phrases that occur almost only inside a longer one are left out.
    Null texts have no words, a null language counts as "und", and repeated rows count as often as they
    occur.  An empty table gives no rows, and other columns are ignored.
    """
    counts, totals = phrase_counts(spark, docs, text, lang, least)
    size = F.size(F.split("phrase", " "))
    candidates = counts.where(size > 1)
    words = F.split("phrase", " ")
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    head, tail = F.array_join(F.slice(words, 1, F.col("cut")), " "), F.array_join(F.slice(words, F.col("cut") + 1, LONGEST), " ")
    cuts = cuts.select("*", head.alias("head"), tail.alias("tail"))
    left = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    # Decimals, as the product can pass 64 bits.
    score = F.expr("(cast(a AS decimal(19,0)) * 2000000BD) div (cast(l AS decimal(19,0)) + cast(r AS decimal(19,0)))")
    scored = cuts.join(left, ["lang", "head"]).join(right, ["lang", "tail"]).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("best")).select("lang", "phrase", "best.*")
    longer = candidates.where(size > 2).select("lang", F.explode(_parts(2)).alias("phrase"), F.col("n").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = F.col("longer").isNull() | (F.col("longer").cast("decimal(19,0)") * INSIDE[1] < F.col("a").cast("decimal(19,0)") * INSIDE[0])
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(alone)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
