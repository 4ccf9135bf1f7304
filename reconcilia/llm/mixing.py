"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a word budget.  Whole passes over the source (epochs) come
first; the rest of the budget is filled with documents in the order of
exponential keys divided by their quality weight (Efraimidis and Spirakis), summed
up to the budget.  The sum runs over key ranges first and over single documents only in
the range that holds the limit, so no task sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reconcilia.llm.common import WHITE, Scratch, words_of

BINS = 16384
#: Up to this many sources, the limits per source are sent to every task.
BROADCAST_SOURCES = 100_000
MOST_EPOCHS = 3
#: What ``mix`` adds to a document.
MIXED = ("m_size", "m_source_size", "m_target", "m_copies")


def quality_weight(text: Column) -> Column:
    """From 0.1 to 1: the share of letters and plain punctuation among the visible characters."""
    body = F.coalesce(text, F.lit(""))
    shown = F.length(F.translate(body, WHITE, ""))
    odd = F.length(body) - F.length(F.translate(body, "#*$%&|<>{}[]\\^~=+_@0123456789", ""))
    return F.lit(1.0) - 0.9 * odd / F.greatest(shown, F.lit(1))


def budgets(sizes: DataFrame) -> DataFrame:
    """Target words per source from (source, source_size).

    Sources in code-point order, null last, weigh 1, 2, 3 and again; they share the total
    by weight, none above three times its size, what is over going to the others by weight.
    One row per source.
    """
    ordered = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", (F.row_number().over(ordered) - 1) % 3 + 1)
    # With the sources that fill up first in front, the level is what is left per unit of weight.
    fill = Window.partitionBy().orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(MOST_EPOCHS * F.col("source_size")).over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    capped = MOST_EPOCHS * F.col("source_size") / F.col("weight") <= F.col("level")
    levelled = weighed.withColumn("level", level).withColumn("final", F.min(F.when(~capped, F.struct(F.col("source_size") / F.col("weight"), "level"))).over(everything)["level"])
    target = F.least(F.lit(float(MOST_EPOCHS)) * F.col("source_size"), F.coalesce(F.col("final"), F.lit(float("inf"))) * F.col("weight"))
    return levelled.select("source", "source_size", target.cast("double").alias("target"))


def _scored(docs: DataFrame, text: str, source: str, key: str, weight: Column, seed: int) -> DataFrame:
    crc = F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    # A uniform number in (0, 1) that depends on the document and the seed alone, so reruns agree.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), crc), 11) + 0.5) / float(2**53)
    return docs.select(
        F.struct(*docs.columns).alias("row"),
        F.size(words_of(F.col(text))).cast("long").alias("m_size"),
        F.col(source).alias("m_source"),
        F.struct((-F.log(uniform) / weight).alias("order"), F.col(key).alias("id"), crc.alias("crc")).alias("m_key"),
    )


def _limits(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Per source: its size, target, whole epochs, last key taken and the one document that closes the gap."""
    same = lambda a, b: a.eqNullSafe(b)
    spread = F.floor(F.col("m_key.order") / (1 + F.col("m_key.order")) * BINS)
    rows = rows.withColumn("bin", F.least(spread, F.lit(BINS - 1)).cast("int"))
    bins = rows.groupBy("m_source", "bin").agg(F.sum("m_size").alias("words"))
    sources = budgets(bins.groupBy(F.col("m_source").alias("source")).agg(F.sum("words").alias("source_size")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    sources = sources.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    upto = F.sum("words").over(Window.partitionBy("m_source").orderBy("bin"))
    summed = bins.withColumn("upto", upto).join(sources, same(F.col("m_source"), F.col("source")))
    edge = summed.where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("words") <= F.col("rest")))
    edge = edge.select(F.col("source").alias("e_source"), F.col("bin").alias("e_bin"), (F.col("rest") - F.col("upto") + F.col("words")).alias("room"))
    # Within the edge range, documents in key order as long as they fit.
    inside = rows.join(F.broadcast(edge), same(F.col("m_source"), F.col("e_source")) & (F.col("bin") == F.col("e_bin")))
    inside = inside.withColumn("sum", F.sum("m_size").over(Window.partitionBy("m_source").orderBy("m_key")))
    fits = F.col("sum") <= F.col("room")
    cut = inside.groupBy("e_source", "e_bin").agg(
        F.max(F.when(fits, F.col("m_key"))).alias("last"), F.max("room").alias("room"), F.coalesce(F.max(F.when(fits, F.col("sum"))), F.lit(0)).alias("used")
    )
    return sources.join(cut, same(F.col("source"), F.col("e_source")), "left").withColumn("gap", F.col("room") - F.col("used")).drop("e_source", "room", "used", "rest")


def _taken() -> Column:
    """Whether the fractional pass takes a document, before the gap is closed."""
    order = F.col("m_key.order")
    bin_ = F.least(F.floor(order / (1 + order) * BINS), F.lit(BINS - 1)).cast("int")
    return F.coalesce((bin_ < F.col("e_bin")) | ((bin_ == F.col("e_bin")) & (F.col("m_key") <= F.col("last"))), F.lit(False))


def mix(
    spark: SparkSession, docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", weight: Column | None = None, seed: int = 17
) -> DataFrame:
    """All documents with ``m_size``, ``m_source_size``, ``m_target`` and ``m_copies`` (how often the mix takes them), in place of columns so named.

    Null texts are empty and null sources form a source of their own.  Rows equal in
    key, source and text are taken together.  The last document of a source is the
    one whose size comes nearest to what is still missing.
    """
    return _mix(spark, docs.drop(*MIXED), text, source, key, weight, seed).select("row.*", *MIXED)


def _mix(spark: SparkSession, docs: DataFrame, text: str, source: str, key: str, weight: Column | None, seed: int) -> DataFrame:
    """Each document as ``row``, whose columns can have any name, and the columns of ``MIXED``."""
    scratch = Scratch(spark, "mix")
    weight = quality_weight(F.col(text)) if weight is None else weight
    scored = _scored(docs, text, source, key, weight, seed)
    rows = scratch.write(scored.select("m_source", "m_size", "m_key"), "keys")
    limits = scratch.write(_limits(spark, rows), "limits")
    small = limits.count() <= BROADCAST_SOURCES
    hint = F.broadcast if small else (lambda df: df)
    same = F.col("m_source").eqNullSafe(F.col("source"))
    # One more document per source closes the gap when that brings the sum nearer to the target.
    rest = rows.join(hint(limits), same).where(~_taken() & (F.col("m_size") > 0) & (F.abs(F.col("gap") - F.col("m_size")) < F.col("gap")))
    closing = rest.groupBy("m_source").agg(F.min(F.struct(F.abs(F.col("gap") - F.col("m_size")).alias("off"), "m_key")).alias("closing"))
    closing = closing.select(F.col("m_source").alias("c_source"), F.col("closing.m_key").alias("closing"))
    final = scratch.write(limits.join(closing, F.col("source").eqNullSafe(F.col("c_source")), "left").drop("c_source").withColumnRenamed("source", "l_source"), "final")
    picked = _taken() | F.coalesce(F.col("m_key") == F.col("closing"), F.lit(False))
    joined = scored.join(hint(final), F.col("m_source").eqNullSafe(F.col("l_source")))
    return joined.select(
        "row",
        "m_size",
        F.col("source_size").alias("m_source_size"),
        F.col("target").alias("m_target"),
        (F.col("epochs") + picked.cast("int")).alias("m_copies"),
    )


def mixed_documents(
    spark: SparkSession, docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", weight: Column | None = None, seed: int = 17
) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its columns unchanged."""
    mixed = _mix(spark, docs, text, source, key, weight, seed).where(F.col("m_copies") > 0)
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("m_copies")))).select("row.*")
