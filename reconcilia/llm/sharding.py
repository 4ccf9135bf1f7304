"""Sharding by fixed virtual slots.

Records are hashed into a fixed number of slots.  Slots, not records, belong to
shards: a small versioned map says which shard holds which slot.  Rebalancing
edits that map from the bytes counted per slot, so only whole slots move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reconcilia.llm.common import Scratch
from reconcilia.sinks.files import latest_version, write_version

SLOTS = 8192


def with_slots(docs: DataFrame, slots: int = SLOTS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, size in bytes (text plus 8), CRC-32 of the text and virtual slot of every record."""
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    df = docs.select(F.col(key).alias(key), (F.octet_length(body) + 8).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    return df.withColumn("virtual_slot", F.pmod(F.xxhash64(key, "text_crc32"), F.lit(slots)).cast("int"))


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and rows per virtual slot: at most one row per slot, summed before the shuffle."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def rebalance(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The next slot-to-shard map (virtual_slot, bytes, rows, shard).

    Slots stay where ``current`` has them as long as their shard is not over its
    equal share; the others, and slots without a shard, go one by one, largest
    first, to the shard that is lightest by then.  Works on one row per slot.
    """
    if current is None:
        placed = sizes.withColumn("old", F.lit(None).cast("int"))
    else:
        placed = sizes.join(current.select("virtual_slot", F.col("shard").alias("old")), "virtual_slot", "left")
        placed = placed.withColumn("old", F.when(F.col("old") < shards, F.col("old")))
    in_shard = Window.partitionBy("old").orderBy(F.desc("bytes"), "virtual_slot")
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    placed = placed.select("*", share.alias("share"), F.sum("bytes").over(in_shard.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"))
    stays = F.col("old").isNotNull() & (F.col("upto") <= F.col("share"))
    slot = F.struct("bytes", "virtual_slot", "rows", F.when(stays, F.col("old")).alias("old"))
    one = placed.agg(F.sort_array(F.collect_list(slot), asc=False).alias("all"))
    one = one.select(F.filter("all", lambda s: s["old"].isNotNull()).alias("fixed"), F.filter("all", lambda s: s["old"].isNull()).alias("free"))
    add = lambda loads, shard, n: F.transform(loads, lambda v, i: F.when(i == shard, v + n).otherwise(v))
    start = F.aggregate("fixed", F.array_repeat(F.lit(0).cast("long"), shards), lambda loads, s: add(loads, s["old"], s["bytes"]))
    lightest = lambda loads: (F.array_position(loads, F.array_min(loads)) - 1).cast("int")
    dealt = F.aggregate(
        "free",
        F.struct(F.col("start").alias("loads"), F.array().cast("array<int>").alias("to")),
        lambda a, s: F.struct(
            add(a["loads"], lightest(a["loads"]), s["bytes"]).alias("loads"),
            F.concat(a["to"], F.array(lightest(a["loads"]))).alias("to"),
        ),
        lambda a: a["to"],
    )
    one = one.withColumn("start", start).withColumn("to", dealt)
    new = F.transform("free", lambda s, i: F.struct(s["virtual_slot"].alias("virtual_slot"), s["bytes"].alias("bytes"), s["rows"].alias("rows"), F.get("to", i).alias("shard")))
    old = F.transform("fixed", lambda s: F.struct(s["virtual_slot"].alias("virtual_slot"), s["bytes"].alias("bytes"), s["rows"].alias("rows"), s["old"].alias("shard")))
    return one.select(F.inline(F.concat(old, new)))


def save_map(slot_map: DataFrame, folder: str, version: int) -> str:
    """Store one version of the map; older versions stay readable."""
    return write_version(slot_map.coalesce(1), folder, f"v{version:08d}")


def load_map(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest complete version of the map, or None before the first."""
    path = latest_version(spark, folder)
    return None if path is None else spark.read.parquet(path)


def place(records: DataFrame, slot_map: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add to every record its shard and its position in the shard, counted from 0 without gaps."""
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slot_map.select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key, "text_crc32", "size")) - 1
    # The map has one row per virtual slot, a fixed number, so it is small enough to send to every task.
    placed = records.withColumn("in_slot", in_slot).join(F.broadcast(offsets), "virtual_slot")
    return placed.withColumn("slot", (F.col("offset") + F.col("in_slot")).cast("long")).drop("offset", "in_slot")


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int = 24, slots: int = SLOTS) -> DataFrame:
    """Put documents into shards of nearly equal size and number them within their shard.

    Null texts count as empty (8 bytes).  Equal rows may swap numbers, which makes
    no difference.  An empty table gives an empty result.
    """
    scratch = Scratch(spark, "shards")
    records = scratch.write(with_slots(docs, slots), "records")
    save_map(rebalance(slot_sizes(records), shards), f"{scratch.root}/maps", 1)
    placed = place(records, load_map(spark, f"{scratch.root}/maps"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )
