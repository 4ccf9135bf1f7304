"""Streams of picks and fetch results.

* Hourly pick volume: picks deduplicated on (order_id, pick_pos) and counted
  per whole UTC hour of pick time.  No watermark: a pick arriving days late
  still updates its hour, so the deduplication state keeps every pick key
  (use the RocksDB state store at scale).
* Latest response per URL: a streaming min over the response sort key keeps
  one row of state per URL (bounded by the distinct URLs); each micro-batch
  upserts the changed URLs into a versioned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reconcilia.streaming.leave_stream import ANY_AGE
from reconcilia.functions.parsing import utc_hour_start
from reconcilia.plans.fruit import RESPONSE_COLUMNS, response_rank
from reconcilia.sinks.files import latest_version, write_version


def hourly_pick_counts(picks: DataFrame) -> DataFrame:
    """Streaming (or batch) counts of distinct picks per UTC hour of ``picked_at``."""
    return (
        picks.dropDuplicates(["order_id", "pick_pos"])
        .groupBy(utc_hour_start("picked_at").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n_picks"))
    )


def start_pick_volume(spark: SparkSession, picks_folder: str, schema, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Maintain hourly pick counts; every micro-batch writes the updated hours as a new version."""
    out = out_dir.rstrip("/")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        version = f"v{batch_id:012d}"
        prev = latest_version(spark, out, before=version)
        merged = batch
        if prev:
            merged = spark.read.parquet(prev).join(batch.select("window_start"), "window_start", "left_anti").unionByName(batch)
        write_version(merged, out, version)

    return (
        hourly_pick_counts(spark.readStream.option("maxFileAge", ANY_AGE).schema(schema).parquet(picks_folder))
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_response_updates(responses: DataFrame) -> DataFrame:
    """Streaming best response per URL (latest first; ties as in the batch job)."""
    best = F.min(F.struct(response_rank().alias("_rank"), *RESPONSE_COLUMNS[1:])).alias("_best")
    return responses.groupBy("url").agg(best).select("url", "_best.fetched_at", "_best.status", "_best.body", "_best.error")


def start_latest_responses(
    spark: SparkSession, responses_folder: str, schema, out_dir: str, checkpoint: str
) -> StreamingQuery:
    """Maintain the latest response per URL, upserting changed URLs each micro-batch."""
    out = out_dir.rstrip("/")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        version = f"v{batch_id:012d}"
        prev = latest_version(spark, out, before=version)
        merged = batch
        if prev:
            merged = spark.read.parquet(prev).join(batch.select("url"), "url", "left_anti").unionByName(batch)
        write_version(merged, out, version)

    return (
        latest_response_updates(spark.readStream.option("maxFileAge", ANY_AGE).schema(schema).parquet(responses_folder))
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete version of a maintained table."""
    path = latest_version(spark, out_dir)
    if path is None:
        raise FileNotFoundError(f"no version written under {out_dir}")
    return spark.read.parquet(path)
