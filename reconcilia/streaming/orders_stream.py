"""Building smoothie orders from streams of order forms and picks.

Picks may arrive minutes or weeks after their form.  An order is
written once, and only when its selection is final: when the input ends (``flush``), or, for callers that
know the longest delay of a pick, when both streams have been read that far past
the request time (``lateness``).  Until then forms and picks wait in staged tables.  Each micro-batch:

1. appends its forms and picks to the staged tables (one folder per batch,
   rewritten on replay);
2. with a ``lateness``, writes the orders that became final under its batch id.

Order ids written by other batches are excluded, so a repeated delivery never writes an order
twice, and a replayed batch writes its own orders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reconcilia.streaming.leave_stream import ANY_AGE
from reconcilia.plans.orders import build_orders
from reconcilia.sinks.files import list_children, write_version

REQUEST_SCHEMA = "order_id long, name_on_order string, submitted boolean, requested_at timestamp"
PICK_SCHEMA = "order_id long, pick_pos int, FRUIT_NAME string, picked_at timestamp"
EVENT_SCHEMA = (
    "kind string, order_id long, name_on_order string, submitted boolean, requested_at timestamp, "
    "pick_pos int, FRUIT_NAME string, picked_at timestamp"
)


def _staged(spark: SparkSession, folder: str, schema: str, but: str | None = None) -> DataFrame:
    """All versions in a folder, except ``but``."""
    names = [n for n in list_children(spark, folder) if not n.startswith((".", "_")) and n != but]
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/{n}" for n in names])


def _written_ids(spark: SparkSession, out: str, but: str) -> DataFrame:
    return _staged(spark, f"{out}/orders", "order_id long, ingredients string, name_on_order string", but).select("order_id")


def emit_final_orders(spark: SparkSession, out: str, catalog: DataFrame, cutoff, version: str) -> None:
    """Write orders of unwritten requests at or before ``cutoff`` (None: all) as one version."""
    requests = _staged(spark, f"{out}/requests", REQUEST_SCHEMA)
    picks = _staged(spark, f"{out}/picks", PICK_SCHEMA)
    due = requests if cutoff is None else requests.where(F.col("requested_at") <= F.lit(cutoff))
    due = due.join(_written_ids(spark, out, version), "order_id", "left_anti")
    orders = build_orders(due, picks.join(due.select("order_id").distinct(), "order_id", "left_semi"), catalog)
    write_version(orders, f"{out}/orders", version)


def start_order_stream(
    spark: SparkSession,
    requests_folder: str,
    picks_folder: str,
    catalog: DataFrame,
    out_dir: str,
    checkpoint: str,
    lateness: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the order stream (processes what is available, then stops).

    Without ``lateness`` all orders wait for ``flush``.  With it, which must exceed the longest
    delay between a form and its picks, orders are written once the newest form and the newest pick read
    are both that much younger.
    """
    out = out_dir.rstrip("/")
    reader = spark.readStream.option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    req = reader.schema(REQUEST_SCHEMA).parquet(requests_folder).withColumn("kind", F.lit("request"))
    pk = reader.schema(PICK_SCHEMA).parquet(picks_folder).withColumn("kind", F.lit("pick"))
    events = req.unionByName(pk, allowMissingColumns=True).select(*[c.split(" ")[0] for c in EVENT_SCHEMA.split(", ")])

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = f"v{batch_id:012d}"
        batch = batch.persist()
        try:
            write_version(
                batch.where(F.col("kind") == "request").select("order_id", "name_on_order", "submitted", "requested_at"),
                f"{out}/requests",
                version,
            )
            write_version(
                batch.where(F.col("kind") == "pick").select("order_id", "pick_pos", "FRUIT_NAME", "picked_at"),
                f"{out}/picks",
                version,
            )
            if lateness:
                forms = _staged(spark, f"{out}/requests", REQUEST_SCHEMA).select(F.max("requested_at")).scalar()
                chosen = _staged(spark, f"{out}/picks", PICK_SCHEMA).select(F.max("picked_at")).scalar()
                # Null while one of the streams is unread: nothing is final then.
                cutoff = F.when(forms < chosen, forms).when(forms >= chosen, chosen) - F.expr(f"INTERVAL {lateness}")
                cutoff = spark.range(1).select(cutoff).first()[0]
                if cutoff is not None:
                    emit_final_orders(spark, out, catalog, cutoff, version)
        finally:
            batch.unpersist()

    return (
        events.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def flush(spark: SparkSession, out_dir: str, catalog: DataFrame) -> None:
    """At the end of input: write every remaining order (the selections are final).

    Each flush writes a new version (named to sort after every batch); orders
    already written are excluded, so flushing again writes nothing twice.
    """
    import uuid

    emit_final_orders(spark, out_dir.rstrip("/"), catalog, None, f"w{uuid.uuid4().hex}")


def written_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """All orders written so far."""
    return _staged(spark, f"{out_dir.rstrip('/')}/orders", "order_id long, ingredients string, name_on_order string")
