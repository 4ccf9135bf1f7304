"""Loads that arrive in parts: upload files applied in order, and orders whose picks come late.  All rows are made up for the tests."""

from datetime import date, datetime

from pyspark.sql import functions as F
from reconcilia.session import fresh_path
from reconcilia.sinks.files import write_version
from reconcilia.streaming import orders_stream as OS

BALANCES = "employeeId long, dateInit date, dateEnd date, daysPeriod int, daysTaken int, daysAvailable int, state int, createdAt timestamp, updatedAt timestamp"


def test_replayed_batch_writes_its_orders_again(spark):
    out = fresh_path(spark, "order-replay")
    form = spark.createDataFrame([(7, "Ana", True, datetime(2024, 1, 1))], OS.REQUEST_SCHEMA)
    picks = spark.createDataFrame([(7, 1, "Kiwi", datetime(2024, 1, 1)), (7, 2, "Fig", datetime(2024, 2, 9))], OS.PICK_SCHEMA)
    catalog = spark.createDataFrame([("Kiwi", "kiwi"), ("Fig", "fig")], "FRUIT_NAME string, SEARCH_ON string")
    write_version(form, f"{out}/requests", "v0")
    write_version(picks.where(F.col("pick_pos") == 1), f"{out}/picks", "v0")
    write_version(picks.where(F.col("pick_pos") == 2), f"{out}/picks", "v1")
    for _ in range(2):
        OS.emit_final_orders(spark, out, catalog, None, "v1")
        assert [r.ingredients for r in OS.written_orders(spark, out).collect()] == ["Kiwi Fig "]
    OS.flush(spark, out, catalog)
    assert OS.written_orders(spark, out).count() == 1
