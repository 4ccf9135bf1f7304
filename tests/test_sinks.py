"""File sinks: appends, snapshots and applied loads on small made-up tables."""

import datetime as dt

from reconcilia.sinks.append import append_rows, write_orders
from reconcilia.sinks.files import latest_version, write_version
from reconcilia.sources.tables import scan_table

T0 = dt.datetime(2025, 1, 1)
BAL = (
    "employeeId long, dateInit date, dateEnd date, daysPeriod int, daysTaken int, daysAvailable int, "
    "state int, createdAt timestamp, updatedAt timestamp"
)


def test_append_skips_empty_and_keeps_repeats(spark, tmp_path):
    path = str(tmp_path / "orders")
    rows = spark.createDataFrame([(1, "Kiwi ", "Ana")], "order_id long, ingredients string, name_on_order string")
    assert not append_rows(rows.limit(0), path)
    assert append_rows(rows, path) and append_rows(rows, path)
    assert scan_table(spark, path).count() == 2
    rejects = spark.createDataFrame([(2, True, "NO_PICKS")], "order_id long, submitted boolean, reason_code string")
    assert write_orders(rows, rejects, path, str(tmp_path / "rejects")) == (True, True)
    assert scan_table(spark, str(tmp_path / "rejects"), ["reason_code"]).columns == ["reason_code"]


def test_versions_pick_the_newest_complete_one(spark, tmp_path):
    table = str(tmp_path / "t")
    df = spark.range(3)
    write_version(df, table, "v000000000001")
    write_version(df.limit(1), table, "v000000000002")
    assert latest_version(spark, table).endswith("v000000000002")
    assert latest_version(spark, table, before="v000000000002").endswith("v000000000001")
    write_version(df.limit(2), table, "v000000000002")
    assert spark.read.parquet(latest_version(spark, table)).count() == 2


def test_order_outputs_are_appended(spark, sf0001, tmp_path):
    from reconcilia.jobs import orders

    o, r = str(tmp_path / "orders"), str(tmp_path / "rejects")
    assert orders.write_smoothie_orders(spark, sf0001, o, r) == (True, True)
    assert spark.read.parquet(o).count() == orders.build_smoothie_orders(spark, sf0001).count()
    assert spark.read.parquet(r).count() == orders.smoothie_order_rejects(spark, sf0001).count()
