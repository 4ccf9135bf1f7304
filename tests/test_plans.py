"""Plan shape of every batch job: no Cartesian products, no nested-loop joins,
no window over an unpartitioned frame, filters and pruning reaching the scans."""

import datetime as dt
import inspect
import re

import pytest

from reconcilia.jobs import audit, leave, orders
from reconcilia.jobs.audit import raw_reject_rows
from reconcilia.plans.leave_load import COVERED, decision_table
from reconcilia.plans.leave_upload import SHEET_COLUMNS, dedup_periods, typed_upload, validation_outcomes

JOBS = {
    name: getattr(mod, name)
    for mod in (leave, orders, audit)
    for name in dir(mod)
    if not name.startswith("_")
    and callable(getattr(mod, name))
    and getattr(getattr(mod, name), "__module__", "") == mod.__name__
    and list(inspect.signature(getattr(mod, name)).parameters) == ["spark", "tables_dir"]
}
# Jobs whose work is writing or fetching rather than planning.
SKIP = {"fetch_fruit_json", "upsert_balances_by_key"}


@pytest.fixture(scope="module")
def static_plans(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield {n: f(spark, sf0001)._jdf.queryExecution().executedPlan().toString() for n, f in JOBS.items() if n not in SKIP}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_no_cartesian_or_nested_loop_join(static_plans):
    bad = {n for n, p in static_plans.items() if "CartesianProduct" in p or "NestedLoopJoin" in p}
    assert not bad


def test_every_window_is_partitioned(static_plans):
    bad = {n for n, p in static_plans.items() if re.search(r"Window \[.*\], \[\], \[", p)}
    assert not bad


def test_column_pruning_reaches_the_upload_scan(static_plans):
    plan = static_plans["validate_leave_upload"]
    scans = [line for line in plan.splitlines() if "leave_uploads" in line and "ReadSchema" in line]
    assert scans and all("Comentario" not in line for line in scans)


def test_history_reads_only_key_columns_of_balances(static_plans):
    plan = static_plans["history_with_emails"]
    scans = [line for line in plan.splitlines() if "leave_balances" in line and "ReadSchema" in line]
    assert scans
    assert all("daysPeriod" not in line and "createdAt" not in line for line in scans)
    assert any("IsNotNull(employeeId)" in line for line in scans)


SHEET = "source_file string, source_row long, file_modified_at timestamp, " + ", ".join(f"`{c}` string" for c in SHEET_COLUMNS)


def _sheet(spark, files=("a.xlsx", "b.xlsx")):
    """Made-up workbooks with the same two rows each."""
    at = dt.datetime(2024, 5, 1)
    cells = [("ana@x.example", "2024-01-01", "2024-12-31", "20", "5", "15", "1"), ("leo@x.example", "2024-02-01", "2024-01-01", "9", "0", "9", "0")]
    return spark.createDataFrame([(f, n, at, *c) for f in files for n, c in enumerate(cells, 2)], SHEET)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_shuffles_rows_twice_and_their_starts_three_times(spark):
    typed = typed_upload(_sheet(spark))
    assert _plan(validation_outcomes(dedup_periods(typed), typed)).count("Exchange hashpartitioning") <= 5


def test_rejected_rows_are_not_joined_again_for_their_decision(spark):
    validation = spark.createDataFrame([], "source_file string, source_row long, emailInput string, dateInit date, dateEnd date, daysPeriod int, daysTaken int, daysAvailable int, state int, reason_code string")
    clashed = validation.drop("reason_code").selectExpr("*", "0L _n_clashes", "0L _n_partial", f"cast(array() as {COVERED}) _covered")
    lookup = spark.createDataFrame([], "employeeId long, _lookup_email string")
    plan = decision_table(validation, clashed, lookup)._jdf.queryExecution().analyzed().toString()
    assert plan.count("Join") == 1
