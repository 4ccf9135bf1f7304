"""Hand-made uploads for each step of the leave load and its long-standing quirks.

All emails, dates and counts here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reconcilia.plans.leave_load import new_balances, plan_load

UPLOAD_SCHEMA = (
    "source_file string, source_row long, file_modified_at timestamp, Email_Empleado string, "
    "Fecha_Inicio_Periodo string, Fecha_Fin_Periodo string, Dias_Asignados string, Dias_Tomados string, "
    "Dias_Disponibles string, Estado_Registro string, Comentario string"
)
BAL_SCHEMA = (
    "employeeId long, dateInit date, dateEnd date, daysPeriod int, daysTaken int, daysAvailable int, "
    "state int, createdAt timestamp, updatedAt timestamp"
)
T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def upload(spark, *rows):
    data = [("f.xlsx", i + 2, T0, e, s, t, "15", "5", "10", "true", None) for i, (e, s, t) in enumerate(rows)]
    return spark.createDataFrame(data, UPLOAD_SCHEMA)


def balances(spark, *rows):
    d = dt.date.fromisoformat
    return spark.createDataFrame(
        [(i, d(s), d(t), 10, 2, 8, 1, T0, T0) for i, s, t in rows], BAL_SCHEMA
    )


def employees(spark, *rows):
    return spark.createDataFrame(list(rows), "employeeId long, email string")


def outcomes(load):
    return {(r.emailInput, str(r.dateInit), str(r.dateEnd)): r.outcome for r in load.decisions.collect()}


@pytest.fixture
def staff(spark):
    return employees(spark, (1, "a@x"), (2, "b@x"), (3, " c@x"), (4, "d@x"), (5, "d@x"))


def test_period_checks_and_overlaps(spark, staff):
    raw = upload(
        spark,
        ("a@x", "2024-01-01", "2024-01-01"),  # one day: invalid
        ("a@x", "2024-05-10", "2024-05-01"),  # reversed: invalid
        ("a@x", "n/a", "2024-05-01"),  # unreadable: invalid
        ("b@x", "2024-01-01", "2024-12-31"),  # contains the next one: overlap
        ("b@x", "2024-03-01", "2024-03-10"),  # within the previous one: sub-period
        ("b@x", "2025-01-01", "2025-01-10"),  # shares 2025-01-10 with the next: overlap
        ("b@x", "2025-01-10", "2025-01-20"),
        ("B@x", "2024-03-01", "2024-03-10"),  # other case: another email
        (None, "2024-01-01", "2024-02-01"),  # valid period, no email
        ("a@x", "2026-01-01", "2026-01-10"),  # adjacent periods in one year
        ("a@x", "2026-01-11", "2026-01-20"),
    )
    got = outcomes(plan_load(raw, balances(spark), staff, F.lit(T0)))
    assert got[("a@x", "2024-01-01", "2024-01-01")] == "INVALID_PERIOD"
    assert got[("a@x", "2024-05-10", "2024-05-01")] == "INVALID_PERIOD"
    assert got[("a@x", "None", "2024-05-01")] == "INVALID_PERIOD"
    assert got[("b@x", "2024-01-01", "2024-12-31")] == "BATCH_OVERLAP"
    assert got[("b@x", "2024-03-01", "2024-03-10")] == "BATCH_SUB_PERIOD"
    assert got[("b@x", "2025-01-01", "2025-01-10")] == "BATCH_OVERLAP"
    assert got[("b@x", "2025-01-10", "2025-01-20")] == "BATCH_OVERLAP"
    assert got[("B@x", "2024-03-01", "2024-03-10")] == "UNKNOWN_EMPLOYEE"
    assert got[(None, "2024-01-01", "2024-02-01")] == "MISSING_KEY"
    assert got[("a@x", "2026-01-01", "2026-01-10")] == "DUPLICATE_YEAR"
    assert got[("a@x", "2026-01-11", "2026-01-20")] == "DUPLICATE_YEAR"


def test_history_rules_and_retired_periods(spark, staff):
    stored = balances(spark, (1, "2024-01-01", "2024-06-30"), (1, "2024-07-01", "2024-12-31"), (2, "2024-02-01", "2024-02-10"))
    raw = upload(
        spark,
        ("a@x", "2024-01-01", "2024-07-15"),  # covers the first stored period, cuts the second
        ("b@x", "2024-02-01", "2024-02-10"),  # equals a stored period: covers it
        ("b@x", "2025-03-01", "2025-03-05"),  # no history: insert
    )
    load = plan_load(raw, stored, staff, F.lit(T0))
    got = outcomes(load)
    assert got[("a@x", "2024-01-01", "2024-07-15")] == "HISTORY_CONFLICT"
    assert got[("b@x", "2024-02-01", "2024-02-10")] == "REPLACE"
    assert got[("b@x", "2025-03-01", "2025-03-05")] == "INSERT"

    def keys(df):
        return sorted((r.employeeId, str(r.dateInit), str(r.dateEnd)) for r in df.collect())

    # By default a period covered by a rejected row is retired all the same.
    assert (1, "2024-01-01", "2024-06-30") in keys(load.retired_keys("any_covering"))
    assert (1, "2024-01-01", "2024-06-30") not in keys(load.retired_keys("accepted"))
    default = keys(new_balances(load, stored, "any_covering"))
    safe = keys(new_balances(load, stored, "accepted"))
    assert (1, "2024-01-01", "2024-06-30") not in default
    assert (1, "2024-01-01", "2024-06-30") in safe
    assert (2, "2024-02-01", "2024-02-10") in default and (2, "2025-03-01", "2025-03-05") in default


def test_untrimmed_history_and_shared_addresses(spark, staff):
    stored = balances(spark, (3, "2024-01-01", "2024-12-31"))
    raw = upload(
        spark,
        ("c@x", "2024-03-01", "2024-03-31"),  # stored email is ' c@x': history unseen, id found
        ("d@x", "2024-01-01", "2024-12-31"),  # address held by ids 4 and 5
        ("x@x", "2024-01-01", "2024-12-31"),  # nobody
    )
    load = plan_load(raw, stored, staff, F.lit(T0))
    got = outcomes(load)
    assert got[("c@x", "2024-03-01", "2024-03-31")] == "INSERT"
    assert got[("x@x", "2024-01-01", "2024-12-31")] == "UNKNOWN_EMPLOYEE"
    saved = sorted((r.employeeId, str(r.dateInit)) for r in load.rows_to_save().collect())
    assert saved == [(3, "2024-03-01"), (4, "2024-01-01"), (5, "2024-01-01")]
    rows = load.rows_to_save().collect()
    assert all(r.createdAt == T0 and r.updatedAt == T0 and r.state == 1 for r in rows)


def test_empty_upload_leaves_table_unchanged(spark, staff):
    stored = balances(spark, (1, "2024-01-01", "2024-06-30"), (1, "2024-01-01", "2024-06-30"))
    raw = spark.createDataFrame([], UPLOAD_SCHEMA)
    load = plan_load(raw, stored, staff, F.lit(T0))
    assert new_balances(load, stored).count() == 2
    assert load.ledger().count() == 0


def test_loading_twice_equals_loading_once(spark, staff):
    stored = balances(spark, (2, "2024-02-01", "2024-02-10"))
    raw = upload(spark, ("b@x", "2024-02-01", "2024-03-10"), ("a@x", "2025-01-01", "2025-12-31"))
    once = new_balances(plan_load(raw, stored, staff, F.lit(T0)), stored)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = new_balances(plan_load(raw, once, staff, F.lit(T0)), once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_missing_header_fails(spark, staff):
    raw = upload(spark, ("a@x", "2024-01-01", "2024-02-01")).drop("Dias_Tomados")
    with pytest.raises(ValueError):
        plan_load(raw, balances(spark), staff, F.lit(T0))
