"""Audit, profile and discovery jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reconcilia.plans import audit as A
from reconcilia.plans import leave_upload as U
from reconcilia.sources.tables import read_table
from reconcilia.sources.uploads import discover_uploads, require_uploads


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "leave_uploads")


def conflicting_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods uploaded more than once with different counts or state."""
    return A.conflicting_duplicates(U.typed_upload(_raw(spark, tables_dir)))


def near_miss_employee_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload emails that would match an employee if case and white space were ignored."""
    return A.near_miss_emails(_raw(spark, tables_dir), read_table(spark, tables_dir, "employees"))


def shared_employee_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored emails held by more than one employee id."""
    return A.shared_emails(read_table(spark, tables_dir, "employees"))


def stored_history_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping pairs of one employee's stored periods."""
    return A.stored_overlaps(read_table(spark, tables_dir, "leave_balances"))


def employee_coverage_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's stored periods merged into maximal spans."""
    return A.coverage_spans(read_table(spark, tables_dir, "leave_balances"))


def current_leave_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's stored period that starts last."""
    return A.current_balance(read_table(spark, tables_dir, "leave_balances"), read_table(spark, tables_dir, "employees"))


def days_balance_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet rows whose days left differ from granted minus taken."""
    return A.balance_mismatches(U.typed_upload(_raw(spark, tables_dir)))


def upload_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file: rows, null emails, unreadable dates, distinct emails."""
    raw = _raw(spark, tables_dir)
    return A.file_summary(raw, U.typed_upload(raw))


def upload_email_cardinality_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct emails per file and overall."""
    return A.email_cardinality_estimate(_raw(spark, tables_dir))


def period_length_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of valid period lengths."""
    return A.period_length_quantiles(U.dedup_periods(U.typed_upload(_raw(spark, tables_dir))))


def hot_upload_emails_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails holding a large share of the upload rows."""
    return A.hot_emails(_raw(spark, tables_dir))


def raw_reject_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original sheet rows behind every rejected period.

    The upload is parsed once and staged; the sheet-row keys and the load's
    decisions both read the staged rows.
    """
    from reconcilia.plans.leave_load import default_as_of, plan_typed_load
    from reconcilia.sinks.files import stage

    raw = _raw(spark, tables_dir)
    typed = stage(spark, U.typed_upload(raw), "typed-upload")
    load = plan_typed_load(
        typed,
        read_table(spark, tables_dir, "leave_balances"),
        read_table(spark, tables_dir, "employees"),
        default_as_of(raw),
        lambda df, label: stage(spark, df, label) if label == "validation" else df,
    )
    return A.raw_rejects(raw, typed, load.decisions)


def discover_upload_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload workbooks in the drop folder listing; fails when there is none."""
    return require_uploads(discover_uploads(read_table(spark, tables_dir, "drop_files")))


def yearly_balance_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee and year: stored periods, active ones and day totals."""
    return A.yearly_balance_totals(read_table(spark, tables_dir, "leave_balances"))


def employee_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncovered stretches between each employee's merged stored periods."""
    return A.coverage_gaps(read_table(spark, tables_dir, "leave_balances"))
