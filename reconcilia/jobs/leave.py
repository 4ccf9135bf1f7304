"""Leave-balance jobs over a folder of tables: ``leave_uploads``, ``leave_balances``, ``employees``.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame; the
whole ``leave_uploads`` table is treated as one upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reconcilia.plans import leave_files
from reconcilia.plans import leave_load as L
from reconcilia.plans import leave_upload as U
from reconcilia.sinks.files import stage
from reconcilia.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "leave_uploads")


def _load(spark: SparkSession, tables_dir: str, staged: bool = False) -> L.LeaveLoad:
    """The load's plans; ``staged`` stores validation and decisions once for jobs with several outputs."""
    return L.plan_load(
        _raw(spark, tables_dir),
        read_table(spark, tables_dir, "leave_balances"),
        read_table(spark, tables_dir, "employees"),
        materialize=(lambda df, label: stage(spark, df, label)) if staged else None,
    )


def _dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.dedup_periods(U.typed_upload(_raw(spark, tables_dir)))


def _validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = U.typed_upload(_raw(spark, tables_dir))
    return U.validation_outcomes(U.dedup_periods(typed), typed)


def typed_leave_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet rows with canonical names and leniently parsed cells."""
    return U.typed_upload(_raw(spark, tables_dir))


def dedup_upload_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per (email, start, end), the earliest sheet row kept."""
    return _dedup(spark, tables_dir)


def check_period_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated rows with a missing date or a period not starting before it ends."""
    return U.integrity_rejects(_dedup(spark, tables_dir))


def batch_overlap_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods within or overlapping another period of the same email in the upload."""
    return U.batch_overlap_rejects(_dedup(spark, tables_dir))


def batch_overlap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period: counts of same-email periods it overlaps, lies within and contains.

    The candidate periods feed many branches of the counting plan, so they
    are staged once instead of re-parsing the upload in each branch.
    """
    candidates = stage(spark, U.overlap_candidates(_dedup(spark, tables_dir)).select(*U.PERIOD_KEY), "overlap-candidates")
    return U.batch_overlap_counts(candidates)


def upload_overlap_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period: the span of its chain of overlapping same-email periods."""
    return U.upload_overlap_spans(_dedup(spark, tables_dir))


def missing_key_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid periods without an email."""
    return U.rejects(_validation(spark, tables_dir), U.MISSING_KEY)


def duplicate_year_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving rows sharing an email and start year with another surviving row."""
    return U.rejects(_validation(spark, tables_dir), U.DUPLICATE_YEAR)


def validate_leave_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All validation rejects with their first failing reason."""
    return U.rejects(_validation(spark, tables_dir))


def upload_distinct_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct emails of the validated rows."""
    return L.upload_emails(U.validated_rows(_validation(spark, tables_dir)))


def upload_period_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated rows with start year and 'start|end' key."""
    return U.period_keys(U.validated_rows(_validation(spark, tables_dir)))


def history_with_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored periods with the stored (untrimmed) employee email."""
    return L.history_with_emails(read_table(spark, tables_dir, "leave_balances"), read_table(spark, tables_dir, "employees"))


def restrict_history_to_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of the emails among the validated upload rows."""
    load = _load(spark, tables_dir)
    return L.restrict_history(load.history, load.validated)


def history_overlap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated period x overlapping stored period of the same email, with clash type."""
    return _load(spark, tables_dir).pairs


def non_clashing_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated rows overlapping no stored period."""
    return L.non_clashing(_load(spark, tables_dir).clashed)


def superseding_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated rows covering every stored period they overlap."""
    return L.superseding(_load(spark, tables_dir).clashed)


def history_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated rows partly overlapping a stored period."""
    return L.history_conflicts(_load(spark, tables_dir).clashed)


def superseded_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored periods covered by some validated row, by email."""
    return L.superseded_periods(_load(spark, tables_dir).pairs)


def resolve_employee_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows to write with the employee id(s) of their email (null when unknown)."""
    return _load(spark, tables_dir).resolved()


def resolve_retired_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Superseded periods as (employeeId, dateInit, dateEnd) deletion keys."""
    return _load(spark, tables_dir).retired_keys("any_covering")


def unknown_employee_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows to write whose email matches no trimmed stored email."""
    from pyspark.sql import functions as F

    return (
        _load(spark, tables_dir)
        .resolved()
        .where(F.col("employeeId").isNull())
        .select(*U.PERIOD_KEY, F.lit(L.UNKNOWN_EMPLOYEE).alias("reason_code"))
    )


def leave_load_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decision table: one outcome per deduplicated row."""
    return _load(spark, tables_dir).decisions.select("source_file", "source_row", *U.PERIOD_KEY, "outcome")


def leave_reject_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected deduplicated row with its reason code."""
    return _load(spark, tables_dir).ledger()


def leave_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per reason code."""
    from pyspark.sql import functions as F

    return _load(spark, tables_dir, staged=True).ledger().groupBy("reason_code").agg(F.count(F.lit(1)).alias("rows"))


def load_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retired keys, accepted rows and rejected rows of the load."""
    return L.outcome_counts(_load(spark, tables_dir, staged=True))


def balance_rows_to_save(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows in the stored layout, one per resolved employee id."""
    return _load(spark, tables_dir, staged=True).rows_to_save()


def delete_balances_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows left after deleting retired keys and the keys of incoming rows."""
    load = _load(spark, tables_dir, staged=True)
    keys = load.retired_keys().unionByName(load.rows_to_save().select(*L.BALANCE_KEY))
    return L.delete_by_keys(read_table(spark, tables_dir, "leave_balances"), keys)


def append_balance_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows plus the accepted rows, as a bag."""
    load = _load(spark, tables_dir, staged=True)
    stored = read_table(spark, tables_dir, "leave_balances").select(*L.BALANCE_COLUMNS)
    return stored.unionByName(load.rows_to_save())


def leave_balance_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The balances table after the load, retiring every covered stored period."""
    return L.new_balances(_load(spark, tables_dir, staged=True), read_table(spark, tables_dir, "leave_balances"), "any_covering")


def leave_balance_load_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The balances table after the load, retiring periods only for written rows."""
    return L.new_balances(_load(spark, tables_dir, staged=True), read_table(spark, tables_dir, "leave_balances"), "accepted")


def balance_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-by-key changes the load makes to the stored balances."""
    return L.change_log(read_table(spark, tables_dir, "leave_balances"), _load(spark, tables_dir, staged=True))


def upsert_balances_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert stand-in rows (every dated deduplicated row, per resolved id) by key, as a fresh snapshot."""
    from reconcilia.session import fresh_path
    from reconcilia.sinks.leave_apply import stand_in_rows, upsert_by_key

    raw = _raw(spark, tables_dir)
    rows = stand_in_rows(U.dedup_periods(U.typed_upload(raw)), read_table(spark, tables_dir, "employees"), L.default_as_of(raw))
    path = fresh_path(spark, "balances-upsert")
    upsert_by_key(read_table(spark, tables_dir, "leave_balances"), rows).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def upload_history_clash_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per validated upload period: stored periods of its email it overlaps, covers and partly covers."""
    return L.clash_counts(_load(spark, tables_dir).clashed)


def leave_balance_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each stored balance as the upload files are loaded one after the other."""
    return leave_files.balance_versions(_raw(spark, tables_dir), read_table(spark, tables_dir, "leave_balances"), read_table(spark, tables_dir, "employees"))
