"""The audit and profile rules as plain SQL (DuckDB dialect), for tests.

Builds on the leave statement's common table expressions (typed rows,
deduplicated rows, decisions).  The approximate jobs are checked against
exact values with their error bounds instead.
"""

from __future__ import annotations

from reconcilia.plans.leave_sql import LEAVE_CTES

# Leading/trailing Unicode white space, as RE2 (DuckDB) spells it.
_UWS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"


def _fold(c: str) -> str:
    return f"lower(regexp_replace({c}, '^{_UWS}+|{_UWS}+$', '', 'g'))"


AUDIT_FINAL = {
    "conflicting_duplicate_rows": (
        "SELECT emailInput, dateInit, dateEnd, count(*) AS n_rows, "
        "count(DISTINCT (daysPeriod, daysTaken, daysAvailable, state)) AS n_variants "
        "FROM typed GROUP BY emailInput, dateInit, dateEnd HAVING n_variants >= 2"
    ),
    "near_miss_employee_emails": (
        "SELECT v.emailInput, e.employeeId, v.n_rows FROM "
        "(SELECT Email_Empleado AS emailInput, count(*) AS n_rows FROM leave_uploads "
        " WHERE Email_Empleado IS NOT NULL GROUP BY 1) v "
        f"JOIN employees e ON e.email IS NOT NULL AND {_fold('e.email')} = {_fold('v.emailInput')} "
        "WHERE v.emailInput NOT IN (SELECT lk FROM lookup)"
    ),
    "shared_employee_emails": (
        "SELECT trim(email, ' ') AS email, list_sort(list(DISTINCT employeeId)) AS employee_ids "
        "FROM employees WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT employeeId) >= 2"
    ),
    "stored_history_overlaps": (
        "SELECT a.employeeId, a.dateInit AS dateInit_a, a.dateEnd AS dateEnd_a, "
        "b.dateInit AS dateInit_b, b.dateEnd AS dateEnd_b "
        "FROM (SELECT DISTINCT employeeId, dateInit, dateEnd FROM leave_balances) a "
        "JOIN (SELECT DISTINCT employeeId, dateInit, dateEnd FROM leave_balances) b "
        "ON a.employeeId = b.employeeId AND (a.dateInit, a.dateEnd) < (b.dateInit, b.dateEnd) "
        "AND a.dateInit <= b.dateEnd AND b.dateInit <= a.dateEnd"
    ),
    "employee_coverage_spans": (
        "SELECT employeeId, min(dateInit) AS span_start, max(dateEnd) AS span_end, count(*) AS n_periods FROM ("
        " SELECT *, sum(CASE WHEN prev_end IS NULL OR dateInit > prev_end THEN 1 ELSE 0 END) "
        "   OVER (PARTITION BY employeeId ORDER BY dateInit, dateEnd ROWS UNBOUNDED PRECEDING) AS span_no FROM ("
        "  SELECT *, max(dateEnd) OVER (PARTITION BY employeeId ORDER BY dateInit, dateEnd "
        "    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end "
        "  FROM (SELECT DISTINCT employeeId, dateInit, dateEnd FROM leave_balances WHERE dateInit <= dateEnd))) "
        "GROUP BY employeeId, span_no"
    ),
    "employee_coverage_gaps": (
        "SELECT employeeId, span_end + 1 AS gap_start, next_start - 1 AS gap_end, "
        "date_diff('day', span_end, next_start) - 1 AS gap_days FROM ("
        " SELECT employeeId, span_end, lead(span_start) OVER (PARTITION BY employeeId ORDER BY span_start) AS next_start"
        " FROM (SELECT employeeId, min(dateInit) AS span_start, max(dateEnd) AS span_end FROM ("
        "  SELECT *, sum(CASE WHEN prev_end IS NULL OR dateInit > prev_end THEN 1 ELSE 0 END) "
        "    OVER (PARTITION BY employeeId ORDER BY dateInit, dateEnd ROWS UNBOUNDED PRECEDING) AS span_no FROM ("
        "   SELECT *, max(dateEnd) OVER (PARTITION BY employeeId ORDER BY dateInit, dateEnd "
        "     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end "
        "   FROM (SELECT DISTINCT employeeId, dateInit, dateEnd FROM leave_balances WHERE dateInit <= dateEnd))) "
        "  GROUP BY employeeId, span_no)) WHERE next_start IS NOT NULL AND date_diff('day', span_end, next_start) > 1"
    ),
    "current_leave_balance": (
        "SELECT employeeId, email, dateInit, dateEnd, daysPeriod, daysTaken, daysAvailable, state FROM ("
        " SELECT b.*, e.email, row_number() OVER (PARTITION BY b.employeeId ORDER BY b.dateInit DESC, b.dateEnd DESC, "
        "  b.updatedAt DESC, b.daysAvailable DESC NULLS LAST, b.daysTaken DESC NULLS LAST, "
        "  b.daysPeriod DESC NULLS LAST, b.state DESC NULLS LAST) AS rk "
        " FROM leave_balances b JOIN employees e ON e.employeeId = b.employeeId) WHERE rk = 1"
    ),
    "days_balance_mismatches": (
        "SELECT source_file, source_row, emailInput, daysPeriod, daysTaken, daysAvailable, "
        "CAST(daysAvailable AS BIGINT) - (CAST(daysPeriod AS BIGINT) - daysTaken) AS difference FROM typed "
        "WHERE daysPeriod IS NOT NULL AND daysTaken IS NOT NULL AND daysAvailable IS NOT NULL "
        "AND CAST(daysAvailable AS BIGINT) <> CAST(daysPeriod AS BIGINT) - daysTaken"
    ),
    "upload_file_summary": (
        "SELECT u.source_file, max(u.file_modified_at) AS file_modified_at, count(*) AS n_rows, "
        "count(*) FILTER (WHERE u.Email_Empleado IS NULL) AS n_null_email, "
        "count(*) FILTER (WHERE t.dateInit IS NULL OR t.dateEnd IS NULL) AS n_bad_dates, "
        "count(DISTINCT u.Email_Empleado) AS n_emails "
        "FROM leave_uploads u JOIN typed t ON t.source_file = u.source_file AND t.source_row = u.source_row "
        "GROUP BY u.source_file"
    ),
    "hot_upload_emails_approx": (
        "SELECT Email_Empleado AS emailInput, count(*) / (SELECT count(*) FROM leave_uploads) AS est_share "
        "FROM leave_uploads WHERE Email_Empleado IS NOT NULL GROUP BY 1 "
        "HAVING count(*) / (SELECT count(*) FROM leave_uploads) >= 0.0095"
    ),
    "raw_reject_rows": (
        "SELECT u.source_file, u.source_row, u.Email_Empleado, u.Fecha_Inicio_Periodo, u.Fecha_Fin_Periodo, "
        "u.Dias_Asignados, u.Dias_Tomados, u.Dias_Disponibles, u.Estado_Registro, d.outcome AS reason_code, "
        "(u.source_file = d.source_file AND u.source_row = d.source_row) AS is_kept "
        "FROM leave_uploads u JOIN typed t ON t.source_file = u.source_file AND t.source_row = u.source_row "
        "JOIN decisions d ON t.emailInput IS NOT DISTINCT FROM d.emailInput "
        "AND t.dateInit IS NOT DISTINCT FROM d.dateInit AND t.dateEnd IS NOT DISTINCT FROM d.dateEnd "
        "WHERE d.outcome NOT IN ('INSERT', 'REPLACE')"
    ),
    "yearly_balance_totals": (
        "SELECT employeeId, year(dateInit) AS year, count(*) AS n_periods, count(*) FILTER (WHERE state = 1) AS n_active, "
        "sum(daysPeriod) AS days_granted, sum(daysTaken) AS days_taken, sum(daysAvailable) AS days_available "
        "FROM leave_balances GROUP BY 1, 2"
    ),
    "discover_upload_files": (
        "SELECT path, length, modified_at FROM drop_files "
        "WHERE lower(regexp_extract(path, '([^/]*)$', 1)) LIKE '%plantilla%' "
        "AND lower(regexp_extract(path, '([^/]*)$', 1)) LIKE '%vacaciones%' "
        "AND lower(regexp_extract(path, '([^/]*)$', 1)) LIKE '%.xlsx' "
        "AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '~$')"
    ),
}


def audit_sql(name: str) -> str:
    """The full DuckDB statement for one audit job."""
    return LEAVE_CTES + AUDIT_FINAL[name]
