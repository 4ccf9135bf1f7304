"""The leave rules written as plain pairwise SQL (DuckDB dialect).

This is an independent statement of what the leave jobs return: overlaps are
found with a quadratic self-join and history clashes with a direct range
join, so it shares no logic with the sweep-based Spark plans.  The tests run
it in DuckDB over the same Parquet tables (registered as views under their
table names) and compare results.  ``as_of`` is the newest file modification
time of the upload, as in the Spark load.
"""

from __future__ import annotations

_DATE = (
    "CASE WHEN regexp_matches({t}, '(?s)^[0-9]{{4,7}}(-[0-9]{{1,2}}(-[0-9]{{1,2}}([ T].*)?)?)?$') THEN "
    "try(make_date(CAST(regexp_extract({t}, '^([0-9]+)', 1) AS INTEGER), "
    "COALESCE(TRY_CAST(NULLIF(regexp_extract({t}, '^[0-9]+-([0-9]+)', 1), '') AS INTEGER), 1), "
    "COALESCE(TRY_CAST(NULLIF(regexp_extract({t}, '^[0-9]+-[0-9]+-([0-9]+)', 1), '') AS INTEGER), 1))) END"
)
_INT = (
    "CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+([.][0-9]+)?$') THEN "
    "TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END"
)
_FLAG = (
    "CASE WHEN lower({t}) IN ('t', 'true', 'y', 'yes', '1') THEN TRUE "
    "WHEN lower({t}) IN ('f', 'false', 'n', 'no', '0') THEN FALSE END"
)


def _trimmed(c: str) -> str:
    return f"regexp_replace({c}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')"


LEAVE_CTES = f"""
WITH typed AS (
  SELECT source_file, source_row, Email_Empleado AS emailInput,
    {_DATE.format(t=_trimmed('Fecha_Inicio_Periodo'))} AS dateInit,
    {_DATE.format(t=_trimmed('Fecha_Fin_Periodo'))} AS dateEnd,
    {_INT.format(t=_trimmed('Dias_Asignados'))} AS daysPeriod,
    {_INT.format(t=_trimmed('Dias_Tomados'))} AS daysTaken,
    {_INT.format(t=_trimmed('Dias_Disponibles'))} AS daysAvailable,
    {_FLAG.format(t=_trimmed('Estado_Registro'))} AS state
  FROM leave_uploads
),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY emailInput, dateInit, dateEnd ORDER BY source_file, source_row) AS rn
    FROM typed) WHERE rn = 1
),
cand AS (SELECT * FROM dedup WHERE dateInit < dateEnd AND emailInput IS NOT NULL),
ovl AS (
  SELECT a.emailInput, a.dateInit, a.dateEnd,
    max(CASE WHEN a.dateInit >= b.dateInit AND a.dateEnd <= b.dateEnd THEN 2 ELSE 1 END) AS sev,
    count(*) AS n_overlapping,
    count(*) FILTER (WHERE a.dateInit >= b.dateInit AND a.dateEnd <= b.dateEnd) AS n_within,
    count(*) FILTER (WHERE b.dateInit >= a.dateInit AND b.dateEnd <= a.dateEnd) AS n_containing
  FROM cand a JOIN cand b ON a.emailInput = b.emailInput
    AND NOT (a.dateInit = b.dateInit AND a.dateEnd = b.dateEnd)
    AND a.dateInit <= b.dateEnd AND b.dateInit <= a.dateEnd
  GROUP BY 1, 2, 3
),
surv AS (
  SELECT c.* FROM cand c ANTI JOIN ovl o
    ON o.emailInput = c.emailInput AND o.dateInit = c.dateInit AND o.dateEnd = c.dateEnd
),
yr AS (SELECT *, count(*) OVER (PARTITION BY emailInput, year(dateInit)) AS n_year FROM surv),
validation AS (
  SELECT d.*,
    CASE WHEN NOT coalesce(d.dateInit < d.dateEnd, FALSE) THEN 'INVALID_PERIOD'
         WHEN o.sev = 2 THEN 'BATCH_SUB_PERIOD'
         WHEN o.sev = 1 THEN 'BATCH_OVERLAP'
         WHEN d.emailInput IS NULL THEN 'MISSING_KEY'
         WHEN y.n_year > 1 THEN 'DUPLICATE_YEAR' END AS reason_code
  FROM dedup d
  LEFT JOIN ovl o ON o.emailInput = d.emailInput AND o.dateInit = d.dateInit AND o.dateEnd = d.dateEnd
  LEFT JOIN yr y ON y.emailInput = d.emailInput AND y.dateInit = d.dateInit AND y.dateEnd = d.dateEnd
),
validated AS (SELECT * EXCLUDE (reason_code) FROM validation WHERE reason_code IS NULL),
history AS (
  SELECT b.employeeId, e.email, b.dateInit, b.dateEnd
  FROM leave_balances b JOIN employees e ON b.employeeId = e.employeeId WHERE e.email IS NOT NULL
),
pairs AS (
  SELECT v.emailInput, v.dateInit, v.dateEnd, h.employeeId AS old_employeeId,
    h.dateInit AS old_dateInit, h.dateEnd AS old_dateEnd,
    CASE WHEN v.dateInit <= h.dateInit AND v.dateEnd >= h.dateEnd THEN 'SUPREMACIA' ELSE 'SOLAPE_PARCIAL' END AS clash_type
  FROM validated v JOIN history h
    ON v.emailInput = h.email AND v.dateInit <= h.dateEnd AND h.dateInit <= v.dateEnd
),
status AS (
  SELECT emailInput, dateInit, dateEnd, count(*) AS n_clash,
    count(*) FILTER (WHERE clash_type = 'SOLAPE_PARCIAL') AS n_partial
  FROM pairs GROUP BY 1, 2, 3
),
lookup AS (SELECT employeeId, trim(email, ' ') AS lk FROM employees WHERE email IS NOT NULL),
writes AS (
  SELECT v.* FROM validated v
  LEFT JOIN status s ON s.emailInput = v.emailInput AND s.dateInit = v.dateInit AND s.dateEnd = v.dateEnd
  WHERE coalesce(s.n_partial, 0) = 0
),
decisions AS (
  SELECT v.*,
    CASE WHEN v.reason_code IS NOT NULL THEN v.reason_code
         WHEN s.n_partial > 0 THEN 'HISTORY_CONFLICT'
         WHEN NOT EXISTS (SELECT 1 FROM lookup l WHERE l.lk = v.emailInput) THEN 'UNKNOWN_EMPLOYEE'
         WHEN s.n_clash > 0 THEN 'REPLACE' ELSE 'INSERT' END AS outcome
  FROM validation v
  LEFT JOIN status s ON s.emailInput = v.emailInput AND s.dateInit = v.dateInit AND s.dateEnd = v.dateEnd
),
as_of AS (SELECT max(file_modified_at) AS t FROM leave_uploads),
to_save AS (
  SELECT l.employeeId, d.dateInit, d.dateEnd, d.daysPeriod, d.daysTaken, d.daysAvailable,
    CAST(d.state AS INTEGER) AS state, (SELECT t FROM as_of) AS createdAt, (SELECT t FROM as_of) AS updatedAt
  FROM decisions d JOIN lookup l ON l.lk = d.emailInput
  WHERE d.outcome IN ('INSERT', 'REPLACE')
),
superseded AS (
  SELECT DISTINCT emailInput, old_dateInit AS dateInit, old_dateEnd AS dateEnd FROM pairs WHERE clash_type = 'SUPREMACIA'
),
retired AS (
  SELECT DISTINCT l.employeeId, s.dateInit, s.dateEnd FROM superseded s JOIN lookup l ON l.lk = s.emailInput
),
retired_safe AS (
  SELECT DISTINCT l.employeeId, p.old_dateInit AS dateInit, p.old_dateEnd AS dateEnd
  FROM pairs p
  JOIN decisions d ON d.emailInput = p.emailInput AND d.dateInit = p.dateInit AND d.dateEnd = p.dateEnd
  JOIN lookup l ON l.lk = p.emailInput
  WHERE p.clash_type = 'SUPREMACIA' AND d.outcome = 'REPLACE'
),
removed_keys AS (SELECT * FROM retired UNION SELECT employeeId, dateInit, dateEnd FROM to_save),
removed_keys_safe AS (SELECT * FROM retired_safe UNION SELECT employeeId, dateInit, dateEnd FROM to_save),
stand_in AS (
  SELECT l.employeeId, d.dateInit, d.dateEnd, d.daysPeriod, d.daysTaken, d.daysAvailable,
    CAST(d.state AS INTEGER) AS state, (SELECT t FROM as_of) AS createdAt, (SELECT t FROM as_of) AS updatedAt
  FROM dedup d JOIN lookup l ON l.lk = d.emailInput WHERE d.dateInit IS NOT NULL AND d.dateEnd IS NOT NULL
)
"""

_KEEP = "SELECT emailInput, dateInit, dateEnd, reason_code FROM validation WHERE reason_code = '{code}'"
_BAL = "employeeId, dateInit, dateEnd, daysPeriod, daysTaken, daysAvailable, state, createdAt, updatedAt"

# Final statements, one per leave job, to be appended to LEAVE_CTES.
LEAVE_FINAL = {
    "typed_leave_upload": "SELECT * FROM typed",
    "dedup_upload_periods": "SELECT * FROM dedup",
    "check_period_integrity": _KEEP.format(code="INVALID_PERIOD"),
    "batch_overlap_reasons": (
        "SELECT emailInput, dateInit, dateEnd, "
        "CASE sev WHEN 2 THEN 'BATCH_SUB_PERIOD' ELSE 'BATCH_OVERLAP' END AS reason_code FROM ovl"
    ),
    "batch_overlap_counts": (
        "SELECT c.emailInput, c.dateInit, c.dateEnd, coalesce(o.n_overlapping, 0) AS n_overlapping, "
        "coalesce(o.n_within, 0) AS n_within, coalesce(o.n_containing, 0) AS n_containing "
        "FROM cand c LEFT JOIN ovl o ON o.emailInput = c.emailInput AND o.dateInit = c.dateInit AND o.dateEnd = c.dateEnd"
    ),
    "missing_key_rejects": _KEEP.format(code="MISSING_KEY"),
    "duplicate_year_rejects": _KEEP.format(code="DUPLICATE_YEAR"),
    "validate_leave_upload": "SELECT emailInput, dateInit, dateEnd, reason_code FROM validation WHERE reason_code IS NOT NULL",
    "upload_distinct_emails": "SELECT DISTINCT emailInput FROM validated",
    "upload_period_keys": (
        "SELECT emailInput, dateInit, dateEnd, year(dateInit) AS yearInit, "
        "strftime(dateInit, '%Y-%m-%d') || '|' || strftime(dateEnd, '%Y-%m-%d') AS period_key FROM validated"
    ),
    "history_with_emails": "SELECT * FROM history",
    "restrict_history_to_upload": "SELECT * FROM history WHERE email IN (SELECT emailInput FROM validated)",
    "history_overlap_pairs": "SELECT * FROM pairs",
    "non_clashing_candidates": (
        "SELECT emailInput, dateInit, dateEnd, daysPeriod, daysTaken, daysAvailable, state FROM validated v "
        "WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.emailInput = v.emailInput "
        "AND p.dateInit = v.dateInit AND p.dateEnd = v.dateEnd)"
    ),
    "superseding_candidates": (
        "SELECT v.emailInput, v.dateInit, v.dateEnd, v.daysPeriod, v.daysTaken, v.daysAvailable, v.state "
        "FROM validated v JOIN status s ON s.emailInput = v.emailInput AND s.dateInit = v.dateInit "
        "AND s.dateEnd = v.dateEnd WHERE s.n_partial = 0"
    ),
    "history_conflicts": "SELECT emailInput, dateInit, dateEnd, 'HISTORY_CONFLICT' AS reason_code FROM status WHERE n_partial > 0",
    "superseded_periods": "SELECT * FROM superseded",
    "resolve_employee_ids": (
        "SELECT w.emailInput, w.dateInit, w.dateEnd, l.employeeId FROM writes w LEFT JOIN lookup l ON l.lk = w.emailInput"
    ),
    "resolve_retired_keys": "SELECT * FROM retired",
    "unknown_employee_rejects": (
        "SELECT w.emailInput, w.dateInit, w.dateEnd, 'UNKNOWN_EMPLOYEE' AS reason_code FROM writes w "
        "WHERE NOT EXISTS (SELECT 1 FROM lookup l WHERE l.lk = w.emailInput)"
    ),
    "leave_load_outcomes": "SELECT source_file, source_row, emailInput, dateInit, dateEnd, outcome FROM decisions",
    "leave_reject_ledger": (
        "SELECT emailInput, dateInit, dateEnd, outcome AS reason_code FROM decisions WHERE outcome NOT IN ('INSERT', 'REPLACE')"
    ),
    "leave_rejects_by_reason": (
        "SELECT outcome AS reason_code, count(*) AS rows FROM decisions WHERE outcome NOT IN ('INSERT', 'REPLACE') GROUP BY 1"
    ),
    "load_outcome_counts": (
        "SELECT (SELECT count(*) FROM retired) AS retired_keys, (SELECT count(*) FROM to_save) AS accepted_rows, "
        "(SELECT count(*) FROM decisions WHERE outcome NOT IN ('INSERT', 'REPLACE')) AS rejected_rows"
    ),
    "balance_rows_to_save": "SELECT * FROM to_save",
    "delete_balances_by_keys": (
        f"SELECT {_BAL} FROM leave_balances b WHERE NOT EXISTS (SELECT 1 FROM removed_keys k "
        "WHERE k.employeeId = b.employeeId AND k.dateInit = b.dateInit AND k.dateEnd = b.dateEnd)"
    ),
    "append_balance_rows": f"SELECT {_BAL} FROM leave_balances UNION ALL SELECT * FROM to_save",
    "leave_balance_load": (
        f"SELECT {_BAL} FROM leave_balances b WHERE NOT EXISTS (SELECT 1 FROM removed_keys k "
        "WHERE k.employeeId = b.employeeId AND k.dateInit = b.dateInit AND k.dateEnd = b.dateEnd) "
        "UNION ALL SELECT * FROM to_save"
    ),
    "upsert_balances_by_key": (
        f"SELECT {_BAL} FROM leave_balances b WHERE NOT EXISTS (SELECT 1 FROM stand_in s "
        "WHERE s.employeeId = b.employeeId AND s.dateInit = b.dateInit AND s.dateEnd = b.dateEnd) "
        "UNION ALL SELECT * FROM stand_in"
    ),
    "upload_history_clash_counts": (
        "SELECT v.emailInput, v.dateInit, v.dateEnd, coalesce(s.n_clash, 0) AS n_overlapped, "
        "(SELECT count(DISTINCT (p.old_dateInit, p.old_dateEnd)) FROM pairs p WHERE p.emailInput = v.emailInput "
        " AND p.dateInit = v.dateInit AND p.dateEnd = v.dateEnd AND p.clash_type = 'SUPREMACIA') AS n_covered, "
        "coalesce(s.n_partial, 0) AS n_partial FROM validated v "
        "LEFT JOIN status s ON s.emailInput = v.emailInput AND s.dateInit = v.dateInit AND s.dateEnd = v.dateEnd"
    ),
    "balance_change_log": (
        "SELECT k.employeeId, k.dateInit, k.dateEnd, "
        "CASE WHEN s.n IS NULL THEN 'INSERTED' WHEN g.employeeId IS NOT NULL THEN 'REWRITTEN' ELSE 'RETIRED' END AS change, "
        "coalesce(s.n, 0) AS removed_rows FROM removed_keys k "
        "LEFT JOIN (SELECT employeeId, dateInit, dateEnd, count(*) AS n FROM leave_balances GROUP BY 1, 2, 3) s "
        "ON s.employeeId = k.employeeId AND s.dateInit = k.dateInit AND s.dateEnd = k.dateEnd "
        "LEFT JOIN (SELECT DISTINCT employeeId, dateInit, dateEnd FROM to_save) g "
        "ON g.employeeId = k.employeeId AND g.dateInit = k.dateInit AND g.dateEnd = k.dateEnd "
        "WHERE s.n IS NOT NULL OR g.employeeId IS NOT NULL"
    ),
    "leave_balance_load_safe": (
        f"SELECT {_BAL} FROM leave_balances b WHERE NOT EXISTS (SELECT 1 FROM removed_keys_safe k "
        "WHERE k.employeeId = b.employeeId AND k.dateInit = b.dateInit AND k.dateEnd = b.dateEnd) "
        "UNION ALL SELECT * FROM to_save"
    ),
}


def leave_sql(name: str) -> str:
    """The full DuckDB statement for one leave job."""
    return LEAVE_CTES + LEAVE_FINAL[name]
