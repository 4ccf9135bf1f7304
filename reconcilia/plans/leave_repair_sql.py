"""Load damage and repeated workbooks as plain pairwise SQL (DuckDB dialect), for tests."""

from __future__ import annotations

from reconcilia.plans.leave_sql import LEAVE_CTES

_SAME_PERIOD = "{a}.dateInit = {b}.dateInit AND {a}.dateEnd = {b}.dateEnd"
_REMOVED = "EXISTS (SELECT 1 FROM {keys} k WHERE k.employeeId = b.employeeId AND " + _SAME_PERIOD.format(a="k", b="b") + ")"

LOAD_DAMAGE = (
    LEAVE_CTES
    + "SELECT DISTINCT b.employeeId, p.emailInput, 'LOST' AS issue, b.dateInit AS stored_dateInit, b.dateEnd AS stored_dateEnd, "
    "p.dateInit AS new_dateInit, p.dateEnd AS new_dateEnd FROM pairs p "
    "JOIN decisions d ON d.emailInput = p.emailInput AND " + _SAME_PERIOD.format(a="d", b="p") + " AND d.outcome = 'HISTORY_CONFLICT' "
    "JOIN lookup l ON l.lk = p.emailInput "
    "JOIN leave_balances b ON b.employeeId = l.employeeId AND b.dateInit = p.old_dateInit AND b.dateEnd = p.old_dateEnd "
    "WHERE p.clash_type = 'SUPREMACIA' AND NOT " + _REMOVED.format(keys="removed_keys_safe") + " "
    "UNION SELECT b.employeeId, d.emailInput, 'OVERLAP', b.dateInit, b.dateEnd, d.dateInit, d.dateEnd "
    "FROM decisions d JOIN lookup l ON l.lk = d.emailInput JOIN leave_balances b ON b.employeeId = l.employeeId "
    "AND b.dateInit <= d.dateEnd AND d.dateInit <= b.dateEnd "
    "WHERE d.outcome IN ('INSERT', 'REPLACE') AND NOT " + _REMOVED.format(keys="removed_keys")
)

REPEATED_WORKBOOKS = """
WITH held AS (
  SELECT DISTINCT source_file, (Email_Empleado, Fecha_Inicio_Periodo, Fecha_Fin_Periodo, Dias_Asignados, Dias_Tomados,
    Dias_Disponibles, Estado_Registro) AS cells FROM leave_uploads
),
files AS (
  SELECT source_file, max(file_modified_at) AS at, (SELECT count(*) FROM held h WHERE h.source_file = u.source_file) AS n_rows
  FROM leave_uploads u GROUP BY source_file
)
SELECT a.source_file, b.source_file AS earlier_file, any_value(a.n_rows) AS n_rows, count(*) AS n_shared
FROM files a JOIN files b ON (b.at, b.source_file) < (a.at, a.source_file)
JOIN held x ON x.source_file = a.source_file JOIN held y ON y.source_file = b.source_file AND y.cells IS NOT DISTINCT FROM x.cells
GROUP BY 1, 2 HAVING count(*) >= 0.5 * any_value(a.n_rows)
"""
