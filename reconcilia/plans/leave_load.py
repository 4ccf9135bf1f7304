"""Reconciling validated leave periods with the stored balances.

After validation (``leave_upload``), each validated row is compared with the
stored history of its email:

7. ``HISTORY_CONFLICT``: it overlaps a stored period without covering it;
8. ``UNKNOWN_EMPLOYEE``: no employee's stored email, with spaces trimmed,
   equals it;
9. ``REPLACE``: it covers one or more stored periods, which are retired;
10. ``INSERT``: it overlaps no stored period.

The new table is the stored rows minus retired keys and minus the keys of
accepted rows, plus the accepted rows.  History is matched on the stored
email *untrimmed* while employee ids are looked up on the *trimmed* email;
both are kept as the load has always done it.

By default retired keys follow the long-standing rule: every stored period
covered by any validated row is retired, even when that row is then rejected
(``retire="any_covering"``).  ``retire="accepted"`` retires periods only for
rows that are actually written (``REPLACE``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconcilia.operators.intervals import covers, overlapping
from reconcilia.plans.leave_upload import (
    PERIOD_KEY,
    dedup_periods,
    typed_upload,
    validated_rows,
    validation_outcomes,
)

HISTORY_CONFLICT = "HISTORY_CONFLICT"
UNKNOWN_EMPLOYEE = "UNKNOWN_EMPLOYEE"
REPLACE = "REPLACE"
INSERT = "INSERT"
ACCEPTED = (INSERT, REPLACE)

# Clash labels of an upload period against a stored one.
COVERS = "SUPREMACIA"
PARTIAL = "SOLAPE_PARCIAL"

BALANCE_KEY = ["employeeId", "dateInit", "dateEnd"]
BALANCE_COLUMNS = [
    "employeeId",
    "dateInit",
    "dateEnd",
    "daysPeriod",
    "daysTaken",
    "daysAvailable",
    "state",
    "createdAt",
    "updatedAt",
]
CANDIDATE_COLUMNS = PERIOD_KEY + ["daysPeriod", "daysTaken", "daysAvailable", "state"]
#: Type of the stored periods that a row covers.
COVERED = "array<struct<dateInit:date,dateEnd:date>>"


def history_with_emails(balances: DataFrame, employees: DataFrame) -> DataFrame:
    """Stored periods with their employee's stored email, untrimmed; inactive periods included."""
    emails = employees.where(F.col("email").isNotNull()).select("employeeId", "email")
    return balances.select(*BALANCE_KEY).join(emails, "employeeId").select("employeeId", "email", "dateInit", "dateEnd")


def upload_emails(validated: DataFrame) -> DataFrame:
    """Distinct emails of the validated rows, exactly as typed."""
    return validated.select("emailInput").distinct()


def restrict_history(history: DataFrame, validated: DataFrame) -> DataFrame:
    """History of the emails present among the validated rows (a semi-join, not an IN list)."""
    emails = upload_emails(validated)
    return history.join(emails, history["email"] == emails["emailInput"], "left_semi")


def history_overlap_pairs(validated: DataFrame, history: DataFrame) -> DataFrame:
    """Every (validated row, stored period of the same email) that overlap, with the clash type.

    Equi-join on the email with a range condition.  Validated rows of one
    email are pairwise disjoint and at most one per start year, so the rows
    compared per email are bounded by (years x stored periods of that email).
    """
    n = validated.select(*PERIOD_KEY).alias("n")
    o = history.alias("o")
    cond = (F.col("n.emailInput") == F.col("o.email")) & overlapping(
        F.col("n.dateInit"), F.col("n.dateEnd"), F.col("o.dateInit"), F.col("o.dateEnd")
    )
    clash = F.when(
        covers(F.col("n.dateInit"), F.col("n.dateEnd"), F.col("o.dateInit"), F.col("o.dateEnd")), F.lit(COVERS)
    ).otherwise(F.lit(PARTIAL))
    return n.join(o, cond).select(
        F.col("n.emailInput").alias("emailInput"),
        F.col("n.dateInit").alias("dateInit"),
        F.col("n.dateEnd").alias("dateEnd"),
        F.col("o.employeeId").alias("old_employeeId"),
        F.col("o.dateInit").alias("old_dateInit"),
        F.col("o.dateEnd").alias("old_dateEnd"),
        clash.alias("clash_type"),
    )


def clash_summary(pairs: DataFrame) -> DataFrame:
    """Per upload period: stored periods it overlaps, how many it only partly covers, and
    the distinct stored periods it covers (``_covered``, bounded by the email's history)."""
    covered = F.struct(F.col("old_dateInit").alias("dateInit"), F.col("old_dateEnd").alias("dateEnd"))
    return pairs.groupBy(*PERIOD_KEY).agg(
        F.count(F.lit(1)).alias("_n_clashes"),
        F.count_if(F.col("clash_type") == PARTIAL).alias("_n_partial"),
        F.collect_set(F.when(F.col("clash_type") == COVERS, covered)).alias("_covered"),
    )


def with_clashes(validated: DataFrame, pairs: DataFrame) -> DataFrame:
    """Validated rows with ``_n_clashes``, ``_n_partial`` (zero when nothing overlaps) and ``_covered``."""
    return (
        validated.join(clash_summary(pairs), PERIOD_KEY, "left")
        .fillna(0, ["_n_clashes", "_n_partial"])
        .withColumn("_covered", F.coalesce(F.col("_covered"), F.array().cast(COVERED)))
    )


def non_clashing(clashed: DataFrame) -> DataFrame:
    """Validated rows overlapping no stored period: plain inserts."""
    return clashed.where(F.col("_n_clashes") == 0).select(*CANDIDATE_COLUMNS)


def superseding(clashed: DataFrame) -> DataFrame:
    """Validated rows covering every stored period they overlap (at least one)."""
    return clashed.where((F.col("_n_clashes") > 0) & (F.col("_n_partial") == 0)).select(*CANDIDATE_COLUMNS)


def history_conflicts(clashed: DataFrame) -> DataFrame:
    """Validated rows overlapping a stored period without covering it."""
    return clashed.where(F.col("_n_partial") > 0).select(*PERIOD_KEY, F.lit(HISTORY_CONFLICT).alias("reason_code"))


def superseded_periods(pairs: DataFrame) -> DataFrame:
    """Stored periods covered by some validated row, by email, before ids are resolved."""
    return (
        pairs.where(F.col("clash_type") == COVERS)
        .select("emailInput", F.col("old_dateInit").alias("dateInit"), F.col("old_dateEnd").alias("dateEnd"))
        .distinct()
    )


def employee_lookup(employees: DataFrame) -> DataFrame:
    """Employee ids by stored email with leading and trailing U+0020 spaces removed.

    An address held by two ids yields both.  Null emails are dropped.
    """
    return employees.where(F.col("email").isNotNull()).select(
        "employeeId", F.trim(F.col("email")).alias("_lookup_email")
    )


def resolve_ids(rows: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Attach ``employeeId`` to rows by exact ``emailInput`` = trimmed stored email.

    The lookup table grows with the employee directory; Spark broadcasts it only
    when its measured size is under the broadcast threshold (AQE), else it is
    a shuffle join.
    """
    return rows.join(lookup, rows["emailInput"] == lookup["_lookup_email"], how).drop("_lookup_email")


def resolve_keys(periods: DataFrame, lookup: DataFrame) -> DataFrame:
    """Email-keyed periods to distinct (employeeId, dateInit, dateEnd) keys; misses dropped."""
    return resolve_ids(periods, lookup, "inner").select(*BALANCE_KEY).distinct()


@dataclass
class LeaveLoad:
    """The lazily built plans of one leave load."""

    dedup: DataFrame
    validation: DataFrame
    validated: DataFrame
    history: DataFrame
    pairs: DataFrame
    clashed: DataFrame
    lookup: DataFrame
    decisions: DataFrame
    as_of: Column

    def writes(self) -> DataFrame:
        """Non-clashing and superseding rows: the rows bound for writing."""
        return non_clashing(self.clashed).unionByName(superseding(self.clashed))

    def resolved(self) -> DataFrame:
        """Rows to write with the employee id(s) of their email; null id when unknown."""
        return resolve_ids(self.writes(), self.lookup).select(*PERIOD_KEY, "employeeId")

    def ledger(self) -> DataFrame:
        """Every rejected deduplicated row with its reason code."""
        return self.decisions.where(~F.col("outcome").isin(*ACCEPTED)).select(
            *PERIOD_KEY, F.col("outcome").alias("reason_code")
        )

    def rows_to_save(self) -> DataFrame:
        """Accepted rows in the stored layout, one per resolved employee id."""
        accepted = self.decisions.where(F.col("outcome").isin(*ACCEPTED)).select(*CANDIDATE_COLUMNS)
        return balance_rows(resolve_ids(accepted, self.lookup, "inner"), self.as_of)

    def retired_keys(self, retire: str = "any_covering") -> DataFrame:
        """Stored keys to delete besides the keys of accepted rows.

        ``any_covering``: periods covered by any validated row; ``accepted``:
        periods covered by rows that are written (REPLACE).  Read from the
        covered-period arrays of the decision table, so a staged decision
        table is enough.
        """
        return resolve_keys(covered_periods(self.decisions, retire), self.lookup)

    def with_decisions(self, decisions: DataFrame) -> "LeaveLoad":
        """The same load reading a staged copy of its decision table."""
        return replace(self, decisions=decisions)


def covered_periods(decisions: DataFrame, retire: str = "any_covering") -> DataFrame:
    """Distinct stored periods (by email) to retire, from the decision table."""
    if retire == "any_covering":
        rows = decisions.where(F.col("_covered").isNotNull())
    elif retire == "accepted":
        rows = decisions.where(F.col("outcome") == REPLACE)
    else:
        raise ValueError(f"retire must be 'any_covering' or 'accepted', not {retire!r}")
    return rows.select("emailInput", F.explode("_covered").alias("_p")).select(
        "emailInput", "_p.dateInit", "_p.dateEnd"
    ).distinct()


def decision_table(
    validation: DataFrame, clashed: DataFrame, lookup: DataFrame
) -> DataFrame:
    """One outcome per deduplicated row: the first of the validation reason,
    HISTORY_CONFLICT, UNKNOWN_EMPLOYEE, REPLACE, INSERT.

    Validated rows also carry ``_covered``, the stored periods they cover
    (null for rows rejected by validation)."""
    known = lookup.select(F.col("_lookup_email").alias("emailInput"), F.lit(True).alias("_known")).distinct()
    columns = ["source_file", "source_row", *CANDIDATE_COLUMNS, "outcome", "_covered"]
    rejected = validation.where(F.col("reason_code").isNotNull()).withColumnRenamed("reason_code", "outcome")
    # Employees are looked up for validated rows only, a few per email and year.
    outcome = F.coalesce(
        F.when(F.col("_n_partial") > 0, F.lit(HISTORY_CONFLICT)),
        F.when(F.col("_known").isNull(), F.lit(UNKNOWN_EMPLOYEE)),
        F.when(F.col("_n_clashes") > 0, F.lit(REPLACE)),
        F.lit(INSERT),
    )
    decided = clashed.join(known, "emailInput", "left").withColumn("outcome", outcome).select(*columns)
    return decided.unionByName(rejected.withColumn("_covered", F.lit(None).cast(COVERED)).select(*columns))


def balance_rows(resolved: DataFrame, as_of: Column) -> DataFrame:
    """Resolved rows in the stored balance layout; counts copied, audit times = ``as_of``."""
    ts = as_of.cast("timestamp")
    return resolved.select(
        F.col("employeeId").cast("long"),
        "dateInit",
        "dateEnd",
        "daysPeriod",
        "daysTaken",
        "daysAvailable",
        F.col("state").cast("int").alias("state"),
        ts.alias("createdAt"),
        ts.alias("updatedAt"),
    )


def default_as_of(raw: DataFrame) -> Column:
    """The load time when none is given: the newest file modification time of the upload.

    A scalar subquery, so the plan stays lazy and reruns give the same rows.
    """
    return raw.select(F.max("file_modified_at")).scalar()


def plan_load(
    raw: DataFrame,
    balances: DataFrame,
    employees: DataFrame,
    as_of: Column | None = None,
    materialize: Callable[[DataFrame, str], DataFrame] | None = None,
) -> LeaveLoad:
    """Build every plan of one leave load over a raw upload (all its rows form one upload).

    ``materialize(df, label)``, when given, stores the validation and decision
    tables once (for example as Parquet in the shared work folder) so that
    the several outputs of a load read them instead of recomputing them.
    """
    return plan_typed_load(
        typed_upload(raw), balances, employees, as_of if as_of is not None else default_as_of(raw), materialize
    )


def plan_typed_load(
    typed: DataFrame,
    balances: DataFrame,
    employees: DataFrame,
    as_of: Column,
    materialize: Callable[[DataFrame, str], DataFrame] | None = None,
) -> LeaveLoad:
    """``plan_load`` over an upload that is already parsed (``typed_upload``)."""
    keep = materialize or (lambda df, label: df)
    dedup = dedup_periods(typed)
    validation = keep(validation_outcomes(dedup, typed), "validation")
    validated = validated_rows(validation)
    history = history_with_emails(balances, employees)
    pairs = history_overlap_pairs(validated, history)
    clashed = with_clashes(validated, pairs)
    lookup = employee_lookup(employees)
    decisions = keep(decision_table(validation, clashed, lookup), "decisions")
    return LeaveLoad(
        dedup=dedup,
        validation=validation,
        validated=validated,
        history=history,
        pairs=pairs,
        clashed=clashed,
        lookup=lookup,
        decisions=decisions,
        as_of=as_of,
    )


def delete_by_keys(balances: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored rows whose (employeeId, dateInit, dateEnd) equals no key; all copies of a key go."""
    return balances.join(keys.select(*BALANCE_KEY), BALANCE_KEY, "left_anti")


def replace_by_key(balances: DataFrame, rows: DataFrame, retired: DataFrame) -> DataFrame:
    """Delete retired keys and the keys of ``rows``, then append ``rows``."""
    keys = retired.select(*BALANCE_KEY).unionByName(rows.select(*BALANCE_KEY))
    return delete_by_keys(balances, keys).select(*BALANCE_COLUMNS).unionByName(rows.select(*BALANCE_COLUMNS))


def new_balances(load: LeaveLoad, balances: DataFrame, retire: str = "any_covering") -> DataFrame:
    """The balances table after the load."""
    return replace_by_key(balances, load.rows_to_save(), load.retired_keys(retire))


def changes_between(before: DataFrame, rows: DataFrame, retired: DataFrame) -> DataFrame:
    """Key-by-key changes of applying ``rows`` and ``retired`` keys to ``before``.

    INSERTED (no stored row, receives one), REWRITTEN (stored rows replaced by
    an accepted row) or RETIRED (stored rows removed, no accepted row), with
    the number of stored rows removed.  Untouched keys are absent.
    """
    gets = rows.select(*BALANCE_KEY).distinct().withColumn("_gets_row", F.lit(True))
    removed_keys = retired.select(*BALANCE_KEY).unionByName(gets.select(*BALANCE_KEY)).distinct()
    stored = before.groupBy(*BALANCE_KEY).agg(F.count(F.lit(1)).alias("_stored"))
    removed = stored.join(removed_keys, BALANCE_KEY, "left_semi")
    changed = removed.join(gets, BALANCE_KEY, "full_outer")
    change = (
        F.when(F.col("_gets_row") & F.col("_stored").isNull(), F.lit("INSERTED"))
        .when(F.col("_gets_row"), F.lit("REWRITTEN"))
        .otherwise(F.lit("RETIRED"))
    )
    return changed.select(
        *BALANCE_KEY, change.alias("change"), F.coalesce(F.col("_stored"), F.lit(0)).cast("long").alias("removed_rows")
    )


def change_log(before: DataFrame, load: LeaveLoad, retire: str = "any_covering") -> DataFrame:
    """Key-by-key changes a load makes to the stored balances."""
    return changes_between(before, load.rows_to_save(), load.retired_keys(retire))


def outcome_counts(load: LeaveLoad, retire: str = "any_covering") -> DataFrame:
    """One row: retired keys, accepted rows and rejected rows, as scalar subqueries."""
    spark = load.dedup.sparkSession
    return spark.range(1).select(
        load.retired_keys(retire).select(F.count(F.lit(1))).scalar().alias("retired_keys"),
        load.rows_to_save().select(F.count(F.lit(1))).scalar().alias("accepted_rows"),
        load.ledger().select(F.count(F.lit(1))).scalar().alias("rejected_rows"),
    )


def clash_counts(clashed: DataFrame) -> DataFrame:
    """Per validated row: stored periods it overlaps, fully covers and only partly covers."""
    return clashed.select(
        *PERIOD_KEY,
        F.col("_n_clashes").cast("long").alias("n_overlapped"),
        F.size("_covered").cast("long").alias("n_covered"),
        F.col("_n_partial").cast("long").alias("n_partial"),
    )
