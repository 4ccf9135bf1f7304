"""Audits and profiles of uploads, stored balances and the employee directory.

These answer "what will the load do with this data, and why" questions that
the load itself leaves silent: conflicting repeats dropped by deduplication,
emails that almost match an employee, addresses shared by several ids,
overlaps already present in the stored history, and per-file profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reconcilia.functions.parsing import fold_text
from reconcilia.operators.intervals import binned_overlap_pairs, overlap_spans, overlapping
from reconcilia.plans.leave_load import BALANCE_KEY, employee_lookup
from reconcilia.plans.leave_upload import COUNT_COLUMNS, PERIOD_KEY, SHEET_COLUMNS, valid_period


def conflicting_duplicates(typed: DataFrame) -> DataFrame:
    """Periods uploaded more than once with different counts or state (nulls equal).

    Two partial aggregations: first per (period, variant), then per period.
    """
    variants = typed.groupBy(*PERIOD_KEY, *COUNT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        variants.groupBy(*PERIOD_KEY)
        .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_variants"))
        .where(F.col("n_variants") >= 2)
        .select(*PERIOD_KEY, F.col("n_rows").cast("long"), F.col("n_variants").cast("long"))
    )


def near_miss_emails(raw: DataFrame, employees: DataFrame) -> DataFrame:
    """Upload emails unknown to the trimmed lookup that match once case and white space are ignored."""
    values = (
        raw.where(F.col("Email_Empleado").isNotNull())
        .groupBy(F.col("Email_Empleado").alias("emailInput"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    exact = employee_lookup(employees).select(F.col("_lookup_email").alias("emailInput")).distinct()
    unknown = values.join(exact, "emailInput", "left_anti")
    folded = employees.where(F.col("email").isNotNull()).select("employeeId", fold_text("email").alias("_folded"))
    return unknown.join(folded, fold_text("emailInput") == folded["_folded"]).select(
        "emailInput", "employeeId", F.col("n_rows").cast("long")
    )


def shared_emails(employees: DataFrame) -> DataFrame:
    """Space-trimmed stored emails held by two or more employee ids, with the ids ascending."""
    lookup = employee_lookup(employees)
    return (
        lookup.groupBy(F.col("_lookup_email").alias("email"))
        .agg(F.array_sort(F.collect_set("employeeId")).alias("employee_ids"))
        .where(F.size("employee_ids") >= 2)
    )


def stored_overlaps(balances: DataFrame) -> DataFrame:
    """Pairs of different stored keys of one employee whose periods overlap, each pair once.

    The output is the pair list itself; a binned interval join keeps the
    comparisons to periods touching the same weeks, so an employee with a
    very long history is not compared pair by pair.
    """
    keys = balances.select(*BALANCE_KEY).distinct().where(F.col("dateInit") <= F.col("dateEnd"))
    odd = balances.select(*BALANCE_KEY).distinct().where(F.col("dateInit") > F.col("dateEnd"))
    pairs = binned_overlap_pairs(keys, keys, "employeeId", "dateInit", "dateEnd")
    before = (F.col("l_dateInit") < F.col("r_dateInit")) | (
        (F.col("l_dateInit") == F.col("r_dateInit")) & (F.col("l_dateEnd") < F.col("r_dateEnd"))
    )
    # Reversed stored periods never overlap anything under the closed-range
    # rule except through their own bounds; compare them directly (they are rare).
    a, b = odd.alias("a"), balances.select(*BALANCE_KEY).distinct().alias("b")
    reversed_pairs = a.join(
        b,
        (F.col("a.employeeId") == F.col("b.employeeId"))
        & overlapping(F.col("a.dateInit"), F.col("a.dateEnd"), F.col("b.dateInit"), F.col("b.dateEnd"))
        & ((F.col("a.dateInit") != F.col("b.dateInit")) | (F.col("a.dateEnd") != F.col("b.dateEnd"))),
    ).select(
        F.col("a.employeeId").alias("l_employeeId"),
        F.col("a.dateInit").alias("l_dateInit"),
        F.col("a.dateEnd").alias("l_dateEnd"),
        F.col("b.employeeId").alias("r_employeeId"),
        F.col("b.dateInit").alias("r_dateInit"),
        F.col("b.dateEnd").alias("r_dateEnd"),
    )
    both_ways = reversed_pairs.unionByName(
        reversed_pairs.select(
            *[F.col(f"r_{c}").alias(f"l_{c}") for c in BALANCE_KEY], *[F.col(f"l_{c}").alias(f"r_{c}") for c in BALANCE_KEY]
        )
    )
    return (
        pairs.where(before)
        .unionByName(both_ways.where(before))
        .distinct()
        .select(
            F.col("l_employeeId").alias("employeeId"),
            F.col("l_dateInit").alias("dateInit_a"),
            F.col("l_dateEnd").alias("dateEnd_a"),
            F.col("r_dateInit").alias("dateInit_b"),
            F.col("r_dateEnd").alias("dateEnd_b"),
        )
    )


def coverage_spans(balances: DataFrame) -> DataFrame:
    """Each employee's stored periods merged into maximal spans of overlapping periods."""
    keys = balances.select(*BALANCE_KEY).distinct().where(F.col("dateInit") <= F.col("dateEnd"))
    return (
        overlap_spans(keys, "employeeId", "dateInit", "dateEnd")
        .select("employeeId", "span_start", "span_end", F.col("span_size").alias("n_periods"))
        .distinct()
    )


def _largest_first(c: str):
    """Struct fields ranking a value largest first with nulls last, for ``max``."""
    return [F.col(c).isNotNull().alias(f"_has_{c}"), F.col(c).alias(f"_v_{c}")]


def current_balance(balances: DataFrame, employees: DataFrame) -> DataFrame:
    """Per employee in both tables: the stored period starting last (ties broken deterministically)."""
    rank = F.struct(
        F.col("dateInit").alias("_d1"),
        F.col("dateEnd").alias("_d2"),
        F.col("updatedAt").alias("_d3"),
        *_largest_first("daysAvailable"),
        *_largest_first("daysTaken"),
        *_largest_first("daysPeriod"),
        *_largest_first("state"),
    )
    best = F.max(F.struct(rank.alias("_rank"), "dateInit", "dateEnd", "daysPeriod", "daysTaken", "daysAvailable", "state"))
    latest = balances.groupBy("employeeId").agg(best.alias("_b"))
    return latest.join(employees.select("employeeId", "email"), "employeeId").select(
        "employeeId",
        "email",
        "_b.dateInit",
        "_b.dateEnd",
        "_b.daysPeriod",
        "_b.daysTaken",
        "_b.daysAvailable",
        "_b.state",
    )


def balance_mismatches(typed: DataFrame) -> DataFrame:
    """Sheet rows whose days left differ from days granted minus days taken."""
    diff = F.col("daysAvailable").cast("long") - (F.col("daysPeriod").cast("long") - F.col("daysTaken").cast("long"))
    return typed.where(
        F.col("daysPeriod").isNotNull() & F.col("daysTaken").isNotNull() & F.col("daysAvailable").isNotNull() & (diff != 0)
    ).select("source_file", "source_row", "emailInput", "daysPeriod", "daysTaken", "daysAvailable", diff.alias("difference"))


def file_summary(raw: DataFrame, typed: DataFrame) -> DataFrame:
    """Per uploaded file: rows, null emails, unreadable dates and distinct emails."""
    bad_dates = typed.select("source_file", "source_row", (F.col("dateInit").isNull() | F.col("dateEnd").isNull()).alias("_bad"))
    rows = raw.select("source_file", "source_row", "file_modified_at", "Email_Empleado").join(
        bad_dates, ["source_file", "source_row"]
    )
    return rows.groupBy("source_file").agg(
        F.max("file_modified_at").alias("file_modified_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("Email_Empleado").isNull()).alias("n_null_email"),
        F.count_if(F.col("_bad")).alias("n_bad_dates"),
        F.count_distinct("Email_Empleado").alias("n_emails"),
    )


def email_cardinality_estimate(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct emails per file, plus a null-file row for the whole table."""
    return (
        raw.rollup("source_file")
        .agg(F.approx_count_distinct("Email_Empleado", rsd).cast("double").alias("est_emails"))
    )


def period_length_quantiles(dedup: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of valid period lengths in days (end - start + 1)."""
    lengths = dedup.where(valid_period()).select((F.datediff("dateEnd", "dateInit") + 1).alias("_len"))
    q = F.percentile_approx("_len", [0.5, 0.9, 0.99], accuracy)
    return lengths.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99")
    )


def hot_emails(raw: DataFrame, min_share: float = 0.0095) -> DataFrame:
    """Emails holding at least ``min_share`` of all upload rows, with their share.

    The per-email counts are a partially aggregated group-by, exact; the total
    is a scalar subquery.  The threshold sits between the 0.9% floor and the
    1% target so both bounds hold.
    """
    total = raw.select(F.count(F.lit(1))).scalar()
    per_email = raw.where(F.col("Email_Empleado").isNotNull()).groupBy(F.col("Email_Empleado").alias("emailInput")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_email.select("emailInput", (F.col("_n") / total).alias("est_share")).where(F.col("est_share") >= min_share)


def raw_rejects(raw: DataFrame, typed: DataFrame, decisions: DataFrame) -> DataFrame:
    """The original sheet rows behind every rejected period, with their group's outcome.

    Sheet rows join their deduplication group by the typed period key, nulls
    equal; ``is_kept`` marks the row that represented the group.
    """
    rejected = decisions.where(~F.col("outcome").isin("INSERT", "REPLACE")).select(
        *[F.col(c).alias(f"_g_{c}") for c in PERIOD_KEY],
        F.col("source_file").alias("_kept_file"),
        F.col("source_row").alias("_kept_row"),
        F.col("outcome").alias("reason_code"),
    )
    keyed = typed.select("source_file", "source_row", *PERIOD_KEY)
    cond = None
    for c in PERIOD_KEY:
        term = keyed[c].eqNullSafe(rejected[f"_g_{c}"])
        cond = term if cond is None else cond & term
    hits = keyed.join(rejected, cond).select(
        "source_file",
        "source_row",
        "reason_code",
        ((F.col("source_file") == F.col("_kept_file")) & (F.col("source_row") == F.col("_kept_row"))).alias("is_kept"),
    )
    cells = raw.select("source_file", "source_row", *SHEET_COLUMNS)
    return cells.join(hits, ["source_file", "source_row"]).select(
        "source_file", "source_row", *SHEET_COLUMNS, "reason_code", "is_kept"
    )


def yearly_balance_totals(balances: DataFrame) -> DataFrame:
    """Per employee and start year of the stored periods: periods, active periods and day totals.

    Stored rows kept twice count twice, as they do in the table; null counts
    are left out of the sums.
    """
    return balances.groupBy("employeeId", F.year("dateInit").alias("year")).agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.count_if(F.col("state") == 1).alias("n_active"),
        F.sum("daysPeriod").alias("days_granted"),
        F.sum("daysTaken").alias("days_taken"),
        F.sum("daysAvailable").alias("days_available"),
    )


def coverage_gaps(balances: DataFrame) -> DataFrame:
    """Uncovered stretches between consecutive coverage spans of each employee's stored periods.

    One row per gap: employeeId, gap_start (day after a span ends), gap_end
    (day before the next span starts) and gap_days.  Spans that merely touch
    leave no gap.  The window runs over the spans of one employee, at most
    its distinct start days.
    """
    spans = coverage_spans(balances)
    w = Window.partitionBy("employeeId").orderBy("span_start")
    nxt = spans.select("employeeId", "span_end", F.lead("span_start").over(w).alias("_next"))
    gaps = nxt.where(F.col("_next").isNotNull() & (F.datediff("_next", "span_end") > 1))
    return gaps.select(
        "employeeId",
        F.date_add("span_end", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "span_end") - 1).cast("long").alias("gap_days"),
    )
