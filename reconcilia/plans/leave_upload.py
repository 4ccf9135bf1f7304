"""From raw sheet rows to validated leave periods.

An upload is one or more spreadsheets of leave balances, one row per sheet
row, every cell as text.  The steps, in order (a row leaves at its first
failure and later steps never see it):

1. map the sheet headers to canonical names and parse the cells leniently;
2. keep one row per (email, start, end), after date parsing;
3. ``INVALID_PERIOD``: a date is missing or the period does not start
   strictly before it ends (a one-day period is invalid);
4. ``BATCH_SUB_PERIOD`` / ``BATCH_OVERLAP``: the period lies within, or
   overlaps, another period of the same email in the upload;
5. ``MISSING_KEY``: the email is null (an empty string is an email);
6. ``DUPLICATE_YEAR``: another surviving row of the email starts in the
   same calendar year - all rows of such a year are rejected.

Emails are compared as exact strings throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reconcilia.functions.parsing import parse_date, parse_flag, parse_int, period_key
from reconcilia.operators.dedup import keep_first
from reconcilia.operators.intervals import (
    overlap_counts,
    overlap_reasons,
    overlap_spans,
    overlaps_other,
    start_profile,
    within_other,
)

# Sheet header -> canonical column name, as the upload template names them.
SHEET_COLUMNS = {
    "Email_Empleado": "emailInput",
    "Fecha_Inicio_Periodo": "dateInit",
    "Fecha_Fin_Periodo": "dateEnd",
    "Dias_Asignados": "daysPeriod",
    "Dias_Tomados": "daysTaken",
    "Dias_Disponibles": "daysAvailable",
    "Estado_Registro": "state",
}

SOURCE_COLUMNS = ["source_file", "source_row"]
PERIOD_KEY = ["emailInput", "dateInit", "dateEnd"]
COUNT_COLUMNS = ["daysPeriod", "daysTaken", "daysAvailable", "state"]
TYPED_COLUMNS = SOURCE_COLUMNS + PERIOD_KEY + COUNT_COLUMNS

INVALID_PERIOD = "INVALID_PERIOD"
BATCH_SUB_PERIOD = "BATCH_SUB_PERIOD"
BATCH_OVERLAP = "BATCH_OVERLAP"
MISSING_KEY = "MISSING_KEY"
DUPLICATE_YEAR = "DUPLICATE_YEAR"
VALIDATION_REASONS = (INVALID_PERIOD, BATCH_SUB_PERIOD, BATCH_OVERLAP, MISSING_KEY, DUPLICATE_YEAR)


def require_headers(raw: DataFrame) -> None:
    """Fail when one of the seven sheet headers is missing; extra columns are fine."""
    missing = [h for h in SHEET_COLUMNS if h not in raw.columns]
    if missing:
        raise ValueError(f"upload is missing the sheet columns {missing}")


def typed_upload(raw: DataFrame) -> DataFrame:
    """Rename the sheet headers and parse every cell leniently, one row per sheet row.

    Emails are kept exactly as typed.  Dates accept Y, Y-M or Y-M-D text (see
    ``parse_date``), counts keep the integer part of a decimal, the state
    accepts the usual yes/no words.  Unparseable cells become null.
    """
    require_headers(raw)
    return raw.select(
        F.col("source_file"),
        F.col("source_row").cast("long"),
        F.col("Email_Empleado").alias("emailInput"),
        parse_date("Fecha_Inicio_Periodo").alias("dateInit"),
        parse_date("Fecha_Fin_Periodo").alias("dateEnd"),
        parse_int("Dias_Asignados").alias("daysPeriod"),
        parse_int("Dias_Tomados").alias("daysTaken"),
        parse_int("Dias_Disponibles").alias("daysAvailable"),
        parse_flag("Estado_Registro").alias("state"),
    )


def dedup_periods(typed: DataFrame) -> DataFrame:
    """One row per (emailInput, dateInit, dateEnd), nulls equal: the earliest sheet row wins.

    Earliest means the smallest (source_file, source_row).  Differently
    written copies of one period ('2024-1-1' and '2024-01-01') collapse.
    """
    return keep_first(typed.select(*TYPED_COLUMNS), PERIOD_KEY, SOURCE_COLUMNS)


def valid_period(start: str = "dateInit", end: str = "dateEnd"):
    """Both dates present and the start strictly before the end; never null."""
    return F.coalesce(F.col(start) < F.col(end), F.lit(False))


def overlap_candidates(dedup: DataFrame) -> DataFrame:
    """Deduplicated rows with a valid period and a non-null email."""
    return dedup.where(valid_period() & F.col("emailInput").isNotNull())


def validation_outcomes(dedup: DataFrame, copies: DataFrame | None = None) -> DataFrame:
    """Every deduplicated row with ``reason_code``: its first failing check, or null.

    Rows with a null ``reason_code`` are the validated rows.  One left join
    attaches the per-start sweep values (computed from the overlap
    candidates only) to every row.  A start whose only period overlaps no other is a
    survivor, so the year rule needs no rows either: survivors are counted per email and year of start.

    ``copies`` are the rows before deduplication, if at hand.  The sweep values are the same for them, and
    reading them there saves shuffling the deduplicated rows once more.
    """
    ok = valid_period()
    candidate = ok & F.col("emailInput").isNotNull()
    prof = start_profile(overlap_candidates(dedup if copies is None else copies), "emailInput", "dateInit", "dateEnd")
    alone = ~overlaps_other("dateInit", "_end_same_start")
    same_year = Window.partitionBy("emailInput", F.year("dateInit"))
    prof = prof.withColumn("_n_same_year", F.count_if(alone).over(same_year))
    # The sweep values grow with the upload, so they are never gathered for a broadcast.
    joined = dedup.join(prof.hint("merge"), ["emailInput", "dateInit"], "left")
    first = (
        F.when(~ok, F.lit(INVALID_PERIOD))
        .when(candidate & within_other("dateInit", "dateEnd"), F.lit(BATCH_SUB_PERIOD))
        .when(candidate & overlaps_other("dateInit", "dateEnd"), F.lit(BATCH_OVERLAP))
        .when(F.col("emailInput").isNull(), F.lit(MISSING_KEY))
        .when(F.col("_n_same_year") > 1, F.lit(DUPLICATE_YEAR))
    )
    return joined.select(*dedup.columns, first.alias("reason_code"))


def rejects(outcomes: DataFrame, *codes: str) -> DataFrame:
    """Rejected rows as (emailInput, dateInit, dateEnd, reason_code), optionally of some codes."""
    sel = outcomes.where(F.col("reason_code").isNotNull())
    if codes:
        sel = sel.where(F.col("reason_code").isin(*codes))
    return sel.select(*PERIOD_KEY, "reason_code")


def validated_rows(outcomes: DataFrame) -> DataFrame:
    """Deduplicated rows passing every validation check."""
    return outcomes.where(F.col("reason_code").isNull()).drop("reason_code")


def integrity_rejects(dedup: DataFrame) -> DataFrame:
    """Deduplicated rows whose period is missing a date or does not start before it ends."""
    return dedup.where(~valid_period()).select(*PERIOD_KEY, F.lit(INVALID_PERIOD).alias("reason_code"))


def batch_overlap_rejects(dedup: DataFrame) -> DataFrame:
    """Candidates lying within or overlapping another period of the same email."""
    flagged = overlap_reasons(
        overlap_candidates(dedup), "emailInput", "dateInit", "dateEnd", BATCH_SUB_PERIOD, BATCH_OVERLAP, out="reason_code"
    )
    return flagged.where(F.col("reason_code").isNotNull()).select(*PERIOD_KEY, "reason_code")


def batch_overlap_counts(dedup: DataFrame) -> DataFrame:
    """Per candidate: how many others of its email it overlaps, lies within and contains."""
    return overlap_counts(overlap_candidates(dedup).select(*PERIOD_KEY), "emailInput", "dateInit", "dateEnd")


def upload_overlap_spans(dedup: DataFrame) -> DataFrame:
    """Per candidate: the span of its chain of overlapping periods within its email."""
    return overlap_spans(overlap_candidates(dedup).select(*PERIOD_KEY), "emailInput", "dateInit", "dateEnd")


def period_keys(validated: DataFrame) -> DataFrame:
    """Validated rows with their start year and a readable 'start|end' key."""
    return validated.select(
        *PERIOD_KEY,
        F.year("dateInit").alias("yearInit"),
        period_key("dateInit", "dateEnd").alias("period_key"),
    )
