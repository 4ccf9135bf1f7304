"""Invariants of a whole load over the regular tables."""

from pyspark.sql import functions as F

from reconcilia.jobs import leave
from reconcilia.operators.intervals import overlap_reasons
from reconcilia.plans.leave_load import ACCEPTED


def test_every_deduplicated_row_has_one_outcome(spark, sf001):
    outcomes = leave.leave_load_outcomes(spark, sf001)
    dedup = leave.dedup_upload_periods(spark, sf001)
    assert outcomes.count() == dedup.count()
    keys = ["emailInput", "dateInit", "dateEnd"]
    assert outcomes.select([F.col(c).eqNullSafe(F.col(c)) for c in keys]).count() == outcomes.count()
    assert outcomes.dropDuplicates(keys).count() == outcomes.count()
    by_reason = {r.reason_code: r.rows for r in leave.leave_rejects_by_reason(spark, sf001).collect()}
    accepted = outcomes.where(F.col("outcome").isin(*ACCEPTED)).count()
    assert sum(by_reason.values()) + accepted == outcomes.count()


def test_accepted_periods_of_one_email_never_overlap(spark, sf001):
    accepted = (
        leave.leave_load_outcomes(spark, sf001)
        .where(F.col("outcome").isin(*ACCEPTED))
        .select("emailInput", "dateInit", "dateEnd")
    )
    flagged = overlap_reasons(accepted, "emailInput", "dateInit", "dateEnd").where(F.col("reason").isNotNull())
    assert flagged.count() == 0


def test_counts_agree_with_outputs(spark, sf001):
    row = leave.load_outcome_counts(spark, sf001).first()
    assert row.accepted_rows == leave.balance_rows_to_save(spark, sf001).count()
    assert row.rejected_rows == leave.leave_reject_ledger(spark, sf001).count()
    assert row.retired_keys == leave.resolve_retired_keys(spark, sf001).count()
