"""Audit jobs against SQL statements, and approximate jobs against exact values."""

import pytest

from reconcilia.jobs import audit
from reconcilia.plans.audit_sql import AUDIT_FINAL, audit_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(AUDIT_FINAL))
def test_audit_job_matches_sql(spark, tables, name):
    folder, con = tables
    df = getattr(audit, name)(spark, folder)
    assert_same_rows(df, con, audit_sql(name))


def test_email_cardinality_within_five_percent(spark, sf001, duck001):
    est = {r.source_file: r.est_emails for r in audit.upload_email_cardinality_approx(spark, sf001).collect()}
    exact = dict(
        duck001.execute(
            "SELECT source_file, count(DISTINCT Email_Empleado) FROM leave_uploads GROUP BY ROLLUP (source_file)"
        ).fetchall()
    )
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v, (k, est[k], v)


def test_period_length_quantiles_rank_bounds(spark, sf001, duck001):
    from reconcilia.plans.leave_sql import LEAVE_CTES

    lengths = sorted(
        r[0]
        for r in duck001.execute(
            LEAVE_CTES + "SELECT date_diff('day', dateInit, dateEnd) + 1 FROM dedup WHERE dateInit < dateEnd"
        ).fetchall()
    )
    n = len(lengths)
    row = audit.period_length_quantiles_approx(spark, sf001).first()
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert v in set(lengths)
        below = sum(1 for x in lengths if x < v)
        at_or_below = sum(1 for x in lengths if x <= v)
        assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n
