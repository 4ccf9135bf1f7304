"""The leave jobs against the pairwise SQL statement of the same rules."""

import pytest

from reconcilia.jobs import leave
from reconcilia.plans.leave_sql import LEAVE_FINAL, leave_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(LEAVE_FINAL))
def test_leave_job_matches_pairwise_sql(spark, tables, name):
    folder, con = tables
    df = getattr(leave, name)(spark, folder)
    assert_same_rows(df, con, leave_sql(name))
