"""The order and lookup jobs against plain SQL statements of the same rules."""

import pytest

from reconcilia.jobs import orders
from reconcilia.plans.orders_sql import ORDERS_FINAL, orders_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(ORDERS_FINAL))
def test_order_job_matches_sql(spark, tables, name):
    folder, con = tables
    df = getattr(orders, name)(spark, folder)
    assert_same_rows(df, con, orders_sql(name))
