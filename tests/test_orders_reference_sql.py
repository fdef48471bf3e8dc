"""Every order-line job against its reference SQL, on clean and on odd data."""

import os

import pytest

from ledgerlens.plans import orders, orders_sql
from tests.compare import assert_same_rows, duck_connection

JOBS = sorted(n[: -len("_SQL")].lower() for n in dir(orders_sql) if n.endswith("_SQL"))
ORDERED = {"region_revenue", "product_performance", "preview"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, job, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = getattr(orders, job)(spark, base)
    sql = getattr(orders_sql, job.upper() + "_SQL")
    con = duck_connection(base, ("order_lines",))
    cur = con.execute(sql)
    expected = cur.fetchall()
    names = [d[0] for d in cur.description]
    assert got.columns == names
    assert_same_rows(got.collect(), expected, ordered=job in ORDERED)
