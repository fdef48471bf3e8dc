"""Stored summaries against the same questions asked of all rows."""

import datetime as dt
import os

import duckdb
import pytest
from ledgerlens.plans import orders


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


PERIODS_SQL = """
WITH l AS (SELECT region, date_trunc('month', order_ts)::DATE AS m, order_ref, customer_ref FROM order_lines WHERE order_ts IS NOT NULL),
r AS (SELECT 'r' || region AS g, * FROM l WHERE region IS NOT NULL UNION ALL SELECT 'all', * FROM l),
k AS (SELECT DISTINCT g, m FROM r)
SELECT a.g, a.m, b.m, count(DISTINCT order_ref), count(DISTINCT customer_ref)
FROM k a JOIN k b ON a.g = b.g AND a.m <= b.m JOIN r ON r.g = a.g AND r.m BETWEEN a.m AND b.m GROUP BY ALL
"""


def test_counts_of_every_period(spark, base):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_lines AS SELECT * FROM read_parquet('{base}/order_lines.parquet')")
    wanted = {r[:3]: r[3:] for r in con.execute(PERIODS_SQL).fetchall()}
    rows = orders.period_order_counts(spark, base).collect()
    got = {("all" if r.region is None else "r" + r.region, r.first_month, r.last_month): (r.orders, r.customers) for r in rows}
    assert len(rows) == len(got) and got.keys() == wanted.keys()
    for k, counts in wanted.items():
        assert got[k] == pytest.approx(counts, rel=0.05, abs=0)
