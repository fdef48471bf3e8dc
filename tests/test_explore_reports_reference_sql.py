"""Exploration jobs and batch reports against their reference SQL."""

import os

import pytest

from ledgerlens.plans import explore, explore_sql, reports, reports_sql
from tests.compare import assert_same_rows, duck_connection

CASES = ([(explore, explore_sql, n[:-4].lower()) for n in dir(explore_sql) if n.endswith("_SQL")]
         + [(reports, reports_sql, n[:-4].lower()) for n in dir(reports_sql) if n.endswith("_SQL")])
ORDERED = {"inventory_report", "distinct_values"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,sql_module,job", CASES, ids=[c[2] for c in CASES])
def test_job_matches_reference_sql(spark, module, sql_module, job, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = getattr(module, job)(spark, base)
    con = duck_connection(base, ("order_lines",))
    cur = con.execute(getattr(sql_module, job.upper() + "_SQL"))
    expected = cur.fetchall()
    assert got.columns == [d[0] for d in cur.description]
    assert_same_rows(got.collect(), expected, ordered=job in ORDERED)
