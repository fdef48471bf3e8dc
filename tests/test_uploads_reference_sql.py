"""Text-upload, PDF-table and landing jobs against their reference SQL."""

import os

import pytest

from ledgerlens.plans import uploads, uploads_sql
from tests.compare import assert_same_rows, duck_connection

JOBS = sorted(n[: -len("_SQL")].lower() for n in dir(uploads_sql) if n.endswith("_SQL"))
TABLES = ("upload_rows", "upload_files", "pdf_pages")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, job, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = getattr(uploads, job)(spark, base)
    con = duck_connection(base, TABLES)
    cur = con.execute(getattr(uploads_sql, job.upper() + "_SQL"))
    expected = cur.fetchall()
    assert got.columns == [d[0] for d in cur.description]
    assert_same_rows(got.collect(), expected)
