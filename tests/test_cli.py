"""The command-line runner lists jobs and writes a job's result."""

import os
import tempfile

from ledgerlens.__main__ import list_jobs, main


def test_lists_the_jobs():
    jobs = list_jobs()
    assert "orders.rfm" in jobs and "uploads.csv_upload_ingest" in jobs and "reports.sales_report" in jobs
    assert "orders.order_lines" in jobs


def test_writes_a_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    main(["orders.top_products", os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() == 20
