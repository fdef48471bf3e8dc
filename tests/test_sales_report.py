"""The tables that the sales report writes. The order lines are made up for the test."""

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest

from ledgerlens.plans import reports

SCHEMA = "order_ts timestamp_ntz, sku string, region string, customer_ref string, quantity double, sales double, profit double"
LINES = [
    (dt.datetime(2024, 1, 1, 9), "a", "East", "c1", 1.0, 10.0, 4.0),
    (dt.datetime(2024, 1, 1, 18), "b", "East", "c2", 1.0, 5.5, None),
    (dt.datetime(2024, 1, 3), "a", "east", "c1", 1.0, float("nan"), 1.0),
    (dt.datetime(2024, 3, 2), None, "West", None, 1.0, 7.0, 2.0),
    (None, "b", None, "c2", 1.0, 2.25, float("nan")),
    (None, None, None, None, None, None, None),
] * 20


@pytest.fixture
def report(spark, tmp_path, monkeypatch):
    """Runs the report over some order lines; returns its row and reads the tables that it wrote."""
    monkeypatch.setattr(reports, "run_folder", lambda spark, name: f"{tmp_path}/report")

    def run(lines):
        spark.createDataFrame(lines, SCHEMA).write.parquet(f"{tmp_path}/order_lines.parquet")
        row = reports.sales_report(spark, str(tmp_path)).first().asDict()
        return row, {p.name: spark.read.parquet(str(p)).collect() for p in Path(f"{tmp_path}/report").iterdir() if any(p.rglob("*.parquet"))}

    return run


def test_sections_count_every_line_and_none_is_a_copy_of_the_lines(report):
    row, tables = report(LINES)
    assert row == {"rows": 120, "total_revenue": 495.0, "total_profit": 140.0, "best_sku": "a", "best_sku_revenue": 200.0,
                   "best_sku_profit": 100.0, "best_region": "East", "best_region_revenue": 310.0}
    assert [tuple(r) for r in tables["region_revenue"]] == [("East", 310.0), ("West", 140.0), ("east", 0.0)]
    assert [tuple(r) for r in tables["product_performance"]] == [("a", 200.0, 100.0), ("b", 155.0, 0.0)]
    assert [(r.sku, r.cum_revenue) for r in sorted(tables["pareto"])] == [("a", 200.0), ("b", 355.0)]
    days = {r.ds: r.revenue for r in tables["daily_revenue"]}
    assert len(days) == 62 and +Counter(days) == {dt.date(2024, 1, 1): 310.0, dt.date(2024, 3, 2): 140.0}
    assert {r.ds: r.y for r in tables["month_sums"]} == {dt.date(2024, 1, 1): 310.0, dt.date(2024, 3, 1): 140.0}
    assert {r.customer_ref: (r.frequency, r.monetary) for r in tables["rfm"]} == {"c1": (40, 200.0), "c2": (40, 155.0)}
    assert {r.grain for r in tables["forecasts"]} == {"month", "quarter", "half_year", "year"}
    assert all(len(found) < len(LINES) for found in tables.values())


def test_report_without_order_lines(report):
    row, _ = report([])
    assert row == {"rows": 0, "total_revenue": 0.0, "total_profit": 0.0, "best_sku": None, "best_sku_revenue": None,
                   "best_sku_profit": None, "best_region": None, "best_region_revenue": None}
