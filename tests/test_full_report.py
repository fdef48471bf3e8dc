"""The full report over uploaded files, on files made up for the test."""

import datetime as dt
import glob

import pytest

from ledgerlens.plans import uploads
from ledgerlens.session import checkpoint_root

SALES = ("date,sku,customer,region,sales\n2024-01-01 10:00:00,a,ann,East,1\n2024-01-03 09:00:00,a,bob,,2\n"
         ",b,bob,West,6\n2024-01-03 12:00:00,,,West,x\n,b,cy,West,1\n")
TABLE = [["Month", "Item", "Price", "Qty", "Cost"], ["2024-01", "pen", "1,200.5", "2", "200.5"], ["2024-03", "ink", "12,5", "2"], ["", "pen", "10", "1", "x"]]


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("uploads")
    files = {1: SALES, 2: SALES, 3: "date,sales\n", 4: "sku,profit\na,0\n"}
    rows = [(i, "u", f"f{i}.csv", dt.datetime(2024, 1, 1), len(t), t.encode()) for i, t in files.items()]
    spark.createDataFrame(rows, "upload_id long, user_ref string, file_name string, received_at timestamp_ntz, length long, "
                                "content binary").write.parquet(f"{folder}/upload_files.parquet")
    pages = [(1, "p1.pdf", 1, [[["one row"]], TABLE]), (2, "p2.pdf", 1, [[["one row"]]])]
    spark.createDataFrame(pages, "upload_id long, path string, page int, tables array<array<array<string>>>") \
        .write.parquet(f"{folder}/pdf_pages.parquet")
    rows = uploads.upload_full_report(spark, str(folder)).collect()
    answer = {(r.source, r.upload_id, r.section, r.item, r.measure): r.value for r in rows}
    assert len(answer) == len(rows)
    return answer


def of_file(found, source, upload_id):
    return {key[2:]: value for key, value in found.items() if key[:2] == (source, upload_id)}


def test_a_csv_file(found):
    customers = {"ann": (3, 1, 1, 1, 1, 1, 111), "bob": (1, 2, 8, 4, 4, 4, 444)}
    names = ("recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score")
    expected = {("total", "all", "rows"): 5, ("total", "all", "revenue"): 10, ("total", "all", "profit"): 2,
                ("product", "b", "revenue"): 7, ("product", "b", "profit"): 1.4, ("product", "b", "cum_share"): 0.7,
                ("product", "a", "revenue"): 3, ("product", "a", "profit"): 0.6, ("product", "a", "cum_share"): 1,
                ("region", "East", "revenue"): 1, ("region", "West", "revenue"): 7,
                ("daily", "2024-01-01", "revenue"): 1, ("daily", "2024-01-02", "revenue"): 0, ("daily", "2024-01-03", "revenue"): 2}
    expected |= {("customer", who, name): value for who, values in customers.items() for name, value in zip(names, values)}
    assert of_file(found, "csv", 1) == pytest.approx(expected)
    assert of_file(found, "csv", 2) == of_file(found, "csv", 1)


def test_files_without_records_dates_or_revenue(found):
    assert of_file(found, "csv", 3) == {("total", "all", m): 0 for m in ("rows", "revenue", "profit")}
    assert of_file(found, "csv", 4) == {("total", "all", "rows"): 1, ("total", "all", "revenue"): 0, ("total", "all", "profit"): 0,
                                        ("product", "a", "revenue"): 0, ("product", "a", "profit"): 0}


def test_a_pdf_file(found):
    report = of_file(found, "pdf", 1)
    assert report["total", "all", "revenue"] == 2411 and report["total", "all", "profit"] == 2000 + 10
    assert report["product", "pen", "cum_share"] == 1 and report["product", "ink", "revenue"] == 0
    days = [item for section, item, _ in report if section == "daily"]
    assert (min(days), max(days), len(days)) == ("2024-01-01", "2024-03-01", 61)
    assert of_file(found, "pdf", 2) == {}


def test_forecasts_of_every_file_are_written(spark, found):
    folder = max(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/ledgerlens/upload_full_report/*/forecasts"))
    rows = spark.read.parquet(folder).where("status = 'ok' AND is_future OR status = 'too_short'").collect()
    status = {(r.source, r.upload_id, r.grain): r.status for r in rows}
    assert {key[:2] for key in status} == {("csv", 1), ("csv", 2), ("pdf", 1)}
    assert status["pdf", 1, "month"] == "ok" and status["csv", 1, "month"] == "too_short"
