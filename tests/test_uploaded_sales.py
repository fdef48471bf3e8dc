"""Sales read from PDF tables and from all uploads together, on rows made up for the test."""

import datetime as dt

import pytest

from ledgerlens.plans import uploads

PDF = "upload_id long, path string, page int, tables array<array<array<string>>>"
PAGES = [
    # The first table has no data row; the second one's grouped and broken numbers, a short row and an extra cell.
    (1, "a.pdf", 2, [[["Date", "Total"]], [["Month", "Revenue", None], ["2024-01", "1,200.50"], ["2024-03", "12,5", "x", "9"], ["2024-03", "7", ""],
                                           ["2024-03", "7", ""], ["junk", "100"], ["2024-04"]]]),
    (1, "a.pdf", 3, [[["Month", "Revenue"], ["2020-01", "1"]]]),
    # 'Units' holds "ts" but no dates; revenue is price x quantity.
    (2, "b.pdf", 1, [[["Units", "Unit Price", "Order Date", "Item", "City"], ["3", "1,000", "13/01/2024", "pen", "Ulm"],
                      ["2", "x", "14/02/2024", "ink", None], ["2", "5", None, "ink", "Bonn"]]]),
    (3, "c.pdf", 1, [[["Customer", None, "Total"], ["k", None, "5"]]]),
    (4, "d.pdf", 1, [[["Date", "Total"]], []]), (5, "e.pdf", 1, None),
]


def first(month, year=2024):
    return dt.date(year, month, 1)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(PAGES, PDF).write.parquet(f"{tmp_path}/pdf_pages.parquet")
    text = "Order Date,Item,Amount,City\n2024-05-02,pen,5,Ulm\n2024-05-03,pen,oops,Ulm\n,ink,3,\n"
    product = "date,price,qty\n2024-06-01,2,3\n2024-06-01,2,3\n"
    files = [(10, "u", "a.csv", 3, text), (11, "u", "b.CSV", 2, text), (12, "v", "a.csv", 4, text), (13, "u", "c.csv", 5, product), (14, "u", "x.pdf", 1, text)]
    spark.createDataFrame([(i, u, n, dt.datetime(2024, 1, d), len(t), t.encode()) for i, u, n, d, t in files],
                          "upload_id long, user_ref string, file_name string, received_at timestamp_ntz, length long, content binary") \
        .write.parquet(f"{tmp_path}/upload_files.parquet")
    day = dt.datetime(2023, 1, 31, 23, 30)
    lines = [("o1", 1, day, "SKU-1", "East", 2.5, 7), ("o1", 1, day, "SKU-1", "East", 2.5, 7), ("o1", 2, day, "SKU-1", "East", 2.5, 7),
             ("o2", 1, None, "SKU-1", "East", 1.0, 7), ("o3", 1, day, None, None, float("nan"), 7), ("o4", 1, None, None, None, None, 7)]
    spark.createDataFrame(lines, "order_ref string, line_no int, order_ts timestamp_ntz, sku string, region string, sales double, upload_id long") \
        .write.parquet(f"{tmp_path}/order_lines.parquet")
    # The repeated row makes day-first dates the most frequent layout.
    rows = [(8, 1, "1/2/2024", "ink", "West", "4"), (8, 2, "13/2/2024", "ink", "West", "$4"), (8, 3, "14/2/2024", " Ink", "West", "6"),
            (8, 3, "14/2/2024", " Ink", "West", "6")]
    spark.createDataFrame([(u, n, "o", d, "c", p, r, "1", a, "0", None, None) for u, n, d, p, r, a in rows],
                          "upload_id long, row_no int, order_id string, order_date string, customer_id string, product string, region string, "
                          "qty string, amount string, profit string, discounts string, remarks string").write.parquet(f"{tmp_path}/upload_rows.parquet")
    return str(tmp_path)


def written(spark, monkeypatch, folder):
    """Name the job's run folders, so that the tables it writes beside its result can be read."""
    monkeypatch.setattr(uploads, "run_folder", lambda _, name: f"{folder}/written/{name}")
    return lambda name: spark.read.parquet(f"{folder}/written/{name}")


def test_pdf_monthly_revenue(spark, folder, monkeypatch):
    table = written(spark, monkeypatch, folder)
    rows = uploads.pdf_table_monthly_revenue(spark, folder).collect()
    assert sorted(map(tuple, rows)) == [(1, first(1), 1200.5), (1, first(2), 0.0), (1, first(3), 14.0), (1, first(4), 0.0),
                                        (2, first(1), 3000.0), (2, first(2), 0.0)]
    assert {r.upload_id for r in table("pdf_without_tables").collect()} == {4, 5}
    assert {r.upload_id for r in table("pdf_without_dates").collect()} == {3}


def test_all_uploads_in_one_table(spark, folder, monkeypatch):
    table = written(spark, monkeypatch, folder)
    got = sorted(map(tuple, uploads.curated_sales_load(spark, folder).collect()), key=repr)
    day = dt.date(2023, 1, 31)
    assert got == sorted([
        ("typed", 7, day, "SKU-1", "East", 2.5), ("typed", 7, day, "SKU-1", "East", 2.5),
        ("text", 8, dt.date(2024, 2, 1), "ink", "West", 4.0), ("text", 8, dt.date(2024, 2, 14), " Ink", "West", 6.0),
        ("csv", 11, dt.date(2024, 5, 2), "pen", "Ulm", 5.0), ("csv", 12, dt.date(2024, 5, 2), "pen", "Ulm", 5.0),
        ("csv", 13, dt.date(2024, 6, 1), None, None, 6.0), ("csv", 13, dt.date(2024, 6, 1), None, None, 6.0),
        ("pdf", 1, first(1), None, None, 1200.5), ("pdf", 1, first(3), None, None, 7.0), ("pdf", 1, first(3), None, None, 7.0),
        ("pdf", 2, dt.date(2024, 1, 13), "pen", "Ulm", 3000.0)], key=repr)
    stored = table("curated_sales")
    aside = {(r.source, r.status): r["count"] for r in stored.where("status != 'clean'").groupBy("source", "status").count().collect()}
    assert aside == {("typed", "no date"): 2, ("typed", "no revenue"): 1, ("text", "no revenue"): 1, ("csv", "no date"): 2, ("csv", "no revenue"): 2,
                     ("pdf", "no date"): 3, ("pdf", "no revenue"): 3}
    assert {r.month for r in stored.where("status = 'clean'").select("month").distinct().collect()} == {"2023-01", "2024-01", "2024-02", "2024-03", "2024-05", "2024-06"}
