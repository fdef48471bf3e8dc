"""Roles and report of CSV uploads, on files made up for the test."""

import datetime as dt

from ledgerlens.plans import uploads

FILES = {
    1: "Order Date,Item,Unit Price,Qty,Unit Cost,City\n13/01/2024,pen,2,3,1,Ulm\n14/01/2024,ink,5,x,2,Bonn\n,pen,1,1,NA,\n",
    2: "Units,Sales Total,Profit,Product,Client\n3,10,4,a,c\n1,20,oops,b,c\n",
    3: "date,amount\n",
    4: "",
    5: "update,ts,revenue\nno,2024-01-01,7\nno,junk,1\nno,2024-01-03,1\n",
}


def landed(spark, folder):
    rows = [(i, "u", f"f{i}.CSV", dt.datetime(2024, 1, 1), len(t), t.encode()) for i, t in FILES.items()]
    rows.append((9, "u", "x.pdf", dt.datetime(2024, 1, 1), 1, b"a"))
    spark.createDataFrame(rows, "upload_id long, user_ref string, file_name string, received_at timestamp_ntz, length long, "
                                "content binary").write.parquet(f"{folder}/upload_files.parquet")
    return str(folder)


def test_roles(spark, tmp_path):
    rows = uploads.csv_upload_roles(spark, landed(spark, tmp_path)).collect()
    assert len(rows) == 8 * len(FILES)
    found = {(r.upload_id, r.role): (r.col_no, r.column_name) for r in rows if r.col_no}
    assert found == {
        (1, "date"): (1, "Order Date"), (1, "product"): (2, "Item"), (1, "price"): (3, "Unit Price"), (1, "quantity"): (4, "Qty"),
        (1, "cost"): (5, "Unit Cost"), (1, "region"): (6, "City"),
        (2, "quantity"): (1, "Units"), (2, "revenue"): (2, "Sales Total"), (2, "product"): (4, "Product"), (2, "customer"): (5, "Client"),
        (3, "revenue"): (2, "amount"), (5, "date"): (2, "ts"), (5, "revenue"): (3, "revenue")}


def test_report(spark, tmp_path):
    rows = uploads.csv_upload_report(spark, landed(spark, tmp_path)).collect()
    found = {(r.upload_id, r.section, r["rank"]): (r.member, r.revenue, round(r.profit, 9)) for r in rows}
    assert len(found) == len(rows)
    assert found == {
        (1, "total", 1): (None, 7.0, 7.0), (1, "product", 1): ("pen", 7.0, 4.0), (1, "product", 2): ("ink", 0.0, 3.0),
        (1, "region", 1): ("Ulm", 6.0, 3.0), (1, "region", 2): ("Bonn", 0.0, 3.0),
        (2, "total", 1): (None, 30.0, 4.0), (2, "product", 1): ("b", 20.0, 0.0), (2, "product", 2): ("a", 10.0, 4.0),
        (3, "total", 1): (None, 0.0, 0.0), (4, "total", 1): (None, 0.0, 0.0), (5, "total", 1): (None, 9.0, 1.8)}


def test_equal_sums_rank_by_name(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(FILES, 6, "sales,item\n0.1,z\n0.2,z\n0.3,a\n")
    rows = uploads.csv_upload_report(spark, landed(spark, tmp_path)).where("upload_id = 6 AND section = 'product'").collect()
    assert {r["rank"]: (r.member, r.revenue) for r in rows} == {1: ("a", 0.3), 2: ("z", 0.3)}


def test_monthly_revenue_follows_the_report(spark, tmp_path):
    rows = uploads.csv_upload_monthly_revenue(spark, landed(spark, tmp_path)).collect()
    assert {(r.upload_id, r.ds, r.y) for r in rows} == {(1, dt.date(2024, 1, 1), 6.0), (5, dt.date(2024, 1, 1), 8.0)}


def test_sparse_dates_keep_the_file(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(FILES, 6, "date,price,qty\n2024-01-05,2,3\n,1,1\n,1,1\n,1,1\n")
    rows = uploads.csv_upload_monthly_revenue(spark, landed(spark, tmp_path)).where("upload_id = 6").collect()
    assert [(r.ds, r.y) for r in rows] == [(dt.date(2024, 1, 1), 6.0)]
