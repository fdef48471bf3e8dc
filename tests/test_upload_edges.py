"""Edge cases of uploads, exports, the archive and the SQL box.

All file contents and rows are made up for the tests.
"""

import datetime as dt
import os

from ledgerlens.operators import slicing, sql
from ledgerlens.plans import explore, uploads
from ledgerlens.sources import csv_bytes, csv_files, landing


def test_lone_cr_stays_in_its_cell_and_long_cells_parse():
    long = "x" * 200_000
    assert csv_bytes.parse_records(b"a,b\r\n1,x\ry\r\n\"p\rq\",2\n") == [["a", "b"], ["1", "x\ry"], ["p\rq", "2"]]
    assert csv_bytes.parse_records(f"a\n{long}\n".encode()) == [["a"], [long]]


def test_large_files_come_in_several_tables(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(csv_bytes, "CELLS_AT_ONCE", 10)
    content = b"a,b\n" + b"1,2\n" * 20
    parts = list(csv_bytes._cells_of(iter([pd.DataFrame({"upload_id": [7], "content": [content]})])))
    assert [len(p) for p in parts] == [10, 10, 10, 10] and parts[-1]["record_no"].iloc[-1] == 20


def test_many_members_on_a_table_with_a_column_named_member(spark):
    df = spark.createDataFrame([("7", "a"), ("9000", "b"), (None, "c")], "sku string, member string")
    assert [r.member for r in slicing.filter_members(df, "sku", [str(i) for i in range(5000)]).collect()] == ["a"]


def test_empty_text_and_null_survive_an_export(spark, tmp_path):
    df = spark.createDataFrame([(1, ""), (2, None), (3, "x")], "id int, note string")
    csv_files.write_csv(df, str(tmp_path / "out"))
    assert sorted(map(tuple, csv_files.read_csv(spark, str(tmp_path / "out"), schema=df.schema).collect())) == [(1, ""), (2, None), (3, "x")]


def test_missing_value_tokens_do_not_make_numbers_text(spark, tmp_path):
    (tmp_path / "in.csv").write_text("v,n,t,s,e\n10.5,1,2024-01-02 03:04:05,x,\nNA,N/A,NULL,NA,NA\n7,3000000000,2024-01-03,12d,\n")
    df = csv_files.read_csv(spark, str(tmp_path), null_tokens=True)
    assert dict(df.dtypes) == {"v": "double", "n": "bigint", "t": "timestamp_ntz", "s": "string", "e": "string"}
    assert [r.v for r in df.collect()] == [10.5, None, 7.0]


def test_an_older_copy_in_a_later_run_is_not_archived_again(spark, tmp_path):
    schema = "upload_id long, user_ref string, file_name string, received_at timestamp_ntz, content binary"
    first = spark.createDataFrame([(1, "u", "a.csv", dt.datetime(2024, 5, 2), b"same")], schema)
    older = spark.createDataFrame([(2, "u", "b.csv", dt.datetime(2024, 5, 1), b"same")], schema)
    root = str(tmp_path / "archive")
    key = landing.land_files(first, root).first().archive_key
    again = landing.land_files(older, root).first()
    assert (again.is_new, again.archive_key) == (False, key)
    assert spark.read.parquet(f"{root}/archive").count() == 1


def test_queries_with_comments_and_semicolons(spark):
    data = spark.range(3).toDF("id")
    for text in ("SELECT id FROM data -- all", "SELECT id FROM data; -- done\n", "SELECT id FROM data ; /* a */ ;;", "SELECT id FROM data WHERE ';' <> '--'"):
        assert sql.run_sql(spark, data, text).count() == 3


def order_lines(spark, folder, rows):
    schema = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "order_lines.parquet")).schema
    filled = [{**dict.fromkeys(schema.names), **r} for r in rows]
    spark.createDataFrame([tuple(r[n] for n in schema.names) for r in filled], schema).write.parquet(f"{folder}/order_lines.parquet")


def test_sql_box_keeps_the_order_and_sees_old_rows(spark, tmp_path):
    rows = [{"order_ref": str(i), "line_no": 1, "upload_id": 1, "order_ts": dt.datetime(1899, 12, 30 if i else 31),
             "loaded_at": dt.datetime(2024, 1, 1), "sales": float(i * 7 % 50)} for i in range(50)]
    order_lines(spark, str(tmp_path), rows)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = explore.sql_explorer(spark, str(tmp_path), "SELECT sales FROM data ORDER BY sales DESC")
        assert [r.sales for r in found.collect()] == [float(v) for v in range(49, -1, -1)]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_sampled_date_columns_of_small_uploads(spark, tmp_path):
    columns = "order_id order_date customer_id product region qty amount profit discounts remarks".split()
    rows = [(u, n, "x", "2024-01-05" if u % 2 or n < 5 else "?", *["x"] * 8) for u in range(300) for n in range(10)]
    spark.createDataFrame(rows, "upload_id long, row_no int, " + ", ".join(f"{c} string" for c in columns)).write.parquet(
        f"{tmp_path}/upload_rows.parquet")
    found = {(r.upload_id, r.column_name) for r in uploads.date_columns_sampled(spark, str(tmp_path)).collect()}
    assert found == {(u, "order_date") for u in range(1, 300, 2)}
