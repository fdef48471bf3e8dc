"""CSV bytes parsing and CSV file round trips.

The file contents are made up for the test: quoted commas and line breaks,
doubled quotes, a byte-order mark, CRLF line ends and missing-value tokens.
"""

import os
import tempfile

from ledgerlens.sources import csv_bytes, csv_files


def test_parse_records_quotes_and_line_ends():
    content = '﻿id,note,v\r\n1,"a, b",2\r\n2,"line\nbreak ""q""",NA\r\n3,,x'.encode("utf-8")
    records = csv_bytes.parse_records(content)
    assert records == [["id", "note", "v"], ["1", "a, b", "2"], ["2", 'line\nbreak "q"', "NA"], ["3", "", "x"]]


def test_final_line_end_adds_no_record():
    assert csv_bytes.parse_records(b"a,b\n1,2\n") == [["a", "b"], ["1", "2"]]
    assert csv_bytes.parse_records(b"a,b\n") == [["a", "b"]]
    assert csv_bytes.parse_records(b"") == []


def test_csv_cells_table(spark):
    files = spark.createDataFrame([
        (1, "sales.CSV", "h1,h2\nx,NA\n\"y,z\"\n".encode()),
        (2, "header only.csv", b"h1,h2\n"),
        (3, "report.pdf", b"%PDF-1.4"),
    ], "upload_id long, file_name string, content binary")
    cells = {(r.upload_id, r.record_no, r.col_no): (r.column_name, r.value)
             for r in csv_bytes.csv_cells(files).collect()}
    assert cells == {(1, 1, 1): ("h1", "x"), (1, 1, 2): ("h2", None),
                     (1, 2, 1): ("h1", "y,z"), (1, 2, 2): ("h2", None)}
    parsed = csv_bytes.csv_cells(files)
    assert [r.upload_id for r in csv_bytes.files_without_records(files, parsed).collect()] == [2]


def test_csv_file_round_trip(spark):
    rows = [(1, 'he said "hi", then left', 1.5), (2, "two\nlines ünïcode", None), (3, "  padded  ", float("nan")),
            (4, None, -0.25)]
    df = spark.createDataFrame(rows, "id int, note string, v double")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-rt-"), "out")
    csv_files.write_csv(df, path)
    back = csv_files.read_csv(spark, path, schema=df.schema).orderBy("id").collect()
    assert [(r.id, r.note) for r in back] == [(r[0], r[1]) for r in rows]
    assert back[0].v == 1.5 and back[1].v is None and back[2].v != back[2].v and back[3].v == -0.25


def test_first_usable_table_of_each_pdf(spark):
    from ledgerlens.sources import pdf_tables

    # Made-up pages: no table, an empty table, then a header with as many rows as the file's number.
    pages = spark.createDataFrame(
        [(n, "a.pdf", page, tables) for n in (2, 0) for page, tables in
         ((1, []), (2, [[], [["h1", "h2"], *([str(i), None] for i in range(n))]]))],
        "upload_id long, path string, page int, tables array<array<array<string>>>")
    usable = pdf_tables.usable_tables(pages)
    rows = pdf_tables.table_rows(pdf_tables.first_tables(usable)).collect()
    assert sorted((r.upload_id, r.page, r.table_no, r.row_no, r.cells) for r in rows) == [
        (2, 2, 2, 1, ["0", None]), (2, 2, 2, 2, ["1", None])]
    assert [r.upload_id for r in pdf_tables.files_without_tables(pages, usable).collect()] == [0]


def test_large_results_are_written_as_several_files(spark, tmp_path):
    path = str(tmp_path / "out")
    df = spark.range(0, 2 * csv_files.FILE_RECORDS + 1, 1, 1)
    csv_files.write_csv(df, path)
    back = csv_files.read_csv(spark, path, schema="id bigint")
    per_file = [r["count"] for r in back.groupBy("_metadata.file_path").count().collect()]
    assert sorted(per_file) == [1, csv_files.FILE_RECORDS, csv_files.FILE_RECORDS]
    assert back.distinct().count() == df.count()
