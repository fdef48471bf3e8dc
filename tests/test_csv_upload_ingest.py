"""Cells of every landed CSV upload against a plain-Python parse of the same bytes."""

import csv
import io
import os

import pyarrow.parquet as pq

from ledgerlens.plans import uploads

NULLS = {"", "NA", "N/A", "NULL", "None", "NaN", "nan", "n/a"}


def expected_cells(rows):
    out = {}
    for row in rows:
        if not row["file_name"].lower().endswith(".csv"):
            continue
        text = row["content"].decode("utf-8")
        text = text[1:] if text.startswith("﻿") else text
        records = [r if r else [""] for r in csv.reader(io.StringIO(text, newline=""))]
        if not records:
            continue
        header = records[0]
        for i, record in enumerate(records[1:], start=1):
            for j, name in enumerate(header, start=1):
                value = record[j - 1] if j <= len(record) else None
                out[(row["upload_id"], i, j)] = (name, None if value is None or value in NULLS else value)
    return out


def test_cells_match_plain_python(spark):
    for folder in ("sf0.001", "odd"):
        base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
        rows = pq.read_table(os.path.join(base, "upload_files.parquet")).to_pylist()
        got = {(r.upload_id, r.record_no, r.col_no): (r.column_name, r.value)
               for r in uploads.csv_upload_ingest(spark, base).collect()}
        assert got == expected_cells(rows)
