"""Monthly revenue of landed CSV uploads against a plain-Python computation."""

import csv
import datetime as dt
import io
import math
import os
import re

import pyarrow.parquet as pq

from ledgerlens.plans import uploads

DATE_TOKENS = ["date", "ts"]
REVENUE_TOKENS = ["revenue", "sales", "amount", "total", "gross"]
LAYOUTS = [(r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
           (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"), (r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y"),
           (r"\d{2}\.\d{2}\.\d{4}", "%d.%m.%Y"), (r"[A-Za-z]{3} \d{1,2}, \d{4}", "%b %d, %Y")]
NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
NULLS = {"", "NA", "N/A", "NULL", "None", "NaN", "nan", "n/a"}


def parse(text, i):
    if text is None:
        return None
    t = text.strip()
    regex, fmt = LAYOUTS[i]
    if not re.fullmatch(regex, t):
        return None
    try:
        return dt.datetime.strptime(t, fmt)
    except ValueError:
        return None


def expected_for(content: bytes):
    text = content.decode("utf-8")
    text = text[1:] if text.startswith("﻿") else text
    records = [r if r else [""] for r in csv.reader(io.StringIO(text, newline=""))]
    if len(records) < 2:
        return {}
    header, rows = records[0], records[1:]
    cells = [[(r[j] if j < len(r) else None) for j in range(len(header))] for r in rows]
    cells = [[None if (v is None or v in NULLS) else v for v in r] for r in cells]

    def column(tokens, fits=lambda j: True):
        return next((j for j, h in enumerate(header) if any(t in h.lower() for t in tokens) and fits(j)), None)

    def holds_dates(j):
        filled = sum(r[j] is not None for r in cells)
        parsed = max(sum(parse(r[j], i) is not None for r in cells) for i in range(len(LAYOUTS)))
        return 0 < parsed and (parsed == filled or parsed >= 0.6 * len(cells))

    date_col, rev_col = column(DATE_TOKENS, holds_dates), column(REVENUE_TOKENS)
    factors = [rev_col] if rev_col is not None else [column(["price"]), column(["qty", "quantity", "units"])]
    if date_col is None:
        return {}
    counts = [sum(parse(r[date_col], i) is not None for r in cells) for i in range(len(LAYOUTS))]
    fmt = counts.index(max(counts))
    sums = {}
    for r in cells:
        ts = parse(r[date_col], fmt)
        if ts is None:
            continue
        month = dt.date(ts.year, ts.month, 1)
        found = [r[j].strip() if j is not None and r[j] is not None else "" for j in factors]
        value = math.prod(float(a) for a in found) if all(map(NUMBER.fullmatch, found)) else 0.0
        sums[month] = sums.get(month, 0.0) + value
    lo, hi = min(sums), max(sums)
    out, m = {}, lo
    while m <= hi:
        out[m] = sums.get(m, 0.0)
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return out


def test_matches_plain_python(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    expected = {}
    for row in pq.read_table(os.path.join(base, "upload_files.parquet")).to_pylist():
        if row["file_name"].lower().endswith(".csv"):
            for month, y in expected_for(row["content"]).items():
                expected[(row["upload_id"], month)] = y
    got = {(r.upload_id, r.ds): r.y for r in uploads.csv_upload_monthly_revenue(spark, base).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-6 * max(1.0, abs(v))
