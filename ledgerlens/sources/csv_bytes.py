"""CSV files held as bytes in a table (``upload_files.content``).

Spark's CSV reader reads paths, and each landed file carries its own header,
so the files are parsed where they lie: ``mapInPandas`` hands each task a
batch of files and Python's C-implemented ``csv`` module splits each one into
records.  Everything else -- choosing CSV files by name, null tokens, header
naming, the cell table -- stays in Spark.

Rules: UTF-8 with an optional byte-order mark; records end at LF or CRLF
outside quotes and a final line end adds no record; fields are
comma-separated, a quoted field may hold commas and line breaks, and a doubled
quote inside means one quote.  The first record is the header.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.cells import null_token

# Tasks receive this module's functions by value, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS_AT_ONCE = 100_000
CELL_SCHEMA = "upload_id long, record_no int, col_no int, column_name string, value string"


def iter_records(content: bytes) -> Iterator[list[str]]:
    """The records of one file's bytes, each a list of fields."""
    text = content.decode("utf-8", errors="replace").removeprefix("\ufeff")
    csv.field_size_limit(2 ** 31 - 1)  # the parser's own limit is 128 KiB a cell
    # The parser also ends records at a lone CR, so those are something else while it runs.
    stand_in = next(c for c in map(chr, range(0xE000, 0xF8FF)) if c not in text)
    lines = io.StringIO(re.sub(r"\r(?!\n)", stand_in, text), newline="")
    for record in csv.reader(lines):
        yield [field.replace(stand_in, "\r") for field in record] or [""]


def parse_records(content: bytes) -> list[list[str]]:
    """Split one file's bytes into records of fields."""
    return list(iter_records(content))


def _cells_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cells in tables of about CELLS_AT_ONCE rows, however large a file is."""
    names = ["upload_id", "record_no", "col_no", "column_name", "value"]
    cells = []
    for batch in batches:
        for upload_id, content in zip(batch["upload_id"], batch["content"]):
            records = iter_records(bytes(content))
            header = next(records, [])
            for record_no, record in enumerate(records, start=1):
                for col_no, name in enumerate(header, start=1):
                    cells.append((upload_id, record_no, col_no, name, record[col_no - 1] if col_no <= len(record) else None))
                if len(cells) >= CELLS_AT_ONCE:
                    yield pd.DataFrame(cells, columns=names)
                    cells = []
    if cells:
        yield pd.DataFrame(cells, columns=names)


def is_csv_name(file_name: str = "file_name"):
    """File names ending in ``.csv`` in any case."""
    return F.lower(F.col(file_name)).endswith(".csv")


def csv_cells(files: DataFrame) -> DataFrame:
    """One row per (upload_id, record_no, col_no) of every CSV file's data records.

    ``value`` is the cell text unchanged, or NULL when it is empty, missing in a
    short record, or a missing-value token.  Header-only files give no rows.
    """
    chosen = files.where(is_csv_name()).select("upload_id", "content")
    raw = chosen.mapInPandas(_cells_of, CELL_SCHEMA)
    return raw.withColumn("value", null_token("value"))


def _headers_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for upload_id, content in zip(batch["upload_id"], batch["content"]):
            header = next(iter_records(bytes(content)), [])
            rows += [(upload_id, i, name) for i, name in enumerate(header, start=1)] or [(upload_id, None, None)]
        found = pd.DataFrame(rows, columns=["upload_id", "col_no", "column_name"])
        yield found.astype({"col_no": "Int32"})


def csv_headers(files: DataFrame) -> DataFrame:
    """One row per column of every CSV file; an empty file has one row with NULLs."""
    return files.where(is_csv_name()).select("upload_id", "content").mapInPandas(
        _headers_of, "upload_id long, col_no int, column_name string")


def files_without_records(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """CSV files that produced no data record (empty or header-only)."""
    chosen = files.where(is_csv_name()).select("upload_id", "file_name")
    return chosen.join(parsed.select("upload_id").distinct(), "upload_id", "left_anti")
