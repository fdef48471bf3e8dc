"""Typing of text cells from uploaded files.

A cell is a *number* when, trimmed, it is an optionally signed decimal with an
optional exponent.  Currency signs, thousands separators, units, suffixes such
as ``12d`` and words such as ``NaN`` or ``inf`` are not numbers, although
Spark's own cast would accept some of them, so the cast sits behind a pattern.

A cell is a *date* when, trimmed, it matches one of the date layouts in full
and names a real day (and, with a time, a real time of day).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.values import as_col

# Optionally signed decimal with optional exponent: 12, -3.5, .5, 5., 1e3, +2.5E-2.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Date layouts, in the order the format choice prefers them on ties.  Each entry
# is (name, Spark datetime pattern of the date part, full-cell regex, has time).
# Regexes pin the layout (Spark's parser alone accepts e.g. one-digit months
# for "MM"); the parser then rejects days that do not exist.
DATE_FORMATS = [
    ("yyyy-MM-dd", "yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", False),
    ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", True),
    ("M/d/yyyy", "M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", False),
    ("d/M/yyyy", "d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", False),
    ("dd.MM.yyyy", "dd.MM.yyyy", r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$", False),
    ("MMM d, yyyy", "MMM d, yyyy", r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$", False),
]

# The layouts column detection recognises: the list above without day-first
# dates, so "1/5/2024" reads month first.
DETECTION_FORMATS = ["yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy", "dd.MM.yyyy", "MMM d, yyyy"]

FORMAT_NAMES = [name for name, _, _, _ in DATE_FORMATS]

# Cell texts that CSV loading reads as missing.
NULL_TOKENS = ["NA", "N/A", "NULL", "None", "NaN", "nan", "n/a"]


def is_number(cell: str | Column) -> Column:
    """True when the trimmed cell is a plain number; False for NULL."""
    return F.coalesce(F.trim(as_col(cell)).rlike(NUMBER_PATTERN), F.lit(False))


def to_number(cell: str | Column) -> Column:
    """The cell's value as double when it is a number, else NULL."""
    trimmed = F.trim(as_col(cell))
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def parse_with_format(cell: str | Column, fmt: str) -> Column:
    """The cell as ``timestamp_ntz`` under one layout, or NULL if it does not fit."""
    spec = {name: (pattern, regex, has_time) for name, pattern, regex, has_time in DATE_FORMATS}
    pattern, regex, has_time = spec[fmt]
    trimmed = F.trim(as_col(cell))
    if has_time:
        day = F.try_to_date(F.substring(trimmed, 1, 10), pattern)
        ts = F.try_make_timestamp_ntz(
            F.year(day), F.month(day), F.dayofmonth(day),
            F.substring(trimmed, 12, 2).try_cast("int"),
            F.substring(trimmed, 15, 2).try_cast("int"),
            F.substring(trimmed, 18, 2).try_cast("decimal(8,6)"),
        )
        # make_timestamp accepts second 60 as the next minute; a real time does not.
        valid_second = F.substring(trimmed, 18, 2).try_cast("int") < 60
        return F.when(trimmed.rlike(regex) & valid_second, ts)
    day = F.try_to_date(trimmed, pattern)
    return F.when(trimmed.rlike(regex), day.cast("timestamp_ntz"))


def is_date(cell: str | Column, formats: list[str] | None = None) -> Column:
    """True when the cell parses under any of the layouts; False for NULL."""
    checks = [parse_with_format(cell, f).isNotNull() for f in (formats or DETECTION_FORMATS)]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def parse_with_chosen_format(cell: str | Column, format_index: Column) -> Column:
    """Parse under the layout whose position in :data:`DATE_FORMATS` is ``format_index``."""
    expr = None
    for i, name in enumerate(FORMAT_NAMES):
        branch = parse_with_format(cell, name)
        expr = F.when(format_index == i, branch) if expr is None else expr.when(format_index == i, branch)
    return expr


def null_token(cell: str | Column) -> Column:
    """The cell text, or NULL when it is empty or a missing-value token."""
    c = as_col(cell)
    return F.when((c == "") | c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)
