"""Typing of text cells: numbers behind a pattern, dates that must be real."""

import datetime as dt

import pytest
from ledgerlens.functions import cells

NUMBERS = [("12", 12.0), (" -3.5 ", -3.5), (".5", 0.5), ("5.", 5.0), ("1e3", 1000.0), ("+2.5E-2", 0.025),
           ("12d", None), ("1f", None), ("$5", None), ("1,200", None), ("NaN", None), ("inf", None),
           ("12.00 EUR", None), ("-", None), ("", None), (None, None)]


@pytest.mark.parametrize("text,value", NUMBERS)
def test_numbers(spark, text, value):
    row = spark.createDataFrame([(text,)], "c string").select(
        cells.to_number("c").alias("v"), cells.is_number("c").alias("ok")).first()
    assert row.v == value
    assert row.ok == (value is not None)


DATES = [("2023-01-15", True), ("2023-02-30", False), ("2023-1-5", False), ("1/5/2024", True),
         ("13/5/2024", False), ("15.01.2023", True), ("Jan 5, 2024", True), ("JAN 5, 2024", True),
         ("2023-01-15 13:45:00", True), ("2023-01-15 25:00:00", False), ("1234", False),
         ("not a date", False), ("  2023-01-15 ", True), (None, False)]


@pytest.mark.parametrize("text,is_date", DATES)
def test_detection_dates(spark, text, is_date):
    row = spark.createDataFrame([(text,)], "c string").select(cells.is_date("c").alias("d")).first()
    assert row.d == is_date


def test_null_tokens(spark):
    df = spark.createDataFrame([(v,) for v in ["NA", "N/A", "NULL", "None", "NaN", "nan", "n/a", "", "na", "x"]],
                               "c string")
    assert [r.v for r in df.select(cells.null_token("c").alias("v")).collect()] == [None] * 8 + ["na", "x"]


def test_parse_keeps_time_of_day(spark):
    row = spark.createDataFrame([("2023-01-15 13:45:07",)], "c string").select(
        cells.parse_with_format("c", "yyyy-MM-dd HH:mm:ss").alias("t")).first()
    assert row.t == dt.datetime(2023, 1, 15, 13, 45, 7)
