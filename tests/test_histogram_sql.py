"""Equal-width bins and the read-only SQL box."""

import pytest
from pyspark.errors import AnalysisException, ParseException

from ledgerlens.operators import histogram, sql


def test_maximum_goes_to_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 10]], "x double")
    bins = histogram.equal_width_histogram(df, "x", 5).orderBy("bin").collect()
    assert [b["count"] for b in bins] == [2, 2, 0, 0, 1]
    assert bins[0].lower == 0 and bins[-1].upper == 10


def test_constant_column_is_bin_one(spark):
    df = spark.createDataFrame([(4.0,), (4.0,)], "x double")
    bins = histogram.equal_width_histogram(df, "x", 3).orderBy("bin").collect()
    assert [b["count"] for b in bins] == [2, 0, 0]


def test_sql_runs_query_and_strips_semicolon(spark):
    data = spark.createDataFrame([(1, "a"), (2, "b")], "id int, k string")
    out = sql.run_sql(spark, data, "SELECT k FROM data WHERE id > 1;")
    assert [r.k for r in out.collect()] == ["b"]
    assert sql.result_summary(out).first().row_count == 1


@pytest.mark.parametrize("text", ["DROP TABLE data", "SET x = 1", "INSERT INTO data VALUES (3, 'c')"])
def test_sql_rejects_statements(spark, text):
    data = spark.createDataFrame([(1, "a")], "id int, k string")
    with pytest.raises((AnalysisException, ParseException)):
        sql.run_sql(spark, data, text)


def test_describe(spark):
    df = spark.createDataFrame([(1, "a", 1.0)], "id int, k string, v double")
    rows = sql.describe(df).collect()
    assert [(r.cid, r.name, r.type, r.notnull, r.pk) for r in rows] == [
        (0, "id", "int", False, 0), (1, "k", "string", False, 0), (2, "v", "double", False, 0)]


@pytest.mark.parametrize("text", [
    "WITH t AS (SELECT k, id FROM data) SELECT k FROM t WHERE id = 2",
    "SELECT k FROM data WHERE id = 2 UNION ALL SELECT 'b' AS k",
    "SELECT k FROM (SELECT k, row_number() OVER (ORDER BY id DESC) AS rn FROM data) WHERE rn = 1;",
])
def test_sql_accepts_ctes_unions_and_windows(spark, text):
    data = spark.createDataFrame([(1, "a"), (2, "b")], "id int, k string")
    assert {r.k for r in sql.run_sql(spark, data, text).collect()} == {"b"}
