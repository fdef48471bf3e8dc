"""Ad hoc SQL over the dashboard slice.

The slice is exposed as the temporary view ``data`` -- no copy is made -- and
the user's text runs as Spark SQL.  Only queries are accepted: a trailing
semicolon is stripped and the text is analysed as ``SELECT * FROM (<sql>)``,
which rejects statements such as DROP, SET or INSERT.  That prevents
accidents; it is not a sandbox.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_QUERY = "SELECT * FROM data LIMIT 100;"
VIEW = "data"


def query_only(sql: str) -> str:
    """Wrap user SQL so that only a query can run, as a subquery.

    Final semicolons go, with the comments after them.  The closing bracket stands on a line
    of its own, where a comment at the end of the query cannot hide it.
    """
    text = re.sub(r"(;\s*(--[^\n]*(\n|$)\s*|/\*.*?\*/\s*)*)+$", "", sql.strip(), flags=re.S)
    return f"SELECT * FROM (\n{text}\n)"


def run_sql(spark: SparkSession, data: DataFrame, sql: str = DEFAULT_QUERY) -> DataFrame:
    """The result of ``sql`` with ``data`` as the view ``data``."""
    data.createOrReplaceTempView(VIEW)
    return spark.sql(query_only(sql))


def describe(df: DataFrame) -> DataFrame:
    """Columns of ``df`` as a table: cid (0-based), name, SQL type, notnull
    (false: nothing is declared), dflt_value (NULL) and pk (0)."""
    rows = [(i, f.name, f.dataType.simpleString(), False, None, 0) for i, f in enumerate(df.schema.fields)]
    schema = "cid int, name string, type string, notnull boolean, dflt_value string, pk int"
    return df.sparkSession.createDataFrame(rows, schema)


def result_summary(result: DataFrame) -> DataFrame:
    """One row: how many rows the result has."""
    return result.agg(F.count(F.lit(1)).alias("row_count"))
