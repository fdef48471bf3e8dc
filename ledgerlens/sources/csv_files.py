"""CSV files on a file system: reading uploads and exporting results.

White space around fields is kept on both sides (Spark's writer trims it by
default, which would change values such as ``"EAST "``).  Options follow the
files sales teams upload: a header row, UTF-8,
RFC 4180 quoting where a doubled quote inside a quoted field is one quote
(``escape='"'``; Spark's default escape character would split such fields),
and the usual missing-value tokens turned into NULL.  ``multiLine`` is needed
for quoted line breaks; it makes each file one task, so it is on for reading
exports back and an option for uploads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from ledgerlens.functions.cells import NULL_TOKENS, to_number

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Records per written file: one task reads a whole file where fields may hold line breaks.
FILE_RECORDS = 100_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Header row, no index, fields with commas, quotes or line breaks quoted
    with doubled inner quotes; timestamps to the microsecond; large results in several files."""
    (df.write.mode(mode).option("maxRecordsPerFile", FILE_RECORDS)
     .option("header", True).option("escape", '"').option("quote", '"')
     .option("timestampNTZFormat", TIMESTAMP_FORMAT).option("timestampFormat", TIMESTAMP_FORMAT)
     .option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             multi_line: bool = True, null_tokens: bool = False, naive_timestamps: bool = True,
             **options) -> DataFrame:
    """Read CSV files with a header.  With no schema, types are inferred.

    ``null_tokens`` turns NA, N/A, NULL, None, NaN, nan and n/a cells into NULL before types are
    inferred, so they do not make a column of numbers text.  ``naive_timestamps``
    returns inferred timestamps as zone-free ``timestamp_ntz`` (the wall-clock time written in the file).
    With a schema, quoted empty text stays empty text and only an empty field is NULL.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("quote", '"')
              .option("multiLine", multi_line).option("encoding", "UTF-8")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("timestampNTZFormat", TIMESTAMP_FORMAT).option("timestampFormat", TIMESTAMP_FORMAT))
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is not None:
        # By default the reader takes both for NULL; a control character stands for NULL instead.
        return reader.schema(schema).option("nullValue", "\x01").csv(path)
    if null_tokens:
        text = reader.option("inferSchema", False).csv(path)
        cleaned = text.select(*[F.when(~F.col(f"`{c}`").isin(NULL_TOKENS), F.col(f"`{c}`")).alias(c) for c in text.columns])
        return _with_inferred_types(cleaned, "timestamp_ntz" if naive_timestamps else "timestamp")
    df = reader.option("inferSchema", True).csv(path)
    if naive_timestamps:
        df = df.select(*[F.col(f.name).cast("timestamp_ntz").alias(f.name)
                         if isinstance(f.dataType, TimestampType) else F.col(f.name) for f in df.schema.fields])
    return df


# Rows that rule out types before all rows are tested for the others.
FIRST_ROWS = 1000


def _with_inferred_types(text: DataFrame, timestamp: str) -> DataFrame:
    """Cast each text column to the first type that all its cells have.

    The first rows leave few types to test, and none for most text; one aggregation over all rows tests those.
    """
    whole = r"^[+-]?[0-9]+$"

    def typed(column: str) -> dict[str, Column]:
        cell = F.col(f"`{column}`")
        return {"int": F.when(cell.rlike(whole), cell.try_cast("int")), "bigint": F.when(cell.rlike(whole), cell.try_cast("bigint")),
                "double": to_number(cell), timestamp: F.when(cell.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), cell.try_cast(timestamp)),
                "boolean": F.when(F.lower(cell).isin("true", "false"), cell.try_cast("boolean"))}

    def fitting(rows: DataFrame, types: dict[str, list[str]]) -> dict[str, tuple[bool, list[str]]]:
        """Per column whether any cell is filled, and which of its ``types`` all filled cells have."""
        tested = [c for c in types if types[c]]
        if not tested:
            return {}
        counts = rows.agg(*[F.struct(F.count(f"`{c}`").alias("filled"), *[F.count(typed(c)[t]).alias(t) for t in types[c]]).alias(f"c{i}")
                            for i, c in enumerate(tested)]).first()
        return {c: (n["filled"] > 0, [t for t in types[c] if n[t] == n["filled"]]) for c, n in zip(tested, counts)}

    possible = fitting(text.limit(FIRST_ROWS), {c: list(typed(c)) for c in text.columns})
    found = fitting(text, {c: types for c, (_, types) in possible.items()})
    return text.select(*[(typed(c)[found[c][1][0]] if c in found and found[c][0] and found[c][1] else F.col(f"`{c}`")).alias(c)
                         for c in text.columns])
