"""Equal-width histograms of a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import run_folder


def equal_width_histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Exactly ``bins`` bins of width (hi - lo) / bins over the non-null values.

    Bin b covers [lo + (b-1) w, lo + b w); the maximum goes in the last bin and
    a constant column puts every value in bin 1.  Empty bins are rows with
    count 0.  The values are stored, so that ``df`` is computed once for their bounds, fetched as
    two numbers and used as literals, and for the grouped count.
    """
    path = run_folder(df.sparkSession, "histogram_values")
    df.select(value).where(F.col(value).isNotNull() & ~F.isnan(F.col(value))).write.parquet(path)
    values = df.sparkSession.read.parquet(path)
    bounds = values.agg(F.min(value).cast("double").alias("lo"), F.max(value).cast("double").alias("hi")).first()
    lo = F.lit(bounds["lo"]).cast("double")
    hi = F.lit(bounds["hi"]).cast("double")
    width = (hi - lo) / F.lit(float(bins))
    b = (F.when(hi == lo, F.lit(1))
         .otherwise(F.least(F.lit(bins), (F.floor((F.col(value) - lo) / width) + 1).cast("int"))))
    counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    frame = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (frame.join(counts, "bin", "left")
            .select("bin",
                    (lo + (F.col("bin") - 1) * width).alias("lower"),
                    (lo + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))
