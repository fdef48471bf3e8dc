"""Customer segmentation: recency, frequency, monetary value and RFM scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import ranking
from ledgerlens.session import checkpoint_root


def rfm(df: DataFrame, customer: str, ts: str, revenue: str) -> DataFrame:
    """Per customer: last_date, frequency (row count), monetary (revenue sum),
    recency (whole days from last_date to the latest timestamp overall + 1 day,
    time of day kept) and quartile scores.

    Scores cut interpolated quartiles of the ascending rank (ties by customer):
    r_score = 5 - q(recency), f_score = q(frequency), m_score = q(monetary),
    rfm_score = 100 r + 10 f + m.  Customers without any dated row are left
    out.  No customer is ranked; only the quartiles' ends are found (:func:`ranking.quartiles`).
    """
    checkpoint_root(df.sparkSession)
    # One pass over the rows: every customer group, the null one included, with
    # its latest timestamp, so the snapshot (latest overall + 1 day) comes from
    # this small saved table instead of another scan of the rows.
    groups = (df.groupBy(customer)
              .agg(F.max(ts).alias("last_date"),
                   F.count(F.lit(1)).alias("frequency"),
                   F.sum(revenue).alias("monetary"))
              .checkpoint(eager=True))
    latest = groups.agg(F.max("last_date") + F.expr("INTERVAL 1 DAY")).first()[0]
    # A zone-free literal: the wall-clock text, cast back to timestamp_ntz.
    snapshot = F.lit(latest.isoformat(sep=" ") if latest is not None else None).cast("timestamp_ntz")
    base = (groups.where(F.col(customer).isNotNull() & F.col("last_date").isNotNull())
            .withColumn("recency", F.timestamp_diff("DAY", F.col("last_date"), snapshot).cast("int")))
    n = base.count()
    r, f, m = (ranking.quartiles(base, measure, customer, n) for measure in ("recency", "frequency", "monetary"))
    return (base.select(customer, "last_date", F.col("frequency").cast("bigint"),
                        F.col("monetary").cast("double"), "recency",
                        (F.lit(5) - r).cast("int").alias("r_score"), f.cast("int").alias("f_score"), m.cast("int").alias("m_score"))
            .withColumn("rfm_score", (F.col("r_score") * 100 + F.col("f_score") * 10
                                      + F.col("m_score")).cast("int")))


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Customers and monetary value per RFM score that occurs."""
    return scores.groupBy("rfm_score", "r_score", "f_score", "m_score").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("monetary"))
