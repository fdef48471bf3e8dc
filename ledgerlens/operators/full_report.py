"""The full batch report of many files at once, each on its own.

One pass over the lines of all files adds them up per file and member: in total and by product, region,
day and customer.  Every section comes from those sums.  The products or customers of
one file are ranked in one task, which is bounded because a file is read whole by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.values import exact_sum
from ledgerlens.operators import ranking, timeseries

FILE = ["source", "upload_id"]


def member_sums(lines: DataFrame) -> DataFrame:
    """Per file, ``section`` and ``item``: ``rows``, exact ``revenue`` and ``profit``, and the ``latest`` time; NULL items are left out."""
    items = {"total": F.lit("all"), "product": F.col("product"), "region": F.col("region"),
             "daily": F.col("order_ts").cast("date").cast("string"), "customer": F.col("customer")}
    sections = F.array(*[F.struct(F.lit(section).alias("section"), item.alias("item")) for section, item in items.items()])
    return (lines.select(*FILE, "order_ts", "revenue", "profit", F.inline(sections)).where("item IS NOT NULL")
            .groupBy(*FILE, "section", "item")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("order_ts").alias("latest"),
                 *[F.coalesce(exact_sum(m), F.lit(0)).cast("decimal(38,10)").alias(m) for m in ("revenue", "profit")]))


def daily_revenue(sums: DataFrame) -> DataFrame:
    """The zero-filled daily series of every file: (*FILE, ds, y)."""
    days = sums.where("section = 'daily'").select(*FILE, F.col("item").cast("date").alias("ds"), F.col("revenue").cast("double").alias("y"))
    return timeseries.fill_calendar(days, FILE, "INTERVAL 1 DAY")


def customer_scores(sums: DataFrame) -> DataFrame:
    """Recency, frequency, monetary value and quartile scores of each file's customers, as :func:`customers.rfm` gives them for one table."""
    latest = sums.where("section = 'total'").select(*FILE, F.col("latest").alias("file_latest"))
    found = (sums.where("section = 'customer' AND latest IS NOT NULL").join(latest, FILE)
             .select(*FILE, "item", F.timestamp_diff("DAY", "latest", F.col("file_latest") + F.expr("INTERVAL 1 DAY")).alias("recency"),
                     F.col("rows").alias("frequency"), F.col("revenue").alias("monetary")))
    n = F.count(F.lit(1)).over(Window.partitionBy(*FILE))

    def quartile(measure: str) -> Column:
        return ranking.quartile_of_rank(F.row_number().over(Window.partitionBy(*FILE).orderBy(measure, "item")), n)

    scored = found.select("*", (5 - quartile("recency")).alias("r_score"), quartile("frequency").alias("f_score"),
                          quartile("monetary").alias("m_score"))
    return scored.withColumn("rfm_score", F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score"))


def _measures(section: str, table: DataFrame, *names: str) -> DataFrame:
    """``table`` with one row per item and measure; measures that are NULL are left out."""
    each = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).cast("double").alias("value")) for name in names])
    return table.select(*FILE, F.lit(section).alias("section"), "item", F.inline(each)).where("value IS NOT NULL")


def report(files: DataFrame, sums: DataFrame) -> DataFrame:
    """Every section of every file as ``source``, ``upload_id``, ``section``, ``item``, ``measure`` and ``value``.

    Files without lines have totals of 0.
    """
    totals = files.select(*FILE).join(sums.where("section = 'total'"), FILE, "left").select(
        *FILE, F.lit("all").alias("item"), *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in ("rows", "revenue", "profit")])
    ranked = Window.partitionBy(*FILE).orderBy(F.col("revenue").desc(), "item").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("revenue").over(Window.partitionBy(*FILE)).cast("double")
    running = F.sum("revenue").over(ranked).cast("double")
    products = sums.where("section = 'product'").select(
        *FILE, "item", "revenue", "profit", F.when(total != 0, running / total).alias("cum_share"))
    days = daily_revenue(sums).select(*FILE, F.col("ds").cast("string").alias("item"), F.col("y").alias("revenue"))
    return (_measures("total", totals, "rows", "revenue", "profit")
            .unionByName(_measures("product", products, "revenue", "profit", "cum_share"))
            .unionByName(_measures("region", sums.where("section = 'region'"), "revenue"))
            .unionByName(_measures("daily", days, "revenue"))
            .unionByName(_measures("customer", customer_scores(sums), "recency", "frequency", "monetary",
                                   "r_score", "f_score", "m_score", "rfm_score")))
