"""Jobs over the typed order lines (``order_lines``).

Roles of the table: date ``order_ts``, value ``sales``, profit ``profit``,
product ``sku``, region ``region``, customer ``customer_ref``, quantity
``quantity``, order key ``order_ref``.  Text keys compare exactly as stored
(``East``, ``east`` and ``EAST `` are three regions); null keys are left out.

Two row sets recur:

* the *slice*: rows with a timestamp (the dashboard's date filter drops the rest);
* *all rows*: the batch report counts every row, with NaN or NULL revenue as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.values import zero_if_missing
from ledgerlens.operators import customers, histogram, inventory, kpis, ranking, slicing, summaries, timeseries
from ledgerlens.session import run_folder
from ledgerlens.sources.tables import ORDER_LINES, read_table

TS = "order_ts"
VALUE = "sales"
PROFIT = "profit"
SKU = "sku"
REGION = "region"
CATEGORY = "category"
CUSTOMER = "customer_ref"
QTY = "quantity"
ORDER = "order_ref"
PRICE = "unit_price"
COST = "unit_cost"


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed order lines of a data folder."""
    return read_table(spark, base_dir, ORDER_LINES)


def dated(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard slice with no filter chosen: every row with a timestamp."""
    return slicing.with_dates(order_lines(spark, base_dir), TS)


def report_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row with the report's measures: revenue (NaN/NULL as 0) and profit (NULL as 0)."""
    df = order_lines(spark, base_dir)
    return df.select(TS, SKU, REGION, CUSTOMER, QTY,
                     zero_if_missing(VALUE).alias("revenue"),
                     F.coalesce(F.nanvl(F.col(PROFIT), F.lit(None).cast("double")), F.lit(0.0)).alias("_profit"))


def product_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and profit per sku over all rows."""
    return (kpis.totals_by_key(report_rows(spark, base_dir), SKU, {"revenue": "revenue", "profit": "_profit"}))


# --- KPIs -------------------------------------------------------------------

def sales_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline KPIs of the default slice: revenue, lines, distinct orders, average order value."""
    return kpis.sales_kpis(dated(spark, base_dir), VALUE, order_key=ORDER)


def profit_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit total and margin percent of the default slice."""
    return kpis.profit_kpis(dated(spark, base_dir), VALUE, PROFIT)


def sales_vs_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value and profit per sku, the data of the sales-versus-profit scatter."""
    return kpis.sales_vs_profit(dated(spark, base_dir), SKU, VALUE, PROFIT)


def region_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per region over every order line, largest first."""
    totals = kpis.totals_by_key(report_rows(spark, base_dir), REGION, {"revenue": "revenue"})
    return totals.orderBy(F.col("revenue").desc(), F.col(REGION).asc())


def product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and profit per sku over every order line, ranked by revenue."""
    return product_totals(spark, base_dir).orderBy(F.col("revenue").desc(), F.col(SKU).asc())


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty skus with the highest revenue, with their profit."""
    return (ranking.top_n(product_totals(spark, base_dir), SKU, "revenue", 20)
            .select("rank", SKU, "revenue", "profit"))


def best_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The highest-revenue sku with its revenue and profit."""
    return ranking.best_by(product_totals(spark, base_dir), SKU, "revenue", ["profit"])


def best_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """The highest-revenue region with its revenue."""
    totals = kpis.totals_by_key(report_rows(spark, base_dir), REGION, {"revenue": "revenue"})
    return ranking.best_by(totals, REGION, "revenue")


# --- Rankings ---------------------------------------------------------------

def sku_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value per sku over the slice (NaN as null, all-null 0)."""
    return kpis.value_totals(dated(spark, base_dir), [SKU], VALUE)


def pareto_top_n(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best skus by value with their cumulative percent of all value."""
    return ranking.pareto_top_n(sku_values(spark, base_dir), SKU, "value", 10)


def pareto_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sku ranked by revenue with its cumulative share: the 80/20 curve."""
    totals = kpis.totals_by_key(report_rows(spark, base_dir), SKU, {"revenue": "revenue"})
    return ranking.pareto_full(totals, SKU, "revenue")


def regional_pareto(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region, the five best skus by value and their cumulative percent of the region's value."""
    totals = kpis.value_totals(dated(spark, base_dir), [REGION, SKU], VALUE)
    return ranking.grouped_pareto(totals, REGION, SKU, "value", 5)


def quartile_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sku scored 1 to 4 by the quartile of its revenue rank."""
    totals = kpis.totals_by_key(report_rows(spark, base_dir), SKU, {"revenue": "revenue"})
    return ranking.quartile_score(totals, SKU, "revenue").select(SKU, "revenue", "r", "quartile")


# --- Customers --------------------------------------------------------------

def rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recency, frequency, monetary value and RFM scores per customer."""
    return customers.rfm(report_rows(spark, base_dir), CUSTOMER, TS, "revenue")


def rfm_segment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and value per RFM score."""
    return customers.rfm_segments(rfm(spark, base_dir))


def rfm_score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of customer RFM scores in 20 equal bins."""
    return histogram.equal_width_histogram(rfm(spark, base_dir), "rfm_score", 20)


# --- Time series ------------------------------------------------------------

def _resample(spark: SparkSession, base_dir: str, freq: str) -> DataFrame:
    return timeseries.resample(dated(spark, base_dir), TS, VALUE, freq)


def resample_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily value of the default slice, zero-filled."""
    return _resample(spark, base_dir, "D")


def resample_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly value (Monday to Sunday, labelled by the Sunday), zero-filled."""
    return _resample(spark, base_dir, "W")


def resample_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly value labelled by month start, zero-filled: the default trend."""
    return _resample(spark, base_dir, "MS")


def resample_quarterly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly value labelled by quarter start, zero-filled."""
    return _resample(spark, base_dir, "QS")


def resample_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly value labelled by January 1, zero-filled."""
    return _resample(spark, base_dir, "YS")


def resample_month_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue labelled by month end, zero-filled: the report's monthly series."""
    return _resample(spark, base_dir, "M")


def resample_quarter_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly revenue labelled by quarter end, zero-filled."""
    return _resample(spark, base_dir, "Q")


def resample_half_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half-year revenue anchored on the first month with data, labelled by period end."""
    return _resample(spark, base_dir, "6M")


def resample_year_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly revenue labelled by December 31, zero-filled."""
    return _resample(spark, base_dir, "Y")


def daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled daily revenue, the base series of the report's charts."""
    return _resample(spark, base_dir, "D").withColumnRenamed("y", "revenue")


def trailing_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last 91 days of the daily series, for the recent-trend chart."""
    return timeseries.trailing_days(_resample(spark, base_dir, "D"), days=90)


def moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day trailing mean over the last 91 days of daily value."""
    recent = timeseries.trailing_days(_resample(spark, base_dir, "D"), days=90)
    return timeseries.moving_average(recent, window=7)


def period_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth of the last month's value over the month before, in percent."""
    return timeseries.period_growth(_resample(spark, base_dir, "MS"))


def calendar_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region, daily value with every day between its first and last sale."""
    return timeseries.resample(dated(spark, base_dir), TS, VALUE, "D", keys=[REGION])


def region_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region, monthly value with a three-month trailing mean and month-on-month growth."""
    monthly = timeseries.resample(dated(spark, base_dir), TS, VALUE, "MS", keys=[REGION])
    with_ma = timeseries.moving_average(monthly, keys=[REGION], window=3)
    return timeseries.with_growth(with_ma, keys=[REGION])


def sku_weekly_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sku, zero-filled weekly quantity: input to many-series forecasts."""
    return timeseries.resample(dated(spark, base_dir), TS, QTY, "W", keys=[SKU])


def weekday_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value per day of the week, seven rows, Monday first."""
    return timeseries.weekday_sales(dated(spark, base_dir), TS, VALUE)


def weekday_sales_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region, value per day of the week, seven rows each."""
    return timeseries.weekday_sales(dated(spark, base_dir), TS, VALUE, keys=[REGION])


def forecast_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region, the labels of the next six weekly buckets after its last week."""
    rows = dated(spark, base_dir).where(F.col(REGION).isNotNull())
    last_week = rows.groupBy(REGION).agg(F.max(TS).alias("_last_ts")).select(
        REGION, timeseries.cal.week_ending_sunday(F.col("_last_ts").cast("date")).alias("ds"))
    return timeseries.future_buckets(last_week, [REGION], "W", 6)


def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sku, daily quantity with its values 1, 7 and 14 rows earlier, for demand models."""
    daily = timeseries.daily_quantity(dated(spark, base_dir), TS, QTY, [SKU])
    return timeseries.lag_features(daily, keys=[SKU], lags=(1, 7, 14))


# --- Inventory --------------------------------------------------------------

def monthly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity per sku and month, only months with rows."""
    return inventory.monthly_demand(order_lines(spark, base_dir), TS, SKU, QTY)


def recent_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sku with its quantity after the six-month cutoff, 0 when none."""
    return inventory.recent_demand(dated(spark, base_dir), TS, SKU, QTY, months=6)


def sku_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dead and active sku counts at a six-month threshold."""
    return inventory.sku_health(recent_demand(spark, base_dir))


def inventory_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual demand, economic order quantity and reorder point per sku."""
    return inventory.inventory_policy(order_lines(spark, base_dir), TS, SKU, QTY)


def stock_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """One inventory row per sku: order quantity, reorder point, recent demand and dead-stock flag."""
    demand = inventory.demand_by_product(order_lines(spark, base_dir), TS, SKU, QTY, months=6)
    return (inventory.with_policy(demand)
            .select(SKU, "annual_d", "eoq", "rop", "recent_qty",
                    (F.col("recent_qty") == 0).alias("is_dead")))


def eoq_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of economic order quantity across skus in 30 equal bins."""
    return histogram.equal_width_histogram(inventory_policy(spark, base_dir), "eoq", 30)


# --- Slices and derived measures --------------------------------------------

def filter_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines dated 2022-03-01 to 2022-06-30, both ends inclusive."""
    return slicing.filter_date_range(order_lines(spark, base_dir), TS, "2022-03-01", "2022-06-30")


def filter_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines of chosen skus in chosen regions, compared as exact text."""
    df = slicing.filter_members(order_lines(spark, base_dir), SKU, ["SKU-000007", "SKU-000001", "sku-000003"])
    return slicing.filter_members(df, REGION, ["East", "Südwest"])


def sales_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard slice for a half-year, three skus and three regions, with the coerced value."""
    return slicing.sales_slice(order_lines(spark, base_dir), TS, VALUE, "2024-01-01", "2024-06-30",
                               product=SKU, products=["SKU-000007", "SKU-000000", "SKU-000003"],
                               region=REGION, regions=["East", "West", "Central"])


def derive_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line revenue as unit price times quantity, for tables without a revenue column."""
    df = order_lines(spark, base_dir)
    return df.select(ORDER, "line_no", slicing.derive_revenue(df, None, PRICE, QTY).alias("revenue"))


def derive_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line profit from price, cost and quantity, for tables without a profit column."""
    df = order_lines(spark, base_dir)
    revenue = slicing.derive_revenue(df, VALUE)
    return df.select(ORDER, "line_no",
                     slicing.derive_profit(df, revenue, None, PRICE, COST, QTY).alias("profit"))


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten order lines in load order."""
    df = order_lines(spark, base_dir)
    return df.orderBy("loaded_at", "upload_id", ORDER, "line_no").limit(10)


def date_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest order date: the default range of the date filter."""
    df = order_lines(spark, base_dir)
    return df.agg(F.min(TS).cast("date").alias("min_date"), F.max(TS).cast("date").alias("max_date"))


# --- Stored summaries ---------------------------------------------------------

def revenue_series_refresh(spark: SparkSession, base_dir: str, since: str = "2024-12-01") -> DataFrame:
    """Revenue per day, week, month, quarter, half-year and year after new uploads, with each bucket's value before them.

    An upload is new when all of its rows were loaded from ``since`` on.  The earlier uploads' day sums are stored first;
    the new ones add theirs, from the rows loaded since then alone.
    """
    lines = order_lines(spark, base_dir).select("upload_id", TS, VALUE, "loaded_at")
    cutoff = F.lit(since).cast("timestamp_ntz")
    earlier = lines.where(F.col("loaded_at") < cutoff).select("upload_id").distinct()
    store = run_folder(spark, "day_sums")
    summaries.day_sums(lines.join(earlier, "upload_id", "left_semi"), "upload_id", TS, VALUE).write.parquet(store)
    before = summaries.read_day_sums(spark, store).select("upload_id").distinct().withColumn("known", F.lit(True))
    before.write.parquet(store + "_before")
    summaries.add_uploads(lines.where(F.col("loaded_at") >= cutoff), "upload_id", TS, VALUE, store)
    sums = summaries.read_day_sums(spark, store).join(spark.read.parquet(store + "_before"), "upload_id", "left")
    return summaries.series_changes(sums, F.col("known").isNull())


def period_order_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct orders and customers of every range of months, per region and overall, from stored monthly sketches."""
    path = run_folder(spark, "monthly_sketches")
    summaries.monthly_sketches(order_lines(spark, base_dir), TS, REGION, {"orders": ORDER, "customers": CUSTOMER}).write.parquet(path)
    return summaries.range_counts(spark.read.parquet(path), REGION, ["orders", "customers"])
