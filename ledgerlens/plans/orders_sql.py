"""Reference SQL for the order-line jobs, in DuckDB's dialect.

Each constant states what one job in :mod:`ledgerlens.plans.orders` returns,
written independently as plain SQL over the table ``order_lines``; the tests
run both and compare.  ``SLICE`` is the dashboard slice with NaN values as NULL.
"""

SLICE = """
WITH s AS (
  SELECT *, CASE WHEN isnan(sales) THEN NULL ELSE sales END AS val
  FROM order_lines WHERE order_ts IS NOT NULL
)
"""

ALL_ROWS = """
WITH a AS (
  SELECT *, coalesce(CASE WHEN isnan(sales) THEN NULL ELSE sales END, 0) AS rev,
         coalesce(profit, 0) AS prof
  FROM order_lines
)
"""

SALES_KPIS_SQL = SLICE + """
SELECT coalesce(sum(val), 0) AS revenue, count(*) AS total_orders,
       count(DISTINCT order_ref) AS distinct_orders,
       coalesce(sum(val), 0) / nullif(count(DISTINCT order_ref), 0) AS avg_order_value
FROM s
"""

PROFIT_KPIS_SQL = SLICE + """
SELECT revenue, profit, CASE WHEN revenue = 0 THEN 0 ELSE 100 * profit / revenue END AS margin_pct
FROM (SELECT coalesce(sum(val), 0) AS revenue, coalesce(sum(profit), 0) AS profit FROM s)
"""

SALES_VS_PROFIT_SQL = SLICE + """
SELECT sku, coalesce(sum(val), 0) AS sales_sum, coalesce(sum(profit), 0) AS profit_sum
FROM s WHERE sku IS NOT NULL GROUP BY sku
"""

REGION_REVENUE_SQL = ALL_ROWS + """
SELECT region, sum(rev) AS revenue FROM a WHERE region IS NOT NULL
GROUP BY region ORDER BY revenue DESC, region
"""

PRODUCT_PERFORMANCE_SQL = ALL_ROWS + """
SELECT sku, sum(rev) AS revenue, sum(prof) AS profit FROM a WHERE sku IS NOT NULL
GROUP BY sku ORDER BY revenue DESC, sku
"""

TOP_PRODUCTS_SQL = ALL_ROWS + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, sku) AS INTEGER) AS rank, sku, revenue, profit
FROM (SELECT sku, sum(rev) AS revenue, sum(prof) AS profit FROM a WHERE sku IS NOT NULL GROUP BY sku)
ORDER BY revenue DESC, sku LIMIT 20
"""

BEST_PRODUCT_SQL = ALL_ROWS + """
SELECT sku, sum(rev) AS revenue, sum(prof) AS profit FROM a WHERE sku IS NOT NULL
GROUP BY sku ORDER BY revenue DESC, sku LIMIT 1
"""

BEST_REGION_SQL = ALL_ROWS + """
SELECT region, sum(rev) AS revenue FROM a WHERE region IS NOT NULL
GROUP BY region ORDER BY revenue DESC, region LIMIT 1
"""

PARETO_TOP_N_SQL = SLICE + """
, t AS (SELECT sku, coalesce(sum(val), 0) AS value FROM s WHERE sku IS NOT NULL GROUP BY sku)
SELECT * FROM (
  SELECT CAST(row_number() OVER w AS INTEGER) AS rank, sku, value,
         sum(value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_value,
         100 * sum(value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / nullif((SELECT sum(value) FROM t), 0) AS cum_pct
  FROM t WINDOW w AS (ORDER BY value DESC, sku)
) WHERE rank <= 10
"""

PARETO_FULL_SQL = ALL_ROWS + """
, t AS (SELECT sku, sum(rev) AS revenue FROM a WHERE sku IS NOT NULL GROUP BY sku)
SELECT row_number() OVER w AS rank, sku, revenue,
       sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_revenue,
       sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / nullif((SELECT sum(revenue) FROM t), 0) AS cum_share
FROM t WINDOW w AS (ORDER BY revenue DESC, sku)
"""

REGIONAL_PARETO_SQL = SLICE + """
, t AS (SELECT region, sku, coalesce(sum(val), 0) AS value FROM s
        WHERE region IS NOT NULL AND sku IS NOT NULL GROUP BY region, sku)
SELECT * FROM (
  SELECT region, CAST(row_number() OVER w AS INTEGER) AS rank, sku, value,
         sum(value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_value,
         100 * sum(value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / nullif(sum(value) OVER (PARTITION BY region), 0) AS cum_pct
  FROM t WINDOW w AS (PARTITION BY region ORDER BY value DESC, sku)
) WHERE rank <= 5
"""

QUARTILE_SCORE_SQL = ALL_ROWS + """
, t AS (SELECT sku, sum(rev) AS revenue FROM a WHERE sku IS NOT NULL GROUP BY sku)
SELECT sku, revenue, r,
       CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(4.0 * (r - 1) / (n - 1))) END AS INTEGER) AS quartile
FROM (SELECT sku, revenue, row_number() OVER (ORDER BY revenue, sku) AS r, count(*) OVER () AS n FROM t)
"""

RFM_SQL = ALL_ROWS + """
, c AS (
  SELECT customer_ref, max(order_ts) AS last_date, count(*) AS frequency, sum(rev) AS monetary
  FROM a WHERE customer_ref IS NOT NULL GROUP BY customer_ref HAVING max(order_ts) IS NOT NULL
), r AS (
  SELECT *, CAST(floor(epoch((SELECT max(order_ts) FROM order_lines) + INTERVAL 1 DAY - last_date) / 86400) AS INTEGER) AS recency
  FROM c
), k AS (
  SELECT *, row_number() OVER (ORDER BY recency, customer_ref) AS rr,
            row_number() OVER (ORDER BY frequency, customer_ref) AS fr,
            row_number() OVER (ORDER BY monetary, customer_ref) AS mr,
            count(*) OVER () AS n
  FROM r
)
SELECT customer_ref, last_date, frequency, monetary, recency,
  CAST(5 - CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(4.0 * (rr - 1) / (n - 1))) END AS INTEGER) AS r_score,
  CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(4.0 * (fr - 1) / (n - 1))) END AS INTEGER) AS f_score,
  CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(4.0 * (mr - 1) / (n - 1))) END AS INTEGER) AS m_score,
  CAST(100 * (5 - CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(4.0 * (rr - 1) / (n - 1))) END)
     + 10 * CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(4.0 * (fr - 1) / (n - 1))) END
     + CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(4.0 * (mr - 1) / (n - 1))) END AS INTEGER) AS rfm_score
FROM k
"""

RFM_SEGMENT_COUNTS_SQL = """
SELECT rfm_score, r_score, f_score, m_score, count(*) AS customers, sum(monetary) AS monetary
FROM ({rfm}) GROUP BY ALL
""".format(rfm=RFM_SQL)

RFM_SCORE_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(rfm_score AS DOUBLE) AS x FROM ({rfm})),
st AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(20, CAST(floor((x - lo) / ((hi - lo) / 20.0)) AS INTEGER) + 1) END AS bin
      FROM v, st)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / 20.0 AS lower, lo + g.bin * (hi - lo) / 20.0 AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS count
FROM range(1, 21) g(bin), st
""".format(rfm=RFM_SQL)


def _resample_sql(label: str, step: str, measure: str = "val", rows: str = SLICE, src: str = "s",
                  finish: str = "ds") -> str:
    return rows + f"""
, b AS (SELECT {label} AS ds, coalesce(sum({measure}), 0) AS y FROM {src} GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(ds), max(ds), INTERVAL {step})) AS DATE) AS ds FROM b)
SELECT CAST({finish} AS DATE) AS ds, coalesce(b.y, 0) AS y FROM cal LEFT JOIN b USING (ds)
"""


DAY = "CAST(order_ts AS DATE)"
WEEK = "CAST(order_ts AS DATE) + CAST(7 - isodow(order_ts) AS INTEGER)"
MONTH = "CAST(date_trunc('month', order_ts) AS DATE)"

RESAMPLE_DAILY_SQL = _resample_sql(DAY, "1 DAY")
RESAMPLE_WEEKLY_SQL = _resample_sql(WEEK, "7 DAY")
RESAMPLE_MONTHLY_SQL = _resample_sql(MONTH, "1 MONTH")
RESAMPLE_QUARTERLY_SQL = _resample_sql("CAST(date_trunc('quarter', order_ts) AS DATE)", "3 MONTH")
RESAMPLE_YEARLY_SQL = _resample_sql("CAST(date_trunc('year', order_ts) AS DATE)", "1 YEAR")
RESAMPLE_MONTH_END_SQL = _resample_sql(MONTH, "1 MONTH", finish="last_day(ds)")
RESAMPLE_QUARTER_END_SQL = _resample_sql(
    "CAST(date_trunc('quarter', order_ts) AS DATE) + INTERVAL 2 MONTH", "3 MONTH", finish="last_day(ds)")
RESAMPLE_YEAR_END_SQL = _resample_sql(
    "CAST(date_trunc('year', order_ts) AS DATE) + INTERVAL 11 MONTH", "12 MONTH", finish="last_day(ds)")
RESAMPLE_HALF_YEAR_SQL = SLICE + """
, m AS (SELECT CAST(date_trunc('month', min(order_ts)) AS DATE) AS m0 FROM s)
, b AS (SELECT CAST(m0 + to_months(CAST(6 * ceil(date_diff('month', m0, CAST(date_trunc('month', order_ts) AS DATE)) / 6.0) AS INTEGER)) AS DATE) AS ds,
               coalesce(sum(val), 0) AS y FROM s, m GROUP BY 1)
, cal AS (SELECT CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 6 MONTH)) AS DATE) AS ds FROM b)
SELECT last_day(ds) AS ds, coalesce(b.y, 0) AS y FROM cal LEFT JOIN b USING (ds)
"""
DAILY_REVENUE_SQL = "SELECT ds, y AS revenue FROM (" + RESAMPLE_DAILY_SQL + ")"

TRAILING_DAYS_SQL = "SELECT * FROM (" + RESAMPLE_DAILY_SQL + ") WHERE ds >= (SELECT max(ds) FROM (" + \
    RESAMPLE_DAILY_SQL + ")) - INTERVAL 90 DAY"

MOVING_AVERAGE_SQL = "SELECT ds, y, avg(y) OVER (ORDER BY ds ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS y_ma FROM (" + \
    TRAILING_DAYS_SQL + ")"

PERIOD_GROWTH_SQL = """
SELECT ds AS last_month, prev_month, y AS last_value, prev_value,
       CASE WHEN prev_value = 0 THEN 0 ELSE 100 * (y - prev_value) / prev_value END AS growth_pct
FROM (SELECT ds, y, lag(ds) OVER (ORDER BY ds) AS prev_month, lag(y) OVER (ORDER BY ds) AS prev_value
      FROM ({m}))
WHERE ds = (SELECT max(ds) FROM ({m})) AND prev_month IS NOT NULL
""".format(m=RESAMPLE_MONTHLY_SQL)

CALENDAR_FILL_SQL = SLICE + """
, b AS (SELECT region, CAST(order_ts AS DATE) AS ds, coalesce(sum(val), 0) AS y FROM s
        WHERE region IS NOT NULL GROUP BY ALL),
cal AS (SELECT region, CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS DATE) AS ds FROM b GROUP BY region)
SELECT region, ds, coalesce(b.y, 0) AS y FROM cal LEFT JOIN b USING (region, ds)
"""

REGION_MONTHLY_TREND_SQL = SLICE + """
, b AS (SELECT region, CAST(date_trunc('month', order_ts) AS DATE) AS ds, coalesce(sum(val), 0) AS y FROM s
        WHERE region IS NOT NULL GROUP BY ALL),
cal AS (SELECT region, CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 MONTH)) AS DATE) AS ds FROM b GROUP BY region),
f AS (SELECT region, ds, coalesce(b.y, 0) AS y FROM cal LEFT JOIN b USING (region, ds))
SELECT region, ds, y,
       avg(y) OVER (PARTITION BY region ORDER BY ds ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS y_ma,
       CASE WHEN lag(y) OVER (PARTITION BY region ORDER BY ds) IS NULL THEN NULL
            WHEN lag(y) OVER (PARTITION BY region ORDER BY ds) = 0 THEN 0
            ELSE 100 * (y - lag(y) OVER (PARTITION BY region ORDER BY ds)) / lag(y) OVER (PARTITION BY region ORDER BY ds) END
         AS growth_pct
FROM f
"""

SKU_WEEKLY_SERIES_SQL = SLICE + """
, b AS (SELECT sku, """ + WEEK + """ AS ds, coalesce(sum(quantity), 0) AS y FROM s
        WHERE sku IS NOT NULL GROUP BY ALL),
cal AS (SELECT sku, CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 7 DAY)) AS DATE) AS ds FROM b GROUP BY sku)
SELECT sku, ds, coalesce(b.y, 0) AS y FROM cal LEFT JOIN b USING (sku, ds)
"""

WEEKDAY_SALES_SQL = SLICE + """
, d AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                               (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) v(day_no, day_name))
SELECT CAST(d.day_no AS INTEGER) AS day_no, d.day_name,
       coalesce((SELECT sum(val) FROM s WHERE isodow(order_ts) = d.day_no), 0) AS revenue
FROM d
"""

WEEKDAY_SALES_BY_REGION_SQL = SLICE + """
, d AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                               (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) v(day_no, day_name)),
b AS (SELECT region, isodow(order_ts) AS day_no, coalesce(sum(val), 0) AS revenue FROM s
      WHERE region IS NOT NULL GROUP BY ALL)
SELECT r.region, CAST(d.day_no AS INTEGER) AS day_no, d.day_name, coalesce(b.revenue, 0) AS revenue
FROM (SELECT DISTINCT region FROM b) r CROSS JOIN d LEFT JOIN b ON b.region = r.region AND b.day_no = d.day_no
"""

FORECAST_CALENDAR_SQL = SLICE + """
, l AS (SELECT region, CAST(max(order_ts) AS DATE) + CAST(7 - isodow(max(order_ts)) AS INTEGER) AS last
        FROM s WHERE region IS NOT NULL GROUP BY region)
SELECT region, CAST(g.step AS INTEGER) AS step, CAST(last + CAST(7 * g.step AS INTEGER) AS DATE) AS ds
FROM l, range(1, 7) g(step)
"""

LAG_FEATURES_SQL = SLICE + """
, d AS (SELECT sku, CAST(order_ts AS DATE) AS ds, coalesce(sum(quantity), 0) AS y FROM s
        WHERE sku IS NOT NULL GROUP BY ALL)
SELECT * FROM (
  SELECT sku, ds, y, lag(y, 1) OVER w AS lag_1, lag(y, 7) OVER w AS lag_7, lag(y, 14) OVER w AS lag_14
  FROM d WINDOW w AS (PARTITION BY sku ORDER BY ds)
) WHERE lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND lag_14 IS NOT NULL
"""

MONTHLY_DEMAND_SQL = SLICE + """
SELECT sku, CAST(date_trunc('month', order_ts) AS DATE) AS month, coalesce(sum(quantity), 0) AS qty
FROM s WHERE sku IS NOT NULL GROUP BY ALL
"""

RECENT_DEMAND_SQL = SLICE + """
, c AS (SELECT max(order_ts) - INTERVAL 6 MONTH AS cutoff FROM s)
SELECT sku, coalesce(sum(quantity) FILTER (WHERE order_ts > cutoff), 0) AS recent_qty
FROM s, c WHERE sku IS NOT NULL GROUP BY sku
"""

SKU_HEALTH_SQL = """
SELECT count(*) AS total_skus, count(*) FILTER (WHERE recent_qty = 0) AS dead_skus,
       count(*) - count(*) FILTER (WHERE recent_qty = 0) AS active_skus
FROM ({r})
""".format(r=RECENT_DEMAND_SQL)

INVENTORY_POLICY_SQL = MONTHLY_DEMAND_SQL.replace("SELECT sku, CAST", "SELECT sku, CAST", 1)
INVENTORY_POLICY_SQL = """
SELECT sku, round_even(12 * m, 2) AS annual_d, round_even(sqrt(2 * 12 * m * 50 / 2.0), 2) AS eoq,
       round_even(12 * m / 365 * 7 + m, 2) AS rop
FROM (SELECT sku, avg(qty) AS m FROM ({md}) GROUP BY sku)
WHERE 12 * m > 0
""".format(md=MONTHLY_DEMAND_SQL)

STOCK_REVIEW_SQL = """
SELECT p.sku, round_even(12 * m, 2) AS annual_d,
       CASE WHEN 12 * m > 0 THEN round_even(sqrt(50 * 12 * m), 2) END AS eoq,
       CASE WHEN 12 * m > 0 THEN round_even(12 * m / 365 * 7 + m, 2) END AS rop,
       r.recent_qty, r.recent_qty = 0 AS is_dead
FROM (SELECT sku, avg(qty) AS m FROM ({md}) GROUP BY sku) p JOIN ({rd}) r USING (sku)
""".format(md=MONTHLY_DEMAND_SQL, rd=RECENT_DEMAND_SQL)

EOQ_HISTOGRAM_SQL = """
WITH v AS (SELECT eoq AS x FROM ({inv})),
st AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(30, CAST(floor((x - lo) / ((hi - lo) / 30.0)) AS INTEGER) + 1) END AS bin
      FROM v, st)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / 30.0 AS lower, lo + g.bin * (hi - lo) / 30.0 AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS count
FROM range(1, 31) g(bin), st
""".format(inv=INVENTORY_POLICY_SQL)

ORDER_COLUMNS = ("order_ref, line_no, order_ts, customer_ref, sku, product_name, category, region, city, "
                 "quantity, unit_price, unit_cost, discount, sales, profit, note, upload_id, loaded_at")

FILTER_DATE_RANGE_SQL = f"""
SELECT {ORDER_COLUMNS} FROM order_lines
WHERE CAST(order_ts AS DATE) BETWEEN DATE '2022-03-01' AND DATE '2022-06-30'
"""

FILTER_MEMBERS_SQL = f"""
SELECT {ORDER_COLUMNS} FROM order_lines
WHERE sku IN ('SKU-000007', 'SKU-000001', 'sku-000003') AND region IN ('East', 'Südwest')
"""

SALES_SLICE_SQL = f"""
SELECT {ORDER_COLUMNS}, CASE WHEN isnan(sales) THEN NULL ELSE sales END AS value_numeric FROM order_lines
WHERE CAST(order_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  AND sku IN ('SKU-000007', 'SKU-000000', 'SKU-000003') AND region IN ('East', 'West', 'Central')
"""

DERIVE_REVENUE_SQL = """
SELECT order_ref, line_no, coalesce(unit_price, 0) * coalesce(quantity, 0) AS revenue FROM order_lines
"""

DERIVE_PROFIT_SQL = """
SELECT order_ref, line_no, (coalesce(unit_price, 0) - coalesce(unit_cost, 0)) * coalesce(quantity, 1) AS profit
FROM order_lines
"""

PREVIEW_SQL = f"""
SELECT {ORDER_COLUMNS} FROM order_lines ORDER BY loaded_at, upload_id, order_ref, line_no LIMIT 10
"""

DATE_BOUNDS_SQL = """
SELECT CAST(min(order_ts) AS DATE) AS min_date, CAST(max(order_ts) AS DATE) AS max_date FROM order_lines
"""
