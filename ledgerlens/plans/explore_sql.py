"""Reference SQL for the exploration jobs, in DuckDB's dialect."""

from ledgerlens.plans.orders_sql import ORDER_COLUMNS

PRODUCT_COLUMNS_SQL = """
SELECT column_name, CAST(position AS INTEGER) AS position, n_distinct FROM (
  SELECT 'sku' AS column_name, 5 AS position, count(DISTINCT sku) AS n_distinct FROM order_lines
  UNION ALL SELECT 'product_name', 6, count(DISTINCT product_name) FROM order_lines
  UNION ALL SELECT 'category', 7, count(DISTINCT category) FROM order_lines)
"""

DISTINCT_VALUES_SQL = """
WITH v AS (SELECT DISTINCT product_name AS value FROM order_lines WHERE product_name IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY value COLLATE C) AS INTEGER) AS rank, value,
       (SELECT count(*) FROM v) AS n_distinct
FROM v ORDER BY value COLLATE C LIMIT 1000
"""

DESCRIBE_TABLE_SQL = """
SELECT CAST(column_index - 1 AS INTEGER) AS cid, column_name AS name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' END AS type,
       false AS notnull, CAST(NULL AS VARCHAR) AS dflt_value, 0 AS pk
FROM duckdb_columns() WHERE table_name = 'order_lines'
"""

FILTERED_EXPORT_SQL = f"""
SELECT {ORDER_COLUMNS}, CASE WHEN isnan(sales) THEN NULL ELSE sales END AS value_numeric FROM order_lines
WHERE CAST(order_ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND region IN ('East', 'West')
"""

CSV_EXPORT_SQL = f"SELECT {ORDER_COLUMNS} FROM order_lines"

SQL_EXPLORER_SQL = """
SELECT region, count(*) AS lines, count(DISTINCT order_ref) AS orders,
       sum(CASE WHEN isnan(sales) THEN NULL ELSE sales END) AS revenue
FROM order_lines
WHERE order_ts IS NOT NULL AND region IS NOT NULL
GROUP BY region
"""
