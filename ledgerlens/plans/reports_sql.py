"""Reference SQL for the batch reports, in DuckDB's dialect."""

from ledgerlens.plans import orders_sql as base

SALES_REPORT_SQL = base.ALL_ROWS + """
, p AS (SELECT sku, sum(rev) AS revenue, sum(prof) AS profit FROM a WHERE sku IS NOT NULL GROUP BY sku),
r AS (SELECT region, sum(rev) AS revenue FROM a WHERE region IS NOT NULL GROUP BY region),
bp AS (SELECT * FROM p ORDER BY revenue DESC, sku LIMIT 1),
br AS (SELECT * FROM r ORDER BY revenue DESC, region LIMIT 1)
SELECT (SELECT count(*) FROM a) AS rows, (SELECT sum(rev) FROM a) AS total_revenue,
       (SELECT sum(prof) FROM a) AS total_profit, bp.sku AS best_sku, bp.revenue AS best_sku_revenue,
       bp.profit AS best_sku_profit, br.region AS best_region, br.revenue AS best_region_revenue
FROM bp, br
"""

INVENTORY_REPORT_SQL = "SELECT * FROM (" + base.INVENTORY_POLICY_SQL + ") ORDER BY annual_d DESC, sku"

DEAD_STOCK_REPORT_SQL = "SELECT * FROM (" + base.RECENT_DEMAND_SQL + ") WHERE recent_qty = 0"
