"""Reference SQL for the text-upload jobs, in DuckDB's dialect.

Cell typing is restated with DuckDB's regular expressions and ``strptime``,
independently of Spark's parser, and the tests compare the jobs with it.
"""

TEXT_COLUMNS = ["order_id", "order_date", "customer_id", "product", "region", "qty", "amount",
                "profit", "discounts", "remarks"]

NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# (regex, strptime format) per date layout, in preference order.
LAYOUTS = [
    (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    (r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
    (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
    (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
    (r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", "%d.%m.%Y"),
    (r"[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}", "%b %d, %Y"),
]
DETECTION = [0, 1, 2, 4, 5]


def parse_sql(cell: str, i: int) -> str:
    """SQL parsing a cell under the i-th date layout, NULL when it does not fit."""
    regex, fmt = LAYOUTS[i]
    t = f"trim({cell})"
    return f"CASE WHEN regexp_full_match({t}, '{regex}') THEN try_strptime({t}, '{fmt}') END"


def is_number_sql(cell: str) -> str:
    """SQL testing whether a cell is a plain number."""
    return f"coalesce(regexp_full_match(trim({cell}), '{NUMBER_RE}'), false)"


def is_date_sql(cell: str) -> str:
    """SQL testing whether a cell is a date under the detection layouts."""
    return "(" + " OR ".join(f"({parse_sql(cell, i)}) IS NOT NULL" for i in DETECTION) + ")"


def to_number_sql(cell: str) -> str:
    """SQL turning a plain-number cell into a double, else NULL."""
    return f"CASE WHEN {is_number_sql(cell)} THEN CAST(trim({cell}) AS DOUBLE) END"


PROFILE = "WITH p AS (" + " UNION ALL ".join(
    f"""SELECT upload_id, '{c}' AS column_name, {i + 1} AS position, count(*) AS n_rows, count({c}) AS non_null,
       count(*) FILTER (WHERE {is_date_sql(c)}) AS date_cells,
       count(*) FILTER (WHERE {is_number_sql(c)}) AS number_cells
       FROM upload_rows GROUP BY upload_id""" for i, c in enumerate(TEXT_COLUMNS)) + ")\n"

CURRENCY = " OR ".join(f"contains(lower(column_name), '{t}')" for t in ["amount", "price", "cost", "revenue", "total"])

COLUMN_PROFILE_SQL = PROFILE + f"""
SELECT upload_id, column_name, n_rows, non_null, date_cells, number_cells,
       non_null > 0 AND date_cells = non_null AS is_date, ({CURRENCY}) AS is_currency
FROM p
"""

DATE_COLUMNS_SQL = PROFILE + """
SELECT upload_id, column_name, date_cells / n_rows AS date_rate FROM p WHERE date_cells / n_rows >= 0.6
"""

NUMERIC_COLUMNS_SQL = PROFILE + """
SELECT upload_id, column_name, number_cells / n_rows AS number_rate FROM p WHERE number_cells / n_rows >= 0.6
"""

PRODUCT = " OR ".join(f"contains(lower(column_name), '{t}')" for t in
                      ["product", "prod", "item", "sku", "model", "category", "cat", "name"])
REGION = " OR ".join(f"contains(lower(column_name), '{t}')" for t in ["region", "state", "city", "location", "country"])

UPLOAD_ROLE_DETECTION_SQL = PROFILE + f"""
, picks AS (
  SELECT upload_id,
         arg_min(column_name, position) FILTER (WHERE date_cells / n_rows >= 0.6) AS date,
         arg_min(column_name, position) FILTER (WHERE number_cells / n_rows >= 0.6) AS value,
         arg_min(column_name, position) FILTER (WHERE {REGION}) AS region
  FROM p GROUP BY upload_id
), prod AS (
  SELECT p.upload_id, arg_min(column_name, position) FILTER (
           WHERE ({PRODUCT}) AND column_name IS DISTINCT FROM date AND column_name IS DISTINCT FROM value) AS product
  FROM p JOIN picks USING (upload_id) GROUP BY p.upload_id
)
SELECT upload_id, role, column_name FROM (
  SELECT upload_id, 'date' AS role, date AS column_name FROM picks
  UNION ALL SELECT upload_id, 'value', value FROM picks
  UNION ALL SELECT upload_id, 'product', product FROM prod
  UNION ALL SELECT upload_id, 'region', region FROM picks)
"""

NUMERIC_QUALITY_SQL = f"""
SELECT upload_id, count(*) AS n_rows, count(*) FILTER (WHERE {is_number_sql('amount')}) AS numeric_rows,
       count(*) FILTER (WHERE {is_number_sql('amount')}) / count(*) AS ratio,
       count(*) FILTER (WHERE {is_number_sql('amount')}) / count(*) < 0.7 AS warn
FROM upload_rows GROUP BY upload_id
"""

CHOICE = "WITH c AS (SELECT upload_id, count(order_date) AS non_null, " + ", ".join(
    f"count({parse_sql('order_date', i)}) AS c{i}" for i in range(len(LAYOUTS))) + """
  FROM upload_rows GROUP BY upload_id),
ch AS (SELECT upload_id, non_null,
  CASE """ + " ".join(f"WHEN c{i} = g THEN {i}" for i in range(len(LAYOUTS))) + """ END AS fmt, g AS parsed
  FROM (SELECT *, greatest(""" + ", ".join(f"c{i}" for i in range(len(LAYOUTS))) + """) AS g FROM c))
"""

CHOSEN_PARSE = "CASE " + " ".join(f"WHEN fmt = {i} THEN {parse_sql('order_date', i)}" for i in range(len(LAYOUTS))) + " END"

COERCE_TIMESTAMP_SQL = CHOICE + f"""
SELECT upload_id, row_no, order_date, CAST({CHOSEN_PARSE} AS TIMESTAMP) AS order_ts
FROM upload_rows LEFT JOIN ch USING (upload_id)
"""

COERCE_TIMESTAMP_STRICT_SQL = CHOICE + """
SELECT upload_id, non_null, non_null - parsed AS failed,
       CASE WHEN non_null - parsed = 0 THEN 'parsed' ELSE 'rejected' END AS status
FROM ch
"""

COERCE_NUMERIC_SQL = f"""
SELECT upload_id, row_no, amount, {to_number_sql('amount')} AS amount_num FROM upload_rows
"""

UPLOAD_TO_TYPED_ROWS_SQL = CHOICE + f"""
SELECT upload_id, row_no, order_id, CAST({CHOSEN_PARSE} AS TIMESTAMP) AS order_ts, customer_id, product, region,
       {to_number_sql('amount')} AS amount_num, {to_number_sql('profit')} AS profit_num
FROM upload_rows LEFT JOIN ch USING (upload_id)
"""

TEXT_UPLOAD_MONTHLY_REVENUE_SQL = """
WITH t AS (""" + UPLOAD_TO_TYPED_ROWS_SQL + """),
b AS (SELECT upload_id, CAST(date_trunc('month', order_ts) AS DATE) AS ds, coalesce(sum(amount_num), 0) AS y
      FROM t WHERE order_ts IS NOT NULL GROUP BY ALL),
cal AS (SELECT upload_id, CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 MONTH)) AS DATE) AS ds
        FROM b GROUP BY upload_id)
SELECT upload_id, ds, coalesce(b.y, 0) AS y FROM cal LEFT JOIN b USING (upload_id, ds)
"""

PDF_ALL_TABLES_SQL = """
WITH t AS (
  SELECT upload_id, path, page, CAST(i AS INTEGER) AS table_no, tables[i] AS rows
  FROM pdf_pages, range(1, len(tables) + 1) r(i)
  WHERE len(tables[i]) >= 2
)
SELECT upload_id, path, page, table_no, CAST(j - 1 AS INTEGER) AS row_no, rows[1] AS header, rows[j] AS cells
FROM t, range(2, len(rows) + 1) s(j)
"""

PDF_TABLE_INGEST_SQL = """
WITH a AS (""" + PDF_ALL_TABLES_SQL + """),
f AS (SELECT upload_id, min(page * 100000 + table_no) AS k FROM a GROUP BY upload_id)
SELECT a.* FROM a JOIN f ON a.upload_id = f.upload_id AND a.page * 100000 + a.table_no = f.k
"""

RAW_FILE_LANDING_SQL = """
WITH m AS (
  SELECT upload_id, user_ref, file_name, sha256(content) AS sha256, received_at,
         'uploads/' || user_ref || '/' || CAST(CAST(floor(epoch(received_at)) AS BIGINT) AS VARCHAR) || '_'
           || sha256(content) || '_' || file_name AS own_key, CAST(octet_length(content) AS BIGINT) AS length
  FROM upload_files
), f AS (
  SELECT user_ref, sha256, arg_min(own_key, (received_at, upload_id)) AS key,
         arg_min(upload_id, (received_at, upload_id)) AS first_id
  FROM m GROUP BY ALL
)
SELECT upload_id, m.user_ref, file_name, m.sha256, f.key AS archive_key, length, upload_id = f.first_id AS is_new
FROM m JOIN f USING (user_ref, sha256)
"""

UPLOAD_QUALITY_SQL = CHOICE + f"""
, q AS (SELECT upload_id, count(*) AS n_rows, count(*) - count(DISTINCT row_no) AS repeated_rows,
               count(*) FILTER (WHERE NOT {is_number_sql('amount')}) AS bad_amounts
        FROM upload_rows GROUP BY upload_id)
SELECT upload_id, n_rows, repeated_rows, (n_rows - non_null + non_null - parsed) / n_rows AS bad_date_share,
       bad_amounts / n_rows AS bad_amount_share,
       (n_rows - non_null + non_null - parsed) / n_rows > 0.3 OR bad_amounts / n_rows > 0.3 AS warn
FROM q JOIN ch USING (upload_id)
"""

UPLOAD_KPIS_SQL = """
WITH t AS (""" + UPLOAD_TO_TYPED_ROWS_SQL + """)
SELECT upload_id, coalesce(sum(amount_num), 0) AS revenue, count(*) AS total_orders,
       count(DISTINCT order_id) AS distinct_orders,
       coalesce(sum(amount_num), 0) / nullif(count(DISTINCT order_id), 0) AS avg_order_value
FROM t WHERE order_ts IS NOT NULL GROUP BY upload_id
"""
