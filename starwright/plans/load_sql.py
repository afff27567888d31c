"""Reference SQL (DuckDB dialect) for the daily-load series over the extracts.

Daily loads run in extract-day order; the last window ends on 2024-03-26, so
lines entered later are never loaded, and orders are numbered window by window
(an order's window is the first extract day on or after its first entry day).
"""

from .star_sql import CUSTOMER_DIMENSION_SQL, PRODUCT_DIMENSION_SQL

_VALID = "CAST({d}.effective_date AS TIMESTAMP) <= l.order_date AND l.order_date < CAST({d}.expiry_date AS TIMESTAMP)"

ORDERS_BY_WINDOW_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sales_order WHERE entry_date < TIMESTAMP '2024-03-26 00:00:00'),
days AS (SELECT DISTINCT snapshot_date AS d FROM customer_snapshot),
firsts AS (SELECT order_number, CAST(min(entry_date) AS DATE) AS fd, CAST(min(order_date) AS DATE) AS eff
           FROM lines GROUP BY order_number),
w AS (SELECT order_number, eff, (SELECT min(d) FROM days WHERE d >= fd) AS wd FROM firsts)
SELECT CAST(row_number() OVER (ORDER BY wd, order_number) AS BIGINT) AS order_sk, order_number, 1 AS version,
  eff AS effective_date, DATE '2050-01-01' AS expiry_date
FROM w WHERE wd IS NOT NULL
"""

BACKFILLED_FACT_SQL = (
    "WITH lines AS (SELECT DISTINCT * FROM sales_order WHERE entry_date < TIMESTAMP '2024-03-26 00:00:00'),\n"
    "dc AS (" + CUSTOMER_DIMENSION_SQL + "),\n"
    "dp AS (" + PRODUCT_DIMENSION_SQL + "),\n"
    "dord AS (" + ORDERS_BY_WINDOW_SQL + ")\n"
    """SELECT o.order_sk, c.customer_sk, p.product_sk,
  CAST(strftime(l.order_date, '%Y%m%d') AS INTEGER) AS order_date_sk,
  l.order_amount, CAST(l.order_date AS DATE) AS order_date
FROM lines l
JOIN dc c ON c.customer_number = l.customer_number AND """ + _VALID.format(d="c") + """
JOIN dp p ON p.product_code = l.product_code AND """ + _VALID.format(d="p") + """
JOIN dord o ON o.order_number = l.order_number
"""
)

BACKFILLED_PAIRS_SQL = (
    "WITH f AS (" + BACKFILLED_FACT_SQL + ")\n"
    """SELECT a.order_date_sk AS date_sk, a.customer_sk, a.order_sk,
  a.product_sk AS product_sk1, a.order_amount AS amount1,
  b.product_sk AS product_sk2, b.order_amount AS amount2, a.order_date
FROM f a JOIN f b ON a.order_sk = b.order_sk AND a.product_sk < b.product_sk
"""
)

LAST_LOAD_FACT_SQL = (
    "WITH f AS (" + BACKFILLED_FACT_SQL + "),\n"
    """days AS (SELECT DISTINCT CAST(order_date AS DATE) AS d FROM sales_order
            WHERE entry_date >= TIMESTAMP '2024-03-19 00:00:00' AND entry_date < TIMESTAMP '2024-03-26 00:00:00'
            UNION SELECT DATE '2024-03-25')
SELECT f.* FROM f WHERE f.order_date IN (SELECT d FROM days)
"""
)

RESUMED_LOADS_SQL = """
WITH done AS (SELECT load_date, window_end FROM load_runs WHERE status = 'succeeded'
              ORDER BY load_date DESC, run_id DESC LIMIT 1),
days AS (SELECT DISTINCT snapshot_date AS d FROM customer_snapshot WHERE snapshot_date > (SELECT load_date FROM done))
SELECT d AS load_date,
  coalesce(CAST(lag(d) OVER (ORDER BY d) + 1 AS TIMESTAMP), (SELECT window_end FROM done)) AS window_start,
  CAST(d + 1 AS TIMESTAMP) AS window_end
FROM days
"""

TABLE_SIZES_SQL = (
    "WITH dc AS (" + CUSTOMER_DIMENSION_SQL + "),\n"
    "dp AS (" + PRODUCT_DIMENSION_SQL + "),\n"
    """lines AS (SELECT DISTINCT * FROM sales_order),
days AS (SELECT DISTINCT snapshot_date AS d FROM customer_snapshot),
f AS (SELECT l.order_number, l.entry_date, p.product_sk FROM lines l
  JOIN dc c ON c.customer_number = l.customer_number AND """ + _VALID.format(d="c") + """
  JOIN dp p ON p.product_code = l.product_code AND """ + _VALID.format(d="p") + """),
pairs AS (SELECT greatest(a.entry_date, b.entry_date) AS entry_date
  FROM f a JOIN f b ON a.order_number = b.order_number AND a.product_sk < b.product_sk),
orders AS (SELECT order_number, min(entry_date) AS entry_date FROM lines GROUP BY order_number)
SELECT d AS load_date, s.table_name, CAST(s.n AS BIGINT) AS row_count FROM days, LATERAL (
  SELECT 'customer' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_snapshot WHERE snapshot_date = d)) AS n
  UNION ALL SELECT 'product', (SELECT count(*) FROM (SELECT DISTINCT * FROM product_snapshot WHERE snapshot_date = d))
  UNION ALL SELECT 'sales_order', (SELECT count(*) FROM lines WHERE entry_date < d + 1)
  UNION ALL SELECT 'cdc_time', 1
  UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dc WHERE effective_date <= d)
  UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dp WHERE effective_date <= d)
  UNION ALL SELECT 'dim_order', (SELECT count(*) FROM orders WHERE entry_date < d + 1)
  UNION ALL SELECT 'dim_date', (SELECT count(*) FROM range(DATE '2010-01-01', DATE '2050-01-02', INTERVAL 1 DAY))
  UNION ALL SELECT 'fact_sales_order', (SELECT count(*) FROM f WHERE entry_date < d + 1)
  UNION ALL SELECT 'com_sales_order', (SELECT count(*) FROM pairs WHERE entry_date < d + 1)) s
"""
)
