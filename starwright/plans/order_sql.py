"""Reference SQL (DuckDB dialect) for the order-line jobs."""

LINES_IN_LOAD_WINDOW_SQL = """
SELECT * FROM sales_order
WHERE entry_date >= TIMESTAMP '2024-02-20 00:00:00' AND entry_date < TIMESTAMP '2024-02-27 00:00:00'
"""

LINES_PLACED_IN_FEBRUARY_SQL = """
SELECT * FROM sales_order
WHERE order_date >= TIMESTAMP '2024-02-01 00:00:00' AND order_date < TIMESTAMP '2024-03-01 00:00:00'
"""

DAYS_TO_REBUILD_SQL = """
SELECT DISTINCT CAST(order_date AS DATE) AS order_day FROM sales_order
WHERE entry_date >= TIMESTAMP '2024-03-19 00:00:00' AND entry_date < TIMESTAMP '2024-03-26 00:00:00'
UNION SELECT DATE '2024-03-25'
"""

LATE_LINES_SQL = """
SELECT *, CAST(date_diff('day', CAST(order_date AS DATE), CAST(entry_date AS DATE)) AS INTEGER) AS days_late
FROM (SELECT DISTINCT * FROM sales_order)
WHERE CAST(entry_date AS DATE) > CAST(order_date AS DATE)
"""

LINE_COPIES_SQL = """
SELECT order_number, customer_number, product_code, order_date, entry_date, order_amount, count(*) AS copies
FROM sales_order GROUP BY ALL
"""

ORDER_TOTALS_SQL = """
SELECT order_number, min(customer_number) AS customer_number, CAST(min(order_date) AS DATE) AS order_day,
  min(entry_date) AS first_entry, max(entry_date) AS last_entry, count(*) AS n_lines,
  CAST(sum(order_amount) AS DECIMAL(28,2)) AS total_amount
FROM (SELECT DISTINCT * FROM sales_order) GROUP BY order_number
"""

CUSTOMER_TOTALS_SQL = """
SELECT customer_number, count(DISTINCT order_number) AS orders, count(*) AS lines,
  CAST(sum(order_amount) AS DECIMAL(28,2)) AS amount, min(order_date) AS first_order, max(order_date) AS last_order
FROM (SELECT DISTINCT * FROM sales_order) GROUP BY customer_number
"""

NUMBERED_LINES_SQL = """
SELECT *, row_number() OVER (ORDER BY order_number, product_code, entry_date, order_amount, customer_number, order_date) AS seq
FROM (SELECT DISTINCT * FROM sales_order)
"""

PAIR_ORDER_COUNTS_SQL = """
WITH op AS (SELECT DISTINCT order_number, product_code FROM sales_order)
SELECT a.product_code AS product_code_1, b.product_code AS product_code_2, count(*) AS orders
FROM op a JOIN op b ON a.order_number = b.order_number AND a.product_code < b.product_code
GROUP BY 1, 2
"""

TOP_PAIRS_SQL = (
    "WITH c AS (" + PAIR_ORDER_COUNTS_SQL + ")\n"
    """SELECT CAST(row_number() OVER (ORDER BY orders DESC, product_code_1, product_code_2) AS INTEGER) AS rank,
  product_code_1, product_code_2, orders
FROM c ORDER BY orders DESC, product_code_1, product_code_2 LIMIT 100
"""
)

# Bulk orders: 100000 rows, seed 42, times from 2018-01-01 over 326 days.
GENERATED_ORDERS_SQL = """
WITH c AS (SELECT customer_number, row_number() OVER (ORDER BY customer_number) AS k
           FROM (SELECT DISTINCT customer_number FROM customer_snapshot)),
p AS (SELECT product_code, row_number() OVER (ORDER BY product_code) AS k
      FROM (SELECT DISTINCT product_code FROM product_snapshot)),
g AS (SELECT i,
        CAST(concat('0x', substr(md5('42:customer:' || i), 1, 8)) AS BIGINT) / 4294967296.0 AS uc,
        CAST(concat('0x', substr(md5('42:product:' || i), 1, 8)) AS BIGINT) / 4294967296.0 AS up,
        CAST(concat('0x', substr(md5('42:order_date:' || i), 1, 8)) AS BIGINT) / 4294967296.0 AS ut,
        CAST(concat('0x', substr(md5('42:order_amount:' || i), 1, 8)) AS BIGINT) / 4294967296.0 AS ua
      FROM range(1, 100001) t(i))
SELECT g.i AS order_number, c.customer_number, p.product_code,
  TIMESTAMP '2018-01-01 00:00:00' + to_seconds(CAST(floor(g.ut * 28166400) AS BIGINT)) AS order_date,
  TIMESTAMP '2018-01-01 00:00:00' + to_seconds(CAST(floor(g.ut * 28166400) AS BIGINT)) AS entry_date,
  CAST(1000 + floor(g.ua * 9000) AS DECIMAL(18,2)) AS order_amount
FROM g
JOIN c ON c.k = CAST(floor(g.uc * (SELECT count(*) FROM c)) AS BIGINT) + 1
JOIN p ON p.k = CAST(floor(g.up * (SELECT count(*) FROM p)) AS BIGINT) + 1
"""

DAILY_LINE_TOTALS_SQL = """
SELECT CAST(order_date AS DATE) AS order_day, count(*) AS lines, CAST(sum(order_amount) AS DECIMAL(28,2)) AS amount
FROM (SELECT DISTINCT * FROM sales_order) GROUP BY 1
"""

# Products on at least 1% of all order lines.
HEAVY_PRODUCTS_SQL = """
SELECT product_code, CAST(count(*) AS DOUBLE) AS lines_est FROM sales_order GROUP BY product_code
HAVING count(*) >= 0.01 * (SELECT count(*) FROM sales_order)
"""

EXPORT_RECONCILIATION_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_export),
s AS (
  SELECT order_number, product_code, sum(order_amount) AS amount
  FROM (SELECT DISTINCT * FROM sales_order) GROUP BY ALL
)
SELECT coalesce(e.order_number, s.order_number) AS order_number,
  count(e.product_code) AS exported, count(s.product_code) AS staged,
  count(*) FILTER (s.product_code IS NULL) AS missing, count(*) FILTER (e.product_code IS NULL) AS extra,
  count(*) FILTER (e.product_code IS NOT NULL AND s.product_code IS NOT NULL
                   AND (product_amount IS NULL OR product_amount <> amount)) AS differing,
  CAST(coalesce(sum(product_amount), 0) AS DECIMAL(28,2)) AS exported_amount,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS staged_amount
FROM e FULL JOIN s ON e.order_number = s.order_number AND e.product_code = s.product_code GROUP BY 1
"""

CUSTOMER_RETENTION_SQL = """
WITH l AS (SELECT DISTINCT * FROM sales_order),
c AS (SELECT customer_number, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM l GROUP BY 1)
SELECT cohort_month, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
  (SELECT count(*) FROM c AS o WHERE o.cohort_month = c.cohort_month) AS cohort_customers,
  count(DISTINCT customer_number) AS active_customers, CAST(sum(order_amount) AS DECIMAL(28,2)) AS amount
FROM l JOIN c USING (customer_number) GROUP BY 1, 2
"""
