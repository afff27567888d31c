"""Reference SQL (DuckDB dialect) for the star-schema reports."""

from .star_sql import CUSTOMER_DIMENSION_SQL, PRODUCT_DIMENSION_SQL, SALES_FACT_SQL

_STAR = "WITH f AS (" + SALES_FACT_SQL + "),\ndc AS (" + CUSTOMER_DIMENSION_SQL + "),\ndp AS (" + PRODUCT_DIMENSION_SQL + ")\n"

DAILY_SALES_SQL = _STAR + """
SELECT order_date, count(*) AS fact_rows, count(DISTINCT order_sk) AS orders, count(DISTINCT customer_sk) AS customers,
  CAST(sum(order_amount) AS DECIMAL(28,2)) AS amount
FROM f GROUP BY order_date
"""

MONTHLY_SALES_BY_STATE_AT_ORDER_SQL = _STAR + """
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, c.customer_state, count(*) AS fact_rows,
  CAST(sum(f.order_amount) AS DECIMAL(28,2)) AS amount
FROM f JOIN dc c USING (customer_sk) GROUP BY 1, 2
"""

SALES_BY_LATEST_STATE_SQL = _STAR + """,
latest AS (SELECT customer_number, first(customer_state ORDER BY version DESC) AS customer_state FROM dc GROUP BY customer_number)
SELECT l.customer_state, count(*) AS fact_rows, count(DISTINCT c.customer_number) AS customers,
  CAST(sum(f.order_amount) AS DECIMAL(28,2)) AS amount
FROM f JOIN dc c USING (customer_sk) JOIN latest l ON l.customer_number = c.customer_number
GROUP BY l.customer_state
"""

MONTHLY_SALES_BY_CATEGORY_AT_ORDER_SQL = _STAR + """
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, p.product_category, count(*) AS fact_rows,
  count(DISTINCT f.order_sk) AS orders, CAST(sum(f.order_amount) AS DECIMAL(28,2)) AS amount
FROM f JOIN dp p USING (product_sk) GROUP BY 1, 2
"""

SALES_PER_CUSTOMER_VERSION_SQL = _STAR + """
SELECT c.customer_sk, c.customer_number, c.version, count(f.customer_sk) AS fact_rows,
  CAST(coalesce(sum(f.order_amount), 0) AS DECIMAL(28,2)) AS amount
FROM dc c LEFT JOIN f USING (customer_sk) GROUP BY 1, 2, 3
"""

CUSTOMERS_ON_FEBRUARY_14_SQL = (
    "WITH dc AS (" + CUSTOMER_DIMENSION_SQL + ")\n"
    "SELECT * FROM dc WHERE effective_date <= DATE '2024-02-14' AND DATE '2024-02-14' < expiry_date"
)

CUSTOMER_ONE_HISTORY_SQL = (
    "WITH dc AS (" + CUSTOMER_DIMENSION_SQL + ")\nSELECT * FROM dc WHERE customer_number = 1 ORDER BY version"
)

PRODUCT_VERSIONS_SQL = "WITH dp AS (" + PRODUCT_DIMENSION_SQL + """)
SELECT dp.*,
  b.version IS NOT NULL AND dp.product_name IS DISTINCT FROM b.product_name AS name_changed,
  b.version IS NOT NULL AND dp.product_category IS DISTINCT FROM b.product_category AS category_changed,
  coalesce(b.expiry_date < dp.effective_date, false) AS returned
FROM dp LEFT JOIN dp AS b ON b.product_code = dp.product_code AND b.version = dp.version - 1
"""

CUSTOMER_CHANGES_PER_LOAD_SQL = (
    "WITH dc AS (" + CUSTOMER_DIMENSION_SQL + "),\n"
    """days AS (SELECT DISTINCT snapshot_date AS load_date FROM customer_snapshot)
SELECT d.load_date,
  (SELECT count(*) FROM dc WHERE effective_date = d.load_date AND version = 1) AS new_members,
  (SELECT count(*) FROM dc WHERE effective_date = d.load_date AND version > 1) AS new_versions,
  (SELECT count(*) FROM dc WHERE expiry_date = d.load_date) AS expired
FROM days d
"""
)

EXTRACT_CHANGE_LOG_SQL = """
WITH x AS (SELECT DISTINCT * FROM customer_snapshot),
days AS (SELECT d, lag(d) OVER (ORDER BY d) AS p FROM (SELECT DISTINCT snapshot_date AS d FROM customer_snapshot)),
cur AS (SELECT days.d AS day, x.* FROM days JOIN x ON x.snapshot_date = days.d WHERE days.p IS NOT NULL),
prev AS (SELECT days.d AS day, x.* FROM days JOIN x ON x.snapshot_date = days.p),
j AS (
  SELECT coalesce(cur.day, prev.day) AS snapshot_date, coalesce(cur.customer_number, prev.customer_number) AS customer_number,
    CASE WHEN prev.customer_number IS NULL THEN 'new' WHEN cur.customer_number IS NULL THEN 'deleted' ELSE 'changed' END AS change,
    cur.customer_number IS NOT NULL AND prev.customer_number IS NOT NULL AS both_days,
    cur.customer_street_address IS DISTINCT FROM prev.customer_street_address AS s,
    cur.customer_name IS DISTINCT FROM prev.customer_name AS n,
    (cur.customer_zip_code IS DISTINCT FROM prev.customer_zip_code OR cur.customer_city IS DISTINCT FROM prev.customer_city
     OR cur.customer_state IS DISTINCT FROM prev.customer_state) AS c
  FROM cur FULL JOIN prev ON cur.day = prev.day AND cur.customer_number = prev.customer_number
)
SELECT snapshot_date, customer_number, change,
  both_days AND s AS street_changed, both_days AND n AS name_changed, both_days AND c AS carried_changed
FROM j WHERE NOT both_days OR s OR n OR c
"""
