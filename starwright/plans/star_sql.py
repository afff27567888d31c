"""Reference SQL (DuckDB dialect) for the star schema built from the source tables.

Each constant states a result in plain SQL over tables registered under their
names; the tests run it beside the Spark job and compare. The dimension SQL
describes the history in closed form (runs of unchanged type 2 values between
extract days), which is independent of the load-by-load Spark job.
"""

# Extract days with their neighbours.
_EXTRACT_DAYS = """
  SELECT d, lag(d) OVER (ORDER BY d) AS prev_d, lead(d) OVER (ORDER BY d) AS next_d
  FROM (SELECT DISTINCT snapshot_date AS d FROM {table})
"""

CUSTOMER_DIMENSION_SQL = """
WITH days AS (""" + _EXTRACT_DAYS.format(table="customer_snapshot") + """),
x AS (SELECT DISTINCT * FROM customer_snapshot),
m AS (
  SELECT x.*, days.prev_d,
    lag(snapshot_date) OVER w AS seen_before,
    lag(customer_street_address) OVER w AS street_before,
    last_value(customer_name) OVER (PARTITION BY customer_number ORDER BY snapshot_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_name
  FROM x JOIN days ON x.snapshot_date = days.d
  WINDOW w AS (PARTITION BY customer_number ORDER BY snapshot_date)
),
v AS (
  SELECT *, sum(CASE WHEN seen_before IS NULL OR seen_before <> prev_d
                       OR customer_street_address IS DISTINCT FROM street_before THEN 1 ELSE 0 END)
            OVER (PARTITION BY customer_number ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS version
  FROM m
),
r AS (
  SELECT customer_number, version,
    min(snapshot_date) AS effective_date, max(snapshot_date) AS last_day,
    first(last_name) AS customer_name,
    first(customer_street_address ORDER BY snapshot_date) AS customer_street_address,
    first(customer_zip_code ORDER BY snapshot_date) AS customer_zip_code,
    first(customer_city ORDER BY snapshot_date) AS customer_city,
    first(customer_state ORDER BY snapshot_date) AS customer_state
  FROM v GROUP BY customer_number, version
)
SELECT CAST(row_number() OVER (ORDER BY r.effective_date, r.customer_number) AS BIGINT) AS customer_sk,
  CAST(r.customer_number AS BIGINT) AS customer_number, r.customer_name, r.customer_street_address,
  CAST(r.customer_zip_code AS INTEGER) AS customer_zip_code, r.customer_city, r.customer_state,
  CAST(r.version AS INTEGER) AS version, r.effective_date,
  coalesce(days.next_d, DATE '2050-01-01') AS expiry_date
FROM r JOIN days ON r.last_day = days.d
"""

PRODUCT_DIMENSION_SQL = """
WITH days AS (""" + _EXTRACT_DAYS.format(table="product_snapshot") + """),
x AS (SELECT DISTINCT * FROM product_snapshot),
m AS (
  SELECT x.*, days.prev_d,
    lag(snapshot_date) OVER w AS seen_before,
    lag(product_name) OVER w AS name_before,
    lag(product_category) OVER w AS category_before
  FROM x JOIN days ON x.snapshot_date = days.d
  WINDOW w AS (PARTITION BY product_code ORDER BY snapshot_date)
),
v AS (
  SELECT *, sum(CASE WHEN seen_before IS NULL OR seen_before <> prev_d
                       OR product_name IS DISTINCT FROM name_before
                       OR product_category IS DISTINCT FROM category_before THEN 1 ELSE 0 END)
            OVER (PARTITION BY product_code ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS version
  FROM m
),
r AS (
  SELECT product_code, version, min(snapshot_date) AS effective_date, max(snapshot_date) AS last_day,
    first(product_name ORDER BY snapshot_date) AS product_name,
    first(product_category ORDER BY snapshot_date) AS product_category
  FROM v GROUP BY product_code, version
)
SELECT CAST(row_number() OVER (ORDER BY r.effective_date, r.product_code) AS BIGINT) AS product_sk,
  CAST(r.product_code AS BIGINT) AS product_code, r.product_name, r.product_category,
  CAST(r.version AS INTEGER) AS version, r.effective_date,
  coalesce(days.next_d, DATE '2050-01-01') AS expiry_date
FROM r JOIN days ON r.last_day = days.d
"""

ORDER_DIMENSION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY order_number) AS BIGINT) AS order_sk,
  CAST(order_number AS BIGINT) AS order_number, 1 AS version,
  CAST(min(order_date) AS DATE) AS effective_date, DATE '2050-01-01' AS expiry_date
FROM sales_order GROUP BY order_number
"""

_VALID = "CAST({d}.effective_date AS TIMESTAMP) <= l.order_date AND l.order_date < CAST({d}.expiry_date AS TIMESTAMP)"

SALES_FACT_SQL = (
    "WITH lines AS (SELECT DISTINCT * FROM sales_order),\n"
    "dc AS (" + CUSTOMER_DIMENSION_SQL + "),\n"
    "dp AS (" + PRODUCT_DIMENSION_SQL + "),\n"
    "dord AS (" + ORDER_DIMENSION_SQL + ")\n"
    """SELECT o.order_sk, c.customer_sk, p.product_sk,
  CAST(strftime(l.order_date, '%Y%m%d') AS INTEGER) AS order_date_sk,
  l.order_amount, CAST(l.order_date AS DATE) AS order_date
FROM lines l
JOIN dc c ON c.customer_number = l.customer_number AND """ + _VALID.format(d="c") + """
JOIN dp p ON p.product_code = l.product_code AND """ + _VALID.format(d="p") + """
JOIN dord o ON o.order_number = l.order_number
WHERE CAST(l.order_date AS DATE) BETWEEN DATE '2010-01-01' AND DATE '2050-01-01'
"""
)

PRODUCT_PAIRS_SQL = (
    "WITH f AS (" + SALES_FACT_SQL + ")\n"
    """SELECT a.order_date_sk AS date_sk, a.customer_sk, a.order_sk,
  a.product_sk AS product_sk1, a.order_amount AS amount1,
  b.product_sk AS product_sk2, b.order_amount AS amount2, a.order_date
FROM f a JOIN f b ON a.order_sk = b.order_sk AND a.product_sk < b.product_sk
"""
)

CUSTOMER_VERSION_AT_ORDER_SQL = (
    "WITH lines AS (SELECT DISTINCT * FROM sales_order),\n"
    "dc AS (" + CUSTOMER_DIMENSION_SQL + ")\n"
    "SELECT l.*, c.customer_sk, c.version FROM lines l JOIN dc c ON c.customer_number = l.customer_number AND "
    + _VALID.format(d="c")
)

PRODUCT_VERSION_AT_ORDER_SQL = (
    "WITH lines AS (SELECT DISTINCT * FROM sales_order),\n"
    "dp AS (" + PRODUCT_DIMENSION_SQL + ")\n"
    "SELECT l.*, p.product_sk, p.product_category FROM lines l JOIN dp p ON p.product_code = l.product_code AND "
    + _VALID.format(d="p")
)

CALENDAR_DAY_OF_LINE_SQL = """
SELECT l.*, CAST(strftime(l.order_date, '%Y%m%d') AS INTEGER) AS date_sk, strftime(l.order_date, '%B') AS month_name
FROM (SELECT DISTINCT * FROM sales_order) l
WHERE CAST(l.order_date AS DATE) BETWEEN DATE '2010-01-01' AND DATE '2050-01-01'
"""

UNMATCHED_LINES_SQL = (
    "WITH lines AS (SELECT DISTINCT * FROM sales_order),\n"
    "dc AS (" + CUSTOMER_DIMENSION_SQL + "),\n"
    "dp AS (" + PRODUCT_DIMENSION_SQL + ")\n"
    """SELECT l.*, CASE WHEN NOT EXISTS (SELECT 1 FROM dc c WHERE c.customer_number = l.customer_number AND """
    + _VALID.format(d="c")
    + """) THEN 'customer' ELSE 'product' END AS reason
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM dc c WHERE c.customer_number = l.customer_number AND """
    + _VALID.format(d="c")
    + """)
   OR NOT EXISTS (SELECT 1 FROM dp p WHERE p.product_code = l.product_code AND """
    + _VALID.format(d="p")
    + ")"
)

LOAD_RECONCILIATION_SQL = (
    "WITH lines AS (SELECT DISTINCT * FROM sales_order),\n"
    "f AS (" + SALES_FACT_SQL + "),\n"
    """s AS (SELECT CAST(order_date AS DATE) AS order_day, count(*) AS staged_lines,
              CAST(sum(order_amount) AS DECIMAL(28,2)) AS staged_amount FROM lines GROUP BY 1),
fa AS (SELECT order_date AS order_day, count(*) AS fact_rows, CAST(sum(order_amount) AS DECIMAL(28,2)) AS fact_amount
       FROM f GROUP BY 1)
SELECT s.order_day, s.staged_lines, s.staged_amount,
  coalesce(fa.fact_rows, 0) AS fact_rows, coalesce(fa.fact_amount, CAST(0 AS DECIMAL(28,2))) AS fact_amount,
  s.staged_lines - coalesce(fa.fact_rows, 0) AS dropped_lines
FROM s LEFT JOIN fa USING (order_day)
"""
)

# First load: one version per key of the first extract, keys ranked from 1.
_FIRST_CUSTOMER_STATE = """
  SELECT CAST(row_number() OVER (ORDER BY customer_number) AS BIGINT) AS customer_sk, customer_number,
    customer_name, customer_street_address, customer_zip_code, customer_city, customer_state,
    1 AS version, DATE '2024-01-01' AS effective_date, DATE '2050-01-01' AS expiry_date
  FROM (SELECT DISTINCT * EXCLUDE (snapshot_date) FROM customer_snapshot WHERE snapshot_date = DATE '2024-01-01')
"""
_SECOND_CUSTOMER_EXTRACT = (
    "SELECT DISTINCT * EXCLUDE (snapshot_date) FROM customer_snapshot WHERE snapshot_date = DATE '2024-01-08'"
)

CUSTOMER_CHANGES_SQL = (
    "WITH s AS (" + _FIRST_CUSTOMER_STATE + "), e AS (" + _SECOND_CUSTOMER_EXTRACT + ")\n"
    """SELECT coalesce(s.customer_number, e.customer_number) AS customer_number,
  CASE WHEN s.customer_number IS NULL THEN 'new' WHEN e.customer_number IS NULL THEN 'deleted'
       WHEN s.customer_street_address IS DISTINCT FROM e.customer_street_address THEN 'changed'
       ELSE 'unchanged' END AS change
FROM s FULL JOIN e ON s.customer_number = e.customer_number
"""
)

PRODUCT_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT * EXCLUDE (snapshot_date) FROM product_snapshot WHERE snapshot_date = DATE '2024-01-01'),
e AS (SELECT DISTINCT * EXCLUDE (snapshot_date) FROM product_snapshot WHERE snapshot_date = DATE '2024-01-08')
SELECT coalesce(s.product_code, e.product_code) AS product_code,
  CASE WHEN s.product_code IS NULL THEN 'new' WHEN e.product_code IS NULL THEN 'deleted'
       WHEN s.product_name IS DISTINCT FROM e.product_name
         OR s.product_category IS DISTINCT FROM e.product_category THEN 'changed'
       ELSE 'unchanged' END AS change
FROM s FULL JOIN e ON s.product_code = e.product_code
"""

CUSTOMER_EXPIRY_SQL = (
    "WITH s AS (" + _FIRST_CUSTOMER_STATE + "), e AS (" + _SECOND_CUSTOMER_EXTRACT + ")\n"
    """SELECT s.* REPLACE (CASE WHEN e.customer_number IS NULL
     OR s.customer_street_address IS DISTINCT FROM e.customer_street_address
     THEN DATE '2024-01-08' ELSE s.expiry_date END AS expiry_date)
FROM s LEFT JOIN e ON s.customer_number = e.customer_number
"""
)

CUSTOMER_NEW_VERSIONS_SQL = (
    "WITH s AS (" + _FIRST_CUSTOMER_STATE + "), e AS (" + _SECOND_CUSTOMER_EXTRACT + ")\n"
    """SELECT e.*, 2 AS version, DATE '2024-01-08' AS effective_date, DATE '2050-01-01' AS expiry_date
FROM e JOIN s ON s.customer_number = e.customer_number
WHERE s.customer_street_address IS DISTINCT FROM e.customer_street_address
"""
)

CUSTOMER_NAME_OVERWRITE_SQL = (
    "WITH s AS (" + _FIRST_CUSTOMER_STATE + "), e AS (" + _SECOND_CUSTOMER_EXTRACT + ")\n"
    """SELECT s.* REPLACE (CASE WHEN e.customer_number IS NOT NULL THEN e.customer_name ELSE s.customer_name END
  AS customer_name)
FROM s LEFT JOIN e ON s.customer_number = e.customer_number
"""
)

CUSTOMER_NEW_MEMBERS_SQL = (
    "WITH s AS (" + _FIRST_CUSTOMER_STATE + "), e AS (" + _SECOND_CUSTOMER_EXTRACT + ")\n"
    """SELECT e.*, 1 AS version, DATE '2024-01-08' AS effective_date, DATE '2050-01-01' AS expiry_date
FROM e ANTI JOIN s ON s.customer_number = e.customer_number
"""
)

CUSTOMER_OPENED_KEYS_SQL = (
    "WITH s AS (" + _FIRST_CUSTOMER_STATE + "), e AS (" + _SECOND_CUSTOMER_EXTRACT + "),\n"
    """o AS (SELECT e.customer_number, CASE WHEN s.customer_number IS NULL THEN 1 ELSE 2 END AS version
       FROM e LEFT JOIN s ON s.customer_number = e.customer_number
       WHERE s.customer_number IS NULL OR s.customer_street_address IS DISTINCT FROM e.customer_street_address)
SELECT customer_number, version,
  CAST((SELECT max(customer_sk) FROM s) + row_number() OVER (ORDER BY customer_number) AS BIGINT) AS customer_sk
FROM o
"""
)
