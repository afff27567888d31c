"""Reference SQL (DuckDB dialect) for the export-feed parser."""

_PARSED = r"""
WITH c AS (SELECT *, regexp_replace(line, '\r$', '') AS t FROM order_feed),
s AS (SELECT *, string_split(t, chr(9)) AS parts FROM c),
f AS (SELECT *, len(parts) AS n,
        trim(parts[1], ' ') AS f1, trim(parts[2], ' ') AS f2, trim(parts[3], ' ') AS f3,
        trim(parts[4], ' ') AS f4, trim(parts[5], ' ') AS f5, trim(parts[6], ' ') AS f6 FROM s),
v AS (SELECT *,
  CASE WHEN regexp_full_match(f1, '[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS order_number,
  CASE WHEN regexp_full_match(f2, '[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS customer_number,
  CASE WHEN regexp_full_match(f3, '[0-9]+') THEN TRY_CAST(f3 AS BIGINT) END AS product_code,
  CASE WHEN regexp_full_match(f4, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]')
       THEN TRY_STRPTIME(f4, '%Y-%m-%d %H:%M:%S') END AS order_date,
  CASE WHEN regexp_full_match(f5, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]')
       THEN TRY_STRPTIME(f5, '%Y-%m-%d %H:%M:%S') END AS entry_date,
  CASE WHEN regexp_full_match(f6, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(f6 AS DECIMAL(18,2)) END AS order_amount
  FROM f),
r AS (SELECT *,
  CASE WHEN n <> 6 THEN 'fields'
       WHEN f1 IN ('\N', '') OR f2 IN ('\N', '') OR f3 IN ('\N', '') OR f4 IN ('\N', '') OR f5 IN ('\N', '')
         OR f6 IN ('\N', '') THEN 'null'
       WHEN order_number IS NULL OR customer_number IS NULL OR product_code IS NULL THEN 'number'
       WHEN order_date IS NULL OR entry_date IS NULL THEN 'timestamp'
       WHEN order_amount IS NULL THEN 'amount' END AS reason FROM v),
k AS (SELECT *, CASE WHEN trim(t, ' ') = '' THEN 'blank' WHEN trim(parts[1], ' ') = 'order_number' THEN 'header'
                     WHEN reason IS NULL THEN 'good' ELSE 'rejected' END AS kind FROM r)
"""

FEED_GOOD_RECORDS_SQL = _PARSED + """
SELECT DISTINCT order_number, customer_number, product_code, order_date, entry_date, order_amount FROM k WHERE kind = 'good'
"""

FEED_REJECTS_SQL = _PARSED + "SELECT line_id, file_name, line_number, reason FROM k WHERE kind = 'rejected'"

FEED_FILE_AUDIT_SQL = _PARSED + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kind = 'header') AS headers,
  count(*) FILTER (WHERE kind = 'blank') AS blanks, count(*) FILTER (WHERE kind = 'good') AS good,
  count(*) FILTER (WHERE kind = 'rejected') AS rejected,
  count(DISTINCT (order_number, customer_number, product_code, order_date, entry_date, order_amount))
    FILTER (WHERE kind = 'good') AS distinct_good
FROM k GROUP BY file_name
"""

STAGED_WITH_FEED_SQL = _PARSED + """
SELECT order_number, customer_number, product_code, order_date, entry_date, order_amount FROM sales_order
UNION
SELECT order_number, customer_number, product_code, order_date, entry_date, order_amount FROM k WHERE kind = 'good'
"""
