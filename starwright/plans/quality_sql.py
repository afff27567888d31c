"""Reference SQL (DuckDB dialect) for the extract and legacy-dimension checks."""

CUSTOMER_EXTRACT_QUALITY_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM customer_snapshot GROUP BY ALL),
k AS (SELECT snapshot_date, customer_number, sum(copies) AS r, count(*) AS n,
        count(*) FILTER (WHERE customer_street_address IS NULL) AS ns,
        count(*) FILTER (WHERE regexp_matches(coalesce(customer_name, '') || coalesce(customer_street_address, '')
             || coalesce(customer_city, '') || coalesce(customer_state, ''), '[\\t\\r\\n\\x01]')) AS nd
      FROM d GROUP BY 1, 2)
SELECT snapshot_date, CAST(sum(r) AS BIGINT) AS n_rows, CAST(sum(r) - sum(n) AS BIGINT) AS n_repeated,
  count(customer_number) AS n_keys, count(*) FILTER (WHERE customer_number IS NOT NULL AND n > 1) AS n_conflicting_keys,
  CAST(sum(ns) AS BIGINT) AS n_null_street, CAST(sum(nd) AS BIGINT) AS n_delimiter_rows
FROM k GROUP BY snapshot_date
"""

PRODUCT_EXTRACT_QUALITY_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM product_snapshot GROUP BY ALL),
k AS (SELECT snapshot_date, product_code, sum(copies) AS r, count(*) AS n,
        count(*) FILTER (WHERE product_category IS NULL) AS nc
      FROM d GROUP BY 1, 2)
SELECT snapshot_date, CAST(sum(r) AS BIGINT) AS n_rows, CAST(sum(r) - sum(n) AS BIGINT) AS n_repeated,
  count(product_code) AS n_keys, count(*) FILTER (WHERE product_code IS NOT NULL AND n > 1) AS n_conflicting_keys,
  CAST(sum(nc) AS BIGINT) AS n_null_category
FROM k GROUP BY snapshot_date
"""

LEGACY_CURRENT_ROWS_SQL = "SELECT * FROM legacy_dim_customer WHERE expiry_date = DATE '2050-01-01'"

LEGACY_INTEGER_VERSIONS_SQL = """
SELECT * REPLACE (CAST(CAST(version AS DOUBLE) AS INTEGER) AS version) FROM legacy_dim_customer
"""

LEGACY_CLOSE_MISSING_SQL = """
SELECT * REPLACE (CASE WHEN expiry_date = DATE '2050-01-01' AND customer_number NOT IN
    (SELECT customer_number FROM customer_snapshot WHERE snapshot_date = DATE '2024-01-01')
  THEN DATE '2024-01-01' ELSE expiry_date END AS expiry_date)
FROM legacy_dim_customer
"""

LEGACY_WITHOUT_MISSING_SQL = """
SELECT * FROM legacy_dim_customer WHERE customer_number IN
  (SELECT customer_number FROM customer_snapshot WHERE snapshot_date = (SELECT max(snapshot_date) FROM customer_snapshot))
"""

LEGACY_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM legacy_dim_customer),
counts AS (SELECT customer_number, count(*) AS n_rows FROM legacy_dim_customer GROUP BY 1),
dk AS (SELECT customer_number, count(*) AS n_distinct,
         count(*) FILTER (WHERE expiry_date = DATE '2050-01-01') AS n_current FROM d GROUP BY 1),
ov AS (SELECT DISTINCT a.customer_number FROM d a JOIN d b ON a.customer_number = b.customer_number
         AND (a.customer_sk, a.customer_name, a.customer_street_address, a.customer_zip_code, a.customer_city,
              a.customer_state, a.version, a.effective_date, a.expiry_date)
             IS DISTINCT FROM (b.customer_sk, b.customer_name, b.customer_street_address, b.customer_zip_code,
              b.customer_city, b.customer_state, b.version, b.effective_date, b.expiry_date)
         AND greatest(a.effective_date, b.effective_date) < least(a.expiry_date, b.expiry_date)),
v AS (SELECT customer_number, min(x) = 1 AND max(x) = count(DISTINCT x) AS ok
      FROM (SELECT DISTINCT customer_number, CAST(version AS DOUBLE) AS x FROM d) GROUP BY 1)
SELECT c.customer_number, c.n_rows, c.n_rows - dk.n_distinct AS n_repeated, dk.n_current,
  ov.customer_number IS NOT NULL AS overlapping, v.ok AS versions_ok
FROM counts c JOIN dk USING (customer_number) JOIN v USING (customer_number)
LEFT JOIN ov USING (customer_number)
"""

LEGACY_REPAIRED_SQL = """
WITH d AS (SELECT DISTINCT * FROM legacy_dim_customer),
o AS (SELECT *, row_number() OVER w AS pos, lead(effective_date) OVER w AS next_eff
      FROM d WINDOW w AS (PARTITION BY customer_number ORDER BY effective_date NULLS FIRST, CAST(version AS DOUBLE) NULLS FIRST,
        expiry_date NULLS FIRST, customer_sk NULLS FIRST, customer_name NULLS FIRST, customer_street_address NULLS FIRST,
        customer_zip_code NULLS FIRST, customer_city NULLS FIRST, customer_state NULLS FIRST))
SELECT CAST(row_number() OVER (ORDER BY customer_number, pos) AS BIGINT) AS customer_sk, customer_number,
  customer_name, customer_street_address, customer_zip_code, customer_city, customer_state,
  CAST(pos AS INTEGER) AS version, effective_date, coalesce(next_eff, expiry_date) AS expiry_date
FROM o
"""
