"""Reference SQL (DuckDB dialect) for the import and storage jobs."""

from .star_sql import CUSTOMER_DIMENSION_SQL, SALES_FACT_SQL

LATEST_CUSTOMER_COPY_SQL = """
SELECT DISTINCT * EXCLUDE (snapshot_date) FROM customer_snapshot
WHERE snapshot_date = (SELECT max(snapshot_date) FROM customer_snapshot)
"""

LATEST_PRODUCT_COPY_SQL = """
SELECT DISTINCT * EXCLUDE (snapshot_date) FROM product_snapshot
WHERE snapshot_date = (SELECT max(snapshot_date) FROM product_snapshot)
"""

LINES_AFTER_MARK_SQL = """
SELECT DISTINCT * FROM sales_order
WHERE entry_date > TIMESTAMP '2024-03-01 00:00:00' AND entry_date <= (SELECT max(entry_date) FROM sales_order)
"""

ALL_LINES_SQL = "SELECT * FROM sales_order"

SCRUBBED_EXTRACTS_SQL = """
SELECT customer_number,
  translate(customer_name, chr(9) || chr(13) || chr(10) || chr(1), '    ') AS customer_name,
  translate(customer_street_address, chr(9) || chr(13) || chr(10) || chr(1), '    ') AS customer_street_address,
  customer_zip_code,
  translate(customer_city, chr(9) || chr(13) || chr(10) || chr(1), '    ') AS customer_city,
  translate(customer_state, chr(9) || chr(13) || chr(10) || chr(1), '    ') AS customer_state,
  snapshot_date
FROM customer_snapshot
"""

TEXT_ROUNDTRIP_SQL = (
    "SELECT DISTINCT * EXCLUDE (snapshot_date) FROM (" + SCRUBBED_EXTRACTS_SQL + ")\n"
    "WHERE snapshot_date = (SELECT max(snapshot_date) FROM customer_snapshot)"
)

BUCKETED_DIMENSION_SQL = CUSTOMER_DIMENSION_SQL

PARTITIONED_FACT_SQL = SALES_FACT_SQL
