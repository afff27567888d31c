import pytest

from starwright.plans import star_jobs, star_sql
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (star_jobs.customer_dimension, star_sql.CUSTOMER_DIMENSION_SQL),
    (star_jobs.product_dimension, star_sql.PRODUCT_DIMENSION_SQL),
    (star_jobs.order_dimension, star_sql.ORDER_DIMENSION_SQL),
    (star_jobs.sales_fact, star_sql.SALES_FACT_SQL),
    (star_jobs.sales_product_pairs, star_sql.PRODUCT_PAIRS_SQL),
    (star_jobs.lines_with_customer_version, star_sql.CUSTOMER_VERSION_AT_ORDER_SQL),
    (star_jobs.lines_with_product_version, star_sql.PRODUCT_VERSION_AT_ORDER_SQL),
    (star_jobs.lines_with_calendar_day, star_sql.CALENDAR_DAY_OF_LINE_SQL),
    (star_jobs.unmatched_lines, star_sql.UNMATCHED_LINES_SQL),
    (star_jobs.load_reconciliation, star_sql.LOAD_RECONCILIATION_SQL),
    (star_jobs.customer_changes, star_sql.CUSTOMER_CHANGES_SQL),
    (star_jobs.product_changes, star_sql.PRODUCT_CHANGES_SQL),
    (star_jobs.customer_expiry_step, star_sql.CUSTOMER_EXPIRY_SQL),
    (star_jobs.customer_new_versions_step, star_sql.CUSTOMER_NEW_VERSIONS_SQL),
    (star_jobs.customer_name_overwrite_step, star_sql.CUSTOMER_NAME_OVERWRITE_SQL),
    (star_jobs.customer_new_members_step, star_sql.CUSTOMER_NEW_MEMBERS_SQL),
    (star_jobs.customer_key_assignment_step, star_sql.CUSTOMER_OPENED_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck_rows(odd, sql))
