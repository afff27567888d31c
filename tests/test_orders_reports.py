import datetime as dt

import pytest
from pyspark.sql import functions as F

from starwright.plans import order_jobs, order_sql, quality_jobs, quality_sql, report_jobs, report_sql
from starwright.schemas import AMOUNT
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    (order_jobs.lines_in_load_window, order_sql.LINES_IN_LOAD_WINDOW_SQL),
    (order_jobs.lines_placed_in_february, order_sql.LINES_PLACED_IN_FEBRUARY_SQL),
    (order_jobs.days_to_rebuild, order_sql.DAYS_TO_REBUILD_SQL),
    (order_jobs.late_order_lines, order_sql.LATE_LINES_SQL),
    (order_jobs.line_copies, order_sql.LINE_COPIES_SQL),
    (order_jobs.order_totals, order_sql.ORDER_TOTALS_SQL),
    (order_jobs.customer_totals, order_sql.CUSTOMER_TOTALS_SQL),
    (order_jobs.numbered_lines, order_sql.NUMBERED_LINES_SQL),
    (order_jobs.basket_pair_counts, order_sql.PAIR_ORDER_COUNTS_SQL),
    (order_jobs.top_basket_pairs, order_sql.TOP_PAIRS_SQL),
    (order_jobs.generated_orders, order_sql.GENERATED_ORDERS_SQL),
    (order_jobs.export_reconciliation, order_sql.EXPORT_RECONCILIATION_SQL),
    (order_jobs.customer_retention, order_sql.CUSTOMER_RETENTION_SQL),
    (report_jobs.product_versions, report_sql.PRODUCT_VERSIONS_SQL),
    (report_jobs.sales_by_day, report_sql.DAILY_SALES_SQL),
    (report_jobs.sales_by_state_as_ordered, report_sql.MONTHLY_SALES_BY_STATE_AT_ORDER_SQL),
    (report_jobs.sales_by_current_state, report_sql.SALES_BY_LATEST_STATE_SQL),
    (report_jobs.category_sales_by_month, report_sql.MONTHLY_SALES_BY_CATEGORY_AT_ORDER_SQL),
    (report_jobs.customer_version_sales, report_sql.SALES_PER_CUSTOMER_VERSION_SQL),
    (report_jobs.customers_as_of, report_sql.CUSTOMERS_ON_FEBRUARY_14_SQL),
    (report_jobs.one_customer_history, report_sql.CUSTOMER_ONE_HISTORY_SQL),
    (report_jobs.customer_change_counts, report_sql.CUSTOMER_CHANGES_PER_LOAD_SQL),
    (report_jobs.extract_change_log, report_sql.EXTRACT_CHANGE_LOG_SQL),
    (quality_jobs.customer_extract_quality, quality_sql.CUSTOMER_EXTRACT_QUALITY_SQL),
    (quality_jobs.product_extract_quality, quality_sql.PRODUCT_EXTRACT_QUALITY_SQL),
    (quality_jobs.legacy_current, quality_sql.LEGACY_CURRENT_ROWS_SQL),
    (quality_jobs.legacy_with_integer_versions, quality_sql.LEGACY_INTEGER_VERSIONS_SQL),
    (quality_jobs.legacy_close_missing, quality_sql.LEGACY_CLOSE_MISSING_SQL),
    (quality_jobs.legacy_without_missing, quality_sql.LEGACY_WITHOUT_MISSING_SQL),
    (quality_jobs.legacy_audit, quality_sql.LEGACY_AUDIT_SQL),
    (quality_jobs.legacy_repaired, quality_sql.LEGACY_REPAIRED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck_rows(odd, sql))


@pytest.mark.parametrize(
    "job,sql",
    [
        (order_jobs.lines_in_load_window, order_sql.LINES_IN_LOAD_WINDOW_SQL),
        (order_jobs.lines_placed_in_february, order_sql.LINES_PLACED_IN_FEBRUARY_SQL),
        (order_jobs.days_to_rebuild, order_sql.DAYS_TO_REBUILD_SQL),
        (order_jobs.late_order_lines, order_sql.LATE_LINES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_results_do_not_depend_on_session_time_zone(spark, odd, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(job(spark, odd), duck_rows(odd, sql))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_reconciliation_by_hand(spark):
    export = [(1, 1, 5), (1, 1, 5), (1, 2, None), (1, 3, 7), (2, 1, 4)]
    staged = [(1, 1, 2, "a"), (1, 1, 3, "b"), (1, 1, 3, "b"), (1, 2, 1, "a"), (1, 4, 9, "a"), (3, 1, 6, "a")]
    got = order_jobs.reconcile_orders(
        spark.createDataFrame(export, "order_number long, product_code long, product_amount int")
        .withColumn("product_amount", F.col("product_amount").cast(AMOUNT)),
        spark.createDataFrame(staged, "order_number long, product_code long, order_amount int, entry string")
        .withColumn("order_amount", F.col("order_amount").cast(AMOUNT)),
    )
    assert sorted(rows_of(got)) == [(1, 3, 3, 1, 1, 1, 12, 15), (2, 1, 0, 1, 0, 0, 4, 0), (3, 0, 1, 0, 1, 0, 0, 6)]


def test_retention_by_hand(spark):
    lines = [(1, "2024-01-31", 5), (1, "2024-03-01", 1), (1, "2024-03-01", 1), (2, "2024-01-01", 2), (3, "2024-03-31", 4)]
    lines = spark.createDataFrame(lines, "customer_number long, day string, order_amount int")
    got = order_jobs.retention(lines.withColumn("order_date", F.col("day").cast("timestamp_ntz")).drop("day"))
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert sorted(rows_of(got)) == [(january, january, 2, 2, 7), (january, march, 2, 1, 1), (march, march, 1, 1, 4)]
