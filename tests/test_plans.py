"""Plan checks: no Cartesian products or Python UDFs, filters reach the scan."""

import pytest

from starwright.plans import feed_jobs, order_jobs, report_jobs, star_jobs

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        star_jobs.sales_fact,
        star_jobs.sales_product_pairs,
        star_jobs.unmatched_lines,
        star_jobs.customer_changes,
        order_jobs.basket_pair_counts,
        order_jobs.numbered_lines,
        report_jobs.extract_change_log,
        report_jobs.sales_by_current_state,
        feed_jobs.parsed_feed_orders,
    ],
    ids=lambda f: f.__name__,
)
def test_no_cartesian_or_python(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    for bad in BAD:
        assert bad not in plan, f"{bad} in plan of {job.__name__}"


def test_window_filters_reach_the_scan(spark, tiny):
    plan = _plan(order_jobs.lines_in_load_window(spark, tiny))
    assert "PushedFilters: [IsNotNull(entry_date), GreaterThanOrEqual(entry_date" in plan
    plan = _plan(order_jobs.lines_placed_in_february(spark, tiny))
    assert "GreaterThanOrEqual(order_date" in plan and "LessThan(order_date" in plan


def test_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(order_jobs.distinct_customers_by_day(spark, tiny))
    assert "ReadSchema: struct<customer_number:bigint,order_date:timestamp_ntz>" in plan


def test_numbering_does_not_repeat_the_deduplication(spark, tiny):
    plan = _plan(order_jobs.numbered_lines(spark, tiny))
    assert "Aggregate" not in plan
