"""Orders found by one load window, and facts stored by day. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from starwright.functions.dates import as_date
from starwright.operators.dimensions import extend_order_dimension, unknown_orders
from starwright.plans import star_jobs
from starwright.schemas import OPEN_END

START, END = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)


@pytest.fixture
def staged(spark, tmp_path):
    rows = [
        (1, "2024-01-01 09:00:00", "2024-01-01 10:00:00"),
        (1, "2024-01-02 09:00:00", "2024-01-02 10:00:00"),
        (2, "2024-01-02 08:00:00", "2024-01-02 09:00:00"),
        (2, "2024-01-01 23:00:00", "2024-01-02 11:00:00"),
        (2, "2024-01-01 23:00:00", "2024-01-02 11:00:00"),
        (3, "2024-01-02 12:00:00", "2024-01-03 00:00:00"),
    ]
    lines = spark.createDataFrame(rows, "order_number long, order_date string, entry_date string")
    lines = lines.selectExpr(
        "order_number", "cast(order_date as timestamp_ntz) order_date", "cast(entry_date as timestamp_ntz) entry_date"
    )
    lines.write.parquet(f"{tmp_path}/lines")
    return spark.read.parquet(f"{tmp_path}/lines")


@pytest.fixture
def known(spark):
    return spark.createDataFrame([(7, 1)], "order_sk long, order_number long")


def test_a_window_adds_its_unknown_orders_once(staged, known):
    added = extend_order_dimension(known, staged, START, END).collect()
    assert [tuple(r) for r in added] == [(8, 2, 1, dt.date(2024, 1, 1), OPEN_END)]


def test_both_bounds_of_the_window_reach_the_scan(staged, known):
    plan = unknown_orders(known, staged, START, END)._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters") :].splitlines()[0]
    assert "GreaterThanOrEqual(entry_date" in pushed and "LessThan(entry_date" in pushed


def test_dates_may_leave_out_leading_zeros():
    assert as_date("2018-1-1") == as_date("2018-01-01") == dt.date(2018, 1, 1)
    with pytest.raises(ValueError):
        as_date("2018-13-1")


def test_the_fact_is_stored_by_order_day(spark):
    fact = star_jobs.sales_fact(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    days = fact.select("order_date").distinct().count()
    folders = {os.path.dirname(f) for f in fact.inputFiles()}
    assert len(folders) == days > 1 and all("order_date=" in f for f in folders)
