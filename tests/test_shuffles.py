"""How often large tables are shuffled, read from the plans."""

import datetime as dt

import pytest

from starwright.operators.dimensions import dimension_history
from starwright.operators.facts import distinct_by_order, product_pairs
from starwright.plans.sales import PRODUCT
from tests.conftest import rows_of


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture
def joined_by_shuffle(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def fact(spark):
    day = dt.date(2024, 1, 1)
    sales = [(1, 1, 5), (1, 2, 6), (1, 2, 7), (2, 1, 8), (None, 1, 9), (None, 2, 9)]
    columns = "order_sk long, product_sk long, order_amount int, order_date_sk int, customer_sk long, order_date date, home_day date"
    return spark.createDataFrame([(*sale, 1, 3, day, day) for sale in sales], columns)


def test_pairs_shuffle_the_fact_once(fact, joined_by_shuffle):
    for rows in (fact, fact.drop("home_day")):
        pairs = product_pairs(rows, hot=[])
        assert shuffles(pairs) == 1
        assert sorted((r.order_sk, r.amount1, r.amount2) for r in pairs.collect()) == [(1, 5, 6), (1, 5, 7)]


def test_distinct_lines_join_their_orders_without_another_shuffle(spark, joined_by_shuffle):
    lines = spark.createDataFrame([(1, 5), (1, 5), (1, 6), (2, 5)], "order_number long, amount int")
    orders = spark.createDataFrame([(1, 10), (2, 20)], "order_number long, order_sk long")
    for hot, count in (({}, 2), ({"order_number": [1]}, 3)):
        joined = distinct_by_order(lines, hot).join(orders, "order_number")
        assert shuffles(joined) == count
        assert sorted(rows_of(joined)) == [(1, 5, 10), (1, 6, 10), (2, 5, 20)]


def test_a_history_shuffles_the_extracts_once(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 8)]
    extracts = spark.createDataFrame([(1, "a", "x", d) for d in days], "product_code long, product_name string, product_category string, snapshot_date date")
    history = dimension_history(extracts, PRODUCT, days, validate=False)
    assert shuffles(history) == 1
    assert history.count() == 1
