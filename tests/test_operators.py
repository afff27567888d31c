import datetime as dt
import decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starwright.functions.keys import row_sequence
from starwright.operators.facts import asof_lookup, skew_aware_join
from starwright.operators.quality import dimension_checks
from starwright.plans import bootstrap, order_jobs, report_jobs, sales
from tests.conftest import rows_of

ORDER = ["order_number", "product_code", "entry_date", "order_amount", "customer_number", "order_date"]


@pytest.mark.parametrize("rows_per_range", [50, 997, 5000, 10**6])
def test_row_sequence_does_not_depend_on_ranges(spark, odd, rows_per_range):
    lines = sales.distinct_lines(spark, odd).repartition(13)
    got = row_sequence(lines, ORDER, name="seq", rows_per_range=rows_per_range, samples_per_range=4, max_ranges=700)
    want = lines.withColumn("seq", F.row_number().over(Window.orderBy(*ORDER)).cast("long"))
    assert sorted(rows_of(got)) == sorted(rows_of(want))


def test_row_sequence_with_nulls_and_start(spark):
    # Keys with nulls and ties broken by a second column, made up for the test.
    rows = [(None, 1), (None, 2), (1, None), (1, 1), (2, 5), (3, 0), (3, 1)] * 1
    df = spark.createDataFrame(rows, "a int, b int")
    got = row_sequence(df, ["a", "b"], name="n", start=101, rows_per_range=2, samples_per_range=3)
    want = df.withColumn("n", (F.row_number().over(Window.orderBy("a", "b")) + 100).cast("long"))
    assert sorted(rows_of(got), key=repr) == sorted(rows_of(want), key=repr)


def test_salted_join_equals_plain_join(spark):
    # One customer holds most lines; dimension versions made up for the test.
    lines = [(i, 1 if i % 3 else (i % 7) + 2, dt.datetime(2024, 1, 1 + i % 20, 12)) for i in range(600)]
    facts = spark.createDataFrame(lines, "line long, customer_number long, order_date timestamp_ntz")
    dim = spark.createDataFrame(
        [(1, 10, dt.date(2024, 1, 1), dt.date(2024, 1, 10)), (1, 11, dt.date(2024, 1, 10), dt.date(2050, 1, 1))]
        + [(k, 100 + k, dt.date(2024, 1, 1), dt.date(2050, 1, 1)) for k in range(2, 9)],
        "customer_number long, customer_sk long, effective_date date, expiry_date date",
    )
    salted = asof_lookup(facts, dim, "customer_number", ["customer_sk"], hot=[1])
    plain = asof_lookup(facts, dim, "customer_number", ["customer_sk"], hot=[])
    assert sorted(rows_of(salted)) == sorted(rows_of(plain))
    assert salted.count() == 600


def test_distinct_customers_estimate_within_five_percent(spark, small):
    est = {r.order_day: r.customers_est for r in order_jobs.distinct_customers_by_day(spark, small).collect()}
    lines = spark.read.parquet(f"{small}/sales_order.parquet")
    exact = {r[0]: r[1] for r in lines.groupBy(F.to_date("order_date")).agg(F.countDistinct("customer_number")).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_amount_quantiles_within_rank_bounds(spark, small):
    got = {r.month: r for r in order_jobs.amount_quantiles_by_month(spark, small).collect()}
    lines = sales.distinct_lines(spark, small).select(F.trunc(F.to_date("order_date"), "month").alias("m"), "order_amount")
    by_month = {}
    for r in lines.collect():
        by_month.setdefault(r.m, []).append(float(r.order_amount))
    assert got.keys() == by_month.keys()
    for m, values in by_month.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n))]
            assert lo <= getattr(got[m], name) <= hi


def test_heavy_products_bounds(spark, small):
    lines = spark.read.parquet(f"{small}/sales_order.parquet")
    n = lines.count()
    exact = {r[0]: r[1] for r in lines.groupBy("product_code").count().collect()}
    got = {r.product_code: r.lines_est for r in order_jobs.heavy_products(spark, small).collect()}
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert code in got
    for code, est in got.items():
        assert exact[code] >= 0.009 * n and abs(est - exact[code]) <= 0.001 * n


def test_invariants_zero_and_detected(spark, tiny):
    assert {r.check: r.violations for r in report_jobs.customer_dimension_checks(spark, tiny).collect()} == {
        "duplicate_sk": 0, "overlap": 0, "version_gap": 0, "multiple_current": 0,
        "current_not_in_extract": 0, "extract_key_not_current": 0,
    }
    # A broken dimension made up for the test.
    dim = spark.createDataFrame(
        [
            (1, 1, 1, dt.date(2024, 1, 1), dt.date(2050, 1, 1)),
            (1, 1, 3, dt.date(2024, 1, 5), dt.date(2050, 1, 1)),
            (2, 2, 1, dt.date(2024, 1, 1), dt.date(2050, 1, 1)),
        ],
        "customer_sk long, customer_number long, version int, effective_date date, expiry_date date",
    )
    extract = spark.createDataFrame([(2,), (3,)], "customer_number long")
    got = {r.check: r.violations for r in dimension_checks(dim, extract, "customer_number", "customer_sk").collect()}
    assert got == {"duplicate_sk": 1, "overlap": 1, "version_gap": 1, "multiple_current": 1,
                   "current_not_in_extract": 1, "extract_key_not_current": 1}


def test_bootstrap_lists_every_table(spark, tiny):
    from starwright.plans.warehouse import LAYERS

    listing = {r.table_name: r for r in bootstrap.bootstrap_listing(spark, tiny).collect()}
    assert set(listing) == {t for tables in LAYERS.values() for t in tables}
    lines = spark.read.parquet(f"{tiny}/sales_order.parquet").count()
    assert listing["sales_order"].rows == lines
    assert listing["dim_date"].rows == 14611
    assert listing["fact_sales_order"].rows == 0


def test_salted_pairs_equal_plain_pairs(spark, tiny):
    from starwright.operators.facts import product_pairs

    fact = sales.star_fact(spark, tiny)
    orders = [r[0] for r in fact.groupBy("order_sk").count().orderBy(F.col("count").desc()).limit(3).collect()]
    assert sorted(rows_of(product_pairs(fact, hot=orders))) == sorted(rows_of(product_pairs(fact, hot=[])))


def test_reloading_an_extract_changes_nothing(spark, odd):
    from starwright.operators.dimensions import extract_for_day, merge_dimension
    from starwright.sources.storage import stage

    snaps = spark.read.parquet(f"{odd}/customer_snapshot.parquet")
    days = sales.snapshot_days(snaps)
    state = sales.customer_history(spark, odd, through=days[3])
    again = stage(merge_dimension(state, extract_for_day(snaps, sales.CUSTOMER, days[3]), sales.CUSTOMER, days[3]))
    assert sorted(rows_of(again), key=repr) == sorted(rows_of(state), key=repr)
    nxt = merge_dimension(state, extract_for_day(snaps, sales.CUSTOMER, days[4]), sales.CUSTOMER, days[4])
    assert sorted(rows_of(nxt), key=repr) == sorted(rows_of(sales.customer_history(spark, odd, through=days[4])), key=repr)


def test_load_window_and_seed(spark):
    from starwright.plans.warehouse import LoadWindow, load_window
    from starwright.schemas import PRODUCT
    from starwright.sources.storage import seed

    first = load_window("2024-01-01")
    assert first == LoadWindow(None, dt.datetime(2024, 1, 2))
    assert load_window(dt.date(2024, 1, 8), first) == LoadWindow(dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 9))
    # Three product rows made up for the test; codes continue above an existing 7.
    existing = spark.createDataFrame([(7, "x", "y")], PRODUCT)
    got = seed(spark, [("garden hose", "outdoor"), ("oak shelf", "furniture"), ("candle", "decor")], PRODUCT,
               key="product_code", existing=existing)
    assert sorted(rows_of(got)) == [(8, "candle", "decor"), (9, "garden hose", "outdoor"), (10, "oak shelf", "furniture")]
