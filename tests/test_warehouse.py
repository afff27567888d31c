import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from starwright.operators.dimensions import ExtractError
from starwright.plans import load_jobs, load_sql
from starwright.plans.warehouse import LoadError, Warehouse
from starwright.session import new_path
from tests.conftest import assert_same_rows, duck_rows

D1, D2, D3 = dt.date(2018, 3, 1), dt.date(2018, 3, 2), dt.date(2018, 3, 3)
CUSTOMER_DDL = (
    "customer_number bigint, customer_name string, customer_street_address string, customer_zip_code int, "
    "customer_city string, customer_state string, snapshot_date date"
)
PRODUCT_DDL = "product_code bigint, product_name string, product_category string, snapshot_date date"
LINE_DDL = (
    "order_number bigint, customer_number bigint, product_code bigint, order_date timestamp_ntz, "
    "entry_date timestamp_ntz, order_amount decimal(18,2)"
)


def _c(k, name, street, zip_code, day):
    return (k, name, street, zip_code, "City", "State", day)


@pytest.fixture(scope="module")
def golden(spark):
    # Three days of small extracts and order lines, made up for the test.
    customers = [
        _c(1, "Ash", "1 Elm", 100, D1), _c(1, "Ash", "1 Oak", 200, D2), _c(1, "Ash Ltd", "1 Pine", 300, D3),
        _c(2, "Birch", "2 Elm", 100, D1), _c(2, "Birch Ltd", "2 Elm", 100, D2), _c(2, "Birch Ltd", "2 Elm", 100, D3),
        _c(3, "Cedar", "3 Elm", 100, D1), _c(3, "Cedar Ltd", "3 Oak", 200, D2), _c(3, "Cedar Ltd", "3 Oak", 200, D3),
        _c(4, "Dogwood", "4 Elm", 100, D1), _c(4, "Dogwood", "4 Elm", 100, D3),
        _c(5, "Fir", "5 Elm", 100, D1), _c(5, "Fir", "5 Elm", 200, D2), _c(5, "Fir", "5 Elm", 200, D3),
        _c(6, "Gum", "6 Elm", 100, D2), _c(6, "Gum", "6 Elm", 100, D3),
        _c(7, "Holly", None, 100, D1), _c(7, "Holly", "7 Elm", 100, D2), _c(7, "Holly", "7 Elm", 100, D3),
        _c(7, "Holly", "7 Elm", 100, D3),
    ]
    products = [
        (1, "Disk", "Storage", D1), (1, "Disk XL", "Storage", D2), (1, "Disk XL", "Storage", D3),
        (2, "Tape", "Storage", D1), (2, "Tape", "Legacy", D2),
        (3, "Panel", "Display", D1), (3, "Panel", "Display", D2), (3, "Panel", "Display", D3),
        (4, "Mouse", "Input", D3),
    ]
    t = dt.datetime
    lines = [
        (101, 1, 1, t(2018, 3, 1, 10), t(2018, 3, 1, 10), decimal.Decimal("10.00")),
        (101, 1, 2, t(2018, 3, 1, 10), t(2018, 3, 1, 10), decimal.Decimal("20.00")),
        (102, 1, 1, t(2018, 3, 2), t(2018, 3, 2), decimal.Decimal("30.00")),
        (102, 1, 2, t(2018, 3, 2), t(2018, 3, 2), decimal.Decimal("40.00")),
        (102, 1, 3, t(2018, 3, 2), t(2018, 3, 2), decimal.Decimal("50.00")),
        (103, 4, 3, t(2018, 3, 2, 12), t(2018, 3, 2, 12), decimal.Decimal("60.00")),
        (104, 3, 1, t(2018, 3, 1, 23, 59, 59), t(2018, 3, 3, 9), decimal.Decimal("70.00")),
        (105, 4, 2, t(2018, 3, 3, 8), t(2018, 3, 3, 8), decimal.Decimal("80.00")),
        (106, 4, 4, t(2018, 3, 3, 9), t(2018, 3, 3, 9), decimal.Decimal("90.00")),
    ]
    return (
        spark.createDataFrame(customers, CUSTOMER_DDL),
        spark.createDataFrame(products, PRODUCT_DDL),
        spark.createDataFrame(lines, LINE_DDL),
    )


def _load_three(spark, golden):
    c, p, l = golden
    wh = Warehouse.open(spark, new_path(spark, "golden"))
    for d in (D1, D2, D3):
        wh.run_daily(c, p, l, d)
    return wh


def _state(wh):
    dc = sorted((r.customer_sk, r.customer_number, r.customer_name, r.customer_street_address, r.customer_zip_code,
                 r.version, r.effective_date, r.expiry_date) for r in wh.customer_dimension().collect())
    dp = sorted(tuple(r) for r in wh.product_dimension().collect())
    do = sorted(tuple(r) for r in wh.order_dimension().collect())
    fact = sorted(tuple(r) for r in wh.fact().select("order_sk", "customer_sk", "product_sk", "order_date_sk", "order_amount").collect())
    pairs = sorted(tuple(r)[:7] for r in wh.pairs().collect())
    return dc, dp, do, fact, pairs


OPEN = dt.date(2050, 1, 1)


def test_golden_three_loads(spark, golden):
    wh = _load_three(spark, golden)
    dc, dp, do, fact, pairs = _state(wh)
    assert dc == [
        (1, 1, "Ash Ltd", "1 Elm", 100, 1, D1, D2),
        (2, 2, "Birch Ltd", "2 Elm", 100, 1, D1, OPEN),
        (3, 3, "Cedar Ltd", "3 Elm", 100, 1, D1, D2),
        (4, 4, "Dogwood", "4 Elm", 100, 1, D1, D2),
        (5, 5, "Fir", "5 Elm", 100, 1, D1, OPEN),
        (6, 7, "Holly", None, 100, 1, D1, D2),
        (7, 1, "Ash Ltd", "1 Oak", 200, 2, D2, D3),
        (8, 3, "Cedar Ltd", "3 Oak", 200, 2, D2, OPEN),
        (9, 6, "Gum", "6 Elm", 100, 1, D2, OPEN),
        (10, 7, "Holly", "7 Elm", 100, 2, D2, OPEN),
        (11, 1, "Ash Ltd", "1 Pine", 300, 3, D3, OPEN),
        (12, 4, "Dogwood", "4 Elm", 100, 2, D3, OPEN),
    ]
    assert dp == [
        (1, 1, "Disk", "Storage", 1, D1, D2),
        (2, 2, "Tape", "Storage", 1, D1, D2),
        (3, 3, "Panel", "Display", 1, D1, OPEN),
        (4, 1, "Disk XL", "Storage", 2, D2, OPEN),
        (5, 2, "Tape", "Legacy", 2, D2, D3),
        (6, 4, "Mouse", "Input", 1, D3, OPEN),
    ]
    assert [(r[0], r[1]) for r in do] == [(1, 101), (2, 102), (3, 103), (4, 104), (5, 105), (6, 106)]
    dec = decimal.Decimal
    assert fact == sorted([
        (1, 1, 1, 20180301, dec("10.00")), (1, 1, 2, 20180301, dec("20.00")), (4, 3, 1, 20180301, dec("70.00")),
        (2, 7, 4, 20180302, dec("30.00")), (2, 7, 5, 20180302, dec("40.00")), (2, 7, 3, 20180302, dec("50.00")),
        (6, 12, 6, 20180303, dec("90.00")),
    ])
    assert pairs == sorted([
        (20180301, 1, 1, 1, dec("10.00"), 2, dec("20.00")),
        (20180302, 7, 2, 3, dec("50.00"), 4, dec("30.00")),
        (20180302, 7, 2, 3, dec("50.00"), 5, dec("40.00")),
        (20180302, 7, 2, 4, dec("30.00"), 5, dec("40.00")),
    ])
    # a rerun of the last day changes nothing
    before = _state(wh)
    c, p, l = golden
    wh.run_daily(c, p, l, D3)
    assert _state(wh) == before
    # an earlier day is refused
    with pytest.raises(LoadError):
        wh.run_daily(c, p, l, D2)


def test_seed_equals_series(spark, golden):
    c, p, l = golden
    series = _load_three(spark, golden)
    seeded = Warehouse.open(spark, new_path(spark, "golden-seed"))
    seeded.seed_from_history(c, p, l, D3)
    assert _state(seeded) == _state(series)


def test_conflicting_extract_is_refused(spark, golden):
    c, p, l = golden
    bad = c.unionByName(spark.createDataFrame([_c(2, "Other", "9 Elm", 100, D1)], CUSTOMER_DDL))
    wh = Warehouse.open(spark, new_path(spark, "golden-bad"))
    with pytest.raises(ExtractError):
        wh.run_daily(bad, p, l, D1)
    assert wh.last_completed() is None
    assert [r.status for r in wh.control().collect()].count("failed") == 1


def test_day_emptied_by_rebuild_is_dropped(spark, golden):
    c, p, l = golden
    wh = _load_three(spark, golden)
    assert wh.fact().where(F.col("order_date") == D3).count() == 1
    # order 106 vanishes from staging; rebuilding its day must not keep the old row
    gone = l.where(F.col("order_number") != 106)
    wh.run_daily(c, p, gone, D3)
    assert wh.fact().where(F.col("order_date") == D3).count() == 0
    assert D3 not in [r[0] for r in wh.fact().select("order_date").distinct().collect()]


BACKFILL_CASES = [
    (load_jobs.backfilled_fact, load_sql.BACKFILLED_FACT_SQL),
    (load_jobs.backfilled_pairs, load_sql.BACKFILLED_PAIRS_SQL),
    (load_jobs.backfilled_order_dimension, load_sql.ORDERS_BY_WINDOW_SQL),
    (load_jobs.last_daily_load, load_sql.LAST_LOAD_FACT_SQL),
    (load_jobs.resumed_loads, load_sql.RESUMED_LOADS_SQL),
]


@pytest.mark.parametrize("job,sql", BACKFILL_CASES, ids=[c[0].__name__ for c in BACKFILL_CASES])
def test_load_series_matches_reference_sql(spark, tiny, job, sql):
    assert_same_rows(job(spark, tiny), duck_rows(tiny, sql))


def test_resumed_warehouse_equals_uninterrupted(spark, tiny):
    wh = load_jobs.resume(spark, tiny)
    assert_same_rows(wh.fact(), duck_rows(tiny, load_sql.BACKFILLED_FACT_SQL))
    assert_same_rows(wh.pairs(), duck_rows(tiny, load_sql.BACKFILLED_PAIRS_SQL))
    statuses = [r.status for r in wh.control().collect()]
    assert statuses.count("started") == statuses.count("succeeded")
