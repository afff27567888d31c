"""A warehouse built from nothing: imports fill the staged tables that its daily loads read."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from starwright.operators.facts import product_pairs
from starwright.plans import bootstrap, load_sql
from starwright.plans.warehouse import LAYERS, Warehouse, _load_day
from starwright.session import new_path
from tests.conftest import assert_same_rows, duck_rows, normalise, rows_of
from tests.test_warehouse import CUSTOMER_DDL, LINE_DDL, PRODUCT_DDL

DAYS = [dt.date(2024, 1, d) for d in (1, 8, 15)]


@pytest.fixture(scope="module")
def loaded(spark, odd):
    """Five extract days of tables with nulls, repeated rows and orders with lines on several days."""
    return bootstrap.full_run(spark, odd, dt.date(2024, 1, 29))


def contents(wh):
    return {name: normalise(rows_of(wh.table(name))) for tables in LAYERS.values() for name in tables}


def test_sizes_after_each_load(loaded, odd):
    assert_same_rows(loaded[1], duck_rows(odd, f"SELECT * FROM ({load_sql.TABLE_SIZES_SQL}) WHERE load_date <= DATE '2024-01-29'"))


def test_pairs_of_orders_with_lines_on_several_days(loaded):
    fact = loaded[0].fact()
    assert fact.groupBy("order_sk").agg(F.count_distinct("order_date").alias("n")).where("n > 1").count() > 0
    assert normalise(rows_of(loaded[0].pairs())) == normalise(rows_of(product_pairs(fact, hot=[])))


def test_repeating_the_last_load_changes_no_table(loaded):
    wh = loaded[0]
    before = contents(wh)
    wh.load(wh.last_completed()["load_date"], hot={})
    assert contents(wh) == before
    assert contents(Warehouse.open(wh.spark, wh.root)) == before


def test_rebuild_impact_adds_up(loaded):
    wh = loaded[0]
    rows = wh.rebuild_impact().where(F.col("load_date") < dt.date(2024, 1, 29)).collect()
    assert all(r.rows_after == r.rows_before + r.gained - r.lost for r in rows)
    assert any(r.rows_before and r.gained for r in rows)
    first = [r for r in rows if r.load_date == DAYS[0]]
    assert DAYS[0] in {r.order_day for r in first} and not any(r.rows_before for r in first)


@pytest.fixture
def sources(spark):
    """Two customers, three products and a few order lines, made up for the test."""
    t = dt.datetime
    lines = [
        (1, 1, 1, t(2024, 1, 1, 9), t(2024, 1, 1, 9), decimal.Decimal("1.00")),
        (1, 1, 2, t(2024, 1, 9, 9), t(2024, 1, 10, 9), decimal.Decimal("2.00")),  # the same order, placed on another day
        (2, 1, 1, t(2024, 1, 2, 9), t(2024, 1, 2, 9), decimal.Decimal("3.00")),
        (2, 1, 3, t(2024, 1, 2, 9), t(2024, 1, 2, 9), decimal.Decimal("4.00")),
        (3, 2, 1, t(2024, 1, 8, 9), t(2024, 1, 8, 9), decimal.Decimal("5.00")),
    ]
    customers = [(k, f"Name {k}", "Street", 1, "City", "State", d) for k in (1, 2) for d in DAYS]
    products = [(k, f"Product {k}", "Kind", d) for k in (1, 2, 3) for d in DAYS]
    return spark.createDataFrame(customers, CUSTOMER_DDL), spark.createDataFrame(products, PRODUCT_DDL), spark.createDataFrame(lines, LINE_DDL)


def test_a_load_reads_and_writes_only_days_that_belong_together(spark, sources, monkeypatch):
    wh = Warehouse.open(spark, new_path(spark, "warehouse"))
    for day in DAYS[:2]:
        wh.import_day(*sources, day)
        wh.load(day, hot={})
    read = []
    stored = type(wh.staged_lines)
    plain = stored.read

    def watched(table, parts=None, changes=None):
        df = plain(table, parts, changes)
        if table.name in ("fact_sales_order", "sales_order") and parts is not None:
            read.extend((table.name, f.rsplit("/", 2)[1]) for f in df.inputFiles())
        return df

    monkeypatch.setattr(stored, "read", watched)
    versions = wh.store.state()[0]
    wh.import_day(*sources, DAYS[2])
    wh.load(DAYS[2], hot={})
    # the new line is on the 9th, and its order also has one on the 1st; nothing of the 2nd or 8th is touched
    days = {d.rsplit("-", 1)[1] for name, d in read if name == "fact_sales_order"}
    assert days == {"01", "09"}
    # lines entered since the last import can repeat staged ones of the 8th
    assert {d for name, d in read if name == "sales_order"} == {"order_day=2024-01-08", "order_day=2024-01-09"}
    changed = wh.store.log().where((F.col("version") > versions) & (F.col("table") == "com_sales_order"))
    assert {r.part for r in changed.collect()} == {"2024-01-01", "2024-01-09", "2024-01-15"}
    assert sorted((r.order_sk, r.order_date.day) for r in wh.pairs().collect()) == [(1, 1), (2, 2)]


def test_late_lines_are_added_to_the_stored_rows_of_their_day(spark, sources):
    customers, products, lines = sources
    wh = Warehouse.open(spark, new_path(spark, "warehouse"))
    for day in DAYS[:2]:
        wh.run_daily(customers, products, lines, day, hot={})
    before = wh.store.state()[1]["fact_sales_order"]
    t = dt.datetime
    late = [
        (3, 2, 2, t(2024, 1, 8, 9), t(2024, 1, 12, 9), decimal.Decimal("6.00")),
        (2, 1, 2, t(2024, 1, 2, 9), t(2024, 1, 12, 9), decimal.Decimal("7.00")),
        (2, 1, 1, t(2024, 1, 2, 9), t(2024, 1, 3, 9), decimal.Decimal("8.00")),  # missing when earlier loads ran
    ]
    wh.run_daily(customers, products, lines.union(spark.createDataFrame(late, LINE_DDL)), DAYS[2], hot={})
    after = wh.store.state()[1]["fact_sales_order"]
    # the 8th keeps its rows; the 2nd is built anew, as it had not been built from all its earlier lines
    assert after["2024-01-08"].startswith(before["2024-01-08"] + "+") and "+" not in after["2024-01-02"]
    assert sorted(int(r.order_amount) for r in wh.fact().collect()) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert normalise(rows_of(wh.pairs())) == normalise(rows_of(product_pairs(wh.fact(), hot=[])))
    impact = {r.order_day.day: tuple(r)[2:] for r in wh.rebuild_impact().where(F.col("load_date") == DAYS[2]).collect()}
    assert impact == {2: (2, 4, 2, 0), 8: (1, 2, 1, 0), 9: (0, 1, 1, 0), 15: (0, 0, 0, 0)}


def test_lines_that_come_later_on_an_imported_day_are_staged_once(spark, sources):
    customers, products, lines = sources
    wh = Warehouse.open(spark, new_path(spark, "warehouse"))
    late = F.col("order_number") == 3
    wh.import_day(customers, products, lines.where(~late), DAYS[1])
    wh.import_day(customers, products, lines, DAYS[1])
    wh.import_day(customers, products, lines, DAYS[2])
    assert normalise(rows_of(wh.table("sales_order"))) == normalise(rows_of(lines))
    assert Warehouse.open(spark, wh.root, reset=True).table("sales_order").count() == 0


def test_the_default_day_is_yesterday():
    assert _load_day(None) == dt.date.today() - dt.timedelta(days=1)
    assert _load_day("2024-1-8") == DAYS[1]
