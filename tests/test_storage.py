import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from starwright.plans import storage_jobs, storage_sql
from starwright.session import new_path
from starwright.sources import imports, text
from starwright.sources.storage import create_partitioned_table, replace_partitions
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    (storage_jobs.staged_customers, storage_sql.LATEST_CUSTOMER_COPY_SQL),
    (storage_jobs.staged_products, storage_sql.LATEST_PRODUCT_COPY_SQL),
    (storage_jobs.incremental_lines, storage_sql.LINES_AFTER_MARK_SQL),
    (storage_jobs.split_read_lines, storage_sql.ALL_LINES_SQL),
    (storage_jobs.scrubbed_customer_extracts, storage_sql.SCRUBBED_EXTRACTS_SQL),
    (storage_jobs.customer_text_roundtrip, storage_sql.TEXT_ROUNDTRIP_SQL),
    (storage_jobs.bucketed_customer_dimension, storage_sql.BUCKETED_DIMENSION_SQL),
    (storage_jobs.partitioned_fact_rewrite, storage_sql.PARTITIONED_FACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck_rows(odd, sql))


def test_text_keeps_empty_strings_and_nulls(spark):
    # Odd text values made up for the test.
    rows = [(1, "", None, 5, "a\tb", "x\u0001y"), (2, "  ü ", "line\nbreak\r", None, None, "")]
    ddl = ("customer_number bigint, customer_name string, customer_street_address string, "
           "customer_zip_code int, customer_city string, customer_state string")
    df = spark.createDataFrame(rows, ddl)
    path = new_path(spark, "text-test")
    text.write_text(text.scrub_delimiters(df), path)
    back = sorted(rows_of(text.read_text(spark, path, df.schema)))
    assert back == [(1, "", None, 5, "a b", "x y"), (2, "  ü ", "line break ", None, None, "")]


def test_increment_retry_adds_nothing(spark, tiny):
    src = spark.read.parquet(f"{tiny}/sales_order.parquet")
    root = new_path(spark, "increment-test")
    mark = dt.datetime(2024, 3, 1)
    first, new_mark = imports.ingest_increment(src, f"{root}/t", "entry_date", mark, f"{root}/mark")
    n = first.count()
    # a crash before the mark was saved: retry with the old mark
    again, again_mark = imports.ingest_increment(src, f"{root}/t", "entry_date", mark)
    assert spark.read.parquet(f"{root}/t").count() == n
    assert again_mark == new_mark == imports.read_mark(spark, f"{root}/mark")


@pytest.mark.parametrize("ranges", [1, 3, 8, 50])
def test_split_read_does_not_depend_on_ranges(spark, odd, ranges):
    src = spark.read.parquet(f"{odd}/sales_order.parquet")
    assert sorted(rows_of(imports.read_split(src, "order_number", ranges))) == sorted(rows_of(src))


def test_split_bounds_cover_everything():
    b = imports.split_bounds(0, 100, 8)
    assert b[0][0] is None and b[-1][1] is None and len(b) == 8
    for (lo1, hi1), (lo2, hi2) in zip(b, b[1:]):
        assert hi1 == lo2


def test_jdbc_split_read_over_embedded_derby(spark, tiny):
    # An in-memory Derby database inside this JVM; no server or port is involved.
    url = "jdbc:derby:memory:starwright_split;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    src = spark.read.parquet(f"{tiny}/sales_order.parquet").select("order_number", "customer_number", "order_amount")
    try:
        src.write.jdbc(url, "SALES_ORDER", mode="overwrite", properties=props)
    except Exception as exc:
        pytest.skip(f"embedded Derby unavailable: {exc}")
    got = imports.read_split_jdbc(spark, url, "SELECT * FROM SALES_ORDER", '"order_number"', 4, props)
    assert sorted(tuple(r) for r in got.collect()) == sorted(rows_of(src))


def test_rewriting_days_touches_only_them(spark):
    ddl = "v bigint, order_date date"
    table = "t_" + new_path(spark, "p").rsplit("-", 1)[-1]
    create_partitioned_table(spark, table, ddl, "order_date", new_path(spark, "ptable"))
    d = [dt.date(2024, 1, i) for i in (1, 2, 3)]
    replace_partitions(spark.createDataFrame([(1, d[0]), (2, d[1]), (3, d[2])], ddl), table, "order_date")
    replace_partitions(spark.createDataFrame([(20, d[1])], ddl), table, "order_date", [d[1], d[2]])
    assert sorted(rows_of(spark.table(table))) == [(1, d[0]), (20, d[1])]


def test_snapshot_import_replaces_and_refuses_conflicts(spark):
    # Customer rows made up for the test; key 2 has two different rows in the second copy.
    ddl = "customer_number bigint, customer_name string"
    target = new_path(spark, "staging-test")
    first = imports.ingest_snapshot(spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], ddl), target, "customer_number")
    assert sorted(rows_of(first)) == [(1, "a"), (2, "b")]
    again = imports.ingest_snapshot(spark.createDataFrame([(3, "c")], ddl), target, "customer_number")
    assert rows_of(again) == [(3, "c")]
    with pytest.raises(imports.ImportRefused):
        imports.ingest_snapshot(spark.createDataFrame([(2, "b"), (2, "B")], ddl), target, "customer_number")
    assert rows_of(spark.read.parquet(target)) == [(3, "c")]


def test_bucketed_table_is_orc_with_eight_buckets(spark, tiny):
    df = storage_jobs.bucketed_customer_dimension(spark, tiny)
    table = [t for t in spark.catalog.listTables() if t.name.startswith("dim_customer_orc")][-1].name
    info = {r[0].strip(): (r[1] or "").strip() for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    assert info["Provider"].lower() == "orc"
    assert info["Num Buckets"] == "8"
    assert "customer_sk" in info["Bucket Columns"]
    from starwright.plans import sales

    assert sorted(rows_of(df), key=repr) == sorted(rows_of(sales.customer_history(spark, tiny)), key=repr)
