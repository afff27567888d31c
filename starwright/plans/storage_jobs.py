"""Jobs for the staging imports and the storage formats of the warehouse."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import CUSTOMER, FACT_SALES_ORDER, ORDER_LINE_COLUMNS, PRODUCT
from ..session import new_path
from ..sources import imports, tables, text
from ..sources.storage import create_partitioned_table, replace_partitions, write_bucketed
from . import sales


def _table_name(purpose: str) -> str:
    return f"{purpose}_{uuid.uuid4().hex[:10]}"


def staged_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace a staging customer table with a distinct copy of the latest extract."""
    latest = imports.latest_extract(tables.customer_snapshots(spark, source_dir), CUSTOMER.fieldNames())
    return imports.ingest_snapshot(latest, new_path(spark, "staging-customer"), "customer_number")


def staged_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace a staging product table with a distinct copy of the latest extract."""
    latest = imports.latest_extract(tables.product_snapshots(spark, source_dir), PRODUCT.fieldNames())
    return imports.ingest_snapshot(latest, new_path(spark, "staging-product"), "product_code")


def incremental_lines(spark: SparkSession, source_dir: str, mark=dt.datetime(2024, 3, 1)) -> DataFrame:
    """Lines entered after the import mark (2024-03-01 00:00), appended to staging once."""
    source = tables.order_lines(spark, source_dir).select(*ORDER_LINE_COLUMNS)
    root = new_path(spark, "staging-orders")
    appended, _ = imports.ingest_increment(source, f"{root}/sales_order", "entry_date", mark, f"{root}/mark")
    return appended


def split_read_lines(spark: SparkSession, source_dir: str, ranges: int = 8) -> DataFrame:
    """All order lines, read as the union of 8 order-number ranges."""
    return imports.read_split(tables.order_lines(spark, source_dir), "order_number", ranges)


def scrubbed_customer_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every extract row with tab, CR, LF and \\u0001 in text columns replaced by a space."""
    return text.scrub_delimiters(tables.customer_snapshots(spark, source_dir))


def customer_text_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest customer extract written as tab-delimited staging text and read back."""
    latest = imports.latest_extract(tables.customer_snapshots(spark, source_dir), CUSTOMER.fieldNames())
    path = new_path(spark, "staging-text")
    text.write_text(text.scrub_delimiters(latest), path)
    return text.read_text(spark, path, CUSTOMER)


def bucketed_customer_dimension(spark: SparkSession, source_dir: str, buckets: int = 8) -> DataFrame:
    """The customer dimension stored as ORC in a catalog table with 8 buckets on customer_sk."""
    dim = sales.customer_history(spark, source_dir)
    return write_bucketed(dim, _table_name("dim_customer_orc"), "customer_sk", buckets, new_path(spark, "orc"))


def partitioned_fact_rewrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact by order day, rewrite 2024-03-01..07 with the same rows, read it back."""
    fact = sales.star_fact(spark, source_dir)
    table = _table_name("fact_sales_order")
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FACT_SALES_ORDER.fields)
    create_partitioned_table(spark, table, ddl, "order_date", new_path(spark, "fact-table"))
    staged = spark.read.parquet(_stage_path(fact, spark))
    replace_partitions(staged, table, "order_date")
    days = [dt.date(2024, 3, 1) + dt.timedelta(days=i) for i in range(7)]
    replace_partitions(staged.where(F.col("order_date").isin(days)), table, "order_date", days)
    return spark.table(table)


def _stage_path(df: DataFrame, spark: SparkSession) -> str:
    path = new_path(spark, "fact-stage")
    df.write.mode("overwrite").parquet(path)
    return path
