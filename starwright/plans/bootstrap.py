"""Create a warehouse with all its tables, and fill it from nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.facts import FACT_KEYS, hot_keys_by
from ..schemas import CUSTOMER, PRODUCT
from ..session import new_path
from ..sources import imports, tables
from .sales import snapshot_days
from .warehouse import Warehouse


def bootstrap_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a warehouse, fill staging and the calendar, and list every table with its row count.

    Staging receives the latest customer and product extracts and all order
    lines as they are, repeated ones included; the other tables start empty.
    """
    wh = Warehouse.open(spark, new_path(spark, "bootstrap"))
    customers = imports.latest_extract(tables.customer_snapshots(spark, source_dir), CUSTOMER.fieldNames())
    products = imports.latest_extract(tables.product_snapshots(spark, source_dir), PRODUCT.fieldNames())
    wh.fill_staging(customers, products, tables.order_lines(spark, source_dir))
    return wh.sizes()


def full_run(spark: SparkSession, source_dir: str, through=None) -> tuple[Warehouse, DataFrame]:
    """Import and load every extract day in order (up to ``through``), from an empty warehouse.

    Returns the warehouse, and the size of each table after each load.
    """
    customers, products = tables.customer_snapshots(spark, source_dir), tables.product_snapshots(spark, source_dir)
    lines = tables.order_lines(spark, source_dir)
    wh = Warehouse.open(spark, new_path(spark, "warehouse"))
    hot = hot_keys_by(lines, FACT_KEYS)
    counts = []
    for day in snapshot_days(customers):
        if through is not None and day > through:
            break
        wh.import_day(customers, products, lines, day)
        wh.load(day, hot=hot)
        counts += [(day, r["table_name"], r["rows"]) for r in wh.sizes().collect()]
    return wh, spark.createDataFrame(counts, "load_date date, table_name string, row_count bigint")


def table_sizes_per_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every table after each load of a warehouse built from nothing: one row per load day and table."""
    return full_run(spark, source_dir)[1]
