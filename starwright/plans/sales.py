"""The sales warehouse: its dimension specs and shared builders over a source folder.

Only this module (and the jobs built on it) knows the sales tables; the
operators underneath take column names and a :class:`DimSpec`.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.calendar import calendar_size, date_dimension
from ..operators.dimensions import (
    DimSpec,
    dimension_history,
    extract_for_day,
    merge_dimension,
    empty_dimension,
    order_dimension,
    validate_extract,
)
from ..operators.facts import FACT_KEYS, build_fact, distinct_by_order, hot_keys_by
from ..schemas import CUSTOMER_ATTRS, ORDER_LINE_COLUMNS, PRODUCT_ATTRS
from ..session import new_path
from ..sources import tables
from ..sources.storage import stage

# How each customer and product attribute is historised.
CUSTOMER = DimSpec(
    natural_key="customer_number",
    surrogate_key="customer_sk",
    attributes=CUSTOMER_ATTRS,
    scd2=("customer_street_address",),
    scd1=("customer_name",),
)
PRODUCT = DimSpec(
    natural_key="product_code",
    surrogate_key="product_sk",
    attributes=PRODUCT_ATTRS,
    scd2=("product_name", "product_category"),
)


def snapshot_days(snapshots: DataFrame, day_col: str = "snapshot_date") -> list[dt.date]:
    """Extract days in ascending order (one per extract, so a short list)."""
    return sorted(r[0] for r in snapshots.select(day_col).distinct().collect() if r[0] is not None)


def distinct_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with identical re-imports counted once."""
    return tables.order_lines(spark, source_dir).select(*ORDER_LINE_COLUMNS).distinct()


def write_state_to(spark: SparkSession, purpose: str):
    """A ``write_state`` callback that stores each dimension state in a new folder."""
    root = new_path(spark, purpose)

    def write(df: DataFrame, day) -> DataFrame:
        path = f"{root}/state={day.isoformat()}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return write


def customer_history(spark: SparkSession, source_dir: str, through=None) -> DataFrame:
    """Customer dimension after all extracts (through a day, if given), one pass, staged."""
    snaps = tables.customer_snapshots(spark, source_dir)
    days = [d for d in snapshot_days(snaps) if through is None or d <= through]
    return _staged_history(snaps, CUSTOMER, days, "dim-customer")


def product_history(spark: SparkSession, source_dir: str, through=None) -> DataFrame:
    """Product dimension after all extracts (through a day, if given), one pass, staged."""
    snaps = tables.product_snapshots(spark, source_dir)
    days = [d for d in snapshot_days(snaps) if through is None or d <= through]
    return _staged_history(snaps, PRODUCT, days, "dim-product")


def _staged_history(snaps: DataFrame, spec: DimSpec, days, purpose: str) -> DataFrame:
    cache: list = []
    try:
        return stage(dimension_history(snaps, spec, days, cache=cache), purpose)
    finally:
        for frame in cache:
            frame.unpersist()


def first_load_state(spark: SparkSession, source_dir: str, spec: DimSpec, snaps: DataFrame):
    """State after loading the first extract into an empty dimension, and the next extract."""
    days = snapshot_days(snaps)
    first, second = days[0], days[1]
    e1 = extract_for_day(snaps, spec, first)
    validate_extract(e1, spec)
    state = stage(merge_dimension(empty_dimension(spark, spec, snaps.schema), e1, spec, first), "first-load")
    e2 = extract_for_day(snaps, spec, second)
    validate_extract(e2, spec)
    return state, e2, second


def sales_calendar(spark: SparkSession):
    return date_dimension(spark), calendar_size()


def line_hot_keys(spark: SparkSession, source_dir: str) -> dict:
    """Customers, products and orders holding a large share of the raw order lines."""
    return hot_keys_by(tables.order_lines(spark, source_dir), FACT_KEYS)


def star_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, dict]:
    """Customer and product histories, the order dimension and the hot keys, staged.

    The four are independent, so their Spark jobs are submitted from separate
    threads and the scheduler runs them side by side.
    """
    lines = tables.order_lines(spark, source_dir)
    with ThreadPoolExecutor(max_workers=4) as pool:
        c = pool.submit(customer_history, spark, source_dir)
        p = pool.submit(product_history, spark, source_dir)
        o = pool.submit(lambda: stage(order_dimension(lines), "dim-order"))
        h = pool.submit(line_hot_keys, spark, source_dir)
        return c.result(), p.result(), o.result(), h.result()


def star_fact(spark: SparkSession, source_dir: str, customers=None, products=None, orders=None, hot=None, home_day=False) -> DataFrame:
    """Every distinct order line resolved against the final dimensions; with ``home_day``, also the day its order belongs to."""
    lines = tables.order_lines(spark, source_dir).select(*ORDER_LINE_COLUMNS)
    if customers is None and products is None and orders is None:
        customers, products, orders, hot = star_inputs(spark, source_dir)
    elif hot is None:
        hot = line_hot_keys(spark, source_dir)
    customers = customers if customers is not None else customer_history(spark, source_dir)
    products = products if products is not None else product_history(spark, source_dir)
    orders = orders if orders is not None else stage(order_dimension(lines), "dim-order")
    calendar, days = sales_calendar(spark)
    orders, keep = orders.withColumnRenamed("effective_date", "home_day"), ["home_day"] if home_day else []
    return build_fact(distinct_by_order(lines, hot), customers, products, orders, calendar, days, hot=hot, keep=keep)
