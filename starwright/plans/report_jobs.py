"""Reports over the star schema and the dimension history.

They read the fact and the final dimensions, built in one pass per source
folder and staged once, and aggregate with partial (map-side) combining.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.compare import changed
from ..functions.dates import month_start
from ..operators.quality import dimension_checks
from ..schemas import TOTAL
from ..sources import tables
from ..sources.storage import stage
from . import sales
from .sales import CUSTOMER


def _star(spark: SparkSession, source_dir: str):
    customers, products, orders, hot = sales.star_inputs(spark, source_dir)
    fact = sales.star_fact(spark, source_dir, customers=customers, products=products, orders=orders, hot=hot)
    return fact, customers, products


def sales_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows, orders, customers and amount per order day."""
    fact, _, _ = _star(spark, source_dir)
    return fact.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("order_sk").alias("orders"),
        F.count_distinct("customer_sk").alias("customers"),
        F.sum("order_amount").cast(TOTAL).alias("amount"),
    )


def sales_by_state_as_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales by the customer's state as it was when each order was placed."""
    fact, customers, _ = _star(spark, source_dir)
    j = fact.join(customers.select("customer_sk", "customer_state"), "customer_sk")
    return j.groupBy(month_start(F.col("order_date")).alias("month"), "customer_state").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("order_amount").cast(TOTAL).alias("amount")
    )


def sales_by_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of all time by each customer's latest known state (highest version)."""
    fact, customers, _ = _star(spark, source_dir)
    latest = customers.groupBy("customer_number").agg(
        F.max_by("customer_state", "version").alias("customer_state")
    )
    owner = customers.select("customer_sk", "customer_number")
    j = fact.join(owner, "customer_sk").join(latest, "customer_number")
    return j.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("customer_number").alias("customers"),
        F.sum("order_amount").cast(TOTAL).alias("amount"),
    )


def category_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales by product category as it was when each order was placed."""
    fact, _, products = _star(spark, source_dir)
    j = fact.join(products.select("product_sk", "product_category"), "product_sk")
    return j.groupBy(month_start(F.col("order_date")).alias("month"), "product_category").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("order_sk").alias("orders"),
        F.sum("order_amount").cast(TOTAL).alias("amount"),
    )


def customer_version_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per customer version, versions that never sold included."""
    fact, customers, _ = _star(spark, source_dir)
    per_sk = fact.groupBy("customer_sk").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("order_amount").cast(TOTAL).alias("_amount")
    )
    j = customers.select("customer_sk", "customer_number", "version").join(per_sk, "customer_sk", "left")
    return j.select(
        "customer_sk",
        "customer_number",
        "version",
        F.coalesce("_rows", F.lit(0)).cast("long").alias("fact_rows"),
        F.coalesce("_amount", F.lit(0).cast(TOTAL)).alias("amount"),
    )


def customers_as_of(spark: SparkSession, source_dir: str, day=dt.date(2024, 2, 14)) -> DataFrame:
    """The customer version valid on a past day (2024-02-14), one per known customer."""
    dim = sales.customer_history(spark, source_dir)
    return dim.where((F.col("effective_date") <= F.lit(day)) & (F.lit(day) < F.col("expiry_date")))


def one_customer_history(spark: SparkSession, source_dir: str, customer_number: int = 1) -> DataFrame:
    """All versions of one customer (the busiest, number 1), oldest first."""
    dim = sales.customer_history(spark, source_dir)
    return dim.where(F.col("customer_number") == customer_number).orderBy("version")


def product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions of every product, oldest first, and what opened each: a new name or category, or its return."""
    dim = sales.product_history(spark, source_dir)
    before = Window.partitionBy("product_code").orderBy("version")
    later = F.col("version") > 1

    def differs(column: str) -> Column:
        return later & ~F.col(column).eqNullSafe(F.lag(column).over(before))

    return dim.select(
        *dim.columns,
        differs("product_name").alias("name_changed"),
        differs("product_category").alias("category_changed"),
        (later & (F.lag("expiry_date").over(before) < F.col("effective_date"))).alias("returned"),
    ).orderBy("product_code", "version")


def customer_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract day: versions opened for new members, new versions, and versions closed."""
    snaps = tables.customer_snapshots(spark, source_dir)
    days = spark.createDataFrame([(d,) for d in sales.snapshot_days(snaps)], "load_date date")
    dim = sales.customer_history(spark, source_dir)
    opened = dim.groupBy(F.col("effective_date").alias("load_date")).agg(
        F.count_if(F.col("version") == 1).alias("new_members"),
        F.count_if(F.col("version") > 1).alias("new_versions"),
    )
    closed = dim.groupBy(F.col("expiry_date").alias("load_date")).agg(F.count(F.lit(1)).alias("expired"))
    j = days.join(opened, "load_date", "left").join(closed, "load_date", "left")
    return j.select(
        "load_date",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("new_members", "new_versions", "expired")],
    )


def customer_dimension_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """History invariants of the built customer dimension; all counts should be zero."""
    snaps = tables.customer_snapshots(spark, source_dir)
    latest = sales.snapshot_days(snaps)[-1]
    extract = snaps.where(F.col("snapshot_date") == F.lit(latest))
    return dimension_checks(sales.customer_history(spark, source_dir), extract, "customer_number", "customer_sk")


def extract_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys that appeared, vanished or changed between consecutive customer extracts.

    One window over each key's extract rows (ordered by day) compares a row with
    the key's previous row; a key is new when that previous row is not from the
    previous extract day, and deleted on the next extract day when its following
    row is missing there.
    """
    snaps = tables.customer_snapshots(spark, source_dir)
    days = sales.snapshot_days(snaps)
    calendar = spark.createDataFrame(
        [(d, days[i - 1] if i else None, days[i + 1] if i + 1 < len(days) else None) for i, d in enumerate(days)],
        "snapshot_date date, _prev_day date, _next_day date",
    )
    key = "customer_number"
    rows = snaps.select(key, *CUSTOMER.attributes, "snapshot_date").distinct()
    w = Window.partitionBy(key).orderBy("snapshot_date")
    groups = {
        "street_changed": ["customer_street_address"],
        "name_changed": ["customer_name"],
        "carried_changed": ["customer_zip_code", "customer_city", "customer_state"],
    }
    marked = rows.join(F.broadcast(calendar), "snapshot_date").select(
        key,
        "snapshot_date",
        "_prev_day",
        "_next_day",
        F.lag("snapshot_date").over(w).alias("_seen"),
        F.lead("snapshot_date").over(w).alias("_next_seen"),
        *[
            changed([F.col(c) for c in cols], [F.lag(c).over(w) for c in cols]).alias(name)
            for name, cols in groups.items()
        ],
    )
    continued = F.col("_seen").isNotNull() & (F.col("_seen") == F.col("_prev_day"))
    appeared_or_changed = marked.where(F.col("_prev_day").isNotNull()).select(
        "snapshot_date",
        key,
        F.when(continued, "changed").otherwise("new").alias("change"),
        *[F.when(continued, F.col(n)).otherwise(F.lit(False)).alias(n) for n in groups],
    ).where(
        (F.col("change") == "new") | F.col("street_changed") | F.col("name_changed") | F.col("carried_changed")
    )
    vanished = marked.where(
        F.col("_next_day").isNotNull() & (F.col("_next_seen").isNull() | (F.col("_next_seen") != F.col("_next_day")))
    ).select(
        F.col("_next_day").alias("snapshot_date"),
        key,
        F.lit("deleted").alias("change"),
        *[F.lit(False).alias(n) for n in groups],
    )
    return appeared_or_changed.unionByName(vanished)
