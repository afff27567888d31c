"""Jobs that build the star schema from a folder of source tables.

Each job takes ``(spark, source_dir)`` and returns a DataFrame. The dimension
jobs run the load day by day, as the warehouse does; the jobs that only need the
final dimensions rebuild them in one pass (see ``dimension_history``), which
gives the same rows with one shuffle instead of one per extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import assign_keys
from ..operators import dimensions as dims
from ..operators.facts import asof_lookup, date_lookup, hot_keys_by, product_pairs, skew_aware_join, valid_at
from ..operators.relational import current_rows
from ..schemas import ORDER_LINE_COLUMNS, TOTAL
from ..session import new_path
from ..sources import tables
from ..sources.storage import stage, write_partitions
from . import sales
from .sales import CUSTOMER, PRODUCT


def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension after loading every weekly extract in date order.

    Each load validates its extract, merges it (type 2 street, type 1 name,
    carried zip, city and state) and writes the new state to a new folder.
    """
    snaps = tables.customer_snapshots(spark, source_dir)
    return dims.load_series(snaps, CUSTOMER, sales.snapshot_days(snaps), sales.write_state_to(spark, "dim-customer"))


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension (type 2 name and category) after every weekly extract."""
    snaps = tables.product_snapshots(spark, source_dir)
    return dims.load_series(snaps, PRODUCT, sales.snapshot_days(snaps), sales.write_state_to(spark, "dim-product"))


def order_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One never-expiring row per order, keyed in order-number order."""
    return dims.order_dimension(tables.order_lines(spark, source_dir))


# ---------------------------------------------------------------- one load, step by step


def customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys labelled new, changed, deleted or unchanged by the second extract."""
    snaps = tables.customer_snapshots(spark, source_dir)
    state, extract, _ = sales.first_load_state(spark, source_dir, CUSTOMER, snaps)
    return dims.snapshot_diff(current_rows(state), extract, CUSTOMER)


def product_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product keys labelled by the second extract against the first."""
    snaps = tables.product_snapshots(spark, source_dir)
    state, extract, _ = sales.first_load_state(spark, source_dir, PRODUCT, snaps)
    return dims.snapshot_diff(state, extract, PRODUCT)


def customer_expiry_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first-load state with rows closed by the second extract."""
    snaps = tables.customer_snapshots(spark, source_dir)
    state, extract, day = sales.first_load_state(spark, source_dir, CUSTOMER, snaps)
    return dims.scd2_expire(state, extract, CUSTOMER, day)


def customer_new_versions_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 versions the second extract opens for known keys, before keys."""
    snaps = tables.customer_snapshots(spark, source_dir)
    state, extract, day = sales.first_load_state(spark, source_dir, CUSTOMER, snaps)
    expired = dims.scd2_expire(state, extract, CUSTOMER, day)
    return dims.scd2_new_versions(expired, extract, CUSTOMER, day)


def customer_name_overwrite_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first-load state with names overwritten from the second extract."""
    snaps = tables.customer_snapshots(spark, source_dir)
    state, extract, _ = sales.first_load_state(spark, source_dir, CUSTOMER, snaps)
    return dims.scd1_overwrite(state, extract, CUSTOMER)


def customer_new_members_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version 1 rows for keys first seen in the second extract."""
    snaps = tables.customer_snapshots(spark, source_dir)
    state, extract, day = sales.first_load_state(spark, source_dir, CUSTOMER, snaps)
    return dims.new_members(state, extract, CUSTOMER, day)


def customer_key_assignment_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate keys for the rows the second load opens, above the current maximum."""
    snaps = tables.customer_snapshots(spark, source_dir)
    state, extract, day = sales.first_load_state(spark, source_dir, CUSTOMER, snaps)
    expired = dims.scd2_expire(state, extract, CUSTOMER, day)
    opened = dims.scd2_new_versions(expired, extract, CUSTOMER, day).unionByName(
        dims.new_members(state, extract, CUSTOMER, day)
    )
    keyed = assign_keys(stage(opened, "opened"), state, "customer_sk", ["customer_number"])
    return keyed.select("customer_number", "version", "customer_sk")


# ---------------------------------------------------------------- facts


def _stored_by_day(df: DataFrame, purpose: str, dealt: bool = False) -> DataFrame:
    """Write ``df`` with one partition per order day, and return the stored table."""
    path = new_path(df.sparkSession, purpose)
    write_partitions(df, path, "order_date", dealt=dealt)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct order line with the keys valid when it was placed, stored by order day."""
    return _stored_by_day(sales.star_fact(spark, source_dir), "fact")


def sales_product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of an order's fact rows with different products, with both amounts, stored by order day."""
    fact = stage(sales.star_fact(spark, source_dir, home_day=True), "fact")
    return _stored_by_day(product_pairs(fact, hot=hot_keys_by(fact, ["order_sk"])["order_sk"]), "pairs", dealt=True)


def lines_with_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order lines with the customer version valid at order time."""
    lines = sales.distinct_lines(spark, source_dir)
    return asof_lookup(lines, sales.customer_history(spark, source_dir), "customer_number", ["customer_sk", "version"])


def lines_with_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order lines with the product version valid at order time."""
    lines = sales.distinct_lines(spark, source_dir)
    return asof_lookup(lines, sales.product_history(spark, source_dir), "product_code", ["product_sk", "product_category"])


def lines_with_calendar_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order lines with the calendar key and month name of their order day."""
    lines = sales.distinct_lines(spark, source_dir)
    calendar, days = sales.sales_calendar(spark)
    return date_lookup(lines, calendar, "order_date", ["date_sk", "month_name"], days)


def unmatched_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order lines that yield no fact row: no valid customer, else no valid product.

    Two left joins with the validity range in the join condition flag whether
    any version matched; a line never multiplies because at most one version
    of a key is valid at a time. Hot customers and products are salted as in
    the fact build.
    """
    lines = sales.distinct_lines(spark, source_dir)
    hot = sales.line_hot_keys(spark, source_dir)
    customers = sales.customer_history(spark, source_dir).select(
        "customer_number", F.col("effective_date").alias("_ce"), F.col("expiry_date").alias("_cx")
    )
    products = sales.product_history(spark, source_dir).select(
        "product_code", F.col("effective_date").alias("_pe"), F.col("expiry_date").alias("_px")
    )
    with_c = skew_aware_join(
        lines, customers, "customer_number", valid_at("order_date", "_ce", "_cx"), hot=hot["customer_number"], how="left"
    ).select(*ORDER_LINE_COLUMNS, F.col("_ce").isNotNull().alias("_has_customer"))
    with_p = skew_aware_join(
        with_c, products, "product_code", valid_at("order_date", "_pe", "_px"), hot=hot["product_code"], how="left"
    ).select(*ORDER_LINE_COLUMNS, "_has_customer", F.col("_pe").isNotNull().alias("_has_product"))
    return with_p.where(~F.col("_has_customer") | ~F.col("_has_product")).select(
        *ORDER_LINE_COLUMNS, F.when(~F.col("_has_customer"), "customer").otherwise("product").alias("reason")
    )


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order day: staged lines and amount against fact rows and amount."""
    lines = sales.distinct_lines(spark, source_dir)
    staged = lines.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("staged_lines"), F.sum("order_amount").cast(TOTAL).alias("staged_amount")
    )
    fact = sales.star_fact(spark, source_dir)
    loaded = fact.groupBy(F.col("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("order_amount").cast(TOTAL).alias("fact_amount")
    )
    j = staged.join(loaded, "order_day", "left")
    return j.select(
        "order_day",
        "staged_lines",
        "staged_amount",
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
        F.coalesce("fact_amount", F.lit(0).cast(TOTAL)).alias("fact_amount"),
        (F.col("staged_lines") - F.coalesce("fact_rows", F.lit(0))).cast("long").alias("dropped_lines"),
    )
