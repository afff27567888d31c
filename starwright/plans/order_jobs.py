"""Jobs over the staged order lines: windows, late lines, totals, numbering, baskets.

Every job reads the whole ``sales_order`` table; filters on raw timestamps reach
the Parquet scan, and aggregations combine partially before they shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, in_window, month_start, on_days, ts_literal
from ..functions.draws import uniform
from ..functions.keys import row_sequence
from ..operators.baskets import association_rules
from ..operators.facts import hot_keys_by, skew_aware_join
from ..schemas import AMOUNT, ORDER_LINE_COLUMNS, TOTAL
from ..sources import tables
from ..sources.storage import stage
from . import sales


def rebuild_days(lines: DataFrame, load_date, window_start, window_end) -> DataFrame:
    """Order days a load must rebuild: days of lines entered in its window, plus the load day."""
    spark = lines.sparkSession
    touched = lines.where(in_window(F.col("entry_date"), window_start, window_end)).select(
        F.to_date("order_date").alias("order_day")
    )
    load_day = spark.createDataFrame([(as_date(load_date),)], "order_day date")
    return touched.unionByName(load_day).distinct()


def late_lines(lines: DataFrame) -> DataFrame:
    """Lines entered on a later day than they were placed, with the delay in days."""
    delay = F.datediff(F.to_date("entry_date"), F.to_date("order_date"))
    return lines.where(delay > 0).select(*lines.columns, delay.cast("int").alias("days_late"))


def pair_order_counts(lines: DataFrame) -> DataFrame:
    """For each pair of different products, the number of orders containing both.

    Each order is first reduced to its distinct products, then joined to itself
    on the order with ``code_1 < code_2`` (orders holding a large share of
    lines are salted); the pair counts combine partially before the final
    shuffle on the pair.
    """
    basket = lines.select("order_number", "product_code").distinct()
    a = basket.select("order_number", F.col("product_code").alias("product_code_1"))
    b = basket.select("order_number", F.col("product_code").alias("product_code_2"))
    hot = hot_keys_by(lines, ["order_number"])["order_number"]
    pairs = skew_aware_join(a, b, "order_number", F.col("product_code_1") < F.col("product_code_2"), hot=hot)
    return pairs.groupBy("product_code_1", "product_code_2").agg(F.count(F.lit(1)).alias("orders"))


def top_pairs(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` pairs bought together most often, ranked from 1.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only
    ``k`` rows per task move; the rank is numbered over those ``k`` rows.
    """
    order = [F.col("orders").desc(), F.col("product_code_1"), F.col("product_code_2")]
    top = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), "product_code_1", "product_code_2", "orders")


def reconcile_orders(export: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order, how its exported products compare with its staged lines.

    Both sides are stacked and summed by order and product, then by order, so no
    join is needed and an order of any size is combined before it is shuffled.
    A product differs if its amounts are unequal or the exported one is null.
    """
    key = ["order_number", "product_code"]
    nothing = F.lit(None).cast(AMOUNT)
    stacked = export.distinct().select(
        *key, F.lit(True).alias("out"), F.col("product_amount").alias("out_amount"), nothing.alias("in_amount")
    ).unionByName(lines.distinct().select(*key, F.lit(False).alias("out"), nothing.alias("out_amount"), F.col("order_amount").alias("in_amount")))
    products = stacked.groupBy(*key).agg(
        F.bool_or("out").alias("exported"),
        F.bool_or(~F.col("out")).alias("staged"),
        F.sum("out_amount").alias("out_amount"),
        F.sum("in_amount").alias("in_amount"),
    )
    exported, staged = F.col("exported"), F.col("staged")
    equal = F.coalesce(F.col("out_amount") == F.col("in_amount"), F.lit(False))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(TOTAL)

    return products.groupBy("order_number").agg(
        F.count_if(exported).alias("exported"),
        F.count_if(staged).alias("staged"),
        F.count_if(exported & ~staged).alias("missing"),
        F.count_if(staged & ~exported).alias("extra"),
        F.count_if(exported & staged & ~equal).alias("differing"),
        total("out_amount").alias("exported_amount"),
        total("in_amount").alias("staged_amount"),
    )


def retention(lines: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and how many of them ordered in each later month.

    Lines are summed to one row for each customer and month first; all later steps work on those.
    """
    months = lines.distinct().groupBy("customer_number", month_start(F.col("order_date")).alias("order_month")).agg(
        F.sum("order_amount").alias("amount")
    )
    first = F.min("order_month").over(Window.partitionBy("customer_number"))
    cells = months.withColumn("cohort_month", first).groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("amount").cast(TOTAL).alias("amount")
    )
    # all customers of a cohort ordered in its first month
    size = F.max(F.when(F.col("order_month") == F.col("cohort_month"), F.col("active_customers")))
    return cells.select(
        "cohort_month",
        "order_month",
        size.over(Window.partitionBy("cohort_month")).alias("cohort_customers"),
        "active_customers",
        "amount",
    )


def generate_orders(
    customers: DataFrame,
    products: DataFrame,
    n: int,
    start,
    end,
    seed: int = 42,
) -> DataFrame:
    """``n`` random orders over known customers and products, with repeatable draws.

    Row ``i`` draws u = md5-based uniform values (see :mod:`functions.draws`):
    the customer is the (floor(u * C) + 1)-th smallest customer number, the
    product likewise, the order time ``start`` plus floor(u * seconds) seconds,
    the amount 1000 + floor(u * 9000). Customer and product indexes are numbered
    by the distributed row numbering and joined on that index.
    """
    spark = customers.sparkSession
    first = as_date(start)
    seconds = (as_date(end) - first).days * 86400
    cust = row_sequence(customers.select("customer_number").distinct(), ["customer_number"], name="_k")
    prod = row_sequence(products.select("product_code").distinct(), ["product_code"], name="_k")
    n_cust = cust.count()
    n_prod = prod.count()
    ids = spark.range(1, n + 1).select(F.col("id").alias("order_number"))
    drawn = ids.select(
        "order_number",
        (F.floor(uniform(seed, "customer", F.col("order_number")) * F.lit(n_cust)) + 1).cast("long").alias("_ck"),
        (F.floor(uniform(seed, "product", F.col("order_number")) * F.lit(n_prod)) + 1).cast("long").alias("_pk"),
        F.floor(uniform(seed, "order_date", F.col("order_number")) * F.lit(seconds)).cast("long").alias("_secs"),
        (F.floor(uniform(seed, "order_amount", F.col("order_number")) * 9000) + 1000).cast(AMOUNT).alias("order_amount"),
    )
    placed = F.timestamp_add("SECOND", F.col("_secs"), ts_literal(first))
    j = drawn.join(cust.select(F.col("_k").alias("_ck"), "customer_number"), "_ck").join(
        prod.select(F.col("_k").alias("_pk"), "product_code"), "_pk"
    )
    return j.select(
        F.col("order_number").cast("long"),
        F.col("customer_number").cast("long"),
        F.col("product_code").cast("long"),
        placed.alias("order_date"),
        placed.alias("entry_date"),
        "order_amount",
    )


# ---------------------------------------------------------------- jobs


def lines_in_load_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines entered within the load window [2024-02-20, 2024-02-27)."""
    lines = tables.order_lines(spark, source_dir)
    return lines.where(in_window(F.col("entry_date"), dt.date(2024, 2, 20), dt.date(2024, 2, 27)))


def lines_placed_in_february(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines placed on a day from 2024-02-01 to 2024-02-29."""
    lines = tables.order_lines(spark, source_dir)
    return lines.where(on_days(F.col("order_date"), dt.date(2024, 2, 1), dt.date(2024, 2, 29)))


def days_to_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order days the 2024-03-25 load rebuilds, window [2024-03-19, 2024-03-26)."""
    lines = tables.order_lines(spark, source_dir)
    return rebuild_days(lines, dt.date(2024, 3, 25), dt.date(2024, 3, 19), dt.date(2024, 3, 26))


def late_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct lines entered on a later day than placed, with the delay."""
    return late_lines(sales.distinct_lines(spark, source_dir))


def line_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct line with the number of identical copies."""
    lines = tables.order_lines(spark, source_dir)
    return lines.groupBy(*ORDER_LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order: customer, day, first and last entry, lines and amount."""
    lines = sales.distinct_lines(spark, source_dir)
    return lines.groupBy("order_number").agg(
        F.min("customer_number").alias("customer_number"),
        F.to_date(F.min("order_date")).alias("order_day"),
        F.min("entry_date").alias("first_entry"),
        F.max("entry_date").alias("last_entry"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("order_amount").cast(TOTAL).alias("total_amount"),
    )


def customer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer number: orders, lines, amount, first and last order time."""
    lines = sales.distinct_lines(spark, source_dir)
    return lines.groupBy("customer_number").agg(
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_amount").cast(TOTAL).alias("amount"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def numbered_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct lines numbered 1, 2, 3... in a fixed order, independent of partitioning."""
    # stored first, as the numbering reads its input several times
    lines = stage(sales.distinct_lines(spark, source_dir), "distinct-lines")
    order = ["order_number", "product_code", "entry_date", "order_amount", "customer_number", "order_date"]
    return row_sequence(lines, order, name="seq")


def basket_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders containing each pair of different products."""
    return pair_order_counts(tables.order_lines(spark, source_dir))


def top_basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 product pairs found together in the most orders."""
    return top_pairs(pair_order_counts(tables.order_lines(spark, source_dir)), 100)


def generated_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """100,000 random orders over the extracts' customers and products (seed 42)."""
    return generate_orders(
        tables.customer_snapshots(spark, source_dir),
        tables.product_snapshots(spark, source_dir),
        n=100_000,
        start=dt.date(2018, 1, 1),
        end=dt.date(2018, 11, 23),
        seed=42,
    )


def distinct_customers_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers ordering per day (HyperLogLog++, 0.5% standard error).

    Each task keeps a fixed-size sketch per day (about 48 KB at this precision),
    so the shuffle carries sketches, not customer numbers; a 0.5% standard
    error keeps every day far inside a 5% tolerance.
    """
    lines = tables.order_lines(spark, source_dir)
    return lines.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.approx_count_distinct("customer_number", 0.005).cast("double").alias("customers_est")
    )


def amount_quantiles_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of distinct line amounts per month.

    Greenwald-Khanna summaries with accuracy 10,000 (rank error at most 0.0001).
    """
    lines = sales.distinct_lines(spark, source_dir)
    q = F.percentile_approx(F.col("order_amount").cast("double"), [0.5, 0.9, 0.99], 10000)
    return (
        lines.groupBy(month_start(F.col("order_date")).alias("month"))
        .agg(q.alias("_q"))
        .select("month", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def heavy_products(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of all order lines, with their line counts.

    Counts are exact: per-product partial aggregation sends one row per product
    and task through the shuffle, which costs no more than a sketch here, and an
    exact count meets any approximation bound.
    """
    lines = tables.order_lines(spark, source_dir)
    counts = lines.groupBy("product_code").agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines")).first()[0] or 0
    return counts.where(F.col("lines") >= F.lit(share * total)).select(
        "product_code", F.col("lines").cast("double").alias("lines_est")
    )


def basket_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which products are bought along with a set of products, for sets in at least one of 1,000 orders."""
    return association_rules(tables.order_lines(spark, source_dir), "order_number", "product_code", 1000)


def export_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order, what the export of the source system and the staged lines do not share."""
    return reconcile_orders(tables.order_export(spark, source_dir), tables.order_lines(spark, source_dir))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each starting month come back in later months."""
    return retention(tables.order_lines(spark, source_dir))
