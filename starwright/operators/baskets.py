"""Association rules over whole baskets."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import stage

#: Stored baskets take few bytes but much work, so tasks are cut by their number.
BASKETS_A_TASK = 200_000


def association_rules(lines: DataFrame, basket: str, item: str, one_in: int) -> DataFrame:
    """Rules between items that are together in at least one of ``one_in`` baskets.

    A basket is the set of its distinct items; null baskets and items are left out.
    One row for each frequent set of two or more items and each item in it: the
    other items in ascending order (``antecedent``), the item (``consequent``),
    baskets with the whole set (``orders``), the share of the antecedent's baskets
    that hold the item too (``confidence``), and how much more that is than its
    share of all baskets (``lift``). Sets may have any size. They are grown in
    parallel from the baskets' common prefixes, so no list of candidate sets is formed.
    """
    known = lines.where(F.col(basket).isNotNull() & F.col(item).isNotNull())
    baskets = known.groupBy(basket).agg(F.collect_set(item).alias("items")).select("items")
    baskets = stage(baskets, "baskets")
    total = baskets.count()
    least = -(-total // one_in)
    # half a basket less, so that rounding never asks for one more
    share = max(0.0, (least - 0.5) / total) if total else 1.0
    tasks = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // BASKETS_A_TASK))
    growth = FPGrowth(itemsCol="items", minSupport=share, minConfidence=0.0, numPartitions=tasks)
    rules = growth.fit(baskets.repartition(tasks)).associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("long").alias("orders"),
        "confidence",
        "lift",
    )
