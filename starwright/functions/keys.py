"""Dense, repeatable row numbers and surrogate keys without a single-task sort.

A plain ``row_number()`` over the whole table sorts every row in one task. Here
Spark deals the rows over ordered ranges and sorts each in its own task. They are
stored in that order with their place in their range, and the count of rows in
earlier ranges is added when they are read. Because the ordering must be unique,
the numbers do not depend on where the ranges end, on their count or on the input
partitioning. The range count is capped (8192 by default), so the bounds and
sizes brought to the driver stay few however large the table; past the cap,
ranges just grow, and each is still an ordinary spillable sort in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import stage

_PLACE = "_seq_place"
_SAMPLES = "spark.sql.execution.rangeExchange.sampleSizePerPartition"


def row_sequence(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "seq",
    start: int = 1,
    rows_per_range: int = 1_000_000,
    samples_per_range: int = 32,
    max_ranges: int = 8192,
    max_samples: int = 200_000,
    total: int | None = None,
) -> DataFrame:
    """Add ``name`` = position of each row in ``order_by`` order, from ``start``.

    ``order_by`` must identify rows uniquely. Ascending order with nulls first,
    as in a SQL ``ORDER BY``. Pass ``total`` when the row count is known. A
    small input (one range) is numbered in a single task; a large one is read
    three times (count, sample, storing), so store an expensive input first.
    """
    order_by = list(order_by)
    if total is None:
        total = df.count()
    n_ranges = min(max_ranges, max(1, math.ceil(total / rows_per_range)))
    ordering = [F.col(c).asc_nulls_first() for c in order_by]
    if n_ranges == 1:
        window = Window.partitionBy(F.lit(0)).orderBy(*ordering)
        return df.withColumn(name, (F.row_number().over(window) + F.lit(start - 1)).cast("long"))
    spark = df.sparkSession
    ranged = df.repartitionByRange(n_ranges, *ordering).sortWithinPartitions(*ordering)
    previous = spark.conf.get(_SAMPLES)
    spark.conf.set(_SAMPLES, max(2, min(samples_per_range, max_samples // n_ranges)))
    try:
        # the id holds the number of the range above 33 bits for the place in it
        placed = stage(ranged.withColumn(_PLACE, F.monotonically_increasing_id()), "numbered")
    finally:
        spark.conf.set(_SAMPLES, previous)
    in_range = F.shiftright(_PLACE, 33).cast("int")
    sizes = placed.groupBy(in_range.alias("_range")).count().orderBy("_range").collect()  # one row per range
    offsets, running = [], start
    for row in sizes:
        offsets.append((row["_range"], running))
        running += row["count"]
    firsts = spark.createDataFrame(offsets or [(0, start)], "_seq_range int, _seq_first long")
    place = F.col(_PLACE).bitwiseAND(F.lit((1 << 33) - 1))
    return (
        placed.join(F.broadcast(firsts), in_range == F.col("_seq_range"))
        .withColumn(name, F.col("_seq_first") + place)
        .drop(_PLACE, "_seq_range", "_seq_first")
    )


def max_key(df: DataFrame, key: str) -> int:
    """Largest value of ``key``, or 0 for an empty table."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def assign_keys(
    new_rows: DataFrame, existing: DataFrame | None, key: str, order_by: Sequence[str], **kw
) -> DataFrame:
    """Give ``new_rows`` consecutive keys above the largest key in ``existing``."""
    base = max_key(existing, key) if existing is not None else 0
    return row_sequence(new_rows, order_by, name=key, start=base + 1, **kw)
