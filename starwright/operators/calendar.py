"""Calendar dimension: one row per day of a closed date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date, date_key, month_name

# The warehouse calendar covers these days, both ends included.
CALENDAR_START = "2010-01-01"
CALENDAR_END = "2050-01-01"


def calendar_size(start=CALENDAR_START, end=CALENDAR_END) -> int:
    return max(0, (as_date(end) - as_date(start)).days + 1)


def date_dimension(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Days from ``start`` to ``end`` inclusive; empty when ``start > end``.

    ``date_sk`` is yyyymmdd as an integer and ``month_name`` the full English name.
    """
    first = as_date(start)
    days = spark.range(calendar_size(start, end)).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date")
    )
    return days.select(
        date_key(F.col("date")).alias("date_sk"),
        "date",
        F.month("date").cast("tinyint").alias("month"),
        month_name(F.col("date")).alias("month_name"),
        F.quarter("date").cast("tinyint").alias("quarter"),
        F.year("date").cast("int").alias("year"),
    )
