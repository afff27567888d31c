"""Small relational building blocks used by the loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import in_window as _in_window
from ..functions.dates import on_days as _on_days
from ..schemas import OPEN_END


def current_rows(dim: DataFrame, expiry_col: str = "expiry_date", open_end=OPEN_END) -> DataFrame:
    """Rows of a versioned table that are still open."""
    return dim.where(F.col(expiry_col) == F.lit(open_end))


def in_window(df: DataFrame, col: str, start, end) -> DataFrame:
    """Rows with ``start <= col < end``; the filter reaches the scan."""
    return df.where(_in_window(F.col(col), start, end))


def on_days(df: DataFrame, col: str, first, last) -> DataFrame:
    """Rows whose timestamp falls on a day from ``first`` to ``last`` inclusive."""
    return df.where(_on_days(F.col(col), first, last))


def present_in(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs in ``keys`` (an uncorrelated ``IN``)."""
    return df.join(keys.select(key), key, "left_semi").select(*df.columns)


def missing_from(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose key does not occur in ``keys``."""
    return df.join(keys.select(key).where(F.col(key).isNotNull()), key, "left_anti").select(*df.columns)


def update_where_in(
    df: DataFrame,
    keys: DataFrame,
    key: str,
    assignments: Mapping[str, Column],
    where: Column | None = None,
    negate: bool = False,
) -> DataFrame:
    """``UPDATE df SET ... WHERE key [NOT] IN (keys) [AND where]`` as a projection.

    The keys are reduced to distinct values and left-joined, so every input row
    (repeats included) comes out exactly once, in place of a row-level update.
    """
    hits = keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_hit", F.lit(True))
    joined = df.join(hits, key, "left")
    cond = F.col("_hit").isNull() if negate else F.col("_hit").isNotNull()
    if where is not None:
        cond = cond & where
    cols = []
    for c in df.columns:
        if c in assignments:
            cols.append(F.when(cond, assignments[c]).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def delete_where_in(df: DataFrame, keys: DataFrame, key: str, negate: bool = False) -> DataFrame:
    """``DELETE FROM df WHERE key [NOT] IN (keys)`` as a new DataFrame."""
    return missing_from(df, keys, key) if not negate else present_in(df, keys, key)
