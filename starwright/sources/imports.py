"""Imports from operational tables into staging: full snapshots, increments, split reads.

Sources are DataFrames, so the same functions serve a JDBC table
(``spark.read.jdbc``) and a file extract. Targets are paths in the staging area.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import ts_literal
from .storage import is_missing
from .versions import StoredTable


class ImportRefused(RuntimeError):
    """An import was refused (for instance a key with two different rows)."""


def latest_extract(snapshots: DataFrame, columns: Sequence[str], day_col: str = "snapshot_date") -> DataFrame:
    """Distinct rows of the extract with the greatest day, without the day column."""
    last = snapshots.agg(F.max(day_col)).first()[0]
    return snapshots.where(F.col(day_col) == F.lit(last)).select(*columns).distinct()


def conflicting_keys(rows: DataFrame, key: str) -> int:
    """Keys with two or more different rows among distinct ``rows``."""
    return rows.groupBy(key).count().where(F.col("count") > 1).count()


def ingest_snapshot(source: DataFrame, target: str, key: str, fmt: str = "parquet") -> DataFrame:
    """Replace the staging table at ``target`` with a full, distinct copy of ``source``.

    Refuses the copy if a key has two different rows; values, nulls, case and
    white space are copied unchanged. The target is overwritten, never appended.
    """
    rows = source.distinct()
    bad = conflicting_keys(rows, key)
    if bad:
        raise ImportRefused(f"{bad} keys of {key} have two different rows; staging table not replaced")
    rows.write.mode("overwrite").format(fmt).save(target)
    return source.sparkSession.read.format(fmt).load(target)


def read_mark(spark: SparkSession, mark_path: str, default=None):
    """The saved import mark, or ``default`` when none was saved yet."""
    try:
        row = spark.read.parquet(mark_path).agg(F.max("mark")).first()
    except AnalysisException as exc:
        if not is_missing(exc):
            raise
        return default
    return row[0] if row and row[0] is not None else default


def save_mark(spark: SparkSession, mark_path: str, value: dt.datetime) -> None:
    spark.createDataFrame([(value,)], "mark timestamp_ntz").write.mode("overwrite").parquet(mark_path)


def _target_max(spark: SparkSession, target: str, check_col: str):
    try:
        return spark.read.parquet(target).agg(F.max(check_col)).first()[0]
    except AnalysisException as exc:
        if not is_missing(exc):
            raise
        return None


def ingest_increment(
    source: DataFrame,
    target: str,
    check_col: str,
    last_value: dt.datetime,
    mark_path: str | None = None,
) -> tuple[DataFrame, dt.datetime | None]:
    """Append rows with ``mark < check_col <= max(check_col)`` and advance the mark.

    The mark is the larger of ``last_value`` and the target's own maximum, so a
    retry after a crash between the append and saving the mark appends nothing
    twice. Identical source rows are appended once. Rows that arrive later with
    a value equal to the mark are not picked up (the usual limit of a strict
    ``>`` mark). The new mark is saved to ``mark_path`` only after the append.
    Returns the appended rows and the new mark.
    """
    spark = source.sparkSession
    mark = last_value
    existing = _target_max(spark, target, check_col)
    if existing is not None and (mark is None or existing > mark):
        mark = existing
    newest = source.agg(F.max(check_col)).first()[0]
    col = F.col(check_col)
    cond = col <= ts_literal(newest) if newest is not None else F.lit(False)
    if mark is not None:
        cond = cond & (col > ts_literal(mark))
    rows = source.where(cond).distinct()
    rows.write.mode("append").parquet(target)
    new_mark = newest if newest is not None and (mark is None or newest > mark) else mark
    if mark_path is not None and new_mark is not None:
        save_mark(spark, mark_path, new_mark)
    appended = spark.read.parquet(target)
    if mark is not None:
        appended = appended.where(F.col(check_col) > ts_literal(mark))
    return appended, new_mark


def ingest_from_day(source: DataFrame, target: StoredTable, day_col: str) -> tuple[DataFrame, str | None]:
    """Take what is new since the marked day, rows that came later on that day included.

    A strict ``>`` mark loses rows that reach the source after an import but carry
    the day it stopped at. Here the marked day is read again, and its rows are
    compared with those stored for it; days before it stay unread. ``target``
    must be cut into parts by ``day_col``, a date. Its new rows and the new mark
    are one log entry, so an import that stops half-way has taken nothing, and a
    repeated one takes nothing twice. Equal rows are one row. Rows without a day
    are compared with all such rows stored. Returns the rows taken and the mark
    left: the greatest day taken so far as text, None before any.
    """
    if target.part != day_col:
        raise ValueError(f"{target.name} must be cut into parts by {day_col}")
    mark, day = target.mark(), F.col(day_col)
    rows = source.select(*target.schema.names)
    if mark is not None:
        rows = rows.where((day >= F.lit(dt.date.fromisoformat(mark))) | day.isNull())
    # later days than the marked one have no stored rows to compare with
    changes = target.added(rows)
    taken = target.newest(changes)
    if changes:
        newest = taken.agg(F.max(day_col)).first()[0]
        mark = mark if newest is None else newest.isoformat()
        target.store.commit({target.name: target.gathered(changes)}, "import", {} if mark is None else {target.name: mark})
    return taken, mark


def split_bounds(lower: int, upper: int, n: int) -> list[tuple[int | None, int | None]]:
    """``n`` ranges over ``[lower, upper]``; the first and last are open-ended."""
    n = max(1, n)
    stride = max(1, (upper - lower) // n) if upper > lower else 1
    cuts = [lower + i * stride for i in range(1, n)]
    cuts = [c for c in cuts if c <= upper]
    bounds, start = [], None
    for c in cuts:
        bounds.append((start, c))
        start = c
    bounds.append((start, None))
    return bounds


def range_predicates(column: str, lower: int, upper: int, n: int) -> list[str]:
    """SQL predicates for the ranges; the first also takes null keys."""
    preds = []
    for lo, hi in split_bounds(lower, upper, n):
        parts = []
        if lo is not None:
            parts.append(f"{column} >= {lo}")
        if hi is not None:
            parts.append(f"{column} < {hi}")
        p = " AND ".join(parts) if parts else "1 = 1"
        if lo is None:
            p = f"({p}) OR {column} IS NULL"
        preds.append(p)
    return preds


def read_split(source: DataFrame, column: str, n: int) -> DataFrame:
    """Read ``source`` as the union of ``n`` key ranges, giving every row exactly once.

    Bounds come from one min/max aggregate; each range is a filter that reaches
    the scan, and the union has one read per range.
    """
    lo, hi = source.agg(F.min(column), F.max(column)).first()
    if lo is None:
        return source
    parts = [source.where(F.expr(p)) for p in range_predicates(column, int(lo), int(hi), n)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_split_jdbc(
    spark: SparkSession, url: str, query: str, column: str, n: int, properties: dict | None = None
) -> DataFrame:
    """Read a free-form query over JDBC in ``n`` parallel ranges of ``column``.

    The query is wrapped as a derived table (the ``query`` option cannot be
    split); bounds come from one min/max query, and each range is one task.
    """
    props = dict(properties or {})
    table = f"({query}) q"
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=props).first()
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, predicates=range_predicates(column, int(bounds[0]), int(bounds[1]), n), properties=props)
