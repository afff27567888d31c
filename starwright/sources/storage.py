"""Writers: staged results, appends and overwrites, day partitions, bucketed tables.

File tables have no row-level ``UPDATE`` or ``DELETE``, and overwriting a path
that the same plan reads loses data. Every state is therefore written to a new
location, and a table's day partitions are replaced through Spark SQL.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_path

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored there yet, and for no other reason."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def stage(df: DataFrame, purpose: str = "stage", fmt: str = "parquet") -> DataFrame:
    """Materialise a result once in the shared scratch folder and read it back.

    Cuts the lineage, so several consumers (and a retried task) read stored rows
    instead of recomputing the plan.
    """
    path = new_path(df.sparkSession, purpose)
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def create_partitioned_table(
    spark: SparkSession, table: str, schema_ddl: str, partition_col: str, location: str, fmt: str = "parquet"
) -> None:
    """Register a day-partitioned table over ``location`` if it is not known yet."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING {fmt} "
        f"PARTITIONED BY ({_ident(partition_col)}) LOCATION '{location}'"
    )
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    except Exception as exc:
        # a new table has no folder yet, so there is nothing to recover
        if "does not exist" not in str(exc) and "FileNotFound" not in str(exc):
            raise


def replace_partitions(
    df: DataFrame,
    table: str,
    partition_col: str,
    days: Iterable[dt.date] | None = None,
    rebalance: bool = True,
) -> None:
    """Replace the day partitions that ``df`` has rows for; leave the others.

    Days listed in ``days`` that end up with no rows are removed as well, so a
    rebuilt day that lost all its rows does not keep stale ones. Rows are
    rebalanced on the partition column first (adaptive execution splits a
    large day over several tasks and merges small ones), so days neither
    scatter into many small files nor land whole in one task.
    """
    spark = df.sparkSession
    cols = [c for c in spark.table(table).columns]
    out = df.select(*cols)
    if rebalance:
        out = out.hint("rebalance", partition_col)
    wanted = set(days) if days is not None else set()
    if wanted:
        # the slice feeds both the write and the check for emptied days
        out = out.persist()
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        out.write.insertInto(table, overwrite=True)
        if wanted:
            present = {r[0] for r in out.select(partition_col).distinct().collect()}
            stale = (wanted - present) & existing_partitions(spark, table, partition_col)
            for day in sorted(stale):
                remove_partition(spark, table, partition_col, day)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        if wanted:
            out.unpersist()


def existing_partitions(spark: SparkSession, table: str, partition_col: str) -> set:
    """Days the catalog lists for a table partitioned by one date column."""
    days = set()
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        for part in row[0].split("/"):
            name, _, value = part.partition("=")
            if name == partition_col and value and value != "__HIVE_DEFAULT_PARTITION__":
                days.add(dt.date.fromisoformat(value))
    return days


def remove_partition(spark: SparkSession, table: str, partition_col: str, day: dt.date) -> None:
    """Empty one day of a partitioned table and drop it from the catalog."""
    fields = [f for f in spark.table(table).schema.fields if f.name != partition_col]
    data_cols = [f.name for f in fields]
    empty = spark.createDataFrame([], T.StructType(fields))
    view = f"_empty_{abs(hash((table, day))) % 10**9}"
    empty.createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION ({_ident(partition_col)} = DATE'{day.isoformat()}') "
            f"SELECT {', '.join(data_cols)} FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)
    spark.sql(
        f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({_ident(partition_col)} = DATE'{day.isoformat()}')"
    )


def write_partitions(df: DataFrame, path: str, partition_col: str, mode: str = "replace", dealt: bool = False) -> None:
    """Write ``df`` to a path-based table partitioned by ``partition_col``.

    ``replace`` overwrites only the partitions present in ``df`` (dynamic
    partition overwrite); ``append`` adds files. ``dealt`` says that the rows of a
    partition lie in few tasks already, so they are not shuffled again.
    """
    writer = (df if dealt else df.hint("rebalance", partition_col)).write.partitionBy(partition_col).format("parquet")
    if mode == "append":
        writer.mode("append").save(path)
    elif mode == "replace":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)
    else:
        raise ValueError(mode)


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int, location: str, fmt: str = "orc") -> DataFrame:
    """Store ``df`` as a catalog table hashed into ``buckets`` on ``key``.

    Later joins and aggregations on ``key`` against a table bucketed the same way
    need no shuffle. Bucketing needs a catalog table; a path write rejects it.
    """
    (
        df.write.mode("overwrite")
        .format(fmt)
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", location)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)


def seed(spark: SparkSession, rows: list, schema, key: str | None = None, existing: DataFrame | None = None) -> DataFrame:
    """A few literal rows as a typed table; with ``key``, numbered like an auto-increment column.

    ``rows`` leave out ``key``; new keys continue above the largest key in ``existing``.
    """
    from ..functions.keys import assign_keys

    if key is None:
        return spark.createDataFrame(rows, schema)
    fields = [f for f in schema.fields if f.name != key]
    df = spark.createDataFrame(rows, T.StructType(fields))
    keyed = assign_keys(df, existing, key, [f.name for f in fields])
    return keyed.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
