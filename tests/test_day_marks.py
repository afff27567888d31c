"""Imports by a day mark: rows that come late on the marked day are taken once."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from starwright.session import new_path
from starwright.sources.imports import ingest_from_day
from starwright.sources.versions import Store, StoredTable
from tests.conftest import rows_of

SCHEMA = T.StructType().add("id", "long").add("amount", "integer").add("entered", "date")
FIRST, SECOND, THIRD = (dt.date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def table(spark):
    return StoredTable(Store(spark, new_path(spark, "marks")), "lines", SCHEMA, "entered")


def take(spark, table, *rows):
    taken, mark = ingest_from_day(spark.createDataFrame(list(rows), SCHEMA), table, "entered")
    return sorted(rows_of(taken), key=str), mark


def test_late_rows_of_the_marked_day_are_taken_once(spark, table):
    rows = [(1, 5, FIRST), (2, 5, SECOND), (2, 5, SECOND), (3, None, SECOND)]
    assert take(spark, table) == ([], None)
    assert take(spark, table, *rows) == ([(1, 5, FIRST), (2, 5, SECOND), (3, None, SECOND)], "2024-01-02")
    assert take(spark, table, *rows) == ([], "2024-01-02")
    late = [(4, 5, SECOND), (5, 1, THIRD), (6, 1, None)]
    assert take(spark, table, *rows, *late) == (late, "2024-01-03")
    assert take(spark, table, *rows, *late) == ([], "2024-01-03")
    # a new reader of the log finds the same rows and the same mark
    again = StoredTable(Store(spark, table.store.root), "lines", SCHEMA, "entered")
    assert again.mark() == "2024-01-03" and sorted(rows_of(again.read()), key=str) == sorted({*rows, *late}, key=str)


def test_taken_rows_are_written_once(spark, table):
    take(spark, table, (1, 5, FIRST))
    taken, _ = ingest_from_day(spark.createDataFrame([(1, 5, FIRST), (2, 5, FIRST)], SCHEMA), table, "entered")
    assert rows_of(taken) == [(2, 5, FIRST)]
    assert set(taken.inputFiles()) < set(table.read().inputFiles())


def test_days_before_the_mark_stay_unread(spark, table, tmp_path):
    take(spark, table, (1, 5, SECOND))
    spark.createDataFrame([(9, 9, FIRST), (2, 5, SECOND)], SCHEMA).write.partitionBy("entered").parquet(f"{tmp_path}/source")
    # the older day cannot be read any more
    for file in (tmp_path / "source" / "entered=2024-01-01").glob("*.parquet"):
        file.write_bytes(b"not a table")
    for sum_of_file in (tmp_path / "source" / "entered=2024-01-01").glob(".*.crc"):
        sum_of_file.write_bytes(b"")
    source = spark.read.schema(SCHEMA).parquet(f"{tmp_path}/source")
    assert rows_of(ingest_from_day(source, table, "entered")[0]) == [(2, 5, SECOND)]


def test_a_stopped_import_has_taken_nothing(spark, table, monkeypatch):
    take(spark, table, (1, 5, FIRST))
    with monkeypatch.context() as stopped:
        stopped.setattr(Store, "commit", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            take(spark, table, (2, 5, FIRST), (3, 5, SECOND))
    assert rows_of(table.read()) == [(1, 5, FIRST)] and table.mark() == "2024-01-01"
    assert take(spark, table, (2, 5, FIRST), (3, 5, SECOND)) == ([(2, 5, FIRST), (3, 5, SECOND)], "2024-01-02")
