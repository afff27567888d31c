"""Stored tables: versions, merges that copy only touched parts, and stopped writes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.session import new_path
from starwright.sources.versions import MergeConflict, Store, StoredTable
from tests.conftest import rows_of

SCHEMA = T.StructType().add("id", "long").add("at", "timestamp_ntz").add("amount", "integer")


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


@pytest.fixture
def table(spark):
    return StoredTable(Store(spark, new_path(spark, "stored")), "t", SCHEMA, "day", F.to_date("at"))


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def files(df):
    return set(df.inputFiles())


def test_merge_copies_only_touched_parts(spark, table):
    assert rows_of(table.read()) == [] and table.parts() == []
    table.merge(frame(spark, (1, at(1), 10), (1, at(1), 10), (2, at(2), None), (3, None, 5)))
    assert table.parts() == ["2024-01-01", "2024-01-02", "__HIVE_DEFAULT_PARTITION__"]
    before = files(table.read())
    changed = table.merge(frame(spark, (1, at(1), 10), (2, at(2), None), (4, at(2, 5), 7), (3, None, 5)))
    assert changed == 1
    assert sorted(rows_of(table.read()), key=str) == sorted([(1, at(1), 10), (2, at(2), None), (4, at(2, 5), 7), (3, None, 5)], key=str)
    kept = {f for f in before if "day=2024-01-02" not in f}
    assert kept < files(table.read())
    assert all("day=2024-01-02" in f for f in files(table.read()) - before)


def test_added_rows_lie_beside_stored_ones(spark, table, monkeypatch):
    monkeypatch.setattr("starwright.sources.versions.MOST_WRITES", 2)
    table.merge(frame(spark, (1, at(1), 10), (2, at(1), 10)))
    before = files(table.read())
    table.merge(frame(spark, (2, at(1), 10), (3, at(1), 10)))
    assert before < files(table.read())
    # a part in many pieces becomes one again
    table.merge(frame(spark, (4, at(1), 10)))
    assert not before & files(table.read())
    assert sorted(rows_of(table.read())) == [(n, at(1), 10) for n in (1, 2, 3, 4)]


def test_merging_again_writes_nothing(spark, table):
    rows = frame(spark, (1, at(1), 10), (2, at(2), None))
    table.merge(rows)
    versions = table.store.log().count()
    assert table.merge(rows) == 0
    assert table.store.log().count() == versions


def test_merge_by_key_updates_rows(spark, table):
    table.merge(frame(spark, (1, at(1), 10), (None, at(1), 20), (3, at(2), 30)))
    assert table.merge(frame(spark, (1, at(1), 11), (None, at(1), None), (3, at(2), 30)), keys=["id", "at"]) == 1
    assert sorted(rows_of(table.read()), key=str) == sorted([(1, at(1), 11), (None, at(1), None), (3, at(2), 30)], key=str)
    with pytest.raises(MergeConflict):
        table.merge(frame(spark, (1, at(1), 12), (1, at(1), 13)), keys=["id", "at"])
    assert table.read([dt.date(2024, 1, 1)]).where("id = 1").first().amount == 11


def test_a_stopped_write_leaves_the_table_readable(spark, table, monkeypatch):
    table.merge(frame(spark, (1, at(1), 10)))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(Store, "commit", stop)
    with pytest.raises(RuntimeError):
        table.replace(frame(spark, (2, at(1), 20)))
    assert rows_of(table.read()) == [(1, at(1), 10)]
    monkeypatch.undo()
    table.replace(frame(spark, (2, at(2), 20)))
    assert rows_of(table.read()) == [(2, at(2), 20)] and table.parts() == ["2024-01-02"]
    assert {r.id for r in table.history().collect()} == {1, 2}


def test_one_commit_changes_several_tables(spark, table):
    other = StoredTable(table.store, "other", SCHEMA)
    changes = {"t": table.merged(frame(spark, (1, at(1), 10))), "other": other.write(frame(spark, (2, at(1), 10)))}
    assert table.read().count() == other.read().count() == 0
    table.store.commit(changes, marks={"t": "2024-01-01"})
    table.store.commit({"t": {}}, marks={"t": "2024-01-02"})
    reopened = Store(spark, table.store.root)
    assert reopened.state() == table.store.state()
    assert StoredTable(reopened, "t", SCHEMA, "day", F.to_date("at")).mark() == "2024-01-02"
    assert rows_of(StoredTable(reopened, "other", SCHEMA).read()) == [(2, at(1), 10)]


def test_a_table_without_parts_is_replaced_whole(spark):
    table = StoredTable(Store(spark, new_path(spark, "stored")), "t", SCHEMA)
    table.replace(frame(spark, (1, at(1), 10)))
    table.replace(frame(spark, (2, at(1), 10)))
    assert rows_of(table.read()) == [(2, at(1), 10)]
    table.merge(frame(spark, (3, at(1), 10)))
    assert table.read().count() == 2
    table.replace(frame(spark))
    assert rows_of(table.read()) == []


def test_added_rows_are_compared_with_the_stored_ones_of_their_range(spark, table, monkeypatch):
    table.merge(frame(spark, (1, at(1, 1), 10), (2, at(1, 5), 10)))
    compared, plain = [], StoredTable.write

    def watched(self, rows, *args, **kwargs):
        compared.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return plain(self, rows, *args, **kwargs)

    monkeypatch.setattr(StoredTable, "write", watched)
    rows = frame(spark, (2, at(1, 5), 10), (3, at(1, 6), 10), (4, at(1, 2), 10))
    table.store.commit({"t": table.merged(rows, where=F.col("at") >= at(1, 4))})
    assert sorted(r.id for r in table.read().collect()) == [1, 2, 3]
    assert compared[0].count("2024-01-01 04:00:00") >= 2
