"""Stored tables that change by new files and a log entry, never in place.

File tables cannot be updated, and overwriting what a plan reads loses data. A
:class:`StoredTable` writes changed parts to a new folder. One entry in the log
of its :class:`Store` then says where each of them is now, for one table or
several at once. Readers follow the log, so a write that stops half-way leaves
all tables as they were, and every earlier version stays readable.

    <root>/<table>/written=<id>/<column>=<value>/    the rows of one write
    <root>/log/<version>-<id>/                       where the parts it changed are

Rows that are only added lie beside those a part has already, so a part can
consist of several writes.

One writer at a time is assumed. A :class:`Store` reads the log once and then
follows its own commits; open a new one to see what others wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import is_missing, stage

#: A part that consists of this many writes is written anew as one.
MOST_WRITES = 16
#: Tasks that the new rows of one part can spread over.
TASKS_A_PART = 4

LOG = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("table", T.StringType()),
        T.StructField("part", T.StringType()),  # null: only a mark was saved
        T.StructField("written", T.StringType()),  # joined by +; null: the part has no rows any more
        T.StructField("note", T.StringType()),
        T.StructField("mark", T.StringType()),
    ]
)
WHOLE = "all"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

#: Parts of a table that changed: the writes that hold each one now, joined by +, or None where it is empty.
Changes = dict[str, str | None]


class MergeConflict(ValueError):
    """Two different new rows have the same key."""


@dataclass
class Store:
    """Tables below one folder, with one log of their versions."""

    spark: SparkSession
    root: str
    _state: tuple | None = field(default=None, repr=False)

    def log(self) -> DataFrame:
        """Every change of every version."""
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.root}/log/*")
        except AnalysisException as exc:
            if not is_missing(exc):
                raise
            return self.spark.createDataFrame([], LOG)

    def state(self) -> tuple[int, dict[str, dict[str, str]], dict[str, str]]:
        """Newest version, the writes that hold each part of each table, and the newest mark of each table."""
        if self._state is None:
            marked = F.when(F.col("mark").isNotNull(), F.struct("version", "mark"))
            # one short row for each part
            rows = self.log().groupBy("table", "part").agg(
                F.max("version").alias("version"), F.max_by(F.struct("written"), "version").alias("last"), F.max(marked).alias("mark")
            ).collect()
            held: dict[str, dict[str, str]] = {}
            for r in rows:
                if r["part"] is not None and r["last"]["written"] is not None:
                    held.setdefault(r["table"], {})[r["part"]] = r["last"]["written"]
            marks = {r["table"]: r["mark"]["mark"] for r in sorted((r for r in rows if r["mark"]), key=lambda r: r["mark"]["version"])}
            self._state = max((r["version"] for r in rows), default=0), held, marks
        return self._state

    def commit(self, changes: dict[str, Changes], note: str | None = None, marks: dict[str, str] | None = None) -> int:
        """Make the changes of all given tables current at once; returns the new version."""
        marks = marks or {}
        version, held, old_marks = self.state()
        version += 1
        rows = [(version, t, p, w, note, marks.get(t)) for t, parts in changes.items() for p, w in parts.items()]
        rows += [(version, t, None, None, note, m) for t, m in marks.items() if not changes.get(t)]
        # one file, so the entry appears whole or not at all
        self.spark.createDataFrame(rows, LOG).coalesce(1).write.parquet(f"{self.root}/log/{version:012d}-{uuid.uuid4().hex[:8]}")
        for t, parts in changes.items():
            held[t] = {p: w for p, w in (held.get(t, {}) | parts).items() if w is not None}
        self._state = version, held, old_marks | marks
        return version


@dataclass
class StoredTable:
    """A table of a store, cut into parts by the column ``part``, whose value is ``part_of`` where the schema lacks it.

    Without ``part`` the table is one part. A part is the unit of reading and
    of copying: a change of one row writes its part anew and no other.
    """

    store: Store
    name: str
    schema: T.StructType
    part: str | None = None
    part_of: Column | None = None

    # ------------------------------------------------------------ reading

    def _held(self) -> dict[str, str]:
        return self.store.state()[1].get(self.name, {})

    def mark(self) -> str | None:
        """The mark that the newest change with a mark saved."""
        return self.store.state()[2].get(self.name)

    def parts(self) -> list[str]:
        """Values of the parts that have rows, in order."""
        return sorted(self._held())

    def read(self, parts: Iterable | None = None, changes: Changes | None = None) -> DataFrame:
        """The current rows; with ``parts``, only the files of those parts; with ``changes``, as if they were committed."""
        held = {p: w for p, w in (self._held() | (changes or {})).items() if w is not None}
        if parts is not None:
            held = {p: held[p] for p in {str(p) for p in parts} if p in held}
        folders = [f"written={w}" + (f"/{self.part}={p}" if self.part else "") for p, ws in sorted(held.items()) for w in ws.split("+")]
        return self._files(folders).select(*self.schema.names)

    def history(self) -> DataFrame:
        """Rows of every version, each with the write it came from (``written``)."""
        writes = self.store.log().where((F.col("table") == self.name) & F.col("written").isNotNull())
        writes = writes.select(F.explode(F.split("written", r"\+"))).distinct()
        return self._files([f"written={r[0]}" for r in writes.collect()]).select("written", *self.schema.names)

    def _files(self, folders: Sequence[str]) -> DataFrame:
        keys = [T.StructField("written", T.StringType())]
        if self.part and self.part not in self.schema.names:
            keys.append(T.StructField(self.part, T.StringType()))
        schema = T.StructType([*self.schema.fields, *keys])
        spark = self.store.spark
        if not folders:
            return spark.createDataFrame([], schema)
        base = f"{self.store.root}/{self.name}"
        return spark.read.schema(schema).option("basePath", base).parquet(*(f"{base}/{f}" for f in folders))

    # ------------------------------------------------------------ writing

    def write(self, rows: DataFrame, emptied: Iterable = (), dealt: bool = False) -> Changes:
        """Store rows in a new folder; readers do not see them before they are committed.

        Parts listed in ``emptied`` that get no rows are empty from then on.
        ``dealt`` says that the rows of a part lie in few tasks already, so they
        are not shuffled again.
        """
        written = f"w{uuid.uuid4().hex[:15]}"
        path = f"{self.store.root}/{self.name}/written={written}"
        rows = rows.select(*self.schema.names)
        if not self.part:
            rows.write.parquet(path)
            return {WHOLE: written}
        if self.part_of is not None:
            rows = rows.withColumn(self.part, self.part_of)
        rows = rows if dealt else rows.hint("rebalance", self.part)
        rows.write.partitionBy(self.part).parquet(path)
        files = self._files([f"written={written}"]).inputFiles()
        filled = {unquote(f.rsplit(f"/{self.part}=", 1)[1].split("/")[0]): written for f in files}
        return dict.fromkeys(str(p) for p in emptied) | filled

    def replace(self, rows: DataFrame, note: str | None = None) -> int:
        """Replace the whole table; returns the new version."""
        return self.store.commit({self.name: self.write(rows, self.parts())}, note)

    def beside(self, changes: Changes, parts: Iterable) -> Changes:
        """``changes``, where the rows written for ``parts`` do not replace those stored there, but are added to them."""
        held = self._held()
        return changes | {p: "+".join(filter(None, (held.get(p), changes.get(p)))) or None for p in map(str, parts)}

    def added(self, rows: DataFrame, where: Column | None = None) -> Changes:
        """Write the rows that are not stored yet, each once, beside those of their parts, without committing it.

        With ``where``, only rows for which it is true are taken, and compared only with such stored rows.

        One shuffle brings equal rows together and the rows of a part into few
        tasks, so it serves the comparison with the stored rows and the writing.
        """
        columns, value, held = self.schema.names, self._value(), self._held()
        where = F.lit(True) if where is None else where
        rows = rows.where(where)
        both = rows.select(*columns, F.lit(False).alias("_stored"))
        if held:
            both = both.unionByName(self.read(_names(rows.select(value))).where(where).withColumn("_stored", F.lit(True)))
        place = F.pmod(F.xxhash64(*columns), F.lit(TASKS_A_PART)).cast("int")
        both = both.withColumn("_part", value).withColumn("_place", place).repartition("_part", "_place")
        fresh = both.groupBy("_part", "_place", *columns).agg(F.bool_or("_stored").alias("_stored")).where(~F.col("_stored"))
        new = self.write(fresh, dealt=True)
        if not self.part and self._files([f"written={new[WHOLE]}"]).isEmpty():
            return {}
        return self.beside(new, new)

    def newest(self, changes: Changes) -> DataFrame:
        """The rows that the last write of each changed part holds."""
        return self.read(changes, {p: w and w.rsplit("+", 1)[-1] for p, w in changes.items()})

    def gathered(self, changes: Changes) -> Changes:
        """``changes``, with each part that consists of many writes written anew as one."""
        many = [p for p, w in changes.items() if w and w.count("+") >= MOST_WRITES]
        return changes | (self.write(self.read(many, changes)) if many else {})

    def _value(self) -> Column:
        return self.part_of if self.part_of is not None else F.col(self.part) if self.part else F.lit(WHOLE)

    def merged(self, rows: DataFrame, keys: Sequence[str] | None = None, where: Column | None = None) -> Changes:
        """Write what :meth:`merge` would change, for the rows for which ``where`` is true, without committing it."""
        columns = self.schema.names
        keys = list(keys or columns)
        if keys == columns:
            return self.gathered(self.added(rows, where))
        rows = rows if where is None else rows.where(where)
        value = self._value()
        rows = rows.select(*columns).distinct()
        if self._held():
            rows = stage(rows, "merged")
            rows = rows.subtract(self.read(_names(rows.select(value))))
        fresh = stage(rows, "fresh")
        if fresh.groupBy(*keys).count().where("count > 1").limit(1).count():
            raise MergeConflict(f"two different rows have the same {', '.join(keys)}")
        touched = _names(fresh.select(value))
        if not touched:
            return {}
        news = fresh.select(*(F.col(k).alias(f"_new_{k}") for k in keys))
        kept = self.read(touched).join(news, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys], "left_anti")
        return self.write(kept.unionByName(fresh))

    def merge(self, rows: DataFrame, keys: Sequence[str] | None = None, note: str | None = None) -> int:
        """Update stored rows that have the key of a new row, and add the others; returns how many parts changed.

        ``keys`` (all columns if not given: rows are only added) must fix the
        part of a row. Equal rows are one row, nulls are equal, and stored rows
        that appear unchanged in ``rows`` are left alone. Only parts with a
        changed row are written anew. Merging the same rows again writes nothing.
        """
        changes = self.merged(rows, keys)
        if changes:
            self.store.commit({self.name: changes}, note)
        return len(changes)


def _names(values: DataFrame) -> list[str]:
    """Names of the parts for one column of part values: one row for each part."""
    rows = values.toDF("v").distinct().select(F.col("v").cast("string")).collect()
    return sorted(NO_VALUE if r[0] is None else r[0] for r in rows)
