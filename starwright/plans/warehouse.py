"""The warehouse: staging tables, their imports, and the daily load.

Layout under a root folder:

    tables/<name>/           staged tables, calendar, facts and pairs, and the log of their versions
    dim_customer/run=<id>/   full customer dimension state written by run <id>
    dim_product/run=<id>/    full product dimension state
    dim_order/run=<id>/      order rows added by run <id> (the dimension is append-only)
    control/run=<id>-<status>/  one row per run and status: window, state folders, time

Imports fill the staged tables, and loads read them. Every state goes to a new
folder, so a load never overwrites what it reads, and a failed or repeated run
leaves earlier states intact. Facts, pairs and their index become current
together. The control row marking a run as succeeded is written last; the next
run starts from the newest succeeded row.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import as_date, in_window, midnight, ts_literal
from ..functions.keys import row_sequence
from ..operators.calendar import calendar_size, date_dimension
from ..operators.dimensions import (
    dimension_history,
    empty_dimension,
    extend_order_dimension,
    extract_for_day,
    merge_dimension,
)
from ..operators.facts import FACT_KEYS, build_fact, distinct_by_order, hot_keys_by, product_pairs
from .. import schemas
from ..schemas import LOAD_CONTROL, OPEN_END, ORDER_LINE_COLUMNS
from ..sources.storage import is_missing, stage
from ..sources.versions import Store, StoredTable
from .order_jobs import rebuild_days
from .sales import CUSTOMER, PRODUCT

#: Tables of each layer, in the order they are listed.
LAYERS = {
    "staging": {"customer": schemas.CUSTOMER, "product": schemas.PRODUCT, "sales_order": schemas.SALES_ORDER},
    "warehouse": {
        "dim_customer": schemas.DIM_CUSTOMER,
        "dim_product": schemas.DIM_PRODUCT,
        "dim_order": schemas.DIM_ORDER,
        "dim_date": schemas.DIM_DATE,
        "fact_sales_order": schemas.FACT_SALES_ORDER,
        "com_sales_order": schemas.COM_SALES_ORDER,
    },
    "control": {"cdc_time": schemas.CDC_TIME},
}
#: First and last day of the calendar.
CALENDAR = ("2010-1-1", "2050-1-1")

# the day an order belongs to is stored with its fact rows, to find orders with lines on several days
_FACT = T.StructType([*schemas.FACT_SALES_ORDER.fields, T.StructField("home_day", T.DateType())])
_ORDER_DAYS = T.StructType([T.StructField("order_sk", T.LongType()), *_FACT.fields[-2:]])
# which lines the facts of a day were built from: their number and the sum of their hashes
_BUILT = T.StructType([T.StructField("order_day", T.DateType()), *(T.StructField(n, T.LongType()) for n in ("lines", "hashes"))])


class LoadError(RuntimeError):
    """A daily load was refused before it changed anything."""


@dataclass(frozen=True)
class LoadWindow:
    """Entry-time window of one load: ``start <= entry_date < end``; no start means unbounded."""

    start: dt.datetime | None
    end: dt.datetime


def load_window(load_date, previous: LoadWindow | None = None) -> LoadWindow:
    """The window a load of ``load_date`` processes: from the previous end to the next midnight."""
    end = midnight(as_date(load_date) + dt.timedelta(days=1))
    return LoadWindow(previous.end if previous is not None else None, end)


def _load_day(load_date) -> dt.date:
    """The day to load: yesterday, unless one is given."""
    return dt.date.today() - dt.timedelta(days=1) if load_date is None else as_date(load_date)


def days_filter(col, days) -> "F.Column":
    """Rows whose timestamp falls on one of ``days``, as ranges the scan can use."""
    days = sorted(set(days))
    if not days:
        return F.lit(False)
    spans, first, last = [], days[0], days[0]
    for d in days[1:]:
        if d == last + dt.timedelta(days=1):
            last = d
        else:
            spans.append((first, last))
            first = last = d
    spans.append((first, last))
    cond = None
    for a, b in spans:
        c = (col >= ts_literal(a)) & (col < ts_literal(b + dt.timedelta(days=1)))
        cond = c if cond is None else cond | c
    return cond


def line_sums(lines: DataFrame, start=None) -> dict[dt.date, tuple]:
    """Per order day, number and hash sum of the lines entered before ``start``, and those of all lines.

    One short row for each day. A sum is null if there are no lines, or if it is too large.
    """
    early = F.lit(False) if start is None else F.col("entry_date") < ts_literal(start)
    hashed = F.shiftright(F.xxhash64(*ORDER_LINE_COLUMNS), 20)
    sums = lines.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count_if(early), F.try_sum(F.when(early, hashed)), F.count(F.lit(1)), F.try_sum(hashed)
    )
    return {r[0]: tuple(r[1:]) for r in sums.collect()}


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    store: Store

    # ------------------------------------------------------------ creation

    @classmethod
    def open(cls, spark: SparkSession, root: str, reset: bool = False) -> "Warehouse":
        """Open the warehouse stored under ``root``; a new one starts with a full calendar and empty tables.

        ``reset`` empties all tables. Their earlier versions stay on disk.
        """
        root = root.rstrip("/")
        wh = cls(spark, root, Store(spark, f"{root}/tables"))
        names = ["dim_date", *LAYERS["staging"], "fact_sales_order", "com_sales_order", "order_days", "built_lines"]
        if reset:
            wh._log("reset", dt.date.today(), None, None, "reset")
            wh.store.commit({n: dict.fromkeys(wh._stored(n).parts()) for n in names})
        calendar = wh._stored("dim_date")
        if not calendar.parts():
            calendar.replace(date_dimension(spark, *map(as_date, CALENDAR)))
        return wh

    def _stored(self, name: str) -> StoredTable:
        if name == "sales_order":
            return StoredTable(self.store, name, schemas.SALES_ORDER, "order_day", F.to_date("order_date"))
        if name in ("fact_sales_order", "com_sales_order", "order_days"):
            schema = {"fact_sales_order": _FACT, "com_sales_order": schemas.COM_SALES_ORDER, "order_days": _ORDER_DAYS}[name]
            return StoredTable(self.store, name, schema, "order_date")
        if name == "built_lines":
            return StoredTable(self.store, name, _BUILT)
        return StoredTable(self.store, name, (LAYERS["staging"] | LAYERS["warehouse"])[name])

    @property
    def staged_lines(self) -> StoredTable:
        """Staged order lines, stored by order day."""
        return self._stored("sales_order")

    def table(self, name: str) -> DataFrame:
        """The current rows of a table of :data:`LAYERS`."""
        if name == "cdc_time":
            last = self.last_completed()
            rows = [(last["window_start"] and last["window_start"].date(), last["load_date"])] if last else []
            return self.spark.createDataFrame(rows, schemas.CDC_TIME)
        own = {"dim_customer": self.customer_dimension, "dim_product": self.product_dimension, "dim_order": self.order_dimension, "fact_sales_order": self.fact}
        return own[name]() if name in own else self._stored(name).read()

    def create_views(self, prefix: str = "") -> None:
        """Make all tables known to SQL of this session, as they are now."""
        for tables in LAYERS.values():
            for name in tables:
                self.table(name).createOrReplaceTempView(prefix + name)

    def sizes(self) -> DataFrame:
        """Layer, name, columns and rows of every table."""
        listing = None
        for layer, tables in LAYERS.items():
            for name, schema in tables.items():
                counted = self.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.lit(len(schema.fields)).alias("columns"), "rows"
                )
                listing = counted if listing is None else listing.unionByName(counted)
        return listing

    # ------------------------------------------------------------ state

    def control(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOAD_CONTROL).parquet(f"{self.root}/control/*")
        except AnalysisException as exc:
            if not is_missing(exc):
                raise
            return self.spark.createDataFrame([], LOAD_CONTROL)

    def completed(self) -> list:
        """Succeeded runs since the last reset, oldest first (one row per run, so a short list)."""
        rows = self.control().where(F.col("status").isin("succeeded", "reset")).collect()
        reset = max((r["finished_at"] for r in rows if r["status"] == "reset"), default=dt.datetime.min)
        done = (r for r in rows if r["status"] == "succeeded" and r["finished_at"] > reset)
        return sorted(done, key=lambda r: (r["load_date"], r["finished_at"]))

    def last_completed(self):
        done = self.completed()
        return done[-1] if done else None

    def _read_state(self, path: str | None, spec, snapshot_schema) -> DataFrame:
        if path:
            return self.spark.read.parquet(path)
        return empty_dimension(self.spark, spec, snapshot_schema or (schemas.CUSTOMER if spec is CUSTOMER else schemas.PRODUCT))

    def customer_dimension(self, snapshot_schema=None) -> DataFrame:
        last = self.last_completed()
        return self._read_state(last["customer_state"] if last else None, CUSTOMER, snapshot_schema)

    def product_dimension(self, snapshot_schema=None) -> DataFrame:
        last = self.last_completed()
        return self._read_state(last["product_state"] if last else None, PRODUCT, snapshot_schema)

    def order_dimension(self) -> DataFrame:
        return self._orders_of(self.completed())

    def _orders_of(self, done: list) -> DataFrame:
        paths = sorted({r["order_state"] for r in done if r["order_state"]})
        if not paths:
            return self.spark.createDataFrame(
                [], "order_sk bigint, order_number bigint, version int, effective_date date, expiry_date date"
            )
        return self.spark.read.parquet(*paths)

    def fact(self, days=None) -> DataFrame:
        """The sales fact; with ``days``, only the files of those order days are read."""
        return self._stored("fact_sales_order").read(days).select(*schemas.FACT_SALES_ORDER.names)

    def rebuild_impact(self) -> DataFrame:
        """Fact rows that each load gained or lost on each order day it rebuilt.

        Compares the day's rows just before and just after the load, both of which
        are still stored. Equal rows are matched one to one, so ``rows_after`` is
        ``rows_before + gained - lost``. Days without rows are listed as well.
        """
        columns = schemas.FACT_SALES_ORDER.names
        loads = self.control().where("status = 'succeeded'").select("load_date", F.col("run_id").alias("note"))
        earlier = F.lag("written").over(Window.partitionBy("part").orderBy("version"))
        log = self.store.log().where("table = 'fact_sales_order' and part is not null").withColumn("earlier", earlier)
        day = F.col("part").cast("date").alias("order_day")
        now, was = (F.coalesce(F.split(c, r"\+"), F.array().cast("array<string>")) for c in ("written", "earlier"))
        changes = stage(log.join(loads, "note").select("note", "load_date", day, now.alias("now"), was.alias("was")), "changes")
        # rows of a write that a day keeps are neither gained nor lost, so only writes that replace others are compared
        replaced = (F.size(F.array_except("now", "was")) > 0) & (F.size(F.array_except("was", "now")) > 0)
        writes = changes.select("note", "order_day", "now", "was", replaced.alias("replaced"), F.explode(F.array_union("now", "was")).alias("written"))
        writes = writes.select("note", "order_day", "replaced", "written", *(F.array_contains(c, F.col("written")).alias(c) for c in ("now", "was")))
        rows = self._stored("fact_sales_order").history().withColumn("order_day", F.col("order_date"))
        sizes = rows.groupBy("written", "order_day").agg(F.count(F.lit(1)).alias("n"))
        counted = writes.join(sizes, ["written", "order_day"]).groupBy("note", "order_day").agg(
            F.sum(F.when(F.col("was"), F.col("n"))).alias("rows_before"), F.sum(F.when(F.col("now"), F.col("n"))).alias("rows_after"),
            F.sum(F.when(F.col("now") & F.col("was"), F.col("n"))).alias("kept"),
        )
        copies = rows.join(writes.where("replaced and now != was"), ["written", "order_day"]).groupBy("note", "order_day", *columns)
        both = copies.agg(F.least(F.count_if("now"), F.count_if("was")).alias("n")).groupBy("note", "order_day").agg(F.sum("n").alias("same"))
        joined = changes.join(counted, ["note", "order_day"], "left").join(both, ["note", "order_day"], "left")
        before, after, kept, same = (F.coalesce(F.col(c), F.lit(0)) for c in ("rows_before", "rows_after", "kept", "same"))
        numbers = {"rows_before": before, "rows_after": after, "gained": after - kept - same, "lost": before - kept - same}
        return joined.select("load_date", "order_day", *(n.cast("long").alias(c) for c, n in numbers.items()))

    def pairs(self) -> DataFrame:
        return self._stored("com_sales_order").read()

    def _log(self, run_id: str, load_date, start, end, status: str, states=(None, None, None)) -> None:
        row = (
            run_id,
            as_date(load_date),
            midnight(start) if isinstance(start, dt.date) and not isinstance(start, dt.datetime) else start,
            midnight(end) if isinstance(end, dt.date) and not isinstance(end, dt.datetime) else end,
            states[0],
            states[1],
            states[2],
            status,
            dt.datetime.now(),
        )
        self.spark.createDataFrame([row], LOAD_CONTROL).write.mode("overwrite").parquet(
            f"{self.root}/control/run={run_id}-{status}"
        )

    def _write_state(self, df: DataFrame, name: str, run_id: str) -> tuple[str, DataFrame]:
        path = f"{self.root}/{name}/run={run_id}"
        df.write.mode("overwrite").parquet(path)
        return path, self.spark.read.parquet(path)

    # ------------------------------------------------------------ imports

    def fill_staging(self, customers: DataFrame, products: DataFrame, lines: DataFrame) -> None:
        """Replace all staged tables by the given rows, repeated ones included."""
        rows = {"customer": customers, "product": products, "sales_order": lines}
        self.store.commit({n: self._stored(n).write(df, self._stored(n).parts()) for n, df in rows.items()})

    def import_day(self, customer_snapshots: DataFrame, product_snapshots: DataFrame, lines: DataFrame, day) -> None:
        """Bring the extracts of one day, and the order lines entered up to it, into staging.

        Customers and products are replaced by the distinct rows of the day's
        extracts. Of the order lines, each distinct one that is not staged yet is
        added. Only lines entered since the day of the last import are read; that
        day is read again, so lines that came later on it are not lost, and none
        is staged twice. All three tables change at once.
        """
        day = as_date(day)
        entered = in_window(F.col("entry_date"), self.staged_lines.mark(), day + dt.timedelta(days=1))
        jobs = {
            "customer": lambda: self._stored("customer").write(extract_for_day(customer_snapshots, CUSTOMER, day)),
            "product": lambda: self._stored("product").write(extract_for_day(product_snapshots, PRODUCT, day)),
            "sales_order": lambda: self.staged_lines.merged(lines, where=entered),
        }
        self.store.state()
        with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
            changes = dict(zip(jobs, pool.map(lambda job: job(), jobs.values())))
        self.store.commit(changes, f"import {day}", {"sales_order": day.isoformat()})

    def load(self, load_date=None, hot: dict | None = None) -> DataFrame:
        """The daily load (of yesterday, if no day is given) from the staged tables; see :meth:`run_daily`."""
        load_date = _load_day(load_date)
        customers, products = (self.table(n).withColumn("snapshot_date", F.lit(load_date)) for n in ("customer", "product"))
        return self.run_daily(customers, products, self.staged_lines, load_date, hot=hot)

    # ------------------------------------------------------------ loads

    def _days_together(self, days, index: DataFrame) -> list[dt.date]:
        """``days`` and all other days of orders with lines on one of them and elsewhere."""
        on_days = F.col("order_date").isin(days) | F.col("home_day").isin(days)
        touched = index.where(on_days).select("order_sk").distinct()
        found = index.join(touched, "order_sk", "left_semi").select(F.explode(F.array("order_date", "home_day"))).distinct()
        return sorted({r[0] for r in found.collect()} | set(days))

    def _known_orders(self, lines: DataFrame, known: DataFrame, added: DataFrame) -> DataFrame:
        """The orders of ``lines`` that earlier loads added. They are few, so finding them first saves moving all known orders."""
        numbers = lines.select("order_number").distinct().join(added.select("order_number"), "order_number", "left_anti")
        return stage(known.join(stage(numbers, "numbers"), "order_number", "left_semi"), "known-orders")

    def _rows_to_pair(self, new: DataFrame, known: DataFrame) -> DataFrame:
        """``new`` fact rows, and the stored ones of the ``known`` orders, told apart by ``fresh``."""
        facts, index = self._stored("fact_sales_order"), self._stored("order_days")
        days = known.select(F.col("effective_date").alias("order_date"))
        if index.parts():
            days = days.unionByName(index.read().join(known, "order_sk", "left_semi").select("order_date"))
        stored = facts.read([r[0] for r in days.distinct().collect()]).join(known, "order_sk", "left_semi")
        return new.withColumn("fresh", F.lit(True)).unionByName(stored.withColumn("fresh", F.lit(False)))

    def _write_facts(
        self, lines: DataFrame, customers, products, orders, days, hot: dict, run_id: str, built: dict, grown=(), known: DataFrame | None = None
    ) -> None:
        """Rebuild the facts of ``days`` from their distinct lines, and the pairs of every day that shares an order with them.

        The stored rows of ``grown`` days stay as they are: ``lines`` has only
        the new lines of these days, whose facts and pairs are added. ``known``
        are the orders of new lines that can have stored rows. ``built`` tells
        which lines each day now consists of.
        """
        facts, pairs, index, sums = (self._stored(n) for n in ("fact_sales_order", "com_sales_order", "order_days", "built_lines"))
        calendar = date_dimension(self.spark)
        homes = orders.withColumnRenamed("effective_date", "home_day")
        lines = distinct_by_order(lines, hot)
        fact = build_fact(lines, customers, products, homes, calendar, calendar_size(), hot=hot, keep=["home_day"])
        written = facts.write(fact, days)
        new = {"fact_sales_order": facts.beside(written, grown)}
        # few orders have lines on other days than their own, so their index is small and tells which days belong together
        away = facts.read(days, written).where("order_date != home_day").select(*_ORDER_DAYS.names).distinct()
        new["order_days"] = index.beside(index.write(away, days), grown)
        pair_days = read_days = whole = sorted(set(days) - set(grown))
        if whole and (index.parts() or any(new["order_days"].values())):
            together = index.read(changes=new["order_days"])
            pair_days = self._days_together(whole, together)
            # a day's pairs are replaced as a whole, so its other orders need all their lines too
            read_days = self._days_together(pair_days, together) if len(pair_days) > len(whole) else pair_days
        hot_orders = []
        if hot.get("order_number"):
            hot_orders = [
                r[0] for r in orders.where(F.col("order_number").isin(hot["order_number"])).select("order_sk").collect()
            ]
        replaced, paired = F.col("order_date").isin(pair_days), []
        if whole:
            paired.append(product_pairs(facts.read(read_days, new["fact_sales_order"]), hot=hot_orders).where(replaced))
        if grown:
            rows = self._rows_to_pair(facts.read(grown, written), known)
            paired.append(product_pairs(rows, hot=hot_orders).where(~replaced))
        changed = pairs.write(reduce(DataFrame.unionByName, paired), {*pair_days, *grown}, dealt=True)
        new["com_sales_order"] = pairs.beside(changed, changed.keys() - set(map(str, pair_days)))
        new = {name: self._stored(name).gathered(changes) for name, changes in new.items()}
        built = {r[0]: tuple(r[1:]) for r in sums.read().collect()} | built
        new["built_lines"] = sums.write(self.spark.createDataFrame([(d, *b) for d, b in built.items()], _BUILT).coalesce(1))
        self.store.commit(new, run_id)

    def run_daily(
        self,
        customer_snapshots: DataFrame,
        product_snapshots: DataFrame,
        staged_lines: DataFrame | StoredTable,
        load_date=None,
        allow_empty: bool = False,
        hot: dict | None = None,
    ) -> DataFrame:
        """One daily load (of yesterday, if no day is given); returns the fact rows of the days it rebuilt.

        1. Refuse a load day before the last completed one. Repeating the last
           day reuses its recorded window, and changes nothing.
        2. Window on entry time: ``[previous end, load_date + 1 day)``,
           unbounded below on the first load.
        3. Merge the day's customer and product extracts (validated: no null
           key, no key with two different rows, not empty unless allowed) and
           add the orders first entered in the window.
        4. Rebuild every order day touched by the window, plus the load day,
           from all distinct lines entered before the window end; replace those
           fact and pair partitions and drop rebuilt days left empty. Extracts
           change no version valid before their day. So where the lines of an
           earlier day are those it was built from and new ones, the new
           partition keeps the stored rows and adds those of the new lines.
        5. Record the run as succeeded, last, so a failed run can be retried.

        ``hot`` (see :func:`hot_keys_by`) may be passed by a caller running many
        loads over the same staged lines; it only steers the join plan.
        """
        spark = self.spark
        load_date = _load_day(load_date)
        stored = staged_lines if isinstance(staged_lines, StoredTable) else None
        staged_lines = stored.read() if stored else staged_lines
        done = self.completed()
        last = done[-1] if done else None
        if last is not None and load_date < last["load_date"]:
            raise LoadError(f"load day {load_date} is before the last completed load {last['load_date']}")
        if last is not None and load_date == last["load_date"]:
            window = LoadWindow(last["window_start"], last["window_end"])
        else:
            window = load_window(load_date, LoadWindow(None, last["window_end"]) if last is not None else None)
        start, end = window.start, window.end
        run_id = f"{load_date.isoformat()}-{uuid.uuid4().hex[:8]}"
        self._log(run_id, load_date, start, end, "started")
        try:
            c_extract = extract_for_day(customer_snapshots, CUSTOMER, load_date)
            p_extract = extract_for_day(product_snapshots, PRODUCT, load_date)
            staged: list = []
            c_prev = self._read_state(last["customer_state"] if last else None, CUSTOMER, customer_snapshots.schema)
            p_prev = self._read_state(last["product_state"] if last else None, PRODUCT, product_snapshots.schema)
            known = self._orders_of(done)

            def merge(prev, extract, spec, name):
                state = merge_dimension(prev, extract, spec, load_date, cache=staged, allow_empty=allow_empty)
                return self._write_state(state, name, run_id)

            # the three dimensions do not depend on each other; their jobs run side by side
            with ThreadPoolExecutor(max_workers=4) as pool:
                c_job = pool.submit(merge, c_prev, c_extract, CUSTOMER, "dim_customer")
                p_job = pool.submit(merge, p_prev, p_extract, PRODUCT, "dim_product")
                o_job = pool.submit(
                    lambda: self._write_state(extend_order_dimension(known, staged_lines, start, end), "dim_order", run_id)
                )
                h_job = pool.submit(lambda: hot if hot is not None else hot_keys_by(staged_lines, FACT_KEYS))
                (c_path, customers), (p_path, products), (o_path, added) = c_job.result(), p_job.result(), o_job.result()
                hot = h_job.result()
            for frame in staged:
                frame.unpersist()
            orders = known.unionByName(added)
            days = sorted(r[0] for r in rebuild_days(staged_lines, load_date, start, end).collect())
            # order lines stored by order day are read for those days only
            lines = stored.read(days) if stored else staged_lines.where(days_filter(F.col("order_date"), days))
            lines = lines.select(*ORDER_LINE_COLUMNS).where(F.col("entry_date") < ts_literal(end))
            seen, built = line_sums(lines, start), {r[0]: tuple(r[1:]) for r in self._stored("built_lines").read().collect()}
            seen = {d: seen.get(d, (0, None, 0, None)) for d in days}
            grown = [
                d for d, (n, hashes, *_) in seen.items()
                if start and (n, hashes) == built.get(d, (0, None)) and (not n or (hashes is not None and d < load_date))
            ]
            touched = None
            if grown:
                new = F.col("entry_date") >= ts_literal(start)
                touched = self._known_orders(lines.where(new), known, added)
                whole = set(days) - set(grown)
                lines = lines.where(new | F.to_date("order_date").isin(whole)) if whole else lines.where(new)
                orders = orders if whole else added.unionByName(touched)
            sums = {d: s[2:] for d, s in seen.items()}
            self._write_facts(lines, customers, products, orders, days, hot, run_id, sums, grown, touched)
        except Exception:
            self._log(run_id, load_date, start, end, "failed")
            raise
        self._log(run_id, load_date, start, end, "succeeded", (c_path, p_path, o_path))
        return self.fact(days)

    def seed_from_history(
        self,
        customer_snapshots: DataFrame,
        product_snapshots: DataFrame,
        staged_lines: DataFrame,
        through,
        window_end=None,
    ) -> None:
        """Bring an empty warehouse to the state the daily loads up to ``through`` leave.

        One pass instead of one load per extract day: dimensions from
        :func:`dimension_history`; orders numbered window by window (a window is
        ``(previous extract day + 1, extract day + 1]``); and facts and pairs
        for every day from all distinct lines entered before ``through + 1 day``.
        Versions opened after a day never cover it, and versions closed later
        still cover it, so facts built now equal the ones built on the day.
        """
        spark = self.spark
        through = as_date(through)
        c_days = sorted(r[0] for r in customer_snapshots.select("snapshot_date").distinct().collect() if r[0] <= through)
        p_days = sorted(r[0] for r in product_snapshots.select("snapshot_date").distinct().collect() if r[0] <= through)
        end = midnight(window_end) if isinstance(window_end, dt.date) and not isinstance(window_end, dt.datetime) else window_end
        end = end or midnight(through + dt.timedelta(days=1))
        prior = [d for d in c_days if d < through]
        start = midnight(prior[-1] + dt.timedelta(days=1)) if prior else None
        run_id = f"{through.isoformat()}-seed-{uuid.uuid4().hex[:8]}"
        self._log(run_id, through, start, end, "started")
        # copies change neither the first days of an order nor the list of days, so only the fact build drops them
        lines = staged_lines.select(*ORDER_LINE_COLUMNS).where(F.col("entry_date") < ts_literal(end))
        cached: list = []

        def history(snapshots, spec, days, name):
            return self._write_state(dimension_history(snapshots, spec, days, cache=cached), name, run_id)

        with ThreadPoolExecutor(max_workers=3) as pool:
            c_job = pool.submit(history, customer_snapshots, CUSTOMER, c_days, "dim_customer")
            p_job = pool.submit(history, product_snapshots, PRODUCT, p_days, "dim_product")
            h_job = pool.submit(hot_keys_by, staged_lines, FACT_KEYS)
            (c_path, customers), (p_path, products), hot = c_job.result(), p_job.result(), h_job.result()
        for frame in cached:
            frame.unpersist()
        firsts = lines.groupBy("order_number").agg(
            F.to_date(F.min("entry_date")).alias("_first_day"), F.to_date(F.min("order_date")).alias("effective_date")
        )
        # the window of an order is the first extract day on or after its first entry day;
        # orders entered after the last extract belong to the last window
        extract_days = F.array(*[F.lit(d) for d in c_days]) if c_days else F.array().cast("array<date>")
        window_day = F.array_min(F.filter(extract_days, lambda d: d >= F.col("_first_day")))
        windowed = firsts.select(
            "order_number", "effective_date", F.coalesce(window_day, F.lit(through)).alias("_window_day")
        )
        keyed = row_sequence(stage(windowed, "orders"), ["_window_day", "order_number"], name="order_sk")
        orders_df = keyed.select(
            "order_sk", "order_number", F.lit(1).alias("version"), "effective_date", F.lit(OPEN_END).alias("expiry_date")
        )
        o_path, orders = self._write_state(orders_df, "dim_order", run_id)
        sums = {d: s[2:] for d, s in line_sums(lines).items()}
        self._write_facts(lines, customers, products, orders, sorted(sums), hot, run_id, sums)
        self._log(run_id, through, start, end, "succeeded", (c_path, p_path, o_path))
