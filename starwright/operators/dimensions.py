"""Slowly changing dimensions: per-load merges and a one-pass history rebuild.

A dimension row is ``surrogate key, natural key, attributes, version,
effective_date, expiry_date`` with half-open validity ``[effective, expiry)``; the
current row expires on ``OPEN_END``. A :class:`DimSpec` says how each attribute
behaves:

* type 2 (``scd2``): a change closes the current row and opens a new version;
* type 1 (``scd1``): a change overwrites the value on every version of the key;
* carried: copied whenever a version opens, a change alone does nothing.

An extract is a full copy of the source table on one day. A key absent from the
extract is deleted: its current row closes. A key that comes back opens the next
version number.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.compare import changed, same
from ..functions.dates import as_date, in_window
from ..functions.keys import row_sequence
from ..schemas import OPEN_END
from ..sources.storage import stage


class ExtractError(ValueError):
    """An extract cannot be loaded: a null key, or a key with two different rows."""


@dataclass(frozen=True)
class DimSpec:
    natural_key: str
    surrogate_key: str
    attributes: tuple[str, ...]
    scd2: tuple[str, ...]
    scd1: tuple[str, ...] = ()

    @property
    def carried(self) -> tuple[str, ...]:
        return tuple(a for a in self.attributes if a not in self.scd2 and a not in self.scd1)

    @property
    def extract_columns(self) -> list[str]:
        return [self.natural_key, *self.attributes]

    @property
    def columns(self) -> list[str]:
        return [
            self.surrogate_key,
            self.natural_key,
            *self.attributes,
            "version",
            "effective_date",
            "expiry_date",
        ]


def _dim_select(df: DataFrame, spec: DimSpec, types: dict | None = None) -> DataFrame:
    cols = []
    for c in spec.columns:
        col = F.col(c)
        if c == spec.surrogate_key:
            col = col.cast("long")
        elif c == "version":
            col = col.cast("int")
        elif c in ("effective_date", "expiry_date"):
            col = col.cast("date")
        elif types and c in types:
            col = col.cast(types[c])
        cols.append(col.alias(c))
    return df.select(*cols)


def empty_dimension(spark: SparkSession, spec: DimSpec, extract_schema) -> DataFrame:
    """A dimension with no rows, typed after the extract's columns."""
    fields = {f.name: f.dataType.simpleString() for f in extract_schema.fields}
    ddl = ", ".join(
        [f"{spec.surrogate_key} bigint", f"{spec.natural_key} {fields[spec.natural_key]}"]
        + [f"{a} {fields[a]}" for a in spec.attributes]
        + ["version int", "effective_date date", "expiry_date date"]
    )
    return spark.createDataFrame([], ddl)


# ---------------------------------------------------------------- extracts


def extract_for_day(snapshots: DataFrame, spec: DimSpec, day, day_col: str = "snapshot_date") -> DataFrame:
    """Distinct rows of the extract taken on ``day``, without the day column."""
    return (
        snapshots.where(F.col(day_col) == F.lit(as_date(day)))
        .select(*spec.extract_columns)
        .distinct()
    )


def extract_violations(extract: DataFrame, spec: DimSpec, by: Sequence[str] = ()) -> DataFrame:
    """Per group in ``by``: null keys and keys with two or more different rows.

    ``extract`` must already hold distinct rows.
    """
    key = spec.natural_key
    per_key = extract.groupBy(*by, key).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.groupBy(*by).agg(
        F.sum(F.when(F.col(key).isNull(), F.col("_rows")).otherwise(0)).alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).alias("conflicting_keys"),
    )


def validate_extract(extract: DataFrame, spec: DimSpec, by: Sequence[str] = ()) -> None:
    """Raise :class:`ExtractError` if any group has a null key or a conflicting key."""
    bad = extract_violations(extract, spec, by).where(
        (F.col("null_keys") > 0) | (F.col("conflicting_keys") > 0)
    )
    rows = bad.limit(5).collect()
    if rows:
        raise ExtractError(f"{spec.natural_key}: extract rejected: {[r.asDict() for r in rows]}")


# ---------------------------------------------------------------- single steps


def snapshot_diff(current: DataFrame, extract: DataFrame, spec: DimSpec, compare: Sequence[str] | None = None) -> DataFrame:
    """Label each key of the current rows or the extract.

    ``new`` (extract only), ``deleted`` (current only), ``changed`` (a compared
    column differs, null-safely) or ``unchanged``. Compares the type 2 columns
    unless ``compare`` is given. One full outer join on the key.
    """
    key = spec.natural_key
    cols = list(compare if compare is not None else spec.scd2)
    cur = current.select(key, *[F.col(c).alias(f"_c_{c}") for c in cols]).withColumn("_in_cur", F.lit(True))
    ext = extract.select(key, *[F.col(c).alias(f"_e_{c}") for c in cols]).withColumn("_in_ext", F.lit(True))
    j = cur.join(ext, key, "full")
    label = (
        F.when(F.col("_in_cur").isNull(), "new")
        .when(F.col("_in_ext").isNull(), "deleted")
        .when(changed([F.col(f"_c_{c}") for c in cols], [F.col(f"_e_{c}") for c in cols]), "changed")
        .otherwise("unchanged")
    )
    return j.select(key, label.alias("change"))


def scd2_expire(dim: DataFrame, extract: DataFrame, spec: DimSpec, load_date) -> DataFrame:
    """Close current rows whose key left the extract or whose type 2 value changed.

    Every input row comes out once; only ``expiry_date`` of those rows changes.
    """
    key = spec.natural_key
    ext = extract.select(key, *[F.col(c).alias(f"_e_{c}") for c in spec.scd2]).withColumn("_in_ext", F.lit(True))
    j = dim.join(ext, key, "left")
    closes = (F.col("expiry_date") == F.lit(OPEN_END)) & (
        F.col("_in_ext").isNull() | changed([F.col(c) for c in spec.scd2], [F.col(f"_e_{c}") for c in spec.scd2])
    )
    out = j.withColumn("expiry_date", F.when(closes, F.lit(as_date(load_date))).otherwise(F.col("expiry_date")))
    return out.select(*dim.columns)


def scd2_new_versions(dim: DataFrame, extract: DataFrame, spec: DimSpec, load_date) -> DataFrame:
    """Next versions for extract keys that have history but no current row.

    Takes the dimension after :func:`scd2_expire`. A changed key and a returning
    key both continue at ``max(version) + 1``. No surrogate key yet.
    """
    key = spec.natural_key
    per_key = dim.groupBy(key).agg(
        F.max("version").alias("_max_version"),
        F.max((F.col("expiry_date") == F.lit(OPEN_END)).cast("int")).alias("_has_current"),
    )
    j = extract.join(per_key, key, "inner").where(F.col("_has_current") == 0)
    return j.select(
        key,
        *spec.attributes,
        (F.col("_max_version") + 1).cast("int").alias("version"),
        F.lit(as_date(load_date)).alias("effective_date"),
        F.lit(OPEN_END).alias("expiry_date"),
    )


def scd1_overwrite(dim: DataFrame, extract: DataFrame, spec: DimSpec) -> DataFrame:
    """Overwrite type 1 columns on every version of keys found in the extract.

    A null or case-only difference in the extract is copied too; keys absent from
    the extract keep their values. A left join, not ``coalesce``, so a change to
    null is not hidden.
    """
    key = spec.natural_key
    if not spec.scd1:
        return dim
    ext = extract.select(key, *[F.col(c).alias(f"_e_{c}") for c in spec.scd1]).withColumn("_in_ext", F.lit(True))
    j = dim.join(ext, key, "left")
    cols = [
        (F.when(F.col("_in_ext"), F.col(f"_e_{c}")).otherwise(F.col(c)).alias(c) if c in spec.scd1 else F.col(c))
        for c in dim.columns
    ]
    return j.select(*cols)


def new_members(dim: DataFrame, extract: DataFrame, spec: DimSpec, load_date) -> DataFrame:
    """Version 1 for extract keys the dimension has never seen. No surrogate key yet."""
    key = spec.natural_key
    fresh = extract.join(dim.select(key), key, "left_anti")
    return fresh.select(
        key,
        *spec.attributes,
        F.lit(1).alias("version"),
        F.lit(as_date(load_date)).alias("effective_date"),
        F.lit(OPEN_END).alias("expiry_date"),
    )


# ---------------------------------------------------------------- one load


def merge_dimension(
    dim: DataFrame,
    extract: DataFrame,
    spec: DimSpec,
    load_date,
    key_kwargs: dict | None = None,
    cache: list | None = None,
    validate: bool = True,
    allow_empty: bool = True,
) -> DataFrame:
    """Apply one day's extract to a dimension and return its next state.

    Expire (type 2 change or deletion), open new versions and new members, and
    overwrite type 1 columns across history, with a single shuffle on the natural
    key: the dimension and the extract are unioned and each key's rows are seen
    together by a window. Opened rows get surrogate keys above the current
    maximum, in natural key order. Loading the same extract again changes nothing.

    When ``cache`` is a list, the per-key pass is persisted (so key assignment and
    the final write share one shuffle) and appended to it for the caller to
    unpersist once the state is written.

    ``extract`` must hold distinct rows. With ``validate`` the same pass counts
    null keys and keys with two different rows, and the load is refused
    (:class:`ExtractError`) before anything is written; so is an empty
    extract unless ``allow_empty``, since it would expire every member.
    """
    key = spec.natural_key
    load_date = as_date(load_date)
    attrs = list(spec.attributes)
    d = dim.select(
        *spec.columns,
        *[F.lit(None).cast(dim.schema[a].dataType).alias(f"_e_{a}") for a in attrs],
        F.lit(False).alias("_from_extract"),
    )
    e = extract.select(
        F.lit(None).cast("long").alias(spec.surrogate_key),
        key,
        *[F.lit(None).cast(extract.schema[a].dataType).alias(a) for a in attrs],
        F.lit(None).cast("int").alias("version"),
        F.lit(None).cast("date").alias("effective_date"),
        F.lit(None).cast("date").alias("expiry_date"),
        *[F.col(a).alias(f"_e_{a}") for a in attrs],
        F.lit(True).alias("_from_extract"),
    )
    w = Window.partitionBy(key)
    is_current = (~F.col("_from_extract")) & (F.col("expiry_date") == F.lit(OPEN_END))
    per_key = d.unionByName(e).select(
        "*",
        F.sum(F.col("_from_extract").cast("int")).over(w).alias("_in_extract"),
        F.max(F.when(~F.col("_from_extract"), F.col("version"))).over(w).alias("_max_version"),
        F.first(F.when(F.col("_from_extract"), F.struct(*[F.col(f"_e_{a}").alias(a) for a in attrs])), ignorenulls=True)
        .over(w)
        .alias("_ext"),
        F.first(F.when(is_current, F.struct(*[F.col(a) for a in spec.scd2])), ignorenulls=True)
        .over(w)
        .alias("_cur"),
    )
    if cache is not None:
        per_key = per_key.persist()
        cache.append(per_key)
    in_extract = F.col("_in_extract") >= 1
    scd2_same = F.col("_cur").isNotNull() & same(
        [F.col(f"_cur.{a}") for a in spec.scd2], [F.col(f"_ext.{a}") for a in spec.scd2]
    )
    kept = per_key.where(~F.col("_from_extract")).select(
        F.col(spec.surrogate_key),
        F.col(key),
        *[
            (F.when(in_extract, F.col(f"_ext.{a}")).otherwise(F.col(a)) if a in spec.scd1 else F.col(a)).alias(a)
            for a in attrs
        ],
        F.col("version"),
        F.col("effective_date"),
        F.when(is_current & (~in_extract | ~scd2_same), F.lit(load_date))
        .otherwise(F.col("expiry_date"))
        .alias("expiry_date"),
    )
    opened = per_key.where(F.col("_from_extract") & ~scd2_same).select(
        key,
        *[F.col(f"_e_{a}").alias(a) for a in attrs],
        (F.coalesce(F.col("_max_version"), F.lit(0)) + 1).cast("int").alias("version"),
        F.lit(load_date).alias("effective_date"),
        F.lit(OPEN_END).alias("expiry_date"),
    )
    stats = per_key.agg(
        F.max(F.when(~F.col("_from_extract"), F.col(spec.surrogate_key))).alias("_base"),
        F.count_if(F.col("_from_extract") & ~scd2_same).alias("_opened"),
        F.count_if(F.col("_from_extract") & F.col(key).isNull()).alias("_null_keys"),
        F.count_if(F.col("_from_extract") & F.col(key).isNotNull() & (F.col("_in_extract") > 1)).alias("_conflicts"),
        F.count_if(F.col("_from_extract")).alias("_extract_rows"),
    ).first()
    if not allow_empty and not stats["_extract_rows"]:
        for frame in cache or []:
            frame.unpersist()
        raise ExtractError(f"{key}: extract of {load_date} is empty; loading it would expire every member")
    if validate and (stats["_null_keys"] or stats["_conflicts"]):
        for frame in cache or []:
            frame.unpersist()
        raise ExtractError(
            f"{key}: extract of {load_date} rejected: {stats['_null_keys']} rows with a null key, "
            f"{stats['_conflicts']} rows of keys with two different rows"
        )
    keyed = row_sequence(
        opened,
        [key],
        name=spec.surrogate_key,
        start=int(stats["_base"] or 0) + 1,
        total=int(stats["_opened"]),
        **(key_kwargs or {}),
    )
    types = {a: dim.schema[a].dataType for a in attrs}
    return _dim_select(kept, spec, types).unionByName(_dim_select(keyed, spec, types))


# ---------------------------------------------------------------- whole history


def dimension_history(
    snapshots: DataFrame,
    spec: DimSpec,
    days: Sequence[dt.date],
    day_col: str = "snapshot_date",
    validate: bool = True,
    key_kwargs: dict | None = None,
    cache: list | None = None,
) -> DataFrame:
    """The dimension after loading the extracts of ``days`` in order, in one pass.

    Equal to folding :func:`merge_dimension` over the days, but reads every
    extract once and shuffles once on the natural key instead of once per load:

    * a version opens on day d when the key is in extract d and was not in the
      previous extract, or its type 2 values differ from that extract;
    * it expires on the first extract day after the last day of its run, or
      never (``OPEN_END``) when the run reaches the last day;
    * its carried and type 2 values are those of its opening day; type 1 values
      are those of the key's last extract;
    * loads number their new rows in (load day, natural key) order, so the
      surrogate key is the row's position in that order.

    With ``cache`` (a list), the distinct extract rows and the closed versions
    are persisted so validation, counting and numbering share one pass; the
    caller unpersists them once the result is written.
    """
    days = sorted(as_date(d) for d in days)
    if not days:
        return empty_dimension(snapshots.sparkSession, spec, snapshots.schema)
    key = spec.natural_key
    spark = snapshots.sparkSession
    rows = (
        snapshots.where(F.col(day_col).isin(days))
        .select(F.col(day_col).alias("_day"), *spec.extract_columns)
        .repartition(key)  # by key from the start, as all later steps need it
        .distinct()
    )
    if cache is not None:
        rows = rows.persist()
        cache.append(rows)
    if validate:
        validate_extract(rows, spec, by=["_day"])
    nexts = {d: days[i + 1] if i + 1 < len(days) else None for i, d in enumerate(days)}
    prevs = {d: days[i - 1] if i > 0 else None for i, d in enumerate(days)}
    calendar = spark.createDataFrame(
        [(d, prevs[d], nexts[d]) for d in days], "_day date, _prev_day date, _next_day date"
    )
    w = Window.partitionBy(key).orderBy("_day")
    everything = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = rows.join(F.broadcast(calendar), "_day").select(
        "*",
        F.lag("_day").over(w).alias("_seen_before"),
        *[F.lag(a).over(w).alias(f"_before_{a}") for a in spec.scd2],
        *[F.last(a).over(everything).alias(f"_last_{a}") for a in spec.scd1],
    )
    opens = (
        F.col("_seen_before").isNull()
        | (F.col("_seen_before") != F.col("_prev_day"))
        | changed([F.col(a) for a in spec.scd2], [F.col(f"_before_{a}") for a in spec.scd2])
    )
    versioned = marked.withColumn(
        "version", F.sum(opens.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    opening = F.struct(
        F.col("_day").alias("_day"),
        *[F.col(a).alias(a) for a in spec.attributes if a not in spec.scd1],
        *[F.col(f"_last_{a}").alias(a) for a in spec.scd1],
    )
    runs = versioned.groupBy(key, "version").agg(
        F.min(opening).alias("_open"),
        F.max("_day").alias("_last_day"),
    )
    ends = calendar.select(F.col("_day").alias("_last_day"), F.col("_next_day"))
    closed = runs.join(F.broadcast(ends), "_last_day").select(
        key,
        *[F.col(f"_open.{a}").alias(a) for a in spec.attributes],
        "version",
        F.col("_open._day").alias("effective_date"),
        F.coalesce(F.col("_next_day"), F.lit(OPEN_END)).alias("expiry_date"),
    )
    if cache is not None:
        closed = closed.persist()
        cache.append(closed)
    keyed = row_sequence(closed, ["effective_date", key], name=spec.surrogate_key, **(key_kwargs or {}))
    types = {a: snapshots.schema[a].dataType for a in spec.attributes}
    return _dim_select(keyed, spec, types)


def load_series(
    snapshots: DataFrame,
    spec: DimSpec,
    days: Sequence[dt.date],
    write_state,
    day_col: str = "snapshot_date",
    key_kwargs: dict | None = None,
) -> DataFrame:
    """Fold :func:`merge_dimension` over ``days`` from an empty dimension.

    ``write_state(df, day)`` persists each state and returns it read back, so
    every load starts from stored data rather than a growing plan.
    """
    spark = snapshots.sparkSession
    dim = empty_dimension(spark, spec, snapshots.schema)
    for day in sorted(as_date(d) for d in days):
        extract = extract_for_day(snapshots, spec, day, day_col)
        staged: list = []
        dim = write_state(merge_dimension(dim, extract, spec, day, key_kwargs, cache=staged), day)
        for frame in staged:
            frame.unpersist()
    return dim


# ---------------------------------------------------------------- order dimension


def order_dimension(lines: DataFrame, key: str = "order_number", sk: str = "order_sk", **key_kwargs) -> DataFrame:
    """One never-expiring row per order, effective on the day of its earliest line."""
    orders = lines.groupBy(key).agg(F.to_date(F.min("order_date")).alias("effective_date"))
    # stored first, as the numbering reads its input several times
    keyed = row_sequence(stage(orders, "orders"), [key], name=sk, **key_kwargs)
    return keyed.select(
        F.col(sk).cast("long"),
        F.col(key).cast("long"),
        F.lit(1).alias("version"),
        "effective_date",
        F.lit(OPEN_END).alias("expiry_date"),
    )


def unknown_orders(dim: DataFrame, staged: DataFrame, start, end, key: str = "order_number") -> DataFrame:
    """Orders with a line entered in ``[start, end)`` that the dimension does not hold yet.

    Only lines of the window are read: an order with earlier lines is known from
    an earlier load. Repeated lines make no difference.
    """
    entered = staged.where(in_window(F.col("entry_date"), start, end))
    firsts = entered.groupBy(key).agg(F.to_date(F.min("order_date")).alias("effective_date"))
    known = dim.select(F.col(key).alias("_known"))
    return firsts.join(known, F.col(key).eqNullSafe(F.col("_known")), "left_anti")


def extend_order_dimension(
    dim: DataFrame, staged: DataFrame, start, end, key: str = "order_number", sk: str = "order_sk", **key_kwargs
) -> DataFrame:
    """New order rows for one load window (see :func:`unknown_orders`); the caller appends them.

    Keys continue above the current maximum in order-number order.
    """
    fresh = stage(unknown_orders(dim, staged, start, end, key), "new-orders")
    # one pass gives both the key base and the number of new orders
    stats = (
        fresh.select(F.lit(1).alias("_new"), F.lit(None).cast("long").alias("_sk"))
        .unionByName(dim.select(F.lit(0).alias("_new"), F.col(sk).cast("long").alias("_sk")))
        .agg(F.sum("_new").alias("n"), F.max("_sk").alias("base"))
        .first()
    )
    keyed = row_sequence(
        fresh, [key], name=sk, start=int(stats["base"] or 0) + 1, total=int(stats["n"] or 0), **key_kwargs
    )
    return keyed.select(
        F.col(sk).cast("long"),
        F.col(key).cast("long"),
        F.lit(1).alias("version"),
        "effective_date",
        F.lit(OPEN_END).alias("expiry_date"),
    )
