"""Repairs for a versioned dimension left by an older warehouse.

That warehouse reused the natural key as surrogate key on every version, stored
versions as text ('1', then '2.0', '3.0', ...) and closed all earlier versions
with the latest change date, so intervals overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.compare import same
from ..functions.keys import max_key, row_sequence
from ..schemas import OPEN_END
from ..sources.storage import stage
from .dimensions import DimSpec
from .quality import has_overlap


def numeric_version(col: Column) -> Column:
    """Text versions as numbers: '2' and '2.0' are 2; anything else is null."""
    return F.regexp_extract(col, r"^\s*(\d+)(\.0*)?\s*$", 1).try_cast("int")


def conform_version(dim: DataFrame) -> DataFrame:
    return dim.withColumn("version", numeric_version(F.col("version")))


def audit_history(dim: DataFrame, key: str = "customer_number") -> DataFrame:
    """Per key: rows, repeats, current rows, overlapping intervals, version sequence."""
    per_key_rows = dim.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    distinct = dim.distinct()
    marked = distinct.select(
        key,
        "expiry_date",
        F.regexp_extract(F.col("version"), r"^\s*(\d+(\.\d*)?)\s*$", 1).try_cast("double").alias("_v"),
        has_overlap(key).alias("_overlap"),
    )
    per_key = marked.groupBy(key).agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(F.col("expiry_date") == F.lit(OPEN_END)).alias("n_current"),
        F.max(F.col("_overlap").cast("int")).alias("_overlap"),
        F.min("_v").alias("_min_v"),
        F.max("_v").alias("_max_v"),
        F.count_distinct("_v").alias("_n_v"),
        F.count_if(F.col("_v").isNull() | (F.col("_v") != F.floor("_v"))).alias("_bad_v"),
    )
    j = per_key_rows.join(per_key, key)
    return j.select(
        key,
        F.col("n_rows").cast("long"),
        (F.col("n_rows") - F.col("_distinct")).cast("long").alias("n_repeated"),
        F.col("n_current").cast("long"),
        (F.col("_overlap") == 1).alias("overlapping"),
        ((F.col("_bad_v") == 0) & (F.col("_min_v") == 1) & (F.col("_max_v") == F.col("_n_v"))).alias("versions_ok"),
    )


def repair_history(dim: DataFrame, key: str, sk: str, attributes: Sequence[str]) -> DataFrame:
    """Rebuild clean history: positions as versions, intervals that meet end to start.

    Identical rows count once. A key's rows are ordered by effective date, then
    numeric version (then the remaining columns, to break ties repeatably); each
    row's expiry becomes the next row's effective date, the last keeps its own.
    Surrogate keys are renumbered over the whole result in (key, version) order.
    """
    rows = dim.distinct().withColumn("_v", numeric_version(F.col("version")).cast("double"))
    order = [
        F.col(c).asc_nulls_first()
        for c in ["effective_date", "_v", "expiry_date", sk, *attributes]
    ]
    w = Window.partitionBy(key).orderBy(*order)
    positioned = rows.select(
        key,
        *attributes,
        F.row_number().over(w).cast("int").alias("version"),
        "effective_date",
        F.coalesce(F.lead("effective_date").over(w), F.col("expiry_date")).alias("expiry_date"),
    )
    keyed = row_sequence(positioned, [key, "version"], name=sk)
    return keyed.select(sk, key, *attributes, "version", "effective_date", "expiry_date")


def splice_history(old: DataFrame, new: DataFrame, spec: DimSpec, day) -> DataFrame:
    """Continue an older dimension with the history that extracts from ``day`` on give.

    ``old`` holds clean history; of it, versions that began before ``day`` stay,
    with their keys. ``new`` is the result of
    :func:`~starwright.operators.dimensions.dimension_history` for the extracts.
    The result equals loading them one by one onto ``old``:

    * an open old version lives on if the first extract has its type 2 values, and
      then expires when the new version it stands for does; otherwise it closes on ``day``;
    * new versions count on from the key's last old one, and are numbered above
      all old surrogate keys, by effective date and natural key;
    * type 1 columns of old versions get the values of the extracts, unless the
      key is in none of them.
    """
    key, sk = spec.natural_key, spec.surrogate_key
    start, never = F.lit(day), F.lit(OPEN_END)
    old = old.where(F.col("effective_date") < start).withColumn(
        "expiry_date", F.when(F.col("expiry_date") == never, never).otherwise(F.least("expiry_date", start))
    )
    values = F.struct(*spec.scd2).alias("values")
    last = old.groupBy(F.col(key).alias("_key")).agg(F.max(F.struct("version", "expiry_date", values)).alias("last"))
    first = new.where("version = 1").select(
        F.col(key).alias("_key"), F.struct("effective_date", "expiry_date", values, *spec.scd1).alias("first")
    )
    ends = last.join(first, "_key", "full")
    pairs = [[F.col(f"{side}.values.{c}") for c in spec.scd2] for side in ("last", "first")]
    goes_on = (F.col("last.expiry_date") == never) & (F.col("first.effective_date") == start) & same(*pairs)
    ends = stage(ends.withColumn("goes_on", F.coalesce(goes_on, F.lit(False))), "spliced-keys")

    seen = F.col("first").isNotNull()
    closes = F.when(F.col("goes_on"), F.col("first.expiry_date")).otherwise(start)
    kept = old.join(ends, F.col(key) == F.col("_key"), "left").select(
        sk, key,
        *(F.when(seen, F.col(f"first.{c}")).otherwise(F.col(c)).alias(c) if c in spec.scd1 else F.col(c) for c in spec.attributes),
        "version", "effective_date",
        F.when(F.col("expiry_date") == never, closes).otherwise(F.col("expiry_date")).alias("expiry_date"),
    )
    before = F.coalesce(F.col("last.version"), F.lit(0)) - F.col("goes_on").cast("int")
    opened = new.join(ends, F.col(key) == F.col("_key")).where(~F.col("goes_on") | (F.col("version") > 1))
    opened = stage(
        opened.select(key, *spec.attributes, (F.col("version") + before).alias("version"), "effective_date", "expiry_date"), "opened"
    )
    keyed = row_sequence(opened, ["effective_date", key], name=sk, start=max_key(old, sk) + 1)
    return kept.unionByName(keyed)
