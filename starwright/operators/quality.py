"""Data-quality reports and history checks for extracts and dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import OPEN_END

# Characters that break delimited staging files: tab, carriage return, line feed, \u0001.
DELIMITER_CHARS = "\t\r\n\u0001"
_DELIMITER_PATTERN = "[\\t\\r\\n\\x{0001}]"


def has_delimiter(col: Column) -> Column:
    return F.coalesce(col.rlike(_DELIMITER_PATTERN), F.lit(False))


def extract_report(
    snapshots: DataFrame,
    key: str,
    null_checks: dict[str, Column],
    day_col: str = "snapshot_date",
) -> DataFrame:
    """Per extract day: rows, repeats, keys, conflicting keys and flagged distinct rows.

    Copies are counted by grouping on every column, so the work after the first
    aggregation is on distinct rows; ``null_checks`` maps an output name to a
    condition counted over distinct rows.
    """
    cols = snapshots.columns
    distinct = snapshots.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct.groupBy(day_col, key).agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        *[F.count_if(cond).alias(name) for name, cond in null_checks.items()],
    )
    return per_key.groupBy(day_col).agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        (F.sum("_rows") - F.sum("_distinct")).cast("long").alias("n_repeated"),
        F.count(key).cast("long").alias("n_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("_distinct") > 1)).cast("long").alias("n_conflicting_keys"),
        *[F.sum(name).cast("long").alias(name) for name in null_checks],
    )


def has_overlap(key: str, effective: str = "effective_date", expiry: str = "expiry_date") -> Column:
    """Per row: does its interval intersect an earlier-starting non-empty interval of the key?

    Empty intervals ``[d, d)`` never intersect anything. Sorting by start and
    keeping the running maximum end finds an intersection without pairing rows.
    """
    w = Window.partitionBy(key).orderBy(F.col(effective), F.col(expiry)).rowsBetween(Window.unboundedPreceding, -1)
    nonempty = F.col(effective) < F.col(expiry)
    prior_end = F.max(F.when(nonempty, F.col(expiry))).over(w)
    return nonempty & F.coalesce(F.col(effective) < prior_end, F.lit(False))


def dimension_checks(dim: DataFrame, latest_extract: DataFrame, key: str, sk: str) -> DataFrame:
    """History invariants of a dimension; a correct one has zero violations in every check."""
    spark = dim.sparkSession
    sk_dupes = dim.groupBy(sk).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("v")).select(
        F.lit("duplicate_sk").alias("check"), "v"
    )
    flagged = dim.select(key, "version", "expiry_date", has_overlap(key).alias("_overlap"))
    per_key = flagged.groupBy(key).agg(
        F.max(F.col("_overlap").cast("int")).alias("_overlap"),
        F.min("version").alias("_min_v"),
        F.max("version").alias("_max_v"),
        F.count_distinct("version").alias("_n_v"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("expiry_date") == F.lit(OPEN_END)).alias("_current"),
    )
    ext_keys = latest_extract.select(key).distinct().withColumn("_in_extract", F.lit(True))
    joined = per_key.join(ext_keys, key, "full")
    counts = joined.agg(
        F.count_if(F.col("_overlap") == 1).alias("overlap"),
        F.count_if(
            F.col("_n").isNotNull() & ((F.col("_min_v") != 1) | (F.col("_max_v") != F.col("_n_v")) | (F.col("_n_v") != F.col("_n")))
        ).alias("version_gap"),
        F.count_if(F.col("_current") > 1).alias("multiple_current"),
        F.count_if((F.col("_current") > 0) & F.col("_in_extract").isNull()).alias("current_not_in_extract"),
        F.count_if(F.col("_in_extract") & F.coalesce(F.col("_current"), F.lit(0)).__eq__(0)).alias("extract_key_not_current"),
    )
    names = ["overlap", "version_gap", "multiple_current", "current_not_in_extract", "extract_key_not_current"]
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("v")) for n in names])).alias("_c")
    ).select("_c.check", "_c.v")
    return sk_dupes.unionByName(stacked).select("check", F.col("v").cast("long").alias("violations"))
