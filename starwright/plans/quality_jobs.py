"""Quality reports on the extracts, and jobs on the legacy customer dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import legacy
from ..operators.dimensions import dimension_history
from ..operators.quality import extract_report, has_delimiter
from ..operators.relational import delete_where_in, update_where_in
from ..schemas import CUSTOMER_ATTRS, OPEN_END
from ..sources import tables
from ..sources.storage import stage
from . import sales


def customer_extract_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer extract: rows, repeats, keys, conflicting keys, null streets, delimiter rows."""
    snaps = tables.customer_snapshots(spark, source_dir)
    text = ["customer_name", "customer_street_address", "customer_city", "customer_state"]
    delim = has_delimiter(F.col(text[0]))
    for c in text[1:]:
        delim = delim | has_delimiter(F.col(c))
    report = extract_report(
        snaps,
        "customer_number",
        {"n_null_street": F.col("customer_street_address").isNull(), "n_delimiter_rows": delim},
    )
    return report.select(
        "snapshot_date", "n_rows", "n_repeated", "n_keys", "n_conflicting_keys", "n_null_street", "n_delimiter_rows"
    )


def product_extract_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product extract: rows, repeats, keys, conflicting keys and null categories."""
    snaps = tables.product_snapshots(spark, source_dir)
    report = extract_report(snaps, "product_code", {"n_null_category": F.col("product_category").isNull()})
    return report.select("snapshot_date", "n_rows", "n_repeated", "n_keys", "n_conflicting_keys", "n_null_category")


def legacy_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the legacy customer dimension that are still open, repeats kept."""
    dim = tables.legacy_customer_dimension(spark, source_dir)
    return dim.where(F.col("expiry_date") == F.lit(OPEN_END))


def legacy_with_integer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The legacy dimension with text versions conformed to integers."""
    return legacy.conform_version(tables.legacy_customer_dimension(spark, source_dir))


def legacy_close_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close open legacy rows of customers missing from the 2024-01-01 extract."""
    dim = tables.legacy_customer_dimension(spark, source_dir)
    day = dt.date(2024, 1, 1)
    keys = tables.customer_snapshots(spark, source_dir).where(F.col("snapshot_date") == F.lit(day))
    return update_where_in(
        dim,
        keys,
        "customer_number",
        {"expiry_date": F.lit(day)},
        where=F.col("expiry_date") == F.lit(OPEN_END),
        negate=True,
    )


def legacy_without_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legacy rows of customers still present in the latest extract."""
    dim = tables.legacy_customer_dimension(spark, source_dir)
    snaps = tables.customer_snapshots(spark, source_dir)
    latest = snaps.where(F.col("snapshot_date") == F.lit(sales.snapshot_days(snaps)[-1]))
    return delete_where_in(dim, latest, "customer_number", negate=True)


def legacy_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per legacy customer: rows, repeats, open rows, overlapping intervals, version gaps."""
    return legacy.audit_history(tables.legacy_customer_dimension(spark, source_dir))


def legacy_repaired(spark: SparkSession, source_dir: str) -> DataFrame:
    """The legacy dimension rebuilt into clean, non-overlapping history."""
    dim = tables.legacy_customer_dimension(spark, source_dir)
    return legacy.repair_history(dim, "customer_number", "customer_sk", list(CUSTOMER_ATTRS))


def customers_with_legacy_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension with the older warehouse's history before the first extract."""
    extracts = tables.customer_snapshots(spark, source_dir)
    days = sales.snapshot_days(extracts)
    history = stage(dimension_history(extracts, sales.CUSTOMER, days), "history")
    return legacy.splice_history(stage(legacy_repaired(spark, source_dir), "legacy"), history, sales.CUSTOMER, days[0])
