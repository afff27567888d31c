"""Jobs over the raw order export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_path
from ..sources import feed, tables
from ..sources.storage import stage
from ..sources.versions import StoredTable
from .warehouse import Warehouse


def parsed_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every export line classified and typed, stored once in the staging area.

    Later steps filter the stored columns, so the parse runs once per line
    instead of being repeated inside each pushed-down filter.
    """
    return stage(feed.parse_lines(tables.order_feed(spark, source_dir)), "parsed-feed")


def parsed_feed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct good order lines parsed from the export files."""
    return feed.good_records(parsed_feed(spark, source_dir))


def feed_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export lines that fail to parse, with the first failing check."""
    return feed.rejects(parsed_feed(spark, source_dir))


def feed_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export file: lines, headers, blanks, good lines, rejects, distinct good records."""
    return feed.file_summary(parsed_feed(spark, source_dir))


def merge_feed(spark: SparkSession, source_dir: str) -> StoredTable:
    """Stage the order lines by order day, then merge the export records into the days they belong to."""
    staged = Warehouse.open(spark, new_path(spark, "feed-merge")).staged_lines
    staged.merge(tables.order_lines(spark, source_dir))
    staged.merge(parsed_feed_orders(spark, source_dir))
    return staged


def staged_lines_with_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged order lines after merging the parsed export records, without copies.

    The staged table keeps one row per distinct line. Records that are not staged
    yet are stored beside the lines of their order day, so a second merge writes nothing.
    """
    return merge_feed(spark, source_dir).read()
