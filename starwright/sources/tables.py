"""Readers for the source tables of the warehouse.

Each table is one Parquet dataset named ``<name>.parquet`` inside a source folder.
Readers return lazy DataFrames, so later filters and projections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def customer_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "customer_snapshot")


def product_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "product_snapshot")


def order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sales_order")


def order_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "order_feed")


def order_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "order_export")


def legacy_customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "legacy_dim_customer")


def load_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "load_runs")
