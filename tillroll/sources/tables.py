"""Read the stored and incoming tables with their declared schemas.

A table lives at ``<root>/<name>.parquet``: a single Parquet file or a folder of
them. Purchases and items may be partitioned by month, as loads write them;
they then have a ``purchase_month`` column too. Declaring the schema skips inference and makes a missing or retyped
column an error at read time rather than a wrong answer later.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def stores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stores")


def purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchases")


def purchase_items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchase_items")


def receipt_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "receipt_pages")


def manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "manifest")


def manual_entries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "manual_entries")


def store_submissions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_submissions")


def receipt_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "receipt_files")


def contacts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "contacts")
