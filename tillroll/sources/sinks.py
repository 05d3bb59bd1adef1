"""Writing and re-reading the tables the jobs produce.

Purchases and their items are partitioned by ``purchase_month`` (the first day
of the purchase's month), so a report's date filter prunes whole folders. They
are never partitioned by user: one heavy user would make one huge partition.
Purchases and appended items are rebalanced by month before a write: small
months share a task, and adaptive execution splits large ones, so the number of
files follows the data. All stored items are too many to be moved once more only
for that: each task that found their months writes a file per month.
Bloom filters on purchase and user ids let a lookup of one purchase or user skip
the row groups that lack it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas

MONTH_COLUMN = "purchase_month"
PURCHASES_BY_MONTH = T.StructType([*schemas.PURCHASES.fields, T.StructField(MONTH_COLUMN, T.DateType(), True)])
ITEMS_BY_MONTH = T.StructType([*schemas.PURCHASE_ITEMS.fields, T.StructField(MONTH_COLUMN, T.DateType(), True)])

#: Parquet settings for tables that are searched by id. The size of each Bloom filter follows the ids of its row group.
LOOKUP_OPTIONS = {
    "parquet.bloom.filter.enabled#purchase_id": "true",
    "parquet.bloom.filter.enabled#user_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def columns_of(spark: SparkSession, path: str) -> list[str] | None:
    """The columns of the table at ``path``, its month folders included; None if nothing is stored there."""
    try:
        return spark.read.parquet(path).columns
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def require_months(spark: SparkSession, path: str) -> None:
    """Refuse a stored table without month folders.

    Added beside its files, month folders would hide them from every reader.
    """
    columns = columns_of(spark, path)
    if columns is not None and MONTH_COLUMN not in columns:
        raise ValueError(f"{path} is not partitioned by {MONTH_COLUMN}; write it with tillroll.plans.layout first")


def in_months(months: list[dt.date | None]) -> Column:
    """Whether a row lies in one of the month folders."""
    month = F.col(MONTH_COLUMN)
    return F.coalesce(month.isin([m for m in months if m is not None]), F.lit(None in months))


def with_purchase_month(purchases: DataFrame) -> DataFrame:
    return purchases.withColumn(MONTH_COLUMN, F.trunc("purchase_date", "month"))


def write_purchases_by_month(purchases: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headers partitioned by purchase month."""
    rows = with_purchase_month(purchases.select(*schemas.PURCHASES.fieldNames()))
    _write_by_month(rows.hint("rebalance", MONTH_COLUMN), path, mode)


def _write_by_month(rows: DataFrame, path: str, mode: str) -> None:
    rows.write.mode(mode).options(**LOOKUP_OPTIONS).partitionBy(MONTH_COLUMN).parquet(path)


def read_purchases_by_month(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, PURCHASES_BY_MONTH)


def with_month_of_purchase(items: DataFrame, purchases: DataFrame) -> DataFrame:
    """Items with the month of their purchase; null where there is no purchase."""
    months = with_purchase_month(purchases).select("user_id", "purchase_id", F.col(MONTH_COLUMN).alias("_month"))
    return items.join(months, ["user_id", "purchase_id"], "left").withColumn(MONTH_COLUMN, F.col("_month")).select(
        *ITEMS_BY_MONTH.fieldNames())


def write_items_by_month(items: DataFrame, purchases: DataFrame, path: str) -> None:
    """Write items partitioned by the month of their purchase, replacing the table."""
    _write_by_month(with_month_of_purchase(items, purchases), path, "overwrite")


def append_items(items: DataFrame, path: str) -> None:
    """Append items that carry the date of their purchase."""
    rows = with_purchase_month(items).select(*ITEMS_BY_MONTH.fieldNames())
    _write_by_month(rows.hint("rebalance", MONTH_COLUMN), path, "append")


def read_items(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, ITEMS_BY_MONTH)


def tenant_append(rows: DataFrame, user_id: str | None, path: str) -> None:
    """Append ``rows`` on behalf of one user, overwriting their ``user_id``.

    Without a user nothing is written and the call is refused.
    """
    if not user_id:
        raise PermissionError("refusing to write without a user")
    cols = [F.lit(user_id).alias("user_id") if c == "user_id" else F.col(c) for c in rows.columns]
    rows.select(*cols).write.mode("append").parquet(path)
