"""Helpers shared by the operators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import new_run_dir

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def in_period(col: Column | str, start: DateLike, end: DateLike) -> Column:
    """Dates from ``start`` to ``end``, both ends inclusive."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.lit(as_date(start)), F.lit(as_date(end)))


def headers_in_period(purchases: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Headers dated from ``start`` to ``end``, both inclusive.

    Only the period's months are read of a table partitioned by month.
    """
    return in_months_of(purchases.where(in_period("purchase_date", start, end)), start, end)


def in_months_of(rows: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """The rows in the month folders that a period touches; all rows of a table without month folders."""
    if "purchase_month" not in rows.columns:
        return rows
    lo, hi = as_date(start).replace(day=1), as_date(end).replace(day=1)
    return rows.where(F.col("purchase_month").between(F.lit(lo), F.lit(hi)))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once and read back, for rows that several steps need."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a number of its own for each row. It is stored, so that the numbers stay."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()), name)


def number_within(df: DataFrame, key: str, order: Sequence[str], name: str) -> DataFrame:
    """Number rows 1..k within each ``key`` in ``order``, without one task per key.

    A window partitioned by ``key`` would sort every row of a key in one task,
    so a key holding a large share of all rows would stall the job. Instead the
    rows are range-partitioned on (key, order), which spreads a large key over
    several sorted partitions. Each partition's run of a key gets its offset
    from a small aggregate of per-partition counts, and rows are numbered
    within that run. The spread rows are written first: evaluated twice, they
    could be cut into different ranges. Rows tied on every order column must be identical for the
    numbering to be deterministic.
    """
    cols = [key, *order]
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    spread = (
        df.repartitionByRange(parts, *cols).sortWithinPartitions(*cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    path = new_run_dir(df.sparkSession, "numbered")
    spread.write.parquet(path)
    spread = df.sparkSession.read.schema(spread.schema).parquet(path)
    runs = spread.groupBy(key, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = spread.join(offsets.select(key, "_pid", "_first", "_offset"), [key, "_pid"])
    position = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    return numbered.withColumn(name, position.cast("int")).drop("_pid", "_mid", "_first", "_offset")
