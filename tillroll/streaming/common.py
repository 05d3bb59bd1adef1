"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources import tables
from tillroll.sources.sinks import MONTH_COLUMN, columns_of


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they appear in ``folder``.

    Files are named ``<name>.parquet`` or ``<name>-<anything>.parquet``. Either
    may also be a folder of files, with month folders or without, as the jobs
    write their tables. ``files_per_batch`` bounds how many files one
    micro-batch takes.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stored = tables.table_path(folder, name)
    if MONTH_COLUMN in (columns_of(spark, stored) or []):
        return reader.parquet(stored).select(*schema.fieldNames())
    return reader.parquet(os.path.join(folder, f"{name}*.parquet"))


def batch_path(output: str, part: str, batch_id: int) -> str:
    return os.path.join(output, part, f"batch_id={batch_id}")


def write_batch(df: DataFrame, output: str, part: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(output, part, batch_id))


def read_batches(spark: SparkSession, output: str, part: str, schema: T.StructType) -> DataFrame:
    """Every batch folder of ``part`` with its ``batch_id``; empty before the first batch."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType(), True)])
    path = os.path.join(output, part)
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def latest_per_key(rows: DataFrame, keys: list[str], values: list[str], order: str = "batch_id") -> DataFrame:
    """The value columns of each key's most recent row, as one aggregate."""
    latest = F.max_by(F.struct(*values), F.col(order)).alias("_latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col("_latest")[v].alias(v) for v in values])


def run_until_caught_up(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
