"""Intermediate tables written to the folder every executor shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.session import new_run_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither repeat its work nor depend on its executors.

    Spark also knows the size of a written table, and picks broadcast or
    shuffle joins by it.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
