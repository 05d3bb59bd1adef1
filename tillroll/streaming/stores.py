"""Processing store submissions continuously, the first arrival of a new store winning.

Each micro-batch is decided against the directory as it stands (the base
table plus stores inserted by earlier batches), so a submission repeating a
store inserted from an earlier batch is a duplicate, and within a batch the
lower arrival wins. A replayed batch reuses its recorded decisions, so its
inserts are neither repeated nor turned into duplicates of themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.plans.store_load import Directory, append_inserted, check_new_ids, decide_submissions
from tillroll.session import new_run_dir
from tillroll.sources import tables
from tillroll.streaming.common import batch_path, latest_per_key, read_batches, run_until_caught_up, table_stream

DECISIONS = "decisions"
_DECISION_SCHEMA = T.StructType([
    T.StructField("arrival", T.LongType(), True),
    T.StructField("outcome", T.StringType(), True),
    *schemas.STORES.fields,
])


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, output: str, directory: Directory) -> None:
    recorded = read_batches(spark, output, DECISIONS, _DECISION_SCHEMA).where(F.col("batch_id") == batch_id)
    if recorded.limit(1).count() == 0:
        decisions = decide_submissions(batch, directory.current(spark)).select(*_DECISION_SCHEMA.fieldNames())
        decisions.write.mode("overwrite").parquet(batch_path(output, DECISIONS, batch_id))
        recorded = read_batches(spark, output, DECISIONS, _DECISION_SCHEMA).where(F.col("batch_id") == batch_id)
    check_new_ids(recorded, directory.current(spark))
    append_inserted(spark, recorded, directory)


def start_store_stream(spark: SparkSession, source: str, output: str, directory: Directory,
                       checkpoint: str | None = None, available_now: bool = True,
                       files_per_batch: int | None = None):
    submissions = table_stream(spark, source, "store_submissions", schemas.STORE_SUBMISSIONS, files_per_batch)
    writer = submissions.writeStream.foreachBatch(
        lambda batch, batch_id: process_batch(spark, batch, batch_id, output, directory)
    ).option("checkpointLocation", checkpoint or os.path.join(output, "_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_outcomes(spark: SparkSession, output: str) -> DataFrame:
    batches = read_batches(spark, output, DECISIONS, _DECISION_SCHEMA)
    return latest_per_key(batches, ["arrival"], ["outcome", "store_id"])


def store_submission_stream(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Consume ``root``'s store submissions as a stream and return each arrival's outcome."""
    output = output or new_run_dir(spark, "store-stream")
    directory = Directory(tables.stores(spark, root), os.path.join(output, "stores_added"))
    run_until_caught_up(start_store_stream(spark, root, output, directory))
    return current_outcomes(spark, output)
