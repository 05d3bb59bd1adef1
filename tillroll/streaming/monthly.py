"""Monthly spend per user, kept current while purchase headers stream in.

Headers may arrive long after their purchase date and must still count in
their own month, so the aggregation has no watermark: its state holds one row
per (user, month) ever seen, bounded by users times calendar months, not by
the number of purchases. Each micro-batch emits only the (user, month) rows it
changed (update mode), and only the months that these belong to are written
anew. The result is one row per user and month however many batches there were.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.functions.labels import month_start
from tillroll.plans import layout, load
from tillroll.session import new_run_dir
from tillroll.sources import tables
from tillroll.sources.sinks import read_or_empty
from tillroll.streaming.common import latest_per_key, run_until_caught_up, table_stream

RESULT, MERGED = "monthly_spend", "merged_months"
MONTHS = T.StructType([
    T.StructField("user_id", T.StringType(), True),
    T.StructField("purchases", T.LongType(), True),
    T.StructField("spend", schemas.SUM_MONEY, True),
    T.StructField("month", T.DateType(), True),
])
MERGED_MONTHS = T.StructType([*MONTHS.fields, T.StructField("batch_id", T.LongType(), True)])


def monthly_spend_updates(headers: DataFrame) -> DataFrame:
    """Streaming number of purchases and sum of net paid per (user, calendar month of purchase date)."""
    return headers.groupBy("user_id", month_start("purchase_date").alias("month")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("net_paid"), F.lit(0)).cast(schemas.SUM_MONEY).alias("spend"))


def _renew_months(spark: SparkSession, changed: DataFrame, batch_id: int, output: str) -> None:
    """Write the months of the changed rows anew.

    The new months are first written elsewhere. If a restart finds them there
    for this batch, it writes them again as they are, since the months that they
    replace may have been lost half way. Two places take turns.
    """
    place = os.path.join(output, MERGED, f"place={batch_id % 2}")
    merged = read_or_empty(spark, place, MERGED_MONTHS)
    if merged.where(F.col("batch_id") == batch_id).isEmpty():
        changed = changed.withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        months = [row[0] for row in changed.select("month").distinct().collect()]  # one per calendar month at most
        stored = current_months(spark, output).where(F.col("month").isin(months)).withColumn(
            "batch_id", F.lit(-1).cast("long"))
        latest_per_key(stored.unionByName(changed), ["user_id", "month"], ["purchases", "spend", "batch_id"]).withColumn(
            "batch_id", F.lit(batch_id).cast("long")).select(*MERGED_MONTHS.fieldNames()).write.mode("overwrite").parquet(place)
        changed.unpersist()
        merged = read_or_empty(spark, place, MERGED_MONTHS)
    merged.drop("batch_id").hint("rebalance", "month").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("month").parquet(os.path.join(output, RESULT))


def start_monthly_spend(spark: SparkSession, source: str, output: str, checkpoint: str | None = None,
                        available_now: bool = True, files_per_batch: int | None = None):
    """Start the stream from the purchases in ``source`` into ``output``.

    ``source`` is a folder where purchase files land, or one whose purchases
    table loads add to.
    """
    headers = table_stream(spark, source, "purchases", schemas.PURCHASES, files_per_batch)
    writer = (
        monthly_spend_updates(headers).writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch_id: _renew_months(spark, changed, batch_id, output))
        .option("checkpointLocation", checkpoint or os.path.join(output, "_checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_months(spark: SparkSession, output: str) -> DataFrame:
    """Purchases and spend per (user, month) so far; all-null nets count as 0."""
    return read_or_empty(spark, os.path.join(output, RESULT), MONTHS).select("user_id", "month", "purchases", "spend")


def current_monthly_spend(spark: SparkSession, output: str) -> DataFrame:
    return current_months(spark, output).drop("purchases")


def monthly_spend_stream(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Consume ``root``'s purchases as a stream and return the current monthly spend."""
    output = output or new_run_dir(spark, "monthly-stream")
    run_until_caught_up(start_monthly_spend(spark, root, output))
    return current_monthly_spend(spark, output)


def live_spend_report(spark: SparkSession, root: str, target_root: str | None = None,
                      output: str | None = None) -> DataFrame:
    """Report every user's months from the stored purchases while loads add to them.

    A stream follows the purchases table under ``target_root``. It catches up
    before the waiting receipts are loaded, after them, and after the typed-in
    batches, and goes on from its saved progress each time. Without a target,
    ``root``'s purchases are first written to a fresh folder by month.
    """
    if target_root is None:
        target_root = new_run_dir(spark, "tables")
        layout.purchases_month_layout(spark, root, tables.table_path(target_root, "purchases"))
    output = output or new_run_dir(spark, "live-spend")
    run_until_caught_up(start_monthly_spend(spark, target_root, output))
    for waiting in (load.receipt_corpus_load, load.manual_entry_load):
        waiting(spark, root, target_root)
        run_until_caught_up(start_monthly_spend(spark, target_root, output))
    return current_months(spark, output)
