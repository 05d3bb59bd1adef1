"""Loading receipts continuously as decoded pages and manifest rows arrive.

Nothing tells how many pages a receipt has, so a receipt must not load while
its pages may still be on the way. Two streams therefore only record what
arrives, each row once, in any order and across restarts. ``load_arrived`` runs
the batch receipt load (``tillroll.plans.load``) over the recorded receipts
that are complete: those without a new page or manifest row for a while, or
all of them once the streams have ended. A loaded receipt is not assembled
again. Rejected ones are, whenever the load runs, since their missing pages may
have come; a micro-batch itself never reads what came before it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.plans.load import LOADED, RESULT_COLUMNS, Target, receipt_load
from tillroll.session import new_run_dir
from tillroll.sources.sinks import read_or_empty
from tillroll.streaming.common import latest_per_key, run_until_caught_up, table_stream

#: Recorded tables, with the column that names their receipt.
ARRIVING = {"receipt_pages": "receipt_id", "manifest": "source_key"}
DECISIONS = "decisions"

_DECISION_SCHEMA = T.StructType([
    T.StructField("source_key", T.StringType(), True),
    T.StructField("user_id", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("items", T.LongType(), True),
    T.StructField("purchase_id", T.LongType(), True),
    T.StructField("gross_total", schemas.MONEY, True),
    T.StructField("discount", schemas.MONEY, True),
    T.StructField("net_paid", schemas.MONEY, True),
    T.StructField("decided_at", T.TimestampType(), True),
])


def start_recording(spark: SparkSession, name: str, folder: str, output: str, available_now: bool = True,
                    files_per_batch: int | None = None):
    """Start recording the rows of table ``name`` that arrive in ``folder``, each exactly once."""
    rows = table_stream(spark, folder, name, schemas.TABLES[name], files_per_batch)
    writer = rows.withColumn("arrived_at", F.current_timestamp()).writeStream.format("parquet").option(
        "checkpointLocation", os.path.join(output, "_checkpoints", name))
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.trigger(**trigger).start(os.path.join(output, name))


def _recorded(spark: SparkSession, output: str, name: str) -> DataFrame:
    schema = T.StructType([*schemas.TABLES[name].fields, T.StructField("arrived_at", T.TimestampType(), True)])
    return read_or_empty(spark, os.path.join(output, name), schema)


def _decisions(spark: SparkSession, output: str) -> DataFrame:
    return read_or_empty(spark, os.path.join(output, DECISIONS), _DECISION_SCHEMA)


def load_arrived(spark: SparkSession, output: str, target: Target, quiet_since: dt.datetime | None = None) -> None:
    """Load the recorded receipts into ``target`` and record each one's decision.

    With ``quiet_since``, receipts of which anything arrived at or after that
    time wait for a later load. Without it every receipt counts as complete:
    use that once both streams have ended. Pages that come after their receipt
    was loaded change nothing, so choose a time that outlasts the decoder.
    """
    done = _decisions(spark, output).where(F.col("status") == LOADED).select("source_key")
    arrived = {name: _recorded(spark, output, name).withColumnRenamed(key, "source_key").join(
        done, "source_key", "left_anti") for name, key in ARRIVING.items()}
    if quiet_since is not None:
        late = F.col("arrived_at") >= F.lit(quiet_since)
        waiting = arrived["manifest"].where(late).select("source_key").unionByName(
            arrived["receipt_pages"].where(late).select("source_key")).distinct()
        arrived = {name: rows.join(waiting, "source_key", "left_anti") for name, rows in arrived.items()}
    pages, manifest = (arrived[name].withColumnRenamed("source_key", key).select(*schemas.TABLES[name].fieldNames())
                       for name, key in ARRIVING.items())
    decided = receipt_load(spark, manifest, pages, target).run().select(*RESULT_COLUMNS["receipt"])
    decided.withColumn("decided_at", F.current_timestamp()).write.mode("append").parquet(
        os.path.join(output, DECISIONS))


def current_receipt_status(spark: SparkSession, output: str) -> DataFrame:
    """Each receipt key's latest decision."""
    columns = RESULT_COLUMNS["receipt"]
    values = [c for c in columns if c != "source_key"]
    return latest_per_key(_decisions(spark, output), ["source_key"], values, "decided_at").select(*columns)


def receipt_stream_load(spark: SparkSession, root: str, output: str | None = None,
                        target_root: str | None = None) -> DataFrame:
    """Consume ``root``'s receipt pages and manifest as streams and return each key's status."""
    output = output or new_run_dir(spark, "receipt-stream")
    for query in [start_recording(spark, name, root, output) for name in ARRIVING]:
        run_until_caught_up(query)
    load_arrived(spark, output, Target(target_root or os.path.join(output, "tables")))
    return current_receipt_status(spark, output)
