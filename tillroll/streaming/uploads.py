"""Decoding receipt files as they are uploaded, each exactly once."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.session import new_run_dir
from tillroll.sources.receipt_files import Decoder, decoded_pages, form_feed_pages
from tillroll.sources.sinks import read_or_empty
from tillroll.streaming.common import run_until_caught_up, table_stream

PAGES = "receipt_pages.parquet"


def start_decoding(files: DataFrame, output: str, decoder: Decoder = form_feed_pages, available_now: bool = True):
    """Start to decode a stream of uploaded files into the table of receipt pages under ``output``.

    ``files`` comes from ``folder_files`` or the table of uploads. The stream
    records which files it has read and which pages it has written, so a
    restart neither decodes a file again nor leaves one out. Receipt loads read
    the table where it is.
    """
    writer = decoded_pages(files, decoder).writeStream.format("parquet").option(
        "checkpointLocation", os.path.join(output, "_checkpoints", "uploads"))
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return writer.trigger(**trigger).start(os.path.join(output, PAGES))


def current_pages(spark: SparkSession, output: str) -> DataFrame:
    return read_or_empty(spark, os.path.join(output, PAGES), schemas.RECEIPT_PAGES)


def upload_stream(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Consume ``root``'s uploaded files as a stream and return their decoded pages."""
    output = output or new_run_dir(spark, "uploads")
    run_until_caught_up(start_decoding(table_stream(spark, root, "receipt_files", schemas.RECEIPT_FILES), output))
    return current_pages(spark, output)
