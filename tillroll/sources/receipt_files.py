"""Reading uploaded receipt documents into one row per decoded page.

Documents come from a folder, read with Spark's ``binaryFile`` source, or from
the table of uploads. Either can be a stream (``tillroll.streaming.uploads``).
Each file is decoded inside an Arrow-batched
``mapInPandas`` task by a caller-supplied decoder ``bytes -> list[str]`` of
page texts. A file that fails to decode gives one row with its error instead of
failing the job. No PDF library ships with the package: pass a decoder built on
the one you have, or use ``form_feed_pages`` for plain-text receipts whose
pages are separated by form feeds.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas

Decoder = Callable[[bytes], list[str]]
#: What Spark's binaryFile source gives for each file.
BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"

def form_feed_pages(data: bytes) -> list[str]:
    """Pages of a UTF-8 text receipt separated by form feeds; one final newline is dropped."""
    text = data.decode("utf-8")
    if text.endswith("\n"):
        text = text[:-1]
    return text.split("\f")


def _decode_batches(decoder: Decoder):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for rid, content in zip(batch["receipt_id"], batch["content"]):
                try:
                    pages = decoder(bytes(content))
                    rows.extend((rid, i, text, None) for i, text in enumerate(pages, 1))
                except Exception as err:
                    rows.append((rid, 1, None, f"{type(err).__name__}: {err}"))
            yield pd.DataFrame(rows, columns=["receipt_id", "page_no", "text", "error"])

    return run


def is_document(name: Column | str) -> Column:
    """Whether a file is read at all: only documents are, by the end of their name in any case."""
    return F.coalesce(F.lower(name).endswith(".pdf"), F.lit(False))


def folder_files(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """The files under ``folder``: name and content."""
    reader = spark.readStream.schema(BINARY_FILE) if stream else spark.read
    found = reader.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return found.select(F.url_decode(F.substring_index("path", "/", -1)).alias("file_name"), "content")


def decoded_pages(files: DataFrame, decoder: Decoder = form_feed_pages) -> DataFrame:
    """One row per page of every document in ``files`` (file_name, content), named by its file.

    The decoding functions of this module are shipped to the Python workers by
    value, so executors need not have the package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    documents = files.where(is_document("file_name")).select(F.col("file_name").alias("receipt_id"), "content")
    return documents.mapInPandas(_decode_batches(decoder), schema=schemas.RECEIPT_PAGES)
