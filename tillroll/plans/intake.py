"""Jobs over incoming batches: receipts, typed-in lines, store submissions and contacts.

These read the incoming tables under ``root`` and only compute; the loads in
``tillroll.plans.load`` and ``tillroll.plans.store_load`` write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import batches, quality, receipts, stores
from tillroll.session import new_run_dir
from tillroll.sources import receipt_files, tables


def receipt_text(spark: SparkSession, root: str) -> DataFrame:
    return receipts.receipt_text(tables.receipt_pages(spark, root))


def receipt_items(spark: SparkSession, root: str) -> DataFrame:
    return receipts.receipt_items(receipt_text(spark, root))


def receipt_status(spark: SparkSession, root: str) -> DataFrame:
    return receipts.receipt_status(receipt_text(spark, root))


def manual_items(spark: SparkSession, root: str) -> DataFrame:
    return quality.manual_items(tables.manual_entries(spark, root))


def purchase_totals(spark: SparkSession, root: str) -> DataFrame:
    return batches.purchase_totals(tables.manifest(spark, root), tables.receipt_pages(spark, root),
                                   tables.manual_entries(spark, root))


def discount_check(spark: SparkSession, root: str) -> DataFrame:
    return batches.discount_check(tables.manifest(spark, root), tables.receipt_pages(spark, root),
                                  tables.manual_entries(spark, root))


def store_validation(spark: SparkSession, root: str) -> DataFrame:
    return quality.store_validation(tables.store_submissions(spark, root))


def new_stores(spark: SparkSession, root: str) -> DataFrame:
    candidates = stores.valid_candidates(tables.store_submissions(spark, root))
    return stores.new_stores(candidates, tables.stores(spark, root))


def store_directory_listing(spark: SparkSession, root: str) -> DataFrame:
    return stores.store_directory_listing(tables.stores(spark, root))


def contact_email_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.contact_email_audit(tables.contacts(spark, root))


def manual_batch_preview(spark: SparkSession, root: str) -> DataFrame:
    return batches.manual_batch_preview(
        tables.manifest(spark, root), tables.manual_entries(spark, root), tables.stores(spark, root))


def receipt_file_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded page of the uploaded documents, with the error of those that can't be decoded."""
    return receipt_files.decoded_pages(tables.receipt_files(spark, root))


def upload_review(spark: SparkSession, root: str, decoder: receipt_files.Decoder = receipt_files.form_feed_pages,
                  ) -> DataFrame:
    """What each uploaded file would add, for its user to check before it is saved.

    A file is refused (not a document), unreadable, bad_number, no_items, a
    repeat of a file with a lower name, or ok. An ok file gives a row per item
    and its gross total on each; any other file gives a single row with line 0.
    Files are decoded once, into the run's folder.
    """
    files = tables.receipt_files(spark, root)
    path = f"{new_run_dir(spark, 'upload-review')}/texts"
    receipts.receipt_text(receipt_files.decoded_pages(files, decoder)).write.parquet(path)
    texts = spark.read.parquet(path)
    items = receipts.receipt_items(texts)
    names = files.select("file_name", receipt_files.is_document("file_name").alias("scanned"),
                         F.sha2("content", 256).alias("digest"))
    first = names.where("scanned").groupBy("digest").agg(F.min("file_name").alias("first_name"))
    judged = (
        names.join(first, "digest", "left")
        .join(receipts.receipt_status(texts, items).withColumnRenamed("receipt_id", "file_name"), "file_name", "left")
        .select("file_name", F.when(~F.col("scanned"), "refused").when(F.col("status") != "ok", F.col("status"))
                .when(F.col("file_name") > F.col("first_name"), "repeat").otherwise("ok").alias("status"), "gross_total"))
    listed = judged.where("status = 'ok'").join(items.withColumnRenamed("receipt_id", "file_name"), "file_name")
    others = judged.where("status != 'ok'").select("file_name", "status", F.lit(0).alias("line_no"))
    columns = ["file_name", "status", *batches.ITEM_FIELDS, "gross_total"]
    return listed.select(*columns).unionByName(others, allowMissingColumns=True)
