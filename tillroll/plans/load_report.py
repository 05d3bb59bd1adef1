"""Loading what waits, then reporting over old and new purchases together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.labels import month_start
from tillroll.functions.money import sum_or_zero
from tillroll.operators.selection import purchase_details
from tillroll.plans import layout
from tillroll.plans.load import Target, manual_load, receipt_load
from tillroll.plans.reports import FIRST_DAY, LAST_DAY
from tillroll.session import new_run_dir
from tillroll.sources import tables


def load_then_report(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Load ``root``'s waiting receipts and typed-in batches, then report every user's months.

    The load adds to the purchases and items under ``target_root``, which must
    be partitioned by month. Without a target, ``root``'s stored tables are
    first written to a fresh folder in that layout. One row per user and month:
    purchases, how many of them this load added, items that reports count, and
    spend.
    """
    if target_root is None:
        target_root = new_run_dir(spark, "tables")
        layout.purchases_month_layout(spark, root, tables.table_path(target_root, "purchases"))
        layout.purchase_items_month_layout(spark, root, tables.table_path(target_root, "purchase_items"))
    target, manifest = Target(target_root), tables.manifest(spark, root)
    receipts = receipt_load(spark, manifest, tables.receipt_pages(spark, root), target)
    manual = manual_load(spark, manifest, tables.manual_entries(spark, root), target)
    receipts.run()
    manual.run()

    purchases = tables.purchases(spark, target_root)
    details = purchase_details(tables.purchase_items(spark, target_root), purchases, tables.stores(spark, root),
                               FIRST_DAY, LAST_DAY, stores_first=True)
    added = receipts.added().select("user_id", "purchase_date").unionByName(
        manual.added().select("user_id", "purchase_date"))
    counted = (
        purchases.select("user_id", "purchase_date", "net_paid", F.lit("purchase").alias("kind"))
        .unionByName(added.withColumn("kind", F.lit("loaded")), allowMissingColumns=True)
        .unionByName(details.select("user_id", "purchase_date", F.lit("item").alias("kind")), allowMissingColumns=True)
    )
    return counted.groupBy("user_id", month_start("purchase_date").alias("month")).agg(
        F.count_if(F.col("kind") == "purchase").alias("purchases"),
        F.count_if(F.col("kind") == "loaded").alias("loaded"),
        F.count_if(F.col("kind") == "item").alias("items"),
        sum_or_zero("net_paid").alias("spend"))
