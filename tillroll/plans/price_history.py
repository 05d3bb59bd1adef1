"""A stored history of every product's monthly prices, of which a load renews only the months that it touched."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.prices import PRODUCT_KEY, STAT_COLUMNS, merged_price_stats, monthly_price_sums
from tillroll.operators.selection import purchase_details
from tillroll.plans import layout, load
from tillroll.plans.load import Target
from tillroll.plans.reports import FIRST_DAY, LAST_DAY
from tillroll.session import new_run_dir
from tillroll.sources import sinks, tables
from tillroll.sources.key_register import ENDED, KeyRegister

HISTORY = ("code string, description string, price_sum decimal(28,4), n long, max_price decimal(14,4), "
           "min_price decimal(14,4), month date")


class PriceHistory:
    """Monthly price sums at ``path``, of the purchases and items in ``target``.

    Sums, counts and extremes can be merged, so a report over any months reads
    them instead of the items. Beside the history stands a list of the loads it
    already contains. A refresh that was interrupted is therefore made up for by
    the next one.
    """

    def __init__(self, spark: SparkSession, path: str, target: Target, stores: DataFrame):
        self.spark, self.target, self.stores = spark, target, stores
        self.prices, self.loads = f"{path}/monthly_prices", f"{path}/loads"
        self.register = KeyRegister(spark, target.keys, target.purchases)

    def monthly(self) -> DataFrame:
        return sinks.read_or_empty(self.spark, self.prices, _schema(self.spark, HISTORY))

    def _write(self, months: list[dt.date | None] | None) -> None:
        purchases = sinks.read_purchases_by_month(self.spark, self.target.purchases)
        items = sinks.read_items(self.spark, self.target.items)
        if months is not None:
            purchases, items = purchases.where(sinks.in_months(months)), items.where(sinks.in_months(months))
        monthly_price_sums(purchase_details(items, purchases, self.stores, FIRST_DAY, LAST_DAY,
                                            stores_first=True)).hint(
            "rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "month").parquet(self.prices)

    def refresh(self) -> list[dt.date | None]:
        """Write the months anew to which loads have added since the last refresh; at first, all months.

        Returns the months that loads had touched, at most one per calendar month.
        """
        known = sinks.read_or_empty(self.spark, self.loads, _schema(self.spark, "run_id string"))
        ended = self.register.rows().where((F.col("step") == ENDED) & F.col("run_id").isNotNull())
        path = new_run_dir(self.spark, "price-refresh")
        ended.join(known, "run_id", "left_anti").select("run_id", sinks.MONTH_COLUMN).distinct().write.parquet(path)
        new = self.spark.read.schema(f"run_id string, {sinks.MONTH_COLUMN} date").parquet(path)
        months = self.register.months(new)
        if sinks.columns_of(self.spark, self.prices) is None:
            self._write(None)
        elif months:
            self._write(months)
        new.select("run_id").distinct().write.mode("append").parquet(self.loads)
        return months

    def product_stats(self, start: dt.date, end: dt.date) -> DataFrame:
        """Price statistics per product over whole months, from the month of ``start`` to that of ``end``."""
        return merged_price_stats(self.monthly().where(F.col("month").between(start.replace(day=1), end)))


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def price_history_refresh(spark: SparkSession, root: str, target_root: str | None = None,
                          history: str | None = None) -> DataFrame:
    """Keep the price history up to date while ``root``'s waiting receipts and typed-in batches are loaded.

    Returns every product's price statistics per month, and whether these loads
    made it necessary to write the month anew. Without a target, the stored
    tables are first written to a fresh folder by month.
    """
    if target_root is None:
        target_root = new_run_dir(spark, "tables")
        layout.purchases_month_layout(spark, root, tables.table_path(target_root, "purchases"))
        layout.purchase_items_month_layout(spark, root, tables.table_path(target_root, "purchase_items"))
    kept = PriceHistory(spark, history or new_run_dir(spark, "price-history"), Target(target_root),
                        tables.stores(spark, root))
    kept.refresh()
    load.receipt_corpus_load(spark, root, target_root)
    load.manual_entry_load(spark, root, target_root)
    months = kept.refresh()
    return merged_price_stats(kept.monthly(), by=["month"]).select(
        "month", *PRODUCT_KEY, *STAT_COLUMNS, F.col("month").isin([m for m in months if m]).alias("renewed"))
