"""The register of source keys that loads have begun and ended.

Each row names a key, its purchase id and month, and whether its load began or
ended. Rows are only ever added. The register has two small rows per loaded
purchase, so asking it takes the place of searching all stored items.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.ids import DERIVED_ID_FLOOR
from tillroll.sources import sinks

BEGUN, ENDED = "begun", "ended"
SCHEMA = "source_key string, purchase_id long, purchase_month date, step string, run_id string"


class KeyRegister:
    """The register at ``path``, kept for the purchases stored at ``purchases``."""

    def __init__(self, spark: SparkSession, path: str, purchases: str):
        self.spark, self.path, self.purchases = spark, path, purchases

    def rows(self) -> DataFrame:
        """All entries. Purchases loaded before there was a register are entered first, without their keys."""
        if sinks.columns_of(self.spark, self.path) is None:
            loaded = sinks.read_purchases_by_month(self.spark, self.purchases).where(
                F.col("purchase_id") >= DERIVED_ID_FLOOR)
            self._add(loaded.select(F.lit(None).cast("string").alias("source_key"), "purchase_id",
                                    sinks.MONTH_COLUMN), ENDED, None)
        return self.spark.read.schema(SCHEMA).parquet(self.path)

    def _add(self, keys: DataFrame, step: str, run_id: str | None) -> None:
        keys.select("source_key", "purchase_id", sinks.MONTH_COLUMN, F.lit(step).alias("step"),
                    F.lit(run_id).cast("string").alias("run_id")).write.mode("append").parquet(self.path)

    def begin(self, keys: DataFrame, run_id: str) -> None:
        self._add(sinks.with_purchase_month(keys), BEGUN, run_id)

    def end(self, keys: DataFrame, run_id: str) -> None:
        self._add(sinks.with_purchase_month(keys), ENDED, run_id)

    def ended(self) -> DataFrame:
        return self.rows().where(F.col("step") == ENDED).select("purchase_id")

    def begun(self, keys: DataFrame, but_for: str | None = None) -> DataFrame:
        """Purchase ids and months of those ``keys`` whose load began earlier, in another run than ``but_for``."""
        rows = self.rows().where((F.col("step") == BEGUN) & ~F.col("run_id").eqNullSafe(F.lit(but_for)))
        return rows.join(keys.select("purchase_id"), "purchase_id", "left_semi").select("purchase_id", sinks.MONTH_COLUMN)

    def months(self, begun: DataFrame) -> list[dt.date | None]:
        """The months to look through for what interrupted loads have stored, at most one per calendar month."""
        return [row[0] for row in begun.select(sinks.MONTH_COLUMN).distinct().collect()]

    def namesakes(self, keys: DataFrame) -> DataFrame:
        """Registered keys that have the purchase id of one of ``keys``."""
        named = self.rows().where(F.col("source_key").isNotNull()).select("purchase_id", "source_key")
        return named.join(keys.select("purchase_id"), "purchase_id", "left_semi")
