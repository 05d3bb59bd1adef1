"""Purchases and items stored in matching buckets, for reports that join them again and again.

Both tables are cut by purchase month and, within a month, into the same number
of buckets by (user_id, purchase_id). A join of the two then reads bucket by
bucket and moves no rows between executors. A heavy user is spread over all
buckets, as the purchase id takes part in the cut. Bucketed tables are known to
Spark by their catalog names, unlike the plain folders of ``sources.tables``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.sources import sinks

KEY = ["user_id", "purchase_id"]
#: A bucket is sorted by one task, in about 500 bytes of memory per item.
ITEMS_PER_BUCKET = 1_500_000


def bucket_count(items: DataFrame) -> int:
    """So many buckets that none outgrows a task, however many items there are."""
    return max(4, -(-items.count() // ITEMS_PER_BUCKET))


def write_bucketed(rows: DataFrame, name: str, path: str, buckets: int) -> None:
    """Store ``rows``, which have a purchase month, at ``path`` as the catalog table ``name``.

    Rows must come partitioned by bucket, so that each month and bucket is one
    sorted file instead of one per writing task. A table of that name is an error.
    """
    (rows.write.format("parquet").options(**sinks.LOOKUP_OPTIONS)
     .partitionBy(sinks.MONTH_COLUMN).bucketBy(buckets, *KEY).sortBy(*KEY).saveAsTable(name, path=path))


def write_purchase_buckets(purchases: DataFrame, items: DataFrame, prefix: str, path: str, buckets: int) -> None:
    """Store both tables as ``<prefix>_purchases`` and ``<prefix>_purchase_items``.

    Items without a purchase go to the null month, as in the month layout. They
    meet their purchases bucket by bucket, so they are moved only once.
    """
    purchases, items = purchases.repartition(buckets, *KEY), items.repartition(buckets, *KEY)
    headers = sinks.with_purchase_month(purchases.select(*schemas.PURCHASES.fieldNames()))
    write_bucketed(headers, f"{prefix}_purchases", f"{path}/purchases", buckets)
    write_bucketed(sinks.with_month_of_purchase(items, purchases), f"{prefix}_purchase_items",
                   f"{path}/purchase_items", buckets)


def register_purchase_buckets(spark: SparkSession, prefix: str, path: str, buckets: int) -> None:
    """Make tables that another session stored at ``path`` known to this session's catalog."""
    for name, schema in (("purchases", sinks.PURCHASES_BY_MONTH), ("purchase_items", sinks.ITEMS_BY_MONTH)):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        key = ", ".join(KEY)
        location = f"{path}/{name}".replace("'", "\\'")
        spark.sql(f"CREATE TABLE {prefix}_{name} ({columns}) USING parquet PARTITIONED BY ({sinks.MONTH_COLUMN}) "
                  f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'")
        spark.catalog.recoverPartitions(f"{prefix}_{name}")
