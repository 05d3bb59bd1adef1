"""Erasing users from every table, and from all that loads keep beside the tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import layout
from tillroll.plans.load import Target, manual_entry_load
from tillroll.session import new_run_dir
from tillroll.sources import tables
from tillroll.sources.sinks import MONTH_COLUMN, columns_of
from tillroll.streaming import receipts

OWNED = ["contacts", "purchases", "purchase_items", "manifest", "store_submissions"]
#: Tables without a user: the column that names the manifest row they belong to.
KEYED = {"receipt_pages": "receipt_id", "manual_entries": "source_key"}


def write_requests(spark: SparkSession, data: dict[str, DataFrame], path: str) -> tuple[DataFrame, DataFrame]:
    """The users to erase, and the source keys of their manifest rows.

    Both are written first. Spark then knows how few they are, and brings them
    to the rows of the large tables instead of moving those.
    """
    requesters(data["contacts"]).write.parquet(f"{path}/users")
    users = spark.read.schema("user_id string").parquet(f"{path}/users")
    data["manifest"].join(users, "user_id", "left_semi").select("user_id", "source_key").distinct().write.parquet(
        f"{path}/keys")
    return users, spark.read.schema("user_id string, source_key string").parquet(f"{path}/keys")


def erase_users(data: dict[str, DataFrame], users: DataFrame, keys: DataFrame) -> dict[str, DataFrame]:
    """All eight tables without the rows of ``users`` (distinct ``user_id``) and of their source ``keys``.

    Receipt pages and typed-in lines go with their manifest row. Stores are
    shared and stay, but no longer name an erased contributor.
    """
    left = {name: data[name].join(users, "user_id", "left_anti") for name in OWNED}
    for name, column in KEYED.items():
        left[name] = data[name].join(keys.select(F.col("source_key").alias(column)), column, "left_anti")
    erased = users.select(F.col("user_id").alias("added_by"), F.lit(True).alias("_erased"))
    left["stores"] = data["stores"].join(erased, "added_by", "left").withColumn(
        "added_by", F.when(F.col("_erased").isNull(), F.col("added_by")))
    return {name: rows.select(*data[name].columns) for name, rows in left.items()}


def _changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    contributors = F.col("added_by") if name == "stores" else F.lit(None).cast("string")
    both = before.select(F.lit(True).alias("old"), contributors.alias("by")).unionByName(
        after.select(F.lit(False).alias("old"), contributors.alias("by")))
    old = F.col("old")
    return both.agg(
        F.lit(name).alias("table_name"),
        F.count_if(old).alias("rows_before"),
        (F.count_if(old) - F.count_if(~old)).alias("erased"),
        (F.count_if(old & F.col("by").isNotNull()) - F.count_if(~old & F.col("by").isNotNull())).alias("unlinked"))


def requesters(contacts: DataFrame) -> DataFrame:
    """The users to erase. Contacts without an email address stand for their requests."""
    return contacts.where(F.col("email").isNull() | (F.col("email") == "")).select("user_id").distinct()


def write_table(rows: DataFrame, root: str, name: str) -> None:
    """Write a table anew. One with month folders is read month by month, so it keeps about as many files."""
    rows.write.partitionBy(*[MONTH_COLUMN] if MONTH_COLUMN in rows.columns else []).parquet(tables.table_path(root, name))


def user_erasure(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Write all tables anew without the users who asked to be erased, and count what went."""
    target_root = target_root or new_run_dir(spark, "erasure")
    data = {name: tables.read_table(spark, root, name) for name in [*OWNED, *KEYED, "stores"]}
    users, keys = write_requests(spark, data, new_run_dir(spark, "erasure-requests"))
    counts = []
    for name, rows in erase_users(data, users, keys).items():
        write_table(rows, target_root, name)
        counts.append(_changes(name, data[name], tables.read_table(spark, target_root, name)))
    return reduce(DataFrame.unionByName, counts)


#: What loads and the receipt stream keep beside the tables, relative to their folders.
LOAD_RECORDS = ["loaded_keys", "load_audit", "quarantine/receipt_keys", "quarantine/manual_keys", "quarantine/manual_lines"]
STREAM_RECORDS = [receipts.DECISIONS]


def erase_records(spark: SparkSession, folder: str, names: list[str], users: DataFrame, keys: DataFrame,
                  target: str) -> dict[str, DataFrame]:
    """Write the records under ``folder`` to ``target`` without the users' rows and those of their source keys."""
    left = {}
    for name in names:
        if columns_of(spark, f"{folder}/{name}") is None:
            continue
        rows = spark.read.parquet(f"{folder}/{name}")
        for gone, column in ((users, "user_id"), (keys, "source_key")):
            if column in rows.columns:
                rows = rows.join(gone.select(column).distinct(), column, "left_anti").select(*rows.columns)
        rows.write.parquet(f"{target}/{name}")
        left[name] = spark.read.schema(rows.schema).parquet(f"{target}/{name}")
    return left


def _holders(rows: DataFrame, users: DataFrame, keys: DataFrame) -> DataFrame:
    """The users whose id or source key stands in a row, once for each row."""
    user = next((c for c in ("user_id", "added_by") if c in rows.columns), None)
    key = next((c for c in ("source_key", "receipt_id") if c in rows.columns), None)
    found = rows.select(F.col(user).alias("named") if user else F.lit(None).cast("string").alias("named"),
                        *[F.col(key).alias("source_key")] if key else [])
    if key:
        found = found.join(keys.withColumnRenamed("user_id", "sender"), "source_key", "left")
        found = found.select(F.explode(F.array_distinct(F.array("named", "sender"))).alias("named"))
    return found.select(F.col("named").alias("user_id")).join(users, "user_id", "left_semi")


def erasure_after_loads(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Load what waits, erase the users who asked for it from everything stored by then, and look for what is left.

    ``target_root`` gets all eight tables and the records of the loads. The
    stream's copies of pages and manifest rows are left behind: a stream that
    starts on the new tables records them again, and its decisions tell what is
    loaded. One row per erased user.
    """
    run = new_run_dir(spark, "erasure")
    target_root, loaded, stream = target_root or f"{run}/erased", f"{run}/loaded", f"{run}/stream"
    layout.purchases_month_layout(spark, root, tables.table_path(loaded, "purchases"))
    layout.purchase_items_month_layout(spark, root, tables.table_path(loaded, "purchase_items"))
    receipts.receipt_stream_load(spark, root, stream, loaded)
    manual_entry_load(spark, root, loaded)

    data = {name: tables.read_table(spark, loaded if name in ("purchases", "purchase_items") else root, name)
            for name in [*OWNED, *KEYED, "stores"]}
    users, keys = write_requests(spark, data, run)
    for name, rows in erase_users(data, users, keys).items():
        write_table(rows, target_root, name)
    records = [*erase_records(spark, loaded, LOAD_RECORDS, users, keys, target_root).values(),
               *erase_records(spark, stream, STREAM_RECORDS, users, keys, f"{target_root}/receipt_stream").values()]
    written = [tables.read_table(spark, target_root, name) for name in data]

    found = [data["purchases"].select("user_id", F.lit("purchases").alias("what")),
             data["purchase_items"].select("user_id", F.lit("items").alias("what")),
             keys.select("user_id", F.lit("source_keys").alias("what")),
             *[_holders(rows, users, keys).withColumn("what", F.lit("remaining")) for rows in [*written, *records]],
             users.withColumn("what", F.lit("user"))]
    counted = reduce(DataFrame.unionByName, found).join(users, "user_id", "left_semi")
    return counted.groupBy("user_id").agg(
        *[F.count_if(F.col("what") == what).alias(what) for what in ("purchases", "items", "source_keys", "remaining")])
