"""Validating, normalising and de-duplicating store submissions into the directory.

The directory a load sees is the base store table plus every store added by
earlier loads; the base is never rewritten and additions are only appended.
New stores get an id derived from their stripped (name, city), so a rerun
gives the same id and a duplicate can never get a second one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.ids import stable_id
from tillroll.functions.text import strip_text
from tillroll.operators.quality import store_error
from tillroll.operators.stores import directory_history, new_stores, normalize_submissions
from tillroll.session import new_run_dir
from tillroll.sources import sinks, tables

INSERTED = "inserted"


@dataclass(frozen=True)
class Directory:
    """The shared store directory: a base table plus appended additions."""

    base: DataFrame
    added_path: str

    def current(self, spark: SparkSession) -> DataFrame:
        added = sinks.read_or_empty(spark, self.added_path, schemas.STORES)
        return self.base.select(*schemas.STORES.fieldNames()).unionByName(added)


def decide_submissions(submissions: DataFrame, directory: DataFrame) -> DataFrame:
    """One decision per arrival: the validation error, ``no_user``, ``duplicate`` or ``inserted``.

    Inserted rows carry the normalised store they add, with its new id.
    """
    checked = submissions.withColumn("error", store_error())
    candidates = checked.where(F.col("error").isNull() & F.col("user_id").isNotNull())
    told = new_stores(candidates, directory).select("arrival", F.col("outcome"))
    decided = checked.join(told, "arrival", "left")
    outcome = F.coalesce(
        F.col("error"),
        F.when(F.col("user_id").isNull(), "no_user"),
        F.when(F.col("outcome") == "new", INSERTED),
        F.lit("duplicate"),
    )
    rows = normalize_submissions(decided.withColumn("outcome", outcome))
    return rows.withColumn("store_id", F.when(F.col("outcome") == INSERTED, stable_id("name", "city")))


def check_new_ids(decisions: DataFrame, directory: DataFrame) -> None:
    """Refuse a load when a new store's id belongs to another (name, city): a hash clash.

    A directory row with the same id and the same (name, city) is the store
    itself, appended by an earlier attempt of the same load, and is no clash.
    """
    inserted = decisions.where(F.col("outcome") == INSERTED).select("store_id", "name", "city")
    known = directory.select("store_id", F.col("name").alias("_name"), F.col("city").alias("_city"))
    clash = (
        inserted.join(known, "store_id")
        .where((F.col("name") != F.col("_name")) | (F.col("city") != F.col("_city")))
        .limit(1).count()
    )
    repeated = (
        inserted.groupBy("store_id").agg(F.countDistinct("name", "city").alias("keys"))
        .where(F.col("keys") > 1).limit(1).count()
    )
    if clash or repeated:
        raise RuntimeError("a new store id belongs to another store; load refused")


def load_submissions(spark: SparkSession, submissions: DataFrame, directory: Directory,
                     run_dir: str | None = None) -> DataFrame:
    """Decide every submission, append the inserted stores and return (arrival, outcome, store_id).

    Decisions are written to the run folder before anything is appended, so
    the returned result does not change when the directory grows.
    """
    run_dir = run_dir or new_run_dir(spark, "store-load")
    current = directory.current(spark)
    decide_submissions(submissions, current).write.mode("overwrite").parquet(f"{run_dir}/decisions")
    decided = spark.read.parquet(f"{run_dir}/decisions")
    check_new_ids(decided, current)
    append_inserted(spark, decided, directory)
    return decided.select("arrival", "outcome", "store_id")


def append_inserted(spark: SparkSession, decided: DataFrame, directory: Directory) -> None:
    """Append inserted stores not yet in the additions (safe to repeat)."""
    added = sinks.read_or_empty(spark, directory.added_path, schemas.STORES).select("store_id")
    new_rows = (
        decided.where(F.col("outcome") == INSERTED)
        .select(*schemas.STORES.fieldNames())
        .join(added, "store_id", "left_anti")
    )
    new_rows.write.mode("append").parquet(directory.added_path)


def store_append(spark: SparkSession, records: DataFrame, directory: Directory) -> DataFrame:
    """Append store records as given, without validation, and return them with their ids.

    A record may be complete or carry only a name and a city; missing columns
    are null. Ids come from the stripped (name, city), and a record whose id is
    already in the directory is not appended again.
    """
    full = records.unionByName(spark.createDataFrame([], schemas.STORES).drop("store_id"), allowMissingColumns=True)
    with_ids = full.withColumn("store_id", stable_id(strip_text("name"), strip_text("city"))).select(
        *schemas.STORES.fieldNames())
    known = directory.current(spark).select("store_id")
    new_rows = with_ids.join(known, "store_id", "left_anti").dropDuplicates(["store_id"])
    new_rows.write.mode("append").parquet(directory.added_path)
    return with_ids


def store_directory_load(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Load ``root``'s store submissions against its store directory.

    Additions go to ``<target_root>/stores_added`` (a fresh folder under the
    shared folder when no target is given).
    """
    target = target_root or new_run_dir(spark, "directory")
    directory = Directory(tables.stores(spark, root), f"{target}/stores_added")
    return load_submissions(spark, tables.store_submissions(spark, root), directory)


def store_directory_history(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Load ``root``'s store submissions, then tell each store's first contributor and its duplicates."""
    run = new_run_dir(spark, "directory-history")
    base = tables.stores(spark, root)
    load_submissions(spark, tables.store_submissions(spark, root),
                     Directory(base, f"{target_root or run}/stores_added"), run)
    return directory_history(spark.read.parquet(f"{run}/decisions"), base)
