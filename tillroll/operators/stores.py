"""The shared store directory: listing, normalising and telling new stores from duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.labels import store_address
from tillroll.functions.text import strip_text
from tillroll.operators.quality import store_error

STRIPPED_FIELDS = ["name", "city", "tax_id", "street", "street_number", "postal_code"]


def store_directory_listing(stores: DataFrame) -> DataFrame:
    """Every store in name order (ties by id) with its one-line address and tax id."""
    address = store_address("name", "city", "state", "street", "street_number", "postal_code")
    return stores.select("store_id", "name", "city", address.alias("address"), "tax_id").orderBy("name", "store_id")


def normalize_submissions(submissions: DataFrame) -> DataFrame:
    """Strip the free-text fields and stamp the contributor; the state stays as given."""
    return submissions.withColumns({f: strip_text(f) for f in STRIPPED_FIELDS}).withColumn("added_by", F.col("user_id"))


def new_stores(candidates: DataFrame, stores: DataFrame) -> DataFrame:
    """Tell new stores from duplicates by exact stripped (name, city).

    ``candidates`` are valid submissions with a user. A candidate is a
    duplicate when its stripped (name, city) is already in the directory as
    stored, or was sent by a lower arrival. The first arrival per (name, city)
    is found with an aggregate, which combines map-side, so a (name, city) sent
    by a large share of all submissions never lands in one task; each arrival
    then meets its group's first arrival on the unique (name, city, arrival).
    """
    stripped = candidates.select("arrival", strip_text("name").alias("name"), strip_text("city").alias("city"))
    firsts = stripped.groupBy("name", "city").agg(F.min("arrival").alias("arrival")).withColumn("_first", F.lit(True))
    directory = stores.select("name", "city").distinct().withColumn("_known", F.lit(True))
    marked = stripped.join(firsts, ["name", "city", "arrival"], "left").join(directory, ["name", "city"], "left")
    is_new = F.col("_first").isNotNull() & F.col("_known").isNull()
    return marked.select("arrival", "name", "city", F.when(is_new, "new").otherwise("duplicate").alias("outcome"))


def valid_candidates(submissions: DataFrame) -> DataFrame:
    """Submissions that pass validation and have a user."""
    return submissions.where(store_error().isNull() & F.col("user_id").isNotNull())


def directory_history(decisions: DataFrame, stores: DataFrame) -> DataFrame:
    """Who first contributed each (name, city) of the directory, and the submissions it absorbed.

    ``decisions`` are a load's submissions with their outcome and stripped
    fields; ``stores`` is the directory before that load.
    """
    pair = ["name", "city"]
    known = stores.groupBy(*pair).agg(F.min_by(F.struct("added_by"), "store_id")["added_by"].alias("first_contributor")) \
        .withColumns({"known": F.lit(True), "first_arrival": F.lit(None).cast("bigint")})
    new = decisions.where("outcome = 'inserted'").select(
        *pair, F.col("user_id").alias("first_contributor"), F.lit(False).alias("known"),
        F.col("arrival").alias("first_arrival"))
    absorbed = decisions.where("outcome = 'duplicate'").groupBy(*pair).agg(
        F.sort_array(F.collect_list("arrival")).alias("duplicate_arrivals"))
    arrivals = F.coalesce("duplicate_arrivals", F.array().cast("array<bigint>"))
    return known.unionByName(new).join(absorbed, pair, "left").select(
        *pair, "known", "first_contributor", "first_arrival",
        F.size(arrivals).cast("bigint").alias("duplicates"), arrivals.alias("duplicate_arrivals"))
