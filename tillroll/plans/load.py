"""Loading new receipts and typed-in batches into the stored purchase tables.

A load is a sequence of idempotent steps, so a rerun after a stop at any point
finishes the work without duplicates:

1. **Plan.** Decide every manifest key's status, items and money, and give each
   loaded key its stable purchase id (a hash of the key). The plan is written
   to the run folder, which cuts its lineage: later steps and the returned
   result read the same decisions even after the stored tables change.
2. **Items.** Append the items of planned keys that are not loaded yet.
3. **Headers.** Append one header per such key, partitioned by purchase month.
   Headers come last, and reports inner-join items to headers, so no report sees
   the items of an unfinished load.
4. **Audit and quarantine.** Record items saved against items submitted per
   key, and the rejected keys or lines with their reasons.

A register beside the tables names each key whose load began or ended, with its
purchase id and month (``tillroll.sources.key_register``). Keys that ended are
skipped, so a second run adds nothing, whatever date a key comes with. Stored
purchases and items are only read for keys that began and didn't end, and only
in their months, so a load takes no longer as history grows. A load fails if its
own items are not all stored, or if a new key has the purchase id of another.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.ids import stable_id
from tillroll.functions.money import discount_or_zero, net_paid
from tillroll.operators import batches
from tillroll.operators.quality import manual_items
from tillroll.operators.receipts import receipt_items
from tillroll.session import new_run_dir
from tillroll.sources import sinks, tables
from tillroll.sources.key_register import KeyRegister

LOADED = "loaded"

RESULT_COLUMNS = {
    "receipt": ["source_key", "user_id", "status", "items", "purchase_id", "gross_total", "discount", "net_paid"],
    "manual": ["source_key", "user_id", "status", "lines", "accepted", "purchase_id", "gross_total", "discount",
               "net_paid"],
}


@dataclass(frozen=True)
class Target:
    """Where a load writes: the tables that reports read, plus its audit and quarantine logs.

    Tables that exist already must be partitioned by month (see ``tillroll.plans.layout``).
    """

    root: str

    @property
    def purchases(self) -> str:
        return tables.table_path(self.root, "purchases")

    @property
    def items(self) -> str:
        return tables.table_path(self.root, "purchase_items")

    @property
    def keys(self) -> str:
        return f"{self.root}/loaded_keys"

    @property
    def audit(self) -> str:
        return f"{self.root}/load_audit"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def _finish_plan(decided: DataFrame) -> DataFrame:
    """Add ids, money and header presence to a frame holding a ``status`` per key."""
    loaded = F.col("status") == LOADED
    discount = discount_or_zero("discount")
    return decided.select(
        "*",
        F.when(loaded, stable_id("source_key")).alias("purchase_id"),
        F.when(loaded, F.col("items_total")).alias("gross_total"),
        F.when(loaded, discount).alias("discount_out"),
        F.when(loaded, net_paid("items_total", discount)).alias("net_paid"),
    ).drop("discount").withColumnRenamed("discount_out", "discount")


def plan_receipts(manifest: DataFrame, pages: DataFrame, texts: DataFrame | None = None,
                  items: DataFrame | None = None) -> DataFrame:
    """Status, items and money of every receipt key in the manifest.

    The first rule that applies: no user, no pages, the receipt's own status
    (unreadable, bad_number, no_items), a discount below 0 or above the gross,
    else loaded. ``texts`` and ``items`` may carry receipts already assembled
    and parsed.
    """
    outcome = batches.receipt_outcomes(manifest, pages, texts, items)
    discount = discount_or_zero("discount")
    status = (
        F.when(F.col("user_id").isNull(), "no_user")
        .when(F.col("has_pages").isNull(), "missing")
        .when(F.col("receipt_status") != "ok", F.col("receipt_status"))
        .when((discount < 0) | (discount > F.col("items_total")), "bad_discount")
        .otherwise(LOADED)
    )
    decided = outcome.select(
        "source_key", "user_id", "store_id", "purchase_date", "discount", "submitted_at", "items_total",
        status.alias("status"),
        F.coalesce("items", F.lit(0).cast("bigint")).alias("items"),
    )
    return _finish_plan(decided)


def plan_manual(manifest: DataFrame, entries: DataFrame) -> DataFrame:
    """Status, line counts and money of every typed-in batch in the manifest.

    The first rule that applies: no user, no accepted line, a gross too large
    for the money column (``bad_number``), a negative discount, else loaded. A
    discount above the gross is allowed.
    """
    outcome = batches.manual_outcomes(manifest, entries)
    status = (
        F.when(F.col("user_id").isNull(), "no_user")
        .when(F.col("accepted") == 0, "no_items")
        .when(F.col("items_total").isNull(), "bad_number")
        .when(discount_or_zero("discount") < 0, "bad_discount")
        .otherwise(LOADED)
    )
    decided = outcome.select(
        "source_key", "user_id", "store_id", "purchase_date", "discount", "submitted_at", "items_total",
        "lines", "accepted", F.col("accepted").alias("items"), status.alias("status"),
    )
    return _finish_plan(decided)


class PurchaseLoad:
    """One load of receipt or typed-in batches into a target, step by step.

    ``run()`` performs every step; the steps are public so that a caller can
    resume or inspect a load. Every step may be repeated safely.
    """

    def __init__(self, spark: SparkSession, kind: str, plan, item_rows, target: Target,
                 run_dir: str | None = None, rejected_lines: DataFrame | None = None):
        self.spark = spark
        self.kind = kind
        self.target = target
        self.run_id = uuid.uuid4().hex
        self.run_dir = run_dir or new_run_dir(spark, f"load-{kind}")
        self._raw_plan = plan
        self._item_rows = item_rows
        self._rejected_lines = rejected_lines
        self._plan: DataFrame | None = None
        self._pending_path, self._saved_path = f"{self.run_dir}/pending", f"{self.run_dir}/saved"
        self._headers_begun = False
        self.register = KeyRegister(spark, target.keys, target.purchases)

    # Step 1
    def plan(self) -> DataFrame:
        if self._plan is None:
            for table in (self.target.purchases, self.target.items):
                sinks.require_months(self.spark, table)
            path = f"{self.run_dir}/plan"
            planned = self._raw_plan() if callable(self._raw_plan) else self._raw_plan
            planned.write.mode("overwrite").parquet(path)
            written = self.spark.read.parquet(path)
            # Checked on the written plan, so the plan is computed once; nothing
            # has been written to the target yet when a clash stops the load.
            self._check_ids(written)
            self._plan = written
        return self._plan

    def _check_ids(self, planned: DataFrame) -> None:
        new = planned.where(F.col("purchase_id").isNotNull()).select("purchase_id", "source_key")
        keys = new.unionByName(self.register.namesakes(new))
        if not keys.groupBy("purchase_id").agg(F.countDistinct("source_key").alias("keys")).where("keys > 1").isEmpty():
            raise RuntimeError("two source keys hash to one purchase id; load refused")

    def pending(self) -> DataFrame:
        """Planned keys that are not loaded yet, checked anew on every call."""
        return self.plan().where(F.col("status") == LOADED).join(self.register.ended(), "purchase_id", "left_anti")

    # Step 2
    def write_items(self) -> None:
        self.pending().write.mode("overwrite").parquet(self._pending_path)
        pending = self.added()
        begun = self.register.begun(pending)
        months = self.register.months(begun)
        columns = ["purchase_id", "line_no"]
        if months:  # an earlier load was interrupted; what it stored is left out now, but counts as saved
            stored = sinks.read_items(self.spark, self.target.items).where(sinks.in_months(months)).join(
                begun, "purchase_id", "left_semi")
            stored.select(*columns).write.mode("overwrite").parquet(f"{self._saved_path}/part=earlier")
            earlier = self.spark.read.parquet(f"{self._saved_path}/part=earlier")
            rows = self._item_rows(self._unfinished(pending, earlier)).join(earlier, columns, "left_anti")
        else:
            rows = self._item_rows(pending)
        self.register.begin(pending, self.run_id)
        rows.write.mode("overwrite").parquet(f"{self._saved_path}/part=now")
        sinks.append_items(self.spark.read.schema(rows.schema).parquet(f"{self._saved_path}/part=now"), self.target.items)

    def _unfinished(self, pending: DataFrame, earlier: DataFrame) -> DataFrame:
        """The pending keys that lack items. Lines are numbered from 1, so the others have all lines up to their last.

        They are written, so that Spark knows how few they are before it joins them with all items.
        """
        lines = earlier.distinct().groupBy("purchase_id").agg(
            F.count(F.lit(1)).alias("_lines"), F.min("line_no").alias("_first"), F.max("line_no").alias("_last"))
        whole = (F.col("_lines") == F.col("items")) & (F.col("_first") == 1) & (F.col("_last") == F.col("items"))
        path = f"{self.run_dir}/unfinished"
        pending.join(lines, "purchase_id", "left").where(~F.coalesce(whole, F.lit(False))).select(
            *pending.columns).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(pending.schema).parquet(path)

    # Step 3
    def write_headers(self) -> None:
        path = f"{self.run_dir}/headers-{uuid.uuid4().hex}"
        self.pending().write.parquet(path)
        pending = self.spark.read.parquet(path)
        headers = pending.select(
            "purchase_id", "user_id", "store_id", "purchase_date", "gross_total", "discount", "net_paid",
            F.col("submitted_at").alias("created_at"))
        begun = self.register.begun(pending, but_for=None if self._headers_begun else self.run_id)
        months = self.register.months(begun)
        if months:
            stored = sinks.read_purchases_by_month(self.spark, self.target.purchases).where(sinks.in_months(months))
            headers = headers.join(stored.select("purchase_id"), "purchase_id", "left_anti")
        self._headers_begun = True
        sinks.write_purchases_by_month(headers, self.target.purchases, mode="append")
        self.register.end(pending, self.run_id)

    # Step 4
    def write_audit(self) -> DataFrame:
        """Record the items saved of each key that this load added, and what it rejected."""
        saved = self.spark.read.schema("purchase_id long").parquet(self._saved_path).groupBy("purchase_id").agg(
            F.count(F.lit(1)).alias("saved"))
        audit = self.added().select("source_key", "purchase_id", F.col("items").alias("total")).join(
            saved, "purchase_id", "left").select(
            "source_key", "purchase_id", F.coalesce("saved", F.lit(0).cast("bigint")).alias("saved"), "total",
        ).withColumn("complete", F.col("saved") == F.col("total"))
        audit.withColumn("run_id", F.lit(self.run_id)).withColumn("kind", F.lit(self.kind)) \
            .write.mode("append").parquet(self.target.audit)
        rejected = self.plan().where(F.col("status") != LOADED).select("source_key", "user_id", "status")
        rejected.withColumn("run_id", F.lit(self.run_id)).write.mode("append").parquet(
            f"{self.target.quarantine}/{self.kind}_keys")
        if self._rejected_lines is not None:
            self._rejected_lines.withColumn("run_id", F.lit(self.run_id)).write.mode("append").parquet(
                f"{self.target.quarantine}/{self.kind}_lines")
        return self.spark.read.parquet(self.target.audit).where(F.col("run_id") == self.run_id).drop("run_id", "kind")

    def added(self) -> DataFrame:
        """The planned keys whose purchases this load had still to write."""
        return self.spark.read.parquet(self._pending_path)

    def result(self) -> DataFrame:
        return self.plan().select(*RESULT_COLUMNS[self.kind])

    def run(self) -> DataFrame:
        self.plan()
        self.write_items()
        self.write_headers()
        if not self.write_audit().where(~F.col("complete")).isEmpty():
            raise RuntimeError(f"items saved differ from items submitted; see {self.target.audit}")
        return self.result()


def receipt_load(spark: SparkSession, manifest: DataFrame, pages: DataFrame, target: Target,
                 run_dir: str | None = None) -> PurchaseLoad:
    """A load of the manifest's receipts from decoded pages into ``target``.

    When planning, the manifest's receipts are assembled and parsed once into
    the run folder; the plan and the item rows both read that copy.
    """
    load: PurchaseLoad

    def plan() -> DataFrame:
        texts = batches.receipt_texts(manifest, pages)
        texts.select("receipt_id", "text").write.mode("overwrite").parquet(f"{load.run_dir}/texts")
        texts = spark.read.parquet(f"{load.run_dir}/texts")
        receipt_items(texts).write.mode("overwrite").parquet(f"{load.run_dir}/parsed_items")
        return plan_receipts(manifest, pages, texts, parsed())

    def parsed() -> DataFrame:
        return spark.read.parquet(f"{load.run_dir}/parsed_items")

    def rows(pending: DataFrame) -> DataFrame:
        keys = pending.select(F.col("source_key").alias("receipt_id"), "purchase_id", "user_id", "purchase_date")
        return parsed().join(keys, "receipt_id").select("purchase_id", "user_id", "purchase_date", *batches.ITEM_FIELDS)

    load = PurchaseLoad(spark, "receipt", plan, rows, target, run_dir)
    return load


def manual_load(spark: SparkSession, manifest: DataFrame, entries: DataFrame, target: Target,
                run_dir: str | None = None) -> PurchaseLoad:
    """A load of the manifest's typed-in batches into ``target``; bad lines are quarantined."""
    def rows(pending: DataFrame) -> DataFrame:
        lines = batches.accepted_manual_lines(manifest, entries)  # numbering them starts jobs, so not before they are needed
        keys = pending.select("source_key", "purchase_id", "user_id", "purchase_date")
        return lines.join(keys, "source_key").select("purchase_id", "user_id", "purchase_date", *batches.ITEM_FIELDS)

    keys = batches.distinct_manifest(manifest, batches.MANUAL).select("source_key")
    rejected = manual_items(entries.join(keys, "source_key", "left_semi")).where(F.col("reject_reason").isNotNull())
    return PurchaseLoad(spark, "manual", plan_manual(manifest, entries), rows, target, run_dir, rejected)


def load_state(spark: SparkSession, plan: DataFrame, target: Target) -> DataFrame:
    """Per loaded key: headers and items now stored under its id, against the items expected."""
    loaded = plan.where(F.col("status") == LOADED).select("source_key", "purchase_id",
                                                          F.col("items").alias("expected_items"))
    headers = sinks.read_purchases_by_month(spark, target.purchases).join(loaded.select("purchase_id"), "purchase_id", "left_semi") \
        .groupBy("purchase_id").agg(F.count(F.lit(1)).alias("headers"))
    items = sinks.read_items(spark, target.items).join(loaded.select("purchase_id"), "purchase_id", "left_semi") \
        .groupBy("purchase_id").agg(F.count(F.lit(1)).alias("items"))
    zero = F.lit(0).cast("bigint")
    return loaded.join(headers, "purchase_id", "left").join(items, "purchase_id", "left").select(
        "source_key", "purchase_id", F.coalesce("headers", zero).alias("headers"),
        F.coalesce("items", zero).alias("items"), "expected_items")


# Jobs over the incoming tables under ``root``. Without a target they load into
# a fresh folder under the session's shared folder.

def _target(spark: SparkSession, target_root: str | None) -> Target:
    return Target(target_root or new_run_dir(spark, "tables"))


def receipt_corpus_load(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Load every manifest receipt of ``root`` and return one status row per key."""
    load = receipt_load(spark, tables.manifest(spark, root), tables.receipt_pages(spark, root),
                        _target(spark, target_root))
    return load.run()


def manual_entry_load(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Load every typed-in batch of ``root`` and return one status row per key."""
    load = manual_load(spark, tables.manifest(spark, root), tables.manual_entries(spark, root),
                       _target(spark, target_root))
    return load.run().select("source_key", "user_id", "status", "lines", "accepted", "purchase_id",
                             "gross_total", "discount", "net_paid")


def load_audit(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Run both loads of ``root`` and return items saved against items submitted per loaded key."""
    target = _target(spark, target_root)
    manifest = tables.manifest(spark, root)
    receipts = receipt_load(spark, manifest, tables.receipt_pages(spark, root), target)
    receipts.run()
    manual = manual_load(spark, manifest, tables.manual_entries(spark, root), target)
    manual.run()
    return spark.read.parquet(target.audit).where(F.col("run_id").isin(receipts.run_id, manual.run_id)) \
        .select("source_key", "purchase_id", "saved", "total", "complete")
