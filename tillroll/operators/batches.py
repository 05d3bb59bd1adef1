"""New purchases assembled from the manifest, receipts and typed-in lines.

The manifest has one row per new receipt or typed-in batch (repeated rows are
exact copies and count once). Store, date and discount come from it; items and
the gross come from the receipt text or from the accepted typed-in lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.labels import iso_date, plain_currency_label, store_label
from tillroll.functions.money import discount_or_zero, net_paid
from tillroll.operators.common import number_within
from tillroll.operators.quality import manual_items
from tillroll.operators.receipts import receipt_status, receipt_text

RECEIPT = "receipt"
MANUAL = "manual"

ITEM_FIELDS = ["line_no", "code", "description", "quantity", "unit", "unit_price", "line_total"]


def distinct_manifest(manifest: DataFrame, origin: str | None = None) -> DataFrame:
    """One manifest row per source key; copies are exact, so any copy will do.

    The de-duplication is an aggregate that combines map-side, so a key with
    many copies is reduced before the shuffle.
    """
    rows = manifest if origin is None else manifest.where(F.col("origin") == origin)
    return rows.dropDuplicates(["source_key"])


def receipt_texts(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Texts of the receipts named in the manifest; other pages are never assembled."""
    keys = distinct_manifest(manifest, RECEIPT).select(F.col("source_key").alias("receipt_id"))
    return receipt_text(pages.join(keys, "receipt_id", "left_semi"))


def receipt_outcomes(manifest: DataFrame, pages: DataFrame, texts: DataFrame | None = None,
                     items: DataFrame | None = None) -> DataFrame:
    """Per receipt key of the manifest: its receipt status, block count and total.

    ``has_pages`` tells a receipt whose pages never arrived from one that has
    pages. ``texts`` and ``items`` may carry receipts already assembled and parsed.
    """
    keys = distinct_manifest(manifest, RECEIPT)
    status = receipt_status(receipt_texts(manifest, pages) if texts is None else texts, items)
    outcome = status.select(
        F.col("receipt_id").alias("source_key"),
        F.lit(True).alias("has_pages"),
        F.col("status").alias("receipt_status"),
        "items",
        F.col("gross_total").alias("items_total"),
    )
    return keys.join(outcome, "source_key", "left")


def accepted_manual_lines(manifest: DataFrame, entries: DataFrame) -> DataFrame:
    """Accepted typed-in lines of the manifest's manual batches, numbered 1..k per batch.

    Line numbers typed by hand can repeat within a batch; stored items need a
    unique (purchase, line) pair, so accepted lines are renumbered in the order
    of their typed line number, then their content.
    """
    keys = distinct_manifest(manifest, MANUAL).select("source_key")
    judged = manual_items(entries.join(keys, "source_key", "left_semi"))
    accepted = judged.where(F.col("reject_reason").isNull()).withColumnRenamed("line_no", "typed_line_no")
    numbered = number_within(accepted, "source_key", ["typed_line_no", "description", "quantity", "unit", "unit_price"],
                             "line_no")
    return numbered.select("source_key", *ITEM_FIELDS)


def manual_outcomes(manifest: DataFrame, entries: DataFrame) -> DataFrame:
    """Per manual key of the manifest: lines typed, lines accepted and their total."""
    keys = distinct_manifest(manifest, MANUAL)
    judged = manual_items(entries.join(keys.select("source_key"), "source_key", "left_semi"))
    counts = judged.groupBy("source_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        F.sum("line_total").try_cast(schemas.MONEY).alias("items_total"),
    )
    joined = keys.join(counts, "source_key", "left")
    return joined.withColumns({
        "lines": F.coalesce("lines", F.lit(0).cast("bigint")),
        "accepted": F.coalesce("accepted", F.lit(0).cast("bigint")),
    })


def purchase_totals(manifest: DataFrame, pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Gross, discount and net of every new purchase with at least one item.

    The gross is the sum of the line totals of an ok receipt's blocks or of a
    batch's accepted lines; a missing discount counts as 0; the net may be
    negative and the discount is never spread over the items.
    """
    receipts = receipt_outcomes(manifest, pages).where(F.col("receipt_status") == "ok").select(
        "source_key", "items", F.col("items_total").alias("gross_total"), "discount")
    manual = manual_outcomes(manifest, entries).where(F.col("accepted") > 0).select(
        "source_key", F.col("accepted").alias("items"), F.col("items_total").alias("gross_total"), "discount")
    both = receipts.unionByName(manual)
    discount = discount_or_zero("discount")
    return both.select("source_key", "items", "gross_total", discount.alias("discount"),
                       net_paid("gross_total", discount).alias("net_paid"))


def discount_check(manifest: DataFrame, pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Each batch's discount against its gross.

    Receipts need 0 <= discount <= gross; typed-in batches only a non-negative
    discount, so their net may be negative. No gross, not valid.
    """
    receipts = receipt_outcomes(manifest, pages).select(
        "source_key", "origin", F.col("items_total").alias("gross_total"), "discount")
    manual = manual_outcomes(manifest, entries).select(
        "source_key", "origin",
        F.when(F.col("accepted") > 0, F.col("items_total")).alias("gross_total"), "discount")
    both = receipts.unionByName(manual).withColumn("discount", discount_or_zero("discount"))
    gross, disc = F.col("gross_total"), F.col("discount")
    valid = F.when(F.col("origin") == RECEIPT, gross.isNotNull() & (disc >= 0) & (disc <= gross)).otherwise(
        gross.isNotNull() & (disc >= 0))
    return both.select("source_key", "origin", "gross_total", "discount", F.coalesce(valid, F.lit(False)).alias("valid"))


def manual_batch_preview(manifest: DataFrame, entries: DataFrame, stores: DataFrame) -> DataFrame:
    """Each accepted typed-in line as the entry form shows it, with its batch's store and totals as text.

    Totals are summed per batch before they meet the lines, so a large batch
    is not gathered in one task.
    """
    batches = distinct_manifest(manifest, MANUAL).select("source_key", "store_id", "purchase_date", "discount")
    lines = manual_items(entries).where(F.col("reject_reason").isNull())
    totals = lines.groupBy("source_key").agg(F.sum("line_total").alias("gross"))
    labels = stores.select("store_id", store_label("name", "city").alias("store_label"))
    discount = discount_or_zero("discount")
    heads = batches.join(totals, "source_key").join(labels, "store_id", "left").select(
        "source_key", iso_date("purchase_date").alias("purchase_day"), "store_label",
        plain_currency_label("gross").alias("gross_label"),
        plain_currency_label(discount).alias("discount_label"),
        plain_currency_label(F.col("gross") - discount).alias("net_label"))
    return lines.join(heads, "source_key").select(
        "source_key", "line_no", "purchase_day", "store_label", "description",
        plain_currency_label("unit_price").alias("unit_price_label"),
        plain_currency_label("line_total").alias("line_total_label"),
        "gross_label", "discount_label", "net_label")
