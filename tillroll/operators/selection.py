"""Scans, filters and joins that select the rows a report works on."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.common import (
    DateLike,
    as_date,
    headers_in_period,
    in_months_of,
)

DETAIL_COLUMNS = [
    "purchase_id", "user_id", "purchase_date", "line_no", "code", "description",
    "quantity", "unit", "unit_price", "line_total", "store_name", "city",
]

HEADER_COLUMNS = [
    "purchase_id", "user_id", "store_id", "purchase_date", "gross_total", "discount", "net_paid", "created_at",
]


def store_scan(stores: DataFrame) -> DataFrame:
    """Every store, ascending by name, for any user."""
    return stores.orderBy("name", "store_id")


def purchases_in_period(purchases: DataFrame, start: DateLike, end: DateLike, ordered: bool = True) -> DataFrame:
    """Headers dated from ``start`` to ``end``, both inclusive, ascending by date.

    Headers with a missing or unknown store are kept; retried duplicate headers
    are kept as stored.
    """
    rows = headers_in_period(purchases, start, end).select(*HEADER_COLUMNS)
    return rows.orderBy("purchase_date") if ordered else rows


def items_of_purchase(items: DataFrame, purchase_id: int) -> DataFrame:
    """Line items of one purchase, repeats kept, in no particular order."""
    return items.where(F.col("purchase_id") == F.lit(purchase_id).cast("bigint"))


def tenant_scan(df: DataFrame, user_id: str | None, filters: Mapping[str, Any] | None = None) -> DataFrame:
    """One user's rows, ANDed with equality filters; no user gives no rows.

    A null never equals anything, so a filter value of None selects nothing.
    This scopes data; it is not access control.
    """
    if not user_id:
        return df.where(F.lit(False))
    cond = F.col("user_id") == F.lit(user_id)
    for name, value in (filters or {}).items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def report_window(as_of: DateLike, start: DateLike | None = None, end: DateLike | None = None,
                  days_back: int = 30) -> tuple[dt.date, dt.date]:
    """The report period: by default the 31 dates ending on ``as_of``.

    Given bounds replace the defaults. A bound after ``as_of`` or a start after
    the end is rejected. The clock is never read.
    """
    today = as_date(as_of)
    lo = as_date(start) if start is not None else today - dt.timedelta(days=days_back)
    hi = as_date(end) if end is not None else today
    if lo > today or hi > today:
        raise ValueError(f"report bounds {lo}..{hi} lie after the as-of date {today}")
    if lo > hi:
        raise ValueError(f"report start {lo} is after its end {hi}")
    return lo, hi


def recent_purchases(purchases: DataFrame, as_of: DateLike, start: DateLike | None = None,
                     end: DateLike | None = None) -> DataFrame:
    """Headers of the report window ending on ``as_of`` (see ``report_window``)."""
    lo, hi = report_window(as_of, start, end)
    return purchases_in_period(purchases, lo, hi, ordered=False)


def store_names(stores: DataFrame) -> DataFrame:
    """(store_id, store_name, city) of the directory."""
    return stores.select("store_id", F.col("name").alias("store_name"), "city")


def purchase_details(items: DataFrame, purchases: DataFrame, stores: DataFrame,
                     start: DateLike, end: DateLike, stores_first: bool = False) -> DataFrame:
    """Each line item of the period with its purchase date and its store's name and city.

    The period filter reaches the header scan. Items join their headers on
    (user_id, purchase_id) first, and the (small, fixed) store directory last,
    so shuffled rows don't carry store names. The order also matters for small
    tables: Spark takes the size of a join to be the product of its sides, and
    would rather broadcast all items than headers that have met the stores.
    It splits the partition of a busy store or user where it shuffles. Items
    without a header in the period, and headers with a missing or unknown
    store, give nothing.

    ``stores_first`` joins the headers with the stores before the items. A
    directory too large to broadcast then moves headers once more, not items.
    The hint keeps Spark from broadcasting the items by its size estimate.
    """
    headers = headers_in_period(purchases, start, end).where(F.col("store_id").isNotNull()).select(
        "user_id", "purchase_id", "purchase_date", "store_id")
    if stores_first:
        known = headers.join(store_names(stores), "store_id").hint("merge")
        return in_months_of(items, start, end).join(known, ["user_id", "purchase_id"]).select(*DETAIL_COLUMNS)
    rows = in_months_of(items, start, end).join(headers, ["user_id", "purchase_id"])
    return rows.join(store_names(stores), "store_id").select(*DETAIL_COLUMNS)


def details_by_store(details: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Detail rows whose store name is selected, in every city.

    ``names=None`` keeps every row; an empty selection keeps none.
    """
    if names is None:
        return details
    if len(names) == 0:
        return details.where(F.lit(False))
    return details.where(F.col("store_name").isin(list(names)))


def item_listing(details: DataFrame) -> DataFrame:
    """The purchased items for display: the detail rows without the item number."""
    return details.drop("line_no", "discount", "item")


def daily_spend_series(purchases: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """One point per purchase: its date and net paid. Nothing is summed."""
    return headers_in_period(purchases, start, end).select("user_id", "purchase_date", "net_paid")


def active_stores(stores: DataFrame, purchases: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Stores with at least one purchase in the period, in name order, ties by id."""
    used = headers_in_period(purchases, start, end).select("store_id").distinct()  # a busy store is one row
    return (
        stores.select("store_id", "name", "city")
        .join(used, "store_id", "left_semi")
        .orderBy("name", "store_id")
    )


def selected_store_ids(stores: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Ids of every store whose name is selected, in any city."""
    ids = stores.select("store_id", "name")
    if names is not None:
        ids = ids.where(F.col("name").isin(list(names))) if names else ids.where(F.lit(False))
    return ids.select("store_id")


def purchases_by_store(purchases: DataFrame, stores: DataFrame, names: Sequence[str] | None,
                       start: DateLike, end: DateLike) -> DataFrame:
    """Headers of the period made at any store with a selected name.

    ``names=None`` keeps every header of a known store; an empty selection none.
    """
    headers = headers_in_period(purchases, start, end)
    return headers.join(selected_store_ids(stores, names), "store_id", "left_semi").select(*HEADER_COLUMNS)


def item_count(details: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Detail rows per group, exact repeats counted."""
    return details.groupBy(*by).agg(F.count(F.lit(1)).alias("items"))


def active_store_ids(purchases: DataFrame, start: DateLike, end: DateLike,
                     by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Distinct store ids among the period's headers; unknown ids kept, nulls left out."""
    return (
        headers_in_period(purchases, start, end).where(F.col("store_id").isNotNull())
        .select(*by, "store_id")
        .distinct()
    )


def unknown_store_purchases(purchases: DataFrame, stores: DataFrame) -> DataFrame:
    """Headers whose store is missing or not in the directory."""
    known = store_names(stores).select("store_id")
    return (
        purchases.join(known, "store_id", "left_anti")
        .select("purchase_id", "user_id", "store_id", "purchase_date", "net_paid")
    )


def purchases_without_items(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Headers with no line item; they count in spend but never in price reports."""
    keys = items.select("user_id", "purchase_id")
    return (
        purchases.join(keys, ["user_id", "purchase_id"], "left_anti")
        .select("purchase_id", "user_id", "store_id", "purchase_date", "gross_total", "net_paid")
    )


def header_item_reconciliation(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Each header's stored gross total against the sum of its stored line totals.

    A header without items has no difference and does not match.

    Items are summed per purchase before the join, so the shuffle carries one
    partial row per purchase and map task instead of every item.
    """
    sums = items.groupBy("user_id", "purchase_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("line_total").alias("items_total"),
    )
    joined = purchases.select("purchase_id", "user_id", "gross_total").join(sums, ["user_id", "purchase_id"], "left")
    difference = (F.col("gross_total") - F.col("items_total")).cast("decimal(29,4)")
    return joined.select(
        "purchase_id", "user_id", "gross_total",
        F.coalesce(F.col("items"), F.lit(0).cast("bigint")).alias("items"),
        F.col("items_total").cast("decimal(28,4)").alias("items_total"),
        difference.alias("difference"),
        F.coalesce(difference == 0, F.lit(False)).alias("matches"),
    )
