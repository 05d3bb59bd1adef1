"""The full period report for every user at once.

Sections: product price table, top increases, top drops, item summary,
monthly spend, indicators, trend and forecast. Detail rows, product prices and
monthly spend feed several sections each, so they are written once and those
sections read that copy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import forecast, prices, selection, spending
from tillroll.operators.common import DateLike
from tillroll.plans.reports import USER, YEAR_END, YEAR_START
from tillroll.session import new_run_dir
from tillroll.sources import tables


def reported_users(spark: SparkSession, root: str, start: DateLike = YEAR_START, end: DateLike = YEAR_END) -> DataFrame:
    """Users who get a report: at least one detail row after the default store filter.

    The default filter selects every store name among the period's active
    stores; names are matched with a join, never collected. ``headers`` counts
    the user's headers in the period, ``items`` their detail rows.
    """
    purchases, stores = tables.purchases(spark, root), tables.stores(spark, root)
    details = selection.purchase_details(tables.purchase_items(spark, root), purchases, stores, start, end)
    names = selection.active_stores(stores, purchases, start, end).select(F.col("name").alias("store_name")).distinct()
    kept = details.join(names, "store_name", "left_semi")
    items = kept.groupBy("user_id").agg(F.count(F.lit(1)).alias("items"))
    headers = selection.purchases_in_period(purchases, start, end, ordered=False).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("headers"))
    return items.join(headers, "user_id").select("user_id", "headers", "items")


def report_sections(details: DataFrame, purchases: DataFrame, start: DateLike, end: DateLike,
                    save: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """Every section of the report for all users, from the period's detail rows and headers."""
    reported = details.select("user_id").distinct()
    variation = save("price_table", prices.price_variation(prices.product_price_stats(details, USER)))
    headers = purchases.join(reported, "user_id", "left_semi")
    monthly = save("_monthly", spending.monthly_spend(headers, start, end, USER))
    trend = save("trend", forecast.spend_trend(spending.month_index(monthly, USER), USER))
    projected = forecast.spend_forecast(trend, USER)
    sections = {
        "top_increases": prices.top_price_increases(variation, USER),
        "top_drops": prices.top_price_drops(variation, USER),
        "item_summary": prices.item_price_summary(details, USER),
        "monthly_spend": spending.monthly_mean_line(monthly, USER).join(
            monthly.select("user_id", "month", "month_label", "spend"), ["user_id", "month"]),
        "indicators": spending.period_kpis(monthly, USER),
        "timeline": forecast.spend_timeline(monthly, projected, USER),
    }
    return {"price_table": variation, "trend": trend} | {name: save(name, rows) for name, rows in sections.items()}


def period_report(spark: SparkSession, root: str, output: str | None = None, start: DateLike = YEAR_START,
                  end: DateLike = YEAR_END, names: Sequence[str] | None = None) -> DataFrame:
    """Write every section under ``output`` and return one summary row per reported user.

    ``names`` narrows every section to the stores of those names, in any city;
    an empty selection reports nobody.

    The summary names each user's sharpest price rise and drop and carries the
    spending indicators, trend and next month's projection.
    """
    output = output or new_run_dir(spark, "period-report")
    purchases, stores = tables.purchases(spark, root), tables.stores(spark, root)
    if names is not None:
        purchases = selection.purchases_by_store(purchases, stores, names, start, end)

    def save(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{output}/{name}")
        return spark.read.parquet(f"{output}/{name}")

    details = save("_details", selection.purchase_details(tables.purchase_items(spark, root), purchases, stores,
                                                          start, end))
    read = report_sections(details, purchases, start, end, save)
    top_up = read["top_increases"].where(F.col("rank") == 1).select(
        "user_id", F.col("code").alias("top_increase_code"), F.col("description").alias("top_increase"), "up_pct")
    top_down = read["top_drops"].where(F.col("rank") == 1).select(
        "user_id", F.col("code").alias("top_drop_code"), F.col("description").alias("top_drop"), "down_pct")
    products = read["price_table"].groupBy("user_id").agg(F.count(F.lit(1)).alias("products"))
    items = details.groupBy("user_id").agg(F.count(F.lit(1)).alias("items"))
    next_month = read["timeline"].where(F.col("kind") == "forecast").groupBy("user_id").agg(
        F.min_by(F.struct("month", "value_k"), "month").alias("_next"))
    return (
        items.join(products, "user_id", "left")
        .join(top_up, "user_id", "left")
        .join(top_down, "user_id", "left")
        .join(read["indicators"].select("user_id", "months", "total", "mean"), "user_id", "left")
        .join(read["trend"].select("user_id", "slope", "intercept"), "user_id", "left")
        .join(next_month, "user_id", "left")
        .select("user_id", "items", "products", "top_increase_code", "top_increase", "up_pct",
                "top_drop_code", "top_drop", "down_pct", "months", "total", "mean", "slope", "intercept",
                F.col("_next")["month"].alias("next_month"), F.col("_next")["value_k"].alias("next_forecast_k"))
    )


def store_name_report(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                      end: DateLike = YEAR_END) -> DataFrame:
    """Every user's report summary for each store name alone, for all names in one job.

    Same-named stores count together. A name where a user has purchases but no
    detail row is left out.
    """
    by = ["user_id", "store_name"]
    purchases, stores = tables.purchases(spark, root), tables.stores(spark, root)
    details = selection.purchase_details(tables.purchase_items(spark, root), purchases, stores, start, end)
    variation = prices.price_variation(prices.product_price_stats(details, by))
    swings = variation.groupBy(*by).agg(
        F.count(F.lit(1)).alias("products"),
        F.max(F.when(prices.price_moved(), F.col("up_pct"))).alias("top_increase_pct"),
        F.min(F.when(prices.price_moved(), F.col("down_pct"))).alias("top_drop_pct"))
    named = purchases.join(selection.store_names(stores).drop("city"), "store_id")
    monthly = spending.monthly_spend(named, start, end, by)
    trend = forecast.spend_trend(spending.month_index(monthly, by), by)
    summary = forecast.user_spend_summary(
        spending.period_kpis(monthly, by), trend, forecast.spend_forecast(trend, by), by)
    return selection.item_count(details, by).join(swings, by, "left").join(summary, by).select(
        *by, "items", F.coalesce("products", F.lit(0).cast("bigint")).alias("products"), "months", "total", "mean",
        "slope", "intercept", "next_month", "next_forecast", "top_increase_pct", "top_drop_pct")
