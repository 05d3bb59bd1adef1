"""Report jobs over the tables stored under one folder.

Each job reads the tables it needs from ``root`` (``<root>/<table>.parquet``)
with declared schemas and returns a lazy DataFrame. Report periods default to
the calendar year 2025; every job takes its own ``start`` and ``end``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import forecast, prices, selection, spending
from tillroll.operators.common import DateLike, as_date
from tillroll.sources import tables

YEAR_START = dt.date(2025, 1, 1)
YEAR_END = dt.date(2025, 12, 31)
#: A period that holds every purchase.
FIRST_DAY, LAST_DAY = dt.date(1000, 1, 1), dt.date(9999, 12, 31)
AS_OF = dt.date(2026, 6, 30)
SELECTED_STORES = ("Super Sol", "Mercado Bom Preço")
ONE_STORE = ("Super Sol",)
USER = ("user_id",)


def details(spark: SparkSession, root: str, start: DateLike = YEAR_START, end: DateLike = YEAR_END) -> DataFrame:
    return selection.purchase_details(
        tables.purchase_items(spark, root), tables.purchases(spark, root), tables.stores(spark, root), start, end)


# Scans and selections

def store_scan(spark: SparkSession, root: str) -> DataFrame:
    return selection.store_scan(tables.stores(spark, root))


def purchases_in_period(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                        end: DateLike = YEAR_END) -> DataFrame:
    return selection.purchases_in_period(tables.purchases(spark, root), start, end)


def items_of_purchase(spark: SparkSession, root: str, purchase_id: int = 1) -> DataFrame:
    return selection.items_of_purchase(tables.purchase_items(spark, root), purchase_id)


def tenant_scan(spark: SparkSession, root: str, user_id: str | None = None,
                filters: Mapping[str, Any] | None = None) -> DataFrame:
    """One user's purchases with ``store_id = 1``.

    The user defaults to the one with most headers (ties by lowest id): a
    single value found by an aggregate, the only thing brought to the driver.
    """
    purchases = tables.purchases(spark, root)
    if user_id is None:
        busiest = (
            purchases.where(F.col("user_id").isNotNull()).groupBy("user_id").count()
            .orderBy(F.col("count").desc(), F.col("user_id")).select("user_id").first()
        )
        user_id = busiest[0] if busiest else None
    return selection.tenant_scan(purchases, user_id, {"store_id": 1} if filters is None else filters)


def recent_purchases(spark: SparkSession, root: str, as_of: DateLike = AS_OF, start: DateLike | None = None,
                     end: DateLike | None = None) -> DataFrame:
    return selection.recent_purchases(tables.purchases(spark, root), as_of, start, end)


def purchase_details(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                     end: DateLike = YEAR_END) -> DataFrame:
    return details(spark, root, start, end)


def details_by_store(spark: SparkSession, root: str, names: Sequence[str] | None = SELECTED_STORES,
                     start: DateLike = YEAR_START, end: DateLike = YEAR_END) -> DataFrame:
    return selection.details_by_store(details(spark, root, start, end), names)


def item_listing(spark: SparkSession, root: str, start: DateLike = YEAR_START, end: DateLike = YEAR_END) -> DataFrame:
    return selection.item_listing(details(spark, root, start, end))


def daily_spend_series(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                       end: DateLike = YEAR_END) -> DataFrame:
    return selection.daily_spend_series(tables.purchases(spark, root), start, end)


def active_stores(spark: SparkSession, root: str, start: DateLike = YEAR_START, end: DateLike = YEAR_END) -> DataFrame:
    return selection.active_stores(tables.stores(spark, root), tables.purchases(spark, root), start, end)


def purchases_by_store(spark: SparkSession, root: str, names: Sequence[str] | None = SELECTED_STORES,
                       start: DateLike = YEAR_START, end: DateLike = YEAR_END) -> DataFrame:
    return selection.purchases_by_store(tables.purchases(spark, root), tables.stores(spark, root), names, start, end)


def item_count(spark: SparkSession, root: str, start: DateLike = YEAR_START, end: DateLike = YEAR_END) -> DataFrame:
    return selection.item_count(details(spark, root, start, end), USER)


def active_store_ids(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                     end: DateLike = YEAR_END) -> DataFrame:
    return selection.active_store_ids(tables.purchases(spark, root), start, end, USER)


def unknown_store_purchases(spark: SparkSession, root: str) -> DataFrame:
    return selection.unknown_store_purchases(tables.purchases(spark, root), tables.stores(spark, root))


def purchases_without_items(spark: SparkSession, root: str) -> DataFrame:
    return selection.purchases_without_items(tables.purchases(spark, root), tables.purchase_items(spark, root))


def header_item_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return selection.header_item_reconciliation(tables.purchases(spark, root), tables.purchase_items(spark, root))


# Prices

def product_price_stats(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                        end: DateLike = YEAR_END, by: Sequence[str] = ()) -> DataFrame:
    return prices.product_price_stats(details(spark, root, start, end), by)


def product_price_stats_per_user(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                                 end: DateLike = YEAR_END) -> DataFrame:
    return product_price_stats(spark, root, start, end, USER)


def price_variation(spark: SparkSession, root: str, start: DateLike = YEAR_START, end: DateLike = YEAR_END,
                    by: Sequence[str] = ()) -> DataFrame:
    return prices.price_variation(product_price_stats(spark, root, start, end, by))


def item_price_summary(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                       end: DateLike = YEAR_END) -> DataFrame:
    return prices.item_price_summary(details(spark, root, start, end))


def top_price_increases(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                        end: DateLike = YEAR_END) -> DataFrame:
    return prices.top_price_increases(price_variation(spark, root, start, end))


def top_price_drops(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                    end: DateLike = YEAR_END) -> DataFrame:
    return prices.top_price_drops(price_variation(spark, root, start, end))


def top_price_increases_per_user(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                                 end: DateLike = YEAR_END) -> DataFrame:
    return prices.top_price_increases(price_variation(spark, root, start, end, USER), USER)


def top_price_drops_per_user(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                             end: DateLike = YEAR_END) -> DataFrame:
    return prices.top_price_drops(price_variation(spark, root, start, end, USER), USER)


def price_change_labels(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                        end: DateLike = YEAR_END) -> DataFrame:
    variation = price_variation(spark, root, start, end)
    return prices.price_change_labels(prices.top_price_increases(variation), prices.top_price_drops(variation))


def store_price_comparison(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                           end: DateLike = YEAR_END) -> DataFrame:
    return prices.store_price_comparison(details(spark, root, start, end))


def price_change_between_purchases(spark: SparkSession, root: str, start: DateLike = FIRST_DAY,
                                   end: DateLike = LAST_DAY) -> DataFrame:
    return prices.price_change_between_purchases(details(spark, root, start, end))


# Spending

def monthly_spend(spark: SparkSession, root: str, start: DateLike = YEAR_START, end: DateLike = YEAR_END) -> DataFrame:
    return spending.monthly_spend(tables.purchases(spark, root), start, end)


def monthly_spend_per_user(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                           end: DateLike = YEAR_END) -> DataFrame:
    return spending.monthly_spend(tables.purchases(spark, root), start, end, USER)


def monthly_spend_by_store_name(spark: SparkSession, root: str, names: Sequence[str] | None = ONE_STORE,
                                start: DateLike = YEAR_START, end: DateLike = YEAR_END) -> DataFrame:
    return spending.monthly_spend_by_store_name(
        tables.purchases(spark, root), tables.stores(spark, root), names, start, end, USER)


def period_kpis(spark: SparkSession, root: str, start: DateLike = YEAR_START, end: DateLike = YEAR_END) -> DataFrame:
    return spending.period_kpis(monthly_spend(spark, root, start, end))


def period_kpis_per_user(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                         end: DateLike = YEAR_END) -> DataFrame:
    return spending.period_kpis(monthly_spend_per_user(spark, root, start, end), USER)


def month_index(spark: SparkSession, root: str, start: DateLike = YEAR_START, end: DateLike = YEAR_END) -> DataFrame:
    return spending.month_index(monthly_spend_per_user(spark, root, start, end), USER)


def monthly_mean_line(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                      end: DateLike = YEAR_END) -> DataFrame:
    return spending.monthly_mean_line(monthly_spend_per_user(spark, root, start, end), USER)


def monthly_spend_labels(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                         end: DateLike = YEAR_END) -> DataFrame:
    return spending.monthly_spend_labels(monthly_spend_per_user(spark, root, start, end), USER)


def spend_kpi_labels(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                     end: DateLike = YEAR_END) -> DataFrame:
    return spending.spend_kpi_labels(period_kpis_per_user(spark, root, start, end), USER)


# Trend and forecast

def spend_trend(spark: SparkSession, root: str, start: DateLike = YEAR_START, end: DateLike = YEAR_END) -> DataFrame:
    indexed = spending.month_index(monthly_spend(spark, root, start, end), ())
    return forecast.spend_trend(indexed, ())


def spend_trend_per_user(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                         end: DateLike = YEAR_END) -> DataFrame:
    return forecast.spend_trend(month_index(spark, root, start, end), USER)


def spend_forecast(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                   end: DateLike = YEAR_END) -> DataFrame:
    return forecast.spend_forecast(spend_trend(spark, root, start, end), ())


def spend_forecast_per_user(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                            end: DateLike = YEAR_END) -> DataFrame:
    return forecast.spend_forecast(spend_trend_per_user(spark, root, start, end), USER)


def spend_timeline(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                   end: DateLike = YEAR_END) -> DataFrame:
    monthly = monthly_spend_per_user(spark, root, start, end)
    projected = forecast.spend_forecast(forecast.spend_trend(spending.month_index(monthly, USER), USER), USER)
    return forecast.spend_timeline(monthly, projected, USER)


def user_spend_summary(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                       end: DateLike = YEAR_END) -> DataFrame:
    monthly = monthly_spend_per_user(spark, root, start, end)
    trend = forecast.spend_trend(spending.month_index(monthly, USER), USER)
    return forecast.user_spend_summary(spending.period_kpis(monthly, USER), trend,
                                       forecast.spend_forecast(trend, USER), USER)


def forecast_backtest(spark: SparkSession, root: str, start: DateLike = YEAR_START, end: DateLike = YEAR_END,
                      actual_end: DateLike = AS_OF) -> DataFrame:
    """Forecasts from one period against the spend from its end to ``actual_end``."""
    actual = monthly_spend_per_user(spark, root, as_date(end) + dt.timedelta(days=1), actual_end)
    return forecast.forecast_errors(
        spend_forecast_per_user(spark, root, start, end), actual, period_kpis_per_user(spark, root, start, end))


def grocery_price_index(spark: SparkSession, root: str) -> DataFrame:
    return prices.grocery_price_index(details(spark, root, FIRST_DAY, LAST_DAY))


def basket_store_comparison(spark: SparkSession, root: str, start: DateLike = YEAR_START,
                            end: DateLike = YEAR_END) -> DataFrame:
    return prices.basket_store_comparison(selection.purchase_details(
        tables.purchase_items(spark, root), tables.purchases(spark, root), tables.stores(spark, root), start, end,
        stores_first=True))


def spend_change_drivers(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """What changed every user's spending from the year before to ``year``."""
    before, now = (details(spark, root, dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in (year - 1, year))
    return prices.spend_change_drivers(before, now)
