"""The period report on a hand-sized set of stores, purchases and items."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from tests import fixtures as fx
from tillroll.operators import forecast, prices, selection, spending
from tillroll.plans.period_report import report_sections


@pytest.fixture(scope="module")
def tables(spark):
    return fx.frames(spark)


@pytest.fixture(scope="module")
def u1_details(tables):
    stores, purchases, items = tables
    details = selection.purchase_details(items, purchases, stores, fx.START, fx.END)
    return details.where("user_id = 'u1'")


def test_period_headers_and_detail_count(tables, u1_details):
    _, purchases, _ = tables
    rows = selection.purchases_in_period(purchases, fx.START, fx.END).where("user_id = 'u1'").collect()
    assert sorted(r.purchase_id for r in rows) == [1, 2, 3, 4]
    assert [r.purchase_date for r in rows] == sorted(r.purchase_date for r in rows)
    assert u1_details.count() == 6


def test_active_stores_keep_same_named_stores(tables):
    stores, purchases, _ = tables
    u1 = purchases.where("user_id = 'u1'")
    assert [r.name for r in selection.active_stores(stores, u1, fx.START, fx.END).collect()] == ["Alfa", "Alfa", "Beta"]


def test_price_stats_split_manual_from_scanned(u1_details):
    rows = {(r.code, r.description): r for r in prices.product_price_stats(u1_details).collect()}
    assert (rows[("10", "ARROZ")].mean_price, rows[("10", "ARROZ")].n) == (30.0, 3)
    assert (rows[("10", "ARROZ")].max_price, rows[("10", "ARROZ")].min_price) == (D("40"), D("20"))
    assert (rows[("20", "LEITE")].mean_price, rows[("20", "LEITE")].n) == (5.0, 2)
    assert (rows[("MANUAL", "ARROZ")].mean_price, rows[("MANUAL", "ARROZ")].n) == (50.0, 1)


def test_top_lists_compare_extremes_with_the_mean(u1_details):
    variation = prices.price_variation(prices.product_price_stats(u1_details))
    up = prices.top_price_increases(variation).collect()
    down = prices.top_price_drops(variation).collect()
    assert [(r.rank, r.code, r.description) for r in up] == [(1, "10", "ARROZ")]
    assert up[0].up_pct == pytest.approx(33.3333, abs=1e-4)
    assert [(r.code, r.description) for r in down] == [("10", "ARROZ")]
    assert down[0].down_pct == pytest.approx(-33.3333, abs=1e-4)


def test_item_summary_merges_codes(u1_details):
    rows = prices.item_price_summary(u1_details).collect()
    assert [(r.description, r.mean_price, r.max_price, r.min_price, r.n) for r in rows] == [
        ("ARROZ", 35.0, D("50"), D("20"), 4), ("LEITE", 5.0, D("5"), D("5"), 2)]


def test_monthly_spend_kpis_and_forecast(tables):
    _, purchases, _ = tables
    u1 = purchases.where("user_id = 'u1'")
    monthly = spending.monthly_spend(u1, fx.START, fx.END)
    assert [(r.month_label, r.spend) for r in monthly.collect()] == [
        ("January/2025", D("100")), ("February/2025", D("200")), ("May/2025", D("600"))]
    kpi = spending.period_kpis(monthly).first()
    assert (kpi.total, kpi.mean) == (D("900"), 300.0)
    line = spending.monthly_mean_line(monthly, ()).collect()
    assert [r.mean_line for r in line] == pytest.approx([0.3, 0.3, 0.3])
    trend = forecast.spend_trend(spending.month_index(monthly, ()), ()).first()
    assert trend.slope == pytest.approx(250) and trend.intercept == pytest.approx(-200)
    projected = forecast.spend_forecast(forecast.spend_trend(spending.month_index(monthly, ()), ()), ()).collect()
    assert [round(r.forecast, 6) for r in projected] == [800, 1050, 1300, 1550, 1800, 2050]
    assert projected[0].month.isoformat() == "2025-06-01"


def test_store_name_selection_covers_every_city(tables):
    stores, purchases, _ = tables
    u1 = purchases.where("user_id = 'u1'")
    monthly = spending.monthly_spend_by_store_name(u1, stores, ["Alfa"], fx.START, fx.END, ())
    assert [r.spend for r in monthly.orderBy("month").collect()] == [D("100"), D("200"), D("50")]
    trend = forecast.spend_trend(spending.month_index(monthly, ()), ())
    assert trend.first().slope == pytest.approx(-25)
    fc = [round(r.forecast, 2) for r in forecast.spend_forecast(trend, ()).collect()]
    assert fc == [66.67, 41.67, 16.67, -8.33, -33.33, -58.33]
    assert selection.purchases_by_store(u1, stores, [], fx.START, fx.END).count() == 0


def test_single_month_user_gets_a_flat_forecast(tables):
    _, purchases, _ = tables
    monthly = spending.monthly_spend(purchases, fx.START, fx.END, ("user_id",)).where("user_id = 'u2'")
    trend = forecast.spend_trend(spending.month_index(monthly), ("user_id",))
    fc = forecast.spend_forecast(trend).collect()
    assert [r.forecast for r in fc] == [80.0] * 6
    assert [r.month.isoformat()[:7] for r in fc] == ["2025-04", "2025-05", "2025-06", "2025-07", "2025-08", "2025-09"]
    assert spending.monthly_mean_line(monthly).first().mean_line is None


def test_per_user_results_equal_single_user_results(tables):
    stores, purchases, items = tables
    details = selection.purchase_details(items, purchases, stores, fx.START, fx.END)
    per_user = prices.product_price_stats(details, ("user_id",)).where("user_id = 'u1'").drop("user_id")
    alone = prices.product_price_stats(details.where("user_id = 'u1'"))
    assert sorted(per_user.collect()) == sorted(alone.collect())


def test_store_address_is_null_when_a_part_is_missing(tables):
    from tillroll.operators.stores import store_directory_listing

    stores, _, _ = tables
    rows = {r.store_id: r.address for r in store_directory_listing(stores).collect()}
    assert rows[1] == "Alfa, Campinas, SP, Rua A, 10, 13000-000"
    assert rows[3] is None


def test_report_sections_only_cover_users_with_details(tables):
    stores, purchases, items = tables
    details = selection.purchase_details(items, purchases, stores, fx.START, fx.END)
    sections = report_sections(details, purchases, fx.START, fx.END, lambda name, rows: rows)
    assert {r.user_id for r in sections["indicators"].collect()} == {"u1", "u2"}
    assert sections["timeline"].where("user_id = 'u1'").count() == 3 + 6
