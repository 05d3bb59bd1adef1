"""Scoping, appends, layouts, report windows and laws that tie the reports together."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from tests.conftest import data_dir
from tillroll import schemas
from tillroll.operators import forecast, prices, selection, spending
from tillroll.plans import reports
from tillroll.plans.store_load import Directory, store_append
from tillroll.sources import sinks, tables


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.01")


def test_tenant_scan_without_user_is_empty(spark):
    _, purchases, _ = fx.frames(spark)
    assert selection.tenant_scan(purchases, None).count() == 0
    assert selection.tenant_scan(purchases, "").count() == 0
    assert selection.tenant_scan(purchases, "u1", {"store_id": 1}).count() == 2
    assert selection.tenant_scan(purchases, "u1", {"store_id": None}).count() == 0


def test_tenant_append_refuses_without_user(spark, scratch):
    _, purchases, _ = fx.frames(spark)
    with pytest.raises(PermissionError):
        sinks.tenant_append(purchases, None, scratch)
    assert not os.path.exists(scratch.replace("file:", ""))
    sinks.tenant_append(purchases, "u9", scratch)
    assert {r.user_id for r in spark.read.parquet(scratch).collect()} == {"u9"}


def test_report_window(spark):
    assert selection.report_window("2025-03-31") == (dt.date(2025, 3, 1), dt.date(2025, 3, 31))
    with pytest.raises(ValueError):
        selection.report_window("2025-03-31", end="2025-04-01")
    with pytest.raises(ValueError):
        selection.report_window("2025-03-31", start="2025-03-10", end="2025-03-01")


def test_store_append_short_records(spark, scratch):
    directory = Directory(spark.createDataFrame(fx.STORES, schemas.STORES), os.path.join(scratch, "added"))
    rows = spark.createDataFrame([("Nova", "Recife"), ("Nova", "Recife")], "name string, city string")
    out = store_append(spark, rows, directory).collect()
    assert len({r.store_id for r in out}) == 1 and out[0].state is None
    store_append(spark, rows, directory)
    assert spark.read.parquet(directory.added_path).count() == 1


def test_monthly_totals_sum_to_period_total(spark, root):
    monthly = reports.monthly_spend_per_user(spark, root)
    kpis = reports.period_kpis_per_user(spark, root)
    direct = tables.purchases(spark, root).where(F.col("purchase_date").between("2025-01-01", "2025-12-31")) \
        .groupBy("user_id").agg(F.coalesce(F.sum("net_paid"), F.lit(0)).alias("t"))
    joined = kpis.join(direct, "user_id", "full")
    assert joined.where(F.col("total") != F.col("t")).count() == 0
    assert joined.where(F.col("total").isNull() | F.col("t").isNull()).count() == 0
    assert monthly.agg(F.sum("spend")).first()[0] == kpis.agg(F.sum("total")).first()[0]


def test_trend_agrees_with_least_squares(spark, root):
    indexed = {}
    for r in reports.month_index(spark, root).collect():
        indexed.setdefault(r.user_id, []).append((r.idx, float(r.spend)))
    trend = {r.user_id: r for r in reports.spend_trend_per_user(spark, root).collect()}
    checked = 0
    for user, points in indexed.items():
        if len(points) < 2:
            assert trend[user].slope == 0 and trend[user].intercept == pytest.approx(points[0][1])
            continue
        x, y = np.array(points).T
        slope, intercept = np.polyfit(x, y, 1)
        assert trend[user].slope == pytest.approx(slope, rel=1e-6, abs=1e-6)
        assert trend[user].intercept == pytest.approx(intercept, rel=1e-6, abs=1e-5)
        checked += 1
    assert checked > 10


def test_repartitioning_changes_nothing(spark, root):
    details = reports.purchase_details(spark, root)
    a = prices.top_price_increases(prices.price_variation(prices.product_price_stats(details, ("user_id",))),
                                   ("user_id",))
    b = prices.top_price_increases(
        prices.price_variation(prices.product_price_stats(details.repartition(7, "code"), ("user_id",))), ("user_id",))
    assert sorted(a.collect()) == sorted(b.collect())


def test_timeline_has_months_plus_six_rows(spark, root):
    timeline = reports.spend_timeline(spark, root)
    per_user = timeline.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("month").alias("m"))
    kpis = reports.period_kpis_per_user(spark, root).select("user_id", "months")
    bad = per_user.join(kpis, "user_id").where((F.col("n") != F.col("months") + 6) | (F.col("m") != F.col("n")))
    assert bad.count() == 0


def test_single_user_top_lists_equal_per_user_lists(spark, root):
    details = reports.purchase_details(spark, root)
    user = details.groupBy("user_id").count().orderBy(F.col("count").desc()).first().user_id
    per_user = reports.top_price_drops_per_user(spark, root).where(F.col("user_id") == user).drop("user_id")
    alone = prices.top_price_drops(prices.price_variation(prices.product_price_stats(
        details.where(F.col("user_id") == user))))
    assert sorted(per_user.collect()) == sorted(alone.collect())
    forecast_rows = forecast.spend_forecast(forecast.spend_trend(spending.month_index(
        spending.monthly_spend(tables.purchases(spark, root).where(F.col("user_id") == user),
                               "2025-01-01", "2025-12-31"), ()), ()), ())
    per_user_fc = reports.spend_forecast_per_user(spark, root).where(F.col("user_id") == user).drop("user_id")
    assert [round(r.forecast, 6) for r in sorted(forecast_rows.collect())] == [
        round(r.forecast, 6) for r in sorted(per_user_fc.collect())]


def test_period_report_agrees_with_the_single_queries(spark, scratch):
    from tillroll.plans import period_report

    root = os.path.join(data_dir(), "sf0.001")
    summary = {r.user_id: r for r in period_report.period_report(spark, root, scratch).collect()}
    users = {r.user_id for r in period_report.reported_users(spark, root).collect()}
    assert set(summary) == users
    top = {r.user_id: r for r in reports.top_price_increases_per_user(spark, root).where("rank = 1").collect()}
    kpis = {r.user_id: r for r in reports.period_kpis_per_user(spark, root).collect()}
    forecast_rows = {r.user_id: r for r in reports.spend_forecast_per_user(spark, root).where("h = 1").collect()}
    for user, row in summary.items():
        if user in top:
            assert (row.top_increase_code, row.top_increase) == (top[user].code, top[user].description)
            assert row.up_pct == pytest.approx(top[user].up_pct)
        else:
            assert row.top_increase is None
        assert row.total == kpis[user].total and row.months == kpis[user].months
        assert row.next_month == forecast_rows[user].month
        assert row.next_forecast_k == pytest.approx(forecast_rows[user].forecast_k)
    for section in ("price_table", "top_increases", "top_drops", "item_summary", "monthly_spend", "indicators",
                    "trend", "timeline"):
        assert spark.read.parquet(os.path.join(scratch, section)).count() > 0
