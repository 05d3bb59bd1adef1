"""Physical plans: filters reach the scans, top-k is limited before shuffles, no Python in reports."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from tests.conftest import data_dir
from tillroll.plans import intake, reports


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.001")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_period_filter_reaches_the_header_scan(spark, root):
    plan = _plan(reports.purchase_details(spark, root))
    assert "GreaterThanOrEqual(purchase_date,2025-01-01)" in plan
    assert "LessThanOrEqual(purchase_date,2025-12-31)" in plan


def test_price_stats_prune_unused_columns(spark, root):
    scans = [line for line in _plan(reports.product_price_stats(spark, root)).splitlines()
             if line.startswith("ReadSchema")]
    assert scans and not any("quantity" in s or "line_total" in s for s in scans)


def test_per_user_top_k_limits_before_the_shuffle(spark, root):
    assert "WindowGroupLimit" in _plan(reports.top_price_increases_per_user(spark, root))


@pytest.mark.parametrize("job", [reports.top_price_increases, reports.spend_forecast_per_user,
                                 reports.user_spend_summary, intake.receipt_status, intake.receipt_items,
                                 intake.new_stores])
def test_no_python_evaluation(spark, root, job):
    plan = _plan(job(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_month_partitions_are_pruned(spark, root, tmp_path):
    from tillroll.operators.selection import purchases_in_period
    from tillroll.sources import sinks, tables

    path = str(tmp_path / "purchases")
    sinks.write_purchases_by_month(tables.purchases(spark, root), path)
    plan = _plan(purchases_in_period(sinks.read_purchases_by_month(spark, path), "2025-03-05", "2025-04-20"))
    line = next(ln for ln in plan.splitlines() if ln.startswith("PartitionFilters"))
    assert "2025-03-01" in line and "2025-04-01" in line


def _read_only_jobs():
    import inspect

    from tillroll.plans import insights, period_report

    found = []
    for module in (reports, intake, insights):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"]:
                found.append(fn)
    return [*found, period_report.reported_users]


@pytest.mark.parametrize("job", _read_only_jobs(), ids=lambda f: f.__name__)
def test_no_cross_join_or_row_python(spark, root, job):
    plan = _plan(job(spark, root))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan
