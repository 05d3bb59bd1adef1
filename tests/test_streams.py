"""Streaming jobs end equal to their batch versions, over several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tillroll.plans import load, reports
from tillroll.plans.store_load import Directory, load_submissions
from tillroll.sources import tables
from tillroll.streaming import monthly, receipts, stores
from tillroll.streaming.common import run_until_caught_up


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.001")


def _split(root, name, folder, chunks, order=None):
    """Write ``name`` as ``chunks`` files in ``folder``, in ``order``; made for the test."""
    table = pq.read_table(os.path.join(root, f"{name}.parquet"))
    if order:
        table = table.sort_by(order)
    size = -(-table.num_rows // chunks)
    os.makedirs(folder, exist_ok=True)
    for i in range(chunks):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"{name}-{i:03d}.parquet"))


def test_monthly_stream_with_late_rows_and_restart(spark, root):
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    _split(root, "purchases", src, 4, [("created_at", "ascending")])
    first = monthly.start_monthly_spend(spark, src, out, files_per_batch=1)
    run_until_caught_up(first)
    _split(root, "purchases", os.path.join(src, "late"), 1)
    os.rename(os.path.join(src, "late", "purchases-000.parquet"), os.path.join(src, "purchases-late.parquet"))
    run_until_caught_up(monthly.start_monthly_spend(spark, src, out, files_per_batch=1))
    got = monthly.current_monthly_spend(spark, out)
    batch = reports.monthly_spend_per_user(spark, root, "1900-01-01", "2100-12-31").select("user_id", "month", "spend")
    doubled = batch.selectExpr("user_id", "month", "cast(spend * 2 as decimal(28,4)) as spend")
    assert sorted(got.collect()) == sorted(doubled.collect())


def test_receipt_stream_equals_batch_load(spark, root, scratch):
    src = tempfile.mkdtemp(prefix="receipt-src-")
    # In page order, so that the pages of one receipt come in different files.
    _split(root, "receipt_pages", src, 3, [("page_no", "descending"), ("receipt_id", "ascending")])
    _split(root, "manifest", src, 2)
    late = os.path.join(src, "late")
    os.makedirs(late)
    os.rename(os.path.join(src, "receipt_pages-002.parquet"), os.path.join(late, "receipt_pages-002.parquet"))
    out = os.path.join(scratch, "stream")
    target = load.Target(os.path.join(scratch, "stream_tables"))

    def record():
        for name in receipts.ARRIVING:
            run_until_caught_up(receipts.start_recording(spark, name, src, out, files_per_batch=1))

    started = dt.datetime.now(dt.timezone.utc)
    record()
    receipts.load_arrived(spark, out, target, quiet_since=started)  # everything is new, so nothing may load yet
    assert receipts.current_receipt_status(spark, out).count() == 0
    os.rename(os.path.join(late, "receipt_pages-002.parquet"), os.path.join(src, "receipt_pages-002.parquet"))
    record()  # resumes from its saved progress
    receipts.load_arrived(spark, out, target)
    receipts.load_arrived(spark, out, target)  # a repeated load adds nothing
    got = receipts.current_receipt_status(spark, out).collect()
    batch_target = load.Target(os.path.join(scratch, "batch_tables"))
    expected = load.receipt_load(spark, tables.manifest(spark, root), tables.receipt_pages(spark, root),
                                 batch_target).run().collect()
    assert sorted(got) == sorted(expected)
    from tillroll.sources import sinks

    for path in ("purchases", "items"):
        reader = sinks.read_purchases_by_month if path == "purchases" else sinks.read_items
        a = reader(spark, getattr(target, path)).collect()
        b = reader(spark, getattr(batch_target, path)).collect()
        assert sorted(a) == sorted(b)


def test_store_stream_equals_batch_load(spark, root, scratch):
    src = tempfile.mkdtemp(prefix="store-src-")
    _split(root, "store_submissions", src, 3, [("arrival", "ascending")])
    out = os.path.join(scratch, "stream")
    directory = Directory(tables.stores(spark, root), os.path.join(out, "stores_added"))
    run_until_caught_up(stores.start_store_stream(spark, src, out, directory, files_per_batch=1))
    got = stores.current_outcomes(spark, out).collect()
    batch_dir = Directory(tables.stores(spark, root), os.path.join(scratch, "batch_added"))
    expected = load_submissions(spark, tables.store_submissions(spark, root), batch_dir).collect()
    assert sorted(got) == sorted(expected)
    assert sorted(spark.read.parquet(directory.added_path).collect()) == sorted(
        spark.read.parquet(batch_dir.added_path).collect())


def test_a_repeated_batch_restores_its_months(spark, scratch):
    from tillroll.streaming.monthly import MONTHS, _renew_months, current_months

    def rows(*spec):
        return spark.createDataFrame([(u, 1, decimal.Decimal(s), dt.date(2025, m, 1)) for u, m, s in spec], MONTHS)

    _renew_months(spark, rows(("a", 1, 5), ("b", 1, 6), (None, 2, 7)), 0, scratch)
    _renew_months(spark, rows(("a", 1, 8)), 1, scratch)
    expected = sorted(current_months(spark, scratch).collect(), key=str)
    assert sorted(int(r.spend) for r in expected) == [6, 7, 8]
    # A stop between removing and replacing the month, made up for the test.
    os.rename(f"{scratch}/monthly_spend/month=2025-01-01", f"{scratch}/lost")
    _renew_months(spark, rows(("a", 1, 8)), 1, scratch)
    assert sorted(current_months(spark, scratch).collect(), key=str) == expected
