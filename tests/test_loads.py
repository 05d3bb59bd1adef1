"""Loads: statuses, idempotent reruns, resuming after a stop, and the store directory."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.plans import load
from tillroll.plans.store_load import Directory, load_submissions
from tillroll.sources import sinks, tables


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.001")


def _counts(spark, target):
    return (sinks.read_purchases_by_month(spark, target.purchases).count(), sinks.read_items(spark, target.items).count())


def test_receipt_load_then_rerun_adds_nothing(spark, root, scratch):
    target = load.Target(scratch)
    manifest, pages = tables.manifest(spark, root), tables.receipt_pages(spark, root)
    first = load.receipt_load(spark, manifest, pages, target).run().collect()
    loaded = [r for r in first if r.status == "loaded"]
    assert loaded and len({r.purchase_id for r in loaded}) == len(loaded)
    counts = _counts(spark, target)
    assert counts == (len(loaded), sum(r.items for r in loaded))
    again = load.receipt_load(spark, manifest, pages, target).run().collect()
    assert sorted(first) == sorted(again)
    assert _counts(spark, target) == counts
    statuses = {r.status for r in first}
    assert statuses <= {"loaded", "no_user", "missing", "unreadable", "bad_number", "no_items", "bad_discount"}
    assert all(r.gross_total is None for r in first if r.status != "loaded")


def test_items_of_unfinished_load_are_not_reported(spark, root, scratch):
    from tillroll.operators.selection import purchase_details

    target = load.Target(scratch)
    stopped = load.receipt_load(spark, tables.manifest(spark, root), tables.receipt_pages(spark, root), target)
    stopped.plan()
    stopped.write_items()
    assert sinks.read_items(spark, target.items).count() > 0
    details = purchase_details(sinks.read_items(spark, target.items),
                               sinks.read_purchases_by_month(spark, target.purchases).drop("purchase_month"),
                               tables.stores(spark, root), "2000-01-01", "2100-01-01")
    assert details.count() == 0


def test_resume_after_a_stop_equals_one_run(spark, root, scratch):
    manifest = tables.manifest(spark, root)
    pages, entries = tables.receipt_pages(spark, root), tables.manual_entries(spark, root)
    clean = load.Target(os.path.join(scratch, "clean"))
    load.receipt_load(spark, manifest, pages, clean).run()
    load.manual_load(spark, manifest, entries, clean).run()

    resumed = load.Target(os.path.join(scratch, "resumed"))
    stopped = load.receipt_load(spark, manifest, pages, resumed)
    stopped.plan()
    stopped.write_items()
    half = load.manual_load(spark, manifest, entries, resumed)
    half.plan()
    half.write_items()
    receipts = load.receipt_load(spark, manifest, pages, resumed)
    receipts.run()
    manual = load.manual_load(spark, manifest, entries, resumed)
    manual.run()

    def snapshot(target):
        heads = sinks.read_purchases_by_month(spark, target.purchases).collect()
        items = sinks.read_items(spark, target.items).collect()
        return sorted(heads), sorted(items)

    assert snapshot(clean) == snapshot(resumed)
    state = load.load_state(spark, receipts.plan(), resumed).unionByName(load.load_state(spark, manual.plan(), resumed))
    rows = state.collect()
    assert rows and all(r.headers == 1 and r.items == r.expected_items for r in rows)
    orphans = sinks.read_items(spark, resumed.items).join(
        sinks.read_purchases_by_month(spark, resumed.purchases), "purchase_id", "left_anti")
    assert orphans.count() == 0


def test_manual_load_renumbers_lines_uniquely(spark, root, scratch):
    target = load.Target(scratch)
    result = load.manual_load(spark, tables.manifest(spark, root), tables.manual_entries(spark, root), target).run()
    rows = {r.source_key: r for r in result.collect()}
    assert all((r.purchase_id is None) == (r.status != "loaded") for r in rows.values())
    items = sinks.read_items(spark, target.items)
    assert items.count() == items.select("purchase_id", "line_no").distinct().count()
    assert items.where(F.col("code") != "MANUAL").count() == 0
    loaded = [r for r in rows.values() if r.status == "loaded"]
    assert items.count() == sum(r.accepted for r in loaded)


def test_store_load_rerun_reports_duplicates(spark, root, scratch):
    directory = Directory(tables.stores(spark, root), os.path.join(scratch, "stores_added"))
    subs = tables.store_submissions(spark, root)
    first = {r.arrival: r for r in load_submissions(spark, subs, directory).collect()}
    inserted = {a for a, r in first.items() if r.outcome == "inserted"}
    assert inserted and all(first[a].store_id is not None for a in inserted)
    assert spark.read.parquet(directory.added_path).count() == len(inserted)
    second = {r.arrival: r for r in load_submissions(spark, subs, directory).collect()}
    assert all(second[a].outcome == "duplicate" for a in inserted)
    assert spark.read.parquet(directory.added_path).count() == len(inserted)
    names = directory.current(spark).groupBy("name", "city").count().where("count > 1")
    base_dupes = tables.stores(spark, root).groupBy("name", "city").count().where("count > 1")
    assert names.count() == base_dupes.count()


def test_repeating_a_step_adds_nothing(spark, root, scratch):
    target = load.Target(scratch)
    job = load.receipt_load(spark, tables.manifest(spark, root), tables.receipt_pages(spark, root), target)
    job.run()
    counts = _counts(spark, target)
    job.write_items()
    job.write_headers()
    assert _counts(spark, target) == counts


def test_key_sent_again_with_another_date_adds_nothing(spark, root, scratch):
    target = load.Target(scratch)
    manifest, pages = tables.manifest(spark, root), tables.receipt_pages(spark, root)
    load.receipt_load(spark, manifest, pages, target).run()
    counts = _counts(spark, target)
    moved = manifest.withColumn("purchase_date", F.date_add("purchase_date", -70))
    again = load.receipt_load(spark, moved, pages, target)
    assert again.pending().count() == 0
    again.run()
    assert _counts(spark, target) == counts


def test_load_with_lost_items_fails(spark, root, scratch):
    job = load.receipt_load(spark, tables.manifest(spark, root), tables.receipt_pages(spark, root),
                            load.Target(scratch))
    rows = job._item_rows
    job._item_rows = lambda pending: rows(pending).where("line_no != 1")
    with pytest.raises(RuntimeError, match="items saved differ"):
        job.run()


def test_store_id_clash_is_refused_but_a_replay_is_not(spark):
    from tillroll import schemas
    from tillroll.plans.store_load import check_new_ids

    directory = spark.createDataFrame([(5, "Loja", "Recife", None, None, None, None, None, None)], schemas.STORES)
    same = spark.createDataFrame([(1, "inserted", 5, "Loja", "Recife")], "arrival long, outcome string, store_id long, "
                                 "name string, city string")
    check_new_ids(same, directory)
    other = spark.createDataFrame([(1, "inserted", 5, "Outra", "Recife")], "arrival long, outcome string, "
                                  "store_id long, name string, city string")
    with pytest.raises(RuntimeError):
        check_new_ids(other, directory)


def test_tables_without_month_folders_are_refused(spark, root, scratch):
    tables.purchases(spark, root).write.parquet(tables.table_path(scratch, "purchases"))
    before = tables.purchases(spark, scratch).count()
    with pytest.raises(ValueError, match="not partitioned"):
        load.receipt_load(spark, tables.manifest(spark, root), tables.receipt_pages(spark, root), load.Target(scratch)).run()
    assert tables.purchases(spark, scratch).count() == before


def test_a_purchase_id_of_an_earlier_key_is_refused(spark, root, scratch):
    target = load.Target(scratch)
    manifest, entries = tables.manifest(spark, root), tables.manual_entries(spark, root)
    load.manual_load(spark, manifest, entries, target).run()
    counts = _counts(spark, target)
    register = spark.read.parquet(target.keys)
    register.withColumn("source_key", F.concat("source_key", F.lit("-other"))).write.parquet(f"{scratch}/other/loaded_keys")
    with pytest.raises(RuntimeError, match="one purchase id"):
        load.manual_load(spark, manifest, entries, load.Target(f"{scratch}/other")).run()
    assert _counts(spark, target) == counts


def test_purchases_loaded_before_there_was_a_register_are_known(spark, root, scratch):
    first = load.Target(f"{scratch}/first")
    manifest, entries = tables.manifest(spark, root), tables.manual_entries(spark, root)
    load.manual_load(spark, manifest, entries, first).run()
    bare = load.Target(f"{scratch}/bare")
    for old, new in ((first.purchases, bare.purchases), (first.items, bare.items)):
        spark.read.parquet(old).write.partitionBy("purchase_month").parquet(new)
    counts = _counts(spark, bare)
    load.manual_load(spark, manifest, entries, bare).run()
    assert _counts(spark, bare) == counts == _counts(spark, first)


def test_resumed_load_reads_only_keys_that_lack_items(spark, scratch):
    from tests import fixtures as fx
    from tillroll import schemas

    manifest = spark.createDataFrame(
        [(key, "receipt", "u1", 1, fx.d("2025-03-04"), None, fx.PURCHASES[0][-1]) for key in ("whole", "half")],
        schemas.MANIFEST)
    pages = fx.pages(spark, [(key, 1, fx.GOLDEN_RECEIPT, None) for key in ("whole", "half")])
    target = load.Target(scratch)
    stopped = load.receipt_load(spark, manifest, pages, target)
    stopped_rows = stopped._item_rows
    half = stopped.plan().where("source_key = 'half'").first().purchase_id
    stopped._item_rows = lambda keys: stopped_rows(keys).where((F.col("purchase_id") != half) | (F.col("line_no") == 2))
    stopped.write_items()
    assert sinks.read_items(spark, target.items).count() == 3

    resumed, asked = load.receipt_load(spark, manifest, pages, target), []
    rows = resumed._item_rows
    resumed._item_rows = lambda keys: asked.extend(r.source_key for r in keys.collect()) or rows(keys)
    resumed.run()
    assert asked == ["half"]
    state = load.load_state(spark, resumed.plan(), target).collect()
    assert sorted((r.source_key, r.headers, r.items, r.expected_items) for r in state) == [
        ("half", 1, 2, 2), ("whole", 1, 2, 2)]


def test_typed_in_lines_are_not_numbered_before_they_are_written(spark, root, scratch, monkeypatch):
    numbered = []
    monkeypatch.setattr(load.batches, "number_within", lambda *args: numbered.append(args))
    load.manual_load(spark, tables.manifest(spark, root), tables.manual_entries(spark, root), load.Target(scratch)).plan()
    assert not numbered
