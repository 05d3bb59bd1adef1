"""Jobs that write the stored tables anew or add to them: what reports then find there."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll import schemas
from tillroll.operators.selection import purchase_details, tenant_scan
from tillroll.plans import erasure, period_report, store_load
from tillroll.plans.reports import FIRST_DAY, LAST_DAY, basket_store_comparison, details
from tillroll.sources import buckets, sinks, tables


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.001")


def _months(spark, root):
    from pyspark.sql import functions as F

    return tables.purchases(spark, root).groupBy("user_id", F.trunc("purchase_date", "month").alias("month")).agg(
        F.count("*").alias("purchases")).collect()


def test_erased_users_are_gone_and_a_second_run_erases_nothing(spark, scratch):
    root = os.path.join(data_dir(), "sf0.01")  # some of its contacts have no email address
    first = {r.table_name: r for r in erasure.user_erasure(spark, root, f"{scratch}/once").collect()}
    again = erasure.user_erasure(spark, f"{scratch}/once", f"{scratch}/twice").collect()
    assert len(first) == len(again) == 8 and first["contacts"].erased > 0
    assert all(r.erased == 0 and r.unlinked == 0 for r in again)
    assert all(r.rows_before == first[r.table_name].rows_before - first[r.table_name].erased for r in again)


def test_directory_history_accounts_for_every_submission(spark, root):
    outcomes = [r.outcome for r in store_load.store_directory_load(spark, root).collect()]
    history = store_load.store_directory_history(spark, root).collect()
    assert sum(r.duplicates for r in history) == outcomes.count("duplicate") > 0
    assert sum(not r.known for r in history) == outcomes.count("inserted") > 0
    assert len({(r.name, r.city) for r in history}) == len(history)
    for r in history:
        assert r.duplicates == len(r.duplicate_arrivals) and r.duplicate_arrivals == sorted(r.duplicate_arrivals)
        assert r.known == (r.first_arrival is None)
        assert r.known or all(a > r.first_arrival for a in r.duplicate_arrivals)


def test_chosen_store_names_narrow_the_whole_report(spark, root, scratch):
    by_name = {r.user_id: r for r in period_report.store_name_report(spark, root).where("store_name = 'Super Sol'").collect()}
    chosen = period_report.period_report(spark, root, f"{scratch}/sol", names=["Super Sol"]).collect()
    assert chosen and {r.user_id for r in chosen} == set(by_name)
    for r in chosen:
        same = by_name[r.user_id]
        assert (r.items, r.products, r.months, r.total) == (same.items, same.products, same.months, same.total)
        assert r.up_pct == pytest.approx(same.top_increase_pct) and r.down_pct == pytest.approx(same.top_drop_pct)
    assert period_report.period_report(spark, root, f"{scratch}/none", names=[]).count() == 0
    assert details(spark, root, FIRST_DAY, LAST_DAY).count() > sum(r.items for r in chosen)


def test_nothing_is_left_of_erased_users_after_loads(spark, scratch):
    from tillroll.plans import load
    from tillroll.streaming import receipts

    root = os.path.join(data_dir(), "sf0.01")  # some of its contacts have no email address
    rows = erasure.erasure_after_loads(spark, root, scratch).collect()
    users = {r.user_id for r in erasure.requesters(tables.contacts(spark, root)).collect()}
    assert {r.user_id for r in rows} == users and len(rows) == len(users)
    assert all(r.remaining == 0 for r in rows) and any(r.source_keys for r in rows)
    keys = {r.source_key for r in tables.manifest(spark, root).collect() if r.user_id in users}
    for folder, _, files in os.walk(scratch):
        if any(f.endswith(".parquet") for f in files):  # a search of its own through every column
            text = {str(value) for row in spark.read.parquet(folder).collect() for value in row}
            assert not text & (users | keys), folder
    before = tables.purchases(spark, scratch).count(), tables.purchase_items(spark, scratch).count()
    load.manual_entry_load(spark, scratch, scratch)
    receipts.receipt_stream_load(spark, scratch, f"{scratch}/receipt_stream", scratch)
    assert before == (tables.purchases(spark, scratch).count(), tables.purchase_items(spark, scratch).count())


def exchanges(df, key):
    return df._jdf.queryExecution().executedPlan().toString().count(f"Exchange hashpartitioning({key}")


def test_bucketed_tables_join_without_moving_rows(spark, root, scratch):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    name = "t" + scratch[-32:]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        buckets.write_purchase_buckets(tables.purchases(spark, root), tables.purchase_items(spark, root), name, scratch, 4)
        buckets.register_purchase_buckets(spark, f"{name}_again", scratch, 4)
        for prefix in (name, f"{name}_again"):
            found = purchase_details(spark.table(f"{prefix}_purchase_items"), spark.table(f"{prefix}_purchases"),
                                     tables.stores(spark, root), "2025-01-01", "2025-12-31")
            assert exchanges(found, "user_id") == 0
            assert exchanges(details(spark, root), "user_id") == 2
            assert sorted(found.collect(), key=str) == sorted(details(spark, root).collect(), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_a_lookup_skips_row_groups_without_the_id(spark, scratch):
    """Even ids in mixed order, too many for a Parquet dictionary: only a Bloom filter can tell that an odd one is absent."""
    rows = spark.range(400_000).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.PURCHASE_ITEMS if f.name not in ("purchase_id", "user_id")),
        (F.col("id") * 2).alias("purchase_id"), F.sha2(F.col("id").cast("string"), 256).alias("user_id"),
        F.lit("2025-03-01").cast("date").alias("purchase_date")).orderBy(F.xxhash64("purchase_id"))
    sinks.append_items(rows, scratch)
    items = sinks.read_items(spark, scratch)

    def scanned(df):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan()
        leaf = plan.collectLeaves().head()
        return leaf.metrics().apply("numOutputRows").value()

    assert scanned(items.where("purchase_id = 4000")) > 0
    assert scanned(items.where("purchase_id = 4001")) == 0
    assert scanned(tenant_scan(items, "nobody")) == 0


@pytest.fixture
def moves(spark, monkeypatch):
    """How often each stored table's rows are moved by a shuffle, without broadcasts of large tables, as they are written."""
    seen, write = {}, DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        plan = self._df._jdf.queryExecution().executedPlan().toString()
        seen[os.path.basename(path)] = [line for line in plan.splitlines() if "Exchange " in line and "Broadcast" not in line]
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    yield seen
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_erasing_users_moves_no_purchases(spark, scratch, moves):
    erasure.user_erasure(spark, os.path.join(data_dir(), "sf0.01"), scratch)
    assert moves["purchases.parquet"] == moves["purchase_items.parquet"] == []


def test_a_store_directory_too_large_to_broadcast_moves_no_items_again(spark, root, moves):
    parts = tables.purchase_items(spark, root), tables.purchases(spark, root), tables.stores(spark, root)
    first, last = (purchase_details(*parts, FIRST_DAY, LAST_DAY, stores_first=early) for early in (True, False))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = first._jdf.queryExecution().executedPlan().toString().splitlines()
    by_store = next(i for i, line in enumerate(plan) if "Exchange hashpartitioning(store_id" in line)
    assert not any("line_no" in line for line in plan[by_store:])
    assert sorted(first.collect(), key=str) == sorted(last.collect(), key=str)


def test_baskets_meet_stores_by_number(spark, root, moves):
    plan = basket_store_comparison(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(user_id" in plan and "purchase_id" not in plan  # details are joined only once
    assert "Exchange hashpartitioning(product" in plan
