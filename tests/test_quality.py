"""Validation rules for typed-in lines, store submissions, contacts and discounts.

Names, addresses and e-mails here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.batches import discount_check, purchase_totals
from tillroll.operators.quality import contact_email_audit, manual_items, store_validation
from tillroll.operators.stores import new_stores, valid_candidates


def test_manual_line_reasons(spark):
    rows = [
        ("b", 1, "Arroz", D("0.33"), "KG", D("1.99")),
        ("b", 2, "", D("1"), "UN", D("1")),
        ("b", 3, "\t", D("1"), "UN", D("1")),
        ("b", 4, "x", D("0"), "UN", D("1")),
        ("b", 5, "x", D("0.005"), "UN", D("1")),
        ("b", 6, "x", D("1"), "CX", D("1")),
        ("b", 7, "x", D("1"), " UN", D("1")),
        ("b", 8, "x", D("1"), "kg", D("1")),
        ("b", 9, "x", D("1"), None, D("1")),
        ("b", 10, "x", D("1"), "UN", D("0.004")),
        ("b", 11, "x", None, "UN", None),
        ("b", 12, None, None, None, None),
    ]
    out = {r.line_no: r for r in manual_items(spark.createDataFrame(rows, schemas.MANUAL_ENTRIES)).collect()}
    assert out[1].reject_reason is None and out[1].line_total == D("0.6567") and out[1].code == "MANUAL"
    assert out[3].reject_reason is None
    reasons = {k: v.reject_reason for k, v in out.items()}
    assert reasons == {1: None, 2: "no_description", 3: None, 4: "bad_quantity", 5: "bad_quantity", 6: "bad_unit",
                       7: "bad_unit", 8: "bad_unit", 9: "bad_unit", 10: "bad_price", 11: "bad_quantity",
                       12: "no_description"}
    assert all(v.line_total is None for k, v in out.items() if v.reject_reason)


def _submission(arrival, name, city, state="SP", tax="11.111.111/0001-11", postal="13000-000", user="u1",
                street="Rua A", number="1"):
    return (arrival, user, name, city, state, street, number, postal, tax)


def test_store_rules_first_failure_wins(spark):
    rows = [
        _submission(1, "AB", "X"),
        _submission(2, "   ", "Campinas", tax="ABCDEFGHIJKLMN"),
        _submission(3, "Loja", "Campinas", state="sp"),
        _submission(4, "Loja", "Campinas", state=""),
        _submission(5, "Loja", "C", tax="123"),
        _submission(6, "Loja", "Campinas", tax="1234567890123"),
        _submission(7, "Loja", "Campinas", postal="1300000"),
        _submission(8, "Loja", "Campinas", street=None),
        _submission(9, "Loja", "Campinas", state="XX"),
    ]
    out = {r.arrival: r.error for r in store_validation(spark.createDataFrame(rows, schemas.STORE_SUBMISSIONS)).collect()}
    assert out == {1: "short_name", 2: None, 3: "bad_state", 4: "missing_field", 5: "short_city",
                   6: "short_tax_id", 7: "short_postal_code", 8: "missing_field", 9: "bad_state"}


def test_new_stores_against_directory_and_earlier_arrivals(spark):
    directory = spark.createDataFrame(
        [(1, "Alfa", "Campinas", "SP", "Rua A", "10", "13000-000", "11.111.111/0001-11", "u1")], schemas.STORES)
    rows = [
        _submission(10, "  Alfa ", "Campinas"),
        _submission(11, "alfa", "Campinas"),
        _submission(12, "Nova Loja", "Santos"),
        _submission(13, "Nova Loja", "Santos\t", user="u2"),
        _submission(14, "Sem Dono", "Santos", user=None),
        _submission(15, "   ", "Santos"),
    ]
    subs = spark.createDataFrame(rows, schemas.STORE_SUBMISSIONS)
    out = {r.arrival: (r.name, r.outcome) for r in new_stores(valid_candidates(subs), directory).collect()}
    assert out == {10: ("Alfa", "duplicate"), 11: ("alfa", "new"), 12: ("Nova Loja", "new"),
                   13: ("Nova Loja", "duplicate"), 15: ("", "new")}


def test_email_shapes(spark):
    rows = [("a", "a.b+c@example.com"), ("b", "a@example.c"), ("c", "é@example.com"), ("d", None), ("e", ""),
            ("f", "A@EXAMPLE.COM"), ("g", "a@example.com\n"), ("h", "a@example.com\r\n"), ("i", " a@example.com"),
            ("j", "a@@example.com"), ("k", "a@b@example.com")]
    out = {r.user_id: r.valid for r in contact_email_audit(spark.createDataFrame(rows, schemas.CONTACTS)).collect()}
    assert out == {"a": True, "b": False, "c": False, "d": False, "e": False, "f": True, "g": True, "h": False,
                   "i": False, "j": False, "k": False}


def test_discount_rules_differ_by_origin(spark):
    ts = dt.datetime(2026, 7, 1)
    manifest = spark.createDataFrame([
        ("r", "receipt", "u1", 1, dt.date(2026, 6, 1), D("15"), ts),
        ("m", "manual", "u1", 1, dt.date(2026, 6, 1), D("15"), ts),
        ("m", "manual", "u1", 1, dt.date(2026, 6, 1), D("15"), ts),
        ("n", "manual", "u1", 1, dt.date(2026, 6, 1), None, ts),
    ], schemas.MANIFEST)
    text = "A (Código: 1 ) Vl. Total\nQtde.:1 UN: UN Vl. Unit.: 10,00 10,00"
    pages = spark.createDataFrame([("r", 1, text, None)], schemas.RECEIPT_PAGES)
    entries = spark.createDataFrame([("m", 1, "A", D("1"), "UN", D("10")), ("n", 1, "B", D("2"), "UN", D("3"))],
                                    schemas.MANUAL_ENTRIES)
    checks = {r.source_key: r for r in discount_check(manifest, pages, entries).collect()}
    assert (checks["r"].gross_total, checks["r"].valid) == (D("10"), False)
    assert (checks["m"].gross_total, checks["m"].valid) == (D("10"), True)
    assert (checks["n"].discount, checks["n"].valid) == (D("0"), True)
    totals = {r.source_key: r for r in purchase_totals(manifest, pages, entries).collect()}
    assert totals["m"].net_paid == D("-5") and totals["r"].net_paid == D("-5") and totals["n"].net_paid == D("6")
    assert len(totals) == 3


def test_numbering_spreads_a_hot_key(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tillroll.operators.common import number_within

    # One key holds most rows; some rows are exact copies.
    rows = [("hot", i % 97, f"d{i % 13}") for i in range(3000)] + [("cold", i, "x") for i in range(20)]
    df = spark.createDataFrame(rows, "k string, n int, d string").repartition(5)
    got = number_within(df, "k", ["n", "d"], "pos")
    assert got.count() == len(rows)
    w = Window.partitionBy("k").orderBy("n", "d")
    expected = df.withColumn("pos", F.row_number().over(w))
    assert sorted(got.select("k", "n", "d", "pos").collect()) == sorted(expected.collect())


def test_line_total_too_large_for_money_is_a_bad_price(spark):
    rows = [("b", 1, "x", D("99999999"), "UN", D("9999999999")), ("b", 2, "x", D("2"), "UN", D("3"))]
    out = {r.line_no: r for r in manual_items(spark.createDataFrame(rows, schemas.MANUAL_ENTRIES)).collect()}
    assert out[1].reject_reason == "bad_price" and out[1].line_total is None
    assert out[2].line_total == D("6")


def test_numbering_a_large_table_with_extra_columns(spark):
    from tillroll.operators.common import number_within

    rows = spark.range(300_000).selectExpr("id % 7 AS k", "xxhash64(id) AS n", "repeat('x', 20) AS extra", "id AS d")
    got = number_within(rows, "k", ["n", "d"], "pos").select("k", "pos").groupBy("k").agg(
        F.count("*").alias("rows"), F.count_distinct("pos").alias("numbers"), F.max("pos").alias("last"))
    assert all(r.rows == r.numbers == r.last for r in got.collect())
    assert sum(r.rows for r in got.collect()) == 300_000


def test_no_months_give_no_trend_and_no_forecast(spark):
    from tillroll.operators.forecast import spend_forecast, spend_trend

    none = spark.createDataFrame([], "month date, spend decimal(18,4), idx int")
    trend = spend_trend(none, by=())
    assert trend.count() == 0 and spend_forecast(trend, by=()).count() == 0
