"""Column functions: number parsing, stripping, money, labels, dates and store text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import checks, ids, labels, money, text


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("raw,expected", [("24,90", D("24.9")), ("1.234", D("1.234")), ("1.249,80", None),
                                          ("0,455", D("0.455")), ("5,", D("5")), (",5", D("0.5")), (",", None),
                                          ("1,23456", D("1.2346")), ("123456789,5", None), ("007", D("7"))])
def test_decimal_comma(spark, raw, expected):
    assert _one(spark, lambda c: text.decimal_comma(c, schemas.QUANTITY), raw) == expected


@pytest.mark.parametrize("raw,expected", [("  a b \t", "a b"), (" x\n", "x"), ("   ", ""), ("a\r\n", "a"),
                                          (None, None)])
def test_strip_text(spark, raw, expected):
    assert _one(spark, text.strip_text, raw) == expected


def test_money(spark):
    df = spark.createDataFrame([(D("0.33"), D("1.99"), D("10"), None)], "q decimal(12,4), p decimal(14,4), "
                               "g decimal(18,4), d decimal(18,4)")
    row = df.select(money.line_total("q", "p").alias("t"), money.discount_or_zero("d").alias("d0"),
                    money.net_paid("g", F.lit(D("15"))).alias("n")).first()
    assert (row.t, row.d0, row.n) == (D("0.6567"), D("0"), D("-5"))


@pytest.mark.parametrize("value,pct,mil,cur", [(0.25, "0.2%", "0.2 mil", "R$ 0.25"), (2.675, "2.7%", "2.7 mil", "R$ 2.67"),
                                               (-33.33, "-33.3%", "-33.3 mil", "R$ -33.33"),
                                               (1234.5, "1234.5%", "1234.5 mil", "R$ 1,234.50"),
                                               (900.0, "900.0%", "900.0 mil", "R$ 900.00")])
def test_labels(spark, value, pct, mil, cur):
    df = spark.createDataFrame([(value,)], "v double")
    row = df.select(labels.percent_label("v").alias("p"), labels.thousands_label("v").alias("m"),
                    labels.currency_label("v").alias("c")).first()
    assert (row.p, row.m, row.c) == (pct, mil, cur)


def test_plain_currency_has_no_grouping(spark):
    assert _one(spark, labels.plain_currency_label, 1234.5, "double") == "R$ 1234.50"


def test_dates_and_months(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 31),)], "d date")
    row = df.select(labels.iso_date("d").alias("iso"), labels.month_start("d").alias("m"),
                    labels.month_label(labels.month_start("d")).alias("label"),
                    labels.future_month(labels.month_start("d"), 11).alias("later"),
                    labels.parse_iso_date(F.lit("2025-03-31")).alias("back")).first()
    assert row.iso == "2025-03-31" and row.m == dt.date(2025, 3, 1) and row.label == "March/2025"
    assert row.later == dt.date(2026, 2, 1) and row.back == dt.date(2025, 3, 31)


def test_store_label_and_address(spark):
    df = spark.createDataFrame([("Alfa", "Campinas", "SP", "Rua A", "10", "13000-000"),
                                ("Beta", "Campinas", None, None, None, None)], "n string, c string, s string, "
                               "st string, no string, pc string")
    rows = df.select(labels.store_label("n", "c").alias("l"),
                     labels.store_address("n", "c", "s", "st", "no", "pc").alias("a")).collect()
    assert rows[0].l == "Alfa - Campinas" and rows[0].a == "Alfa, Campinas, SP, Rua A, 10, 13000-000"
    assert rows[1].a is None


def test_stable_ids_are_repeatable_and_high(spark):
    df = spark.createDataFrame([("abc",), ("abd",), ("abc",)], "k string")
    got = [r.i for r in df.select(ids.stable_id("k").alias("i")).collect()]
    assert got[0] == got[2] != got[1]
    assert got[0] == 839782156265856254 + ids.DERIVED_ID_FLOOR
    assert all(ids.DERIVED_ID_FLOOR <= v < 2 ** 63 for v in got)


def test_email_null_is_invalid(spark):
    assert _one(spark, checks.email_is_valid, None) is False


def test_strip_text_knows_every_unicode_whitespace(spark):
    from tillroll.functions.text import strip_text

    letters = spark.createDataFrame([(chr(c),) for c in range(1, 0x10000) if not 0xD800 <= c < 0xE000], "c string")
    stripped = letters.select((strip_text("c") == "").alias("a"), letters.c.rlike(r"(?U)^\s\z").alias("b"))
    assert [tuple(r) for r in stripped.groupBy("a", "b").count().orderBy("a").collect()] == [
        (False, False, 63462), (True, True, 25)]
