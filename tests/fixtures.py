"""Small hand-made tables for the golden tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tillroll import schemas


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


STORES = [
    (1, "Alfa", "Campinas", "SP", "Rua A", "10", "13000-000", "11.111.111/0001-11", "u1"),
    (2, "Alfa", "Santos", "SP", "Rua B", "20", "11000-000", "22.222.222/0001-22", "u1"),
    (3, "Beta", "Campinas", None, None, None, None, None, None),
    (4, "Gama", "Recife", "PE", "Rua D", "40", "50000-000", "44.444.444/0001-44", "u2"),
]

_TS = dt.datetime(2025, 7, 1, 12, 0, 0)

PURCHASES = [
    (1, "u1", 1, d("2025-01-01"), D("110"), D("10"), D("100"), _TS),
    (2, "u1", 2, d("2025-02-10"), D("200"), D("0"), D("200"), _TS),
    (3, "u1", 3, d("2025-05-31"), D("550"), D("0"), D("550"), _TS),
    (4, "u1", 1, d("2025-05-15"), D("50"), D("0"), D("50"), _TS),
    (5, "u1", 4, d("2025-06-01"), D("999"), D("0"), D("999"), _TS),
    (6, "u2", 1, d("2025-03-03"), D("80"), D("0"), D("80"), _TS),
]

ITEMS = [
    (1, "u1", 1, "10", "ARROZ", D("5"), "UN", D("20"), D("100")),
    (1, "u1", 2, "20", "LEITE", D("2"), "UN", D("5"), D("10")),
    (2, "u1", 1, "10", "ARROZ", D("6"), "UN", D("30"), D("180")),
    (2, "u1", 2, "20", "LEITE", D("4"), "UN", D("5"), D("20")),
    (3, "u1", 1, "10", "ARROZ", D("10"), "UN", D("40"), D("400")),
    (3, "u1", 2, "MANUAL", "ARROZ", D("3"), "KG", D("50"), D("150")),
    (5, "u1", 1, "10", "ARROZ", D("1"), "UN", D("999"), D("999")),
    (6, "u2", 1, "10", "ARROZ", D("1"), "UN", D("80"), D("80")),
]

START, END = d("2025-01-01"), d("2025-05-31")

GOLDEN_RECEIPT = (
    "MERCADO EXEMPLO\n"
    "ARROZ 5KG (Código: 007 ) Vl. Total\n"
    "Qtde.:2 UN: UN Vl. Unit.: 24,90 49,80\n"
    "PAO\n"
    "FRANCES (Código: 12) Vl. Total\n"
    "Qtde.:0,455 UN: PÇ Vl. Unit.: 14,00 6,37\n"
    "Obrigado"
)


def frames(spark):
    return (
        spark.createDataFrame(STORES, schemas.STORES),
        spark.createDataFrame(PURCHASES, schemas.PURCHASES),
        spark.createDataFrame(ITEMS, schemas.PURCHASE_ITEMS),
    )


def pages(spark, rows):
    return spark.createDataFrame(rows, schemas.RECEIPT_PAGES)
