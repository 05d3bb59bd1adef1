"""Receipt assembly, item extraction and classification, including a render-and-parse round trip.

Receipt texts here are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import fixtures as fx
from tillroll.operators.receipts import receipt_items, receipt_status, receipt_text


def _parse(spark, page_rows):
    texts = receipt_text(fx.pages(spark, page_rows))
    items = receipt_items(texts).orderBy("receipt_id", "line_no").collect()
    status = {r.receipt_id: r for r in receipt_status(texts).collect()}
    return items, status


def test_golden_receipt(spark):
    items, status = _parse(spark, [("r1", 1, fx.GOLDEN_RECEIPT, None)])
    assert [(r.line_no, r.code, r.description, r.quantity, r.unit, r.unit_price, r.line_total) for r in items] == [
        (1, "007", "ARROZ 5KG", D("2"), "UN", D("24.9"), D("49.8")),
        (2, "12", "FRANCES", D("0.455"), "PÇ", D("14"), D("6.37")),
    ]
    assert (status["r1"].status, status["r1"].items, status["r1"].gross_total) == ("ok", 2, D("56.17"))


def test_block_spanning_a_page_break(spark):
    first, rest = fx.GOLDEN_RECEIPT.split("\n", 2)[:2], fx.GOLDEN_RECEIPT.split("\n", 2)[2]
    items, status = _parse(spark, [("r1", 2, rest, None), ("r1", 1, "\n".join(first), None)])
    assert [r.code for r in items] == ["007", "12"]
    assert status["r1"].status == "ok"


def test_thousands_separator_rejects_the_whole_receipt(spark):
    text = fx.GOLDEN_RECEIPT.replace("49,80", "1.249,80")
    items, status = _parse(spark, [("bad", 1, text, None), ("good", 1, fx.GOLDEN_RECEIPT, None)])
    assert status["bad"].status == "bad_number" and status["bad"].gross_total is None
    assert status["good"].status == "ok"


def test_space_after_quantity_label_skips_that_block(spark):
    text = fx.GOLDEN_RECEIPT.replace("Qtde.:2", "Qtde.: 2")
    items, status = _parse(spark, [("r1", 1, text, None)])
    assert [(r.line_no, r.description) for r in items] == [(1, "FRANCES")]
    assert status["r1"].status == "ok"


def test_no_items_and_unreadable(spark):
    rows = [("none", 1, "MERCADO EXEMPLO\nARROZ 5KG (Código: 007 ) Vl. Total", None),
            ("broken", 1, None, "decoder failed"), ("broken", 2, "x", None)]
    texts = receipt_text(fx.pages(spark, rows))
    t = {r.receipt_id: r for r in texts.collect()}
    assert t["broken"].text is None and t["broken"].error == "decoder failed" and t["broken"].pages == 2
    status = {r.receipt_id: r for r in receipt_status(texts).collect()}
    assert (status["none"].status, status["none"].items) == ("no_items", 0)
    assert (status["broken"].status, status["broken"].items) == ("unreadable", 0)


def test_crlf_and_text_length_law(spark):
    text = fx.GOLDEN_RECEIPT.replace("\n", "\r\n")
    rows = [("r1", 1, text, None), ("r1", 2, "", None)]
    texts = receipt_text(fx.pages(spark, rows)).first()
    assert len(texts.text) == len(text) + 0 + 2
    items, status = _parse(spark, rows)
    assert [r.code for r in items] == ["007", "12"] and status["r1"].status == "ok"


_words = st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZÇÃÉ0123456789 ", min_size=1, max_size=20).map(str.strip).filter(
    lambda s: s != "")
_item = st.tuples(
    _words,
    st.from_regex(r"[0-9]{1,13}", fullmatch=True),
    st.decimals(min_value=D("0.001"), max_value=D("999"), places=3),
    st.sampled_from(["UN", "KG", "PÇ", "LT", "CX"]),
    st.decimals(min_value=D("0.01"), max_value=D("9999"), places=2),
    st.decimals(min_value=D("0.01"), max_value=D("99999"), places=2),
)


def _render(items, per_page):
    lines = ["MERCADO TESTE", "CNPJ 00.000.000/0000-00"]
    for desc, code, qty, unit, price, total in items:
        lines.append(f"{desc} (Código: {code} ) Vl. Total")
        lines.append(f"Qtde.:{str(qty).replace('.', ',')} UN: {unit} Vl. Unit.: {str(price).replace('.', ',')} "
                     f"{str(total).replace('.', ',')}")
    lines.append("TOTAL")
    pages = ["\n".join(lines[i:i + per_page]) for i in range(0, len(lines), per_page)]
    return pages


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=st.lists(_item, min_size=0, max_size=8), per_page=st.integers(min_value=1, max_value=7))
def test_render_then_parse_round_trip(spark, items, per_page):
    pages = _render(items, per_page)
    rows = [("rt", i + 1, p, None) for i, p in enumerate(pages)]
    parsed, status = _parse(spark, rows)
    assert [(r.description, r.code, r.quantity, r.unit, r.unit_price, r.line_total) for r in parsed] == [
        (d, c, q, u, p, t) for d, c, q, u, p, t in items]
    assert status["rt"].status == ("ok" if items else "no_items")
    if items:
        assert status["rt"].gross_total == sum(t for *_, t in items)


def test_gross_too_large_for_money_is_a_bad_number(spark):
    block = "A (Código: 1 ) Vl. Total\nQtde.:1 UN: UN Vl. Unit.: 1,00 99999999999999,99\n"
    items, status = _parse(spark, [("big", 1, block * 2, None), ("one", 1, block, None)])
    assert status["big"].status == "bad_number" and status["big"].gross_total is None
    assert status["one"].status == "ok" and status["one"].gross_total == D("99999999999999.99")


def test_items_that_begin_where_the_last_one_ends(spark):
    def block(description, total):
        return f"{description} (Código: 7 ) Vl. Total\nQtde.:1 UN: UN Vl. Unit.: 5 {total}"

    text = (block("A", "1") + block(" B", "2") + block("", "3") + block(" C", "4") + " D (Código: x (Código: 8"
            + block(" E", "5") + "\n" + block("F", "6"))
    items, _ = _parse(spark, [("r1", 1, text, None)])
    assert [(r.line_no, r.description, r.line_total) for r in items] == [
        (1, "A", D("1")), (2, "B", D("2")), (3, "Qtde.:1 UN: UN Vl. Unit.: 5 3 C", D("4")),
        (4, "D (Código: x (Código: 8 E", D("5")), (5, "F", D("6"))]
