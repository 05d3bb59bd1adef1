"""Receipt extraction against a plain-Python version of the same rules, on generated receipts.

Every receipt here is made up for the test, with uneven spacing, CR LF line
ends, accents in both Unicode forms, noise lines, thousands dots and page
breaks anywhere.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import fixtures as fx
from tillroll.operators.receipts import receipt_items, receipt_status, receipt_text


class _Reader:
    """Reads labels and runs of characters from a place in a text; fails with ValueError."""

    def __init__(self, text: str, at: int):
        self.text, self.at = text, at

    def label(self, label: str) -> None:
        if not self.text.startswith(label, self.at):
            raise ValueError(label)
        self.at += len(label)

    def run(self, belongs, least: int = 1) -> str:
        start = self.at
        while self.at < len(self.text) and belongs(self.text[self.at]):
            self.at += 1
        if self.at - start < least:
            raise ValueError("too short")
        return self.text[start:self.at]

    def space(self) -> str:
        return self.run(str.isspace, 0)


def _number_sign(c: str) -> bool:
    return c.isdecimal() or c in ",."


def _block_fields(text: str, at: int):
    """Code, quantity, unit, unit price, total and end of the block whose code label is at ``at``."""
    r = _Reader(text, at)
    r.label(" (Código:")
    r.space()
    code = r.run(str.isdecimal)
    r.space()
    r.label(") Vl.")
    r.space()
    r.label("Total")
    if not r.space().endswith("\n"):
        raise ValueError("the second line is missing")
    r.label("Qtde.:")
    quantity = r.run(_number_sign)
    r.label(" UN:")
    r.space()
    unit = r.run(lambda c: c.isalnum() or c == "_")
    if unit.endswith("Vl") and len(unit) > 2 and text.startswith(".", r.at):  # no space before the label
        unit, r.at = unit[:-2], r.at - 2
    r.space()
    r.label("Vl.")
    r.space()
    r.label("Unit.:")
    r.space()
    price = r.run(_number_sign)
    r.label(" ")
    return code, quantity, unit, price, r.run(_number_sign), r.at


def _blocks(text: str):
    start = 0
    while start < len(text):
        end = text.find("\n", start) % (len(text) + 1)
        label = text.find(" (Código:", start + 1, end)
        while label >= 0:
            try:
                *fields, after = _block_fields(text, label)
            except ValueError:
                label = text.find(" (Código:", label + 1, end)
                continue
            yield text[start:label], *fields
            start = after
            break
        else:
            start = end + 1


def _number(raw: str, precision: int):
    dotted = raw.replace(",", ".")
    if not re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", dotted):
        return None
    value = Decimal(dotted).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** (precision - 4) else None


def expected_items(text: str):
    rows = []
    for i, (desc, code, qty, unit, price, total) in enumerate(_blocks(text), 1):
        rows.append((i, code.strip(), desc.strip(), _number(qty, 12), unit, _number(price, 14), _number(total, 18)))
    return rows


_ws = st.sampled_from(["", " ", "  ", "\t", " ", "\n", " \n "])
_word = st.sampled_from(["ARROZ", "FEIJÃO", "FEIJÃO", "PÃO", "café", "LEITE", "5KG", "(X)", "Código:",
                         "AÇÚCAR", "OLEO 1,5L", "Vl.", "Qtde.:"])
_num = st.sampled_from(["2", "0,455", "24,90", "1.249,80", "12,3456", "7,", ",5", "99999999999999,99", "1.234"])
_unit = st.sampled_from(["UN", "KG", "PÇ", "PÇ", "LT", "CX_2", "²"])
_block = st.tuples(st.lists(_word, min_size=1, max_size=3), st.from_regex(r"[0-9]{1,6}", fullmatch=True),
                   _ws, _ws, _ws, _ws, _num, _unit, _ws, _ws, _num, _num, st.booleans())
_noise = st.sampled_from(["MERCADO TESTE", "TOTAL R$ 10,00", "", "ITEM 3", "Obrigado", "  "])


def _render(parts, crlf):
    lines = []
    for kind, value in parts:
        if kind == "noise":
            lines.append(value)
            continue
        words, code, w1, w2, w3, w4, qty, unit, w5, w6, price, total, spaced = value
        lines.append(f"{' '.join(words)} (Código:{w1}{code}{w2}) Vl.{w3}Total{w4}")
        lines.append(f"Qtde.:{' ' if spaced else ''}{qty} UN:{w5}{unit}{w6}Vl. Unit.: {price} {total}")
    text = "\n".join(lines)
    return text.replace("\n", "\r\n") if crlf else text


_receipt = st.tuples(
    st.lists(st.one_of(st.tuples(st.just("noise"), _noise), st.tuples(st.just("block"), _block)), max_size=6),
    st.booleans(),
    st.lists(st.integers(min_value=0, max_value=400), max_size=3),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(receipts=st.lists(_receipt, min_size=1, max_size=5))
def test_matches_plain_python(spark, receipts):
    rows, texts = [], {}
    for n, (parts, crlf, cuts) in enumerate(receipts):
        text = _render(parts, crlf)
        bounds = sorted({min(c, len(text)) for c in cuts})
        pieces = [text[a:b] for a, b in zip([0, *bounds], [*bounds, len(text)])]
        rid = f"r{n}"
        rows.extend((rid, i + 1, piece, None) for i, piece in enumerate(pieces))
        texts[rid] = "".join(p + "\n" for p in pieces)
    joined = receipt_text(fx.pages(spark, rows))
    got = {}
    for r in receipt_items(joined).collect():
        got.setdefault(r.receipt_id, []).append(
            (r.line_no, r.code, r.description, r.quantity, r.unit, r.unit_price, r.line_total))
    status = {r.receipt_id: r.status for r in receipt_status(joined).collect()}
    for rid, text in texts.items():
        want = expected_items(text)
        assert sorted(got.get(rid, [])) == want, text
        bad = any(v is None for row in want for v in (row[3], row[5], row[6]))
        bad = bad or sum(row[6] for row in want) >= Decimal(10) ** 14
        assert status[rid] == ("bad_number" if bad else "ok" if want else "no_items")
