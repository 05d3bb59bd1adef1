"""Uploaded receipt files: each is decoded once, and listed for review with its items. All files are made up."""

from __future__ import annotations

import os

import pytest

from tests import fixtures as fx
from tests.conftest import data_dir
from tests.test_receipt_brute_force import expected_items
from tillroll.plans import intake
from tillroll.sources import tables
from tillroll.sources.receipt_files import decoded_pages, folder_files
from tillroll.streaming import uploads
from tillroll.streaming.common import run_until_caught_up


def _write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, content in files.items():
        with open(os.path.join(folder, name), "wb") as file:
            file.write(content)


def test_a_folder_is_decoded_once_across_restarts(spark, scratch):
    folder, out = f"{scratch}/inbox", f"{scratch}/out"
    first = {"a 1.pdf": b"one\ftwo\n", "b.PDF": b"\xff\xfe", "photo.jpg": b"one"}
    _write(folder, first)
    decoded = []
    for new in ({}, {"c.pdf": b"three"}, {}):
        _write(folder, new)
        run_until_caught_up(uploads.start_decoding(folder_files(spark, folder, stream=True), out))
        decoded.append(sorted((r.receipt_id, r.page_no, r.text) for r in uploads.current_pages(spark, out).collect()))
    pages = [("a 1.pdf", 1, "one"), ("a 1.pdf", 2, "two"), ("b.PDF", 1, None)]
    assert decoded == [pages, [*pages, ("c.pdf", 1, "three")], [*pages, ("c.pdf", 1, "three")]]
    batch = decoded_pages(folder_files(spark, folder)).collect()
    assert sorted((r.receipt_id, r.page_no, r.text) for r in batch) == decoded[-1]

    def broken(content: bytes) -> list[str]:
        raise OSError("no decoder")

    failed = decoded_pages(folder_files(spark, folder), broken).collect()
    assert {(r.receipt_id, r.error) for r in failed} == {(n, "OSError: no decoder") for n in ("a 1.pdf", "b.PDF", "c.pdf")}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_review_lists_every_file(spark, size):
    root = os.path.join(data_dir(), size)
    files = {r.file_name: bytes(r.content) for r in tables.receipt_files(spark, root).collect()}
    expected = []
    for name, content in files.items():
        items, status = [], "refused"
        if name.lower().endswith(".pdf"):
            try:
                text = content.decode().removesuffix("\n").replace("\f", "\n") + "\n"
                items = expected_items(text)
                bad = any(None in (row[3], row[5], row[6]) for row in items)
                status = "bad_number" if bad else "ok" if items else "no_items"
            except UnicodeDecodeError:
                status = "unreadable"
            if status == "ok" and any(n < name and n.lower().endswith(".pdf") and c == content for n, c in files.items()):
                status = "repeat"
        total = sum(row[6] for row in items) if status == "ok" else None
        rows = items if status == "ok" else [(0, *[None] * 6)]
        expected += [(name, status, *row, total) for row in rows]
    got = intake.upload_review(spark, root).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert {r.status for r in got} >= {"ok"}
    pages = intake.receipt_file_scan(spark, root).collect()
    assert sorted(pages, key=str) == sorted(uploads.upload_stream(spark, root).collect(), key=str)
