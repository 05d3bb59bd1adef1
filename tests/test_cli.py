"""The command-line runner lists jobs and runs one into a Parquet folder."""

from __future__ import annotations

import os

from tests.conftest import data_dir
from tillroll.__main__ import jobs, main


def test_lists_every_report_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("top_price_increases", "receipt_corpus_load", "monthly_spend_stream", "period_report"):
        assert name in out
    assert "details" in jobs()


def test_runs_a_job_into_parquet(spark, scratch):
    out = os.path.join(scratch, "kpis")
    assert main(["run", "period_kpis", os.path.join(data_dir(), "sf0.001"), "--out", out, "--master", "local[2]",
                 "--partitions", "4"]) == 0
    assert spark.read.parquet(out).count() == 1


def test_unknown_job_is_refused():
    assert main(["run", "no_such_job", "/nowhere"]) == 2
