"""The command line lists jobs and writes a job's result."""

from __future__ import annotations

import os

from servstar.__main__ import available_jobs, main
from tests.conftest import tables_dir


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "kpi_summary" in listed and "star_join" in listed
    assert set(listed) == set(available_jobs())


def test_writes_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "summary")
    assert main(["kpi_summary", tables_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1
