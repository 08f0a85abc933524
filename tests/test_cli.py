"""The command line runs an analysis and writes its result."""

from __future__ import annotations

import os
import tempfile

from laborpulse.__main__ import analyses, main
from tests.helpers import data_dir


def test_lists_analyses(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "cohort_sizes" in names and "status_gender_crosstab" in names
    assert set(names) == set(analyses())


def test_writes_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="laborpulse-cli-", dir="/tmp"), "result")
    assert main(["cohort_sizes", data_dir("sf0.001"), "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 6
