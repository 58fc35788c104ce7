"""The command line lists and runs queries."""

from __future__ import annotations

import os

from conftest import data_dir

from tripstar.__main__ import available, main


def test_every_query_is_listed_with_a_purpose(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(available()) >= 60
    assert all(": " in line and line.split(": ", 1)[1] for line in lines)


def test_runs_a_query_into_a_folder(spark, work_dir):
    out = os.path.join(work_dir, "out")
    assert main(["daily_metrics", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
