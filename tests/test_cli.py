"""The command-line runner finds jobs by name and writes or shows their result."""

from __future__ import annotations

import pytest
from conftest import scale_dir

from plantlens.__main__ import find_job, main
from plantlens.plans import machine_time


def test_jobs_are_found_by_name():
    assert find_job("machine_busy_periods") is machine_time.machine_busy_periods_job
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_runner_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "load")
    assert main(["machine_load", scale_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{scale_dir('sf0.001')}/maschine.parquet").count()
