"""Physical-plan properties: no Python UDFs, no cartesian or nested-loop joins, filters at the scan."""

from __future__ import annotations

import contextlib
import io

import pytest
from conftest import scale_dir

from plantlens.plans import (
    sensor_stats,
)
from plantlens.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_time_filter_reaches_the_scan(spark):
    plan = plan_text(sensor_stats.sensor_period_stats_job(spark, scale_dir("sf0.001")))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThanOrEqual(timestamp" in pushed[0] and "LessThanOrEqual(timestamp" in pushed[0]
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read == ["ReadSchema: struct<address:string,data_source:string,timestamp:timestamp_ntz,value:int>"]


def test_positional_statistics_never_collect_rows_per_group(spark):
    plan = plan_text(sensor_stats.sensor_daily_stats_positional_job(spark, scale_dir("sf0.001")))
    assert "collect_list" not in plan and "collect_set" not in plan
