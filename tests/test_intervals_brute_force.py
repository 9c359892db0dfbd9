"""Interval operators against brute-force Python on random runs.

The runs are made up for the test: random minute-resolution intervals on three
machines over three days, many overlapping, some touching, some crossing midnight.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from plantlens.plans import machine_time as M
from plantlens.sources.schemas import PRODUKTION

T0 = dt.datetime(2025, 3, 1)


@pytest.fixture(scope="module")
def random_runs(spark):
    rng = random.Random(11)
    runs = []
    for i in range(300):
        machine = rng.choice([1, 2, 3])
        start = rng.randrange(0, 3 * 24 * 60)
        length = rng.choice([0, 5, 30, 60, 90, 240, 600])
        runs.append((i, 1, machine, start, start + length))
    rows = [(i, line, m, T0 + dt.timedelta(minutes=s), T0 + dt.timedelta(minutes=e), False) for i, line, m, s, e in runs]
    return runs, spark.createDataFrame(rows, PRODUKTION)


def _day(minute: int) -> dt.date:
    return (T0 + dt.timedelta(minutes=minute)).date()


def test_daily_utilization_and_peak_match_minute_counting(random_runs):
    runs, df = random_runs
    covered = defaultdict(set)
    level = defaultdict(int)
    for _, _, m, s, e in runs:
        for minute in range(s, e):
            covered[(m, _day(minute))].add(minute)
            level[(m, minute)] += 1
    peak = defaultdict(int)
    for (m, minute), n in level.items():
        peak[(m, _day(minute))] = max(peak[(m, _day(minute))], n)
    util = {(r.maschineid, r.day): r.busy_minutes for r in M.machine_daily_utilization(df).collect()}
    assert util == {k: float(len(v)) for k, v in covered.items()}
    got_peak = {(r.maschineid, r.day): r.peak_runs for r in M.machine_peak_concurrency(df).collect()}
    assert got_peak == dict(peak)


def test_busy_periods_match_sorted_merging(random_runs):
    runs, df = random_runs
    expected = []
    for m in (1, 2, 3):
        spans = sorted((s, e) for _, _, mm, s, e in runs if mm == m)
        current = None
        for s, e in spans:
            if current and s <= current[1]:
                current = [current[0], max(current[1], e), current[2] + 1]
            else:
                if current:
                    expected.append((m, *current))
                current = [s, e, 1]
        expected.append((m, *current))
    got = sorted(
        (
            r.maschineid,
            int((r.period_start - T0).total_seconds() // 60),
            int((r.period_end - T0).total_seconds() // 60),
            r.runs,
        )
        for r in M.machine_busy_periods(df).collect()
    )
    assert got == sorted(tuple(x) for x in expected)
