"""Machine-time interval reports and manufacturing key audits against reference SQL.

Rows built in this file (names, addresses, padded or zero-prefixed ids, times) are made up
for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, duck_rows, scale_dir, spark_rows

from plantlens.plans import machine_time as M
from plantlens.plans import manufacturing_audits as A
from plantlens.sources.schemas import PRODUKTION

CASES = [
    (M.machine_busy_periods_job, M.MACHINE_BUSY_PERIODS_SQL),
    (M.machine_daily_utilization_job, M.MACHINE_DAILY_UTILIZATION_SQL),
    (M.machine_peak_concurrency_job, M.MACHINE_PEAK_CONCURRENCY_SQL),
    (M.machine_idle_time_job, M.MACHINE_IDLE_TIME_SQL),
    (A.manufacturing_key_audit_job, A.MANUFACTURING_KEY_AUDIT_SQL),
    (A.manufacturing_orphans_job, A.MANUFACTURING_ORPHANS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale, request):
    con = request.getfixturevalue("duck_sf001" if scale == "sf0.01" else "duck_odd")
    assert_same_rows(spark_rows(job(spark, scale_dir(scale))), duck_rows(con, sql))


def _runs(spark, rows):
    return spark.createDataFrame(
        [(i, 1, m, s, e, False) for i, (m, s, e) in enumerate(rows)], PRODUKTION
    )


def t(h, m=0, day=1):
    return dt.datetime(2025, 3, day, h, m)


def test_touching_runs_chain_across_midnight_and_buckets(spark):
    runs = _runs(
        spark,
        [
            (1, t(22), t(23, 30)),
            (1, t(23, 30), t(1, 15, day=2)),  # touches the previous run, crosses midnight
            (1, t(1, 15, day=2), t(1, 15, day=2)),  # zero length, touches
            (1, t(3, day=2), t(4, day=2)),  # separate
            (2, t(10), t(11)),
            (2, t(10, 30), t(10, 45)),  # inside the previous run
        ],
    )
    got = sorted((r.maschineid, r.period_start, r.period_end, r.runs) for r in M.machine_busy_periods(runs).collect())
    assert got == [
        (1, t(22), t(1, 15, day=2), 3),
        (1, t(3, day=2), t(4, day=2), 1),
        (2, t(10), t(11), 2),
    ]


def test_utilization_and_peak_on_overlaps(spark):
    runs = _runs(
        spark,
        [
            (1, t(23), t(1, day=2)),
            (1, t(23, 30), t(23, 45)),
            (1, t(23, 45), t(0, 30, day=2)),  # starts when the previous ends: no overlap with it
        ],
    )
    util = {(r.maschineid, r.day): r.busy_minutes for r in M.machine_daily_utilization(runs).collect()}
    assert util == {(1, dt.date(2025, 3, 1)): 60.0, (1, dt.date(2025, 3, 2)): 60.0}
    peak = {(r.maschineid, r.day): r.peak_runs for r in M.machine_peak_concurrency(runs).collect()}
    assert peak == {(1, dt.date(2025, 3, 1)): 2, (1, dt.date(2025, 3, 2)): 2}


def test_idle_time_counts_only_the_production_window(spark):
    runs = _runs(
        spark,
        [
            (1, t(5), t(7)),  # one hour of it inside the window
            (1, t(6, 30), t(8)),  # overlaps the previous run
            (1, t(21, 30), t(23)),  # half an hour inside
            (2, t(23), t(1, day=2)),  # night only: no row
        ],
    )
    got = {(r.maschineid, r.day): (r.busy_minutes, r.idle_minutes) for r in M.machine_idle_time(runs).collect()}
    assert got == {(1, dt.date(2025, 3, 1)): (150.0, 810.0)}
