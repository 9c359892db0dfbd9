"""Changeovers, idle stretches, first good runs and scrap alarms against reference SQL and hand-made runs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from conftest import assert_same_rows, duck_rows, scale_dir, spark_rows

from plantlens.plans import run_sequences as R
from plantlens.sources.schemas import SCHEMAS

CASES = [
    (R.machine_changeovers_job, R.MACHINE_CHANGEOVERS_SQL),
    (R.machine_idle_stretches_job, R.MACHINE_IDLE_STRETCHES_SQL),
    (R.scrap_alarm_orders_job, R.SCRAP_ALARM_ORDERS_SQL),
    (R.line_first_good_run_job, R.LINE_FIRST_GOOD_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale, request):
    con = request.getfixturevalue("duck_sf001" if scale == "sf0.01" else "duck_odd")
    assert_same_rows(spark_rows(job(spark, scale_dir(scale))), duck_rows(con, sql))


def at(day: int, hour: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, day, hour, minute, second)


def runs(spark, rows):
    """Runs from (id, line, machine, start, end, scrap)."""
    return spark.createDataFrame(rows, SCHEMAS["produktion"])


def test_changeovers_cross_hours_and_days_on_one_busy_machine(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, k]), rng.randint(1, 5), 1, at(rng.randint(1, 2), rng.randint(8, 10), rng.randint(0, 3)), None, False) for k in range(400)]
    kinds = {1: 7, 2: 7, 3: 8, 4: None}  # line 5 is unknown
    lines = spark.createDataFrame([(k, 1, kind, 1, 1) for k, kind in kinds.items()], SCHEMAS["auftrag_position"])
    key = lambda row: [(x is not None, x or 0) for x in (row[0], row[1])]
    order = [kinds[row[1]] for row in sorted(set(rows), key=lambda row: (row[3], *key(row))) if kinds.get(row[1])]
    expected: dict[tuple, int] = {}
    for a, b in zip(order, order[1:]):
        if a != b:
            expected[a, b] = expected.get((a, b), 0) + 1
    found = R.machine_changeovers(runs(spark, rows), lines).collect()
    assert {(row[1], row[2]): row[3] for row in found} == expected


def test_idle_stretches_by_hand(spark):
    rows = [
        (1, 1, 1, at(1, 5), at(1, 6, 30), True), (2, 1, 1, at(1, 6, 30), at(1, 7), None), (3, 1, 1, at(1, 9, 15), at(1, 9, 45, 30), False),
        (4, 1, 1, at(1, 9, 20), at(1, 9, 30), False), (5, 1, 1, at(1, 21, 50), at(2, 6, 10), False), (6, 1, 1, at(2, 7), None, False),
        (7, 1, 2, at(3, 6), at(3, 22), False), (8, 1, 2, at(4, 3), at(4, 6), False), (9, 1, 2, at(5, 8), at(5, 8), False),
    ]
    found = [tuple(row) for row in R.machine_idle_stretches(runs(spark, rows)).collect()]
    day = dt.date(2025, 1, 1)
    assert found == [
        (1, day, at(1, 9, 45, 30), at(1, 21, 50), 724.5),
        (1, day, at(1, 7), at(1, 9, 15), 135.0),
        (1, dt.date(2025, 1, 2), at(2, 6, 10), at(2, 22), 950.0),
    ]


def test_first_good_run_by_hand(spark):
    rows = [(None, 1, 1, at(1, 8), None, True), (None, 1, 2, at(1, 8), None, None), (5, 1, 1, at(1, 9), None, False), (6, 1, 1, at(1, 9), None, True)]
    rows += [(7, 1, 1, at(1, 10), None, False), (7, 1, 1, at(1, 10), None, False), (8, 2, 1, at(1, 8), None, True)]
    found = {tuple(row) for row in R.line_first_good_run(runs(spark, rows)).collect()}
    assert found == {(1, 5, at(1, 9), 3), (2, 1, None, None)}


def test_scrap_alarm_by_hand(spark):
    """Machine 1 scraps half of its runs on one day and none on others; its good runs of that day are suspect."""
    rows = [(k, k % 4, 1, at(2 + k % 20, 8, k % 60), None, False) for k in range(400)]
    rows += [(1000 + k, 10 + k % 4, 1, at(1, 8, k), None, k < 10) for k in range(20)] + [(2000, 10, 1, at(1, 9), None, None)]
    lines = spark.createDataFrame([(10, 100, 1, 1, 1), (11, 100, 1, 1, 1), (12, 200, 1, 1, 1), (0, 300, 1, 1, 1)], SCHEMAS["auftrag_position"])
    day = dt.date(2025, 1, 1)
    orders = spark.createDataFrame([(100, 1, day, day, None), (200, None, day, day, None), (300, 1, day, day, None)], SCHEMAS["auftrag"])
    customers = spark.createDataFrame([(1, " Müller ", None, None), (1, " Müller ", None, None)], SCHEMAS["kunde"])
    found = {tuple(row) for row in R.scrap_alarm_orders(runs(spark, rows), lines, orders, customers).collect()}
    assert found == {(100, 1, " Müller ", 4, day), (200, None, None, 3, day)}
