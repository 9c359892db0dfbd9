"""Recovered readings, merged customers, completion dates, effectiveness, scrap correlation and customer classes."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, duck_rows, scale_dir, spark_rows

from plantlens.plans import corrections as C
from plantlens.plans import effectiveness as E
from plantlens.sources.schemas import SCHEMAS
from plantlens.sources.tables import read_table

CASES = [
    (C.measurements_recovery_job, C.MEASUREMENTS_RECOVERY_SQL),
    (C.kunde_merge_job, C.KUNDE_MERGE_SQL),
    (C.auftrag_completion_backfill_job, C.AUFTRAG_COMPLETION_BACKFILL_SQL),
    (E.machine_oee_job, E.MACHINE_OEE_SQL),
    (E.scrap_sensor_correlation_job, E.SCRAP_SENSOR_CORRELATION_SQL),
    (E.customer_abc_analysis_job, E.CUSTOMER_ABC_ANALYSIS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale, request):
    con = request.getfixturevalue("duck_sf001" if scale == "sf0.01" else "duck_odd")
    assert_same_rows(spark_rows(job(spark, scale_dir(scale))), duck_rows(con, sql))


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, day, hour, minute)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_recovery_by_hand(spark, tmp_path):
    sensors = table(spark, "sensor_definitions", [("1", "a"), ("1", "a"), ("2", "a"), ("2", "b"), ("30", "b")])
    readings = table(spark, "measurements", [
        ("01", "a", at(1), 5), (" 1 ", "a", at(1), 5),  # one reading typed in two ways
        ("030", None, at(1), None),  # only one sensor has the address
        ("2", None, at(1), 7),  # two have it
        ("3", "a", at(1), 7), ("01", "A", at(1), 7),  # none
        ("1 ", "a", at(2), 5), ("001", "a", at(2), 6),  # two values for one sensor and time
        ("1 ", "a", at(3), 5), ("1", "a", at(3), 5),  # already there
        ("1 ", "a", None, 5),
    ])
    found = C.recover_measurements(readings, sensors)
    assert {tuple(row) for row in found.recovered.collect()} == {("a", "1", at(1), 5), ("b", "30", at(1), None)}
    assert sorted((row.address, row.reason) for row in found.lost.collect()) == [
        ("001", C.SEVERAL_VALUES), ("01", C.NO_SENSOR), ("1 ", C.KEY_TAKEN), ("1 ", C.SEVERAL_VALUES), ("2", C.SEVERAL_SENSORS), ("3", C.NO_SENSOR)
    ]
    path = str(tmp_path / "readings")
    C.append_recovered(found.recovered, path)
    C.append_recovered(found.recovered, path)
    assert spark.read.parquet(path).count() == 2


def test_merged_customers_and_their_orders(spark):
    names = {3: "Müller  GmbH", 5: "müller gmbh ", 7: "Mueller GmbH", 8: " ", 9: "", 10: "STRASSE", 11: "straße"}
    customers = table(spark, "kunde", [(k, name, None, None) for k, name in names.items()] + [(3, names[3], None, None)])
    day = dt.date(2025, 1, 1)
    orders = table(spark, "auftrag", [(k, who, day, day, None) for k, who in enumerate([3, 5, 5, 8, None, 99])] + [(0, 3, day, day, None)])
    merged = C.merge_customers(customers, orders)
    found = {row.kundeid: (row.name, row.surviving_kundeid, row.company_ids, row.company_orders) for row in merged.collect()}
    assert found == {k: (name, 3, 2, 3) if k in (3, 5) else (name, k, 1, int(k == 8)) for k, name in names.items()}
    moved = C.orders_of_merged(orders, merged)
    assert {row.auftragid: row.kundeid for row in moved.collect()} == {0: 3, 1: 3, 2: 3, 3: 8, 4: None, 5: 99}
    assert moved.count() == 6


def test_second_completion_backfill_fills_nothing(spark):
    orders, lines, runs = (read_table(spark, scale_dir("sf0.001"), name) for name in ("auftrag", "auftrag_position", "produktion"))
    first = C.backfill_completion(orders, lines, runs)
    assert first.where("filled").count() > 0
    assert C.backfill_completion(first.drop("filled"), lines, runs).where("filled").count() == 0


def test_completion_dates_by_hand(spark):
    day = dt.date(2025, 1, 1)
    orders = table(spark, "auftrag", [(1, 1, day, day, None), (2, 1, day, day, None), (3, 1, day, day, None), (4, 1, day, day, day)])
    lines = table(spark, "auftrag_position", [(10, 1, 1, 1, 1), (11, 1, 1, 1, 1), (20, 2, 1, 1, 1), (21, 2, 1, 1, 1), (40, 4, 1, 1, 1)])
    runs = table(spark, "produktion", [
        (1, 10, 1, at(2), at(3), False), (2, 10, 1, at(5), at(6), False), (3, 11, 1, at(3), at(4), False), (4, 11, 1, at(1), at(2), None),
        (5, 20, 1, at(2), at(3), False), (6, 21, 1, at(3), at(2), False), (7, 21, 1, at(3), at(4), True), (8, 40, 1, at(3), at(4), False),
    ])
    found = {row.auftragid: (row.tatsaechlichesfertigstellungsdatum, row.filled) for row in C.backfill_completion(orders, lines, runs).collect()}
    assert found == {1: (dt.date(2025, 1, 4), True), 2: (None, False), 3: (None, False), 4: (day, False)}


def test_effectiveness_by_hand(spark):
    """Two overlapping runs on the first day, one of them past midnight, and one at night on the second."""
    runs = table(spark, "produktion", [
        (1, 10, 1, at(1, 10), at(1, 12), False), (2, 11, 1, at(1, 11), at(2, 7), True), (3, 10, 1, at(2, 23), at(2, 23, 30), None), (4, 10, 1, at(2, 9), at(2, 9), False)
    ])
    lines = table(spark, "auftrag_position", [(10, 1, 1, 1, 1), (11, 1, 2, 1, 1)])
    types = table(spark, "zahnradtyp", [(1, "x", 1, 60), (2, "y", 1, None)])
    found = {row.day.day: tuple(row)[2:] for row in E.machine_oee(runs, lines, types).collect()}
    assert found == {1: (0.75, 0.5, 0.5, 0.1875), 2: (0.0, 2.0, None, None)}


def test_constant_means_have_no_correlation(spark):
    runs = table(spark, "produktion", [(k, 1, 1, at(1, 8 + k // 2), None, k in (0, 2, 3)) for k in range(6)])  # scrap 0.5, 1, 0
    rows = [("up", 50, 90, 10), ("flat", 7, 7, 7), ("fault", 50, 90, 5000)]
    readings = table(spark, "measurements", [(name, "a", at(1, 8 + k, 5), v) for name, *values in rows for k, v in enumerate(values)])
    found = {row.address: (row.hours, row.correlation) for row in E.scrap_sensor_correlation(readings, runs).collect()}
    assert found == {"up": (3, pytest.approx(1.0)), "flat": (3, None), "fault": (2, pytest.approx(1.0))}


def test_customer_classes_with_a_hot_tie(spark):
    """Many customers with the same quantity are ranked by id across the parts they are sorted into."""
    day = dt.date(2025, 1, 1)
    orders = table(spark, "auftrag", [(k, k, day, day, None) for k in range(1, 1001)])
    lines = table(spark, "auftrag_position", [(k, k, 1, 4000 if k == 500 else 1, 1) for k in range(1, 1001)])
    rows = sorted(E.customer_abc_analysis(orders, lines).collect(), key=lambda row: row.rank)
    assert [row.kundeid for row in rows] == [500, *(k for k in range(1, 1001) if k != 500)]
    assert [row.rank for row in rows] == list(range(1, 1001)) and rows[-1].cumulative_share == 1
    total = 4999
    before = [0, *(4000 + k for k in range(999))]
    assert [row.abc_class for row in rows] == ["A" if b < 0.8 * total else "B" if b < 0.95 * total else "C" for b in before]
