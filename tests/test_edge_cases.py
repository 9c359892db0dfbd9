"""Edge cases built by hand: gap boundaries, several anomaly reasons, id order, load reasons.

Rows built in this file (names, addresses, padded or zero-prefixed ids, times) are made up
for the tests.
"""

from __future__ import annotations

import datetime as dt

from plantlens.plans import loads as L
from plantlens.plans import production as P
from plantlens.plans import sensor_quality as Q
from plantlens.sources.schemas import MEASUREMENTS, PRODUKTION, SENSOR_DEFINITIONS


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_gap_must_exceed_six_hours(spark):
    rows = [
        ("1", "opcua", ts("2025-01-01 00:00:00"), 1),
        ("1", "opcua", ts("2025-01-01 06:00:00"), 2),  # exactly six hours later: not a gap
        ("1", "opcua", ts("2025-01-01 06:00:00"), 3),  # same instant again: counted once
        ("1", "opcua", ts("2025-01-01 12:00:00.000001"), 4),  # six hours and 1 microsecond: a gap
        ("1", None, ts("2025-01-03 00:00:00"), 5),  # no source: not a sensor of its own here
        ("1", "opcua", None, 6),
        ("2", "opcua", ts("2025-01-01 00:00:00"), 7),
        ("2", "opcua", ts("2025-01-04 23:59:59"), 8),  # several empty buckets between
    ]
    gaps = sorted(tuple(r) for r in Q.sensor_reading_gaps(spark.createDataFrame(rows, MEASUREMENTS)).collect())
    assert gaps == [
        ("opcua", "1", ts("2025-01-01 06:00:00"), ts("2025-01-01 12:00:00.000001"), 360.0 + 1e-6 / 60),
        ("opcua", "2", ts("2025-01-01 00:00:00"), ts("2025-01-04 23:59:59"), 5759.0 + 59 / 60),
    ]


def test_every_anomaly_reason_gets_its_own_row(spark):
    start = ts("2025-02-01 08:00:00")
    rows = [
        (None, 1, 1, start, None, None),  # no id, no end, no scrap flag
        (5, 1, 1, start, start - dt.timedelta(minutes=1), False),  # ends before it starts
        (6, 1, 1, start, start + dt.timedelta(minutes=5), True),  # fine
        (6, 1, 1, start, start + dt.timedelta(minutes=5), True),  # exact repeat
    ]
    anomalies = P.production_run_anomalies(spark.createDataFrame(rows, PRODUKTION)).collect()
    got = sorted((r.produktionid or 0, r.reason) for r in anomalies)
    assert got == sorted([(0, "null_id"), (0, "null_end"), (0, "null_scrap"), (5, "end_before_start")])


def test_backfill_numbers_nulls_first_and_false_before_true(spark):
    s = ts("2025-02-01 08:00:00")
    e = s + dt.timedelta(minutes=30)
    rows = [
        (10, 1, 1, s, e, False),
        (None, 2, 1, s, e, True),
        (None, 2, 1, s, e, False),
        (None, 2, 1, s, e, None),
        (None, 1, 1, s, None, True),
        (None, 1, 1, s - dt.timedelta(days=3), e, True),
        (None, 1, 1, s - dt.timedelta(days=3), e, True),  # exact repeat, numbered once
    ]
    got = {
        (r.auftragpositionid, r.endzeit, r.ausschuss, r.startzeit): r.produktionid
        for r in L.backfill_run_ids(spark.createDataFrame(rows, PRODUKTION)).collect()
    }
    assert got == {
        (1, e, False, s): 10,
        (1, e, True, s - dt.timedelta(days=3)): 11,
        (1, None, True, s): 12,
        (2, e, None, s): 13,
        (2, e, False, s): 14,
        (2, e, True, s): 15,
    }


def test_reading_load_reasons_follow_their_order(spark):
    sensors = spark.createDataFrame([("12", "mqtt"), ("12", "MQTT"), ("7", "opcua")], SENSOR_DEFINITIONS)
    t0 = ts("2025-03-01 00:00:00")
    rows = [
        ("12", "mqtt", t0, 1),
        ("12", "mqtt", t0, 1),  # exact repeat: one row, accepted
        (" 12", "mqtt", t0, 5),  # padded address: unknown sensor
        ("012", "mqtt", t0, 5),  # leading zero: unknown sensor
        ("12", "MQTT", t0, 2),
        ("12", "MQTT", t0, 3),  # second version of a key: both rejected
        ("7", "opcua", None, 4),  # no time: null key, before anything else
        ("99", "opcua", t0, None),  # undefined sensor, null value
        ("7", "opcua", t0, None),  # null value is accepted
    ]
    result = L.load_measurements(spark.createDataFrame(rows, MEASUREMENTS), sensors)
    accepted = sorted((r.data_source, r.address, r.value) for r in result.accepted.collect())
    assert accepted == [("mqtt", "12", 1), ("opcua", "7", None)]
    rejected = sorted(
        (r.data_source, r.address, r.value if r.value is not None else -1, r.reason) for r in result.rejected.collect()
    )
    assert rejected == sorted(
        [
            ("mqtt", " 12", 5, "unknown_sensor"),
            ("mqtt", "012", 5, "unknown_sensor"),
            ("MQTT", "12", 2, "conflicting_key"),
            ("MQTT", "12", 3, "conflicting_key"),
            ("opcua", "7", 4, "null_key"),
            ("opcua", "99", -1, "unknown_sensor"),
        ]
    )


def test_gaps_match_consecutive_pairs_on_random_times(spark):
    """Random reading times (made up for the test), many near six-hour bucket edges."""
    import random

    rng = random.Random(8)
    base = ts("2025-01-01 00:00:00")
    rows = []
    for sensor in ("1", "2", "3"):
        t = base
        for _ in range(80):
            step = rng.choice([60, 3600, 6 * 3600, 6 * 3600 + 1, 6 * 3600 - 1, 9 * 3600, 30 * 3600])
            t = t + dt.timedelta(seconds=step)
            rows.append((sensor, "opcua", t, 1))
            if rng.random() < 0.1:
                rows.append((sensor, "opcua", t, 2))  # same instant again
    want = []
    for sensor in ("1", "2", "3"):
        times = sorted({r[2] for r in rows if r[0] == sensor})
        for a, b in zip(times, times[1:]):
            if (b - a).total_seconds() > 6 * 3600:
                want.append((sensor, a, b))
    got = sorted(
        (r.address, r.gap_start, r.gap_end) for r in Q.sensor_reading_gaps(spark.createDataFrame(rows, MEASUREMENTS)).collect()
    )
    assert got == sorted(want)


def test_backfill_order_matches_a_python_sort_on_random_runs(spark):
    """Random id-less runs (made up for the test) with ties in the leading columns and nulls."""
    import random

    rng = random.Random(4)
    base = ts("2025-02-01 06:00:00")
    rows = [(500, 1, 1, base, base, False)]
    for _ in range(400):
        start = base + dt.timedelta(minutes=rng.randrange(0, 3 * 24 * 60))
        end = None if rng.random() < 0.1 else start + dt.timedelta(minutes=rng.choice([5, 30]))
        scrap = rng.choice([None, False, True])
        rows.append((None, rng.randint(1, 5), rng.randint(1, 3), start, end, scrap))
    distinct = sorted(set(r for r in rows if r[0] is None), key=lambda r: (
        r[3],
        (r[4] is not None, r[4] or base),
        r[1],
        r[2],
        (r[5] is not None, bool(r[5])),
    ))
    want = {r[1:]: 501 + i for i, r in enumerate(distinct)}
    got = {
        (r.auftragpositionid, r.maschineid, r.startzeit, r.endzeit, r.ausschuss): r.produktionid
        for r in L.backfill_run_ids(spark.createDataFrame(rows, PRODUKTION)).collect()
        if r.produktionid > 500
    }
    assert got == want
