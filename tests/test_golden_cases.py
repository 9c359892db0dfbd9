"""Hand-built cases with known answers: quantile rules, midnight readings and a small plant.

Rows built in this file (names, addresses, padded or zero-prefixed ids, times) are made up
for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantlens.operators.quantiles import interpolated_stats, positional_stats
from plantlens.plans import production as P
from plantlens.plans import sensor_stats as S
from plantlens.sources.schemas import (
    AUFTRAG,
    AUFTRAG_POSITION,
    KUNDE,
    MASCHINE,
    MEASUREMENTS,
    PRODUKTION,
    ZAHNRADTYP,
)

# (values, count, mean, interpolated median, interpolated quartile, positional median, positional quartile)
QUANTILE_CASES = [
    ([10], 1, 10, 10, 10, 10, 10),
    ([20, 10], 2, 15, 15, 12.5, 15, 15),
    ([30, 10, 20], 3, 20, 20, 15, 20, 15),
    ([40, 10, 30, 20], 4, 25, 25, 17.5, 25, 20),
    ([10, 20, 30, 40, 50], 5, 30, 30, 20, 30, 25),
    ([10, 20, 30, 40, 50, 60], 6, 35, 35, 22.5, 35, 25),
    ([10, 10, 10, 50], 4, 20, 10, 10, 10, 10),
    ([None, 10, 20, 30], 4, 20, 20, 15, 15, 10),
    ([None], 1, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def quantile_rows(spark):
    rows = [(g, v) for g, case in enumerate(QUANTILE_CASES) for v in case[0]]
    return spark.createDataFrame(rows, "g int, value int")


def test_interpolated_and_positional_rules(quantile_rows):
    cont = {r.g: r for r in interpolated_stats(quantile_rows, ["g"]).collect()}
    pos = {r.g: r for r in positional_stats(quantile_rows, ["g"], with_sorted=True).collect()}
    for g, (values, n, mean, med_c, q_c, med_p, q_p) in enumerate(QUANTILE_CASES):
        assert cont[g]["count"] == n and pos[g]["count"] == n
        assert cont[g].avg_value == mean and pos[g].avg_value == mean
        assert (cont[g].median, cont[g].first_quartile) == (med_c, q_c), values
        assert (pos[g].median, pos[g].first_quartile) == (med_p, q_p), values
        assert pos[g].sorted == sorted(values, key=lambda v: (v is not None, v))


def test_rules_agree_on_medians_without_nulls(spark):
    rows = spark.range(0, 4000).select(
        (F.col("id") % 37).alias("g"), ((F.col("id") * 7919) % 1013).cast("int").alias("value")
    )
    cont = {r.g: r.median for r in interpolated_stats(rows, ["g"]).collect()}
    pos = {r.g: r.median for r in positional_stats(rows, ["g"]).collect()}
    assert cont == pos


def _t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


# (timestamp, in the closed period, day closed on the right, calendar day in the half-open month)
MIDNIGHT_CASES = [
    ("2020-02-29 23:59:59", False, None, None),
    ("2020-03-01 00:00:00", True, None, "2020-03-01"),
    ("2020-03-01 00:00:00.000001", True, "2020-03-01", "2020-03-01"),
    ("2020-03-01 12:00:00", True, "2020-03-01", "2020-03-01"),
    ("2020-03-02 00:00:00", True, "2020-03-01", "2020-03-02"),
    ("2020-03-31 00:00:00", True, "2020-03-30", "2020-03-31"),
    ("2020-03-31 00:00:01", False, "2020-03-31", "2020-03-31"),
    ("2020-04-01 00:00:00", False, "2020-03-31", None),
    ("2020-04-01 00:00:01", False, None, None),
]


def test_midnight_readings_land_on_the_right_day(spark):
    rows = [("1", "opcua", _t(ts), i) for i, (ts, *_rest) in enumerate(MIDNIGHT_CASES)]
    m = spark.createDataFrame(rows, MEASUREMENTS)
    period = S.sensor_period_stats(m, "2020-03-01 00:00:00", "2020-03-31 00:00:00").first()
    assert period["count"] == sum(1 for c in MIDNIGHT_CASES if c[1])
    daily = {
        r.day_interval.date().isoformat(): r["count"]
        for r in S.sensor_daily_stats(m, "2020-03-01", "2020-03-31").collect()
    }
    expected_daily = {}
    for _ts, _in, day, _cal in MIDNIGHT_CASES:
        if day:
            expected_daily[day] = expected_daily.get(day, 0) + 1
    assert daily == expected_daily
    calendar = {
        r.day.date().isoformat(): r["count"]
        for r in S.sensor_daily_stats_positional(m, "2020-03-01 00:00:00", "2020-04-01 00:00:00").collect()
    }
    expected_calendar = {}
    for _ts, _in, _day, cal in MIDNIGHT_CASES:
        if cal:
            expected_calendar[cal] = expected_calendar.get(cal, 0) + 1
    assert calendar == expected_calendar


@pytest.fixture(scope="module")
def plant(spark):
    d = dt.date.fromisoformat
    start = _t("2024-05-01 08:00:00")
    runs = [(1, 1, 1, 600, False), (2, 3, 1, 1200, False), (3, 2, 2, 90, False), (4, 5, 1, 3000, True),
            (5, 4, 2, 1800, False), (6, 1, 10, 3600, False)]
    return {
        "kunde": spark.createDataFrame([(1, "A", None, None), (2, "B", None, None), (3, "C", None, None)], KUNDE),
        "auftrag": spark.createDataFrame(
            [(1, 1, d("2024-04-01"), None, None), (2, 1, d("2024-04-01"), None, None),
             (3, 2, d("2024-04-15"), None, None), (4, 99, d("2024-04-20"), None, None)],
            AUFTRAG,
        ),
        "zahnradtyp": spark.createDataFrame(
            [(1, "spur", None, None), (2, "bevel", None, None), (3, "spur", None, None), (4, "worm", None, None)],
            ZAHNRADTYP,
        ),
        "maschine": spark.createDataFrame([(1, "M1", None), (2, "M2", None), (3, "M3", None)], MASCHINE),
        "auftrag_position": spark.createDataFrame(
            [(1, 1, 1, 5, None), (2, 1, 2, 7, None), (3, 3, 3, 9, None), (4, 3, 20, 11, None), (5, 2, 4, 13, None)],
            AUFTRAG_POSITION,
        ),
        "produktion": spark.createDataFrame(
            [(i, line, m, start, start + dt.timedelta(seconds=s), scrap) for i, line, m, s, scrap in runs]
            + [(1, 1, 1, start, start + dt.timedelta(seconds=600), False)],  # an exact repeat, counted once
            PRODUKTION,
        ),
    }


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_production_reports_on_a_small_plant(plant):
    trace = P.production_trace(plant["produktion"], plant["maschine"], plant["auftrag_position"], plant["zahnradtyp"])
    assert _rows(trace) == sorted([(1, "M1", "spur"), (2, "M1", "spur"), (3, "M2", "bevel"), (4, "M1", "worm")])
    load = [tuple(r) for r in P.machine_load(plant["maschine"], plant["produktion"]).collect()]
    assert load == [(1, "M1", 3), (2, "M2", 2), (3, "M3", 0)]
    mean = P.mean_production_time(plant["produktion"], plant["auftrag_position"], plant["zahnradtyp"])
    assert _rows(mean) == sorted([("spur", 30.0), ("bevel", 1.5)])


def test_random_groups_match_python_formulas(spark):
    """Random groups (made up for the test) with nulls and repeats against the rules written in Python."""
    import math
    import random

    rng = random.Random(5)
    rows = []
    for g in range(60):
        for _ in range(rng.randint(1, 40)):
            rows.append((g, None if rng.random() < 0.15 else rng.randint(-3, 12)))
    df = spark.createDataFrame(rows, "g int, value int")

    def mean_present(a, b):
        present = [x for x in (a, b) if x is not None]
        return sum(present) / len(present) if present else None

    def interpolated(vals, p):
        if not vals:
            return None
        r = p * (len(vals) - 1)
        lo, hi = math.floor(r), math.ceil(r)
        return vals[lo] + (vals[hi] - vals[lo]) * (r - lo)

    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    pos = {r.g: r for r in positional_stats(df, ["g"]).collect()}
    cont = {r.g: r for r in interpolated_stats(df, ["g"]).collect()}
    for g, values in groups.items():
        n = len(values)
        s = sorted(values, key=lambda v: (v is not None, v if v is not None else 0))

        def at(i, s=s, n=n):
            return s[i] if 0 <= i < n else None

        assert pos[g].median == mean_present(at(n // 2), at(math.ceil(n / 2) - 1))
        assert pos[g].first_quartile == mean_present(at(n // 4), at(math.ceil(n / 4)))
        present = sorted(v for v in values if v is not None)
        for got, p in ((cont[g].median, 0.5), (cont[g].first_quartile, 0.25)):
            want = interpolated(present, p)
            assert (got is None and want is None) or abs(got - want) < 1e-9
