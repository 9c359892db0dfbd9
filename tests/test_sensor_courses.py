"""Even series, unusual readings and forecasts against reference SQL, hand-made cases and the error they may have."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, duck_rows, scale_dir, spark_rows
from pyspark.sql import functions as F

from plantlens.plans import sensor_courses as C
from plantlens.sources.schemas import SCHEMAS

CASES = [(C.sensor_regular_series_job, C.SENSOR_REGULAR_SERIES_SQL), (C.sensor_value_anomalies_job, C.SENSOR_VALUE_ANOMALIES_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale, request):
    con = request.getfixturevalue("duck_sf001" if scale == "sf0.01" else "duck_odd")
    assert_same_rows(spark_rows(job(spark, scale_dir(scale))), duck_rows(con, sql))


def readings(spark, rows):
    return spark.createDataFrame([("1", source, at, value) for source, at, value in rows], SCHEMAS["measurements"])


def test_series_between_readings_and_across_midnight(spark):
    at = lambda day, hour, minute=0: dt.datetime(2025, 1, day, hour, minute)
    rows = [
        ("a", at(1, 0, 10), 10), ("a", at(1, 0, 25), 40), ("a", at(1, 1), 7), ("a", at(1, 1), 9), ("a", at(1, 1), None),
        ("a", at(1, 7), 20), ("a", at(1, 13, 1), 30), ("a", at(1, 23), 0), ("a", at(2, 1), 80), ("b", at(1, 0), 1), (None, at(1, 0, 20), 500),
    ]
    sensors = spark.createDataFrame([("1", "a"), ("1", "a"), ("1", "idle")], SCHEMAS["sensor_definitions"])
    found = C.sensor_regular_series(readings(spark, rows), sensors, "2025-01-01 00:00:00", "2025-01-02 02:00:00").collect()
    assert len(found) == 2 * 105
    value = {row["instant"]: row["value"] for row in found if row["data_source"] == "a"}
    assert value[at(1, 0)] is None and value[at(1, 0, 15)] == 20 and value[at(1, 1)] == 8
    assert value[at(1, 4)] == 14 and value[at(1, 7)] == 20 and value[at(1, 10)] is None
    assert value[at(2, 0)] == 40 and value[at(2, 0, 30)] == 60 and value[at(2, 1)] == 80 and value[at(2, 1, 15)] is None
    assert all(row["value"] is None for row in found if row["data_source"] == "idle")


def test_series_across_weeks_with_repeats_and_unlisted_sensors(spark):
    at = lambda day, hour, minute=0: dt.datetime(2025, 1, day, hour, minute)
    rows = [
        ("a", at(7, 22), 10), ("a", at(8, 2), 50), ("a", at(8, 5), 6), ("a", at(8, 5), 9), ("a", at(8, 5), 9), ("a", at(8, 5), 12),
        ("a", at(15, 1), 7), ("unlisted", at(8, 1), 3), (None, at(8, 1), 4),
    ]
    sensors = spark.createDataFrame([("1", "a"), ("1", None)], "address string, data_source string")
    found = C.sensor_regular_series(readings(spark, rows), sensors, "2025-01-01 00:00:00", "2025-01-15 01:00:00").collect()
    assert len(found) == len({(row["data_source"], row["instant"]) for row in found}) == 2 * (14 * 96 + 5)
    value = {row["instant"]: row["value"] for row in found if row["data_source"] == "a"}
    assert value[at(7, 21, 45)] is None and value[at(7, 23)] == 20 and value[at(8, 0)] == 30 and value[at(8, 1)] == 40
    assert value[at(8, 5)] == 9 and value[at(8, 5, 15)] is None and value[at(15, 0, 45)] is None and value[at(15, 1)] == 7
    assert all(row["value"] is None for row in found if row["data_source"] is None)


def test_series_moves_readings_to_their_step_once(spark):
    sensors = spark.createDataFrame([("1", "a")], SCHEMAS["sensor_definitions"])
    series = C.sensor_regular_series(readings(spark, [("a", dt.datetime(2025, 1, 1), 1)]), F.broadcast(sensors))
    plan = series._jdf.queryExecution().executedPlan().toString()
    # Distinct readings, steps and weeks, and the sensor list for each of its two uses.
    assert plan.count("Exchange hashpartitioning") <= 5


def test_unusual_readings_by_hand(spark):
    at = lambda minute, hour=5: dt.datetime(2025, 1, 1, hour, minute)
    rows = [(None, at(k), value) for k, value in enumerate([10, 10, 12, 14, 40])] + [(None, at(4), 40), ("a", at(9), 40), (None, at(0, 6), 40)]
    (row,) = C.sensor_value_anomalies(readings(spark, rows)).collect()
    assert tuple(row) == (None, "1", at(4), 40, 12.0, 2.0, 14.0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_the_mean(spark, scale, request):
    con = request.getfixturevalue("duck_sf001" if scale == "sf0.01" else "duck_odd")
    forecast = C.sensor_value_forecast_job(spark, scale_dir(scale)).toArrow()
    assert forecast.column("forecast_value").null_count == 0
    con.register("forecast", forecast)
    valid = """(SELECT DISTINCT m.* FROM measurements m JOIN sensor_definitions USING (data_source, address)
                WHERE "timestamp" IS NOT NULL AND value BETWEEN 1 AND 1000)"""
    ((sensors, rows, error, plain),) = con.execute(f"""
        WITH p AS (SELECT data_source, address, avg(value) AS mean FROM {valid} WHERE "timestamp" < TIMESTAMP '2025-03-15' GROUP BY ALL),
        h AS (SELECT data_source, address, date_trunc('hour', "timestamp") AS window_start, avg(value) AS v FROM {valid} GROUP BY ALL)
        SELECT (SELECT count(*) FROM p), (SELECT count(*) FROM forecast), avg(abs(v - forecast_value)), avg(abs(v - mean))
        FROM forecast JOIN h USING (data_source, address, window_start) JOIN p USING (data_source, address)
    """).fetchall()
    con.unregister("forecast")
    assert rows == sensors * 408 and error <= 0.65 * plain
