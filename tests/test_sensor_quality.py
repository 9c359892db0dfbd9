"""Sensor data-quality reports against reference SQL, and the approximate queries against exact ones."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck_rows, scale_dir, spark_rows

from plantlens.plans import sensor_quality as Q
from plantlens.plans import sensor_stats as S

CASES = [
    (Q.sensor_period_reading_counts_job, Q.SENSOR_PERIOD_READING_COUNTS_SQL),
    (Q.sensor_daily_reading_counts_job, Q.SENSOR_DAILY_READING_COUNTS_SQL),
    (Q.sensor_null_readings_job, Q.SENSOR_NULL_READINGS_SQL),
    (Q.sensor_out_of_range_values_job, Q.SENSOR_OUT_OF_RANGE_VALUES_SQL),
    (Q.sensor_reading_span_job, Q.SENSOR_READING_SPAN_SQL),
    (Q.sensor_reading_gaps_job, Q.SENSOR_READING_GAPS_SQL),
    (Q.measurements_key_audit_job, Q.MEASUREMENTS_KEY_AUDIT_SQL),
    (Q.sensor_definitions_key_audit_job, Q.SENSOR_DEFINITIONS_KEY_AUDIT_SQL),
    (Q.measurements_orphan_readings_job, Q.MEASUREMENTS_ORPHAN_READINGS_SQL),
    (Q.sensor_reporting_rate_job, Q.SENSOR_REPORTING_RATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale, request):
    con = request.getfixturevalue("duck_sf001" if scale == "sf0.01" else "duck_odd")
    assert_same_rows(spark_rows(job(spark, scale_dir(scale))), duck_rows(con, sql))


def test_reading_counts_are_ordered_busiest_first(spark):
    rows = Q.sensor_period_reading_counts_job(spark, scale_dir("sf0.01")).collect()
    counts = [r.readings for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_daily_reading_counts_cover_every_sensor_and_day(spark, duck_sf001):
    sensors = duck_sf001.execute("SELECT count(*) FROM (SELECT DISTINCT data_source, address FROM sensor_definitions)").fetchone()[0]
    assert Q.sensor_daily_reading_counts_job(spark, scale_dir("sf0.01")).count() == sensors * 91


def test_daily_active_sensors_within_five_percent(spark, duck_sf001):
    exact = dict(
        duck_sf001.execute(
            'SELECT CAST("timestamp" AS DATE), count(DISTINCT (coalesce(data_source, chr(0)), address)) '
            'FROM measurements WHERE "timestamp" IS NOT NULL GROUP BY 1'
        ).fetchall()
    )
    approx = {r.day: r.active_sensors for r in Q.daily_active_sensors_approx_job(spark, scale_dir("sf0.01")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, (day, approx[day], n)


def test_approximate_quantiles_within_rank_bound(spark, duck_sf001):
    exact = {(r[0], r[1]): r for r in duck_rows(duck_sf001, S.SENSOR_PERIOD_STATS_SQL)}
    values = {}
    sql = """
        SELECT data_source, address, value FROM (SELECT DISTINCT * FROM measurements
        WHERE "timestamp" BETWEEN TIMESTAMP '2025-03-01' AND TIMESTAMP '2025-03-31') WHERE value IS NOT NULL
    """
    for ds, addr, v in duck_sf001.execute(sql).fetchall():
        values.setdefault((ds, addr), []).append(v)
    rows = S.sensor_period_stats_approx_job(spark, scale_dir("sf0.01")).collect()
    assert len(rows) == len(exact)
    for r in rows:
        e = exact[(r.data_source, r.address)]
        assert r["count"] == e[2] and abs(r.avg_value - e[3]) < 1e-6
        vs = sorted(values.get((r.data_source, r.address), []))
        m = len(vs)
        for got, p in ((r.median, 0.5), (r.first_quartile, 0.25)):
            if m == 0:
                assert got is None
                continue
            positions = [i for i, x in enumerate(vs) if x == got]
            assert positions, got
            best = min(abs(i - p * (m - 1)) for i in positions)
            assert best <= 0.01 * m + 1
