"""Results do not depend on the session time zone: all times are zoneless wall-clock values."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, scale_dir, spark_rows

from plantlens.plans import machine_time as M
from plantlens.plans import sensor_stats as S

JOBS = [
    S.sensor_hourly_stats_job,
    S.sensor_daily_stats_job,
    S.source_daily_stats_job,
    M.machine_busy_periods_job,
    M.machine_daily_utilization_job,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_any_session_zone(spark, job):
    root = scale_dir("sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = spark_rows(job(spark, root))
    try:
        for zone in ("America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert_same_rows(spark_rows(job(spark, root)), expected)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_wider_windows_partition_every_reading(spark):
    from plantlens.sources.tables import read_table

    m = read_table(spark, scale_dir("odd"), "measurements")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        wide = S.sensor_hourly_stats(m, width_hours=3)
        starts = {r.window_start for r in wide.select("window_start").distinct().collect()}
        assert all(s.minute == 0 and (s.hour % 3) == 0 for s in starts)
        total = wide.agg({"count": "sum"}).first()[0]
        assert total == S.distinct_readings(m.where("timestamp IS NOT NULL")).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
