"""Sensor statistics against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck_rows, scale_dir, spark_rows

from plantlens.plans import sensor_stats as S

CASES = [
    (S.sensor_period_stats_job, S.SENSOR_PERIOD_STATS_SQL),
    (S.sensor_daily_stats_job, S.SENSOR_DAILY_STATS_SQL),
    (S.sensor_period_stats_positional_job, S.SENSOR_PERIOD_STATS_POSITIONAL_SQL),
    (S.sensor_daily_stats_positional_job, S.SENSOR_DAILY_STATS_POSITIONAL_SQL),
    (S.sensor_hourly_stats_job, S.SENSOR_HOURLY_STATS_SQL),
    (S.source_daily_stats_job, S.SOURCE_DAILY_STATS_SQL),
    (S.sensor_stats_method_comparison_job, S.SENSOR_STATS_METHOD_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale, request):
    con = request.getfixturevalue("duck_sf001" if scale == "sf0.01" else "duck_odd")
    assert_same_rows(spark_rows(job(spark, scale_dir(scale))), duck_rows(con, sql))
