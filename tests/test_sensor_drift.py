"""Weekly sensor drift against reference SQL, and the week boundary on hand-built rows.

Rows built in this file (names, addresses, padded or zero-prefixed ids, times) are made up
for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, duck_rows, scale_dir, spark_rows

from plantlens.plans import sensor_drift as D
from plantlens.sources.schemas import MEASUREMENTS


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, request):
    con = request.getfixturevalue("duck_sf001" if scale == "sf0.01" else "duck_odd")
    assert_same_rows(spark_rows(D.sensor_value_drift_job(spark, scale_dir(scale))), duck_rows(con, D.SENSOR_VALUE_DRIFT_SQL))


def test_weeks_start_on_monday_and_drift_is_flagged(spark):
    t = dt.datetime
    rows = [("1", "opcua", t(2025, 1, 5, 23, 59), 100)]  # a Sunday: week of Monday 2024-12-30
    rows += [("1", "opcua", t(2025, 1, 6) + dt.timedelta(days=d), 100 + d % 2) for d in range(28)]  # baseline near 100
    rows += [("1", "opcua", t(2025, 2, 10, h), 150) for h in range(5)]  # a week at 150
    drift = {r.week: r for r in D.sensor_value_drift(spark.createDataFrame(rows, MEASUREMENTS)).collect()}
    assert min(drift) == dt.date(2024, 12, 30)
    assert drift[dt.date(2025, 2, 10)].drifted
    assert not drift[dt.date(2025, 1, 6)].drifted
