"""Statistics from stored value counts against reference SQL, raw readings and a day that is written again."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from conftest import assert_same_rows, duck_rows, scale_dir, spark_rows

from plantlens.operators.quantiles import interpolated_stats
from plantlens.plans import value_counts as V
from plantlens.sources.schemas import SCHEMAS
from plantlens.sources.writers import read_back


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trailing_stats_match_reference_sql(spark, scale, request):
    con = request.getfixturevalue("duck_sf001" if scale == "sf0.01" else "duck_odd")
    assert_same_rows(spark_rows(V.sensor_trailing_stats_job(spark, scale_dir(scale))), duck_rows(con, V.SENSOR_TRAILING_STATS_SQL))


def readings_of(spark, days, seed):
    rng = random.Random(seed)
    rows = [
        (rng.choice("12"), rng.choice(["a", None]), dt.datetime(2025, 1, day, rng.randint(0, 23), rng.randint(0, 59)), rng.choice([None, *range(9)]))
        for day in days for _ in range(40)
    ]
    return spark.createDataFrame(rows + rows[:5], SCHEMAS["measurements"])


def test_periods_come_from_stored_counts_and_late_days_replace_their_own(spark, tmp_path):
    path = str(tmp_path / "counts")
    first, late = readings_of(spark, range(1, 11), 1), readings_of(spark, [4], 2)
    V.write_value_counts(first, path)
    fourth = first.where("to_date(timestamp) = DATE'2025-01-04'")
    V.write_value_counts(fourth.unionByName(late), path)
    stats = V.period_stats(read_back(spark, path, V.VALUE_COUNTS), "2025-01-03", "2025-01-07")
    raw = first.unionByName(late).distinct().where("to_date(timestamp) BETWEEN DATE'2025-01-03' AND DATE'2025-01-07'")
    assert_same_rows(spark_rows(stats), spark_rows(interpolated_stats(raw, V.SENSOR)))


def test_windows_cross_blocks_and_days_without_readings(spark):
    day = lambda k: dt.date(1970, 1, 1) + dt.timedelta(days=k)
    rows = [("a", "1", k % 7, 1 + k % 3, day(k)) for k in range(20) if k not in (4, 5, 6, 7, 13)]
    found = {row.day: row["count"] for row in V.trailing_stats(spark.createDataFrame(rows, V.VALUE_COUNTS), 4).collect()}
    assert found == {r[4]: sum(o[3] for o in rows if 0 <= (r[4] - o[4]).days < 4) for r in rows}


def test_counts_are_shuffled_for_two_blocks_not_for_each_window(spark):
    """However long the windows are, a count goes to two blocks and every window keeps its exact statistics."""
    day = lambda k: dt.date(1970, 1, 1) + dt.timedelta(days=k)
    rows = [("a", None, k % 5 if k % 3 else None, 1, day(k)) for k in range(0, 3000, 7)]
    stats = V.trailing_stats(spark.createDataFrame(rows, V.VALUE_COUNTS), 1000)
    assert stats._jdf.queryExecution().optimizedPlan().toString().count("Generate") == 1
    found = {row.day: row for row in stats.collect()}
    assert len(found) == len(rows)
    for end in (rows[0][4], rows[200][4], rows[-1][4]):
        window = [r[2] for r in rows if 0 <= (end - r[4]).days < 1000]
        present = [v for v in window if v is not None]
        assert found[end]["count"] == len(window)
        assert found[end].median == (statistics.median(present) if present else None)
