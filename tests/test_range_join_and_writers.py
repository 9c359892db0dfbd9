"""Range join against the computed-day plan, and by-name appends to typed tables.

Rows built in this file (names, addresses, padded or zero-prefixed ids, times) are made up
for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, scale_dir, spark_rows
from pyspark.sql import functions as F

from plantlens.operators.quantiles import interpolated_stats
from plantlens.operators.range_join import range_join
from plantlens.plans import sensor_stats as S
from plantlens.sources.schemas import AUFTRAG
from plantlens.sources.tables import read_table
from plantlens.sources.writers import align_to_schema, append_rows, create_table, insert_values, replace_table


def test_range_join_to_days_equals_computed_days(spark):
    m = read_table(spark, scale_dir("odd"), "measurements")
    days = spark.range(0, 31).select(
        F.date_add(F.lit("2025-03-01").cast("date"), F.col("id").cast("int")).cast("timestamp_ntz").alias("d")
    ).withColumn("d_end", F.timestamp_add("DAY", F.lit(1), F.col("d")))
    joined = range_join(S.distinct_readings(m), "timestamp", days, "d", "d_end", closed="right", bucket_minutes=360)
    via_join = interpolated_stats(joined.withColumnRenamed("d", "day_interval"), ["day_interval", "data_source", "address"])
    assert_same_rows(spark_rows(via_join), spark_rows(S.sensor_daily_stats(m)))


def test_range_join_handles_overlapping_and_irregular_intervals(spark):
    t = dt.datetime
    points = spark.createDataFrame(
        [(1, t(2025, 3, 1, 8, 0)), (2, t(2025, 3, 1, 9, 30)), (3, t(2025, 3, 2, 0, 0)), (4, None)], "p int, ts timestamp_ntz"
    )
    spans = spark.createDataFrame(
        [("a", t(2025, 3, 1, 8, 0), t(2025, 3, 1, 10, 0)), ("b", t(2025, 3, 1, 9, 0), t(2025, 3, 2, 0, 0)),
         ("c", t(2025, 3, 1, 7, 0), t(2025, 3, 1, 8, 0))],
        "name string, lo timestamp_ntz, hi timestamp_ntz",
    )
    right = sorted((r.p, r.name) for r in range_join(points, "ts", spans, "lo", "hi", bucket_minutes=30).collect())
    assert right == [(1, "c"), (2, "a"), (2, "b"), (3, "b")]
    left = sorted((r.p, r.name) for r in range_join(points, "ts", spans, "lo", "hi", closed="left").collect())
    assert left == [(1, "a"), (2, "a"), (2, "b")]


def test_appends_match_columns_by_name(spark, tmp_path):
    path = str(tmp_path / "auftrag")
    create_table(spark, path, AUFTRAG)
    assert spark.read.parquet(path).count() == 0
    d = dt.date(2025, 1, 2)
    swapped = spark.createDataFrame([(d, 7, 70)], "bestelldatum date, kundeid long, auftragid long")
    append_rows(swapped, path, AUFTRAG)
    insert_values(spark, [(71, None, d, d, None)], path, AUFTRAG)
    got = sorted(tuple(r) for r in spark.read.schema(AUFTRAG).parquet(path).collect())
    assert got == [(70, 7, d, None, None), (71, None, d, d, None)]
    with pytest.raises(ValueError):
        align_to_schema(swapped.withColumn("unexpected", F.lit(1)), AUFTRAG)
    replace_table(spark.read.schema(AUFTRAG).parquet(path).where("auftragid = 70"), str(tmp_path / "copy"))
    replace_table(spark.read.schema(AUFTRAG).parquet(path).where("auftragid = 70"), str(tmp_path / "copy"))
    assert spark.read.parquet(str(tmp_path / "copy")).count() == 1


@pytest.mark.parametrize("closed", ["right", "left"])
def test_range_join_matches_a_nested_loop_on_random_rows(spark, closed):
    """Random points and intervals, made up for the test, against every pair checked in Python."""
    import random

    rng = random.Random(3)
    base = dt.datetime(2025, 3, 1)
    points = [(i, base + dt.timedelta(minutes=rng.randrange(0, 3000))) for i in range(200)]
    spans = []
    for j in range(60):
        lo = base + dt.timedelta(minutes=rng.randrange(0, 3000))
        spans.append((j, lo, lo + dt.timedelta(minutes=rng.choice([0, 1, 30, 59, 60, 61, 400]))))
    p_df = spark.createDataFrame(points, "p int, ts timestamp_ntz")
    s_df = spark.createDataFrame(spans, "s int, lo timestamp_ntz, hi timestamp_ntz")
    got = sorted((r.p, r.s) for r in range_join(p_df, "ts", s_df, "lo", "hi", closed=closed).collect())

    def inside(t, lo, hi):
        return lo < t <= hi if closed == "right" else lo <= t < hi

    want = sorted((p, s) for p, t in points for s, lo, hi in spans if inside(t, lo, hi))
    assert got == want
