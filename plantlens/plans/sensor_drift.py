"""Weekly drift of each sensor against its own first weeks.

A sensor that slowly drifts - a worn probe, a shifted calibration - keeps
reporting plausible values, so range checks miss it. This report compares
every calendar week (weeks start on Monday) of a sensor with the sensor's
baseline, its first ``baseline_weeks`` weeks with readings, and flags weeks
whose interpolated median moved by more than ``tolerance`` times the
baseline median.

Plan shape: readings are reduced to (sensor, week, value) -> count, a
partially aggregated table bounded by distinct values per week. Weekly and
baseline statistics are computed from it with frequency-weighted exact
percentiles, so the busiest sensor costs no more than any other and no join
ever meets raw readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.functions.columns import ratio
from plantlens.plans.sensor_stats import SENSOR, distinct_readings
from plantlens.sources.tables import read_table

BASELINE_WEEKS = 4
TOLERANCE = 0.2

SENSOR_VALUE_DRIFT_SQL = """
WITH r AS (
    SELECT DISTINCT address, data_source, "timestamp", value, CAST(date_trunc('week', "timestamp") AS DATE) AS week
    FROM measurements
    WHERE "timestamp" IS NOT NULL AND data_source IS NOT NULL AND address IS NOT NULL
),
f AS (SELECT data_source, address, min(week) AS first_week FROM r GROUP BY data_source, address),
b AS (
    SELECT r.data_source, r.address, avg(r.value) AS baseline_avg,
           CAST(quantile_cont(r.value, 0.5) AS DOUBLE) AS baseline_median
    FROM r JOIN f ON r.data_source = f.data_source AND r.address = f.address
    WHERE r.week < CAST(f.first_week + INTERVAL 28 DAY AS DATE)
    GROUP BY r.data_source, r.address
),
w AS (
    SELECT data_source, address, week, count(*) AS readings, avg(value) AS avg_value,
           CAST(quantile_cont(value, 0.5) AS DOUBLE) AS median
    FROM r GROUP BY data_source, address, week
)
SELECT w.data_source, w.address, w.week, w.readings, w.avg_value, w.median, b.baseline_avg, b.baseline_median,
       w.median - b.baseline_median AS median_shift,
       coalesce(abs(w.median - b.baseline_median) > 0.2 * abs(b.baseline_median), false) AS drifted
FROM w JOIN b ON w.data_source = b.data_source AND w.address = b.address
"""


def week_start(ts: str | Column) -> Column:
    """The Monday starting the calendar week of a zoneless timestamp, as a date."""
    day = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))


def _weighted_stats(counts: DataFrame, keys: list[str], prefix: str = "") -> DataFrame:
    v, c = F.col("value"), F.col("_c")
    return counts.groupBy(*keys).agg(
        F.sum(c).alias(f"{prefix}readings"),
        ratio(F.sum(F.when(v.isNotNull(), v.cast("long") * c)), F.sum(F.when(v.isNotNull(), c))).alias(
            f"{prefix}avg_value"
        ),
        F.percentile(v, 0.5, c).cast("double").alias(f"{prefix}median"),
    )


def sensor_value_drift(
    measurements: DataFrame, baseline_weeks: int = BASELINE_WEEKS, tolerance: float = TOLERANCE
) -> DataFrame:
    """Per sensor and week: readings, mean and median against the sensor's baseline weeks, and a drift flag."""
    ts = F.col("timestamp")
    rows = distinct_readings(
        measurements.where(ts.isNotNull() & F.col("data_source").isNotNull() & F.col("address").isNotNull())
    )
    counts = (
        rows.withColumn("week", week_start(ts))
        .groupBy(*SENSOR, "week", "value")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    weekly = _weighted_stats(counts, [*SENSOR, "week"])
    first = counts.groupBy(*SENSOR).agg(F.min("week").alias("_first"))
    in_baseline = counts.join(first, SENSOR).where(
        F.col("week") < F.date_add(F.col("_first"), 7 * baseline_weeks)
    )
    baseline = _weighted_stats(in_baseline, SENSOR, prefix="baseline_")
    shift = F.col("median") - F.col("baseline_median")
    drifted = F.coalesce(F.abs(shift) > F.lit(tolerance) * F.abs(F.col("baseline_median")), F.lit(False))
    return weekly.join(baseline.select(*SENSOR, "baseline_avg_value", "baseline_median"), SENSOR).select(
        *SENSOR,
        "week",
        "readings",
        "avg_value",
        "median",
        F.col("baseline_avg_value").alias("baseline_avg"),
        "baseline_median",
        shift.alias("median_shift"),
        drifted.alias("drifted"),
    )


def sensor_value_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_value_drift(read_table(spark, root, "measurements"))
