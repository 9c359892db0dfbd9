"""The course of each sensor over time: an even series, what it usually reports, and what it will report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, from_wall_micros, hour_start, ts_literal, wall_micros
from plantlens.plans.sensor_quality import defined_sensors
from plantlens.plans.sensor_stats import READING, SENSOR, distinct_readings
from plantlens.sources.tables import read_table
from plantlens.sources.writers import stored

SERIES_START = "2025-01-01 00:00:00"
SERIES_END = "2025-04-01 00:00:00"
FORECAST_START = "2025-03-15 00:00:00"
FORECAST_LAST_HOUR = "2025-03-31 23:00:00"

#: Readings that an hour of the day needs before its own mean counts as much as the sensor's.
PRIOR_READINGS = 2.0

# -- reference SQL (DuckDB dialect); the tests compare the jobs with it --

SENSOR_REGULAR_SERIES_SQL = """
WITH s AS (SELECT DISTINCT data_source, address FROM sensor_definitions),
r AS (
    SELECT data_source, address, "timestamp" AS t, avg(value) AS v
    FROM (SELECT DISTINCT * FROM measurements WHERE "timestamp" IS NOT NULL AND value IS NOT NULL)
    GROUP BY data_source, address, t
),
g AS (
    SELECT s.*, i.instant
    FROM s, (SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-04-01', INTERVAL 15 MINUTE)) AS instant) i
),
b AS (
    SELECT g.*, r.t AS t0, r.v AS v0 FROM g ASOF LEFT JOIN r
    ON g.data_source = r.data_source AND g.address = r.address AND g.instant >= r.t
),
a AS (
    SELECT b.*, r.t AS t1, r.v AS v1 FROM b ASOF LEFT JOIN r
    ON b.data_source = r.data_source AND b.address = r.address AND b.instant <= r.t
)
SELECT instant, data_source, address,
       CASE WHEN t0 = instant THEN v0
            WHEN epoch_us(t1) - epoch_us(t0) <= 21600000000
            THEN v0 + (v1 - v0) * (epoch_us(instant) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)) END AS value
FROM a
"""

SENSOR_VALUE_ANOMALIES_SQL = """
WITH r AS (SELECT DISTINCT * FROM measurements WHERE "timestamp" IS NOT NULL AND value IS NOT NULL),
m AS (SELECT *, median(value) OVER (PARTITION BY data_source, address, hour("timestamp")) AS usual_value FROM r),
s AS (
    SELECT *, greatest(median(abs(value - usual_value)) OVER (PARTITION BY data_source, address, hour("timestamp")), 1) AS spread
    FROM m
)
SELECT data_source, address, "timestamp", value, usual_value, spread, (value - usual_value) / spread AS deviation
FROM s WHERE abs(value - usual_value) > 6 * spread
"""


def _same_group(columns: list[str]) -> Column:
    """Each column equal to the one of its name after an underscore, nulls included."""
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return same


# -- an even series --


def sensor_regular_series(
    measurements: DataFrame,
    sensor_definitions: DataFrame,
    start: str = SERIES_START,
    end: str = SERIES_END,
    step_minutes: int = 15,
    longest_gap_hours: int = 6,
) -> DataFrame:
    """One value per defined sensor and instant, every ``step_minutes`` from ``start`` to ``end``, both included.

    The value is the reading at the instant, or lies on the straight line
    between the last reading before and the first after it; it is null where
    one is missing or they are more than ``longest_gap_hours`` apart. Readings
    of one sensor at one time count as their mean.

    Of all readings within a step only the first and the last can be next to
    an instant. Distinct readings are dealt out once by sensor and step to find
    these. Steps are then matched week by week: a reading further away than the
    longest gap can't matter, so each week also gets the steps around it within
    that gap, and no task sees more of a sensor than that. Instants are only
    made there, between each step with readings and the next.
    """
    sensors = defined_sensors(sensor_definitions)
    step, gap = step_minutes * MICROS_PER_MINUTE, longest_gap_hours * MICROS_PER_HOUR
    around = -(-gap // step) + 1
    origin = wall_micros(ts_literal(start))

    usable = measurements.select(*READING).where(F.col("timestamp").isNotNull() & F.col("value").isNotNull())
    near = usable.where(
        (F.col("timestamp") >= ts_literal(start) - F.expr(f"INTERVAL {longest_gap_hours} HOURS"))
        & (F.col("timestamp") <= ts_literal(end) + F.expr(f"INTERVAL {longest_gap_hours} HOURS"))
    )
    known = near.distinct().join(sensors, SENSOR, "left_semi").select(*SENSOR, (wall_micros("timestamp") - origin).alias("t"), "value")
    # Dealt out after distinct(), so copies of one reading don't pile up; the mean and both ends of a step need no other shuffle.
    dealt = known.withColumn("step", F.floor(F.col("t") / step)).repartition(*SENSOR, "step")
    point = F.struct("t", F.avg("value").over(Window.partitionBy(*SENSOR, "step", "t")).alias("v"))
    ends = dealt.select(*SENSOR, "step", point.alias("point")).groupBy(*SENSOR, "step").agg(F.min("point").alias("first"), F.max("point").alias("last"))
    steps = ends.select(*SENSOR, "step", *(F.col(side)[c].alias(f"{side}_{c}") for side in ("first", "last") for c in ("t", "v")))

    per_week = 7 * MICROS_PER_DAY // step
    last_step = F.floor((wall_micros(ts_literal(end)) - origin) / step)

    def week(step_number: Column) -> Column:
        return F.floor(step_number / F.lit(per_week))

    weeks = F.sequence(F.greatest(week(F.col("step") - around), F.lit(0)), F.least(week(F.col("step") + around), week(last_step)))
    spread = steps.select("*", F.explode(weeks).alias("week"))
    # Each week of a sensor opens with a step without readings, before all others.
    opening = sensors.select(*SENSOR, F.explode(F.sequence(F.lit(0).cast("long"), week(last_step))).alias("week"))
    opening = opening.withColumn("step", F.col("week") * per_week - around - 1)

    own = Window.partitionBy(*SENSOR, "week").orderBy("step")
    following = [F.lead(c).over(own).alias(f"next_{c}") for c in ("step", "first_t", "first_v")]
    pairs = spread.unionByName(opening, allowMissingColumns=True).select("*", *following)
    # The instants after this step's start, up to the next step's; least() skips the null that follows the last step.
    pairs = pairs.withColumn("from", F.greatest(F.col("step") + 1, F.col("week") * per_week))
    pairs = pairs.withColumn("to", F.least("next_step", (F.col("week") + 1) * per_week - 1, last_step)).where(F.col("from") <= F.col("to"))
    met = pairs.select("*", F.explode(F.sequence("from", "to")).alias("k"))
    at = F.col("k") * step
    t0, v0, t1, v1 = (F.col(c) for c in ("last_t", "last_v", "next_first_t", "next_first_v"))
    between = v0 + (v1 - v0) * (at - t0) / (t1 - t0)
    value = F.when(t1 == at, v1).when(t1 - t0 <= gap, between)
    return met.select(from_wall_micros(origin + at).alias("instant"), *SENSOR, value.alias("value"))


# -- readings far from the usual --


def sensor_value_anomalies(measurements: DataFrame, limit: float = 6.0) -> DataFrame:
    """Readings more than ``limit`` spreads away from what their sensor usually reports at that hour of the day.

    Usual is the median of all its readings at that hour, the spread their
    median distance from it, at least 1. Both medians come from counts per
    value, which partial aggregates shrink before any shuffle; the readings
    themselves only meet the short list of values that are too far away.
    """
    readings = measurements.select(*READING).where(F.col("timestamp").isNotNull() & F.col("value").isNotNull())
    readings = readings.withColumn("hour", F.hour("timestamp"))
    group = [*SENSOR, "hour"]
    counts = stored(readings.distinct().groupBy(*group, "value").agg(F.count("*").alias("n")), "value-counts")
    other = {c: f"_{c}" for c in group}
    usual = counts.groupBy(*group).agg(F.percentile("value", 0.5, F.col("n")).alias("usual_value")).withColumnsRenamed(other)
    apart = counts.join(usual, _same_group(group)).select(*counts.columns, "usual_value", F.abs(F.col("value") - F.col("usual_value")).alias("apart"))
    spread = apart.groupBy(*group).agg(F.greatest(F.percentile("apart", 0.5, F.col("n")), F.lit(1.0)).alias("spread")).withColumnsRenamed(other)
    far = apart.join(spread, _same_group(group)).where(F.col("apart") > limit * F.col("spread"))
    far = far.select(*(F.col(c).alias(f"_{c}") for c in [*group, "value"]), "usual_value", "spread")
    found = readings.join(far, _same_group([*group, "value"])).select(*SENSOR, "timestamp", "value", "usual_value", "spread").distinct()
    return found.withColumn("deviation", (F.col("value") - F.col("usual_value")) / F.col("spread"))


# -- forecasts --


def sensor_value_forecast(
    measurements: DataFrame,
    sensor_definitions: DataFrame,
    start: str = FORECAST_START,
    last_hour: str = FORECAST_LAST_HOUR,
    low: int = 1,
    high: int = 1000,
) -> DataFrame:
    """The expected mean of each defined sensor's readings for every hour from ``start`` to ``last_hour``.

    Learns from valid readings before ``start`` only. A sensor's course is its
    mean at each hour of the day, drawn towards its overall mean by
    ``PRIOR_READINGS``, so that hours with few readings don't follow chance.
    Sensors without earlier readings get no forecast.
    """
    past = measurements.select(*READING).where((F.col("timestamp") < ts_literal(start)) & F.col("value").between(low, high))
    past = past.join(defined_sensors(sensor_definitions), SENSOR, "left_semi").distinct()
    sums = past.groupBy(*SENSOR, F.hour("timestamp").alias("hour")).agg(F.sum("value").alias("total"), F.count("*").alias("n"))
    # One row per sensor, with at most 24 sums.
    course = sums.groupBy(*SENSOR).agg(
        (F.sum("total") / F.sum("n")).alias("mean"), F.map_from_entries(F.collect_list(F.struct("hour", F.struct("total", "n")))).alias("hours")
    )
    n_hours = F.timestamp_diff("HOUR", ts_literal(start), ts_literal(last_hour)).cast("int")
    hours = course.select("*", F.explode(F.sequence(F.lit(0), n_hours)).alias("k"))
    hours = hours.withColumn("window_start", F.timestamp_add("HOUR", F.col("k"), hour_start(ts_literal(start))))
    own = F.try_element_at("hours", F.hour("window_start"))
    total, n = F.coalesce(own["total"], F.lit(0)), F.coalesce(own["n"], F.lit(0))
    return hours.select("window_start", *SENSOR, ((total + PRIOR_READINGS * F.col("mean")) / (n + PRIOR_READINGS)).alias("forecast_value"))


# -- jobs: (spark, root) -> DataFrame over the plant tables under ``root`` --


def sensor_regular_series_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_regular_series(read_table(spark, root, "measurements"), read_table(spark, root, "sensor_definitions"))


def sensor_value_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_value_anomalies(read_table(spark, root, "measurements"))


def sensor_value_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_value_forecast(read_table(spark, root, "measurements"), read_table(spark, root, "sensor_definitions"))
