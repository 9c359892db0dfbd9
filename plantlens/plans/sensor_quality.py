"""Data-quality and coverage reports over the sensor readings.

Readings arrive dirty: re-sent rows, corrections that repeat a key with a new
value, null parts, padded addresses that match no sensor, out-of-range
spikes and fault codes. These queries measure each of those, and how much
each sensor reported, without changing the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.functions.columns import calendar_day, duration_micros, micros_to_minutes, ratio, ts_literal
from plantlens.operators.keys import key_violations, orphan_keys
from plantlens.plans.sensor_stats import PERIOD_END, PERIOD_START, SENSOR, distinct_readings, readings_between
from plantlens.sources.tables import read_table

SPAN_FIRST_DAY = "2025-01-01"
SPAN_LAST_DAY = "2025-04-01"
EPOCH = "1970-01-01 00:00:00"

# Reference SQL (DuckDB dialect) for the exact queries; the tests compare
# the Spark plans with it over the same tables.

_DISTINCT = 'SELECT DISTINCT address, data_source, "timestamp", value FROM measurements'

SENSOR_PERIOD_READING_COUNTS_SQL = f"""
WITH s AS (SELECT DISTINCT data_source, address FROM sensor_definitions),
r AS ({_DISTINCT}
      WHERE "timestamp" BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2025-03-31 00:00:00')
SELECT s.data_source, s.address, count(r.address) AS readings,
       sum(CASE WHEN r.address IS NOT NULL AND r.value IS NULL THEN 1 ELSE 0 END) AS null_values
FROM s LEFT JOIN r ON r.data_source = s.data_source AND r.address = s.address
GROUP BY s.data_source, s.address
"""

SENSOR_DAILY_READING_COUNTS_SQL = f"""
WITH s AS (SELECT DISTINCT data_source, address FROM sensor_definitions),
d AS (SELECT CAST(t.d AS DATE) AS day FROM generate_series(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 DAY) t(d)),
r AS ({_DISTINCT} WHERE "timestamp" IS NOT NULL)
SELECT d.day, s.data_source, s.address, count(r.address) AS readings
FROM s CROSS JOIN d
LEFT JOIN r ON r.data_source = s.data_source AND r.address = s.address AND CAST(r."timestamp" AS DATE) = d.day
GROUP BY d.day, s.data_source, s.address
"""

SENSOR_NULL_READINGS_SQL = f"""
SELECT data_source, address, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_values,
       CAST(count(*) FILTER (WHERE value IS NULL) AS DOUBLE) / count(*) AS null_share
FROM ({_DISTINCT}) r GROUP BY data_source, address
"""

SENSOR_OUT_OF_RANGE_VALUES_SQL = f"""
SELECT data_source, address, count(*) FILTER (WHERE value < 1) AS below,
       count(*) FILTER (WHERE value > 1000) AS above, max(value) AS max_value
FROM ({_DISTINCT}) r GROUP BY data_source, address
HAVING count(*) FILTER (WHERE value < 1 OR value > 1000) > 0
"""

SENSOR_READING_SPAN_SQL = f"""
SELECT data_source, address, min("timestamp") AS first_ts, max("timestamp") AS last_ts, count(*) AS readings,
       count(DISTINCT CAST("timestamp" AS DATE)) AS days
FROM ({_DISTINCT} WHERE "timestamp" IS NOT NULL) r GROUP BY data_source, address
"""

SENSOR_READING_GAPS_SQL = """
WITH t AS (
    SELECT DISTINCT data_source, address, "timestamp" AS ts FROM measurements
    WHERE data_source IS NOT NULL AND address IS NOT NULL AND "timestamp" IS NOT NULL
), l AS (
    SELECT data_source, address, lag(ts) OVER (PARTITION BY data_source, address ORDER BY ts) AS gap_start,
           ts AS gap_end
    FROM t
)
SELECT data_source, address, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
FROM l WHERE gap_end - gap_start > INTERVAL 6 HOUR
"""

MEASUREMENTS_KEY_AUDIT_SQL = """
SELECT data_source, address, "timestamp", count(*) AS rows,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_rows,
       count(DISTINCT value) AS distinct_values
FROM measurements GROUP BY data_source, address, "timestamp"
HAVING count(*) > 1 OR data_source IS NULL OR address IS NULL OR "timestamp" IS NULL
"""

SENSOR_DEFINITIONS_KEY_AUDIT_SQL = """
SELECT data_source, address, count(*) AS rows FROM sensor_definitions GROUP BY data_source, address
HAVING count(*) > 1 OR data_source IS NULL OR address IS NULL
"""

MEASUREMENTS_ORPHAN_READINGS_SQL = """
SELECT m.data_source, m.address, count(*) AS readings, min(m."timestamp") AS first_ts, max(m."timestamp") AS last_ts
FROM measurements m
WHERE m.data_source IS NOT NULL AND m.address IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sensor_definitions s WHERE s.data_source = m.data_source AND s.address = m.address)
GROUP BY m.data_source, m.address
"""

SENSOR_REPORTING_RATE_SQL = f"""
WITH d AS (
    SELECT data_source, address, CAST("timestamp" AS DATE) AS day, count(*) AS readings
    FROM ({_DISTINCT} WHERE "timestamp" IS NOT NULL AND data_source IS NOT NULL AND address IS NOT NULL) r
    GROUP BY data_source, address, CAST("timestamp" AS DATE)
),
u AS (
    SELECT data_source, address, CAST(quantile_cont(readings, 0.5) AS DOUBLE) AS usual_readings
    FROM d GROUP BY data_source, address
)
SELECT d.data_source, d.address, d.day, d.readings, u.usual_readings, d.readings < 0.5 * u.usual_readings AS low_rate
FROM d JOIN u ON d.data_source = u.data_source AND d.address = u.address
"""


def defined_sensors(sensor_definitions: DataFrame) -> DataFrame:
    """The distinct (data_source, address) pairs of the sensor list."""
    return sensor_definitions.select(*SENSOR).distinct()


def sensor_period_reading_counts(
    measurements: DataFrame,
    sensor_definitions: DataFrame,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
) -> DataFrame:
    """Readings and null readings per defined sensor on [start, end], idle sensors as 0, busiest first.

    Readings are reduced to one row per sensor before they meet the sensor
    list, so the join is between two small tables.
    """
    counts = readings_between(measurements, start, end).groupBy(*SENSOR).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )
    sensors = defined_sensors(sensor_definitions)
    return (
        sensors.join(counts, SENSOR, "left")
        .select(
            *SENSOR,
            F.coalesce("readings", F.lit(0)).alias("readings"),
            F.coalesce("null_values", F.lit(0)).alias("null_values"),
        )
        .orderBy(F.desc("readings"), *SENSOR)
    )


def sensor_daily_reading_counts(
    measurements: DataFrame,
    sensor_definitions: DataFrame,
    first_day: str = SPAN_FIRST_DAY,
    last_day: str = SPAN_LAST_DAY,
) -> DataFrame:
    """Distinct readings per defined sensor and calendar day from first_day to last_day, zero included.

    Each sensor row is expanded to its days with a generator (the day span is
    a parameter, not data), then matched to per-(sensor, day) counts.
    """
    ts = F.col("timestamp")
    counts = (
        distinct_readings(measurements.where(ts.isNotNull()))
        .withColumn("day", calendar_day(ts))
        .groupBy("day", *SENSOR)
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    days = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    grid = defined_sensors(sensor_definitions).select(F.explode(days).alias("day"), *SENSOR)
    return grid.join(counts, ["day", *SENSOR], "left").select(
        "day", *SENSOR, F.coalesce("readings", F.lit(0)).alias("readings")
    )


def sensor_null_readings(measurements: DataFrame) -> DataFrame:
    """Per sensor as stored: distinct rows, rows without a value and their share."""
    return (
        distinct_readings(measurements)
        .groupBy(*SENSOR)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("null_values"))
        .withColumn("null_share", ratio(F.col("null_values"), F.col("rows")))
    )


def sensor_out_of_range_values(measurements: DataFrame, low: int = 1, high: int = 1000) -> DataFrame:
    """Per sensor with a value outside [low, high]: rows below, rows above and the largest value.

    Only readings out of range are counted, so only they are told apart; all
    others of a sensor are reduced to their largest value before the shuffle.
    """
    v = F.col("value")
    outside = F.when((v < low) | (v > high), F.struct("timestamp", "value"))
    return (
        measurements.groupBy(*SENSOR, outside.alias("_outside"))
        .agg(F.max(v).alias("_max"))
        .groupBy(*SENSOR)
        .agg(
            F.count_if(F.col("_outside.value") < low).alias("below"),
            F.count_if(F.col("_outside.value") > high).alias("above"),
            F.max("_max").alias("max_value"),
        )
        .where((F.col("below") > 0) | (F.col("above") > 0))
    )


def sensor_reading_span(measurements: DataFrame) -> DataFrame:
    """Per sensor as stored: first and last reading, distinct readings and days with readings."""
    ts = F.col("timestamp")
    return (
        distinct_readings(measurements.where(ts.isNotNull()))
        .groupBy(*SENSOR)
        .agg(
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
            F.count(F.lit(1)).alias("readings"),
            F.countDistinct(calendar_day(ts)).alias("days"),
        )
    )


def sensor_reading_gaps(measurements: DataFrame, min_gap_hours: int = 6) -> DataFrame:
    """Every silence longer than ``min_gap_hours`` between consecutive readings of a sensor.

    Timestamps are grouped into buckets exactly ``min_gap`` wide. Two readings
    in one bucket are less than ``min_gap`` apart, so every gap runs from the
    last reading of one non-empty bucket to the first reading of the next.
    The readings are therefore reduced to (first, last) per sensor and bucket
    by a partially aggregated group-by, and only those summaries - at most
    span / min_gap per sensor - are ordered in a window. No window ever holds
    one sensor's raw readings, so a sensor reporting at 100 Hz costs no more
    than any other.
    """
    ts = F.col("timestamp")
    width = min_gap_hours * 3600 * 1_000_000
    bucket = F.floor(duration_micros(ts_literal(EPOCH), ts) / F.lit(float(width)))
    present = measurements.where(F.col("data_source").isNotNull() & F.col("address").isNotNull() & ts.isNotNull())
    buckets = present.groupBy(*SENSOR, bucket.alias("_b")).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    w = Window.partitionBy(*SENSOR).orderBy("_b")
    pairs = buckets.select(*SENSOR, F.lag("_last").over(w).alias("gap_start"), F.col("_first").alias("gap_end"))
    gap_us = duration_micros(F.col("gap_start"), F.col("gap_end"))
    return pairs.where(gap_us > F.lit(width)).select(
        *SENSOR, "gap_start", "gap_end", micros_to_minutes(gap_us).alias("gap_minutes")
    )


def daily_active_sensors_approx(measurements: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sensors (pairs compared exactly, null source a value) per calendar day.

    HyperLogLog++ keeps a fixed-size sketch per day and merges partial
    sketches across tasks, so no task ever holds a day's distinct sensors.
    """
    ts = F.col("timestamp")
    return (
        measurements.where(ts.isNotNull())
        .groupBy(calendar_day(ts).alias("day"))
        .agg(F.approx_count_distinct(F.struct(*SENSOR), rsd=rsd).alias("active_sensors"))
    )


def sensor_reporting_rate(measurements: DataFrame, low_share: float = 0.5) -> DataFrame:
    """Per sensor and calendar day with readings: distinct readings against the sensor's usual day.

    The usual day is the interpolated median of the sensor's daily counts over
    its days with readings; a day below ``low_share`` of it is flagged. Both
    steps work on the per-(sensor, day) count table, one row per sensor and
    day, so the busiest sensor is one more small group.
    """
    ts = F.col("timestamp")
    present = measurements.where(ts.isNotNull() & F.col("data_source").isNotNull() & F.col("address").isNotNull())
    daily = (
        distinct_readings(present)
        .groupBy(*SENSOR, calendar_day(ts).alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    usual = daily.groupBy(*SENSOR).agg(F.percentile("readings", 0.5).cast("double").alias("usual_readings"))
    return daily.join(usual, SENSOR).select(
        *SENSOR,
        "day",
        "readings",
        "usual_readings",
        (F.col("readings") < F.lit(low_share) * F.col("usual_readings")).alias("low_rate"),
    )


def measurements_key_audit(measurements: DataFrame) -> DataFrame:
    """Reading keys (data_source, address, timestamp) repeated or with a null part.

    ``rows`` counts input rows, ``distinct_rows`` different rows and
    ``distinct_values`` different non-null values among them.
    """
    key = ["data_source", "address", "timestamp"]
    per_row = measurements.groupBy(*key, "value").agg(F.count(F.lit(1)).alias("_c"))
    grouped = per_row.groupBy(*key).agg(
        F.sum("_c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count("value").alias("distinct_values"),
    )
    nulls = F.col("data_source").isNull() | F.col("address").isNull() | F.col("timestamp").isNull()
    return grouped.where((F.col("rows") > 1) | nulls)


def sensor_definitions_key_audit(sensor_definitions: DataFrame) -> DataFrame:
    """Sensor definitions whose (data_source, address) is repeated or has a null part."""
    return key_violations(sensor_definitions, SENSOR).select(*SENSOR, "rows")


def measurements_orphan_readings(measurements: DataFrame, sensor_definitions: DataFrame) -> DataFrame:
    """Readings per (data_source, address) that is not a defined sensor, with first and last time.

    Readings with a null source or address pass. Comparison is exact: padded
    or zero-prefixed addresses and other letter cases are different sensors.
    """
    ts = F.col("timestamp")
    return orphan_keys(
        measurements,
        SENSOR,
        sensor_definitions,
        aggs=[F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")],
    ).select(*SENSOR, F.col("rows").alias("readings"), "first_ts", "last_ts")


# -- jobs: (spark, root) -> DataFrame over the plant tables under ``root`` --


def sensor_period_reading_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_period_reading_counts(
        read_table(spark, root, "measurements"), read_table(spark, root, "sensor_definitions")
    )


def sensor_daily_reading_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_daily_reading_counts(
        read_table(spark, root, "measurements"), read_table(spark, root, "sensor_definitions")
    )


def sensor_null_readings_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_null_readings(read_table(spark, root, "measurements"))


def sensor_out_of_range_values_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_out_of_range_values(read_table(spark, root, "measurements"))


def sensor_reading_span_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_reading_span(read_table(spark, root, "measurements"))


def sensor_reading_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_reading_gaps(read_table(spark, root, "measurements"))


def daily_active_sensors_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_sensors_approx(read_table(spark, root, "measurements"))


def sensor_reporting_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_reporting_rate(read_table(spark, root, "measurements"))


def measurements_key_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return measurements_key_audit(read_table(spark, root, "measurements"))


def sensor_definitions_key_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_definitions_key_audit(read_table(spark, root, "sensor_definitions"))


def measurements_orphan_readings_job(spark: SparkSession, root: str) -> DataFrame:
    return measurements_orphan_readings(
        read_table(spark, root, "measurements"), read_table(spark, root, "sensor_definitions")
    )
