"""Per-sensor reading statistics over periods, days and hours.

All queries read ``measurements`` (address, data_source, timestamp, value),
count exact repeated rows once, and group by the sensor as stored: no join to
``sensor_definitions``, text compared exactly, a null ``data_source`` kept as
a group value.

Plan shape: periods read only their days where the readings are stored by day
(a date column ``day``, as the loads write it; a filter on the zoneless
timestamp alone skips no part of a file); ``distinct`` shuffles on the whole row, which spreads even the busiest sensor evenly; the statistics
then aggregate partially per task before a second, much smaller shuffle on
the group key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from plantlens.functions.columns import (
    MICROS_PER_HOUR,
    bucket_start,
    calendar_day,
    day_start,
    day_start_closed_right,
    ts_literal,
)
from plantlens.operators.quantiles import approximate_stats, interpolated_stats, positional_stats
from plantlens.sources.tables import read_table

SENSOR = ["data_source", "address"]
READING = ["address", "data_source", "timestamp", "value"]

PERIOD_START = "2025-03-01 00:00:00"
PERIOD_END = "2025-03-31 00:00:00"
FIRST_DAY = "2025-03-01"
LAST_DAY = "2025-03-31"
MONTH_START = "2025-03-01 00:00:00"
MONTH_END = "2025-04-01 00:00:00"

# Reference SQL (DuckDB dialect) stating what each query returns, over views
# named like the tables. The tests compare the Spark plans with these.

_DISTINCT_IN_PERIOD = """
    SELECT DISTINCT address, data_source, "timestamp", value FROM measurements
    WHERE "timestamp" BETWEEN TIMESTAMP '2025-03-01 00:00:00' AND TIMESTAMP '2025-03-31 00:00:00'
"""

SENSOR_PERIOD_STATS_SQL = f"""
SELECT data_source, address, count(*) AS count, avg(value) AS avg_value,
       CAST(quantile_cont(value, 0.5) AS DOUBLE) AS median,
       CAST(quantile_cont(value, 0.25) AS DOUBLE) AS first_quartile
FROM ({_DISTINCT_IN_PERIOD}) r
GROUP BY data_source, address
"""

SENSOR_DAILY_STATS_SQL = """
WITH days AS (
    SELECT d FROM generate_series(TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-31', INTERVAL 1 DAY) t(d)
), r AS (
    SELECT DISTINCT address, data_source, "timestamp", value FROM measurements
)
SELECT days.d AS day_interval, r.data_source, r.address, count(*) AS count, avg(r.value) AS avg_value,
       CAST(quantile_cont(r.value, 0.5) AS DOUBLE) AS median,
       CAST(quantile_cont(r.value, 0.25) AS DOUBLE) AS first_quartile
FROM days JOIN r ON r."timestamp" > days.d AND r."timestamp" <= days.d + INTERVAL 1 DAY
GROUP BY days.d, r.data_source, r.address
"""

_POSITIONAL = """
picked AS (
    SELECT *, s[n // 2 + 1] AS m1, s[(n + 1) // 2] AS m2, s[n // 4 + 1] AS q1,
           CASE WHEN (n + 3) // 4 < n THEN s[(n + 3) // 4 + 1] END AS q2
    FROM grouped
)
SELECT {keys}, n AS count, avg_value,
       CAST(CASE WHEN m1 IS NULL THEN m2 WHEN m2 IS NULL THEN m1 ELSE (m1 + m2) / 2.0 END AS DOUBLE) AS median,
       CAST(CASE WHEN q1 IS NULL THEN q2 WHEN q2 IS NULL THEN q1 ELSE (q1 + q2) / 2.0 END AS DOUBLE) AS first_quartile
       {extra}
FROM picked
"""

SENSOR_PERIOD_STATS_POSITIONAL_SQL = f"""
WITH grouped AS (
    SELECT data_source, address, count(*) AS n, avg(value) AS avg_value,
           list_sort(list(value), 'ASC', 'NULLS FIRST') AS s
    FROM ({_DISTINCT_IN_PERIOD}) r
    GROUP BY data_source, address
),
""" + _POSITIONAL.format(keys="data_source, address", extra=", s AS sorted")

SENSOR_DAILY_STATS_POSITIONAL_SQL = """
WITH grouped AS (
    SELECT CAST(CAST("timestamp" AS DATE) AS TIMESTAMP) AS day, data_source, address,
           count(*) AS n, avg(value) AS avg_value, list_sort(list(value), 'ASC', 'NULLS FIRST') AS s
    FROM (SELECT DISTINCT address, data_source, "timestamp", value FROM measurements
          WHERE "timestamp" >= TIMESTAMP '2025-03-01 00:00:00' AND "timestamp" < TIMESTAMP '2025-04-01 00:00:00') r
    GROUP BY ALL
),
""" + _POSITIONAL.format(keys="day, data_source, address", extra="")

SENSOR_HOURLY_STATS_SQL = """
SELECT date_trunc('hour', "timestamp") AS window_start, data_source, address, count(*) AS count,
       avg(value) AS avg_value, CAST(quantile_cont(value, 0.5) AS DOUBLE) AS median,
       CAST(quantile_cont(value, 0.25) AS DOUBLE) AS first_quartile
FROM (SELECT DISTINCT address, data_source, "timestamp", value FROM measurements WHERE "timestamp" IS NOT NULL) r
GROUP BY ALL
"""

SOURCE_DAILY_STATS_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, data_source, count(DISTINCT address) AS sensors, count(*) AS count,
       avg(value) AS avg_value, CAST(quantile_cont(value, 0.5) AS DOUBLE) AS median,
       CAST(quantile_cont(value, 0.25) AS DOUBLE) AS first_quartile
FROM (SELECT DISTINCT address, data_source, "timestamp", value FROM measurements WHERE "timestamp" IS NOT NULL) r
GROUP BY ALL
"""

SENSOR_STATS_METHOD_COMPARISON_SQL = f"""
WITH cont AS ({SENSOR_PERIOD_STATS_SQL}), pos AS ({SENSOR_PERIOD_STATS_POSITIONAL_SQL})
SELECT cont.data_source, cont.address, cont.count AS n, cont.median AS median_cont, pos.median AS median_pos,
       cont.first_quartile AS quartile_cont, pos.first_quartile AS quartile_pos,
       (cont.median IS DISTINCT FROM pos.median OR cont.first_quartile IS DISTINCT FROM pos.first_quartile) AS differs
FROM cont JOIN pos ON cont.data_source IS NOT DISTINCT FROM pos.data_source AND cont.address = pos.address
"""


def distinct_readings(measurements: DataFrame) -> DataFrame:
    """Readings with exact repeats (re-sent rows) counted once."""
    return measurements.select(*READING).distinct()


def on_days(measurements: DataFrame, first: Column, last: Column) -> DataFrame:
    """Leave out stored days outside those of ``first`` to ``last``; without a date column ``day``, all rows stay."""
    if not any(f.name == "day" and f.dataType == DateType() for f in measurements.schema):
        return measurements
    return measurements.where(F.col("day").between(calendar_day(first), calendar_day(last)))


def readings_between(measurements: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct readings with ``start <= timestamp <= end``; null times never match."""
    first, last = ts_literal(start), ts_literal(end)
    return distinct_readings(on_days(measurements, first, last).where(F.col("timestamp").between(first, last)))


def sensor_period_stats(measurements: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Per sensor on the closed period [start, end]: count, mean, interpolated median and first quartile."""
    return interpolated_stats(readings_between(measurements, start, end), SENSOR)


def sensor_daily_stats(measurements: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Per sensor and day d in [first_day, last_day], days closed on the right: d < timestamp <= d + 1 day.

    A reading at exactly midnight belongs to the day before. Rather than range-
    joining the readings to a generated series of days (a nested-loop join),
    the day is computed from the timestamp and the rows are filtered to
    (first_day, last_day + 1 day] - the same rows, with no join.
    """
    ts = F.col("timestamp")
    lo = ts_literal(first_day)
    hi = F.timestamp_add("DAY", F.lit(1), ts_literal(last_day))
    rows = distinct_readings(on_days(measurements, lo, hi).where((ts > lo) & (ts <= hi)))
    rows = rows.withColumn("day_interval", day_start_closed_right(ts))
    return interpolated_stats(rows, ["day_interval", *SENSOR])


def sensor_period_stats_positional(
    measurements: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END, *, with_sorted: bool = True
) -> DataFrame:
    """Per sensor on [start, end]: count, mean, positional median and quartile and the sorted values.

    Ordered by data_source, then address, as text ('10' before '2').
    """
    stats = positional_stats(readings_between(measurements, start, end), SENSOR, with_sorted=with_sorted)
    return stats.orderBy(*SENSOR)


def sensor_daily_stats_positional(
    measurements: DataFrame, start: str = MONTH_START, end: str = MONTH_END
) -> DataFrame:
    """Per sensor and calendar day on the half-open period [start, end), positional quantiles.

    A reading at exactly midnight belongs to the day it starts. Ordered by day,
    data_source, address.
    """
    ts = F.col("timestamp")
    lo, hi = ts_literal(start), ts_literal(end)
    rows = distinct_readings(on_days(measurements, lo, hi).where((ts >= lo) & (ts < hi)))
    rows = rows.withColumn("day", day_start(ts))
    stats = positional_stats(rows, ["day", *SENSOR])
    return stats.orderBy("day", *SENSOR)


def sensor_hourly_stats(measurements: DataFrame, width_hours: int = 1) -> DataFrame:
    """Per sensor and window [w, w + width) over the whole table, windows aligned to whole hours
    counted from 1970-01-01 00:00."""
    ts = F.col("timestamp")
    rows = distinct_readings(measurements.where(ts.isNotNull()))
    rows = rows.withColumn("window_start", bucket_start(ts, width_hours * MICROS_PER_HOUR))
    return interpolated_stats(rows, ["window_start", *SENSOR])


def source_daily_stats(measurements: DataFrame) -> DataFrame:
    """Per data source and calendar day: active addresses, count, mean and interpolated quantiles.

    One aggregate computes everything; Spark plans the distinct address count
    by first grouping on (day, source, address), which also pre-aggregates the
    other statistics per task.
    """
    ts = F.col("timestamp")
    v = F.col("value")
    rows = distinct_readings(measurements.where(ts.isNotNull())).withColumn("day", calendar_day(ts))
    return (
        rows.groupBy("day", "data_source")
        .agg(
            F.countDistinct("address").alias("sensors"),
            F.count(F.lit(1)).alias("count"),
            F.avg(v).cast("double").alias("avg_value"),
            F.percentile(v, [0.5, 0.25]).alias("_q"),
        )
        .select(
            "day",
            "data_source",
            "sensors",
            "count",
            "avg_value",
            F.get(F.col("_q"), 0).cast("double").alias("median"),
            F.get(F.col("_q"), 1).cast("double").alias("first_quartile"),
        )
    )


def sensor_period_stats_approx(
    measurements: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END, accuracy: int = 10_000
) -> DataFrame:
    """Per sensor on [start, end]: exact count and mean, approximate median and first quartile."""
    return approximate_stats(readings_between(measurements, start, end), SENSOR, accuracy=accuracy)


def sensor_stats_method_comparison(
    measurements: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Both quantile rules side by side per sensor, flagging sensors where they differ.

    One pass: the (sensor, value) -> count table feeds both the positional
    picks and a frequency-weighted exact ``percentile``.
    """
    stats = positional_stats(
        readings_between(measurements, start, end),
        SENSOR,
        count_name="n",
        median_name="median_pos",
        quartile_name="quartile_pos",
        interpolated_names=("median_cont", "quartile_cont"),
    )
    differs = ~(F.col("median_cont").eqNullSafe(F.col("median_pos"))) | ~(
        F.col("quartile_cont").eqNullSafe(F.col("quartile_pos"))
    )
    return stats.select(
        *SENSOR, "n", "median_cont", "median_pos", "quartile_cont", "quartile_pos", differs.alias("differs")
    )


def result_count(df: DataFrame) -> int:
    """Number of rows of a result, counted by Spark rather than by iterating rows."""
    return df.agg(F.count(F.lit(1))).first()[0]


def period_positional_report(
    measurements: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END
) -> tuple[DataFrame, int]:
    """Positional period statistics ordered by sensor, with the number of result rows."""
    stats = sensor_period_stats_positional(measurements, start, end)
    return stats, result_count(stats)


def daily_positional_report(
    measurements: DataFrame, start: str = MONTH_START, end: str = MONTH_END
) -> tuple[DataFrame, int]:
    """Positional per-day statistics ordered by day and sensor, with the number of result rows."""
    stats = sensor_daily_stats_positional(measurements, start, end)
    return stats, result_count(stats)


# -- jobs: (spark, root) -> DataFrame over the plant tables under ``root`` --


def sensor_period_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_period_stats(read_table(spark, root, "measurements"))


def sensor_daily_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_daily_stats(read_table(spark, root, "measurements"))


def sensor_period_stats_positional_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_period_stats_positional(read_table(spark, root, "measurements"))


def sensor_daily_stats_positional_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_daily_stats_positional(read_table(spark, root, "measurements"))


def sensor_hourly_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_hourly_stats(read_table(spark, root, "measurements"))


def source_daily_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return source_daily_stats(read_table(spark, root, "measurements"))


def sensor_period_stats_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_period_stats_approx(read_table(spark, root, "measurements"))


def sensor_stats_method_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    return sensor_stats_method_comparison(read_table(spark, root, "measurements"))
