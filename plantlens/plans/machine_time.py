"""How machines spent their time: busy periods, daily utilization, overlapping runs and idle time.

Runs are intervals on a machine's timeline. Runs without an end, or ending
before they start, have no interval and are left out. The interval work is
done by :mod:`plantlens.operators.intervals`, which splits each machine's
timeline into hour buckets so that the machine with a third of all runs is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.operators.intervals import MICROS_PER_MINUTE, busy_periods, daily_peak_overlap, daily_union_micros
from plantlens.plans.common import distinct_runs
from plantlens.sources.tables import read_table

MINUTES_PER_DAY = 1440

# Reference SQL (DuckDB dialect) stating each result with plain per-machine
# windows; the tests compare the bucketed Spark plans with it.

MACHINE_BUSY_PERIODS_SQL = """
WITH r AS (SELECT DISTINCT * FROM produktion WHERE endzeit IS NOT NULL AND endzeit >= startzeit),
o AS (
    SELECT maschineid, startzeit, endzeit,
           max(endzeit) OVER (PARTITION BY maschineid ORDER BY startzeit, endzeit
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM r
),
g AS (
    SELECT *, sum(CASE WHEN reach IS NULL OR startzeit > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY maschineid ORDER BY startzeit, endzeit ROWS UNBOUNDED PRECEDING) AS pid
    FROM o
)
SELECT maschineid, min(startzeit) AS period_start, max(endzeit) AS period_end, count(*) AS runs,
       (epoch_us(max(endzeit)) - epoch_us(min(startzeit))) / 60000000.0 AS busy_minutes
FROM g GROUP BY maschineid, pid
"""

MACHINE_DAILY_UTILIZATION_SQL = """
WITH r AS (SELECT DISTINCT * FROM produktion WHERE endzeit IS NOT NULL AND endzeit > startzeit),
d AS (
    SELECT maschineid, startzeit, endzeit,
           unnest(generate_series(CAST(CAST(startzeit AS DATE) AS TIMESTAMP),
                                  CAST(CAST(endzeit - INTERVAL 1 MICROSECOND AS DATE) AS TIMESTAMP),
                                  INTERVAL 1 DAY)) AS day
    FROM r
),
p AS (
    SELECT maschineid, CAST(day AS DATE) AS day, greatest(startzeit, day) AS ps,
           least(endzeit, day + INTERVAL 1 DAY) AS pe
    FROM d
),
o AS (
    SELECT *, max(pe) OVER (PARTITION BY maschineid, day ORDER BY ps, pe
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM p
),
u AS (
    SELECT maschineid, day,
           sum(greatest(epoch_us(pe) - epoch_us(greatest(ps, coalesce(reach, ps))), 0)) / 60000000.0 AS busy_minutes
    FROM o GROUP BY maschineid, day
)
SELECT maschineid, day, busy_minutes, busy_minutes / 1440.0 AS utilization FROM u WHERE busy_minutes > 0
"""

MACHINE_PEAK_CONCURRENCY_SQL = """
WITH r AS (SELECT DISTINCT * FROM produktion WHERE endzeit IS NOT NULL AND endzeit > startzeit),
ev AS (SELECT maschineid, startzeit AS t, 1 AS d FROM r UNION ALL SELECT maschineid, endzeit AS t, -1 AS d FROM r),
n AS (SELECT maschineid, t, sum(d) AS net FROM ev GROUP BY maschineid, t),
l AS (
    SELECT maschineid, t, lead(t) OVER (PARTITION BY maschineid ORDER BY t) AS t2,
           sum(net) OVER (PARTITION BY maschineid ORDER BY t ROWS UNBOUNDED PRECEDING) AS level
    FROM n
),
x AS (
    SELECT maschineid, level,
           unnest(generate_series(CAST(CAST(t AS DATE) AS TIMESTAMP),
                                  CAST(CAST(t2 - INTERVAL 1 MICROSECOND AS DATE) AS TIMESTAMP),
                                  INTERVAL 1 DAY)) AS day
    FROM l WHERE level >= 1
)
SELECT maschineid, CAST(day AS DATE) AS day, max(level) AS peak_runs FROM x GROUP BY maschineid, CAST(day AS DATE)
"""


MACHINE_IDLE_TIME_SQL = """
WITH r AS (SELECT DISTINCT * FROM produktion WHERE endzeit IS NOT NULL AND endzeit > startzeit),
d AS (
    SELECT maschineid, startzeit, endzeit,
           unnest(generate_series(CAST(CAST(startzeit AS DATE) AS TIMESTAMP),
                                  CAST(CAST(endzeit - INTERVAL 1 MICROSECOND AS DATE) AS TIMESTAMP),
                                  INTERVAL 1 DAY)) AS day
    FROM r
),
p AS (
    SELECT maschineid, CAST(day AS DATE) AS day, greatest(startzeit, day + INTERVAL 6 HOUR) AS ps,
           least(endzeit, day + INTERVAL 22 HOUR) AS pe
    FROM d
),
q AS (SELECT * FROM p WHERE pe > ps),
o AS (
    SELECT *, max(pe) OVER (PARTITION BY maschineid, day ORDER BY ps, pe
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM q
),
u AS (
    SELECT maschineid, day,
           sum(greatest(epoch_us(pe) - epoch_us(greatest(ps, coalesce(reach, ps))), 0)) / 60000000.0 AS busy_minutes
    FROM o GROUP BY maschineid, day
)
SELECT maschineid, day, busy_minutes, 960.0 - busy_minutes AS idle_minutes, (960.0 - busy_minutes) / 960.0 AS idle_share
FROM u WHERE busy_minutes > 0
"""


def machine_busy_periods(produktion: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Per machine: maximal periods in which its runs [start, end] overlap or touch, transitively."""
    runs = distinct_runs(produktion).where(
        F.col("endzeit").isNotNull() & (F.col("endzeit") >= F.col("startzeit"))
    )
    return busy_periods(runs, ["maschineid"], "startzeit", "endzeit", bucket_minutes)


def machine_daily_utilization(produktion: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Per machine and calendar day: minutes with at least one run in progress, and that share of the day."""
    runs = distinct_runs(produktion).where(F.col("endzeit").isNotNull() & (F.col("endzeit") > F.col("startzeit")))
    busy = daily_union_micros(runs, ["maschineid"], "startzeit", "endzeit", bucket_minutes)
    minutes = F.col("busy_us").cast("double") / F.lit(float(MICROS_PER_MINUTE))
    return busy.select(
        "maschineid",
        "day",
        minutes.alias("busy_minutes"),
        (minutes / F.lit(float(MINUTES_PER_DAY))).alias("utilization"),
    )


def machine_peak_concurrency(produktion: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Per machine and calendar day: the most runs in progress at one instant (half-open runs)."""
    runs = distinct_runs(produktion).where(F.col("endzeit").isNotNull() & (F.col("endzeit") > F.col("startzeit")))
    return daily_peak_overlap(runs, ["maschineid"], "startzeit", "endzeit", bucket_minutes).select(
        "maschineid", "day", F.col("peak").cast("long").alias("peak_runs")
    )


def machine_idle_time(produktion: DataFrame, first_hour: int = 6, last_hour: int = 22) -> DataFrame:
    """Per machine and calendar day with any run inside the production window [first_hour:00, last_hour:00):
    minutes in the window with a run in progress, minutes without one, and the idle share of the window."""
    runs = distinct_runs(produktion).where(F.col("endzeit").isNotNull() & (F.col("endzeit") > F.col("startzeit")))
    busy = daily_union_micros(runs, ["maschineid"], "startzeit", "endzeit", hours=(first_hour, last_hour))
    window = float((last_hour - first_hour) * 60)
    minutes = F.col("busy_us").cast("double") / F.lit(float(MICROS_PER_MINUTE))
    idle = F.lit(window) - minutes
    return busy.select(
        "maschineid",
        "day",
        minutes.alias("busy_minutes"),
        idle.alias("idle_minutes"),
        (idle / F.lit(window)).alias("idle_share"),
    )


# -- jobs: (spark, root) -> DataFrame over the plant tables under ``root`` --


def machine_busy_periods_job(spark: SparkSession, root: str) -> DataFrame:
    return machine_busy_periods(read_table(spark, root, "produktion"))


def machine_daily_utilization_job(spark: SparkSession, root: str) -> DataFrame:
    return machine_daily_utilization(read_table(spark, root, "produktion"))


def machine_peak_concurrency_job(spark: SparkSession, root: str) -> DataFrame:
    return machine_peak_concurrency(read_table(spark, root, "produktion"))


def machine_idle_time_job(spark: SparkSession, root: str) -> DataFrame:
    return machine_idle_time(read_table(spark, root, "produktion"))
