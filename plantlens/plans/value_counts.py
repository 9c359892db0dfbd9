"""Sensor statistics from stored daily value counts.

How often each value occurred per sensor and day is all that counts, means and
exact quantiles of any run of days need. The counts are written once; a new
period reads them instead of the raw readings, and a day that got late
readings is replaced on its own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlens.functions.columns import calendar_day, date_literal, ratio
from plantlens.session import scratch_path
from plantlens.sources.tables import read_table
from plantlens.sources.writers import read_back

SENSOR = ["data_source", "address"]

VALUE_COUNTS = T.StructType(
    [
        T.StructField("data_source", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("readings", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)

WINDOW_STATS = "day date, data_source string, address string, count long, avg_value double, median double, first_quartile double"

# Reference SQL (DuckDB dialect); the tests compare the job with it.
SENSOR_TRAILING_STATS_SQL = """
WITH r AS (SELECT DISTINCT *, CAST("timestamp" AS DATE) AS day FROM measurements WHERE "timestamp" IS NOT NULL),
d AS (SELECT DISTINCT day, data_source, address FROM r)
SELECT d.day, d.data_source, d.address, count(*) AS count, avg(value) AS avg_value,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.25) AS first_quartile
FROM d JOIN r ON r.data_source IS NOT DISTINCT FROM d.data_source AND r.address = d.address AND r.day BETWEEN d.day - 29 AND d.day
GROUP BY ALL
"""


def daily_value_counts(measurements: DataFrame) -> DataFrame:
    """Distinct readings per sensor, calendar day and value; null is a value, readings without a time don't count."""
    readings = measurements.select(*SENSOR, "timestamp", "value").where(F.col("timestamp").isNotNull()).distinct()
    counted = readings.groupBy(*SENSOR, "value", calendar_day("timestamp").alias("day")).agg(F.count("*").alias("readings"))
    return counted.select(VALUE_COUNTS.fieldNames())


def write_value_counts(measurements: DataFrame, path: str) -> None:
    """Write the counts by day. Days that ``measurements`` has replace their stored ones; others stay.

    Pass all readings of the days to be renewed.
    """
    counts = daily_value_counts(measurements).hint("rebalance", F.col("day"))
    counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def _stats(readings: Column) -> list[Column]:
    """Aggregates over values that each occur ``readings`` times."""
    value = F.col("value")
    present = F.when(value.isNotNull(), readings)
    return [
        F.sum(readings).alias("count"),
        ratio(F.sum(value.cast("long") * readings), F.sum(present)).alias("avg_value"),
        F.percentile(value, [0.5, 0.25], readings).alias("_q"),
    ]


def _with_quantiles(stats: DataFrame, keys: list[str]) -> DataFrame:
    median, quartile = (F.get("_q", F.lit(k)).cast("double") for k in (0, 1))
    return stats.select(*keys, "count", "avg_value", median.alias("median"), quartile.alias("first_quartile"))


def period_stats(counts: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Per sensor: count, mean, interpolated median and first quartile over whole days, both ends included."""
    chosen = counts.where(F.col("day").between(date_literal(first_day), date_literal(last_day)))
    return _with_quantiles(chosen.groupBy(*SENSOR).agg(*_stats(F.col("readings"))), SENSOR)


def _window_stats(days: int) -> Callable[[pa.Table], pa.Table]:
    """Statistics of all windows that end in one block of a sensor, from its rows sorted once by value."""

    def solve(rows: pa.Table) -> pa.Table:
        number, readings = rows["_number"].to_numpy(), rows["readings"].to_numpy()
        ends = np.unique(number[number // days == rows["_block"][0].as_py()])
        present = rows["value"].is_valid().to_numpy()
        order = np.flatnonzero(present)[np.argsort(rows["value"].drop_null().to_numpy(), kind="stable")]
        values, numbers, times = rows["value"].take(order).to_numpy().astype(np.int64), number[order], readings[order]
        found = []
        for end in ends:
            count = int(readings[(number > end - days) & (number <= end)].sum())
            own = np.where((numbers > end - days) & (numbers <= end), times, 0)
            upto = np.cumsum(own)
            n = int(upto[-1]) if len(upto) else 0
            if not n:
                found.append((count, None, None, None))
                continue
            ranks = np.array([0.5, 0.25]) * (n - 1)
            low, high = (values[np.searchsorted(upto, rank, side="right")] for rank in (np.floor(ranks), np.ceil(ranks)))
            quantiles = np.where(low == high, low, (np.ceil(ranks) - ranks) * low + (ranks - np.floor(ranks)) * high)
            found.append((count, int(values @ own) / n, *quantiles.tolist()))
        count, *others = zip(*found) if found else [()] * 4
        window = {"day": pa.array(ends.astype(np.int32)).cast(pa.date32())} | {name: pa.repeat(rows[name][0], len(ends)) for name in SENSOR}
        stats = {name: pa.array(column, pa.float64()) for name, column in zip(("avg_value", "median", "first_quartile"), others)}
        return pa.table(window | {"count": pa.array(count, pa.int64())} | stats)

    return solve


def trailing_stats(counts: DataFrame, days: int = 30) -> DataFrame:
    """The same statistics per sensor and day with readings, over that day and the ``days - 1`` before it.

    Days are cut into blocks of ``days``. A day's counts serve windows that end
    in its own block or the next, so they are shuffled twice, not once for
    each window. A task holds the counts of one sensor and two blocks at a
    time, at most one for each of its days and values.
    """
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    own = F.floor(number / F.lit(days))
    placed = counts.withColumn("_number", number).withColumn("_block", F.explode(F.array(own, own + 1)))
    placed = placed.select(*SENSOR, "_block", "_number", "value", "readings")
    return placed.groupBy(*SENSOR, "_block").applyInArrow(_window_stats(days), WINDOW_STATS)


def sensor_trailing_stats_job(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "value-counts")
    write_value_counts(read_table(spark, root, "measurements"), path)
    return trailing_stats(read_back(spark, path, VALUE_COUNTS))
