"""Streaming jobs run to completion over the plant tables under a root folder.

Each job treats ``<root>/<table>.parquet`` as a stream source, processes all
of it in micro-batches with its state and progress in a fresh folder under
the session's checkpoint folder, and returns the resulting table. The
library functions in :mod:`plantlens.streaming.jobs` take any folder of
appended files and can be resumed from their checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantlens.session import scratch_path
from plantlens.sources.tables import read_table, table_path
from plantlens.streaming import jobs

SENSOR_DAILY_STATS_STREAM_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, data_source, address, count(*) AS count, avg(value) AS avg_value,
       CAST(quantile_cont(value, 0.5) AS DOUBLE) AS median, CAST(quantile_cont(value, 0.25) AS DOUBLE) AS first_quartile
FROM (SELECT DISTINCT address, data_source, "timestamp", value FROM measurements WHERE "timestamp" IS NOT NULL) r
GROUP BY ALL
"""


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Folder and file pattern to stream table ``name`` from.

    A table stored as a folder of part files streams every Parquet file in
    that folder; a table stored as a single file streams that file from its
    parent folder.
    """
    path = table_path(root, name)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory():
        return path, "*.parquet"
    return root, f"{name}.parquet"


def measurements_stream_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    state = scratch_path(spark, "measurements_stream_ingest")
    jobs.ingest_measurements(
        spark, *stream_source(spark, root, "measurements"), read_table(spark, root, "sensor_definitions"), state,
        with_daily_stats=False,
    )
    return jobs.read_ingested_readings(spark, state)


def produktion_stream_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    state = scratch_path(spark, "produktion_stream_ingest")
    jobs.ingest_runs(spark, *stream_source(spark, root, "produktion"), state)
    return jobs.read_ingested_runs(spark, state)


def sensor_daily_stats_stream_job(spark: SparkSession, root: str) -> DataFrame:
    state = scratch_path(spark, "sensor_daily_stats_stream")
    jobs.ingest_measurements(
        spark, *stream_source(spark, root, "measurements"), read_table(spark, root, "sensor_definitions"), state,
        with_readings=False,
    )
    return jobs.read_daily_stats(spark, state)


def sensor_hourly_stats_stream_watermarked_job(spark: SparkSession, root: str) -> DataFrame:
    state = scratch_path(spark, "sensor_hourly_stats_stream_watermarked")
    jobs.hourly_stats_watermarked(spark, *stream_source(spark, root, "measurements"), state)
    return jobs.read_hourly_stats(spark, state)


def machine_load_stream_job(spark: SparkSession, root: str) -> DataFrame:
    state = scratch_path(spark, "machine_load_stream")
    jobs.maintain_machine_load(spark, *stream_source(spark, root, "produktion"), state)
    return jobs.read_machine_load(spark, state, read_table(spark, root, "maschine"))


def order_intake_stream_job(spark: SparkSession, root: str) -> DataFrame:
    state = scratch_path(spark, "order_intake_stream")
    jobs.maintain_order_intake(spark, *stream_source(spark, root, "auftrag"), state)
    return jobs.read_order_intake(spark, state)
