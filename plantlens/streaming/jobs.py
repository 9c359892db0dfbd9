"""Streaming jobs over the plant tables as they grow.

Readings, runs and orders arrive as appended Parquet files. Each job reads
them with ``readStream``, keeps its progress (and, where Spark holds state,
that state) in a checkpoint folder, and can be stopped and restarted at any
point: it resumes from the checkpoint without losing or double-counting rows.
Late rows are never dropped, except by the watermarked hourly job, whose
purpose is to close hours after a lateness allowance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlens.functions.columns import MICROS_PER_HOUR, calendar_day
from plantlens.operators.intervals import from_micros, to_micros
from plantlens.operators.quantiles import interpolated_stats
from plantlens.plans.loads import load_measurements, load_runs
from plantlens.plans.orders import daily_order_intake
from plantlens.sources.schemas import AUFTRAG, MEASUREMENTS, PRODUKTION
from plantlens.streaming.recompute import (
    BATCH_COL,
    PartitionedOutput,
    RecomputeSink,
    compact_stage,
    current_stage,
    run_to_completion,
    table_stream,
)

READING_COLUMNS = ["address", "data_source", "timestamp", "value"]
RUN_BUCKETS = 64


def _paths(state_root: str) -> dict[str, str]:
    root = state_root.rstrip("/")
    return {
        "checkpoint": f"{root}/checkpoint",
        "readings": f"{root}/readings",
        "daily_stats": f"{root}/daily_stats",
        "runs": f"{root}/runs",
        "intake": f"{root}/intake",
        "machine_counts": f"{root}/machine_counts",
        "hourly": f"{root}/hourly",
        "open_hours": f"{root}/open_hours",
    }


# -- readings: keyed ingest and per-day statistics --


def _classified_readings(sensor_definitions: DataFrame):
    def compute(rows: DataFrame) -> DataFrame:
        result = load_measurements(rows.select(*READING_COLUMNS), sensor_definitions)
        return result.classified.select(*READING_COLUMNS, "reason", "day")

    return compute


def _daily_stats(rows: DataFrame) -> DataFrame:
    distinct = rows.where(F.col("timestamp").isNotNull()).select(*READING_COLUMNS, "day").distinct()
    return interpolated_stats(distinct, ["day", "data_source", "address"])


def ingest_measurements(
    spark: SparkSession,
    folder: str,
    file_glob: str,
    sensor_definitions: DataFrame,
    state_root: str,
    *,
    with_readings: bool = True,
    with_daily_stats: bool = True,
    max_files_per_batch: int | None = None,
) -> None:
    """Stream readings into the day-partitioned reading table and/or per-day statistics.

    Both outputs are recomputed per touched day from every staged row of that
    day, so a late reading, a late repeat or a late conflicting version lands
    exactly as a batch load of the whole input would place it. The reading
    table keeps rejected rows with their reason next to accepted ones; read it
    with :func:`read_ingested_readings` and :func:`read_reading_quarantine`.
    """
    paths = _paths(state_root)
    outputs = []
    if with_readings:
        outputs.append(PartitionedOutput(paths["readings"], _classified_readings(sensor_definitions)))
    if with_daily_stats:
        outputs.append(PartitionedOutput(paths["daily_stats"], _daily_stats))
    sink = RecomputeSink(
        current_stage(spark, state_root), MEASUREMENTS, "day", calendar_day("timestamp"), T.DateType(), outputs
    )
    stream = table_stream(spark, folder, MEASUREMENTS, file_glob, max_files_per_batch)
    run_to_completion(stream, sink, paths["checkpoint"])


def _classified_reading_schema() -> T.StructType:
    return T.StructType(
        list(MEASUREMENTS.fields) + [T.StructField("reason", T.StringType()), T.StructField("day", T.DateType())]
    )


def read_ingested_readings(spark: SparkSession, state_root: str) -> DataFrame:
    """Accepted readings of the ingested reading table."""
    rows = spark.read.schema(_classified_reading_schema()).parquet(_paths(state_root)["readings"])
    return rows.where(F.col("reason").isNull()).select(*READING_COLUMNS, "day")


def read_reading_quarantine(spark: SparkSession, state_root: str) -> DataFrame:
    """Rejected readings of the ingested reading table, with their reason."""
    rows = spark.read.schema(_classified_reading_schema()).parquet(_paths(state_root)["readings"])
    return rows.where(F.col("reason").isNotNull()).select(*READING_COLUMNS, "reason")


def read_daily_stats(spark: SparkSession, state_root: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("data_source", T.StringType()),
            T.StructField("address", T.StringType()),
            T.StructField("count", T.LongType()),
            T.StructField("avg_value", T.DoubleType()),
            T.StructField("median", T.DoubleType()),
            T.StructField("first_quartile", T.DoubleType()),
            T.StructField("day", T.DateType()),
        ]
    )
    stats = spark.read.schema(schema).parquet(_paths(state_root)["daily_stats"])
    return stats.select("day", "data_source", "address", "count", "avg_value", "median", "first_quartile")


def compact_reading_stage(spark: SparkSession, state_root: str) -> str:
    """Compact the staged readings of a stopped reading stream (see :func:`compact_stage`)."""
    return compact_stage(spark, state_root, MEASUREMENTS, "day", T.DateType())


# -- runs: keyed ingest --


def _run_bucket(buckets: int = RUN_BUCKETS):
    return F.pmod(F.xxhash64("produktionid"), F.lit(buckets)).cast("long")


def ingest_runs(
    spark: SparkSession,
    folder: str,
    file_glob: str,
    state_root: str,
    *,
    buckets: int = RUN_BUCKETS,
    max_files_per_batch: int | None = None,
) -> None:
    """Stream production runs into the run table keyed by produktionid.

    Rows that can conflict share a produktionid, so the staging and run
    tables are partitioned by a hash bucket of the id; each batch recomputes
    the buckets it touched. Runs without an id stay in the table with reason
    ``missing_id`` until the id backfill gives them one. More ``buckets``
    make small batches cheaper (fewer staged runs re-read per batch); keep
    the number fixed for the life of a state folder.
    """
    paths = _paths(state_root)

    def compute(rows: DataFrame) -> DataFrame:
        classified = load_runs(rows.select(*PRODUKTION.fieldNames())).classified
        return classified.select(*PRODUKTION.fieldNames(), "reason", _run_bucket(buckets).alias("_bucket"))

    sink = RecomputeSink(
        current_stage(spark, state_root), PRODUKTION, "_bucket", _run_bucket(buckets), T.LongType(),
        [PartitionedOutput(paths["runs"], compute)],
    )
    run_to_completion(table_stream(spark, folder, PRODUKTION, file_glob, max_files_per_batch), sink, paths["checkpoint"])


def _ingested_run_rows(spark: SparkSession, state_root: str) -> DataFrame:
    schema = T.StructType(
        list(PRODUKTION.fields) + [T.StructField("reason", T.StringType()), T.StructField("_bucket", T.LongType())]
    )
    return spark.read.schema(schema).parquet(_paths(state_root)["runs"])


def read_ingested_runs(spark: SparkSession, state_root: str) -> DataFrame:
    """Accepted runs of the ingested run table."""
    rows = _ingested_run_rows(spark, state_root)
    return rows.where(F.col("reason").isNull()).select(*PRODUKTION.fieldNames())


def read_run_quarantine(spark: SparkSession, state_root: str) -> DataFrame:
    """Runs not accepted, with their reason; ``missing_id`` rows wait for the id backfill."""
    rows = _ingested_run_rows(spark, state_root)
    return rows.where(F.col("reason").isNotNull()).select(*PRODUKTION.fieldNames(), "reason")


def compact_run_stage(spark: SparkSession, state_root: str) -> str:
    """Compact the staged runs of a stopped run stream (see :func:`compact_stage`)."""
    return compact_stage(spark, state_root, PRODUKTION, "_bucket", T.LongType())


# -- orders: intake per order date --


def maintain_order_intake(
    spark: SparkSession, folder: str, file_glob: str, state_root: str, *, max_files_per_batch: int | None = None
) -> None:
    """Keep orders and distinct ordering customers per order date current from the order stream."""
    paths = _paths(state_root)

    def compute(rows: DataFrame) -> DataFrame:
        return daily_order_intake(rows.select(*AUFTRAG.fieldNames())).withColumn("order_day", F.col("bestelldatum"))

    sink = RecomputeSink(
        current_stage(spark, state_root), AUFTRAG, "order_day", F.col("bestelldatum"), T.DateType(),
        [PartitionedOutput(paths["intake"], compute)],
    )
    run_to_completion(table_stream(spark, folder, AUFTRAG, file_glob, max_files_per_batch), sink, paths["checkpoint"])


def read_order_intake(spark: SparkSession, state_root: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("bestelldatum", T.DateType()),
            T.StructField("orders", T.LongType()),
            T.StructField("customers", T.LongType()),
            T.StructField("order_day", T.DateType()),
        ]
    )
    return spark.read.schema(schema).parquet(_paths(state_root)["intake"]).select("bestelldatum", "orders", "customers")


def compact_order_stage(spark: SparkSession, state_root: str) -> str:
    """Compact the staged orders of a stopped order stream (see :func:`compact_stage`)."""
    return compact_stage(spark, state_root, AUFTRAG, "order_day", T.DateType())


# -- machine load: Spark-managed state --


def maintain_machine_load(
    spark: SparkSession, folder: str, file_glob: str, state_root: str, *, max_files_per_batch: int | None = None
) -> None:
    """Keep distinct runs per machine current.

    Exact repeats are dropped by the stream's own de-duplication state and the
    counts are a stateful aggregation, both kept in the checkpoint. Each batch
    writes the complete (small: one row per machine) count table, replacing
    the previous one.
    """
    paths = _paths(state_root)
    runs = table_stream(spark, folder, PRODUKTION, file_glob, max_files_per_batch)
    counts = runs.dropDuplicates().groupBy("maschineid").agg(F.count(F.lit(1)).alias("produktionen"))
    out = paths["machine_counts"]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", paths["checkpoint"])
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_machine_load(spark: SparkSession, state_root: str, maschine: DataFrame) -> DataFrame:
    """Runs per machine of ``maschine`` from the maintained counts, idle machines as 0."""
    schema = T.StructType([T.StructField("maschineid", T.LongType()), T.StructField("produktionen", T.LongType())])
    counts = spark.read.schema(schema).parquet(_paths(state_root)["machine_counts"])
    return (
        maschine.select("maschineid", "hersteller")
        .distinct()
        .join(counts, "maschineid", "left")
        .select("maschineid", "hersteller", F.coalesce("produktionen", F.lit(0)).alias("produktionen"))
    )


# -- hourly statistics closed by a watermark --


def hourly_stats_watermarked(
    spark: SparkSession,
    folder: str,
    file_glob: str,
    state_root: str,
    *,
    lateness_hours: int = 2,
    max_files_per_batch: int | None = None,
) -> None:
    """Hourly per-sensor counts and means, each hour closed once the watermark passes it.

    The watermark is ``lateness_hours`` behind the newest reading seen.
    Readings that earlier batches' watermark has reached are dropped; exact
    repeats within the allowance count once. Each batch appends the hours it
    closes to a Parquet table and hands the distinct readings of open hours to
    the next, so what is kept stays bounded on an endless stream, and hours
    that begin and end within a batch are never kept at all. Both are written
    under the batch's number: a batch replayed after a failure replaces its own.
    """
    paths = _paths(state_root)
    ts = F.col("timestamp")

    def newest(rows: DataFrame) -> int | None:
        return rows.agg(F.max(to_micros(ts))).first()[0]

    def close_hours(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.select(*READING_COLUMNS).where(ts.isNotNull())
        latest = newest(rows)
        if batch_id:
            kept = session.read.schema(MEASUREMENTS).parquet(f"{paths['open_hours']}/{batch_id - 1}").select(*READING_COLUMNS)
            # The newest reading's hour is always open, so the kept readings tell the watermark.
            before = newest(kept)
            if before is not None:
                rows = rows.where(to_micros(ts) > before - lateness_hours * MICROS_PER_HOUR).unionByName(kept)
                latest = max(before, latest if latest is not None else before)
        watermark = F.lit(None if latest is None else latest - lateness_hours * MICROS_PER_HOUR).cast("long")
        hour = to_micros(ts) - F.pmod(to_micros(ts), F.lit(MICROS_PER_HOUR))
        is_closed = hour + MICROS_PER_HOUR <= watermark
        rows.where(~is_closed).distinct().write.mode("overwrite").parquet(f"{paths['open_hours']}/{batch_id}")
        closed = rows.where(is_closed).distinct().groupBy(from_micros(hour).alias("window_start"), "data_source", "address")
        closed = closed.agg(F.count(F.lit(1)).alias("count"), F.avg("value").alias("avg_value"))
        closed.write.mode("overwrite").parquet(f"{paths['hourly']}/{BATCH_COL}={batch_id}")

    readings = table_stream(spark, folder, MEASUREMENTS, file_glob, max_files_per_batch)
    run_to_completion(readings, close_hours, paths["checkpoint"])


def read_hourly_stats(spark: SparkSession, state_root: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampNTZType()),
            T.StructField("data_source", T.StringType()),
            T.StructField("address", T.StringType()),
            T.StructField("count", T.LongType()),
            T.StructField("avg_value", T.DoubleType()),
        ]
    )
    return spark.read.schema(schema).parquet(_paths(state_root)["hourly"]).select(schema.fieldNames())


__all__ = [
    "compact_order_stage",
    "compact_reading_stage",
    "compact_run_stage",
    "PartitionedOutput",
    "RecomputeSink",
    "ingest_measurements",
    "ingest_runs",
    "maintain_machine_load",
    "maintain_order_intake",
    "hourly_stats_watermarked",
    "read_daily_stats",
    "read_hourly_stats",
    "read_ingested_readings",
    "read_ingested_runs",
    "read_run_quarantine",
    "read_machine_load",
    "read_order_intake",
    "read_reading_quarantine",
]
