"""Typed loads of the raw plant tables, with quarantine.

Each load reads a raw table with its explicit schema, counts exact repeats
once, enforces the table's key (and any row rules), and yields the accepted
rows plus the rejected rows with the first reason that applies. The
``write_*`` functions write both to Parquet and replace what a previous run
wrote, so a rerun over the same input leaves the same tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.functions.columns import calendar_day
from plantlens.operators.intervals import MICROS_PER_MINUTE, to_micros
from plantlens.operators.loads import LoadResult, classify_rows, write_load
from plantlens.plans.sensor_quality import defined_sensors
from plantlens.session import scratch_path
from plantlens.sources.schemas import SCHEMAS
from plantlens.sources.tables import read_table
from plantlens.sources.writers import append_rows, read_back, stored

SENSOR = ["data_source", "address"]
READING_KEY = ["data_source", "address", "timestamp"]

UNKNOWN_SENSOR = "unknown_sensor"
CONFLICTING_KEY = "conflicting_key"
NON_POSITIVE_QUANTITY = "non_positive_quantity"
END_BEFORE_START = "end_before_start"
MISSING_ID = "missing_id"
UNKNOWN_REFERENCE = "unknown_reference"

# Reference SQL (DuckDB dialect) stating what each load accepts; the tests
# compare the Spark loads with it.


def _unique_key_sql(table: str, key: str, extra: str = "TRUE") -> str:
    return f"""
WITH d AS (SELECT DISTINCT * FROM {table})
SELECT * FROM d
WHERE {key} IS NOT NULL AND ({extra})
  AND {key} IN (SELECT {key} FROM d GROUP BY {key} HAVING count(*) = 1)
"""


AUFTRAG_LOAD_SQL = _unique_key_sql("auftrag", "auftragid")
AUFTRAG_POSITION_LOAD_SQL = _unique_key_sql(
    "auftrag_position", "auftragpositionid", "bestelltemenge IS NULL OR bestelltemenge >= 1"
)
PRODUKTION_LOAD_SQL = _unique_key_sql("produktion", "produktionid", "endzeit IS NULL OR endzeit >= startzeit")

SENSOR_DEFINITIONS_LOAD_SQL = """
SELECT DISTINCT data_source, address FROM sensor_definitions WHERE data_source IS NOT NULL AND address IS NOT NULL
"""

_CLASSIFIED_READINGS_SQL = """
WITH d AS (SELECT DISTINCT address, data_source, "timestamp", value FROM measurements),
c AS (SELECT data_source, address, "timestamp", count(*) AS n FROM d GROUP BY data_source, address, "timestamp"),
r AS (
    SELECT d.*,
           CASE WHEN d.data_source IS NULL OR d.address IS NULL OR d."timestamp" IS NULL THEN 'null_key'
                WHEN NOT EXISTS (SELECT 1 FROM sensor_definitions s
                                 WHERE s.data_source = d.data_source AND s.address = d.address) THEN 'unknown_sensor'
                WHEN c.n > 1 THEN 'conflicting_key' END AS reason
    FROM d JOIN c ON c.data_source IS NOT DISTINCT FROM d.data_source AND c.address IS NOT DISTINCT FROM d.address
                 AND c."timestamp" IS NOT DISTINCT FROM d."timestamp"
)
"""

MEASUREMENTS_LOAD_SQL = _CLASSIFIED_READINGS_SQL + """
SELECT address, data_source, "timestamp", value, CAST("timestamp" AS DATE) AS day FROM r WHERE reason IS NULL
"""

MEASUREMENTS_QUARANTINE_SQL = _CLASSIFIED_READINGS_SQL + """
SELECT address, data_source, "timestamp", value, reason FROM r WHERE reason IS NOT NULL
"""

PRODUKTION_ID_BACKFILL_SQL = """
WITH d AS (SELECT DISTINCT * FROM produktion), m AS (SELECT coalesce(max(produktionid), 0) AS m FROM d)
SELECT produktionid, auftragpositionid, maschineid, startzeit, endzeit, ausschuss FROM d WHERE produktionid IS NOT NULL
UNION ALL
SELECT m.m + row_number() OVER (ORDER BY startzeit NULLS FIRST, endzeit NULLS FIRST, auftragpositionid NULLS FIRST,
                                         maschineid NULLS FIRST, ausschuss NULLS FIRST),
       auftragpositionid, maschineid, startzeit, endzeit, ausschuss
FROM d, m WHERE d.produktionid IS NULL
"""


def _dimension_summary_sql(table: str, ok: str) -> str:
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read, count(*) AS rows_distinct,
       count(*) FILTER (WHERE ok) AS rows_written, count(*) FILTER (WHERE NOT ok) AS rows_rejected
FROM (SELECT *, {ok} AS ok FROM (SELECT DISTINCT * FROM {table}) x) y
"""


def _unique_ok(key: str) -> str:
    return f"coalesce({key} IS NOT NULL AND count(*) OVER (PARTITION BY {key}) = 1, false)"


MANUFACTURING_DIMENSION_LOAD_SQL = "UNION ALL".join(
    [
        _dimension_summary_sql("kunde", _unique_ok("kundeid")),
        _dimension_summary_sql("zahnradtyp", _unique_ok("zahnradtypid")),
        _dimension_summary_sql("maschine", _unique_ok("maschineid")),
        _dimension_summary_sql(
            "maschinenfaehigkeit",
            "coalesce(maschineid IS NOT NULL AND zahnradtypid IS NOT NULL"
            " AND count(*) OVER (PARTITION BY maschineid, zahnradtypid) = 1"
            " AND maschineid IN (SELECT maschineid FROM (SELECT DISTINCT * FROM maschine) GROUP BY maschineid"
            "                    HAVING count(*) = 1 AND maschineid IS NOT NULL)"
            " AND zahnradtypid IN (SELECT zahnradtypid FROM (SELECT DISTINCT * FROM zahnradtyp) GROUP BY zahnradtypid"
            "                      HAVING count(*) = 1 AND zahnradtypid IS NOT NULL), false)",
        ),
    ]
)


# -- sensors and readings --


def load_sensor_definitions(sensor_definitions: DataFrame) -> LoadResult:
    """One row per distinct (data_source, address) with no null part; text kept exactly."""
    classified = (
        sensor_definitions.groupBy(*SENSOR)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn(
            "reason",
            F.when(F.col("data_source").isNull() | F.col("address").isNull(), F.lit("null_key")),
        )
    )
    return LoadResult(classified, SENSOR)


def load_measurements(measurements: DataFrame, sensor_definitions: DataFrame) -> LoadResult:
    """Accept a distinct reading when its key is complete, its sensor is defined and its key is unique.

    Reasons, first that applies: ``null_key``, ``unknown_sensor`` (the pair
    equals no defined sensor exactly), ``conflicting_key`` (another distinct
    row has the same key; all of them are rejected). Values are not judged.
    The defined sensors are attached with a left join on the exact pair -
    the sensor list is a small dimension, planned as a broadcast when Spark's
    size estimate allows.
    """
    sensors = defined_sensors(sensor_definitions).withColumn("_known", F.lit(True))
    raw = measurements.select("address", "data_source", "timestamp", "value").join(sensors, SENSOR, "left")
    classified = classify_rows(
        raw.select("address", "data_source", "timestamp", "value", F.coalesce("_known", F.lit(False)).alias("_known")),
        READING_KEY,
        [(UNKNOWN_SENSOR, ~F.col("_known"))],
        conflict_reason=CONFLICTING_KEY,
    )
    classified = classified.drop("_known").withColumn("day", calendar_day("timestamp"))
    return LoadResult(classified, ["address", "data_source", "timestamp", "value", "day"])


def measurements_quarantine(measurements: DataFrame, sensor_definitions: DataFrame) -> DataFrame:
    """Rejected distinct readings with the first reason that applies."""
    return load_measurements(measurements, sensor_definitions).rejected.select(
        "address", "data_source", "timestamp", "value", "reason"
    )


def write_measurements(result: LoadResult, table_path: str, quarantine_path: str) -> None:
    """Write accepted readings partitioned by day, and the quarantine; reruns replace both."""
    write_load(result, table_path, quarantine_path, partition_by=["day"])


def write_sensor_definitions(result: LoadResult, table_path: str, quarantine_path: str) -> None:
    write_load(result, table_path, quarantine_path)


# -- manufacturing tables --


def load_orders(auftrag: DataFrame) -> LoadResult:
    """Orders with a unique, non-null auftragid; customers and dates are kept as read."""
    return LoadResult(classify_rows(auftrag, ["auftragid"]), auftrag.columns)


def load_order_lines(auftrag_position: DataFrame) -> LoadResult:
    """Order lines with a unique, non-null id and a quantity that is null or at least 1."""
    qty = F.col("bestelltemenge")
    return LoadResult(
        classify_rows(auftrag_position, ["auftragpositionid"], [(NON_POSITIVE_QUANTITY, qty.isNotNull() & (qty < 1))]),
        auftrag_position.columns,
    )


def load_runs(produktion: DataFrame) -> LoadResult:
    """Runs with a unique, non-null id whose end is null or not before the start.

    Runs reported without an id are held back with reason ``missing_id``;
    :func:`backfill_run_ids` gives them ids.
    """
    checks = [(END_BEFORE_START, F.col("endzeit") < F.col("startzeit"))]
    classified = classify_rows(produktion, ["produktionid"], checks)
    classified = classified.withColumn(
        "reason", F.when(F.col("reason") == "null_key", F.lit(MISSING_ID)).otherwise(F.col("reason"))
    )
    return LoadResult(classified, produktion.columns)


DIMENSIONS = [
    ("kunde", ["kundeid"]),
    ("zahnradtyp", ["zahnradtypid"]),
    ("maschine", ["maschineid"]),
    ("maschinenfaehigkeit", ["maschineid", "zahnradtypid"]),
]


def load_dimensions(tables: dict[str, DataFrame]) -> dict[str, LoadResult]:
    """Customers, gear types, machines and capabilities, each keyed; capabilities must name loaded parents."""
    results = {name: LoadResult(classify_rows(tables[name], keys), tables[name].columns) for name, keys in DIMENSIONS[:3]}
    machines = results["maschine"].accepted.select("maschineid", F.lit(True).alias("_m"))
    types = results["zahnradtyp"].accepted.select("zahnradtypid", F.lit(True).alias("_z"))
    caps = tables["maschinenfaehigkeit"].join(machines, "maschineid", "left").join(types, "zahnradtypid", "left")
    caps = caps.select(
        "maschineid", "zahnradtypid", (F.col("_m").isNotNull() & F.col("_z").isNotNull()).alias("_parents")
    )
    classified = classify_rows(caps, ["maschineid", "zahnradtypid"], [(UNKNOWN_REFERENCE, ~F.col("_parents"))])
    results["maschinenfaehigkeit"] = LoadResult(classified.drop("_parents"), ["maschineid", "zahnradtypid"])
    return results


def dimension_load_summary(results: dict[str, LoadResult]) -> DataFrame:
    """Per dimension table: rows read, distinct rows, rows written and rows rejected."""
    parts = [
        results[name]
        .classified.agg(
            F.sum("_copies").alias("rows_read"),
            F.count(F.lit(1)).alias("rows_distinct"),
            F.count_if(F.col("reason").isNull()).alias("rows_written"),
        )
        .select(
            F.lit(name).alias("table_name"),
            F.coalesce(F.col("rows_read"), F.lit(0)).cast("long").alias("rows_read"),
            "rows_distinct",
            "rows_written",
            (F.col("rows_distinct") - F.col("rows_written")).alias("rows_rejected"),
        )
        for name, _ in DIMENSIONS
    ]
    return reduce(DataFrame.unionByName, parts)


def write_dimensions(results: dict[str, LoadResult], root: str, quarantine_root: str) -> None:
    """Write each typed dimension table and its quarantine under the two roots; reruns replace."""
    for name, result in results.items():
        write_load(result, f"{root.rstrip('/')}/{name}", f"{quarantine_root.rstrip('/')}/{name}")


# -- ids for runs reported without one --

RUN_ORDER = ["startzeit", "endzeit", "auftragpositionid", "maschineid", "ausschuss"]


def backfill_run_ids(produktion: DataFrame, bucket_minutes: int = 1, taken: DataFrame | None = None) -> DataFrame:
    """Every distinct run, those without an id numbered M+1 ... M+k after the largest id M.

    Numbering follows (startzeit, endzeit, auftragpositionid, maschineid,
    ausschuss), nulls first, false before true - a total order over distinct
    rows without an id, so the result does not depend on partitioning.

    A single global ``row_number`` would sort every such run in one task.
    Instead the runs are cut into start-time buckets: each bucket is numbered
    in its own window, and its offset is the number of id-less runs in all
    earlier buckets, from a running sum over the per-bucket counts (one row
    per bucket). Runs start on whole minutes, so one-minute buckets keep each
    numbering window to the runs of one start minute, while the counts table
    stays bounded by the minutes in the data's time span, not by its rows.
    M is a scalar subquery, not a value pulled to the driver. With ``taken``,
    a table of ids given out elsewhere, M is the largest id of both.
    """
    rows = produktion.distinct()
    # Repeats do not change a maximum, so M comes straight from the raw rows.
    ids = produktion if taken is None else produktion.select("produktionid").unionByName(taken.select("produktionid"))
    largest = F.coalesce(ids.agg(F.max("produktionid")).scalar(), F.lit(0).cast("long"))
    width = bucket_minutes * MICROS_PER_MINUTE
    bucket = F.floor(to_micros(F.col("startzeit")) / F.lit(width)).cast("long")
    missing = rows.where(F.col("produktionid").isNull()).withColumn("_b", bucket)
    counts = missing.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        F.col("_b").alias("_bucket"),
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    order = [F.col(c).asc_nulls_first() for c in RUN_ORDER]
    # Null-safe: runs without a start are a bucket of their own, the first.
    numbered = missing.join(offsets, F.col("_b").eqNullSafe(F.col("_bucket"))).withColumn(
        "produktionid",
        largest + F.col("_offset") + F.row_number().over(Window.partitionBy("_b").orderBy(*order)),
    )
    cols = SCHEMAS["produktion"].fieldNames()
    return rows.where(F.col("produktionid").isNotNull()).select(*cols).unionByName(numbered.select(*cols))


def append_backfilled_runs(produktion: DataFrame, run_table_path: str) -> None:
    """Append the runs reported without an id to the run table, under new ids.

    ``produktion`` holds all runs reported so far. It may have grown since the
    last call: a run keeps the id it was appended with, and only runs that the
    table lacks are added, numbered after the largest id of both. Stored rows
    that were reported with their id are runs of their own and stand for no
    run without one.
    """
    columns = SCHEMAS["produktion"].fieldNames()
    reported = produktion.select(*columns)
    new, taken = reported.where("produktionid IS NULL"), reported
    try:
        stored = produktion.sparkSession.read.schema(SCHEMAS["produktion"]).parquet(run_table_path)
        stored = stored.where("produktionid IS NOT NULL")
        # subtract() compares nulls as equal.
        new = new.select(*RUN_ORDER).subtract(stored.subtract(reported).select(*RUN_ORDER))
        new = new.withColumn("produktionid", F.lit(None).cast("long"))
        taken = reported.unionByName(stored)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    append_rows(backfill_run_ids(new, taken=taken), run_table_path, SCHEMAS["produktion"])


# -- jobs: (spark, root) -> DataFrame over the plant tables under ``root`` --


def _tables_of(spark: SparkSession, result: LoadResult, label: str, write: Callable = write_load) -> tuple[DataFrame, DataFrame]:
    """The accepted and the quarantined rows of a load, written to two new tables and read from there."""
    path = scratch_path(spark, label)
    write(result, f"{path}/accepted", f"{path}/quarantine")
    return read_back(spark, f"{path}/accepted", result.accepted.schema), read_back(spark, f"{path}/quarantine", result.rejected.schema)


def sensor_definitions_load_job(spark: SparkSession, root: str) -> DataFrame:
    return _tables_of(spark, load_sensor_definitions(read_table(spark, root, "sensor_definitions")), "sensor-definitions", write_sensor_definitions)[0]


def measurements_load_job(spark: SparkSession, root: str) -> DataFrame:
    result = load_measurements(read_table(spark, root, "measurements"), read_table(spark, root, "sensor_definitions"))
    return _tables_of(spark, result, "measurements", write_measurements)[0]


def measurements_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    return stored(measurements_quarantine(read_table(spark, root, "measurements"), read_table(spark, root, "sensor_definitions")), "measurements-quarantine")


def auftrag_load_job(spark: SparkSession, root: str) -> DataFrame:
    return _tables_of(spark, load_orders(read_table(spark, root, "auftrag")), "orders")[0]


def auftrag_position_load_job(spark: SparkSession, root: str) -> DataFrame:
    return _tables_of(spark, load_order_lines(read_table(spark, root, "auftrag_position")), "order-lines")[0]


def produktion_load_job(spark: SparkSession, root: str) -> DataFrame:
    return _tables_of(spark, load_runs(read_table(spark, root, "produktion")), "runs")[0]


def produktion_id_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """All runs as appended to a new run table."""
    path, schema = scratch_path(spark, "backfilled-runs"), SCHEMAS["produktion"]
    append_rows(backfill_run_ids(read_table(spark, root, "produktion")), path, schema)
    return read_back(spark, path, schema)


def manufacturing_dimension_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the four tables and their quarantines, and sums up what was loaded."""
    results = load_dimensions({name: read_table(spark, root, name) for name, _ in DIMENSIONS})
    path = scratch_path(spark, "dimensions")
    write_dimensions(results, f"{path}/accepted", f"{path}/quarantine")
    return dimension_load_summary(results)
