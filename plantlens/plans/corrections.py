"""Corrections of stored tables: readings with a mistyped address, customers entered twice, missing completion dates.

Each correction returns what it found and leaves the input as it is; the jobs
write the corrected table next to it.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from plantlens.functions.columns import calendar_day, is_false
from plantlens.plans.common import distinct_customers, distinct_lines, distinct_orders
from plantlens.plans.sensor_quality import defined_sensors
from plantlens.session import scratch_path
from plantlens.sources.schemas import SCHEMAS
from plantlens.sources.tables import read_table
from plantlens.sources.writers import read_back, replace_table, stored

SENSOR = ["data_source", "address"]
READING_KEY = [*SENSOR, "timestamp"]

#: Why a reading stays without a sensor.
NO_SENSOR = "no_sensor"
SEVERAL_SENSORS = "several_sensors"
SEVERAL_VALUES = "several_values"
KEY_TAKEN = "key_taken"

# -- reference SQL (DuckDB dialect); the tests compare the jobs with it --

MEASUREMENTS_RECOVERY_SQL = r"""
WITH r AS (SELECT DISTINCT data_source, address, "timestamp", value FROM measurements WHERE "timestamp" IS NOT NULL),
s AS (SELECT DISTINCT data_source, address FROM sensor_definitions),
lost AS (
    SELECT *, regexp_replace(regexp_replace(address, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^0+', '') AS cleaned
    FROM r WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.data_source = r.data_source AND s.address = r.address)
),
c AS (
    SELECT l.data_source AS old_source, l.address AS old_address, l."timestamp", l.value, min(s.data_source) AS data_source, l.cleaned AS address
    FROM lost l JOIN s ON s.address = l.cleaned AND (l.data_source IS NULL OR s.data_source = l.data_source)
    GROUP BY ALL HAVING count(*) = 1
),
f AS (SELECT DISTINCT data_source, address, "timestamp", value FROM c)
SELECT * FROM f
WHERE (SELECT count(*) FROM f g WHERE g.data_source = f.data_source AND g.address = f.address AND g."timestamp" = f."timestamp") = 1
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.data_source = f.data_source AND r.address = f.address AND r."timestamp" = f."timestamp")
"""

KUNDE_MERGE_SQL = r"""
WITH k AS (SELECT DISTINCT kundeid, name FROM kunde),
n AS (SELECT *, trim(regexp_replace(lower(nfc_normalize(name)), '[\s\p{Z}]+', ' ', 'g')) AS plain FROM k),
g AS (SELECT *, CASE WHEN coalesce(plain, '') = '' THEN kundeid END AS alone FROM n),
o AS (SELECT kundeid, count(*) AS orders FROM (SELECT DISTINCT * FROM auftrag) GROUP BY kundeid)
SELECT kundeid, name, min(kundeid) OVER w AS surviving_kundeid, count(*) OVER w AS company_ids,
       CAST(coalesce(sum(orders) OVER w, 0) AS BIGINT) AS company_orders
FROM g LEFT JOIN o USING (kundeid) WINDOW w AS (PARTITION BY plain, alone)
"""

AUFTRAG_COMPLETION_BACKFILL_SQL = """
WITH m AS (
    SELECT auftragpositionid, CAST(min(endzeit) AS DATE) AS made FROM produktion
    WHERE ausschuss = FALSE AND endzeit >= startzeit GROUP BY auftragpositionid
),
o AS (
    SELECT auftragid, max(made) AS made FROM (SELECT DISTINCT auftragpositionid, auftragid FROM auftrag_position) LEFT JOIN m USING (auftragpositionid)
    GROUP BY auftragid HAVING count(*) = count(made)
)
SELECT auftragid, kundeid, bestelldatum, geplantesfertigstellungsdatum,
       coalesce(tatsaechlichesfertigstellungsdatum, made) AS tatsaechlichesfertigstellungsdatum,
       tatsaechlichesfertigstellungsdatum IS NULL AND made IS NOT NULL AS filled
FROM (SELECT DISTINCT * FROM auftrag) LEFT JOIN o USING (auftragid)
"""


# -- readings that match no sensor --


@dataclass
class Recovery:
    """Readings given back to their sensor, and those that stay lost with the ``reason``."""

    recovered: DataFrame
    lost: DataFrame


def recover_measurements(measurements: DataFrame, sensor_definitions: DataFrame) -> Recovery:
    """Find the sensor of readings whose address was typed with padding or whose source is missing.

    An address is compared without white space around it and without leading
    zeros. A reading is given back if exactly one sensor fits and neither
    another reading as stored nor another one given back, with a different
    value, has its sensor and time.

    Lost readings are few, so they are stored once, and the reading table is
    only scanned for their sensors and times, never shuffled for them.
    """
    readings = measurements.select(*READING_KEY, "value").where(F.col("timestamp").isNotNull())
    sensors = defined_sensors(sensor_definitions).where(F.col("data_source").isNotNull() & F.col("address").isNotNull())
    lost = readings.join(sensors, SENSOR, "left_anti").distinct()
    cleaned = F.regexp_replace(F.regexp_replace("address", r"(?U)^\s+|\s+$", ""), "^0+", "")

    # Sensors by address and source, and by address alone for readings without a source.
    fit = [F.col("address").alias("cleaned"), "wanted", "new_source", "sensors"]
    by_source = sensors.withColumns({"wanted": F.col("data_source"), "new_source": F.col("data_source"), "sensors": F.lit(1).cast("long")})
    by_address = sensors.groupBy("address").agg(F.min("data_source").alias("new_source"), F.count("*").alias("sensors"))
    fits = by_source.select(fit).unionByName(by_address.withColumn("wanted", F.lit(None).cast("string")).select(fit))
    matched = lost.withColumn("cleaned", cleaned).alias("l").join(
        fits.alias("f"), (F.col("l.cleaned") == F.col("f.cleaned")) & F.col("data_source").eqNullSafe(F.col("wanted")), "left"
    )
    matched = stored(matched.select(*READING_KEY, "value", "l.cleaned", "new_source", "sensors"), "lost-readings")

    new_key = [F.col("new_source").alias("data_source"), F.col("cleaned").alias("address"), "timestamp"]
    repaired = matched.where("sensors = 1").select(*new_key, "value").distinct()
    keys = stored(repaired.groupBy(*READING_KEY).agg(F.count("*").alias("versions"), F.max("value").alias("value")), "repaired-readings")
    taken = readings.select(*READING_KEY).join(keys.select(*READING_KEY), READING_KEY, "left_semi").distinct()
    clash = F.when(F.col("taken"), KEY_TAKEN).when(F.col("versions") > 1, SEVERAL_VALUES)
    judged = keys.join(taken.withColumn("taken", F.lit(True)), READING_KEY, "left").withColumn("clash", clash)
    judged = stored(judged.select(*READING_KEY, "value", "clash"), "judged-readings")

    clashes = judged.where("clash IS NOT NULL").select(F.col("data_source").alias("new_source"), F.col("address").alias("cleaned"), "timestamp", "clash")
    reason = F.when(F.col("sensors").isNull(), NO_SENSOR).when(F.col("sensors") > 1, SEVERAL_SENSORS).otherwise(F.col("clash"))
    still = matched.join(clashes, ["new_source", "cleaned", "timestamp"], "left").withColumn("reason", reason)
    return Recovery(judged.where("clash IS NULL").drop("clash"), still.where("reason IS NOT NULL").select(*READING_KEY, "value", "reason"))


def append_recovered(recovered: DataFrame, table_path: str) -> None:
    """Add recovered readings to a reading table stored by day; those it already has are left out."""
    new = recovered
    try:
        table = recovered.sparkSession.read.schema(SCHEMAS["measurements"]).parquet(table_path)
        new = recovered.join(table.join(recovered.select(*READING_KEY), READING_KEY, "left_semi"), READING_KEY, "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    new = new.withColumn("day", calendar_day("timestamp")).hint("rebalance", F.col("day"))
    new.write.mode("append").partitionBy("day").parquet(table_path)


# -- customers entered under several ids --


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names in composed form and lower case with single spaces; Spark has no function for Unicode forms."""
    return names.map(lambda name: " ".join(unicodedata.normalize("NFC", name).lower().split()), na_action="ignore")


def merge_customers(kunde: DataFrame, auftrag: DataFrame) -> DataFrame:
    """For each customer id the smallest id under which its company was entered, and the company's ids and orders.

    Names that differ only in case, white space or Unicode form are one
    company. A customer without a name is a company of its own.
    """
    orders = distinct_orders(auftrag, "kundeid").groupBy("kundeid").agg(F.count("*").alias("orders"))
    customers = distinct_customers(kunde, "name").withColumn("plain", F.coalesce(plain_name("name"), F.lit("")))
    customers = customers.withColumn("alone", F.when(F.col("plain") == "", F.col("kundeid")).otherwise(F.lit(0)))
    customers = stored(customers.join(orders, "kundeid", "left"), "named-customers")
    companies = customers.groupBy("plain", "alone").agg(
        F.min("kundeid").alias("surviving_kundeid"), F.count("*").alias("company_ids"), F.coalesce(F.sum("orders"), F.lit(0)).alias("company_orders")
    )
    return customers.join(companies, ["plain", "alone"]).select("kundeid", "name", "surviving_kundeid", "company_ids", "company_orders")


def orders_of_merged(auftrag: DataFrame, merged: DataFrame) -> DataFrame:
    """The distinct orders under their customer's surviving id; missing and unknown ids stay."""
    moved = merged.where("kundeid <> surviving_kundeid").select("kundeid", "surviving_kundeid")
    customer = F.coalesce("surviving_kundeid", "kundeid")
    return auftrag.distinct().join(moved, "kundeid", "left").withColumn("kundeid", customer).select(auftrag.columns)


# -- orders without a completion date --


def backfill_completion(auftrag: DataFrame, auftrag_position: DataFrame, produktion: DataFrame) -> DataFrame:
    """Distinct orders, with the day on which their last line was made where the completion date is missing.

    A line is made when its first good run ends. Orders without lines or with
    an unmade line stay open; ``filled`` marks the dates that were set.
    """
    good = produktion.where(is_false("ausschuss") & (F.col("endzeit") >= F.col("startzeit")))
    made = good.groupBy("auftragpositionid").agg(calendar_day(F.min("endzeit")).alias("made"))
    lines = distinct_lines(auftrag_position, "auftragid").join(made, "auftragpositionid", "left")
    complete = lines.groupBy("auftragid").agg(F.max("made").alias("made"), F.count_if(F.col("made").isNull()).alias("unmade"))
    orders = auftrag.distinct().join(complete.where("unmade = 0").drop("unmade"), "auftragid", "left")
    date = "tatsaechlichesfertigstellungsdatum"
    filled = orders.withColumn("filled", F.col(date).isNull() & F.col("made").isNotNull())
    return filled.withColumn(date, F.coalesce(date, "made")).select(*auftrag.columns, "filled")


# -- jobs: (spark, root) -> DataFrame over the plant tables under ``root`` --


def measurements_recovery_job(spark: SparkSession, root: str) -> DataFrame:
    """Readings given back to their sensor, as added to a reading table; the lost ones are listed beside it."""
    found = recover_measurements(read_table(spark, root, "measurements"), read_table(spark, root, "sensor_definitions"))
    path = scratch_path(spark, "recovered-readings")
    append_recovered(found.recovered, f"{path}/readings")
    replace_table(found.lost, f"{path}/lost")
    return read_back(spark, f"{path}/readings", found.recovered.schema)


def kunde_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """The customers with their surviving ids; the orders are written under those."""
    orders = read_table(spark, root, "auftrag")
    merged = stored(merge_customers(read_table(spark, root, "kunde"), orders), "merged-customers")
    replace_table(orders_of_merged(orders, merged), scratch_path(spark, "orders-of-merged"))
    return merged


def auftrag_completion_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    return stored(backfill_completion(*(read_table(spark, root, name) for name in ("auftrag", "auftrag_position", "produktion"))), "completed-orders")
