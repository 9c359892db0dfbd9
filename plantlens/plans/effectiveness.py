"""How effective machines are, which sensors go along with scrap, and which customers carry the volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.functions.columns import calendar_day, day_start, duration_minutes, hour_start, is_true, ratio
from plantlens.operators.intervals import daily_union_micros
from plantlens.plans.common import distinct_gear_types, distinct_lines, distinct_orders, distinct_runs
from plantlens.sources.tables import read_table
from plantlens.sources.writers import stored

SENSOR = ["data_source", "address"]
MICROS_PER_HOUR = 3_600_000_000

# -- reference SQL (DuckDB dialect); the tests compare the jobs with it --

MACHINE_OEE_SQL = """
WITH r AS (SELECT DISTINCT *, CAST(startzeit AS DATE) AS day FROM produktion WHERE endzeit > startzeit),
p AS (
    SELECT maschineid, day, greatest(startzeit, day + INTERVAL 6 HOUR) AS s, least(endzeit, day + INTERVAL 22 HOUR) AS e FROM r
),
o AS (
    SELECT *, max(e) OVER (PARTITION BY maschineid, day ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM p WHERE e > s
),
b AS (
    SELECT maschineid, day, sum(greatest(epoch_us(e) - epoch_us(greatest(s, coalesce(reach, s))), 0)) / 57600000000.0 AS busy FROM o GROUP BY ALL
),
t AS (
    SELECT maschineid, day, coalesce(any_value(busy), 0) AS availability,
           sum(z.vorgabeproduktionszeit) / (sum(epoch_us(endzeit) - epoch_us(startzeit)) FILTER (WHERE z.vorgabeproduktionszeit IS NOT NULL) / 60000000.0) AS performance,
           avg(CASE WHEN ausschuss THEN 0.0 WHEN NOT ausschuss THEN 1.0 END) AS quality
    FROM r LEFT JOIN b USING (maschineid, day)
    LEFT JOIN (SELECT DISTINCT auftragpositionid, zahnradtypid FROM auftrag_position) l USING (auftragpositionid)
    LEFT JOIN zahnradtyp z ON z.zahnradtypid = l.zahnradtypid
    GROUP BY maschineid, day
)
SELECT *, availability * performance * quality AS oee FROM t
"""

SCRAP_SENSOR_CORRELATION_SQL = """
WITH s AS (
    SELECT date_trunc('hour', startzeit) AS hour, avg(CAST(ausschuss AS INT)) AS scrap
    FROM (SELECT DISTINCT * FROM produktion WHERE ausschuss IS NOT NULL) GROUP BY hour
),
m AS (
    SELECT data_source, address, date_trunc('hour', "timestamp") AS hour, avg(value) AS mean
    FROM (SELECT DISTINCT * FROM measurements WHERE value BETWEEN 1 AND 1000) GROUP BY ALL
)
SELECT data_source, address, count(*) AS hours,
       CASE WHEN min(mean) < max(mean) AND min(scrap) < max(scrap) THEN corr(mean, scrap) END AS correlation
FROM m JOIN s USING (hour) GROUP BY data_source, address
"""

CUSTOMER_ABC_ANALYSIS_SQL = """
WITH q AS (
    SELECT kundeid, sum(bestelltemenge) AS quantity
    FROM (SELECT DISTINCT * FROM auftrag_position WHERE bestelltemenge > 0) JOIN (SELECT DISTINCT auftragid, kundeid FROM auftrag) USING (auftragid)
    WHERE kundeid IS NOT NULL GROUP BY kundeid
),
c AS (
    SELECT *, row_number() OVER w AS rank, sum(quantity) OVER (w ROWS UNBOUNDED PRECEDING) AS upto, sum(quantity) OVER () AS total
    FROM q WINDOW w AS (ORDER BY quantity DESC, kundeid)
)
SELECT kundeid, CAST(quantity AS BIGINT) AS quantity, rank, CAST(upto AS DOUBLE) / total AS cumulative_share,
       CASE WHEN 100 * (upto - quantity) < 80 * total THEN 'A' WHEN 100 * (upto - quantity) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM c
"""


def machine_oee(produktion: DataFrame, auftrag_position: DataFrame, zahnradtyp: DataFrame, first_hour: int = 6, last_hour: int = 22) -> DataFrame:
    """Overall equipment effectiveness per machine and day on which runs started: availability x performance x quality.

    Availability is the share of the production window in which one of the
    day's runs was in progress, performance the target time against the time
    taken, quality the share of runs without scrap. A factor without any run
    to judge by is null, and so is the product.
    """
    runs = distinct_runs(produktion.where(F.col("endzeit") > F.col("startzeit"))).withColumn("day", calendar_day("startzeit"))

    # A run counts on the day it started only, so what it does after that day's window is cut off.
    closing = F.timestamp_add("HOUR", F.lit(last_hour), day_start("startzeit"))
    within = runs.select("maschineid", "startzeit", F.least("endzeit", closing).alias("endzeit"))
    busy = daily_union_micros(within, ["maschineid"], "startzeit", "endzeit", hours=(first_hour, last_hour))

    targets = distinct_gear_types(zahnradtyp).select("zahnradtypid", F.col("vorgabeproduktionszeit").alias("target")).where("target IS NOT NULL")
    lines = distinct_lines(auftrag_position, "zahnradtypid").join(targets, "zahnradtypid").select("auftragpositionid", "target")
    taken = F.when(F.col("target").isNotNull(), duration_minutes("startzeit", "endzeit"))
    days = runs.join(lines, "auftragpositionid", "left").groupBy("maschineid", "day").agg(
        ratio(F.sum("target"), F.sum(taken)).alias("performance"), (1 - F.avg(F.col("ausschuss").cast("int"))).alias("quality")
    )
    availability = F.coalesce(F.col("busy_us"), F.lit(0)) / F.lit(float((last_hour - first_hour) * MICROS_PER_HOUR))
    days = days.join(busy, ["maschineid", "day"], "left").withColumn("availability", availability)
    oee = F.col("availability") * F.col("performance") * F.col("quality")
    return days.select("maschineid", "day", "availability", "performance", "quality", oee.alias("oee"))


def scrap_sensor_correlation(measurements: DataFrame, produktion: DataFrame, lowest: int = 1, highest: int = 1000) -> DataFrame:
    """Pearson correlation of each sensor's hourly mean with the plant's hourly scrap rate, over the hours that have both.

    Null where either never changes. Values outside ``lowest`` to ``highest``
    are faults and don't count.
    """
    flagged = distinct_runs(produktion.where(F.col("ausschuss").isNotNull()))
    scrap = flagged.groupBy(hour_start("startzeit").alias("hour")).agg(F.avg(is_true("ausschuss").cast("int")).alias("scrap"))
    readings = measurements.select(*SENSOR, "timestamp", "value").where(F.col("value").between(lowest, highest)).distinct()
    means = readings.groupBy(*SENSOR, hour_start("timestamp").alias("hour")).agg(F.avg("value").alias("mean"))
    spread = F.sqrt(F.var_pop("mean") * F.var_pop("scrap"))
    found = means.join(scrap, "hour").groupBy(*SENSOR).agg(
        F.count("*").alias("hours"), ratio(F.covar_pop("mean", "scrap"), spread).alias("correlation")
    )
    c = F.col("correlation")
    return found.withColumn("correlation", F.when(F.abs(c) > 1, F.signum(c)).otherwise(c))


def customer_abc_analysis(auftrag: DataFrame, auftrag_position: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Customers ranked by ordered quantity, in class A until ``a_percent`` % of the total is reached, B until ``b_percent`` %.

    Customers are sorted into ranges. Each range is ranked on its own, on from
    the sums of those before it, so no task sorts them all.
    """
    lines = distinct_lines(auftrag_position, "auftragid", "bestelltemenge").where("bestelltemenge > 0")
    quantities = lines.groupBy("auftragid").agg(F.sum("bestelltemenge").alias("quantity"))
    orders = distinct_orders(auftrag, "kundeid").where(F.col("kundeid").isNotNull())
    customers = orders.join(quantities, "auftragid").groupBy("kundeid").agg(F.sum("quantity").alias("quantity"))
    order = [F.desc("quantity"), F.asc("kundeid")]
    ranged = stored(customers.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranked-customers")

    parts = ranged.groupBy("part").agg(F.count("*").alias("n"), F.sum("quantity").alias("sum"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "part",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("sum_before"),
        F.sum("sum").over(Window.partitionBy()).alias("total"),
    )
    within = Window.partitionBy("part").orderBy(*order)
    upto = F.sum("quantity").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.col("sum_before")
    ranked = ranged.join(offsets, "part").withColumns({"rank": F.row_number().over(within) + F.col("n_before"), "upto": upto})
    before = 100 * (F.col("upto") - F.col("quantity"))
    abc_class = F.when(before < a_percent * F.col("total"), "A").when(before < b_percent * F.col("total"), "B").otherwise("C")
    return ranked.select("kundeid", "quantity", "rank", ratio(F.col("upto"), F.col("total")).alias("cumulative_share"), abc_class.alias("abc_class"))


# -- jobs: (spark, root) -> DataFrame over the plant tables under ``root`` --


def machine_oee_job(spark: SparkSession, root: str) -> DataFrame:
    return machine_oee(*(read_table(spark, root, name) for name in ("produktion", "auftrag_position", "zahnradtyp")))


def scrap_sensor_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return scrap_sensor_correlation(read_table(spark, root, "measurements"), read_table(spark, root, "produktion"))


def customer_abc_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_abc_analysis(read_table(spark, root, "auftrag"), read_table(spark, root, "auftrag_position"))
