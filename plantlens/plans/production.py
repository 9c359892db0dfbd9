"""Production-run reports: which machine made what, how long it took, what was scrapped.

A run (``produktion``) names an order line (``auftrag_position``) and a
machine (``maschine``); the line names a gear type (``zahnradtyp``) and an
order (``auftrag``), the order a customer (``kunde``). Durations are
``endzeit - startzeit`` in fractional minutes, taken in whole microseconds
and summed as integers before one final division, so means do not depend
on summation order.

Scale notes. Gear types and machines are small fixed tables; joins to them
are planned as broadcast hash joins from Spark's own size estimate, with no
shuffle of the run table. The run-to-line join is between two large tables:
where the report only needs per-line numbers, runs are first aggregated per
``auftragpositionid`` - which is also the join's shuffle key, so the partial
aggregate shrinks what is shuffled and the join reuses that partitioning. A
line or customer that holds a large share of the runs is split by adaptive
execution's skew-join handling rather than sent to one task.
Machine 1 holds about a third of all runs; every per-machine count is a
partial aggregate, so that skew never reaches one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.functions.columns import (
    calendar_day,
    duration_micros,
    duration_minutes,
    is_false,
    is_true,
    micros_to_minutes,
    ratio,
)
from plantlens.operators.quantiles import approximate_stats, interpolated_stats
from plantlens.plans.common import (
    distinct_customers,
    distinct_gear_types,
    distinct_lines,
    distinct_machines,
    distinct_orders,
    distinct_runs,
)
from plantlens.session import scratch_path
from plantlens.sources.tables import read_table
from plantlens.sources.writers import read_back

_D = "(epoch_us(endzeit) - epoch_us(startzeit)) / 60000000.0"
_RUNS = "(SELECT DISTINCT * FROM produktion)"
_LINES = "(SELECT DISTINCT * FROM auftrag_position)"
_TYPES = "(SELECT DISTINCT * FROM zahnradtyp)"
_MACHINES = "(SELECT DISTINCT * FROM maschine)"

# Reference SQL (DuckDB dialect) stating each result; the tests compare with it.

PRODUCTION_TRACE_SQL = f"""
SELECT r.produktionid, m.hersteller, z.typbezeichnung
FROM {_RUNS} r JOIN {_MACHINES} m ON r.maschineid = m.maschineid
JOIN {_LINES} p ON r.auftragpositionid = p.auftragpositionid
JOIN {_TYPES} z ON p.zahnradtypid = z.zahnradtypid
"""

MACHINE_LOAD_SQL = f"""
SELECT m.maschineid, m.hersteller, count(r.maschineid) AS produktionen
FROM {_MACHINES} m LEFT JOIN {_RUNS} r ON r.maschineid = m.maschineid
GROUP BY m.maschineid, m.hersteller
"""

MEAN_PRODUCTION_TIME_SQL = f"""
SELECT z.typbezeichnung, avg({_D}) AS durchschnittszeit_min
FROM {_RUNS} r JOIN {_LINES} p ON r.auftragpositionid = p.auftragpositionid
JOIN {_TYPES} z ON p.zahnradtypid = z.zahnradtypid
WHERE r.ausschuss = false
GROUP BY z.typbezeichnung
"""

PRODUCTION_TIME_QUANTILES_SQL = f"""
SELECT z.typbezeichnung, count(*) AS runs,
       CAST(quantile_cont({_D}, 0.5) AS DOUBLE) AS median_min,
       CAST(quantile_cont({_D}, 0.25) AS DOUBLE) AS first_quartile_min
FROM {_RUNS} r JOIN {_LINES} p ON r.auftragpositionid = p.auftragpositionid
JOIN {_TYPES} z ON p.zahnradtypid = z.zahnradtypid
WHERE r.ausschuss = false
GROUP BY z.typbezeichnung
"""

SCRAP_RATE_BY_MACHINE_SQL = f"""
SELECT r.maschineid, m.hersteller, count(r.ausschuss) AS runs, count(*) FILTER (WHERE r.ausschuss) AS scrap_runs,
       CASE WHEN count(r.ausschuss) > 0
            THEN CAST(count(*) FILTER (WHERE r.ausschuss) AS DOUBLE) / count(r.ausschuss) END AS scrap_rate
FROM {_RUNS} r LEFT JOIN {_MACHINES} m ON r.maschineid = m.maschineid
GROUP BY r.maschineid, m.hersteller
"""

SCRAP_RATE_BY_GEAR_TYPE_SQL = f"""
SELECT p.zahnradtypid, count(*) AS runs, count(*) FILTER (WHERE r.ausschuss) AS scrap_runs,
       CAST(count(*) FILTER (WHERE r.ausschuss) AS DOUBLE) / count(*) AS scrap_rate
FROM {_RUNS} r JOIN {_LINES} p ON r.auftragpositionid = p.auftragpositionid
WHERE r.ausschuss IS NOT NULL AND p.zahnradtypid IS NOT NULL
GROUP BY p.zahnradtypid
"""

MACHINE_DAILY_RUNS_SQL = f"""
SELECT maschineid, CAST(startzeit AS DATE) AS day, count(*) AS runs, count(*) FILTER (WHERE ausschuss) AS scrap_runs,
       avg({_D}) AS mean_minutes
FROM {_RUNS} r GROUP BY maschineid, CAST(startzeit AS DATE)
"""

PRODUCTION_VS_PLAN_SQL = f"""
SELECT p.auftragpositionid, count(*) AS runs, sum(r.d) AS actual_minutes,
       p.geplanteproduktionsdauer AS planned_minutes, sum(r.d) - p.geplanteproduktionsdauer AS deviation_minutes
FROM {_LINES} p
JOIN (SELECT *, {_D} AS d FROM {_RUNS} x WHERE ausschuss = false AND endzeit IS NOT NULL) r
  ON r.auftragpositionid = p.auftragpositionid
WHERE p.geplanteproduktionsdauer IS NOT NULL
GROUP BY p.auftragpositionid, p.geplanteproduktionsdauer
"""

GEAR_TYPE_TARGET_DEVIATION_SQL = f"""
SELECT z.zahnradtypid, z.typbezeichnung, count(*) AS runs, avg(r.d) AS mean_minutes,
       z.vorgabeproduktionszeit AS target_minutes, avg(r.d) / z.vorgabeproduktionszeit AS ratio
FROM (SELECT *, {_D} AS d FROM {_RUNS} x WHERE ausschuss = false AND endzeit IS NOT NULL) r
JOIN {_LINES} p ON r.auftragpositionid = p.auftragpositionid
JOIN {_TYPES} z ON p.zahnradtypid = z.zahnradtypid
WHERE z.vorgabeproduktionszeit IS NOT NULL
GROUP BY z.zahnradtypid, z.typbezeichnung, z.vorgabeproduktionszeit
"""

CUSTOMER_PRODUCTION_SUMMARY_SQL = f"""
WITH owned AS (
    SELECT a.kundeid, r.ausschuss, {_D} AS d
    FROM {_RUNS} r JOIN {_LINES} p ON r.auftragpositionid = p.auftragpositionid
    JOIN (SELECT DISTINCT * FROM auftrag) a ON p.auftragid = a.auftragid
)
SELECT k.kundeid, k.name, count(o.kundeid) AS runs, count(*) FILTER (WHERE o.ausschuss) AS scrap_runs,
       avg(o.d) AS mean_minutes
FROM (SELECT DISTINCT kundeid, name FROM kunde) k LEFT JOIN owned o ON o.kundeid = k.kundeid
GROUP BY k.kundeid, k.name
"""

PRODUCTION_CAPABILITY_VIOLATIONS_SQL = f"""
SELECT r.maschineid, p.zahnradtypid, count(*) AS runs, count(*) FILTER (WHERE r.ausschuss) AS scrap_runs
FROM {_RUNS} r JOIN {_LINES} p ON r.auftragpositionid = p.auftragpositionid
WHERE p.zahnradtypid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM maschinenfaehigkeit f WHERE f.maschineid = r.maschineid AND f.zahnradtypid = p.zahnradtypid)
GROUP BY r.maschineid, p.zahnradtypid
"""

PRODUCTION_RUN_ANOMALIES_SQL = f"""
WITH r AS {_RUNS}
SELECT *, 'null_id' AS reason FROM r WHERE produktionid IS NULL
UNION ALL SELECT *, 'null_end' FROM r WHERE endzeit IS NULL
UNION ALL SELECT *, 'end_before_start' FROM r WHERE endzeit < startzeit
UNION ALL SELECT *, 'null_scrap' FROM r WHERE ausschuss IS NULL
"""

PRODUCTION_FACT_TABLE_SQL = f"""
SELECT r.produktionid, r.startzeit, r.endzeit, {_D.replace('endzeit', 'r.endzeit').replace('startzeit', 'r.startzeit')}
       AS duration_min, r.ausschuss, r.maschineid, m.hersteller, r.auftragpositionid, p.zahnradtypid,
       z.typbezeichnung, p.bestelltemenge, p.auftragid, a.bestelldatum, a.kundeid, k.name AS kundenname,
       CAST(r.startzeit AS DATE) AS start_day
FROM {_RUNS} r
LEFT JOIN {_MACHINES} m ON r.maschineid = m.maschineid
LEFT JOIN {_LINES} p ON r.auftragpositionid = p.auftragpositionid
LEFT JOIN {_TYPES} z ON p.zahnradtypid = z.zahnradtypid
LEFT JOIN (SELECT DISTINCT * FROM auftrag) a ON p.auftragid = a.auftragid
LEFT JOIN (SELECT DISTINCT * FROM kunde) k ON a.kundeid = k.kundeid
"""

MACHINE_CAPABILITY_COVERAGE_SQL = f"""
WITH f AS (SELECT DISTINCT maschineid, zahnradtypid FROM maschinenfaehigkeit),
r AS (SELECT p.zahnradtypid, x.maschineid FROM {_RUNS} x JOIN {_LINES} p ON x.auftragpositionid = p.auftragpositionid)
SELECT z.zahnradtypid, z.typbezeichnung,
       (SELECT count(*) FROM f WHERE f.zahnradtypid = z.zahnradtypid) AS capable_machines,
       (SELECT count(DISTINCT maschineid) FROM r WHERE r.zahnradtypid = z.zahnradtypid) AS producing_machines,
       (SELECT count(*) FROM r WHERE r.zahnradtypid = z.zahnradtypid) AS runs,
       (SELECT count(*) FROM r WHERE r.zahnradtypid = z.zahnradtypid
          AND EXISTS (SELECT 1 FROM f WHERE f.zahnradtypid = r.zahnradtypid AND f.maschineid = r.maschineid))
          AS runs_on_capable
FROM (SELECT DISTINCT zahnradtypid, typbezeichnung FROM zahnradtyp) z
"""

RUN_REASONS = ("null_id", "null_end", "end_before_start", "null_scrap")


def _gear_type_of_line(auftrag_position: DataFrame) -> DataFrame:
    return distinct_lines(auftrag_position, "zahnradtypid")


def production_trace(
    produktion: DataFrame, maschine: DataFrame, auftrag_position: DataFrame, zahnradtyp: DataFrame
) -> DataFrame:
    """Maker and gear type name of every run whose machine, line and gear type exist; scrap included.

    Runs meet the machines (broadcast) and lines meet the gear types
    (broadcast) before the one large join, so rows that would drop out are
    gone before anything is shuffled.
    """
    runs = distinct_runs(produktion).select("produktionid", "auftragpositionid", "maschineid")
    runs = runs.join(distinct_machines(maschine).select("maschineid", "hersteller"), "maschineid")
    lines = _gear_type_of_line(auftrag_position).join(
        distinct_gear_types(zahnradtyp).select("zahnradtypid", "typbezeichnung"), "zahnradtypid"
    )
    return runs.join(lines, "auftragpositionid").select("produktionid", "hersteller", "typbezeichnung")


def machine_load(maschine: DataFrame, produktion: DataFrame) -> DataFrame:
    """Distinct runs per machine of ``maschine``, idle machines as 0, busiest first."""
    per_machine = distinct_runs(produktion).groupBy("maschineid").agg(F.count(F.lit(1)).alias("produktionen"))
    return (
        distinct_machines(maschine)
        .select("maschineid", "hersteller")
        .join(per_machine, "maschineid", "left")
        .select("maschineid", "hersteller", F.coalesce("produktionen", F.lit(0)).alias("produktionen"))
        .orderBy(F.desc("produktionen"), "maschineid")
    )


def _good_runs_with_type_name(
    produktion: DataFrame, auftrag_position: DataFrame, zahnradtyp: DataFrame
) -> DataFrame:
    """Non-scrap runs with the exact name of their line's gear type and duration in microseconds."""
    runs = (
        distinct_runs(produktion)
        .where(is_false("ausschuss"))
        .select("auftragpositionid", duration_micros("startzeit", "endzeit").alias("us"))
    )
    lines = _gear_type_of_line(auftrag_position).join(
        distinct_gear_types(zahnradtyp).select("zahnradtypid", "typbezeichnung"), "zahnradtypid"
    )
    return runs.join(lines, "auftragpositionid").select("typbezeichnung", "us")


def mean_production_time(produktion: DataFrame, auftrag_position: DataFrame, zahnradtyp: DataFrame) -> DataFrame:
    """Mean minutes of non-scrap runs per gear type name; types sharing a name merge."""
    return (
        _good_runs_with_type_name(produktion, auftrag_position, zahnradtyp)
        .groupBy("typbezeichnung")
        .agg(micros_to_minutes(F.avg("us")).alias("durchschnittszeit_min"))
    )


def production_time_quantiles(
    produktion: DataFrame, auftrag_position: DataFrame, zahnradtyp: DataFrame
) -> DataFrame:
    """Per gear type name: non-scrap runs with interpolated median and first quartile of minutes."""
    stats = interpolated_stats(
        _good_runs_with_type_name(produktion, auftrag_position, zahnradtyp), ["typbezeichnung"], "us",
        count_name="runs", mean_name="_mean", median_name="_median", quartile_name="_quartile",
    )
    return stats.select(
        "typbezeichnung",
        "runs",
        micros_to_minutes(F.col("_median")).alias("median_min"),
        micros_to_minutes(F.col("_quartile")).alias("first_quartile_min"),
    )


def production_time_quantiles_approx(
    produktion: DataFrame, auftrag_position: DataFrame, zahnradtyp: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Per gear type name: exact run count, approximate median and first quartile of minutes."""
    stats = approximate_stats(
        _good_runs_with_type_name(produktion, auftrag_position, zahnradtyp), ["typbezeichnung"], "us",
        accuracy=accuracy, count_name="runs", mean_name=None, median_name="_median", quartile_name="_quartile",
    )
    return stats.select(
        "typbezeichnung",
        "runs",
        micros_to_minutes(F.col("_median")).alias("median_min"),
        micros_to_minutes(F.col("_quartile")).alias("first_quartile_min"),
    )


def _scrap_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    known = F.col("ausschuss").isNotNull()
    return df.groupBy(*keys).agg(
        F.count_if(known).alias("runs"), F.count_if(is_true("ausschuss")).alias("scrap_runs")
    )


def scrap_rate_by_machine(produktion: DataFrame, maschine: DataFrame) -> DataFrame:
    """Per machine id in the runs: runs with a known scrap flag, scrap runs and rate, maker when known."""
    counts = _scrap_counts(distinct_runs(produktion), ["maschineid"])
    return counts.join(distinct_machines(maschine).select("maschineid", "hersteller"), "maschineid", "left").select(
        "maschineid", "hersteller", "runs", "scrap_runs", ratio(F.col("scrap_runs"), F.col("runs")).alias("scrap_rate")
    )


def scrap_rate_by_gear_type(produktion: DataFrame, auftrag_position: DataFrame) -> DataFrame:
    """Per gear type id of the produced line: runs with a known scrap flag, scrap runs and rate.

    Runs are counted per line first (the join key), then per gear type.
    """
    per_line = _scrap_counts(
        distinct_runs(produktion).where(F.col("ausschuss").isNotNull()), ["auftragpositionid"]
    )
    lines = _gear_type_of_line(auftrag_position).where(F.col("zahnradtypid").isNotNull())
    return (
        per_line.join(lines, "auftragpositionid")
        .groupBy("zahnradtypid")
        .agg(F.sum("runs").alias("runs"), F.sum("scrap_runs").alias("scrap_runs"))
        .withColumn("scrap_rate", ratio(F.col("scrap_runs"), F.col("runs")))
    )


def machine_daily_runs(produktion: DataFrame) -> DataFrame:
    """Per machine and start day: runs, scrap runs and mean minutes of runs with an end."""
    return (
        distinct_runs(produktion)
        .groupBy("maschineid", calendar_day("startzeit").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(is_true("ausschuss")).alias("scrap_runs"),
            micros_to_minutes(F.avg(duration_micros("startzeit", "endzeit"))).alias("mean_minutes"),
        )
    )


def _good_finished_runs_per_line(produktion: DataFrame) -> DataFrame:
    """Per order line: non-scrap runs with an end, and the exact sum of their microseconds."""
    return (
        distinct_runs(produktion)
        .where(is_false("ausschuss") & F.col("endzeit").isNotNull())
        .groupBy("auftragpositionid")
        .agg(F.count(F.lit(1)).alias("runs"), F.sum(duration_micros("startzeit", "endzeit")).alias("us"))
    )


def production_vs_plan(auftrag_position: DataFrame, produktion: DataFrame) -> DataFrame:
    """Per order line with a plan: planned minutes against the total minutes of its non-scrap runs."""
    lines = distinct_lines(auftrag_position, "geplanteproduktionsdauer").where(
        F.col("geplanteproduktionsdauer").isNotNull()
    )
    actual = micros_to_minutes(F.col("us"))
    return _good_finished_runs_per_line(produktion).join(lines, "auftragpositionid").select(
        "auftragpositionid",
        "runs",
        actual.alias("actual_minutes"),
        F.col("geplanteproduktionsdauer").alias("planned_minutes"),
        (actual - F.col("geplanteproduktionsdauer")).alias("deviation_minutes"),
    )


def gear_type_target_deviation(
    produktion: DataFrame, auftrag_position: DataFrame, zahnradtyp: DataFrame
) -> DataFrame:
    """Per gear type id with a target time: mean non-scrap run minutes against the target."""
    per_type = (
        _good_finished_runs_per_line(produktion)
        .join(_gear_type_of_line(auftrag_position), "auftragpositionid")
        .groupBy("zahnradtypid")
        .agg(F.sum("runs").alias("runs"), F.sum("us").alias("us"))
    )
    types = distinct_gear_types(zahnradtyp).where(F.col("vorgabeproduktionszeit").isNotNull())
    mean = micros_to_minutes(F.col("us")) / F.col("runs")
    return per_type.join(types, "zahnradtypid").select(
        "zahnradtypid",
        "typbezeichnung",
        "runs",
        mean.alias("mean_minutes"),
        F.col("vorgabeproduktionszeit").alias("target_minutes"),
        ratio(mean, F.col("vorgabeproduktionszeit")).alias("ratio"),
    )


def customer_production_summary(
    kunde: DataFrame, auftrag: DataFrame, auftrag_position: DataFrame, produktion: DataFrame
) -> DataFrame:
    """Per customer: runs for its orders, scrap runs and mean minutes; zero runs for idle customers.

    Runs are rolled up per line, then per order, then per customer; each join
    meets one pre-aggregated row per key, so the customer holding a tenth of
    all orders is a single row by the time it is joined.
    """
    us = duration_micros("startzeit", "endzeit")
    per_line = (
        distinct_runs(produktion)
        .groupBy("auftragpositionid")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(is_true("ausschuss")).alias("scrap_runs"),
            F.sum(us).alias("us"),
            F.count(us).alias("timed"),
        )
    )
    sums = [F.sum(c).alias(c) for c in ("runs", "scrap_runs", "us", "timed")]
    per_order = (
        per_line.join(distinct_lines(auftrag_position, "auftragid"), "auftragpositionid")
        .groupBy("auftragid")
        .agg(*sums)
    )
    per_customer = (
        per_order.join(distinct_orders(auftrag, "kundeid"), "auftragid")
        .groupBy("kundeid")
        .agg(*[F.sum(c).alias(c) for c in ("runs", "scrap_runs", "us", "timed")])
    )
    return distinct_customers(kunde, "name").join(per_customer, "kundeid", "left").select(
        "kundeid",
        "name",
        F.coalesce("runs", F.lit(0)).alias("runs"),
        F.coalesce("scrap_runs", F.lit(0)).alias("scrap_runs"),
        micros_to_minutes(ratio(F.col("us"), F.col("timed"))).alias("mean_minutes"),
    )


def production_capability_violations(
    produktion: DataFrame, auftrag_position: DataFrame, maschinenfaehigkeit: DataFrame
) -> DataFrame:
    """Per (machine, gear type) not listed as capable: runs made anyway, and scrap runs among them."""
    per_line = (
        distinct_runs(produktion)
        .groupBy("auftragpositionid", "maschineid")
        .agg(F.count(F.lit(1)).alias("runs"), F.count_if(is_true("ausschuss")).alias("scrap_runs"))
    )
    lines = _gear_type_of_line(auftrag_position).where(F.col("zahnradtypid").isNotNull())
    capable = maschinenfaehigkeit.select("maschineid", "zahnradtypid").distinct()
    return (
        per_line.join(lines, "auftragpositionid")
        .groupBy("maschineid", "zahnradtypid")
        .agg(F.sum("runs").alias("runs"), F.sum("scrap_runs").alias("scrap_runs"))
        .join(capable, ["maschineid", "zahnradtypid"], "left_anti")
    )


def machine_capability_coverage(
    zahnradtyp: DataFrame, maschinenfaehigkeit: DataFrame, produktion: DataFrame, auftrag_position: DataFrame
) -> DataFrame:
    """Per gear type: machines listed as capable, machines that made it, its runs and those on a capable machine.

    Runs are counted per (line, machine) first, then per (gear type, machine);
    that small table meets the capability list and is rolled up per type.
    """
    capable = maschinenfaehigkeit.select("maschineid", "zahnradtypid").distinct()
    per_line = (
        distinct_runs(produktion)
        .groupBy("auftragpositionid", "maschineid")
        .agg(F.count(F.lit(1)).alias("runs"))
    )
    per_pair = (
        per_line.join(_gear_type_of_line(auftrag_position).where(F.col("zahnradtypid").isNotNull()), "auftragpositionid")
        .groupBy("zahnradtypid", "maschineid")
        .agg(F.sum("runs").alias("runs"))
        .join(capable.withColumn("_capable", F.lit(True)), ["maschineid", "zahnradtypid"], "left")
    )
    made = per_pair.groupBy("zahnradtypid").agg(
        F.count(F.lit(1)).alias("producing_machines"),
        F.sum("runs").alias("runs"),
        F.sum(F.when(F.col("_capable"), F.col("runs"))).alias("runs_on_capable"),
    )
    listed = capable.groupBy("zahnradtypid").agg(F.count(F.lit(1)).alias("capable_machines"))
    types = distinct_gear_types(zahnradtyp).select("zahnradtypid", "typbezeichnung").distinct()
    return (
        types.join(listed, "zahnradtypid", "left")
        .join(made, "zahnradtypid", "left")
        .select(
            "zahnradtypid",
            "typbezeichnung",
            F.coalesce("capable_machines", F.lit(0)).alias("capable_machines"),
            F.coalesce("producing_machines", F.lit(0)).alias("producing_machines"),
            F.coalesce("runs", F.lit(0)).alias("runs"),
            F.coalesce("runs_on_capable", F.lit(0)).alias("runs_on_capable"),
        )
    )


def production_run_anomalies(produktion: DataFrame) -> DataFrame:
    """Each distinct run once per reason that applies: missing id, end or scrap flag, or end before start."""
    checks = {
        "null_id": F.col("produktionid").isNull(),
        "null_end": F.col("endzeit").isNull(),
        "end_before_start": F.col("endzeit") < F.col("startzeit"),
        "null_scrap": F.col("ausschuss").isNull(),
    }
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]), lambda r: r.isNotNull()
    )
    # Anomalies are few: pick them before repeats are removed.
    runs = distinct_runs(produktion.where(F.size(reasons) > 0))
    return runs.select(*runs.columns, F.explode(reasons).alias("reason"))


def production_fact_table(
    produktion: DataFrame,
    maschine: DataFrame,
    auftrag_position: DataFrame,
    zahnradtyp: DataFrame,
    auftrag: DataFrame,
    kunde: DataFrame,
) -> DataFrame:
    """One wide row per distinct run with machine, line, gear type, order and customer attached.

    Every lookup is a left match; small dimensions are broadcast, the line and
    order lookups are shuffle joins on their ids. Orders meet customers before
    they meet the runs, so the largest join happens once.
    """
    orders = distinct_orders(auftrag, "bestelldatum", "kundeid").join(
        distinct_customers(kunde, "name").withColumnRenamed("name", "kundenname"), "kundeid", "left"
    )
    lines = (
        distinct_lines(auftrag_position, "zahnradtypid", "bestelltemenge", "auftragid")
        .join(distinct_gear_types(zahnradtyp).select("zahnradtypid", "typbezeichnung"), "zahnradtypid", "left")
        .join(orders, "auftragid", "left")
    )
    runs = distinct_runs(produktion).join(
        distinct_machines(maschine).select("maschineid", "hersteller"), "maschineid", "left"
    )
    return runs.join(lines, "auftragpositionid", "left").select(
        "produktionid",
        "startzeit",
        "endzeit",
        duration_minutes("startzeit", "endzeit").alias("duration_min"),
        "ausschuss",
        "maschineid",
        "hersteller",
        "auftragpositionid",
        "zahnradtypid",
        "typbezeichnung",
        "bestelltemenge",
        "auftragid",
        "bestelldatum",
        "kundeid",
        "kundenname",
        calendar_day("startzeit").alias("start_day"),
    )


def write_production_fact_table(facts: DataFrame, path: str) -> None:
    """Write the fact table partitioned by start day; a rerun replaces it."""
    facts.hint("rebalance", F.col("start_day")).write.mode("overwrite").partitionBy("start_day").parquet(path)


# -- jobs: (spark, root) -> DataFrame over the plant tables under ``root`` --


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def production_trace_job(spark: SparkSession, root: str) -> DataFrame:
    return production_trace(*_t(spark, root, "produktion", "maschine", "auftrag_position", "zahnradtyp"))


def machine_load_job(spark: SparkSession, root: str) -> DataFrame:
    return machine_load(*_t(spark, root, "maschine", "produktion"))


def mean_production_time_job(spark: SparkSession, root: str) -> DataFrame:
    return mean_production_time(*_t(spark, root, "produktion", "auftrag_position", "zahnradtyp"))


def production_time_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return production_time_quantiles(*_t(spark, root, "produktion", "auftrag_position", "zahnradtyp"))


def production_time_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return production_time_quantiles_approx(*_t(spark, root, "produktion", "auftrag_position", "zahnradtyp"))


def scrap_rate_by_machine_job(spark: SparkSession, root: str) -> DataFrame:
    return scrap_rate_by_machine(*_t(spark, root, "produktion", "maschine"))


def scrap_rate_by_gear_type_job(spark: SparkSession, root: str) -> DataFrame:
    return scrap_rate_by_gear_type(*_t(spark, root, "produktion", "auftrag_position"))


def machine_daily_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return machine_daily_runs(*_t(spark, root, "produktion"))


def production_vs_plan_job(spark: SparkSession, root: str) -> DataFrame:
    return production_vs_plan(*_t(spark, root, "auftrag_position", "produktion"))


def gear_type_target_deviation_job(spark: SparkSession, root: str) -> DataFrame:
    return gear_type_target_deviation(*_t(spark, root, "produktion", "auftrag_position", "zahnradtyp"))


def customer_production_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_production_summary(*_t(spark, root, "kunde", "auftrag", "auftrag_position", "produktion"))


def production_capability_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return production_capability_violations(*_t(spark, root, "produktion", "auftrag_position", "maschinenfaehigkeit"))


def machine_capability_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return machine_capability_coverage(
        *_t(spark, root, "zahnradtyp", "maschinenfaehigkeit", "produktion", "auftrag_position")
    )


def production_run_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return production_run_anomalies(*_t(spark, root, "produktion"))


def production_fact_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The fact table as stored by start day."""
    facts = production_fact_table(*_t(spark, root, "produktion", "maschine", "auftrag_position", "zahnradtyp", "auftrag", "kunde"))
    path = scratch_path(spark, "production-facts")
    write_production_fact_table(facts, path)
    return read_back(spark, path, facts.schema)
