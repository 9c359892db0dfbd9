"""What follows what in production: changeovers, idle stretches, first good runs and orders touched by bad days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.functions.columns import calendar_day, duration_minutes, hour_start, is_false
from plantlens.operators.intervals import daily_gaps
from plantlens.plans.common import distinct_customers, distinct_lines, distinct_orders, distinct_runs
from plantlens.sources.tables import read_table
from plantlens.sources.writers import stored

#: Runs follow one another on a machine by these columns, nulls first.
RUN_ORDER = ["startzeit", "endzeit", "produktionid", "auftragpositionid"]

# -- reference SQL (DuckDB dialect); the tests compare the jobs with it --

MACHINE_CHANGEOVERS_SQL = """
WITH r AS (
    SELECT DISTINCT p.*, l.zahnradtypid FROM produktion p
    JOIN (SELECT DISTINCT auftragpositionid, zahnradtypid FROM auftrag_position WHERE zahnradtypid IS NOT NULL) l USING (auftragpositionid)
),
o AS (
    SELECT maschineid, zahnradtypid AS to_zahnradtypid, lag(zahnradtypid) OVER (
        PARTITION BY maschineid ORDER BY startzeit NULLS FIRST, endzeit NULLS FIRST, produktionid NULLS FIRST, auftragpositionid NULLS FIRST
    ) AS from_zahnradtypid
    FROM r
)
SELECT maschineid, from_zahnradtypid, to_zahnradtypid, count(*) AS changeovers
FROM o WHERE from_zahnradtypid <> to_zahnradtypid GROUP BY ALL
"""

MACHINE_IDLE_STRETCHES_SQL = """
WITH r AS (SELECT DISTINCT maschineid, startzeit, endzeit FROM produktion WHERE endzeit > startzeit),
d AS (
    SELECT *, unnest(generate_series(date_trunc('day', startzeit), date_trunc('day', endzeit - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS d
    FROM r
),
p AS (SELECT maschineid, d, greatest(startzeit, d + INTERVAL 6 HOUR) AS s, least(endzeit, d + INTERVAL 22 HOUR) AS e FROM d),
q AS (
    SELECT * FROM p WHERE e > s
    UNION ALL SELECT DISTINCT maschineid, d, d + INTERVAL 22 HOUR, d + INTERVAL 22 HOUR FROM p WHERE e > s
),
g AS (
    SELECT maschineid, d, s AS idle_end, coalesce(
        max(e) OVER (PARTITION BY maschineid, d ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), d + INTERVAL 6 HOUR
    ) AS idle_start
    FROM q
)
SELECT maschineid, CAST(d AS DATE) AS day, idle_start, idle_end, (epoch_us(idle_end) - epoch_us(idle_start)) / 60000000.0 AS idle_minutes
FROM g WHERE idle_end > idle_start
"""

SCRAP_ALARM_ORDERS_SQL = """
WITH r AS (SELECT DISTINCT *, CAST(startzeit AS DATE) AS day FROM produktion WHERE ausschuss IS NOT NULL),
m AS (SELECT maschineid, avg(CAST(ausschuss AS INT)) AS p FROM r GROUP BY maschineid),
a AS (
    SELECT maschineid, day FROM r JOIN m USING (maschineid) GROUP BY maschineid, day, p
    HAVING avg(CAST(ausschuss AS INT)) > p + 3 * sqrt(p * (1 - p) / count(*))
),
s AS (
    SELECT l.auftragid, r.day FROM r JOIN a USING (maschineid, day)
    JOIN (SELECT DISTINCT auftragpositionid, auftragid FROM auftrag_position) l USING (auftragpositionid) WHERE NOT r.ausschuss
)
SELECT o.auftragid, o.kundeid, k.name AS kundenname, count(*) AS suspect_runs, min(s.day) AS first_day
FROM s JOIN (SELECT DISTINCT auftragid, kundeid FROM auftrag) o USING (auftragid)
LEFT JOIN (SELECT DISTINCT kundeid, name FROM kunde) k ON o.kundeid = k.kundeid
GROUP BY ALL
"""

LINE_FIRST_GOOD_RUN_SQL = """
WITH r AS (SELECT DISTINCT * FROM produktion),
f AS (SELECT *, min(CASE WHEN ausschuss = FALSE THEN startzeit END) OVER (PARTITION BY auftragpositionid) AS first FROM r)
SELECT auftragpositionid, count(*) AS runs, first AS first_good_start,
       CASE WHEN first IS NOT NULL THEN 1 + count(*) FILTER (WHERE startzeit < first) END AS runs_needed
FROM f GROUP BY auftragpositionid, first
"""


def machine_changeovers(produktion: DataFrame, auftrag_position: DataFrame) -> DataFrame:
    """How often each machine went from one gear type to another between runs that follow one another.

    Runs whose line or gear type is unknown don't count. Neighbours are found
    within each hour of a machine; between hours only the last type of one and
    the first of the next matter, so a machine with many runs is ordered in
    as many parts as it has hours.
    """
    types = distinct_lines(auftrag_position, "zahnradtypid").where(F.col("zahnradtypid").isNotNull())
    runs = distinct_runs(produktion).join(types, "auftragpositionid").select("maschineid", *RUN_ORDER, "zahnradtypid", hour_start("startzeit").alias("hour"))
    runs = stored(runs, "typed-runs")
    within = Window.partitionBy("maschineid", "hour").orderBy(*(F.col(c).asc_nulls_first() for c in RUN_ORDER))
    inner = runs.select("maschineid", F.lag("zahnradtypid").over(within).alias("from_zahnradtypid"), F.col("zahnradtypid").alias("to_zahnradtypid"))

    # Structs compare column by column with nulls first, as the runs do.
    run = F.struct(*RUN_ORDER, "zahnradtypid")
    hours = runs.groupBy("maschineid", "hour").agg(F.min(run).alias("first"), F.max(run).alias("last"))
    one_after_another = Window.partitionBy("maschineid").orderBy(F.col("hour").asc_nulls_first())
    borders = hours.select(
        "maschineid", F.lag("last").over(one_after_another)["zahnradtypid"].alias("from_zahnradtypid"), F.col("first")["zahnradtypid"].alias("to_zahnradtypid")
    )
    changed = inner.unionByName(borders).where("from_zahnradtypid <> to_zahnradtypid")
    return changed.groupBy("maschineid", "from_zahnradtypid", "to_zahnradtypid").agg(F.count("*").alias("changeovers"))


def machine_idle_stretches(produktion: DataFrame, first_hour: int = 6, last_hour: int = 22) -> DataFrame:
    """Idle stretches of each machine in the production window of the days on which it ran there, longest first."""
    runs = produktion.select("maschineid", "startzeit", "endzeit")
    gaps = daily_gaps(runs, ["maschineid"], "startzeit", "endzeit", (first_hour, last_hour))
    found = gaps.select(
        "maschineid", "day", F.col("gap_start").alias("idle_start"), F.col("gap_end").alias("idle_end"), duration_minutes("gap_start", "gap_end").alias("idle_minutes")
    )
    return found.orderBy("maschineid", "day", F.desc("idle_minutes"), "idle_start")


def scrap_alarm_orders(produktion: DataFrame, auftrag_position: DataFrame, auftrag: DataFrame, kunde: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Orders with good runs made on a machine on a day when its scrap rate was out of control.

    A day is one when its scrap share lies more than ``sigmas`` standard errors
    above the machine's own share over all days. Runs without a scrap flag
    count in neither share.
    """
    runs = distinct_runs(produktion.where(F.col("ausschuss").isNotNull())).withColumn("day", calendar_day("startzeit"))
    scrap = F.sum(F.col("ausschuss").cast("long"))
    days = stored(runs.groupBy("maschineid", "day").agg(F.count("*").alias("n"), scrap.alias("scrap")), "scrap-days")
    machines = days.groupBy("maschineid").agg((F.sum("scrap") / F.sum("n")).alias("usual"))
    limit = F.col("usual") + sigmas * F.sqrt(F.col("usual") * (1 - F.col("usual")) / F.col("n"))
    alarms = days.join(machines, "maschineid").where(F.col("scrap") / F.col("n") > limit).select("maschineid", "day")

    # Few days are alarms, so most runs are gone before they are compared or joined with lines.
    suspects = produktion.where(is_false("ausschuss")).withColumn("day", calendar_day("startzeit")).join(alarms, ["maschineid", "day"], "left_semi").distinct()
    orders = suspects.join(distinct_lines(auftrag_position, "auftragid"), "auftragpositionid").groupBy("auftragid")
    found = orders.agg(F.count("*").alias("suspect_runs"), F.min("day").alias("first_day"))
    named = distinct_customers(kunde, F.col("name").alias("kundenname"))
    found = distinct_orders(auftrag, "kundeid").join(found, "auftragid").join(named, "kundeid", "left")
    return found.select("auftragid", "kundeid", "kundenname", "suspect_runs", "first_day")


def line_first_good_run(produktion: DataFrame) -> DataFrame:
    """Per order line: its runs, the start of the first good one, and how many runs it took until then.

    Runs are first counted per line and start, so a line of many runs is a
    short table before its starts are compared with the first good one.
    """
    good = F.min(F.when(is_false("ausschuss"), F.col("startzeit")))
    starts = distinct_runs(produktion).groupBy("auftragpositionid", "startzeit").agg(F.count("*").alias("n"), good.alias("good"))
    starts = stored(starts, "line-starts")
    lines = starts.groupBy("auftragpositionid").agg(F.sum("n").alias("runs"), F.min("good").alias("first_good_start"))
    earlier = starts.join(lines, "auftragpositionid").where("startzeit < first_good_start").groupBy("auftragpositionid").agg(F.sum("n").alias("earlier"))
    needed = F.when(F.col("first_good_start").isNotNull(), F.coalesce("earlier", F.lit(0)) + 1)
    return lines.join(earlier, "auftragpositionid", "left").select("auftragpositionid", "runs", "first_good_start", needed.cast("long").alias("runs_needed"))


# -- jobs: (spark, root) -> DataFrame over the plant tables under ``root`` --


def machine_changeovers_job(spark: SparkSession, root: str) -> DataFrame:
    return machine_changeovers(read_table(spark, root, "produktion"), read_table(spark, root, "auftrag_position"))


def machine_idle_stretches_job(spark: SparkSession, root: str) -> DataFrame:
    return machine_idle_stretches(read_table(spark, root, "produktion"))


def scrap_alarm_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return scrap_alarm_orders(*(read_table(spark, root, name) for name in ("produktion", "auftrag_position", "auftrag", "kunde")))


def line_first_good_run_job(spark: SparkSession, root: str) -> DataFrame:
    return line_first_good_run(read_table(spark, root, "produktion"))
