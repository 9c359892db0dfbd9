"""Planning open order lines onto machines.

Lines are grouped by the machines that can make them. How much of each group a
machine takes is settled on the groups' totals (:mod:`operators.balance`); the
lines are then dealt out and put one after another by running sums that are
taken in slices, so neither a common gear type nor a busy machine is ordered in
one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlens.functions.columns import is_false
from plantlens.operators.balance import balance
from plantlens.plans.common import distinct_lines, distinct_orders
from plantlens.sources.tables import read_table
from plantlens.sources.writers import stored

#: Parts in which running sums over a group or a machine are taken.
SLICES = 256

NO_DURATION = "no_planned_duration"
NO_MACHINE = "no_machine_for_gear_type"


def open_order_lines(
    auftrag_position: DataFrame, auftrag: DataFrame, produktion: DataFrame, maschine: DataFrame, maschinenfaehigkeit: DataFrame
) -> DataFrame:
    """Lines of unfinished orders without a good run, with the machines that can make them.

    ``reason`` tells why a line can't be planned: its planned duration is
    missing or not positive, or no existing machine is listed for its gear
    type. It is null for the others, whose ``machines`` are sorted.
    """
    unfinished = distinct_orders(auftrag, "geplantesfertigstellungsdatum", "tatsaechlichesfertigstellungsdatum")
    unfinished = unfinished.where(F.col("tatsaechlichesfertigstellungsdatum").isNull()).drop("tatsaechlichesfertigstellungsdatum")
    made = produktion.where(is_false("ausschuss")).select("auftragpositionid").distinct()
    machines = maschinenfaehigkeit.join(maschine.select("maschineid"), "maschineid", "left_semi")
    machines = machines.groupBy("zahnradtypid").agg(F.sort_array(F.collect_set("maschineid")).alias("machines"))
    reason = F.when(~F.coalesce(F.col("geplanteproduktionsdauer") > 0, F.lit(False)), NO_DURATION).when(F.col("machines").isNull(), NO_MACHINE)
    lines = distinct_lines(auftrag_position, "auftragid", "zahnradtypid", "geplanteproduktionsdauer")
    return (
        lines.join(unfinished, "auftragid")
        .join(made, "auftragpositionid", "left_anti")
        .join(machines, "zahnradtypid", "left")
        .select("auftragpositionid", "zahnradtypid", "geplanteproduktionsdauer", "geplantesfertigstellungsdatum", "machines", reason.alias("reason"))
    )


def _starts(rows: DataFrame, keys: list[str], order: list[str], amount: str) -> DataFrame:
    """``rows`` with ``start``: the sum of ``amount`` over the rows before, per ``keys``, by ``order`` and then a fixed hash."""
    within = Window.partitionBy(*keys, *order, "slice").orderBy("rank", "auftragpositionid").rowsBetween(Window.unboundedPreceding, 0)
    totals = rows.groupBy(*keys, *order, "slice").agg(F.sum(amount).alias("_total"))
    before = F.sum("_total").over(Window.partitionBy(*keys).orderBy(*order, "slice")) - F.col("_total")
    totals = totals.select(*keys, *order, "slice", before.alias("_before"))
    rows = rows.withColumn("_within", F.sum(amount).over(within) - F.col(amount))
    return rows.join(totals, [*keys, *order, "slice"]).withColumn("start", F.col("_before") + F.col("_within")).drop("_before", "_within")


def production_schedule(open_lines: DataFrame) -> DataFrame:
    """A machine and a working time for each line of ``open_order_lines`` that can be planned.

    On every machine lines follow one another from minute 0 without a gap,
    those due earlier first (without a date last). The last machine is done by
    the load bound, before which no plan can finish, plus the longest line.
    Each group of lines is dealt out by a hash, so all machines have lines of
    all dates. ``open_lines`` is read twice; pass stored rows.
    """
    spark = open_lines.sparkSession
    lines = open_lines.where("reason IS NULL").select(
        "auftragpositionid",
        "geplantesfertigstellungsdatum",
        F.col("geplanteproduktionsdauer").cast("long").alias("minutes"),
        F.concat_ws(",", F.transform("machines", lambda m: m.cast("string"))).alias("able"),
        F.xxhash64("auftragpositionid").alias("rank"),
    )
    lines = lines.withColumn("slice", F.pmod("rank", F.lit(SLICES)))
    # One row per set of machines: no more than there are gear types.
    amounts = {row["able"]: row["minutes"] for row in lines.groupBy("able").agg(F.sum("minutes").alias("minutes")).collect()}
    _, shares = balance(amounts, {able: [int(m) for m in able.split(",")] for able in amounts})
    starts: dict[str, list[tuple[int, int]]] = {}
    for share in shares:
        starts.setdefault(share.work, []).append((math.ceil(share.start), share.machine))
    parts = [
        (able, machine, start, following)
        for able, own in starts.items()
        for (start, machine), (following, _) in zip(own, [*own[1:], (amounts[able], None)])
    ]
    parts = spark.createDataFrame(parts, "able string, maschineid long, _from long, _to long")
    dealt = _starts(lines, ["able"], [], "minutes").join(F.broadcast(parts), "able").where("start >= _from AND start < _to")
    due = F.coalesce(F.datediff("geplantesfertigstellungsdatum", F.lit("1970-01-01").cast("date")), F.lit(2**31 - 1))
    placed = _starts(dealt.drop("start").withColumn("due", due), ["maschineid"], ["due"], "minutes")
    return placed.select(
        "auftragpositionid", "maschineid", "geplantesfertigstellungsdatum",
        F.col("start").alias("start_minute"), (F.col("start") + F.col("minutes")).alias("end_minute"),
    )


def production_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    """The schedule; lines that can't be planned are stored beside it with their reason."""
    names = ("auftrag_position", "auftrag", "produktion", "maschine", "maschinenfaehigkeit")
    lines = stored(open_order_lines(*(read_table(spark, root, name) for name in names)), "open-order-lines")
    stored(lines.where("reason IS NOT NULL").drop("machines"), "lines-not-planned")
    return stored(production_schedule(lines), "production-schedule")
