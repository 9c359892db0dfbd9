"""Interval algebra per entity: unions, busy periods and peak overlap.

The textbook approach - one window per entity ordered by time - sends all of
an entity's intervals to one task; with a machine that carries a third of all
runs, that task is a third of the job. These operators instead cut time into
fixed buckets (an hour by default):

* For unions and peak overlap within a day, each interval is split at bucket
  borders. Pieces of different buckets never interact, so every
  (entity, bucket) is solved on its own and the results are summed or maxed
  per day.
* For maximal busy periods, which may chain across any number of buckets, a
  sweep over start/end events runs per (entity, bucket) with a carried-in
  offset. Offsets come from a per-bucket summary table (one row per entity and
  bucket, independent of how many intervals there are) ordered per entity: a
  two-level prefix scan.

Times are handled as microseconds since the epoch (BIGINT) inside, and
returned as TIMESTAMP_NTZ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlens.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    from_wall_micros,
    wall_micros,
)
from plantlens.session import materialize


def to_micros(ts: Column) -> Column:
    """Wall-clock microseconds since 1970-01-01 00:00 (independent of the session time zone)."""
    return wall_micros(ts)


def from_micros(us: Column) -> Column:
    return from_wall_micros(us)


def _bucket(us: Column, width: int) -> Column:
    return F.floor(us / F.lit(width)).cast("long")


def split_at_buckets(df: DataFrame, start_us: str, end_us: str, width: int) -> DataFrame:
    """Split half-open intervals [start, end) (end > start) into pieces that stay inside one bucket.

    Adds ``_b`` (bucket index), ``_ps`` and ``_pe`` (piece bounds). The number
    of pieces of an interval is its length over the bucket width, rounded up.
    """
    s, e = F.col(start_us), F.col(end_us)
    first = _bucket(s, width)
    last = _bucket(e - F.lit(1), width)
    b = F.col("_b")
    return (
        df.withColumn("_b", F.explode(F.sequence(first, last)))
        .withColumn("_ps", F.greatest(s, b * F.lit(width)))
        .withColumn("_pe", F.least(e, (b + F.lit(1)) * F.lit(width)))
    )


def daily_union_micros(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    bucket_minutes: int = 60,
    hours: tuple[int, int] | None = None,
) -> DataFrame:
    """Per key and calendar day: length in microseconds of the union of [start, end) within the day.

    Overlapping intervals count once. ``bucket_minutes`` must divide an hour.
    With ``hours=(first, last)`` only the part of each day from ``first:00``
    to ``last:00`` counts. Returns ``keys``, ``day`` and ``busy_us`` for days
    with a positive union.
    """
    keys = list(keys)
    width = bucket_minutes * MICROS_PER_MINUTE
    base = intervals.select(*keys, to_micros(F.col(start)).alias("_s"), to_micros(F.col(end)).alias("_e")).where(
        F.col("_e") > F.col("_s")
    )
    pieces = split_at_buckets(base, "_s", "_e", width)
    if hours is not None:
        hour_of_day = F.floor(F.pmod(F.col("_b") * F.lit(width), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR))
        pieces = pieces.where((hour_of_day >= hours[0]) & (hour_of_day < hours[1]))
    # Pieces starting at the same instant overlap; only the longest matters.
    # Collapsing them first (a partial aggregate) bounds each bucket's window
    # by the distinct start instants in it, however many runs share a bucket.
    pieces = pieces.groupBy(*keys, "_b", "_ps").agg(F.max("_pe").alias("_pe"))
    ordered = Window.partitionBy(*keys, "_b").orderBy("_ps", "_pe").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max("_pe").over(ordered)
    covered = pieces.select(
        *keys,
        "_b",
        F.greatest(F.col("_pe") - F.greatest(F.col("_ps"), F.coalesce(reach, F.col("_ps"))), F.lit(0)).alias("_new"),
    )
    day = F.to_date(from_micros(F.col("_b") * F.lit(width)))
    return (
        covered.groupBy(*keys, day.alias("day"))
        .agg(F.sum("_new").alias("busy_us"))
        .where(F.col("busy_us") > 0)
    )


def daily_peak_overlap(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, bucket_minutes: int = 60
) -> DataFrame:
    """Per key and calendar day: the largest number of [start, end) intervals in progress at one instant.

    An interval ending at the instant another starts does not overlap it: at
    equal times the ends are applied before the starts. Returns ``keys``,
    ``day`` and ``peak``.
    """
    keys = list(keys)
    width = bucket_minutes * MICROS_PER_MINUTE
    base = intervals.select(*keys, to_micros(F.col(start)).alias("_s"), to_micros(F.col(end)).alias("_e")).where(
        F.col("_e") > F.col("_s")
    )
    pieces = split_at_buckets(base, "_s", "_e", width)
    events = pieces.select(
        *keys, "_b", F.explode(F.array(F.struct(F.col("_ps").alias("t"), F.lit(1).alias("d")),
                                       F.struct(F.col("_pe").alias("t"), F.lit(-1).alias("d")))).alias("_ev")
    ).select(*keys, "_b", F.col("_ev.t").alias("_t"), F.col("_ev.d").alias("_d"))
    net = events.groupBy(*keys, "_b", "_t").agg(F.sum("_d").alias("_net"))
    running = Window.partitionBy(*keys, "_b").orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = net.select(*keys, "_b", F.sum("_net").over(running).alias("_level"))
    day = F.to_date(from_micros(F.col("_b") * F.lit(width)))
    return (
        level.groupBy(*keys, day.alias("day"))
        .agg(F.max("_level").alias("peak"))
        .where(F.col("peak") >= 1)
    )


def busy_periods(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, bucket_minutes: int = 60
) -> DataFrame:
    """Maximal periods per key in which closed intervals [start, end] overlap or touch, transitively.

    Sweep: at each instant t the starts are applied before the ends, so a run
    ending exactly when the next begins continues the period. A period starts
    at an instant where nothing was in progress and something starts; each
    event belongs to the latest period start at or before it.

    Both running quantities (intervals in progress, latest period start) are
    computed per (key, bucket) in a window seeded with a carry from earlier
    buckets; the carries come from a per-(key, bucket) summary ordered per
    key. Returns ``keys``, ``period_start``, ``period_end`` (TIMESTAMP_NTZ) and
    ``runs`` (intervals in the period).
    """
    keys = list(keys)
    width = bucket_minutes * MICROS_PER_MINUTE
    base = intervals.select(*keys, to_micros(F.col(start)).alias("_s"), to_micros(F.col(end)).alias("_e")).where(
        F.col("_e") >= F.col("_s")
    )
    events = (
        base.select(
            *keys,
            F.explode(
                F.array(
                    F.struct(F.col("_s").alias("t"), F.lit(1).alias("ns"), F.lit(0).alias("ne")),
                    F.struct(F.col("_e").alias("t"), F.lit(0).alias("ns"), F.lit(1).alias("ne")),
                )
            ).alias("_ev"),
        )
        .groupBy(*keys, F.col("_ev.t").alias("_t"))
        .agg(F.sum("_ev.ns").alias("_ns"), F.sum("_ev.ne").alias("_ne"))
        .withColumn("_b", _bucket(F.col("_t"), width))
    )
    # Both passes read the events; partition them once on (key, bucket) - the
    # key of every later window and summary - and materialize them, so the
    # upstream work runs once and the per-bucket steps need no new shuffle.
    events = materialize(events.repartition(*keys, "_b"))

    by_key = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Pass 1: intervals in progress before each instant.
    level_carry = (
        events.groupBy(*keys, "_b")
        .agg(F.sum(F.col("_ns") - F.col("_ne")).alias("_delta"))
        .select(*keys, "_b", F.coalesce(F.sum("_delta").over(by_key), F.lit(0)).alias("_carry"))
    )
    leveled = events.join(level_carry, [*keys, "_b"]).withColumn(
        "_after", F.col("_carry") + F.sum(F.col("_ns") - F.col("_ne")).over(in_bucket)
    )
    starts_period = (F.col("_after") - F.col("_ns") + F.col("_ne") == 0) & (F.col("_ns") > 0)
    flagged = leveled.select(*keys, "_b", "_t", "_ns", F.when(starts_period, F.col("_t")).alias("_pstart"))

    # Pass 2: the latest period start at or before each instant.
    start_carry = (
        flagged.groupBy(*keys, "_b")
        .agg(F.max("_pstart").alias("_last"))
        .select(*keys, "_b", F.max("_last").over(by_key).alias("_prev"))
    )
    owned = flagged.join(start_carry, [*keys, "_b"]).select(
        *keys,
        "_t",
        "_ns",
        F.coalesce(F.max("_pstart").over(in_bucket), F.col("_prev")).alias("_period"),
    )
    return owned.groupBy(*keys, "_period").agg(
        F.max("_t").alias("_end"), F.sum("_ns").alias("runs")
    ).select(
        *keys,
        from_micros(F.col("_period")).alias("period_start"),
        from_micros(F.col("_end")).alias("period_end"),
        "runs",
        ((F.col("_end") - F.col("_period")).cast("double") / F.lit(float(MICROS_PER_MINUTE))).alias("busy_minutes"),
    )


def daily_gaps(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, hours: tuple[int, int] = (0, 24)
) -> DataFrame:
    """Maximal stretches per key and day that no [start, end) covers, from ``hours[0]``:00 to ``hours[1]``:00.

    Days on which nothing lies in those hours are left out, as are stretches
    without a length. Returns ``keys``, ``day``, ``gap_start`` and ``gap_end``.

    Each hour is solved on its own: its gaps lie between the furthest end so
    far and the next start. An hour has at most one gap at either border, and
    only those are put together across hours, a few dozen per key and day
    however many intervals there are.
    """
    keys, width = list(keys), MICROS_PER_HOUR
    base = intervals.select(*keys, to_micros(F.col(start)).alias("_s"), to_micros(F.col(end)).alias("_e")).where(F.col("_e") > F.col("_s"))
    hour = F.pmod(F.col("_b"), F.lit(24))
    pieces = split_at_buckets(base, "_s", "_e", width).where((hour >= hours[0]) & (hour < hours[1]))
    pieces = materialize(pieces.groupBy(*keys, "_b", "_ps").agg(F.max("_pe").alias("_pe")))
    # The border of the hour stands for a last piece, so what is left at its end is a gap like the others.
    days = pieces.select(*keys, F.floor(F.col("_b") / 24).alias("_d")).distinct()
    every_hour = days.select(*keys, F.explode(F.sequence(F.col("_d") * 24 + hours[0], F.col("_d") * 24 + (hours[1] - 1))).alias("_b"))
    border = (F.col("_b") + 1) * width
    pieces = pieces.unionByName(every_hour.select(*keys, "_b", border.alias("_ps"), border.alias("_pe")))
    before = F.max("_pe").over(Window.partitionBy(*keys, "_b").orderBy("_ps").rowsBetween(Window.unboundedPreceding, -1))
    gaps = pieces.select(*keys, "_b", F.coalesce(before, F.col("_b") * width).alias("_gs"), F.col("_ps").alias("_ge"))
    gaps = gaps.where("_ge > _gs").withColumn("_d", F.floor(F.col("_b") / 24))

    at_border = (F.col("_gs") % width == 0) | (F.col("_ge") % width == 0)
    own = Window.partitionBy(*keys, "_d").orderBy("_gs")
    new = F.coalesce(F.col("_gs") != F.lag("_ge").over(own), F.lit(True)).cast("int")
    chained = gaps.where(at_border).withColumn("_new", new).withColumn("_chain", F.sum("_new").over(own))
    chained = chained.groupBy(*keys, "_d", "_chain").agg(F.min("_gs").alias("_gs"), F.max("_ge").alias("_ge")).drop("_chain")
    found = gaps.where(~at_border).select(chained.columns).unionByName(chained)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.col("_d").cast("int"))
    return found.select(*keys, day.alias("day"), from_micros(F.col("_gs")).alias("gap_start"), from_micros(F.col("_ge")).alias("gap_end"))
