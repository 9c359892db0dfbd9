"""Range join of time points to arbitrary intervals, as an equi-join on time buckets.

A join on ``lo < t <= hi`` has no equality to hash or sort on, so Spark plans
it as a nested loop - every point against every interval. Cutting time into
fixed buckets gives it one: each interval is listed under every bucket it
overlaps, each point under its own bucket, and the equi-join on the bucket
is followed by the exact range condition. Work grows with points plus
intervals times their length in buckets, not with their product.

For consecutive whole days this is unnecessary - the day can be computed
from the timestamp - but irregular, overlapping or per-entity intervals
(shifts, maintenance windows, order lifetimes) need the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlens.operators.intervals import MICROS_PER_MINUTE, to_micros


def range_join(
    points: DataFrame,
    time_col: str,
    intervals: DataFrame,
    lo_col: str,
    hi_col: str,
    *,
    closed: str = "right",
    on: Sequence[str] = (),
    bucket_minutes: int = 60,
) -> DataFrame:
    """Pairs of a point and an interval containing it, optionally also equal on ``on``.

    ``closed="right"`` matches ``lo < t <= hi``; ``"left"`` matches
    ``lo <= t < hi``. Columns of both sides are kept; name them apart.
    """
    width = bucket_minutes * MICROS_PER_MINUTE
    lo_us, hi_us = to_micros(F.col(lo_col)), to_micros(F.col(hi_col))
    first = F.floor(lo_us / F.lit(width)).cast("long")
    last = F.floor(hi_us / F.lit(width)).cast("long")
    spans = intervals.where(F.col(lo_col).isNotNull() & F.col(hi_col).isNotNull() & (F.col(hi_col) >= F.col(lo_col)))
    spans = spans.withColumn("_b", F.explode(F.sequence(first, last)))
    pts = points.where(F.col(time_col).isNotNull()).withColumn(
        "_b", F.floor(to_micros(F.col(time_col)) / F.lit(width)).cast("long")
    )
    t, lo, hi = F.col(time_col), F.col(lo_col), F.col(hi_col)
    inside = (t > lo) & (t <= hi) if closed == "right" else (t >= lo) & (t < hi)
    return pts.join(spans, ["_b", *on]).where(inside).drop("_b")
