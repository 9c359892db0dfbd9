"""Column expressions shared by the queries.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
EPOCH = "1970-01-01 00:00:00"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zoneless timestamp, on the wall clock.

    Built from the date and the time-of-day fields, which Spark reads from a
    TIMESTAMP_NTZ without consulting the session time zone; a plain
    ``timestamp_diff`` would pass through that zone and shift wall times that
    fall into a daylight-saving gap.
    """
    t = col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (F.extract(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    return (
        days * F.lit(MICROS_PER_DAY)
        + F.hour(t).cast("long") * F.lit(MICROS_PER_HOUR)
        + F.minute(t).cast("long") * F.lit(MICROS_PER_MINUTE)
        + seconds
    )


def from_wall_micros(us: Column) -> Column:
    """The zoneless timestamp ``us`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", us, F.lit(EPOCH).cast("timestamp_ntz"))


def duration_micros(start: str | Column, end: str | Column) -> Column:
    """Exact ``end - start`` in microseconds on the wall clock (null when either is null)."""
    return wall_micros(end) - wall_micros(start)


def micros_to_minutes(micros: Column) -> Column:
    return micros.cast("double") / F.lit(float(MICROS_PER_MINUTE))


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in fractional minutes: 90 seconds give 1.5.

    Negative when the end precedes the start, null when either is null.
    The difference is taken in whole microseconds first, so no precision is
    lost to time zones or second truncation.
    """
    return micros_to_minutes(duration_micros(start, end))


def calendar_day(ts: str | Column) -> Column:
    """Calendar date of a zoneless timestamp."""
    return F.to_date(col(ts))


def day_start(ts: str | Column) -> Column:
    """Midnight starting the calendar day of ``ts``, as TIMESTAMP_NTZ."""
    return F.to_date(col(ts)).cast("timestamp_ntz")


def day_start_closed_right(ts: str | Column) -> Column:
    """Midnight ``d`` with ``d < ts <= d + 1 day``.

    A reading at exactly midnight belongs to the day before; the bucket is the
    day of ``ts - 1 microsecond``. Computing the bucket replaces a range join
    against a generated series of days.
    """
    return day_start(F.timestamp_add("MICROSECOND", F.lit(-1), col(ts)))


def bucket_start(ts: str | Column, width_micros: int) -> Column:
    """Start of the fixed-width bucket (aligned to 1970-01-01 00:00) holding ``ts``, as TIMESTAMP_NTZ.

    Computed on the wall clock, so the session time zone (and its
    daylight-saving jumps) never moves a reading to another bucket.
    """
    us = wall_micros(ts)
    return from_wall_micros(us - F.pmod(us, F.lit(width_micros)))


def hour_start(ts: str | Column) -> Column:
    """Start of the whole hour holding ``ts``, as TIMESTAMP_NTZ."""
    return bucket_start(ts, MICROS_PER_HOUR)


def ts_literal(value: str) -> Column:
    """A TIMESTAMP_NTZ literal from ``'YYYY-MM-DD[ HH:MM:SS]'``."""
    return F.lit(value).cast("timestamp_ntz")


def date_literal(value: str) -> Column:
    return F.lit(value).cast("date")


def mean_of_present(a: Column, b: Column) -> Column:
    """Mean of two values, skipping a null one; null when both are null."""
    return F.coalesce((a.cast("double") + b.cast("double")) / F.lit(2.0), a.cast("double"), b.cast("double"))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when ``den`` is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def is_true(c: str | Column) -> Column:
    """True only for a true boolean: null is neither true nor false."""
    return F.coalesce(col(c), F.lit(False))


def is_false(c: str | Column) -> Column:
    """True only for a false boolean: null is not false."""
    return F.coalesce(~col(c), F.lit(False))
