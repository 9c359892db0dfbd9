"""Reusable column expressions."""

from plantlens.functions.columns import (
    bucket_start,
    calendar_day,
    date_literal,
    day_start,
    day_start_closed_right,
    duration_micros,
    duration_minutes,
    hour_start,
    is_false,
    is_true,
    mean_of_present,
    micros_to_minutes,
    ratio,
    ts_literal,
    wall_micros,
)

__all__ = [
    "bucket_start",
    "calendar_day",
    "date_literal",
    "day_start",
    "day_start_closed_right",
    "duration_micros",
    "duration_minutes",
    "hour_start",
    "is_false",
    "is_true",
    "mean_of_present",
    "micros_to_minutes",
    "ratio",
    "ts_literal",
    "wall_micros",
]
