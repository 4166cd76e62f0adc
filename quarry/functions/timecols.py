"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def iso_week_monday(d: Column) -> Column:
    """Monday (DATE) of the ISO week containing date ``d``."""
    # dayofweek: Sunday = 1 ... Saturday = 7; days since Monday = (dow + 5) % 7
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (TIMESTAMP or TIMESTAMP_NTZ)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def floor_div(c: Column, divisor: int) -> Column:
    """Integer division rounding down (towards minus infinity)."""
    return F.floor(c / F.lit(divisor)).cast("bigint")


def whole_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down; any timestamp type."""
    return floor_div(micros_between(start, end), 1_000_000)
