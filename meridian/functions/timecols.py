"""Time column expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 8-hour window of a return ride, in seconds.
EIGHT_HOURS_S = 28800


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a clock time, fraction dropped (rounded down).

    The value is read as clock time: a ``timestamp_ntz`` is used as given, with no
    time-zone shift.
    """
    clock = ts.cast("timestamp_ntz")
    days = F.unix_date(clock.cast("date")).cast("bigint")
    return days * 86400 + F.hour(clock) * 3600 + F.minute(clock) * 60 + F.second(clock)


def floor_div(x: Column, d: int) -> Column:
    """Integer division of a long by a positive constant, rounding toward minus infinity."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("bigint")


def time_bucket(seconds: Column, width_s: int = EIGHT_HOURS_S) -> Column:
    """Epoch-aligned bucket number ``floor(seconds / width_s)``."""
    return floor_div(seconds, width_s)


def epoch_day(seconds: Column) -> Column:
    """Calendar date of a clock time given in epoch seconds."""
    return F.date_from_unix_date(floor_div(seconds, 86400).cast("int"))


def clock_time(seconds: Column) -> Column:
    """The clock time, as ``timestamp_ntz``, of whole seconds from 1970-01-01 00:00:00."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
