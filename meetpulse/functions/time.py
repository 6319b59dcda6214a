"""Time expressions. Every result is a UTC timestamp; the session runs in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The streaming views use 10-hour tumbling windows aligned to the Unix epoch.
WINDOW = "10 hours"
# Epoch milliseconds of the first and last instant of the years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def epoch_ms_to_time(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp floored to the whole second.

    Flooring (not rounding) keeps 1741000000999 ms at 11:06:40. Null stays null, and
    so does a value outside the years 1 to 9999, such as a clock in nanoseconds.
    """
    ms = (F.col(ms) if isinstance(ms, str) else ms).cast("bigint")
    return F.when(ms.between(FIRST_MS, LAST_MS), F.timestamp_millis(ms - F.pmod(ms, F.lit(1000))))


def calendar_parts(ts: Column | str) -> list[Column]:
    """Month (1-12), day of month and hour (0-23) of a timestamp, without the year."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return [F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour")]


def hour_floor(ts: Column | str) -> Column:
    """The whole hour at or before ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("hour", ts)


def hours_before(ts: Column, hours: int) -> Column:
    """``ts`` minus a whole number of hours (a day-time interval, so no DST effects)."""
    return ts - F.make_dt_interval(hours=F.lit(hours))


def hour_label(ts: Column | str) -> Column:
    """The ``HH:00`` label of a range bound."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "HH:00")


def tumbling_window(ts: Column | str, size: str = WINDOW) -> Column:
    """The epoch-aligned tumbling window ``struct<start, end>`` holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.window(ts, size)
