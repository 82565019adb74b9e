"""UTC time bucketing that does not depend on the session time zone.

``date_trunc`` and ``to_date`` follow ``spark.sql.session.timeZone``; these
work on epoch microseconds instead, so a job gives the same buckets on any
cluster whatever its time-zone setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodscope.functions.columns import as_col

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def floor_micros(ts: Column | str, step_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``step_micros`` since the epoch."""
    u = F.unix_micros(as_col(ts))
    return F.timestamp_micros(u - F.pmod(u, F.lit(step_micros)))


def floor_minutes(ts: Column | str, minutes: int) -> Column:
    """Round down to a multiple of ``minutes`` counted from 1970-01-01T00:00Z."""
    return floor_micros(ts, minutes * MICROS_PER_MINUTE)


def utc_hour(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    return floor_micros(ts, MICROS_PER_HOUR)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    u = F.unix_micros(as_col(ts))
    days = ((u - F.pmod(u, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole milliseconds from ``earlier`` to ``later`` (rounded down)."""
    d = F.unix_micros(as_col(later)) - F.unix_micros(as_col(earlier))
    return ((d - F.pmod(d, F.lit(1000))) / F.lit(1000)).cast("long")
