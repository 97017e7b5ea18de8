"""Event-time parsing for GPS pings.

Devices spell one instant in several ways (``+00:00``, ``Z``, other offsets, a space
instead of ``T``, with or without a fraction).  Only strict ISO-8601 forms are
accepted; anything else (words, bare epoch numbers, impossible dates) becomes NULL,
so a bad timestamp drops the row instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spelling: date, 'T' or one space, time with an optional 1-6 digit
# fraction, then optionally 'Z' or a +HH:MM / -HH:MM offset.
ISO_PING_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def parse_event_time(text: Column | str) -> Column:
    """The UTC instant an event-time text denotes, or NULL.

    One regular expression admits only the strict spellings; Spark's cast then
    reads them (it accepts 'T' or a space).  Text without a zone is read as UTC:
    'Z' is appended so the result never depends on the session time zone.
    ``try_cast`` turns impossible calendar values (February 30, hour 25) into NULL.
    """
    t = F.col(text) if isinstance(text, str) else text
    has_zone = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_PING_TIME), zoned.try_cast("timestamp"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond fraction, as DOUBLE."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    floored = _floor_micros(ts, MICROS_PER_DAY)
    return F.date_from_unix_date((floored / F.lit(MICROS_PER_DAY)).cast("int"))


def truncate_micros(ts: Column, micros: int) -> Column:
    """Floor an instant to a whole multiple of ``micros`` since the epoch (UTC)."""
    return F.timestamp_micros(_floor_micros(ts, micros))


def _floor_micros(ts: Column, micros: int) -> Column:
    # Exact integer floor (pmod is non-negative), also before 1970.
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(micros))


def utc_hour(ts: Column) -> Column:
    """Instant truncated to its UTC hour."""
    return truncate_micros(ts, MICROS_PER_HOUR)
