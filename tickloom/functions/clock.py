"""UTC date and time arithmetic on timestamp columns.

Everything is computed on epoch microseconds, so no result depends on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_MINUTE = timedelta(seconds=30)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Metrics use one-minute windows that slide every 30 seconds.
WINDOW_LENGTH = MINUTE
WINDOW_SLIDE = HALF_MINUTE


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows, watermarks and triggers."""
    if duration.microseconds:
        return f"{micros(duration)} microseconds"
    return f"{duration // timedelta(seconds=1)} seconds"


def epoch_micros(dt: datetime) -> int:
    """Convert ``dt`` to epoch microseconds, treating a naive datetime as UTC."""
    return micros(dt.replace(tzinfo=dt.tzinfo or timezone.utc) - EPOCH)


def timestamp_lit(dt: datetime) -> Column:
    """Convert ``dt`` to a timestamp literal."""
    return from_micros(epoch_micros(dt))


def day_start(day: date) -> Column:
    """Return midnight UTC at the start of ``day`` as a timestamp literal."""
    return timestamp_lit(datetime(day.year, day.month, day.day))


def from_micros(since_epoch: int | None) -> Column:
    """Convert epoch microseconds to a timestamp literal."""
    return F.timestamp_micros(F.lit(since_epoch).cast("bigint"))


def shift(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift ``timestamp`` by ``offset``, which may be negative."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(offset))


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned ``interval``."""
    return F.timestamp_micros(_floor_micros(timestamp, interval))


def interval_number(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the number of whole intervals between the Unix epoch and ``timestamp``."""
    return F.call_function(
        "div", _floor_micros(timestamp, interval), F.lit(micros(interval))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(interval_number(timestamp, DAY).cast("int"))


def slot_of_day(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the 0-based index of the interval containing ``timestamp`` within its UTC day."""
    return F.pmod(interval_number(timestamp, interval), F.lit(DAY // interval)).cast(
        "int"
    )


def sliding_window(
    timestamp: Column | str,
    length: timedelta = WINDOW_LENGTH,
    slide: timedelta = WINDOW_SLIDE,
) -> Column:
    """Return a ``window`` grouping column that assigns each row to every window containing it."""
    return F.window(timestamp, format_duration(length), format_duration(slide))


def _floor_micros(timestamp: Column | str, interval: timedelta) -> Column:
    since_epoch = F.unix_micros(timestamp)
    return since_epoch - F.pmod(since_epoch, F.lit(micros(interval)))
