"""Event time, local days, hours and time-of-day slots.

Local calendar values are computed from epoch milliseconds with a fixed UTC
offset, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import LOCAL_UTC_OFFSET, offset_millis

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def event_time(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(_c(ms))


def local_millis(ts: Column | str, utc_offset: str = LOCAL_UTC_OFFSET) -> Column:
    """Milliseconds since the epoch shifted to local wall-clock time."""
    return F.unix_millis(_c(ts)) + F.lit(offset_millis(utc_offset))


def local_day(ts: Column | str, utc_offset: str = LOCAL_UTC_OFFSET) -> Column:
    """Local calendar date of an instant."""
    return F.date_from_unix_date(F.floor(local_millis(ts, utc_offset) / DAY_MS).cast("int"))


def local_day_start(ts: Column | str, utc_offset: str = LOCAL_UTC_OFFSET) -> Column:
    """The instant of local midnight that starts the day of ``ts``."""
    local = local_millis(ts, utc_offset)
    return F.timestamp_millis(local - F.pmod(local, F.lit(DAY_MS)) - F.lit(offset_millis(utc_offset)))


def local_hour_start(ts: Column | str, utc_offset: str = LOCAL_UTC_OFFSET) -> Column:
    """The instant that starts the local hour of ``ts``."""
    local = local_millis(ts, utc_offset)
    return F.timestamp_millis(local - F.pmod(local, F.lit(HOUR_MS)) - F.lit(offset_millis(utc_offset)))


def slot_label(ts: Column | str, utc_offset: str = LOCAL_UTC_OFFSET) -> Column:
    """Ten-minute time-of-day slot: ``<hour>.<minute div 10 + 1>h``, unpadded.

    00:09 is ``0.1h`` and 23:59 is ``23.6h``; the date is left out, so every
    day files into the same 144 slots.
    """
    of_day = F.pmod(local_millis(ts, utc_offset), F.lit(DAY_MS))
    hour = F.floor(of_day / HOUR_MS).cast("int")
    tenth = (F.floor(F.pmod(of_day, F.lit(HOUR_MS)) / 600_000) + 1).cast("int")
    return F.concat(hour.cast("string"), F.lit("."), tenth.cast("string"), F.lit("h"))


def local_text(ts: Column | str, utc_offset: str = LOCAL_UTC_OFFSET,
               pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """An instant written as local wall-clock text, whatever the session zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit(utc_offset),
                              _c(ts).cast("timestamp_ntz"))
    return F.date_format(wall, pattern)
