"""Time conversions between instants, epoch numbers and local wall-clock text.

Business times arrive as local ``yyyy-MM-dd HH:mm:ss`` text and log times as
epoch milliseconds. All helpers take the zone as a parameter (default UTC+8)
and assume a UTC session time zone, which ``marketlake.session.prepare`` sets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake import LOCAL_ZONE

TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
MS_PER_DAY = 86_400_000
# The largest time in milliseconds that a timestamp, which counts microseconds, can hold.
MOST_MS = (2**63 - 1) // 1000


def zone_offset_ms(zone: str = LOCAL_ZONE) -> int:
    """Offset of a fixed ``+HH:MM`` zone in milliseconds."""
    sign = -1 if zone.startswith("-") else 1
    hours, minutes = zone.lstrip("+-").split(":")
    return sign * (int(hours) * 3600 + int(minutes) * 60) * 1000


def parse_local_text(col: Column, zone: str = LOCAL_ZONE) -> Column:
    """Local ``yyyy-MM-dd HH:mm:ss`` text to an instant; null when empty or unparseable."""
    text = F.trim(col)
    return F.when(
        F.length(text) == 19,
        F.try_to_timestamp(F.concat(text, F.lit(zone)), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )


def local_text(ts: Column, fmt: str = TEXT_FORMAT, zone: str = LOCAL_ZONE) -> Column:
    """Render an instant as wall-clock text in ``zone``."""
    return F.date_format(F.from_utc_timestamp(ts, zone), fmt)


def local_date(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Local calendar date of an instant."""
    return F.to_date(F.from_utc_timestamp(ts, zone))


def ms_to_ts(ms: Column) -> Column:
    """Epoch milliseconds to an instant."""
    return F.timestamp_millis(ms)


def local_date_of_ms(ms: Column, zone: str = LOCAL_ZONE) -> Column:
    """Local calendar date of epoch milliseconds, by integer arithmetic."""
    return F.date_from_unix_date(F.floor((ms + F.lit(zone_offset_ms(zone))) / F.lit(MS_PER_DAY)).cast("int"))


def window_start_ms(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` containing ``ms``."""
    return F.floor(ms / F.lit(size_ms)).cast("long") * F.lit(size_ms)


def local_day_start_ms(ms: Column, zone: str = LOCAL_ZONE) -> Column:
    """Epoch milliseconds of the local midnight starting the day of ``ms``."""
    off = zone_offset_ms(zone)
    return F.floor((ms + F.lit(off)) / F.lit(MS_PER_DAY)).cast("long") * F.lit(MS_PER_DAY) - F.lit(off)


def ms_local_text(ms: Column, fmt: str = TEXT_FORMAT, zone: str = LOCAL_ZONE) -> Column:
    """Render epoch milliseconds as local wall-clock text."""
    return local_text(ms_to_ts(ms), fmt, zone)
