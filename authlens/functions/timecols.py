"""Column expressions for time: bucketing, strict ISO-8601 parsing and ISO text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

# A full ISO-8601 date-time: calendar date, 'T' or one space, time of day,
# optional fraction, optional zone 'Z' or +hh:mm / -hh:mm. (``$`` would also match before a final line break.)
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
# The same, with the zone required.
ISO_DATETIME_ZONED = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def duration_micros(text: str) -> int:
    """'1 minute', '3 hours', '60 minutes', '180 seconds' -> microseconds."""
    amount, unit = text.strip().split()
    unit = unit.lower().rstrip("s")
    scale = {
        "microsecond": 1,
        "millisecond": 1_000,
        "second": MICROS_PER_SECOND,
        "minute": MICROS_PER_MINUTE,
        "hour": 60 * MICROS_PER_MINUTE,
        "day": 24 * 60 * MICROS_PER_MINUTE,
    }[unit]
    return int(float(amount) * scale)


def micros(value) -> int:
    """Accept an int of microseconds or a duration text."""
    return value if isinstance(value, int) else duration_micros(value)


def bucket_start(ts: Column, width_us: int) -> Column:
    """Start of the left-closed bucket of ``width_us`` holding ``ts``, anchored at the epoch.

    For widths dividing a day this is also anchored at midnight UTC.
    """
    u = F.unix_micros(ts)
    return F.timestamp_micros(u - F.pmod(u, F.lit(width_us)))


def shift(ts: Column, delta_us: int) -> Column:
    """``ts`` moved by ``delta_us`` microseconds."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(delta_us))


def parse_iso_datetime(text: Column, zone_required: bool = False) -> Column:
    """Strict ISO-8601 parse to a UTC timestamp; anything else is null.

    Impossible dates (month 13, day 45, hour 99) fail the cast and give null;
    words, empty text and bare epoch digits fail the pattern. Text without a
    zone is read as UTC, the session time zone.
    """
    pattern = ISO_DATETIME_ZONED if zone_required else ISO_DATETIME
    micros_only = F.regexp_replace(text, r"(\.\d{6})\d+", "$1")
    return F.when(text.rlike(pattern), micros_only.try_cast("timestamp"))


def iso_text(ts: Column) -> Column:
    """ISO-8601 text in UTC ending '+00:00', with a six-digit fraction only when non-zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ssxxx")
    with_fraction = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    return F.when(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND)) == 0, whole).otherwise(with_fraction)


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of ``ts`` (truncated), as used in alert ids."""
    return F.unix_seconds(ts)
