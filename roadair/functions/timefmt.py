"""Time formats used in landing files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# UTC ISO-8601 with milliseconds, as sensors send it: 2025-03-04T10:00:00.123Z
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def iso_millis(c: Column | str) -> Column:
    """Format a timestamp as UTC text with milliseconds (finer fractions truncated).

    The session time zone must be UTC (see :func:`roadair.session.use_utc`).
    """
    return F.date_format(F.col(c) if isinstance(c, str) else c, ISO_MILLIS)


def utc_day(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_of_day(c: Column | str) -> Column:
    """The UTC hour of day, 0 to 23, whatever the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(F.pmod(F.unix_micros(c), F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")
