"""UTC timestamp helpers that are independent of the session time zone.

The lake stores timestamps as TIMESTAMP_NTZ in UTC, so neither the session time zone nor the
system time zone can shift a row to another date.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DDThh:mm:ss, optional fractional seconds, then Z or +/-hh:mm.
ISO_INSTANT = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)

ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_naive_utc(timestamp: datetime | None = None) -> datetime:
    """Convert `timestamp` (default: now) to naive UTC. Naive input is assumed to be UTC."""
    timestamp = timestamp or datetime.now(timezone.utc)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_literal(timestamp: datetime) -> Column:
    """Return `timestamp` as a TIMESTAMP_NTZ literal in UTC."""
    return F.lit(to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a TIMESTAMP to TIMESTAMP_NTZ in UTC. A cast would use the session time zone."""
    return utc_literal(datetime(1970, 1, 1)) + F.unix_micros(timestamp) * F.expr(
        ONE_MICROSECOND
    )


def to_utc_date(timestamp_col: str) -> Column:
    """Return the date of a TIMESTAMP_NTZ column stored in UTC."""
    return F.col(timestamp_col).cast("date")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 string with an offset to a UTC timestamp, returning null if invalid.

    A plain cast would be too lenient: it accepts bare dates and interprets timestamps without an
    offset in the session time zone.
    """
    normalised = F.replace(text, F.lit("Z"), F.lit("+00:00"))
    local_time = F.left(normalised, F.length(normalised) - 6).try_cast("timestamp_ntz")
    hours = F.substring(normalised, -5, 2).try_cast("int")
    minutes = hours * 60 + F.substring(normalised, -2, 2).try_cast("int")
    offset = F.when(F.substring(normalised, -6, 1) == "-", -minutes).otherwise(minutes)
    return F.when(text.rlike(ISO_INSTANT), local_time - F.make_dt_interval(mins=offset))


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)").cast("double")
