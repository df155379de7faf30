"""Text helpers: previews of raw bytes, deterministic identifiers and CSV field widths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

TIMESTAMP_WIDTH = len("2025-01-01 00:00:00.000000")


def decode_preview(payload: Column, length: int) -> Column:
    """Decode the first `length` characters of `payload`, replacing invalid UTF-8 with U+FFFD."""
    return F.substring(F.make_valid_utf8(payload.cast("string")), 1, length)


def uuid_from_digest(digest: Column) -> Column:
    """Format a hexadecimal digest as a name-based UUID (RFC 9562, version 8)."""
    return F.concat(
        F.substring(digest, 1, 8),
        F.lit("-"),
        F.substring(digest, 9, 4),
        F.lit("-8"),
        F.substring(digest, 14, 3),
        F.lit("-8"),
        F.substring(digest, 18, 3),
        F.lit("-"),
        F.substring(digest, 21, 12),
    )


def csv_width(value: Column, data_type: DataType) -> Column:
    """Return the size in bytes of `value` as a UTF-8 CSV field with minimal quoting."""
    text = value.cast("string")
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        width = F.when(value.isNotNull(), TIMESTAMP_WIDTH)
    elif isinstance(data_type, (DoubleType, FloatType)):
        zero_fraction_width = F.when(F.rint(value) == value, len(".0")).otherwise(0)
        width = F.when(~F.isnan(value), F.octet_length(text) - zero_fraction_width)
    elif isinstance(data_type, NumericType):
        width = F.octet_length(text)
    else:
        quoted_width = F.octet_length(F.replace(text, F.lit('"'), F.lit('""'))) + 2
        has_special_chars = (
            text.contains(",") | text.contains('"') | text.contains("\n")
        )
        width = F.when(has_special_chars | text.contains("\r"), quoted_width).otherwise(
            F.octet_length(text)
        )
    return F.coalesce(width, F.lit(0)).cast("bigint")
