"""Strict JSON parsing built on Spark's two parsers.

`from_json` is fast, but it ignores trailing text and cannot distinguish a missing key from
a null. Parsing to a variant preserves the full document structure, at a few times the cost.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Escaped because patterns end up in generated code, where an unmatched brace breaks `explain`.
CLOSING_BRACE = r"\x7d"
OPENING_BRACKET = r"[\[\x7b]"
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Thresholds set safely below Spark's parser limits.
MAX_DEPTH = 900
MAX_DIGITS = 300
MAX_KEY_BYTES = 40_000
MAX_BYTES = 1_000_000


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def parse_fields(payload: Column, schema: str) -> Column:
    """Parse the top-level fields into a struct.

    Double fields are null unless the value is a JSON number. String fields accept any value,
    keeping non-strings as JSON text.
    """
    return F.from_json(decode_utf8(payload), schema, STRICT_JSON_OPTIONS)


def has_at_most_members(payload: Column, max_members: int) -> Column:
    """Check that the payload has `max_members - 1` commas and ends at its first closing brace.

    If `max_members` values were also parsed from it, this rules out extra keys and trailing text.
    """
    member_pattern = f"[^,{CLOSING_BRACE}]*+"
    pattern = rf"^{','.join([member_pattern] * max_members)}{CLOSING_BRACE}[ \t\r\n]*\z"
    return payload.cast("string").rlike(pattern)


def parse_with_sentinel(payload: Column) -> Column:
    """Parse `payload` wrapped in a JSON array, with its MD5 digest appended as a sentinel.

    Spark's parser stops after the first value and ignores whatever follows. Inside an array,
    trailing text either breaks the syntax or displaces the sentinel, which a payload cannot forge
    without containing its own digest. Use `unwrap_parsed_value` to extract the value.
    """
    wrapped = F.concat(
        F.lit("["), decode_utf8(payload), F.lit(',"'), F.md5(payload), F.lit('"]')
    )
    return F.try_parse_json(wrapped)


def unwrap_parsed_value(wrapped: Column, payload: Column, target_type: str) -> Column:
    """Extract the `parse_with_sentinel` value, or null if the payload was not one JSON value."""
    sentinel_matches = F.try_variant_get(wrapped, "$[1]", "string") == F.md5(payload)
    return F.when(sentinel_matches, F.try_variant_get(wrapped, "$[0]", target_type))


def is_non_null_json(value: Column) -> Column:
    """Return true where a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def json_string(value: Column) -> Column:
    """Extract a JSON string from a variant, returning null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def may_exceed_parser_limits(payload: Column) -> Column:
    """Conservatively flag payloads that may exceed Spark's depth, number, key or size limits."""
    text = payload.cast("string")
    size = F.octet_length(payload)
    strings = F.regexp_extract_all(
        text, F.lit(rf"{STRING_PATTERN}(?:\s*+:)?|\"[\s\S]*+"), 0
    )
    has_long_key = F.exists(
        strings, lambda s: s.endswith(":") & (F.octet_length(s) > MAX_KEY_BYTES)
    )
    return (size > MAX_DEPTH) & (
        (size > MAX_BYTES)
        | (F.regexp_count(text, F.lit(OPENING_BRACKET)) > MAX_DEPTH)
        | text.rlike(r"(?<!\d)" + r"\d" * MAX_DIGITS)
        | ((size > MAX_KEY_BYTES) & has_long_key)
    )


def extract_raw_scalar(payload: Column, key: str) -> Column:
    """Extract the raw JSON of the scalar at `key`, which must appear once and be unescaped."""
    pattern = rf'"{re.escape(key)}"\s*+:\s*+({STRING_PATTERN}|[-+.\w]++)'
    return F.regexp_extract(payload.cast("string"), pattern, 1)
