"""A lossless fallback parser for the few JSON payloads that Spark cannot parse reliably.

Spark's parsers reject very long keys and numbers and very deep nesting, reformat numbers, and
replace lone surrogates with question marks. This parser has no limits and preserves raw values.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<scalar>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)
      | (?P<mark>[][{}:,]|\Z))""",
    re.VERBOSE,
)
CLOSING_BRACKETS = {"{": "}", "[": "]"}
VALUE = ("string", "scalar", *CLOSING_BRACKETS)
END = ""

PARSED_JSON_TYPE = (
    "struct<is_value: boolean, is_object: boolean, key_count: bigint,"
    " members: array<struct<as_sent: string, text: string, number: double>>>"
)


def extract_raw_members(text: str) -> dict[str, str] | None:
    """Return each top-level member's raw JSON, or None if `text` is not exactly one JSON value."""
    members = {}
    bracket_stack = [END]
    expected_tokens = VALUE
    pos, key, value_start = 0, None, 0
    while token := TOKEN_PATTERN.match(text, pos):
        token_type = token["mark"] if token.lastgroup == "mark" else token.lastgroup
        pos = token.end()
        token_type = (
            "key" if token_type == "string" and "key" in expected_tokens else token_type
        )
        if token_type not in expected_tokens:
            break
        if token_type == END:
            return members
        if bracket_stack == [END, "}"]:
            if token_type == "key":
                key = json.loads(token["string"])
            elif token_type == ":":
                value_start = pos
            elif token_type in (",", "}") and key is not None:
                members[key] = text[value_start : token.start()].lstrip(" \t\r\n")
        if token_type in CLOSING_BRACKETS:
            bracket_stack.append(CLOSING_BRACKETS[token_type])
        elif token_type == bracket_stack[-1]:
            bracket_stack.pop()
        expected_tokens = _allowed_next_tokens(token_type, bracket_stack[-1])
    return None


def _allowed_next_tokens(token_type: str, closing_token: str) -> tuple[str, ...]:
    item_start = ("key",) if closing_token == "}" else VALUE
    if token_type in CLOSING_BRACKETS:
        return (*item_start, closing_token)
    after_value = (END,) if closing_token == END else (",", closing_token)
    return {"key": (":",), ":": VALUE, ",": item_start}.get(token_type, after_value)


def parse_json_exact(text: Column, field_names: Sequence[str]) -> Column:
    """Parse `text` into a `PARSED_JSON_TYPE` struct with one member per field name.

    A member's `text` is its decoded string, with lone surrogates left escaped, or, for other types,
    its raw JSON without whitespace between tokens. SQL null and JSON null both count as missing.
    """
    return_type = DataType.fromDDL(PARSED_JSON_TYPE)
    arrow_type = to_arrow_type(return_type)

    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_document(text or "", field_names) for text in texts.to_pylist()],
            arrow_type,
        )

    return F.arrow_udf(parse_batch, return_type)(text)


def _parse_document(text: str, field_names: Sequence[str]) -> tuple:
    members = extract_raw_members(text)
    if members is None:
        return False, False, 0, [None] * len(field_names)
    first_char = text.lstrip()[0]
    return (
        first_char != "n",
        first_char == "{",
        len(members),
        [_parse_member(members.get(n)) for n in field_names],
    )


def _parse_member(raw_json: str | None) -> tuple | None:
    if raw_json is None:
        return None
    if raw_json[0] == '"':
        return (
            raw_json,
            json.loads(raw_json).encode(errors="backslashreplace").decode(),
            None,
        )
    number = float(raw_json) if raw_json[-1].isdigit() else None
    minified = "".join(
        token[token.lastgroup] for token in TOKEN_PATTERN.finditer(raw_json)
    )
    return raw_json, None if raw_json == "null" else minified, number
