"""Event contract definition and payload validation."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primerlake.functions.conditions import any_of
from primerlake.functions.exact_json import parse_json_exact
from primerlake.functions.json_values import (
    OPENING_BRACKET,
    has_at_most_members,
    is_non_null_json,
    json_string,
    may_exceed_parser_limits,
    parse_fields,
    parse_with_sentinel,
    extract_raw_scalar,
    unwrap_parsed_value,
    decode_utf8,
)
from primerlake.operators.reshape import with_columns_once

MESSAGE_SCHEMA = (
    "message_id bigint, publish_time timestamp_ntz, ordering_key string, payload binary"
)
ARRIVAL_ORDER_COLUMNS = ("publish_time", "message_id")
DEFERRED_COLUMN = "deferred"

# Payload-level rejection reasons (`motivo`), checked before any field-level validation.
REASON_INVALID_JSON = "JSON invalido"
REASON_NOT_AN_OBJECT = "payload nao e um objeto JSON"
REASON_MISSING_KEYS = "campos ausentes"

# Match the start of a string containing an escape, and of a number Spark would reformat.
ESCAPED_STRING_PATTERN = r'"[^"\\]*+\\'
NON_CANONICAL_NUMBER_PATTERN = r"-0|-?\d++[.eE]"


class FieldKind(Enum):
    """The kind of value a field must hold. Kinds are validated in declaration order."""

    VERSION = "the contract's version number"
    NUMBER = "a JSON number"
    IDENTITY = "a JSON string that identifies the event"
    TEXT = "anything; what is not a string is kept as its JSON text"


STORED_TYPES = {
    FieldKind.VERSION: "bigint",
    FieldKind.NUMBER: "double",
    FieldKind.IDENTITY: "string",
    FieldKind.TEXT: "string",
}
# Parse the version as a double so 1.0 equals 1, and the id as a variant to check it is a string.
PARSED_TYPES = {
    **STORED_TYPES,
    FieldKind.VERSION: "double",
    FieldKind.IDENTITY: "variant",
}


class Field(NamedTuple):
    """A required top-level key and the rejection reason used when its value is invalid."""

    name: str
    kind: FieldKind = FieldKind.TEXT
    reason: str | None = None

    @property
    def fault(self) -> str:
        return self.reason or f"{self.name} invalido"


@dataclass(frozen=True)
class EventContract:
    """The required keys of a payload. Extra keys are allowed."""

    version: int
    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        for kind in (FieldKind.VERSION, FieldKind.IDENTITY):
            if len(self.of_kind(kind)) != 1:
                raise ValueError(f"A contract needs exactly one {kind.name} field.")

    def of_kind(self, kind: FieldKind) -> list[Field]:
        return [field for field in self.fields if field.kind is kind]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def identity(self) -> str:
        return self.of_kind(FieldKind.IDENTITY)[0].name

    def schema(self, types: Mapping[FieldKind, str] = STORED_TYPES) -> str:
        return ", ".join(f"`{field.name}` {types[field.kind]}" for field in self.fields)


# Version 1 of the student result event, with the rejection reason for each validated field.
STUDENT_RESULT = EventContract(
    version=1,
    fields=(
        Field("id_evento", FieldKind.IDENTITY, "id_evento invalido"),
        Field("schema_version", FieldKind.VERSION, "schema_version desconhecida"),
        Field("event_time"),
        Field("id_municipio"),
        Field("rede"),
        Field("id_aluno"),
        Field("proficiencia", FieldKind.NUMBER, "proficiencia nao numerica"),
        Field("peso_aluno", FieldKind.NUMBER, "peso_aluno nao numerico"),
    ),
)


def validate_messages(
    messages: DataFrame, contract: EventContract = STUDENT_RESULT
) -> DataFrame:
    """Validate each `payload` in a batch or streaming DataFrame. Malformed payloads never raise.

    Adds the contract's fields (null if unparseable); `motivo`, the first rejection reason (null
    if valid); the error details `missing_keys` and `bad_version`; and `has_extra_keys`. The rare
    payloads that Spark might misparse fall back to an exact parser in Python. No Python code
    runs if there are none.
    """
    needs_exact_parse = _in_doubt(contract)
    fast_df = _parse_fast(messages.filter(~needs_exact_parse), contract)
    exact_df = _parse_exact(messages.filter(needs_exact_parse), contract)
    return _select_validation_results(
        fast_df.unionByName(exact_df), messages.columns, contract
    )


def validate_fast_path(
    messages: DataFrame, contract: EventContract = STUDENT_RESULT
) -> DataFrame:
    """Validate like `validate_messages` but in one pass, for callers that persist the result.

    Payloads that need the exact parser are moved to the `deferred` column. Those rows are marked
    as malformed until `validate_deferred` processes them.
    """
    routed_df = with_columns_once(
        messages, {DEFERRED_COLUMN: F.when(_in_doubt(contract), F.col("payload"))}
    )
    routed_df = routed_df.withColumn(
        "payload", F.when(F.col(DEFERRED_COLUMN).isNull(), F.col("payload"))
    )
    return _select_validation_results(
        _parse_fast(routed_df, contract), routed_df.columns, contract
    )


def validate_deferred(
    validated_df: DataFrame,
    contract: EventContract,
    persist: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Validate the deferred rows with the exact parser, using `persist` to avoid reparsing them."""
    columns = validated_df.columns[: validated_df.columns.index(DEFERRED_COLUMN)]
    is_deferred = F.isnotnull(DEFERRED_COLUMN)
    deferred_df = (
        validated_df.filter(is_deferred)
        .withColumn("payload", F.col(DEFERRED_COLUMN))
        .select(*columns)
    )
    exact_df = persist(
        _select_validation_results(
            _parse_exact(deferred_df, contract), columns, contract
        )
    )
    return validated_df.filter(~is_deferred).unionByName(
        exact_df, allowMissingColumns=True
    )


def _select_validation_results(
    parsed_df: DataFrame, passthrough_columns: Sequence[str], contract: EventContract
) -> DataFrame:
    """Select `passthrough_columns`, the contract's fields and the validation result columns."""
    reason = F.col("motivo")
    version_field = contract.of_kind(FieldKind.VERSION)[0]
    return parsed_df.withColumn("motivo", _rejection_reason(contract)).select(
        *passthrough_columns,
        *contract.names,
        reason,
        F.when(reason == REASON_MISSING_KEYS, F.col("_absent")).alias("missing_keys"),
        F.when(reason == version_field.fault, F.col("_version_as_sent")).alias(
            "bad_version"
        ),
        F.expr(f"(_key_count > {len(contract.fields)}) IS TRUE").alias(
            "has_extra_keys"
        ),
    )


def _rejection_reason(contract: EventContract) -> Column:
    """Return the reason for the first check a parsed payload fails, or null if it is valid."""
    non_object_reason = F.when(F.col("_is_value"), REASON_NOT_AN_OBJECT).otherwise(
        REASON_INVALID_JSON
    )
    reason = F.when(~F.col("_is_object"), non_object_reason).when(
        F.col("_absent") != "", REASON_MISSING_KEYS
    )
    for kind in (FieldKind.VERSION, FieldKind.NUMBER, FieldKind.IDENTITY):
        for field in contract.of_kind(kind):
            reason = reason.when(F.col(field.name).isNull(), field.fault)
    return reason


def _in_doubt(contract: EventContract) -> Column:
    """Check whether the fast path could hit a parser limit or alter a value that gets stored.

    Each key gets its own regex, because patterns with a literal prefix are many times faster.
    """
    text = F.col("payload").cast("string")

    def any_value_matches(kind: FieldKind, prefix_pattern: str) -> Column:
        keys = [re.escape(field.name) for field in contract.of_kind(kind)]
        return any_of(
            text.rlike(rf'"{key}"\s*+:\s*+(?:{prefix_pattern})') for key in keys
        )

    key_code_points = "|".join(
        sorted({f"{ord(char):04x}" for char in "".join(contract.names)})
    )
    has_escaped_key = text.rlike(rf"\\u(?i:{key_code_points})")
    has_escaped_id = any_value_matches(FieldKind.IDENTITY, ESCAPED_STRING_PATTERN)
    version_key = re.escape(contract.of_kind(FieldKind.VERSION)[0].name)
    return any_of(
        [
            text.contains("\\") & (has_escaped_key | has_escaped_id),
            any_value_matches(
                FieldKind.TEXT, f"{OPENING_BRACKET}|{NON_CANONICAL_NUMBER_PATTERN}"
            ),
            any_value_matches(FieldKind.VERSION, OPENING_BRACKET),
            F.regexp_count(text, F.lit(f'"{version_key}"')) > 1,
            may_exceed_parser_limits(F.col("payload")),
        ]
    )


def _parse_fast(messages: DataFrame, contract: EventContract) -> DataFrame:
    """Extract each payload's fields and structural metadata with Spark's built-in parsers."""
    is_object = F.expr("_unusual IS NULL OR _keys IS NOT NULL")
    root_value = unwrap_parsed_value(
        F.col("_unusual.sealed"), F.col("payload"), "variant"
    )
    missing_keys = F.array_except(F.lit(sorted(contract.names)), "_keys")
    (version_field,) = contract.of_kind(FieldKind.VERSION)
    raw_version = extract_raw_scalar(F.col("payload"), version_field.name)
    return _add_parsed_columns(messages, contract).select(
        *messages.columns,
        *[
            F.when(is_object, _field_value(f, contract.version)).alias(f.name)
            for f in contract.fields
        ],
        (is_object | is_non_null_json(root_value)).alias("_is_value"),
        is_object.alias("_is_object"),
        F.array_join(missing_keys, ",").alias("_absent"),
        F.array_size("_keys").alias("_key_count"),
        F.when(
            _field_value(version_field, contract.version).isNull(), raw_version
        ).alias("_version_as_sent"),
    )


def _parse_exact(messages: DataFrame, contract: EventContract) -> DataFrame:
    """Parse like `_parse_fast`, but without parser limits and preserving values as sent."""
    parsed = parse_json_exact(decode_utf8(F.col("payload")), contract.names)
    members = {
        name: F.col("_exact.members")[index]
        for index, name in enumerate(contract.names)
    }
    missing_keys = [
        F.when(members[name].isNull(), name) for name in sorted(contract.names)
    ]
    values = {
        f.name: _exact_field_value(f, members[f.name], contract.version)
        for f in contract.fields
    }
    return with_columns_once(messages.hint("rebalance"), {"_exact": parsed}).select(
        *messages.columns,
        *[value.alias(name) for name, value in values.items()],
        F.col("_exact.is_value").alias("_is_value"),
        F.col("_exact.is_object").alias("_is_object"),
        F.concat_ws(",", *missing_keys).alias("_absent"),
        F.col("_exact.key_count").alias("_key_count"),
        members[contract.of_kind(FieldKind.VERSION)[0].name]["as_sent"].alias(
            "_version_as_sent"
        ),
    )


def _add_parsed_columns(messages: DataFrame, contract: EventContract) -> DataFrame:
    """Add `_fields` and `_identity`, plus `_keys` for `_unusual` payloads that are objects.

    Nearly all payloads contain exactly the contract's fields, which one fast parse confirms.
    Only the rest are parsed a second time, to check their syntax and extract their keys.
    """
    payload = F.col("payload")
    fields = parse_fields(payload, contract.schema(PARSED_TYPES))
    parsed_df = with_columns_once(messages, {"_fields": fields})

    has_all_fields = F.expr(
        " AND ".join(f"_fields.`{name}` IS NOT NULL" for name in contract.names)
    )
    has_exact_fields = has_all_fields & has_at_most_members(
        payload, len(contract.fields)
    )
    reparsed = F.when(
        ~has_exact_fields, F.struct(parse_with_sentinel(payload).alias("sealed"))
    )
    parsed_df = with_columns_once(parsed_df, {"_unusual": reparsed})

    keys = F.map_keys(
        unwrap_parsed_value(F.col("_unusual.sealed"), payload, "map<string,variant>")
    )
    event_id = json_string(F.col("_fields")[contract.identity])
    return with_columns_once(parsed_df, {"_keys": keys, "_identity": event_id})


def _field_value(field: Field, version: int) -> Column:
    """Return the field's value in its stored type, or null if it is missing or invalid."""
    if field.kind is FieldKind.IDENTITY:
        return F.col("_identity")
    value = F.col(f"_fields.`{field.name}`")
    if field.kind is FieldKind.VERSION:
        return F.when(value == version, F.lit(version).cast("bigint"))
    return value


def _exact_field_value(field: Field, member: Column, version: int) -> Column:
    """Return the equivalent of `_field_value` for a member produced by the exact parser."""
    if field.kind is FieldKind.IDENTITY:
        return F.when(member["as_sent"].startswith('"'), member["text"])
    if field.kind is FieldKind.VERSION:
        return F.when(member["number"] == version, F.lit(version).cast("bigint"))
    return member["number" if field.kind is FieldKind.NUMBER else "text"]
