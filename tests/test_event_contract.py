"""Test the validator against Python's JSON parser. All payloads are synthetic; many are corrupt."""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from primerlake.session import create_local_df
from primerlake.streaming.contract import (
    EventContract,
    Field,
    FieldKind,
    validate_messages,
)
from tests.awkward_tables import EDGE_CASE_PAYLOADS
from tests.support import EVENT_KEYS, event, validate_with_python

TEXT_FIELDS = ("event_time", "id_municipio", "rede", "id_aluno")


def validate_payloads(spark, payloads, *contract):
    messages_df = create_local_df(
        spark, enumerate(payloads), "message_id bigint, payload binary"
    )
    return sorted(validate_messages(messages_df, *contract).collect())


def assert_matches_python_validation(spark, payloads):
    for payload, row in zip(payloads, validate_payloads(spark, payloads), strict=True):
        reason, fields = validate_with_python(payload)
        assert (row.payload, row.motivo) == (payload, reason)
        event_id = fields.get("id_evento")
        assert row.id_evento == (
            event_id if isinstance(event_id, str) else None
        ), payload
        missing_keys = ",".join(sorted(set(EVENT_KEYS) - set(fields)))
        assert row.missing_keys == (
            missing_keys if reason == "campos ausentes" else None
        ), payload
        assert (row.bad_version is not None) == (
            reason == "schema_version desconhecida"
        ), payload
        if reason is None:
            assert row.has_extra_keys == (len(fields) > len(EVENT_KEYS)), payload
            assert row.proficiencia == float(fields["proficiencia"]), payload
            assert row.peso_aluno == float(fields["peso_aluno"]), payload
            for name in TEXT_FIELDS:
                is_text = isinstance(fields[name], str | None)
                assert (row[name] if is_text else json.loads(row[name])) == fields[
                    name
                ], payload


def test_edge_case_payloads(spark):
    assert_matches_python_validation(spark, EDGE_CASE_PAYLOADS)


def test_every_single_byte_corruption(spark):
    replacements = [
        b"",
        *(bytes([byte]) for byte in b" \n\x00\x0c\x7f\xe3,:{}[]\"'\\/0.-+eN"),
    ]
    payloads = {
        original[:offset] + replacement + original[offset + width :]
        for original in (event(), event(rede=None, extra={"a": [1]}))
        for offset in range(len(original) + 1)
        for replacement in replacements
        for width in (0, 1, len(original))
    }
    assert_matches_python_validation(spark, sorted(payloads))


json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**25), 10**25)
    | st.floats()
    | st.sampled_from([1, 1.0, "1", "NaN", "Infinity", ""])
    | st.text(max_size=8),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from(EVENT_KEYS), children, max_size=2),
    max_leaves=3,
)
field_overrides = st.dictionaries(
    st.sampled_from([*EVENT_KEYS, "extra", "Rede"]), json_values, max_size=3
)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(field_overrides, min_size=60, max_size=60))
def test_arbitrary_field_values(spark, batch):
    assert_matches_python_validation(spark, [event(**overrides) for overrides in batch])


def make_payload_with_raw_json(raw_json: bytes, **overrides) -> bytes:
    """Build a payload, replacing the "?" placeholder value with `raw_json`."""
    return event(**overrides).replace(b'"?"', raw_json)


def test_validates_deeply_nested_and_oversized_payloads(spark):
    nested_array = b"[" * 100_000 + b"]" * 100_000
    expected_reasons = {
        make_payload_with_raw_json(nested_array, extra="?"): None,
        make_payload_with_raw_json(nested_array, rede="?"): None,
        make_payload_with_raw_json(b"9" * 5000, extra="?"): None,
        make_payload_with_raw_json(b"750." + b"0" * 5000, proficiencia="?"): None,
        event(**{"k" * 60_000: 1}): None,
        nested_array: "payload nao e um objeto JSON",
        make_payload_with_raw_json(nested_array, event_id="?"): "id_evento invalido",
        make_payload_with_raw_json(
            b"9" * 5000, schema_version="?"
        ): "schema_version desconhecida",
        make_payload_with_raw_json(
            nested_array, extra="?", without=["rede"]
        ): "campos ausentes",
        make_payload_with_raw_json(nested_array[:-1], extra="?"): "JSON invalido",
        b"," * 1_000_000: "JSON invalido",
    }
    rows = validate_payloads(spark, expected_reasons)
    assert [row.motivo for row in rows] == list(expected_reasons.values())
    assert [row.proficiencia for row in rows[:5]] == [750.0] * 5
    assert (rows[1].rede, rows[8].missing_keys) == (nested_array.decode(), "rede")


def test_fallback_parser_matches_python_on_corrupt_payloads(spark, monkeypatch):
    monkeypatch.setattr(
        "primerlake.streaming.contract._in_doubt", lambda contract: F.lit(True)
    )
    assert_matches_python_validation(spark, EDGE_CASE_PAYLOADS)
    test_every_single_byte_corruption(spark)


def test_ids_with_different_lone_surrogates_stay_distinct(spark):
    ids = ["a\ud800", "a\ud801", "a?", "a\U0001f600?"]
    actual = [row.id_evento for row in validate_payloads(spark, map(event, ids))]
    assert actual == [r"a\ud800", r"a\ud801", "a?", "a\U0001f600?"]


def test_text_fields_preserve_non_string_values_as_json(spark):
    texts = ["3.10", "3e0", "-0", "1E+400", "9" * 40, "[1.0,  2]", '{"a" : "\\u00e9"}']
    payloads = [make_payload_with_raw_json(text.encode(), rede="?") for text in texts]
    assert [row.rede for row in validate_payloads(spark, payloads)] == [
        t.replace(" ", "") for t in texts
    ]


def test_reports_invalid_schema_version_verbatim(spark):
    texts = ["99", '"1"', "null", "[ 1 ]", "2.0", "2e0", '"v\\u0031"']
    payloads = [
        make_payload_with_raw_json(text.encode(), schema_version="?") for text in texts
    ]
    assert [row.bad_version for row in validate_payloads(spark, payloads)] == texts


def test_preserves_raw_values_with_escaped_or_nested_keys(spark):
    escaped = make_payload_with_raw_json(b"3.10", rede="?").replace(
        b'"rede"', rb'"r\u0065de"'
    )
    nested = (
        b'{"old": {"schema_version": 7}, '
        + make_payload_with_raw_json(b"2.50", schema_version="?")[1:]
    )
    escaped_row, nested_row = validate_payloads(spark, [escaped, nested])
    assert (escaped_row.rede, nested_row.bad_version) == ("3.10", "2.50")


def test_validates_custom_contract_fields_and_version(spark):
    contract = EventContract(
        2,
        (
            Field("id", FieldKind.IDENTITY),
            Field("v", FieldKind.VERSION),
            Field("nota", FieldKind.NUMBER),
        ),
    )
    payloads = [
        b'{"id": "a", "v": 2, "nota": 7}',
        b'{"id": "a", "v": 1, "nota": 7}',
        b'{"id": "a", "v": 2, "nota": "7"}',
        event(),
    ]
    rows = validate_payloads(spark, payloads, contract)
    assert [row.motivo for row in rows] == [
        None,
        "v invalido",
        "nota invalido",
        "campos ausentes",
    ]
    assert (rows[0].id, rows[0].v, rows[0].nota, rows[3].missing_keys) == (
        "a",
        2,
        7.0,
        "id,nota,v",
    )


def test_contract_requires_identity_field():
    with pytest.raises(ValueError, match="IDENTITY"):
        EventContract(1, (Field("v", FieldKind.VERSION),))
