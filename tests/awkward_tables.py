"""Small synthetic source tables that cover as many edge cases as possible.

Municipality A has complete data. B has only absent students and a missing target. C left the
agreement, D never joined it and has no state, E has no published rate, and X is missing from the
municipality directory.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

from primerlake.streaming.contract import MESSAGE_SCHEMA
from tests.support import event, write_parquet

A = "0000001"
B = "0000002"
C = "0000003"
D = "0000004"
E = "0000005"
X = "9999999"
NAN = float("nan")

_RESULT_SCHEMA = (
    "serie string, rede string, taxa_alfabetizacao double, media_portugues double, "
    + (", ".join(f"proporcao_aluno_nivel_{level} double" for level in range(9)))
)
_TARGETS_SCHEMA = (
    "rede string, taxa_alfabetizacao double, meta_alfabetizacao_2024 double, "
    "meta_alfabetizacao_2025 double, meta_alfabetizacao_2031 double, percentual_participacao double"
)
SCHEMAS = {
    "alunos": (
        "ano bigint, id_municipio string, id_escola string, id_aluno string, caderno string, "
        "serie string, rede string, presenca string, preenchimento_caderno string, "
        "alfabetizado string, proficiencia double, peso_aluno double"
    ),
    "municipio": f"ano bigint, id_municipio string, {_RESULT_SCHEMA}",
    "municipio_cargas": (
        f"ano bigint, id_municipio string, {_RESULT_SCHEMA}, _ingestion_timestamp timestamp_ntz, "
        "_source string"
    ),
    "uf": f"ano bigint, sigla_uf string, {_RESULT_SCHEMA}",
    "meta_alfabetizacao_municipio": f"ano bigint, id_municipio string, {_TARGETS_SCHEMA}",
    "meta_alfabetizacao_uf": f"ano bigint, sigla_uf string, {_TARGETS_SCHEMA}",
    "meta_alfabetizacao_pais": f"ano bigint, {_TARGETS_SCHEMA}",
    "diretorio_municipio": (
        "id_municipio string, nome string, sigla_uf string, nome_uf string, nome_regiao string"
    ),
    "dicionario": (
        "id_tabela string, nome_coluna string, chave string, cobertura_temporal string, "
        "valor string"
    ),
    "eventos_resultado_aluno": (
        "id_evento string, schema_version bigint, event_time string, id_municipio string, "
        "rede string, id_aluno string, proficiencia double, peso_aluno double, "
        "_processing_timestamp timestamp_ntz, _source string"
    ),
    "mensagens_resultado_aluno": MESSAGE_SCHEMA,
    "renda_municipio": (
        "id_registro bigint, ano bigint, id_municipio bigint, pib_per_capita double, "
        "renda_per_capita double, indice_desenvolvimento double"
    ),
    "infraestrutura_municipio": (
        "id_registro bigint, ano bigint, id_municipio string, percentual_biblioteca double, "
        "percentual_internet double, percentual_docentes_formados double"
    ),
}

EVENT_TIMES = [
    "2025-10-06T23:30:00-03:00",
    "2025-10-06T00:30:00.123456789+05:30",
    "2025-03-09T02:30:00Z",
    "2025-10-06T10:00:00.5Z",
    "2031-01-01T00:00:00+00:00",
    "1999-12-31T23:59:59-00:30",
    "2025-02-29T10:00:00Z",
    "2025-10-06T24:00:00Z",
    "2025-10-06T10:00:60Z",
    "2025-10-06T10:00:00",
    "2025-10-06 10:00:00Z",
    "2025-10-06T10:00:00Z\n",
    "2025-10-06",
    "",
    None,
]

# Synthetic payloads, most of them intentionally malformed.
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"null",
    b"5",
    b'"text"',
    b"{}",
    b"[" + event("in-a-list") + b"]",
    event("cut")[:-9],
    event("trailing") + b" end",
    event("two") + event("objects"),
    event("comma") + b",",
    event("forged") + b',"00000000000000000000000000000000"]',
    event("dangling")[:-1] + b",}",
    event("quotes").replace(b'"', b"'"),
    event("latin", note="revisXo").replace(b"X", b"\xe3"),
    b"\xef\xbb\xbf" + event("byte-order-mark"),
    b"\xf0\x9f\x93" + "ação 📚".encode() * 20,
    event("nan", proficiencia=NAN),
    event("nan-elsewhere", note=NAN),
    event("nan-as-text", proficiencia="NaN"),
    event("empty-text", peso_aluno=""),
    event("leading-zero").replace(b"750.0", b"0750"),
    event("no-weight", without=["peso_aluno"], schema_version=99),
    event("no-texts", without=["rede", "event_time"]),
    event("capital", without=["proficiencia"], Proficiencia=700),
    b'{"evento": ' + event("nested") + b"}",
    event("version-text", schema_version="1"),
    event("version-null", schema_version=None),
    event("version-true", schema_version=True),
    event("version-half", schema_version=1.5, proficiencia="n/d"),
    event("score-text", proficiencia="751.2", peso_aluno=None),
    event("score-true", proficiencia=True),
    event("score-object", proficiencia={"peso_aluno": 1}),
    event("weight-list", peso_aluno=[1.0]),
    event(None),
    event(17),
    event(""),
    event("version-float", schema_version=1.0, proficiencia=743),
    event("exponent").replace(b"750.0", b"7.5e2"),
    event("numeric-codes", rede=3, id_municipio=1),
    event("decimal-code", rede=3.0),
    event("odd-texts", id_aluno=True, event_time=[1, {"a": "b"}]),
    event("null-texts", rede=None, id_municipio=None, event_time=None),
    event("punctuation,}", id_aluno='a,"b"}'),
    event("extras", previous={"proficiencia": "n/d"}, note="ação 📚" * 8000),
    b" \n" + event("padded") + b"\t\r\n",
]


def _make_student_rows() -> list[tuple]:
    cases = [
        (2024, A, "3", "1", "1", 743.0, 2.0),
        (2024, A, "3", "1", "0", 742.9, 1.0),
        (2024, A, "2", "1", "1", 800.0, 1.0),
        (2024, A, "3", "0", "0", None, None),
        (2024, A, "3", "1", "0", None, None),
        (2024, A, "4", "1", "1", 900.0, 5.0),
        (2024, B, "3", "0", "0", None, None),
        (2024, B, "3", "0", "0", 700.0, 1.0),
        (2024, E, "2", "1", "1", NAN, 1.0),
        (2024, E, "2", "1", "1", 760.25, NAN),
        (2024, E, "2", "1", None, 750.0, 0.0),
        (2024, E, "2", None, "0", NAN, 0.5),
        (2024, E, "1", "1 ", "1", 770.0, 1.23456),
        (2024, X, "3", "1", "1", 700.0, 1.5),
        (2024, None, "3", "1", "1", 750.0, 1.0),
        (2024, None, None, "1", None, None, 1.0),
        (2024, "1", "03", "1", "1", 750.0, 1.0),
        (2024, "", "", None, "0", 600.0, 1.0),
        (2023, B, "7", "1", "1", 790.0, 1.0),
        (2023, E, "3", "1", "0", 701.0, 0.0),
        (2025, X, "3", "1", "1", 777.0, 1.0),
    ]
    students = [
        (
            year,
            municipality_id,
            "" if n % 2 else None,
            f"s{n}",
            "1",
            "2",
            network,
            attendance,
            "1",
            *outcome,
        )
        for n, (year, municipality_id, network, attendance, *outcome) in enumerate(
            cases
        )
    ]
    duplicate_row = students[13]
    unscored_row = students[8]
    rescored_row = (*students[14][:10], 751.0, 1.0)
    return [
        *students,
        duplicate_row,
        duplicate_row,
        rescored_row,
        (*unscored_row[:10], None, 1.0),
    ]


def _make_result_row(year, location_id, network, rate, mean=750.0, level=11.0) -> tuple:
    return (
        year,
        location_id,
        "2",
        network,
        rate,
        mean,
        *[None if year == 2023 else 11.0] * 8,
        level,
    )


def _make_result_rows() -> list[tuple]:
    return [
        _make_result_row(2023, A, "5", 60.0),
        _make_result_row(2024, A, "5", 75.0),
        _make_result_row(2024, A, "3", 66.67, level=None),
        _make_result_row(2024, B, "5", 40.0, mean=NAN),
        _make_result_row(2023, B, "3", -1.0),
        _make_result_row(2024, C, "5", 50.0),
        _make_result_row(2024, C, "2", 100.0, level=NAN),
        _make_result_row(2024, D, "5", 30.0),
        _make_result_row(2023, E, "5", 80.0),
        _make_result_row(2024, E, "5", NAN),
        _make_result_row(2025, E, "5", 110.0),
        _make_result_row(2025, C, "5", None),
        _make_result_row(2025, D, "5", 45.0),
    ]


def _make_load_rows() -> list[tuple]:
    updated_row, unchanged_row, deleted_row, *_ = results = _make_result_rows()
    loads = {
        datetime(2025, 9, 1, 0, 0): [
            updated_row,
            unchanged_row,
            deleted_row,
            results[3],
        ],
        datetime(2025, 10, 1, 23, 59, 59, 999999): [
            _make_result_row(2023, A, "5", None),
            _make_result_row(2024, A, "5", 75.0, level=12.0),
            _make_result_row(2024, B, "5", 40.0, mean=None),
        ],
        datetime(2025, 11, 3, 1, 30): [updated_row, deleted_row, results[5]],
        datetime(2025, 11, 3, 15, 0): [
            _make_result_row(2023, A, "5", None),
            unchanged_row,
            _make_result_row(2023, D, "5", 20.0),
            _make_result_row(2024, E, "5", None),
        ],
    }
    return [
        (*row, ingested_at, "publisher")
        for ingested_at, load in loads.items()
        for row in load
    ]


def _make_event_rows() -> list[tuple]:
    cases = [
        (0, A, "3", 751.2, 1.0),
        (1, A, "2", 700.0, 3.0),
        (0, B, "4", 800.0, 1.0),
        (0, C, "3", 743.0, 0.0),
        (1, D, "2", 743.0, 0.7),
        (2, X, "3", NAN, 1.0),
        (2, X, "3", 790.0, NAN),
        (2, None, "3", 790.0, 1.0),
        (2, A, None, 790.0, 1.0),
        (2, A, "03", 790.0, 1.0),
        *[(0, E, "2", 700.0, 1.0)] * 10,
        *[(1, E, "2", 760.0, 1.5)] * 10,
        *[(2, E, "3", 800.0, 2.0)] * 30,
    ]
    first_run_time = datetime(2025, 10, 7, 0, 30)
    return [
        (
            f"log-{n}",
            1,
            EVENT_TIMES[n % len(EVENT_TIMES)],
            municipality_id,
            network,
            "a1",
            score,
            weight,
        )
        + (first_run_time + timedelta(hours=13 * run_index), "queue")
        for n, (run_index, municipality_id, network, score, weight) in enumerate(cases)
    ]


def _make_message_rows() -> list[tuple]:
    start = datetime(2025, 12, 3, 23, 59, 59)
    messages = [
        (900, 0, event("resent", proficiencia=700.0)),
        (100, 1, event("resent", proficiencia=800.0)),
        (902, 5, event("tied", peso_aluno=2.0)),
        (901, 5, event("tied", peso_aluno=3.0)),
        (903, 0, event("mended", peso_aluno="1,5")),
        (904, 0, event("mended", peso_aluno="1,5")),
        (905, 9, event("mended", id_municipio=B)),
        (906, 2, event("log-0")),
        (907, 2, event("log-1", proficiencia=None)),
        (908, 2, event("LOG-0", id_municipio=X)),
        *[(n, n % 3, payload) for n, payload in enumerate(EDGE_CASE_PAYLOADS)],
    ]
    return [
        (n, start + timedelta(seconds=delay), A, payload)
        for n, delay, payload in messages
    ]


def rows() -> dict[str, list[tuple]]:
    return {
        "alunos": _make_student_rows(),
        "municipio": _make_result_rows(),
        "municipio_cargas": _make_load_rows(),
        "uf": [
            _make_result_row(2024, "BB", "5", 70.0),
            _make_result_row(2024, "AA", "5", 70.0),
            _make_result_row(2024, "CC", "5", NAN),
            _make_result_row(2024, "DD", "0", 99.0),
            _make_result_row(2023, "EE", "5", 0.0),
        ],
        "meta_alfabetizacao_municipio": [
            (2022, A, "5", 50.0, 1.0, 2.0, 3.0, 90.0),
            (2023, A, "5", 60.0, 70.0, 72.0, 95.0, 90.0),
            (2023, C, "5", 40.0, 45.0, 50.0, NAN, 90.0),
            (2024, A, "5", 75.0, 75.0, 78.0, 90.0, 90.0),
            (2024, B, "3", 40.0, 60.0, None, NAN, 90.0),
            (2024, E, "5", None, 55.0, 65.0, None, None),
        ],
        "meta_alfabetizacao_uf": [
            (2024, "AA", "5", NAN, 50.0, 55.0, 90.0, NAN),
            (2025, "AA", "5", 61.0, 52.0, 61.0, 90.0, 88.0),
            (2024, "BB", "5", 70.0, 60.0, 65.0, 90.0, 85.0),
        ],
        "meta_alfabetizacao_pais": [
            (2023, "5", 55.0, 60.0, 64.0, 80.0, 86.0),
            (2024, "5", 59.0, 59.9, None, 80.0, 87.0),
        ],
        "diretorio_municipio": [
            (A, 'Água "Boa", do Norte ', "AA", "Estado A", "Norte"),
            (B, "Homônima", "AA", "Estado A", None),
            (C, "Homônima", "BB", "Estado B", "Sul"),
            (D, "", None, None, "Sul"),
            (E, "E" * 300, "BB", "Estado B", "Sul"),
        ],
        "dicionario": [
            ("alunos", "rede", "1", None, "Federal"),
            ("alunos", "rede", "2", None, "Estadual"),
            ("alunos", "rede", "2", None, "Estadual"),
            ("alunos", "rede", "3", None, "Municipal"),
            ("alunos", "rede", "4", None, None),
            ("alunos", "rede", "10", None, "Outra"),
            ("alunos", "presenca", "1", "2023-2025", "Presente"),
            ("uf", "rede", "3", None, "Municipal"),
            ("uf", "rede", "5", None, "Pública"),
            ("municipio", "rede", "2", None, "Rede estadual"),
            ("Zona", "área", "😀", None, "Rural"),
            ("Zona", "área", "～", None, "Urbana"),
        ],
        "eventos_resultado_aluno": _make_event_rows(),
        "mensagens_resultado_aluno": _make_message_rows(),
        "renda_municipio": [
            (1, 2022, 1, 10.0, -1.0, NAN),
            (2, 2023, 1, 11.0, None, 60.0),
            (3, 2023, 1, 11.0, 500.0, None),
            (4, 2023, 2, 1.0, 1.0, 1.0),
            (5, 2023, 2, 2.0, 1.0, 1.0),
            (6, None, 3, 1.0, 1.0, 1.0),
            (7, 2020, -3, 1.0, 1.0, 1.0),
        ],
        "infraestrutura_municipio": [
            (1, 2021, " 1", 10.0, 20.0, 30.0),
            (2, 2021, A, 10.0, 20.0, 30.0),
            (3, 2024, A, 11.0, 21.0, 31.0),
            (4, 2021, "2.0", 1.0, 1.0, 1.0),
            (5, 2021, "n/d", 1.0, 1.0, 1.0),
        ],
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all source tables to `output_dir` as Parquet; those missing from `tables` are empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        write_parquet(output_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(output_dir)
