"""Shared test helpers: data builders, row assertions and pure-Python reference implementations."""

from __future__ import annotations

import json
import math
import os
import time
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from primerlake.sources.files import FileSystemClient

RUN_TIME = datetime(2025, 12, 8, 6)
NEXT_RUN_TIME = RUN_TIME + timedelta(days=1)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

EVENT_KEYS = [
    "id_evento",
    "schema_version",
    "event_time",
    "id_municipio",
    "rede",
    "id_aluno",
    "proficiencia",
    "peso_aluno",
]


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def write_parquet(path: Path, schema: str, rows) -> None:
    columns = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_stream_file(source_dir: Path, schema: str, rows) -> None:
    """Write a file to a stream's source directory with a later mtime than the existing files."""
    source_dir.mkdir(exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    path = source_dir / f"{file_index:03d}.parquet"
    write_parquet(path, schema, rows)
    mtime = time.time() + file_index
    os.utime(path, (mtime, mtime))


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read a source table as a list of dictionaries, converting NaN to None."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return [
        {key: value if value == value else None for key, value in r.items()}
        for r in rows
    ]


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query over the Parquet tables in `data_dir`.

    Tables are registered through Arrow because DuckDB would otherwise infer from the
    Parquet statistics that they contain no NaN values.
    """
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in sql:
            connection.register(path.stem, pq.read_table(path))
    return connection.sql(sql)


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates, with floats within `tolerance`."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:024.6f}" for value in row if isinstance(value, float)
        ]

    def collect_sorted(rows):
        rows = rows.collect() if isinstance(rows, DataFrame) else rows
        return sorted(map(tuple, rows), key=sort_key)

    def values_equal(left, right):
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            )
        return left == right

    actual = collect_sorted(actual)
    expected = collect_sorted(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert len(row) == len(expected_row) and all(
            map(values_equal, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(
    columns: list[tuple[str, str]], rows, data_dir: str, sql: str
) -> None:
    """Assert that column names, column types and rows match the result of the SQL query."""
    spark_types = {"varchar": "string", "timestamp": "timestamp_ntz", "blob": "binary"}
    expected = run_sql(data_dir, sql)
    dtypes = [
        spark_types.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert columns == list(
        zip(expected.columns, dtypes, strict=True)
    ), f"{columns} != {dtypes}"
    assert_rows_equal(rows, expected.fetchall())


def event(event_id="e1", without=(), **changes) -> bytes:
    """Build a synthetic payload from valid defaults, applying `changes` and omitting `without`."""
    values = [event_id, 1, "2025-12-01T10:00:00Z", "0000001", "3", "a1", 750.0, 1.0]
    fields = {**dict(zip(EVENT_KEYS, values, strict=True)), **changes}
    return json.dumps(
        {key: value for key, value in fields.items() if key not in without}
    ).encode()


def validate_with_python(payload: bytes | None) -> tuple[str | None, dict]:
    """Parse a payload with `json` and return its first validation error (or None) and its fields."""

    def reject_constant(constant):
        raise ValueError(constant)

    def is_number(value):
        return isinstance(value, int | float) and not isinstance(value, bool)

    try:
        fields = json.loads((payload or b"").decode(), parse_constant=reject_constant)
    except ValueError:
        fields = None
    if fields is None:
        return "JSON invalido", {}
    if not isinstance(fields, dict):
        return "payload nao e um objeto JSON", {}
    version = fields.get("schema_version")
    violations = {
        "campos ausentes": any(key not in fields for key in EVENT_KEYS),
        "schema_version desconhecida": not (is_number(version) and version == 1),
        "proficiencia nao numerica": not is_number(fields.get("proficiencia")),
        "peso_aluno nao numerico": not is_number(fields.get("peso_aluno")),
        "id_evento invalido": not isinstance(fields.get("id_evento"), str),
    }
    return (
        next((reason for reason, failed in violations.items() if failed), None),
        fields,
    )


@contextmanager
def dying_before_commit_of(table: str):
    """Simulate a crash after data files are written to `table` but before the commit marker."""
    original_touch = FileSystemClient.touch

    def touch_or_raise(self, path):
        if f"/{table}/" in path:
            raise SimulatedCrash(path)
        original_touch(self, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FileSystemClient, "touch", touch_or_raise)
        yield
