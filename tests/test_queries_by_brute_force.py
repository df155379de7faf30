"""Check queries that have no SQL equivalent against plain Python run on the same tables."""

from __future__ import annotations

import csv
import io
import os
import statistics
import uuid
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from primerlake.domain import BATCH_SOURCES
from primerlake.queries import estimates, layers, profiling, snapshots, streams, trends
from tests.support import assert_rows_equal, validate_with_python, read_table_rows

SCORED_COLUMNS = (
    "ano",
    "id_municipio",
    "id_aluno",
    "rede",
    "proficiencia",
    "peso_aluno",
)


def read_scored_students(data_dir) -> list[tuple]:
    return [
        tuple(row[name] for name in SCORED_COLUMNS)
        for row in read_table_rows(data_dir, "alunos")
        if row["ano"] == 2024 and None not in (row["proficiencia"], row["peso_aluno"])
    ]


def states(data_dir) -> dict[str, str | None]:
    return {
        r["id_municipio"]: r["sigla_uf"]
        for r in read_table_rows(data_dir, "diretorio_municipio")
    }


def test_backfill_publishes_each_scored_student_with_unique_event_id(spark, data_dir):
    events = streams.event_backfill_publish(spark, data_dir).collect()
    students = read_scored_students(data_dir)
    assert (
        len({uuid.UUID(row.id_evento) for row in events})
        == len(events)
        == len(students)
    )

    unmatched = defaultdict(list)
    for _, *student_key, score, weight in students:
        unmatched[tuple(student_key)].append((score, weight))
    for row in events:
        assert row.ordering_key == row.id_municipio
        assert (row.schema_version, row.event_time) == (1, "2025-12-08T06:00:00Z")
        assert (row.proficiencia, row.peso_aluno) == (
            round(row.proficiencia, 1),
            round(row.peso_aluno, 4),
        )
        candidates = unmatched[row.id_municipio, row.id_aluno, row.rede]
        score = pytest.approx(row.proficiencia, abs=0.05 + 1e-9)
        candidates.remove((score, pytest.approx(row.peso_aluno, abs=0.00005 + 1e-12)))


def test_dead_letter_inspection_returns_decoded_payload_prefix(spark, data_dir):
    expected = [
        (
            row["message_id"],
            reason,
            None if payload is None else payload.decode(errors="replace")[:70],
            None if payload is None else len(payload),
        )
        for row in read_table_rows(data_dir, "mensagens_resultado_aluno")
        if (reason := validate_with_python(payload := row["payload"])[0])
    ]
    assert_rows_equal(streams.dead_letter_inspection(spark, data_dir), expected)


def test_storage_inventory_reports_daily_usage_and_totals(spark, data_dir):
    load_counts = Counter(
        row["_ingestion_timestamp"]
        for row in read_table_rows(data_dir, "municipio_cargas")
    )
    expected = {
        ("municipio", str(ts.date())): load_counts[ts] for ts in sorted(load_counts)
    }
    for table in ("alunos", "meta_alfabetizacao_municipio"):
        expected[table, "2025-12-08"] = len(read_table_rows(data_dir, table))

    report = {
        row[:2]: row[2:]
        for row in snapshots.storage_inventory(spark, data_dir).collect()
    }
    daily_usage = {key: usage for key, usage in report.items() if key[1] != "total"}
    assert {key: usage[0] for key, usage in daily_usage.items()} == expected
    assert all(
        file_count > 0 and size > 0 for _, file_count, size in daily_usage.values()
    )
    for table in {"total", *(table for table, _ in daily_usage)}:
        table_usage = [
            usage for key, usage in daily_usage.items() if table in ("total", key[0])
        ]
        assert report[table, "total"] == tuple(map(sum, zip(*table_usage, strict=True)))


def test_table_sizes_lists_largest_first(spark, data_dir):
    expected = [
        (
            table,
            len(read_table_rows(data_dir, table)),
            os.path.getsize(f"{data_dir}/{table}.parquet"),
        )
        for table in BATCH_SOURCES
    ]
    actual = [tuple(row) for row in profiling.table_sizes(spark, data_dir).collect()]
    assert actual == sorted(expected, key=lambda row: (-row[2], row[0]))


def test_compression_ratio_matches_actual_csv_size(spark, data_dir):
    def format_field(value):
        if isinstance(value, datetime):
            return value.isoformat(" ", "microseconds")
        return repr(value).removesuffix(".0") if isinstance(value, float) else value

    report = profiling.compression_ratio(spark, data_dir).collect()
    assert len(report) == 3
    for table, row_count, parquet_bytes, csv_bytes, ratio in report:
        rows, buffer = read_table_rows(data_dir, table), io.StringIO()
        writer = csv.writer(buffer, lineterminator="\n")
        writer.writerow(spark.read.parquet(f"{data_dir}/{table}.parquet").columns)
        writer.writerows(map(format_field, row.values()) for row in rows)
        assert row_count == len(rows)
        assert parquet_bytes == os.path.getsize(f"{data_dir}/{table}.parquet")
        assert csv_bytes == pytest.approx(len(buffer.getvalue().encode()), rel=0.001)
        assert ratio == pytest.approx(csv_bytes / parquet_bytes)


def test_preview_returns_subset_of_table_rows(spark, data_dir):
    source_counts = Counter(
        tuple(row.values()) for row in read_table_rows(data_dir, "alunos")
    )
    rows = profiling.table_preview(spark, data_dir).collect()
    preview_counts = Counter(
        tuple(value if value == value else None for value in row) for row in rows
    )
    assert preview_counts <= source_counts and preview_counts.total() == min(
        5, source_counts.total()
    )


def test_sample_has_exact_size_and_is_representative(spark, data_dir):
    population = read_scored_students(data_dir)
    sample = [tuple(row) for row in profiling.student_sample(spark, data_dir).collect()]
    assert len(sample) == min(200, len(population))
    assert Counter(sample) <= Counter(population)
    if population:
        scores = [row[4] for row in population]
        mean_diff = statistics.fmean(row[4] for row in sample) - statistics.fmean(
            scores
        )
        assert abs(mean_diff) <= 0.3 * statistics.pstdev(scores)
        sample_counts = Counter(row[1] for row in sample)
        for municipality, count in Counter(row[1] for row in population).items():
            assert (
                abs(sample_counts[municipality] / len(sample) - count / len(population))
                <= 0.1
            )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    rows_by_year = defaultdict(list)
    for row in read_table_rows(data_dir, "alunos"):
        rows_by_year[row["ano"]].append(row)
    report = profiling.approx_distinct_keys(spark, data_dir).collect()
    assert {row.ano: row.row_count for row in report} == {
        y: len(r) for y, r in rows_by_year.items()
    }
    for year, _, *counts in report:
        for column, estimate in zip(
            ("id_municipio", "id_escola", "id_aluno"), counts, strict=True
        ):
            exact = len({row[column] for row in rows_by_year[year]} - {None})
            assert estimate == pytest.approx(exact, rel=0.03)


def test_score_quantiles_are_within_rank_tolerance(spark, data_dir):
    state_by_municipality = states(data_dir)
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, "alunos"):
        state = state_by_municipality.get(row["id_municipio"])
        if (
            state is not None
            and row["presenca"] == "1"
            and row["proficiencia"] is not None
        ):
            groups[row["ano"], state].append(row["proficiencia"])

    report = trends.approx_score_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.scored_rows for row in report} == {
        k: len(v) for k, v in groups.items()
    }
    for year, state, row_count, *quantiles in report:
        scores = sorted(groups[year, state])
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(scores)
        for fraction, value in zip((0.1, 0.25, 0.5, 0.75, 0.9), quantiles, strict=True):
            assert bisect_left(scores, value) <= (fraction + 0.01) * row_count + 1
            assert bisect_right(scores, value) >= (fraction - 0.01) * row_count - 1


def test_calibration_matches_iterative_proportional_fitting(spark, data_dir):
    def get_cell_key(row):
        return row["id_municipio"], row["rede"]

    enrollment = Counter(
        get_cell_key(row)
        for row in read_table_rows(data_dir, "alunos")
        if row["ano"] == 2024
    )
    events = [
        row
        for row in read_table_rows(data_dir, "eventos_resultado_aluno")
        if row["id_municipio"] is not None and row["rede"] in ("2", "3")
        if (row["peso_aluno"] or 0) > 0 and get_cell_key(row) in enrollment
    ]
    raw_totals = Counter()
    for row in events:
        raw_totals[get_cell_key(row)] += row["peso_aluno"]
    fitted_totals = dict(raw_totals)
    for margin in (0, 1) * 500:
        target, current = Counter(), Counter()
        for key, weight in fitted_totals.items():
            target[key[margin]] += enrollment[key]
            current[key[margin]] += weight
        fitted_totals = {
            k: w * target[k[margin]] / current[k[margin]]
            for k, w in fitted_totals.items()
        }

    state_by_municipality = states(data_dir)
    state_totals = defaultdict(Counter)
    for row in events:
        raw = row["peso_aluno"]
        is_literate = (row["proficiencia"] or 0) >= 743
        calibrated = (
            raw * fitted_totals[get_cell_key(row)] / raw_totals[get_cell_key(row)]
        )
        state_totals[state_by_municipality.get(row["id_municipio"])].update(
            events=1,
            raw=raw,
            raw_ok=raw * is_literate,
            new=calibrated,
            new_ok=calibrated * is_literate,
        )
    expected = [
        (
            state,
            s["events"],
            100 * s["raw_ok"] / s["raw"],
            100 * s["new_ok"] / s["new"],
            s["new"],
        )
        for state, s in state_totals.items()
        if state is not None
    ]
    assert_rows_equal(
        estimates.calibrated_state_estimate(spark, data_dir), expected, tolerance=1e-7
    )


def test_run_report_covers_all_four_stages(spark, awkward_dir):
    report = layers.lake_run_report(spark, awkward_dir).collect()
    assert [row.stage for row in report] == ["bronze", "consume", "silver", "gold"]
    assert all(
        row.reconciled and row.status == "SUCESSO" and row.seconds > 0 for row in report
    )
    assert report[0].written_rows == sum(
        len(read_table_rows(awkward_dir, t)) for t in BATCH_SOURCES
    )
