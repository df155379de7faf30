"""End-to-end stage tests: what each stage writes, and that failed checks commit nothing."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from primerlake import CheckFailed, MissingInput, Source, parquet_manifest
from primerlake.jobs import gold
from primerlake.jobs.bronze import ingest_bronze
from primerlake.jobs.enrichment import ExternalSource, enrich, ingest_external_sources
from primerlake.jobs.full_run import RunFailed, run_all
from primerlake.jobs.gold import INDICATOR, query_furthest_below_target, build_gold
from primerlake.jobs.publication import VersionedSeries
from primerlake.jobs.quarantine import reprocess_quarantine
from primerlake.jobs.reporting import StageFailed
from primerlake.jobs.silver import build_silver
from primerlake.operators.rules import ValidationResult
from primerlake.plans import students
from primerlake.queries import layers
from primerlake.queries.inputs import read_tables, stream_table
from primerlake.session import create_local_df
from primerlake.streaming.event_log import import_events
from tests.awkward_tables import SCHEMAS, A, B, C, D
from tests.support import (
    NEXT_RUN_TIME,
    RUN_TIME,
    assert_rows_equal,
    dying_before_commit_of,
    run_sql,
)

SCREENING_TABLES = ["students", "quarantine"]


@pytest.fixture(scope="module")
def raw(spark, awkward_dir):
    return read_tables(spark, awkward_dir, *SCHEMAS)


def add_duplicates(df, condition):
    return df.unionByName(df.filter(condition))


def test_bronze_writes_rows_unchanged_to_utc_date_partition(
    spark, lake, raw, awkward_dir
):
    late_evening = datetime(2025, 12, 7, 22, tzinfo=timezone(timedelta(hours=-8)))
    for _ in range(2):
        report = ingest_bronze(
            lake, parquet_manifest(awkward_dir, ["alunos"]), late_evening
        )
    lineage = (RUN_TIME, f"{awkward_dir}/alunos.parquet")
    expected = [(*row, *lineage) for row in raw["alunos"].collect()]
    assert_rows_equal(lake.bronze("alunos").read(RUN_TIME.date()), expected)
    assert (report.status, report.written_rows) == ("SUCESSO", len(expected))
    assert report.size_bytes > 0 and report.seconds > 0


def test_bronze_attempts_every_table_before_failing(
    spark, lake, awkward_dir, monkeypatch
):
    def lossy_with_lineage(df, source, run_time):
        return df.limit(1) if source.endswith("uf.parquet") else df

    monkeypatch.setattr("primerlake.jobs.bronze.with_lineage", lossy_with_lineage)
    with pytest.raises(
        StageFailed, match="absent.*uf: .*1 of 5 rows, DIVERGIU"
    ) as exc_info:
        ingest_bronze(
            lake, parquet_manifest(awkward_dir, ["absent", "uf", "alunos"]), RUN_TIME
        )
    assert (exc_info.value.report.status, exc_info.value.report.reconciled) == (
        "FALHA",
        False,
    )
    assert lake.bronze("alunos").exists() and not lake.bronze("uf").exists()


def test_missing_input_error_names_upstream_stage(lake):
    with pytest.raises(
        StageFailed, match="bronze/alunos.*batch ingest.*eventos.*stream ingest"
    ):
        build_silver(lake)
    with pytest.raises(StageFailed, match="silver/municipio.*Silver build") as exc_info:
        build_gold(lake)
    assert isinstance(exc_info.value.__cause__, MissingInput)


@pytest.mark.parametrize(
    "table, spoil, complaint",
    [
        (
            "eventos_resultado_aluno",
            lambda df: add_duplicates(df, "rede = '4'"),
            "repeats id_evento",
        ),
        (
            "diretorio_municipio",
            lambda df: add_duplicates(df, "nome = ''"),
            "directory multiplies",
        ),
        (
            "diretorio_municipio",
            lambda df: df.filter("nome != ''"),
            "no name in the directory",
        ),
        (
            "meta_alfabetizacao_municipio",
            lambda df: add_duplicates(df, "true"),
            "targets multiplies",
        ),
        (
            "dicionario",
            lambda df: df.union(df.replace("Federal", "Outra")),
            "two labels",
        ),
    ],
    ids=[
        "repeated event",
        "repeated place",
        "orphan",
        "repeated target",
        "conflicting label",
    ],
)
def test_silver_checks_fail_before_any_write(
    lake, raw, tmp_path, table, spoil, complaint
):
    with pytest.raises(StageFailed, match=complaint) as exc_info:
        build_silver(lake, RUN_TIME, raw={**raw, table: spoil(raw[table])})
    assert isinstance(exc_info.value.__cause__, CheckFailed)
    assert not (tmp_path / "lake").exists()


def test_silver_is_not_committed_if_student_rows_are_lost(lake, raw, monkeypatch):
    monkeypatch.setattr(
        students,
        "screen",
        lambda *args, screen=students.screen: ValidationResult(
            *(df.limit(1) for df in screen(*args))
        ),
    )
    with pytest.raises(StageFailed, match="25 rows went in but 2 came out"):
        build_silver(
            lake, RUN_TIME, parts=[*SCREENING_TABLES, "state_targets"], raw=raw
        )
    assert not lake.silver("alunos").exists() and not lake.silver("metas_uf").exists()


def test_quarantine_is_counted_by_reason_and_written_even_when_empty(lake, raw):
    report = build_silver(lake, RUN_TIME, parts=SCREENING_TABLES, raw=raw)
    assert report.figures == {
        "quarantined": 7,
        "presente_sem_nota": 4,
        "ausente_com_nota": 3,
    }

    valid_df = raw["alunos"].filter("id_aluno = 's0'")
    build_silver(
        lake, RUN_TIME, parts=SCREENING_TABLES, raw={**raw, "alunos": valid_df}
    )
    assert (
        lake.quarantine("alunos").read().filter("motivo_quarentena IS NOT NULL").count()
        == 0
    )
    assert_rows_equal(
        lake.silver("alunos").read().select("_processing_timestamp"), [(RUN_TIME,)]
    )


def test_gold_matches_hand_computed_rows_and_enforces_checks(
    spark, lake, raw, monkeypatch
):
    build_silver(lake, RUN_TIME, parts=layers.GOLD_DEPENDENCIES, raw=raw)
    report = build_gold(lake, RUN_TIME, database="by_hand")
    published_df = spark.table("by_hand.indicador_municipio")
    official = "oficial_inep"
    estimated = "estimativa_streaming"
    assert_rows_equal(
        published_df.filter(published_df.id_municipio <= C).drop(
            "nome", "sigla_uf", "_processing_timestamp"
        ),
        [
            (2023, A, 60.0, None, None, None, official, None, None, None, None),
            (2024, A, 75.0, 75.0, 56.25, 3, official, None, 75.0, 0.0, True),
            (2025, A, 25.0, None, None, None, estimated, 2, 78.0, -53.0, None),
            (2024, B, 40.0, 0.0, None, 0, official, None, 60.0, -20.0, False),
            (2024, C, 50.0, None, None, None, official, None, None, None, None),
            (2025, C, None, None, None, None, official, None, None, None, None),
        ],
    )
    assert [report.figures[name] for name in (official, estimated, "with_target")] == [
        10,
        2,
        5,
    ]

    with monkeypatch.context() as patch:
        patch.setattr(
            gold,
            "build_indicator",
            lambda *args, build=gold.build_indicator: build(*args).limit(3),
        )
        for run_time in (RUN_TIME, NEXT_RUN_TIME):
            with pytest.raises(StageFailed, match="12 rows went in but 3 came out"):
                build_gold(lake, run_time, database="by_hand")
    assert published_df.count() == 12
    targets = lake.silver("metas_municipio")
    targets.write(add_duplicates(targets.read(), "true"), NEXT_RUN_TIME.date())
    with pytest.raises(StageFailed, match="multiplies rows"):
        build_gold(lake, NEXT_RUN_TIME, database="by_hand")

    result_df = query_furthest_below_target(spark, 2024, 1, "by_hand")
    assert_rows_equal(
        result_df.select("id_municipio", "data_processamento"), [(B, RUN_TIME.date())]
    )


def test_full_run_recovers_from_crash_in_each_stage(spark, lake, raw, awkward_dir):
    import_events(lake, raw["eventos_resultado_aluno"])
    crash_points = {
        "bronze": "bronze/uf",
        "consume": "dead_letters",
        "silver": "silver/municipio",
        "gold": INDICATOR,
    }

    def run_pipeline():
        messages = stream_table(spark, awkward_dir, "mensagens_resultado_aluno")
        run_all(
            lake, parquet_manifest(awkward_dir), messages, RUN_TIME, database="stopped"
        )

    for num_completed, (stage, table) in enumerate(crash_points.items()):
        with dying_before_commit_of(table), pytest.raises(
            RunFailed, match=stage
        ) as exc_info:
            run_pipeline()
        assert [report.status for report in exc_info.value.reports] == [
            "SUCESSO"
        ] * num_completed + ["FALHA"]
        assert not spark.catalog.databaseExists("stopped")

    expected = run_sql(awkward_dir, layers.INDICATOR_AFTER_BACKLOG_SQL).fetchall()
    for _ in range(2):
        run_pipeline()
        assert_rows_equal(
            spark.table(f"stopped.{INDICATOR}").drop("_processing_timestamp"), expected
        )


def test_quarantine_reprocessing_is_idempotent(lake, raw):
    duplicated_df = add_duplicates(raw["alunos"], "presenca = '1 '")
    build_silver(
        lake, RUN_TIME, parts=SCREENING_TABLES, raw={**raw, "alunos": duplicated_df}
    )
    noop_result = reprocess_quarantine(lake, students.QUALITY_RULES, RUN_TIME)
    assert (noop_result.report.figures["released"], noop_result.verdicts.count()) == (
        0,
        8,
    )

    with dying_before_commit_of("quarentena"), pytest.raises(StageFailed):
        reprocess_quarantine(lake, layers.NARROWED_RULES, NEXT_RUN_TIME)
    for _ in range(2):
        reprocess_quarantine(lake, layers.NARROWED_RULES, NEXT_RUN_TIME)

    released_df = (
        lake.silver("alunos").read().filter("NOT presente AND proficiencia IS NOT NULL")
    )
    assert_rows_equal(released_df.select("presenca"), [("1 ",), ("1 ",), (None,)])
    assert lake.quarantine("alunos").read().count() == 5


def test_publication_is_idempotent_and_retains_previous_version(spark, lake, raw):
    series = VersionedSeries(lake)
    with pytest.raises(MissingInput):
        series.read()
    original_rows = [
        (2025, D, 99.0, "estimativa_streaming"),
        (2020, A, 1.0, "oficial_inep"),
    ]
    schema = "ano bigint, id_municipio string, taxa double, origem string"
    series.store(create_local_df(spark, original_rows, schema), RUN_TIME)
    publication = raw["municipio"].filter(f"id_municipio = '{D}'")

    outcomes = series.apply(publication, RUN_TIME).select("ano", "outcome")
    assert_rows_equal(
        outcomes, [(2020, "withdrawn"), (2024, "inserted"), (2025, "superseded")]
    )
    assert_rows_equal(
        series.apply(publication, RUN_TIME).select("outcome"), [("unchanged",)] * 2
    )
    assert series.version_count() == 2
    assert_rows_equal(
        series.read(),
        [(2024, D, 30.0, "oficial_inep"), (2025, D, 45.0, "oficial_inep")],
    )
    assert_rows_equal(series.read(1), original_rows)


def test_external_data_is_conformed_and_joined_as_of_previous_year(
    spark, lake, awkward_dir, tmp_path
):
    # Synthetic data with the quality issues typical of external files.
    lines = [
        "codigo;exercicio;renda",
        "1;2021;500,5",
        "0000001;2023;600",
        " 1 ;2023;600,0",
        "1;2024;700",
        "2;2022;",
        "2;2023;10",
        "2;2023;20",
        "3;2023;...",
        "77;2023;1",
        "12345678;2023;1",
        "4;ontem;1",
    ]
    (tmp_path / "renda.csv").write_text("\n".join(lines))
    source = Source(str(tmp_path / "renda.csv"), "csv", {"header": "true", "sep": ";"})
    income = ExternalSource(
        "renda", source, "codigo", "exercicio", {"per_capita": "renda"}, ","
    )
    ingest_bronze(
        lake, parquet_manifest(awkward_dir, ["diretorio_municipio"]), RUN_TIME
    )
    ingest_external_sources(lake, [income], RUN_TIME)

    assert_rows_equal(
        lake.quarantine("renda").read().select("codigo", "motivo_quarentena"),
        [
            ("2", "valores_conflitantes"),
            ("2", "valores_conflitantes"),
            ("3", "valor_ilegivel"),
            ("77", "municipio_desconhecido"),
            ("12345678", "chave_ilegivel"),
            ("4", "chave_ilegivel"),
        ],
    )
    expected = [
        (2021, A, None, None),
        (2023, A, 2021, 500.5),
        (2024, A, 2023, 600.0),
        (2024, B, 2022, None),
        (2024, C, None, None),
    ]
    keys_df = create_local_df(
        spark, [row[:2] for row in expected], "ano bigint, id_municipio string"
    )
    assert_rows_equal(enrich(lake, keys_df, [income]), expected)
