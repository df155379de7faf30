"""Queries that build the Bronze, Silver and Gold layers and run reprocessing and merge jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from primerlake.domain import (
    BATCH_SOURCES,
    DICTIONARY,
    ESTIMATE_YEAR,
    EVENTS,
    INGESTED_AT,
    MESSAGES,
    GEO_KEYS,
    PROCESSED_AT,
    RESULT_LOADS,
    RESULTS,
    STUDENTS,
)
from primerlake.jobs.bronze import ingest_bronze
from primerlake.jobs.full_run import run_all
from primerlake.jobs.gold import (
    DATABASE,
    INDICATOR,
    query_furthest_below_target,
    build_gold,
)
from primerlake.jobs.publication import VersionedSeries
from primerlake.jobs.quarantine import reprocess_quarantine
from primerlake.jobs.reporting import (
    StageReport,
    build_write_summary,
    build_stage_summary,
)
from primerlake.jobs.silver import (
    TABLE_BUILDERS,
    build_silver,
    estimate_table_name,
    get_input_tables,
    add_processing_timestamp,
    target_table_name,
)
from primerlake.operators.reshape import union_with_label
from primerlake.operators.revisions import filter_latest_version
from primerlake.operators.rules import ValidationResult, screen
from primerlake.plans.curated import Curated
from primerlake.plans.estimates import estimates_to_points
from primerlake.plans.indicator import build_series
from primerlake.plans.results import official_points
from primerlake.plans.students import (
    QUALITY_RULES,
    QUARANTINE_REASON_COLUMN,
    flag_presence,
    results_from_microdata,
)
from primerlake.plans.targets import VINTAGE_COLUMN, location_label
from primerlake.queries import blocks
from primerlake.queries.blocks import union_sql
from primerlake.queries.inputs import (
    RUN_TIME,
    read_table,
    build_silver_lake,
    stream_table,
)
from primerlake.session import run_in_parallel
from primerlake.sources.lake import Lake
from primerlake.sources.snapshots import read_latest_snapshots
from primerlake.sources.tables import parquet_manifest
from primerlake.streaming.event_log import import_events

GOLD_DEPENDENCIES = ("students", "results", "estimates", "municipal_targets")

# Revised quality rules: a score is a violation only if the student is explicitly marked absent.
NARROWED_RULES = {
    **QUALITY_RULES,
    "ausente_com_nota": "presenca = '0' AND proficiencia IS NOT NULL",
}


def _validate_students(spark: SparkSession, data_dir: str) -> ValidationResult:
    return screen(
        flag_presence(read_table(spark, data_dir, STUDENTS)),
        QUALITY_RULES,
        QUARANTINE_REASON_COLUMN,
    )


def _run_pipeline(
    spark: SparkSession, data_dir: str, database: str
) -> list[StageReport]:
    lake = Lake.scratch(spark)
    import_events(lake, read_table(spark, data_dir, EVENTS))
    messages = stream_table(spark, data_dir, MESSAGES)
    return run_all(
        lake, parquet_manifest(data_dir), messages, RUN_TIME, database=database
    )


def bronze_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the batch sources into Bronze and return a write summary for each table."""
    report = ingest_bronze(Lake.scratch(spark), parquet_manifest(data_dir), RUN_TIME)
    return build_write_summary(spark, report).selectExpr(
        "table_name",
        "day AS data_ingestao",
        "expected_rows AS source_rows",
        "written_rows",
        "written_columns",
        "status",
    )


BRONZE_RECEIPTS_SQL = union_sql(
    f"""SELECT '{table}' AS table_name, DATE '2025-12-08' AS data_ingestao,
               count(*) AS source_rows, count(*) AS written_rows,
               (SELECT count(*) + 2 FROM (DESCRIBE {table})) AS written_columns, 'OK' AS status
        FROM {table}""" for table in BATCH_SOURCES
)


def silver_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver table of students that pass the quality rules."""
    return (
        build_silver_lake(spark, data_dir, "students")
        .silver(STUDENTS)
        .read()
        .drop(PROCESSED_AT)
    )


_LABELLED_STUDENTS = f"""(
    SELECT ano, id_municipio, id_aluno, rede, presenca, alfabetizado, proficiencia, peso_aluno,
           presente, rede_nome
    FROM {blocks.ALL_STUDENTS} LEFT JOIN {blocks.labels_sql("alunos")} USING (rede))"""

SILVER_STUDENTS_SQL = f"""
SELECT * FROM {_LABELLED_STUDENTS} WHERE presente = (proficiencia IS NOT NULL)"""


def student_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined student records with the reason each failed validation."""
    lake = build_silver_lake(spark, data_dir, "quarantine")
    return lake.quarantine(STUDENTS).read().drop(PROCESSED_AT)


STUDENT_QUARANTINE_SQL = f"""
SELECT *, if(presente, 'presente_sem_nota', 'ausente_com_nota') AS motivo_quarentena
FROM {_LABELLED_STUDENTS} WHERE presente != (proficiencia IS NOT NULL)"""


def silver_official_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver's official results, enriched with network label, location and target."""
    return (
        build_silver_lake(spark, data_dir, "results")
        .silver(RESULTS)
        .read()
        .drop(PROCESSED_AT)
    )


SILVER_RESULTS_SQL = rf"""
SELECT ano, id_municipio, serie, rede,
       {blocks.number_sql("COLUMNS('^(taxa|media|proporcao)_.*')")} AS "\0",
       rede_nome, nome, sigla_uf, nome_uf, nome_regiao,
       CASE WHEN rede = '5' THEN meta_taxa END AS meta_taxa
FROM municipio
LEFT JOIN {blocks.labels_sql("uf")} USING (rede)
LEFT JOIN diretorio_municipio USING (id_municipio)
LEFT JOIN {blocks.CURRENT_TARGETS} USING (ano, id_municipio)"""


def silver_targets_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vintages of Silver's national, state and municipal targets in long format."""
    lake = build_silver_lake(
        spark, data_dir, "national_targets", "state_targets", "municipal_targets"
    )
    snapshots = read_latest_snapshots(
        [lake.silver(target_table_name(grain)) for grain in GEO_KEYS]
    )
    targets_by_grain = {
        grain: df.select(
            location_label(grain, geo_key),
            VINTAGE_COLUMN,
            "rede",
            "ano_meta",
            "meta_taxa",
        )
        for (grain, geo_key), df in zip(GEO_KEYS.items(), snapshots, strict=True)
    }
    return union_with_label("grain", targets_by_grain)


LONG_TARGETS_SQL = union_sql(
    f"SELECT '{grain}' AS grain, * EXCLUDE (in_force) FROM {targets}"
    for grain, targets in blocks.TARGETS_BY_GRAIN.items()
)


def silver_provisional_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver's provisional rate for each municipality, estimated from the event log."""
    lake = build_silver_lake(spark, data_dir, "estimates")
    return lake.silver(estimate_table_name(ESTIMATE_YEAR)).read().drop(PROCESSED_AT)


PROVISIONAL_ESTIMATE_SQL = f"""
SELECT ano, id_municipio, taxa_estimada, alunos_no_fluxo, 'estimativa_streaming' AS origem,
       nome, sigla_uf, nome_uf, nome_regiao, meta_taxa
FROM {blocks.ESTIMATES}
LEFT JOIN diretorio_municipio USING (id_municipio)
LEFT JOIN {blocks.CURRENT_TARGETS} USING (ano, id_municipio)"""


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Bronze, build all Silver tables and return a write summary for each table."""
    lake = Lake.scratch(spark)
    manifest = parquet_manifest(
        data_dir, [name for name in get_input_tables(TABLE_BUILDERS) if name != EVENTS]
    )
    ingest_tasks = [
        lambda: ingest_bronze(lake, manifest, RUN_TIME),
        lambda: import_events(lake, read_table(spark, data_dir, EVENTS)),
    ]
    run_in_parallel(spark, ingest_tasks)
    write_summary = build_write_summary(spark, build_silver(lake, RUN_TIME))
    return write_summary.select("area", "table_name", "written_rows", "status")


SILVER_RECEIPTS_SQL = union_sql(
    f"""SELECT '{area}' AS area, '{table}' AS table_name, count(*) AS written_rows, 'OK' AS status
        FROM ({query})"""
    for area, table, query in [
        ("quarentena", "alunos", STUDENT_QUARANTINE_SQL),
        ("silver", "alunos", SILVER_STUDENTS_SQL),
        ("silver", "municipio", SILVER_RESULTS_SQL),
        ("silver", "estimativa_2025", PROVISIONAL_ESTIMATE_SQL),
        *[
            ("silver", f"metas_{grain}", query)
            for grain, query in blocks.TARGETS_BY_GRAIN.items()
        ],
    ]
)


def gold_build(
    spark: SparkSession, data_dir: str, database: str = DATABASE
) -> DataFrame:
    """Build Silver, then build, publish and return the Gold indicator table."""
    lake = build_silver_lake(spark, data_dir, *GOLD_DEPENDENCIES)
    build_gold(lake, RUN_TIME, database=database)
    return lake.gold(INDICATOR).read().drop(PROCESSED_AT)


def _indicator_sql(events: str) -> str:
    series = blocks.series_sql(blocks.OFFICIAL_POINTS, blocks.estimates_sql(events))
    return f"""
    SELECT s.ano, s.id_municipio, nome, sigla_uf, taxa, percentual_participacao, taxa_ajustada,
           alunos_presentes, origem, alunos_no_fluxo, meta_taxa, taxa - meta_taxa AS distancia_meta,
           CASE WHEN origem = 'oficial_inep' AND meta_taxa IS NOT NULL
                THEN coalesce(taxa >= meta_taxa, false) END AS atingiu_meta
    FROM {series} s
    LEFT JOIN diretorio_municipio USING (id_municipio)
    LEFT JOIN {blocks.CURRENT_TARGETS} USING (ano, id_municipio)
    LEFT JOIN {blocks.MEASURES} m
        ON m.ano = s.ano AND m.id_municipio = s.id_municipio AND origem = 'oficial_inep'"""


INDICATOR_SQL = _indicator_sql(blocks.ALL_EVENTS)


def gold_publish_and_query(
    spark: SparkSession, data_dir: str, database: str = DATABASE
) -> DataFrame:
    """Publish Gold on two consecutive days, then query it for the five rows furthest below target."""
    lake = build_silver_lake(spark, data_dir, *GOLD_DEPENDENCIES)
    for run_time in (RUN_TIME, RUN_TIME + timedelta(days=1)):
        build_gold(lake, run_time, database=database)
    return query_furthest_below_target(spark, database=database)


PUBLISHED_GAPS_SQL = f"""
SELECT id_municipio, nome, sigla_uf, taxa, meta_taxa, distancia_meta, percentual_participacao,
       DATE '2025-12-09' AS data_processamento
FROM ({INDICATOR_SQL}) WHERE ano = 2024 AND distancia_meta IS NOT NULL
ORDER BY distancia_meta, id_municipio LIMIT 5"""


def lake_end_to_end(
    spark: SparkSession, data_dir: str, database: str = DATABASE
) -> DataFrame:
    """Run all four stages on a lake seeded with only the event log; return the published table."""
    _run_pipeline(spark, data_dir, database)
    return spark.table(f"{database}.{INDICATOR}").drop(PROCESSED_AT)


INDICATOR_AFTER_BACKLOG_SQL = _indicator_sql(blocks.FINAL_EVENTS)


def lake_run_report(
    spark: SparkSession, data_dir: str, database: str = DATABASE
) -> DataFrame:
    """Run all four stages and report row counts, reconciliation, duration and status for each."""
    return build_stage_summary(spark, _run_pipeline(spark, data_dir, database))


def municipal_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted rate, its lower bound and participation per municipality and year."""
    return Curated.from_folder(spark, data_dir, STUDENTS, DICTIONARY).measures


MUNICIPAL_MEASURES_SQL = f"SELECT * FROM {blocks.MEASURES}"


def derived_municipal_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid microdata into municipal results for each network and network rollup."""
    return results_from_microdata(_validate_students(spark, data_dir).approved)


DERIVED_RESULTS_SQL = f"""
SELECT ano, id_municipio, code AS rede, count(*) AS alunos_total,
       count(*) FILTER (presente) AS alunos_presentes, {blocks.STUDENT_RATE} AS taxa,
       sum(proficiencia * peso_aluno)
           / nullif(sum(peso_aluno) FILTER (proficiencia IS NOT NULL), 0) AS media
FROM {blocks.VALID_STUDENTS} s
JOIN (VALUES ('1', ['1']), ('2', ['2']), ('3', ['3']), ('4', ['4']), ('5', ['2', '3']),
             ('6', ['1', '2', '3']), ('0', ['1', '2', '3', '4'])) networks(code, parts)
    ON list_contains(parts, s.rede)
WHERE id_municipio IS NOT NULL GROUP BY ano, id_municipio, code"""


def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table, revalidate it with narrower rules and return each row's result."""
    lake = Lake.scratch(spark)
    tables = (lake.silver(STUDENTS), lake.quarantine(STUDENTS))
    for table, df in zip(tables, _validate_students(spark, data_dir), strict=True):
        table.write(add_processing_timestamp(df, RUN_TIME), RUN_TIME.date())
    revalidated, _ = reprocess_quarantine(
        lake, NARROWED_RULES, RUN_TIME + timedelta(days=1)
    )
    return revalidated.select(
        "ano",
        "id_municipio",
        "id_aluno",
        "presenca",
        "proficiencia",
        "peso_aluno",
        "old_reason",
        "new_reason",
        F.col("new_reason").isNull().alias("released"),
    )


QUARANTINE_VERDICTS_SQL = f"""
SELECT ano, id_municipio, id_aluno, presenca, proficiencia, peso_aluno,
       if(presente, 'presente_sem_nota', 'ausente_com_nota') AS old_reason,
       CASE WHEN presenca IN ('0', '1') THEN old_reason END AS new_reason,
       new_reason IS NULL AS released
FROM {blocks.ALL_STUDENTS} WHERE presente != (proficiencia IS NOT NULL)"""


def official_publication_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current results into the series as of the last load; return each row's outcome."""
    curated = Curated.from_folder(
        spark, data_dir, RESULT_LOADS, RESULTS, EVENTS, DICTIONARY
    )
    last_load = filter_latest_version(curated.raw[RESULT_LOADS], INGESTED_AT)
    series = VersionedSeries(Lake.scratch(spark))
    initial_series = build_series(
        official_points(last_load), estimates_to_points(curated.estimates)
    )
    series.store(initial_series, RUN_TIME)
    return series.apply(curated.raw[RESULTS], RUN_TIME)


_LAST_LOADED_POINTS = f"""(
    SELECT ano, id_municipio, {blocks.number_sql("taxa_alfabetizacao")} AS taxa,
           'oficial_inep' AS origem
    FROM {blocks.LATEST_LOAD} WHERE rede = '5')"""

MERGE_OUTCOMES_SQL = f"""
SELECT ano, id_municipio, s.taxa AS old_taxa,
       if(p.origem IS NULL AND s.origem != 'oficial_inep', s.taxa, p.taxa) AS taxa,
       coalesce(p.origem, nullif(s.origem, 'oficial_inep')) AS origem,
       CASE WHEN s.origem IS NULL THEN 'inserted'
            WHEN p.origem IS NULL THEN if(s.origem = 'oficial_inep', 'withdrawn', 'unchanged')
            WHEN s.origem != p.origem THEN 'superseded'
            WHEN s.taxa IS DISTINCT FROM p.taxa THEN 'corrected'
            ELSE 'unchanged' END AS outcome
FROM {blocks.series_sql(_LAST_LOADED_POINTS, blocks.ESTIMATES)} s
FULL JOIN {blocks.OFFICIAL_POINTS} p USING (ano, id_municipio)"""
