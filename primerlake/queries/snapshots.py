"""Queries that read and audit full-load snapshots and report their storage usage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from primerlake.domain import (
    INGESTED_AT,
    MUNICIPAL_TARGETS,
    RESULT_KEY,
    RESULT_LOADS,
    RESULTS,
    SOURCE,
    STATE_RESULTS,
    STUDENTS,
)
from primerlake.functions.times import to_utc_date
from primerlake.jobs.bronze import (
    backfill_history,
    get_latest_load_per_day,
    ingest_bronze,
    list_loads,
    replay_loads,
    filter_by_loads,
)
from primerlake.queries import blocks
from primerlake.queries.blocks import union_sql
from primerlake.queries.inputs import RUN_TIME, read_table
from primerlake.reports.trends import snapshot_revisions
from primerlake.session import run_in_parallel
from primerlake.sources.inventory import inventory_report, storage_report
from primerlake.sources.lake import Lake
from primerlake.sources.layout import INGESTION_DAY
from primerlake.sources.snapshots import SnapshotTable
from primerlake.sources.tables import parquet_manifest

AUDITED_DAY = date(2025, 10, 1)


def _write_snapshot_history(lake: Lake, data_dir: str) -> SnapshotTable:
    """Backfill the Bronze results table with daily snapshots of the historical loads."""
    table = lake.bronze(RESULTS)
    backfill_history(table, read_table(lake.spark, data_dir, RESULT_LOADS))
    return table


def _build_partial_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Build a lake with current students and municipal targets, but only historical results."""
    lake = Lake.scratch(spark)
    manifest = parquet_manifest(data_dir, [STUDENTS, MUNICIPAL_TARGETS])
    run_in_parallel(
        spark,
        [
            lambda: ingest_bronze(lake, manifest, RUN_TIME),
            lambda: _write_snapshot_history(lake, data_dir),
        ],
    )
    return lake


def snapshot_read_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the load history and read selected columns from the latest snapshot only."""
    table = _write_snapshot_history(Lake.scratch(spark), data_dir)
    day = table.newest_day()
    ingestion_day_col = F.lit(day.isoformat()).cast("date").alias(INGESTION_DAY)
    return table.read(day).select(*RESULT_KEY, "taxa_alfabetizacao", ingestion_day_col)


NEWEST_SNAPSHOT_SQL = f"""
SELECT ano, id_municipio, rede, taxa_alfabetizacao, _ingestion_timestamp::DATE AS data_ingestao
FROM {blocks.LATEST_LOAD}"""


def snapshot_read_day(
    spark: SparkSession, data_dir: str, day: date = AUDITED_DAY
) -> DataFrame:
    """Backfill the load history and read the results snapshot for the given day."""
    snapshot = _write_snapshot_history(Lake.scratch(spark), data_dir).read(day)
    measure_columns = ["taxa_alfabetizacao", "media_portugues"]
    return snapshot.select(*RESULT_KEY, *measure_columns, INGESTED_AT, SOURCE)


AUDITED_SNAPSHOT_SQL = f"""
SELECT ano, id_municipio, rede, taxa_alfabetizacao, media_portugues, _ingestion_timestamp, _source
FROM {blocks.DAILY_SNAPSHOTS} WHERE data_ingestao = DATE '2025-10-01'"""


def snapshot_same_day_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every load, rerun the last one and compare source and stored row counts per day."""
    history = read_table(spark, data_dir, RESULT_LOADS)
    loads = list_loads(history)
    table = Lake.scratch(spark).bronze(RESULTS)
    replay_loads(table, history, loads + loads[-1:])
    history_with_day = history.withColumn(INGESTION_DAY, to_utc_date(INGESTED_AT))
    source_counts = history_with_day.groupBy(INGESTION_DAY).agg(
        F.count_distinct(INGESTED_AT).alias("loads"), F.count("*").alias("offered_rows")
    )
    stored_history = table.history() if loads else history_with_day.limit(0)
    stored_counts = stored_history.groupBy(
        INGESTION_DAY, F.col(INGESTED_AT).alias("stored_timestamp")
    ).agg(F.count("*").alias("stored_rows"))
    return source_counts.join(stored_counts, INGESTION_DAY, "left").select(
        *source_counts.columns, "stored_rows", "stored_timestamp"
    )


ROWS_AFTER_RERUN_SQL = """
SELECT loaded_at::DATE AS data_ingestao, count(*) AS loads, sum(size)::BIGINT AS offered_rows,
       arg_max(size, loaded_at) AS stored_rows, max(loaded_at) AS stored_timestamp
FROM (SELECT _ingestion_timestamp AS loaded_at, count(*) AS size FROM municipio_cargas GROUP BY 1)
GROUP BY data_ingestao"""


def snapshot_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results added, removed or changed between consecutive daily snapshots."""
    history = read_table(spark, data_dir, RESULT_LOADS)
    latest_loads = get_latest_load_per_day(list_loads(history))
    snapshots = filter_by_loads(history, *latest_loads.values()).withColumn(
        INGESTION_DAY, to_utc_date(INGESTED_AT)
    )
    return snapshot_revisions(snapshots, list(latest_loads))


_PUBLISHED_NUMBERS = ", ".join(
    blocks.number_sql(column)
    for column in [
        "media_portugues",
        *(f"proporcao_aluno_nivel_{level}" for level in range(9)),
    ]
)

SNAPSHOT_REVISIONS_SQL = f"""
WITH snapshots AS (
    SELECT data_ingestao AS day, ano, id_municipio, rede,
           {blocks.number_sql("taxa_alfabetizacao")} AS taxa,
           row(serie, taxa, {_PUBLISHED_NUMBERS}) AS content
    FROM {blocks.DAILY_SNAPSHOTS}),
steps AS (
    SELECT day AS data_ingestao, lag(day) OVER (ORDER BY day) AS previous_day
    FROM (SELECT DISTINCT day FROM snapshots) QUALIFY previous_day IS NOT NULL)
SELECT data_ingestao, previous_day, ano, id_municipio, rede,
       CASE WHEN a.day IS NULL THEN 'added' WHEN b.day IS NULL THEN 'removed' ELSE 'changed'
       END AS change_kind,
       a.taxa AS old_taxa, b.taxa AS new_taxa
FROM (FROM snapshots JOIN steps ON day = previous_day) a
FULL JOIN (FROM snapshots JOIN steps ON day = data_ingestao) b
    USING (data_ingestao, previous_day, ano, id_municipio, rede)
WHERE a.content IS DISTINCT FROM b.content"""


def lake_inventory_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a partially loaded lake with source row counts to find stale or missing tables."""
    table_names = [STUDENTS, MUNICIPAL_TARGETS, RESULTS, STATE_RESULTS]
    count_tasks = [
        lambda name=name: read_table(spark, data_dir, name).count()
        for name in table_names
    ]
    lake, *expected_counts = run_in_parallel(
        spark, [lambda: _build_partial_lake(spark, data_dir), *count_tasks]
    )
    return inventory_report(lake, dict(zip(table_names, expected_counts, strict=True)))


LAKE_INVENTORY_SQL = union_sql(
    f"""SELECT '{table}' AS table_name, *,
               CASE WHEN stored_rows IS NULL THEN 'MISSING'
                    WHEN stored_rows = expected_rows THEN 'OK' ELSE 'DIVERGIU' END AS status
        FROM (SELECT count(*) AS expected_rows, ({stored_count_sql})::BIGINT AS stored_rows FROM {table})"""
    for table, stored_count_sql in [
        ("alunos", "SELECT count(*) FROM alunos"),
        (
            "meta_alfabetizacao_municipio",
            "SELECT count(*) FROM meta_alfabetizacao_municipio",
        ),
        ("municipio", f"SELECT nullif(count(*), 0) FROM {blocks.LATEST_LOAD}"),
        ("uf", "NULL"),
    ]
)


def storage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows, files and bytes in a partially loaded lake, per table and day and in total."""
    return storage_report(_build_partial_lake(spark, data_dir))
