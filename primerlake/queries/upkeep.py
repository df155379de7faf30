"""Lake maintenance queries: replays, quality rule changes, compaction and external enrichment."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from primerlake.domain import (
    DIRECTORY,
    EVENTS,
    MESSAGES,
    OFFICIAL,
    MUNICIPALITY_YEAR_KEY,
    PROCESSED_AT,
    RESULT_LOADS,
    RESULTS,
    STUDENTS,
)
from primerlake.functions.measures import percentage, total
from primerlake.jobs.bronze import backfill_history, ingest_bronze
from primerlake.jobs.enrichment import ExternalSource, enrich, ingest_external_sources
from primerlake.jobs.gold import DATABASE, INDICATOR, build_gold
from primerlake.jobs.quarantine import release_and_rebuild
from primerlake.jobs.replay import replay_history
from primerlake.jobs.silver import TABLE_BUILDERS, get_input_tables
from primerlake.operators.reshape import union_with_label
from primerlake.plans.curated import Curated
from primerlake.plans.estimates import classify_events
from primerlake.plans.networks import filter_public_schools
from primerlake.plans.places import with_location
from primerlake.queries import blocks
from primerlake.queries.inputs import (
    RUN_TIME,
    read_table,
    build_silver_lake,
    stream_table,
)
from primerlake.queries.layers import NARROWED_RULES, GOLD_DEPENDENCIES
from primerlake.session import run_in_parallel, materialize
from primerlake.sources.lake import Lake
from primerlake.sources.layout import PROCESSING_DAY
from primerlake.sources.tables import parquet_manifest, parquet_source
from primerlake.streaming.consumer import Consumer
from primerlake.streaming.event_log import compact_events, import_events

COMPACT_BEFORE = datetime(2025, 12, 1)

# Indicator columns of each external table. Publishers use -1 as a sentinel for suppressed values.
EXTERNAL_INDICATORS = {
    "renda_municipio": ("pib_per_capita", "renda_per_capita", "indice_desenvolvimento"),
    "infraestrutura_municipio": (
        "percentual_biblioteca",
        "percentual_internet",
        "percentual_docentes_formados",
    ),
}
NULL_SENTINELS = (-1.0,)


def gold_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Bronze with historical loads, replay each day, and return the full Gold history."""
    lake = Lake.scratch(spark)
    bronze_results = lake.bronze(RESULTS)
    backfill_history(bronze_results, read_table(spark, data_dir, RESULT_LOADS))
    first_load_time = datetime.combine(
        min([RUN_TIME.date(), *bronze_results.days()]), time()
    )
    other_tables = [
        name
        for name in get_input_tables(TABLE_BUILDERS)
        if name not in (RESULTS, EVENTS)
    ]
    load_tasks = [
        lambda: ingest_bronze(
            lake, parquet_manifest(data_dir, other_tables), first_load_time
        ),
        lambda: ingest_bronze(lake, parquet_manifest(data_dir, [RESULTS]), RUN_TIME),
        lambda: import_events(lake, read_table(spark, data_dir, EVENTS)),
    ]
    run_in_parallel(spark, load_tasks)
    replay_history(lake)
    history_df = lake.gold(INDICATOR).history()
    return history_df.select(
        PROCESSING_DAY, *history_df.drop(PROCESSING_DAY, PROCESSED_AT).columns
    )


GOLD_BY_LOAD_DAY_SQL = blocks.daily_indicator_sql(
    days="""(
        SELECT _ingestion_timestamp::DATE AS day FROM municipio_cargas
        UNION SELECT DATE '2025-12-08')""",
    results=f"""(
        SELECT data_ingestao AS day, * FROM {blocks.DAILY_SNAPSHOTS} WHERE day != DATE '2025-12-08'
        UNION ALL BY NAME SELECT DATE '2025-12-08' AS day, * FROM municipio)""",
    event_counts_on_day="_processing_timestamp::DATE <= day",
)


def quarantine_release_rebuild(
    spark: SparkSession, data_dir: str, database: str = DATABASE
) -> DataFrame:
    """Compare official Gold rows before and after narrowing a quality rule.

    The quarantine release and rebuild run twice to exercise idempotency.
    """
    lake = build_silver_lake(spark, data_dir, "quarantine", *GOLD_DEPENDENCIES)
    build_gold(lake, RUN_TIME, database=database)
    source_count = read_table(spark, data_dir, STUDENTS).count()
    next_day = RUN_TIME + timedelta(1)
    first_run, second_run = (
        release_and_rebuild(
            lake, NARROWED_RULES, next_day, source_count, database=database
        )[0]
        for _ in range(2)
    )
    released_counts = (
        filter_public_schools(first_run.released.union(second_run.released))
        .groupBy(*MUNICIPALITY_YEAR_KEY)
        .count()
    )
    gold = lake.gold(INDICATOR)
    before_df, after_df = (
        gold.read(run_time.date()).filter(F.col("origem") == OFFICIAL)
        for run_time in (RUN_TIME, next_day)
    )
    return (
        after_df.join(
            before_df.select(*MUNICIPALITY_YEAR_KEY, F.struct("*").alias("old")),
            MUNICIPALITY_YEAR_KEY,
            "left",
        )
        .join(released_counts, MUNICIPALITY_YEAR_KEY, "left")
        .selectExpr(
            *MUNICIPALITY_YEAR_KEY,
            "coalesce(count, 0) AS released_rows",
            "taxa",
            "alunos_presentes",
            "old.percentual_participacao AS old_participacao",
            "percentual_participacao",
            "old.taxa_ajustada AS old_taxa_ajustada",
            "taxa_ajustada",
        )
    )


_RELEASED = "proficiencia IS NOT NULL AND coalesce(presenca, '') NOT IN ('0', '1')"
_PUBLIC_RELEASED = (
    f"(FROM {blocks.ALL_STUDENTS} WHERE {_RELEASED} AND {blocks.IS_PUBLIC_NETWORK})"
)

MEASURES_AFTER_RELEASE_SQL = f"""
SELECT ano, id_municipio, coalesce(released_rows, 0) AS released_rows, taxa, new.alunos_presentes,
       old.percentual_participacao AS old_participacao, new.percentual_participacao,
       old.taxa_ajustada AS old_taxa_ajustada, new.taxa_ajustada
FROM {blocks.OFFICIAL_POINTS}
LEFT JOIN {blocks.MEASURES} AS old USING (ano, id_municipio)
LEFT JOIN {blocks.measures_sql(f"({blocks.PUBLIC_STUDENTS} UNION ALL {_PUBLIC_RELEASED})")} AS new
    USING (ano, id_municipio)
LEFT JOIN (SELECT ano, id_municipio, count(*) AS released_rows FROM {_PUBLIC_RELEASED} GROUP BY ALL)
    USING (ano, id_municipio)"""


def event_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the event log before compaction, after it, and after ingesting the next backlog."""
    lake = Lake.scratch(spark)
    event_log = import_events(
        lake, read_table(spark, data_dir, EVENTS), run_by_run=True
    )

    # Decimal sums are order-independent, so the file layout cannot affect the rate.
    weight = F.col("peso_aluno").try_cast("decimal(38,18)")
    weight_sums = [
        total(column).cast("double")
        for column in (F.when(F.col("literate"), weight), weight)
    ]

    def summarize_log() -> DataFrame:
        events = event_log.read_if_any()
        summary = classify_events(events).agg(
            F.count("*").alias("event_count"),
            F.count_distinct("id_evento").alias("distinct_ids"),
            F.count_distinct(PROCESSED_AT).alias("batches"),
            percentage(*weight_sums).alias("taxa_geral"),
            F.lit(len(events.inputFiles())).cast("bigint").alias("file_count"),
        )
        return materialize(summary)

    phase_summaries = {"stored": summarize_log()}
    compact_events(lake, COMPACT_BEFORE)
    phase_summaries["compacted"] = summarize_log()
    Consumer(lake).run(stream_table(spark, data_dir, MESSAGES), RUN_TIME)
    return union_with_label("phase", {**phase_summaries, "consumed": summarize_log()})


def outside_source_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich official rates with income and school indicators loaded through Bronze and Silver."""
    curated = Curated.from_folder(spark, data_dir, RESULTS, DIRECTORY)
    lake = Lake.scratch(spark)
    sources = [
        ExternalSource(
            name,
            parquet_source(data_dir, name),
            municipality="id_municipio",
            year="ano",
            features=dict(zip(feature_columns, feature_columns)),
            withheld=NULL_SENTINELS,
        )
        for name, feature_columns in EXTERNAL_INDICATORS.items()
    ]
    ingest_bronze(lake, parquet_manifest(data_dir, [DIRECTORY]), RUN_TIME)
    ingest_external_sources(lake, sources, RUN_TIME)
    return enrich(
        lake,
        with_location(curated.official, curated.directory, "nome", "sigla_uf"),
        sources,
    )


def _conformed_sql(table: str) -> str:
    feature_columns = EXTERNAL_INDICATORS[table]
    feature_exprs = {
        name: f"nullif({blocks.number_sql(f't.{name}')}, -1)"
        for name in feature_columns
    }
    return f"""(
        SELECT lpad(trim(id_municipio::VARCHAR), 7, '0') AS code, ano AS {table}_ano,
               {", ".join(f"min({expr}) AS {name}" for name, expr in feature_exprs.items())}
        FROM {table} t
        WHERE ano IS NOT NULL AND regexp_full_match(trim(id_municipio::VARCHAR), '[0-9]{{1,7}}')
        GROUP BY 1, 2
        HAVING {" AND ".join(f"count(DISTINCT {expr}) <= 1" for expr in feature_exprs.values())})"""


ENRICHED_POINTS_SQL = f"""
SELECT p.*, nome, sigla_uf, i.* EXCLUDE (code), s.* EXCLUDE (code)
FROM {blocks.OFFICIAL_POINTS} p LEFT JOIN diretorio_municipio d USING (id_municipio)
ASOF LEFT JOIN {_conformed_sql("renda_municipio")} i
    ON i.code = d.id_municipio AND p.ano > renda_municipio_ano
ASOF LEFT JOIN {_conformed_sql("infraestrutura_municipio")} s
    ON s.code = d.id_municipio AND p.ano > infraestrutura_municipio_ano"""
