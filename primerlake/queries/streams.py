"""Streaming queries: publishing, ingestion, dead-letter handling and incremental aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from primerlake.domain import (
    DICTIONARY,
    DIRECTORY,
    EVENTS,
    MESSAGES,
    MUNICIPAL_TARGETS,
    RESULT_YEAR,
    STATE_TARGETS,
    STUDENTS,
)
from primerlake.operators.reshape import repartition_if_needed
from primerlake.plans.curated import Curated
from primerlake.plans.estimates import public_events
from primerlake.queries import blocks
from primerlake.queries.inputs import RUN_TIME, read_table, read_tables, stream_table
from primerlake.reports.estimates import log_summary
from primerlake.session import scratch_path
from primerlake.sources.lake import Lake
from primerlake.streaming import dead_letters
from primerlake.streaming.alerts import raise_early_warnings
from primerlake.streaming.consumer import Consumer, deduplicate_messages
from primerlake.streaming.contract import STUDENT_RESULT
from primerlake.streaming.event_log import import_events
from primerlake.streaming.live_estimates import (
    refresh_municipal_estimates,
    refresh_state_estimates,
)
from primerlake.streaming.monitors import (
    daily_rates,
    upsert_streaming_aggregate,
    lag_by_run,
)
from primerlake.streaming.publisher import decode_messages, publish_year


def _create_seeded_consumer(spark: SparkSession, data_dir: str) -> Consumer:
    """Create a consumer on a scratch lake seeded with the previously accepted events."""
    lake = Lake.scratch(spark)
    import_events(lake, read_table(spark, data_dir, EVENTS))
    return Consumer(lake)


def _stored_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = stream_table(spark, data_dir, MESSAGES)
    dead_letter_log = dead_letters.write_dead_letters(
        Lake.scratch(spark), messages, run_time=RUN_TIME
    )
    return dead_letter_log.read_if_any()


def event_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message backlog into the event log and return the newly appended events."""
    consumer = _create_seeded_consumer(spark, data_dir)
    event_log = consumer.events
    initial_batch_count = len(event_log.batches())
    consumer.run(stream_table(spark, data_dir, MESSAGES), RUN_TIME)
    return event_log.read_batches(event_log.batches()[initial_batch_count:]).select(
        *STUDENT_RESULT.names
    )


NEW_EVENTS_SQL = f"""
SELECT id_evento, schema_version, event_time, id_municipio, rede, id_aluno, proficiencia, peso_aluno
FROM {blocks.NEW_EVENTS}"""


def stream_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the backlog and return daily counts of accepted, duplicate and malformed messages."""
    consumer = _create_seeded_consumer(spark, data_dir)
    consumer.run(stream_table(spark, data_dir, MESSAGES), RUN_TIME)
    return consumer.daily_metrics()


INGEST_METRICS_SQL = f"""
SELECT m.publish_time::DATE AS publish_day, count(*) AS lidos, count(n.message_id) AS validos,
       count(*) FILTER (m.motivo IS NULL AND n.message_id IS NULL) AS duplicados,
       count(m.motivo) AS malformados
FROM {blocks.VALIDATED_MESSAGES} m LEFT JOIN {blocks.NEW_EVENTS} n ON n.message_id = m.message_id
GROUP BY publish_day"""


def event_backfill_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish last year's student scores as messages, then read them back and decode them."""
    sink_path = scratch_path(spark, "messages")
    publish_year(
        read_table(spark, data_dir, STUDENTS), RESULT_YEAR, sink_path, RUN_TIME
    )
    id_column, *other_columns = STUDENT_RESULT.names
    return decode_messages(spark.read.parquet(sink_path)).select(
        id_column, "ordering_key", *other_columns
    )


def event_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log by day, then summarize its total volume, coverage and literacy rate."""
    curated = Curated.from_folder(spark, data_dir, EVENTS, DICTIONARY)
    event_log = import_events(Lake.scratch(spark), curated.raw[EVENTS])
    return log_summary(event_log.read(), curated.networks)


LOG_SUMMARY_SQL = f"""
SELECT count(*) AS event_count, count(*) - count(DISTINCT id_evento) AS repeated_ids,
       count(DISTINCT id_municipio) AS municipalities,
       count(DISTINCT _processing_timestamp) AS batches, {blocks.EVENT_RATE} AS taxa_geral,
       (SELECT count(*) FROM {blocks.PUBLIC_EVENTS}) AS public_events,
       (SELECT {blocks.EVENT_RATE} FROM {blocks.PUBLIC_EVENTS}) AS taxa_publica
FROM {blocks.ALL_EVENTS}"""


def dead_letter_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the backlog and return malformed messages with their rejection reason and payload."""
    dead_letter_df = _stored_dead_letters(spark, data_dir)
    return dead_letter_df.select(
        "message_id", "motivo", "missing_keys", "bad_version", "payload"
    )


DEAD_LETTERS_SQL = f"""
SELECT message_id, motivo, missing_keys, bad_version, payload
FROM {blocks.VALIDATED_MESSAGES} WHERE motivo IS NOT NULL"""


def dead_letter_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored dead letter's rejection reason and a readable payload preview."""
    return dead_letters.preview_dead_letters(_stored_dead_letters(spark, data_dir))


def dead_letter_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored dead letters by detailed cause, with counts, time range and a sample message."""
    lake = Lake.scratch(spark)
    dead_letters.write_dead_letters(
        lake, stream_table(spark, data_dir, MESSAGES), run_time=RUN_TIME
    )
    return dead_letters.causes(lake)


DEAD_LETTER_CAUSES_SQL = f"""
SELECT motivo, coalesce(missing_keys, bad_version, '') AS detail, count(*) AS messages,
       count(DISTINCT ordering_key) AS senders, min(publish_time) AS first_seen,
       max(publish_time) AS last_seen,
       first(message_id ORDER BY publish_time, message_id) AS example_message_id
FROM {blocks.VALIDATED_MESSAGES} WHERE motivo IS NOT NULL GROUP BY ALL"""


def dead_letter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejected events also arrived in a valid form and which must be resent."""
    tables = read_tables(spark, data_dir, MESSAGES, EVENTS)
    return dead_letters.recovery_report(
        repartition_if_needed(tables[MESSAGES]), tables[EVENTS]
    )


RECOVERY_SQL = f"""
WITH judged AS (FROM {blocks.VALIDATED_MESSAGES})
SELECT id_evento, count(*) AS rejected_messages, min(publish_time) AS first_rejected_at,
       id_evento IN (SELECT id_evento FROM eventos_resultado_aluno
                     UNION SELECT id_evento FROM judged WHERE motivo IS NULL) AS recovered
FROM judged WHERE motivo IS NOT NULL AND id_evento IS NOT NULL GROUP BY id_evento"""


def first_arrival_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the first valid message per event, with a copy count and conflict flag."""
    return deduplicate_messages(
        repartition_if_needed(read_table(spark, data_dir, MESSAGES))
    )


FIRST_ARRIVALS_SQL = f"""
SELECT id_evento, message_id, publish_time, proficiencia, peso_aluno,
       count(*) OVER same AS copies,
       count(DISTINCT (proficiencia, peso_aluno)) OVER same > 1 AS conflicting
FROM {blocks.VALIDATED_MESSAGES} WHERE motivo IS NULL
WINDOW same AS (PARTITION BY id_evento)
QUALIFY row_number() OVER (same ORDER BY publish_time, message_id) = 1"""


def stream_live_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each municipality's estimated rate as the backlog is consumed."""
    networks = Curated.from_folder(spark, data_dir, DICTIONARY).networks
    consumer = _create_seeded_consumer(spark, data_dir)
    messages = stream_table(spark, data_dir, MESSAGES)
    table = refresh_municipal_estimates(consumer, messages, networks, run_time=RUN_TIME)
    return table.read().select("id_municipio", "alunos_no_fluxo", "taxa_estimada")


LIVE_ESTIMATE_SQL = f"""
SELECT id_municipio, alunos_no_fluxo, taxa_estimada
FROM {blocks.estimates_sql(blocks.FINAL_EVENTS)}"""


def stream_state_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each state's estimated rate and gap to target from the event stream."""
    curated = Curated.from_folder(spark, data_dir, DICTIONARY, DIRECTORY, STATE_TARGETS)
    table = refresh_state_estimates(
        Lake.scratch(spark),
        stream_table(spark, data_dir, EVENTS),
        curated.networks,
        curated.directory,
        curated.targets_of("uf"),
        run_time=RUN_TIME,
    )
    return table.read().select(
        "sigla_uf", "alunos_no_fluxo", "taxa_estimada", "meta_taxa", "distancia_meta"
    )


STATE_ESTIMATE_SQL = f"""
SELECT sigla_uf, alunos_no_fluxo, taxa_estimada, meta_taxa,
       taxa_estimada - meta_taxa AS distancia_meta
FROM (
    SELECT sigla_uf, count(*) AS alunos_no_fluxo, {blocks.EVENT_RATE} AS taxa_estimada
    FROM {blocks.PUBLIC_EVENTS} JOIN diretorio_municipio USING (id_municipio)
    WHERE sigla_uf IS NOT NULL GROUP BY sigla_uf)
LEFT JOIN {blocks.TARGETS_BY_GRAIN["uf"]} ON place = sigla_uf AND in_force AND ano_meta = 2025"""


def stream_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and alert once per municipality whose estimate is below target."""
    curated = Curated.from_folder(spark, data_dir, DICTIONARY, MUNICIPAL_TARGETS)
    events = stream_table(spark, data_dir, EVENTS)
    alerts = raise_early_warnings(
        Lake.scratch(spark),
        events,
        curated.networks,
        curated.targets,
        run_time=RUN_TIME,
    )
    return alerts.read_if_any().select(*alerts.columns)


EARLY_WARNINGS_SQL = f"""
SELECT id_municipio, processed_at AS alerted_at, alunos_no_fluxo, taxa_estimada, meta_taxa
FROM {blocks.RUNNING_ESTIMATES} JOIN {blocks.CURRENT_TARGETS} USING (id_municipio)
WHERE ano = 2025 AND alunos_no_fluxo >= 20 AND taxa_estimada < meta_taxa
QUALIFY row_number() OVER (PARTITION BY id_municipio ORDER BY processed_at) = 1"""


def stream_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate public-network event counts and rates by event date; late data updates past days."""
    networks = Curated.from_folder(spark, data_dir, DICTIONARY).networks
    rates = daily_rates(public_events(stream_table(spark, data_dir, EVENTS), networks))
    return upsert_streaming_aggregate(
        Lake.scratch(spark), "daily_rates", rates, ["event_day"], RUN_TIME
    ).read()


_PRODUCED_AT = r"""
    CASE WHEN regexp_full_match(event_time,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
    THEN make_timestamp(epoch_us(try_cast(event_time AS TIMESTAMPTZ))) END"""

DAILY_RATES_SQL = f"""
SELECT coalesce(strftime({_PRODUCED_AT}, '%Y-%m-%d'), 'unknown') AS event_day,
       count(*) AS event_count, {blocks.EVENT_RATE} AS taxa
FROM {blocks.PUBLIC_EVENTS} GROUP BY event_day"""


def stream_lag_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between event time and processing time for each consumer run."""
    lag_metrics = lag_by_run(stream_table(spark, data_dir, EVENTS))
    return upsert_streaming_aggregate(
        Lake.scratch(spark), "lag", lag_metrics, ["processed_at"], RUN_TIME
    ).read()


LAG_BY_RUN_SQL = f"""
SELECT processed_at, count(*) AS event_count, count(*) - count(seconds) AS unreadable,
       count(*) FILTER (seconds < 0) AS from_future,
       avg(seconds) FILTER (seconds >= 0) AS mean_lag_seconds,
       max(seconds) FILTER (seconds >= 0) AS max_lag_seconds
FROM (
    SELECT _processing_timestamp AS processed_at,
           (epoch_us(_processing_timestamp) - epoch_us({_PRODUCED_AT})) / 1e6 AS seconds
    FROM eventos_resultado_aluno)
GROUP BY processed_at"""
