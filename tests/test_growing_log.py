"""Tests for event ingestion under log growth and failures. All messages are synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from primerlake.errors import ReconciliationError
from primerlake.jobs.bronze import ingest_bronze
from primerlake.jobs.follow import process_new_events
from primerlake.jobs.full_run import ingest_stream
from primerlake.jobs.reporting import StageFailed
from primerlake.plans.curated import Curated
from primerlake.queries import streams
from primerlake.session import session_settings, create_local_df, stored
from primerlake.sources.catalog import register_views
from primerlake.sources.files import FileSystemClient
from primerlake.sources.inventory import storage_report
from primerlake.sources.logs import BatchLog
from primerlake.sources.tables import Source, parquet_manifest
from primerlake.streaming import consumer, runner, seen_ids
from primerlake.streaming.consumer import Consumer
from primerlake.streaming.contract import MESSAGE_SCHEMA
from primerlake.streaming.dead_letters import write_dead_letters
from primerlake.streaming.event_log import compact_events, event_log, import_events
from primerlake.streaming.inbox import read_message_stream
from tests.awkward_tables import SCHEMAS, E
from tests.support import (
    RUN_TIME,
    SimulatedCrash,
    assert_rows_equal,
    dying_before_commit_of,
    event,
    write_stream_file,
    write_parquet,
)
from tests.test_consumer import (
    MIXED_PAYLOADS,
    PUBLISH_TIME,
    run_consumer,
    publish_payloads,
)
from tests.test_stream_tables import (
    assert_table_matches,
    early_warnings,
    state_estimates,
)

EVENTS_TABLE = "eventos_resultado_aluno"
SECOND_DAY = datetime(2025, 10, 8)


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return Curated.from_folder(spark, awkward_dir, *SCHEMAS)


@pytest.mark.parametrize("table", [EVENTS_TABLE, "dead_letters"])
def test_row_loss_on_write_fails_stage_without_committing(lake, tmp_path, table):
    def lossy_write(log, df, *args, write=BatchLog._write):
        should_drop = F.lit(log.name == table) & (F.rand() >= 0)
        write(log, df.filter(~should_drop), *args)

    publish_payloads(tmp_path / "inbox", MIXED_PAYLOADS)
    messages = read_message_stream(lake.spark, tmp_path / "inbox")
    event_consumer = Consumer(lake)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StageFailed, match=table
    ) as exc_info:
        patch.setattr(BatchLog, "_write", lossy_write)
        ingest_stream(lake, messages)
    assert (exc_info.value.report.status, exc_info.value.report.reconciled) == (
        "FALHA",
        False,
    )
    assert not any(
        log.exists()
        for log in (
            event_consumer.events,
            event_consumer.dead_letters,
            event_consumer.metrics,
        )
    )

    report = ingest_stream(lake, messages)
    assert report.reconciled and report.figures["duplicados"] == 1
    assert [append.written_rows for append in report.appends] == [2, 4, 1]


@pytest.mark.parametrize(
    "per_core, tables", [(8, 0), (0, 3)], ids=["cached", "written"]
)
def test_batch_is_read_once_and_deduplicated_across_both_parsers(
    spark, lake, monkeypatch, per_core, tables
):
    numeric_payload = event("a", rede="?", proficiencia=1).replace(b'"?"', b"3.10")
    payloads = [
        numeric_payload,
        event("a", proficiencia=2),
        event("b", rede="2", proficiencia=3),
        event("b", rede=[2], proficiencia=4),
        event("c", schema_version=[1]),
        None,
    ]
    rows_read = spark.sparkContext.accumulator(0)
    written_dfs = []
    rows = [
        (message_id, PUBLISH_TIME, None, payload)
        for message_id, payload in enumerate(payloads)
    ]
    messages = create_local_df(spark, rows, MESSAGE_SCHEMA).mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        MESSAGE_SCHEMA,
    )
    monkeypatch.setattr(runner, "MAX_CACHED_PARTITIONS_PER_CORE", per_core)
    monkeypatch.setattr(
        runner, "stored", lambda df: written_dfs.append(df) or stored(df)
    )

    event_consumer = Consumer(lake)
    report = event_consumer.consume_batch(messages, "only", RUN_TIME)
    assert (rows_read.value, len(written_dfs)) == (len(payloads), tables)
    assert (report.validos, report.duplicados, report.malformados) == (2, 2, 2)
    events = event_consumer.events.read().select("id_evento", "rede", "proficiencia")
    assert_rows_equal(events, [("a", "3.10", 1.0), ("b", "2", 3.0)])
    reasons = event_consumer.dead_letters.read().select("message_id", "motivo")
    assert_rows_equal(
        reasons, [(4, "schema_version desconhecida"), (5, "JSON invalido")]
    )


def test_deferred_payload_is_dead_lettered_only_if_malformed(spark, lake, tmp_path):
    bad_version = event("b", schema_version=[1])
    publish_payloads(
        tmp_path / "inbox", [event("a", rede=[2]), bad_version, event("c"), b"{"]
    )
    dead_letters = write_dead_letters(
        lake, read_message_stream(spark, tmp_path / "inbox")
    ).read()
    expected = [(bad_version, "schema_version desconhecida"), (b"{", "JSON invalido")]
    assert_rows_equal(dead_letters.select("payload", "motivo"), expected)


def test_out_of_order_batches_are_reported(lake, tmp_path):
    for delay in (5, 0):
        message = (delay, PUBLISH_TIME + timedelta(hours=delay), None, event())
        write_stream_file(tmp_path / "inbox", MESSAGE_SCHEMA, [message])
    report = ingest_stream(lake, read_message_stream(lake.spark, tmp_path / "inbox", 1))
    assert report.figures["out_of_order"] == 1


@pytest.mark.parametrize(
    "listed_bytes", [0, seen_ids.MAX_LISTED_ID_BYTES], ids=["join", "list"]
)
def test_seen_ids_survive_indexing_compaction_and_crashes(
    lake, tmp_path, monkeypatch, listed_bytes
):
    monkeypatch.setattr(seen_ids, "MAX_RECENT_BATCHES", 0)
    monkeypatch.setattr(seen_ids, "MAX_ADDITIONS", 2)
    monkeypatch.setattr(seen_ids, "MAX_LISTED_ID_BYTES", listed_bytes)
    monkeypatch.setattr(consumer, "COMPACT_EVERY", 2)
    inbox = tmp_path / "inbox"
    for run, crash_point in enumerate([None, "ingest_metrics", "_covers", None]):
        publish_payloads(inbox, [event(f"e{i}") for i in range(run + 1)])
        if crash_point:
            with dying_before_commit_of(crash_point), pytest.raises(SimulatedCrash):
                run_consumer(lake, inbox)
        assert run_consumer(lake, inbox) == (run + 1, 1, run, 0)
    assert_rows_equal(
        event_log(lake).read().select("id_evento"), [(f"e{n}",) for n in range(4)]
    )
    assert_rows_equal(
        Consumer(lake).daily_metrics(), [(PUBLISH_TIME.date(), 10, 4, 6, 0)]
    )


def test_log_with_many_batches_compacts_to_few_files_and_avoids_shuffle(
    spark, lake, tmp_path, monkeypatch
):
    log_dir = tmp_path / "lake/bronze" / EVENTS_TABLE
    (log_dir / "_commits").mkdir(parents=True)
    for i in range(1, 301):
        batch_name = f"{i:010d}.run{i}.0"
        batch_dir = (
            log_dir / f"data_processamento={date(2025, 1, 1 + i % 9)}/lote={batch_name}"
        )
        batch_dir.mkdir(parents=True)
        write_parquet(batch_dir / "part.parquet", "id_evento string", [(f"e{i}",)])
        (log_dir / "_commits" / batch_name).touch()
    publish_payloads(tmp_path / "inbox", [event("e1"), event("new")])
    assert run_consumer(lake, tmp_path / "inbox") == (2, 1, 1, 0)
    assert not list((log_dir / "_commits").iterdir())
    monkeypatch.setattr(consumer, "COMPACT_EVERY", 1)
    publish_payloads(tmp_path / "inbox", [event("new")])
    assert run_consumer(lake, tmp_path / "inbox") == (1, 0, 1, 0)
    assert len(list(log_dir.rglob("*"))) < 20 and event_log(lake).read().count() == 301

    monkeypatch.setattr(seen_ids, "MAX_LISTED_ID_BYTES", -1)
    monkeypatch.setattr(seen_ids, "MAX_RECENT_BYTES", 0)
    monkeypatch.setattr("primerlake.operators.copies.MAX_BROADCAST_BYTES", -1)
    ids = spark.range(295, 400).selectExpr("concat('e', id) AS id_evento")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        known_ids = Consumer(lake).seen.among(ids, 10**12, event_log(lake).batches())
        plan = known_ids._jdf.queryExecution().executedPlan().toString()
        assert known_ids.count() == 6
    plan_above_scan, _ = plan.split("FileScan")
    assert "Bucketed: true" in plan and not re.search("Exchange|Sort", plan_above_scan)


def test_compaction_is_crash_safe_and_idempotent(spark, lake, data, monkeypatch):
    log = import_events(
        lake, data.raw[EVENTS_TABLE].withColumn("added", F.lit(7)), run_by_run=True
    )
    original_rows = log.read(all_columns=True).collect()
    batches = log.batches()
    latest_batch_files = log.read_batches(batches[-1:]).inputFiles()

    for crash_point in ("/manifests/", "/replaced/"):

        def move_or_crash(fs, source, target, move=FileSystemClient.move):
            if crash_point in target:
                raise SimulatedCrash(target)
            move(fs, source, target)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(FileSystemClient, "move", move_or_crash)
            compact_events(lake, SECOND_DAY)
        assert_rows_equal(log.read(all_columns=True), original_rows)
    assert compact_events(lake, SECOND_DAY) == 0

    assert_rows_equal(log.read(all_columns=True), original_rows)
    assert log.batches() == batches and len(log.read().inputFiles()) == 2
    assert [log.read_batches([batch]).count() for batch in batches] == [13, 12, 35]
    assert log.read_batches(batches[::2]).count() == 48
    assert log.read_batches(batches[-1:]).inputFiles() == latest_batch_files
    assert spark.table(register_views(lake)[0]).count() == 60
    row_counts = {row.load_day: row.row_count for row in storage_report(lake).collect()}
    assert row_counts == {"compacted": 25, "2025-10-08": 35, "total": 60}

    df_class = type(data.raw[EVENTS_TABLE])
    monkeypatch.setattr(
        df_class, "coalesce", lambda df, _: df.withColumn("added", F.lit(8))
    )
    with pytest.raises(ReconciliationError):
        log.compact()
    assert_rows_equal(log.read(all_columns=True), original_rows)


def test_downstream_readers_see_each_event_once_across_compactions(
    lake, data, awkward_dir
):
    events = data.raw[EVENTS_TABLE]
    future_time = datetime(2030, 1, 1)
    ingest_bronze(lake, parquet_manifest(awkward_dir))
    import_events(
        lake, events.filter("_processing_timestamp < TIMESTAMP_NTZ '2025-10-08'")
    )
    assert compact_events(lake, future_time) == 25
    assert process_new_events(lake).figures["runs"] == 2
    log = import_events(lake, events)
    assert compact_events(lake, future_time) == 0
    assert process_new_events(lake).figures["runs"] == 3
    assert compact_events(lake, future_time) == 35
    table = state_estimates(lake, log.stream(), data)
    assert_table_matches(table, awkward_dir, streams.STATE_ESTIMATE_SQL)


@pytest.mark.parametrize(
    "good, alerts", [(180, []), (5, [(E, RUN_TIME, 25, 20.0, 65.0)])]
)
def test_alerts_are_deferred_until_consumer_run_completes(
    spark, lake, data, tmp_path, good, alerts
):
    scores = [100] * 20 + [900] * good
    payloads = [
        event(f"e{n}", id_municipio=E, proficiencia=score)
        for n, score in enumerate(scores)
    ]
    publish_payloads(tmp_path / "inbox", payloads[:20])
    publish_payloads(tmp_path / "inbox", payloads[20:])

    def compute_alerts():
        log = early_warnings(lake, event_log(lake).stream(), data)
        return log.read_if_any().select(*log.columns)

    messages = read_message_stream(spark, tmp_path / "inbox", 1)
    Consumer(lake).run(
        messages, RUN_TIME, after_batch=lambda: assert_rows_equal(compute_alerts(), [])
    )
    assert_rows_equal(compute_alerts(), alerts)


def test_alerts_evaluate_full_run_across_micro_batches(spark, lake, data, tmp_path):
    for scores in ([100.0] * 20, [900.0] * 180):
        rows = [
            ("e", 1, None, E, "3", "a", score, 1.0, RUN_TIME, "queue")
            for score in scores
        ]
        write_stream_file(tmp_path / "events", SCHEMAS[EVENTS_TABLE], rows)
    source = Source(str(tmp_path / "events"), options={"maxFilesPerTrigger": "1"})
    assert (
        early_warnings(lake, source.stream(spark, SCHEMAS[EVENTS_TABLE]), data)
        .read()
        .isEmpty()
    )
