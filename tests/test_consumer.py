"""Test the consumer across restarts, batch boundaries and crashes. All messages are synthetic."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

import pytest

from primerlake.queries import streams
from primerlake.queries.inputs import read_table
from primerlake.session import create_local_df
from primerlake.streaming.consumer import COUNTERS, Consumer
from primerlake.streaming.contract import MESSAGE_SCHEMA
from primerlake.streaming.dead_letters import write_dead_letters, preview_dead_letters
from primerlake.streaming.event_log import get_extra_field, import_events
from primerlake.streaming.inbox import read_message_stream, from_kafka
from primerlake.streaming.publisher import publish_year
from tests import awkward_tables
from tests.support import (
    EVENT_KEYS,
    NEXT_RUN_TIME,
    RUN_TIME,
    SimulatedCrash,
    assert_rows_equal,
    dying_before_commit_of,
    event,
    write_stream_file,
    run_sql,
)

PUBLISH_TIME = datetime(2025, 12, 1, 12)

# Two valid events, one duplicate and four intentionally malformed payloads.
MIXED_PAYLOADS = [
    event("a"),
    event("b", observacao="sala 2"),
    event("a"),
    event("c", without=["peso_aluno"]),
    event("d", proficiencia="alta"),
    event("e", schema_version=99),
    b"{not json",
]


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir


def publish_payloads(inbox, payloads):
    write_stream_file(
        inbox,
        MESSAGE_SCHEMA,
        [(n, PUBLISH_TIME, None, payload) for n, payload in enumerate(payloads)],
    )


def run_consumer(lake, inbox, run_time=RUN_TIME, batch_bytes=None) -> tuple[int, ...]:
    """Run a new consumer and return its (read, accepted, duplicate, malformed) message counts."""
    report = Consumer(lake).run(
        read_message_stream(lake.spark, inbox, batch_bytes), run_time
    )
    return tuple(getattr(report, name) for name in COUNTERS)


def test_dedup_state_and_checkpoint_persist_across_runs(lake, inbox, tmp_path):
    consumer = Consumer(lake)
    assert run_consumer(lake, inbox) == (0, 0, 0, 0)
    publish_payloads(inbox, MIXED_PAYLOADS)
    assert run_consumer(lake, inbox) == (7, 2, 1, 4)
    assert run_consumer(lake, inbox) == (0, 0, 0, 0)

    log_files = set((tmp_path / "lake/bronze").rglob("*.parquet"))
    publish_payloads(inbox, MIXED_PAYLOADS)
    assert run_consumer(lake, inbox, NEXT_RUN_TIME) == (7, 0, 3, 4)
    assert set((tmp_path / "lake/bronze").rglob("*.parquet")) == log_files

    lineage = (RUN_TIME, "mensagens_resultado_aluno", RUN_TIME.date())
    events_df = consumer.events.read().select(
        "id_evento",
        get_extra_field("$.observacao"),
        "_processing_timestamp",
        "_source",
        "data_processamento",
    )
    assert_rows_equal(events_df, [("a", None, *lineage), ("b", "sala 2", *lineage)])
    assert_rows_equal(
        consumer.dead_letters.read().select("payload"),
        [(payload,) for payload in MIXED_PAYLOADS[3:] * 2],
    )
    assert_rows_equal(consumer.daily_metrics(), [(PUBLISH_TIME.date(), 14, 2, 4, 8)])


def test_results_are_independent_of_batch_boundaries(spark, lake, inbox, awkward_dir):
    import_events(lake, read_table(spark, awkward_dir, "eventos_resultado_aluno"))
    backlog = sorted(
        awkward_tables.rows()["mensagens_resultado_aluno"], key=lambda m: (m[1], m[0])
    )
    for batch in (backlog[:20], backlog[20:-2], backlog[-2:]):
        write_stream_file(inbox, MESSAGE_SCHEMA, batch)
    run_consumer(lake, inbox, batch_bytes=1)

    consumer = Consumer(lake)
    _, *new_batches = consumer.events.batches()
    assert len(new_batches) == 3
    new_events_df = consumer.events.read_batches(new_batches).select(*EVENT_KEYS)
    assert_rows_equal(
        new_events_df, run_sql(awkward_dir, streams.NEW_EVENTS_SQL).fetchall()
    )
    assert_rows_equal(
        consumer.daily_metrics(),
        run_sql(awkward_dir, streams.INGEST_METRICS_SQL).fetchall(),
    )


@pytest.mark.parametrize(
    "table", ["eventos_resultado_aluno", "dead_letters", "ingest_metrics"]
)
def test_writes_exactly_once_after_crash(lake, inbox, table):
    consumer = Consumer(lake)
    publish_payloads(inbox, MIXED_PAYLOADS)
    with dying_before_commit_of(table), pytest.raises(SimulatedCrash):
        run_consumer(lake, inbox)
    logs_by_name = {
        log.name: log
        for log in (consumer.events, consumer.dead_letters, consumer.metrics)
    }
    assert not logs_by_name[table].exists()

    assert run_consumer(lake, inbox, NEXT_RUN_TIME) == (7, 2, 1, 4)
    assert_rows_equal(consumer.events.read().select("id_evento"), [("a",), ("b",)])
    assert consumer.dead_letters.read().count() == 4
    assert_rows_equal(consumer.daily_metrics(), [(PUBLISH_TIME.date(), 7, 2, 1, 4)])


def test_reimport_appends_only_new_events(spark, lake, awkward_dir):
    events_df = read_table(spark, awkward_dir, "eventos_resultado_aluno")
    import_events(lake, events_df.filter("rede = '2'"))
    assert_rows_equal(
        import_events(lake, events_df).read().select(*events_df.columns), events_df
    )


def test_reads_late_arriving_file_with_old_mtime(lake, inbox):
    publish_payloads(inbox, [event("a")])
    run_consumer(lake, inbox)
    publish_payloads(inbox, [event("b")])
    os.utime(inbox / "001.parquet", (1e9, 1e9))
    assert run_consumer(lake, inbox) == (1, 1, 0, 0)


def test_second_stream_shares_event_log_but_not_checkpoint(
    spark, lake, inbox, tmp_path
):
    publish_payloads(inbox, [event("a")])
    run_consumer(lake, inbox)
    publish_payloads(tmp_path / "other", [event("a"), event("z")])
    other_consumer = Consumer(lake, source="other")
    other_consumer.run(read_message_stream(spark, tmp_path / "other"), RUN_TIME)
    sources_df = other_consumer.events.read().select("id_evento", "_source")
    assert_rows_equal(sources_df, [("a", "mensagens_resultado_aluno"), ("z", "other")])


def test_dead_letter_writes_are_idempotent_and_preview_is_read_only(spark, lake, inbox):
    publish_payloads(inbox, MIXED_PAYLOADS)
    with dying_before_commit_of("dead_letters"), pytest.raises(SimulatedCrash):
        write_dead_letters(lake, read_message_stream(spark, inbox))
    for _ in range(2):
        dead_letters_df = write_dead_letters(
            lake, read_message_stream(spark, inbox)
        ).read()
        assert_rows_equal(
            preview_dead_letters(dead_letters_df).select("message_id"),
            [(3,), (4,), (5,), (6,)],
        )


def test_dead_letter_preview_shows_placeholder_for_null_reason(spark):
    dead_letters_df = create_local_df(
        spark, [(1, None, b"x")], "message_id long, motivo string, payload binary"
    )
    assert_rows_equal(
        preview_dead_letters(dead_letters_df), [(1, "(sem motivo)", "x", 1)]
    )


def test_republishing_a_year_adds_no_events(spark, lake, inbox, awkward_dir):
    students_df = read_table(spark, awkward_dir, "alunos")
    num_sent = publish_year(students_df, 2024, str(inbox), RUN_TIME)
    assert num_sent == 14 and run_consumer(lake, inbox) == (num_sent, num_sent, 0, 0)
    assert (
        publish_year(students_df.repartition(5), 2024, str(inbox), NEXT_RUN_TIME)
        == num_sent
    )
    assert (
        publish_year(students_df, 2024, str(inbox), NEXT_RUN_TIME, sample_size=3) == 3
    )
    assert run_consumer(lake, inbox) == (num_sent + 3, 0, num_sent + 3, 0)


def test_publishes_in_key_order_regardless_of_partitioning(
    spark, awkward_dir, tmp_path
):
    students_df = read_table(spark, awkward_dir, "alunos")
    sequences = []
    for name, df in {
        "first": students_df,
        "shuffled": students_df.repartition(7),
    }.items():
        publish_year(df, 2024, str(tmp_path / name), RUN_TIME)
        files = sorted((tmp_path / name).glob("*.parquet"))
        sequences.append(
            [row for f in files for row in spark.read.parquet(str(f)).collect()]
        )
    keys = [row.ordering_key for row in sequences[0] if row.ordering_key is not None]
    assert sequences[0] == sequences[1] and keys == sorted(keys)


def test_from_kafka_uses_utc_and_preserves_offset_order(spark, lake):
    kafka_df = create_local_df(
        spark,
        [(b"k", event(proficiencia=1), 3, 11), (b"k", event(proficiencia=2), 3, 10)],
        "key binary, value binary, partition int, offset bigint",
    ).selectExpr("*", "TIMESTAMP '2025-12-02 01:00:00.000001Z' AS timestamp")
    consumer = Consumer(lake)
    consumer.consume_batch(from_kafka(kafka_df), "only", RUN_TIME)
    events_df = consumer.events.read().select("proficiencia", "_publish_time")
    assert_rows_equal(
        events_df, [(2.0, datetime(2025, 12, 2, 1) + timedelta(microseconds=1))]
    )
    assert_rows_equal(consumer.daily_metrics(), [(date(2025, 12, 2), 2, 1, 1, 0)])
