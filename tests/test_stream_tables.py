"""Streaming tables produce the same results regardless of batch boundaries or restarts."""

from __future__ import annotations

from itertools import groupby

import pytest

from primerlake.jobs.bronze import ingest_bronze
from primerlake.jobs.follow import process_new_events
from primerlake.plans.curated import Curated
from primerlake.plans.estimates import public_events
from primerlake.queries import streams
from primerlake.sources.files import FileSystemClient
from primerlake.sources.tables import Source, parquet_manifest
from primerlake.streaming.alerts import raise_early_warnings
from primerlake.streaming.consumer import Consumer
from primerlake.streaming.contract import MESSAGE_SCHEMA
from primerlake.streaming.event_log import import_events
from primerlake.streaming.inbox import read_message_stream
from primerlake.streaming.live_estimates import (
    refresh_municipal_estimates,
    refresh_state_estimates,
)
from primerlake.streaming.monitors import (
    daily_rates,
    upsert_streaming_aggregate,
    lag_by_run,
)
from tests import awkward_tables
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    dying_before_commit_of,
    write_stream_file,
    run_sql,
)

EVENTS_TABLE = "eventos_resultado_aluno"


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return Curated.from_folder(spark, awkward_dir, *awkward_tables.SCHEMAS)


def state_estimates(lake, events, data):
    return refresh_state_estimates(
        lake, events, data.networks, data.directory, data.targets_of("uf")
    )


def early_warnings(lake, events, data):
    return raise_early_warnings(lake, events, data.networks, data.targets)


def rates(lake, events, data):
    aggregate = daily_rates(public_events(events, data.networks))
    return upsert_streaming_aggregate(lake, "rates", aggregate, ["event_day"])


def lags(lake, events, data):
    return upsert_streaming_aggregate(
        lake, "lags", lag_by_run(events), ["processed_at"]
    )


def assert_table_matches(table, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert_rows_equal(table.read().select(*expected.columns), expected.fetchall())


@pytest.mark.parametrize(
    "follow, sql",
    [
        (state_estimates, streams.STATE_ESTIMATE_SQL),
        (early_warnings, streams.EARLY_WARNINGS_SQL),
        (rates, streams.DAILY_RATES_SQL),
        (lags, streams.LAG_BY_RUN_SQL),
    ],
    ids=["states", "warnings", "rates", "lags"],
)
def test_batch_replay_is_idempotent(lake, data, awkward_dir, tmp_path, follow, sql):
    events_dir = tmp_path / "events"
    schema = awkward_tables.SCHEMAS[EVENTS_TABLE]
    sorted_events = sorted(awkward_tables.rows()[EVENTS_TABLE], key=lambda row: row[8])
    first_batch, second_batch, third_batch = (
        list(rows) for _, rows in groupby(sorted_events, key=lambda row: row[8])
    )

    def run_stream():
        source = Source(str(events_dir), options={"maxFilesPerTrigger": "1"})
        return follow(lake, source.stream(lake.spark, schema), data)

    def crash_after_commit(self, path, original_touch=FileSystemClient.touch):
        original_touch(self, path)
        raise SimulatedCrash(path)

    write_stream_file(events_dir, schema, first_batch)
    run_stream()
    write_stream_file(events_dir, schema, second_batch)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FileSystemClient, "touch", crash_after_commit)
        run_stream()
    write_stream_file(events_dir, schema, third_batch)
    table = run_stream()
    assert not table.read().isEmpty()
    assert_table_matches(table, awkward_dir, sql)


def test_live_estimates_recover_after_crash(spark, lake, data, awkward_dir, tmp_path):
    inbox = tmp_path / "inbox"
    backlog = sorted(
        awkward_tables.rows()["mensagens_resultado_aluno"], key=lambda m: (m[1], m[0])
    )
    import_events(lake, data.raw[EVENTS_TABLE])

    def run_stream():
        return refresh_municipal_estimates(
            Consumer(lake), read_message_stream(spark, inbox, 1), data.networks
        )

    write_stream_file(inbox, MESSAGE_SCHEMA, backlog[:25])
    run_stream()
    write_stream_file(inbox, MESSAGE_SCHEMA, backlog[25:-1])
    with dying_before_commit_of("live_estimates"), pytest.raises(SimulatedCrash):
        run_stream()
    write_stream_file(inbox, MESSAGE_SCHEMA, backlog[-1:])
    table = run_stream()

    assert_table_matches(table, awkward_dir, streams.LIVE_ESTIMATE_SQL)
    last_upsert = table.log.read_batches(table.log.batches()[-1:])
    assert_rows_equal(last_upsert.select("id_municipio"), [(awkward_tables.B,)])


def test_live_estimates_bootstrap_from_event_log_when_inbox_is_empty(
    spark, lake, data, tmp_path
):
    import_events(lake, data.raw[EVENTS_TABLE])
    (tmp_path / "inbox").mkdir()
    messages = read_message_stream(spark, tmp_path / "inbox")
    table = refresh_municipal_estimates(Consumer(lake), messages, data.networks)
    columns = ["id_municipio", "alunos_no_fluxo", "taxa_estimada"]
    assert_rows_equal(table.read().select(*columns), data.estimates.select(*columns))


def test_process_new_events_consumes_each_committed_batch_exactly_once(
    lake, data, awkward_dir
):
    events = data.raw[EVENTS_TABLE]
    first_day_filter = "_processing_timestamp < TIMESTAMP_NTZ '2025-10-08'"
    ingest_bronze(lake, parquet_manifest(awkward_dir))
    import_events(lake, events.filter(first_day_filter))
    with dying_before_commit_of(EVENTS_TABLE), pytest.raises(SimulatedCrash):
        import_events(lake, events)
    assert process_new_events(lake).figures["runs"] == 2

    event_log = import_events(lake, events)
    assert process_new_events(lake).figures["runs"] == 3
    for refresh_table, sql in [
        (state_estimates, streams.STATE_ESTIMATE_SQL),
        (early_warnings, streams.EARLY_WARNINGS_SQL),
    ]:
        assert_table_matches(
            refresh_table(lake, event_log.stream(), data), awkward_dir, sql
        )


def test_process_new_events_handles_initially_empty_event_log(lake, data, awkward_dir):
    ingest_bronze(lake, parquet_manifest(awkward_dir))
    import_events(lake, data.raw[EVENTS_TABLE].limit(0))
    assert set(process_new_events(lake).figures.values()) == {0}
    import_events(lake, data.raw[EVENTS_TABLE])
    assert process_new_events(lake).figures["warnings"] == 1
