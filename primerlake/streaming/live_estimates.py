"""Provisional rates, updated incrementally by adding each batch's totals to the stored totals."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primerlake.domain import ESTIMATE_YEAR, LITERACY_THRESHOLD, GEO_KEYS
from primerlake.functions.measures import sum_columns
from primerlake.functions.times import to_naive_utc
from primerlake.operators.codes import Codebook
from primerlake.operators.reshape import union_all
from primerlake.plans.estimates import (
    EVENT_TOTALS,
    EVENT_TOTALS_SCHEMA,
    municipal_totals,
    add_previous_totals,
    public_events,
    with_estimate,
)
from primerlake.plans.places import filter_known_states
from primerlake.plans.targets import with_target
from primerlake.sources.lake import Lake
from primerlake.sources.layout import GOLD
from primerlake.sources.logs import UpsertTable
from primerlake.streaming.consumer import Consumer
from primerlake.streaming.event_log import event_log
from primerlake.streaming.runner import process_available_batches


def refresh_municipalities(
    lake: Lake,
    networks: Codebook,
    cut: float = LITERACY_THRESHOLD,
    run_time: datetime | None = None,
) -> UpsertTable:
    """Upsert the estimates of the municipalities that have new events in the log.

    Each upsert is keyed by the number of log batches processed, which acts as a high-water mark.
    Later batches are added exactly once, whether from this run, another job or an interrupted run.
    """
    schema = f"id_municipio string, {EVENT_TOTALS_SCHEMA}, taxa_estimada double"
    table = UpsertTable(lake.log(GOLD, "live_estimates", schema), ["id_municipio"])
    log = event_log(lake)
    batches = log.batches()
    processed_count = max((int(batch.key) for batch in table.log.batches()), default=0)
    if processed_count < len(batches):
        new_events = public_events(
            log.read_batches(batches[processed_count:]), networks, cut
        )
        updates_df = with_estimate(
            add_previous_totals(municipal_totals(new_events), table.read())
        )
        table.upsert(updates_df, str(len(batches)), to_naive_utc(run_time).date())
    return table


def refresh_municipal_estimates(
    consumer: Consumer,
    messages: DataFrame,
    networks: Codebook,
    cut: float = LITERACY_THRESHOLD,
    run_time: datetime | None = None,
) -> UpsertTable:
    """Consume `messages`, refreshing the municipal estimates after every batch."""
    refresh = partial(refresh_municipalities, consumer.lake, networks, cut, run_time)
    consumer.run(messages, run_time, after_batch=refresh)
    return refresh()


def refresh_state_estimates(
    lake: Lake,
    events: DataFrame,
    networks: Codebook,
    directory: DataFrame,
    state_targets: DataFrame,
    year: int = ESTIMATE_YEAR,
    cut: float = LITERACY_THRESHOLD,
    run_time: datetime | None = None,
) -> UpsertTable:
    """Process all available events and upsert each state's estimated rate and target.

    Each batch is aggregated by municipality before the join with `directory`, which a
    stream-static join would not allow. Every batch rewrites all states to pick up revised targets.
    """
    schema = (
        f"sigla_uf string, {EVENT_TOTALS_SCHEMA}, taxa_estimada double, meta_taxa double, "
        "distancia_meta double"
    )
    table = UpsertTable(lake.log(GOLD, "state_estimates", schema), ["sigla_uf"])
    run_date = to_naive_utc(run_time).date()

    def upsert_batch(batch: DataFrame, batch_key: str) -> None:
        batch_totals = filter_known_states(
            municipal_totals(public_events(batch, networks, cut)), directory
        )
        state_totals = (
            union_all([batch_totals, table.read()])
            .groupBy("sigla_uf")
            .agg(*sum_columns(EVENT_TOTALS))
        )
        rates = with_estimate(state_totals).withColumn("ano", F.lit(year))
        rates_with_targets = with_target(rates, state_targets, GEO_KEYS["uf"])
        target_gap = F.expr("taxa_estimada - meta_taxa")
        table.upsert(
            rates_with_targets.withColumn("distancia_meta", target_gap),
            batch_key,
            run_date,
        )

    process_available_batches(events, lake.checkpoint(table.log.name), upsert_batch)
    return table
