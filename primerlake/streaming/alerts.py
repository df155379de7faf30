"""Early warning: one alert per municipality, the first time its estimate falls below target."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primerlake.domain import ESTIMATE_YEAR, LITERACY_THRESHOLD, MIN_EVENTS
from primerlake.functions.times import to_naive_utc
from primerlake.operators.codes import Codebook
from primerlake.operators.copies import deduplicate_by_key
from primerlake.operators.reshape import union_all
from primerlake.operators.revisions import filter_latest_version
from primerlake.plans.estimates import (
    EVENT_TOTALS,
    EVENT_TOTALS_SCHEMA,
    add_previous_totals,
    public_events,
    running_totals,
    with_estimate,
)
from primerlake.plans.targets import current_targets
from primerlake.session import briefly_cached
from primerlake.sources.lake import Lake
from primerlake.sources.layout import CONTROL, GOLD
from primerlake.sources.logs import BatchLog, UpsertTable
from primerlake.streaming.runner import process_available_batches
from primerlake.streaming.runs import OpenRunTracker

ALERT_SCHEMA = (
    "id_municipio string, alerted_at timestamp_ntz, alunos_no_fluxo bigint, "
    "taxa_estimada double, meta_taxa double"
)


def first_below_target(
    history: DataFrame, targets: DataFrame, min_events: int
) -> DataFrame:
    """Return each municipality's first `running_totals` row that meets `min_events` and is below target."""
    below_target = (
        with_estimate(history)
        .filter(F.col("alunos_no_fluxo") >= min_events)
        .join(targets, "id_municipio")
        .filter("taxa_estimada < meta_taxa")
        .selectExpr(
            "id_municipio",
            "processed_at AS alerted_at",
            "alunos_no_fluxo",
            "taxa_estimada",
            "meta_taxa",
        )
    )
    return deduplicate_by_key(below_target, ["id_municipio"], ["alerted_at"])


def raise_early_warnings(
    lake: Lake,
    events: DataFrame,
    networks: Codebook,
    targets: DataFrame,
    year: int = ESTIMATE_YEAR,
    min_events: int = MIN_EVENTS,
    cut: float = LITERACY_THRESHOLD,
    run_time: datetime | None = None,
    open_runs: Collection[datetime] | None = None,
) -> BatchLog:
    """Process all available logged events and write alerts. Consumer runs must arrive in order.

    The estimate is evaluated after each complete run, regardless of micro-batch boundaries. The
    latest run is deferred until a later one arrives, or until the stream is drained and the run
    is not in `open_runs`, which defaults to the lake's in-progress consumer runs.

    Running totals are stored in a table rather than in per-key streaming state,
    which would send every event of a large municipality to one task. Alerts are committed before
    the totals are updated, so a retried batch either finds its alerts committed or recomputes
    the same ones.
    """
    alerts = lake.log(GOLD, "early_warnings", ALERT_SCHEMA, producer="`follow`")
    totals_schema = (
        f"id_municipio string, processed_at timestamp_ntz, {EVENT_TOTALS_SCHEMA}"
    )
    totals_table = UpsertTable(
        lake.log(CONTROL, "early_warning_totals", totals_schema), ["id_municipio"]
    )
    year_targets = current_targets(targets).filter(F.col("ano") == year)
    day = to_naive_utc(run_time).date()

    def append_new_alerts(history: DataFrame, key: str) -> None:
        candidates = first_below_target(history, year_targets, min_events)
        alerts.append(
            candidates.join(alerts.read_if_any(), "id_municipio", "left_anti"), key, day
        )

    def process_batch(batch_df: DataFrame, key: str) -> None:
        batch_totals = running_totals(public_events(batch_df, networks, cut))
        previous_totals = totals_table.read()
        with briefly_cached(
            add_previous_totals(batch_totals, previous_totals)
        ) as history:
            pending = filter_latest_version(previous_totals, "processed_at")
            unchanged = pending.join(
                history, ["id_municipio", "processed_at"], "left_anti"
            )
            latest_run_time = history.agg(F.max("processed_at")).scalar()
            append_new_alerts(
                union_all([history, unchanged]).filter(
                    F.col("processed_at") < latest_run_time
                ),
                key,
            )
            value_columns = ("processed_at", *EVENT_TOTALS)
            latest_values = [
                F.max_by(name, "processed_at").alias(name) for name in value_columns
            ]
            totals_table.upsert(
                history.groupBy("id_municipio").agg(*latest_values), key, day
            )

    # Fetch open runs first: a run that ends during processing may have batches not in this stream.
    open_runs = OpenRunTracker(lake).times() if open_runs is None else open_runs
    process_available_batches(events, lake.checkpoint(alerts.name), process_batch)
    last_run = filter_latest_version(totals_table.read(), "processed_at")
    if (first_row := last_run.first()) and first_row.processed_at not in open_runs:
        append_new_alerts(last_run, f"drained-{len(totals_table.log.batches())}")
    return alerts
