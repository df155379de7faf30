"""Incrementally update the tables derived from the event log between Silver builds."""

from __future__ import annotations

from datetime import datetime

from primerlake.domain import DICTIONARY, DIRECTORY, MUNICIPAL_TARGETS, STATE_TARGETS
from primerlake.functions.times import to_naive_utc
from primerlake.jobs.reporting import StageReport, stage
from primerlake.jobs.silver import read_bronze
from primerlake.plans.curated import Curated, CurationConfig
from primerlake.plans.estimates import public_events
from primerlake.sources.lake import Lake
from primerlake.streaming.alerts import raise_early_warnings
from primerlake.streaming.event_log import event_log
from primerlake.streaming.live_estimates import (
    refresh_state_estimates,
    refresh_municipalities,
)
from primerlake.streaming.monitors import (
    daily_rates,
    upsert_streaming_aggregate,
    lag_by_run,
)
from primerlake.streaming.runs import OpenRunTracker


def process_new_events(
    lake: Lake, run_time: datetime | None = None, curation: CurationConfig | None = None
) -> StageReport:
    """Update live estimates, early warnings, daily rates and lag metrics from new events."""
    run_time = to_naive_utc(run_time)
    with stage("follow") as report:
        lookups = read_bronze(
            lake, [DICTIONARY, DIRECTORY, MUNICIPAL_TARGETS, STATE_TARGETS]
        )
        curated = Curated(lookups, curation)
        log = event_log(lake)
        open_runs = OpenRunTracker(lake).times()
        batches, events_df = log.batches(), log.stream()
        networks = curated.networks
        cutoff = curated.curation.cut
        common_kwargs = {
            "year": curated.curation.year,
            "cut": cutoff,
            "run_time": run_time,
        }
        rates_df = daily_rates(public_events(events_df, networks, cutoff))
        state_targets_df = curated.targets_of("uf")

        municipal_table = refresh_municipalities(lake, networks, cutoff, run_time)
        state_table = refresh_state_estimates(
            lake,
            events_df,
            networks,
            curated.directory,
            state_targets_df,
            **common_kwargs,
        )
        warnings_table = raise_early_warnings(
            lake,
            events_df,
            networks,
            curated.targets,
            open_runs=open_runs,
            **common_kwargs,
        )
        rates_table = upsert_streaming_aggregate(
            lake, "daily_rates", rates_df, ["event_day"], run_time
        )
        lag_table = upsert_streaming_aggregate(
            lake, "lag", lag_by_run(events_df), ["processed_at"], run_time
        )
        log.mark_streamed(batches[-1])
        report.figures.update(
            municipalities=municipal_table.read().count(),
            states=state_table.read().count(),
            warnings=warnings_table.read_if_any().count(),
            days=rates_table.read().count(),
            runs=lag_table.read().count(),
        )
    return report
