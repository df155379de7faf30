"""Batch ingestion: full, unmodified daily snapshots of the sources, with lineage columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primerlake.domain import INGESTED_AT, SOURCE
from primerlake.errors import LakeError
from primerlake.functions.times import to_naive_utc, to_utc_date, utc_literal
from primerlake.jobs.reporting import StageReport, stage
from primerlake.session import run_in_parallel
from primerlake.sources.lake import Lake
from primerlake.sources.snapshots import (
    WriteResult,
    SnapshotTable,
    commit,
    count_parquet_rows,
)
from primerlake.sources.tables import Source


class Load(NamedTuple):
    """The ingestion timestamp and row count of one full extract in a load history."""

    time: datetime
    rows: int


def ingest_bronze(
    lake: Lake, manifest: Mapping[str, Source], run_time: datetime | None = None
) -> StageReport:
    """Snapshot every source in `manifest` under the UTC date of `run_time`.

    Tables are ingested independently, and those that pass reconciliation are committed. Failures
    are raised together once every table has been attempted.
    """
    run_time = to_naive_utc(run_time)
    errors = []
    with stage("bronze") as report:

        def ingest_table(name: str) -> None:
            try:
                write_result = _stage_snapshot(
                    manifest[name], lake.bronze(name), run_time
                )
                report.receipts.append(write_result)
                commit([write_result])
            except Exception as exc:
                errors.append(f"{name}: {exc}")

        run_in_parallel(lake.spark, [partial(ingest_table, name) for name in manifest])
        report.receipts.sort(key=lambda write_result: write_result.table.name)
        if errors:
            raise LakeError("; ".join(sorted(errors)))
    return report


def with_lineage(df: DataFrame, source: str, run_time: datetime) -> DataFrame:
    """Add the ingestion timestamp and source lineage columns."""
    return df.withColumns({INGESTED_AT: utc_literal(run_time), SOURCE: F.lit(source)})


def _stage_snapshot(
    source: Source, table: SnapshotTable, run_time: datetime
) -> WriteResult:
    """Stage a snapshot to reconcile against the source row count, not the extracted row count."""
    source_df = source.read(table.spark)
    write_result = table.stage(
        with_lineage(source_df, source.location, run_time), run_time.date()
    )
    source_count = (
        count_parquet_rows(source_df)
        if source.format == "parquet"
        else source_df.count()
    )
    return replace(write_result, expected_rows=source_count)


def list_loads(history_df: DataFrame) -> list[Load]:
    """List the loads in a history of full extracts, oldest first."""
    return sorted(
        Load(*row) for row in history_df.groupBy(INGESTED_AT).count().collect()
    )


def get_latest_load_per_day(loads: list[Load]) -> dict[date, Load]:
    """Return the latest load for each UTC date, which serves as that date's snapshot."""
    return {load.time.date(): load for load in sorted(loads)}


def filter_by_loads(history_df: DataFrame, *loads: Load) -> DataFrame:
    """Filter the history to `loads`, using a predicate that can be pushed down to the scan."""
    return history_df.filter(
        F.col(INGESTED_AT).isin([utc_literal(load.time) for load in loads])
    )


def backfill_history(table: SnapshotTable, history_df: DataFrame) -> None:
    """Backfill daily snapshots from a history of full extracts, writing all dates in one pass."""
    latest_loads = get_latest_load_per_day(list_loads(history_df))
    expected_rows = {day: load.rows for day, load in latest_loads.items()}
    table.backfill(
        filter_by_loads(history_df, *latest_loads.values()),
        to_utc_date(INGESTED_AT),
        expected_rows,
    )


def replay_loads(
    table: SnapshotTable, history_df: DataFrame, loads: list[Load]
) -> None:
    """Overwrite daily snapshots with `loads`, in order within a day and in parallel across days."""

    def replay_day(day: date) -> None:
        for load in loads:
            if load.time.date() == day:
                table.write(filter_by_loads(history_df, load), day)

    run_in_parallel(
        table.spark,
        [partial(replay_day, day) for day in get_latest_load_per_day(loads)],
    )
