"""Revalidate quarantined student records after the data quality rules change."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from primerlake.domain import ESTIMATE_YEAR, PROCESSED_AT, STUDENTS
from primerlake.errors import CheckFailed
from primerlake.functions.times import to_naive_utc
from primerlake.jobs.gold import DATABASE, build_gold
from primerlake.jobs.reporting import StageReport, stage
from primerlake.jobs.silver import add_processing_timestamp
from primerlake.operators.checks import require_row_count_match
from primerlake.operators.rules import Rules, first_matching_rule
from primerlake.plans.students import QUARANTINE_REASON_COLUMN
from primerlake.session import run_in_parallel, materialize
from primerlake.sources.lake import Lake
from primerlake.sources.snapshots import commit, read_latest_snapshots


class ReprocessingResult(NamedTuple):
    """`verdicts` contains every previously quarantined row, with `old_reason` and `new_reason`."""

    verdicts: DataFrame
    report: StageReport

    @property
    def released(self) -> DataFrame:
        return self.verdicts.filter("new_reason IS NULL").drop(
            "old_reason", "new_reason"
        )

    @property
    def retained(self) -> DataFrame:
        invalid_df = self.verdicts.filter("new_reason IS NOT NULL")
        return invalid_df.drop("old_reason").withColumnRenamed(
            "new_reason", QUARANTINE_REASON_COLUMN
        )


def reprocess_quarantine(
    lake: Lake,
    rules: Rules,
    run_time: datetime | None = None,
    source_rows: int | None = None,
) -> ReprocessingResult:
    """Move quarantined students that pass `rules` to Silver and update the reasons for the rest.

    Both tables change in one commit, so each row is always in exactly one of them and reruns are
    idempotent. Their combined row count must equal `source_rows`, which defaults to their previous
    total, already reconciled against the source by the Silver build.
    """
    run_time, tables = to_naive_utc(run_time), [
        lake.silver(STUDENTS),
        lake.quarantine(STUDENTS),
    ]
    with stage("reprocess") as report:
        valid_df, quarantined_df = (
            df.drop(PROCESSED_AT) for df in read_latest_snapshots(tables)
        )
        snapshot_dates = {table.newest_day() for table in tables}
        if len(snapshot_dates) > 1 or max(snapshot_dates) > run_time.date():
            raise CheckFailed(
                "Students and quarantine must be of one day, not after the run's."
            )
        if source_rows is None:
            source_rows = valid_df.count() + quarantined_df.count()
        # Materialize the result because this run may overwrite the snapshot it is reading.
        renamed_df = quarantined_df.withColumnRenamed(
            QUARANTINE_REASON_COLUMN, "old_reason"
        )
        result = ReprocessingResult(
            materialize(
                renamed_df.withColumn("new_reason", first_matching_rule(rules))
            ),
            report,
        )
        output_dfs = [valid_df.unionByName(result.released), result.retained]
        writes = [
            partial(
                table.stage, add_processing_timestamp(df, run_time), run_time.date()
            )
            for table, df in zip(tables, output_dfs, strict=True)
        ]
        report.receipts = run_in_parallel(lake.spark, writes)
        require_row_count_match(
            "Students", source_rows, *(r.written_rows for r in report.receipts)
        )
        report.figures["released"] = result.released.count()
        commit(report.receipts)
    return result


def release_and_rebuild(
    lake: Lake,
    rules: Rules,
    run_time: datetime | None = None,
    source_rows: int | None = None,
    year: int = ESTIMATE_YEAR,
    database: str = DATABASE,
) -> tuple[ReprocessingResult, StageReport]:
    """Reprocess the quarantine with `rules` and rebuild Gold. Earlier dates stay readable."""
    run_time = to_naive_utc(run_time)
    result = reprocess_quarantine(lake, rules, run_time, source_rows)
    return result, build_gold(lake, run_time, year, database)
