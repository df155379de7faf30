"""End-to-end pipeline: four stages, from raw sources and messages to the published indicator."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from primerlake.domain import MESSAGES
from primerlake.errors import LakeError
from primerlake.functions.times import to_naive_utc
from primerlake.jobs.bronze import ingest_bronze
from primerlake.jobs.gold import DATABASE, build_gold
from primerlake.jobs.reporting import StageFailed, StageReport, stage
from primerlake.jobs.silver import build_silver
from primerlake.plans.curated import CurationConfig
from primerlake.sources.lake import Lake
from primerlake.sources.tables import Source
from primerlake.streaming.consumer import COUNTERS, Consumer


class RunFailed(LakeError):
    """Raised when a stage fails and aborts the run. `reports` ends with the failed stage."""

    def __init__(self, reports: list[StageReport]):
        super().__init__(f"The run stopped at {reports[-1].stage}: {reports[-1].error}")
        self.reports = reports


def ingest_stream(
    lake: Lake,
    messages_df: DataFrame,
    run_time: datetime | None = None,
    source: str = MESSAGES,
) -> StageReport:
    """Run the message consumer as a pipeline stage."""
    with stage("consume") as report:
        result = Consumer(lake, source).run(messages_df, run_time)
        report.appends, report.appended_rows = result.appends, result.validos
        report.figures.update({name: getattr(result, name) for name in COUNTERS})
        report.figures["out_of_order"] = result.out_of_order
        report.figures["messages_per_second"] = int(result.messages_per_second)
    return report


def run_all(
    lake: Lake,
    manifest: Mapping[str, Source],
    messages_df: DataFrame,
    run_time: datetime | None = None,
    curation: CurationConfig | None = None,
    database: str = DATABASE,
) -> list[StageReport]:
    """Run batch ingest, stream ingest, Silver and Gold, stopping at the first failure.

    All stages share one `run_time`, so a run that crosses midnight still writes to a single date.
    To recover from a failure, rerun it: snapshots are overwritten and ingestion is idempotent.
    """
    run_time = to_naive_utc(run_time)
    curation = curation or CurationConfig()
    reports: list[StageReport] = []
    try:
        reports.append(ingest_bronze(lake, manifest, run_time))
        reports.append(ingest_stream(lake, messages_df, run_time))
        reports.append(build_silver(lake, run_time, curation))
        reports.append(build_gold(lake, run_time, curation.year, database))
    except StageFailed as exc:
        raise RunFailed([*reports, exc.report]) from exc
    return reports
