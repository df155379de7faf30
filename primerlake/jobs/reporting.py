"""Job metrics and reporting: row counts, bytes written, reconciliation, duration and status."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from primerlake.errors import ReconciliationError, LakeError
from primerlake.session import create_local_df
from primerlake.sources.logs import PendingAppend
from primerlake.sources.snapshots import WriteResult

logger = logging.getLogger(__name__)

SUCCEEDED = "SUCESSO"
FAILED = "FALHA"

WRITE_RESULT_SCHEMA = (
    "stage string, area string, table_name string, day date, expected_rows bigint, "
    "written_rows bigint, written_columns bigint, size_bytes bigint, seconds double, status string"
)
STAGE_SCHEMA = (
    "stage_no bigint, stage string, written_rows bigint, reconciled boolean, seconds double, "
    "status string, error string"
)


@dataclass
class StageReport:
    """Metrics for one stage, updated as it runs so that a failure still reports its progress."""

    stage: str
    receipts: list[WriteResult] = field(default_factory=list)
    appends: list[PendingAppend] = field(default_factory=list)
    appended_rows: int = 0
    scanned_rows: dict[str, int] = field(default_factory=dict)
    diverged: bool = False
    figures: dict[str, object] = field(default_factory=dict)
    seconds: float = 0.0
    error: str | None = None

    @property
    def written_rows(self) -> int:
        return self.appended_rows + sum(result.written_rows for result in self.receipts)

    @property
    def size_bytes(self) -> int:
        return sum(result.size_bytes for result in self.receipts)

    @property
    def reconciled(self) -> bool:
        """Whether every snapshot and batch that was read back had the expected row count."""
        writes = [*self.receipts, *self.appends]
        return not self.diverged and all(
            w.written_rows == w.expected_rows for w in writes
        )

    @property
    def status(self) -> str:
        return SUCCEEDED if self.error is None else FAILED

    def __str__(self) -> str:
        lines = [
            f"{self.stage}: {self.status}, {self.written_rows} rows in {self.seconds:.1f} s"
        ]
        if self.receipts:
            lines += [*map(str, self.receipts), f"bytes written: {self.size_bytes}"]
        lines += [f"{name}: {value}" for name, value in self.figures.items()]
        if self.error:
            lines.append(f"error: {self.error}")
        return "\n  ".join(lines)


class StageFailed(LakeError):
    """Raised when a stage fails. The cause is chained, and `report` holds the partial progress."""

    def __init__(self, report: StageReport):
        super().__init__(f"{report.stage} failed: {report.error}")
        self.report = report


@contextmanager
def stage(name: str) -> Iterator[StageReport]:
    """Time and log the enclosed block, wrapping any `Exception` in `StageFailed`."""
    report = StageReport(name)
    start_time = time.perf_counter()
    try:
        yield report
    except Exception as exc:
        report.error = str(exc) or type(exc).__name__
        report.diverged = isinstance(exc, ReconciliationError)
        raise StageFailed(report) from exc
    except BaseException:
        report.error = "interrupted"
        raise
    finally:
        report.seconds = time.perf_counter() - start_time
        logger.log(
            logging.INFO if report.error is None else logging.ERROR, "%s", report
        )


def build_write_summary(spark: SparkSession, *reports: StageReport) -> DataFrame:
    """Return one row per snapshot written by the given stages."""
    rows = [
        (
            report.stage,
            result.table.area.name,
            result.table.name,
            result.day,
            result.expected_rows,
            result.written_rows,
            result.written_columns,
            result.size_bytes,
            result.seconds,
            result.status,
        )
        for report in reports
        for result in report.receipts
    ]
    return create_local_df(spark, rows, WRITE_RESULT_SCHEMA)


def build_stage_summary(
    spark: SparkSession, reports: Iterable[StageReport]
) -> DataFrame:
    """Return one row per stage, in execution order."""
    rows = [
        (stage_no, r.stage, r.written_rows, r.reconciled, r.seconds, r.status, r.error)
        for stage_no, r in enumerate(reports, start=1)
    ]
    return create_local_df(spark, rows, STAGE_SCHEMA)
