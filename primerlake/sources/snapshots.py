"""Tables stored as one full snapshot per UTC day.

A snapshot is marked complete only after it is written, read back and reconciled by row count.
A rerun is staged and validated separately before it replaces that day's partition. Readers only
see complete snapshots, so the last good one stays available if a load or its reconciliation fails.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from primerlake.errors import ReconciliationError, MissingInput
from primerlake.operators.reshape import union_all
from primerlake.session import run_in_parallel
from primerlake.sources.commits import SUCCESS_MARKER, CommitLog
from primerlake.sources.files import FileSystemClient, group_by_base_path
from primerlake.sources.layout import Area, table_path

RECONCILED = "OK"
DIVERGED = "DIVERGIU"


@dataclass(frozen=True)
class WriteResult:
    """Metrics for one snapshot write, including the expected and stored row counts."""

    table: SnapshotTable
    day: date
    folder: str
    expected_rows: int
    written_rows: int
    written_columns: int
    size_bytes: int
    seconds: float

    @property
    def status(self) -> str:
        return RECONCILED if self.written_rows == self.expected_rows else DIVERGED

    def __str__(self) -> str:
        return f"{self.table}: {self.written_rows} of {self.expected_rows} rows, {self.status}"


class SnapshotTable:
    """A table of daily snapshots under `<root>/<area>/<name>/<day column>=<day>`."""

    def __init__(self, spark: SparkSession, root: str, area: Area, name: str):
        self.spark = spark
        self.area = area
        self.name = name
        self.path = table_path(root, area, name)
        self.day_column = area.day_column
        self._files = FileSystemClient(spark)
        self.commits = CommitLog(self._files, root)

    def __str__(self) -> str:
        return f"{self.area.name}/{self.name}"

    def folder(self, day: date) -> str:
        return f"{self.path}/{self.day_column}={day:%Y-%m-%d}"

    def days(self) -> list[date]:
        """List the days with a complete snapshot, oldest first, without reading data files."""
        return list(self._snapshots())

    def folders(self) -> list[str]:
        return list(self._snapshots().values())

    def has(self, day: date) -> bool:
        return day in self._snapshots()

    def exists(self) -> bool:
        return bool(self.days())

    def why_missing(self) -> str:
        return f"{self} has no complete snapshot; run {self.area.producer} first."

    def newest_day(self, as_of: date | None = None) -> date:
        """Return the latest day with a complete snapshot, on or before `as_of` if given."""
        return self._newest_of(self.days(), as_of)

    def read(self, day: date | None = None) -> DataFrame:
        """Read only the snapshot for `day` (default: latest), with no fallback to other days."""
        snapshots = self._snapshots()
        if day is not None and day not in snapshots:
            raise MissingInput(f"{self} has no complete snapshot of {day}.")
        return self.spark.read.parquet(snapshots[day or self._newest_of(snapshots)])

    def history(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the complete snapshots for `days` (default: all), including the day column."""
        folders = [
            path
            for day, path in self._snapshots().items()
            if days is None or day in days
        ]
        if not folders:
            raise MissingInput(self.why_missing())
        return read_folders(self.spark, folders)

    def as_of_each(self, days: Sequence[date]) -> DataFrame:
        """Read the latest snapshot as of each of `days`, setting the day column to that day."""
        available_days, days_by_snapshot = self.days(), {}
        for day in days:
            days_by_snapshot.setdefault(
                self._newest_of(available_days, day), []
            ).append(day.isoformat())
        map_args = []
        for day, as_of_days in days_by_snapshot.items():
            map_args += [
                F.lit(day.isoformat()).cast("date"),
                F.lit(as_of_days).cast("array<date>"),
            ]
        as_of_days = F.create_map(map_args)[F.col(self.day_column).cast("date")]
        return self.history(list(days_by_snapshot)).withColumn(
            self.day_column, F.explode(as_of_days)
        )

    def write(self, rows: DataFrame, day: date) -> WriteResult:
        """Write and commit `rows` as the snapshot for `day`, replacing any existing one."""
        result = self.stage(rows, day)
        commit([result])
        return result

    def stage(self, rows: DataFrame, day: date) -> WriteResult:
        """Write and read back the snapshot for `day`. Readers cannot see it until `commit`."""
        start_time = time.perf_counter()
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        self.commits.recover(self.path)
        folder = self.folder(day)
        if self._files.exists(f"{folder}/{SUCCESS_MARKER}"):
            folder = self.commits.staging_for(folder)
        self.commits.set_aside(folder)
        _unmarked(observed_df).parquet(folder)
        written_df = self.spark.read.schema(rows.schema).parquet(folder)
        return WriteResult(
            table=self,
            day=day,
            folder=folder,
            expected_rows=observation.get["rows"],
            written_rows=count_parquet_rows(written_df),
            written_columns=len(written_df.columns),
            size_bytes=self._files.data_bytes(folder),
            seconds=time.perf_counter() - start_time,
        )

    def backfill(
        self, rows: DataFrame, day: Column, expected_rows: dict[date, int]
    ) -> None:
        """Write snapshots for multiple days in one pass, partitioned by the `day` expression."""
        if not expected_rows:
            return
        self.commits.recover(self.path)
        dated_df = rows.withColumn(self.day_column, day)
        staging_path = self.commits.staging_for(self.path)
        _unmarked(dated_df).partitionBy(self.day_column).parquet(staging_path)
        written_df = self.spark.read.schema(dated_df.schema).parquet(staging_path)
        written_rows = dict(written_df.groupBy(self.day_column).count().collect())
        if written_rows != expected_rows:
            raise ReconciliationError(
                f"{self} should hold {expected_rows} but holds {written_rows}."
            )
        folders = map(self.folder, written_rows)
        self.commits.commit(
            {path: staging_path + path.removeprefix(self.path) for path in folders}
        )

    def _snapshots(self) -> dict[date, str]:
        """Map each day to the path of its complete snapshot, oldest first."""
        in_flight = self.commits.under_way(self.path)
        markers = self._files.find(self.path, f"{self.day_column}=*/{SUCCESS_MARKER}")
        folders = [
            *(f"{self.path}/{path.split('/')[0]}" for path in markers),
            *in_flight.values(),
        ]
        by_day = {
            date.fromisoformat(folder.rpartition("=")[2]): folder for folder in folders
        }
        return dict(sorted(by_day.items()))

    def _newest_of(self, days: Iterable[date], as_of: date | None = None) -> date:
        latest_day = max(
            (day for day in days if as_of is None or day <= as_of), default=None
        )
        if latest_day is None:
            raise MissingInput(
                f"By {as_of}, {self.why_missing()}" if as_of else self.why_missing()
            )
        return latest_day


def commit(results: Sequence[WriteResult]) -> None:
    """Commit staged snapshots together. Nothing is committed if any fails to reconcile."""
    mismatches = [str(result) for result in results if result.status != RECONCILED]
    if mismatches:
        raise ReconciliationError(
            "Stored rows do not reconcile: " + "; ".join(mismatches)
        )
    if results:
        results[0].table.commits.commit(
            {r.table.folder(r.day): r.folder for r in results}
        )


def require_tables(tables: Iterable) -> None:
    """Raise if any snapshot tables or logs are missing, listing each and its producer stage."""
    missing = [table.why_missing() for table in tables if not table.exists()]
    if missing:
        raise MissingInput(" ".join(missing))


def read_latest_snapshots(tables: Sequence[SnapshotTable]) -> list[DataFrame]:
    """Read the latest snapshot of each table in parallel."""
    require_tables(tables)
    return run_in_parallel(tables[0].spark, [table.read for table in tables])


def read_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read Parquet folders into one DataFrame, including their partition columns."""
    return union_all(
        spark.read.options(basePath=base_path, mergeSchema=len(paths) > 1).parquet(
            *paths
        )
        for base_path, paths in group_by_base_path(folders).items()
    )


def count_parquet_rows(table: DataFrame) -> int:
    """Count a Parquet table's rows. Only footers are read, so a single file needs no shuffle."""
    return (table.coalesce(1) if len(table.inputFiles()) == 1 else table).count()


def _unmarked(rows: DataFrame) -> DataFrameWriter:
    """Return a writer with success markers disabled, so only `commit` marks output complete."""
    return rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
