"""Append-only tables with exactly-once batch writes.

`foreachBatch` may retry a batch after a failure, so each attempt appends Parquet files to its own
partitions, `data_processamento=<day>/lote=<attempt>`, reads them back, and then writes an empty
marker to `_commits`. Readers only see committed attempts, and a committed batch is never
rewritten. Compaction merges old partitions into segments, which store the day and batch as
columns, to limit file counts and listing costs. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from primerlake.errors import ReconciliationError, MissingInput
from primerlake.operators.reshape import union_all
from primerlake.session import create_local_df
from primerlake.sources.commits import CommitLog
from primerlake.sources.files import FileSystemClient, group_by_base_path
from primerlake.sources.layout import PROCESSING_DAY, Area, validate_name, table_path
from primerlake.sources.segments import COMPACTED_DIR, Manifest, Segment
from primerlake.sources.snapshots import read_folders
from primerlake.sources.tables import Source

COMMITS_DIR = "_commits"
STREAMED_DIR = "_streamed"
BATCH_COLUMN = "lote"
FULL_SNAPSHOT_INTERVAL = 32
COMPACTED_FILE_BYTES = 256 * 1024 * 1024


class Batch(NamedTuple):
    """A committed batch: its 1-based sequence number, idempotency key and attempt ID."""

    number: int
    key: str
    attempt: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}.{self.key}.{self.attempt}"

    @classmethod
    def named(cls, name: str) -> Batch:
        number, key, attempt = name.split(".")
        return cls(int(number), key, attempt)


class PendingAppend(NamedTuple):
    """A staged batch, with its expected row count and the count read back from storage."""

    log: BatchLog
    batch: Batch
    expected_rows: int
    written_rows: int

    def __str__(self) -> str:
        return f"{self.log}: {self.written_rows} of {self.expected_rows} rows"


def batch_number() -> Column:
    """Extract the batch sequence number from the batch column."""
    return F.substring_index(BATCH_COLUMN, ".", 1).cast("bigint")


def commit_appends(appends: Sequence[PendingAppend]) -> None:
    """Commit staged batches. Nothing is committed if any row count fails to reconcile."""
    mismatches = [
        str(append) for append in appends if append.written_rows != append.expected_rows
    ]
    if mismatches:
        raise ReconciliationError(
            "Stored rows do not reconcile: " + "; ".join(mismatches)
        )
    for append in appends:
        append.log.mark_committed(append.batch)


class BatchLog:
    """An append-only table under `<root>/<area>/<name>` with the columns of `schema`."""

    day_column = PROCESSING_DAY

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        area: Area,
        name: str,
        schema: str,
        producer: str | None = None,
    ):
        self.spark = spark
        self.area = area
        self.name = name
        self.path = table_path(root, area, name)
        self.columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, {PROCESSING_DAY} date, {BATCH_COLUMN} string"
        self._producer = producer or area.producer
        self._files = FileSystemClient(spark)
        self._commits = CommitLog(self._files, root)

    def __str__(self) -> str:
        return f"{self.area.name}/{self.name}"

    def batches(self) -> list[Batch]:
        """Return the committed batches, oldest first."""
        return committed_batches(self._files, self.path)

    def find(self, key: str) -> Batch | None:
        return next((batch for batch in self.batches() if batch.key == key), None)

    def exists(self) -> bool:
        return bool(self.batches())

    def why_missing(self) -> str:
        return f"{self} has no committed batch; run {self._producer} first."

    def append(self, df: DataFrame, key: str, day: date | Column) -> Batch:
        """Idempotently commit `df` as batch `key`. An empty DataFrame writes no data files."""
        if batch := self.find(key):
            return batch
        staged = self.stage(df, key, day)
        commit_appends([staged])
        return staged.batch

    def stage(
        self,
        df: DataFrame,
        key: str,
        day: date | Column,
        expected_rows: int | None = None,
    ) -> PendingAppend:
        """Write batch `key` unless it is already committed, then count its stored rows.

        The count is reconciled on commit against `expected_rows`, by default the input row count.
        """
        committed = self.batches()
        batch = next((batch for batch in committed if batch.key == key), None)
        if batch is None:
            batch = Batch(len(committed) + 1, validate_name(key), uuid.uuid4().hex[:8])
            observation = Observation()
            self._write(
                df.observe(observation, F.count("*").alias("rows")),
                F.lit(batch.name),
                day,
            )
            expected_rows = (
                observation.get["rows"] if expected_rows is None else expected_rows
            )
        elif expected_rows is None:
            expected_rows = df.count()
        return PendingAppend(
            self, batch, expected_rows, self.read_batches([batch]).count()
        )

    def append_each(self, df: DataFrame, key: Column, day: Column) -> list[Batch]:
        """Commit one new batch per distinct value of `key`, in key order, with a single write."""
        row_counts = sorted(df.groupBy(key).count().collect())
        attempt = uuid.uuid4().hex[:8]
        if not row_counts:
            return []
        numbered = enumerate(row_counts, len(self.batches()) + 1)
        expected = {
            Batch(number, validate_name(name), attempt): n
            for number, (name, n) in numbered
        }
        map_args = [
            F.lit(value) for batch in expected for value in (batch.key, batch.name)
        ]
        self._write(df, F.create_map(map_args)[key], day)
        actual = dict(
            self.read_batches(list(expected)).groupBy(BATCH_COLUMN).count().collect()
        )
        commit_appends(
            [
                PendingAppend(self, b, n, actual.get(b.name, 0))
                for b, n in expected.items()
            ]
        )
        return list(expected)

    def mark_committed(self, batch: Batch) -> None:
        self._files.touch(f"{self.path}/{COMMITS_DIR}/{batch.name}")

    def read(self, all_columns: bool = False) -> DataFrame:
        """Read all committed rows with their day and batch. Raise if no batch is committed.

        Columns are matched by name and are null in batches that lack them. With `all_columns`,
        schemas are merged from the Parquet footers to include undeclared columns.
        """
        return self.read_batches(self._existing_batches(), all_columns)

    def read_if_any(self) -> DataFrame:
        """Read all committed rows, or return an empty DataFrame if no batch is committed."""
        return self.read_batches(self.batches())

    def read_batches(
        self, batches: Sequence[Batch], all_columns: bool = False
    ) -> DataFrame:
        """Read the given batches, or return an empty DataFrame if `batches` is empty."""
        folders = batch_folders(self._files, self.path, batches)
        df = self._read_folders(folders, all_columns)
        if not any(
            folder.startswith(f"{self.path}/{COMPACTED_DIR}/") for folder in folders
        ):
            return df
        first, last = min(batches), max(batches)
        if len(batches) > last.number - first.number:
            return df.filter(F.col(BATCH_COLUMN).between(first.name, last.name))
        return df.filter(F.col(BATCH_COLUMN).isin([batch.name for batch in batches]))

    def size_bytes(self, batches: Sequence[Batch]) -> int:
        """Return the total size of the files that must be opened to read `batches`."""
        return sum(
            map(self._files.data_bytes, batch_folders(self._files, self.path, batches))
        )

    def stream(self) -> DataFrame:
        """Stream the currently committed batches. A checkpoint skips those already processed.

        Checkpoints track file paths, so streams only read segments created before the first
        stream. After that, a batch is not compacted until `mark_streamed` marks it as consumed.
        """
        batches = self._existing_batches()
        manifest = Manifest.of(self._files, self.path)
        segments_path = f"{self.path}/{STREAMED_DIR}/segments.json"
        if not self._files.exists(segments_path):
            self.retire_merged()
            self._files.write_text(
                segments_path, json.dumps([s.name for s in manifest.segments])
            )
        active = {
            _batch_name(folder)
            for folder in _list_active_folders(self._files, self.path, manifest)
        }
        names = ",".join(
            b.name for b in batches if b.name in active or b is batches[-1]
        )
        batch_glob = f"{self.path}/{PROCESSING_DAY}=*/{BATCH_COLUMN}={{{names}}}"
        sources = [Source(batch_glob, options={"basePath": self.path})]
        if segments := ",".join(json.loads(self._files.read_text(segments_path))):
            sources.append(Source(f"{self.path}/{COMPACTED_DIR}/{{{segments}}}"))
        return union_all(
            source.stream(self.spark, self._stored_schema) for source in sources
        )

    def mark_streamed(self, batch: Batch) -> None:
        """Record that every stream reading this log has consumed all batches through `batch`."""
        self._files.touch(f"{self.path}/{STREAMED_DIR}/{batch.number:010d}")

    def batches_since_compaction(self) -> int:
        return len(self._files.find(f"{self.path}/{COMMITS_DIR}", "[0-9]*"))

    def compact(self, predicate: Column | None = None) -> int:
        """Compact the batch folders whose rows all match `predicate` and return their row count.

        The output's row count and checksum are verified before a single manifest write swaps it
        in, so readers see either the old files or the new ones after a failure. The old files
        are retained for in-flight reads until `retire_merged` or the next compaction.
        """
        self.retire_merged()
        manifest = Manifest.of(self._files, self.path)
        batches = self.batches()
        folders = self._mergeable(manifest, batches, predicate)
        segments, row_count = manifest.segments, 0
        if folders:
            batch_numbers = [
                Batch.named(_batch_name(folder)).number for folder in folders
            ]
            segments = (
                *segments,
                Segment(uuid.uuid4().hex, min(batch_numbers), max(batch_numbers)),
            )
            row_count = self._merge(
                folders, f"{self.path}/{COMPACTED_DIR}/{segments[-1].name}"
            )
        if folders or len(batches) > len(manifest.batches):
            merged = tuple(folder.removeprefix(f"{self.path}/") for folder in folders)
            manifest = Manifest(
                segments, tuple(batch.name for batch in batches), merged
            )
            self._files.write_text(manifest.path(self.path), json.dumps(manifest))
        markers = set(self._files.find(f"{self.path}/{COMMITS_DIR}", "[0-9]*")) & set(
            manifest.batches
        )
        self._commits.set_aside(
            *(f"{self.path}/{COMMITS_DIR}/{name}" for name in markers)
        )
        return row_count

    def retire_merged(self) -> None:
        """Move the folders superseded by the latest compaction out of the log."""
        manifest = Manifest.of(self._files, self.path)
        active_days = {
            p.split("/")[-2]
            for p in _list_active_folders(self._files, self.path, manifest)
        }
        compacted_days = {
            folder.split("/")[0] for folder in manifest.merged
        } - active_days
        self._commits.set_aside(
            *(f"{self.path}/{p}" for p in (*compacted_days, *manifest.merged))
        )

    def _merge(self, folders: Sequence[str], target_path: str) -> int:
        source_df = self._read_folders(folders, all_columns=True)
        total_bytes = sum(map(self._files.data_bytes, folders))
        file_count = min(
            math.ceil(total_bytes / COMPACTED_FILE_BYTES), len(source_df.inputFiles())
        )
        source_df.coalesce(file_count).write.parquet(target_path)
        before = _checksum(source_df)
        after = _checksum(self.spark.read.parquet(target_path))
        if before != after:
            raise ReconciliationError(
                f"{self}: rows and checksum {before} were compacted into {after}."
            )
        return after[0]

    def _mergeable(
        self, manifest: Manifest, batches: list[Batch], predicate: Column | None
    ) -> list[str]:
        if self._files.exists(f"{self.path}/{STREAMED_DIR}"):
            streamed_markers = self._files.find(f"{self.path}/{STREAMED_DIR}", "[0-9]*")
            batches = batches[: max(map(int, streamed_markers), default=0)]
        names = {batch.name for batch in batches}
        active = _list_active_folders(self._files, self.path, manifest)
        folders = [folder for folder in active if _batch_name(folder) in names]
        if predicate is None:
            return folders
        ineligible_df = self._read_folders(folders).filter(~predicate.eqNullSafe(True))
        partitions = (
            ineligible_df.select(PROCESSING_DAY, BATCH_COLUMN).distinct().collect()
        )
        excluded = {
            f"{self.path}/{PROCESSING_DAY}={day}/{BATCH_COLUMN}={name}"
            for day, name in partitions
        }
        return [folder for folder in folders if folder not in excluded]

    def _write(self, df: DataFrame, batch_name: Column, day: date | Column) -> None:
        day = F.lit(f"{day:%Y-%m-%d}") if isinstance(day, date) else day
        output_df = df.withColumns({PROCESSING_DAY: day, BATCH_COLUMN: batch_name})
        output_df.write.mode("append").partitionBy(
            PROCESSING_DAY, BATCH_COLUMN
        ).parquet(self.path)

    def _read_folders(
        self, folders: Sequence[str], all_columns: bool = False
    ) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], self._stored_schema)
        if all_columns:
            return union_all(
                [self._read_folders([]), read_folders(self.spark, folders)]
            )
        groups = group_by_base_path(folders)
        read_specs = [
            ({"basePath": self.path}, groups.pop(self.path, [])),
            ({}, list(groups)),
        ]
        return union_all(
            self.spark.read.schema(self._stored_schema)
            .options(**options)
            .parquet(*paths)
            for options, paths in read_specs
            if paths
        )

    def _existing_batches(self) -> list[Batch]:
        batches = self.batches()
        if not batches:
            raise MissingInput(self.why_missing())
        return batches


class UpsertTable:
    """A merge-on-read table with one current row per key, backed by a log of changed rows.

    A full snapshot is written every `full_every` batches, which bounds the batches a read scans.
    """

    def __init__(
        self,
        log: BatchLog,
        keys: Sequence[str],
        full_every: int = FULL_SNAPSHOT_INTERVAL,
    ):
        self.log = log
        self.keys = list(keys)
        self._full_every = full_every

    def read(self) -> DataFrame:
        """Return the latest row for each key. The result is empty before the first upsert."""
        batches = self.log.batches()
        snapshot_index = max(len(batches) - 1, 0) // self._full_every * self._full_every
        versions = self.log.read_batches(batches[snapshot_index:])
        if len(batches) - snapshot_index <= 1:
            return versions.select(*self.log.columns)
        return self._newest(versions)

    def upsert(self, updates: DataFrame, key: str, day: date) -> Batch:
        """Upsert the rows in `updates`. Idempotent for a given batch `key`."""
        updates = updates.select(*self.log.columns)
        batch_count = len(self.log.batches())
        if batch_count and batch_count % self._full_every == 0:
            current = self.read().withColumn(BATCH_COLUMN, F.lit(0))
            updates = self._newest(
                current.unionByName(updates.withColumn(BATCH_COLUMN, F.lit(1)))
            )
        return self.log.append(updates, key, day)

    def _newest(self, versions: DataFrame) -> DataFrame:
        value_columns = [name for name in self.log.columns if name not in self.keys]
        latest_values = [
            F.max_by(name, BATCH_COLUMN).alias(name) for name in value_columns
        ]
        return (
            versions.groupBy(*self.keys).agg(*latest_values).select(*self.log.columns)
        )


def committed_batches(fs: FileSystemClient, path: str) -> list[Batch]:
    """Return the committed batches of the log at `path`, oldest first."""
    names = {
        *fs.find(f"{path}/{COMMITS_DIR}", "[0-9]*"),
        *Manifest.of(fs, path).batches,
    }
    return sorted(map(Batch.named, names))


def batch_folders(
    fs: FileSystemClient, path: str, batches: Sequence[Batch]
) -> list[str]:
    """Return the folders containing `batches`. Segments may also contain other batches."""
    if not batches:
        return []
    manifest = Manifest.of(fs, path)
    batch_names = {batch.name for batch in batches}
    first = min(batches).number
    last = max(batches).number
    segments = [s for s in manifest.segments if s.first <= last and first <= s.last]
    active = [
        p
        for p in _list_active_folders(fs, path, manifest)
        if _batch_name(p) in batch_names
    ]
    return [
        *(f"{path}/{COMPACTED_DIR}/{segment.name}" for segment in segments),
        *active,
    ]


def _list_active_folders(
    fs: FileSystemClient, path: str, manifest: Manifest
) -> list[str]:
    folders = fs.find(path, f"{PROCESSING_DAY}=*/{BATCH_COLUMN}=*")
    return [
        f"{path}/{folder}"
        for folder in sorted(set(folders).difference(manifest.merged))
    ]


def _batch_name(folder: str) -> str:
    return folder.rpartition("=")[2]


def _checksum(df: DataFrame) -> tuple:
    return tuple(
        df.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
    )
