"""Look up already logged event ids for deduplication, at a cost that scales with batch size.

Ids from older batches are copied into a table bucketed by id. Only the incoming batch is shuffled
for the join, and a small batch reads only the Parquet pages that may contain its ids. The most
recent batches, bounded in count and size, are scanned directly from the log.

The table is only an index. It holds only committed ids and tolerates duplicates, so a partial
write needs no rollback, and it can always be rebuilt from the log.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primerlake.operators.copies import filter_by_keys
from primerlake.sources.catalog import quote_sql_literal
from primerlake.sources.commits import CommitLog
from primerlake.sources.files import FileSystemClient
from primerlake.sources.lake import Lake
from primerlake.sources.layout import CONTROL
from primerlake.sources.logs import Batch, BatchLog, batch_number

MAX_RECENT_BATCHES = 16
MAX_RECENT_BYTES = 64 * 1024 * 1024
# Each append adds a file to every bucket, so the index is rebuilt after this many appends.
MAX_ADDITIONS = 32
LOG_BYTES_PER_BUCKET = 256 * 1024 * 1024
MAX_LISTED_ID_BYTES = 100_000


class IndexGeneration(NamedTuple):
    """One generation of the index, with the last batch number covered by each of its writes."""

    path: str
    buckets: int
    covered: Sequence[int]


class SeenIdStore:
    """A deduplication index over a log's id column. Ids never expire."""

    def __init__(self, lake: Lake, log: BatchLog, id_column: str):
        self._spark = lake.spark
        self._log = log
        self._identity = id_column
        self._files = FileSystemClient(lake.spark)
        self._commits = CommitLog(self._files, lake.root)
        self._path = f"{lake.root}/{CONTROL.name}/seen_ids/{log.name}"

    def among(
        self, ids: DataFrame, id_bytes: int, batches: Sequence[Batch]
    ) -> DataFrame:
        """Return the `ids` already present in `batches`, which must be a prefix of the log.

        `id_bytes` is the measured size of `ids`. The result may contain duplicates.
        """
        index = self._refreshed(batches)
        recent_df = self._log.read_batches(batches[index.covered[-1] if index else 0 :])
        recent_matches = filter_by_keys(recent_df.select(self._identity), ids, id_bytes)
        if not index:
            return recent_matches
        with self._registered(index) as table_name:
            indexed_ids = (
                self._spark.table(table_name)
                .filter(F.col("batch") <= len(batches))
                .drop("batch")
            )
        if id_bytes <= MAX_LISTED_ID_BYTES:
            id_values = [value for (value,) in ids.collect()]
            return recent_matches.union(
                indexed_ids.filter(F.col(self._identity).isin(id_values))
            )
        bucketed_ids = (
            ids.distinct()
            .repartition(index.buckets, self._identity)
            .hint("shuffle_hash")
        )
        return recent_matches.union(
            indexed_ids.join(bucketed_ids, self._identity, "left_semi")
        )

    def _refreshed(self, batches: Sequence[Batch]) -> IndexGeneration | None:
        """Return the index, updating it if the unindexed batches exceed the count or size limit."""
        index = self._newest()
        unindexed = batches[index.covered[-1] if index else 0 :]
        if (
            len(unindexed) <= MAX_RECENT_BATCHES
            and self._log.size_bytes(unindexed) <= MAX_RECENT_BYTES
        ):
            return index
        if index and len(index.covered) < MAX_ADDITIONS:
            return self._add(index, unindexed)
        min_buckets = 1 + self._log.size_bytes(batches) // LOG_BYTES_PER_BUCKET
        num_buckets = max(self._spark.sparkContext.defaultParallelism, min_buckets)
        path = f"{self._path}/{len(batches):010d}.{uuid.uuid4().hex[:8]}.{num_buckets}"
        rebuilt_index = self._add(IndexGeneration(path, num_buckets, []), batches)
        if index:
            self._commits.set_aside(index.path)
        return rebuilt_index

    def _newest(self) -> IndexGeneration | None:
        markers = [
            path.split("/") for path in self._files.find(self._path, "*/_covers/[0-9]*")
        ]
        if not markers:
            return None
        latest_generation = markers[-1][0]
        covered = [
            int(last_batch)
            for generation, _, last_batch in markers
            if generation == latest_generation
        ]
        return IndexGeneration(
            f"{self._path}/{latest_generation}",
            int(latest_generation.split(".")[-1]),
            covered,
        )

    def _add(self, index: IndexGeneration, batches: Sequence[Batch]) -> IndexGeneration:
        entries_df = self._log.read_batches(batches).select(
            self._identity, batch_number()
        )
        with self._registered(index) as table_name:
            entries_df.repartition(index.buckets, self._identity).write.insertInto(
                table_name
            )
        self._files.touch(f"{index.path}/_covers/{batches[-1].number:010d}")
        return index._replace(covered=[*index.covered, batches[-1].number])

    @contextmanager
    def _registered(self, index: IndexGeneration) -> Iterator[str]:
        """Temporarily register the index as a table, since Spark bucketing requires the catalog."""
        table_name = f"seen_ids_{uuid.uuid4().hex}"
        id_column = f"`{self._identity}`"
        self._spark.sql(
            f"CREATE TABLE {table_name} ({id_column} STRING, batch BIGINT) USING parquet"
            f" CLUSTERED BY ({id_column}) SORTED BY ({id_column}) INTO {index.buckets} BUCKETS"
            f" LOCATION {quote_sql_literal(self._files.qualified(index.path))}"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")
