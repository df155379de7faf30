"""Readers for source tables outside the lake."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from primerlake.domain import BATCH_SOURCES
from primerlake.session import run_in_parallel
from primerlake.sources.files import FileSystemClient

# By default, a file stream silently skips files over a week older than the newest it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Source:
    """A data source for `spark.read`: files in any format, or a named connector table."""

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the entire source using its own schema."""
        return (
            spark.read.format(self.format).options(**self.options).load(self.location)
        )

    def stream(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the source's files as a stream. Pass `schema` if the folder may still be empty."""
        location = self.location
        if FileSystemClient(spark).is_file(location):
            # File streams require a directory or glob, so convert a single file path to a glob.
            folder, separator, name = location.rpartition("/")
            location = f"{folder}{separator}{{{name}}}"
        reader = spark.readStream.format(self.format).schema(
            schema or self.read(spark).schema
        )
        return (
            reader.options(**NO_FILE_AGE_LIMIT_OPTIONS)
            .options(**self.options)
            .load(location)
        )


def parquet_source(folder: str, table: str) -> Source:
    """Return a source for `<folder>/<table>.parquet`, which may be a file or a directory."""
    return Source(f"{str(folder).rstrip('/')}/{table}.parquet")


def parquet_manifest(
    folder: str, tables: Iterable[str] = BATCH_SOURCES
) -> dict[str, Source]:
    """Map each table name to its Parquet source in `folder`. Defaults to the batch sources."""
    return {table: parquet_source(folder, table) for table in tables}


def read_sources(
    spark: SparkSession, manifest: Mapping[str, Source]
) -> dict[str, DataFrame]:
    """Load every source in a manifest, listing files and reading schemas concurrently."""
    dfs = run_in_parallel(
        spark, [partial(source.read, spark) for source in manifest.values()]
    )
    return dict(zip(manifest, dfs, strict=True))
