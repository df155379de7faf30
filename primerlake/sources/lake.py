"""Access to the tables of a data lake under one root directory on any Hadoop file system."""

from __future__ import annotations

from pyspark.sql import SparkSession

from primerlake.session import scratch_path
from primerlake.sources.layout import (
    BRONZE,
    CONTROL,
    GOLD,
    QUARANTINE,
    SILVER,
    Area,
    validate_name,
)
from primerlake.sources.logs import BatchLog
from primerlake.sources.snapshots import SnapshotTable


class Lake:
    """Stateless handle to a data lake. All state from previous runs is stored under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        if not self.root:
            raise ValueError("A lake needs a root folder of its own.")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Return a new, empty lake in the cluster's shared directory."""
        return cls(spark, scratch_path(spark, "lake"))

    def table(self, area: Area, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, self.root, area, name)

    def bronze(self, name: str) -> SnapshotTable:
        return self.table(BRONZE, name)

    def silver(self, name: str) -> SnapshotTable:
        return self.table(SILVER, name)

    def gold(self, name: str) -> SnapshotTable:
        return self.table(GOLD, name)

    def quarantine(self, name: str) -> SnapshotTable:
        return self.table(QUARANTINE, name)

    def log(
        self, area: Area, name: str, schema: str, producer: str | None = None
    ) -> BatchLog:
        return BatchLog(self.spark, self.root, area, name, schema, producer)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/{CONTROL.name}/checkpoints/{validate_name(stream_name)}"
