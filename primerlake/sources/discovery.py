"""Table discovery based only on the lake's directory structure."""

from __future__ import annotations

from typing import NamedTuple

from primerlake.sources.files import FileSystemClient
from primerlake.sources.lake import Lake
from primerlake.sources.layout import SAFE_NAME_PATTERN, PROCESSING_DAY, Area
from primerlake.sources.logs import batch_folders, committed_batches


class DiscoveredTable(NamedTuple):
    """`folders` lists all completed writes. `current` is the latest snapshot, or an entire log."""

    name: str
    day_column: str
    folders: list[str]
    current: list[str]


def find_tables(lake: Lake, area: Area) -> list[DiscoveredTable]:
    """List the snapshot tables and batch logs in `area` that have committed writes."""
    fs, tables = FileSystemClient(lake.spark), []
    for name in filter(
        SAFE_NAME_PATTERN.fullmatch, fs.find(f"{lake.root}/{area.name}", "*")
    ):
        table = lake.table(area, name)
        batches = committed_batches(fs, table.path)
        if batches:
            folders = batch_folders(fs, table.path, batches)
            tables.append(DiscoveredTable(name, PROCESSING_DAY, folders, folders))
        else:
            folders = table.folders()
            tables.append(
                DiscoveredTable(name, table.day_column, folders, folders[-1:])
            )
    return [table for table in tables if table.folders]
