"""Compaction metadata that tracks which batches of a log have been merged into larger files."""

from __future__ import annotations

import json
from typing import NamedTuple

from primerlake.sources.files import FileSystemClient

COMPACTED_DIR = "_compacted"


class Segment(NamedTuple):
    """A folder of compacted rows, with the first and last batch numbers it contains."""

    name: str
    first: int
    last: int


class Manifest(NamedTuple):
    """A log's segments and committed batches as of its latest compaction.

    `merged` lists the batch folders superseded by this compaction. Readers ignore them, even if
    they have not been moved out of the log yet.
    """

    segments: tuple[Segment, ...] = ()
    batches: tuple[str, ...] = ()
    merged: tuple[str, ...] = ()

    @classmethod
    def of(cls, fs: FileSystemClient, log_path: str) -> Manifest:
        versions = fs.find(f"{log_path}/{COMPACTED_DIR}/manifests", "*.json")
        if not versions:
            return cls()
        text = fs.read_text(f"{log_path}/{COMPACTED_DIR}/manifests/{versions[-1]}")
        segments, batches, merged = json.loads(text)
        return cls(
            tuple(Segment(*entry) for entry in segments), tuple(batches), tuple(merged)
        )

    def path(self, log_path: str) -> str:
        version = f"{len(self.batches):010d}.{len(self.segments):010d}"
        return f"{log_path}/{COMPACTED_DIR}/manifests/{version}.json"
