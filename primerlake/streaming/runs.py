"""Track the consumer runs that are still writing events under their run timestamp."""

from __future__ import annotations

import uuid
from datetime import datetime

from primerlake.sources.files import FileSystemClient
from primerlake.sources.lake import Lake
from primerlake.sources.layout import CONTROL, validate_name

TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%f"


class OpenRunTracker:
    """Tracks a run as open from its first batch until any run of its stream drains the backlog."""

    def __init__(self, lake: Lake):
        self._files = FileSystemClient(lake.spark)
        self._path = f"{lake.root}/{CONTROL.name}/runs"

    def times(self) -> set[datetime]:
        markers = self._files.find(f"{self._path}/open", "*/[0-9]*")
        return {
            datetime.strptime(marker.split("/")[1], TIMESTAMP_FORMAT)
            for marker in markers
        }

    def open(self, stream_name: str, run_time: datetime) -> None:
        self._files.touch(
            f"{self._path}/open/{validate_name(stream_name)}/{run_time:{TIMESTAMP_FORMAT}}"
        )

    def close(self, stream_name: str) -> None:
        marker_dir = f"{self._path}/open/{validate_name(stream_name)}"
        if self._files.exists(marker_dir):
            self._files.move(
                marker_dir, f"{self._path}/closed/{stream_name}/{uuid.uuid4().hex}"
            )
