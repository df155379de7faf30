"""Lake area definitions and table path conventions."""

from __future__ import annotations

import re
from typing import NamedTuple

INGESTION_DAY = "data_ingestao"
PROCESSING_DAY = "data_processamento"

SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")


class Area(NamedTuple):
    """A top-level lake directory, its date partition column, and the stage that writes to it."""

    name: str
    day_column: str
    producer: str


BRONZE = Area("bronze", INGESTION_DAY, "the batch ingest (`bronze`)")
SILVER = Area("silver", PROCESSING_DAY, "the Silver build (`silver`)")
GOLD = Area("gold", PROCESSING_DAY, "the Gold build (`gold`)")
QUARANTINE = Area("quarentena", PROCESSING_DAY, "the Silver build (`silver`)")
CONTROL = Area("controle", PROCESSING_DAY, "the stream ingest (`consume`)")
AREAS = {area.name: area for area in (BRONZE, SILVER, GOLD, QUARANTINE, CONTROL)}


def validate_name(name: str) -> str:
    """Return `name` after checking that it is a safe path segment, to prevent path traversal."""
    if not SAFE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} must be letters and digits, with '_' or '-' between them."
        )
    return name


def table_path(root: str, area: Area, name: str) -> str:
    return f"{root}/{area.name}/{validate_name(name)}"
