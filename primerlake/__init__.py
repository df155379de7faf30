"""A medallion data lake on Spark that tracks a school literacy rate against targets."""

from primerlake.errors import CheckFailed, LakeError, MissingInput, NotConverged
from primerlake.session import build_session
from primerlake.sources.lake import Lake
from primerlake.sources.tables import Source, parquet_manifest

__all__ = [
    "CheckFailed",
    "Lake",
    "LakeError",
    "MissingInput",
    "NotConverged",
    "Source",
    "build_session",
    "parquet_manifest",
]
