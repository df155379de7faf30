"""All curated tables, derived on demand from one set of raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from primerlake.domain import (
    DICTIONARY,
    DIRECTORY,
    ESTIMATE_YEAR,
    EVENTS,
    LITERACY_THRESHOLD,
    GEO_KEYS,
    RESULTS,
    STUDENTS,
    TARGET_SOURCES,
)
from primerlake.operators.codes import Codebook
from primerlake.operators.rules import Rules, ValidationResult
from primerlake.plans.estimates import (
    estimates_to_points,
    provisional_estimates,
    public_events,
)
from primerlake.plans.indicator import build_series
from primerlake.plans.networks import get_codebook
from primerlake.plans.places import with_location
from primerlake.plans.results import curate_results, official_points
from primerlake.plans.students import QUALITY_RULES, curate_students, municipal_measures
from primerlake.plans.targets import unpivot_targets, with_target
from primerlake.sources.tables import read_sources, parquet_manifest


@dataclass(frozen=True)
class CurationConfig:
    """Silver layer settings: the estimate year, literacy threshold and data quality rules."""

    year: int = ESTIMATE_YEAR
    cut: float = LITERACY_THRESHOLD
    rules: Rules = field(default_factory=lambda: dict(QUALITY_RULES))


class Curated:
    """Lazily built curated tables. Only the raw tables used by the requested plans are required.

    The Silver job passes Bronze snapshots; ad hoc reports can pass the source tables directly.
    """

    def __init__(
        self, raw: Mapping[str, DataFrame], config: CurationConfig | None = None
    ):
        self.raw = raw
        self.curation = config or CurationConfig()

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, *table_names: str
    ) -> Curated:
        """Create an instance from the named Parquet tables in `folder`."""
        return cls(read_sources(spark, parquet_manifest(folder, table_names)))

    @property
    def directory(self) -> DataFrame:
        return self.raw[DIRECTORY]

    @cached_property
    def networks(self) -> Codebook:
        """The school network codebook for students and events."""
        return get_codebook(self.raw[DICTIONARY], STUDENTS)

    @cached_property
    def students(self) -> ValidationResult:
        return curate_students(self.raw[STUDENTS], self.networks, self.curation.rules)

    @cached_property
    def measures(self) -> DataFrame:
        return municipal_measures(self.students.approved)

    def targets_of(self, grain: str) -> DataFrame:
        return unpivot_targets(self.raw[TARGET_SOURCES[grain]], GEO_KEYS[grain])

    @cached_property
    def targets(self) -> DataFrame:
        """All published versions of the municipal targets, with one row per target year."""
        return self.targets_of("municipio")

    @cached_property
    def results(self) -> DataFrame:
        network_codebook = get_codebook(self.raw[DICTIONARY], RESULTS)
        return curate_results(
            self.raw[RESULTS], network_codebook, self.directory, self.targets
        )

    @cached_property
    def official(self) -> DataFrame:
        """The official data points of the time series."""
        return official_points(self.raw[RESULTS])

    @cached_property
    def public_events(self) -> DataFrame:
        return public_events(self.raw[EVENTS], self.networks, self.curation.cut)

    @cached_property
    def estimates(self) -> DataFrame:
        return provisional_estimates(self.public_events, self.curation.year)

    @cached_property
    def described_estimates(self) -> DataFrame:
        """Estimates enriched with location and target columns, as stored in Silver."""
        return with_target(with_location(self.estimates, self.directory), self.targets)

    @cached_property
    def series(self) -> DataFrame:
        """Official and estimated data points, without location, measure or target columns."""
        return build_series(self.official, estimates_to_points(self.estimates))
