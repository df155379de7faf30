"""Merge official publications into a versioned indicator series."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from primerlake.domain import RESULTS
from primerlake.errors import MissingInput
from primerlake.functions.times import to_naive_utc
from primerlake.jobs.gold import INDICATOR
from primerlake.jobs.reporting import StageReport, stage
from primerlake.plans.indicator import merge_publication
from primerlake.plans.results import official_points
from primerlake.session import materialize
from primerlake.sources.lake import Lake
from primerlake.sources.layout import GOLD

SERIES_SCHEMA = "ano bigint, id_municipio string, taxa double, origem string"


class VersionedSeries:
    """A series stored as one full snapshot per version, so same-day versions all stay readable."""

    def __init__(self, lake: Lake):
        self._log = lake.log(GOLD, "serie_municipio", SERIES_SCHEMA)

    def version_count(self) -> int:
        return len(self._log.batches())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the series as of the 1-based `version` (default: latest)."""
        versions = {batch.number: batch for batch in self._log.batches()}
        target_version = len(versions) if version is None else version
        if target_version not in versions:
            raise MissingInput(
                f"{self._log} has {len(versions)} versions; store a series first."
            )
        return self._log.read_batches([versions[target_version]]).select(
            *self._log.columns
        )

    def store(self, series_df: DataFrame, run_time: datetime | None = None) -> None:
        """Write `series_df` as the latest version."""
        key = f"version-{self.version_count() + 1}"
        self._log.append(
            series_df.select(*self._log.columns), key, to_naive_utc(run_time).date()
        )

    def apply(
        self, publication_df: DataFrame, run_time: datetime | None = None
    ) -> DataFrame:
        """Merge a full publication of results and return the outcome for each municipality-year.

        No version is written if nothing changed.
        """
        outcomes_df = materialize(
            merge_publication(self.read(), official_points(publication_df))
        )
        if not outcomes_df.filter("outcome != 'unchanged'").isEmpty():
            self.store(outcomes_df.filter("outcome != 'withdrawn'"), run_time)
        return outcomes_df


def merge_newest_publication(
    lake: Lake, run_time: datetime | None = None
) -> StageReport:
    """Merge the latest Bronze results into the series, seeding it from Gold on the first run."""
    series = VersionedSeries(lake)
    with stage("merge") as report:
        publication_df = lake.bronze(RESULTS).read()
        if not series.version_count():
            series.store(lake.gold(INDICATOR).read(), run_time)
        previous_version_count = series.version_count()
        outcomes_df = series.apply(publication_df, run_time)
        report.figures.update(sorted(outcomes_df.groupBy("outcome").count().collect()))
        if series.version_count() > previous_version_count:
            report.appended_rows = series.read().count()
    return report
