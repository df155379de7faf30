"""Silver job: validate the raw tables, stage the curated tables, reconcile, then commit.

Silver tables can also be rebuilt individually. No table in a run becomes visible until every
pre-write check has passed and every write has been read back.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from datetime import datetime
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from primerlake.domain import (
    DICTIONARY,
    DIRECTORY,
    EVENTS,
    MUNICIPAL_TARGETS,
    NATIONAL_TARGETS,
    MUNICIPALITY_YEAR_KEY,
    PROCESSED_AT,
    RESULTS,
    STATE_TARGETS,
    STUDENTS,
)
from primerlake.functions.times import to_naive_utc, utc_literal
from primerlake.jobs.reporting import StageReport, stage
from primerlake.operators.checks import (
    require_row_count_match,
    require_many_to_one,
    require_none,
    require_unique,
)
from primerlake.operators.copies import find_duplicate_candidates
from primerlake.operators.reshape import union_all
from primerlake.plans.curated import Curated, CurationConfig
from primerlake.plans.students import QUARANTINE_REASON_COLUMN, curate_students
from primerlake.plans.targets import current_targets
from primerlake.session import run_in_parallel
from primerlake.sources.inventory import inventory_report, require_inventory
from primerlake.sources.lake import Lake
from primerlake.sources.layout import QUARANTINE, SILVER
from primerlake.sources.snapshots import (
    WriteResult,
    SnapshotTable,
    commit,
    require_tables,
)
from primerlake.streaming.event_log import event_log


class SilverTableSpec(NamedTuple):
    """A Silver table with its pre-write checks (`guards`) and post-write checks (`audits`).

    `looked_up` holds the rows, if any, that are joined to the directory and the targets.
    `scanned` observes the number of raw rows read during the write, keyed by raw table name.
    """

    table: SnapshotTable
    rows: DataFrame
    guards: Sequence[Callable[[], None]] = ()
    audits: Sequence[Callable[[StageReport], None]] = ()
    looked_up: DataFrame | None = None
    scanned: Observation | None = None


def estimate_table_name(year: int) -> str:
    return f"estimativa_{year}"


def target_table_name(grain: str) -> str:
    return f"metas_{grain}"


def add_processing_timestamp(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add `run_time` as the processing timestamp column."""
    return df.withColumn(PROCESSED_AT, utc_literal(run_time))


def _build_students_spec(lake: Lake, curated: Curated) -> SilverTableSpec:
    # Sorting each file by year enables page skipping for reads that filter on year.
    # Sort before the flag and label columns widen the rows.
    sorted_df = curated.raw[STUDENTS].sortWithinPartitions("ano")
    scan_metrics = Observation()
    observed_df = sorted_df.observe(scan_metrics, F.count("*").alias(STUDENTS))
    valid_df, _ = curate_students(observed_df, curated.networks, curated.curation.rules)
    return SilverTableSpec(lake.silver(STUDENTS), valid_df, scanned=scan_metrics)


def _build_quarantine_spec(lake: Lake, curated: Curated) -> SilverTableSpec:
    valid_df, rejected_df = curated.students
    metrics = Observation()
    reason_counts = [
        F.count_if(F.col(QUARANTINE_REASON_COLUMN) == name).alias(name)
        for name in curated.curation.rules
    ]
    # Rejected rows are sparse across partitions; rebalance to avoid one small file per task.
    rebalanced_df = rejected_df.hint("rebalance")
    observed_df = rebalanced_df.observe(
        metrics, F.count("*").alias("quarantined"), *reason_counts
    )

    def reconcile_counts(report: StageReport) -> None:
        written_counts = {
            r.table.area: r.written_rows
            for r in report.receipts
            if r.table.name == STUDENTS
        }
        valid_count = (
            written_counts[SILVER] if SILVER in written_counts else valid_df.count()
        )
        input_count = report.scanned_rows.get(STUDENTS)
        if input_count != valid_count + written_counts[QUARANTINE]:
            # The observed scan may have been skipped or retried, so recount before failing.
            input_count = curated.raw[STUDENTS].count()
        require_row_count_match(
            "Students", input_count, valid_count, written_counts[QUARANTINE]
        )
        report.figures.update(metrics.get)

    return SilverTableSpec(
        lake.quarantine(STUDENTS), observed_df, audits=[reconcile_counts]
    )


def _build_results_spec(lake: Lake, curated: Curated) -> SilverTableSpec:
    results_df = curated.raw[RESULTS]
    directory_df = curated.directory.filter("nome IS NOT NULL")
    unmatched_df = results_df.select(*MUNICIPALITY_YEAR_KEY).join(
        directory_df, "id_municipio", "left_anti"
    )
    check = partial(
        require_none, unmatched_df, "Official results have no name in the directory"
    )
    return SilverTableSpec(
        lake.silver(RESULTS), curated.results, [check], looked_up=results_df
    )


def _build_estimates_spec(lake: Lake, curated: Curated) -> SilverTableSpec:
    def require_unique_events() -> None:
        key = ["id_evento"]
        require_unique(
            find_duplicate_candidates(curated.raw[EVENTS], key), key, "The event log"
        )

    table = lake.silver(estimate_table_name(curated.curation.year))
    df = curated.described_estimates
    return SilverTableSpec(
        table, df, [require_unique_events], looked_up=curated.estimates
    )


def _build_targets_spec(grain: str, lake: Lake, curated: Curated) -> SilverTableSpec:
    return SilverTableSpec(
        lake.silver(target_table_name(grain)), curated.targets_of(grain)
    )


def _carry_forward(previous_write: WriteResult) -> SilverTableSpec:
    """Return a spec for a full copy of a snapshot already built and audited for another date."""
    table = previous_write.table

    def reconcile_counts(report: StageReport) -> None:
        copied_counts = [
            result.written_rows for result in report.receipts if result.table is table
        ]
        require_row_count_match(
            f"The copy of {table}", previous_write.written_rows, *copied_counts
        )

    return SilverTableSpec(
        table, table.read(previous_write.day), audits=[reconcile_counts]
    )


def _build_lookup_checks(
    curated: Curated, specs: Sequence[SilverTableSpec]
) -> list[Callable[[], None]]:
    """Build one many-to-one join check per lookup table, covering all specs that use it."""
    key_dfs = [
        spec.looked_up.select(*MUNICIPALITY_YEAR_KEY)
        for spec in specs
        if spec.looked_up is not None
    ]
    if not key_dfs:
        return []
    lookups = {
        "directory": (curated.directory, ["id_municipio"]),
        "current targets": (current_targets(curated.targets), MUNICIPALITY_YEAR_KEY),
    }
    return [
        partial(
            require_many_to_one,
            union_all(key_dfs),
            lookup_df,
            join_keys,
            f"Joining the {name}",
        )
        for name, (lookup_df, join_keys) in lookups.items()
    ]


def _get_scanned_row_counts(written_specs: Sequence[SilverTableSpec]) -> dict[str, int]:
    """Return the raw table row counts observed during the writes."""
    row_counts = {}
    for spec in written_specs:
        if spec.scanned:
            # The metric is unavailable if Spark optimized away the scan for an empty result.
            with suppress(Py4JJavaError):
                row_counts.update(spec.scanned.get)
    return row_counts


# Maps each Silver part to its spec builder and raw input tables.
TABLE_BUILDERS = {
    "students": (_build_students_spec, (STUDENTS, DICTIONARY)),
    "quarantine": (_build_quarantine_spec, (STUDENTS, DICTIONARY)),
    "results": (
        _build_results_spec,
        (RESULTS, DICTIONARY, DIRECTORY, MUNICIPAL_TARGETS),
    ),
    "estimates": (
        _build_estimates_spec,
        (EVENTS, DICTIONARY, DIRECTORY, MUNICIPAL_TARGETS),
    ),
    "municipal_targets": (
        partial(_build_targets_spec, "municipio"),
        (MUNICIPAL_TARGETS,),
    ),
    "state_targets": (partial(_build_targets_spec, "uf"), (STATE_TARGETS,)),
    "national_targets": (partial(_build_targets_spec, "pais"), (NATIONAL_TARGETS,)),
}


def get_input_tables(parts: Sequence[str]) -> list[str]:
    """Return the names of the raw tables required by the given Silver `parts`."""
    return list(
        dict.fromkeys(table for part in parts for table in TABLE_BUILDERS[part][1])
    )


def read_bronze(lake: Lake, names: Sequence[str]) -> dict[str, DataFrame]:
    """Read the latest snapshot of each batch table, and the full log for events."""
    tables = [
        event_log(lake) if name == EVENTS else lake.bronze(name) for name in names
    ]
    require_tables(tables)
    return dict(
        zip(names, run_in_parallel(lake.spark, [t.read for t in tables]), strict=True)
    )


def compute_expected_row_counts(
    lake: Lake, raw: Mapping[str, DataFrame], curation: CurationConfig | None = None
) -> dict[str, int]:
    """Return the expected row count of each Silver table for the given raw tables."""
    curated = Curated(raw, curation)
    specs = [build_spec(lake, curated) for build_spec, _ in TABLE_BUILDERS.values()]
    count_fns = {
        spec.table.name: spec.rows.count for spec in specs if spec.table.area == SILVER
    }
    # Count the unsorted students; the sort is only needed for the write.
    count_fns[STUDENTS] = curated.students.approved.count
    return dict(
        zip(count_fns, run_in_parallel(lake.spark, count_fns.values()), strict=True)
    )


def build_silver(
    lake: Lake,
    run_time: datetime | None = None,
    curation: CurationConfig | None = None,
    parts: Sequence[str] = tuple(TABLE_BUILDERS),
    raw: Mapping[str, DataFrame] | None = None,
    expected_rows: Mapping[str, int] | None = None,
    carried: Mapping[str, WriteResult] | None = None,
    validated_parts: Sequence[str] = (),
) -> StageReport:
    """Build `parts` of Silver for the UTC date of `run_time`, from Bronze unless `raw` is given.

    `expected_rows` maps Bronze tables to row counts, which are validated before inputs are read.

    Jobs that build several dates can reuse earlier work. `carried` holds the write results of
    parts already built from the same inputs and rules; these are copied instead of recomputed.
    `validated_parts` lists parts whose own pre-write checks have passed on all their input rows.
    """
    spark, run_time, carried = lake.spark, to_naive_utc(run_time), carried or {}
    with stage("silver") as report:
        if expected_rows:
            require_inventory(inventory_report(lake, expected_rows))
        curated = Curated(raw or read_bronze(lake, get_input_tables(parts)), curation)

        def build_spec(name: str) -> SilverTableSpec:
            if name in carried:
                return _carry_forward(carried[name])
            spec = TABLE_BUILDERS[name][0](lake, curated)
            return spec._replace(guards=()) if name in validated_parts else spec

        # Build specs sequentially to share the codebooks; in parallel, each would read its own.
        specs = [build_spec(name) for name in parts]
        checks = [check for spec in specs for check in spec.guards]
        run_in_parallel(spark, [*checks, *_build_lookup_checks(curated, specs)])
        writes = [
            partial(
                spec.table.stage,
                add_processing_timestamp(spec.rows, run_time),
                run_time.date(),
            )
            for spec in specs
        ]
        report.receipts = run_in_parallel(spark, writes)
        report.scanned_rows = _get_scanned_row_counts(specs)
        run_in_parallel(
            spark, [partial(audit, report) for spec in specs for audit in spec.audits]
        )
        commit(report.receipts)
    return report
