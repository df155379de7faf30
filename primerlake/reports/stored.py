"""Read-only reports and audits over the stored tables of an existing lake."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from primerlake.domain import (
    DIRECTORY,
    ESTIMATE_YEAR,
    ESTIMATED,
    OFFICIAL,
    MUNICIPALITY_YEAR_KEY,
    RATE_TOLERANCE,
    RESULTS,
    STATE_RESULTS,
    STUDENTS,
)
from primerlake.jobs.gold import INDICATOR
from primerlake.jobs.silver import estimate_table_name, target_table_name
from primerlake.operators.reshape import union_with_label
from primerlake.plans.results import official_points
from primerlake.plans.students import municipal_measures
from primerlake.reports import (
    attainment,
    audits,
    reconciliation,
    targets,
    territory,
    trends,
)
from primerlake.reports.estimates import estimate_accuracy
from primerlake.sources.lake import Lake
from primerlake.sources.layout import BRONZE, GOLD, PROCESSING_DAY, SILVER
from primerlake.sources.snapshots import require_tables


def _rate_reconciliation(results: DataFrame, students: DataFrame) -> DataFrame:
    comparison = reconciliation.compare_rates(
        official_points(results), municipal_measures(students)
    )
    return reconciliation.reconciliation_summary(comparison)


def _worst_discrepancies(
    results: DataFrame, students: DataFrame, places: DataFrame
) -> DataFrame:
    comparison = reconciliation.compare_rates(
        official_points(results), municipal_measures(students)
    )
    return reconciliation.worst_discrepancies(comparison, places)


def _regional_rates(students: DataFrame, places: DataFrame) -> DataFrame:
    return territory.regional_rates(municipal_measures(students), places)


def _range_checks(results: DataFrame, state_results: DataFrame) -> DataFrame:
    reports = map(audits.range_and_completeness, (results, state_results))
    return union_with_label(
        "table_name", dict(zip((RESULTS, STATE_RESULTS), reports, strict=True))
    )


SERIES = GOLD, INDICATOR
CURATED_STUDENTS = (SILVER, STUDENTS)
CURATED_RESULTS = (SILVER, RESULTS)
ESTIMATES = (SILVER, estimate_table_name(ESTIMATE_YEAR))
TARGETS = (SILVER, target_table_name("municipio"))
RAW_STUDENTS = (BRONZE, STUDENTS)
RAW_RESULTS = (BRONZE, RESULTS)
PLACES = (BRONZE, DIRECTORY)

# Maps each report name to its function and input tables.
REPORTS = {
    "furthest_from_target": (attainment.furthest_from_target, SERIES),
    "attainment_summary": (attainment.attainment_summary, SERIES),
    "verdict_breakdown": (attainment.verdict_breakdown, SERIES),
    "gap_triage": (attainment.gap_triage, SERIES),
    "on_track_estimates": (attainment.on_track, ESTIMATES),
    "target_revisions": (targets.target_revisions, TARGETS),
    "municipality_trajectory": (trends.trajectory, SERIES),
    "official_to_estimate_bridge": (trends.official_to_estimate, SERIES),
    "rate_change": (trends.rate_change, SERIES),
    "estimate_accuracy": (estimate_accuracy, ESTIMATES, SERIES),
    "top_states": (territory.top_states, (BRONZE, STATE_RESULTS)),
    "regional_rates": (_regional_rates, CURATED_STUDENTS, PLACES),
    "territorial_spread": (territory.territorial_spread, RAW_RESULTS, PLACES),
    "approx_score_quantiles": (territory.score_quantiles, RAW_STUDENTS, PLACES),
    "explained_nulls": (
        audits.explained_nulls,
        CURATED_STUDENTS,
        CURATED_RESULTS,
        ESTIMATES,
    ),
    "repeated_student_keys": (audits.repeated_students, RAW_STUDENTS),
    "presence_score_crosstab": (audits.presence_against_score, RAW_STUDENTS),
    "threshold_audit": (audits.threshold_audit, RAW_STUDENTS),
    "range_completeness_check": (_range_checks, RAW_RESULTS, (BRONZE, STATE_RESULTS)),
    "rate_reconciliation": (_rate_reconciliation, CURATED_RESULTS, CURATED_STUDENTS),
    "worst_rate_discrepancies": (
        _worst_discrepancies,
        CURATED_RESULTS,
        CURATED_STUDENTS,
        PLACES,
    ),
    "reconciliation_by_network": (
        reconciliation.reconciliation_by_network,
        RAW_RESULTS,
        RAW_STUDENTS,
    ),
}


def run_report(lake: Lake, name: str, day: date | None = None) -> DataFrame:
    """Run a report from `REPORTS` as of the end of `day`, defaulting to the latest snapshots."""
    report_fn, *inputs = REPORTS[name]
    tables = [lake.table(area, table) for area, table in inputs]
    require_tables(tables)
    return report_fn(*[table.read(table.newest_day(day)) for table in tables])


def daily_overview(lake: Lake, tolerance: float = RATE_TOLERANCE) -> DataFrame:
    """Summarise attainment, the worst target gap and Silver audits per complete Gold day and year.

    Each day is compared with the Silver snapshots as of that day. All days are computed in one pass.
    """
    gold = lake.gold(INDICATOR)
    tables = [lake.silver(STUDENTS), lake.quarantine(STUDENTS), lake.silver(RESULTS)]
    require_tables([*tables, gold])
    students, quarantined, results = (table.as_of_each(gold.days()) for table in tables)
    keys = [PROCESSING_DAY, "ano"]

    is_official = F.col("origem") == OFFICIAL
    gap = F.col("distancia_meta")
    worst_gap = F.min(
        F.when(is_official & gap.isNotNull(), F.struct(gap, "id_municipio"))
    )
    overview = (
        gold.history()
        .groupBy(*keys)
        .agg(
            F.count_if(is_official).alias("official_rows"),
            F.count_if(F.col("origem") == ESTIMATED).alias("estimated_rows"),
            F.count_if("atingiu_meta").alias("met"),
            F.count_if(~F.col("atingiu_meta")).alias("missed"),
            worst_gap["id_municipio"].alias("furthest_id"),
            worst_gap["distancia_meta"].alias("furthest_gap"),
        )
    )
    measures = municipal_measures(students, PROCESSING_DAY, with_rest=True)
    # Match the grouping key order of `measures` to avoid reshuffling it in the join.
    join_keys = [*MUNICIPALITY_YEAR_KEY, PROCESSING_DAY]
    # Every duplicate of a result is compared, but its students are counted only once.
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy("taxa"))
    points = official_points(results, PROCESSING_DAY).withColumn("copy_no", row_number)
    deduped_student_count = F.when(
        F.coalesce("copy_no", F.lit(1)) == 1, F.col("alunos_total")
    )
    recalculated_rate = F.col("taxa_oficial_calculada")
    audit_counts = [
        points.join(measures, join_keys, "full")
        .groupBy(*keys)
        .agg(
            F.count_if(is_official & recalculated_rate.isNull()).alias("blind_rows"),
            F.count_if(F.abs(F.col("taxa") - recalculated_rate) <= tolerance).alias(
                "reproduced_rows"
            ),
            F.sum(deduped_student_count).alias("approved_students"),
        ),
        quarantined.groupBy(*keys).agg(F.count("*").alias("quarantined_students")),
        results.groupBy(*keys).agg(
            F.count_if(audits.has_non_public_target()).alias("leaked_targets")
        ),
    ]
    for counts_df in audit_counts:
        overview = overview.join(counts_df, keys, "left").fillna(
            0, counts_df.columns[len(keys) :]
        )
    return overview
