"""Check each query against its reference SQL on generated, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from primerlake import MissingInput
from primerlake.queries import (
    attainment,
    estimates,
    layers,
    learning,
    profiling,
    quality,
    snapshots,
    streams,
    trends,
    upkeep,
)
from primerlake.queries.index import QUERY_MODULES
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    layers.bronze_batch_ingest: layers.BRONZE_RECEIPTS_SQL,
    layers.silver_build: layers.SILVER_RECEIPTS_SQL,
    layers.silver_students: layers.SILVER_STUDENTS_SQL,
    layers.student_quarantine: layers.STUDENT_QUARANTINE_SQL,
    layers.silver_official_results: layers.SILVER_RESULTS_SQL,
    layers.silver_targets_long: layers.LONG_TARGETS_SQL,
    layers.silver_provisional_estimate: layers.PROVISIONAL_ESTIMATE_SQL,
    layers.gold_build: layers.INDICATOR_SQL,
    layers.gold_publish_and_query: layers.PUBLISHED_GAPS_SQL,
    layers.lake_end_to_end: layers.INDICATOR_AFTER_BACKLOG_SQL,
    layers.municipal_measures: layers.MUNICIPAL_MEASURES_SQL,
    layers.derived_municipal_results: layers.DERIVED_RESULTS_SQL,
    layers.quarantine_reprocess: layers.QUARANTINE_VERDICTS_SQL,
    layers.official_publication_merge: layers.MERGE_OUTCOMES_SQL,
    snapshots.snapshot_read_latest: snapshots.NEWEST_SNAPSHOT_SQL,
    snapshots.snapshot_read_day: snapshots.AUDITED_SNAPSHOT_SQL,
    snapshots.snapshot_same_day_rerun: snapshots.ROWS_AFTER_RERUN_SQL,
    snapshots.snapshot_revision_diff: snapshots.SNAPSHOT_REVISIONS_SQL,
    snapshots.lake_inventory_check: snapshots.LAKE_INVENTORY_SQL,
    streams.event_stream_ingest: streams.NEW_EVENTS_SQL,
    streams.stream_ingest_metrics: streams.INGEST_METRICS_SQL,
    streams.event_log_summary: streams.LOG_SUMMARY_SQL,
    streams.dead_letter_queue: streams.DEAD_LETTERS_SQL,
    streams.dead_letter_recovery: streams.RECOVERY_SQL,
    streams.first_arrival_dedup: streams.FIRST_ARRIVALS_SQL,
    streams.stream_live_estimate: streams.LIVE_ESTIMATE_SQL,
    streams.stream_state_estimate: streams.STATE_ESTIMATE_SQL,
    streams.stream_early_warning: streams.EARLY_WARNINGS_SQL,
    streams.stream_daily_rates: streams.DAILY_RATES_SQL,
    streams.stream_lag_monitor: streams.LAG_BY_RUN_SQL,
    quality.join_cardinality_check: quality.JOIN_CARDINALITY_SQL,
    quality.orphan_keys: quality.ORPHAN_KEYS_SQL,
    quality.repeated_student_keys: quality.REPEATED_STUDENTS_SQL,
    quality.code_label_audit: quality.CODE_LABELS_SQL,
    quality.presence_score_crosstab: quality.PRESENCE_AGAINST_SCORE_SQL,
    quality.screening_counts: quality.SCREENING_COUNTS_SQL,
    quality.anomaly_profile: quality.ANOMALY_PROFILE_SQL,
    quality.explained_nulls: quality.EXPLAINED_NULLS_SQL,
    quality.threshold_audit: quality.THRESHOLD_AUDIT_SQL,
    quality.range_completeness_check: quality.RANGE_AND_COMPLETENESS_SQL,
    quality.rate_reconciliation: quality.RATE_RECONCILIATION_SQL,
    quality.worst_rate_discrepancies: quality.WORST_DISCREPANCIES_SQL,
    quality.reconciliation_by_network: quality.RECONCILIATION_BY_NETWORK_SQL,
    profiling.source_survey: profiling.KEY_PROFILES_SQL,
    profiling.schema_catalog: profiling.SCHEMA_CATALOG_SQL,
    profiling.period_coverage: profiling.PERIOD_COVERAGE_SQL,
    profiling.column_profile: profiling.COLUMN_PROFILE_SQL,
    profiling.outcome_null_profile: profiling.MISSING_SCORES_SQL,
    profiling.dictionary_listing: profiling.DICTIONARY_LISTING_SQL,
    attainment.furthest_from_target: attainment.FURTHEST_FROM_TARGET_SQL,
    attainment.gap_triage: attainment.GAP_TRIAGE_SQL,
    attainment.attainment_summary: attainment.ATTAINMENT_SUMMARY_SQL,
    attainment.verdict_breakdown: attainment.VERDICT_BREAKDOWN_SQL,
    attainment.vintage_summary: attainment.VINTAGE_SUMMARY_SQL,
    attainment.missing_targets: attainment.MISSING_TARGETS_SQL,
    attainment.missing_target_top_states: attainment.STATES_MISSING_TARGETS_SQL,
    attainment.target_revisions: attainment.TARGET_REVISIONS_SQL,
    attainment.state_national_attainment: attainment.STATE_AND_NATIONAL_ATTAINMENT_SQL,
    attainment.on_track_estimates: attainment.ON_TRACK_SQL,
    attainment.on_track_summary: attainment.ON_TRACK_SUMMARY_SQL,
    trends.municipality_trajectory: trends.TRAJECTORY_SQL,
    trends.official_to_estimate_bridge: trends.OFFICIAL_TO_ESTIMATE_SQL,
    trends.rate_change: trends.RATE_CHANGE_SQL,
    trends.top_states: trends.TOP_STATES_SQL,
    trends.regional_rates: trends.REGIONAL_RATES_SQL,
    trends.territorial_spread: trends.TERRITORIAL_SPREAD_SQL,
    estimates.busiest_municipalities: estimates.BUSIEST_MUNICIPALITIES_SQL,
    estimates.estimate_history: estimates.ESTIMATE_HISTORY_SQL,
    estimates.estimate_accuracy: estimates.ESTIMATE_ACCURACY_SQL,
    estimates.estimate_margin_of_error: estimates.MARGIN_OF_ERROR_SQL,
    learning.risk_feature_table: learning.RISK_FEATURES_SQL,
    streams.dead_letter_causes: streams.DEAD_LETTER_CAUSES_SQL,
    upkeep.gold_history_replay: upkeep.GOLD_BY_LOAD_DAY_SQL,
    upkeep.quarantine_release_rebuild: upkeep.MEASURES_AFTER_RELEASE_SQL,
    upkeep.outside_source_enrichment: upkeep.ENRICHED_POINTS_SQL,
}

# These queries repoint the same catalog table, so they cannot run concurrently.
PUBLISHING_QUERIES = (
    layers.gold_build,
    layers.gold_publish_and_query,
    layers.lake_end_to_end,
    upkeep.quarantine_release_rebuild,
)

QUERIES_REQUIRING_LOAD = (snapshots.snapshot_read_latest, snapshots.snapshot_read_day)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Return a completed future per query. The queries are small, so several run concurrently."""

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df.dtypes, result_df.collect()

    with ThreadPoolExecutor(1) as serial_pool, ThreadPoolExecutor(4) as parallel_pool:
        return {
            query: (
                serial_pool if query in PUBLISHING_QUERIES else parallel_pool
            ).submit(run_query, query)
            for query in EXPECTED_SQL
        }


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_dir, empty_dir, query):
    if data_dir == empty_dir and query in QUERIES_REQUIRING_LOAD:
        assert isinstance(results[query].exception(), MissingInput)
    else:
        assert_matches_sql(*results[query].result(), data_dir, EXPECTED_SQL[query])


def test_all_reference_sql_is_tested():
    declared_sql = {
        sql
        for module in QUERY_MODULES
        for name, sql in vars(module).items()
        if name.endswith("_SQL")
    }
    assert declared_sql == set(EXPECTED_SQL.values())
