"""Check reports against hand-computed edge-case results: ties, null rates and dropped vintages."""

from __future__ import annotations

from datetime import date

import pytest

from primerlake.queries import attainment, estimates, quality, snapshots, trends, upkeep
from tests.awkward_tables import A, B, C, D, E
from tests.support import assert_rows_equal

OFFICIAL = "oficial_inep"
ESTIMATED = "estimativa_streaming"
SEPTEMBER = date(2025, 9, 1)
OCTOBER = date(2025, 10, 1)
NOVEMBER = date(2025, 11, 3)
MUNICIPALITY_E_ERROR = 100 * 75 / 85 - 110

EXPECTED_ROWS = {
    attainment.furthest_from_target: [
        (1, B, "Homônima", "AA", 40.0, 60.0, -20.0, 0.0),
        (2, A, 'Água "Boa", do Norte ', "AA", 75.0, 75.0, 0.0, 75.0),
    ],
    # A meets its target exactly; E has a target but a null rate, which counts as not met.
    attainment.attainment_summary: [
        (2023, 2, 0, 0, 0, 0.0, None),
        (2024, 5, 3, 1, 2, 60.0, 100 / 3),
        (2025, 3, 1, 1, 0, 100 / 3, 100.0),
    ],
    attainment.verdict_breakdown: [
        (2023, OFFICIAL, None, 2, 0),
        (2024, OFFICIAL, True, 1, 1),
        (2024, OFFICIAL, False, 2, 2),
        (2024, OFFICIAL, None, 2, 0),
        (2025, OFFICIAL, True, 1, 1),
        (2025, OFFICIAL, None, 2, 0),
        (2025, ESTIMATED, None, 2, 1),
    ],
    attainment.gap_triage: [(B, 40.0, -20.0, 0.0, None, None, "measurement")],
    attainment.missing_targets: [
        (C, "Homônima", "BB", 50.0, "dropped"),
        (D, "", None, 30.0, "never_agreed"),
    ],
    attainment.target_revisions: [
        (A, 2024, 70.0, 75.0, "raised", 5.0),
        (A, 2025, 72.0, 78.0, "raised", 6.0),
        (A, 2031, 95.0, 90.0, "lowered", -5.0),
        (B, 2024, None, 60.0, "added", None),
        (C, 2024, 45.0, None, "removed", None),
        (C, 2025, 50.0, None, "removed", None),
        (E, 2024, None, 55.0, "added", None),
        (E, 2025, None, 65.0, "added", None),
    ],
    attainment.vintage_summary: [
        ("pais", 2024, 1, 3, 2, 2024, 2031),
        ("uf", 2025, 1, 3, 3, 2024, 2031),
        ("municipio", 2024, 3, 9, 6, 2024, 2031),
    ],
    # BB is missing from the latest vintage, and there is no fallback to its older target.
    attainment.state_national_attainment: [
        ("uf", "AA", 2024, None, None, 52.0, None, False),
        ("uf", "AA", 2025, 61.0, 88.0, 61.0, 0.0, True),
        ("uf", "BB", 2024, 70.0, 85.0, None, None, None),
        ("pais", "pais", 2023, 55.0, 86.0, None, None, None),
        ("pais", "pais", 2024, 59.0, 87.0, 59.9, -0.9, False),
    ],
    trends.top_states: [(1, "AA", 70.0), (2, "BB", 70.0)],
    # The year in which E has a null rate is skipped, so E ties with D.
    trends.rate_change: [
        (A, 2024, 75.0, 2023, 60.0, 15.0, 1),
        (D, 2025, 45.0, 2024, 30.0, 15.0, 1),
        (E, 2025, 110.0, 2023, 80.0, 15.0, 1),
    ],
    trends.official_to_estimate_bridge: [
        (A, 1, 2024, 75.0, OFFICIAL),
        (A, 2, 2025, 25.0, ESTIMATED),
    ],
    trends.territorial_spread: [
        (2023, "AA", "5", 1, *[60.0] * 5),
        (2023, "BB", "5", 1, *[80.0] * 5),
        (2024, "AA", "3", 1, *[66.67] * 5),
        (2024, "AA", "5", 2, 40.0, 43.5, 57.5, 71.5, 75.0),
        (2024, "BB", "2", 1, *[100.0] * 5),
        (2024, "BB", "5", 1, *[50.0] * 5),
    ],
    estimates.estimate_accuracy: [
        (False, 1, 55.0, 55.0, 55.0),
        (True, 1, MUNICIPALITY_E_ERROR, -MUNICIPALITY_E_ERROR, -MUNICIPALITY_E_ERROR),
    ],
    quality.rate_reconciliation: [(10, 8, 2, 1, 50.0)],
    quality.explained_nulls: [
        ("absent_student", 3),
        ("before_targets", 2),
        ("not_in_vintage", 4),
        ("outside_public", 3),
        ("estimate_without_target", 3),
        ("leaked_target", 0),
    ],
    # s8 has one row with a NaN score and one with a null score, which are treated as equal.
    quality.repeated_student_keys: [
        (2024, "s8", 2, 1, False, None, None),
        (2024, "s13", 3, 1, False, 700.0, 700.0),
        (2024, "s14", 2, 2, True, 750.0, 751.0),
    ],
    quality.range_completeness_check: [
        ("municipio", "rate_present", 13, 2, False),
        ("municipio", "rate_in_range", 11, 2, False),
        ("municipio", "levels_complete", 10, 2, False),
        ("uf", "rate_present", 5, 1, False),
        ("uf", "rate_in_range", 4, 0, True),
        ("uf", "levels_complete", 4, 0, True),
    ],
    snapshots.snapshot_revision_diff: [
        (OCTOBER, SEPTEMBER, 2023, A, "5", "changed", 60.0, None),
        (OCTOBER, SEPTEMBER, 2024, A, "5", "changed", 75.0, 75.0),
        (OCTOBER, SEPTEMBER, 2024, A, "3", "removed", 66.67, None),
        (NOVEMBER, OCTOBER, 2024, A, "5", "changed", 75.0, 75.0),
        (NOVEMBER, OCTOBER, 2024, B, "5", "removed", 40.0, None),
        (NOVEMBER, OCTOBER, 2023, D, "5", "added", None, 20.0),
        (NOVEMBER, OCTOBER, 2024, E, "5", "added", None, None),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_ROWS, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, awkward_dir, query):
    assert_rows_equal(query(spark, awkward_dir), EXPECTED_ROWS[query])


def test_compaction_changes_only_file_count(spark, awkward_dir):
    rows = upkeep.event_log_compaction(spark, awkward_dir).collect()
    stats_by_phase = {row.phase: row[1:] for row in rows}
    expected_rate = 100 * 80.7 / 94.7
    assert_rows_equal([stats_by_phase["stored"]], [(60, 60, 3, expected_rate, 3)])
    assert_rows_equal([stats_by_phase["compacted"]], [(60, 60, 3, expected_rate, 1)])
    assert stats_by_phase["consumed"][:3] == (60 + 14, 60 + 14, 4)


def test_compaction_handles_empty_log(spark, empty_dir):
    stats_df = upkeep.event_log_compaction(spark, empty_dir).drop("phase")
    assert_rows_equal(stats_df, [(0, 0, 0, None, 0)] * 3)
