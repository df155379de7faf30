"""Tests for physical plan properties that affect performance on large tables."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from primerlake.operators.copies import filter_by_keys, number_duplicates
from primerlake.operators.joins import join_lookup
from primerlake.plans.curated import Curated
from primerlake.plans.indicator import compare_to_targets, build_indicator
from primerlake.queries import (
    attainment,
    estimates,
    layers,
    profiling,
    quality,
    streams,
    trends,
)
from primerlake.queries.index import named_queries
from primerlake.queries.learning import RISK_FEATURES_SQL, risk_feature_table
from primerlake.queries.snapshots import snapshot_revision_diff
from primerlake.reports.attainment import furthest_from_target
from primerlake.session import session_settings
from tests.awkward_tables import SCHEMAS
from tests.support import assert_matches_sql, assert_rows_equal

REPORT_TOPICS = {
    topic.__name__ for topic in (attainment, estimates, profiling, quality, trends)
}
REPORTS = [
    *(query for query in named_queries().values() if query.__module__ in REPORT_TOPICS),
    layers.municipal_measures,
    layers.derived_municipal_results,
    streams.first_arrival_dedup,
    streams.dead_letter_recovery,
    snapshot_revision_diff,
    risk_feature_table,
]


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Simulate large tables by disabling broadcasts and the repartitioning of small inputs."""
    monkeypatch.setattr("primerlake.operators.copies.MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("primerlake.operators.reshape.MAX_SPREAD", 1)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 2000,
    }
    with session_settings(spark, conf):
        yield spark


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}." in line
    ]


@pytest.mark.parametrize("query", REPORTS, ids=lambda query: query.__name__)
def test_reports_run_in_jvm_and_read_microdata_at_most_once(
    at_scale, awkward_dir, query
):
    plan = get_query_plan(query(at_scale, awkward_dir))
    if query in (streams.first_arrival_dedup, streams.dead_letter_recovery):
        # Allow one Python UDF, used only for exact parsing of payloads that Spark might misparse.
        plan = plan.replace("ArrowEvalPython", "", 1)
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop|BroadcastExchange", plan
    )
    assert not re.search("collect_list|collect_set| percentile\\(", plan)
    assert (
        len(
            [
                scan
                for scan in find_table_scans(plan, "alunos")
                if "struct<>" not in scan
            ]
        )
        <= 1
    )


def test_gap_ranking_avoids_global_sort_and_pushes_down_filters(at_scale, awkward_dir):
    tables = Curated.from_folder(
        at_scale, awkward_dir, "municipio", "meta_alfabetizacao_municipio"
    )
    plan = get_query_plan(
        furthest_from_target(compare_to_targets(tables.official, tables.targets))
    )
    (results_scan,) = find_table_scans(plan, "municipio")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert "EqualTo(rede,5)" in results_scan and "EqualTo(ano,2024)" in results_scan


def test_student_scan_is_filtered_to_ranked_municipalities(at_scale, awkward_dir):
    plan = get_query_plan(attainment.furthest_from_target(at_scale, awkward_dir))
    (students_scan,) = find_table_scans(plan, "alunos")
    assert "EqualTo(ano,2024)" in students_scan and "In(id_municipio" in students_scan
    assert not re.search("id_aluno|id_escola|peso_aluno", students_scan)


def test_number_duplicates_avoids_partition_skew(spark):
    skewed_df = spark.range(90_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    sizes_df = (
        number_duplicates(skewed_df, "n", chunk=1000)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(size for _, size in sizes_df.collect()) < 90_000 / 5


def test_gold_scans_students_and_events_once_and_silver_students_avoid_shuffle(
    at_scale, awkward_dir
):
    tables = Curated.from_folder(at_scale, awkward_dir, *SCHEMAS)
    plan = get_query_plan(
        build_indicator(
            tables.results, tables.measures, tables.described_estimates, tables.targets
        )
    )
    assert (
        len(find_table_scans(plan, "alunos"))
        == len(find_table_scans(plan, "eventos_resultado_aluno"))
        == 1
    )
    assert "Exchange" not in get_query_plan(tables.students.approved)


def test_measures_use_partial_aggregation_with_one_shuffle_and_no_join(
    at_scale, awkward_dir
):
    plan = get_query_plan(layers.municipal_measures(at_scale, awkward_dir))
    assert plan.count("Exchange") == 1 and "partial_sum" in plan and "Join" not in plan


def test_deduplication_parses_once_and_aggregates_before_shuffle(at_scale, awkward_dir):
    plan = get_query_plan(streams.first_arrival_dedup(at_scale, awkward_dir))
    assert (
        plan.count("from_json")
        == plan.count("parseJson")
        == plan.count("Exchange hash")
        == 1
    )
    assert "partial_min_by" in plan and "Window" not in plan


@pytest.mark.parametrize(
    "query, sql",
    [
        (attainment.furthest_from_target, attainment.FURTHEST_FROM_TARGET_SQL),
        (trends.rate_change, trends.RATE_CHANGE_SQL),
        (trends.territorial_spread, trends.TERRITORIAL_SPREAD_SQL),
        (quality.repeated_student_keys, quality.REPEATED_STUDENTS_SQL),
        (risk_feature_table, RISK_FEATURES_SQL),
        (streams.dead_letter_queue, streams.DEAD_LETTERS_SQL),
        (layers.lake_end_to_end, layers.INDICATOR_AFTER_BACKLOG_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_are_independent_of_broadcasts_and_spark_config(
    at_scale, awkward_dir, query, sql
):
    conf = {
        "spark.sql.ansi.enabled": False,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 3,
    }
    with session_settings(at_scale, conf):
        result_df = query(at_scale, awkward_dir)
        assert_matches_sql(result_df.dtypes, result_df.collect(), awkward_dir, sql)


@pytest.mark.parametrize(
    "limit", [-1, 6_400, 10**9], ids=["shuffle", "bloom filter", "broadcast"]
)
def test_filter_by_keys_returns_same_rows_for_each_join_strategy(
    spark, monkeypatch, limit
):
    monkeypatch.setattr("primerlake.operators.copies.MAX_BROADCAST_BYTES", limit)
    matched_df = filter_by_keys(spark.range(10_000), spark.range(-70, 7_000, 7), 64_000)
    assert ("bit_or" in get_query_plan(matched_df)) == (limit == 6_400)
    assert_rows_equal(matched_df, spark.range(0, 7_000, 7))


def test_join_lookup_splits_skewed_key_when_too_large_to_broadcast(at_scale):
    skewed_df = at_scale.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "id"
    )
    lookup_df = at_scale.range(4_000).selectExpr("id AS key", "-id AS value")
    with session_settings(at_scale, {"spark.sql.adaptive.enabled": False}):
        joined_df = join_lookup(skewed_df, lookup_df, "key")
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 90_000 / 4
    assert (
        joined_df.where("value <=> if(key < 4000, -key, NULL)").count()
        == joined_df.count()
        == 90_000
    )


def test_score_quantiles_shuffle_only_partial_aggregates_with_small_lookup(
    spark, awkward_dir
):
    plan = get_query_plan(trends.approx_score_quantiles(spark, awkward_dir))
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "partial_percentile_approx" in plan
    )


def test_score_quantiles_are_unchanged_with_large_lookup(spark, awkward_dir, request):
    expected = trends.approx_score_quantiles(spark, awkward_dir).collect()
    at_scale = request.getfixturevalue("at_scale")
    assert_rows_equal(trends.approx_score_quantiles(at_scale, awkward_dir), expected)
