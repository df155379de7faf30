"""Check that published tables stay unchanged until a complete, validated build is committed."""

from __future__ import annotations

import shutil
from datetime import date
from itertools import count

import pytest
from pyspark.sql import functions as F

from primerlake import Lake, MissingInput, parquet_manifest
from primerlake.jobs import gold
from primerlake.jobs.bronze import ingest_bronze
from primerlake.jobs.gold import INDICATOR, build_gold
from primerlake.jobs.quarantine import release_and_rebuild, reprocess_quarantine
from primerlake.jobs.reporting import StageFailed
from primerlake.jobs.silver import build_silver
from primerlake.operators.rules import ValidationResult
from primerlake.plans import students
from primerlake.plans.curated import CurationConfig
from primerlake.queries.inputs import read_table
from primerlake.queries.layers import NARROWED_RULES
from primerlake.reports.stored import daily_overview, run_report
from primerlake.sources import snapshots
from primerlake.sources.catalog import publish_table
from primerlake.sources.files import FileSystemClient
from primerlake.streaming.event_log import import_events
from tests.awkward_tables import B
from tests.support import (
    NEXT_RUN_TIME,
    RUN_TIME,
    SimulatedCrash,
    assert_rows_equal,
    dying_before_commit_of,
)

TODAY = RUN_TIME.date()
TOMORROW = NEXT_RUN_TIME.date()
SERVING_TABLE = f"reruns.{INDICATOR}"


@pytest.fixture(scope="module")
def original(spark, awkward_dir, tmp_path_factory) -> Lake:
    lake = Lake(spark, tmp_path_factory.mktemp("original"))
    ingest_bronze(lake, parquet_manifest(awkward_dir), RUN_TIME)
    import_events(lake, read_table(spark, awkward_dir, "eventos_resultado_aluno"))
    build_silver(lake, RUN_TIME)
    build_gold(lake, RUN_TIME, database="reruns")
    return lake


@pytest.fixture
def published(original, lake) -> Lake:
    shutil.copytree(original.root, lake.root)
    publish_table(lake, lake.gold(INDICATOR), "reruns")
    return lake


def assert_unchanged(lake, original):
    for layer, name in [
        ("bronze", "alunos"),
        ("silver", "alunos"),
        ("gold", INDICATOR),
    ]:
        assert_rows_equal(
            getattr(lake, layer)(name).read(), getattr(original, layer)(name).read()
        )
    assert_rows_equal(lake.spark.table(SERVING_TABLE), original.gold(INDICATOR).read())


def test_same_day_rerun_with_count_mismatch_leaves_lake_unchanged(
    published, original, awkward_dir, monkeypatch
):
    def write_with_row_loss(df, write=snapshots._unmarked):
        return write(df.filter(F.monotonically_increasing_id() == 0))

    monkeypatch.setattr(snapshots, "_unmarked", write_with_row_loss)
    for rerun in (
        lambda: ingest_bronze(
            published, parquet_manifest(awkward_dir, ["alunos"]), RUN_TIME
        ),
        lambda: build_silver(published, RUN_TIME, parts=["students"]),
        lambda: build_gold(published, RUN_TIME, database="reruns"),
    ):
        with pytest.raises(StageFailed, match="DIVERGIU") as exc_info:
            rerun()
        assert not exc_info.value.report.reconciled
    assert_unchanged(published, original)


def test_same_day_rerun_with_failed_audit_leaves_lake_unchanged(
    published, original, monkeypatch
):
    def screen_with_row_loss(*args, screen=students.screen):
        return ValidationResult(*(df.limit(1) for df in screen(*args)))

    monkeypatch.setattr(students, "screen", screen_with_row_loss)
    monkeypatch.setattr(
        gold,
        "build_indicator",
        lambda *args, build=gold.build_indicator: build(*args).limit(3),
    )
    with pytest.raises(StageFailed, match="came out"):
        build_silver(published, RUN_TIME, parts=["students", "quarantine"])
    with pytest.raises(StageFailed, match="came out"):
        build_gold(published, RUN_TIME, database="reruns")
    assert_unchanged(published, original)


def test_rerun_is_visible_only_after_commit_and_leaves_no_duplicates(
    published, original, monkeypatch
):
    def build_with_constant_rate(*args, build=gold.build_indicator):
        return build(*args).withColumn("taxa", F.lit(1.0))

    monkeypatch.setattr(gold, "build_indicator", build_with_constant_rate)
    with dying_before_commit_of(INDICATOR), pytest.raises(StageFailed):
        build_gold(published, RUN_TIME, database="reruns")
    assert_unchanged(published, original)

    build_gold(published, RUN_TIME, database="reruns")
    spark = published.spark
    for df in (
        spark.table(SERVING_TABLE),
        spark.read.parquet(published.gold(INDICATOR).path),
    ):
        assert_rows_equal(df.select("taxa"), [(1.0,)] * 12)


@pytest.mark.parametrize("day", [TODAY, TOMORROW], ids=["same day", "next day"])
def test_multi_table_commit_is_atomic_on_crash_at_any_step(spark, lake, day):
    tables = [lake.silver("one"), lake.quarantine("other")]
    outcomes = set()

    def read_versions():
        return {row.id for table in tables for row in table.read().collect()}

    for table in tables:
        table.write(spark.range(1), TODAY)
    for version in count(1):
        versions_before, remaining_steps = read_versions(), iter(range(version - 1))
        day = day if day == TODAY else date.fromordinal(day.toordinal() + 1)
        receipts = [
            table.stage(spark.range(version, version + 1, 1, 1), day)
            for table in tables
        ]

        def inject_crash(operation):
            def wrapper(*args):
                if next(remaining_steps, None) is None:
                    raise SimulatedCrash
                operation(*args)

            return wrapper

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                FileSystemClient, "touch", inject_crash(FileSystemClient.touch)
            )
            patch.setattr(FileSystemClient, "move", inject_crash(FileSystemClient.move))
            try:
                snapshots.commit(receipts)
                break
            except SimulatedCrash:
                versions_after = read_versions()
                assert versions_after in (versions_before, {version})
                outcomes.add(versions_after == versions_before)
    assert outcomes == {True, False} and read_versions() == {version}


def test_inventory_check_reports_all_failures_and_writes_nothing(published, original):
    expected = {"alunos": 19, "municipio": 13, "gone": 1}
    with pytest.raises(StageFailed, match="alunos DIVERGIU: 18 of 19.*gone MISSING"):
        build_gold(published, NEXT_RUN_TIME, database="reruns", expected_rows=expected)
    assert published.gold(INDICATOR).days() == [TODAY]
    assert_unchanged(published, original)


def test_gold_after_quarantine_release_matches_rebuild_with_new_rules(published):
    rules = {"ausente_com_nota": NARROWED_RULES["ausente_com_nota"]}
    table = published.gold(INDICATOR)
    rows_before = published.gold(INDICATOR).read().collect()
    with pytest.raises(StageFailed, match="26 rows went in but 25 came out"):
        reprocess_quarantine(published, rules, NEXT_RUN_TIME, source_rows=26)
    for expected in (6, 0):
        result, _ = release_and_rebuild(
            published, rules, NEXT_RUN_TIME, 25, database="reruns"
        )
        assert result.report.figures["released"] == expected
    rows_after = published.spark.table(SERVING_TABLE).collect()

    build_silver(published, NEXT_RUN_TIME, CurationConfig(rules=rules))
    build_gold(published, NEXT_RUN_TIME, database="reruns")
    assert_rows_equal(table.read(TOMORROW), rows_after)
    assert_rows_equal(table.read(TODAY), rows_before)
    assert {row[:-1] for row in rows_after} != {row[:-1] for row in rows_before}


def test_audits_detect_leaked_target_in_stored_silver(published):
    results_table = published.silver("municipio")
    leaked_target = F.when(F.col("rede") == "2", 50.0).otherwise(F.col("meta_taxa"))
    results_table.write(
        results_table.read().withColumn("meta_taxa", leaked_target), TOMORROW
    )
    build_gold(published, NEXT_RUN_TIME, database="reruns")
    for day, leak_count in [(TODAY, 0), (None, 1)]:
        assert ("leaked_target", leak_count) in run_report(
            published, "explained_nulls", day
        ).collect()
    assert_rows_equal(
        daily_overview(published).filter("ano = 2024"),
        [
            (TODAY, 2024, 5, 0, 1, 2, B, -20.0, 3, 1, 15, 7, 0),
            (TOMORROW, 2024, 5, 0, 1, 2, B, -20.0, 3, 1, 15, 7, 1),
        ],
    )


def test_report_on_empty_lake_raises_error_listing_required_stages(lake):
    with pytest.raises(MissingInput, match="Silver build.*Gold build"):
        daily_overview(lake)
