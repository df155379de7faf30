"""Tests for snapshot tables, batch logs and the SQL catalog."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from primerlake import CheckFailed, Lake, LakeError, MissingInput
from primerlake.session import create_local_df
from primerlake.sources.catalog import publish_table, register_views
from primerlake.sources.inventory import (
    inventory_report,
    require_inventory,
    storage_report,
)
from primerlake.sources.layout import BRONZE, GOLD
from primerlake.sources.logs import UpsertTable
from primerlake.sources.snapshots import commit, read_latest_snapshots
from tests.support import SimulatedCrash, assert_rows_equal, dying_before_commit_of

MONDAY = date(2025, 12, 8)
TUESDAY = date(2025, 12, 9)
WEDNESDAY = date(2025, 12, 10)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_rerun_overwrites_only_its_own_partition(spark, lake, tmp_path):
    table = lake.bronze("t")
    table.write(spark.range(2), MONDAY)
    table.write(spark.range(10, 15), TUESDAY)
    result = table.write(spark.range(20, 23), TUESDAY)
    assert (result.written_rows, result.written_columns, result.status) == (3, 1, "OK")
    assert ids(table.read()) == [20, 21, 22]
    assert ids(spark.read.parquet(str(tmp_path / "lake/bronze/t"))) == [
        0,
        1,
        20,
        21,
        22,
    ]
    assert all("data_ingestao=2025-12-09" in path for path in table.read().inputFiles())

    table.write(spark.range(0), TUESDAY)
    assert (table.newest_day(), ids(table.read()), ids(table.read(MONDAY))) == (
        TUESDAY,
        [],
        [0, 1],
    )


@pytest.mark.parametrize("day", [MONDAY, TUESDAY], ids=["same day", "next day"])
def test_failed_write_leaves_readers_on_last_snapshot(spark, lake, day):
    table = lake.bronze("t")
    table.write(spark.range(3), MONDAY)
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id"
    )
    with pytest.raises(SparkRuntimeException):
        table.write(failing_df, day)
    assert (table.days(), ids(table.read())) == ([MONDAY], [0, 1, 2])


def test_uncommitted_files_are_ignored_and_then_overwritten(spark, lake):
    table = lake.bronze("t")
    table.write(spark.range(1), MONDAY)
    table.stage(spark.range(50), TUESDAY)
    assert ids(table.read()) == ids(table.history()) == [0]
    table.write(spark.range(2), TUESDAY)
    assert ids(table.read()) == [0, 1]


def test_multi_table_commit_aborts_if_one_snapshot_fails_reconciliation(spark, lake):
    good, bad = (
        lake.silver(name).stage(spark.range(3), MONDAY) for name in ("good", "bad")
    )
    with pytest.raises(CheckFailed, match="silver/bad: 3 of 4 rows, DIVERGIU"):
        commit([good, replace(bad, expected_rows=4)])
    assert not good.table.exists()


def test_backfill_is_not_committed_if_reconciliation_fails(spark, lake):
    table = lake.bronze("t")
    with pytest.raises(CheckFailed):
        table.backfill(spark.range(3), F.lit(MONDAY), {MONDAY: 4})
    assert not table.exists()


def test_reading_missing_snapshot_raises_without_fallback(spark, lake):
    table = lake.bronze("t")
    table.write(spark.range(1), MONDAY)
    table.write(spark.range(1), WEDNESDAY)
    with pytest.raises(MissingInput, match="2025-12-09"):
        table.read(TUESDAY)


def test_error_lists_all_missing_tables_and_their_upstream_stages(lake):
    with pytest.raises(
        MissingInput, match="bronze/a.*batch ingest.*silver/b.*Silver build"
    ):
        read_latest_snapshots([lake.bronze("a"), lake.silver("b")])


@pytest.mark.parametrize("name", ["", "..", "../other", "a/b", "*", "_hidden"])
def test_path_unsafe_table_names_are_rejected(lake, name):
    with pytest.raises(ValueError):
        lake.bronze(name)


def test_lake_root_accepts_uri_with_special_characters(spark, tmp_path):
    lake = Lake(spark, f"file://{tmp_path}/lago d'água/")
    lake.gold("t").write(spark.range(2), MONDAY)
    assert ids(spark.table(publish_table(lake, lake.gold("t"), "odd_root"))) == [0, 1]


def test_log_append_is_idempotent_and_ignores_failed_attempts(spark, lake):
    log = lake.log(BRONZE, "log", "id bigint", producer="the feeder")
    with dying_before_commit_of("log"), pytest.raises(SimulatedCrash):
        log.append(spark.range(2), "one", MONDAY)
    with pytest.raises(MissingInput, match="run the feeder first"):
        log.read()
    assert log.append(spark.range(2), "one", TUESDAY) == log.append(
        spark.range(9), "one", MONDAY
    )
    assert_rows_equal(
        log.read().select("id", "data_processamento"), [(0, TUESDAY), (1, TUESDAY)]
    )


def test_log_matches_columns_by_name(spark, lake):
    log = lake.log(BRONZE, "log", "id bigint, note string")
    log.append(spark.sql("SELECT 1L AS id"), "narrow", MONDAY)
    log.append(spark.sql("SELECT 9 AS added, 'x' AS note, 2L AS id"), "wide", TUESDAY)
    assert_rows_equal(log.read().select(*log.columns), [(1, None), (2, "x")])
    all_columns_df = log.read(all_columns=True).select("id", "note", "added")
    assert_rows_equal(all_columns_df, [(1, None, None), (2, "x", 9)])


def test_upsert_table_keeps_latest_row_per_key_and_skips_old_batches(spark, lake):
    schema = "id bigint, value string"
    table = UpsertTable(lake.log(GOLD, "t", schema), ["id"], full_every=3)
    expected = {}
    assert table.read().isEmpty()
    upserts = [{1: "a", 2: "b", None: "n"}, {2: None}, {}, {1: "c"}, {3: "d"}]
    for i, changes in enumerate(upserts):
        table.upsert(
            create_local_df(spark, changes.items(), schema), f"batch-{i}", MONDAY
        )
        expected.update(changes)
        assert_rows_equal(table.read(), expected.items())
    assert not any("batch-0" in path for path in table.read().inputFiles())


def test_publish_updates_table_location_without_copying_data(spark, lake, tmp_path):
    table = lake.gold("t")
    table.write(spark.range(1), MONDAY)
    name = publish_table(lake, table, "moving")
    assert ids(spark.table(name)) == [0]

    table.write(spark.range(2), TUESDAY)
    files = set(tmp_path.rglob("*.parquet"))
    assert ids(spark.table(name)) == [0]
    assert ids(spark.table(publish_table(lake, table, "moving"))) == [0, 1]
    assert set(tmp_path.rglob("*.parquet")) == files

    table.write(spark.range(1).withColumn("added", F.lit(7)), WEDNESDAY)
    assert_rows_equal(spark.table(publish_table(lake, table, "moving")), [(0, 7)])
    assert files < set(tmp_path.rglob("*.parquet"))


def test_publish_does_not_overwrite_managed_table(spark, lake):
    spark.sql("CREATE DATABASE owned")
    spark.range(5).write.saveAsTable("owned.t")
    lake.gold("t").write(spark.range(1), MONDAY)
    with pytest.raises(LakeError, match="not an external table"):
        publish_table(lake, lake.gold("t"), "owned")
    assert spark.table("owned.t").count() == 5


def test_views_expose_latest_snapshot_and_full_log(spark, lake, tmp_path):
    log = lake.log(BRONZE, "log", "id bigint")
    for num_rows, day in enumerate([MONDAY, TUESDAY], start=1):
        lake.silver("t").write(spark.range(num_rows), day)
        log.append(spark.range(num_rows), str(day), day)
    lake.silver("unfinished").stage(spark.range(1), MONDAY)
    (tmp_path / "lake/silver/notes.txt").touch()

    assert register_views(lake) == ["bronze_log", "silver_t"]
    assert_rows_equal(spark.sql("SELECT * FROM silver_t"), [(0, TUESDAY), (1, TUESDAY)])
    assert ids(spark.sql("SELECT id FROM bronze_log")) == [0, 0, 1]


def test_inventory_reports_all_failures_at_once(spark, lake):
    for name in ("right", "short"):
        lake.bronze(name).write(spark.range(2), MONDAY)
    require_inventory(inventory_report(lake, {"right": 2}))
    with pytest.raises(CheckFailed) as exc_info:
        require_inventory(inventory_report(lake, {"right": 2, "short": 3, "gone": 1}))
    assert all(
        word in str(exc_info.value) for word in ("short", "DIVERGIU", "gone", "MISSING")
    )


def test_storage_report_includes_logs_and_skips_uncommitted_writes(
    spark, lake, tmp_path
):
    lake.bronze("t").write(spark.range(0, 4, 1, 2), MONDAY)
    lake.log(BRONZE, "log", "id bigint").append(spark.range(0, 3, 1, 1), "one", TUESDAY)
    stored_bytes = sum(path.stat().st_size for path in tmp_path.rglob("part-*.parquet"))
    lake.bronze("t").stage(spark.range(9), TUESDAY)

    report = {row[:2]: row[2:] for row in storage_report(lake).collect()}
    assert report["t", "2025-12-08"][:2] == (4, 2) and report["log", "2025-12-09"][
        :2
    ] == (3, 1)
    assert report["total", "total"] == (7, 3, stored_bytes)
