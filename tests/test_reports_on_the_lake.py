"""Check that reports return the same results from stored lake tables as from the source tables."""

from __future__ import annotations

import pytest

from primerlake import Lake, parquet_manifest
from primerlake.jobs.bronze import ingest_bronze
from primerlake.jobs.gold import build_gold
from primerlake.jobs.silver import build_silver
from primerlake.queries.index import named_queries
from primerlake.queries.inputs import read_table
from primerlake.reports.stored import REPORTS, run_report
from primerlake.streaming.event_log import import_events
from tests.support import RUN_TIME, assert_rows_equal, run_sql
from tests.test_queries_match_sql import EXPECTED_SQL


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory) -> Lake:
    lake = Lake(spark, tmp_path_factory.mktemp("built"))
    ingest_bronze(lake, parquet_manifest(awkward_dir), RUN_TIME)
    import_events(lake, read_table(spark, awkward_dir, "eventos_resultado_aluno"))
    build_silver(lake, RUN_TIME)
    build_gold(lake, RUN_TIME, database="reported")
    return lake


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_stored_tables(spark, built, awkward_dir, name):
    query = named_queries()[name]
    actual_df = run_report(built, name)
    if query in EXPECTED_SQL:
        expected = run_sql(awkward_dir, EXPECTED_SQL[query])
        assert_rows_equal(actual_df.select(*expected.columns), expected.fetchall())
    else:
        assert_rows_equal(actual_df, query(spark, awkward_dir))
