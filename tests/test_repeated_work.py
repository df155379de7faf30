"""Check that jobs avoid redundant scans and recomputation while still producing correct results."""

from __future__ import annotations

from datetime import date, datetime, time

import pytest
from pyspark.sql import functions as F

from primerlake import Lake, parquet_manifest
from primerlake.jobs import silver
from primerlake.jobs.bronze import ingest_bronze
from primerlake.jobs.gold import build_gold
from primerlake.jobs.reporting import StageFailed
from primerlake.jobs.silver import TABLE_BUILDERS, build_silver
from primerlake.plans.curated import Curated, CurationConfig
from primerlake.queries.inputs import read_tables
from primerlake.reports.stored import daily_overview
from primerlake.session import session_settings
from primerlake.streaming.event_log import import_events
from tests.awkward_tables import SCHEMAS
from tests.support import NEXT_RUN_TIME, RUN_TIME, assert_rows_equal
from tests.test_plans import get_query_plan, find_table_scans

EVENTS_TABLE = "eventos_resultado_aluno"
SCREENING_TABLES = ["students", "quarantine"]
DAYS = [date(2025, 10, day) for day in (1, 7, 8)]


@pytest.fixture(scope="module")
def raw(spark, awkward_dir):
    return read_tables(spark, awkward_dir, *SCHEMAS)


@pytest.fixture
def loaded(lake, raw, awkward_dir) -> Lake:
    """Ingest all sources on the first of `DAYS` and reload the results on each later day."""
    ingest_bronze(
        lake, parquet_manifest(awkward_dir), datetime.combine(DAYS[0], time())
    )
    import_events(lake, raw[EVENTS_TABLE])
    for day in DAYS[1:]:
        lake.bronze("municipio").write(raw["municipio"], day)
    return lake


def test_carried_forward_table_with_missing_rows_is_not_committed(lake, raw):
    (receipt,) = build_silver(lake, RUN_TIME, parts=["students"], raw=raw).receipts
    receipt.table.write(receipt.table.read().limit(1), receipt.day)
    with pytest.raises(StageFailed, match="18 rows went in but 1 came out"):
        build_silver(
            lake,
            NEXT_RUN_TIME,
            parts=["students"],
            raw=raw,
            carried={"students": receipt},
        )
    assert receipt.table.days() == [receipt.day]


def test_silver_skips_input_count_and_reads_each_codebook_once(lake, raw, monkeypatch):
    df_class, action_inputs = type(raw["alunos"]), []

    def record_input_files(action):
        def wrapper(df, *args):
            action_inputs.append(" ".join(df.inputFiles()))
            return action(df, *args)

        return wrapper

    for name in ("count", "take"):
        monkeypatch.setattr(df_class, name, record_input_files(getattr(df_class, name)))
    build_silver(lake, RUN_TIME, raw=raw)
    assert sum("/alunos.parquet" in files for files in action_inputs) == 0
    assert sum("/dicionario.parquet" in files for files in action_inputs) == 2


def test_students_are_sorted_before_adding_labels_and_stored_in_year_order(
    spark, lake, raw
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        plan = get_query_plan(TABLE_BUILDERS["students"][0](lake, Curated(raw)).rows)
    (scan,) = find_table_scans(plan, "alunos")
    assert "id_escola" not in scan and "Exchange" not in plan
    assert "rede_nome" not in plan[plan.index("Sort [ano") :]
    build_silver(lake, RUN_TIME, parts=["students"], raw=raw)
    years = [row.ano for row in lake.silver("alunos").read().collect()]
    assert years == sorted(years) and len(set(years)) > 1


@pytest.mark.parametrize("labels", ["inline", "joined"])
@pytest.mark.parametrize(
    "change, curation, approved, quarantined",
    [
        (lambda df: df.union(df), None, 36, 14),
        (lambda df: df.withColumn("ano", F.lit(None).cast("bigint")), None, 18, 7),
        (lambda df: df.limit(0), None, 0, 0),
        (lambda df: df, CurationConfig(rules={"everyone": "true"}), 0, 25),
    ],
    ids=["repeated", "null years", "empty", "all rejected"],
)
def test_student_row_counts_reconcile_for_edge_cases(
    spark, lake, raw, monkeypatch, labels, change, curation, approved, quarantined
):
    tables = {"alunos": change(raw["alunos"]), "dicionario": raw["dicionario"]}
    if labels == "joined":
        monkeypatch.setattr("primerlake.operators.copies.MAX_BROADCAST_BYTES", -1)
        unused_codes_df = spark.range(100, 200).selectExpr(
            "'alunos' AS id_tabela", "'rede' AS nome_coluna", "string(id) AS chave"
        )
        tables["dicionario"] = raw["dicionario"].unionByName(
            unused_codes_df, allowMissingColumns=True
        )
    report = build_silver(lake, RUN_TIME, curation, SCREENING_TABLES, tables)
    assert [receipt.written_rows for receipt in report.receipts] == [
        approved,
        quarantined,
    ]


@pytest.mark.parametrize("rows, files, jobs", [(0, 1, 2), (9, 1, 2), (9, 3, 3)])
def test_write_verification_counts_once_and_shuffles_only_for_multiple_files(
    spark, lake, rows, files, jobs
):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", lake.root)
    try:
        receipt = lake.silver("numbers").write(
            spark.range(0, rows, 1, files), RUN_TIME.date()
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert (receipt.written_rows, receipt.written_columns) == (rows, 1)
    assert len(sc.statusTracker().getJobIdsForGroup(lake.root)) == jobs


@pytest.fixture
def built(lake, raw) -> Lake:
    build_silver(lake, RUN_TIME, raw=raw)
    build_gold(lake, RUN_TIME, database="overview")
    return lake


def test_daily_overview_scans_students_once(spark, built):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        plan = get_query_plan(daily_overview(built))
    assert plan.count("/silver/alunos/") == 1 and " as string)" not in plan
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert sum("id_municipio" in line for line in shuffles) == 2


def test_daily_overview_counts_edge_case_rows_from_silver_as_of_each_day(built):
    def get_audit_counts():
        columns = [
            "blind_rows",
            "reproduced_rows",
            "approved_students",
            "quarantined_students",
        ]
        return (
            daily_overview(built)
            .filter("ano = 2024")
            .select("data_processamento", *columns)
        )

    today = RUN_TIME.date()
    tomorrow = NEXT_RUN_TIME.date()
    students_table = built.silver("alunos")
    results_table = built.silver("municipio")
    build_gold(built, NEXT_RUN_TIME, database="overview")
    assert_rows_equal(
        get_audit_counts(), [(today, 3, 1, 15, 7), (tomorrow, 3, 1, 15, 7)]
    )

    edge_case_df = df = students_table.read()
    for column in ("ano", "id_municipio", "rede_nome"):
        edge_case_df = edge_case_df.union(df.withColumn(column, F.lit(None)))
    students_table.write(edge_case_df, tomorrow)
    df = results_table.read()
    results_table.write(
        df.union(df).union(df.withColumn("id_municipio", F.lit(None))), tomorrow
    )
    assert_rows_equal(
        get_audit_counts(), [(today, 3, 1, 15, 7), (tomorrow, 2 * 3 + 5, 2, 3 * 15, 7)]
    )

    students_table.write(edge_case_df.limit(0), tomorrow)
    assert_rows_equal(
        get_audit_counts(), [(today, 3, 1, 15, 7), (tomorrow, 3 * 5, 0, 0, 7)]
    )
