from __future__ import annotations

import json

from primerlake.cli import build_parser, main
from primerlake.jobs.publication import VersionedSeries
from primerlake.queries.attainment import FURTHEST_FROM_TARGET_SQL
from primerlake.streaming.contract import MESSAGE_SCHEMA
from tests.support import RUN_TIME, assert_rows_equal, event, write_stream_file, run_sql


def test_stages_run_individually(lake, awkward_dir, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps({"sem_nota": "presente AND proficiencia IS NULL"}))
    write_stream_file(
        inbox, MESSAGE_SCHEMA, [(1, RUN_TIME, None, b"made up and broken")]
    )
    write_stream_file(
        inbox,
        MESSAGE_SCHEMA,
        [(2, RUN_TIME, None, event(without=["rede", "id_aluno"]))],
    )

    def run(*arguments) -> int:
        return main([*map(str, arguments), "--lake", lake.root])

    assert run("silver") == run("follow") == 1
    assert run("bronze", "--sources", awkward_dir) == 0
    assert (
        run(
            "import-events",
            "--events",
            f"{awkward_dir}/eventos_resultado_aluno.parquet",
        )
        == 0
    )
    assert run("publish", "--inbox", inbox) == 0
    assert run("consume", "--inbox", inbox) == 0
    assert run("silver", "--year", 2026, "--cut", 0) == 0
    assert run("gold", "--database", "from_shell") == 1
    assert run("gold", "--year", 2026, "--database", "from_shell") == 0
    assert run("reprocess", "--rules", rules_path) == 0

    row_count = lake.gold("indicador_municipio").read().count()
    assert run("merge") == 0 and VersionedSeries(lake).read().count() == row_count
    source = {"location": f"{awkward_dir}/meta_alfabetizacao_municipio.parquet"}
    columns = {"municipality": "id_municipio", "year": "ano"}
    entry = {
        "source": source,
        **columns,
        "features": {"turnout": "percentual_participacao"},
    }
    (tmp_path / "outside.json").write_text(json.dumps({"declared": entry}))
    assert run("enrich", "--outside", tmp_path / "outside.json") == 0
    enriched_df = lake.gold("indicador_enriquecido").read()
    assert (
        enriched_df.count() == row_count
        and enriched_df.filter("turnout = 90").count() > 0
    )

    sql = "SELECT concat('lowest ', min(taxa)) FROM later.indicador_municipio WHERE ano = 2026"
    assert run("sql", sql, "--database", "later") == 0
    assert run("dead-letters") == run("inventory", "--area", "silver") == 0
    stdout = capsys.readouterr().out
    expected = ("lowest 81.8", "made up and broken", "id_aluno,rede", "estimativa_2026")
    assert all(text in stdout for text in expected)

    (tmp_path / "expected.json").write_text(json.dumps({"alunos": 1}))
    assert run("gold", "--year", 2026, "--expect", tmp_path / "expected.json") == 1
    assert run("silver", "--expect", tmp_path / "expected.json") == 1
    assert (
        run(
            "release", "--rules", rules_path, "--year", 2026, "--database", "from_shell"
        )
        == 0
    )
    assert run("compact", "--before", "2100-01-01") == 0
    assert run("replay", "--database", "from_shell") == 0
    assert run("report", "gap_triage", "--day", "2000-01-01") == 1
    assert run("report", "explained_nulls") == run("overview") == 0
    assert run("dead-letters", "--causes") == 0
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("SUCESSO", "absent_student", "furthest_id", "senders")
    )


def test_manifest_sets_source_format_and_failed_run_exits_with_1(lake, tmp_path):
    (tmp_path / "t.csv").write_text("a;b\n1;2\n")
    (tmp_path / "inbox").mkdir()
    options = {"header": "true", "sep": ";"}
    entry = {"location": str(tmp_path / "t.csv"), "format": "csv", "options": options}
    (tmp_path / "sources.json").write_text(json.dumps({"t": entry}))
    path_args = [
        "--sources",
        str(tmp_path / "sources.json"),
        "--inbox",
        str(tmp_path / "inbox"),
    ]
    assert main(["run", "--lake", lake.root, *path_args]) == 1
    assert_rows_equal(lake.bronze("t").read().select("a", "b"), [("1", "2")])


def test_query_writes_result_to_output_path(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "answer")
    assert (
        main(
            [
                "query",
                "furthest_from_target",
                "--data",
                awkward_dir,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    expected = run_sql(awkward_dir, FURTHEST_FROM_TARGET_SQL).fetchall()
    assert_rows_equal(spark.read.parquet(output_path), expected)


def test_query_database_defaults_to_scratch_and_can_be_overridden(spark, awkward_dir):
    arguments = ["query", "gold_build", "--data", awkward_dir]
    assert build_parser().parse_args(arguments).database == "scratch"
    assert build_parser().parse_args(["gold", "--lake", "any"]).database == "gold"
    assert main([*arguments, "--database", "chosen"]) == 0
    assert spark.catalog.tableExists("chosen.indicador_municipio")
