"""End-to-end pipeline tests on a small corpus with injected cases. The toxic text is synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from primerlake.llm.queries import read_table
from primerlake.session import stored
from tests.llm.corpora import sort_rows, make_edge_case_rows, generate_text
from tests.support import write_parquet

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, score string, n_chars bigint"
)
FOOTER = "a footer that three pages share"
ITEM = generate_text(25, "item")
ARTICLE = generate_text(3000, "article")

INJECTED_ROWS = [
    (100, f"{generate_text(30, 'rude')} you stupid idiot\n{FOOTER}"),
    (101, f"{generate_text(30, 101)}\n{FOOTER}"),
    (102, f"{FOOTER}\n{generate_text(30, 101)}"),
    (103, f"{generate_text(30, 103)}\n{FOOTER}"),
    (104, ARTICLE),
    (105, f"{ARTICLE} again"),
    (106, f"{generate_text(30, 106)} {ITEM}"),
]


def write_documents(output_dir, rows):
    rows_with_metadata = [
        (doc_id, text, None, "mine", text and len(text) or None)
        for doc_id, text in rows
    ]
    write_parquet(output_dir / "documents.parquet", DOCUMENT_SCHEMA, rows_with_metadata)
    write_parquet(
        output_dir / "labels.parquet",
        "doc_id bigint, toxic bigint",
        [(1, 0), (None, None)],
    )
    write_parquet(
        output_dir / "benchmark.parquet", "item_id bigint, text string", [(1, ITEM)]
    )
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        *((n, generate_text(40, n)) for n in range(20)),
        *INJECTED_ROWS,
        *make_edge_case_rows(5_000),
    ]
    data_dir = write_documents(tmp_path, rows)
    docs_df, dropped_ids_by_stage, retained_rows = read_table(spark, data_dir), [], []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, stored(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        retained_rows = docs_df.collect()
        dropped_ids_by_stage.append(
            {row.doc_id for row in input_df.collect()}
            - {row.doc_id for row in retained_rows}
        )

    # Document 102 becomes a duplicate of 101 once the footer is removed.
    assert dropped_ids_by_stage == [
        {100},
        set(),
        {102, 105, 9002, 9003, 9008, 2**62},
        {106},
    ]
    rows_by_id = {row.doc_id: row for row in retained_rows}
    assert rows_by_id[101] == (
        101,
        generate_text(30, 101),
        None,
        "mine",
        len(generate_text(30, 101)),
    )
    assert rows_by_id[103].text.endswith(FOOTER) and rows_by_id[9001].text is None

    first_chunks_df = (
        corpus_pipeline.run(spark, data_dir).filter("piece = 0").select("doc_id")
    )
    assert sort_rows(first_chunks_df.collect()) == sort_rows(
        [row.doc_id] for row in retained_rows
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["no rows", "only nulls"])
def test_handles_empty_or_all_null_corpus(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, rows)).count() == len(
        rows
    )
