"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

from __future__ import annotations

import re

import pytest

from primerlake.llm import decontamination
from primerlake.llm.decontamination import drop_contaminated, flag_contaminated
from primerlake.session import create_local_df
from tests.llm.corpora import (
    assert_filtered_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    generate_words,
)

QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} to the market and {b} walks {y} {unit} to the harbour. If {a} then walks"
    " another {x} {unit} while {b} rests, how much further has {a} walked than {b}?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    a="Alice", b="Bruno", x=12, y=7, unit="miles"
)
REWRITTEN_QUESTION = QUESTION_TEMPLATE.format(
    a="Chen", b="Dara", x="1,250.5", y="nine", unit="km"
)
# The same template with inconsistent substitutions, which makes it a different question.
ONE_NAME_QUESTION = QUESTION_TEMPLATE.format(
    a="Chen", b="Chen", x=3, y=4, unit="km"
).replace("her 3", "her 8")
SIX_NAME_QUESTION = re.sub("{[ab]}", "{}", QUESTION_TEMPLATE).format(
    "Ann", "Ben", "Cy", "Di", "Ed", "Flo", x=1, y=2, unit="km"
)
LONG_ITEM_WORDS = generate_words(60, "item")
BENCHMARK_ROWS = [
    (1, ORIGINAL_QUESTION),
    (2, " ".join(LONG_ITEM_WORDS)),
    (2, " ".join(LONG_ITEM_WORDS)),
    (3, "Which river flows through Zedonia?"),
    (4, "yes"),
    (5, None),
    (6, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
    (None, generate_text(20, "no id")),
]


def surround_with_filler(text: str) -> str:
    return f"{generate_text(40, text)}. {text}\n{generate_text(40, 'after')}"


CONTAMINATED_CASES = {
    10: (surround_with_filler(ORIGINAL_QUESTION), [1], False),
    11: (surround_with_filler(REWRITTEN_QUESTION), [1], True),
    12: (ORIGINAL_QUESTION.upper().replace(" ", "!!  "), [1], False),
    13: (surround_with_filler(" ".join(LONG_ITEM_WORDS[20:33])), [2], False),
    14: (
        f"{generate_text(70_000, 'long')} {' '.join(LONG_ITEM_WORDS)} {ORIGINAL_QUESTION.lower()}",
        [1, 2],
        False,
    ),
    15: (surround_with_filler("which river flows through Zedonia"), [3], False),
    16: (generate_text(20, "no id"), [], False),
}
CLEAN_ROWS = [
    (20, surround_with_filler(" ".join(LONG_ITEM_WORDS[20:32]))),
    (21, surround_with_filler(ONE_NAME_QUESTION)),
    (22, surround_with_filler(SIX_NAME_QUESTION)),
    (23, "yes yes yes, which river flows through Paris?"),
    (24, " ".join(map(str, range(100, 140)))),
    (25, " ".join(LONG_ITEM_WORDS[:7])),
    (26, " ".join(LONG_ITEM_WORDS[7:14])),
    *make_edge_case_rows(),
]


def make_benchmark_df(spark, rows=BENCHMARK_ROWS):
    return create_local_df(spark, rows, "item_id long, text string")


def make_corpus_df(spark):
    return documents(
        spark,
        [
            *((doc_id, case[0]) for doc_id, case in CONTAMINATED_CASES.items()),
            *CLEAN_ROWS,
        ],
        1,
    )


@pytest.mark.parametrize("broadcast_limit", [0, decontamination.MAX_BROADCAST_WINDOWS])
def test_flags_only_copies_and_consistent_rewrites(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_limit)
    monkeypatch.setattr(
        "primerlake.operators.copies.MAX_BROADCAST_BYTES", broadcast_limit
    )
    rows = flag_contaminated(make_corpus_df(spark), make_benchmark_df(spark)).collect()
    assert len(rows) == len(CONTAMINATED_CASES) + len(CLEAN_ROWS)
    actual = {
        row.doc_id: (row.item_ids, row.reparameterised)
        for row in rows
        if row.contaminated
    }
    assert actual == {doc_id: case[1:] for doc_id, case in CONTAMINATED_CASES.items()}


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_drop_contaminated_filters_by_row_text(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr("primerlake.llm.documents.MAX_BROADCAST_ROWS", broadcast_limit)
    docs_df = documents(
        spark,
        [
            *CLEAN_ROWS,
            (None, ORIGINAL_QUESTION),
            (9007, ORIGINAL_QUESTION),
            (9007, ORIGINAL_QUESTION),
        ],
    )
    assert_filtered_rows(
        drop_contaminated(docs_df, make_benchmark_df(spark)), CLEAN_ROWS
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        flag_contaminated(documents(spark, []), make_benchmark_df(spark)).collect()
        == []
    )
    assert (
        flag_contaminated(make_corpus_df(spark), make_benchmark_df(spark, []))
        .filter("contaminated")
        .isEmpty()
    )
