from __future__ import annotations

import random

import pytest

from primerlake.llm.substrings import dedup_substrings
from tests.llm import brute_force
from tests.llm.brute_force import split_words
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    generate_words,
)


def assert_matches_brute_force(spark, rows, min_words, **options):
    actual = dedup_substrings(documents(spark, rows), min_words, **options).collect()
    normalized = [
        (row.doc_id, " ".join(split_words(row.text)), *row[2:4]) for row in actual
    ]
    assert sort_rows(normalized) == sort_rows(
        brute_force.remove_repeated_windows(rows, min_words)
    )
    return {row.doc_id: row for row in actual}


def test_min_words_boundary_and_edge_case_rows(spark):
    passage = generate_words(200, "passage")
    rows = [
        (1, " ".join(passage)),
        (2, f"before {' '.join(passage[10:59])} after"),
        (3, f"  before\n{' '.join(passage[60:110])} after  all\n"),
        (4, f"x y z {'\t'.join(passage[5:190])}"),
        (5, " ".join(passage[:80]).upper()),
        (6, f"{generate_text(60, 'self')} {generate_text(60, 'self')}"),
        (7, "la " * 300),
        *[(9, " ".join(passage[:90]))] * 2,
        (9, f"same id, other text {' '.join(passage[100:])}"),
        (8, "la " * 49 + "di " + "la " * 51),
        *make_edge_case_rows(),
        (9100, generate_text(60_000, "long")[5000:]),
    ]
    actual = assert_matches_brute_force(spark, rows, 50)
    assert actual[2].text == rows[1][1]
    assert actual[3].text == "  before\nafter  all\n"
    assert [tuple(repeat) for repeat in actual[4].repeats] == [(3, 185, 1, 5)]


def test_deduplicates_frequent_passage_in_different_contexts(spark):
    passage = generate_words(70, "hot")
    phrase = generate_text(30, "too short")
    rows = []
    for n in range(150):
        parts = [
            generate_text(n % 45, n % 60),
            *passage[n % 7 :],
            generate_text(40, -n),
            phrase,
            generate_text(25, n % 9),
        ]
        rows.append((n, " ".join(parts)))
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize(
    "letters, min_words, anchor_words", [("ab", 12, 3), ("abc", 8, 6)]
)
def test_reports_matching_source_spans_with_small_vocabulary(
    spark, letters, min_words, anchor_words
):
    rng = random.Random(3)
    rows = [
        (n, " ".join(rng.choices(letters, k=rng.randint(0, 120)))) for n in range(60)
    ]
    actual = assert_matches_brute_force(
        spark, rows, min_words, anchor_words=anchor_words
    )
    repeats = [
        (doc_id, *repeat) for doc_id, row in actual.items() for repeat in row.repeats
    ]
    assert repeats
    for doc_id, start, length, source_id, source_start in repeats:
        doc_words = rows[doc_id][1].split()
        source_words = rows[source_id][1].split()
        assert source_id < doc_id and length >= min_words
        assert (
            doc_words[start : start + length]
            == source_words[source_start : source_start + length]
        )


def test_empty_input(spark):
    assert dedup_substrings(documents(spark, [])).collect() == []
