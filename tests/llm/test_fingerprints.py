from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from primerlake.llm.fingerprints import (
    MAX_PIECES,
    fingerprint,
    fingerprint_similarity,
    find_piece_boundaries,
    piecewise_hash,
)
from primerlake.session import create_local_df
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    generate_words,
)


def compute_similarities(spark, pairs) -> list[float]:
    pairs_df = create_local_df(spark, pairs, "one string, other string")
    return [
        value
        for value, in pairs_df.select(fingerprint_similarity("one", "other")).collect()
    ]


def test_fingerprint_depends_only_on_text(spark):
    rows = [*make_edge_case_rows(), (1, "ab" * 200_000), (2, "\x00"), (3, "\x00\x00")]
    actual = documents(spark, rows).select("doc_id", fingerprint()).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, piecewise_hash(text or "")) for doc_id, text in rows
    )
    signature_pattern = f"[A-Za-z0-9+/]{{0,{MAX_PIECES}}}"
    assert all(
        re.fullmatch(rf"\d+:{signature_pattern}:{signature_pattern}", value)
        for _, value in actual
    )
    assert documents(spark, []).select(fingerprint()).collect() == []


@pytest.mark.parametrize("size", [60, 700, 40_000])
def test_similarity_reflects_text_overlap(spark, size):
    text = generate_text(size, size)
    other = generate_text(size, "other")
    edit_length = len(text) // 3
    variants = [
        text,
        f"inserted {text}",
        text[:-edit_length] + other[:edit_length],
        text[edit_length:],
        other,
    ]
    identical, shifted, rewritten, truncated, unrelated = compute_similarities(
        spark, [(piecewise_hash(text), piecewise_hash(variant)) for variant in variants]
    )
    assert identical == 1 and 0.85 < shifted < 1
    assert 0.45 < rewritten < 0.85 and 0.45 < truncated < 0.85
    assert unrelated < 0.2


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 15), max_size=120), st.sampled_from([1, 2, 4, 8, 16]))
def test_piece_boundaries_match_sequential_scan(hash_prefixes, block_size):
    expected, candidates = [0], []
    for end, value in enumerate(hash_prefixes, 1):
        length = end - expected[-1]
        if 2 * length >= block_size:
            candidates.append((value, -end))
        if candidates and value * block_size < 16 or end == len(hash_prefixes):
            expected.append(end)
            candidates = []
        elif length == 2 * block_size:
            expected.append(-min(candidates)[1])
            candidates = [
                c for c in candidates if 2 * (-c[1] - expected[-1]) >= block_size
            ]
    assert (
        find_piece_boundaries(
            np.array(hash_prefixes, np.uint64) << 60, block_size
        ).tolist()
        == expected
    )


def test_repetitive_and_short_texts_stay_similar_after_edits(spark):
    repetitive_texts = [f"{word} " * 400 for word in generate_words(40, "stutter")]
    mixed_texts = [
        generate_text(200, word) + f" {word}" * 200
        for word in generate_words(40, "mixed")
    ]
    other, pairs = generate_text(2_000, "other"), []
    for text in [*repetitive_texts, *mixed_texts, "a" * 5_000, "tiny", "seven 7"]:
        edit_length = len(text) // 3
        pairs.append(
            (
                piecewise_hash(text),
                piecewise_hash(text[:-edit_length] + other[:edit_length]),
            )
        )
    assert all(0.35 < value < 0.9 for value in compute_similarities(spark, pairs))


def test_similarity_weights_start_and_end_of_repetitive_text_equally(spark):
    filler = "menu | " * 3_000
    text_a = generate_text(1_500, "one")
    text_b = generate_text(1_500, "other")
    text_pairs = [
        (filler + text_a, filler + text_b),
        (text_a + filler, text_b + filler),
    ]
    suffix_edit_score, prefix_edit_score = compute_similarities(
        spark, [tuple(map(piecewise_hash, pair)) for pair in text_pairs]
    )
    assert (
        suffix_edit_score == pytest.approx(prefix_edit_score, abs=0.1)
        and suffix_edit_score < 0.9
    )


def test_only_equal_block_sizes_are_compared(spark):
    pairs = [
        ("4:abcd:ef", "4:abxd:gh"),
        ("4:abcd:ef", "8:eg:z"),
        ("8:eg:z", "4:abcd:ef"),
        ("4:abcd:ef", "16:abcd:ef"),
        (piecewise_hash(""), piecewise_hash("")),
        (piecewise_hash(""), piecewise_hash("a")),
        (None, "4:abcd:ef"),
    ]
    assert compute_similarities(spark, pairs) == [0.75, 0.5, 0.5, 0, 1, 0, None]
