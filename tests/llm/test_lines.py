from __future__ import annotations

import numpy as np
import pytest

from primerlake.llm import bloom
from primerlake.llm.documents import select_texts
from primerlake.llm.lines import (
    dedup_lines,
    drop_repeated_lines,
    find_duplicate_candidates,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_filtered_rows,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

FOOTER = "subscribe to our made-up newsletter"


def make_corpus_rows():
    line_edge_cases = [
        (1, f"{FOOTER}\nown line\n  {FOOTER.upper()}\t\r\n"),
        (2, FOOTER),
        (2, FOOTER),
        (2, f"same id, other text\n{FOOTER}"),
        *((3 + i, f"{'é' * 19}\n{'é' * 20}\n\n") for i in range(3)),
        (6, "É" * 20),
        *((7 + i, "held by two documents only\n" * 3) for i in range(2)),
        (None, FOOTER),
    ]
    hot_key_rows = [
        (100 + n, f"{generate_text(12, n)}\n{FOOTER}\n{generate_text(12, n % 40)}")
        for n in range(300)
    ]
    return [
        *line_edge_cases,
        *hot_key_rows,
        *make_edge_case_rows(),
        (50, "\n".join([FOOTER, "x"] * 20_000)),
    ]


@pytest.mark.parametrize(
    "min_documents, keep, keeper", [(3, "last", max), (2, "first", min)]
)
def test_dedup_lines_matches_brute_force(spark, min_documents, keep, keeper):
    result_df = dedup_lines(
        documents(spark, make_corpus_rows()), 20, min_documents, keep
    )
    expected = brute_force.remove_repeated_lines(
        make_corpus_rows(), 20, min_documents, keeper
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_dedup_lines_matches_brute_force_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_WORDS", 0)
    monkeypatch.setattr("primerlake.llm.documents.MAX_FILTERED_ROWS", 0)
    result_df = dedup_lines(documents(spark, make_corpus_rows()), 20, 3, "last")
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force.remove_repeated_lines(make_corpus_rows())
    )


def test_saturated_bloom_filters_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(bloom, "HASHES_PER_WORD", 10**6)
    monkeypatch.setattr("primerlake.operators.copies.MAX_BROADCAST_BYTES", 0)
    deduped_rows = brute_force.remove_repeated_lines(make_corpus_rows())
    expected = [
        (doc_id, deduped_text if num_removed else text)
        for (doc_id, text), (_, deduped_text, _, num_removed) in zip(
            make_corpus_rows(), deduped_rows
        )
    ]
    assert_filtered_rows(
        drop_repeated_lines(documents(spark, make_corpus_rows()), 20, 3, "last"),
        expected,
    )


def test_prefilter_emits_only_duplicate_candidates(spark):
    rows = [
        (n, "\n".join(generate_text(8, (n, line)) for line in range(20)))
        for n in range(200)
    ]
    rows += [(1000 + n, generate_text(8, (n, 0))) for n in range(50)]
    candidates_df = find_duplicate_candidates(
        select_texts(documents(spark, rows, 7), "binary"), 1
    )
    assert 100 <= candidates_df.count() < 140


def test_folded_bloom_filter_preserves_membership():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    word_indices, bit_masks = bloom.places(hashes[:3000], 1 << 20)
    folded_filter = np.zeros(bloom.bloom_size_in_words(3000), np.int64)
    np.bitwise_or.at(folded_filter, word_indices % len(folded_filter), bit_masks)
    assert bloom.might_contain(folded_filter, hashes[:3000]).all()
    assert bloom.might_contain(folded_filter, hashes[3000:]).mean() < 0.01


def test_handles_empty_corpus_and_rejects_invalid_min_documents(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        dedup_lines(documents(spark, []), min_documents=1)
