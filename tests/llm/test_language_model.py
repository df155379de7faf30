from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from primerlake.llm import hmm, language_model
from primerlake.llm.hmm import HiddenMarkovModel
from primerlake.llm.language_model import score_texts, train_and_score
from tests.llm.brute_force import lowercase_ascii, split_words
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

SEQUENCES = [
    np.array(symbols, "<u2") for symbols in ([0, 3, 1], [2], [1, 1, 0, 2, 3], [3, 0, 0])
]


def make_random_model() -> HiddenMarkovModel:
    return HiddenMarkovModel.from_counts(
        np.random.default_rng(0).random((1 + 3 + 4, 3))
    )


@pytest.mark.parametrize("cells", [9, hmm.CELLS_AT_ONCE])
def test_likelihoods_and_counts_equal_sums_over_all_state_paths(monkeypatch, cells):
    monkeypatch.setattr(hmm, "CELLS_AT_ONCE", cells)
    model = make_random_model()
    log_likelihoods, counts = [], model.no_counts()
    for symbols in SEQUENCES:
        paths = np.array(list(product(range(3), repeat=len(symbols))))
        path_probs = model.start[paths[:, 0]] * model.emission[symbols, paths].prod(
            axis=1
        )
        path_probs *= model.transition[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        log_likelihoods.append(math.log10(path_probs.sum()))
        for path, posterior in zip(paths, path_probs / path_probs.sum()):
            np.add.at(
                counts, ([0, *1 + path[:-1], *4 + symbols], [*path, *path]), posterior
            )
    assert model.log10_likelihoods(SEQUENCES) == pytest.approx(log_likelihoods)
    assert model.expected_counts(SEQUENCES) == pytest.approx(counts)


def test_baum_welch_increases_likelihood_without_underflow_on_long_sequences():
    sequences = [np.tile(np.array([0, 1, 2, 3], "<u2"), 1500)]
    model, log_likelihoods = make_random_model(), []
    for _ in range(5):
        log_likelihoods.append(model.log10_likelihoods(sequences)[0])
        model = HiddenMarkovModel.from_counts(model.expected_counts(sequences))
    assert np.isfinite(log_likelihoods).all() and log_likelihoods == sorted(
        log_likelihoods
    )


@pytest.mark.parametrize("common_words", [300, language_model.MAX_COMMON_WORDS])
def test_counts_and_base_scores_match_brute_force(spark, monkeypatch, common_words):
    monkeypatch.setattr(language_model, "MAX_COMMON_WORDS", common_words)
    rows = [
        *((n, f"{generate_text(n, n).title()} {'x' * 40}") for n in range(150)),
        *make_edge_case_rows(20_000),
    ]
    tokenized_docs = [[*split_words(lowercase_ascii(text)), None] for _, text in rows]
    counts = Counter(
        t
        for (i, _), tokens in zip(rows, tokenized_docs)
        if i is not None and i % 3
        for t in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = []
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        in_vocab_count = sum(token in counts for token in tokens)
        expected.append(
            (str(doc_id), len(tokens), in_vocab_count, counts.total(), base_score)
        )
    _, scores_df = train_and_score(
        documents(spark, rows), F.col("doc_id") % 3 != 0, iterations=1
    )
    actual = sorted((str(row.doc_id), *row[1:]) for row in scores_df.collect())
    assert [row[:4] for row in actual] == [row[:4] for row in sorted(expected)]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in sorted(expected)]
    )
    assert all(-math.inf < row[5] < 0 for row in actual)


def test_hmm_captures_context_that_unigram_model_misses(spark):
    rng = random.Random(0)
    vocabularies = [[f"{letter}{number}" for number in range(30)] for letter in "ab"]
    rows = [(n, " ".join(rng.choices(vocabularies[n % 2], k=60))) for n in range(300)]
    model, scores_df = train_and_score(documents(spark, rows), F.col("doc_id") >= 40)
    assert all(
        row.score > row.base_score + 5
        for row in scores_df.filter("doc_id < 40").collect()
    )

    words = f"{rows[0][1]} {rows[1][1]}".split()
    mixed_df = documents(
        spark, [(0, " ".join(words)), (1, " ".join(rng.sample(words, 120)))]
    )
    ordered_row, shuffled_row = score_texts(mixed_df, model).orderBy("doc_id").collect()
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert ordered_row.score > shuffled_row.score + 20


def test_handles_empty_corpus_or_training_set(spark):
    assert train_and_score(documents(spark, []), F.lit(True))[1].collect() == []
    (row,) = train_and_score(documents(spark, [(1, "a b")]), F.lit(False))[1].collect()
    assert row[:5] == (1, 3, 0, 0, 0.0) and -math.inf < row.score < 0
