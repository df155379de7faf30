"""Tests for the quality classifier. All low-quality texts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from primerlake.llm import quality
from primerlake.llm.labelled import sample_labelled_examples
from primerlake.llm.quality import fit_quality, quality_score
from primerlake.session import create_local_df
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    generate_words,
)


def generate_high_quality_text(seed: int) -> str:
    return " ".join(
        f"{generate_text(9, (seed, sentence)).capitalize()}." for sentence in range(6)
    )


def junk(seed: int) -> str:
    variants = [
        " | ".join(generate_words(40, seed)),
        "!! ".join(generate_words(40, seed)).upper(),
        " ".join(word for word in generate_words(5, seed) for _ in range(9)),
    ]
    return variants[seed % 3]


ROWS = [(n, generate_high_quality_text(n) if n % 4 else junk(n)) for n in range(400)]
LABEL_ROWS = [
    *((n, int(n % 4 > 0)) for n in range(400)),
    (9001, 1),
    (9007, 1),
    (9002, None),
    (None, 0),
]


def make_labels_df(spark, label_rows=LABEL_ROWS):
    return create_local_df(spark, label_rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality(
        documents(spark, ROWS + make_edge_case_rows()), make_labels_df(spark)
    )


def assert_separates_held_out_texts(model):
    seeds = range(1000, 1090)
    assert (
        model.scores([generate_high_quality_text(seed) for seed in seeds]).min() > 0.7
    )
    assert model.scores([junk(seed) for seed in seeds]).max() < 0.3


def test_held_out_accuracy(model):
    assert_separates_held_out_texts(model)


def test_held_out_accuracy_with_shard_averaging(spark, monkeypatch):
    monkeypatch.setattr(quality, "SHARD_EXAMPLES", 100)
    assert_separates_held_out_texts(
        fit_quality(documents(spark, ROWS), make_labels_df(spark))
    )


def test_model_is_independent_of_partitioning(spark, model):
    refitted_model = fit_quality(
        documents(spark, make_edge_case_rows() + ROWS[::-1], 7), make_labels_df(spark)
    )
    assert np.array_equal(refitted_model.embeddings, model.embeddings)


def test_scores_edge_case_rows_on_full_text(spark, model):
    rows = [
        *make_edge_case_rows(),
        (
            1,
            generate_high_quality_text(1) + " " + " ".join(map(junk, range(0, 900, 3))),
        ),
    ]
    actual = documents(spark, rows).select("doc_id", quality_score(model)).collect()
    scores = dict(actual)
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score in actual)
    assert scores[9001] == scores[9002] and scores[1] < 0.3


def test_sampling_limits_size_and_skips_invalid_labels(spark):
    sample_df = sample_labelled_examples(
        documents(spark, ROWS), make_labels_df(spark, LABEL_ROWS[:400]), "quality", 25
    )
    assert sample_df.count() == 25
    label_rows = [(1, 0), (1, 1), (2, None), (3, 7), (None, 1), (4, 0)]
    docs_df = documents(
        spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e"), (4, None)]
    )
    actual_df = sample_labelled_examples(
        docs_df, make_labels_df(spark, label_rows), "quality", 25
    )
    assert sort_rows(actual_df.collect()) == [("", 0), ("b", 1)]


def test_empty_training_set_and_empty_input(spark):
    untrained_model = fit_quality(documents(spark, []), make_labels_df(spark, []))
    assert untrained_model.scores(["", "anything"]).tolist() == [0.5, 0.5]
    assert documents(spark, []).select(quality_score(untrained_model)).collect() == []
