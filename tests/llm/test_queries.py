"""Test the built-in queries on generated tables against brute-force results or held-out labels."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from primerlake.llm import queries
from tests.llm import brute_force
from tests.llm.test_packing import get_tokenizer_path
from tests.support import assert_matches_sql, assert_rows_equal, read_table_rows


@pytest.fixture(scope="module")
def texts(generated_dir):
    return [
        (row["doc_id"], row["text"])
        for row in read_table_rows(generated_dir, "documents")
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_simhash_components(spark, generated_dir, texts):
    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text in texts]
    component_ids = brute_force.components(fingerprints, 2)
    expected = [
        (doc_id, f"{bits:016x}", component_ids[bits]) for doc_id, bits in fingerprints
    ]
    assert_rows_equal(queries.simhash_components(spark, generated_dir), expected)


def test_substring_dedup(spark, generated_dir, texts):
    deduped = brute_force.remove_repeated_windows(texts, 50)
    expected = [
        (doc_id, num_words, num_removed, sha256(text))
        for doc_id, text, num_words, num_removed in deduped
    ]
    assert_rows_equal(queries.substring_dedup(spark, generated_dir), expected)


def test_line_dedup(spark, generated_dir):
    actual_df = queries.line_dedup(spark, generated_dir)
    assert_matches_sql(
        actual_df.dtypes, actual_df, generated_dir, queries.LINES_KEPT_SQL
    )


def test_language_model_scores(spark, generated_dir):
    scores_df = queries.language_model_scores(spark, generated_dir)
    rows = scores_df.collect()
    baseline = [row[:-1] for row in rows]
    assert_matches_sql(
        scores_df.dtypes[:-1], baseline, generated_dir, queries.UNIGRAM_SCORES_SQL
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_sequence_packing(spark, generated_dir, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    token_ids = {
        i: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for i, text in texts
    }
    chunks = queries.sequence_packing(spark, generated_dir).collect()
    for chunk in chunks:
        chunk_tokens = np.array(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (
            chunk.ids_crc32 == zlib.crc32(chunk_tokens)
            and chunk.offset + chunk.length <= 1024
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert len({chunk.sequence_id for chunk in chunks}) < 1.01 * total_tokens / 1024


def test_benchmark_contamination(spark, generated_dir, texts):
    items = read_table_rows(generated_dir, "benchmark")
    flagged_df = queries.benchmark_contamination(spark, generated_dir)
    item_ids_by_doc = dict(flagged_df["doc_id", "item_ids"].collect())
    for doc_id, text in texts:
        assert item_ids_by_doc[doc_id] == [
            item["item_id"] for item in items if item["text"] in text
        ]


def test_license_scan(spark, generated_dir, texts):
    licenses_by_doc = dict(
        queries.license_scan(spark, generated_dir)["doc_id", "licenses"].collect()
    )
    for doc_id, text in texts:
        assert ("MIT" in licenses_by_doc[doc_id]) == ("under the MIT License" in text)
        assert bool(licenses_by_doc[doc_id]) == (
            "icense" in text or "rights reserved" in text
        )


@pytest.mark.parametrize(
    "query, column, threshold",
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
    ids=["toxicity", "quality"],
)
def test_classifier_held_out_accuracy(spark, data_root, query, column, threshold):
    data_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row[column] for row in read_table_rows(data_dir, "labels")}
    rows = query(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    for label in (0, 1):
        class_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) > 0.9
