from __future__ import annotations

import math
import os
import random
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from primerlake.llm.bin_completion import best_fit_decreasing, pack_bins
from primerlake.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from primerlake.llm.token_ids import SAFE_CODE_POINT_RANGES, broadcast_encoder
from primerlake.session import create_local_df
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, generate_text


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_min_bins(sizes: list[int], capacity: int) -> int:
    @cache
    def search(item_index: int, loads: tuple[int, ...]) -> int:
        if item_index == len(sizes):
            return len(loads)
        next_states = [
            (*loads[:i], load + sizes[item_index], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        ]
        return min(
            search(item_index + 1, tuple(sorted(state)))
            for state in next_states
            if max(state) <= capacity
        )

    return search(0, ())


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(st.integers(4, 14) | st.integers(1, 30), max_size=11))
def test_pack_bins_is_optimal_for_small_inputs(sizes):
    bins = pack_bins(sizes, 30, 10**6)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(sum(bin_items) <= 30 for bin_items in bins)
    assert len(bins) == compute_min_bins(sizes, 30)


def test_pack_bins_outperforms_best_fit_and_falls_back_without_search_budget():
    sizes = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert len(best_fit_decreasing(sizes, 100)) == len(pack_bins(sizes, 100, 0)) == 110
    assert len(pack_bins(sizes, 100, 10_000)) == 90


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    safe_chars = [
        chr(code_point)
        for low, high in SAFE_CODE_POINT_RANGES
        for code_point in range(low, high + 1)
    ]
    rng = random.Random(0)
    texts = [
        *(f"a{char}'s {char}1 .{char}'t\n\n{char}" for char in safe_chars),
        *(
            "".join(rng.choices(" \n\t'sdtlre1.é\x1c\x85\xa0", k=30))
            for _ in range(2000)
        ),
        "",
        "before<|endoftext|>after",
        "a" * 20_000,
        " " * 20_000 + "x",
        "\U0001f600 ال \U00031350",
    ]
    encode = broadcast_encoder(spark, get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        encoded.ids
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [encode(text).tolist() for text in texts] == expected


def test_documents_round_trip_through_packed_sequences(spark):
    exact_fit_rows = [(500, " a" * 63), (501, " a" * 127)]
    rows = [
        *((n, generate_text(n, n)) for n in range(120)),
        *exact_fit_rows,
        *make_edge_case_rows(9_000),
    ]
    chunks_df = chunk_documents(documents(spark, rows), get_tokenizer_path(), 64, 2)
    packed_df = pack_chunks(chunks_df, 64, shard_pieces=400).cache()
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequence_rows
    }

    expected = []
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        starts = sorted({0, *range(len(ids) - 64, 0, -64)})
        for chunk_index, (start, end) in enumerate(
            zip(starts, [*starts[1:], len(ids)])
        ):
            expected.append((doc_id, chunk_index, start, ids[start:end]))
    actual, sequence_lengths = [], defaultdict(int)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length].tolist()
        actual.append((row.doc_id, row.piece, row.start, ids))
    packed_df.unpersist()
    assert sort_rows(actual) == sort_rows(expected)
    assert max(sequence_lengths.values()) == 64
    assert len(sequences) <= 1.02 * math.ceil(sum(sequence_lengths.values()) / 64)


def test_packing_is_unchanged_when_shards_share_a_task(spark, monkeypatch):
    chunks_df = spark.range(0, 300, 1, 3).selectExpr("id", "1 + id * 37 % 64 AS length")
    expected = pack_chunks(chunks_df, 64, shard_pieces=50).collect()
    monkeypatch.setattr("primerlake.llm.packing.MAX_TASKS", 2)
    result_df = pack_chunks(chunks_df, 64, shard_pieces=50)
    assert result_df.rdd.getNumPartitions() == 2
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_handles_empty_corpus_and_rejects_oversized_chunks(spark):
    assert (
        pack_chunks(
            chunk_documents(documents(spark, []), get_tokenizer_path(), 8, 2), 8
        ).collect()
        == []
    )
    with pytest.raises(Exception, match="length from 1 to 8"):
        pack_chunks(create_local_df(spark, [(9,)], "length long"), 8).collect()
