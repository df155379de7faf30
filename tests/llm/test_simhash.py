from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from primerlake.llm import golay
from primerlake.llm.components import find_connected_components
from primerlake.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicates,
)
from primerlake.session import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_filtered_rows,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

UINT64_MASK = (1 << 64) - 1


def to_signed_int64(values) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def make_corpus_rows():
    base_text = generate_text(900, "base")
    similar_rows = [
        (20 + extra, f"{base_text} {generate_text(extra, extra)}")
        for extra in range(12)
    ]
    return [
        (1, "One  TWO"),
        (2, "one\ttwo"),
        (3, "ÄB c"),
        (4, "äb c"),
        *similar_rows,
        *make_edge_case_rows(70_000),
    ]


def test_golay_code_is_perfect():
    assert len(set(golay.SYNDROME_TABLE)) == 2048
    words = np.random.default_rng(0).integers(0, 1 << 23, 2000)
    assert {len(set(row)) for row in golay.nearby_indices(words, 23).tolist()} == {1, 6}


@pytest.mark.parametrize(
    "origin", [0, UINT64_MASK, *map(random.Random(0).getrandbits, [64] * 8)]
)
def test_fingerprints_within_hamming_distance_two_share_a_key(origin):
    flip_masks = [1 << low | 1 << high for low, high in combinations(range(65), 2)]
    row_indices, keys = golay.fuzzy_keys(
        to_signed_int64([origin, *(origin ^ mask & UINT64_MASK for mask in flip_masks)])
    )
    assert np.bincount(row_indices).max() <= 33
    assert (
        len(set(row_indices[np.isin(keys, keys[row_indices == 0])]))
        == len(flip_masks) + 1
    )


def test_fingerprints_and_components_match_brute_force(spark):
    fingerprints = [
        (doc_id, brute_force.simhash(text)) for doc_id, text in make_corpus_rows()
    ]
    component_ids = brute_force.components(
        [row for row in fingerprints if row[0] is not None], 2
    )
    expected = [
        (i, bits, None if i is None else component_ids[bits])
        for i, bits in fingerprints
    ]
    actual = near_duplicates(documents(spark, make_corpus_rows())).collect()
    assert sort_rows(
        (i, bits & UINT64_MASK, component_id) for i, bits, component_id in actual
    ) == sort_rows(expected)
    assert len({bits for _, bits, component_id in expected if component_id == 20}) > 1

    deduped_rows = {
        row
        for row, (i, _, component_id) in zip(make_corpus_rows(), expected)
        if i == component_id
    }
    assert_filtered_rows(
        drop_near_duplicates(documents(spark, make_corpus_rows())), deduped_rows
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2])
def test_skewed_buckets_and_long_chains_match_brute_force(spark, max_distance):
    rng = random.Random(7)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    flip_masks = [1 << bit for bit in range(0, 64, 3)]
    cluster = [
        centre ^ sum(rng.sample(flip_masks, rng.randint(1, 5))) for _ in range(500)
    ]
    for _ in range(60):
        chain.append(
            chain[-1] ^ 1 << rng.randrange(64) ^ rng.randrange(2) << rng.randrange(64)
        )
    values = [*cluster, *chain, *[centre] * 400]
    fingerprints = list(zip(rng.sample(range(10_000), len(values)), values))
    rows = [(doc_id, int(to_signed_int64(bits))) for doc_id, bits in fingerprints]
    fingerprints_df = create_local_df(spark, rows, "doc_id long, fingerprint long")
    actual_df = group_fingerprints(fingerprints_df, max_distance)
    component_ids = brute_force.components(fingerprints, max_distance)
    expected = {doc_id: component_ids[bits] for doc_id, bits in fingerprints}
    assert dict(actual_df.select("doc_id", "component_id").collect()) == expected


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100, 200), 100)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(300, 400)), (5, 5)]
    actual = dict(
        find_connected_components(
            create_local_df(spark, edges, "node int, other int")
        ).collect()
    )
    star = dict.fromkeys([*range(301, 400), 999], 300)
    assert actual == dict.fromkeys(range(101, 200), 100) | star


def test_empty_input_and_unsupported_max_distance(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        near_duplicates(documents(spark, []), max_distance=3)
