"""Near-duplicate detection: SimHash fingerprints, joined on Golay-code keys and verified.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so a
group of exact duplicates contributes a single row regardless of its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from primerlake.llm.batches import map_rows, map_slices
from primerlake.llm.components import find_connected_components
from primerlake.llm.documents import (
    ROW_KEY_COLUMNS,
    ROW_SCHEMA,
    select_texts,
    join_annotations,
    exclude_rows,
)
from primerlake.llm.golay import MAX_DISTANCE, fuzzy_keys
from primerlake.llm.skew import salted_join, get_shuffle_partitions
from primerlake.session import stored

HASH_SEED = 42
VOTE_BATCH_SIZE = 1 << 16
# Buckets with more fingerprints than this are split instead of self-joined.
MAX_BUCKET_SIZE = 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bits set in over half of the shingles' XXH64 hashes as a signed 64-bit integer."""
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)),
        ">u8",
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), signed=True)


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (a signed long) and `component_id`.

    Texts are split on ASCII whitespace with A-Z lowercased. A text shorter than `shingle_words`
    is treated as one shingle. A null or blank text has fingerprint zero and is matched like any
    other. Fingerprints are connected if their Hamming distance is at most `max_distance` (0 to
    2), and `component_id` is the smallest id in the connected component. Rows that share an id
    are matched independently by their own text. Rows with a null id match nothing and have a
    null `component_id`.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    return components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id in each component.

    Rows with the same id and fingerprint are deduplicated to one. Rows with a null id are all kept.
    """
    components = stored(
        _assign_components(docs, shingle_words, max_distance).dropna(subset=["doc_id"])
    )
    is_canonical = F.col("doc_id") == F.col("component_id")
    canonical_rows = components.filter(is_canonical)
    dedup_cols = ["doc_id", "fingerprint"]
    key_counts = canonical_rows.groupBy(*dedup_cols).agg(
        F.min("row_key").alias("row_key"), F.count("*").alias("n")
    )
    tied_keys = stored(key_counts.filter("n > 1"))
    if tied_keys.isEmpty():
        return exclude_rows(docs, components.filter(~is_canonical))
    tied_rows = canonical_rows.join(tied_keys, dedup_cols, "left_semi")
    tiebreak_docs, annotation = join_annotations(docs, tied_keys, "inner")
    untied_docs = exclude_rows(
        docs, components.filter(~is_canonical).unionByName(tied_rows)
    )
    return untied_docs.unionByName(
        tiebreak_docs.drop(annotation).dropDuplicates(["doc_id", "text"])
    )


def group_fingerprints(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Add `component_id` to a materialized DataFrame with `doc_id` and a 64-bit `fingerprint`."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Golay keys find every link only up to {MAX_DISTANCE} differing bits."
        )
    rows_with_id = fingerprints.filter(F.col("doc_id").isNotNull())
    distinct_fingerprints = stored(
        rows_with_id.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("occurrences")
        )
    )
    components = find_connected_components(
        _find_edges(distinct_fingerprints, max_distance)
    ).select("node.fingerprint", F.col("component_id.first_id").alias("reached"))
    component_lookup = distinct_fingerprints.join(
        components, "fingerprint", "left"
    ).select(
        "fingerprint",
        "occurrences",
        F.coalesce("reached", "first_id").alias("component_id"),
    )
    joined = salted_join(
        rows_with_id, stored(component_lookup), "fingerprint", F.col("doc_id")
    )
    rows_without_id = fingerprints.filter(F.col("doc_id").isNull())
    return joined.drop("occurrences").unionByName(
        rows_without_id, allowMissingColumns=True
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    def compute_fingerprint(doc_id: int, row_key: int, text: bytes) -> Iterator[tuple]:
        yield doc_id, row_key, simhash(text, shingle_words)

    fingerprints = map_rows(
        select_texts(docs, "binary"),
        compute_fingerprint,
        f"{ROW_SCHEMA}, fingerprint long",
    )
    components = group_fingerprints(stored(fingerprints), max_distance)
    return components.select(*ROW_KEY_COLUMNS, "fingerprint", "component_id")


def _find_edges(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified edges (`node`, `other`) that connect fingerprints within `max_distance`."""

    def generate_keys(first_ids: pa.Array, fingerprints: pa.Array) -> tuple:
        row_indices, keys = fuzzy_keys(fingerprints.to_numpy())
        return keys, first_ids.take(row_indices), fingerprints.take(row_indices)

    # Compact fingerprints expand into many keys, so partitioning by file size gives too few tasks.
    repartitioned = distinct_fingerprints.repartition(
        get_shuffle_partitions(distinct_fingerprints), "fingerprint"
    )
    bucket_keys = map_slices(
        repartitioned.select("first_id", "fingerprint"),
        generate_keys,
        "key long, first_id long, fingerprint long",
    )
    bucket_sizes = bucket_keys.groupBy("key").agg(F.count("*").alias("occurrences"))
    shared_keys = stored(bucket_sizes.filter(F.col("occurrences") > 1))
    bucket_members = stored(
        salted_join(bucket_keys, shared_keys, "key", F.col("fingerprint")).select(
            "key", "occurrences", F.struct("first_id", "fingerprint").alias("node")
        )
    )
    small_buckets = bucket_members.filter(
        F.col("occurrences") <= MAX_BUCKET_SIZE
    ).select("key", "node")
    pairs = small_buckets.join(small_buckets.withColumnRenamed("node", "other"), "key")
    pairs = pairs.filter(F.col("node") > F.col("other")).select("node", "other")
    large_bucket_nodes = (
        bucket_members.filter(F.col("occurrences") > MAX_BUCKET_SIZE)
        .select("node")
        .distinct()
    )
    candidates = pairs.unionByName(_pairs_by_midpoint(large_bucket_nodes))
    return candidates.filter(
        _hamming_distance("node.fingerprint", "other.fingerprint") <= max_distance
    )


def _pairs_by_midpoint(nodes: DataFrame) -> DataFrame:
    """Generate candidate pairs for oversized buckets by splitting them on midpoint.

    A midpoint is the word passed to the Golay decoder: a fingerprint with at most one bit flipped.
    At most 65 fingerprints share a midpoint, all within Hamming distance 2 of each other, so
    pairing each with the one nearest the midpoint connects them all with linear work.
    """
    flip_masks = F.array(
        F.lit(0), *[F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)]
    )
    midpoints = nodes.select("node", F.explode(flip_masks).alias("flip")).select(
        "node", F.col("node.fingerprint").bitwiseXOR(F.col("flip")).alias("midpoint")
    )
    midpoint_window = Window.partitionBy("midpoint").orderBy(
        _hamming_distance("node.fingerprint", "midpoint"), "node"
    )
    return midpoints.select(
        "node", F.first("node").over(midpoint_window).alias("other")
    )


def _hamming_distance(left_col: str, right_col: str) -> Column:
    return F.bit_count(F.col(left_col).bitwiseXOR(F.col(right_col)))
