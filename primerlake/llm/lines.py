"""Line-level deduplication across documents, for boilerplate such as menus, footers and notices.

Two Bloom filters track the line hashes seen once and seen twice. Only candidate lines that match
the second filter are shuffled as text, to get exact document counts and pick the document that
retains each line. A false positive costs a few bytes and never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from primerlake.llm import bloom
from primerlake.llm.batches import map_rows, map_slices
from primerlake.llm.bloom import might_contain, places
from primerlake.llm.documents import (
    ROW_KEY_COLUMNS,
    ROW_SCHEMA,
    doc_id_column,
    text_column,
    select_texts,
    join_annotations,
)
from primerlake.llm.skew import salted_join
from primerlake.session import stored

KEEP_AGGREGATES = {"first": F.min, "last": F.max}
CANDIDATE_SCHEMA = f"{ROW_SCHEMA}, key binary, lines array<int>"


def dedup_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 2, keep: str = "first"
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, original `n_lines` and `n_dropped`.

    Texts are split on line feeds; a null or empty text counts as one empty line. The dedup key is
    the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least `min_chars`
    code points and appears under at least `min_documents` distinct ids, its lines are dropped
    from all but the smallest ("first") or largest ("last") of those ids. Rows that share an id
    count as one document. Rows with a null id are not counted and keep all their lines.
    """
    annotated, annotation = join_annotations(
        docs, _find_lines_to_drop(docs, min_chars, min_documents, keep)
    )
    return annotated.select(
        doc_id_column(),
        F.coalesce(_remove_lines(annotation["dropped"]), text_column()).alias("text"),
        F.size(F.split(text_column(), "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.array_size(annotation["dropped"]), F.lit(0))
        .cast("long")
        .alias("n_dropped"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 2, keep: str = "first"
) -> DataFrame:
    """Deduplicate lines as in `dedup_lines`, preserving all rows and columns of `docs`.

    A text with no dropped lines is unchanged, even if null. Dropping every line leaves it empty.
    """
    annotated, annotation = join_annotations(
        docs, _find_lines_to_drop(docs, min_chars, min_documents, keep)
    )
    return annotated.withColumn(
        "text", F.coalesce(_remove_lines(annotation["dropped"]), "text")
    ).drop(annotation)


def line_keys(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    """Map each dedup key of at least `min_chars` code points to its line numbers."""
    lines_by_key: dict[bytes, list[int]] = {}
    for line_number, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars:
            lines_by_key.setdefault(key, []).append(line_number)
    return lines_by_key


def _hash_keys(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64).view(np.int64)


def _remove_lines(drop_indices: Column) -> Column:
    """Return the text without the lines at `drop_indices`, or null if `drop_indices` is null."""

    def join_remaining(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), drop_indices
        )
        return F.array_join(F.transform(keep_indices, lambda i: lines[i]), "\n")

    # Bind the lines to a lambda argument so the text is split once, not once per line.
    return F.when(
        drop_indices.isNotNull(),
        F.transform(F.array(F.split(text_column(), "\n")), join_remaining)[0],
    )


def _find_lines_to_drop(
    docs: DataFrame, min_chars: int, min_documents: int, keep: str
) -> DataFrame:
    """Return the line numbers to drop for each affected row."""
    if min_documents < 2 or keep not in KEEP_AGGREGATES:
        raise ValueError(
            "A repeat needs two documents or more, and `keep` is 'first' or 'last'."
        )
    texts = select_texts(docs, "binary").filter(F.col("doc_id").isNotNull())
    candidates = stored(find_duplicate_candidates(texts, min_chars))
    key_stats = candidates.groupBy("key").agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("doc_id").alias("documents"),
        KEEP_AGGREGATES[keep]("doc_id").alias("keeper"),
    )
    duplicate_keys = stored(key_stats.filter(F.col("documents") >= min_documents))
    duplicates = salted_join(candidates, duplicate_keys, "key", F.col("row_key"))
    lines_to_drop = duplicates.filter(F.col("doc_id") != F.col("keeper"))
    return lines_to_drop.groupBy(*ROW_KEY_COLUMNS).agg(
        F.flatten(F.collect_set("lines")).alias("dropped")
    )


def find_duplicate_candidates(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return each row's keys that match the seen-twice Bloom filter, with their line numbers."""

    def hash_lines(doc_id: int, row_key: int, text: bytes) -> Iterator[tuple]:
        yield doc_id, row_key, _hash_keys(list(line_keys(text, min_chars)))

    hashes = stored(map_rows(texts, hash_lines, f"{ROW_SCHEMA}, hashes array<long>"))
    filter_size = bloom.bloom_size_in_words(
        hashes.agg(F.sum(F.size("hashes"))).first()[0] or 0
    )
    duplicate_filter = stored(_build_duplicate_filter(hashes, filter_size))
    folded_size = min(
        filter_size, bloom.bloom_size_in_words(2 * duplicate_filter.count())
    )
    if folded_size > bloom.MAX_BROADCAST_WORDS:
        return _probe_by_join(texts, hashes, duplicate_filter, filter_size, min_chars)
    filter_broadcast = bloom.broadcast_filter(duplicate_filter, folded_size)

    def probe_batch(*columns: pa.Array) -> list[tuple]:
        rows = [
            (doc_id, row_key, key, line_numbers)
            for doc_id, row_key, text in zip(
                *(column.to_pylist() for column in columns)
            )
            for key, line_numbers in line_keys(text, min_chars).items()
        ]
        is_candidate = might_contain(
            filter_broadcast.value, _hash_keys([key for _, _, key, _ in rows])
        )
        return list(zip(*compress(rows, is_candidate)))

    return map_slices(texts, probe_batch, CANDIDATE_SCHEMA)


def _build_duplicate_filter(hashes: DataFrame, filter_size: int) -> DataFrame:
    """Return the non-zero words of the seen-twice Bloom filter: `word`, `bits` and `occurrences`.

    Each batch builds both filters and emits the words it updated. In the merge, a hash counts as
    seen twice if one batch saw it twice or its bits are set in two batches' seen-once words.
    """

    def build_partial_filters(hash_lists: pa.Array) -> tuple:
        unique_hashes, counts = np.unique(
            hash_lists.flatten().to_numpy(), return_counts=True
        )
        word_indices, bit_masks = places(unique_hashes, filter_size)
        unique_words, inverse = np.unique(word_indices, return_inverse=True)
        seen_once, seen_twice, occurrences = np.zeros((3, len(unique_words)), np.int64)
        np.bitwise_or.at(seen_once, inverse, bit_masks)
        np.bitwise_or.at(seen_twice, inverse, bit_masks * (counts > 1))
        np.add.at(occurrences, inverse, counts)
        return unique_words, seen_once, seen_twice, occurrences

    schema = "word long, once long, twice long, occurrences long"
    partial_filters = map_slices(hashes.select("hashes"), build_partial_filters, schema)
    preceding_window = (
        Window.partitionBy("word")
        .orderBy("once")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = partial_filters.withColumn(
        "both", F.bit_or("once").over(preceding_window).bitwiseAND(F.col("once"))
    )
    cross_batch_bits = F.when(
        F.bit_count("both") >= bloom.BITS_PER_HASH, F.col("both")
    ).otherwise(0)
    merged = overlaps.groupBy("word").agg(
        F.bit_or(cross_batch_bits.bitwiseOR(F.col("twice"))).alias("bits"),
        F.sum("occurrences").alias("occurrences"),
    )
    return merged.filter(F.col("bits") != 0)


def _probe_by_join(
    texts: DataFrame,
    hashes: DataFrame,
    duplicate_filter: DataFrame,
    filter_size: int,
    min_chars: int,
) -> DataFrame:
    """Find candidate lines by joining their hashes to a Bloom filter too large to broadcast."""

    def build_probes(
        doc_ids: pa.Array, row_keys: pa.Array, hash_lists: pa.Array
    ) -> tuple:
        row_indices = np.repeat(
            np.arange(len(hash_lists)), pc.list_value_length(hash_lists).to_numpy()
        )
        flat_hashes = hash_lists.flatten().to_numpy()
        return (
            doc_ids.take(row_indices),
            row_keys.take(row_indices),
            flat_hashes,
            *places(flat_hashes, filter_size),
        )

    def extract_candidates(
        doc_id: int, row_key: int, text: bytes, candidate_hashes: list[int]
    ) -> Iterator[tuple]:
        lines_by_key = line_keys(text, min_chars)
        for key in compress(
            lines_by_key, np.isin(_hash_keys(list(lines_by_key)), candidate_hashes)
        ):
            yield doc_id, row_key, key, lines_by_key[key]

    probes = map_slices(
        hashes, build_probes, f"{ROW_SCHEMA}, hash long, word long, wanted long"
    )
    joined = salted_join(probes, duplicate_filter, "word", F.col("row_key"))
    hits = joined.filter(F.col("bits").bitwiseAND(F.col("wanted")) == F.col("wanted"))
    hits_by_row = hits.groupBy(*ROW_KEY_COLUMNS).agg(F.collect_set("hash"))
    return map_rows(
        texts.join(hits_by_row, list(ROW_KEY_COLUMNS)),
        extract_candidates,
        CANDIDATE_SCHEMA,
    )
