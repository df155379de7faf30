"""Cross-document deduplication of long substrings using seed-and-extend matching.

Winnowing selects one word n-gram as the anchor of each window of `min_words` words. Selection
depends only on content, so identical windows always get the same anchor. A seed is one occurrence
of an anchor plus its context (the `reach` column): the words of all windows that selected it.
Documents are joined on anchors, matches are extended in both directions within the context, and
contiguous matches are merged into maximal repeats.

The number of pairwise comparisons per anchor is bounded:

- seeds with identical contexts, identified by a 128-bit digest, match their first occurrence in
  full, and only that occurrence remains a candidate;
- candidate seeds are extended word by word against earlier seeds with the same anchor;
- if an anchor has too many candidates, each of their windows is reseeded and matched by digest.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from primerlake.llm.batches import map_rows
from primerlake.llm.documents import (
    ROW_KEY_COLUMNS,
    ROW_SCHEMA,
    doc_id_column,
    text_column,
    select_texts,
    join_annotations,
)
from primerlake.llm.hashing import SpanHasher, sliding_min
from primerlake.llm.skew import salted_join, with_group_min
from primerlake.session import stored

MAX_SEEDS_TO_EXTEND = 32
POSITION_MASK = np.uint64(0xFFFFFFFF)

MATCH = ("start", "length", "source_id", "source_start")
MATCH_SCHEMA = "start int, length int, source_id long, source_start int"
Match = tuple[int, int, int, int]


def dedup_substrings(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 16
) -> DataFrame:
    """Remove passages of at least `min_words` words that occur in a document with a smaller id.

    Returns `doc_id`, the remaining `text`, `n_words`, `n_removed` and `repeats` for each row.
    Each repeat has a `start` and `length` in words, and the `source_id` and `source_start` of an
    earlier occurrence. Words are split on ASCII whitespace and compared exactly against the
    original texts, before any removal. Remaining words keep their trailing whitespace.

    Null text is treated as empty. Repeats within a document, or between rows with the same id,
    are kept. Rows with a null id are excluded from matching. `anchor_words` only affects
    performance: longer anchors produce more seeds but fewer chance matches.
    """
    if min(min_words, anchor_words) < 1:
        raise ValueError("Windows and anchors have at least one word.")
    matches_df = _matches(docs, min_words, min(anchor_words, min_words))
    matches_agg = F.collect_set(F.array(*MATCH)).alias("matches")
    annotated_df, annotation = join_annotations(
        docs, matches_df.groupBy(*ROW_KEY_COLUMNS).agg(matches_agg)
    )
    return map_rows(
        annotated_df.select(
            doc_id_column(),
            text_column().cast("binary"),
            annotation["matches"].alias("matches"),
        ),
        _remove_matches,
        "doc_id long, text string, n_words long, n_removed long,"
        f" repeats array<struct<{MATCH_SCHEMA}>>",
    )


def _matches(docs: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Find matches against earlier documents that together cover every duplicate window."""

    def extract_seeds(doc_id: int, row_key: int, text: bytes) -> list[tuple]:
        return [
            (doc_id, row_key, *seed)
            for seed in winnow(text.split(), min_words, anchor_words)
        ]

    def hash_windows(
        doc_id: int, row_key: int, start: int, context: bytes
    ) -> Iterator[tuple]:
        words = context.split()
        for offset in range(len(words) - min_words + 1):
            digest = xxh3_128_digest(b" ".join(words[offset : offset + min_words]))
            yield doc_id, row_key, start + offset, min_words, digest

    span_schema = f"{ROW_SCHEMA}, start int, length int, digest binary"
    texts_df = select_texts(docs, "binary").filter(F.col("doc_id").isNotNull())
    seeds_df = stored(
        map_rows(texts_df, extract_seeds, f"{span_schema}, anchor long, offset int")
    )
    with_source_df = stored(
        _with_first_occurrence(stored(_find_shared_seeds(seeds_df).drop("occurrences")))
    )
    is_duplicate = F.col("source_id") < F.col("doc_id")

    candidates_df = stored(
        _with_seed_context(
            docs, _find_shared_seeds(with_source_df.filter(~is_duplicate))
        )
    )
    is_within_limit = F.col("occurrences") <= MAX_SEEDS_TO_EXTEND
    seed_struct = F.struct(*ROW_KEY_COLUMNS, "start", "offset", "reach")
    seeds_by_anchor_df = (
        candidates_df.filter(is_within_limit)
        .groupBy("anchor")
        .agg(F.collect_list(seed_struct).alias("seeds"))
    )
    extended_df = map_rows(
        seeds_by_anchor_df.select(F.array_sort("seeds").alias("seeds")),
        lambda anchor_seeds: _extend_seeds(anchor_seeds, min_words),
        f"{ROW_SCHEMA}, {MATCH_SCHEMA}",
    )
    hot_seeds_df = candidates_df.filter(~is_within_limit).select(
        *ROW_KEY_COLUMNS, "start", "reach"
    )
    reseeded_df = _with_first_occurrence(
        map_rows(hot_seeds_df, hash_windows, span_schema)
    )
    digest_matches_df = with_source_df.select(*ROW_KEY_COLUMNS, *MATCH).union(
        reseeded_df.select(*ROW_KEY_COLUMNS, *MATCH)
    )
    return extended_df.union(digest_matches_df.filter(is_duplicate))


def winnow(words: list[bytes], min_words: int, anchor_words: int) -> Iterator[tuple]:
    """Yield each seed of a text: its context's start, length and digest, anchor and anchor offset."""
    if len(words) < min_words:
        return
    ngram_hashes = SpanHasher(
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
    ).windows(anchor_words)
    sort_keys = ngram_hashes & ~POSITION_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    min_positions = (
        sliding_min(sort_keys, min_words - anchor_words + 1) & POSITION_MASK
    ).view(np.int64)
    run_starts = np.flatnonzero(np.diff(min_positions, prepend=-1))
    anchor_positions = min_positions[run_starts]
    runs = pairwise([*run_starts.tolist(), len(min_positions)])
    anchors = ngram_hashes.view(np.int64)[anchor_positions]
    for (start, end), position, anchor in zip(
        runs, anchor_positions.tolist(), anchors.tolist()
    ):
        context = words[start : end + min_words - 1]
        yield start, len(context), xxh3_128_digest(
            b" ".join(context)
        ), anchor, position - start


def _find_shared_seeds(seeds_df: DataFrame) -> DataFrame:
    """Keep seeds whose anchor occurs in multiple documents and add the anchor's `occurrences`."""
    anchors_df = seeds_df.groupBy("anchor").agg(
        F.count("*").alias("occurrences"),
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
    )
    shared_anchors_df = stored(anchors_df.filter("shared").drop("shared"))
    return salted_join(
        seeds_df, shared_anchors_df, "anchor", F.struct("row_key", "start")
    )


def _with_first_occurrence(spans_df: DataFrame) -> DataFrame:
    """Add the `source_id` and `source_start` of the first span with the same digest."""
    location = F.struct(
        F.col("doc_id").alias("source_id"), F.col("start").alias("source_start")
    )
    return with_group_min(spans_df, ["digest"], location, "first").select(
        *spans_df.columns, "first.*"
    )


def _with_seed_context(docs: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Join seeds back to their documents and extract each seed's context as `reach`."""

    def extract_contexts(text: bytes, annotation: dict) -> Iterator[tuple]:
        words = text.split()
        for anchor, occurrences, start, offset, length in annotation["seeds"]:
            context = b" ".join(words[start : start + length])
            yield annotation["doc_id"], annotation[
                "row_key"
            ], anchor, occurrences, start, offset, context

    seed_array = F.array("anchor", "occurrences", "start", "offset", "length")
    seeds_by_row_df = seeds_df.groupBy(*ROW_KEY_COLUMNS).agg(
        F.collect_set(seed_array).alias("seeds")
    )
    annotated_df, annotation = join_annotations(docs, seeds_by_row_df, "inner")
    schema = f"{ROW_SCHEMA}, anchor long, occurrences long, start int, offset int, reach binary"
    return map_rows(
        annotated_df.select(text_column().cast("binary"), annotation.alias("note")),
        extract_contexts,
        schema,
    )


def _extend_seeds(seeds: list[dict], min_words: int) -> Iterator[tuple]:
    """Extend each seed of one anchor in both directions against seeds from earlier documents."""
    contexts = []
    for seed in seeds:
        words = seed["reach"].split()
        contexts.append((seed, words[: seed["offset"]][::-1], words[seed["offset"] :]))
    for seed, before, after in contexts:
        matches = []
        for source, source_before, source_after in contexts:
            if source["doc_id"] < seed["doc_id"]:
                left, right = _common_prefix_length(
                    before, source_before
                ), _common_prefix_length(after, source_after)
                if left + right >= min_words:
                    start, source_start = (
                        side["start"] + side["offset"] - left for side in (seed, source)
                    )
                    matches.append(
                        (start, left + right, source["doc_id"], source_start)
                    )
        for match in _maximal_matches(matches):
            yield seed["doc_id"], seed["row_key"], *match


def _common_prefix_length(words: list[bytes], other_words: list[bytes]) -> int:
    mismatches = (
        i for i, (word, other) in enumerate(zip(words, other_words)) if word != other
    )
    return next(mismatches, min(len(words), len(other_words)))


def _maximal_matches(matches: Iterable[Match]) -> Iterator[Match]:
    """Yield the matches not contained in another match, ordered by start position."""
    max_end = 0
    for match in sorted(matches, key=lambda match: (match[0], -match[1], match[2:])):
        if match[0] + match[1] > max_end:
            max_end = match[0] + match[1]
            yield match


def _merge_matches(matches: Iterable[Match]) -> list[Match]:
    """Merge overlapping or adjacent matches that have the same source and alignment offset."""
    diagonals: dict[tuple[int, int], list[list[int]]] = {}
    for start, length, source_id, source_start in sorted(matches):
        intervals = diagonals.setdefault((source_id, source_start - start), [])
        if intervals and start <= intervals[-1][1]:
            intervals[-1][1] = max(intervals[-1][1], start + length)
        else:
            intervals.append([start, start + length])
    return [
        (start, end - start, source_id, start + offset)
        for (source_id, offset), intervals in diagonals.items()
        for start, end in intervals
    ]


def _remove_matches(
    doc_id: int, text: bytes, matches: list[Match] | None
) -> Iterator[tuple]:
    if not matches:
        yield doc_id, text, len(text.split()), 0, []
        return
    repeats = list(_maximal_matches(_merge_matches(matches)))
    words = re.findall(rb"\S+\s*", text)
    for start, length, _, _ in repeats:
        words[start : start + length] = [b""] * length
    leading_whitespace = text[: len(text) - len(text.lstrip())]
    yield doc_id, leading_whitespace + b"".join(words), len(words), words.count(
        b""
    ), repeats
