"""License scanning: retrieve candidate templates with MinHash LSH, then verify exact containment.

A notice is much shorter than its document, so texts are split into overlapping windows, with one
window size per group of similar-length templates. This puts a lower bound on the Jaccard
similarity between a template and a window that contains it, and each group uses enough bands to
keep the false negative rate within the given limit. Shingles that appear in no template are
excluded from a window's MinHash. This can only raise the similarity, and leaves nothing to hash
in almost every window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primerlake.llm.batches import map_slices
from primerlake.llm.documents import ROW_KEY_COLUMNS, ROW_SCHEMA, select_texts
from primerlake.llm.hashing import SpanHasher, mix64
from primerlake.llm.license_catalogue import TEMPLATES
from primerlake.llm.words import WordBatch, split_words
from primerlake.session import create_local_df

# Capped because the catalogue is broadcast. The limit is large enough for all SPDX licenses.
MAX_CATALOGUE_CHARS = 8_000_000
PREFILTER_SIZE = 1 << 20


def bands_needed(similarity: float, max_miss_rate: float) -> int:
    """Return the number of two-hash bands needed to meet `max_miss_rate` at this similarity."""
    return math.ceil(math.log(max_miss_rate) / math.log(1 - min(similarity, 0.9) ** 2))


class BandIndex:
    """MinHash LSH index for templates of up to `span` consecutive shingles.

    Windows are two spans long with a stride of half a span, so any passage of up to 1.5 spans
    falls entirely within one window.
    """

    def __init__(
        self,
        templates: dict[int, np.ndarray],
        span: int,
        min_containment: float,
        max_miss_rate: float,
    ):
        self.length = 2 * span
        self.stride = max(span // 2, 1)
        min_template_size = min(
            len(np.unique(shingles)) for shingles in templates.values()
        )
        self.min_shared = math.ceil(min_containment * min_template_size - 1e-9)
        similarity = self.min_shared / (
            self.length + min_template_size - self.min_shared
        )
        self.seeds = mix64(
            np.arange(
                1, 2 * bands_needed(similarity, max_miss_rate) + 1, dtype=np.uint64
            )
        )
        self.templates_by_band: dict[int, list[int]] = {}
        for template_id, shingles in templates.items():
            for band in self._bands(shingles):
                self.templates_by_band.setdefault(band, []).append(template_id)

    def retrieve(
        self, positions: np.ndarray, shingles: np.ndarray
    ) -> Iterator[tuple[slice, set]]:
        """Yield (window slice, candidate template ids) pairs for one text's known shingles."""
        blocks = np.unique(positions // self.stride)
        starts = (
            np.unique(blocks[:, None] - np.arange(self.length // self.stride))
            * self.stride
        )
        bounds = np.searchsorted(positions, [starts, starts + self.length]).tolist()
        for start, end in dict.fromkeys(zip(*bounds)):
            if end - start >= self.min_shared:
                hits = self.templates_by_band.keys() & self._bands(shingles[start:end])
                if hits:
                    yield slice(start, end), set().union(
                        *map(self.templates_by_band.get, hits)
                    )

    def _bands(self, shingles: np.ndarray) -> list[int]:
        signature = mix64(shingles[:, None] ^ self.seeds).min(axis=0)
        return (mix64(signature[::2]) ^ signature[1::2]).tolist()


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    max_miss_rate: float = 1e-4,
) -> DataFrame:
    """Return each row's `doc_id`, sorted `licenses` and highest `containment` (0 if no match).

    `templates` are (license, text) pairs. A template matches if a document window contains at
    least `min_containment` of its shingles, ignoring case and punctuation. A template shorter
    than `shingle_words` is treated as one shingle. A better match on the same words supersedes a
    weaker one, so a version 3 notice is not also reported as version 2; ties are all kept. Null
    and empty texts match nothing. Results depend only on a row's text, even if its id is null or
    duplicated.
    """
    if sum(len(text) for _, text in templates) > MAX_CATALOGUE_CHARS:
        raise ValueError(
            f"Use at most {MAX_CATALOGUE_CHARS} characters of templates at once."
        )
    words = split_words([text for _, text in templates])
    hasher = SpanHasher(words.hashes)
    template_groups = {}
    catalogue = []
    for template_id, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        if width := min(shingle_words, end - start):
            positions = np.arange(start, end - width + 1)
            span = 1 << (len(positions) - 1).bit_length()
            hashes = hasher.spans(positions, positions + width)
            template_groups.setdefault(width, {}).setdefault(span, {})[
                template_id
            ] = hashes
            shingles = sorted(set(_shingle_strings(words, positions, width)))
            catalogue.append((template_id, templates[template_id][0], shingles))

    texts = select_texts(docs)
    catalogue_df = create_local_df(
        docs.sparkSession,
        catalogue,
        "template int, license string, wanted array<string>",
    )
    candidates = _retrieve_candidates(
        texts, template_groups, min_containment, max_miss_rate
    )
    matches = _verify_candidates(
        candidates.join(F.broadcast(catalogue_df), "template"), min_containment
    )
    row_keys = texts.select(F.struct(*ROW_KEY_COLUMNS).alias("row"))
    return row_keys.join(matches, "row", "left").select(
        "row.doc_id",
        F.coalesce("licenses", F.array()).alias("licenses"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
    )


def _shingle_strings(words: WordBatch, positions: np.ndarray, width: int) -> list[str]:
    tokens = words.spelled((positions[:, None] + np.arange(width)).ravel())
    return [" ".join(tokens[i : i + width]) for i in range(0, len(tokens), width)]


def _retrieve_candidates(
    texts: DataFrame,
    template_groups: dict[int, dict],
    min_containment: float,
    max_miss_rate: float,
) -> DataFrame:
    """Return a window's known `shingles` as strings for each `template` sharing a band with it."""
    indexes_by_width = {}
    for width, groups_by_span in template_groups.items():
        known_hashes = np.unique(
            np.concatenate(
                [
                    hashes
                    for group in groups_by_span.values()
                    for hashes in group.values()
                ]
            )
        )
        indexes = [
            BandIndex(group, span, min_containment, max_miss_rate)
            for span, group in groups_by_span.items()
        ]
        indexes_by_width[width] = known_hashes, indexes

    def retrieve_batch(
        doc_ids: pa.Array, row_keys: pa.Array, batch_texts: pa.Array
    ) -> list[tuple]:
        words = split_words(batch_texts.to_pylist())
        hasher, rows = SpanHasher(words.hashes), []
        for width, (known_hashes, indexes) in indexes_by_width.items():
            hashes = hasher.windows(width)
            positions = words.within_one_text(
                _find_known_positions(hashes, known_hashes), width
            )
            shingles = _shingle_strings(words, positions, width)
            row_indices, starts = np.unique(words.owners(positions), return_index=True)
            for row_idx, (start, end) in zip(
                row_indices, pairwise([*starts, len(positions)])
            ):
                key_values = doc_ids[row_idx].as_py(), row_keys[row_idx].as_py()
                doc_positions = positions[start:end]
                doc_shingles = shingles[start:end]
                for index in indexes:
                    for window, template_ids in index.retrieve(
                        doc_positions - words.bounds[row_idx], hashes[doc_positions]
                    ):
                        rows.append(
                            (*key_values, doc_shingles[window], sorted(template_ids))
                        )
        return list(zip(*rows))

    schema = f"{ROW_SCHEMA}, shingles array<string>, templates array<int>"
    windows = map_slices(texts, retrieve_batch, schema)
    return windows.select(
        *ROW_KEY_COLUMNS, "shingles", F.explode("templates").alias("template")
    )


def _find_known_positions(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the `hashes` that appear in the sorted `known_hashes`.

    A bitmap prefilter skips the binary search for most hashes.
    """
    prefilter = np.zeros(PREFILTER_SIZE, bool)
    prefilter[known_hashes.view(np.int64) & PREFILTER_SIZE - 1] = True
    positions = np.flatnonzero(prefilter[hashes.view(np.int64) & PREFILTER_SIZE - 1])
    return positions[
        known_hashes.take(np.searchsorted(known_hashes, hashes[positions]), mode="clip")
        == hashes[positions]
    ]


def _verify_candidates(candidates: DataFrame, min_containment: float) -> DataFrame:
    """Return the licenses per `row` that meet `min_containment`, excluding superseded matches."""
    shared_shingles = F.array_intersect("wanted", "shingles")
    match = F.struct(
        (F.size(shared_shingles) / F.size("wanted")).alias("containment"),
        shared_shingles.alias("shared"),
        "license",
    )
    verified = candidates.select(
        F.struct(*ROW_KEY_COLUMNS).alias("row"), match.alias("match")
    ).filter(F.col("match.containment") >= min_containment)
    matches_by_row = verified.groupBy("row").agg(
        F.collect_set("match").alias("matches")
    )

    def supersedes(other: Column, match: Column) -> Column:
        scores = [F.size(m["shared"]) * m["containment"] for m in (other, match)]
        overlap = F.size(F.array_intersect(match["shared"], other["shared"]))
        return (scores[0] > scores[1]) & (
            overlap >= min_containment * F.size(match["shared"])
        )

    best_matches = F.filter(
        "matches", lambda m: ~F.exists("matches", lambda other: supersedes(other, m))
    )
    return matches_by_row.select("row", best_matches.alias("best")).select(
        "row",
        F.array_sort(F.array_distinct("best.license")).alias("licenses"),
        F.array_max("best.containment").alias("containment"),
    )
