"""Context-triggered piecewise hashing: short fingerprints that are robust to local edits.

See Kornblum, "Identifying almost identical files using context triggered piecewise hashing"
(2006). A rolling hash of the last few characters determines chunk boundaries, so an edit only
affects nearby boundaries. Each chunk contributes one signature character, and signatures are
compared by edit distance. The fingerprint format is
`block size:signature:signature at twice the block size`, which allows comparing texts of somewhat
different lengths.

In repetitive text, a boundary triggers either in every repetition or in none. Chunks therefore have
a minimum and maximum length, as in Eshghi and Tang, "A Framework for Analyzing and Improving
Content-Based Chunking Algorithms" (2005), so the signature covers all parts of a text evenly.
"""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from primerlake.llm.batches import map_texts
from primerlake.llm.documents import text_column
from primerlake.llm.hashing import SpanHasher
from primerlake.llm.words import code_points

CONTEXT_CHARS = 7
BLOCKS_PER_TEXT = 64
# Chunk lengths stay within this factor of the block size, in either direction.
PIECE_SPREAD = 2
MAX_PIECES = PIECE_SPREAD * BLOCKS_PER_TEXT
SIGNATURE_ALPHABET = np.frombuffer(
    (string.ascii_letters + string.digits + "+/").encode(), np.uint8
)


def find_piece_boundaries(rolling_hashes: np.ndarray, block_size: int) -> np.ndarray:
    """Return chunk start offsets and the final end offset, given each character's rolling hash.

    A chunk ends at the first trigger that satisfies the minimum length. If it reaches the maximum
    length without a trigger, it ends at the last occurrence of its minimum hash, so the boundary
    is still content-defined.
    """
    triggers = (rolling_hashes <= np.iinfo(np.uint64).max // block_size).tobytes()
    min_length = max(block_size // PIECE_SPREAD, 1)
    max_length = block_size * PIECE_SPREAD
    boundaries = [0]
    while (start := boundaries[-1]) < len(rolling_hashes):
        search_start = start + min_length - 1
        search_stop = start + max_length
        end = triggers.find(True, search_start, search_stop) + 1
        if not end and search_stop < len(rolling_hashes):
            end = search_stop - int(
                rolling_hashes[search_start:search_stop][::-1].argmin()
            )
        boundaries.append(end or len(rolling_hashes))
    return np.array(boundaries)


def piecewise_hash(text: str) -> str:
    """Compute the fingerprint of one text, with at most `MAX_PIECES` characters per signature.

    The block size is the power of two that fits into the text length 32 to 63 times, or 1 for
    shorter texts. Texts whose lengths differ by a factor of two or less can always be compared.
    """
    padding = np.zeros(CONTEXT_CHARS - 1, np.uint32)
    hasher = SpanHasher(np.concatenate([padding, code_points(text) + 1]))
    rolling_hashes = hasher.windows(CONTEXT_CHARS)

    def build_signature(block_size: int) -> str:
        boundaries = find_piece_boundaries(rolling_hashes, block_size) + len(padding)
        return (
            SIGNATURE_ALPHABET[hasher.spans(boundaries[:-1], boundaries[1:]) >> 58]
            .tobytes()
            .decode()
        )

    block_size = 1 << (len(text) // BLOCKS_PER_TEXT).bit_length()
    return (
        f"{block_size}:{build_signature(block_size)}:{build_signature(2 * block_size)}"
    )


def fingerprint(text: Column | str = "text") -> Column:
    """Compute a fingerprint that depends only on the full text. Null is treated as empty."""
    return map_texts(
        text_column(text), lambda texts: list(map(piecewise_hash, texts)), "string"
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, or null if either is null.

    Similarity is one minus the edit distance normalised by the longer signature's length,
    maximised over the shared block sizes. Identical texts score 1, including empty ones.
    Fingerprints with no shared block size score 0, and unrelated texts usually score below 0.15.
    """
    left_parts = F.split(left, ":")
    right_parts = F.split(right, ":")
    block_size_ratio = left_parts[0].cast("long") / right_parts[0].cast("long")

    def compare_signatures(left_index: int, right_index: int) -> Column:
        left_sig = left_parts[left_index]
        right_sig = right_parts[right_index]
        return 1 - F.levenshtein(left_sig, right_sig) / F.greatest(
            F.length(left_sig), F.length(right_sig), F.lit(1)
        )

    return (
        F.when(
            block_size_ratio == 1,
            F.greatest(compare_signatures(1, 1), compare_signatures(2, 2)),
        )
        .when(block_size_ratio == 2, compare_signatures(1, 2))
        .when(block_size_ratio == 0.5, compare_signatures(2, 1))
        .when(block_size_ratio.isNotNull(), 0.0)
    )
