"""Fuzzy join keys for 64-bit fingerprints, based on the perfect binary Golay code (23, 12, 7).

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a word
and each of its one-bit neighbours yields at most six codeword indices. Two words within Hamming
distance 2 always share an index: that of the word halfway between them.

A fingerprint is split into three segments. Two bit flips leave at least one segment unchanged, so
each key combines one exact segment with the codeword indices of the other two. This yields at most
33 keys of about 45 bits each, so collisions are rare even among billions of unrelated fingerprints.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 2

CODE_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR = 0b110001110101
# (bit offset, width) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    remainder = words.copy()
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        remainder ^= (remainder >> bit & 1) * (GENERATOR << bit - CHECK_BITS)
    return remainder


def _build_syndrome_table() -> np.ndarray:
    error_positions = [
        bits for weight in range(4) for bits in combinations(range(CODE_BITS), weight)
    ]
    error_patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions]
    )
    return error_patterns[np.argsort(_compute_syndromes(error_patterns))]


SYNDROME_TABLE = _build_syndrome_table()


def nearby_indices(words: np.ndarray, width: int) -> np.ndarray:
    """Return each word's codeword index, followed by those of its one-bit neighbours."""
    flip_masks = np.append(0, 1 << np.arange(width))
    error_patterns = SYNDROME_TABLE[
        _compute_syndromes(words)[:, None] ^ _compute_syndromes(flip_masks)
    ]
    return (words[:, None] ^ flip_masks ^ error_patterns) >> CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's distinct keys as parallel arrays of (fingerprint index, key)."""
    segments = [fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
    codeword_indices = [
        nearby_indices(segment, width)
        for segment, (_, width) in zip(segments, SEGMENTS)
    ]
    key_blocks = []
    for exact_index, segment in enumerate(segments):
        high_bits = codeword_indices[exact_index - 2] << INDEX_BITS
        low_bits = codeword_indices[exact_index - 1]
        prefix = (exact_index << CODE_BITS | segment[:, None]) << 2 * INDEX_BITS
        key_blocks += [
            prefix | high_bits | low_bits[:, :1],
            prefix | high_bits[:, :1] | low_bits,
        ]
    keys = np.sort(np.hstack(key_blocks), axis=1)
    is_distinct = np.diff(keys, axis=1, prepend=-1) != 0
    return np.nonzero(is_distinct)[0], keys[is_distinct]
