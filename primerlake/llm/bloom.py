"""Blocked Bloom filters, built across a cluster and stored as a table of 64-bit words.

A hash's low bits select a word, and its high bits select one bit in each byte of that word.
Sizes are powers of two, so a filter can be folded into a smaller one with a bitwise OR of words.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_HASH = 8
HASHES_PER_WORD = 3
# 64 MB.
MAX_BROADCAST_WORDS = 1 << 23


def bloom_size_in_words(hashes: int) -> int:
    """Return the filter size for `hashes` entries at a false positive rate of about 0.5%."""
    return 1 << (hashes // HASHES_PER_WORD).bit_length()


def places(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask of each 64-bit hash in a filter of `size` words."""
    hashes = hashes.view(np.int64)
    masks = np.zeros(len(hashes), np.int64)
    for byte_index in range(BITS_PER_HASH):
        masks |= 1 << (hashes >> 40 + 3 * byte_index & 7) + 8 * byte_index
    return hashes & size - 1, masks


def might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are possible; false negatives are not."""
    word_indices, masks = places(hashes, len(words))
    return words[word_indices] & masks == masks


def broadcast_filter(table: DataFrame, size: int) -> Broadcast:
    """Broadcast (`word`, `bits`) rows folded into `size` words, capped at `MAX_BROADCAST_WORDS`."""
    words = np.zeros(min(size, MAX_BROADCAST_WORDS), np.int64)
    word_index = F.col("word").bitwiseAND(len(words) - 1).alias("word")
    folded = table.groupBy(word_index).agg(F.bit_or("bits").alias("bits")).toArrow()
    words[folded["word"].to_numpy()] = folded["bits"].to_numpy()
    return table.sparkSession.sparkContext.broadcast(words)
