"""Encode text to token ids that exactly match the output of `tokenizers` for a tokenizer file.

Plain byte-level BPE tokenizers use `tiktoken`, which gives the same ids at a fifth of the cost.
Other tokenizer types fall back to `tokenizers`, as do texts on which the libraries could disagree:
scripts their Unicode tables may classify differently, special-token strings, and very long runs
without a word break.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Split pattern used by the byte-level pre-tokenizer.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Latin, Greek, Cyrillic, general punctuation, kana, and the original Han and Hangul ranges.
SAFE_CODE_POINT_RANGES = (
    (0x0000, 0x0513),
    (0x1E00, 0x1EF9),
    (0x2000, 0x205F),
    (0x3000, 0x30FF),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)
UNSAFE_CHARACTER = re.compile(
    "[^"
    + "".join(f"{chr(low)}-{chr(high)}" for low, high in SAFE_CODE_POINT_RANGES)
    + "]"
)
LONG_RUN = 512


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[str], np.ndarray]:
    """Return a function that encodes text to token ids on executors, adding no special tokens.

    The file is read on the driver and broadcast, so executors do not need a local copy.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    spec = json.loads(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [token["content"] for token in spec["added_tokens"]]
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer)
    tiktoken_broadcast = spark.sparkContext.broadcast(_to_tiktoken_encoding(spec))

    def encode(text: str) -> np.ndarray:
        if (
            tiktoken_broadcast.value
            and _is_tiktoken_safe(text)
            and not any(token in text for token in added_tokens)
        ):
            return np.array(tiktoken_broadcast.value.encode_ordinary(text), "<u4")
        encoded = tokenizer_broadcast.value.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoded[0].ids, "<u4")

    return encode


def _is_tiktoken_safe(text: str) -> bool:
    blocks = (
        text[end - LONG_RUN : end] for end in range(LONG_RUN, len(text), LONG_RUN)
    )
    has_word_breaks = all(len(block.split(maxsplit=1)) == 2 for block in blocks)
    return has_word_breaks and not UNSAFE_CHARACTER.search(text)


def _to_tiktoken_encoding(spec: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE with ids in merge order to `tiktoken`; otherwise return None."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(name) for name in unsupported_options)
    ):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    # Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = sorted(set(range(256)) - set(printable))
    unicode_to_byte = dict(zip(printable, printable)) | dict(
        enumerate(non_printable, 256)
    )
    alphabet = list(map(chr, unicode_to_byte))
    if ids != sorted(set(ids)) or not model["vocab"].keys() >= set(alphabet):
        return None
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): model["vocab"][token]
        for token in alphabet + merged_tokens
    }
    return tiktoken.Encoding(
        "byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )
