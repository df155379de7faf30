"""Vectorized tokenization of text batches into words and numbers, ignoring case and punctuation."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from primerlake.llm.hashing import SpanHasher

OTHER, LETTER, DIGIT, IDEOGRAPH = range(4)
NUMBER_SEPARATORS = ".,"


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts as flat arrays; `bounds` holds each text's first word index."""

    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    numeric: np.ndarray
    capitalised: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def within_one_text(self, word_indices: np.ndarray, width: int) -> np.ndarray:
        """Keep the start indices whose window of `width` words does not cross a text boundary."""
        return word_indices[
            word_indices + width <= self.bounds[self.owners(word_indices) + 1]
        ]

    def spans(self, word_indices: np.ndarray) -> np.ndarray:
        """Return each given word's start and end offsets within its text, in code points."""
        text_starts = self.text_starts[self.owners(word_indices)]
        return (
            np.array([self.starts[word_indices], self.ends[word_indices]]) - text_starts
        )

    def spelled(self, word_indices: np.ndarray) -> list[str]:
        """Return the given words as lowercase strings."""
        text = self.folded.tobytes().decode("utf-32-le")
        spans = zip(
            self.starts[word_indices].tolist(), self.ends[word_indices].tolist()
        )
        return [text[start:end] for start, end in spans]


def code_points(text: str) -> np.ndarray:
    """Return the text as an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def split_words(
    texts: Sequence[str], substitutions: Mapping[str, str] | None = None
) -> WordBatch:
    """Split texts into runs of letters, numbers such as 1,200.5, and single ideographs.

    `substitutions` maps characters to the letters they stand for. Mapped digits are treated as
    letters anywhere, other symbols only between two letters.
    """
    codes = code_points("\n".join([*texts, ""]))
    unique_codes = np.flatnonzero(np.bincount(codes, minlength=1)).tolist()
    lowercase_table = np.zeros(max(unique_codes, default=0) + 1, "<u4")
    class_table, connector_table, is_upper = np.zeros(
        (3, len(lowercase_table)), np.uint8
    )
    for code in unique_codes:
        char = chr(code)
        mapped_char = (substitutions or {}).get(char, char)
        lowercase_table[code], is_upper[code] = (
            ord(mapped_char.lower()[0]),
            char.isupper(),
        )
        class_table[code] = _classify_char(mapped_char if char.isdecimal() else char)
        connector_table[code] = (
            DIGIT
            if char in NUMBER_SEPARATORS
            else LETTER * (char in (substitutions or ()))
        )

    char_classes = class_table.take(codes)
    connector_indices = np.flatnonzero(connector_table.take(codes))
    connector_classes = connector_table[codes[connector_indices]]
    is_enclosed = (char_classes[connector_indices - 1] == connector_classes) & (
        char_classes[connector_indices + 1] == connector_classes
    )
    char_classes[connector_indices[is_enclosed]] = connector_classes[is_enclosed]

    boundaries = np.flatnonzero(
        (char_classes != np.roll(char_classes, 1)) | (char_classes == IDEOGRAPH)
    )
    word_run_indices = np.flatnonzero(char_classes[boundaries])
    starts = boundaries[word_run_indices]
    ends = boundaries[word_run_indices + 1]
    case_folded = lowercase_table.take(codes)
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return WordBatch(
        folded=case_folded,
        starts=starts,
        ends=ends,
        hashes=SpanHasher(case_folded).spans(starts, ends),
        numeric=char_classes[starts] == DIGIT,
        capitalised=(is_upper[codes[starts]] > is_upper[codes[starts + 1]])
        & (ends > starts + 1),
        bounds=np.searchsorted(starts, text_starts),
        text_starts=text_starts,
    )


def _classify_char(char: str) -> int:
    if char.isdecimal():
        return DIGIT
    if unicodedata.category(char)[0] not in "LM":
        return OTHER
    return IDEOGRAPH if unicodedata.name(char, "").startswith("CJK") else LETTER
