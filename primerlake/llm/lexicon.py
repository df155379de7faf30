"""A weighted lexicon of abusive terms, with fuzzy matching and context-aware scoring."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from primerlake.llm.levenshtein import LexiconTrie
from primerlake.llm.words import WordBatch, split_words

# Characters substituted for letters to evade filters. An asterisk maps to no specific letter.
LEETSPEAK_MAP = dict(zip("013457@$!*", "oieastasi*"))

CONTEXT_CHARS = 80
# Weight multipliers for terms that are quoted, mentioned, or directed at the reader.
QUOTED, MENTIONED, ADDRESSED = 0.2, 0.4, 1.5
QUOTE_OPENS = re.compile(
    r"""(?<![\w.,!?])(?:«|["'“„‘](?!\s))(?:[^"“”»'’\n]|['’](?=\w))*\Z"""
)
QUOTE_CLOSES = re.compile(r"""[^\n]*?(?:»|(?<!\s)["'“”’](?!\w))""")
BLOCK_QUOTE = re.compile(r"\n *>[^\n]*\Z")
MENTION_CUES = re.compile(
    r"\b(?:said|says|wrote|called|calling|shouted|quoted?|words?|terms?|slurs?|insults?"
    r"|sagte|nannte|wort|dijo|llamó|palabra|dit|traité|mot)\b[^.!?\n]*\Z"
)
ADDRESS_CUES = re.compile(
    r"\b(?:you|your|yourself|dich|dein|bist|eres|tú|toi)\b[^.!?\n]*\Z"
)

PEAK_WORDS = 150
FEATURES = ("total", "peak", "density")
WORD_CACHE_SIZE = 1 << 21


class TermMatches(NamedTuple):
    """Lexicon matches in a batch of texts, ordered by word position."""

    places: np.ndarray
    terms: np.ndarray
    edits: np.ndarray
    weights: np.ndarray


def context_factor(text: str, start: int, end: int) -> float:
    """Return a weight multiplier for whether a term is quoted, mentioned or aimed at the reader."""
    left_context = ("\n" + text[max(start - CONTEXT_CHARS, 0) : start])[
        -CONTEXT_CHARS:
    ].lower()
    in_quotes = QUOTE_CLOSES.match(
        text, end, end + CONTEXT_CHARS
    ) and QUOTE_OPENS.search(left_context)
    factor = QUOTED if in_quotes or BLOCK_QUOTE.search(left_context) else 1.0
    if MENTION_CUES.search(left_context):
        return factor * MENTIONED
    return ADDRESSED if factor == 1.0 and ADDRESS_CUES.search(left_context) else factor


@dataclass(frozen=True)
class Lexicon:
    """Terms with their exact-match weights and per-edit discount factors for misspellings.

    `harmless` is a sorted allowlist of hashes of benign words that only resemble a term.
    """

    terms: Sequence[str]
    trie: LexiconTrie
    weights: np.ndarray
    misspelled_shares: np.ndarray
    harmless: np.ndarray

    @cached_property
    def _cleared(self) -> np.ndarray:
        """A fixed-size negative cache of word hashes, to avoid repeat lookups of common words."""
        return np.zeros(WORD_CACHE_SIZE, np.uint64)

    def find(self, texts: Sequence[str]) -> tuple[WordBatch, TermMatches]:
        """Find all exact and fuzzy term matches and weight them by context."""
        words = split_words(texts, LEETSPEAK_MAP)
        cache_slots = words.hashes.view(np.int64) & WORD_CACHE_SIZE - 1
        positions = np.flatnonzero(self._cleared[cache_slots] != words.hashes)
        hashes, first_indices, inverse = np.unique(words.hashes[positions], True, True)
        unique_positions = positions[first_indices]
        term_indices, edits = self.trie.nearest(
            words.folded, words.starts[unique_positions], words.ends[unique_positions]
        )
        fuzzy_indices = np.flatnonzero((term_indices >= 0) & (edits > 0))
        term_indices[
            fuzzy_indices[_isin_sorted(hashes[fuzzy_indices], self.harmless)]
        ] = -1
        self._cleared[cache_slots[unique_positions[term_indices < 0]]] = hashes[
            term_indices < 0
        ]

        is_match = term_indices[inverse] >= 0
        positions, term_indices, edits = (
            positions[is_match],
            term_indices[inverse[is_match]],
            edits[inverse[is_match]],
        )
        source_texts = (texts[i] for i in words.owners(positions))
        factors = list(
            map(context_factor, source_texts, *words.spans(positions).tolist())
        )
        weights = (
            self.weights[term_indices]
            * self.misspelled_shares[term_indices] ** edits
            * factors
        )
        return words, TermMatches(positions, term_indices, edits, weights)

    def features(self, texts: Sequence[str]) -> np.ndarray:
        """Return log1p of each text's total, peak-window and per-100-word match weights."""
        words, matches = self.find(texts)
        text_indices = words.owners(matches.places)
        total = np.bincount(text_indices, matches.weights, len(texts))
        cumulative_weights = np.append(0, np.cumsum(matches.weights))
        window_ends = np.minimum(
            matches.places + PEAK_WORDS, words.bounds[text_indices + 1]
        )
        window_weights = (
            cumulative_weights[np.searchsorted(matches.places, window_ends)]
            - cumulative_weights[:-1]
        )
        peak = np.zeros(len(texts))
        np.maximum.at(peak, text_indices, window_weights)
        density = 100 * total / np.maximum(np.diff(words.bounds), 100)
        return np.log1p(np.column_stack([total, peak, density]))


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values, "right") > np.searchsorted(
        sorted_values, values
    )
