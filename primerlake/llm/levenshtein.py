"""Vectorised fuzzy matching using Levenshtein automata intersected with a trie of terms.

A word's automaton has states of the form (characters consumed, edits used). Traversing it together
with the trie visits only prefixes within the edit budget, so the cost is nearly independent of the
number of terms. All words advance in lockstep, as columns of a single array of product states.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from primerlake.llm.hashing import concat_ranges

NOWHERE, ROOT = 0, 1


class LexiconTrie:
    """A trie of terms, each with its own maximum edit distance for a match.

    An edit is an insertion, deletion, substitution or transposition of adjacent characters.
    """

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]):
        self.alphabet = np.array(sorted({0, *map(ord, "".join(terms))}))
        char_to_symbol = {
            chr(code_point): index for index, code_point in enumerate(self.alphabet)
        }
        prefixes = {""} | {term[:end] for term in terms for end in range(len(term) + 1)}
        # Breadth-first order keeps each node's children contiguous.
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        prefix_to_node = {
            prefix: node for node, prefix in enumerate(sorted_prefixes, ROOT)
        }

        self.child = np.full(
            (len(sorted_prefixes) + 1, len(self.alphabet)), NOWHERE, np.int32
        )
        for prefix in sorted_prefixes[1:]:
            self.child[prefix_to_node[prefix[:-1]], char_to_symbol[prefix[-1]]] = (
                prefix_to_node[prefix]
            )
        self.fan_out = np.count_nonzero(self.child, axis=1)
        self.first_child = self.child.max(axis=1) - self.fan_out + 1

        # Per node: its term index, plus its subtree's max edit budget and min/max remaining length.
        self.term, self.budget, self.longest = np.full(
            (3, len(self.child)), -1, np.int32
        )
        self.shortest = np.full(len(self.child), len(sorted_prefixes), np.int32)
        self.max_edits = np.array([*max_edits, -1])
        for term_index, (term, edits) in enumerate(zip(terms, max_edits)):
            path = [prefix_to_node[term[:end]] for end in range(len(term) + 1)]
            remaining = np.arange(len(term), -1, -1)
            self.term[path[-1]] = term_index
            self.budget[path] = np.maximum(self.budget[path], edits)
            self.longest[path] = np.maximum(self.longest[path], remaining)
            self.shortest[path] = np.minimum(self.shortest[path], remaining)

    def nearest(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest term's index and edit distance for each span of `code_points`.

        The index is -1 if no term matches. Ties resolve to the first term.
        """
        lengths = ends - starts
        chars = np.append(code_points[concat_ranges(starts, lengths)], [0, 0])
        symbols = np.searchsorted(self.alphabet, chars, "right") - 1
        symbols[self.alphabet[symbols] != chars] = 0

        n_words = len(starts)
        end_offsets = np.cumsum(lengths)
        states = np.array(
            [end_offsets - lengths, lengths, [ROOT] * n_words, [0] * n_words], np.int32
        )
        best_rank = np.full(n_words, np.iinfo(np.int64).max)
        while (states := self._alive(states)).size:
            position, _, node, edits = states[:, states[1] == 0]
            accepted = edits <= self.max_edits[self.term[node]]
            rank = edits * len(self.max_edits) + self.term[node]
            np.minimum.at(
                best_rank,
                np.searchsorted(end_offsets, position[accepted]),
                rank[accepted],
            )
            states = self._advance(states, symbols)
        edits, term_indices = np.divmod(best_rank, len(self.max_edits))
        return np.where(best_rank == np.iinfo(np.int64).max, -1, term_indices), edits

    def _alive(self, states: np.ndarray) -> np.ndarray:
        """Prune dead states and those whose remaining edit budget cannot cover the length gap."""
        states = states[:, states[2] != NOWHERE]
        _, remaining, node, edits = states
        length_gap = np.maximum(
            self.shortest[node] - remaining, remaining - self.longest[node]
        )
        return states[
            :, (remaining >= 0) & (edits + length_gap.clip(0) <= self.budget[node])
        ]

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        position, remaining, node, edits = states
        matches = [
            position + 1,
            remaining - 1,
            self.child[node, symbols[position]],
            edits,
        ]

        editable_states = states[:, edits < self.budget[node]]
        position, remaining, node, edits = editable_states
        insertions = [position + 1, remaining - 1, node, edits + 1]
        transposed_node = self.child[
            self.child[node, symbols[position + 1]], symbols[position]
        ]
        transpositions = [position + 2, remaining - 2, transposed_node, edits + 1]

        children = concat_ranges(self.first_child[node], self.fan_out[node]).astype(
            np.int32
        )
        position, remaining, _, edits = np.repeat(
            editable_states, self.fan_out[node], axis=1
        )
        substitutions = [position + 1, remaining - 1, children, edits + 1]
        deletions = [position, remaining, children, edits + 1]
        return np.hstack(
            [matches, insertions, transpositions, substitutions, deletions]
        )
