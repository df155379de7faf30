"""Brute-force reference implementations of the exact operators."""

from __future__ import annotations

import re
import string
from collections import defaultdict

import xxhash

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(ASCII_LOWER)


def simhash(text: str | None) -> int:
    words = split_words(lowercase_ascii(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(
    fingerprints: list[tuple[int, int]], max_distance: int
) -> dict[int, int]:
    """Map each unsigned fingerprint to its connected component's minimum ID, comparing all pairs."""
    component_ids: dict[int, int] = {}
    for doc_id, start in sorted(fingerprints):
        stack = [] if start in component_ids else [start]
        component_ids.setdefault(start, doc_id)
        while stack:
            current = stack.pop()
            for _, other in fingerprints:
                if (
                    other not in component_ids
                    and (current ^ other).bit_count() <= max_distance
                ):
                    component_ids[other] = doc_id
                    stack.append(other)
    return component_ids


def remove_repeated_lines(
    rows, min_chars=20, min_documents=3, select_retained_id=max
) -> list[tuple]:
    """Return (doc_id, deduplicated text, line count, removed line count) for each row."""
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in lowercase_ascii(text).split("\n"):
            if doc_id is not None and len(line.strip(ASCII_WHITESPACE)) >= min_chars:
                doc_ids_by_line[line.strip(ASCII_WHITESPACE)].add(doc_id)

    def should_keep_line(doc_id, line):
        ids = doc_ids_by_line[lowercase_ascii(line).strip(ASCII_WHITESPACE)]
        return (
            doc_id is None
            or len(ids) < min_documents
            or doc_id == select_retained_id(ids)
        )

    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [line for line in lines if should_keep_line(doc_id, line)]
        results.append(
            (doc_id, "\n".join(retained), len(lines), len(lines) - len(retained))
        )
    return results


def remove_repeated_windows(rows, window_size: int) -> list[tuple]:
    """Return (doc_id, space-joined retained words, word count, removed word count) for each row."""

    def sliding_windows(words):
        return [
            " ".join(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]

    min_id_by_window: dict[str, int] = {}
    for doc_id, text in rows:
        for window in sliding_windows(split_words(text)) if doc_id is not None else []:
            min_id_by_window[window] = min(min_id_by_window.get(window, doc_id), doc_id)
    results = []
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for i, window in enumerate(
            sliding_windows(words) if doc_id is not None else []
        ):
            if min_id_by_window[window] < doc_id:
                removed_positions.update(range(i, i + window_size))
        retained = [word for i, word in enumerate(words) if i not in removed_positions]
        results.append((doc_id, " ".join(retained), len(words), len(removed_positions)))
    return results
