from __future__ import annotations

import numpy as np

from primerlake.llm.license_catalogue import CLAUSES, TEMPLATES
from primerlake.llm.licenses import BandIndex, bands_needed, scan_licenses
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    generate_words,
)


def collect_licenses(spark, rows, **options):
    return sort_rows(
        scan_licenses(documents(spark, rows), **options).drop("containment").collect()
    )


def test_detects_each_license_template_at_any_offset(spark):
    rows = [
        (n, f"{generate_text(n, n)}\n{text}\n{generate_text(30, -n)}")
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    assert collect_licenses(spark, rows) == sort_rows(
        (n, [license_id]) for n, (license_id, _) in enumerate(TEMPLATES)
    )


def test_handles_edited_licenses_fragments_and_edge_cases(spark):
    mit_words = CLAUSES["MIT"].split()
    cases = [
        ("// " + " ".join(mit_words).upper().replace("MERGE", "blend"), ["MIT"]),
        (" ".join(mit_words[:35]), []),
        (
            f"{' '.join(mit_words[:35])} {generate_text(600, 'gap')} {' '.join(mit_words[35:])}",
            [],
        ),
        (
            f"{generate_text(70_000, 'long')} all RIGHTS, reserved",
            ["All-Rights-Reserved"],
        ),
        (
            "Licensed under the GPLv2. Also released under the GPLv3.",
            ["GPL-2.0", "GPL-3.0"],
        ),
        ("All rights are reserved under the old oak.", []),
    ]
    rows = (
        [(n, text) for n, (text, _) in enumerate(cases)]
        + make_edge_case_rows()
        + [(None, cases[0][0])]
    )
    expected = [(n, licenses) for n, (_, licenses) in enumerate(cases)] + [
        (None, ["MIT"])
    ]
    assert collect_licenses(spark, rows) == sort_rows(
        expected + [(doc_id, []) for doc_id, _ in make_edge_case_rows()]
    )


def test_containment_is_exact(spark):
    template = [
        f"{word}{chr(97 + i % 26)}" for i, word in enumerate(generate_words(44, "own"))
    ]
    rows = [
        (length, f"{generate_text(length, length)} {' '.join(template[:length])}")
        for length in range(30, 45)
    ]
    result_df = scan_licenses(
        documents(spark, rows), [("Own", " ".join(template)), ("Blank", "")]
    )
    expected = {length: (length - 4) / 40 if length >= 36 else 0 for length, _ in rows}
    assert dict(result_df.select("doc_id", "containment").collect()) == expected


def test_lsh_bands_meet_false_negative_bound_in_worst_case_window():
    rng, false_negatives = np.random.default_rng(0), 0
    for _ in range(300):
        template, noise = np.split(rng.integers(0, 2**63, 70).astype(np.uint64), [20])
        index = BandIndex({0: template}, 32, 0.8, 0.01)
        window = np.concatenate([noise[:24], template[:16], noise[24:48]])
        false_negatives += slice(0, 64) not in dict(
            index.retrieve(np.arange(64), window)
        )
    assert false_negatives <= 9
    assert (1 - 0.25**2) ** bands_needed(0.25, 1e-4) <= 1e-4


def test_handles_empty_corpus_or_template_list(spark):
    assert collect_licenses(spark, []) == []
    assert collect_licenses(spark, [(1, "All rights reserved.")], templates=[]) == [
        (1, [])
    ]
