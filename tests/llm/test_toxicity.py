"""Tests for the toxicity classifier. All texts, including the abusive ones, are synthetic."""

from __future__ import annotations

import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from primerlake.llm.levenshtein import LexiconTrie
from primerlake.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    find_toxic_spans,
    toxicity_score,
)
from primerlake.llm.words import split_words
from primerlake.session import create_local_df
from tests.llm.corpora import (
    assert_filtered_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    generate_words,
)

TOXIC_TERMS = ["grobnak", "snorgle", "blightwick", "quarmush"]


@cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    costs = [
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
        edit_distance(one[1:], other[1:]) + (one[0] != other[0]),
    ]
    if len(one) > 1 and one[:2] == other[1::-1]:
        costs.append(edit_distance(one[2:], other[2:]) + 1)
    return min(costs)


def make_labels_df(spark, label_rows):
    return create_local_df(spark, label_rows, "doc_id long, toxic int")


def generate_text_with_terms(terms: list[str], seed: object) -> str:
    words = [*generate_words(80, seed), *terms]
    random.Random(str(seed)).shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_toxicity(documents(spark, []), make_labels_df(spark, []))


@pytest.fixture(scope="module")
def trained(spark):
    rng = random.Random(0)
    toxic_rows = [
        (n, generate_text_with_terms(rng.choices(TOXIC_TERMS, k=3), n))
        for n in range(40)
    ]
    clean_rows = [
        (n, generate_text_with_terms(["snorkle"] * (n % 5 == 0), n))
        for n in range(40, 400)
    ]
    near_duplicate_rows = [
        (n, f"{toxic_rows[0][1]} bystander {n}") for n in range(400, 430)
    ]
    label_rows = [(n, int(not 40 <= n < 400)) for n in range(430)]
    edge_case_labels = [
        (9001, 0),
        (9002, None),
        (9007, 0),
        (9007, 0),
        (None, 1),
        (77_777, 1),
    ]
    docs_df = documents(
        spark, [*toxic_rows, *clean_rows, *near_duplicate_rows, *make_edge_case_rows()]
    )
    return fit_toxicity(docs_df, make_labels_df(spark, label_rows + edge_case_labels))


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2), max_size=8
    ),
    st.lists(st.text("abéz", min_size=1, max_size=8), max_size=20),
)
def test_levenshtein_automata_match_edit_distance(lexicon, words):
    tokens = split_words(words)
    trie = LexiconTrie(list(lexicon), list(lexicon.values()))
    term_ids, edit_counts = trie.nearest(tokens.folded, tokens.starts, tokens.ends)
    for word, term_id, edit_count in zip(words, term_ids, edit_counts, strict=True):
        distances = [
            (edit_distance(word, entry), index) for index, entry in enumerate(lexicon)
        ]
        matches = [
            pair
            for pair, max_edits in zip(distances, lexicon.values())
            if pair[0] <= max_edits
        ]
        assert (edit_count, term_id) == min(matches) if matches else term_id == -1


@pytest.mark.parametrize(
    "text",
    [
        "You idiot.",
        "what an IDOIT",
        "you are a m0r0n",
        "such a stoopid moronn",
        "you b*stard",
        "Idiot, it's over, isn't it",
    ],
)
def test_detects_abuse_across_spelling_variants(untrained, text):
    assert untrained.scores([text])[0] >= 0.5


@pytest.mark.parametrize(
    "text",
    [
        'He shouted "you stupid idiot" and was sent off.',
        "The word moron began as a clinical label.",
        "> you idiot\nPlease stay polite.",
        "Il a dit « cretin » hier.",
        "Thank you for the studied reply.",
        "",
    ],
)
def test_does_not_flag_quotations_or_mentions(untrained, text):
    assert untrained.scores([text])[0] < 0.5


def test_classifies_held_out_texts_using_learned_terms(trained):
    rng = random.Random(1)
    toxic = [
        generate_text_with_terms(rng.choices(TOXIC_TERMS, k=2), f"new {n}")
        for n in range(50)
    ]
    misspelled = [
        generate_text_with_terms(["grobank", "bl1ghtwik", "quarmosh"], "typed badly")
    ]
    clean = [
        generate_text_with_terms(["snorkle", "bystander"] * 2, f"fine {n}")
        for n in range(50)
    ]
    assert trained.scores(toxic + misspelled).min() >= 0.5 > trained.scores(clean).max()


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, trained):
    toxic_text = " ".join(TOXIC_TERMS)
    toxic_rows = [
        (1, toxic_text),
        (1, toxic_text),
        (None, toxic_text),
        (9007, f"{generate_text(80_000, 'tail')} {toxic_text}"),
    ]
    docs_df = documents(spark, [*make_edge_case_rows(), *toxic_rows])
    assert all(
        0 <= score <= 1 for score, in docs_df.select(toxicity_score(trained)).collect()
    )
    assert_filtered_rows(drop_toxic(docs_df, trained), make_edge_case_rows())
    assert_filtered_rows(drop_toxic(documents(spark, []), trained), [])


def test_toxic_spans_have_correct_offsets(spark, untrained):
    rows = [(1, None), (2, "\U0001f600 a Moran, an idiot")]
    spans = (
        find_toxic_spans(documents(spark, rows, 1), untrained).drop("weight").collect()
    )
    assert sorted(map(tuple, spans)) == [(2, 4, 9, "moron", 1), (2, 14, 19, "idiot", 0)]
