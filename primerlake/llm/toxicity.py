"""Lexicon-based toxicity scoring with fuzzy matching that distinguishes quotation from abuse.

Training uses Spark to count the toxic and clean examples containing each word. Words predictive
of toxicity, in any language, are added to a short built-in list to form the lexicon. Words that
only resemble a term ("crown", "closer") are allowlisted. Logistic regression then converts a
text's lexicon hits to a probability. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primerlake.llm.batches import map_slices, map_texts
from primerlake.llm.documents import doc_id_column, text_column
from primerlake.llm.hashing import SpanHasher
from primerlake.llm.labelled import sample_labelled_examples
from primerlake.llm.levenshtein import LexiconTrie
from primerlake.llm.lexicon import FEATURES, LEETSPEAK_MAP, Lexicon
from primerlake.llm.words import split_words
from primerlake.session import stored

# Common English insults and profanity, treated as toxic unless the labels indicate otherwise.
SEED_TERMS = (
    "asshole bastard bitch cretin dickhead dumbass fuck fucker fucking idiot idiots imbecile"
    " jackass moron morons motherfucker scum scumbag shithead stupid"
).split()

MAX_TERM_CHARS, MIN_FUZZY_CHARS = 32, 5
MAX_HARMLESS_WORDS = 200_000
MIN_TERM_WEIGHT = 0.15
# Log-likelihood ratio at which a word's association with toxicity is as likely real as spurious.
EVIDENCE_SMOOTHING = 8.0
MISSPELLED_SHARE = 0.8
# Prior intercept and coefficients: one unquoted term, even misspelled, is enough to flag a text.
PRIOR_COEFFICIENTS = np.array([-3.0, 0.0, 3.0, 2.5])
PRIOR_STRENGTH = 0.5
COPY_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression coefficients (`curve`) for its features."""

    lexicon: Lexicon
    curve: np.ndarray

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(self.curve[0] + self.lexicon.features(texts) @ self.curve[1:])


def fit_toxicity(
    docs: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    seed_terms: Sequence[str] = SEED_TERMS,
    max_edits: int = 1,
    max_terms: int = 4_000,
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` labelled documents, after removing near-duplicates.

    Terms of five or more letters match within an edit distance of `max_edits`. If either class
    has no examples, the model falls back to `seed_terms` (single words) and the prior coefficients.
    """
    examples_df = stored(
        _deduplicate_examples(
            sample_labelled_examples(docs, labels_df, label_col, max_examples)
        )
    )
    label_counts = dict(examples_df.groupBy("label").count().collect())
    if len(label_counts) < 2:
        examples_df = examples_df.limit(0)
    base_rate = (
        label_counts[1] / sum(label_counts.values()) if len(label_counts) == 2 else 0.5
    )
    vocabulary_df = stored(_word_counts(examples_df))

    seed_words = split_words(seed_terms, LEETSPEAK_MAP)
    term_weights = _select_terms(
        vocabulary_df, seed_words.spelled(slice(None)), base_rate, max_terms
    )
    terms = list(term_weights)
    weights = np.array(list(term_weights.values())).reshape(-1, 3).T
    trie = LexiconTrie(
        terms, [max_edits * (len(term) >= MIN_FUZZY_CHARS) for term in terms]
    )
    fuzzy_factors, allowlist_hashes = _fit_fuzzy_matches(
        vocabulary_df, trie, len(terms), base_rate
    )
    lexicon = Lexicon(terms, trie, weights[0], fuzzy_factors, allowlist_hashes)
    leave_one_out_lexicons = [
        replace(lexicon, weights=label_weights) for label_weights in weights[1:]
    ]
    return ToxicityModel(
        lexicon, _fit_logistic_regression(examples_df, leave_one_out_lexicons)
    )


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return a toxicity score from 0 to 1. Null or empty text scores like text with no hits."""
    return map_texts(text_column(text), model.scores, "double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below `threshold`. Each row is scored on its text, regardless of id."""
    return docs.filter(toxicity_score(model) < threshold)


def find_toxic_spans(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `start` and `end` (in code points), `term`, `edits` and `weight` per hit."""

    def extract_spans(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        words, hits = model.lexicon.find(texts.to_pylist())
        text_indices = words.owners(hits.places)
        starts, ends = words.spans(hits.places)
        terms = [model.lexicon.terms[term_id] for term_id in hits.terms]
        return doc_ids.take(text_indices), starts, ends, terms, hits.edits, hits.weights

    schema = "doc_id long, start long, end long, term string, edits long, weight double"
    return map_slices(
        docs.select(doc_id_column(), text_column()), extract_spans, schema
    )


def _deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Deduplicate by label and MinHash so rare words in a repeated text do not become terms."""

    def compute_min_hashes(texts: list[str]) -> list[int]:
        words = split_words(texts)
        hasher, min_hashes = SpanHasher(words.hashes), []
        for start, end in pairwise(words.bounds):
            width = min(COPY_SHINGLE_WORDS, end - start)
            shingles = hasher.spans(
                slice(start, end - width + 1), slice(start + width, end + 1)
            )
            min_hashes.append(int(shingles.view(np.int64).min()))
        return min_hashes

    hashed_df = examples_df.withColumn(
        "min_hash", map_texts(F.col("text"), compute_min_hashes, "long")
    )
    return (
        hashed_df.groupBy("label", "min_hash")
        .agg(F.max("text").alias("text"))
        .drop("min_hash")
    )


def _word_counts(examples_df: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` examples that contain each `word`."""

    def count_words(texts: pa.Array, labels: pa.Array) -> tuple:
        words = split_words(texts.to_pylist(), LEETSPEAK_MAP)
        word_indices = np.flatnonzero(words.ends - words.starts <= MAX_TERM_CHARS)
        _, first_indices, vocab_ids = np.unique(words.hashes[word_indices], True, True)
        vocab_ids, text_indices = np.divmod(
            np.unique(vocab_ids * len(texts) + words.owners(word_indices)), len(texts)
        )
        is_toxic = labels.to_numpy()[text_indices] == 1
        counts = (
            np.bincount(vocab_ids[mask], minlength=len(first_indices))
            for mask in (is_toxic, ~is_toxic)
        )
        return words.spelled(word_indices[first_indices]), *counts

    partial_counts_df = map_slices(
        examples_df.select("text", "label"),
        count_words,
        "word string, toxic long, clean long",
    )
    return partial_counts_df.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _excess_toxic_rate(toxic: Column, clean: Column, base_rate: float) -> Column:
    """Rescale the toxic rate so that the base rate or lower maps to 0 and all-toxic maps to 1."""
    toxic_rate = F.try_divide(toxic, toxic + clean)
    return F.greatest((toxic_rate - base_rate) / (1 - base_rate), F.lit(0.0))


def _select_terms(
    vocabulary_df: DataFrame, seed_terms: list[str], base_rate: float, max_terms: int
) -> dict[str, list[float]]:
    """Return the seed terms and the most predictive words, each with three weights.

    The first weight uses all examples. The others leave out one clean and one toxic example
    containing the word, respectively. The regression is fitted on those two to avoid target leakage.
    """
    is_seed = F.col("word").isin(seed_terms)

    def compute_weight(toxic: Column, clean: Column) -> Column:
        toxic, clean = F.greatest(toxic, F.lit(0)), F.greatest(clean, F.lit(0))
        log_likelihood_ratio = sum(
            F.when(
                observed > 0, observed * F.ln(observed / ((toxic + clean) * rate))
            ).otherwise(0.0)
            for observed, rate in ((toxic, base_rate), (clean, 1 - base_rate))
        )
        learned_weight = _excess_toxic_rate(toxic, clean, base_rate) ** 2 / (
            1 + F.exp(EVIDENCE_SMOOTHING - log_likelihood_ratio)
        )
        return F.when(
            is_seed, _excess_toxic_rate(toxic + 1, clean, base_rate)
        ).otherwise(learned_weight)

    toxic, clean = F.col("toxic"), F.col("clean")
    weights = F.array(
        compute_weight(toxic, clean),
        compute_weight(toxic, clean - 1),
        compute_weight(toxic - 1, clean),
    )
    weighted_df = vocabulary_df.withColumn("weights", weights)
    overall_weight = F.col("weights")[0]
    ranked_df = weighted_df.filter(
        is_seed | (overall_weight >= MIN_TERM_WEIGHT)
    ).orderBy(is_seed.desc(), (overall_weight * toxic).desc(), "word")
    top_terms = (
        ranked_df.limit(len(seed_terms) + max_terms).select("word", "weights").collect()
    )
    return dict.fromkeys(seed_terms, [1.0] * 3) | dict(top_terms)


def _fit_fuzzy_matches(
    vocabulary_df: DataFrame, trie: LexiconTrie, term_count: int, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's fuzzy-match weight factor and the sorted hashes of allowlisted words."""

    def find_fuzzy_matches(
        vocab_words: pa.Array, toxic: pa.Array, clean: pa.Array
    ) -> tuple:
        words = split_words(vocab_words.to_pylist(), LEETSPEAK_MAP)
        term_ids, edits = trie.nearest(words.folded, words.starts, words.ends)
        fuzzy_indices = np.flatnonzero((term_ids >= 0) & (edits > 0))
        row_indices = words.owners(fuzzy_indices)
        return (
            words.hashes.view(np.int64)[fuzzy_indices],
            term_ids[fuzzy_indices],
            toxic.take(row_indices),
            clean.take(row_indices),
        )

    fuzzy_matches_df = stored(
        map_slices(
            vocabulary_df,
            find_fuzzy_matches,
            "hash long, term long, toxic long, clean long",
        )
    )
    is_harmless = (F.col("clean") >= 2) & (
        _excess_toxic_rate(F.col("toxic"), F.col("clean"), base_rate) < 0.5
    )
    allowlist_df = (
        fuzzy_matches_df.filter(is_harmless)
        .orderBy(F.desc("clean"), "hash")
        .limit(MAX_HARMLESS_WORDS)
    )
    allowlist_hashes = (
        allowlist_df.select("hash").toArrow()["hash"].to_numpy().view(np.uint64)
    )

    confidence_agg = _excess_toxic_rate(F.sum("toxic") + 1, F.sum("clean"), base_rate)
    fuzzy_factors = np.full(term_count, MISSPELLED_SHARE)
    for term_id, confidence in (
        fuzzy_matches_df.filter(~is_harmless)
        .groupBy("term")
        .agg(confidence_agg)
        .collect()
    ):
        fuzzy_factors[term_id] *= confidence**2
    return fuzzy_factors, np.sort(allowlist_hashes)


def _fit_logistic_regression(
    examples_df: DataFrame, lexicon_by_label: Sequence[Lexicon]
) -> np.ndarray:
    """Fit a logistic regression on the driver, regularized towards `PRIOR_COEFFICIENTS`."""

    def extract_features(texts: pa.Array, labels: pa.Array) -> np.ndarray:
        blocks = []
        for label, lexicon in enumerate(lexicon_by_label):
            features = lexicon.features(
                texts.filter(labels.to_numpy() == label).to_pylist()
            )
            blocks.append(np.column_stack([np.full(len(features), label), features]))
        return np.vstack(blocks).T

    schema = ", ".join(f"{name} double" for name in ("label", *FEATURES))
    table = map_slices(
        examples_df.select("text", "label"), extract_features, schema
    ).toArrow()
    labels, *features = (column.to_numpy() for column in table.columns)
    design_matrix = np.column_stack([np.ones(len(labels)), *features])
    coefficients = np.zeros(len(PRIOR_COEFFICIENTS))
    for _ in range(50):
        scores = _sigmoid(design_matrix @ coefficients)
        gradient = design_matrix.T @ (labels - scores) - PRIOR_STRENGTH * (
            coefficients - PRIOR_COEFFICIENTS
        )
        hessian = (
            design_matrix.T * scores * (1 - scores)
        ) @ design_matrix + PRIOR_STRENGTH * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
