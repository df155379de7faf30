"""Score texts with a hidden Markov language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended. The hidden
states emit symbols: the most frequent words each have a dedicated symbol, and the rest are bucketed
into shared symbols by suffix. Within a symbol, a word's probability is based on its count in the
whole training corpus, with one count reserved for unseen words. The model therefore covers the full
vocabulary while its parameter matrices stay small enough to serialise with each task.

The vocabulary stays in a DataFrame rather than being broadcast. Only words above a fixed relative
frequency, which bounds their number, are looked up in memory within tasks. The rest are resolved
with a join, which has no hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primerlake.llm.batches import map_slices
from primerlake.llm.documents import doc_id_column, text_column
from primerlake.llm.hmm import HiddenMarkovModel
from primerlake.llm.skew import salted_join
from primerlake.session import stored

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""
MAX_COMMON_WORDS = 1 << 20
MAX_COMMON_WORD_BYTES = 32
OWN_SYMBOLS, SHARED_SYMBOLS = 1024, 509
TEXT_SLICE_BYTES = 1 << 22
SYMBOL_SLICE_BYTES = 1 << 25


@dataclass(frozen=True)
class Vocabulary:
    """All training words with their `count`, plus common words in memory, most frequent first."""

    table: DataFrame
    common: pa.Table
    tokens_per_symbol: np.ndarray
    words_per_symbol: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary and the hidden Markov model over its symbols."""

    vocabulary: Vocabulary
    states: HiddenMarkovModel


def train_and_score(
    docs: DataFrame,
    is_training: Column,
    states: int = 8,
    iterations: int = 4,
    seed: int = 0,
) -> tuple[LanguageModel, DataFrame]:
    """Train with Baum-Welch on the rows where `is_training` is true, then score all rows.

    See `score_texts` for the output columns. With no training rows, the vocabulary is empty and
    every symbol is equally likely.
    """
    vocabulary = _build_vocabulary(docs.filter(is_training))
    encoded = _encode_documents(docs, is_training, vocabulary)
    hmm = HiddenMarkovModel.near_unigram(vocabulary.tokens_per_symbol, states, seed)
    for _ in range(iterations):
        hmm = HiddenMarkovModel.from_counts(
            _expected_counts(encoded.filter("training"), hmm)
        )
    model = LanguageModel(vocabulary, hmm)
    return model, _score_encoded(encoded, model)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` per row.

    `score` is the text's log10 probability under the model, and `base_score` is the same under a
    unigram model with add-one smoothing. A null or blank text is scored as just the end token.
    Every row is counted and scored independently, even if its id is duplicated or null.
    """
    return _score_encoded(
        _encode_documents(docs, F.lit(False), model.vocabulary), model
    )


def tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all tokens and the offsets of each text within it."""
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(pc.ascii_lower(texts), END_TOKEN, " ")
    )
    tokens = pc.ascii_split_whitespace(terminated)
    return tokens.flatten(), tokens.offsets.to_numpy()


def words_to_symbols(words: pa.Array, ranks: np.ndarray) -> np.ndarray:
    """Map the most frequent words to their rank, and bucket the rest by their last two bytes."""
    _, offsets_buffer, data_buffer = words.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        words.offset : words.offset + len(words) + 1
    ]
    word_bytes = np.append(
        np.frombuffer(data_buffer or b"", np.uint8), np.zeros(2, np.uint8)
    )
    suffixes = sum(
        (word_bytes[offsets[1:] - i] * (np.diff(offsets) >= i)).astype(np.int64)
        << 8 * i - 8
        for i in (1, 2)
    )
    has_own_symbol = (ranks >= 0) & (ranks < OWN_SYMBOLS)
    return np.where(has_own_symbol, ranks, OWN_SYMBOLS + suffixes % SHARED_SYMBOLS)


def _lookup_ranks(words: pa.Array, ranked_words: pa.ChunkedArray) -> np.ndarray:
    return pc.index_in(words, ranked_words).fill_null(-1).to_numpy()


def _unpack_sequences(symbols: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(packed, "<u2") for packed in symbols.to_pylist()]


def _build_vocabulary(docs: DataFrame) -> Vocabulary:
    partial_counts = map_slices(
        docs.select(text_column()),
        lambda texts: pc.value_counts(tokenize_texts(texts)[0]).flatten(),
        "word string, count long",
        TEXT_SLICE_BYTES,
    )
    word_counts = stored(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    common_words = word_counts.filter(
        _is_common(word_counts.agg(F.sum("count")).first()[0] or 0)
    ).toArrow()
    common_words = common_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    top_words = pa.array(common_words["word"][:OWN_SYMBOLS].to_pylist(), pa.string())

    def assign_symbols(words: pa.Array, counts: pa.Array) -> tuple:
        return words_to_symbols(words, _lookup_ranks(words, top_words)), counts

    by_symbol = map_slices(
        word_counts, assign_symbols, "symbol long, count long"
    ).groupBy("symbol")
    totals = np.zeros((OWN_SYMBOLS + SHARED_SYMBOLS, 2), np.int64)
    for symbol, *counts in by_symbol.agg(F.sum("count"), F.count("*")).collect():
        totals[symbol] = counts
    return Vocabulary(word_counts, common_words, *totals.T)


def _encode_documents(
    docs: DataFrame, is_training: Column, vocabulary: Vocabulary
) -> DataFrame:
    """Encode and persist each row as its symbols, common-word aggregates and `rare` words."""
    common_words = vocabulary.common
    log_counts = np.log10(np.append(common_words["count"].to_numpy(), 0) + 1)

    def encode_batch(
        doc_ids: pa.Array, training_flags: pa.Array, texts: pa.Array
    ) -> tuple:
        tokens, offsets = tokenize_texts(texts)
        ranks = _lookup_ranks(tokens, common_words["word"])
        symbols = words_to_symbols(tokens, ranks).astype("<u2")
        rare_offsets = np.append(0, np.cumsum(ranks < 0))[offsets]
        return (
            doc_ids,
            training_flags,
            [sequence.tobytes() for sequence in np.split(symbols, offsets[1:-1])],
            np.diff(offsets - rare_offsets),
            np.add.reduceat(log_counts[ranks], offsets[:-1]),
            pa.ListArray.from_arrays(rare_offsets, tokens.filter(ranks < 0)),
        )

    encoded = map_slices(
        docs.select(doc_id_column(), is_training.alias("training"), text_column()),
        encode_batch,
        "doc_id long, training boolean, symbols binary, n_common long, common_logs double,"
        " rare array<string>",
        TEXT_SLICE_BYTES,
    )
    return stored(encoded.withColumn("serial", F.monotonically_increasing_id()))


def _expected_counts(encoded: DataFrame, hmm: HiddenMarkovModel) -> np.ndarray:
    """Run one E-step: aggregate expected counts per partition, then sum them with a shuffle."""
    column_names = ["row", *(f"state_{state}" for state in range(len(hmm.start)))]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = hmm.no_counts()
        for batch in batches:
            counts += hmm.expected_counts(_unpack_sequences(batch["symbols"]))
        yield pa.record_batch([np.arange(len(counts)), *counts.T], column_names)

    schema = ", ".join(["row long", *(f"{name} double" for name in column_names[1:])])
    totals = (
        encoded.select("symbols")
        .mapInArrow(aggregate_partition, schema)
        .groupBy("row")
        .sum(*column_names[1:])
    )
    counts = hmm.no_counts()
    for row, *values in totals.collect():
        counts[row] = values
    return counts


def _score_encoded(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    vocabulary, hmm = model.vocabulary, model.states
    is_shared_symbol = np.arange(OWN_SYMBOLS + SHARED_SYMBOLS) >= OWN_SYMBOLS
    smoothed_totals = (
        vocabulary.tokens_per_symbol + vocabulary.words_per_symbol + is_shared_symbol
    )
    log_totals = np.log10(np.maximum(smoothed_totals, 1))

    def score_batch(*columns: pa.Array) -> tuple:
        sequences = _unpack_sequences(columns[-1])
        normalisers = [log_totals[symbols].sum() for symbols in sequences]
        lengths = list(map(len, sequences))
        return *columns[:-1], lengths, hmm.log10_likelihoods(sequences) - normalisers

    scored = map_slices(
        encoded.select("serial", "doc_id", "n_common", "common_logs", "symbols"),
        score_batch,
        "serial long, doc_id long, n_common long, common_logs double, n_tokens long, path double",
        SYMBOL_SLICE_BYTES,
    )
    total_tokens = int(vocabulary.tokens_per_symbol.sum())
    vocab_size = int(vocabulary.words_per_symbol.sum())
    log_counts = F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(_rare_word_sums(encoded, vocabulary), "serial", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (
            log_counts - F.col("n_tokens") * math.log10(total_tokens + vocab_size + 1)
        ).alias("base_score"),
        (log_counts + F.col("path")).alias("score"),
    )


def _rare_word_sums(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count each row's in-vocabulary rare words and sum log10(count + 1) over them.

    The join is salted to handle skew from frequent words that are too long for the in-memory lookup.
    """
    is_common = _is_common(int(vocabulary.tokens_per_symbol.sum()))
    rare_counts = vocabulary.table.filter(~is_common).withColumnRenamed(
        "count", "occurrences"
    )
    rare_words = encoded.select("serial", F.explode("rare").alias("word"))
    known_words = salted_join(rare_words, rare_counts, "word", F.col("serial"))
    return known_words.groupBy("serial").agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(F.col("occurrences") + 1)).alias("rare_logs"),
    )


def _is_common(total_tokens: int) -> Column:
    """Match short, frequent words. Fewer than `MAX_COMMON_WORDS` can qualify in any corpus."""
    is_short = F.octet_length("word") <= MAX_COMMON_WORD_BYTES
    return is_short & (F.col("count") > total_tokens / MAX_COMMON_WORDS)
