"""A quality classifier on averaged embeddings of hashed words and character n-grams.

See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). A text is represented
by the mean of its feature embeddings and classified with a softmax layer. Each task runs
stochastic gradient descent (SGD) on one shard of the examples, and parameters are averaged across
shards after each epoch. Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from primerlake.llm.batches import map_texts
from primerlake.llm.documents import text_column
from primerlake.llm.labelled import sample_labelled_examples
from primerlake.llm.words import code_points
from primerlake.session import stored

BUCKET_BITS = 17
MIN_GRAM, MAX_GRAM = 3, 4
MULTIPLIER = np.uint32(0x9E3779B1)
SHARD_EXAMPLES = 2_000
# Small shards repeat their examples to reach roughly this many gradient updates.
MIN_UPDATES = 2_000
OUTPUT_RATE_SHARE = 0.02


def feature_buckets(text: str) -> np.ndarray:
    """Return a text's hashed features, including duplicates. An empty text has one feature.

    Case and punctuation are preserved and character n-grams cross word boundaries, since all
    three help identify low-quality text. A word bigram is hashed as the difference of its word
    hashes, so all immediately repeated words map to the same feature.
    """
    word_hashes = np.fromiter(map(xxh32_intdigest, text.encode().split()), np.uint32)
    hashes = [word_hashes, np.diff(word_hashes)]
    ngram_hashes = char_codes = code_points(f"\n{text}\n\n")
    for length in range(2, MAX_GRAM + 1):
        ngram_hashes = ngram_hashes[:-1] * MULTIPLIER + char_codes[length - 1 :]
        if length >= MIN_GRAM:
            hashes.append(ngram_hashes)
    return np.concatenate(hashes) * MULTIPLIER >> 32 - BUCKET_BITS


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier with one embedding per feature bucket and a linear output layer."""

    embeddings: np.ndarray
    output: np.ndarray

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability of class 1 for each text.

        The output layer is linear, so it can be applied before mean pooling.
        """
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        mean_margins = [
            margins.take(feature_buckets(text)).mean(dtype=np.float64) for text in texts
        ]
        return 0.5 + 0.5 * np.tanh(np.array(mean_margins) / 2)

    def descend(
        self, examples: Sequence[tuple[str, int]], learning_rates: np.ndarray
    ) -> QualityModel:
        """Return a new model after one SGD step per example, each with its own learning rate.

        Steps are normalized so the change in a text's mean embedding is independent of its
        feature count.
        """
        embeddings = self.embeddings.copy()
        output = self.output.copy()
        for (text, label), learning_rate in zip(examples, learning_rates.tolist()):
            buckets, counts = np.unique(feature_buckets(text), return_counts=True)
            frequencies = (counts / counts.sum()).astype(np.float32)
            vectors = embeddings.take(buckets, axis=0)
            pooled = frequencies @ vectors
            logits = pooled @ output
            error = np.exp(logits - np.logaddexp(*logits))
            error[label] -= 1
            embedding_step = (
                learning_rate / (frequencies @ frequencies) * (output @ error)
            )
            embeddings[buckets] = vectors - np.outer(frequencies, embedding_step)
            output -= (
                OUTPUT_RATE_SHARE
                * learning_rate
                / max(1.0, pooled @ pooled)
                * np.outer(pooled, error)
            )
        return QualityModel(embeddings, output)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    embedding_dim: int = 8,
    epochs: int = 3,
    learning_rate: float = 2.0,
    max_examples: int = 16_000,
    seed: int = 0,
) -> QualityModel:
    """Train on at most `max_examples` labelled documents, dropping exact duplicates.

    The learning rate decays linearly to zero. The model depends on the examples and the seed, not
    on how the tables are partitioned. With no examples, it scores every text 0.5.
    """
    examples = stored(
        sample_labelled_examples(docs, labels, label_col, max_examples).distinct()
    )
    num_shards = math.ceil(examples.count() / SHARD_EXAMPLES)
    output = (
        np.random.default_rng(seed).normal(size=(embedding_dim, 2)).astype(np.float32)
    )
    embeddings = np.zeros((1 << BUCKET_BITS, embedding_dim), np.float32)
    model = QualityModel(embeddings, output / np.linalg.norm(output))
    lr_schedule = np.linspace(learning_rate, 0, epochs + 1)
    for epoch in range(epochs if num_shards else 0):
        model = _train_averaged_epoch(
            examples, num_shards, model, lr_schedule[epoch : epoch + 2], seed + epoch
        )
    return model


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Return a score from 0 to 1 based solely on the full text. Null is scored as empty text."""
    return map_texts(text_column(text), model.scores, "double")


def _train_averaged_epoch(
    examples: DataFrame,
    num_shards: int,
    model: QualityModel,
    lr_range: np.ndarray,
    seed: int,
) -> QualityModel:
    """Reshuffle the examples into shards, run SGD on each shard and average the parameters."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("turn", "ascending")])
        shard_examples = list(
            zip(shard["text"].to_pylist(), shard["label"].to_pylist())
        )
        shard_examples *= max(1, round(MIN_UPDATES / len(shard_examples)))
        shard_model = model.descend(
            shard_examples, np.linspace(*lr_range, len(shard_examples), endpoint=False)
        )
        parameters = np.vstack([shard_model.embeddings, shard_model.output.T]).astype(
            "<f4"
        )
        return pa.table(
            {"shard": shard["shard"][:1], "parameters": [parameters.tobytes()]}
        )

    shuffle_key = F.xxhash64("text", "label", F.lit(seed))
    sharded = examples.withColumns(
        {
            "turn": shuffle_key,
            "shard": F.pmod(shuffle_key, F.lit(num_shards)).cast("int"),
        }
    )
    by_shard = sharded.repartitionById(num_shards, "shard").groupBy("shard")
    results = sorted(
        by_shard.applyInArrow(train_shard, "shard int, parameters binary").collect()
    )
    mean_parameters = np.mean(
        [np.frombuffer(parameters, "<f4") for _, parameters in results], axis=0
    )
    mean_parameters = mean_parameters.reshape(-1, model.embeddings.shape[1])
    return QualityModel(mean_parameters[:-2], mean_parameters[-2:].T)
