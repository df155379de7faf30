"""Deterministic, size-limited sampling of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primerlake.llm.documents import doc_id_column, text_column


def in_fold(n_folds: int, fold: int) -> Column:
    """Test fold membership by the CRC-32 of the id string modulo `n_folds`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Return `text` and `label` for up to `max_examples` ids, sampled by id hash.

    Null ids and labels other than 0 and 1 are ignored. Conflicting labels for an id resolve to 1,
    and multiple texts resolve to the lexicographic maximum. Only the sampled texts are shuffled.
    """
    typed_labels = labels.select(
        doc_id_column(), F.col(label_column).cast("int").alias("label")
    )
    valid_labels = typed_labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    sampled_labels = deduplicated_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select(doc_id_column(), text_column().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return (
        texts.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
    )
