"""Map codes to labels using a data dictionary."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primerlake.errors import CheckFailed
from primerlake.operators.checks import require_unique
from primerlake.operators.joins import join_lookup

MAX_INLINE_CODES = 64


class Codebook:
    """A code-to-label mapping for one column, built from a (code, label) DataFrame.

    Coded columns have low cardinality, so shuffling on them causes severe skew. A small codebook
    is inlined as an expression, which avoids a join and works for both batch and streaming.
    A larger one uses a broadcast join, or a join with its hot keys salted.
    """

    def __init__(self, entries_df: DataFrame, max_inline: int = MAX_INLINE_CODES):
        self._entries = entries_df.toDF("_code", "_label")
        self._max_inline = max_inline

    @cached_property
    def _inline_labels(self) -> dict[str, str | None] | None:
        """Labels by code, or None if there are too many to inline. Raises on conflicting labels."""
        entries = self._entries.take(self._max_inline + 1)
        if len(entries) > self._max_inline:
            require_unique(self._entries.distinct(), ["_code"], "The dictionary")
            return None
        labels = dict(entries)
        if len(labels) < len(set(entries)):
            raise CheckFailed(f"The dictionary gives one code two labels: {entries}")
        return labels

    def decode(self, df: DataFrame, code_col: str, label_col: str) -> DataFrame:
        """Add `label_col` by exact match on `code_col`. Unknown codes map to null."""
        if self._inline_labels is None:
            lookup_df = self._entries.distinct().toDF(code_col, label_col)
            return join_lookup(df, lookup_df, code_col).select(*df.columns, label_col)
        cases = [
            F.when(F.col(code_col) == code, label)
            for code, label in self._inline_labels.items()
        ]
        return df.withColumn(label_col, F.coalesce(*cases, F.lit(None).cast("string")))
