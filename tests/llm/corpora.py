"""Small synthetic corpora, including the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from primerlake.session import create_local_df

SYLLABLES = "ba ke ri mo tu sa ne lo vi dé ñu gö pa zi fe".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key key salt tag fingerprint component_id score label dropped lines n_lines hash start"
    " length piece serial training row matches anchor item_id licenses occurrences word bits"
).split()

Document = tuple[int | None, str | None]


def generate_words(num_words: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: object) -> str:
    return " ".join(generate_words(num_words, seed))


def make_edge_case_rows(long_text_words: int = 60_000) -> list[Document]:
    """Return rows with null, empty, blank and very long texts, null IDs, and duplicate rows and IDs."""
    duplicate_text = generate_text(70, "twice")
    null_id_text = generate_text(70, "nameless")
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "solo"),
        (9005, "\n  Ünï ÇÖDE \U0001f600 漢字 x\x00y \n"),
        (9006, generate_text(long_text_words, "long")),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9007, generate_text(70, "same id")),
        (9008, duplicate_text),
        (None, null_id_text),
        (None, duplicate_text),
        (None, None),
        (-5, null_id_text),
        (2**62, null_id_text),
    ]


def documents(
    spark: SparkSession, rows: Sequence[Document], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with internal column names."""
    docs_df = create_local_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return docs_df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def assert_filtered_rows(filtered_df: DataFrame, expected: Iterable[Document]) -> None:
    """Assert that `filtered_df` has the expected rows and that its extra columns are unchanged."""
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    extra_values = ["mine"] * len(CONFLICTING_COLUMNS)
    assert sort_rows(filtered_df.collect()) == sort_rows(
        (*row, *extra_values) for row in expected
    )
