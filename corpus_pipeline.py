"""Clean, deduplicate and pack raw documents into training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT

DATA_DIR contains the `documents`, `labels` and `benchmark` Parquet tables. Every stage takes
`(spark, docs, sf_dir)`, and all but the last return the retained rows with the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from primerlake import build_session
from primerlake.llm import queries
from primerlake.llm.decontamination import drop_contaminated
from primerlake.llm.lines import drop_repeated_lines
from primerlake.llm.simhash import drop_near_duplicates
from primerlake.llm.toxicity import drop_toxic
from primerlake.session import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir), queries.TOXIC_FROM)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by three or more documents and recompute `n_chars` if present."""
    deduplicated_df = drop_repeated_lines(docs, **queries.REPEATED_LINE_RULE)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, **queries.NEAR_DUPLICATE_RULE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence."""
    return queries.packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents` in order, materialising each output as Parquet."""
    docs = queries.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument("data_dir", help="folder of documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the packing plan")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
