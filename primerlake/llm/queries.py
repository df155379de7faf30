"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, ...), `labels` (doc_id, quality, toxic) and
`benchmark` (item_id, text).
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from primerlake.llm.decontamination import flag_contaminated
from primerlake.llm.labelled import in_fold
from primerlake.llm.language_model import train_and_score
from primerlake.llm.licenses import scan_licenses
from primerlake.llm.lines import dedup_lines
from primerlake.llm.packing import chunk_documents, pack_chunks
from primerlake.llm.quality import fit_quality, quality_score
from primerlake.llm.simhash import near_duplicates
from primerlake.llm.substrings import dedup_substrings
from primerlake.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from primerlake.sources.tables import parquet_source

NEAR_DUPLICATE_RULE = {"shingle_words": 3, "max_distance": 2}
REPEATED_LINE_RULE = {"min_chars": 20, "min_documents": 3, "keep": "last"}
REPEATED_PASSAGE_WORDS = 50
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOXIC_FROM, GOOD_FROM = 0.5, 0.3
# Holdout splits excluded from training, as (number of folds, held-out fold).
CLASSIFIER_HOLDOUT = (5, 0)
LANGUAGE_MODEL_HOLDOUT = (7, 2)


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return parquet_source(data_dir, table_name).read(spark)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate component."""
    components = near_duplicates(read_table(spark, data_dir), **NEAR_DUPLICATE_RULE)
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, excluding the holdout set."""
    return fit_toxicity(read_table(spark, data_dir), _training_labels(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    score = toxicity_score(toxicity_model(spark, data_dir))
    return _predict(read_table(spark, data_dir), score, TOXIC_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    docs = read_table(spark, data_dir)
    model = fit_quality(docs, _training_labels(spark, data_dir))
    return _predict(docs, quality_score(model), GOOD_FROM)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the matching item."""
    return flag_contaminated(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document."""
    return scan_licenses(read_table(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a hidden Markov model and a unigram baseline."""
    is_held_out = in_fold(*LANGUAGE_MODEL_HOLDOUT)
    _, scores = train_and_score(read_table(spark, data_dir), ~is_held_out)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


# DuckDB reference implementations of some queries, used by the tests to verify the Spark results.
_ASCII_LOWER = f"translate({{}}, '{ascii_uppercase}', '{ascii_lowercase}')"
_ID_CRC32 = """xor(4294967295, list_reduce(
    flatten([[ascii(digit), 0, 0, 0, 0, 0, 0, 0] FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384), 4294967295))"""

UNIGRAM_SCORES_SQL = rf"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(words || ['']) AS token
    FROM (
        SELECT doc_id, {_ID_CRC32} % 7 = 2 AS held_out,
               regexp_extract_all({_ASCII_LOWER.format("coalesce(text, '')")}, '[^ \t-\r]+')
                   AS words
        FROM documents)),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS trained, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, trained AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (trained + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, trained"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages; return per-document word counts and the remaining text's hash."""
    deduped = dedup_substrings(read_table(spark, data_dir), REPEATED_PASSAGE_WORDS)
    normalized_text = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines; return per-document line counts and the remaining text's hash."""
    deduped = dedup_lines(read_table(spark, data_dir), **REPEATED_LINE_RULE)
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


LINES_KEPT_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, regexp_replace({_ASCII_LOWER.format("line")}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3
              AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id"""


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's sequence and offset, with a checksum in place of its token ids.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = chunk_documents(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing all document chunks into 1,024-token sequences."""
    return packing_plan(read_table(spark, data_dir))


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~in_fold(*CLASSIFIER_HOLDOUT))


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    is_held_out = in_fold(*CLASSIFIER_HOLDOUT)
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
