"""Replay stored student records as event messages so the consumer can backfill from them."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from primerlake.functions.json_values import parse_fields
from primerlake.functions.text import uuid_from_digest
from primerlake.functions.times import to_naive_utc, utc_literal
from primerlake.operators.copies import number_duplicates
from primerlake.operators.reshape import with_columns_once
from primerlake.operators.sampling import sample_exact
from primerlake.plans.students import scored_students
from primerlake.streaming.contract import STUDENT_RESULT

logger = logging.getLogger(__name__)

SCORE_DECIMALS = 1
WEIGHT_DECIMALS = 4


def encode_messages(students: DataFrame, run_time: datetime) -> DataFrame:
    """Encode each row of `scored_students` as a message, sorted by municipality.

    Event and message ids are derived from a hash of the row and its duplicate number. Every replay
    therefore sends the same ids in the same order, and the consumer deduplicates them. The sort
    uses range partitioning, so a large municipality spans consecutive files instead of one task.
    """
    reordered_df = students.select(
        "id_municipio", *students.drop("id_municipio").columns
    )
    numbered_df = number_duplicates(reordered_df, "copy_no")
    hashed_df = numbered_df.withColumn("digest", F.sha2(F.to_json(F.struct("*")), 256))
    event = F.struct(
        uuid_from_digest(F.col("digest")).alias("id_evento"),
        F.lit(STUDENT_RESULT.version).alias("schema_version"),
        F.lit(f"{to_naive_utc(run_time).isoformat()}Z").alias("event_time"),
        "id_municipio",
        "rede",
        "id_aluno",
        F.round("proficiencia", SCORE_DECIMALS).alias("proficiencia"),
        F.round("peso_aluno", WEIGHT_DECIMALS).alias("peso_aluno"),
    )
    return hashed_df.select(
        F.conv(F.substring("digest", -15, 15), 16, 10)
        .cast("bigint")
        .alias("message_id"),
        utc_literal(run_time).alias("publish_time"),
        F.col("id_municipio").alias("ordering_key"),
        F.to_json(event, {"ignoreNullFields": "false"}).cast("binary").alias("payload"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the key and event of known-valid messages; otherwise use `validate_messages`."""
    event = parse_fields(F.col("payload"), STUDENT_RESULT.schema())
    return with_columns_once(messages, {"event": event}).select(
        "ordering_key", "event.*"
    )


def publish_year(
    students: DataFrame,
    year: int,
    output_dir: str,
    run_time: datetime | None = None,
    sample_size: int | None = None,
    seed: int = 0,
) -> int:
    """Append one year's scored students to `output_dir` as messages and return the count.

    Set `sample_size` to publish a uniform sample instead, for testing the consumer.
    """
    scored_df = scored_students(students, year)
    if sample_size is not None:
        scored_df = sample_exact(scored_df, sample_size, seed)
    observation = Observation()
    messages = encode_messages(scored_df, to_naive_utc(run_time))
    messages.observe(observation, F.count("*").alias("messages")).write.mode(
        "append"
    ).parquet(output_dir)
    logger.info(
        "Published %d messages of %d to %s",
        observation.get["messages"],
        year,
        output_dir,
    )
    return observation.get["messages"]
