"""Dead-letter storage and reporting for messages that fail validation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from primerlake.domain import PROCESSED_AT
from primerlake.functions.text import decode_preview
from primerlake.functions.times import to_naive_utc, utc_literal
from primerlake.operators.reshape import repartition_if_needed, union_all
from primerlake.sources.lake import Lake
from primerlake.sources.layout import CONTROL, QUARANTINE
from primerlake.sources.logs import BatchLog
from primerlake.streaming.contract import (
    ARRIVAL_ORDER_COLUMNS,
    DEFERRED_COLUMN,
    MESSAGE_SCHEMA,
    STUDENT_RESULT,
    EventContract,
    validate_deferred,
    validate_messages,
    validate_fast_path,
)
from primerlake.streaming.runner import process_available_batches, keeping

PREVIEW_LENGTH = 70
NO_REASON = "(sem motivo)"
DEAD_LETTER_SCHEMA = (
    f"{MESSAGE_SCHEMA}, motivo string, missing_keys string, bad_version string, "
    f"{PROCESSED_AT} timestamp_ntz"
)


def dead_letter_log(lake: Lake) -> BatchLog:
    """Return the log of raw malformed messages and their rejection reasons, duplicates included."""
    return lake.log(
        QUARANTINE, "dead_letters", DEAD_LETTER_SCHEMA, producer=CONTROL.producer
    )


def select_dead_letters(validated_df: DataFrame, run_time: datetime) -> DataFrame:
    """Select the rejected messages in the dead-letter schema.

    They are sparse across partitions, so rebalance them to avoid writing one tiny file per task.
    """
    dead_letters = validated_df.filter("motivo IS NOT NULL").withColumn(
        PROCESSED_AT, utc_literal(run_time)
    )
    return dead_letters.select(*StructType.fromDDL(DEAD_LETTER_SCHEMA).names).hint(
        "rebalance"
    )


def write_dead_letters(
    lake: Lake,
    messages: DataFrame,
    contract: EventContract = STUDENT_RESULT,
    run_time: datetime | None = None,
) -> BatchLog:
    """Process all available messages, writing only dead letters and no events.

    Use this to test a producer or a new contract; `Consumer` writes its own dead letters.
    """
    log, run_time = dead_letter_log(lake), to_naive_utc(run_time)

    def write_batch(batch: DataFrame, batch_key: str) -> None:
        with keeping(batch) as persist:
            candidates_df = persist(
                validate_fast_path(repartition_if_needed(batch), contract).filter(
                    "motivo IS NOT NULL"
                )
            )
            if candidates_df.agg(F.count(DEFERRED_COLUMN)).first()[0]:
                candidates_df = validate_deferred(candidates_df, contract, persist)
            log.append(
                select_dead_letters(candidates_df, run_time), batch_key, run_time.date()
            )

    process_available_batches(messages, lake.checkpoint(log.name), write_batch)
    return log


def error_detail() -> Column:
    """Return a dead letter's missing keys or raw invalid version, or '' if neither applies."""
    return F.coalesce("missing_keys", "bad_version", F.lit("")).alias("detail")


def preview_dead_letters(
    dead_letters: DataFrame, *extra_columns: Column, length: int = PREVIEW_LENGTH
) -> DataFrame:
    """Return each dead letter's reason, payload size and a display-safe payload preview."""
    return dead_letters.select(
        "message_id",
        F.coalesce("motivo", F.lit(NO_REASON)).alias("motivo"),
        *extra_columns,
        decode_preview(F.col("payload"), length).alias("preview"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
    )


def causes(lake: Lake) -> DataFrame:
    """Summarize dead letters by cause: message and sender counts, time range and an example id."""
    dead_letters = dead_letter_log(lake).read_if_any()
    return dead_letters.groupBy("motivo", error_detail()).agg(
        F.count("*").alias("messages"),
        F.count_distinct("ordering_key").alias("senders"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
        F.min_by("message_id", F.struct(*ARRIVAL_ORDER_COLUMNS)).alias(
            "example_message_id"
        ),
    )


def recovery_report(
    messages: DataFrame, events: DataFrame, contract: EventContract = STUDENT_RESULT
) -> DataFrame:
    """Report whether each rejected event with a parseable id also arrived in a valid form.

    `messages` may be the dead letters or a full archive. Aggregating the union of both inputs
    instead of joining them parses payloads once and avoids skew from frequently resent ids.
    """
    id_column = contract.identity
    validated_df = validate_messages(messages, contract).filter(
        F.col(id_column).isNotNull()
    )
    rejected_at = F.when(F.col("motivo").isNotNull(), F.col("publish_time")).alias(
        "rejected_at"
    )
    return (
        union_all(
            [validated_df.select(id_column, rejected_at), events.select(id_column)]
        )
        .groupBy(id_column)
        .agg(
            F.count("rejected_at").alias("rejected_messages"),
            F.min("rejected_at").alias("first_rejected_at"),
            F.bool_or(F.col("rejected_at").isNull()).alias("recovered"),
        )
        .filter("rejected_messages > 0")
    )
