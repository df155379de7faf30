"""The Bronze log of accepted events, which the consumer also uses to deduplicate by event id."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primerlake.domain import EVENTS, PROCESSED_AT, SOURCE
from primerlake.functions.times import to_utc_date, utc_literal
from primerlake.sources.lake import Lake
from primerlake.sources.layout import BRONZE, CONTROL
from primerlake.sources.logs import BatchLog
from primerlake.streaming.contract import STUDENT_RESULT, EventContract

PUBLISH_TIME_COLUMN = "_publish_time"
PAYLOAD_COLUMN = "_payload"


def event_log(lake: Lake, contract: EventContract = STUDENT_RESULT) -> BatchLog:
    """Return the log of contract fields and lineage. `_payload` is set only with extra keys."""
    schema = (
        f"{contract.schema()}, {PROCESSED_AT} timestamp_ntz, {SOURCE} string, "
        f"{PUBLISH_TIME_COLUMN} timestamp_ntz, {PAYLOAD_COLUMN} string"
    )
    return lake.log(BRONZE, EVENTS, schema, producer=CONTROL.producer)


def import_events(lake: Lake, events: DataFrame, run_by_run: bool = False) -> BatchLog:
    """Import externally accepted events, partitioned by processing date, skipping logged ids.

    Writes a single batch or, with `run_by_run`, one per processing time, as a consumer would.
    """
    log = event_log(lake)
    batches = log.batches()
    if batches:
        events = events.join(
            log.read_batches(batches), STUDENT_RESULT.identity, "left_anti"
        )
    batch_key = f"import-{len(batches) + 1}"
    day = F.col(log.day_column)
    partitioned_df = events.withColumn(log.day_column, to_utc_date(PROCESSED_AT)).hint(
        "rebalance", day
    )
    if run_by_run:
        run_timestamp = F.date_format(PROCESSED_AT, "yyyyMMddHHmmssSSSSSS")
        log.append_each(
            partitioned_df, F.concat_ws("-", F.lit(batch_key), run_timestamp), day
        )
    else:
        log.append(partitioned_df, batch_key, day)
    return log


def compact_events(lake: Lake, before: datetime) -> int:
    """Compact events processed earlier than `before` into fewer files and return their count.

    Skips events that share a directory with newer ones or that `follow` has not yet read.
    """
    log = event_log(lake)
    row_count = log.compact(F.col(PROCESSED_AT) < utc_literal(before))
    log.retire_merged()
    return row_count


def get_extra_field(path: str) -> Column:
    """A value beyond the contract from a logged event, by JSON path such as `$.observacao`."""
    return F.get_json_object(PAYLOAD_COLUMN, path)
