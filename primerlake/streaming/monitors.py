"""Streaming aggregates over the event log: daily rates and ingestion lag.

Both keep one small state row per day or per consumer run, so the state needs no watermark.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primerlake.domain import PROCESSED_AT
from primerlake.functions.measures import weighted_rate
from primerlake.functions.times import to_naive_utc, parse_instant, seconds_between
from primerlake.operators.reshape import with_columns_once
from primerlake.sources.lake import Lake
from primerlake.sources.layout import CONTROL
from primerlake.sources.logs import UpsertTable
from primerlake.streaming.runner import process_available_batches

UNKNOWN_DAY = "unknown"
STATE_PARTITIONS = 8


def daily_rates(events: DataFrame) -> DataFrame:
    """Compute the count and weighted literacy rate of classified events by UTC event date."""
    event_day = parse_instant(F.col("event_time")).cast("date").cast("string")
    return events.groupBy(
        F.coalesce(event_day, F.lit(UNKNOWN_DAY)).alias("event_day")
    ).agg(
        F.count("*").alias("event_count"),
        weighted_rate(F.col("literate"), F.col("peso_aluno")).alias("taxa"),
    )


def lag_by_run(events: DataFrame) -> DataFrame:
    """Compute the lag from event time to processing time for each consumer run.

    Negative lags indicate clock skew, so they are counted separately and excluded from the mean
    and maximum.
    """
    lag_seconds = seconds_between(
        parse_instant(F.col("event_time")), F.col(PROCESSED_AT)
    )
    lag = F.col("lag")
    valid_lag = F.when(lag >= 0, lag)
    return (
        with_columns_once(events, {"lag": lag_seconds})
        .groupBy(F.col(PROCESSED_AT).alias("processed_at"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(lag.isNull()).alias("unreadable"),
            F.count_if(lag < 0).alias("from_future"),
            F.avg(valid_lag).alias("mean_lag_seconds"),
            F.max(valid_lag).alias("max_lag_seconds"),
        )
    )


def upsert_streaming_aggregate(
    lake: Lake,
    table_name: str,
    aggregate: DataFrame,
    keys: Sequence[str],
    run_time: datetime | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> UpsertTable:
    """Run a streaming `aggregate` over all available data, upserting each batch's updates."""
    table = UpsertTable(
        lake.log(CONTROL, table_name, aggregate.schema.toNullable().toDDL()), keys
    )
    run_date = to_naive_utc(run_time).date()

    def upsert_batch(updates_df: DataFrame, batch_key: str) -> None:
        if table.log.find(batch_key):
            # Already written before a failure, but the batch must still run to update the state.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(updates_df, batch_key, run_date)

    process_available_batches(
        aggregate, lake.checkpoint(table_name), upsert_batch, "update", state_partitions
    )
    return table
