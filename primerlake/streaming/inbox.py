"""Message sources: a landing directory or a Kafka topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from primerlake.functions.times import to_utc_timestamp_ntz
from primerlake.sources.tables import Source
from primerlake.streaming.contract import MESSAGE_SCHEMA

# The low bits of a message id hold the Kafka partition; the remaining bits hold the offset.
PARTITION_BITS = 16


def read_message_stream(
    spark: SparkSession, landing_dir: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from the Parquet files in `landing_dir`, oldest file first."""
    options = (
        {"maxBytesPerTrigger": str(max_bytes_per_batch)} if max_bytes_per_batch else {}
    )
    return Source(str(landing_dir), options=options).stream(spark, MESSAGE_SCHEMA)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source records from a single topic to the message schema."""
    return records.select(
        (F.shiftleft("offset", PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        to_utc_timestamp_ntz(F.col("timestamp")).alias("publish_time"),
        F.col("key").cast("string").alias("ordering_key"),
        F.col("value").alias("payload"),
    )
