"""Event consumer: validate messages, dead-letter malformed ones, deduplicate and log the rest.

Delivery is at least once, IDs never expire and the earliest arrival is kept. `dropDuplicates` would
keep an arbitrary duplicate within a micro-batch and hold every ID in the state store indefinitely,
so each batch is instead deduplicated by arrival order and checked against the event log's IDs.
Message outcomes are counted before writing, and events and dead letters are committed only if the
row counts read back match.

The source is read once per batch. Normal batches are cached for downstream steps, while a large
backlog is materialized to a table in the shared folder so that it survives executor loss.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from primerlake.domain import MESSAGES, PROCESSED_AT, SOURCE
from primerlake.functions.conditions import any_of
from primerlake.functions.measures import total, sum_columns
from primerlake.functions.times import to_naive_utc, to_utc_date, utc_literal
from primerlake.operators.checks import require_row_count_match
from primerlake.operators.copies import BYTES_PER_HASH_ENTRY, deduplicate_by_key
from primerlake.operators.reshape import repartition_if_needed
from primerlake.session import run_in_parallel, create_local_df
from primerlake.sources.lake import Lake
from primerlake.sources.layout import CONTROL
from primerlake.sources.logs import PendingAppend, commit_appends
from primerlake.streaming.contract import (
    ARRIVAL_ORDER_COLUMNS,
    DEFERRED_COLUMN,
    STUDENT_RESULT,
    EventContract,
    FieldKind,
    validate_deferred,
    validate_messages,
    validate_fast_path,
)
from primerlake.streaming.dead_letters import dead_letter_log, select_dead_letters
from primerlake.streaming.event_log import (
    PAYLOAD_COLUMN,
    PUBLISH_TIME_COLUMN,
    event_log,
)
from primerlake.streaming.runner import PersistFn, process_available_batches, keeping
from primerlake.streaming.runs import OpenRunTracker
from primerlake.streaming.seen_ids import SeenIdStore

logger = logging.getLogger(__name__)

# Messages read, followed by the three possible outcomes: accepted, duplicate or malformed.
COUNTERS = ("lidos", "validos", "duplicados", "malformados")
METRICS_SCHEMA = "publish_day date, " + ", ".join(f"{name} bigint" for name in COUNTERS)

COMPACT_EVERY = 64


@dataclass
class ConsumerReport:
    """Message counts and timing for one consumer run.

    `out_of_order` counts messages published before a message in an earlier batch of the same run.
    If it is nonzero, which duplicate was kept may depend on micro-batch boundaries.
    """

    lidos: int = 0
    validos: int = 0
    duplicados: int = 0
    malformados: int = 0
    seconds: float = 0.0
    out_of_order: int = 0
    last_published: datetime = datetime.min
    appends: list[PendingAppend] = field(default_factory=list)

    @property
    def messages_per_second(self) -> float:
        return self.lidos / self.seconds

    def __str__(self) -> str:
        return (
            f"{self.lidos} read, {self.validos} accepted, {self.duplicados} duplicate, "
            f"{self.malformados} malformed, {self.messages_per_second:.0f} messages/s"
        )


class Consumer:
    """Consumes a message stream into a lake's event log, dead-letter log and ingest metrics.

    `source` identifies the stream in both the event lineage and the checkpoint location.
    """

    def __init__(
        self,
        lake: Lake,
        source: str = MESSAGES,
        contract: EventContract = STUDENT_RESULT,
    ):
        self.lake = lake
        self.source = source
        self.contract = contract
        self.events = event_log(lake, contract)
        self.dead_letters = dead_letter_log(lake)
        self.metrics = lake.log(CONTROL, "ingest_metrics", METRICS_SCHEMA)
        self.seen = SeenIdStore(lake, self.events, contract.identity)
        self._runs = OpenRunTracker(lake)

    def run(
        self,
        messages: DataFrame,
        run_time: datetime | None = None,
        after_batch: Callable[[], object] | None = None,
    ) -> ConsumerReport:
        """Process all available messages from a stream matching `MESSAGE_SCHEMA`, then stop."""
        run_time, start_time, report = (
            to_naive_utc(run_time),
            time.perf_counter(),
            ConsumerReport(),
        )

        def process_batch(batch_df: DataFrame, key: str) -> None:
            self.consume_batch(batch_df, key, run_time, report)
            if after_batch:
                after_batch()

        process_available_batches(
            messages, self.lake.checkpoint(self.source), process_batch
        )
        self._runs.close(self.source)
        report.seconds = time.perf_counter() - start_time
        logger.info("%s: %s", self.source, report)
        if report.out_of_order:
            logger.warning(
                "%s: %d messages came out of order", self.source, report.out_of_order
            )
        return report

    def consume_batch(
        self,
        messages: DataFrame,
        key: str,
        run_time: datetime,
        report: ConsumerReport | None = None,
    ) -> ConsumerReport:
        """Process one batch and update `report`. Retrying a `key` completes uncommitted writes."""
        report = report or ConsumerReport()
        run_date = run_time.date()
        self._runs.open(self.source, run_time)
        with keeping(messages) as persist:
            validated, daily_stats = self._validate(
                repartition_if_needed(messages), persist, report.last_published
            )
            read_count, malformed_count, id_bytes = (
                sum(stats[name] for stats in daily_stats)
                for name in ("read", "malformed", "id_bytes")
            )
            deduplicated = persist(self._first_arrivals(validated, id_bytes, key))
            accepted_by_day, duplicate_count = self._count_outcomes(deduplicated)
            require_row_count_match(
                "Messages",
                read_count,
                *accepted_by_day.values(),
                duplicate_count,
                malformed_count,
            )
            writes = [
                (
                    self.events,
                    self._as_events(deduplicated, run_time),
                    sum(accepted_by_day.values()),
                ),
                (
                    self.dead_letters,
                    select_dead_letters(validated, run_time),
                    malformed_count,
                ),
                (
                    self.metrics,
                    self._metrics_of(daily_stats, accepted_by_day),
                    len(daily_stats),
                ),
            ]
            staging_tasks = [
                partial(log.stage, df, key, run_date, n) for log, df, n in writes
            ]
            appends = run_in_parallel(self.lake.spark, staging_tasks)
        commit_appends(appends)
        for append in appends:
            if append.log.batches_since_compaction() >= COMPACT_EVERY:
                append.log.compact()

        report.lidos += read_count
        report.validos += sum(accepted_by_day.values())
        report.duplicados += duplicate_count
        report.malformados += malformed_count
        report.out_of_order += sum(stats.out_of_order for stats in daily_stats)
        publish_times = [stats.last for stats in daily_stats if stats.last]
        report.last_published = max([report.last_published, *publish_times])
        report.appends += appends
        return report

    def daily_metrics(self) -> DataFrame:
        """Sum the message counters by `publish_day` across all runs."""
        return (
            self.metrics.read_if_any()
            .groupBy("publish_day")
            .agg(*sum_columns(COUNTERS))
        )

    def _validate(
        self, messages: DataFrame, keep: PersistFn, last_published: datetime
    ) -> tuple[DataFrame, list[Row]]:
        """Return validated messages and their daily stats. Most batches only need the fast path."""

        def prune_and_persist(df: DataFrame) -> DataFrame:
            return keep(_drop_redundant_payloads(df))

        validated = prune_and_persist(validate_fast_path(messages, self.contract))
        daily_stats = self._tally(validated, last_published).collect()
        if not any(stats[DEFERRED_COLUMN] for stats in daily_stats):
            return validated, daily_stats
        fully_validated = validate_deferred(validated, self.contract, prune_and_persist)
        return fully_validated, self._tally(fully_validated, last_published).collect()

    def _tally(self, validated: DataFrame, last_published: datetime) -> DataFrame:
        return validated.groupBy(to_utc_date("publish_time").alias("publish_day")).agg(
            F.count("*").alias("read"),
            F.count("motivo").alias("malformed"),
            F.count(DEFERRED_COLUMN).alias(DEFERRED_COLUMN),
            total(F.octet_length(self.contract.identity) + BYTES_PER_HASH_ENTRY).alias(
                "id_bytes"
            ),
            F.count_if(F.col("publish_time") < utc_literal(last_published)).alias(
                "out_of_order"
            ),
            F.max("publish_time").alias("last"),
        )

    def _first_arrivals(
        self, validated: DataFrame, id_bytes: int, key: str
    ) -> DataFrame:
        """Return the earliest valid message per ID, with its `_copies` count and `_logged` flag.

        A retried batch is checked against the same prior batches as its first attempt.
        """
        id_column = self.contract.identity
        fields = self.contract.names
        valid = validated.filter("motivo IS NULL").select(
            *fields, *ARRIVAL_ORDER_COLUMNS, "payload"
        )
        prior_batches = list(
            takewhile(lambda batch: batch.key != key, self.events.batches())
        )
        seen_ids = self.seen.among(
            valid.select(id_column), id_bytes, prior_batches
        ).distinct()
        deduplicated = deduplicate_by_key(
            valid, [id_column], ARRIVAL_ORDER_COLUMNS, F.count("*").alias("_copies")
        )
        return deduplicated.join(
            seen_ids.withColumn("_logged", F.lit(True)), id_column, "left"
        )

    def _count_outcomes(self, deduplicated: DataFrame) -> tuple[dict, int]:
        """Return new event counts by publish day and the total number of valid duplicates."""
        is_new = F.col("_logged").isNull()
        message_count = F.col("_copies")
        by_day = deduplicated.groupBy(to_utc_date("publish_time")).agg(
            F.count_if(is_new),
            F.sum(F.when(is_new, message_count - 1).otherwise(message_count)),
        )
        counts = by_day.collect()
        return {day: accepted for day, accepted, _ in counts}, sum(
            duplicates for _, _, duplicates in counts
        )

    def _as_events(self, deduplicated: DataFrame, run_time: datetime) -> DataFrame:
        return deduplicated.filter("_logged IS NULL").select(
            *self.contract.names,
            utc_literal(run_time).alias(PROCESSED_AT),
            F.lit(self.source).alias(SOURCE),
            F.col("publish_time").alias(PUBLISH_TIME_COLUMN),
            F.col("payload").cast("string").alias(PAYLOAD_COLUMN),
        )

    def _metrics_of(self, days: list[Row], accepted_by_day: dict) -> DataFrame:
        """Build the batch's metrics, one row per day, coalesced to write a single file."""
        rows = []
        for stats in days:
            accepted = accepted_by_day.get(stats.publish_day, 0)
            duplicates = stats.read - stats.malformed - accepted
            rows.append(
                (stats.publish_day, stats.read, accepted, duplicates, stats.malformed)
            )
        return create_local_df(self.lake.spark, rows, METRICS_SCHEMA).coalesce(1)


def _drop_redundant_payloads(validated: DataFrame) -> DataFrame:
    """Set the raw payload to null unless the message is malformed or has extra keys."""
    needs_payload = F.col("motivo").isNotNull() | F.col("has_extra_keys")
    return validated.withColumn("payload", F.when(needs_payload, F.col("payload")))


def deduplicate_messages(
    messages: DataFrame, contract: EventContract = STUDENT_RESULT
) -> DataFrame:
    """Deduplicate an archive in one batch run, keeping the earliest valid message per event.

    `copies` counts the event's valid messages; `conflicting` flags differing numeric fields.
    """
    numeric_columns = [spec.name for spec in contract.of_kind(FieldKind.NUMBER)]
    valid = validate_messages(messages, contract).filter("motivo IS NULL")
    conflicting = any_of(F.min(name) != F.max(name) for name in numeric_columns)
    return deduplicate_by_key(
        valid.select(contract.identity, "message_id", "publish_time", *numeric_columns),
        [contract.identity],
        ARRIVAL_ORDER_COLUMNS,
        F.count("*").alias("copies"),
        conflicting.alias("conflicting"),
    )
