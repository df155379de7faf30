"""Run a streaming query over all available data, with a stable key for every micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from primerlake.session import briefly_cached, session_settings, stored

# Spark creates more file partitions than cores only once each reaches the maximum partition size.
MAX_CACHED_PARTITIONS_PER_CORE = 2

PersistFn = Callable[[DataFrame], DataFrame]

_query_start_lock = Lock()


def process_available_batches(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, str], object],
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Resume from `checkpoint`, pass every available micro-batch to `handler`, and stop.

    `handler` also receives a batch key built from the checkpoint's query id and the batch id. A
    batch retried after a failure has the same rows and the same key.

    `state_partitions` sets the number of state stores for a new checkpoint. Each costs one commit
    per batch, and a low-cardinality aggregate needs only a few regardless of input size.
    """
    query_id: Future[str] = Future()
    errors: list[Exception] = []

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            handler(batch, f"{query_id.result()}-{batch_id}")
        except Exception as exc:
            errors.append(exc)
            raise

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(handle_batch)
    )
    # A query copies the session config on start, so the overrides can be reverted immediately.
    conf_overrides = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    with _query_start_lock, session_settings(stream.sparkSession, conf_overrides):
        query = writer.start()
    query_id.set_result(str(query.id))
    try:
        query.awaitTermination()
    except StreamingQueryException:
        # Spark reports `handler` failures only as text, so re-raise the original exception.
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()


@contextmanager
def keeping(batch: DataFrame) -> Iterator[PersistFn]:
    """Yield a function that persists DataFrames derived from `batch` while it is processed."""
    cores = batch.sparkSession.sparkContext.defaultParallelism
    if batch.rdd.getNumPartitions() > MAX_CACHED_PARTITIONS_PER_CORE * cores:
        yield stored
    else:
        with ExitStack() as stack:
            yield lambda df: stack.enter_context(briefly_cached(df))
