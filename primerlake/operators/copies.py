"""Detect, remove and number duplicate rows and keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primerlake.operators.checks import find_duplicate_keys
from primerlake.session import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Per-key overhead of a broadcast hash table, excluding string data.
BYTES_PER_HASH_ENTRY = 64

DUPLICATES_PER_CHUNK = 10_000


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by `order_by`, plus optional aggregates over all its rows.

    Uses an aggregation instead of a window so that hot keys are reduced map-side, before
    the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    grouped_df = df.groupBy(*keys).agg(first_row, *aggregates)
    return grouped_df.select(*keys, "_first.*", *grouped_df.columns[len(keys) + 1 :])


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key_bytes: int) -> DataFrame:
    """Semi-join a large DataFrame to `keys_df`, whose measured size is `key_bytes`.

    Keys within the broadcast limit filter `df` during the scan. Otherwise, a Bloom filter capped
    at that size prefilters `df`, so only candidate rows are shuffled for the join.
    """
    if key_bytes <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    if MAX_BROADCAST_BYTES >= BYTES_PER_HASH_ENTRY:
        key_hash = F.xxhash64(*keys_df.columns)
        df = df.join(
            *build_bloom_filter(keys_df.select(key_hash), key_hash), "left_semi"
        )
    return df.join(keys_df.distinct(), keys_df.columns, "left_semi")


def build_bloom_filter(
    hashes_df: DataFrame, probe_hash: Column
) -> tuple[DataFrame, Column]:
    """Build a Bloom filter from a column of 64-bit hashes, as a DataFrame and a join condition.

    The word count is capped so the filter never exceeds the broadcast limit. The false positive
    rate is about 5% at ten million hashes and increases beyond that.
    """

    def get_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
        mask = F.lit(0)
        for shift in (46, 52, 58):
            bit = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
            )
        return (
            F.pmod(
                key_hash, F.lit(max(MAX_BROADCAST_BYTES // BYTES_PER_HASH_ENTRY, 1))
            ),
            mask,
        )

    index, mask = get_index_and_mask(hashes_df[0])
    bloom_df = hashes_df.groupBy(index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    index, mask = get_index_and_mask(probe_hash)
    return F.broadcast(bloom_df), (index == bloom_df["word"]) & (
        bloom_df["bits"].bitwiseAND(mask) == mask
    )


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a superset of the rows with duplicate `keys`, found by shuffling 8-byte hashes."""
    hashed_df = df.withColumn("_hash", F.xxhash64(*keys))
    duplicates_df = materialize(
        find_duplicate_keys(hashed_df, ["_hash"]).select("_hash")
    )
    num_hashes = duplicates_df.count()
    if not num_hashes:
        return df.limit(0)
    return filter_by_keys(
        hashed_df, duplicates_df, num_hashes * BYTES_PER_HASH_ENTRY
    ).drop("_hash")


def number_duplicates(
    df: DataFrame, number_col: str, chunk: int = DUPLICATES_PER_CHUNK
) -> DataFrame:
    """Sort `df` by all columns and number the occurrences of each distinct row, starting at 1.

    A window would send all duplicates of a row to one task. Instead, rows are counted and then
    exploded, with heavily duplicated rows split into chunks and distributed across the cluster.
    """
    spark, columns = df.sparkSession, df.columns
    # Duplicates compress very well, so size-based partitioning would reintroduce the skew.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    counts_df = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    unchunked_df = counts_df.filter(F.col("_copies") <= chunk).withColumn(
        "_from", F.lit(1)
    )
    chunked_df = (
        counts_df.filter(F.col("_copies") > chunk)
        .withColumn("_from", F.explode(F.sequence(F.lit(1), "_copies", F.lit(chunk))))
        .repartition(num_partitions)
    )
    numbers = F.sequence(
        "_from", F.least(F.col("_from") + (chunk - 1), F.col("_copies"))
    )
    numbered_df = unchunked_df.unionByName(chunked_df).select(
        *columns, F.explode(numbers).alias(number_col)
    )
    order_by = numbered_df.columns
    return numbered_df.repartitionByRange(
        num_partitions, *order_by
    ).sortWithinPartitions(*order_by)
