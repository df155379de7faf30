"""Skew-resistant joins and per-group minimums, implemented with key salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from primerlake.session import create_local_df

MAX_HOT_KEYS = 100_000
MIN_ROWS_PER_SALT = 64


def salted_join(
    df: DataFrame, key_counts_df: DataFrame, join_key: str, salt_by: Column
) -> DataFrame:
    """Inner join `df` to `key_counts_df` on `join_key`, salting the hot keys.

    `key_counts_df` must be persisted and have one row per key, with its count in `occurrences`.
    A key is hot if it exceeds a quarter of the average rows per task, and gets one salt per
    multiple of that threshold. There are fewer than `MAX_HOT_KEYS` hot keys, so they are broadcast.
    """
    total_rows = key_counts_df.agg(F.sum("occurrences")).first()[0] or 0
    rows_per_salt = max(
        MIN_ROWS_PER_SALT,
        total_rows / min(4 * get_shuffle_partitions(df), MAX_HOT_KEYS),
    )
    hot_keys_df = key_counts_df.filter(F.col("occurrences") > rows_per_salt)
    salt_counts = dict(
        hot_keys_df.select(
            F.xxhash64(join_key), F.ceil(F.col("occurrences") / rows_per_salt)
        ).collect()
    )
    if not salt_counts:
        return df.join(key_counts_df, join_key)
    salt_counts_df = F.broadcast(
        create_local_df(df.sparkSession, salt_counts.items(), "tag long, salts long")
    )
    num_salts = F.coalesce("salts", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        tagged_df = side_df.join(
            salt_counts_df, F.xxhash64(join_key) == F.col("tag"), "left"
        )
        return tagged_df.select(*side_df.columns, salt.alias("salt"))

    salted_df = add_salt(df, F.pmod(F.xxhash64(salt_by), num_salts))
    replicated_df = add_salt(
        key_counts_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, "salt"]).drop("salt")


def with_group_min(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add `output_col`, the minimum `value` among rows with the same `keys`.

    Aggregates in two stages to avoid skew: first per salt, then over one row per salt.
    """
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(value), F.lit(get_shuffle_partitions(df)))
    )
    partial_min_df = salted_df.groupBy(*keys, "salt").agg(
        F.min(value).alias(output_col)
    )
    group_min_df = partial_min_df.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(*keys))
    )
    return salted_df.join(group_min_df, [*keys, "salt"]).drop("salt")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
